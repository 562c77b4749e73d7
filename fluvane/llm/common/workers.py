"""Running this package's Python code on executors, in batches of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode_outer, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fluvane
from fluvane.session import create_scratch_dir
from fluvane.sources.files import Files

# Work arrays are many times the size of their text; at this size they stay in the CPU's caches.
SLICE_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_ARCHIVE_NAME = f"fluvane-{fluvane.__version__}.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Let executors import the package without an installation, and hand them small batches.

    The size of batches is a setting of the session. It is left alone if the session has its own.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _SHIP_PACKAGE_LOCK:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    package = Path(fluvane.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_dir(spark)}/{_ARCHIVE_NAME}"
    files = Files(spark, path)
    files.write_bytes(path, content.getvalue())
    spark.sparkContext.addPyFile(files.qualified(path))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows that each hold at most `max_bytes` besides their last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, firsts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    for first, end in zip(firsts, [*firsts[1:], len(texts)]):
        yield slice(int(first), int(end))


def apply_text_udf(
    rows: DataFrame,
    function: Callable[..., tuple],
    schema: str,
    *more: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the struct `found`, from a function of the Arrow arrays of `text` and `more` columns.

    The function gets `slices` of the rows, and returns one sequence for each field of `schema`.
    """
    prepare_workers(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices(batch.field(0), max_bytes):
                yield _to_record_batch(
                    function(*batch[part].flatten()), arrow_schema
                ).to_struct_array()
        _release_unused_memory()

    in_slices.__name__ = function.__name__
    found = arrow_udf(in_slices, result_type)(struct("text", *more))
    # Behind a generator, the function does not run again in a second worker for a filter on it.
    return rows.withColumn("found", explode_outer(array(found)))


def get_result_fields(*names: str) -> dict[str, Column]:
    """Fields of what `per_text` found, by name."""
    return {name: col("found")[name] for name in names}


def flat_map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], tuple],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Any number of new rows for each of the `slices` of rows with a column `text`.

    The function returns one sequence for each field of `schema`.
    """
    prepare_workers(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"], max_bytes):
                yield _to_record_batch(function(batch[part]), arrow_schema)
        _release_unused_memory()

    in_slices.__name__ = function.__name__
    return rows.mapInArrow(in_slices, result_type)


def _to_record_batch(columns: tuple, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and allocators would hold on to the most that any task used."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
