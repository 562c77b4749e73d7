"""Intermediate tables that survive executor loss and are deleted as soon as a job finishes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fluvane.session import configured, create_scratch_dir
from fluvane.sources.files import Files

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a step's output is written, but Spark retains them by default.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query in the session deletes its shuffle files when it ends."""
    return configured(spark, _SHUFFLE_CLEANUP_CONF)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Give a function that writes rows under `spark.checkpoint.dir` and reads them back.

    The tables last until the block ends. What must outlive it is written by `materialize`.
    Meanwhile every query of the session frees its shuffle files as it ends.
    """
    scratch_dir = f"{create_scratch_dir(spark)}/steps"
    fs = Files(spark, scratch_dir)
    fs.make_temporary(scratch_dir)

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            yield checkpoint
    finally:
        fs.discard_temporary(scratch_dir)
