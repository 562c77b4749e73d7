"""Readers for corpus tables, each a `<name>.parquet` file or directory in the data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fluvane.sources.files import Files
from fluvane.sources.tables import table_path

_MIN_BYTES_PER_TASK = 1 << 20
_BYTES_PER_SPLIT = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `labels` or `benchmark` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if its files are too small to split."""
    df = read_corpus_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    size = Files(spark, path).size(path)
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(size // _MIN_BYTES_PER_TASK, cores)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < cores * _BYTES_PER_SPLIT
        else df
    )


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
