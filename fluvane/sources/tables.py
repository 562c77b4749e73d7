"""Readers for Parquet tables stored in a data directory as `<name>.parquet` files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluvane.schemas import SOURCE_SCHEMAS, STORED_SCHEMAS
from fluvane.sources.files import Files

_SCHEMAS = SOURCE_SCHEMAS | STORED_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check whether the named table exists in the data directory."""
    return Files(spark, data_dir).exists(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read a table as a stream, picking up files as they arrive.

    `options` are passed to Spark's file source, for example `maxFilesPerTrigger`.
    """
    reader = spark.readStream.schema(_SCHEMAS[name]).options(**options)
    return reader.parquet(as_glob(table_path(data_dir, name)))


def as_glob(path: str) -> str:
    """Return a glob matching only this path. File streams accept a single file only as a glob."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}"
