"""Ingest files from the landing zone into the source tables.

Fetching happens outside Spark. Fetchers save each response under a path that encodes its source
and the UTC fetch time, formatted like 20260114T110000:

    wastewater_feed    <root>/<time>/<name>.csv
    wait_pages         <root>/<network>/<time>_<HTTP status>.html
    catalogue_pages    <root>/<dataset>/<resource id>/<time>_<offset>.json
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    to_timestamp_ntz,
    url_decode,
)

from fluvane.operators.joins import join_dimension
from fluvane.operators.newest import overall
from fluvane.operators.ordering import with_row_number
from fluvane.operators.shapes import conform_to_schema
from fluvane.schemas import SOURCE_SCHEMAS
from fluvane.sources.tables import has_table, read_table, table_path


def _path_part(index_from_end: int) -> Column:
    """Extract a segment of the input file path, counting from the end; 1 is the file name."""
    segment = element_at(split("_metadata.file_path", "/"), -index_from_end)
    return url_decode(replace(segment, lit("+"), lit("%2B")))


def _parse_fetch_time(segment: Column) -> Column:
    return to_timestamp_ntz(substring_index(segment, "_", 1), lit("yyyyMMdd'T'HHmmss"))


def _parse_trailing_number(file_name: Column) -> Column:
    return regexp_extract(file_name, r"_([0-9]+)\.", 1).try_cast("bigint")


def _read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.text(f"{root}/*/*.csv").select(
        _path_part(1).alias("file_name"),
        _parse_fetch_time(_path_part(2)).alias("fetched_at"),
        col("value").alias("line"),
        # Sort key for line order: large files are split into blocks, each read sequentially.
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
    )


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return _read_binary_files(spark, f"{root}/*/*.html").select(
        _path_part(2).alias("network"),
        col("path").alias("url"),
        _parse_fetch_time(_path_part(1)).alias("fetched_at"),
        _parse_trailing_number(_path_part(1)).cast("int").alias("http_status"),
        _decode_content().alias("html"),
    )


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return _read_binary_files(spark, f"{root}/*/*/*.json").select(
        _path_part(3).alias("dataset"),
        _path_part(2).alias("resource_id"),
        _parse_trailing_number(_path_part(1)).alias("page_offset"),
        _parse_fetch_time(_path_part(1)).alias("fetched_at"),
        _decode_content().alias("body"),
    )


def _read_binary_files(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").load(pattern)


def _decode_content() -> Column:
    return make_valid_utf8(col("content").cast("string"))


@dataclass(frozen=True)
class _Source:
    """A file source's reader, id column, file key and within-file sort columns."""

    read: Callable[[SparkSession, str], DataFrame]
    id_column: str
    file_key: tuple[str, ...]
    row_order: tuple[str, ...] = ()


SOURCES = {
    "wastewater_feed": _Source(
        _read_feed_lines, "line_id", ("fetched_at", "file_name"), ("place",)
    ),
    "wait_pages": _Source(_pages, "page_id", ("fetched_at", "network")),
    "catalogue_pages": _Source(
        _replies, "page_id", ("fetched_at", "dataset", "resource_id", "page_offset")
    ),
}


def read_files(
    spark: SparkSession,
    table_name: str,
    root: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Read landed files into the table's schema, assigning ids in fetch time and line order.

    If `existing_df` is given, skip the files it already contains and continue from its maximum id.
    """
    source = SOURCES[table_name]
    df, max_id = source.read(spark, root), lit(0)
    if existing_df is not None:
        join_keys = list(source.file_key)
        df = join_dimension(
            df, existing_df.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        max_id = coalesce(overall(existing_df, F.max(source.id_column)), max_id)
    numbered_df = with_row_number(df, "serial", [*source.file_key, *source.row_order])
    with_ids_df = numbered_df.withColumn(source.id_column, max_id + col("serial"))
    return conform_to_schema(with_ids_df, SOURCE_SCHEMAS[table_name])


def ingest_new_files(
    spark: SparkSession, table_name: str, root: str, data_dir: str
) -> None:
    """Append new files under `root` to the given table in `data_dir`."""
    existing_df = (
        read_table(spark, data_dir, table_name)
        if has_table(spark, data_dir, table_name)
        else None
    )
    new_df = read_files(spark, table_name, root, existing_df)
    if existing_df is None or not new_df.isEmpty():
        new_df.write.mode("append").parquet(table_path(data_dir, table_name))
