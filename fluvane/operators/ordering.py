"""Distributed `lag` and `row_number` for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from fluvane.session import materialize

_IDS_PER_CHUNK_BITS = 20


def with_lag(
    df: DataFrame,
    value_column: str,
    output_column: str,
    *,
    series: Sequence[str],
    period: Sequence[str],
    row_id: str = "id",
    chunk_bits: int = _IDS_PER_CHUNK_BITS,
) -> DataFrame:
    """Add the previous value in each series, ordered by period (nulls last) and then unique id.

    Equivalent to `lag`, but avoids a window over the whole series. Each period is split into chunks
    of at most 2 ** chunk_bits consecutive ids, and the lag is computed within each chunk. A second
    window over just the first and last row of each chunk fills in the chunk boundaries.
    """
    chunk_window = Window.partitionBy(*series, *period, "_chunk").orderBy(row_id)
    chunked_df = df.withColumn("_chunk", shiftright(row_id, chunk_bits)).withColumns(
        {
            "_inner": lag(value_column).over(chunk_window),
            "_first": lag(row_id).over(chunk_window).isNull(),
            "_last": lead(row_id).over(chunk_window).isNull(),
        }
    )
    # Interior rows already have their lag. Salt them by chunk to avoid skew in the second window.
    interior_salt = when(~(col("_first") | col("_last")), F.hash(*period, "_chunk"))
    boundary_window = Window.partitionBy(*series, interior_salt).orderBy(
        *map(asc_nulls_last, period), row_id
    )
    previous = when(col("_first"), lag(value_column).over(boundary_window)).otherwise(
        col("_inner")
    )
    return chunked_df.select(*df.columns, previous.alias(output_column))


def with_row_number(
    df: DataFrame,
    output_column: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, without sorting a group in a single task.

    Rows are sorted globally, and each partition's row numbers are offset by the group's row count
    in earlier partitions. The sort is materialized first because its range boundaries are sampled
    and could change on re-evaluation.
    """
    helper_columns = {
        "_group": struct(*within) if within else lit(0),
        "_stretch": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*within, *order).withColumns(helper_columns))
    running_count = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_stretch")
    )
    offsets = (
        sorted_df.groupBy("_group", "_stretch")
        .agg(count("*").alias("_size"), F.max("_serial").alias("_end"))
        .select("_group", "_stretch", (running_count - col("_end")).alias("_shift"))
    )
    row_number = (col("_serial") + col("_shift")).alias(output_column)
    return sorted_df.join(offsets, ["_group", "_stretch"]).select(
        *df.columns, row_number
    )
