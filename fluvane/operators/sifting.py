"""Flag full rows for removal based on a selection computed from their key columns.

A table rewrite has to group rows by key, identify the rows to remove and cluster rows by period.
When the selection is computed on the keys alone, all three need only one shuffle of the full rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

REMOVED = "is_removed"

# A task keeps its selected keys in memory while sorting for the write, so give it half the rows.
_TASKS_PER_PARTITION = 2
# Each task writes its own files, so set a minimum to avoid producing many small files.
_MIN_ROWS_PER_TASK = 20_000
# Rows loaded together compress well together, so keep consecutive ids in the same chunk.
_IDS_PER_CHUNK_BITS = 8


def mark_removed_rows(
    df: DataFrame,
    selected_df: DataFrame,
    keys: Sequence[str],
    period: Column | None = None,
    unique_ids: bool = False,
) -> DataFrame:
    """Flag rows not in `selected_df` as `is_removed`, and repartition for writing by period.

    Each row of `selected_df` identifies a different input row by `keys`, which must include `id`
    and determine the `period`. Key matching is null-safe. Among rows with the same selected key,
    one is kept and takes the non-key columns of `selected_df`. If `unique_ids` is set, rows are
    matched on id alone.
    """
    num_tasks, task_id = _balance_partitions(df, lit(0) if period is None else period)
    join_key, is_selected = col("id"), col("_choice").isNotNull()
    if not unique_ids:
        join_key = struct(*keys)
        is_selected &= (
            row_number().over(Window.partitionBy("_task", "_label").orderBy("id")) == 1
        )

    def copartition(side: DataFrame) -> DataFrame:
        return side.withColumns({"_task": task_id, "_label": join_key}).repartitionById(
            num_tasks, "_task"
        )

    value_columns = [name for name in selected_df.columns if name not in keys]
    lookup_df = copartition(selected_df).select(
        "_task", "_label", struct(*value_columns).alias("_choice")
    )
    updates = {
        name: when(is_selected, col("_choice")[name]).otherwise(
            col(name) if name in df.columns else None
        )
        for name in value_columns
    }
    # The lookup has at most one narrow row per input row. A hash join avoids sorting the full rows.
    return (
        copartition(df)
        .join(lookup_df.hint("shuffle_hash"), ["_task", "_label"], "left")
        .withColumns({**updates, REMOVED: ~is_selected})
        .drop("_task", "_label", "_choice")
    )


def has_unique_ids(df: DataFrame) -> bool:
    """Return whether every row has a unique, non-null `id`."""
    return df.agg(count_distinct("id") == count("*")).first()[0]


def get_removed_rows(marked_df: DataFrame) -> DataFrame:
    """Return the rows that `mark_removed_rows` flagged as removed."""
    return marked_df.filter(col(REMOVED)).drop(REMOVED)


def get_remaining_rows(marked_df: DataFrame) -> DataFrame:
    """Return the rows that `mark_removed_rows` did not flag as removed."""
    return marked_df.filter(~col(REMOVED)).drop(REMOVED)


def _balance_partitions(df: DataFrame, period: Column) -> tuple[int, Column]:
    """Return the task count and each row's task id. Collects only one count per period.

    Periods are ordered and split into ranges of equal row count, so a small period stays together.
    Within a period, rows are distributed by id, so a hot period or key is spread across tasks.
    `repartitionByRange` would also work, but rescans all columns to find its range boundaries.
    """
    counts = sorted(df.groupBy(period.alias("period")).count().collect())
    if not counts:
        return 1, lit(0)
    periods, sizes = map(list, zip(*counts))
    *offsets, total_rows = accumulate(sizes, initial=0)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(df.rdd.getNumPartitions(), shuffle_partitions)
    num_tasks = min(
        num_partitions * _TASKS_PER_PARTITION,
        math.ceil(total_rows / _MIN_ROWS_PER_TASK),
    )

    def lookup_by_period(values: list[int]) -> Column:
        return map_from_arrays(lit(periods), lit(values))[period]

    chunk = shiftright("id", _IDS_PER_CHUNK_BITS)
    position = lookup_by_period(offsets) + pmod(
        xxhash64(chunk), lookup_by_period(sizes)
    )
    return num_tasks, (position * num_tasks / total_rows).cast("int")
