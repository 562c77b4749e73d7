"""Joins between a large, skewed table and a table with one row per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from fluvane.functions.logic import all_not_null

# Salt buckets are assigned to tasks by hash, so several small ones balance better than a large one.
_SALT_BUCKETS_PER_TASK = 8


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension so that Spark can split a hot key across tasks.

    No broadcast is forced: Spark broadcasts the dimension only if it is small. Otherwise, adaptive
    query execution (AQE) splits skewed partitions, but only if both sides come directly from a
    shuffle. A dimension just grouped by the same keys does not, which would leave the hot key in
    one task. Adding the key hash to the join keys forces a separate shuffle of the dimension.
    """
    key_hash = xxhash64(*keys)
    return (
        facts.withColumn("_key_hash", key_hash)
        .join(dimension.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def compute_salt_buckets(facts: DataFrame, key: str) -> Column:
    """Return the salt bucket count for each row's key: 1 unless it exceeds a task's share of rows.

    Counts the facts by key in one scan. The number of keys that exceed a task's share is always
    less than the number of tasks, which bounds the data collected to the driver.
    """
    num_tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The rollup row with a null key holds the grand total, so no other count is larger.
    counts = facts.select(xxhash64(key).alias("key_hash")).rollup("key_hash").count()
    top_counts = dict(counts.orderBy(desc("count"), "key_hash").take(num_tasks + 1))
    rows_per_task = top_counts.pop(None, 0) / num_tasks
    hot_keys = [
        (key_hash, math.ceil(row_count / rows_per_task * _SALT_BUCKETS_PER_TASK))
        for key_hash, row_count in top_counts.items()
        if row_count > rows_per_task
    ]
    if not hot_keys:
        return lit(1)
    key_hashes, bucket_counts = (
        lit(list(column)).cast("array<bigint>") for column in zip(*hot_keys)
    )
    return coalesce(map_from_arrays(key_hashes, bucket_counts)[xxhash64(key)], lit(1))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_buckets: Column,
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Run `join_dimension` with salted hot keys, replicating only their dimension rows.

    `salt_buckets` comes from `compute_salt_buckets`. Use this when expensive work follows the
    join: AQE detects skew by size in bytes, so it does not split a partition that is small on disk
    but much slower to process than the others.
    """
    salt = pmod(xxhash64(row_id, spark_partition_id()), salt_buckets)
    all_salts = explode(sequence(lit(0).cast("bigint"), salt_buckets - 1))
    salted_dfs = facts.withColumn("_salt", salt), dimension.withColumn(
        "_salt", all_salts
    )
    return join_dimension(*salted_dfs, [key, "_salt"], how).drop("_salt")


def join_as_of(
    requests: DataFrame, history: DataFrame, key: str, date_column: str
) -> DataFrame:
    """For each distinct requested (key, date), return the key's latest values as of that date.

    `history` has at most one row per key and date. Requests with a null key or with no value on or
    before their date are dropped. Both sides are at daily grain before the window is applied, so
    its size is bounded by the number of dates rather than the number of requests.
    """
    payload = struct(
        *(column for column in history.columns if column not in (key, date_column))
    )
    timeline = (
        requests.select(key, date_column)
        .distinct()
        .unionByName(
            history.select(key, date_column, payload.alias("_value")),
            allowMissingColumns=True,
        )
        .filter(all_not_null(key, date_column))
    )
    is_request = col("_value").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_column, is_request)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_known", last("_value", ignorenulls=True).over(running_window)
        )
        .filter(is_request & col("_known").isNotNull())
        .select(key, date_column, "_known.*")
    )
