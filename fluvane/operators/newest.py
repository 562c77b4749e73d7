"""Deduplicate by key, or select the rows at a column's maximum or minimum.

Deduplication uses an aggregate rather than a window: partial aggregation keeps one row per key
before the shuffle, so even a key with a billion duplicates sends the reducer one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row by `order` for each key. Null key values compare equal.

    `aggregates` are computed over all rows of the key and replace columns of the same name.
    """
    return _select_row_per_key(rows, keys, order, max_by, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by `order` for each key. Null key values compare equal."""
    return _select_row_per_key(rows, keys, order, min_by, {})


def overall(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, which Spark can push into a Parquet scan."""
    return rows.agg(aggregate).scalar()


def rows_at_max(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column equals its maximum."""
    return rows.filter(col(column) == overall(rows, F.max(column)))


def rows_at_min(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column equals its minimum."""
    return rows.filter(col(column) == overall(rows, F.min(column)))


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    selector: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    retained_columns = [column for column in rows.columns if column not in aggregates]
    value_columns = [column for column in retained_columns if column not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        selector(struct(*value_columns), struct(*order)).alias("_chosen"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated_df.select("*", "_chosen.*").select(
        *retained_columns, *aggregates
    )
