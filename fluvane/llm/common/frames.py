"""DataFrame helpers for preserving input columns through an operator and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    split,
    struct,
    xxhash64,
)

ROW_KEY = ["id", "body"]

HEAVIEST_KEYS = 10_000
_SALTS = 1024


def row_key() -> dict[str, Column]:
    """Return two non-null numeric key columns that identify a row by its `doc_id` and `text`."""
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(-1)),
        "body": xxhash64("text"),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key, for use in a `select`."""
    return [column.alias(name) for name, column in columns.items()]


def nest_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add working columns."""
    return rows.select(struct("*").alias("row"), *alias_columns(working_columns))


def unnest_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns`, adding or replacing `results` by name."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(*(columns | dict(zip(results, alias_columns(results)))).values())


def join_skewed(
    rows: DataFrame, table: DataFrame, key: str, weight: str, how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a narrow lookup table with one row per key and its row count in `weight`.

    The top `HEAVIEST_KEYS` keys use a broadcast join. Every other key holds less than
    1 / `HEAVIEST_KEYS` of the rows and uses a shuffle join. Both sides are scanned more than once.
    """
    hot_keys = broadcast(table.orderBy(desc(weight), key).limit(HEAVIEST_KEYS))
    unskewed_rows = rows.join(hot_keys, key, "left_anti")
    return rows.join(hot_keys, key).unionByName(unskewed_rows.join(table, key, how))


def join_salted(
    rows: DataFrame, table: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join narrow rows to a lookup table with one row per key and values too large to broadcast.

    Rows are salted by a hash of `spread`. Each lookup row is replicated only for the salts in use.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(spread), lit(_SALTS)))
    replicated = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a large array literal, sent to the JVM as one string and parsed once at plan time."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> DataFrame:
    """Sample at most `max_labels` distinct rows of `labels` by hash and join them to their texts.

    The limit allows the labels to be broadcast, which avoids shuffling the corpus.
    """
    sampled = (
        labels.distinct().orderBy(xxhash64("doc_id"), *labels.columns).limit(max_labels)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
