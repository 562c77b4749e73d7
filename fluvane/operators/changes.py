"""Change data capture between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from fluvane.functions.logic import all_of

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
SAME = "same"


def compare_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots that each have one row per non-null key.

    Returns the keys, both rows as the structs `old` and `new`, and `change`: `insert`, `delete`,
    `update` if a tracked column differs (using null-safe equality), or otherwise `same`.
    """
    before, after = col("old"), col("new")
    is_unchanged = all_of(
        before[column].eqNullSafe(after[column]) for column in tracked_columns
    )
    change_type = (
        when(before.isNull(), INSERT)
        .when(after.isNull(), DELETE)
        .when(is_unchanged, SAME)
        .otherwise(UPDATE)
    )
    return (
        old.select(*keys, struct("*").alias("old"))
        .join(new.select(*keys, struct("*").alias("new")), list(keys), "full")
        .withColumn("change", change_type)
    )


def get_changed_rows(old: DataFrame, new: DataFrame, replaced_id: Column) -> DataFrame:
    """Return the changes between snapshots in which a row keeps its `id` until it is replaced.

    Each result has the `change` type, the new values (null for deletes) and the old values in the
    `before` struct. A new row with a `replaced_id` is an update of the row with that id.
    """
    before = old.select(col("id").alias("origin"), struct("*").alias("before"))
    after = new.withColumn("origin", coalesce(replaced_id, "id"))
    change_type = (
        when(col("before").isNull(), INSERT)
        .when(col("id").isNull(), DELETE)
        .when(col("id") != col("origin"), UPDATE)
    )
    joined_df = after.join(before, "origin", "full").withColumn("change", change_type)
    return joined_df.filter(col("change").isNotNull()).drop("origin")


def deleted_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Delete-only variant of `get_changed_rows` that reads only ids from the new snapshot."""
    deleted_df = old.join(new.select("id"), "id", "left_anti")
    return deleted_df.select(
        lit(DELETE).alias("change"), struct(*old.columns).alias("before")
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Flatten changes into rows with `copies` set to 1 for new versions and -1 for old ones."""
    change_type = col("change")
    columns = changes.schema["before"].dataType.names
    versions = array(
        when(change_type != DELETE, struct(*columns).withField("copies", lit(1))),
        when(change_type != INSERT, col("before").withField("copies", lit(-1))),
    )
    return changes.select(inline(versions)).filter(col("copies").isNotNull())
