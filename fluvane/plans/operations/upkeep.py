"""Raw table maintenance: creation, deduplication and small-file compaction."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fluvane.operators.changes import INSERT, deleted_rows
from fluvane.operators.newest import latest_per_key
from fluvane.operators.sifting import (
    has_unique_ids,
    get_remaining_rows,
    get_removed_rows,
    mark_removed_rows,
)
from fluvane.plans.operations.build import build_marts
from fluvane.plans.wastewater import loads
from fluvane.schemas import LOAD_ORDER, NATURAL_KEYS, RAW_SCHEMAS
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.tables import has_table, table_path
from fluvane.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeduplicationResult:
    """Result of deduplicating a table. `survivors` holds the retained rows with `copies_removed`."""

    table_name: str
    rows_before: int
    rows_after: int
    survivors: DataFrame


def create_raw_tables(warehouse: Warehouse, data_dir: str | None = None) -> None:
    """Create missing raw tables, seeded from `data_dir` where available and otherwise empty."""
    for name in RAW_SCHEMAS:
        table = warehouse.raw(name)
        if table.exists:
            continue
        if data_dir and has_table(warehouse.spark, data_dir, name):
            table.adopt(table_path(data_dir, name))
        else:
            table.append(table.read())


def compact(warehouse: Warehouse, name: str) -> int:
    """Compact a raw table fragmented by small appends and return its row count."""
    table = warehouse.raw(name)
    return table.replace(table.read())["rows"]


def deduplicate(warehouse: Warehouse, name: str) -> DeduplicationResult:
    """Keep the latest row per natural key, committing only if the row counts reconcile."""
    table = warehouse.raw(name)
    existing_df = table.read()
    rows_before, max_id = existing_df.agg(count("*"), F.max("id")).first()

    def row_counts_match(write_metrics: dict) -> bool:
        return write_metrics["rows"] + write_metrics["copies_removed"] == rows_before

    duplicate_count = count("*") - 1
    marked_df, get_deletions = _mark_duplicates(
        table, existing_df, NATURAL_KEYS[name], copies_removed=duplicate_count
    )
    commit_metadata = {
        "copies_removed": coalesce(F.sum("copies_removed"), lit(0)),
        "clean_version": table.version + 1,
        # Keep the id high-water mark so that later loads never reuse a deleted row's id.
        "last_id": table.notes.get("last_id", max_id),
    }
    write_metrics = table.replace(
        marked_df, commit_metadata, row_counts_match, changes=get_deletions
    )
    if not row_counts_match(write_metrics):
        raise RuntimeError(
            f"{name} has {rows_before} rows, but cleaning it gave {write_metrics}"
        )
    log.info("%s: %d rows before, %d after", name, rows_before, write_metrics["rows"])
    # Read without the declared schema to include the added `copies_removed` column.
    deduplicated_df = (
        get_remaining_rows(marked_df)
        if warehouse.dry_run
        else warehouse.table("raw", name).read()
    )
    return DeduplicationResult(
        name, rows_before, write_metrics["rows"], deduplicated_df
    )


def deduplicate_new_weeks(warehouse: Warehouse) -> None:
    """Deduplicate the wastewater weeks that have received inserts since the last deduplication."""
    table = warehouse.raw(loads.TABLE)
    if "clean_version" not in table.notes:
        deduplicate(warehouse, loads.TABLE)
        return
    inserts_df = table.read_changes(after=table.notes["clean_version"]).filter(
        col("change") == INSERT
    )
    if weeks := table.periods_of(inserts_df):
        marked_df, get_deletions = _mark_duplicates(
            table, table.read(weeks), NATURAL_KEYS[loads.TABLE]
        )
        commit_metadata = {"clean_version": table.version + 1}
        table.replace(marked_df, commit_metadata, periods=weeks, changes=get_deletions)


def apply_wastewater_revisions(
    warehouse: Warehouse, feed_df: DataFrame, settings: Settings = DEFAULTS
) -> list[int]:
    """Deduplicate the raw table, merge the earliest download and append new weeks from the latest.

    Returns the table's version after each of the three steps.
    """
    earliest_download = loads.get_earliest_download(feed_df)
    latest_download = loads.get_latest_download(feed_df)
    steps = (
        partial(deduplicate, warehouse, loads.TABLE),
        partial(
            loads.merge_revisions,
            warehouse,
            earliest_download,
            settings,
            keep_unkeyed=True,
        ),
        partial(loads.load_new_weeks, warehouse, latest_download, settings),
    )
    versions = []
    for step in steps:
        step()
        versions.append(warehouse.raw(loads.TABLE).version)
    return versions


def deduplicate_all(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> list[DeduplicationResult]:
    """Deduplicate every raw table that has a natural key, then refresh the wastewater marts."""
    jobs = (partial(deduplicate, warehouse, name) for name in NATURAL_KEYS)
    results = run_concurrently(warehouse.spark, jobs)
    build_marts(warehouse, ("fct_wastewater_weekly", "viral_trends"), settings)
    return results


def _mark_duplicates(
    table: Table,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    **aggregations: Column,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the rows with older duplicates marked as removed, and a callback listing deletions."""
    row_versions_df = existing_df.select(*key_cols, *LOAD_ORDER)
    ids_are_unique = has_unique_ids(existing_df)
    latest_df = latest_per_key(row_versions_df, key_cols, LOAD_ORDER, **aggregations)

    def get_deletions(written_df: DataFrame) -> DataFrame:
        candidates_df = get_removed_rows(written_df) if ids_are_unique else existing_df
        return deleted_rows(candidates_df, get_remaining_rows(written_df))

    return (
        mark_removed_rows(
            existing_df,
            latest_df,
            row_versions_df.columns,
            table.period,
            ids_are_unique,
        ),
        get_deletions,
    )
