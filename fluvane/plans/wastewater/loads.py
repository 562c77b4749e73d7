"""Ingest wastewater downloads into the raw table.

Each download repeats recent weeks, with late-arriving and corrected measurements. `load_new_weeks`
appends only weeks after the latest stored one; `merge_revisions` upserts the rest as well. These
loads parse fields by position and fail if a file's header differs from the expected columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when

from fluvane.functions.dates import timestamp_literal
from fluvane.functions.logic import all_not_null
from fluvane.functions.text import display_name
from fluvane.operators.changes import (
    INSERT,
    SAME,
    UPDATE,
    get_changed_rows,
    compare_snapshots,
)
from fluvane.operators.newest import latest_per_key, overall, rows_at_max, rows_at_min
from fluvane.operators.shapes import conform_to_schema
from fluvane.operators.sifting import (
    REMOVED,
    has_unique_ids,
    get_remaining_rows,
    get_removed_rows,
    mark_removed_rows,
)
from fluvane.plans.loading import (
    LoadReport,
    append_raw,
    observe_row_count,
    last_id,
    generate_ids,
    write_rejects,
)
from fluvane.plans.wastewater.marts import VIRAL_LOAD_COLUMNS
from fluvane.schemas import LOAD_ORDER, MEASUREMENT_KEY, WEEK_KEY
from fluvane.session import materialize, run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources import feed
from fluvane.sources.warehouse import Table, Warehouse

TABLE = "wastewater_surveillance"

_ACTIONS = {
    "insert": "inserted",
    "update": "updated",
    "same": "unchanged",
    "delete": "kept",
}


def get_earliest_download(lines: DataFrame) -> DataFrame:
    """Return the lines of the earliest download."""
    return rows_at_min(lines, "fetched_at")


def get_latest_download(lines: DataFrame) -> DataFrame:
    """Return the lines of the most recent download."""
    return rows_at_max(lines, "fetched_at")


def load_first(
    warehouse: Warehouse, download: DataFrame, settings: Settings = DEFAULTS
) -> LoadReport:
    """Load a full download into an empty raw table, including all provinces and undated rows."""
    if warehouse.raw(TABLE).has_rows():
        return LoadReport.skipped(TABLE)
    return _append_download(warehouse, download, lit(True), settings)


def load_new_weeks(
    warehouse: Warehouse,
    download: DataFrame,
    settings: Settings = DEFAULTS,
    home_only: bool = True,
) -> LoadReport:
    """Append weeks after the latest stored week, by default for the home province only.

    The watermark is read from the table itself and the append is atomic, so the load is idempotent.
    """
    week = struct(*WEEK_KEY)
    watermark = overall(
        warehouse.raw(TABLE).read().filter(all_not_null(*WEEK_KEY)), F.max(week)
    )
    predicate = all_not_null(*WEEK_KEY) & coalesce(week > watermark, lit(True))
    if home_only:
        predicate &= col("province") == settings.province
    return _append_download(warehouse, download, predicate, settings)


def merge_revisions(
    warehouse: Warehouse,
    download: DataFrame,
    settings: Settings = DEFAULTS,
    keep_unkeyed: bool = False,
) -> LoadReport:
    """Upsert a download into the raw table, keeping one row per measurement and deleting no keys.

    The first merge scans the whole table to drop superseded versions and, unless `keep_unkeyed` is
    set, quarantine rows with an incomplete key. After that cleanup, only the download's weeks are
    rewritten. `merge_action` records what the last rewrite did to a row; a download that changes no
    viral load is a no-op. Changed rows are published with the table for streaming consumers.
    """
    feed.validate_headers(download)
    table = warehouse.raw(TABLE)
    lines, get_fetched_count = observe_row_count(feed.measurements(download))
    audit_columns = {
        "id": generate_ids(table, _line_sequence_number(download)),
        "ingested_at": timestamp_literal(settings.now),
    }
    incoming = conform_to_schema(
        _deduplicate_lines(lines).withColumns(audit_columns), table.schema
    )

    is_clean = keep_unkeyed and table.notes.get("clean_version") == table.version
    needs_full_rewrite = not (table.notes.get("merged") or is_clean)
    weeks = (
        None
        if needs_full_rewrite
        else table.periods_of(_filter_non_null_keys(feed.measurements(download)))
    )
    existing = table.read(weeks)
    null_key_rows = existing.filter(~all_not_null(*MEASUREMENT_KEY))
    merged, build_change_feed = _prepare_upsert(table, existing, incoming)
    quarantine_tasks = [lambda: quarantine_malformed_lines(warehouse, download)]
    if keep_unkeyed:
        merged = merged.withColumn(
            REMOVED, col(REMOVED) & all_not_null(*MEASUREMENT_KEY)
        )
    else:
        quarantine_tasks.append(
            lambda: write_rejects(warehouse, TABLE, null_key_rows, "id")
        )
    rejected_counts = run_concurrently(warehouse.spark, quarantine_tasks)

    is_retained = ~col(REMOVED)
    metadata = {
        "merged": table.notes.get("merged") or not keep_unkeyed,
        # Include existing ids so that the id of a removed row is never reused.
        "last_id": greatest(F.max(when(is_retained, col("id"))), lit(last_id(table))),
        "inserted": count_if(is_retained & (col("merge_action") == "inserted")),
        "updated": count_if(is_retained & (col("merge_action") == "updated")),
    }
    write_metrics = table.replace(
        merged,
        metadata,
        only_if=lambda metrics: needs_full_rewrite
        or metrics["inserted"] + metrics["updated"] > 0,
        periods=weeks,
        changes=build_change_feed,
    )
    return LoadReport(
        TABLE,
        records_fetched=get_fetched_count(),
        records_inserted=write_metrics["inserted"],
        records_updated=write_metrics["updated"],
        records_rejected=sum(rejected_counts),
    )


def diff_downloads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the measurements inserted, updated or deleted between two downloads."""

    def extract_viral_loads(download: DataFrame) -> DataFrame:
        lines = feed.measurements(download).select(
            *MEASUREMENT_KEY, "line_id", "viral_load_avg"
        )
        return _deduplicate_lines(lines)

    return (
        compare_snapshots(
            extract_viral_loads(old),
            extract_viral_loads(new),
            MEASUREMENT_KEY,
            ["viral_load_avg"],
        )
        .filter(col("change") != SAME)
        .select(
            *MEASUREMENT_KEY,
            "change",
            col("old.viral_load_avg").alias("old_load"),
            col("new.viral_load_avg").alias("new_load"),
        )
    )


def quarantine_malformed_lines(warehouse: Warehouse, lines: DataFrame) -> int:
    """Write lines that cannot be parsed into the feed's fields to the rejects table."""
    malformed = feed.get_malformed_lines(lines)
    return write_rejects(
        warehouse, "wastewater_feed", malformed, "fetched_at", "line_id"
    )


def _append_download(
    warehouse: Warehouse, download: DataFrame, predicate: Column, settings: Settings
) -> LoadReport:
    feed.validate_headers(download)
    lines, get_fetched_count = observe_row_count(feed.measurements(download))
    table = warehouse.raw(TABLE)
    sequence_number = _line_sequence_number(download)
    rejected_count = quarantine_malformed_lines(warehouse, download)
    inserted_count = append_raw(
        table, lines.filter(predicate), settings.now, sequence_number
    )
    return LoadReport(
        TABLE,
        records_fetched=get_fetched_count(),
        records_inserted=inserted_count,
        records_rejected=rejected_count,
    )


def _line_sequence_number(download: DataFrame) -> Column:
    """Return id offsets in line order, so the last duplicate of a key is its latest version."""
    return col("line_id") - overall(download, F.min("line_id"))


def _filter_non_null_keys(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null(*MEASUREMENT_KEY))


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return latest_per_key(_filter_non_null_keys(lines), MEASUREMENT_KEY, ["line_id"])


def _resolve_merge_actions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Select the row to retain and the merge action per key; `taken` holds the full upsert row."""
    change = col("change")
    old = col("old")
    new = col("new")
    is_upsert = change.isin(INSERT, UPDATE)
    # An update must not look older than the row it replaces, even if the clock was set back.
    upsert_row = new.withField(
        "ingested_at", greatest(new.ingested_at, old.ingested_at)
    )
    return compare_snapshots(
        existing, incoming, MEASUREMENT_KEY, VIRAL_LOAD_COLUMNS
    ).select(
        *MEASUREMENT_KEY,
        *(
            when(is_upsert, upsert_row[column]).otherwise(old[column]).alias(column)
            for column in LOAD_ORDER
        ),
        display_name(change, _ACTIONS).alias("merge_action"),
        when(change == UPDATE, old.id).alias("replaced_id"),
        when(is_upsert, upsert_row).alias("taken"),
    )


def _prepare_upsert(
    table: Table, existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the union of existing and upserted rows, and a callback that builds the change feed.

    All but one row per key are marked as removed.
    """
    version_key = (*MEASUREMENT_KEY, *LOAD_ORDER)
    current = latest_per_key(
        _filter_non_null_keys(existing).select(*version_key, *VIRAL_LOAD_COLUMNS),
        MEASUREMENT_KEY,
        LOAD_ORDER,
    )
    merge_actions = materialize(_resolve_merge_actions(current, incoming))
    combined = existing.unionByName(
        merge_actions.filter(all_not_null("taken")).select("taken.*")
    )
    ids_are_unique = has_unique_ids(combined)

    def build_change_feed(written: DataFrame) -> DataFrame:
        old, new = existing, get_remaining_rows(written)
        if ids_are_unique:
            # Skip unchanged rows, which would only match themselves.
            old = get_removed_rows(written).select(*existing.columns)
            new = _filter_non_null_keys(new).filter(
                col("merge_action").isin("inserted", "updated")
            )
        return get_changed_rows(old, new, col("replaced_id"))

    return (
        mark_removed_rows(
            combined,
            merge_actions.drop("taken"),
            version_key,
            table.period,
            ids_are_unique,
        ),
        build_change_feed,
    )
