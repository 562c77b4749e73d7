"""Append readings from fetched pages to the raw readings table.

Each reading records its source page. A load skips pages it has already ingested readings from, as
well as readings inserted by other loads. Loads can therefore be rerun or combined without creating
duplicates, and pages with no readings are retried, so they load once their hospitals are listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fluvane.functions.dates import timestamp_literal
from fluvane.functions.documents import to_json_object
from fluvane.functions.logic import all_not_null
from fluvane.operators.newest import overall
from fluvane.plans.emergency.marts import WAIT_COLUMNS
from fluvane.plans.loading import (
    LoadReport,
    append_raw,
    observe_row_count,
    write_rejects,
)
from fluvane.plans.scraping import pages as parsing
from fluvane.session import materialize, run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Table, Warehouse

TABLE = "ed_wait_times"

_SOURCE_FIELDS = (
    "hospital_name",
    *WAIT_COLUMNS,
    "source_updated",
    "patients_total",
    "patients_waiting",
    "found_in",
)


def load_coded_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    hospitals: DataFrame,
    settings: Settings = DEFAULTS,
) -> LoadReport:
    """Load networks whose pages show each wait time after the hospital code."""
    return _load_pages(warehouse, pages, hospitals, "coded", parsing.readings, settings)


def load_networks(
    warehouse: Warehouse,
    pages: DataFrame,
    hospitals: DataFrame,
    settings: Settings = DEFAULTS,
    layout: str | None = None,
) -> LoadReport:
    """Load networks that use `layout` (default: all). JSON may include unlisted hospitals."""

    def to_resolved_readings(parsed: DataFrame) -> DataFrame:
        return parsing.resolve_hospitals(
            parsing.deduplicate_readings_by_name(parsed), hospitals
        )

    return _load_pages(
        warehouse, pages, hospitals, layout, to_resolved_readings, settings
    )


def _load_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    hospitals: DataFrame,
    layout: str | None,
    to_readings: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> LoadReport:
    """Parse pages once, then write the readings, rejected pages and per-network counts."""
    table = warehouse.raw(TABLE)
    source_prefix = f"{layout or 'multi_network'}_ed_"
    existing = _find_existing_readings(table, pages)
    if existing is not None:
        same_source_readings = existing.filter(
            col("source_file").startswith(source_prefix)
        )
        pages = pages.join(same_source_readings, "page_id", "left_anti")
    parsed = parsing.parse_pages(pages, hospitals, layout)
    if not warehouse.dry_run:
        parsed = materialize(parsed)

    readings, get_fetched_count = observe_row_count(to_readings(parsed))
    if existing is not None:
        readings = readings.join(existing, ["page_id", "hospital_name"], "left_anti")
    # IDs are assigned in this order, so the duplicate from the later page gets the higher ID.
    readings = readings.repartition("hospital_name", "scraped_at").sortWithinPartitions(
        "page_id", "hospital_name", "hospital_code"
    )
    lineage = {
        "source_file": lit(f"{source_prefix}{settings.now:%Y%m%d_%H%M%S}"),
        "raw_json": to_json_object(struct(*_SOURCE_FIELDS)),
    }
    rejected_pages = parsed.filter(col("outcome") != parsing.GOOD).drop(
        "readings", "page_updated"
    )
    outcomes = parsing.outcomes_by_network(parsed).withColumn(
        "loaded_at", timestamp_literal(settings.now)
    )
    inserted_count, rejected_count, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: append_raw(table, readings.withColumns(lineage), settings.now),
            lambda: write_rejects(warehouse, "wait_pages", rejected_pages, "page_id"),
            lambda: warehouse.table("ops", "network_loads").append(outcomes),
        ],
    )
    return LoadReport(
        TABLE,
        records_fetched=get_fetched_count(),
        records_inserted=inserted_count,
        records_rejected=rejected_count,
    )


def _find_existing_readings(table: Table, pages: DataFrame) -> DataFrame | None:
    """Return stored readings that may come from these pages, or None (the usual case)."""
    if not table.exists:
        return None
    # `scraped_at` is the source page's fetch time, so the scan can skip older rows.
    could_match = col("scraped_at") >= overall(pages, F.min("fetched_at"))
    existing = table.read().filter(all_not_null("page_id") & could_match)
    return (
        None
        if existing.isEmpty()
        else existing.select("page_id", "hospital_name", "source_file")
    )
