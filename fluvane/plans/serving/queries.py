"""Serving jobs exposed as queries over a data directory. All writes go to a working copy."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, from_json, lit

from fluvane.functions.logic import all_not_null
from fluvane.operators.shapes import add_missing_columns, union_by_name
from fluvane.plans.emergency.marts import WAIT_COLUMNS
from fluvane.plans.serving import cards, exports, sync, waits, weekly
from fluvane.plans.wastewater.loads import get_latest_download
from fluvane.plans.wastewater.marts import staging
from fluvane.schemas import WEEK_KEY
from fluvane.settings import DEFAULTS
from fluvane.sources.tables import read_table, read_tables
from fluvane.sources.warehouse import Warehouse

# The label column and headline metric column of each serving table.
_HEADLINES = {
    "current_week": ("virus_name", "avg_viral_load"),
    "ed_current": ("hospital_name", "wait_total_minutes"),
    "viral_trends": ("virus_name", "week_over_week_pct"),
    "data_freshness": ("dataset", "total_records"),
}


def sync_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the four serving tables twice, and return each row's headline metric."""
    warehouse = Warehouse.working_copy(spark, data_dir, *sync.SOURCE_TABLES)
    for _ in range(2):
        sync.sync_tables(warehouse)
    return union_by_name(
        add_missing_columns(
            warehouse.table("serving", name).read(), {"epi_week": "int"}
        ).select(
            lit(name).alias("table_name"),
            col(label_column).alias("item"),
            "epi_week",
            col(metric_column).cast("double").alias("value"),
        )
        for name, (label_column, metric_column) in _HEADLINES.items()
    )


def sync_ed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the 24-hour history table as of 12 hours ago, then as of now, and return it."""
    warehouse = Warehouse.working_copy(spark, data_dir, "ed_wait_times")
    for synced_at in (DEFAULTS.now - timedelta(hours=12), DEFAULTS.now):
        sync.sync_history(warehouse, replace(DEFAULTS, now=synced_at))
    return sync.history_table(warehouse).read()


def export_ed_status_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current ED status as JSON, and return each hospital's payload."""
    export = exports.export_ed_status(
        Warehouse.working_copy(spark, data_dir, "ed_wait_times")
    )
    name = from_json("payload", "hospital_name string").hospital_name
    return export.read().select(name.alias("hospital_name"), "payload")


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and export the five serving tables, and return each JSON payload with its position."""
    warehouse = Warehouse.working_copy(spark, data_dir, *sync.SOURCE_TABLES)
    sync.sync_tables(warehouse)
    sync.sync_history(warehouse)
    return union_by_name(
        exports.read_in_file_order(export).select(
            lit(name).alias("table_name"), "position", "payload"
        )
        for name, export in exports.export_dashboard(warehouse).items()
    )


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the virus, hospital and freshness cards, formatted and ordered for the dashboard."""
    sources = read_tables(spark, data_dir, *sync.SOURCE_TABLES)
    return cards.cards(sync.build_serving_tables(*sources.values()))


def refresh_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly refresh, and return the rebuilt trends from the chart's first week onward."""
    warehouse = Warehouse.working_copy(spark, data_dir, "wastewater_surveillance")
    download = get_latest_download(read_table(spark, data_dir, "wastewater_feed"))
    weekly.refresh_dashboard(warehouse, download)

    join_keys = [*WEEK_KEY, "virus_name"]
    year = col("epi_year")
    season_year = DEFAULTS.season_year
    on_or_after_start = (year > season_year) | (
        col("epi_week") >= DEFAULTS.chart_first_week
    )
    in_chart_range = (
        all_not_null(*join_keys) & (year >= season_year) & on_or_after_start
    )
    measurements = staging(warehouse.raw("wastewater_surveillance").read()).filter(
        in_chart_range
    )
    site_counts = measurements.groupBy(*join_keys).agg(
        count_distinct("location").alias("sites_reporting")
    )
    mart = warehouse.table("surveillance", "viral_trends").read()
    serving_trends = warehouse.table("serving", "viral_trends").read()
    served_flags = serving_trends.select(*join_keys, lit(True).alias("served"))
    return (
        site_counts.join(mart, join_keys)
        .join(served_flags, join_keys, "left")
        .fillna(False, "served")
    )


def refresh_pages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ED refresh as of the latest fetch, and return the resulting serving rows."""
    warehouse = Warehouse.working_copy(spark, data_dir, "ed_wait_times")
    pages, hospitals = read_tables(spark, data_dir, "wait_pages", "hospitals").values()
    now = pages.agg(F.max("fetched_at")).first()[0] or DEFAULTS.now
    waits.refresh_waits(warehouse, pages, hospitals, replace(DEFAULTS, now=now))
    output_columns = ("hospital_name", "scraped_at", *WAIT_COLUMNS, "wait_severity")
    return union_by_name(
        warehouse.table("serving", name)
        .read()
        .select(lit(name).alias("table_name"), *output_columns)
        for name in ("ed_current", "ed_history")
    )
