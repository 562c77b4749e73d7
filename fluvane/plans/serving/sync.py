"""Publish marts to the `serving` layer. Each table is replaced atomically."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fluvane.functions.dates import timestamp_literal
from fluvane.functions.logic import all_not_null
from fluvane.operators.newest import latest_per_key
from fluvane.plans.emergency import marts as emergency
from fluvane.plans.operations.reports import data_freshness
from fluvane.plans.wastewater import marts as wastewater
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.periods import day_number
from fluvane.sources.warehouse import Table, Warehouse

SOURCE_TABLES = ("wastewater_surveillance", "ed_wait_times")

# These tables feed the dashboard's headline tiles, where stale data is preferable to no data.
_SKIP_SYNC_WHEN_EMPTY = ("current_week", "ed_current")

_HISTORY_SCHEMA = """
    hospital_name string, scraped_at timestamp_ntz, wait_hours int, wait_minutes int,
    wait_total_minutes int, wait_severity string, synced_at timestamp_ntz"""


def ed_status(readings: DataFrame) -> DataFrame:
    """Return the latest scrape, keeping the most recently loaded row per hospital name."""
    named_readings = emergency.latest_readings(readings).filter(
        all_not_null("hospital_name")
    )
    return latest_per_key(named_readings, ["hospital_name"], ["id"])


def filter_chart_trends(trends: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter trends to the weeks shown on the chart.

    Apply this after computing week-over-week changes so the first week retains its value.
    """
    in_season = col("epi_year") == settings.season_year
    in_chart_range = in_season & (col("epi_week") >= settings.chart_first_week)
    return trends.filter(all_not_null("virus_name") & in_chart_range)


def build_serving_tables(
    measurements: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the DataFrames for the four serving tables, keyed by table name."""
    return {
        "current_week": wastewater.current_week(measurements, settings).filter(
            all_not_null("virus_name")
        ),
        "ed_current": ed_status(readings),
        "viral_trends": filter_chart_trends(
            wastewater.viral_trends(measurements, settings), settings
        ),
        "data_freshness": data_freshness(
            dict(zip(SOURCE_TABLES, (measurements, readings)))
        ),
    }


def publish(
    warehouse: Warehouse, name: str, rows: DataFrame, settings: Settings = DEFAULTS
) -> int:
    """Overwrite a serving table with `rows` plus a `synced_at` column, and return the row count."""
    table = warehouse.table("serving", name)
    allow_empty = name not in _SKIP_SYNC_WHEN_EMPTY or not table.exists
    timestamped_rows = rows.withColumn("synced_at", timestamp_literal(settings.now))
    return table.replace(
        timestamped_rows, only_if=lambda metrics: allow_empty or metrics["rows"] > 0
    )["rows"]


def sync_tables(warehouse: Warehouse, settings: Settings = DEFAULTS) -> dict[str, int]:
    """Refresh the four serving tables, and return the number of rows written to each."""
    serving_tables = build_serving_tables(
        *(warehouse.raw(name).read() for name in SOURCE_TABLES), settings
    )
    jobs = (
        partial(publish, warehouse, name, rows, settings)
        for name, rows in serving_tables.items()
    )
    return dict(zip(serving_tables, run_concurrently(warehouse.spark, jobs)))


def history_table(warehouse: Warehouse) -> Table:
    """Return the serving table that holds the last 24 hours of readings."""
    return warehouse.table("serving", "ed_history", _HISTORY_SCHEMA)


def read_recent_readings(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read raw readings from the history window's first day onward, pruning older partitions."""
    start_date = (settings.now - emergency.HISTORY_WINDOW).date()
    return warehouse.raw("ed_wait_times").read_since(day_number(start_date))


def sync_history(warehouse: Warehouse, settings: Settings = DEFAULTS) -> int:
    """Run `merge_history` on the readings ingested at or before `settings.now`."""
    is_ingested = col("ingested_at") <= timestamp_literal(settings.now)
    readings = read_recent_readings(warehouse, settings).filter(is_ingested)
    return merge_history(warehouse, readings, settings)


def merge_history(
    warehouse: Warehouse, readings: DataFrame, settings: Settings = DEFAULTS
) -> int:
    """Drop expired readings from the history table, insert new ones, and return its row count.

    Published readings are never updated, even if a corrected version is loaded later.
    """
    history = history_table(warehouse)
    now = timestamp_literal(settings.now)
    cutoff = timestamp_literal(settings.now - emergency.HISTORY_WINDOW)
    retained = history.read().filter(col("scraped_at") >= cutoff)
    recent = emergency.recent_readings(readings, emergency.WAIT_COLUMNS, settings.now)
    new_readings = recent.join(retained, ["hospital_name", "scraped_at"], "left_anti")
    inserts = emergency.with_severity(new_readings).withColumn("synced_at", now)
    return history.replace(retained.unionByName(inserts))["rows"]
