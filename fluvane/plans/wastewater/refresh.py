"""Incremental refresh of the weekly viral load mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from fluvane.functions.logic import all_not_null
from fluvane.operators.changes import to_signed_deltas
from fluvane.plans.wastewater.loads import TABLE
from fluvane.plans.wastewater.signals import current_measurements
from fluvane.schemas import MEASUREMENT_KEY, WEEK_KEY
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources import periods
from fluvane.sources.warehouse import Table, Warehouse

_SCHEMA = """
    epi_year int, epi_week int, virus_code string, sites_reporting bigint, avg_viral_load double,
    max_viral_load double, last_ingested_at timestamp_ntz"""


def get_weekly_mart(warehouse: Warehouse) -> Table:
    """Return the mart that aggregates each measurement's latest version by week and virus."""
    return warehouse.table(
        "surveillance", "weekly_virus_loads", _SCHEMA, periods.epi_week
    )


def refresh_weekly_mart(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> list[int]:
    """Recompute and return the weeks whose raw data has changed since the last refresh.

    Changes are detected by raw table version, not by ingestion time. The version is stored in the
    mart's metadata and committed atomically with its rows, so an interrupted refresh has no effect.
    """
    mart = get_weekly_mart(warehouse)
    raw = warehouse.raw(TABLE)
    is_in_scope = (col("province") == settings.province) & all_not_null(
        *MEASUREMENT_KEY
    )
    changed_weeks = None
    if last_processed_version := mart.notes.get("raw_version"):
        changes_df = raw.read_changes(after=last_processed_version)
        changed_weeks = mart.periods_of(
            to_signed_deltas(changes_df).filter(is_in_scope)
        )
        if not changed_weeks:
            return []
    summary_df = _aggregate_weekly_loads(raw.read(changed_weeks).filter(is_in_scope))
    mart.replace(summary_df, {"raw_version": raw.version}, periods=changed_weeks)
    return changed_weeks or sorted(mart.periods)


def _aggregate_weekly_loads(raw_df: DataFrame) -> DataFrame:
    return (
        current_measurements(raw_df, "viral_load_avg")
        .groupBy(*WEEK_KEY, "virus_code")
        .agg(
            count("*").alias("sites_reporting"),
            avg("viral_load_avg").alias("avg_viral_load"),
            F.max("viral_load_avg").alias("max_viral_load"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
