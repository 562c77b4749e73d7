"""Query entry points that run the health unit report jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.units import positivity, pressure, reports
from fluvane.settings import DEFAULTS
from fluvane.sources.tables import read_table
from fluvane.sources.warehouse import Warehouse


def ingest_region_metrics(
    spark: SparkSession, data_dir: str, term: str = DEFAULTS.region
) -> DataFrame:
    """Snapshot the region twice and return its table; the second run overwrites the first."""
    warehouse = Warehouse.working_copy(spark)
    for _ in range(2):
        reports.snapshot_region(warehouse, _read_metrics(spark, data_dir), term)
    return warehouse.table(*reports.REGION_TABLE).read()


def positivity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's daily test positivity and its seven-report moving average."""
    return positivity.trends(_read_metrics(spark, data_dir))


def positivity_activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's weekly influenza activity tier."""
    return positivity.activity_tiers(_read_metrics(spark, data_dir))


def positivity_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a unit's moving average positivity exceeded the surge threshold."""
    return positivity.alert_episodes(_read_metrics(spark, data_dir))


def positivity_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth in the odds of a positive test per unit and month."""
    return positivity.fit_monthly_growth(_read_metrics(spark, data_dir))


def bed_occupancy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's monthly bed occupancy and the extra beds needed to lower it to 85%."""
    return pressure.bed_gap(_read_metrics(spark, data_dir))


def regional_pressure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positivity, occupancy, wait times and wastewater viral load per unit and week."""
    return pressure.pressure_board(
        _read_metrics(spark, data_dir),
        read_table(spark, data_dir, "ed_wait_times"),
        read_table(spark, data_dir, "hospitals"),
        read_table(spark, data_dir, "wastewater_surveillance"),
    )


def wastewater_ed_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate by how many weeks a city's wastewater influenza load leads its ED wait times."""
    return pressure.correlate_wastewater_with_waits(
        read_table(spark, data_dir, "wastewater_surveillance"),
        read_table(spark, data_dir, "ed_wait_times"),
        read_table(spark, data_dir, "hospitals"),
    )


def positivity_ed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in ED wait minutes per point of positivity, at a three-day lag."""
    return pressure.regress_wait_on_positivity(
        _read_metrics(spark, data_dir),
        read_table(spark, data_dir, "ed_wait_times"),
        read_table(spark, data_dir, "hospitals"),
    )


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_metrics")
