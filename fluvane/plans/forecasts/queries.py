"""Forecast queries over a data directory.

The trained models run as backtests with a recent cutoff, so their predictions can be compared
with actuals. To forecast future values, call the models directly with the current time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.forecasts import beds, features, surges, untracked, waits
from fluvane.settings import DEFAULTS
from fluvane.sources.tables import read_table, read_tables

_SCORED_DAYS = 10


def ed_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wait reading with its point-in-time wastewater and search interest features."""
    readings, hospitals, metrics = _read_inputs(spark, data_dir)
    wastewater = read_table(spark, data_dir, "wastewater_surveillance")
    return features.add_demand_features(readings, hospitals, wastewater, metrics)


def forecast_ed_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seasonal naive forecast of each hospital's waits for the next 48 hours."""
    return waits.forecast_seasonal_naive(
        read_table(spark, data_dir, "ed_wait_times"), DEFAULTS.now
    )


def forecast_ed_waits_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's forecast and actual waits for the last 48 hours."""
    cutoff = DEFAULTS.now - timedelta(hours=waits.HORIZON_HOURS)
    return waits.forecast_waits(*_read_inputs(spark, data_dir), cutoff)


def forecast_bed_demand_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's forecast and actual occupied beds for the last 14 days."""
    start_date = DEFAULTS.today - timedelta(days=beds.HORIZON_DAYS)
    return beds.forecast_beds(read_table(spark, data_dir, "unit_metrics"), start_date)


def predict_ed_surge_72h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each hospital's three-day-ahead critical wait probability for the last ten days."""
    start_date = DEFAULTS.today - timedelta(days=_SCORED_DAYS)
    return surges.predict_surges(*_read_inputs(spark, data_dir), start_date)


def estimate_untracked_ed_busyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wait at each hospital that has no live wait time data."""
    return untracked.estimate_untracked_waits(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        read_tables(
            spark, data_dir, "ed_wait_times", "hospitals", "unit_metrics"
        ).values()
    )
