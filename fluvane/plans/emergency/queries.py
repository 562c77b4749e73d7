"""ED wait time queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.emergency import marts, migration, service
from fluvane.sources.tables import read_table
from fluvane.sources.warehouse import Warehouse


def stg_ed_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging model for wait time readings."""
    return marts.staging(_read_wait_times(spark, data_dir))


def ed_wait_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored reading with its severity band."""
    return marts.wait_history(_read_wait_times(spark, data_dir))


def ed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from the latest scrape, longest wait first."""
    return marts.current_status(_read_wait_times(spark, data_dir))


def ed_latest_per_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's latest reading and its age in minutes."""
    return marts.latest_per_hospital(_read_wait_times(spark, data_dir))


def ed_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled 24-hour series per hospital for the history chart."""
    return marts.history_series(_read_wait_times(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 80th percentile wait time per hospital and month."""
    return service.wait_percentiles(_read_wait_times(spark, data_dir))


def ed_scrape_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each hospital has a reading in at least 90% of the three-hour scrape slots."""
    hospitals = read_table(spark, data_dir, "hospitals")
    return service.scrape_uptime(_read_wait_times(spark, data_dir), hospitals)


def migrate_ed_multi_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill network and city in a working copy of the readings, and count rows by location."""
    return migration.migrate(Warehouse.working_copy(spark, data_dir, "ed_wait_times"))


def _read_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ed_wait_times")
