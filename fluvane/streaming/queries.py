"""Queries that run streaming jobs over all available input data in a scratch warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.operations.upkeep import apply_wastewater_revisions
from fluvane.sources.tables import read_table, stream_table
from fluvane.sources.warehouse import Warehouse
from fluvane.streaming import jobs, marts


def stream_wastewater_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as they arrive and return the latest value of each measurement."""
    return _run_streaming_job(spark, data_dir, "wastewater_ingest").drop("line_id")


def stream_wastewater_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly fact table with the latest version of each stored measurement."""
    return _run_streaming_job(spark, data_dir, "wastewater_fact").drop("id")


def stream_viral_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week viral trends, updated for late-arriving rows."""
    return _run_streaming_job(spark, data_dir, "viral_trends")


def stream_marts_follow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viral trends refreshed incrementally after a raw table cleanup, merge and load."""
    warehouse = Warehouse.working_copy(spark, data_dir, "wastewater_surveillance")
    marts.following_marts(warehouse).catch_up()
    apply_wastewater_revisions(
        warehouse, read_table(spark, data_dir, "wastewater_feed")
    )
    return marts.following_marts(warehouse).catch_up().drop("exact_mean")


def stream_sites_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running approximate count of reporting sites per virus and week."""
    return _run_streaming_job(spark, data_dir, "sites_reporting")


def stream_ed_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated history of wait time readings with their severity bands."""
    return _run_streaming_job(spark, data_dir, "ed_severity").drop("ingested_at")


def stream_ed_history_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct wait time readings from the last 24 hours."""
    return _run_streaming_job(spark, data_dir, "ed_history_24h")


def stream_ed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest wait time for each hospital."""
    return _run_streaming_job(spark, data_dir, "ed_current").drop("ingested_at", "id")


def stream_ed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital reporting gaps longer than six hours."""
    return _run_streaming_job(spark, data_dir, "ed_outages")


def stream_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of ingested and late records for each surveillance dataset."""
    return _run_streaming_job(spark, data_dir, "freshness_monitor")


def stream_positivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a unit's moving average positivity rose above 17%."""
    return _run_streaming_job(spark, data_dir, "positivity_alerts")


def _run_streaming_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    open_stream = partial(stream_table, spark, data_dir)
    return jobs.define(job, Warehouse.working_copy(spark), open_stream).catch_up()
