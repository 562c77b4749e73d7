"""Wastewater tables refreshed by streaming queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from fluvane.functions.logic import all_not_null
from fluvane.operators.newest import latest_per_key
from fluvane.operators.shapes import conform_to_schema
from fluvane.plans.wastewater import marts
from fluvane.plans.wastewater.loads import quarantine_malformed_lines
from fluvane.schemas import LOAD_ORDER, MEASUREMENT_KEY, WEEK_KEY
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources import feed, periods
from fluvane.sources.warehouse import CommitMetadata, Warehouse
from fluvane.streaming.refresh import StreamingRefresh, merge_batch

TARGET_LAG = timedelta(hours=1)

_MEASUREMENT_SCHEMA = """
    epi_year int, epi_week int, virus_code string, location string, virus_name string,
    week_start date, viral_load_avg double"""
_LANDED_SCHEMA = f"{_MEASUREMENT_SCHEMA}, fetched_at timestamp_ntz, line_id bigint"
_FACT_SCHEMA = f"""
    {_MEASUREMENT_SCHEMA}, ingested_at timestamp_ntz, id bigint, first_ingested_at timestamp_ntz,
    versions bigint"""
_TRENDS_SCHEMA = """
    epi_year int, epi_week int, virus_name string, avg_viral_load double, prev_week_avg double,
    week_over_week_pct double"""
_SITES_SCHEMA = """
    province string, epi_year int, epi_week int, virus_code string, measurements bigint,
    sites_reporting bigint"""

# A sketch of 2 ** 14 entries is exact up to that many sites, and within about 1% beyond.
_SKETCH_BITS = 14


def landed_measurements(
    warehouse: Warehouse,
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    target_lag: timedelta = TARGET_LAG,
) -> StreamingRefresh:
    """Maintain the configured province's latest measurements from a stream of feed lines."""
    table = warehouse.table(
        "live", "wastewater_measurements", _LANDED_SCHEMA, periods.epi_week
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, MEASUREMENT_KEY, ["fetched_at", "line_id"])

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        feed.validate_headers(batch_df)
        quarantine_malformed_lines(warehouse, batch_df)
        province_df = _filter_keyed_province_rows(feed.measurements(batch_df), settings)
        merge_batch(
            table,
            conform_to_schema(province_df, _LANDED_SCHEMA),
            MEASUREMENT_KEY,
            deduplicate,
            metadata,
        )

    return StreamingRefresh(lines, table, process_batch, target_lag)


def weekly_fact(
    warehouse: Warehouse,
    measurements: DataFrame,
    settings: Settings = DEFAULTS,
    target_lag: timedelta = TARGET_LAG,
) -> StreamingRefresh:
    """Maintain the latest version of each stored measurement, along with its version count."""
    table = warehouse.table(
        "live", "fct_wastewater_weekly", _FACT_SCHEMA, periods.epi_week
    )
    initial_version_columns = {
        "first_ingested_at": col("ingested_at"),
        "versions": lit(1),
    }
    stream_df = conform_to_schema(
        _filter_keyed_province_rows(measurements, settings).withColumns(
            initial_version_columns
        ),
        _FACT_SCHEMA,
    )

    def merge_versions(df: DataFrame) -> DataFrame:
        aggregates = {
            "first_ingested_at": F.min("first_ingested_at"),
            "versions": F.sum("versions"),
        }
        return latest_per_key(df, MEASUREMENT_KEY, LOAD_ORDER, **aggregates)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        merge_batch(table, batch_df, MEASUREMENT_KEY, merge_versions, metadata)

    return StreamingRefresh(stream_df, table, process_batch, target_lag)


def viral_trends(
    warehouse: Warehouse,
    measurements: DataFrame,
    settings: Settings = DEFAULTS,
    target_lag: timedelta = TARGET_LAG,
) -> StreamingRefresh:
    """Maintain week-over-week trends from running means; late data updates its week and the next."""
    table = warehouse.table("live", "viral_trends", _TRENDS_SCHEMA)
    recent_df = marts.staging(measurements, settings).filter(
        all_not_null("epi_week", "virus_name")
    )

    def process_batch(weekly_means_df: DataFrame, metadata: CommitMetadata) -> None:
        table.replace(marts.compute_week_over_week(weekly_means_df), metadata)

    return StreamingRefresh(
        marts.compute_weekly_means(recent_df),
        table,
        process_batch,
        target_lag,
        "complete",
    )


def sites_reporting(
    warehouse: Warehouse, measurements: DataFrame, target_lag: timedelta = TARGET_LAG
) -> StreamingRefresh:
    """Maintain measurement and distinct site counts per province, week and virus.

    Sites are counted with a theta sketch, which bounds the state size per group. The number of
    groups grows with the number of provinces, so each batch emits and writes only updated groups.
    """
    table = warehouse.table("live", "sites_reporting", _SITES_SCHEMA, periods.epi_week)
    group_keys = ("province", *WEEK_KEY, "virus_code")
    # Hash the location because the sketch ignores empty strings.
    site_hash = when(all_not_null("location"), xxhash64("location"))
    approx_site_count = theta_sketch_estimate(theta_sketch_agg(site_hash, _SKETCH_BITS))
    counts_df = (
        measurements.filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("measurements"), approx_site_count.alias("sites_reporting")
        )
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return latest_per_key(df, group_keys, ["measurements"])

    def process_batch(updates_df: DataFrame, metadata: CommitMetadata) -> None:
        merge_batch(table, updates_df, group_keys, get_latest_counts, metadata)

    return StreamingRefresh(counts_df, table, process_batch, target_lag, "update")


def _filter_keyed_province_rows(df: DataFrame, settings: Settings) -> DataFrame:
    return df.filter(
        (col("province") == settings.province) & all_not_null(*MEASUREMENT_KEY)
    )
