"""Streaming tables of emergency department wait times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lead, lit

from fluvane.functions.dates import (
    timestamp_literal,
    minutes_between,
    time_bucket_index,
)
from fluvane.functions.logic import all_not_null
from fluvane.operators.newest import latest_per_key, overall
from fluvane.operators.shapes import conform_to_schema
from fluvane.plans.emergency.marts import HISTORY_WINDOW, READING_ORDER, with_severity
from fluvane.plans.quality.targets import READING_SLA_HOURS
from fluvane.schemas import LOAD_ORDER
from fluvane.sources import periods
from fluvane.sources.warehouse import CommitMetadata, Warehouse
from fluvane.streaming.refresh import StreamingRefresh, merge_batch

TARGET_LAG = timedelta(minutes=30)

_WAIT_SCHEMA = "wait_total_minutes int, wait_severity string"
_SEVERITY_SCHEMA = f"""
    hospital_code string, scraped_at timestamp_ntz, id bigint, hospital_name string, {_WAIT_SCHEMA},
    ingested_at timestamp_ntz"""
_RECENT_SCHEMA = f"hospital_name string, scraped_at timestamp_ntz, {_WAIT_SCHEMA}"
_CURRENT_WAITS_SCHEMA = f"""
    hospital_code string, {_RECENT_SCHEMA}, ingested_at timestamp_ntz, id bigint, readings_seen bigint"""
_SESSIONS_SCHEMA = "hospital_code string, first_at timestamp_ntz, last_at timestamp_ntz"
_OUTAGES_SCHEMA = """
    hospital_code string, silent_from timestamp_ntz, resumed_at timestamp_ntz,
    silent_minutes bigint"""


def banded_history(
    warehouse: Warehouse, readings: DataFrame, target_lag: timedelta = TARGET_LAG
) -> StreamingRefresh:
    """Upsert the latest version of each reading, with its severity band, into the history table."""
    table = warehouse.table(
        "live", "ed_wait_history", _SEVERITY_SCHEMA, periods.scrape_day
    )
    stream_df = with_severity(readings.filter(all_not_null("hospital_code")))
    merge_key = ("scraped_at", "hospital_code")

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, merge_key, LOAD_ORDER)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        merge_batch(table, batch_df, merge_key, deduplicate, metadata)

    return StreamingRefresh(
        conform_to_schema(stream_df, _SEVERITY_SCHEMA), table, process_batch, target_lag
    )


def rolling_history(
    warehouse: Warehouse, readings: DataFrame, target_lag: timedelta = TARGET_LAG
) -> StreamingRefresh:
    """Maintain the distinct readings in the 24 hours up to the latest event time seen so far."""
    table = warehouse.table("live", "ed_history_24h", _RECENT_SCHEMA)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        high_water_mark = lit(table.notes.get("seen_until")).cast("timestamp_ntz")
        (max_scraped_at,) = batch_df.agg(
            greatest(F.max("scraped_at"), high_water_mark)
        ).first()
        if max_scraped_at is not None:
            window_start = timestamp_literal(max_scraped_at - HISTORY_WINDOW)
            should_retain = all_not_null("hospital_name") & (
                col("scraped_at") >= window_start
            )
            history_df = (
                batch_df.unionByName(table.read()).filter(should_retain).distinct()
            )
            table.replace(history_df, {**metadata, "seen_until": str(max_scraped_at)})

    return StreamingRefresh(
        conform_to_schema(with_severity(readings), _RECENT_SCHEMA),
        table,
        process_batch,
        target_lag,
    )


def current_board(
    warehouse: Warehouse, readings: DataFrame, target_lag: timedelta = TARGET_LAG
) -> StreamingRefresh:
    """Maintain each hospital's latest known wait. Late data never overwrites a newer reading."""
    table = warehouse.table("live", "ed_current", _CURRENT_WAITS_SCHEMA)
    valid_df = with_severity(
        readings.filter(all_not_null("hospital_code", "wait_total_minutes"))
    )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        if not batch_df.isEmpty():
            combined_df = batch_df.unionByName(table.read())
            reading_count = F.sum("readings_seen")
            latest_df = latest_per_key(
                combined_df,
                ["hospital_code"],
                READING_ORDER,
                readings_seen=reading_count,
            )
            table.replace(latest_df, metadata)

    stream_df = conform_to_schema(
        valid_df.withColumn("readings_seen", lit(1)), _CURRENT_WAITS_SCHEMA
    )
    return StreamingRefresh(stream_df, table, process_batch, target_lag)


def outages(
    warehouse: Warehouse, readings: DataFrame, target_lag: timedelta = TARGET_LAG
) -> StreamingRefresh:
    """Track each hospital's past and ongoing reporting gaps that exceed the freshness SLA.

    The state holds sessions of continuous reporting rather than individual readings, so a hospital
    has one more state row than completed outages. Late readings extend or merge sessions, and
    reprocessing a batch is idempotent.
    """
    table = warehouse.table("live", "ed_outages", _OUTAGES_SCHEMA)
    sessions_table = warehouse.table("live", "ed_reporting_spells", _SESSIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        sessions_table.replace(
            _sessionize_spans(
                _aggregate_bucket_spans(batch_df).unionByName(sessions_table.read())
            )
        )
        table.replace(_find_outages(sessions_table.read()), metadata)

    stream_df = readings.filter(all_not_null("hospital_code")).select(
        "hospital_code", "scraped_at"
    )
    return StreamingRefresh(stream_df, table, process_batch, target_lag)


def _is_outage(start: Column, end: Column) -> Column:
    return end > start + lit(timedelta(hours=READING_SLA_HOURS))


def _aggregate_bucket_spans(readings: DataFrame) -> DataFrame:
    """Reduce each SLA-length bucket to its first and last timestamps, as no outage fits in one."""
    return (
        readings.groupBy(
            "hospital_code", time_bucket_index(col("scraped_at"), READING_SLA_HOURS)
        )
        .agg(
            F.min("scraped_at").alias("first_at"), F.max("scraped_at").alias("last_at")
        )
        .select("hospital_code", "first_at", "last_at")
    )


def _sessionize_spans(spans_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("hospital_code").orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "follows_silence", _is_outage(max_prev_end, col("first_at"))
        )
        .withColumn("spell", count_if("follows_silence").over(window))
        .groupBy("hospital_code", "spell")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .drop("spell")
    )


def _find_outages(sessions_df: DataFrame) -> DataFrame:
    start = col("silent_from")
    end = coalesce("resumed_at", overall(sessions_df, F.max("last_at")))
    next_start = lead("first_at").over(
        Window.partitionBy("hospital_code").orderBy("first_at")
    )
    return (
        sessions_df.select(
            "hospital_code",
            col("last_at").alias("silent_from"),
            next_start.alias("resumed_at"),
        )
        .filter(_is_outage(start, end))
        .withColumn("silent_minutes", minutes_between(start, end))
    )
