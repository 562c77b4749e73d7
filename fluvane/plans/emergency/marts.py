"""Marts built from the stored wait time readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc_nulls_last, sort_array, struct

from fluvane.functions.bands import wait_label, wait_severity
from fluvane.functions.dates import timestamp_literal, minutes_between
from fluvane.functions.logic import all_not_null
from fluvane.functions.text import replace_first
from fluvane.operators.newest import first_per_key, latest_per_key, rows_at_max
from fluvane.schemas import LOAD_ORDER
from fluvane.settings import DEFAULTS, Settings

WAIT_COLUMNS = ("wait_hours", "wait_minutes", "wait_total_minutes")
READING_ORDER = ("scraped_at", *LOAD_ORDER)
HISTORY_WINDOW = timedelta(hours=24)


def with_severity(readings: DataFrame) -> DataFrame:
    """Add the `wait_severity` column to the readings."""
    return readings.withColumn(
        "wait_severity", wait_severity(col("wait_total_minutes"))
    )


def staging(raw_df: DataFrame) -> DataFrame:
    """Add severity and drop the source file and payload. Data quality tests run on this model."""
    return with_severity(raw_df.drop("source_file", "raw_json"))


def wait_history(raw_df: DataFrame) -> DataFrame:
    """Return the reporting columns and severity for all readings."""
    return with_severity(
        raw_df.select(
            "id",
            "scraped_at",
            "source_updated",
            "hospital_name",
            "region",
            *WAIT_COLUMNS,
        )
    )


def latest_readings(raw_df: DataFrame) -> DataFrame:
    """Return the readings at the table's latest scrape timestamp, with severity."""
    readings = raw_df.select(
        "id", "hospital_name", *WAIT_COLUMNS, "source_updated", "scraped_at"
    )
    return with_severity(rows_at_max(readings, "scraped_at"))


def sort_by_longest_wait(readings: DataFrame) -> DataFrame:
    """Sort readings for the status board by descending wait time, nulls last."""
    return readings.orderBy(desc_nulls_last("wait_total_minutes"), "id")


def current_status(raw_df: DataFrame) -> DataFrame:
    """Return the latest scrape, longest wait first. Hospitals missing from it are excluded."""
    return sort_by_longest_wait(latest_readings(raw_df))


def latest_per_hospital(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each hospital's latest reading and its age, even if it predates the latest scrape."""
    output_cols = (
        "hospital_code",
        "hospital_name",
        "network",
        "scraped_at",
        "wait_total_minutes",
    )
    readings = raw_df.filter(all_not_null("hospital_code")).select(
        *output_cols, *LOAD_ORDER
    )
    latest_df = latest_per_key(readings, ["hospital_code"], READING_ORDER).select(
        *output_cols
    )
    age_minutes = minutes_between(col("scraped_at"), timestamp_literal(settings.now))
    return with_severity(latest_df).withColumn("age_minutes", age_minutes)


def recent_readings(
    raw_df: DataFrame, columns: Sequence[str], now: datetime
) -> DataFrame:
    """Deduplicate the last 24 hours by hospital name and timestamp, keeping the lowest ID."""
    key_cols = ("hospital_name", "scraped_at")
    is_recent = col("scraped_at") >= timestamp_literal(now - HISTORY_WINDOW)
    recent_df = raw_df.filter(all_not_null("hospital_name") & is_recent).select(
        *key_cols, *columns, "id"
    )
    return first_per_key(recent_df, key_cols, ["id"]).drop("id")


def history_series(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a 24-hour chart series per hospital, with one point per distinct timestamp."""
    points = sort_array(collect_list(struct("scraped_at", "wait_total_minutes")))
    return (
        recent_readings(raw_df, ["wait_total_minutes"], settings.now)
        .groupBy("hospital_name")
        .agg(
            _chart_label(col("hospital_name"), settings).alias("label"),
            points.alias("points"),
            wait_label(F.max("wait_total_minutes")).alias("peak_label"),
        )
    )


def _chart_label(name: Column, settings: Settings) -> Column:
    for long_form, short_form in ((" Hospital", ""), *settings.abbreviations):
        name = replace_first(name, long_form, short_form)
    return name
