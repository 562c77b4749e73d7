"""Wait time and scrape uptime metrics.

Readings are pre-aggregated by hospital and period before any join, so hospitals with
high-frequency updates do not cause data skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    percentile_approx,
    try_divide,
)

from fluvane.functions.bands import CRITICAL_WAIT
from fluvane.functions.dates import (
    timestamp_to_date,
    timestamp_literal,
    truncate_to_month,
    time_bucket_index,
)
from fluvane.functions.logic import all_not_null, is_true
from fluvane.operators.presence import count_distinct_periods
from fluvane.schemas import MAX_PLAUSIBLE_WAIT_MINUTES
from fluvane.settings import DEFAULTS, Settings

SCRAPE_INTERVAL_HOURS = 3
SLOTS_PER_DAY = 24 // SCRAPE_INTERVAL_HOURS

# A percentile's rank error is at most the number of readings divided by this value.
_PERCENTILE_ACCURACY = 1000


def slot_of_day(timestamp_col: str) -> Column:
    """Return the zero-based index of the timestamp's scrape slot within its day."""
    return floor(hour(timestamp_col) / SCRAPE_INTERVAL_HOURS).cast("int")


def filter_valid_readings(raw_df: DataFrame) -> DataFrame:
    """Keep readings with a hospital code and a wait that is neither negative nor a sentinel."""
    is_in_range = col("wait_total_minutes").between(0, MAX_PLAUSIBLE_WAIT_MINUTES)
    return raw_df.filter(all_not_null("hospital_code") & is_in_range)


def wait_totals(raw_df: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate valid wait times per hospital and period into totals that can be rolled up."""
    wait_minutes = col("wait_total_minutes")
    return (
        filter_valid_readings(raw_df)
        .groupBy("hospital_code", *periods)
        .agg(
            count("*").alias("readings"),
            F.sum(wait_minutes).alias("total_wait"),
            F.max(wait_minutes).alias("peak_wait"),
            count_if(wait_minutes > CRITICAL_WAIT).alias("critical_readings"),
        )
    )


def waits_by_location(
    raw_df: DataFrame, hospitals: DataFrame, location_col: str, **periods: Column
) -> DataFrame:
    """Compute `avg_wait` and `critical_share` per period and `location_col` from `hospitals`."""
    totals = wait_totals(raw_df, *(expr.alias(name) for name, expr in periods.items()))
    locations = hospitals.filter(all_not_null(location_col)).select(
        "hospital_code", location_col
    )
    return (
        totals.join(locations, "hospital_code")
        .groupBy(location_col, *periods)
        .agg(
            (F.sum("total_wait") / F.sum("readings")).alias("avg_wait"),
            (F.sum("critical_readings") / F.sum("readings")).alias("critical_share"),
        )
    )


def wait_percentiles(raw_df: DataFrame) -> DataFrame:
    """Estimate p50 and p80 wait times per hospital and month using a mergeable sketch."""
    percentiles = percentile_approx(
        "wait_total_minutes", [0.5, 0.8], _PERCENTILE_ACCURACY
    )
    return (
        filter_valid_readings(raw_df)
        .groupBy(
            "hospital_code",
            truncate_to_month(timestamp_to_date("scraped_at")).alias("month_start"),
        )
        .agg(
            count("*").alias("readings"),
            percentiles[0].alias("p50_minutes"),
            percentiles[1].alias("p80_minutes"),
        )
    )


def scrape_uptime(
    raw_df: DataFrame,
    hospitals: DataFrame,
    settings: Settings = DEFAULTS,
    target: float = 0.9,
) -> DataFrame:
    """Compute scrape uptime for each listed hospital and compare it with `target`.

    Uptime is the fraction of scrape slots with a non-null wait time, counted from the hospital's
    first such slot.
    """
    slot = time_bucket_index(col("scraped_at"), SCRAPE_INTERVAL_HOURS)
    last_slot = time_bucket_index(
        timestamp_literal(settings.now - timedelta.resolution), SCRAPE_INTERVAL_HOURS
    )
    has_wait = all_not_null("wait_total_minutes") & (
        col("scraped_at") < timestamp_literal(settings.now)
    )
    slot_counts = count_distinct_periods(
        raw_df.filter(has_wait), ["hospital_code"], slot
    ).select(
        "hospital_code",
        col("present").alias("slots_present"),
        (last_slot - col("first") + 1).alias("slots_expected"),
    )
    return (
        hospitals.select("hospital_code")
        .join(slot_counts, "hospital_code", "left")
        .fillna(0)
        .withColumn("uptime", try_divide("slots_present", "slots_expected"))
        .withColumn("meets_target", is_true(col("uptime") >= target))
    )
