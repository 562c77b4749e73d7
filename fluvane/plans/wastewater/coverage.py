"""Completeness and coverage of the wastewater time series, by site and by week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from fluvane.functions.dates import sunday_of
from fluvane.functions.logic import all_not_null
from fluvane.functions.numbers import integer_divide
from fluvane.operators.newest import overall
from fluvane.operators.presence import count_distinct_periods

# Epoch for week numbering.
_REFERENCE_SUNDAY = date(1970, 1, 4)


def completeness(raw: DataFrame, target: float = 0.95) -> DataFrame:
    """Compute the fraction of expected weeks with a viral load, per site and virus.

    Expected weeks run from the series' first week to the latest week across all series.
    """
    measured_weeks = _measured_weeks(raw, "location", "virus_code")
    week_number = integer_divide(datediff("week", lit(_REFERENCE_SUNDAY)), 7)
    first_week_number = col("first")
    return (
        count_distinct_periods(measured_weeks, ["location", "virus_code"], week_number)
        .select(
            "location",
            "virus_code",
            date_add(lit(_REFERENCE_SUNDAY), (7 * first_week_number).cast("int")).alias(
                "first_week"
            ),
            col("present").alias("weeks_present"),
            (overall(measured_weeks, F.max(week_number)) - first_week_number + 1).alias(
                "weeks_expected"
            ),
        )
        .withColumn("completeness", col("weeks_present") / col("weeks_expected"))
        .withColumn("meets_target", col("completeness") >= target)
    )


def site_coverage(raw: DataFrame) -> DataFrame:
    """Count open and reporting sites per province and week.

    A site is open from its first week through its last. Open sites are a running total of
    openings minus closings, which avoids generating a row per site and missing week.
    """
    province_window = Window.partitionBy("province").orderBy("week")
    days_to_next = coalesce(
        datediff(lead("week").over(province_window), "week"), lit(7)
    )

    def zero_if_gap_week(count_col: str) -> Column:
        return when(col("days_on") == 0, col(count_col)).otherwise(0)

    return (
        _weekly_site_changes(raw)
        .withColumns(
            {
                "staying_open": F.sum(col("opening") - col("closing")).over(
                    province_window
                ),
                "this_and_silent_weeks": sequence(lit(0), days_to_next - 7, lit(7)),
            }
        )
        .withColumn("days_on", explode("this_and_silent_weeks"))
        .select(
            "province",
            date_add("week", "days_on").alias("week_start"),
            (col("staying_open") + zero_if_gap_week("closing")).alias("sites_open"),
            zero_if_gap_week("reporting").alias("sites_reporting"),
        )
        .filter(col("sites_open") > 0)
        .withColumn("coverage", col("sites_reporting") / col("sites_open"))
    )


def _weekly_site_changes(raw: DataFrame) -> DataFrame:
    """Count the sites `reporting`, `opening` and `closing` per province and week.

    Each site's collected set is bounded by the number of calendar weeks, regardless of duplicates.
    """
    week = col("week")
    return (
        _measured_weeks(raw, "province", "location")
        .groupBy("province", "location")
        .agg(collect_set(week).alias("weeks"))
        .withColumns(
            {"first_week": array_min("weeks"), "last_week": array_max("weeks")}
        )
        .withColumn("week", explode("weeks"))
        .groupBy("province", week)
        .agg(
            count("*").alias("reporting"),
            count_if(week == col("first_week")).alias("opening"),
            count_if(week == col("last_week")).alias("closing"),
        )
    )


def _measured_weeks(raw: DataFrame, *keys: str) -> DataFrame:
    measurements = raw.filter(all_not_null(*keys, "week_start", "viral_load_avg"))
    return measurements.select(*keys, sunday_of(col("week_start")).alias("week"))
