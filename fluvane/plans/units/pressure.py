"""Hospital capacity pressure and correlations between tests, wastewater and ED wait times.

Each source is aggregated to one row per location and period before joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    when,
)

from fluvane.functions import statistics
from fluvane.functions.bands import SAFE_OCCUPANCY, SURGE_POSITIVITY
from fluvane.functions.dates import timestamp_to_date, truncate_to_month, sunday_of
from fluvane.functions.logic import all_not_null, is_true
from fluvane.functions.numbers import remove_float_noise, percent, integer_divide
from fluvane.plans.emergency.service import waits_by_location
from fluvane.plans.units.reports import daily_reports, has_bed_counts
from fluvane.plans.wastewater.signals import weekly_city_influenza


def bed_gap(metrics: DataFrame) -> DataFrame:
    """Compute monthly occupancy per unit and the extra beds needed to reach safe occupancy."""
    occupied = F.sum("occupied_beds")
    staffed = F.sum("staffed_beds")
    days = count("*")
    # Use integer arithmetic so that a unit exactly at the threshold needs no extra beds.
    shortfall = greatest(100 * occupied - SAFE_OCCUPANCY * staffed, lit(0))
    capacity_per_bed = SAFE_OCCUPANCY * days
    return (
        daily_reports(metrics, "staffed_beds", "occupied_beds")
        .filter(has_bed_counts())
        .groupBy("phu_id", truncate_to_month(col("report_date")).alias("month_start"))
        .agg(
            days.alias("days"),
            percent(occupied, staffed).alias("occupancy_pct"),
            integer_divide(shortfall + capacity_per_bed - 1, capacity_per_bed).alias(
                "extra_beds"
            ),
        )
        .withColumn("over_target", col("extra_beds") > 0)
    )


def pressure_board(
    metrics: DataFrame, readings: DataFrame, hospitals: DataFrame, wastewater: DataFrame
) -> DataFrame:
    """Join all signals per unit and week.

    `surge_trigger` is true when both positivity and occupancy exceed their thresholds.
    """
    join_keys = ["phu_id", "week_start"]
    count_columns = ("total_tests", "positive_tests", "staffed_beds", "occupied_beds")
    weekly_rates = (
        daily_reports(metrics, *count_columns)
        .groupBy("phu_id", sunday_of(col("report_date")).alias("week_start"))
        .agg(
            _pooled_percent("positive_tests", "total_tests").alias("positivity"),
            _pooled_percent("occupied_beds", "staffed_beds").alias("occupancy_pct"),
        )
    )
    waits = waits_by_location(readings, hospitals, "phu_id", week_start=_scrape_week())
    unit_cities = (
        hospitals.filter(all_not_null("phu_id")).select("phu_id", "city").distinct()
    )
    flu_loads = (
        weekly_city_influenza(wastewater)
        .join(unit_cities, "city")
        .groupBy(*join_keys)
        .agg((F.sum("total_load") / F.sum("loads")).alias("flu_load"))
    )
    is_surge = (col("positivity") > SURGE_POSITIVITY) & (
        col("occupancy_pct") > SAFE_OCCUPANCY
    )
    return (
        weekly_rates.join(waits, join_keys, "left")
        .join(flu_loads, join_keys, "left")
        .withColumn("surge_trigger", is_true(is_surge))
    )


def correlate_wastewater_with_waits(
    wastewater: DataFrame,
    readings: DataFrame,
    hospitals: DataFrame,
    max_lag_weeks: int = 4,
    min_pairs: int = 4,
) -> DataFrame:
    """Cross-correlate influenza viral load with later wait times, per city and lag in weeks."""
    lag = col("lag_weeks")
    correlation = col("correlation")
    lagged_loads = (
        weekly_city_influenza(wastewater)
        .withColumn("lag_weeks", explode(sequence(lit(0), lit(max_lag_weeks))))
        .withColumn("week_start", date_add("week_start", 7 * lag))
    )
    waits = waits_by_location(readings, hospitals, "city", week_start=_scrape_week())
    mean_load = col("total_load") / col("loads")
    rank_window = Window.partitionBy("city").orderBy(
        remove_float_noise(correlation).desc_nulls_last(), lag
    )
    return (
        lagged_loads.join(waits, ["city", "week_start"])
        .groupBy("city", lag)
        .agg(
            count("*").alias("pairs"),
            statistics.correlation(mean_load, col("avg_wait")).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
        .withColumn(
            "is_best", (row_number().over(rank_window) == 1) & correlation.isNotNull()
        )
    )


def regress_wait_on_positivity(
    metrics: DataFrame,
    readings: DataFrame,
    hospitals: DataFrame,
    lag_days: int = 3,
    min_pairs: int = 7,
) -> DataFrame:
    """Fit a least-squares regression per unit of mean wait on positivity `lag_days` earlier."""
    test_date = date_sub(timestamp_to_date("scraped_at"), lag_days)
    waits = waits_by_location(readings, hospitals, "phu_id", report_date=test_date)
    x, y = col("positivity"), col("avg_wait")
    return (
        daily_reports(metrics, "positivity")
        .filter(x.isNotNull())
        .join(waits, ["phu_id", "report_date"])
        .groupBy("phu_id")
        .agg(
            count("*").alias("pairs"),
            statistics.slope(x, y).alias("slope"),
            statistics.intercept(x, y).alias("intercept"),
            F.pow(statistics.correlation(x, y), 2).alias("r_squared"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def _scrape_week() -> Column:
    return sunday_of(timestamp_to_date("scraped_at"))


def _pooled_percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of sums as a percentage, over days with a numerator and denominator > 0."""
    is_valid = all_not_null(numerator) & (col(denominator) > 0)
    return percent(
        F.sum(when(is_valid, col(numerator))), F.sum(when(is_valid, col(denominator)))
    )
