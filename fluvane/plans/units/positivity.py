"""Influenza test positivity: trends, activity levels, alerts and growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    exp,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from fluvane.functions.bands import SURGE_POSITIVITY, activity_tier
from fluvane.functions.dates import truncate_to_month, sunday_of
from fluvane.functions.logic import all_not_null, is_true
from fluvane.functions.numbers import remove_float_noise, percent
from fluvane.operators.logistic import fit_logistic_trend, sigmoid
from fluvane.plans.units.reports import daily_reports
from fluvane.settings import DEFAULTS, Settings

MOVING_AVG_REPORTS = 7

_TEST_COLUMNS = ("total_tests", "positive_tests", "positivity")


def trends(metrics: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return daily positivity per unit name, with a moving average over the last seven reports."""
    return daily_reports(metrics, *_TEST_COLUMNS, unit="phu_name").select(
        "phu_name",
        "report_date",
        col("total_tests").alias("test_volume"),
        col("positive_tests").alias("case_count"),
        col("positivity").alias("positivity_rate"),
        _moving_average("phu_name").alias("moving_avg_7d"),
        col("phu_name").contains(settings.region).alias("is_home_region"),
    )


def activity_tiers(metrics: DataFrame) -> DataFrame:
    """Compute test counts, positivity and activity tier per unit and week."""
    return (
        daily_reports(metrics, *_TEST_COLUMNS)
        .filter(all_not_null("positivity"))
        .groupBy("phu_id", sunday_of(col("report_date")).alias("week_start"))
        .agg(
            F.sum("total_tests").alias("tests"),
            F.sum("positive_tests").alias("positives"),
        )
        .withColumn("positivity", percent(col("positives"), col("tests")))
        .withColumn("tier", activity_tier(col("positivity")))
    )


def with_alerts(reports: DataFrame) -> DataFrame:
    """Add `moving_avg_7d`, `on_alert` and `is_new` (the start of an alert) to daily reports."""
    was_on_alert = lag("on_alert", default=False).over(_unit_date_window("phu_id"))
    return (
        reports.withColumn("moving_avg_7d", _moving_average("phu_id"))
        .withColumn(
            "on_alert",
            is_true(remove_float_noise(col("moving_avg_7d")) > SURGE_POSITIVITY),
        )
        .withColumn("is_new", col("on_alert") & ~was_on_alert)
    )


def alert_episodes(metrics: DataFrame) -> DataFrame:
    """Summarise each unit's consecutive reports with a moving average above the surge threshold."""
    unit_window = _unit_date_window("phu_id")
    return (
        with_alerts(daily_reports(metrics, "positivity"))
        .withColumns(
            {
                "started_on": F.max(when(col("is_new"), col("report_date"))).over(
                    unit_window
                ),
                "is_last": lead("report_date").over(unit_window).isNull(),
            }
        )
        .filter("on_alert")
        .groupBy("phu_id", "started_on")
        .agg(
            F.max("report_date").alias("ended_on"),
            count("*").alias("alert_days"),
            F.max("moving_avg_7d").alias("peak_avg"),
            bool_or("is_last").alias("ongoing"),
        )
    )


def fit_monthly_growth(metrics: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood logistic trend to the test results of each unit and month.

    Each month's daily points (at most 31) are collected into an array and fitted within one row.
    """
    report_date = col("report_date")
    tests = col("total_tests")
    positives = col("positive_tests")
    point = struct(
        (dayofmonth(report_date) - 1).alias("t"),
        tests.alias("trials"),
        positives.alias("successes"),
    )
    fit = col("fit")
    return (
        daily_reports(metrics, "total_tests", "positive_tests")
        .filter((tests > 0) & (positives <= tests))
        .groupBy("phu_id", truncate_to_month(report_date).alias("month_start"))
        .agg(
            count("*").alias("days"),
            count_if((positives > 0) & (positives < tests)).alias("mixed_days"),
            sort_array(collect_list(point)).alias("points"),
        )
        .filter(col("mixed_days") >= 2)
        .withColumn("fit", fit_logistic_trend(col("points")))
        .select(
            "phu_id",
            "month_start",
            "days",
            (100 * sigmoid(fit.intercept)).alias("start_positivity"),
            exp(7 * fit.slope).alias("weekly_odds_ratio"),
        )
    )


def _unit_date_window(unit_col: str) -> WindowSpec:
    return Window.partitionBy(unit_col).orderBy("report_date")


def _moving_average(unit_col: str) -> Column:
    return avg("positivity").over(
        _unit_date_window(unit_col).rowsBetween(1 - MOVING_AVG_REPORTS, 0)
    )
