"""School case and outbreak marts, built directly from the raw tables without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    try_divide,
)

from fluvane.functions.dates import monday_of
from fluvane.functions.logic import all_not_null


def school_case_fact(cases: DataFrame) -> DataFrame:
    """Return all case reports without the lineage columns."""
    return cases.select(
        "reported_date",
        "school_board",
        "school_name",
        "school_id",
        "municipality",
        "confirmed_cases",
        "cumulative_cases",
        "ingested_at",
    )


def infection_trends(cases: DataFrame) -> DataFrame:
    """Compute daily cases per municipality, with a rolling mean and sum over seven report dates."""
    rolling_window = (
        Window.partitionBy("municipality").orderBy("reported_date").rowsBetween(-6, 0)
    )
    return (
        cases.filter(all_not_null("reported_date"))
        .groupBy("reported_date", "municipality")
        .agg(
            count_distinct("school_name").alias("schools_with_cases"),
            F.sum("confirmed_cases").alias("daily_cases"),
        )
        .withColumns(
            {
                "cases_7d_avg": avg("daily_cases").over(rolling_window),
                "cases_7d_total": F.sum("daily_cases").over(rolling_window),
            }
        )
    )


def cases_by_board(cases: DataFrame) -> DataFrame:
    """Aggregate school count, total cases and report date range per board, most cases first."""
    return (
        cases.filter(all_not_null("school_board"))
        .groupBy("school_board")
        .agg(
            count_distinct("school_name").alias("total_schools"),
            F.sum("confirmed_cases").alias("total_cases"),
            F.max("reported_date").alias("latest_report_date"),
            F.min("reported_date").alias("earliest_report_date"),
        )
        .orderBy(desc_nulls_last("total_cases"), "school_board")
    )


def weekly_summary(cases: DataFrame) -> DataFrame:
    """Aggregate cases and affected locations per Monday-to-Sunday week, newest week first."""
    return (
        cases.filter(all_not_null("reported_date"))
        .groupBy(monday_of(col("reported_date")).alias("week_start"))
        .agg(
            count_distinct("school_name").alias("schools_affected"),
            count_distinct("school_board").alias("boards_affected"),
            count_distinct("municipality").alias("municipalities_affected"),
            F.sum("confirmed_cases").alias("total_cases"),
            avg("confirmed_cases").alias("avg_cases_per_report"),
        )
        .orderBy(desc("week_start"))
    )


def top_municipalities(cases: DataFrame, top: int = 50) -> DataFrame:
    """Return the `top` municipalities by total cases."""
    total_cases = col("total_cases")
    cases_per_school = try_divide(
        total_cases.cast("decimal(20,0)"), col("schools_affected")
    )
    return (
        cases.filter(all_not_null("municipality"))
        .groupBy("municipality")
        .agg(
            count_distinct("school_name").alias("schools_affected"),
            F.sum("confirmed_cases").alias("total_cases"),
        )
        .filter(total_cases > 0)
        .withColumn("avg_cases_per_school", F.round(cases_per_school, 2).cast("double"))
        .orderBy(total_cases.desc(), "municipality")
        .limit(top)
    )


def education_outbreaks(outbreaks: DataFrame) -> DataFrame:
    """Return outbreaks in the source's `Education` group, newest first."""
    return (
        outbreaks.filter(col("institution_type").contains("Education"))
        .select(
            "id",
            "outbreak_id",
            "institution_name",
            "institution_city",
            "institution_type",
            "date_outbreak_began",
            "date_outbreak_declared_over",
            "outbreak_status",
            "total_cases",
            "phu_name",
        )
        .orderBy(desc_nulls_last("date_outbreak_began"), "id")
    )


def outbreak_summary(outbreaks: DataFrame) -> DataFrame:
    """Aggregate outbreaks and cases by institution type and status, most outbreaks first."""
    return (
        outbreaks.groupBy("institution_type", "outbreak_status")
        .agg(
            count("*").alias("outbreak_count"),
            F.sum("total_cases").alias("total_cases"),
        )
        .orderBy(desc("outbreak_count"), "institution_type", "outbreak_status")
    )
