"""Cleaned staging tables. Each is fully overwritten, so reruns do not create duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from fluvane.functions.dates import timestamp_literal
from fluvane.functions.logic import all_not_null, is_true
from fluvane.functions.text import contains_any
from fluvane.operators.newest import latest_per_key
from fluvane.plans.archive.loads import CHILDCARE_KEYWORDS, is_school_or_daycare
from fluvane.plans.loading import write_rejects
from fluvane.schemas import LOAD_ORDER
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Table, Warehouse

# Labels that health units use for age groups under 20.
PEDIATRIC_AGE_GROUPS = ("0-4", "5-11", "12-19", "<20", "Under 20")

_SCHOOL_CASE_REQUIRED_COLUMNS = ("reported_date", "school_name")
_OUTBREAK_REQUIRED_COLUMNS = ("outbreak_id", "date_outbreak_began")


def clean_school_cases(cases: DataFrame) -> DataFrame:
    """Drop reports missing a date or school, fill null counts with 0 and add school type flags."""
    school_type = col("school_type")
    return (
        cases.filter(all_not_null(*_SCHOOL_CASE_REQUIRED_COLUMNS))
        .select(
            col("id").alias("raw_id"),
            "reported_date",
            "school_board",
            "school_name",
            "school_id",
            "municipality",
            "school_type",
            "confirmed_cases",
            "cumulative_cases",
            contains_any(school_type, ["elementary"]).alias("is_elementary"),
            contains_any(school_type, ["secondary"]).alias("is_secondary"),
            contains_any(school_type, CHILDCARE_KEYWORDS).alias("is_childcare"),
        )
        .fillna(0, ["confirmed_cases", "cumulative_cases"])
    )


def clean_outbreaks(outbreaks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop outbreaks missing an ID or start date; add duration to date and a home-region flag."""
    end_date = coalesce("date_outbreak_declared_over", lit(settings.today))
    return outbreaks.filter(all_not_null(*_OUTBREAK_REQUIRED_COLUMNS)).select(
        col("id").alias("raw_id"),
        "outbreak_id",
        "date_outbreak_began",
        "date_outbreak_declared_over",
        "outbreak_status",
        datediff(end_date, "date_outbreak_began").cast("bigint").alias("duration_days"),
        "institution_name",
        "institution_city",
        "institution_type",
        coalesce("total_cases", lit(0)).alias("total_cases"),
        "phu_id",
        "phu_name",
        _is_home_unit(settings).alias("is_home_region"),
    )


def pediatric_cases(
    cases_by_age: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum daily pediatric cases by age group and health unit, with cumulative and 7-day totals.

    Reports are deduplicated to the latest per key, so corrections replace earlier counts.
    Days without cases have no row and count as zero.
    """
    group_cols = ("reported_date", "age_group", "phu_id")
    reports = cases_by_age.filter(
        all_not_null(*group_cols) & col("age_group").isin(*PEDIATRIC_AGE_GROUPS)
    ).select(
        *group_cols,
        "gender",
        *LOAD_ORDER,
        "case_count",
        _is_home_unit(settings).alias("at_home"),
    )
    date_window = Window.partitionBy("age_group", "phu_id").orderBy(
        unix_date("reported_date")
    )
    rolling_7d_total = F.sum("daily_cases").over(date_window.rangeBetween(-6, 0))
    return (
        latest_per_key(reports, [*group_cols, "gender"], LOAD_ORDER)
        .groupBy(*group_cols)
        .agg(
            coalesce(F.sum("case_count"), lit(0)).alias("daily_cases"),
            bool_or("at_home").alias("is_home_region"),
        )
        .select(
            *group_cols,
            "daily_cases",
            F.sum("daily_cases").over(date_window).alias("cumulative_cases"),
            "is_home_region",
            (rolling_7d_total / 7).alias("cases_7d_avg"),
            rolling_7d_total.alias("cases_7d_total"),
        )
    )


def stage_school_cases(warehouse: Warehouse, settings: Settings = DEFAULTS) -> Table:
    """Build `staging.school_cases_clean`, quarantining reports missing a date or school."""
    cases = warehouse.raw("school_cases").read()
    rejected_df = cases.filter(~all_not_null(*_SCHOOL_CASE_REQUIRED_COLUMNS))
    return _write_staging_table(
        warehouse,
        "school_cases_clean",
        clean_school_cases(cases),
        settings,
        rejected_df,
    )


def stage_school_outbreaks(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> Table:
    """Build `staging.school_outbreaks_clean`, quarantining rows missing an ID or start date."""
    outbreaks = warehouse.raw("outbreaks").read()
    school_outbreaks = outbreaks.filter(is_school_or_daycare(col("institution_type")))
    cleaned_df = clean_outbreaks(school_outbreaks, settings)
    rejected_df = school_outbreaks.filter(~all_not_null(*_OUTBREAK_REQUIRED_COLUMNS))
    return _write_staging_table(
        warehouse, "school_outbreaks_clean", cleaned_df, settings, rejected_df
    )


def stage_pediatric_cases(warehouse: Warehouse, settings: Settings = DEFAULTS) -> Table:
    """Build `staging.pediatric_cases`."""
    cleaned_df = pediatric_cases(warehouse.raw("cases_by_age").read(), settings)
    return _write_staging_table(warehouse, "pediatric_cases", cleaned_df, settings)


def _is_home_unit(settings: Settings) -> Column:
    matches_id = is_true(col("phu_id").isin(*settings.unit_ids))
    return matches_id | contains_any(col("phu_name"), settings.unit_names)


def _write_staging_table(
    warehouse: Warehouse,
    table_name: str,
    cleaned_df: DataFrame,
    settings: Settings,
    rejected_df: DataFrame | None = None,
) -> Table:
    table = warehouse.table("staging", table_name)
    output_df = cleaned_df.select(
        (monotonically_increasing_id() + 1).alias("id"),
        timestamp_literal(settings.now).alias("processed_at"),
        "*",
    )
    jobs = [lambda: table.replace(output_df)]
    if rejected_df is not None:
        jobs.append(lambda: write_rejects(warehouse, table_name, rejected_df, "id"))
    run_concurrently(warehouse.spark, jobs)
    return table
