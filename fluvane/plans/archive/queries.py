"""Case report queries over a data directory. Jobs that write use a warehouse working copy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.archive import loads, marts, staging
from fluvane.plans.loading import LoadReport, run_with_logging
from fluvane.sources.tables import read_table, table_path
from fluvane.sources.warehouse import Warehouse

_LINEAGE = ("id", "ingested_at", "source_file", "raw_json")
_STAMPS = ("id", "processed_at")


def fct_school_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived school case reports."""
    return marts.school_case_fact(read_table(spark, data_dir, "school_cases"))


def school_infection_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily school cases per municipality, with rolling metrics over seven report dates."""
    return marts.infection_trends(read_table(spark, data_dir, "school_cases"))


def school_cases_by_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school count, total cases and report date range for each school board."""
    return marts.cases_by_board(read_table(spark, data_dir, "school_cases"))


def school_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of cases and affected schools, boards and municipalities."""
    return marts.weekly_summary(read_table(spark, data_dir, "school_cases"))


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 municipalities by total school cases."""
    return marts.top_municipalities(read_table(spark, data_dir, "school_cases"))


def education_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbreaks in educational institutions, newest first."""
    return marts.education_outbreaks(read_table(spark, data_dir, "outbreaks"))


def outbreak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbreak and case counts by institution type and status."""
    return marts.outbreak_summary(read_table(spark, data_dir, "outbreaks"))


def reprocess_school_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse student and staff cases from the raw JSON and flag mismatched stored totals."""
    return loads.recount_school_cases(read_table(spark, data_dir, "school_cases"))


def ingest_school_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the school case API responses into a new raw table, and return its records."""
    return _load_and_read(spark, data_dir, "school_cases", loads.load_school_cases)


def ingest_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the school and daycare outbreaks into a new raw table, and return its records."""
    return _load_and_read(spark, data_dir, "outbreaks", loads.load_outbreaks)


def stage_school_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the school case staging table."""
    warehouse = Warehouse.working_copy(spark, data_dir, "school_cases")
    return staging.stage_school_cases(warehouse).read().drop(*_STAMPS)


def stage_school_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the school and daycare outbreak staging table."""
    warehouse = Warehouse.working_copy(spark, data_dir, "outbreaks")
    return staging.stage_school_outbreaks(warehouse).read().drop(*_STAMPS)


def stage_pediatric_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily pediatric case staging table."""
    warehouse = Warehouse.working_copy(spark, data_dir, "cases_by_age")
    return staging.stage_pediatric_cases(warehouse).read().drop(*_STAMPS)


def _load_and_read(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    load: Callable[[Warehouse, DataFrame], LoadReport],
) -> DataFrame:
    warehouse = Warehouse.working_copy(spark)
    pages = read_table(spark, data_dir, "catalogue_pages")
    source = table_path(data_dir, "catalogue_pages")
    run_with_logging(
        warehouse, dataset, lambda: load(warehouse, pages), source
    ).raise_on_failure()
    raw_df = warehouse.raw(dataset).read()
    key_cols = ("page_id", "position")
    return raw_df.select(*key_cols, *raw_df.drop(*key_cols, *_LINEAGE).columns)
