"""Data quality jobs exposed as queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fluvane.operators.shapes import union_by_name
from fluvane.plans.quality import quarantine, runs, suites, targets
from fluvane.sources.tables import read_table, read_tables
from fluvane.sources.warehouse import Warehouse

_STAGING_RESULTS = (
    "column_name",
    "test",
    "severity",
    "failures",
    "rows_tested",
    "status",
)


def check_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on the four raw tables."""
    tables = read_tables(spark, data_dir, *suites.TESTED_TABLES)
    test_suites = suites.raw_suites(tables, read_table(spark, data_dir, "hospitals"))
    return suites.run_suites(*test_suites).results.drop("severity", "rows_tested")


def check_staging_wastewater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on recent measurements for the configured province."""
    suite = suites.wastewater_suite(
        read_table(spark, data_dir, "wastewater_surveillance")
    )
    return suites.run_suites(suite).results.select(*_STAGING_RESULTS)


def check_staging_ed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on the wait time readings and their severity bands."""
    suite = suites.readings_suite(
        read_table(spark, data_dir, "ed_wait_times"),
        read_table(spark, data_dir, "hospitals"),
    )
    return suites.run_suites(suite).results.select(*_STAGING_RESULTS)


def run_all_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all raw, staging and mart data tests and return the results with an overall pass flag."""
    warehouse = Warehouse.working_copy(spark, data_dir, *suites.TESTED_TABLES)
    suites_by_layer = runs.build_models(
        warehouse, read_table(spark, data_dir, "hospitals")
    )
    results_df = runs.run_all_tests(warehouse, suites_by_layer).results
    return results_df.select("layer", "model", *_STAGING_RESULTS, "run_passed")


def staging_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the failing rows for each test on the two staging models."""
    measurements_df, readings_df, hospitals_df = read_tables(
        spark, data_dir, "wastewater_surveillance", "ed_wait_times", "hospitals"
    ).values()
    test_suites = suites.wastewater_suite(measurements_df), suites.readings_suite(
        readings_df, hospitals_df
    )
    return union_by_name(suite.failing_ids() for suite in test_suites)


def check_column_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns against their declared maximum lengths."""
    return targets.profile_column_lengths(
        read_tables(spark, data_dir, *targets.COLUMN_WIDTHS)
    )


def freshness_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every sampling site and hospital against its freshness SLA."""
    return targets.check_freshness_slas(
        read_table(spark, data_dir, "wastewater_surveillance"),
        read_table(spark, data_dir, "ed_wait_times"),
        read_table(spark, data_dir, "hospitals"),
    )


def quarantine_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid measurements and readings, and return their ids and violated rules."""
    warehouse = Warehouse.working_copy(spark, data_dir, *quarantine.TABLES)
    quarantine.quarantine(warehouse, read_table(spark, data_dir, "hospitals"))
    return union_by_name(
        quarantine.read_quarantined_rows(warehouse, name).select(
            lit(name).alias("table_name"), "id", "broken_rules"
        )
        for name in quarantine.TABLES
    )
