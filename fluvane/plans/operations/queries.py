"""Warehouse-wide jobs exposed as queries over a data directory. Writes go to a working copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, count, lit

from fluvane.operators.shapes import union_by_name
from fluvane.plans.loading import LoadReport
from fluvane.plans.operations import build, ingestion, reports, upkeep
from fluvane.schemas import MEASUREMENT_KEY, NATURAL_KEYS
from fluvane.sources.tables import read_table, read_tables
from fluvane.sources.warehouse import Warehouse


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank this week's viruses by viral load and hospitals by current wait time."""
    return reports.status(
        read_table(spark, data_dir, "wastewater_surveillance"),
        read_table(spark, data_dir, "ed_wait_times"),
    )


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest data date, latest ingestion time and row count of each raw dataset."""
    return reports.data_freshness(read_tables(spark, data_dir, *reports.DATASETS))


def ingestion_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged loads with their record counts and errors, newest first."""
    return reports.run_history(read_table(spark, data_dir, "ingestion_log"))


def ingestion_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly load success rates and durations for each dataset."""
    return reports.run_health(read_table(spark, data_dir, "ingestion_log"))


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all marts and return their row counts."""
    return build.build_marts(
        Warehouse.working_copy(spark, data_dir, *build.SOURCE_TABLES)
    )


def deduplicate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the three raw tables that have a natural key and return the retained rows."""
    warehouse = Warehouse.working_copy(spark, data_dir, *NATURAL_KEYS)
    return union_by_name(
        result.survivors.select(
            lit(result.table_name).alias("table_name"),
            "id",
            "ingested_at",
            "copies_removed",
        )
        for result in upkeep.deduplicate_all(warehouse)
    )


def capture_raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, merge into and append to the wastewater table, then return its change feed."""
    table_name = "wastewater_surveillance"
    warehouse = Warehouse.working_copy(spark, data_dir, table_name)
    versions = upkeep.apply_wastewater_revisions(
        warehouse, read_table(spark, data_dir, "wastewater_feed")
    )
    before_image = col("before")
    return (
        warehouse.raw(table_name)
        .read_changes()
        .select(
            array_position(lit(versions), col("version"))
            .cast("int")
            .alias("commit_no"),
            "change",
            before_image.id.alias("stored_id"),
            "line_id",
            *(
                coalesce(key_col, before_image[key_col]).alias(key_col)
                for key_col in MEASUREMENT_KEY
            ),
            before_image.viral_load_avg.alias("old_load"),
            col("viral_load_avg").alias("new_load"),
        )
    )


def run_all_ingestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default loads twice, starting with no school cases, and summarize both runs."""
    preloaded_tables = ("outbreaks", "wastewater_surveillance", "ed_wait_times")
    warehouse = Warehouse.working_copy(spark, data_dir, *preloaded_tables)

    def summarize_load(run_no: int, report: LoadReport) -> DataFrame:
        raw_df = warehouse.raw(report.dataset).read()
        return raw_df.agg(
            lit(run_no).alias("run_no"),
            lit(report.dataset).alias("dataset"),
            lit(report.status).alias("status"),
            lit(report.records_inserted).cast("bigint").alias("records_inserted"),
            count("*").alias("rows_after"),
        )

    return union_by_name(
        summarize_load(run_no, report)
        for run_no in (1, 2)
        for report in ingestion.run_loads(warehouse, data_dir)
    )
