"""Wastewater jobs exposed as queries over a data directory. Writes go to a working copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fluvane.functions.dates import timestamp_literal
from fluvane.plans.wastewater import coverage, files, loads, marts, refresh
from fluvane.schemas import LOAD_ORDER, MEASUREMENT_KEY
from fluvane.sources.feed import LOADED
from fluvane.sources.tables import read_table
from fluvane.sources.warehouse import Warehouse

_MEASUREMENT = (
    "location",
    "site",
    "city",
    "province",
    "country",
    "epi_year",
    "epi_week",
    "week_start",
    "virus_code",
    "virus_name",
    *marts.VIRAL_LOAD_COLUMNS,
    "population_coverage",
)


def stg_wastewater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging model of recent measurements for the configured province."""
    return marts.staging(_read_raw_table(spark, data_dir))


def fct_wastewater_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured province's measurements by site, virus and week."""
    return marts.build_weekly_fact(_read_raw_table(spark, data_dir))


def current_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site count, viral load statistics and load band per virus for the latest week."""
    return marts.current_week(_read_raw_table(spark, data_dir))


def viral_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in mean viral load per virus."""
    return marts.viral_trends(_read_raw_table(spark, data_dir))


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's change in viral load since its previous measurement."""
    return marts.site_trends(_read_raw_table(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the autumn season by week and virus, listing the reporting sites."""
    return marts.season_summary(_read_raw_table(spark, data_dir))


def season_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the autumn season by week, virus and site; use when site lists get too long."""
    return marts.build_season_sites(_read_raw_table(spark, data_dir))


def trend_chart_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot recent viral loads for the trend chart: one row per week, one column per virus."""
    return marts.build_trend_chart(_read_raw_table(spark, data_dir))


def wastewater_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site has measured each virus in at least 95% of weeks."""
    return coverage.completeness(_read_raw_table(spark, data_dir))


def wastewater_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of active sites reporting each week. Low coverage distorts the mean."""
    return coverage.site_coverage(_read_raw_table(spark, data_dir))


def wastewater_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the earliest and latest downloads."""
    lines = _read_feed(spark, data_dir)
    return loads.diff_downloads(
        loads.get_earliest_download(lines), loads.get_latest_download(lines)
    )


def ingest_wastewater_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest download into a new raw table, and return the table."""
    warehouse = Warehouse.working_copy(spark)
    loads.load_first(
        warehouse, loads.get_earliest_download(_read_feed(spark, data_dir))
    )
    raw_df = warehouse.raw(loads.TABLE).read()
    return raw_df.select("line_id", "id", "source_file", *_MEASUREMENT, "raw_json")


def ingest_wastewater_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new weeks of the latest download, and return the appended rows."""
    warehouse = Warehouse.working_copy(spark, data_dir, loads.TABLE)
    loads.load_new_weeks(
        warehouse, loads.get_latest_download(_read_feed(spark, data_dir))
    )
    return warehouse.raw(loads.TABLE).read_written().select("line_id", *_MEASUREMENT)


def ingest_feed_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files, mapping columns by header name, and return each line's outcome."""
    warehouse = Warehouse.working_copy(spark)
    files.load_files(warehouse, _read_feed(spark, data_dir))
    line_columns = ("line_id", "file_name", "outcome")
    loaded_df = warehouse.raw(loads.TABLE).read().withColumn("outcome", lit(LOADED))
    rejected_df = files.rejected_lines(warehouse).read().select(*line_columns)
    return loaded_df.select(*line_columns, *_MEASUREMENT).unionByName(
        rejected_df, allowMissingColumns=True
    )


def upsert_wastewater_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest download into the stored table, and return each key's merge action."""
    warehouse = Warehouse.working_copy(spark, data_dir, loads.TABLE)
    loads.merge_revisions(
        warehouse, loads.get_latest_download(_read_feed(spark, data_dir))
    )
    merged_df = warehouse.raw(loads.TABLE).read()
    return merged_df.select(
        *MEASUREMENT_KEY, *marts.VIRAL_LOAD_COLUMNS, col("merge_action").alias("action")
    )


def refresh_weekly_mart_incremental(
    spark: SparkSession, data_dir: str, first_built_at: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Build the weekly mart as of `first_built_at`, refresh it, and flag the refreshed rows."""
    warehouse = Warehouse.working_copy(spark)
    cutoff = timestamp_literal(first_built_at)
    columns = (*MEASUREMENT_KEY, *LOAD_ORDER, "province", "viral_load_avg")
    for in_batch in (col("ingested_at") < cutoff, col("ingested_at") >= cutoff):
        warehouse.raw(loads.TABLE).append(
            _read_raw_table(spark, data_dir).filter(in_batch).select(*columns)
        )
        refresh.refresh_weekly_mart(warehouse)
    return (
        refresh.get_weekly_mart(warehouse)
        .read()
        .withColumn("refreshed", col("last_ingested_at") >= cutoff)
        .drop("last_ingested_at")
    )


def _read_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, loads.TABLE)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wastewater_feed")
