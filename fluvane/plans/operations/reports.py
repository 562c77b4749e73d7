"""Operational reports: current status, data freshness and ingestion history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from fluvane.functions.dates import timestamp_to_date, monday_of, seconds_between
from fluvane.functions.logic import all_not_null
from fluvane.operators.newest import latest_per_key
from fluvane.operators.ordering import with_row_number
from fluvane.operators.shapes import union_by_name
from fluvane.plans.emergency.marts import latest_readings
from fluvane.plans.loading import FAILED, SUCCESS
from fluvane.plans.wastewater.marts import current_week
from fluvane.settings import DEFAULTS, Settings

# Maps each raw dataset to its category and event date column.
DATASETS = {
    "school_cases": ("historical", "reported_date"),
    "outbreaks": ("historical", "date_outbreak_began"),
    "wastewater_surveillance": ("surveillance", "week_start"),
    "ed_wait_times": ("surveillance", "scraped_at"),
}


def status(
    wastewater_df: DataFrame, readings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank this week's viruses by viral load and the latest scrape's hospitals by wait time."""
    viruses_df = current_week(wastewater_df, settings).select(
        lit("respiratory").alias("section"),
        col("virus_name").alias("name"),
        col("avg_viral_load").alias("value"),
        format_string("%d sites", "sites_reporting").alias("detail"),
    )
    ed_waits_df = latest_readings(readings_df).select(
        lit("ed").alias("section"),
        col("hospital_name").alias("name"),
        col("wait_total_minutes").cast("double").alias("value"),
        col("wait_severity").alias("detail"),
        "id",
    )
    # Break ties by id so that many identical readings do not skew the sort onto one task.
    sort_order = (desc_nulls_last("value"), asc_nulls_last("name"), "id")
    combined_df = viruses_df.unionByName(ed_waits_df, allowMissingColumns=True)
    ranked_df = with_row_number(combined_df, "position", sort_order, within=["section"])
    return ranked_df.select("section", "position", "name", "value", "detail")


def data_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest data date, latest ingestion time and row count per dataset in `tables`."""
    summaries = (
        tables[name].agg(
            lit(name.upper()).alias("dataset"),
            lit(category).alias("category"),
            F.max(date_col).cast("date").alias("latest_data_date"),
            F.max("ingested_at").alias("latest_ingestion"),
            count("*").alias("total_records"),
        )
        for name, (category, date_col) in DATASETS.items()
        if name in tables
    )
    return union_by_name(summaries).orderBy("category", "dataset")


def run_history(run_log_df: DataFrame) -> DataFrame:
    """Return all run log entries, newest first."""
    return run_log_df.select(
        "id",
        "run_id",
        "dataset_name",
        "started_at",
        "completed_at",
        "records_fetched",
        "records_inserted",
        "status",
        "error_message",
    ).orderBy(desc_nulls_last("started_at"), "id")


def run_health(run_log_df: DataFrame) -> DataFrame:
    """Return success rate, duration and last error per dataset and week, counting each run once."""
    has_failed = col("status") == FAILED
    duration_seconds = seconds_between(col("started_at"), col("completed_at"))
    failure_order = when(has_failed, struct("started_at", "id"))
    entries_df = run_log_df.drop("api_url", "records_fetched")
    return (
        latest_per_key(entries_df, ["run_id", "dataset_name"], ["id"])
        .filter(all_not_null("started_at"))
        .groupBy(
            "dataset_name",
            monday_of(timestamp_to_date("started_at")).alias("week_start"),
        )
        .agg(
            count("*").alias("runs"),
            count_if(has_failed).alias("failed_runs"),
            (count_if(col("status") == SUCCESS) / count("*")).alias("success_rate"),
            coalesce(F.sum("records_inserted"), lit(0)).alias("records_inserted"),
            avg(duration_seconds).alias("avg_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
            max_by("error_message", failure_order).alias("last_error"),
        )
    )
