"""Streaming monitors for late loads and rising test positivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lit

from fluvane.functions.dates import timestamp_to_date
from fluvane.functions.logic import is_true
from fluvane.operators.newest import latest_per_key
from fluvane.operators.shapes import conform_to_schema, union_by_name
from fluvane.plans.quality.targets import READING_SLA_HOURS, WASTEWATER_SLA_HOURS
from fluvane.plans.units.positivity import MOVING_AVG_REPORTS, with_alerts
from fluvane.plans.units.reports import parse_reports
from fluvane.session import cached
from fluvane.sources import periods
from fluvane.sources.warehouse import CommitMetadata, Table, Warehouse
from fluvane.streaming.refresh import StreamingRefresh, merge_batch

TARGET_LAG = timedelta(hours=1)

_ARRIVALS_SCHEMA = """
    dataset string, load_date date, records bigint, late_records bigint, latest_data_date date,
    latest_ingestion timestamp_ntz"""
_REPORTS_SCHEMA = "phu_id string, report_date date, positivity double, record_id bigint"
_ALERTS_SCHEMA = "phu_id string, report_date date, moving_avg_7d double"


def arrivals(
    warehouse: Warehouse,
    measurements: DataFrame,
    readings: DataFrame,
    target_lag: timedelta = TARGET_LAG,
) -> StreamingRefresh:
    """Count ingested rows and freshness SLA breaches per dataset and load date."""
    table = warehouse.table("live", "load_freshness", _ARRIVALS_SCHEMA)
    week_end = date_add("week_start", 7).cast("timestamp_ntz")
    deadlines_df = _compute_arrival_deadlines(
        measurements,
        "WASTEWATER_SURVEILLANCE",
        "week_start",
        week_end,
        WASTEWATER_SLA_HOURS,
    ).unionByName(
        _compute_arrival_deadlines(
            readings,
            "ED_WAIT_TIMES",
            "scraped_at",
            col("scraped_at"),
            READING_SLA_HOURS,
        )
    )
    daily_df = deadlines_df.groupBy(
        "dataset", timestamp_to_date("ingested_at").alias("load_date")
    ).agg(
        count("*").alias("records"),
        count_if(col("ingested_at") > col("due_at")).alias("late_records"),
        F.max("data_date").alias("latest_data_date"),
        F.max("ingested_at").alias("latest_ingestion"),
    )
    return StreamingRefresh(daily_df, table, table.replace, target_lag, "complete")


def positivity_alerts(
    warehouse: Warehouse, metrics: DataFrame, target_lag: timedelta = TARGET_LAG
) -> StreamingRefresh:
    """Track the days on which a unit's moving average positivity rose above the surge threshold.

    A late or corrected report changes subsequent averages, so each unit's alerts are recomputed
    from its earliest changed date. Upserting reports is idempotent.
    """
    alerts_table = warehouse.table(
        "live", "positivity_alerts", _ALERTS_SCHEMA, periods.report_month
    )
    reports_table = warehouse.table(
        "live", "daily_positivity", _REPORTS_SCHEMA, periods.report_month
    )
    merge_key = ("phu_id", "report_date")

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, merge_key, ["record_id"])

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        merge_batch(reports_table, batch_df, merge_key, deduplicate)
        with cached(
            batch_df.groupBy("phu_id").agg(F.min("report_date").alias("since"))
        ) as changed_df:
            if months := reports_table.periods_of(
                changed_df.withColumnRenamed("since", "report_date")
            ):
                _refresh_alerts(
                    alerts_table, reports_table, changed_df, months[0], metadata
                )

    return StreamingRefresh(
        conform_to_schema(parse_reports(metrics), _REPORTS_SCHEMA),
        alerts_table,
        process_batch,
        target_lag,
    )


def _refresh_alerts(
    alerts_table: Table,
    reports_table: Table,
    changed_df: DataFrame,
    first_month: int,
    metadata: CommitMetadata,
) -> None:
    """Recompute each changed unit's alerts from its `since` date, in or after `first_month`."""
    is_affected = col("report_date") >= col("since")
    recomputed_df = with_alerts(
        _read_lookback_reports(reports_table, changed_df, first_month)
    ).filter(is_affected & col("is_new"))
    months = [month for month in alerts_table.periods if month >= first_month]
    unchanged_df = (
        alerts_table.read(months)
        .join(changed_df, "phu_id", "left")
        .filter(~is_true(is_affected))
    )
    combined_df = union_by_name(
        conform_to_schema(df, _ALERTS_SCHEMA) for df in (unchanged_df, recomputed_df)
    )
    alerts_table.replace(combined_df, metadata, periods=months)


def _read_lookback_reports(
    reports_table: Table, changed_df: DataFrame, first_month: int
) -> DataFrame:
    """Read the changed units' reports, looking back a full moving average window before `since`.

    The monthly partition before the first changed one almost always covers the lookback. Older
    partitions are read only for units with too few reports in it.
    """
    prior_months = sorted(
        month for month in reports_table.periods if month < first_month
    )
    recent_df = reports_table.read_since(max(prior_months, default=first_month)).join(
        changed_df, "phu_id"
    )
    short_lookback_df = (
        recent_df.groupBy("phu_id", "since")
        .agg(count_if(col("report_date") < col("since")).alias("known"))
        .filter(col("known") < MOVING_AVG_REPORTS)
        .drop("known")
    )
    if len(prior_months) < 2 or short_lookback_df.isEmpty():
        return recent_df
    return recent_df.unionByName(
        reports_table.read(prior_months[:-1]).join(short_lookback_df, "phu_id")
    )


def _compute_arrival_deadlines(
    df: DataFrame, dataset: str, date_col: str, complete_at: Column, sla_hours: int
) -> DataFrame:
    return df.select(
        lit(dataset).alias("dataset"),
        "ingested_at",
        timestamp_to_date(date_col).alias("data_date"),
        (complete_at + lit(timedelta(hours=sla_hours))).alias("due_at"),
    )
