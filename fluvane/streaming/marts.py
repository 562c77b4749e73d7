"""Wastewater marts maintained from the raw table's change feed, always matching a full rebuild.

Each change becomes signed deltas: +1 for the new row and -1 for the old row. The fact table keeps
rows with a nonzero net count, so changes may arrive in any order and in batches of any size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from fluvane.functions.dates import timestamp_literal
from fluvane.operators.changes import DELETE, INSERT, UPDATE, to_signed_deltas
from fluvane.operators.shapes import conform_to_schema
from fluvane.plans.wastewater import loads, marts
from fluvane.schemas import WEEK_KEY
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings, utc_now
from fluvane.sources import periods
from fluvane.sources.warehouse import CommitMetadata, Table, Warehouse
from fluvane.streaming.refresh import StreamingRefresh, is_batch_pending, merge_batch
from fluvane.streaming.wastewater import TARGET_LAG

_FACT_SCHEMA = """
    id bigint, epi_year int, epi_week int, week_start date, virus_code string, virus_name string,
    location string, site string, city string, province string, viral_load_avg double,
    viral_load_min double, viral_load_max double, population_coverage double,
    ingested_at timestamp_ntz, copies bigint"""
_TRENDS_SCHEMA = """
    epi_year int, epi_week int, virus_name string, fact_rows bigint, sites_reporting bigint,
    avg_viral_load double, prev_week_avg double, week_over_week_pct double, exact_mean double"""


def get_fact_table(warehouse: Warehouse) -> Table:
    """Open the configured province's fact table. `copies` is 1, or -1 for an out-of-order delete."""
    return warehouse.table(
        "live", "mart_wastewater_weekly", _FACT_SCHEMA, periods.epi_week
    )


def get_refresh_history_table(warehouse: Warehouse) -> Table:
    """Open the table that logs each refresh's timestamp and insert, update and delete counts."""
    return warehouse.table("ops", "mart_refreshes")


def following_marts(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    target_lag: timedelta = TARGET_LAG,
    **options: object,
) -> StreamingRefresh:
    """Maintain the weekly fact and viral trends tables. `options` are passed to Spark's file source.

    Only the weeks affected by a batch are read from the fact table and reaggregated.
    """
    fact_table = get_fact_table(warehouse)
    history_table = get_refresh_history_table(warehouse)
    trends_table = warehouse.table("live", "mart_viral_trends", _TRENDS_SCHEMA)

    def process_batch(changes_df: DataFrame, metadata: CommitMetadata) -> None:
        deltas_df = conform_to_schema(
            to_signed_deltas(changes_df).filter(col("province") == settings.province),
            _FACT_SCHEMA,
        )
        tasks = [lambda: fact_table.periods_of(deltas_df)]
        if is_batch_pending(fact_table, metadata):
            tasks.append(
                lambda: merge_batch(
                    fact_table, deltas_df, ["id"], _compute_net_rows, metadata
                )
            )
        if is_batch_pending(history_table, metadata):
            tasks.append(
                lambda: history_table.append(
                    _count_changes(changes_df, metadata), metadata
                )
            )
        weeks, *_ = run_concurrently(warehouse.spark, tasks)
        if weeks:
            trends_table.replace(
                _recompute_trends(
                    trends_table.read(), fact_table.read(weeks), weeks, settings
                ),
                metadata,
            )

    return StreamingRefresh(
        warehouse.raw(loads.TABLE).stream_changes(**options),
        trends_table,
        process_batch,
        target_lag,
    )


def _compute_net_rows(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy(*rows.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return totals_df.filter(col("copies") != 0)


def _recompute_trends(
    trends_df: DataFrame, facts_df: DataFrame, weeks: list[int], settings: Settings
) -> DataFrame:
    """Return the trends with the given weeks' means recomputed from their fact rows."""
    counts = count("*").alias("fact_rows"), count_distinct("location").alias(
        "sites_reporting"
    )
    means_df = marts.compute_weekly_means(
        marts.staging(facts_df.filter("copies > 0"), settings), *counts
    )
    unchanged_df = trends_df.filter(~periods.epi_week().isin(weeks)).select(
        *WEEK_KEY,
        "virus_name",
        "fact_rows",
        "sites_reporting",
        col("exact_mean").alias("mean_load"),
    )
    combined_df = means_df.unionByName(unchanged_df).withColumn(
        "exact_mean", col("mean_load")
    )
    return conform_to_schema(marts.compute_week_over_week(combined_df), _TRENDS_SCHEMA)


def _count_changes(changes_df: DataFrame, metadata: CommitMetadata) -> DataFrame:
    return changes_df.agg(
        lit(metadata["batch_id"]).cast("bigint").alias("batch_id"),
        timestamp_literal(utc_now()).alias("refreshed_at"),
        *(
            count_if(col("change") == op).alias(f"{op}s")
            for op in (INSERT, UPDATE, DELETE)
        ),
    )
