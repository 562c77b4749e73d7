"""Data quality checks for source freshness SLAs and column length limits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    inline,
    length,
    lit,
    struct,
)

from fluvane.functions.dates import timestamp_literal, seconds_between
from fluvane.functions.logic import all_not_null, is_true
from fluvane.operators.shapes import union_by_name
from fluvane.settings import DEFAULTS, Settings

# Maximum data age, measured from the end of the latest week or from the latest scrape.
WASTEWATER_SLA_HOURS = 7 * 24
READING_SLA_HOURS = 6

# Column widths, in characters, declared by downstream SQL databases.
COLUMN_WIDTHS = {
    "ed_wait_times": {
        "source_updated": 100,
        "hospital_code": 50,
        "hospital_name": 200,
        "region": 100,
    },
    "wastewater_surveillance": {"location": 200, "site": 200, "city": 200},
    "school_cases": {"school_board": 500, "school_name": 500, "municipality": 200},
    "ingestion_log": {"error_message": 4000, "api_url": 2000},
}


def check_freshness_slas(
    wastewater: DataFrame,
    readings: DataFrame,
    hospitals: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check each sampling site and listed hospital against its SLA. Missing data is a breach."""
    week_end = date_add(F.max("week_start"), 7).cast("timestamp_ntz")
    site_freshness = (
        wastewater.filter(all_not_null("location"))
        .groupBy(col("location").alias("source"))
        .agg(week_end.alias("latest_at"))
        .withColumns(
            {"dataset": lit("wastewater"), "limit_hours": lit(WASTEWATER_SLA_HOURS)}
        )
    )
    last_scrapes = readings.groupBy("hospital_code").agg(
        F.max("scraped_at").alias("latest_at")
    )
    ed_freshness = (
        hospitals.join(last_scrapes, "hospital_code", "left")
        .select(col("hospital_code").alias("source"), "latest_at")
        .withColumns({"dataset": lit("ed"), "limit_hours": lit(READING_SLA_HOURS)})
    )
    lag_hours = (
        seconds_between(col("latest_at"), timestamp_literal(settings.now)) / 3600
    )
    return site_freshness.unionByName(ed_freshness).select(
        "dataset",
        "source",
        "latest_at",
        lag_hours.alias("lag_hours"),
        "limit_hours",
        (~is_true(lag_hours <= col("limit_hours"))).alias("breached"),
    )


def profile_column_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the maximum length and over-limit row count for each column with a declared width."""

    def profile_table(table_name: str) -> DataFrame:
        column_stats = (
            struct(
                lit(table_name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(width).alias("width"),
                F.max(length(column)).alias("longest"),
                count_if(length(column) > width).alias("too_long"),
            )
            for column, width in COLUMN_WIDTHS[table_name].items()
        )
        return (
            tables[table_name]
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )

    return union_by_name(map(profile_table, tables))
