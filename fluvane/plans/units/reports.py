"""Cleaned daily health unit reports, the input to the rest of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from fluvane.functions.dates import parse_iso_date
from fluvane.functions.logic import all_not_null
from fluvane.functions.numbers import percent, plain_count
from fluvane.functions.text import any_column_contains
from fluvane.operators.newest import latest_per_key
from fluvane.plans.loading import LoadReport
from fluvane.sources.warehouse import Warehouse

REGION_TABLE = ("staging", "region_metrics")


def parse_reports(metrics: DataFrame, unit: str = "phu_id") -> DataFrame:
    """Parse dates and counts, drop reports without a unit or valid date, and add `positivity`."""
    parsed = metrics.withColumns(
        {
            "report_date": parse_iso_date(col("report_date")),
            "total_tests": plain_count(col("total_tests")),
            "positive_tests": plain_count(col("positive_tests")),
        }
    )
    return parsed.filter(all_not_null(unit, "report_date")).withColumn(
        "positivity", percent(col("positive_tests"), col("total_tests"))
    )


def daily_reports(metrics: DataFrame, *columns: str, unit: str = "phu_id") -> DataFrame:
    """Return the given columns from the latest record for each unit and day.

    Deduplicating bounds a unit's window partition to one row per calendar day.
    """
    key_columns = (unit, "report_date")
    reports = parse_reports(metrics, unit).select(*key_columns, "record_id", *columns)
    return latest_per_key(reports, key_columns, ["record_id"]).drop("record_id")


def has_bed_counts() -> Column:
    """Check whether a report has the bed counts needed to compute occupancy."""
    return (col("staffed_beds") > 0) & all_not_null("occupied_beds")


def leading_indicators() -> dict[str, Column]:
    """Return leading indicators of visits, scaled to [0, 1]; positivity above 100% becomes null."""
    positivity = col("positivity")
    return {
        "positivity": when(positivity <= 100, positivity / 100),
        "searches": col("search_interest") / 100,
    }


def snapshot_region(warehouse: Warehouse, metrics: DataFrame, term: str) -> LoadReport:
    """Overwrite the region's staging table with distinct rows containing `term` in any column."""
    matches = metrics.filter(any_column_contains(metrics.columns, term)).distinct()
    row_count = warehouse.table(*REGION_TABLE).replace(matches)["rows"]
    return LoadReport(
        "region_metrics", records_fetched=row_count, records_inserted=row_count
    )
