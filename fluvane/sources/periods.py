"""Integer partition keys for tables partitioned by day, week or month.

Keys are non-decreasing over time. Null and out-of-range values are clamped to the supported date
range, so the partition count stays bounded regardless of the source data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, greatest, least, lit, month, year

from fluvane.functions.numbers import clamp

_FIRST_DAY = date(2000, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MAX_WEEK = 54


def epi_week() -> Column:
    """Return the partition key for a measurement's year and week, e.g. 202551."""
    year_week = col("epi_year").cast("bigint") * 100 + clamp(
        col("epi_week"), 0, _MAX_WEEK
    )
    return clamp(
        year_week, _FIRST_DAY.year * 100, _LAST_DAY.year * 100 + _MAX_WEEK
    ).cast("int")


def scrape_day() -> Column:
    """Return the partition key for a reading's scrape date, e.g. 20251227."""
    day = _clamp_date("scraped_at")
    return (year(day) * 100 + month(day)) * 100 + dayofmonth(day)


def report_month() -> Column:
    """Return the partition key for a health unit's report month, e.g. 202512."""
    day = _clamp_date("report_date")
    return year(day) * 100 + month(day)


def day_number(day: date) -> int:
    """Convert a Python date to its `scrape_day` partition key."""
    return int(f"{min(max(day, _FIRST_DAY), _LAST_DAY):%Y%m%d}")


def _clamp_date(column_name: str) -> Column:
    return least(
        greatest(col(column_name).cast("date"), lit(_FIRST_DAY)), lit(_LAST_DAY)
    )


RAW_PARTITION_EXPRS = {"wastewater_surveillance": epi_week, "ed_wait_times": scrape_day}
