"""Severity bands and display labels for wait times, viral loads and test positivity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, when

from fluvane.functions.numbers import integer_divide, stable_round

WAIT_SEVERITIES = ("Low", "Moderate", "High", "Critical")

# Planners act above these thresholds: wait (minutes), test positivity (%), bed occupancy (%).
CRITICAL_WAIT = 240
SURGE_POSITIVITY = 17
SAFE_OCCUPANCY = 85


def wait_severity(minutes: Column, unknown: str | None = "Critical") -> Column:
    """Classify a wait time by severity. Null defaults to Critical to avoid understating it."""
    return (
        when(minutes <= 60, "Low")
        .when(minutes <= 120, "Moderate")
        .when(minutes <= CRITICAL_WAIT, "High")
        .when(minutes > CRITICAL_WAIT, "Critical")
        .otherwise(unknown)
    )


def load_band(load: Column) -> Column:
    """Return the severity band for a viral load in copies per mL."""
    return (
        when(load >= 50, "Very High")
        .when(load >= 30, "High")
        .when(load >= 15, "Moderate")
        .otherwise("Low")
    )


def activity_tier(positivity: Column) -> Column:
    """Return the influenza activity level for a test positivity percentage."""
    return (
        when(positivity >= 25, "Very High")
        .when(positivity > SURGE_POSITIVITY, "High")
        .when(positivity >= 8, "Moderate")
        .when(positivity > 0, "Low")
        .when(positivity == 0, "No Activity")
    )


def wait_label(minutes: Column) -> Column:
    """Format a wait time as `2h 5m`, or as `45m` if it is under an hour."""
    long_form = format_string("%dh %dm", integer_divide(minutes, 60), minutes % 60)
    return when(minutes >= 60, long_form).when(
        minutes < 60, format_string("%dm", minutes)
    )


def format_wait_time(hours: Column, minutes: Column) -> Column:
    """Format hours and minutes as `0h 45m`; return null if either is null."""
    return concat(hours.cast("string"), lit("h "), minutes.cast("string"), lit("m"))


def format_viral_load(load: Column) -> Column:
    """Format a viral load to two decimal places, e.g. `1204.50`, normalizing negative zero."""
    return when(load.isNotNull(), format_string("%.2f", stable_round(load, 2) + 0.0))
