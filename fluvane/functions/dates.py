"""Date arithmetic and parsing, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    hour,
    lit,
    regexp_replace,
    substring,
    trunc,
    unix_date,
    when,
)

from fluvane.functions.logic import bind
from fluvane.functions.numbers import parse_finite_double

_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400
_YEAR = r"(?!0000)([0-9]{4})"
_ISO_DATE_PATTERN = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_DASH_DATE_PATTERN = rf"\A{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z"
_SLASH_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}\z"

# The unit of an epoch timestamp is inferred from its magnitude.
_EPOCH_NANOS_THRESHOLD = 1e15
_EPOCH_MILLIS_THRESHOLD = 1e12


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Create a `timestamp_ntz` literal from a UTC datetime or ISO string."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def timestamp_to_date(timestamp_col: str) -> Column:
    """Cast the named timestamp column to a date."""
    return col(timestamp_col).cast("date")


def sunday_of(day: Column) -> Column:
    """Return the start of the epidemiological week: the Sunday on or before `day`."""
    return date_sub(day, dayofweek(day) - 1)


def monday_of(day: Column) -> Column:
    """Return the start of the ISO week: the Monday on or before `day`."""
    return trunc(day, "week")


def truncate_to_month(day: Column) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def time_bucket_index(timestamp: Column, bucket_hours: int) -> Column:
    """Return the time bucket index, counted from the epoch; `bucket_hours` must divide 24."""
    return floor(
        (unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp))
        / bucket_hours
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in minutes, rounded down."""
    return floor(seconds_between(start, end) / 60)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string; return null if it is not a valid date."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def source_date(text: Column) -> Column:
    """Parse a date in any format used by the catalogue; return null if none matches.

    Numbers are Unix timestamps (UTC) in seconds, milliseconds or nanoseconds. Other strings must
    start with year-month-day, day/month/year or, as a fallback, month/day/year.
    """
    return bind(
        text,
        lambda value: coalesce(
            *_parse_date_formats(value).values(),
            bind(parse_finite_double(value), _epoch_to_date),
        ),
    )


def source_date_form(text: Column) -> Column:
    """Return the name of the format that `source_date` uses to parse the text."""
    epoch = parse_finite_double(text)
    detected_format = when(text.isNull() | (text == ""), "missing")
    for name, day in _parse_date_formats(text).items():
        detected_format = detected_format.when(day.isNotNull(), name)
    return (
        detected_format.when(_epoch_to_date(epoch).isNull(), "invalid")
        .when(epoch > _EPOCH_NANOS_THRESHOLD, "epoch_ns")
        .when(epoch > _EPOCH_MILLIS_THRESHOLD, "epoch_ms")
        .otherwise("epoch_s")
    )


def _parse_date_formats(text: Column) -> dict[str, Column]:
    date_part = substring(text, 1, len("yyyy-MM-dd"))

    def reformat_slash_date(replacement: str) -> Column:
        return when(
            date_part.rlike(_SLASH_DATE_PATTERN),
            regexp_replace(date_part, _SLASH_DATE_PATTERN, replacement),
        )

    return {
        "iso": when(date_part.rlike(_DASH_DATE_PATTERN), date_part).try_cast("date"),
        "day_first": reformat_slash_date("$3-$2-$1").try_cast("date"),
        "month_first": reformat_slash_date("$3-$1-$2").try_cast("date"),
    }


def _epoch_to_date(epoch: Column) -> Column:
    units_per_second = (
        when(epoch > _EPOCH_NANOS_THRESHOLD, 1e9)
        .when(epoch > _EPOCH_MILLIS_THRESHOLD, 1e3)
        .otherwise(1)
    )
    days = floor(epoch / units_per_second / _SECONDS_PER_DAY)
    in_date_range = days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return date_from_unix_date(when(in_date_range, days).try_cast("int"))
