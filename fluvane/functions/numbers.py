"""Numeric parsing of dirty text, safe division and deterministic rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)
_STABLE_DECIMAL_PLACES = 9


def parse_finite_double(text: Column) -> Column:
    """Parse a decimal string as a double; return null for invalid input, `NaN` or overflow."""
    number = _parse_double(text)
    return when(F.abs(number) < float("inf"), number)


def whole_count(text: Column) -> Column:
    """Parse a count, truncating toward zero. Blanks and suppressed counts such as `<5` become 0."""
    return coalesce(_parse_double(text).try_cast("bigint"), lit(0))


def plain_count(text: Column) -> Column:
    """Parse a string of one to nine digits as an int; return null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def remove_float_noise(value: Column) -> Column:
    """Round away floating-point error that depends on summation order.

    Apply this before comparing a mean with a threshold, so partitioning cannot change the result.
    """
    return F.round(value, _STABLE_DECIMAL_PLACES)


def stable_round(value: Column, decimals: int) -> Column:
    """Round half away from zero to `decimals` places, after removing floating-point noise."""
    return F.round(remove_float_noise(value), decimals)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change to one decimal place, or null if the previous value is 0."""
    return stable_round(percent(current - previous, previous), 1)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value between `low` and `high`; null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))


def _parse_double(text: Column) -> Column:
    # A cast alone would accept strings such as `1d`, and is slow on invalid input.
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
