"""Parse wait times from free text.

Each parser returns a struct of `wait_hours`, `wait_minutes` and `wait_total_minutes`, or null if
no wait time is found. Matching is case-insensitive and treats non-breaking spaces as whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from fluvane.functions.logic import bind
from fluvane.functions.text import escape_regex

_DIGITS = r"([0-9]{1,4})\s*"
_NUMBER = rf"(?<![0-9]){_DIGITS}"
_UNIT_END = r"(?:s|\(s\))?(?!\p{L})"

# Whole-word unit patterns, followed by looser prefix patterns for use in prose.
_HOURS = rf"{_NUMBER}(?:hour|hr|h){_UNIT_END}"
_MINUTES = rf"{_NUMBER}(?:minute|min|m){_UNIT_END}"
_HOURS_STEM = rf"{_NUMBER}(?:hour|hr)"
_MINUTES_STEM = rf"{_NUMBER}min"

# Fixed wait time format that follows the hospital code on coded pages.
_CODED_WAIT = rf"{_DIGITS}Hour\(s\)\s*and\s*{_DIGITS}Minute\(s\)"


def wait(hours: Column, minutes: Column) -> Column:
    """Build a wait time struct from hours and minutes."""
    return struct(
        hours.alias("wait_hours"),
        minutes.alias("wait_minutes"),
        (hours * 60 + minutes).alias("wait_total_minutes"),
    )


def duration(text: Column) -> Column:
    """Parse the first `N hours [and] M minutes`, falling back to `N hours`, then `M minutes`."""
    return _parse_duration(text, joint=r"\s*(?:and\s*)?")


def legacy_duration(text: Column) -> Column:
    """The rule of older loads, which misses the minutes of `2h30m` and `2 hours and 30 minutes`."""
    return _parse_duration(text, joint=r"\s+")


def extract_wait_after_code(text: Column, code: Column) -> Column:
    """The first wait written directly after the code, as in `code02 Hour(s) and 15 Minute(s)`.

    The code alone is compared exactly. To ignore its case, pass both it and the text `folded`.
    """
    pattern = concat(lit(".*?(?-i:"), escape_regex(code), lit(f"){_CODED_WAIT}"))
    return _read(text, pattern, "$1:$2")


def wait_in_sentence(text: Column) -> Column:
    """Parse the first hours and following minutes, or else minutes alone; hours alone give null."""
    # The atomic group keeps matching linear. Its capture is unused: Java leaves it set on failure.
    skip_to_hours = rf"(?>.*?(?={_HOURS_STEM}))"
    pattern = rf"{skip_to_hours}{_HOURS_STEM}.*?{_MINUTES_STEM}|.*?{_MINUTES_STEM}"
    return _read(text, lit(pattern), "$2:$3$4")


def wait_in_tile(text: Column) -> Column:
    """Parse the first hours and any following minutes; minutes alone give null."""
    return _read(text, lit(rf".*?{_HOURS_STEM}(?:.*?{_MINUTES_STEM})?"), "$1:$2")


def _parse_duration(text: Column, joint: str) -> Column:
    pattern = rf"[^0-9]*+(?:.*?{_HOURS}{joint}{_MINUTES}|.*?{_HOURS}|.*?{_MINUTES})"
    return _read(text, lit(pattern), "$1$3:$2$4")


def _read(text: Column, pattern: Column, replacement: str) -> Column:
    """Parse a wait time by rewriting the whole text to `hours:minutes` in one regex match.

    Alternatives in `pattern` are tried in order.
    """
    full_pattern = concat(lit(r"(?isU)\A(?:"), pattern, lit(")?.*"))

    def parse_component(hours_minutes: Column, index: int) -> Column:
        return concat(lit("0"), substring_index(hours_minutes, ":", index)).cast("int")

    return bind(
        regexp_replace(text, full_pattern, lit(replacement)),
        lambda value: when(
            value != ":", wait(parse_component(value, 1), parse_component(value, -1))
        ),
    )
