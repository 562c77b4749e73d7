"""Literal search and replacement in text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    instr,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    replace,
    substr,
    transform,
    trim,
    upper,
    when,
)

from fluvane.functions.logic import any_of, bind, is_true


def folded(text: Column) -> Column:
    """Case-fold the text for comparison, regardless of a letter's position in its word."""
    return replace(lower(upper(text)), lit("ς"), lit("σ"))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms, ignoring case; return false for null."""
    lower_text = lower(text)
    return is_true(any_of(lower_text.contains(term.lower()) for term in terms))


def any_column_contains(columns: Iterable[str], term: str) -> Column:
    """Check whether any of the columns, cast to string, contains the term, ignoring case."""
    return any_of(
        contains_any(col(column).cast("string"), [term]) for column in columns
    )


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def first_non_empty(preferred: Column, fallback: Column) -> Column:
    """Return `preferred`, or `fallback` if `preferred` is null or empty."""
    return coalesce(non_empty(preferred), fallback)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s{2,}|[^\S ]", " "))


def display_name(code: Column, names_by_code: Mapping[str, str]) -> Column:
    """Look up a code's display name, falling back to the code itself."""
    return coalesce(
        *(when(code == key, name) for key, name in names_by_code.items()), code
    )


def replace_first(text: Column, old: str, new: str) -> Column:
    """Replace the first occurrence of `old` with `new`."""
    position = instr(text, old)
    return when(position > 0, overlay(text, lit(new), position, len(old))).otherwise(
        text
    )


def text_after(text: Column, marker: Column) -> Column:
    """Return the text after the first occurrence of `marker`, or null if it is not found."""
    return bind(
        instr(text, marker),
        lambda position: when(position > 0, substr(text, position + length(marker))),
    )


def text_before_any(text: Column, markers: Column) -> Column:
    """Return the text before the earliest match of any marker, or all of it if none matches."""

    def truncate_at_marker(value: Column) -> Column:
        positions = array_remove(
            transform(markers, lambda marker: instr(value, marker)), 0
        )
        return coalesce(left(value, array_min(positions) - 1), value)

    return bind(text, truncate_at_marker)


def escape_regex(text: Column) -> Column:
    """Escape the text for use as a literal in a regular expression."""
    return concat(lit(r"\Q"), replace(text, lit(r"\E"), lit(r"\E\\E\Q")), lit(r"\E"))
