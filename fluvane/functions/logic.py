"""Helpers for combining expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Spark re-evaluates an expression wherever it is used inside a branch or a lambda, even once
    per array element. That is too expensive for JSON parsing or HTML cleaning.
    """
    return transform(array(value), lambda bound: func(bound))[0]
