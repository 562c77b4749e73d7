"""Declarative data quality checks that report failure counts and failing rows.

Nulls fail only `NotNull`. Row-level checks share a single table scan; each value-level check reads
and groups only its own column.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from fluvane.functions.dates import timestamp_literal
from fluvane.functions.logic import all_not_null, is_true
from fluvane.operators.joins import join_dimension, salted_join, compute_salt_buckets
from fluvane.operators.newest import overall
from fluvane.operators.shapes import union_by_name

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Check(ABC):
    """A check on one column. Failures of severity `error` fail the table; `warn` only reports."""

    test: ClassVar[str]
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    def marks(self, df: DataFrame) -> Column | None:
        """Return the predicate that selects `failing_rows`, or None if a join is required."""
        return None

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows to inspect when the check fails."""
        return df.filter(self.marks(df))


class RowCheck(Check):
    """A row-level check evaluated in the shared table scan."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""

    def failures(self) -> Column:
        return count_if(self.offends())

    def marks(self, df: DataFrame) -> Column:
        return self.offends()


class ValueCheck(Check):
    """A check that counts one failure per distinct invalid value."""

    @abstractmethod
    def offending_values(self, value_counts: DataFrame) -> DataFrame:
        """Filter the column's distinct values, with row counts in `_copies`, to the invalid ones."""

    def offenders(self, df: DataFrame) -> DataFrame:
        grouped = df.filter(col(self.column).isNotNull()).groupBy(self.column)
        return self.offending_values(grouped.agg(count("*").alias("_copies")))


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    test = "not_null"

    def offends(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that values are between `low` and `high`, inclusive."""

    test = "accepted_range"
    low: float
    high: float

    def offends(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class Recency(RowCheck):
    """Check that at least one value is at or after `since`.

    A stale table counts as one failure, and its latest rows are reported as the failing rows.
    """

    test = "recency"
    since: datetime

    def offends(self) -> Column:
        return col(self.column) < timestamp_literal(self.since)

    def failures(self) -> Column:
        return (~is_true(bool_or(~self.offends()))).cast("bigint")

    def marks(self, df: DataFrame) -> Column:
        return self.offends() & (col(self.column) == overall(df, F.max(self.column)))


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that the column contains no duplicate values."""

    test = "unique"

    def offending_values(self, value_counts: DataFrame) -> DataFrame:
        return value_counts.filter(col("_copies") > 1)

    def failing_rows(self, df: DataFrame) -> DataFrame:
        if df.columns == [self.column]:
            # Single-column rows can be rebuilt from the value counts without a join.
            duplicates = array_repeat(self.column, col("_copies").cast("int"))
            return self.offenders(df).select(explode(duplicates).alias(self.column))
        return join_dimension(
            df, self.offenders(df), [self.column], "left_semi"
        ).select(*df.columns)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that values belong to a short, fixed list."""

    test = "accepted_values"
    values: Sequence[object]

    def offending_values(self, value_counts: DataFrame) -> DataFrame:
        return value_counts.filter(self.marks(value_counts))

    def marks(self, df: DataFrame) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ReferentialIntegrity(ValueCheck):
    """Check that values exist in the same-named column of a reference table of any size."""

    test = "accepted_values"
    table: DataFrame

    def offending_values(self, value_counts: DataFrame) -> DataFrame:
        return value_counts.join(
            self.table.select(self.column), self.column, "left_anti"
        )

    def failing_rows(self, df: DataFrame) -> DataFrame:
        non_null_df = df.filter(all_not_null(self.column))
        reference_df = self.table.select(self.column)
        salt_buckets = compute_salt_buckets(non_null_df, self.column)
        unmatched_df = salted_join(
            non_null_df,
            reference_df,
            self.column,
            salt_buckets,
            df.columns[0],
            "left_anti",
        )
        return unmatched_df.select(*df.columns)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its counts and status, including checks that pass."""
    row_metrics = df.agg(
        count("*").alias("rows_tested"),
        *(
            check.failures().alias(f"_failures_{index}")
            for index, check in enumerate(checks)
            if isinstance(check, RowCheck)
        ),
    )

    def build_result(index: int, check: Check) -> Column:
        if isinstance(check, RowCheck):
            failures = col(f"_failures_{index}")
            return _build_check_result(check, failures, failures)
        failing_row_count = coalesce(F.sum("_copies"), lit(0))
        return overall(
            check.offenders(df),
            _build_check_result(check, count("*"), failing_row_count),
        )

    results = array(*(build_result(index, check) for index, check in enumerate(checks)))
    return (
        row_metrics.select("rows_tested", results.alias("outcomes"))
        .select(inline_outer("outcomes"), "rows_tested")
        .withColumn(
            "status", when(col("failures") == 0, PASS).otherwise(col("severity"))
        )
    )


def failing_ids(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing row `id`. Checks that need no join share one scan."""

    def build_check_labels(check: Check) -> list[Column]:
        return [lit(check.column).alias("column_name"), lit(check.test).alias("test")]

    failure_exprs, failure_dfs = [], []
    for check in checks:
        if (predicate := check.marks(df)) is not None:
            failure_exprs.append(when(predicate, struct(*build_check_labels(check))))
        else:
            projected_df = df.select(*dict.fromkeys(["id", check.column]))
            failure_dfs.append(
                check.failing_rows(projected_df).select(
                    *build_check_labels(check), "id"
                )
            )
    if failure_exprs:
        flagged_df = df.select(array(*failure_exprs).alias("tests"), "id")
        failure_dfs.append(
            flagged_df.select(inline_outer("tests"), "id").filter(all_not_null("test"))
        )
    return union_by_name(failure_dfs)


def get_worst_status(statuses: Collection[str]) -> str:
    """Return the most severe status: `error`, then `warn`, then `pass`."""
    return next((status for status in (ERROR, WARN) if status in statuses), PASS)


def _build_check_result(
    check: Check, failures: Column, failing_row_count: Column
) -> Column:
    return struct(
        lit(check.column).alias("column_name"),
        lit(check.test).alias("test"),
        lit(check.severity).alias("severity"),
        failures.alias("failures"),
        failing_row_count.alias("failing_rows"),
    )
