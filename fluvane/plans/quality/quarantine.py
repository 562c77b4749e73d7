"""Validate raw rows against data quality rules and quarantine the failures.

Each table is read once and written to the `screened` layer, partitioned into `verdict=valid` and
`verdict=quarantined`. Both partitions are committed atomically, and the raw table is not modified.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, split, when

from fluvane.functions.logic import all_not_null
from fluvane.operators.joins import salted_join, compute_salt_buckets
from fluvane.schemas import MAX_PLAUSIBLE_WAIT_MINUTES, PLAUSIBLE_WEEKS
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse

TABLES = ("wastewater_surveillance", "ed_wait_times")

_VALID, _QUARANTINED = "valid", "quarantined"


def apply_rules(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Add the `broken_rules` (violated rule names, or null if none) and `verdict` columns.

    `violations` maps each rule name to its failure condition. A null result is not a violation.
    """
    rule_names = concat_ws(
        ",", *(when(violations[name], name) for name in sorted(violations))
    )
    return df.withColumn(
        "broken_rules", when(rule_names != "", split(rule_names, ","))
    ).withColumn(
        "verdict", when(all_not_null("broken_rules"), _QUARANTINED).otherwise(_VALID)
    )


def validate_measurements(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each wastewater measurement as valid or quarantined."""
    violations = {
        "province": col("province") != settings.province,
        "load": col("viral_load_avg") < 0,
        "week": ~col("epi_week").between(*PLAUSIBLE_WEEKS),
        "missing": ~all_not_null("viral_load_avg", "epi_week"),
    }
    return apply_rules(raw_df, violations)


def validate_readings(raw_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Flag each wait time reading as valid or quarantined."""
    lookup_df = hospitals_df.select("hospital_code", lit(True).alias("is_listed"))
    joined_df = salted_join(
        raw_df,
        lookup_df,
        "hospital_code",
        compute_salt_buckets(raw_df, "hospital_code"),
        "id",
    )
    violations = {
        "wait": col("wait_total_minutes") > MAX_PLAUSIBLE_WAIT_MINUTES,
        "hospital": all_not_null("hospital_code") & ~all_not_null("is_listed"),
        "missing": ~all_not_null("wait_total_minutes", "hospital_code"),
    }
    return apply_rules(joined_df, violations).select(
        *raw_df.columns, "broken_rules", "verdict"
    )


def quarantine(
    warehouse: Warehouse, hospitals_df: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Write the valid and quarantined rows of both surveillance tables."""
    measurements_df, readings_df = (
        warehouse.raw(table_name).read() for table_name in TABLES
    )
    validated_dfs = validate_measurements(measurements_df, settings), validate_readings(
        readings_df, hospitals_df
    )
    write_jobs = (
        partial(
            warehouse.table("screened", table_name).replace,
            df,
            partition_by=["verdict"],
        )
        for table_name, df in zip(TABLES, validated_dfs)
    )
    run_concurrently(warehouse.spark, write_jobs)


def read_valid_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the rows of a screened table that passed every rule."""
    return _read_by_verdict(warehouse, table_name, _VALID).drop("broken_rules")


def read_quarantined_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the quarantined rows with all original columns plus `broken_rules`."""
    return _read_by_verdict(warehouse, table_name, _QUARANTINED)


def _read_by_verdict(warehouse: Warehouse, table_name: str, verdict: str) -> DataFrame:
    df = warehouse.table("screened", table_name).read()
    return df.filter(col("verdict") == verdict).drop("verdict")
