"""Helpers for aligning DataFrame schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import DataType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def add_missing_columns(
    df: DataFrame, column_types: Mapping[str, DataType | str]
) -> DataFrame:
    """Add any missing columns from `column_types` as typed nulls."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in existing_columns
        }
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the schema's columns, in order, filling missing ones with nulls."""
    return df.to(StructType.fromDDL(schema))


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def create_summary_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small job summary DataFrame from one literal to avoid starting a Python worker."""
    names = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(names, row)) for row in rows], default=datetime.isoformat
    )
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
