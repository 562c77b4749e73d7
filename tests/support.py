"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fluvane.registry import QUERIES
from fluvane.schemas import SOURCE_SCHEMAS, RAW_SCHEMAS, STORED_SCHEMAS
from fluvane.session import configured
from fluvane.sources.files import Files

TABLE_SCHEMAS = SOURCE_SCHEMAS | STORED_SCHEMAS


def at(text):
    return datetime.fromisoformat(text)


def day(text):
    return date.fromisoformat(text)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. `schema` is either a known table name or a DDL string."""
    schema = (SOURCE_SCHEMAS | RAW_SCHEMAS).get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def stored(rows, **defaults):
    """Return stored-table rows with default values, sequential IDs and lineage columns added."""
    lineage = {"ingested_at": at("2025-12-20"), "source_file": "test"}
    return [
        {"id": row_id, **lineage, **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]


def write_tables(data_dir, **tables):
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(rows):
    """Collect a DataFrame as a list of dicts."""
    return rows.toArrow().to_pylist()


def values(rows, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted values if one column is given."""
    tuples = sorted(
        (tuple(row.values()) for row in collect_dicts(rows.select(*columns or "*"))),
        key=_sort_key,
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def get_reference_sql(name):
    """Return the reference SQL for the named query, or None if it has no SQL equivalent."""
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


def run_sql(data_dir, statement):
    """Run SQL in DuckDB against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two lists of dicts are equal within floating-point tolerance."""
    if not ordered:
        actual, expected = (
            sorted(rows, key=_approx_sort_key) for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched = {
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(rows, data_dir, statement):
    """Assert that a DataFrame has the same columns, types and rows as a SQL query's result."""
    assert_same_table(rows.toArrow(), run_sql(data_dir, statement))


def assert_same_table(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same columns, non-nested types and rows."""
    assert actual.schema.names == expected.schema.names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), field.name
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), ordered)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing `except Exception` handlers."""


@contextmanager
def failing_publish(table, error=SimulatedCrash):
    """Make every write whose target path contains `table` fail just before it is published."""
    original_publish = Files.keep_temporary

    def publish_or_fail(fs, path, target):
        if table in target:
            raise error("stopped by the test")
        original_publish(fs, path, target)

    with patch.object(Files, "keep_temporary", publish_or_fail):
        yield


def seed_raw_table(warehouse, name, rows, **defaults):
    """Seed a raw table with initial rows."""
    warehouse.raw(name).append(make_df(warehouse.spark, name, stored(rows, **defaults)))


def read_last_written_rows(table):
    """Read the rows written by the table's latest version."""
    paths = [path for path in table.folders if f"/{table.version:08d}/" in path]
    return table.spark.read.parquet(*paths)


def get_executed_plan(rows):
    """Execute a DataFrame and return its final physical plan as a string."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffles_carrying(spark, column):
    """Record per-shuffle non-null counts of a (possibly nested) column for writes in the block."""
    plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    counts = []

    def visit(plan):
        if plan.nodeName() == "Exchange":
            for ordinal, field in enumerate(plan.schema().fields()):
                if column in field.toDDL():
                    shuffled_rows = plan.child().executeCollect()
                    counts.append(
                        sum(not row.isNullAt(ordinal) for row in shuffled_rows)
                    )
        for i in range(plan.children().size()):
            visit(plan.children().apply(i))

    def intercept_write(rows):
        with configured(spark, plan_conf):
            visit(rows._jdf.queryExecution().executedPlan())
        return DataFrameWriter(rows)

    with patch.object(type(spark.range(0)), "write", property(intercept_write)):
        yield counts


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def _sort_key(row):
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def _approx_sort_key(row):
    """Return a sort key of the non-float values followed by the floats at reduced precision."""
    cells = [row[name] for name in sorted(row)]
    exact_cells = [None if isinstance(cell, float) else cell for cell in cells]
    return _sort_key(exact_cells), [
        f"{cell + 0.0:.6g}" for cell in cells if isinstance(cell, float)
    ]
