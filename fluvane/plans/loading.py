"""Shared ingestion helpers: appending with lineage, quarantining bad rows, and run logging."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from fluvane.functions.dates import timestamp_literal
from fluvane.operators.newest import overall
from fluvane.operators.shapes import conform_to_schema, create_summary_df
from fluvane.settings import utc_now
from fluvane.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"

_RUN_LOG_SCHEMA = """
    run_id string, started_at timestamp_ntz, completed_at timestamp_ntz, dataset_name string,
    records_fetched bigint, records_inserted bigint, status string, error_message string,
    api_url string"""


@dataclass(frozen=True)
class LoadReport:
    """Status and record counts of a load, logged on creation. No new records is still a success."""

    dataset: str
    status: str = SUCCESS
    records_fetched: int = 0
    records_inserted: int = 0
    records_updated: int = 0
    records_rejected: int = 0
    error: str | None = None

    def __post_init__(self) -> None:
        log.info("%s", self)

    def __str__(self) -> str:
        counts = (
            f"{self.records_fetched} fetched, {self.records_inserted} inserted, "
            f"{self.records_updated} updated, {self.records_rejected} set aside"
        )
        return f"{self.dataset}: {self.status}, {self.error or counts}"

    @classmethod
    def skipped(cls, dataset: str) -> LoadReport:
        return cls(dataset, SKIPPED)

    def raise_on_failure(self) -> LoadReport:
        if self.status == FAILED:
            raise RuntimeError(f"loading {self.dataset} failed: {self.error}")
        return self


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets its row count after an action."""
    observation = Observation()

    def get_row_count() -> int:
        try:
            return observation.get["rows"]
        except (KeyError, Py4JJavaError):
            # When a shuffle is empty, Spark prunes its upstream plan, including the observation.
            return df.count()

    return df.observe(observation, count("*").alias("rows")), get_row_count


def last_id(table: Table) -> int:
    """Return the highest id that the table has used."""
    if "last_id" in table.notes:
        return table.notes["last_id"]
    return table.read().agg(F.max("id")).first()[0] or 0


def generate_ids(table: Table, sequence_col: Column | None = None) -> Column:
    """Generate unique ids greater than any the table has used.

    The ids are not consecutive, since that would require a shuffle. If `sequence_col` is given,
    they increase with it, and its values must be unique and non-negative.
    """
    if "last_id" in table.notes or not table.exists:
        max_id = lit(table.notes.get("last_id", 0)).cast("bigint")
    else:
        max_id = coalesce(overall(table.read(), F.max("id")), lit(0))
    return (
        max_id
        + 1
        + (monotonically_increasing_id() if sequence_col is None else sequence_col)
    )


def append_with_ids(
    table: Table, df: DataFrame, sequence_col: Column | None = None
) -> int:
    """Append rows by column name with newly generated ids, and return the row count."""
    with_ids = conform_to_schema(
        df.withColumn("id", generate_ids(table, sequence_col)), table.schema
    )
    return table.append(with_ids, {"last_id": F.max("id")})["rows"]


def append_raw(
    table: Table, df: DataFrame, now: datetime, sequence_col: Column | None = None
) -> int:
    """Append to a raw table with new ids and `ingested_at` set to `now`; return the row count."""
    return append_with_ids(
        table, df.withColumn("ingested_at", timestamp_literal(now)), sequence_col
    )


def write_rejects(
    warehouse: Warehouse, table_name: str, df: DataFrame, *key_cols: str
) -> int:
    """Quarantine rows in the `rejects` layer, skipping existing keys; return the number written."""
    table = warehouse.table("rejects", table_name)
    if table.exists:
        df = df.join(table.read().select(*key_cols), list(key_cols), "left_anti")
    rejected_count = table.append(df)["rows"]
    if rejected_count:
        log.warning("set %d rows aside in %s", rejected_count, table.path)
    return rejected_count


def run_with_logging(
    warehouse: Warehouse,
    dataset: str,
    load_fn: Callable[[], LoadReport],
    source_url: str | None = None,
) -> LoadReport:
    """Run a load and record it in the run log. A failure is reported rather than raised."""
    started_at = utc_now()
    try:
        report = load_fn()
    except Exception as error:
        log.exception("loading %s failed", dataset)
        report = LoadReport(dataset, FAILED, error=f"{type(error).__name__}: {error}")
    log_entry = (
        uuid.uuid4().hex,
        started_at,
        utc_now(),
        dataset,
        report.records_fetched,
        report.records_inserted,
        report.status,
        report.error,
        source_url,
    )
    try:
        append_with_ids(
            warehouse.raw("ingestion_log"),
            create_summary_df(warehouse.spark, [log_entry], _RUN_LOG_SCHEMA),
        )
    except Exception:
        log.exception("the load of %s could not be logged", dataset)
    return report
