"""Write serving data to the `export` layer as JSON, since the dashboard does not read Parquet."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id, struct

from fluvane.functions.documents import to_json_object
from fluvane.operators.ordering import with_row_number
from fluvane.plans.emergency.marts import sort_by_longest_wait
from fluvane.plans.serving.sync import ed_status
from fluvane.session import run_concurrently
from fluvane.sources.warehouse import Table, Warehouse


def export_json(warehouse: Warehouse, name: str, rows: DataFrame) -> Table:
    """Overwrite an export with `rows` as JSON Lines, preserving row order across files.

    The returned table's `folders` lists the single directory containing the current files.
    """
    export = warehouse.table("export", name)
    export.replace(
        rows.select(to_json_object(struct("*")).alias("payload")), file_format="text"
    )
    return export


def read_in_file_order(export: Table) -> DataFrame:
    """Return each `payload` in an export with its 1-based `position` in file order."""
    sort_order = (
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = export.read().withColumn("place", struct(*sort_order))
    return with_row_number(lines, "position", ["place"]).drop("place")


def export_ed_status(warehouse: Warehouse) -> Table:
    """Export the current ED status directly from the raw readings, longest wait first."""
    status = ed_status(warehouse.raw("ed_wait_times").read())
    return export_json(warehouse, "ed_status", sort_by_longest_wait(status).drop("id"))


def export_dashboard(warehouse: Warehouse) -> dict[str, Table]:
    """Export each synced serving table in dashboard display order."""

    def read_serving_table(name: str) -> DataFrame:
        return warehouse.table("serving", name).read().drop("synced_at")

    newest_week_first = desc("epi_year"), desc("epi_week"), "virus_name"
    sorted_tables = {
        "current_week": read_serving_table("current_week").orderBy("virus_name"),
        "ed_current": sort_by_longest_wait(read_serving_table("ed_current")).drop("id"),
        "ed_history": read_serving_table("ed_history").orderBy(
            "scraped_at", "hospital_name"
        ),
        "viral_trends": read_serving_table("viral_trends").orderBy(*newest_week_first),
        "data_freshness": read_serving_table("data_freshness").orderBy("dataset"),
    }
    jobs = (
        partial(export_json, warehouse, name, rows)
        for name, rows in sorted_tables.items()
    )
    return dict(zip(sorted_tables, run_concurrently(warehouse.spark, jobs)))
