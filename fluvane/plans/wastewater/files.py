"""Load landed wastewater files, mapping columns by header name.

A source may reorder or add columns without notice. Each file is parsed with its own header, so
schema drift never misaligns values, and an unreadable file does not block the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from fluvane.functions.logic import all_not_null
from fluvane.operators.newest import overall
from fluvane.plans.loading import FAILED, SUCCESS, LoadReport, append_raw, write_rejects
from fluvane.plans.wastewater.loads import TABLE
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources import feed
from fluvane.sources.warehouse import Table, Warehouse

_DATASET_NAME = "wastewater_files"


def file_reports(warehouse: Warehouse) -> Table:
    """Return the table of per-file `status` and line counts by outcome for the latest load."""
    return warehouse.table("ops", _DATASET_NAME)


def rejected_lines(warehouse: Warehouse) -> Table:
    """Return the table of malformed lines and lines from rejected files, with their `outcome`."""
    return warehouse.table("rejects", _DATASET_NAME)


def load_files(
    warehouse: Warehouse, lines: DataFrame, settings: Settings = DEFAULTS
) -> LoadReport:
    """Append all valid lines not previously loaded, regardless of province or week.

    If any file is rejected, the load is reported as failed, but the other files are still loaded.
    """
    table = warehouse.raw(TABLE)
    parsed_lines = feed.parse_lines_by_header(lines)
    # A line whose row was later deleted or updated must not be reloaded as the latest version.
    superseded_ids = table.read_changes().select("before.line_id")
    loaded_ids = (
        table.read()
        .select("line_id")
        .union(superseded_ids)
        .filter(all_not_null("line_id"))
    )
    new_rows = feed.extract_measurements_by_header(parsed_lines, settings.country).join(
        loaded_ids, "line_id", "left_anti"
    )
    sequence_number = col("line_id") - overall(lines, F.min("line_id"))
    rejects = parsed_lines.filter(col("outcome") != feed.LOADED).select(
        *lines.columns, "outcome"
    )
    metric_exprs = {
        "fetched": F.sum("loaded_lines"),
        "refused": count_if(col("status") == FAILED),
    }
    inserted_count, rejected_count, file_metrics = run_concurrently(
        warehouse.spark,
        [
            lambda: append_raw(table, new_rows, settings.now, sequence_number),
            lambda: write_rejects(warehouse, _DATASET_NAME, rejects, "line_id"),
            lambda: file_reports(warehouse).replace(
                _summarise_files(lines, parsed_lines), metric_exprs
            ),
        ],
    )
    error = (
        f"{file_metrics['refused']} files lack a required column"
        if file_metrics["refused"]
        else None
    )
    return LoadReport(
        TABLE,
        FAILED if error else SUCCESS,
        records_fetched=file_metrics["fetched"] or 0,
        records_inserted=inserted_count,
        records_rejected=rejected_count,
        error=error,
    )


def _summarise_files(lines: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    outcomes = (feed.LOADED, feed.MALFORMED, feed.REFUSED)
    counts = parsed_lines.groupBy(*feed.FILE_KEY).agg(
        *(
            count_if(col("outcome") == outcome).alias(f"{outcome}_lines")
            for outcome in outcomes
        )
    )
    status = when(col("is_usable"), SUCCESS).otherwise(FAILED).alias("status")
    files = feed.parse_headers(lines).select(*feed.FILE_KEY, status)
    return files.join(counts, list(feed.FILE_KEY), "left").fillna(0)
