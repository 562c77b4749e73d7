"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.archive import staging
from fluvane.plans.catalogue import packages
from fluvane.plans.emergency import migration
from fluvane.plans.loading import FAILED
from fluvane.plans.operations import analyses, build, ingestion, reports, upkeep
from fluvane.plans.quality import quarantine, runs
from fluvane.plans.serving import cards, exports, sync, waits, weekly
from fluvane.plans.wastewater.loads import get_latest_download
from fluvane.plans.wastewater.refresh import refresh_weekly_mart
from fluvane.registry import QUERIES
from fluvane.schemas import RAW_SCHEMAS
from fluvane.session import build_session
from fluvane.settings import DEFAULTS, Settings, utc_now
from fluvane.sources import landing
from fluvane.sources.tables import read_table, stream_table
from fluvane.sources.warehouse import Warehouse
from fluvane.streaming import jobs

log = logging.getLogger(__name__)


class UsageError(Exception):
    """Raised when a command is missing a required option."""


@dataclass
class RunContext:
    """Parsed options and resources for one CLI invocation. The Spark session is created lazily."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"fluvane {self.options.command}", self.options.master)

    @cached_property
    def settings(self) -> Settings:
        path = self.options.settings
        base_settings = Settings.from_toml(path) if path else DEFAULTS
        return replace(base_settings, now=self.options.now or utc_now())

    @cached_property
    def warehouse(self) -> Warehouse:
        root = self._required("warehouse")
        return Warehouse(self.spark, root, self.options.dry_run)

    @property
    def data_dir(self) -> str:
        return self._required("data")

    def read(self, name: str) -> DataFrame:
        """Read a raw table from the warehouse, or a source table from the data directory."""
        if name in RAW_SCHEMAS:
            return self.warehouse.raw(name).read()
        return read_table(self.spark, self.data_dir, name)

    def read_stream(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.warehouse.raw(name).read_stream()
        return stream_table(self.spark, self.data_dir, name)

    def show(self, rows: DataFrame) -> None:
        """Write all rows to `--output` if set; otherwise print up to `--rows` of them."""
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            rows.show(self.options.rows, truncate=60)

    def _required(self, option: str) -> str:
        if value := getattr(self.options, option):
            return value
        raise UsageError(f"{self.options.command} needs --{option}")


def _init(run: RunContext) -> None:
    """Create the raw tables, initializing them from any existing tables in --data."""
    upkeep.create_raw_tables(run.warehouse, run.options.data)


def _land(run: RunContext) -> None:
    """Append newly fetched files to a source table in --data."""
    name, root = run.options.table, run.options.root
    if run.options.dry_run:
        run.show(landing.read_files(run.spark, name, root))
    else:
        landing.ingest_new_files(run.spark, name, root, run.data_dir)


def _ingest(run: RunContext) -> bool:
    """Load one dataset, or the four default datasets, into the raw tables."""
    load_reports = ingestion.run_loads(
        run.warehouse, run.data_dir, run.options.dataset, run.settings
    )
    for report in load_reports:
        print(report)
    return all(report.status != FAILED for report in load_reports)


def _stage(run: RunContext) -> None:
    """Populate the staging tables for school cases, school outbreaks and pediatric cases."""
    staging.stage_school_cases(run.warehouse, run.settings)
    staging.stage_school_outbreaks(run.warehouse, run.settings)
    staging.stage_pediatric_cases(run.warehouse, run.settings)


def _build(run: RunContext) -> None:
    """Build the named marts, or all of them."""
    run.show(build.build_marts(run.warehouse, run.options.names, run.settings))


def _analyse(run: RunContext) -> None:
    """Write the named analyses, service-level reports and forecasts, or all of them."""
    source_dfs = run.read("hospitals"), run.read("unit_metrics")
    run.show(
        analyses.build_analyses(
            run.warehouse, *source_dfs, run.options.names, run.settings
        )
    )


def _refresh(run: RunContext) -> None:
    """Incrementally refresh the weekly virus mart, recomputing only the changed weeks."""
    weeks = refresh_weekly_mart(run.warehouse, run.settings)
    print(f"{len(weeks)} weeks recomputed")


def _check(run: RunContext) -> bool:
    """Run the data tests; warnings pass, errors fail."""
    models = runs.build_models(run.warehouse, run.read("hospitals"), run.settings)
    report = runs.run_all_tests(run.warehouse, models, run.settings)
    selected_test = run.options.failing
    run.show(
        runs.failing_rows(models, *selected_test) if selected_test else report.results
    )
    print(f"verdict: {report.verdict}")
    return report.passed


def _quarantine(run: RunContext) -> None:
    """Split the surveillance tables into valid and quarantined rows."""
    quarantine.quarantine(run.warehouse, run.read("hospitals"), run.settings)


def _sync(run: RunContext) -> None:
    """Sync the dashboard's tables and 24-hour history, and export them as JSON."""
    row_counts = sync.sync_tables(run.warehouse, run.settings)
    row_counts["ed_history"] = sync.sync_history(run.warehouse, run.settings)
    if not run.options.dry_run:
        exports.export_dashboard(run.warehouse)
    for name, row_count in row_counts.items():
        print(f"{name}: {row_count} rows")


def _weekly(run: RunContext) -> None:
    """Run the weekly pipeline: ingest the latest download and publish the trends."""
    download = get_latest_download(run.read("wastewater_feed"))
    report = weekly.refresh_dashboard(run.warehouse, download, run.settings)
    print(f"{report.records_inserted} measurements added")


def _waits(run: RunContext) -> None:
    """Run the three-hourly pipeline: ingest all networks' pages and publish the wait times."""
    source_dfs = run.read("wait_pages"), run.read("hospitals")
    report = waits.refresh_waits(run.warehouse, *source_dfs, run.settings)
    print(f"{report.records_inserted} readings added")


def _cards(run: RunContext) -> None:
    """Show the synced tables as dashboard cards, in display order."""
    sections = ("current_week", "ed_current", "data_freshness")
    serving_dfs = {
        name: run.warehouse.table("serving", name).read() for name in sections
    }
    run.show(cards.cards(serving_dfs).orderBy("section", "position"))


def _changes(run: RunContext) -> None:
    """Show a raw table's change feed: inserts, updates and deletes from loads and maintenance."""
    run.show(run.warehouse.raw(run.options.table).read_changes(run.options.after))


def _dedupe(run: RunContext) -> None:
    """Deduplicate the raw tables, keeping the latest row per natural key."""
    for result in upkeep.deduplicate_all(run.warehouse, run.settings):
        print(
            f"{result.table_name}: {result.rows_before} rows before, {result.rows_after} after"
        )


def _compact(run: RunContext) -> None:
    """Compact the small files left by appends to a raw table."""
    print(f"{upkeep.compact(run.warehouse, run.options.table)} rows rewritten")


def _migrate(run: RunContext) -> None:
    """Backfill network and city in readings that predate multi-network support."""
    run.show(migration.migrate(run.warehouse, run.settings))


def _stream(run: RunContext) -> None:
    """Run a streaming job that updates a table in the `live` layer."""
    job = jobs.define(run.options.job, run.warehouse, run.read_stream, run.settings)
    if run.options.lag_minutes:
        job = replace(job, target_lag=timedelta(minutes=run.options.lag_minutes))
    if run.options.once:
        run.show(job.catch_up())
    else:
        job.start().awaitTermination()


def _status(run: RunContext) -> None:
    """Show this week's virus levels and the current emergency department wait times."""
    source_dfs = run.read("wastewater_surveillance"), run.read("ed_wait_times")
    status_df = reports.status(*source_dfs, run.settings)
    run.show(status_df.orderBy(status_df.section.desc(), "position"))


def _freshness(run: RunContext) -> None:
    """Show the freshness and size of each raw dataset."""
    run.show(
        reports.data_freshness({name: run.read(name) for name in reports.DATASETS})
    )


def _explore(run: RunContext) -> None:
    """Search the catalogue, defaulting to the saved searches."""
    phrases = run.options.phrases or packages.SAVED_SEARCHES
    run.show(packages.search(run.read("catalogue_packages"), phrases))


def _tables(run: RunContext) -> None:
    """List the warehouse's tables, or the folders of older versions that may be expired."""
    for layer, name in run.warehouse.contents():
        table = run.warehouse.table(layer, name)
        location = table.folders[0] if len(table.folders) == 1 else table.path
        summary = f"{layer}.{name}  version {table.version}  {location}"
        for line in table.unused_folders() if run.options.unused else [summary]:
            print(line)


def _sql(run: RunContext) -> None:
    """Run Spark SQL over the warehouse's tables, which are named <layer>_<name>."""
    run.warehouse.register_views()
    run.show(run.spark.sql(run.options.statement))


def _query(run: RunContext) -> None:
    """Run a query over --data with the default settings; without a name, list the queries."""
    if run.options.name:
        data_dir = run.data_dir
        run.show(QUERIES[run.options.name](run.spark, data_dir))
    else:
        for name, query_fn in QUERIES.items():
            print(f"{name:33}{query_fn.__doc__}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its command's help text."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--data", help="folder of delivered tables, each <name>.parquet"
    )
    parent_parser.add_argument(
        "--warehouse", help="folder of the tables that jobs write"
    )
    parent_parser.add_argument(
        "--settings", help="TOML file with the home area and the season"
    )
    parent_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="run as of this UTC time"
    )
    parent_parser.add_argument(
        "--dry-run", action="store_true", help="compute, but change no table"
    )
    parent_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    parent_parser.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: 50)"
    )
    parent_parser.add_argument(
        "--master", help="Spark master, if not set by spark-submit"
    )

    parser = argparse.ArgumentParser(
        "fluvane", description="Respiratory surveillance on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[RunContext], bool | None]
    ) -> argparse.ArgumentParser:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=[parent_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("init", _init)
    land_parser = add_command("land", _land)
    land_parser.add_argument("table", choices=landing.SOURCES)
    land_parser.add_argument("root", help="folder in which the fetcher saves its files")
    datasets = ("all", *ingestion.DEFAULT_LOADS, *ingestion.OPTIONAL_LOADS)
    add_command("ingest", _ingest).add_argument(
        "dataset", nargs="?", default="all", choices=datasets
    )
    add_command("stage", _stage)
    add_command("build", _build).add_argument("names", nargs="*", metavar="mart")
    add_command("analyse", _analyse).add_argument("names", nargs="*", metavar="table")
    add_command("refresh", _refresh)
    add_command("check", _check).add_argument(
        "--failing",
        nargs=3,
        metavar=("MODEL", "COLUMN", "TEST"),
        help="show one test's rows",
    )
    add_command("quarantine", _quarantine)
    add_command("sync", _sync)
    add_command("weekly", _weekly)
    add_command("waits", _waits)
    add_command("cards", _cards)
    changes_parser = add_command("changes", _changes)
    changes_parser.add_argument("table", choices=RAW_SCHEMAS)
    changes_parser.add_argument(
        "--after", type=int, default=0, help="the last version already seen"
    )
    add_command("dedupe", _dedupe)
    add_command("compact", _compact).add_argument("table", choices=RAW_SCHEMAS)
    add_command("migrate", _migrate)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=jobs.JOB_NAMES)
    stream_parser.add_argument("--once", action="store_true", help="catch up and stop")
    stream_parser.add_argument(
        "--lag-minutes", type=float, help="how far the table may fall behind"
    )
    add_command("status", _status)
    add_command("freshness", _freshness)
    add_command("explore", _explore).add_argument(
        "phrases", nargs="*", metavar="phrase"
    )
    add_command("tables", _tables).add_argument("--unused", action="store_true")
    add_command("sql", _sql).add_argument("statement")
    add_command("query", _query).add_argument(
        "name", nargs="?", choices=QUERIES, metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fluvane").setLevel(logging.INFO)
    try:
        return 1 if options.action(RunContext(options)) is False else 0
    except UsageError as error:
        parser.error(str(error))
    except Exception:
        log.exception("%s failed", options.command)
        return 1
