"""Build the marts from the raw layer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from fluvane.operators.shapes import create_summary_df
from fluvane.plans.archive import marts as archive
from fluvane.plans.emergency import marts as emergency
from fluvane.plans.operations import reports
from fluvane.plans.wastewater import marts as wastewater
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse

SOURCE_TABLES = (*reports.DATASETS, "ingestion_log")

# Maps layer -> table name -> DataFrame builder. Builders are only called for the requested tables.
Layers = dict[str, dict[str, Callable[[], DataFrame]]]


def define_marts(
    raw_tables: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> Layers:
    """Return a builder for each mart over the given raw tables, grouped by layer."""
    measurements_df = raw_tables["wastewater_surveillance"]
    readings_df = raw_tables["ed_wait_times"]
    cases_df = raw_tables["school_cases"]
    outbreaks_df = raw_tables["outbreaks"]
    return {
        "surveillance": {
            "fct_wastewater_weekly": lambda: wastewater.build_weekly_fact(
                measurements_df, settings
            ),
            "current_week_summary": lambda: wastewater.current_week(
                measurements_df, settings
            ),
            "viral_trends": lambda: wastewater.viral_trends(measurements_df, settings),
            "site_trends": lambda: wastewater.site_trends(measurements_df, settings),
            "season_summary": lambda: wastewater.season_summary(
                measurements_df, settings
            ),
            "ed_wait_history": lambda: emergency.wait_history(readings_df),
            "ed_current": lambda: emergency.current_status(readings_df),
        },
        "historical": {
            "fct_school_cases": lambda: archive.school_case_fact(cases_df),
            "school_infection_trends": lambda: archive.infection_trends(cases_df),
            "school_cases_by_board": lambda: archive.cases_by_board(cases_df),
            "school_weekly_summary": lambda: archive.weekly_summary(cases_df),
            "top_municipalities": lambda: archive.top_municipalities(cases_df),
            "education_outbreaks": lambda: archive.education_outbreaks(outbreaks_df),
            "outbreak_summary": lambda: archive.outbreak_summary(outbreaks_df),
        },
        "ops": {
            "data_freshness": lambda: reports.data_freshness(raw_tables),
            "ingestion_run_history": lambda: reports.run_history(
                raw_tables["ingestion_log"]
            ),
        },
    }


def build_marts(
    warehouse: Warehouse,
    mart_names: Collection[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the named marts (default: all) from one raw snapshot and return their row counts."""
    raw_tables = {name: warehouse.raw(name).read() for name in SOURCE_TABLES}
    return write_layers(warehouse, define_marts(raw_tables, settings), mart_names)


def write_layers(
    warehouse: Warehouse, layers: Layers, table_names: Collection[str] = ()
) -> DataFrame:
    """Write the named tables (default: all) concurrently and return their row counts."""
    defined_tables = [
        (layer, name) for layer, builders in layers.items() for name in builders
    ]
    if unknown_names := set(table_names) - {name for _, name in defined_tables}:
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown_names))}")

    def write_table(layer: str, name: str) -> tuple[str, str, int]:
        return (
            name,
            layer,
            warehouse.table(layer, name).replace(layers[layer][name]())["rows"],
        )

    jobs = (
        partial(write_table, layer, name)
        for layer, name in defined_tables
        if not table_names or name in table_names
    )
    row_counts = run_concurrently(warehouse.spark, jobs)
    return create_summary_df(
        warehouse.spark, row_counts, "mart string, layer string, row_count bigint"
    )
