"""Run the data tests across the raw tables, staging models and marts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fluvane.functions.dates import timestamp_literal
from fluvane.functions.text import display_name
from fluvane.plans.emergency.marts import current_status
from fluvane.plans.quality import suites
from fluvane.plans.quality.suites import CheckReport, Suite
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse


def build_models(
    warehouse: Warehouse, hospitals_df: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, list[Suite]]:
    """Build each layer's models and suites. Staging models are views; the mart is materialized."""
    tables = {name: warehouse.raw(name).read() for name in suites.TESTED_TABLES}
    measurements_df = tables["wastewater_surveillance"]
    readings_df = tables["ed_wait_times"]
    mart_table = warehouse.table("surveillance", "ed_current")
    current_waits_df = current_status(readings_df)
    mart_table.replace(current_waits_df)
    return {
        "raw": suites.raw_suites(tables, hospitals_df, settings),
        "staging": [
            replace(
                suites.wastewater_suite(measurements_df, settings),
                name="stg_wastewater",
            ),
            replace(
                suites.readings_suite(readings_df, hospitals_df, settings),
                name="stg_ed_wait_times",
            ),
        ],
        "mart": [
            suites.current_waits_suite(
                current_waits_df if warehouse.dry_run else mart_table.read()
            )
        ],
    }


def run_all_tests(
    warehouse: Warehouse,
    suites_by_layer: dict[str, list[Suite]],
    settings: Settings = DEFAULTS,
) -> CheckReport:
    """Run every test and write the results, with an overall pass flag, to `ops.data_tests`."""
    layer_by_model = {
        suite.name: layer
        for layer, layer_suites in suites_by_layer.items()
        for suite in layer_suites
    }
    report = suites.run_suites(
        *(suite for layer_suites in suites_by_layer.values() for suite in layer_suites)
    )
    results_df = report.results.withColumnRenamed("table_name", "model").select(
        display_name(col("model"), layer_by_model).alias("layer"),
        "*",
        lit(report.passed).alias("run_passed"),
        timestamp_literal(settings.now).alias("tested_at"),
    )
    warehouse.table("ops", "data_tests").replace(results_df)
    return replace(report, results=results_df)


def failing_rows(
    suites_by_layer: dict[str, list[Suite]], model: str, column: str, test: str
) -> DataFrame:
    """Return the rows of `model` that fail `test` on `column`."""
    suites_by_name = {
        suite.name: suite
        for layer_suites in suites_by_layer.values()
        for suite in layer_suites
    }
    return suites_by_name[model].failing_rows(column, test)
