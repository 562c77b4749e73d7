"""Weekly pipeline from a new wastewater download to the dashboard's trends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fluvane.plans.loading import LoadReport
from fluvane.plans.operations.upkeep import deduplicate_new_weeks
from fluvane.plans.quality.suites import run_suites, wastewater_suite
from fluvane.plans.serving.sync import filter_chart_trends, publish
from fluvane.plans.wastewater import loads, marts
from fluvane.session import cached, run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse, download: DataFrame, settings: Settings = DEFAULTS
) -> LoadReport:
    """Load and deduplicate new weeks, run data quality checks, and rebuild and publish the trends.

    Each step is atomic and idempotent, so an interrupted run can be retried. Failed checks are
    recorded in `ops.wastewater_checks` and do not block publishing.
    """
    report = loads.load_new_weeks(warehouse, download, settings)
    deduplicate_new_weeks(warehouse)
    raw = warehouse.raw(loads.TABLE).read()

    def record_checks() -> None:
        checks = run_suites(wastewater_suite(raw, settings))
        warehouse.table("ops", "wastewater_checks").replace(checks.results)

    def publish_trends() -> None:
        trends = marts.viral_trends(raw, settings)
        with cached(trends):
            warehouse.table("surveillance", "viral_trends").replace(trends)
            publish(
                warehouse,
                "viral_trends",
                filter_chart_trends(trends, settings),
                settings,
            )

    run_concurrently(warehouse.spark, [record_checks, publish_trends])
    return report
