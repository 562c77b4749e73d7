"""Three-hourly pipeline from fetched pages to the dashboard's current and historical wait times."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fluvane.plans.loading import LoadReport, run_with_logging
from fluvane.plans.quality.suites import readings_suite, run_suites
from fluvane.plans.scraping import loads
from fluvane.plans.serving import sync
from fluvane.session import run_concurrently
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse


def refresh_waits(
    warehouse: Warehouse,
    pages: DataFrame,
    hospitals: DataFrame,
    settings: Settings = DEFAULTS,
) -> LoadReport:
    """Load all networks' pages, log the load, run data quality checks and publish wait times.

    Each step is atomic and leaves published rows unchanged on a rerun, so an interrupted run can be
    retried. Unparseable pages are quarantined and failed checks are recorded in `ops.ed_checks`;
    neither blocks publishing.
    """
    load = partial(loads.load_networks, warehouse, pages, hospitals, settings)
    report = run_with_logging(warehouse, "ed_all_networks", load).raise_on_failure()
    raw = warehouse.raw(loads.TABLE).read()

    def record_checks() -> None:
        checks = run_suites(readings_suite(raw, hospitals, settings))
        warehouse.table("ops", "ed_checks").replace(checks.results)

    recent_readings = sync.read_recent_readings(warehouse, settings)
    run_concurrently(
        warehouse.spark,
        [
            record_checks,
            partial(
                sync.publish, warehouse, "ed_current", sync.ed_status(raw), settings
            ),
            partial(sync.merge_history, warehouse, recent_readings, settings),
        ],
    )
    return report
