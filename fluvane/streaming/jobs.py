"""Registry of streaming jobs and their source tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse
from fluvane.streaming import emergency, marts, monitors, wastewater
from fluvane.streaming.refresh import StreamingRefresh

_MEASUREMENTS = "wastewater_surveillance"
_READINGS = "ed_wait_times"


def _build_job_registry(settings: Settings) -> dict[str, tuple]:
    return {
        "wastewater_ingest": (
            partial(wastewater.landed_measurements, settings=settings),
            "wastewater_feed",
        ),
        "wastewater_fact": (
            partial(wastewater.weekly_fact, settings=settings),
            _MEASUREMENTS,
        ),
        "viral_trends": (
            partial(wastewater.viral_trends, settings=settings),
            _MEASUREMENTS,
        ),
        "wastewater_marts": (partial(marts.following_marts, settings=settings),),
        "sites_reporting": (wastewater.sites_reporting, _MEASUREMENTS),
        "ed_severity": (emergency.banded_history, _READINGS),
        "ed_history_24h": (emergency.rolling_history, _READINGS),
        "ed_current": (emergency.current_board, _READINGS),
        "ed_outages": (emergency.outages, _READINGS),
        "freshness_monitor": (monitors.arrivals, _MEASUREMENTS, _READINGS),
        "positivity_alerts": (monitors.positivity_alerts, "unit_metrics"),
    }


JOB_NAMES = tuple(_build_job_registry(DEFAULTS))


def define(
    name: str,
    warehouse: Warehouse,
    open_stream: Callable[[str], DataFrame],
    settings: Settings = DEFAULTS,
) -> StreamingRefresh:
    """Build the named job, writing to the warehouse. `open_stream` opens a source table by name.

    `wastewater_marts` also needs deletes, so it reads the warehouse's change feed instead.
    """
    build_job, *source_tables = _build_job_registry(settings)[name]
    return build_job(warehouse, *map(open_stream, source_tables))
