"""Build the analysis, service-level and forecast tables from a warehouse, as of the current time.

Unlike the marts, these also need the hospital list and unit metrics from the data directory.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame

from fluvane.plans.emergency import marts as emergency
from fluvane.plans.emergency import service
from fluvane.plans.forecasts import beds, features, surges, untracked, waits
from fluvane.plans.operations import reports
from fluvane.plans.operations.build import Layers, write_layers
from fluvane.plans.quality import targets
from fluvane.plans.units import positivity, pressure
from fluvane.plans.wastewater import coverage, signals
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse


def build_analyses(
    warehouse: Warehouse,
    hospitals: DataFrame,
    metrics: DataFrame,
    table_names: Collection[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the named tables (all by default) and return a summary of what was built."""
    wastewater, readings, run_log = (
        warehouse.raw(name).read()
        for name in ("wastewater_surveillance", "ed_wait_times", "ingestion_log")
    )
    layers = {
        **_define_signal_tables(wastewater, readings, hospitals, metrics, settings),
        **_define_service_level_tables(
            wastewater, readings, hospitals, run_log, settings
        ),
        **_define_forecast_tables(wastewater, readings, hospitals, metrics, settings),
    }
    return write_layers(warehouse, layers, table_names)


def _define_signal_tables(
    wastewater: DataFrame,
    readings: DataFrame,
    hospitals: DataFrame,
    metrics: DataFrame,
    settings: Settings,
) -> Layers:
    ed_inputs = readings, hospitals
    tables = {
        "city_weighted_load": lambda: signals.city_weighted_load(wastewater),
        "load_vs_35_day_baseline": lambda: signals.load_vs_baseline(
            wastewater, days=35
        ),
        "load_vs_past_seasons": lambda: signals.load_vs_past_seasons(wastewater),
        "ed_latest_per_hospital": lambda: emergency.latest_per_hospital(
            readings, settings
        ),
        "approx_wait_percentiles": lambda: service.wait_percentiles(readings),
        "positivity_trends": lambda: positivity.trends(metrics, settings),
        "positivity_activity_tiers": lambda: positivity.activity_tiers(metrics),
        "positivity_alert_episodes": lambda: positivity.alert_episodes(metrics),
        "positivity_growth_fit": lambda: positivity.fit_monthly_growth(metrics),
        "bed_occupancy_gap": lambda: pressure.bed_gap(metrics),
        "regional_pressure_board": lambda: pressure.pressure_board(
            metrics, *ed_inputs, wastewater
        ),
        "wastewater_ed_lead_lag": lambda: pressure.correlate_wastewater_with_waits(
            wastewater, *ed_inputs
        ),
        "positivity_ed_regression": lambda: pressure.regress_wait_on_positivity(
            metrics, *ed_inputs
        ),
    }
    return {"analysis": tables}


def _define_service_level_tables(
    wastewater: DataFrame,
    readings: DataFrame,
    hospitals: DataFrame,
    run_log: DataFrame,
    settings: Settings,
) -> Layers:
    ed_inputs = readings, hospitals
    tables = {
        "freshness_sla_breaches": lambda: targets.check_freshness_slas(
            wastewater, *ed_inputs, settings
        ),
        "wastewater_completeness": lambda: coverage.completeness(wastewater),
        "wastewater_site_coverage": lambda: coverage.site_coverage(wastewater),
        "ed_scrape_uptime": lambda: service.scrape_uptime(*ed_inputs, settings),
        "ingestion_run_health": lambda: reports.run_health(run_log),
    }
    return {"ops": tables}


def _define_forecast_tables(
    wastewater: DataFrame,
    readings: DataFrame,
    hospitals: DataFrame,
    metrics: DataFrame,
    settings: Settings,
) -> Layers:
    inputs = readings, hospitals, metrics
    current_hour = settings.now.replace(minute=0, second=0, microsecond=0)
    last_full_day = settings.today - timedelta(days=1)
    tables = {
        "ed_demand_features": lambda: features.add_demand_features(
            readings, hospitals, wastewater, metrics
        ),
        "ed_seasonal_naive": lambda: waits.forecast_seasonal_naive(
            readings, current_hour
        ),
        "ed_waits_48h": lambda: waits.forecast_waits(*inputs, current_hour),
        "ed_surge_72h": lambda: surges.predict_surges(*inputs, last_full_day),
        "bed_demand_14d": lambda: beds.forecast_beds(metrics, settings.today),
        "untracked_ed_busyness": lambda: untracked.estimate_untracked_waits(
            *inputs, settings
        ),
    }
    return {"forecast": tables}
