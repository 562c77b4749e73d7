"""Single entry point for the scheduled loads."""

from __future__ import annotations

from functools import partial

from fluvane.plans.archive.loads import load_outbreaks, load_school_cases
from fluvane.plans.loading import LoadReport, run_with_logging
from fluvane.plans.scraping.loads import load_coded_pages, load_networks
from fluvane.plans.units.reports import snapshot_region
from fluvane.plans.wastewater.files import load_files
from fluvane.plans.wastewater.loads import (
    get_latest_download,
    load_new_weeks,
    merge_revisions,
)
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.tables import read_table
from fluvane.sources.warehouse import Warehouse

# `all` runs the default loads in this order. Optional loads must be requested by name.
DEFAULT_LOADS = (
    "school_cases",
    "outbreaks",
    "wastewater_surveillance",
    "ed_wait_times",
)
OPTIONAL_LOADS = (
    "wastewater_revisions",
    "wastewater_files",
    "ed_all_networks",
    "region_metrics",
)


def run_loads(
    warehouse: Warehouse,
    data_dir: str,
    dataset: str = "all",
    settings: Settings = DEFAULTS,
) -> list[LoadReport]:
    """Load one dataset, or all default datasets, from the source tables in `data_dir`.

    Each load is logged, and a failure does not stop the remaining loads. Loads are idempotent, so
    an interrupted run can be recovered by rerunning it.
    """
    if dataset not in ("all", *DEFAULT_LOADS, *OPTIONAL_LOADS):
        raise ValueError(f"unknown dataset {dataset!r}")
    return [
        run_with_logging(
            warehouse,
            name,
            partial(_load_dataset, warehouse, data_dir, name, settings),
            data_dir,
        )
        for name in (DEFAULT_LOADS if dataset == "all" else [dataset])
    ]


def _load_dataset(
    warehouse: Warehouse, data_dir: str, dataset: str, settings: Settings
) -> LoadReport:
    read_source = partial(read_table, warehouse.spark, data_dir)
    match dataset:
        case "school_cases":
            return load_school_cases(
                warehouse, read_source("catalogue_pages"), settings
            )
        case "outbreaks":
            return load_outbreaks(warehouse, read_source("catalogue_pages"), settings)
        case "wastewater_surveillance":
            return load_new_weeks(
                warehouse, get_latest_download(read_source("wastewater_feed")), settings
            )
        case "wastewater_revisions":
            return merge_revisions(
                warehouse, get_latest_download(read_source("wastewater_feed")), settings
            )
        case "wastewater_files":
            return load_files(warehouse, read_source("wastewater_feed"), settings)
        case "ed_wait_times":
            return load_coded_pages(
                warehouse, read_source("wait_pages"), read_source("hospitals"), settings
            )
        case "ed_all_networks":
            return load_networks(
                warehouse, read_source("wait_pages"), read_source("hospitals"), settings
            )
        case _:
            return snapshot_region(
                warehouse, read_source("unit_metrics"), settings.region
            )
