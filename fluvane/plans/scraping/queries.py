"""Page parsing and ingestion jobs exposed as queries over a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.emergency.marts import WAIT_COLUMNS
from fluvane.plans.scraping import loads, pages
from fluvane.sources.tables import read_table
from fluvane.sources.warehouse import Warehouse


def page_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain text and last-updated timestamp of each fetched page."""
    return pages.extract_visible_text(read_table(spark, data_dir, "wait_pages"))


def extract_wait_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract durations from all text blocks with both the current and legacy parsers."""
    return pages.extract_block_durations(read_table(spark, data_dir, "wait_pages"))


def parse_prose_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wait times from pages with one sentence per hospital."""
    return _parse_listed_readings(spark, data_dir, "prose")


def parse_card_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wait times from pages with one card per hospital."""
    return _parse_listed_readings(spark, data_dir, "cards")


def parse_inline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wait times from pages with the hospital name and time on the same line."""
    return _parse_listed_readings(spark, data_dir, "inline")


def parse_rendered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wait times from browser-rendered pages with one tile per hospital or city."""
    return _parse_listed_readings(spark, data_dir, "rendered")


def parse_embedded_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wait times from embedded JSON, falling back to page text for missing hospitals."""
    readings = pages.deduplicate_readings_by_name(
        pages.parse_pages(*_read_inputs(spark, data_dir), "embedded")
    )
    return readings.select(
        "page_id", "hospital_name", "found_in", "scraped_at", *WAIT_COLUMNS
    )


def scraper_breakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed and empty page counts per network, and flag scrapers that appear broken."""
    return pages.detect_broken_scrapers(*_read_inputs(spark, data_dir)).drop("readings")


def ingest_ed_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coded pages into a new readings table, and return the appended rows."""
    return _load_and_read(spark, data_dir, loads.load_coded_pages).select(
        "page_id",
        "hospital_code",
        "hospital_name",
        "region",
        "scraped_at",
        "source_updated",
        *WAIT_COLUMNS,
    )


def ingest_ed_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wait times and patient counts from JSON feeds, and return the appended rows."""
    return _load_and_read(
        spark, data_dir, partial(loads.load_networks, layout="api")
    ).select(
        "page_id",
        "hospital_name",
        "network",
        "scraped_at",
        "source_updated",
        *WAIT_COLUMNS,
        "patients_total",
        "patients_waiting",
    )


def ingest_ed_all_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages of every network and layout in one pass, and return the appended rows."""
    return _load_and_read(spark, data_dir, loads.load_networks).select(
        "page_id",
        "hospital_name",
        "hospital_code",
        "network",
        "city",
        "region",
        "scraped_at",
        *WAIT_COLUMNS,
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "wait_pages"), read_table(
        spark, data_dir, "hospitals"
    )


def _parse_listed_readings(
    spark: SparkSession, data_dir: str, layout: str
) -> DataFrame:
    readings = pages.readings(pages.parse_pages(*_read_inputs(spark, data_dir), layout))
    return readings.select(
        "page_id", "hospital_code", "hospital_name", "scraped_at", *WAIT_COLUMNS
    )


def _load_and_read(
    spark: SparkSession, data_dir: str, load: Callable[..., object]
) -> DataFrame:
    warehouse = Warehouse.working_copy(spark)
    load(warehouse, *_read_inputs(spark, data_dir))
    return warehouse.raw(loads.TABLE).read()
