"""Parse fetched pages into text, readings and a per-network health report.

The input can contain duplicate pages. They are deduplicated after parsing, when rows are small,
to avoid shuffling the HTML.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    translate,
    when,
)

from fluvane.functions.durations import duration, legacy_duration
from fluvane.functions.logic import bind, is_true
from fluvane.functions.markup import extract_last_updated, page_text, text_blocks
from fluvane.functions.text import normalize_whitespace
from fluvane.operators.joins import join_dimension
from fluvane.operators.newest import first_per_key, overall
from fluvane.plans.scraping.layouts import READERS, Page
from fluvane.plans.scraping.rosters import MAX_ROSTER_SIZE, with_rosters

GOOD, EMPTY, FAILED = "good", "empty", "failed"


def extract_visible_text(pages: DataFrame) -> DataFrame:
    """Return each page as a single line of plain text with its last-updated timestamp."""
    html = col("html")
    return pages.select(
        "page_id",
        normalize_whitespace(page_text(html)).alias("page_text"),
        extract_last_updated(html).alias("source_updated"),
    ).distinct()


def extract_block_durations(pages: DataFrame) -> DataFrame:
    """Return the duration of each text block that has one, alongside the legacy parser's result."""

    def parse_current_and_legacy(block: Column) -> Column:
        legacy_minutes = legacy_duration(block).wait_total_minutes
        return bind(
            duration(block),
            lambda wait: wait.withField("legacy_total_minutes", legacy_minutes),
        )

    waits = transform(text_blocks(col("html")), parse_current_and_legacy)
    return (
        pages.filter(_is_successful_fetch())
        .select("page_id", posexplode_outer(waits).alias("block_no", "wait"))
        .filter(col("wait").isNotNull())
        .select("page_id", "block_no", "wait.*")
        .distinct()
    )


def parse_pages(
    pages: DataFrame,
    hospitals: DataFrame,
    layout: str | None = None,
    longest_roster: int = MAX_ROSTER_SIZE,
) -> DataFrame:
    """Return one row per page with its `readings` array and `outcome`.

    If `layout` is given, run only that reader on pages from networks that use it. Otherwise, parse
    all pages in a single pass. An unparseable page never fails the job: it has no readings and
    retains its `html` for inspection.
    """
    if layout:
        hospitals = hospitals.filter(col("layout") == layout)
    has_readings = size("readings") > 0
    return (
        with_rosters(pages, hospitals, "inner" if layout else "left", longest_roster)
        .withColumn("readings", _page_readings(*([layout] if layout else READERS)))
        .select(
            "page_id",
            "network",
            "url",
            "fetched_at",
            "http_status",
            extract_last_updated(col("html")).alias("page_updated"),
            "readings",
            when(has_readings, GOOD)
            .when(_is_successful_fetch(), EMPTY)
            .otherwise(FAILED)
            .alias("outcome"),
            when(~has_readings, col("html")).alias("html"),
        )
        .dropDuplicates(["page_id"])
    )


def readings(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per reading, with the page's network and fetch time."""
    is_feed = col("found_in") == "feed"
    source_updated = when(is_feed, col("source_updated")).otherwise(col("page_updated"))
    return (
        parsed.select(
            "page_id",
            "network",
            col("fetched_at").alias("scraped_at"),
            "page_updated",
            posexplode_outer("readings").alias("precedence", "reading"),
        )
        .filter(col("precedence").isNotNull())
        .select("*", "reading.*", "reading.wait.*")
        .withColumn("source_updated", source_updated)
        .drop("reading", "wait", "page_updated")
    )


def deduplicate_readings_by_name(parsed: DataFrame) -> DataFrame:
    """Keep the first reading per page and hospital name, in order of reader precedence."""
    return first_per_key(readings(parsed), ["page_id", "hospital_name"], ["precedence"])


def resolve_hospitals(readings_df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Look up hospital code, city and region, deriving the code from the name if unmatched."""
    join_keys = ("network", "hospital_name")
    lookup_columns = ("hospital_code", "city", "region")
    hospital_lookup = first_per_key(
        hospitals.select(*join_keys, *lookup_columns), join_keys, ["hospital_code"]
    )
    derived_code = translate(lower("hospital_name"), " ", "_")
    return (
        join_dimension(readings_df.drop(*lookup_columns), hospital_lookup, join_keys)
        .withColumn("hospital_code", coalesce("hospital_code", derived_code))
        .fillna("", ["city", "region"])
    )


def outcomes_by_network(parsed: DataFrame) -> DataFrame:
    """Return each network's page counts by outcome, reading count and last good fetch time."""
    outcome = col("outcome")
    return parsed.groupBy("network").agg(
        count("*").alias("pages"),
        *(
            count_if(outcome == status).alias(f"{status}_pages")
            for status in (FAILED, GOOD, EMPTY)
        ),
        F.sum(size(array_distinct("readings.hospital_name"))).alias("readings"),
        F.max(when(outcome == GOOD, col("fetched_at"))).alias("last_good_at"),
    )


def detect_broken_scrapers(
    pages: DataFrame,
    hospitals: DataFrame,
    max_staleness: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Flag networks with no readings within `max_staleness` of the latest fetch overall."""
    is_recent = col("last_good_at") >= overall(pages, F.max("fetched_at")) - lit(
        max_staleness
    )
    return outcomes_by_network(parse_pages(pages, hospitals)).withColumn(
        "is_broken", ~is_true(is_recent)
    )


def _is_successful_fetch() -> Column:
    return (col("http_status") == 200) & col("html").isNotNull()


@cache
def _page_readings(*layouts: str) -> Column:
    """Return an expression for the layouts' readings. Cached because it is slow to build."""
    page = Page(col("html"))
    fetch_succeeded = _is_successful_fetch()

    def read_layout(layout: str) -> Column:
        hospitals = F.filter("hospitals", lambda hospital: hospital.layout == layout)
        should_parse = fetch_succeeded & array_contains("layouts", layout)
        return coalesce(when(should_parse, READERS[layout](page, hospitals)), array())

    return F.filter(
        concat(*map(read_layout, layouts)), lambda reading: reading.isNotNull()
    )
