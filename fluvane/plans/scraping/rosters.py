"""Join each page to its roster of candidate hospitals.

Most networks have only a few hospitals, so each page gets the full roster. For a large network,
that would amount to a cross join of pages and hospitals, so each page gets only the hospitals
matched by a name index. The readers and the index both match the same case-folded terms exactly
against the same case-folded text, so this pruning does not change the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    sort_array,
)

from fluvane.operators.joins import join_dimension, salted_join, compute_salt_buckets
from fluvane.operators.mentions import find_candidate_mentions
from fluvane.plans.scraping.layouts import Page, roster_entry, search_terms
from fluvane.session import run_concurrently

MAX_ROSTER_SIZE = 200


def with_rosters(
    pages: DataFrame,
    hospitals: DataFrame,
    how: str,
    max_roster_size: int = MAX_ROSTER_SIZE,
) -> DataFrame:
    """Join each page to its network's `layouts` and an array of candidate `hospitals`."""
    roster_entries = hospitals.select(
        "network", "layout", roster_entry().alias("hospital")
    )
    large_networks = (
        roster_entries.groupBy("network")
        .count()
        .filter(col("count") > max_roster_size)
        .select("network")
    )
    no_large_networks, salt_buckets = run_concurrently(
        pages.sparkSession,
        [large_networks.isEmpty, lambda: compute_salt_buckets(pages, "network")],
    )

    def join_rosters(entries: DataFrame) -> DataFrame:
        return salted_join(
            pages, _build_rosters(entries), "network", salt_buckets, "page_id", how
        )

    if no_large_networks:
        return join_rosters(roster_entries)

    large_network_entries = join_dimension(
        roster_entries, large_networks, ["network"], "left_semi"
    )
    small_network_entries = join_dimension(
        roster_entries, large_networks, ["network"], "left_anti"
    )
    # Large networks keep their layouts, but their rosters start empty and are populated per page.
    pages_with_rosters = join_rosters(
        small_network_entries.unionByName(
            large_network_entries.drop("hospital"), allowMissingColumns=True
        )
    )
    return (
        join_dimension(
            pages_with_rosters,
            _find_mentioned_hospitals(pages, large_network_entries),
            ["network", "page_id"],
        )
        .withColumn("hospitals", coalesce("mentioned", "hospitals"))
        .drop("mentioned")
    )


def _build_rosters(roster_entries: DataFrame) -> DataFrame:
    return roster_entries.groupBy("network").agg(
        collect_set("layout").alias("layouts"),
        sort_array(collect_list("hospital")).alias("hospitals"),
    )


def _find_mentioned_hospitals(pages: DataFrame, roster_entries: DataFrame) -> DataFrame:
    phrases = roster_entries.withColumn(
        "phrase", explode(search_terms(col("hospital")))
    )
    page = Page(col("html"))
    searchable_text = concat_ws("\n", page.text, page.blocks)
    return (
        find_candidate_mentions(pages, searchable_text, phrases, "network", "page_id")
        .join(phrases, ["network", "phrase"])
        .groupBy("network", "page_id")
        .agg(sort_array(collect_set("hospital")).alias("mentioned"))
    )
