"""Extract the main text of web pages, choosing the container by majority vote within each host.

A single page is unreliable, since its article may be shorter than its sidebar. Pages from the same
host share a template, however, so each page votes for the tag-and-class path of its top-ranked
container. Votes are aggregated by host, and a second pass extracts text using the winning paths.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from fluvane.llm.common.frames import nest_columns, join_skewed, unnest_columns
from fluvane.llm.common.scratch import Materializer, scratch_tables
from fluvane.llm.common.workers import get_result_fields, flat_map_texts, apply_text_udf
from fluvane.llm.html_pages import Page
from fluvane.llm.urls import url_host
from fluvane.session import materialize

# A host's list of winning paths is copied to each of its pages. Hosts above this limit are flagged
# `varied`, and their pages look up paths with a join instead, to avoid O(pages * paths) work.
_MAX_PATH_LIST_SIZE = 8


def select_consensus_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return one row per `host` and winning `path` (both hashed), with its `votes`.

    A path wins if it ranks first on at least `min_votes` pages and on a majority of the host's
    `pages` that have text at that path. A host can therefore have a winner for every template.
    Votes are pre-aggregated before the shuffle, so large hosts do not cause skew.
    """
    html_df = pages.select(
        _host_hash().alias("host"), _sanitize_utf8("html").alias("text")
    ).dropna()
    return (
        flat_map_texts(
            html_df, _cast_votes, "host long, path long, pages long, votes long"
        )
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.sum("votes").alias("votes"))
        .filter((col("votes") >= min_votes) & (2 * col("votes") > col("pages")))
    )


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Extract the article from each page's `html` into `text`, and add a `by_consensus` flag.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A page with none of its host's winning paths, or no host in its `url`, falls
    back to its own top-ranked container, taking the first in case of a tie.

    All rows are returned, and duplicate rows vote separately. A null or empty page gets empty text.
    """
    # Use a hash as the join key for pages without a host, to avoid skew on the null key.
    df = nest_columns(pages, host=coalesce(_host_hash(), xxhash64("url", "html")))
    with scratch_tables(pages.sparkSession) as checkpoint:
        winners = checkpoint(select_consensus_paths(pages, min_votes))
        hosts = materialize(_aggregate_paths_by_host(winners))
        df = join_skewed(df, hosts, "host", "votes", "left")
        is_varied = col("varied").eqNullSafe(True)
        if not hosts.filter(is_varied).isEmpty():
            varied_df = _with_best_page_path(
                df.filter(is_varied).select("row", "host"), winners, checkpoint
            )
            df = df.filter(~is_varied).select("row", "paths").unionByName(varied_df)
    df = df.withColumn("text", _sanitize_utf8("row.html"))
    extracted = apply_text_udf(
        df, _extract, "text string, by_consensus boolean", "paths"
    )
    return unnest_columns(extracted, **get_result_fields("text", "by_consensus"))


def _aggregate_paths_by_host(winners: DataFrame) -> DataFrame:
    """Aggregate winners by `host` into total `votes`, a `varied` flag and, if not varied, `paths`."""
    is_varied = (count("*") > _MAX_PATH_LIST_SIZE).alias("varied")
    hosts = winners.groupBy("host").agg(F.sum("votes").alias("votes"), is_varied)
    inline_paths = winners.join(hosts.filter("NOT varied"), "host", "left_semi")
    return hosts.join(
        inline_paths.groupBy("host").agg(collect_list("path").alias("paths")),
        "host",
        "left",
    )


def _with_best_page_path(
    df: DataFrame, winners: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Add `paths` to each nested page, holding its top-ranked path among the host's winners, if any."""
    html = _sanitize_utf8("row.html")
    join_key = struct("host", "path").alias("entry")
    df = df.withColumn("page", struct("host", unhex(sha2(html, 256)).alias("digest")))
    parsed = apply_text_udf(
        df.select("page", html.alias("text")), _ranked_paths, "paths array<long>"
    )
    ranked = checkpoint(
        parsed.groupBy("page", col("found.paths").alias("paths")).count()
    )
    candidates = ranked.select(
        "page", "count", "page.host", posexplode("paths").alias("rank", "path")
    ).withColumn("entry", join_key)
    best_paths = (
        join_skewed(candidates, winners.select(join_key, "pages"), "entry", "pages")
        .groupBy("page", "count")
        .agg(array(min_by("path", "rank")).alias("paths"))
    )
    return join_skewed(df, materialize(best_paths), "page", "count", "left").select(
        "row", "paths"
    )


def _host_hash() -> Column:
    host = url_host(col("url"))
    return when(host != "", xxhash64(host))


def _sanitize_utf8(html_col: str) -> Column:
    return coalesce(make_valid_utf8(html_col), lit(""))


def _cast_votes(batch: pa.RecordBatch) -> tuple:
    """For each host and path, count the pages with text at that path and those that rank it first."""
    page_counts, votes = Counter(), Counter()
    for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
        ranked = [(host, container.path) for container in Page.read(html).containers()]
        page_counts.update(set(ranked))
        votes.update(ranked[:1])
    hosts, paths = ([key[i] for key in page_counts] for i in (0, 1))
    return hosts, paths, list(page_counts.values()), [votes[key] for key in page_counts]


def _ranked_paths(htmls: pa.Array) -> tuple:
    """Return each page's container paths, ranked best first."""
    return (
        [
            [container.path for container in Page.read(html).containers()]
            for html in htmls.to_pylist()
        ],
    )


def _extract(htmls: pa.Array, winners: pa.Array) -> tuple:
    texts, by_consensus = [], []
    for html, paths in zip(htmls.to_pylist(), winners.to_pylist()):
        page = Page.read(html)
        ranked = page.containers()
        matched = [container for container in ranked if container.path in (paths or ())]
        texts.append(page.text_of((matched or ranked)[0]) if ranked else "")
        by_consensus.append(bool(matched))
    return texts, by_consensus
