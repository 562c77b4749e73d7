"""Classify URLs as allowed or blocked without joining pages to the rules or the blocklist.

A URL's *candidate keys* are all rules and blocklist entries that could match it. The candidate
keys of all pages form the universe of a Bloom filter cascade, which gives an exact membership test
for those keys. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from fluvane.llm.bloom_cascade import BloomCascade
from fluvane.llm.common.frames import nest_columns, unnest_columns
from fluvane.llm.common.scratch import scratch_tables
from fluvane.session import materialize

# Hostname keywords that indicate gambling, adult, pill-selling, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino escort pills poker porn spam xxx".split()
)

# A key is a tag followed by a host and a path. All tags must have the same length.
_ALLOW = "allow"
_BLOCK = "block"
_LISTED = "list:"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (from the first `://` to `/`, `?` or `#`); empty if none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return _ascii_lower(host)


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def build_keyword_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Build a fallback for a curated blocklist: each distinct page `host` with a keyword token."""
    hosts = pages.select(url_host(col("url")).alias("host"))
    return hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    ).distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    *,
    bits_per_key: int = 8,
    keys_per_cascade: int = 1_000_000,
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each page's `url`.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match (host plus path) wins;
    ties go to block rules, then to the lexicographically last rule. If no rule matches, `rule` is
    null and the page is blocked if its host or a parent domain is a `host` in the `blocklist`.

    Each cascade is embedded in the query plan, so it is limited to about `keys_per_cascade` listed
    keys. Larger sets are hash-partitioned across several cascades, each applied in a separate
    pass. Only entries that match a page count toward the limit, regardless of list size.

    All input rows are returned. A null URL, or one without `://`, has an empty host and path and is
    allowed. A null rule path is treated as empty. Entries with no host, an unknown verdict or a
    non-empty path without a leading slash never match. Duplicate entries count once.
    """
    entries = _union_rules_and_blocklist(rules, blocklist)
    df = nest_columns(pages, host=url_host(col("url")), path=url_path(col("url")))
    keys = _KeyShapes.of(entries).keys(col("host"), col("path"))
    candidate_keys = df.select(explode(keys).alias("key"), lit(True).alias("sought"))
    listed_keys = entries.select(concat("tag", "host", "path"), lit(False))

    with scratch_tables(pages.sparkSession) as write_scratch:
        universe = write_scratch(
            candidate_keys.union(listed_keys)
            .groupBy("key")
            .agg(
                bool_or("sought").alias("sought"),
                bool_or(~col("sought")).alias("listed"),
            )
            .filter("sought")
        )
        num_partitions = max(
            1, math.ceil(universe.filter("listed").count() / keys_per_cascade)
        )
        df = df.withColumn("found", array().cast("array<string>"))
        for partition_id in range(num_partitions):
            partition_df = universe.filter(
                _hash_partition_id(col("key"), num_partitions) == partition_id
            )
            matches = _filter_listed_keys(
                keys,
                BloomCascade.of(partition_df, bits_per_key, write_scratch),
                partition_id,
                num_partitions,
            )
            previous_df = materialize(df) if partition_id else df
            df = previous_df.withColumn("found", concat("found", matches))

    matched_rules = F.filter("found", lambda key: ~key.startswith(_LISTED))
    rules_with_length = transform(
        matched_rules, lambda key: struct(F.length(key), key.alias("key"))
    )
    blocklist_verdict = when(size("found") > 0, _BLOCK).otherwise(_ALLOW)
    return unnest_columns(
        df.withColumn("winner", array_max(rules_with_length)["key"]),
        host=col("host"),
        path=col("path"),
        rule=substr("winner", lit(len(_ALLOW) + 1)),
        verdict=coalesce(left("winner", lit(len(_ALLOW))), blocklist_verdict),
    )


def _union_rules_and_blocklist(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Normalize valid rules and blocklist entries to a common `tag`, `host`, `path` schema."""
    host = _ascii_lower(col("host")).alias("host")
    rule_entries = rules.filter(col("verdict").isin(_ALLOW, _BLOCK)).select(
        col("verdict").alias("tag"), host, coalesce("path", lit("")).alias("path")
    )
    entries = rule_entries.union(blocklist.select(lit(_LISTED), host, lit("")))
    return entries.filter(col("host").rlike("^[^/]+$") & col("path").rlike("^(/|$)"))


@dataclass(frozen=True)
class _KeyShapes:
    """The maximum host label count and the distinct path lengths across all entries.

    Only keys within these limits can match, which bounds the number of candidate keys regardless
    of URL length.
    """

    labels: int
    path_lengths: list[int]

    @classmethod
    def of(cls, entries: DataFrame) -> _KeyShapes:
        max_labels = F.max(size(split("host", r"\.")))
        row = entries.agg(max_labels, collect_set(F.length("path"))).first()
        return cls(row[0] or 1, row[1] or [0])

    def keys(self, host: Column, path: Column) -> Column:
        host_suffixes = (
            substring_index(host, ".", -count) for count in range(1, self.labels + 1)
        )
        domains = array_distinct(array(*host_suffixes))
        prefixes = [substring(path, 1, length) for length in self.path_lengths]

        def build_domain_keys(domain: Column) -> Column:
            rule_keys = (
                concat(lit(tag), domain, p)
                for tag in (_ALLOW, _BLOCK)
                for p in prefixes
            )
            return array(concat(lit(_LISTED), domain), *rule_keys)

        return array_distinct(flatten(transform(domains, build_domain_keys)))


def _filter_listed_keys(
    keys: Column, cascade: BloomCascade, partition_id: int, num_partitions: int
) -> Column:
    return F.filter(
        keys,
        lambda key: (_hash_partition_id(key, num_partitions) == partition_id)
        & cascade.contains(key),
    )


def _hash_partition_id(key: Column, num_partitions: int) -> Column:
    return pmod(F.hash(key), lit(num_partitions))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
