"""Match a large set of phrases against texts without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    format_string,
    regexp_extract_all,
    when,
    xxhash64,
)

from fluvane.functions.logic import all_not_null
from fluvane.operators.joins import join_dimension
from fluvane.operators.newest import first_per_key
from fluvane.session import materialize

# Each phrase uses the longest anchor length that fits. Texts are tokenized once per length in use.
_ANCHOR_LENGTHS = (8, 4, 2, 1, 0)


def find_candidate_mentions(
    df: DataFrame, text: Column, phrases: DataFrame, group_key: str, row_id: str
) -> DataFrame:
    """Return candidate (group_key, row_id, phrase) matches between texts and phrases in a group.

    Each `phrase` is indexed by its anchor: its character n-gram shared by the fewest phrases in
    the group. A text can contain the phrase only if it contains the anchor, so an equi-join on
    anchors finds all mentions with few false positives. The caller must verify the candidates.
    """
    # Materialize the anchors so Spark knows their size when deciding whether to broadcast them.
    anchors = materialize(
        _select_anchors(phrases.select(group_key, "phrase"), group_key)
    )
    anchor_lengths = anchors.groupBy(group_key).agg(
        collect_set(F.length("run")).alias("lengths")
    )
    join_key = xxhash64(group_key, "run").alias("key")
    return (
        join_dimension(df, anchor_lengths, [group_key], "inner")
        .select(group_key, row_id, "lengths", text.alias("text"))
        .withColumn("length", explode_outer("lengths"))
        .withColumn("run", explode(_char_ngrams(col("text"), col("length"))))
        .select(row_id, join_key)
        .join(anchors.select(group_key, "phrase", join_key), "key")
        .select(group_key, row_id, "phrase")
    )


def _select_anchors(phrases: DataFrame, group_key: str) -> DataFrame:
    length = coalesce(
        *(when(F.length("phrase") >= size, size) for size in _ANCHOR_LENGTHS)
    )
    distinct_phrases = phrases.filter(all_not_null("phrase")).distinct()
    ngrams = distinct_phrases.withColumn(
        "run", explode(_char_ngrams(col("phrase"), length))
    )
    ngram_counts = ngrams.groupBy(group_key, "run").agg(count("*").alias("sharers"))
    candidates = join_dimension(ngrams, ngram_counts, [group_key, "run"], "inner")
    return first_per_key(candidates, [group_key, "phrase"], ["sharers", "run"]).drop(
        "sharers"
    )


def _char_ngrams(text: Column, length: Column) -> Column:
    """Return the distinct character n-grams of the given length."""
    return array_distinct(
        regexp_extract_all(text, format_string("(?s)(?=(.{%d}))", length))
    )
