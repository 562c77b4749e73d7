"""Quality filtering using heuristic rules and a trusted-versus-raw likelihood ratio.

Two multinomial distributions over hashed unigrams and bigrams are estimated, one from trusted texts
and one from the raw corpus, and each document is scored by its mean log-likelihood ratio (Xie et
al., 2023). A text's tokens are its words, followed by its runs of ASCII punctuation.

Only built-in Spark functions are used, and only the counts are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    length,
    lit,
    octet_length,
    percentile,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fluvane.functions.logic import bind
from fluvane.llm.common.frames import array_literal, nest_columns, unnest_columns

_OTHER_WHITESPACE = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

_LOWER_FENCE_MULTIPLIER = 6
_MAX_THRESHOLD = -0.1


@dataclass(frozen=True)
class QualityModel:
    """Log ratios, log P(trusted) - log P(raw), per hash bucket, and the minimum passing mean.

    The number of buckets is a power of two.
    """

    log_ratios: list[float]
    threshold: float

    def mean_ratio(self, hashes: Column) -> Column:
        """Return the mean log ratio over the token hashes' unigrams and bigrams, or 0 if empty."""
        weights = array_literal(self.log_ratios, "double")
        num_buckets = len(self.log_ratios)

        def score_token(token_hash: Column, index: Column) -> Column:
            unigram, bigram = _ngram_buckets(
                token_hash, get(hashes, index + 1), num_buckets
            )
            return weights[unigram] + weights[bigram]

        total = aggregate(
            transform(hashes, score_token), lit(0.0), lambda acc, x: acc + x
        )
        return total / greatest(2 * size(hashes), lit(1))


def fit_quality(
    corpus: DataFrame,
    trusted: DataFrame,
    *,
    bucket_bits: int = 13,
    prior_per_bucket: float = 2.0,
    threshold: float | None = None,
) -> QualityModel:
    """Fit a model from the hashed n-gram counts of `text` in the corpus and trusted documents.

    The trusted counts are smoothed towards the corpus distribution with `prior_per_bucket`
    pseudo-counts per bucket, so a small trusted set shrinks the log ratios towards 0, and an empty
    one makes them all 0.

    The default threshold is the median trusted score minus six times the interquartile range,
    capped at -0.1, so a text is rejected only if its n-grams are clearly more likely under the raw
    corpus distribution.
    """
    num_buckets = 1 << bucket_bits
    raw_counts, trusted_counts = (
        _bucket_counts(texts, num_buckets) for texts in (corpus, trusted)
    )
    raw_total = sum(raw_counts) + num_buckets
    prior = prior_per_bucket * num_buckets
    trusted_total = sum(trusted_counts) + prior
    log_ratios = [
        round(
            math.log(
                (trusted_count * raw_total / (raw_count + 1) + prior) / trusted_total
            ),
            5,
        )
        for trusted_count, raw_count in zip(trusted_counts, raw_counts)
    ]
    model = QualityModel(log_ratios, 0.0)
    if threshold is None:
        threshold = _compute_lower_fence(trusted, model)
    return replace(model, threshold=threshold)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add counts, the mean `log_ratio` and a `kept` flag, computed over each full `text`.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in
    words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an
    earlier line) and `n_repeat_words` (words covered by a trigram that occurs more than once).
    `base_failed` flags texts with fewer than `min_words` words or more than `max_repeat_percent`
    percent repeated words. Other texts are kept if their log ratio meets the model's threshold.

    Every row is returned and scored independently. A null text is treated as empty, so its counts
    and log ratio are 0.
    """
    text, words = col("text"), col("words")
    df = _with_token_hashes(nest_columns(docs, text=text)).withColumns(
        {
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
            "windows": _sorted_windows(col("hashes"), size(words)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": octet_length(text)
        - octet_length(_replace_chars(text, _SYMBOLS, "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(
            words, _find_repeat_candidates(col("windows"))
        ),
    }
    metrics = {name: count.cast("long") for name, count in counts.items()}
    metrics["log_ratio"] = model.mean_ratio(col("hashes"))
    # The generator blocks predicate pushdown. Pushed-down filters would re-split the text per word.
    df = df.withColumns(metrics).select("row", inline_outer(array(struct(*metrics))))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    fails_rules = (col("n_words") < min_words) | is_repetitive
    return unnest_columns(
        df,
        **{name: col(name) for name in metrics},
        base_failed=fails_rules,
        kept=~fails_rules & (col("log_ratio") >= model.threshold),
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    """Add the `words` and `tokens` of `text`. Splitting on a single character avoids a regex."""
    text = col("text")
    words = array_remove(split(_replace_chars(text, _OTHER_WHITESPACE, " "), " "), "")
    punctuation = regexp_extract_all(text, lit(r"\p{Punct}+"), 0)
    return (
        df.withColumn("text", coalesce(text, lit("")))
        .withColumn("words", words)
        .withColumn("tokens", concat("words", punctuation))
    )


def _with_token_hashes(df: DataFrame) -> DataFrame:
    return _with_tokens(df).withColumn(
        "hashes", transform("tokens", lambda token: F.hash(token))
    )


def _ngram_buckets(
    token_hash: Column, next_hash: Column, num_buckets: int
) -> list[Column]:
    """Return a token's unigram and bigram buckets. `next_hash` is null for the last token."""
    bigram_hash = shiftright(token_hash, 8).bitwiseXOR(coalesce(next_hash, lit(0)))
    return [value.bitwiseAND(num_buckets - 1) for value in (token_hash, bigram_hash)]


def _bucket_counts(texts: DataFrame, num_buckets: int) -> list[int]:
    """Count the unigrams and bigrams in each hash bucket across all texts."""
    bigrams = arrays_zip("tokens", F.slice("tokens", 2, size("tokens")))
    token_hash, next_hash = (
        when(isnotnull(c), F.hash(c)) for c in ("token", "following")
    )
    counts_df = (
        _with_tokens(texts.select("text"))
        .select(inline_outer(bigrams).alias("token", "following"))
        .filter(isnotnull("token"))
        .select(
            explode_outer(
                array(*_ngram_buckets(token_hash, next_hash, num_buckets))
            ).alias("bucket")
        )
        .groupBy("bucket")
        .count()
    )
    counts = dict(counts_df.collect())
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _compute_lower_fence(trusted: DataFrame, model: QualityModel) -> float:
    """Compute the default threshold from exact quartiles of the rounded trusted scores.

    Rounding leaves few distinct values, and exact quartiles do not depend on partitioning.
    """
    ratio = F.round(model.mean_ratio(col("hashes")), 3)
    quartiles = _with_token_hashes(trusted.select("text")).agg(
        percentile(ratio, [0.25, 0.5, 0.75])
    )
    q1, median, q3 = quartiles.first()[0] or (0.0, 0.0, 0.0)
    return min(median - _LOWER_FENCE_MULTIPLIER * (q3 - q1), _MAX_THRESHOLD)


def _replace_chars(text: Column, chars: str, replacement: str) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, lit(char), lit(replacement)), chars, text
    )


def _sorted_windows(hashes: Column, num_words: Column) -> Column:
    """Sort word trigrams, packed into longs for speed (high bits: hash, low bits: position)."""

    def encode(first: Column, pos: Column) -> Column:
        second, third = (shiftleft(hashes[pos + step], step) for step in (1, 2))
        trigram_hash = first.bitwiseXOR(second).bitwiseXOR(third)
        return coalesce(shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(pos), lit(0))

    return sort_array(
        transform(F.slice(hashes, 1, greatest(num_words - 2, lit(0))), encode)
    )


def _find_repeat_candidates(windows: Column) -> Column:
    """Return the word positions of sorted trigrams whose hash matches an adjacent entry."""

    def has_duplicate_hash(window: Column, i: Column) -> Column:
        prev_hash, next_hash = (
            shiftright(get(windows, i + step), 32) for step in (-1, 1)
        )
        return shiftright(window, 32).isin(prev_hash, next_hash)

    candidates = F.filter(windows, has_duplicate_hash)
    return transform(
        candidates, lambda window: window.bitwiseAND(0x7FFFFFFF).cast("int")
    )


def _count_repeated_words(words: Column, candidates: Column) -> Column:
    """Count the words covered by candidate trigrams that exactly match another trigram."""

    def build_trigram(pos: Column) -> Column:
        trigram = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(trigram.alias("three"), pos.alias("place"))

    def find_duplicate_positions(ordered: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["three"].isin(
                *(get(ordered, i + step)["three"] for step in (-1, 1))
            )

        return F.filter(ordered, has_duplicate)["place"]

    positions = bind(
        sort_array(transform(candidates, build_trigram)), find_duplicate_positions
    )
    covered = transform(positions, lambda pos: array(pos, pos + 1, pos + 2))
    return size(array_distinct(flatten(covered)))
