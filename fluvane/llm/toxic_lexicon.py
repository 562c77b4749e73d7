"""Learn a weighted lexicon of insults from labelled texts.

A *term* is a whole word or a stem followed by a `*` wildcard. Some insults also have benign
meanings, so if a term must occur n times in a text before nearly all such texts are toxic, its
weight is 1 / n.
"""

from __future__ import annotations

import math
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from fluvane.llm.common.frames import join_skewed
from fluvane.llm.common.scratch import Materializer
from fluvane.llm.common.words import LOWER_CASE, TokenizedTexts
from fluvane.llm.common.workers import flat_map_texts
from fluvane.llm.toxic_grammar import ROLE_OF_WORD

_STEM_LENGTHS = range(3, 8)
# Longer words are represented only by their stems, which bounds the model size.
_MAX_TERM_LENGTH = 64
_MAX_TERM_FREQUENCY = 4
_MIN_TEXTS, _MIN_PRECISION = 2, 0.9
_MIN_VOTES, _MIN_COMPANIONS = 2, 6
# Expected fraction of toxic texts among those containing a true insult.
_CONFIDENCE = 0.95
_SLICE_BYTES = 2 << 20

_TYPOGRAPHIC_TO_ASCII = {
    char.encode(): replacement
    for chars, replacement in (
        ("“”„«»", b'"'),
        ("’‘", b"'"),
        ("…¡¿", b"."),
        ("–—\xa0", b" "),
    )
    for char in chars
}
_TYPOGRAPHIC_PATTERN = re.compile(b"|".join(_TYPOGRAPHIC_TO_ASCII))


def _normalize_byte(byte: int) -> int:
    if chr(byte) in ".!?;\n":
        return ord(".")
    return byte if byte > 127 or chr(byte).isalnum() or chr(byte) in "'\"" else ord(" ")


_PUNCTUATION_TABLE = bytes(map(_normalize_byte, range(256)))


def tokenize_clauses(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, with `"` for quotation marks and `.` for clause ends."""

    def normalize_punctuation(text: bytes) -> bytes:
        if b"\xe2" in text or b"\xc2" in text:
            text = _TYPOGRAPHIC_PATTERN.sub(
                lambda match: _TYPOGRAPHIC_TO_ASCII[match[0]], text
            )
        return (
            text.translate(_PUNCTUATION_TABLE)
            .replace(b".", b" . ")
            .replace(b'"', b' " ')
        )

    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    words = TokenizedTexts.of(
        pa.array(map(normalize_punctuation, contents), pa.large_binary()), LOWER_CASE
    )
    vocabulary = pc.utf8_lower(words.vocabulary.view(pa.large_string()))
    return replace(words, vocabulary=pc.ascii_trim(vocabulary, "'"))


def expand_with_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the vocabulary and one array of stems per length, null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_replace_slice(vocabulary, length, np.iinfo(np.int32).max, "*"),
            None,
        )
        for length in _STEM_LENGTHS
    )
    return [vocabulary, *stems]


def learn_insults(
    texts: DataFrame, toxic_fraction: float, persist: Materializer
) -> DataFrame:
    """Learn each insult's `term`, `weight` and `strength` from distinct (`text`, `toxic`) rows.

    Each toxic text votes for its strongest candidate term. A candidate is selected if it gets
    enough votes, or if it is a whole word that co-occurs with many distinct top candidates and is
    rare in clean texts. This avoids learning the benign words of a single toxic text, regardless
    of how many near-duplicates it has.
    """
    candidates = persist(_candidates(texts, toxic_fraction))
    toxic_texts = texts.filter("toxic").select(xxhash64("text").alias("voter"), "text")
    text_terms = persist(
        flat_map_texts(toxic_texts, _list_terms, "voter long, term string, times int")
    )
    text_terms = persist(
        join_skewed(text_terms, candidates, "term", "strength").filter(
            "times >= needed"
        )
    )
    # Break ties by specificity: prefer whole words to stems, and longer stems to shorter ones.
    is_word = ~col("term").endswith("*")
    sort_key = struct("strength", is_word, F.length("term"), "term")
    top_terms = text_terms.groupBy("voter").agg(F.max(sort_key)["term"].alias("winner"))
    n_cooccurring = col("companions")
    is_widespread = (
        is_word
        & (n_cooccurring >= _MIN_COMPANIONS)
        & (n_cooccurring >= 4 * col("clean"))
    )
    return (
        text_terms.join(top_terms, "voter")
        .groupBy(*candidates.columns)
        .agg(
            count_if(col("term") == col("winner")).alias("votes"),
            count_distinct("winner").alias("companions"),
        )
        .filter((col("votes") >= _MIN_VOTES) | is_widespread)
        .select("term", (1 / col("needed")).alias("weight"), "strength")
    )


def _candidates(texts: DataFrame, toxic_fraction: float) -> DataFrame:
    """Find terms that predict toxicity when they occur at least `needed` times in a text.

    `clean` counts the false positives. `strength` is the log-likelihood ratio of the term being an
    insult versus uninformative, summed over the frequency thresholds where that ratio is positive.
    """
    toxic_log_ratio = math.log(_CONFIDENCE / toxic_fraction)
    clean_log_ratio = math.log((1 - _CONFIDENCE) / (1 - toxic_fraction))

    def compute_stats(min_frequency: int) -> Column:
        n_toxic, n_clean = (
            F.sum(when(col("times") >= min_frequency, col(label)).otherwise(0))
            for label in ("toxic", "clean")
        )
        return struct(
            (
                (n_toxic >= _MIN_TEXTS)
                & (n_toxic >= _MIN_PRECISION * (n_toxic + n_clean))
            ).alias("telling"),
            (n_toxic - n_clean).alias("margin"),
            lit(-min_frequency).alias("minus_times"),
            n_clean.alias("clean"),
            greatest(
                n_toxic * toxic_log_ratio + n_clean * clean_log_ratio, lit(0.0)
            ).alias("ratio"),
        )

    best_stats = array_max("levels")
    threshold_stats = array(*map(compute_stats, range(1, _MAX_TERM_FREQUENCY + 1)))
    return (
        flat_map_texts(
            texts,
            _count_terms,
            "term string, times int, toxic int, clean int",
            _SLICE_BYTES,
        )
        .groupBy("term")
        .agg(threshold_stats.alias("levels"), F.sum("toxic").alias("toxic"))
        .filter((col("toxic") >= _MIN_TEXTS) & best_stats["telling"])
        .filter(
            ~col("term").isin(*ROLE_OF_WORD) & (F.length("term") <= _MAX_TERM_LENGTH)
        )
        .select(
            "term",
            (-best_stats["minus_times"]).alias("needed"),
            best_stats["clean"].alias("clean"),
            aggregate("levels.ratio", lit(0.0), lambda acc, x: acc + x).alias(
                "strength"
            ),
        )
    )


def _find_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct terms, and parallel arrays of text index, term index and capped frequency."""
    words = tokenize_clauses(texts)
    terms = pa.concat_arrays(expand_with_stems(words.vocabulary)).dictionary_encode()
    pair_counts = []
    for word_to_term in (
        terms.indices.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
    ):
        term_indices = word_to_term[words.codes]
        pair_counts.append(
            np.unique(
                (words.owners << 32 | term_indices)[term_indices >= 0],
                return_counts=True,
            )
        )
    pairs, frequencies = map(np.concatenate, zip(*pair_counts))
    distinct_terms = terms.dictionary.cast(pa.string())
    return (
        distinct_terms,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.minimum(frequencies, _MAX_TERM_FREQUENCY),
    )


def _count_terms(batch: pa.RecordBatch) -> tuple:
    """Count the toxic and clean texts for each (term, frequency) pair."""
    terms, text_indices, term_indices, frequencies = _find_term_occurrences(
        batch["text"]
    )
    bins = term_indices * _MAX_TERM_FREQUENCY + frequencies - 1
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    n_texts = np.bincount(bins)
    used_bins = np.flatnonzero(n_texts)
    n_toxic = np.bincount(bins[is_toxic], minlength=len(n_texts))[used_bins]
    return (
        terms.take(used_bins // _MAX_TERM_FREQUENCY),
        used_bins % _MAX_TERM_FREQUENCY + 1,
        n_toxic,
        n_texts[used_bins] - n_toxic,
    )


def _list_terms(batch: pa.RecordBatch) -> tuple:
    terms, text_indices, term_indices, frequencies = _find_term_occurrences(
        batch["text"]
    )
    return batch["voter"].take(text_indices), terms.take(term_indices), frequencies
