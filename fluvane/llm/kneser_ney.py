"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

Each character is encoded as a 16-bit symbol. An n-gram is packed into one integer with its last
symbol in the lowest bits, so a right shift gives its context and a bit mask gives its suffix.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log2,
    shiftrightunsigned,
)

from fluvane.llm.common.scratch import Materializer
from fluvane.llm.common.words import mix_bits

ORDER = 4

_SYMBOL_BITS = 16
_SPACE = ord(" ")
_SURROGATES = range(0xD800, 0xE000)


@cache
def _build_symbol_table() -> np.ndarray:
    """Map code points to symbols: letters and marks are lowercased, and the rest become spaces.

    Letters that do not fit in 16 bits share the surrogate range, which valid text never contains.
    """
    symbols = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point in range(len(symbols)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            is_bmp = lower < 1 << _SYMBOL_BITS
            symbols[code_point] = (
                lower if is_bmp else _SURROGATES[lower % len(_SURROGATES)]
            )
    return symbols


def character_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol and the offsets that delimit each text's n-grams.

    Each text is normalized to its runs of letters, each followed by one space, and is left-padded
    with spaces to provide the initial context.
    """
    padding = " " * ORDER
    code_points = np.frombuffer(
        f"{padding}{padding.join(texts)}{padding}".encode("utf-32-le"), np.uint32
    )
    symbols = _build_symbol_table().take(code_points)
    is_letter = symbols != _SPACE
    is_target = is_letter | np.roll(is_letter, 1)
    starts = np.cumsum([ORDER, *(len(text) + ORDER for text in texts)])
    keep_mask = is_target.copy()
    keep_mask[starts[:, None] - np.arange(1, ORDER)] = True
    symbols = symbols[keep_mask]

    ngrams = np.zeros(len(symbols), np.uint64)
    slots = ngrams.view("<u2").reshape(-1, ORDER)
    for lag in range(ORDER):
        slots[lag:, lag] = symbols[: len(symbols) - lag]
    counts = [
        np.count_nonzero(is_target[start:end]) for start, end in zip(starts, starts[1:])
    ]
    return ngrams[is_target[keep_mask]], np.cumsum([0, *counts])


@dataclass(frozen=True)
class Probe:
    """Sorted, deduplicated key hashes for looking up a batch in any `HashArray` in one pass."""

    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Probe:
        return cls(*np.unique(mix_bits(keys), return_inverse=True))


@dataclass(frozen=True)
class HashArray:
    """A map stored as parallel arrays of sorted key hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix_bits(keys)
        sort_indices = hashes.argsort()
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, probe: Probe, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(probe.places), default)
        idx = np.searchsorted(self.hashes[:-1], probe.hashes)
        return np.where(self.hashes[idx] == probe.hashes, self.values[idx], default)[
            probe.places
        ]


def build_probes(ngrams: np.ndarray) -> list[tuple[Probe, Probe]]:
    """Build probes for the n-gram suffixes and their contexts at each order from 1 to `ORDER`."""
    suffixes = (_ngram_suffix(ngrams, order) for order in range(1, ORDER + 1))
    return [(Probe.of(suffix), Probe.of(_ngram_context(suffix))) for suffix in suffixes]


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for orders 1 to `ORDER`.

    P(c | h) = discounted(hc) + backoff(h) * P(c | h[1:]), with a uniform base distribution.
    """

    orders: tuple[tuple[HashArray, HashArray], ...]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from the positive counts of one or more distinct highest-order n-grams.

        Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        """
        orders = []
        for order in range(ORDER, 0, -1):
            n1, n2 = (np.count_nonzero(counts == freq) + 1 for freq in (1, 2))
            discount = n1 / (n1 + 2 * n2)
            contexts, context_indices = np.unique(
                _ngram_context(ngrams), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs = HashArray.of(
                ngrams, (counts - discount) / totals[context_indices]
            )
            backoff = HashArray.of(
                contexts, discount * np.bincount(context_indices) / totals
            )
            orders.append((discounted_probs, backoff))
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, order - 1), return_counts=True
            )
        return cls(tuple(reversed(orders)))

    def bits(self, probes: list[tuple[Probe, Probe]]) -> np.ndarray:
        """Return the surprisal of each n-gram's last symbol, given the output of `build_probes`."""
        probability = np.float64(2.0**-_SYMBOL_BITS)
        for (discounted_probs, backoff), (ngram, context) in zip(self.orders, probes):
            probability = (
                discounted_probs.get(ngram, 0.0)
                + backoff.get(context, 1.0) * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class ModelPart:
    """A partition of the `estimate_terms` output: n-gram and context terms for orders 1 to `ORDER`.

    Summing `bits` over all partitions gives the full model's surprisal, for any partitioning.
    """

    orders: tuple[tuple[HashArray, HashArray], ...]

    @classmethod
    def of(cls, terms: pa.Table) -> ModelPart:
        orders, context_flags, keys, bits = (
            terms[name].to_numpy() for name in ("order", "of_context", "key", "bits")
        )

        def build_table(order: int, is_context: bool) -> HashArray:
            mask = (orders == order) & (context_flags == is_context)
            return HashArray.of(keys[mask].view(np.uint64), bits[mask])

        return cls(
            tuple(
                (build_table(n, False), build_table(n, True))
                for n in range(1, ORDER + 1)
            )
        )

    def bits(self, probes: list[tuple[Probe, Probe]]) -> np.ndarray:
        """Return each n-gram's partial surprisal, given the output of `build_probes`."""
        bits = np.float64(0)
        for (ngram_terms, context_terms), (ngram, context) in zip(self.orders, probes):
            bits = bits + ngram_terms.get(ngram, 0.0) + context_terms.get(context, 0.0)
        return bits


def estimate_terms(counts: DataFrame, materializer: Materializer) -> DataFrame:
    """Fit models in Spark from the positive `count` of each `lang` and `ngram`.

    This is the distributed equivalent of `CharacterModel.fit`. A symbol's surprisal is decomposed
    into a sum: each known context adds its backoff cost in bits, and each known n-gram subtracts
    the bits saved by its discounted probability. Returns one row per term, with columns `lang`,
    `order`, `key`, `bits` and `of_context` (true for context terms, false for n-gram terms).
    """
    counts_by_order = {ORDER: counts}
    for order in reversed(range(ORDER)):
        suffix = _ngram_suffix_column(order).alias("ngram")
        counts_by_order[order] = materializer(
            counts_by_order[order + 1].groupBy("lang", suffix).count()
        )

    count = col("count")
    discount = col("discount")
    context_window = Window.partitionBy("lang", "context")
    n1, n2 = (count_if(count == freq) + 1 for freq in (1, 2))
    total = F.sum(count).over(context_window)
    backoff_prob = col("left") * col("lower")
    order_df = counts_by_order[0].withColumn("probability", lit(2.0**-_SYMBOL_BITS))
    terms = []
    for order in range(1, ORDER + 1):
        lower_order_df = order_df.selectExpr(
            "lang", "ngram AS ending", "probability AS lower"
        )
        discounts = (
            counts_by_order[order]
            .groupBy("lang")
            .agg((n1 / (n1 + 2 * n2)).alias("discount"))
        )
        order_df = materializer(
            counts_by_order[order]
            .withColumn("ending", _ngram_suffix_column(order - 1))
            .withColumn("context", shiftrightunsigned("ngram", _SYMBOL_BITS))
            .join(broadcast(discounts), "lang")
            .join(lower_order_df, ["lang", "ending"])
            .withColumn("left", discount * F.count("*").over(context_window) / total)
            .withColumn("probability", (count - discount) / total + backoff_prob)
        )
        # All symbols share the empty context, so it includes the uniform base distribution's cost.
        backoff_cost = (_SYMBOL_BITS if order == 1 else 0) - log2(F.max("left"))
        context_terms = order_df.groupBy("lang", "context").agg(backoff_cost)
        ngram_terms = order_df.select(
            "lang", "ngram", log2(backoff_prob / col("probability"))
        )
        for df, is_context in ((ngram_terms, False), (context_terms, True)):
            metadata_columns = {"order": lit(order), "of_context": lit(is_context)}
            terms.append(df.toDF("lang", "key", "bits").withColumns(metadata_columns))
    return reduce(DataFrame.unionByName, terms)


def _ngram_suffix_column(order: int) -> Column:
    return col("ngram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1)


def _ngram_suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * order) - 1)


def _ngram_context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> np.uint64(_SYMBOL_BITS)
