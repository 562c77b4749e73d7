"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is fixed. The insult lexicon and the decision threshold are learned from labelled
texts, so the scores reflect the labels in any language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2, make_valid_utf8, when

from fluvane.llm.common.frames import nest_columns, unnest_columns
from fluvane.llm.common.scratch import scratch_tables
from fluvane.llm.common.workers import get_result_fields, apply_text_udf
from fluvane.llm.toxic_grammar import ROLE_OF_WORD, Role, clause_grammar
from fluvane.llm.toxic_lexicon import tokenize_clauses, learn_insults, expand_with_stems

_GRID_STEPS_PER_DOUBLING = 8
# Each distinct word is looked up once per slice, so larger slices amortize the cost better.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Insult term weights and the evidence threshold at which a text scores 0.5."""

    insults: Mapping[str, float] = field(default_factory=dict)
    threshold: float = 1.0

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, str, float]]:
        """Yield (text index, clause, weight) for each clause the grammar accepts.

        The weight is the grammar's path weight times the highest word confidence in the clause.
        """
        words = tokenize_clauses(texts)
        roles, confidence = self._read(words.vocabulary)
        roles = roles[words.codes]
        boundaries = np.sort(
            np.append(np.flatnonzero(roles == Role.END) + 1, words.bounds)
        )
        # Only a clause with one of these two roles can be accepted.
        candidate_positions = np.flatnonzero(
            (roles == Role.INSULT) | (roles == Role.VIOLENCE)
        )
        clause_indices = np.unique(
            np.searchsorted(boundaries, candidate_positions, "right")
        )
        starts = boundaries[clause_indices - 1]
        ends = boundaries[clause_indices]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_index, start, end in zip(text_indices.tolist(), starts, ends):
            if weight := clause_grammar().weight(roles[start:end].tolist()):
                codes = words.codes[start:end]
                clause = " ".join(
                    words.vocabulary.take(codes).to_pylist()
                ).removesuffix(" .")
                yield text_index, clause, weight * float(confidence[codes].max())

    def _read(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's role and attack confidence. Grammar words are never insults."""
        roles = _lookup_or_zero(vocabulary, ROLE_OF_WORD).astype(np.uint8)
        weights = np.max(
            [
                _lookup_or_zero(terms, self.insults)
                for terms in expand_with_stems(vocabulary)
            ],
            0,
        )
        confidence = np.where(roles == Role.WORD, weights, roles == Role.VIOLENCE)
        roles[(roles == Role.WORD) & (weights > 0)] = Role.INSULT
        return roles, confidence


def fit_toxicity(
    labelled: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    max_insults: int = 10_000,
) -> ToxicityModel:
    """Fit a model on `text` and `toxic` (1 or 0), dropping duplicates and rows with nulls.

    The `max_insults` strongest learned terms are merged with those of `prior`, and the threshold is
    chosen to minimize training errors. Returns `prior` unchanged if either label is missing.
    """
    text = make_valid_utf8("text").alias("text")
    toxic = (col("toxic") == 1).alias("toxic")
    with scratch_tables(labelled.sparkSession) as persist:
        texts = persist(labelled.select(text, toxic).dropna().distinct())
        label_counts = dict(texts.groupBy("toxic").count().collect())
        if len(label_counts) < 2:
            return prior
        lexicon = learn_insults(
            texts, label_counts[True] / sum(label_counts.values()), persist
        )
        top_terms = lexicon.orderBy(desc("strength"), "term").take(max_insults)
        model = ToxicityModel(
            {**prior.insults, **{row.term: row.weight for row in top_terms}}
        )
        return replace(
            model, threshold=_find_best_threshold(score_toxicity(texts, model))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full `text`, adding `toxic_clauses`, `evidence`, `score` and `predicted`.

    Clauses end at `.`, `!`, `?`, `;` and newlines. `toxic_clauses` lists the distinct clauses the
    grammar matches with their weights, and `evidence` is the sum of those weights. `score` is in
    [0, 1), and `predicted` is 1 when it is at least 0.5. Every input row is returned, without a
    shuffle. A null or empty text scores 0.
    """

    def match_clauses(texts: pa.Array) -> tuple:
        matches = [{} for _ in range(len(texts))]
        for text_index, clause, weight in model.matches(texts):
            matches[text_index][clause] = weight
        return [list(weights.items()) for weights in matches], [
            sum(weights.values()) for weights in matches
        ]

    nested_docs = nest_columns(docs, text=make_valid_utf8("text"))
    schema = (
        "toxic_clauses array<struct<words: string, weight: double>>, evidence double"
    )
    score = col("found.evidence") / (col("found.evidence") + model.threshold)
    return unnest_columns(
        apply_text_udf(nested_docs, match_clauses, schema, max_bytes=_SLICE_BYTES),
        **get_result_fields("toxic_clauses", "evidence"),
        score=score,
        predicted=(score >= 0.5).cast("int"),
    )


def _lookup_or_zero(keys: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
    """Look up each key's value, defaulting to 0 for missing keys."""
    indices = pc.index_in(keys, pa.array(list(mapping), keys.type)).fill_null(-1)
    return np.array([*mapping.values(), 0])[indices.to_numpy()]


def _find_best_threshold(scored: DataFrame) -> float:
    """Return the evidence threshold that maximizes accuracy, breaking ties by closeness to 1.

    Evidence is bucketed on a logarithmic scale, giving at most a few hundred buckets.
    """
    bucket = floor(log2("evidence") * _GRID_STEPS_PER_DOUBLING + 0.5)
    gains = dict(
        scored.groupBy(bucket).agg(F.sum(when(col("toxic"), 1).otherwise(-1))).collect()
    )
    gains.pop(None, None)

    def score_cutoff(cutoff: int) -> tuple[int, int]:
        return sum(gain for bucket, gain in gains.items() if bucket >= cutoff), -abs(
            cutoff
        )

    best_cutoff = max(
        sorted({0, *gains, *(bucket + 1 for bucket in gains)}), key=score_cutoff
    )
    return 2 ** ((best_cutoff - 0.5) / _GRID_STEPS_PER_DOUBLING)
