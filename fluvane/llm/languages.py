"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    avg,
    count,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sha2,
    unhex,
    when,
    xxhash64,
)

from fluvane.llm.common.frames import nest_columns, join_skewed, unnest_columns
from fluvane.llm.common.scratch import Materializer, scratch_tables
from fluvane.llm.common.workers import get_result_fields, flat_map_texts, apply_text_udf
from fluvane.llm.kneser_ney import (
    CharacterModel,
    ModelPart,
    character_ngrams,
    estimate_terms,
    build_probes,
)
from fluvane.session import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
# Model lookups run once per distinct n-gram in a batch, so larger batches are more efficient.
_SLICE_BYTES = 2 << 20
_CALIBRATION_MODULUS = 10
# Leave headroom for hash skew: a model partition that overflows costs an extra scan of the texts.
_PART_FILL_FACTOR = 0.9

Models = dict[str, CharacterModel | ModelPart]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and the cross-entropy thresholds above which predictions are rejected.

    If the models are too large for one broadcast, `models` holds the first partition. The terms of
    the remaining partitions are stored in `rest`, which persists for the lifetime of the session.
    """

    models: Models
    limits: dict[str, float] = field(default_factory=dict)
    rest: DataFrame | None = None

    def parts(self) -> Iterator[Models]:
        """Yield all model partitions, loading one at a time."""
        yield self.models
        if self.rest is not None:
            for row in sorted(self.rest.select("part").distinct().collect()):
                yield _load_part(self.rest, row.part, self.models)

    def predict(self, texts: list[str]) -> tuple:
        """Return the predicted language, score, cross-entropy and rejection flag for each text."""
        lengths, bits = zip(*(_score_texts(texts, models) for models in self.parts()))
        return _predict_from_scores(
            list(self.models), self.limits, lengths[0], sum(bits)
        )


def fit_language_identifier(
    docs: DataFrame, *, max_ngrams: int = 2_000_000, reject_rate: float = 0.01
) -> LanguageIdentifier:
    """Fit an identifier on all documents with a non-null `lang` and at least one letter in `text`.

    The models retain every training n-gram. Up to `max_ngrams` distinct n-grams are broadcast at
    once. Above that, the models are fitted in Spark and split into partitions of at most that many
    entries. Partitioning affects inference cost, but results differ only by rounding.

    Rejection thresholds are calibrated on a 10% holdout set, using models fitted without it. Each
    language's threshold is the `1 - reject_rate` quantile of cross-entropy over its correctly
    classified holdout texts. A language with too few such texts has no threshold. Rows are not
    deduplicated, and if there are no usable rows the identifier has no languages.
    """
    texts = docs.select(
        F.col("lang").cast("string").alias("lang"), _sanitize_text("text").alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    texts = texts.withColumn(
        "spare", pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
    )
    with scratch_tables(docs.sparkSession) as materializer:
        counts = materializer(_aggregate_ngram_counts(texts))
        columns = ("occurrences", "without_spare")
        if counts.count() <= max_ngrams:
            local_counts = counts.toArrow()
            identifier, calibration_identifier = (
                LanguageIdentifier(_fit_local_models(local_counts, col))
                for col in columns
            )
        else:
            identifier, calibration_identifier = (
                _fit_partitioned(counts, col, max_ngrams, materializer)
                for col in columns
            )

    thresholds = (
        identify_languages(texts.filter("spare"), calibration_identifier)
        .filter("lang_pred = lang")
        .groupBy("lang")
        .agg(
            approx_percentile("cross_entropy", 1 - reject_rate),
            count("*").alias("texts"),
        )
        .filter(F.col("texts") * reject_rate >= 1)
        .drop("texts")
    )
    return replace(identifier, limits=dict(thresholds.collect()))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add language prediction columns based on each document's full `text`.

    `lang_pred` is the language with the lowest `cross_entropy` in bits per character, with ties
    broken by name. `score` is its normalized confidence, from 0 to 1. `rejected` flags texts that
    exceed that language's cross-entropy threshold. Null texts and texts without letters are labeled
    `und` with score 0 and rejected, as are all texts if the identifier has no languages. All input
    rows are preserved.

    Single-partition models need no shuffle. Otherwise the texts are scanned once per model
    partition, and the results aggregated from those scans are joined back to the rows.
    """
    predict = _predict_broadcast if identifier.rest is None else _predict_partitioned
    predictions = predict(nest_columns(docs, text=_sanitize_text("text")), identifier)
    return unnest_columns(
        predictions,
        **get_result_fields("lang_pred", "score", "cross_entropy", "rejected"),
    )


def _predict_broadcast(rows: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    broadcast_identifier = rows.sparkSession.sparkContext.broadcast(identifier)

    def predict_languages(texts: pa.Array) -> tuple:
        return broadcast_identifier.value.predict(texts.to_pylist())

    return apply_text_udf(
        rows, predict_languages, _PREDICTION_SCHEMA, max_bytes=_SLICE_BYTES
    )


def _predict_partitioned(rows: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict with one model partition per task, shuffling only text digests and surprisals."""
    languages = list(identifier.models)
    thresholds = identifier.limits

    def select_languages(_: pa.Array, lengths: pa.Array, bits: pa.Array) -> tuple:
        bits_by_text = bits.flatten().to_numpy().reshape(len(lengths), len(languages))
        return _predict_from_scores(
            languages, thresholds, lengths.to_numpy(), bits_by_text.T
        )

    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    scans = [
        _scan(rows.select("digest", "text"), models) for models in identifier.parts()
    ]
    # Each duplicate of a text has one row per scan, so scale the average to avoid double counting.
    bits = array(*(avg(F.col("bits")[i]) * len(scans) for i in range(len(languages))))
    totals = (
        reduce(DataFrame.unionByName, scans)
        .groupBy("digest", "length")
        .agg(bits.alias("bits"), count("*").alias("weight"))
        .withColumn("text", F.col("digest"))
    )
    predictions = apply_text_udf(
        totals, select_languages, _PREDICTION_SCHEMA, "length", "bits"
    )
    predictions = materialize(predictions.select("digest", "weight", "found"))
    return join_skewed(rows.drop("text"), predictions, "digest", "weight", "left")


def _scan(texts: DataFrame, models: Models) -> DataFrame:
    """Return each text's `digest`, `length` in symbols and per-model `bits` for one partition."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(models)

    def score_batch(batch: pa.RecordBatch) -> tuple:
        lengths, bits = _score_texts(batch["text"].to_pylist(), broadcast_models.value)
        return batch["digest"], lengths, bits.T.tolist()

    schema = "digest binary, length long, bits array<double>"
    return flat_map_texts(texts, score_batch, schema, _SLICE_BYTES)


def _score_texts(texts: list[str], models: Models) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's symbol count and a (models, texts) matrix of total surprisal in bits."""
    ngrams, offsets = character_ngrams(texts)
    lengths = np.diff(offsets)
    bits = np.zeros((len(models), len(texts)))
    nonempty = np.flatnonzero(lengths)
    if models and len(nonempty):
        encoded = pa.array(ngrams).dictionary_encode()
        probes = build_probes(encoded.dictionary.to_numpy())
        indices = encoded.indices.to_numpy().astype(np.intp)
        for model_bits, model in zip(bits, models.values()):
            model_bits[nonempty] = np.add.reduceat(
                model.bits(probes).take(indices), offsets[nonempty]
            )
    return lengths, bits


def _predict_from_scores(
    languages: list[str],
    thresholds: dict[str, float],
    lengths: np.ndarray,
    bits: np.ndarray,
) -> tuple:
    """Compute predictions from surprisals summed over all model partitions."""
    labels = np.full(len(lengths), UNDETERMINED, object)
    scores = np.zeros(len(lengths))
    cross_entropies = np.ma.masked_all(len(lengths))
    rejected = np.ones(len(lengths), bool)
    nonempty = np.flatnonzero(lengths)
    if languages and len(nonempty):
        entropies = bits[:, nonempty] / lengths[nonempty]
        min_entropy = entropies.min(0)
        labels[nonempty] = np.array(languages, object)[entropies.argmin(0)]
        # Adjacent characters are highly correlated, so scale by sqrt(length) rather than length.
        scores[nonempty] = 1 / np.exp2(
            (min_entropy - entropies) * np.sqrt(lengths[nonempty])
        ).sum(0)
        cross_entropies[nonempty] = min_entropy
        rejected[nonempty] = min_entropy > [
            thresholds.get(lang, np.inf) for lang in labels[nonempty]
        ]
    return labels, scores, cross_entropies, rejected


def _sanitize_text(text_col: str) -> Column:
    """Return the text as valid UTF-8, or an empty string if it has no letters."""
    has_letter = F.col(text_col).rlike(r"\p{L}")
    return when(has_letter, make_valid_utf8(text_col)).otherwise("")


def _count_ngrams(batch: pa.RecordBatch) -> tuple:
    """Count the n-grams in a batch, grouped by language and holdout flag (`spare`)."""
    groups = pa.table(batch).group_by(["lang", "spare"], use_threads=False)
    groups = groups.aggregate([("text", "list")]).combine_chunks().to_batches()[0]
    group_counts = [
        np.unique(character_ngrams(texts)[0], return_counts=True)
        for texts in groups["text_list"].to_pylist()
    ]
    ngrams, counts = map(np.concatenate, zip(*group_counts))
    group_ids = np.repeat(
        np.arange(len(groups)), [len(distinct) for distinct, _ in group_counts]
    )
    return (
        groups["lang"].take(group_ids),
        groups["spare"].take(group_ids),
        ngrams.view(np.int64),
        counts,
    )


def _aggregate_ngram_counts(texts: DataFrame) -> DataFrame:
    """Aggregate n-gram counts per language, both including and excluding the holdout set."""
    schema = "lang string, spare boolean, ngram long, occurrences long"
    train_count = when(~F.col("spare"), F.col("occurrences")).otherwise(0)
    return (
        flat_map_texts(texts, _count_ngrams, schema, _SLICE_BYTES)
        .groupBy("lang", "ngram")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(train_count).alias("without_spare"),
        )
    )


def _fit_local_models(counts: pa.Table, count_col: str) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = language_counts["ngram"].to_numpy().view(np.uint64)
        models[language] = CharacterModel.fit(
            ngrams, language_counts[count_col].to_numpy()
        )
    return models


def _fit_partitioned(
    counts: DataFrame, count_col: str, max_terms: int, materializer: Materializer
) -> LanguageIdentifier:
    counts = counts.select("lang", "ngram", F.col(count_col).alias("count")).filter(
        "count > 0"
    )
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageIdentifier({})
    terms = estimate_terms(counts, materializer)
    num_buckets = math.ceil(terms.count() / (_PART_FILL_FACTOR * max_terms))
    bucket = pmod(xxhash64("key"), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy("key", "order", "lang"))
        - 1
    )
    terms = materialize(
        terms.withColumn("part", bucket + num_buckets * floor(row_index / max_terms))
    )
    return LanguageIdentifier(
        _load_part(terms, 0, languages), rest=terms.filter("part > 0")
    )


def _load_part(terms: DataFrame, part_id: int, languages: Iterable[str]) -> Models:
    part_terms = terms.filter(F.col("part") == part_id).drop("part").toArrow()
    return {
        lang: ModelPart.of(part_terms.filter(pc.field("lang") == lang))
        for lang in languages
    }
