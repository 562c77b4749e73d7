"""Test quality metrics against a Python reference, and verdicts against held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fluvane.llm import queries
from fluvane.llm.corpus import read_corpus_table
from fluvane.llm.quality import QualityModel, fit_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
    write_corpus,
)
from tests.support import collect_dicts, read_table_rows, values


def compute_reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(4)
    fragments = ["a", "b", "é😀", "#<", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    at_threshold = prose(1, 25) * 2 + prose(2, 50)
    texts += map(
        " ".join, (at_threshold, at_threshold[:-1], prose(3, 49), prose(4, 100_000, 60))
    )
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "lines")
    actual = collect_dicts(score_quality(docs, QualityModel([0.0], 0.0)))
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert compute_reference_counts(row["text"]).items() <= row.items()
        assert row["kept"] != row["base_failed"]


def test_filtering_on_verdict_does_not_retokenize_text(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    filtered_df = (
        score_quality(docs, QualityModel([0.0], 0.0)).filter("kept").select("doc_id")
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("array_remove(")
        == 1
    )


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    corpus = documents(spark, [(1, "a"), (2, "b"), (3, "b"), (4, None)])
    model = fit_quality(
        corpus, corpus.filter("doc_id = 1"), bucket_bits=10, prior_per_bucket=2**-10
    )
    # A single-token text has two n-grams, and corpus counts use add-one smoothing.
    raw_a, raw_b = 2 / 1030, 3 / 1030
    a = math.log((1 + raw_a) / 3 / raw_a)
    b = math.log(raw_b / 3 / raw_b)
    ratios = values(score_quality(corpus, model), "doc_id", "log_ratio")
    assert [ratio for _, ratio in ratios] == pytest.approx([a, b, b, 0], abs=1e-4)


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(
    spark, medium_dir, tmp_path
):
    labels = read_table_rows(medium_dir, "labels")
    held_out = {
        row["doc_id"]: row["quality"] for row in labels if row["doc_id"] % 3 == 0
    }
    held_out |= {row["doc_id"]: 0 for row in labels if not row["quality"]}
    train_labels = [row for row in labels if row["doc_id"] not in held_out]
    data_dir = write_corpus(
        tmp_path,
        documents=read_table_rows(medium_dir, "documents"),
        labels=train_labels,
    )
    report = queries.quality_verdicts(spark, data_dir)
    assert not uses_python_udf(report)
    eval_rows = [
        row
        for row in collect_dicts(report)
        if row["doc_id"] in held_out and not row["base_failed"]
    ]
    good, bad = (
        [row["kept"] for row in eval_rows if held_out[row["doc_id"]] == label]
        for label in (1, 0)
    )
    assert np.mean(good) >= 0.97
    assert np.mean(bad) <= 0.2


def test_large_trusted_set_includes_each_high_quality_document_once(spark, tmp_path):
    n_trusted = 60_000
    rows = [(i, " ".join(prose(i, 2))) for i in range(n_trusted + 200)]
    rows += [
        (0, "the same id with another text"),
        (1, None),
        (None, "a text without an id"),
    ]
    labels = [(i, int(i < n_trusted), 0) for i in range(n_trusted + 100)]
    labels += [(2, 1, 0), (3, 0, 0), (None, 1, 0), (-1, 1, 0), (n_trusted, None, 0)]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    docs = read_corpus_table(spark, data_dir, "documents")
    expected_df = score_quality(
        docs, fit_quality(docs, docs.filter(f"doc_id < {n_trusted}"))
    )
    report = queries.quality_verdicts(spark, data_dir)
    actual, expected = (
        Counter(df.select(report.columns).collect()) for df in (report, expected_df)
    )
    assert ((actual - expected).total(), (expected - actual).total()) == (0, 0)


def test_falls_back_to_rules_without_trusted_documents(spark, tmp_path):
    rows = [(1, " ".join(prose(1, 60))), (2, "short")]
    report = queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    assert values(report, "doc_id", "kept") == [(1, True), (2, False)]
