"""Tests for Kneser-Ney character models and language identification on held-out data."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from fluvane.llm import queries
from fluvane.llm.corpus import read_corpus_table
from fluvane.llm.kneser_ney import ORDER, CharacterModel, character_ngrams, build_probes
from fluvane.llm.languages import fit_language_identifier, identify_languages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts, make_df, read_table_rows, values


def spelt(ngram):
    return "".join(
        chr(int(ngram) >> 16 * offset & 0xFFFF) for offset in reversed(range(ORDER))
    )


def kneser_ney(ngram, counts):
    """Return the Kneser-Ney probability of a string n-gram using the textbook recursion."""
    if not ngram:
        return 2**-16
    lower_order_prob = kneser_ney(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_character_ngrams_normalize_text_to_lowercase_letters():
    ngrams, bounds = character_ngrams(["Ab, É!", "12", "c"])
    assert list(map(spelt, ngrams)) == [
        "   a",
        "  ab",
        " ab ",
        "ab é",
        "b é ",
        "   c",
        "  c ",
    ]
    assert bounds.tolist() == [0, 5, 5, 7]


def test_probabilities_match_kneser_ney_formula_and_sum_to_one():
    train_ngrams, _ = character_ngrams(["the theme then thaws the other thermos"])
    model = CharacterModel.fit(*np.unique(train_ngrams, return_counts=True))
    query_ngrams, _ = character_ngrams(["then the mother thaws zebras"])
    expected = [
        -math.log2(kneser_ney(spelt(ngram), Counter(map(spelt, train_ngrams))))
        for ngram in query_ngrams
    ]
    assert model.bits(build_probes(query_ngrams)) == pytest.approx(expected, rel=1e-4)
    all_continuations = query_ngrams[2] >> np.uint64(16) << np.uint64(16) | np.arange(
        2**16, dtype=np.uint64
    )
    assert np.exp2(-model.bits(build_probes(all_continuations))).sum() == pytest.approx(
        1, rel=1e-4
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    report = collect_dicts(queries.language_id(spark, medium_dir))
    assert len(report) == len(labels)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in report
    )
    assert all(0 <= row["score"] <= 1 for row in report)
    held_out_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in report if row["held_out"]
    ]
    assert np.mean(held_out_correct) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, "aaa", "secret" if crc32(b"%d" % i) % 4 == 2 else "open") for i in range(20)
    ]
    data_dir = write_corpus(tmp_path, documents=[*rows, (None, "bbb", None)])
    assert set(values(queries.language_id(spark, data_dir), "lang_pred")) == {"open"}


def test_rejects_unknown_languages_with_low_false_rejection_rate(spark, data_root):
    docs_df = read_corpus_table(spark, str(data_root / "sf0.1"), "documents")
    identifier = fit_language_identifier(
        docs_df.filter("doc_id % 4 > 0"), reject_rate=0.05
    )
    assert identifier.limits.keys() == identifier.models.keys()
    rejection_flags = values(
        identify_languages(docs_df.filter("doc_id % 4 = 0"), identifier), "rejected"
    )
    assert 0.02 < np.mean(rejection_flags) < 0.08
    unknown_language_rows = [
        (1, "Съешь же ещё этих мягких булок"),
        (2, "Pyydän ystävällisesti kuppia " * 20_000),
    ]
    predictions_df = identify_languages(
        documents(spark, unknown_language_rows), identifier
    )
    assert values(predictions_df, "rejected") == [True, True]


def test_size_limited_model_handles_edge_case_documents(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    identifier = fit_language_identifier(docs_df, max_ngrams=4000)
    assert (
        0
        < sum(len(model.orders[-1][0].hashes) for model in identifier.models.values())
        <= 4000
    )
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 😀")]
    edge_case_df = with_conflicting_columns(documents(spark, rows), "score")
    actual = collect_dicts(identify_languages(edge_case_df, identifier))
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter


@pytest.mark.parametrize("max_ngrams", [1000, 50], ids=["one broadcast", "in parts"])
def test_rare_ngrams_are_retained_regardless_of_text_length_and_broadcast_limit(
    spark, max_ngrams
):
    # Two synthetic languages, each with one very common word and a few rare ones.
    train_texts = {
        "one": "the " * 2000 + "quick zebras vex jumpy owls",
        "two": "und " * 2000 + "한국어 größe zwölf",
    }
    train_df = make_df(spark, "lang string, text string", list(train_texts.items()))
    identifier = fit_language_identifier(train_df, max_ngrams=max_ngrams)
    rows = [
        (1, "the quick owls"),
        (2, "한국어 größe"),
        (2, "한국어 größe"),
        (3, "unseen"),
        (4, None),
    ]
    actual = collect_dicts(
        identify_languages(documents(spark, rows), identifier).orderBy("doc_id")
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    assert actual.pop()["lang_pred"] == "und"
    counts_by_lang = {
        lang: Counter(map(spelt, character_ngrams([text])[0]))
        for lang, text in train_texts.items()
    }
    for row in actual:
        query_ngrams = list(map(spelt, character_ngrams([row["text"]])[0]))
        expected_entropy, expected_lang = min(
            (
                np.mean(
                    [-math.log2(kneser_ney(ngram, counts)) for ngram in query_ngrams]
                ),
                lang,
            )
            for lang, counts in counts_by_lang.items()
        )
        assert row["lang_pred"] == expected_lang
        assert row["cross_entropy"] == pytest.approx(expected_entropy, rel=1e-5)
    shards = [shard.values() for shard in identifier.parts()]
    shard_sizes = [
        sum(len(model.orders[-1][0].hashes) for model in shard) for shard in shards
    ]
    assert sum(shard_sizes) == sum(map(len, counts_by_lang.values()))
    assert max(shard_sizes) <= max_ngrams
    assert (len(shard_sizes) > 1) == (max_ngrams == 50)


def test_language_is_undetermined_without_training_data(spark, tmp_path):
    report_df = queries.language_id(
        spark, write_corpus(tmp_path, documents=[(1, "some words")])
    )
    assert values(report_df, "lang_pred", "score") == [("und", 0.0)]
