"""Test substring deduplication against a brute-force n-gram count."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluvane.llm.substrings import remove_repeated_spans
from fluvane.llm.suffix_automaton import RepeatAutomaton
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    digest,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_dicts


def find_removed_positions(word_lists, ngram_size):
    """Return the positions covered by a repeated n-gram in each word list."""
    ngrams_by_doc = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(ngram_size)
        }
        for ngrams in ngrams_by_doc
    ]


def brute_force(rows, ngram_size):
    word_lists = [words_of(text) for _, text in rows]
    return [
        {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed),
            "kept_sha256": digest(
                " ".join(w for i, w in enumerate(words) if i not in removed)
            ),
        }
        for (doc_id, _), words, removed in zip(
            rows, word_lists, find_removed_positions(word_lists, ngram_size)
        )
    ]


def make_overlapping_corpus():
    """Build rows with overlapping excerpts, a shared passage, duplicates and periodic texts."""
    rng = random.Random(1)
    source = prose(1, 3000)
    common = prose(2, 30)
    texts = [
        source,
        prose(3, 60_000),
        ["ha"] * 2500,
        ["x", "y", "z"] * 5,
        *[prose(4, 25)] * 40,
    ]
    for i in range(120):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([8, 9, 10, 40, 700])]
        shared = common[rng.randrange(8) : rng.randrange(12, 31)]
        texts.append([*prose(-i, 12, 3), *excerpt, *prose(i + 9, 5), *shared])
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_DOCUMENTS,
        (7, " ".join(prose(5, 20))),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from("abc"), max_size=14), st.integers(1, 2)),
        max_size=5,
    ),
    st.integers(1, 5),
)
def test_automaton_spans_match_brute_force(passages, size):
    texts = [(" ".join(words).encode(), copies) for words, copies in passages]
    automaton = RepeatAutomaton.of(texts)
    all_copies = [words for words, _ in passages] + [
        words for words, n in passages if n == 2
    ]
    for (text, _), removed in zip(texts, find_removed_positions(all_copies, size)):
        assert [
            i for span in automaton.spans(text, size) for i in range(*span)
        ] == sorted(removed)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 10**7])
def test_small_shards_match_brute_force_with_and_without_broadcast(
    spark, broadcast_bytes
):
    rows = make_overlapping_corpus()
    docs = documents(spark, rows).repartition(3)
    deduped_df = remove_repeated_spans(
        docs, 9, shard_bytes=5000, broadcast_bytes=broadcast_bytes
    )
    actual = collect_dicts(deduped_df.drop("removed_spans"))
    for row in actual:
        row["kept_sha256"] = digest(" ".join(words_of(row.pop("text"))))
    assert_same_rows(actual, brute_force(rows, 9))


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, " one\n\ntwo a b c\tthree\n"),
        (2, "four  a\nb c "),
        (3, " a  b\n"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_words")
    actual = collect_dicts(remove_repeated_spans(docs, 3).orderBy("doc_id"))
    assert [row["text"] for row in actual] == [
        " one\n\ntwo three\n",
        "four",
        " a  b\n",
        None,
    ]
    assert [row["n_words"] for row in actual] == [6, 4, 2, 0]
    assert actual[0]["removed_spans"] == [{"first": 2, "end": 5}]
    assert_conflicting_columns_preserved(actual)
