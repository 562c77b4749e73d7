"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import math
import random
import re

import pytest

from fluvane.llm.decontamination import mark_contamination
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, values


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def generate_ngrams(items, ngram_size):
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            yield item_id, tuple(words[start : start + ngram_size])


def contains(candidate, ngram, min_containment):
    shingle_size = min(3, len(ngram))
    starts = range(len(ngram) - shingle_size + 1)
    num_matches = sum(
        candidate[i : i + shingle_size] == ngram[i : i + shingle_size] for i in starts
    )
    return len(candidate) == len(ngram) and num_matches >= math.ceil(
        min_containment * len(starts)
    )


def brute_force(text, ngrams, min_containment=1.0):
    words = tuple(tokenize_words(text))
    hit_positions = set()
    item_ids = set()
    for item_id, ngram in ngrams:
        for start in range(len(words)):
            candidate = words[start : start + len(ngram)]
            if candidate == ngram or (
                min_containment < 1 and contains(candidate, ngram, min_containment)
            ):
                hit_positions.update(range(start, start + len(ngram)))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    ("share", "block_bytes"), [(1.0, 10_000), (1.0, 250), (0.5, 10_000), (0.5, 250)]
)
def test_hits_match_brute_force_on_small_vocabulary(spark, share, block_bytes):
    lengths = [1, 2, 3, 5, 6, 7, 12, 12, 30, 30, 30]
    items = [(i, " ".join(prose(i, length, 4))) for i, length in enumerate(lengths)][1:]
    items += [
        (None, "w1 w2 w2"),
        (3, "W3, w3; w3!"),
        (20, None),
        (21, "?!"),
        (22, "marks"),
        items[4],
    ]
    rows = [
        (i, " ".join(prose(-i, random.Random(i).randrange(40), 4))) for i in range(80)
    ]
    rows += EDGE_CASE_DOCUMENTS
    marked_df = mark_contamination(
        with_conflicting_columns(documents(spark, rows), "item_ids"),
        make_df(spark, SCHEMAS["benchmark"], items),
        6,
        containment=share,
        block_bytes=block_bytes,
    )
    actual = collect_dicts(marked_df)
    ngrams = list(generate_ngrams(items, 6))
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        expected = brute_force(row["text"], ngrams, share)
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == expected


def test_benchmark_too_large_to_broadcast_is_never_collected(spark, monkeypatch):
    items = [(i, " ".join(prose(i, 20))) for i in range(6)] + [(6, "?!")]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    docs_df = documents(
        spark, [(1, f"{items[0][1]} and {items[5][1]}"), (2, "clean"), (3, None)]
    )
    original_collect = type(benchmark_df).collect
    collected = []

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(type(benchmark_df), "collect", spy_collect)
    marked_df = mark_contamination(docs_df, benchmark_df, block_bytes=400)
    assert not any(text in repr(collected) for _, text in items)
    assert values(marked_df, "doc_id", "hit_words", "item_ids") == [
        (1, [*range(20), *range(21, 41)], ["0", "5"]),
        (2, [], []),
        (3, [], []),
    ]


def test_contamination_threshold_is_five_percent_regardless_of_text_length(spark):
    item_words = prose(1, 13)
    rows = [
        (count, " ".join(prose(2, count) + item_words)) for count in (247, 248, 100_000)
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, " ".join(item_words))])
    marked_df = mark_contamination(documents(spark, rows), benchmark_df)
    expected = [(247, ["1"], True), (248, ["1"], False), (100_000, ["1"], False)]
    assert values(marked_df, "doc_id", "item_ids", "contaminated") == expected


def test_empty_benchmark_produces_no_hits(spark):
    marked_df = mark_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, SCHEMAS["benchmark"], [])
    )
    assert values(marked_df, "n_words", "hit_words", "contaminated") == [(2, [], False)]
