"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from fluvane.llm.common.components import connected_components
from fluvane.llm.common.scratch import scratch_tables
from fluvane.llm.near_duplicates import (
    CirculantMinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_dicts, make_df, values


def brute_force(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = words_of(lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    expected = []
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        fields = {
            "n_shingles": len(shingles),
            "component_id": min_doc_id,
            "kept": min_doc_id == doc_id,
        }
        expected.append({"doc_id": doc_id, **fields})
    return expected


def make_borderline_corpus():
    """Build a loose cluster, a chain, texts dominated by one passage, and pairs at the threshold."""
    rng = random.Random(3)
    original = prose(1, 120)
    shared_passage = prose(2, 60)
    chain_words = prose(3, 400)
    texts = [prose(4, 43), prose(4, 53), prose(5, 42), prose(5, 53), prose(6, 60_000)]
    texts += [
        prose(6, 59_000),
        ["Short", "ONE"],
        ["short", "one"],
        ["É"],
        ["é"],
        ["ha"] * 99,
    ]
    for i in range(60):
        variant = list(original)
        for word in prose(100 + i, rng.randrange(1, 5)):
            variant[rng.randrange(len(variant))] = word
        texts += [variant, shared_passage + prose(200 + i, rng.randrange(6, 16))]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts + texts[:9])), *EDGE_CASE_DOCUMENTS]


def test_signatures_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(0, 2**64, 1500, np.uint64)
    minhash = CirculantMinHash(bands=200)
    estimated_jaccard = np.mean(
        minhash.signature(shingles[:1200]) == minhash.signature(shingles[300:])
    )
    assert estimated_jaccard == pytest.approx(900 / 1500, abs=0.05)


def test_coordinates_are_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows=4, universe_bits=4)
    signature_a, signature_b = (
        minhash.signature(np.array([x << 60], np.uint64)).tolist() for x in (3, 9)
    )
    assert sorted(signature_a) == list(range(16))
    assert (
        signature_b
        == np.roll(signature_a, signature_b.index(signature_a[0])).tolist()
        != signature_a
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    with scratch_tables(spark) as materialize:
        roots = values(
            connected_components(make_df(spark, "a long, b long", edges), materialize)
        )
    assert roots == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 140), 999)
    ]


def test_groups_match_brute_force_near_similarity_threshold(spark):
    rows = make_borderline_corpus()
    docs_df = with_conflicting_columns(documents(spark, rows).repartition(3), "kept")
    grouped_rows = collect_dicts(
        group_near_duplicates(docs_df, shingle_words=4).drop("text")
    )
    assert_conflicting_columns_preserved(grouped_rows)
    actual = [
        {name: row[name] for name in row.keys() - CONFLICTING_COLUMNS}
        for row in grouped_rows
    ]
    assert_same_rows(actual, brute_force(rows, 4))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (doc_id, " ".join(prose(doc_id or 0, 50 + extra_words)))
        for doc_id in (7, None)
        for extra_words in (0, 0, 1, 2)
    ]
    assert values(drop_near_duplicates(documents(spark, rows)), "doc_id") == [7, None]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        group_near_duplicates(documents(spark, []), threshold=0)
