"""Test the clause grammar on examples, and toxicity scores against held-out labels.

All insults and threats in this file are synthetic test data.
"""

from zlib import crc32

import pyarrow as pa
import pytest

from fluvane.llm import queries
from fluvane.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fluvane.llm.transducers import Arc, Transducer
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts, make_df, read_table_rows, values

MODEL = ToxicityModel({"nitwit": 1.0, "dumm*": 1.0, "donkey": 0.5})


def test_composition_chains_outputs_and_multiplies_weights():
    parity = Transducer(0, lambda state, bit: Arc(state ^ bit, state ^ bit, 2.0))
    penalty = Transducer(
        0, lambda _, bit: Arc(bit, bit, 3.0**bit), lambda state: 5.0**state
    )
    assert (
        parity.compose(penalty).tabulate([0, 1]).weight([1, 1, 0, 1]) == 2**4 * 3**2 * 5
    )


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a NITWIT", [1]),
        ("You are a nitwit!", [2]),
        ("Nitwit, you", [2]),
        ("You nitwit Dummkopf", [4]),
        ("You aren’t a nitwit", [0.3]),
        ("Not that it matters much to a nitwit", [1]),
        ("No. Nitwit", [1]),
        ("They said that the mayor was a nitwit", [0.3]),
        ("The word “nitwit” is rude, nitwit", [1]),
        ("The word “nitwit” is rude", [0.3]),
        ("You donkey", [1]),
        ("I will hurt you", [3]),
        ("I will never hurt you", [0.45]),
        ("It may hurt you", [0.5]),
        ("Weeds hurt crops. You will see; you should", []),
        ("Nitwit\nfine words. Du Dummer", [1, 2]),
    ],
)
def test_clause_weights(text, weights):
    assert [weight for *_, weight in MODEL.matches(pa.array([text]))] == pytest.approx(
        weights
    )


def test_edge_case_rows_score_zero_and_long_text_is_not_truncated(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "fine. " * 200_000 + "You nitwit"),
        (2, "not"),
        (3, "nitwit"),
    ]
    actual = collect_dicts(
        score_toxicity(with_conflicting_columns(documents(spark, rows), "score"), MODEL)
    )
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    toxic_clauses = {
        row["doc_id"]: row["toxic_clauses"] for row in actual if row["predicted"]
    }
    assert toxic_clauses == {
        1: [{"words": "you nitwit", "weight": 2}],
        3: [{"words": "nitwit", "weight": 1}],
    }
    assert {row["score"] for row in actual if not row["predicted"]} == {0}


def test_fit_learns_stems_and_weights_but_ignores_words_from_near_duplicates(spark):
    clean = [(" ".join(prose(i, 30, 300)), 0) for i in range(150)]
    toxic = [(f"{text} zorb{i}", 1) for i, (text, _) in enumerate(clean[:20])]
    near_duplicates = [(f"harmless daisies zorbs {i}", 1) for i in range(8)]
    ambiguous = [
        (text + " donkey" * (1 + i % 2), i % 2)
        for i, (text, _) in enumerate(clean[:20])
    ]
    rows = [
        *clean,
        *toxic,
        *near_duplicates,
        *ambiguous,
        (None, 1),
        ("unlabelled", None),
    ]
    model = fit_toxicity(make_df(spark, "text string, toxic int", rows))
    assert model.insults == {"zorb*": 1, "donkey": 0.5}


def test_held_out_recall_and_false_positive_rate(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    report = collect_dicts(queries.toxicity_scores(spark, medium_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in report
    )
    assert all(
        0 <= row["score"] < 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in report
    )
    eval_rows = [row for row in report if row["held_out"] and row["doc_id"] in labels]
    toxic_predictions = [row["predicted"] for row in eval_rows if labels[row["doc_id"]]]
    clean_predictions = [
        row["predicted"] for row in eval_rows if not labels[row["doc_id"]]
    ]
    assert sum(toxic_predictions) >= 0.8 * len(toxic_predictions) > 0
    assert sum(clean_predictions) <= 0.02 * len(clean_predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = {i: crc32(b"%d" % i) % 5 == 0 for i in range(80)}
    rows = [(i, f"text {i} {'zorb' * held_out}") for i, held_out in is_held_out.items()]
    labels = [(i, 1, int(held_out)) for i, held_out in is_held_out.items()]
    report = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    )
    assert set(values(report, "score")) == {0}
