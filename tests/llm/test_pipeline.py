"""Test pipeline stages on synthetic cases and all reports on empty tables. No real text is used."""

import inspect

import pytest

import corpus_pipeline
from fluvane.llm import queries
from fluvane.llm.corpus import read_corpus_table
from fluvane.session import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts

REPORTS = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def write_synthetic_corpus(data_dir):
    passage = prose(-1, 60)
    benchmark_item = prose(-2, 20)
    texts = {i: prose(i + 10, 80, 500) for i in range(60)}
    texts |= {i: [*prose(i + 10, 40, 500), "zorb"] for i in range(100, 110)}
    texts |= {200: texts[0], 201: [*texts[1], "more"]}
    texts |= {
        300: prose(300, 70) + passage,
        301: passage + prose(301, 70),
        302: passage,
    }
    texts |= {
        400: prose(400, 50) + benchmark_item,
        401: prose(401, 100_000) + benchmark_item,
    }
    rows = [
        (i, " ".join(words), "en", "web", len(" ".join(words)))
        for i, words in texts.items()
    ]
    labels = [(i, 1, int(i >= 100)) for i in (*range(60), *range(100, 108))]
    benchmark = [(1, " ".join(benchmark_item))]
    return write_corpus(
        data_dir,
        documents=rows + EDGE_CASE_DOCUMENTS,
        labels=labels,
        benchmark=benchmark,
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)
    output_columns = (
        "score",
        "predicted",
        "kept",
        "n_words",
        "n_removed",
        "contaminated",
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), *output_columns
    )
    schema, before, dropped_ids, modified = docs.dtypes, collect_dicts(docs), {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        after = collect_dicts(docs)
        assert docs.dtypes == schema
        assert_conflicting_columns_preserved(after)
        dropped_ids[name] = {row["doc_id"] for row in before} - {
            row["doc_id"] for row in after
        }
        modified |= {
            row["doc_id"]: (row["text"], row["n_chars"])
            for row in after
            if row not in before
        }
        before = after

    assert dropped_ids == {
        "toxicity": set(range(100, 110)),
        "near_dedup": {200, 201},
        "substring_dedup": {302},
        "decontamination": {400},
    }
    expected_texts = {doc_id: " ".join(prose(doc_id, 70)) for doc_id in (300, 301)}
    assert modified == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert [row["doc_id"] for row in before].count(904) == 2
    packed_df = corpus_pipeline.pack(spark, docs, data_dir)
    assert packed_df.filter("piece = 0").count() == len(before)


@pytest.mark.parametrize(
    "query", [*REPORTS, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
