"""Test that shards are balanced, contiguous, stratified by source and deterministic."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from fluvane.llm import queries
from fluvane.llm.sharding import interleave_sources, write_shards
from fluvane.session import configured
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    uses_python_udf,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts, make_df, values

SIZES = {"hot": 700, "middling": 233, None: 61, "rare": 9}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return make_df(spark, "doc_id long, source string", enumerate(sources))


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == i)
        for i in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_shards_and_shard_prefixes_match_source_distribution(spark, docs):
    with configured(spark, NO_COALESCE_CONF):
        rows = collect_dicts(
            interleave_sources(with_conflicting_columns(docs, "shard"), 7)
        )
    assert_balanced_and_contiguous(rows, 7)
    assert_conflicting_columns_preserved(rows)
    for shard in range(7):
        for length in (30, 143):
            counts = Counter(
                row["source"]
                for row in rows
                if row["shard"] == shard and row["slot"] < length
            )
            assert all(
                abs(counts[src] - size * length / len(rows)) < 2.5
                for src, size in SIZES.items()
            )


def test_sharding_is_deterministic_per_seed_and_written_in_slot_order(
    spark, docs, tmp_path
):
    baseline_df = interleave_sources(docs, 3)
    with configured(spark, NO_COALESCE_CONF):
        assert values(interleave_sources(docs.repartition(5), 3)) == values(baseline_df)
        write_shards(baseline_df, str(tmp_path / "shards"))
    assert values(interleave_sources(docs, 3, seed=1)) != values(baseline_df)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(334))


def test_report_shards_edge_case_rows_without_python_udf(spark, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "é" * 500_000)]
    report = queries.stratified_shards(spark, write_corpus(tmp_path, documents=rows))
    assert not uses_python_udf(report)
    actual = collect_dicts(report)
    assert_balanced_and_contiguous(actual, 8)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(raw) + 1, crc32(raw), "rows", None) for doc_id, raw in encoded
    )
    columns = ("doc_id", "size", "text_crc32", "law", "grown_shard")
    assert Counter(tuple(row[name] for name in columns) for row in actual) == expected
