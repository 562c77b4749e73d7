"""Tests for word tokenization, skew-safe joins and scratch tables."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from fluvane.llm.common import frames
from fluvane.llm.common.scratch import scratch_tables
from fluvane.llm.common.words import PRESERVE_CASE, TokenizedTexts
from fluvane.llm.common.workers import apply_text_udf, iter_slices
from fluvane.session import configured
from tests.llm.support import documents, words_of
from tests.support import get_executed_plan, make_df, values

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """A DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    return spark.range(9000, numPartitions=8).withColumn("key", key)


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé😀"), min_size=1))
def test_tokenization_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:], PRESERVE_CASE
    )
    decoded_words = np.array(
        [word.decode() for word in tokenized.vocabulary.to_pylist()], object
    )[tokenized.codes]
    actual = [part.tolist() for part in np.split(decoded_words, tokenized.bounds[1:-1])]
    assert actual == list(map(words_of, texts))


def test_slices_cover_all_rows_and_split_at_size_limit():
    texts = pa.array(["abc", None, "de", "f" * 20, "", "g"])
    assert list(iter_slices(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


@pytest.mark.parametrize(
    ("join", "column"), [(frames.join_skewed, "rows"), (frames.join_salted, "id")]
)
def test_join_spreads_hot_key_across_partitions(
    spark, skewed, monkeypatch, join, column
):
    monkeypatch.setattr(frames, "HEAVIEST_KEYS", 5)
    lookup_df = skewed.groupBy("key").agg(count("*").alias("rows")).filter("key != 7")
    with configured(spark, LARGE_SCALE_CONF):
        actual = values(
            join(skewed, lookup_df, "key", column, "left"),
            "id",
            "rows",
            spark_partition_id(),
        )
    assert [row[:2] for row in actual] == values(
        skewed.join(lookup_df, "key", "left"), "id", "rows"
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 9000 / 8


def test_filter_on_udf_output_does_not_evaluate_udf_twice(spark):
    def compute_lengths(texts):
        return (list(map(len, texts.to_pylist())),)

    texts_df = spark.range(12).selectExpr("string(id) AS text")
    filtered_df = (
        apply_text_udf(texts_df, compute_lengths, "length int")
        .filter("found.length > 1")
        .select("found.*")
    )
    assert values(filtered_df) == [(2,), (2,)]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_labelled_sample_respects_size_limit(spark):
    docs_df = documents(spark, [(i, "text") for i in range(50)])
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(i % 40, 0) for i in range(80)]
    )
    assert [
        frames.sample_labelled_texts(docs_df, labels_df, limit).count()
        for limit in (10, 99)
    ] == [10, 40]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise ZeroDivisionError
    assert not file.exists()
