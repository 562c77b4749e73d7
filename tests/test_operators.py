"""Test the generic operators against expected results computed in plain Python."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, desc, lit, when

from fluvane.operators import checks
from fluvane.operators.changes import compare_snapshots
from fluvane.operators.joins import join_dimension, join_as_of
from fluvane.operators.mentions import find_candidate_mentions
from fluvane.operators.newest import first_per_key, latest_per_key
from fluvane.operators.ordering import with_row_number, with_lag
from fluvane.operators.presence import count_distinct_periods
from fluvane.operators.shapes import conform_to_schema, create_summary_df
from fluvane.session import configured
from tests.support import at, make_df, values


def test_deduplication_handles_null_keys_and_values(spark):
    df = make_df(
        spark,
        "key string, time int, id int, value int",
        [
            ("a", 2, 1, 10),
            ("a", 2, 2, None),
            ("a", 1, 3, 30),
            (None, 1, 4, 40),
            (None, 1, 5, 50),
        ],
    )
    latest_df = latest_per_key(df, ["key"], ["time", "id"], copies=count("*"))
    assert values(latest_df) == [("a", 2, 2, None, 3), (None, 1, 5, 50, 2)]
    assert values(first_per_key(df, ["key"], ["time", "id"]), "id") == [3, 4]


@pytest.mark.parametrize("chunk_bits", [0, 3, 6, 20])
def test_lag_is_independent_of_chunk_size(spark, chunk_bits):
    choice = random.Random(3).choice
    rows = [
        (
            choice(["hot", "hot", "cold", None]),
            choice([1, 1, 1, 2, None]),
            n,
            choice([n, n, None]),
        )
        for n in range(-150, 150)
    ]
    expected = []
    for series in ("hot", "cold", None):
        series_rows = sorted(
            (row for row in rows if row[0] == series),
            key=lambda row: (row[1] or 9, row[2]),
        )
        expected += zip(
            [row[2] for row in series_rows], [None] + [row[3] for row in series_rows]
        )
    result_df = with_lag(
        make_df(spark, "series string, week int, id bigint, value int", rows),
        "value",
        "previous",
        series=["series"],
        period=["week"],
        chunk_bits=chunk_bits,
    )
    assert values(result_df, "id", "previous") == sorted(expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    group = when(col("id") % 10 > 0, "hot")
    df = spark.range(1000).withColumn("group", group)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_row_number(df, "position", [desc("id")], within=["group"])
    for _, group_rows in groupby(
        values(result_df, "group", "position", "id"), key=lambda row: row[0]
    ):
        _, positions, ids = zip(*group_rows)
        assert positions == tuple(range(1, len(ids) + 1))
        assert list(ids) == sorted(ids, reverse=True)
    assert result_df.count() == 1000


def test_dimension_join_keeps_all_facts_and_does_not_match_null_keys(spark):
    facts = make_df(
        spark, "key string, n int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    dimension = make_df(
        spark, "key string, name string", [("a", "A"), (None, "nothing")]
    )
    result_df = join_dimension(facts, dimension, ["key"])
    assert values(result_df, "n", "name") == [(1, "A"), (2, "A"), (3, None), (4, None)]


def test_as_of_join_returns_latest_value_on_or_before_day(spark):
    lookup_keys = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", 4),
        ("a", 99),
        ("b", 5),
        (None, 5),
    ]
    history = [("a", 2, "early"), ("a", 5, None), (None, 1, "nobody's")]
    result_df = join_as_of(
        make_df(spark, "key string, day int", lookup_keys),
        make_df(spark, "key string, day int, value string", history),
        "key",
        "day",
    )
    assert values(result_df) == [("a", 2, "early"), ("a", 4, "early"), ("a", 99, None)]


def test_distinct_periods_are_counted_across_bitmap_word_boundaries(spark):
    periods = [-65, -64, -1, 0, 0, 63, 63, 64, 127, 128, 2**40]
    df = make_df(
        spark,
        "key string, period bigint",
        [("a", period) for period in periods] + [(None, 5)],
    )
    result_df = count_distinct_periods(df, ["key"], col("period"))
    assert values(result_df, "key", "first", "present") == [
        ("a", -65, len(set(periods))),
        (None, 5, 1),
    ]


def test_snapshot_comparison_is_null_safe(spark):
    old_df = make_df(
        spark, "key int, value int", [(1, 1), (2, None), (3, None), (4, 4)]
    )
    new_df = make_df(
        spark, "key int, value int", [(2, None), (3, 3), (4, 4), (5, None)]
    )
    actual = values(
        compare_snapshots(old_df, new_df, ["key"], ["value"]), "key", "change"
    )
    assert actual == [
        (1, "delete"),
        (2, "same"),
        (3, "update"),
        (4, "same"),
        (5, "insert"),
    ]


def test_finds_all_mentions_without_cross_join(spark):
    phrases = [f"general hospital no. {n:04d}" for n in range(300)] + ["é", ""]
    texts = [(n, f"café at {phrases[n]} and\n{phrases[n + 100]}") for n in range(100)]
    result_df = find_candidate_mentions(
        make_df(spark, "id int, text string", texts).withColumn("group", lit(1)),
        col("text"),
        make_df(
            spark,
            "phrase string, group int",
            [(phrase, 1) for phrase in phrases] + [("café", 2)],
        ),
        "group",
        "id",
    )
    pairs = values(result_df, "id", "phrase")
    assert pairs == sorted(
        (n, phrase) for n, text in texts for phrase in phrases if phrase in text
    )


def test_conform_to_schema_reorders_adds_and_drops_columns(spark):
    df = conform_to_schema(
        make_df(spark, "b int, extra int", [(1, 2)]), "a string, b bigint"
    )
    assert (df.dtypes, values(df)) == ([("a", "string"), ("b", "bigint")], [(None, 1)])


def test_summary_df_preserves_values(spark):
    rows = [('a "b"\n😀', 2**40, at("2025-11-02 01:30:00.000001")), (None, None, None)]
    assert (
        values(create_summary_df(spark, rows, "a string, n bigint, t timestamp_ntz"))
        == rows
    )


@pytest.mark.parametrize(
    ("check", "failures", "failing_ids"),
    [
        (checks.NotNull("value"), 2, [5, 6]),
        (checks.Unique("value"), 1, [2, 3]),
        (checks.AcceptedRange("value", 0, 5), 2, [2, 3]),
        (checks.AcceptedValues("value", [0]), 2, [2, 3, 4]),
        (checks.Recency("seen", at("2025-01-06")), 0, []),
        (
            checks.Recency("seen", at("2025-01-06 00:00:01"), severity=checks.WARN),
            1,
            [6],
        ),
    ],
    ids=repr,
)
def test_checks_count_failures_and_return_failing_rows(
    spark, check, failures, failing_ids
):
    rows = [
        (n, value, at(f"2025-01-0{n}"))
        for n, value in enumerate([0, 9, 9, 5, None, None], 1)
    ]
    df = make_df(spark, "id int, value int, seen timestamp_ntz", rows)
    expected_status = check.severity if failures else checks.PASS
    results = checks.run_checks(df, [check])
    assert values(results, "failures", "rows_tested", "status") == [
        (failures, 6, expected_status)
    ]
    assert values(check.failing_rows(df), "id") == failing_ids
