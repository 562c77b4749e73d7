"""Test scalability on large, skewed data, as far as query plans and task sizes can show it."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from fluvane.operators.joins import join_dimension, salted_join, compute_salt_buckets
from fluvane.operators.ordering import with_lag
from fluvane.operators.sifting import mark_removed_rows
from fluvane.plans.operations import upkeep
from fluvane.plans.wastewater import loads
from fluvane.registry import QUERIES
from fluvane.schemas import NATURAL_KEYS
from fluvane.session import configured
from fluvane.sources.tables import read_table
from tests.support import get_executed_plan, shuffles_carrying, values

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


def test_dimension_join_triggers_aqe_skew_handling_unlike_plain_join(spark, skewed):
    dimension = skewed.groupBy("key").agg(F.max("id").alias("last_id"))
    with configured(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in get_executed_plan(
            skewed.join(dimension, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            join_dimension(skewed, dimension, ["key"])
        )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salted_join_balances_partitions_without_aqe_skew_handling(
    spark, skewed, hot_key
):
    facts = skewed.replace(-1, hot_key, "key")
    dimension = facts.groupBy("key").agg(F.max("id").alias("last_id"))
    with configured(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = salted_join(
            facts, dimension, "key", compute_salt_buckets(facts, "key"), "id"
        )
        actual = values(joined_df, "id", "last_id", spark_partition_id())
    expected_df = facts.join(dimension, "key", "left")
    assert [row[:2] for row in actual] == values(expected_df, "id", "last_id")
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values()) < 90_000 / 10
    )


def test_lag_distributes_skewed_series_across_partitions(spark, skewed):
    df = skewed.withColumn("week", lit(1))
    with configured(spark, LARGE_SCALE_CONF):
        lagged_df = with_lag(
            df, "id", "previous", series=["key"], period=["week"], chunk_bits=10
        )
        by_partition = lagged_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        partition_sizes = values(
            by_partition.agg(count("previous").alias("rows")), "rows"
        )
    assert max(partition_sizes) < 90_000 / 10


def test_mark_removed_rows_splits_skewed_period_and_keeps_small_periods_colocated(
    skewed,
):
    df = skewed.withColumn("week", col("key") % 50)
    selected_df = df.filter("id % 2 = 0")
    marked_df = mark_removed_rows(df, selected_df, df.columns, col("week"))
    actual = values(marked_df, "week", spark_partition_id())
    assert (
        max(Counter(partition_id for _, partition_id in actual).values()) < 90_000 / 4
    )
    partitions_per_week = Counter(week for week, _ in set(actual))
    assert partitions_per_week.pop(-1) > 1
    assert sum(partitions_per_week.values()) < 1.1 * len(partitions_per_week)


@pytest.mark.parametrize("name", NATURAL_KEYS)
def test_deduplicate_shuffles_full_rows_once_and_reshuffles_only_removed_rows(
    warehouse, small_dir, name
):
    upkeep.create_raw_tables(warehouse, small_dir)
    with shuffles_carrying(warehouse.spark, "source_file") as shuffle_row_counts:
        result = upkeep.deduplicate(warehouse, name)
    assert shuffle_row_counts == [
        result.rows_before,
        result.rows_before - result.rows_after,
    ]


def test_merge_shuffles_full_table_once(spark, warehouse, small_dir):
    upkeep.create_raw_tables(warehouse, small_dir)
    total_rows = warehouse.raw(loads.TABLE).read().count()
    download = loads.get_latest_download(
        read_table(spark, small_dir, "wastewater_feed")
    )
    with shuffles_carrying(spark, "source_file") as shuffle_row_counts:
        loads.merge_revisions(warehouse, download)
    assert sum(row_count > total_rows / 2 for row_count in shuffle_row_counts) == 1


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("viral_trends", "EqualTo(province,Lakemark)", 5),
        ("current_week_summary", "EqualTo(epi_week,", 6),
        ("ed_current", "EqualTo(scraped_at,", 7),
        ("ed_history_series", "GreaterThanOrEqual(scraped_at,", 4),
        ("education_outbreaks", "StringContains(institution_type,Education)", 10),
        ("bed_occupancy_gap", "IsNotNull(phu_id)", 5),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, pushed, columns
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert pushed in plan
    assert (
        max(schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan))
        == columns
    )


@pytest.mark.parametrize(
    ("name", "costly", "times"),
    [
        ("wastewater_feed_changes", "from_csv(", 2),
        ("catalogue_reconcile_pages", "from_json(", 1),
        ("reprocess_school_raw_json", "from_json(", 1),
        ("parse_card_pages", "(script|style)", 1),
        ("extract_wait_durations", "(script|style)", 1),
        ("positivity_growth_fit", "ln(", 1),
    ],
)
def test_optimizer_does_not_duplicate_expensive_expressions(
    spark, small_dir, name, costly, times
):
    plan = (
        QUERIES[name](spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count(costly) == times


def test_failing_rows_query_scans_each_table_at_most_four_times(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        df = QUERIES["staging_failing_rows"](spark, small_dir)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    scans = re.findall(
        r"Relation \[id#\d+L,ingested_at#\d+,source_file#\d+,(\w+)#", plan
    )
    assert Counter(scans) == {"location": 3, "scraped_at": 4}
