"""Tests for wastewater ingestion, mart refreshes and the weekly pipeline."""

import csv
import json

import pytest
from pyspark.errors import StreamingQueryException

from fluvane.plans.operations import upkeep
from fluvane.plans.serving import sync, weekly
from fluvane.plans.wastewater import files, loads, marts, queries, refresh, sql
from fluvane.sources.feed import HEADER
from fluvane.streaming import jobs
from fluvane.streaming import marts as live
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_dicts,
    failing_publish,
    seed_raw_table,
    make_df,
    read_last_written_rows,
    shuffles_carrying,
    read_table_rows,
    values,
)

SITE = {
    "location": "North",
    "province": "Lakemark",
    "epi_year": 2025,
    "virus_code": "fluA",
    "virus_name": "Influenza A",
}


def line(week, viral_load, province="Lakemark", year=2025):
    return f"North,Plant,Corvale,{province},Borealia,{year},{week},2025-12-14,fluA,{viral_load},,,1200,71"


def make_download(spark, *lines, fetched_at="2026-01-14", header=HEADER):
    numbered_lines = enumerate([",".join(header), *lines])
    return make_df(
        spark,
        "wastewater_feed",
        [(n, "a.csv", at(fetched_at), text) for n, text in numbered_lines],
    )


def read_loads_by_week(warehouse):
    return values(warehouse.raw(loads.TABLE).read(), "epi_week", "viral_load_avg")


@pytest.fixture
def filled(warehouse):
    """Return a warehouse seeded with wastewater measurements for weeks 50 and 51."""
    rows = [
        {"epi_week": 50, "viral_load_avg": 10.0},
        {"epi_week": 51, "viral_load_avg": 20.0},
    ]
    seed_raw_table(warehouse, loads.TABLE, rows, **SITE)
    return warehouse


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_initial_load_parses_lines_and_preserves_raw_json(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loaded_df = queries.ingest_wastewater_first_load(spark, data_dir)
    assert_matches_sql(
        loaded_df.drop("id", "raw_json"), data_dir, sql.FIRST_DOWNLOAD_ROWS
    )
    ids = values(loaded_df, "id")
    assert len(set(ids) - {None}) == len(ids)
    lines_by_id = {
        row["line_id"]: row["line"]
        for row in read_table_rows(data_dir, "wastewater_feed")
    }
    for line_id, raw_json in values(loaded_df, "line_id", "raw_json"):
        (fields,) = csv.reader([lines_by_id[line_id]])
        assert json.loads(raw_json) == {
            name: field or None for name, field in zip(HEADER, fields)
        }


def test_initial_load_reports_counts_and_skips_rerun(spark, warehouse):
    feed_df = make_download(
        spark, line(51, -5.0), line(51, 62.4, "Saltreach"), "cut,short", ""
    )
    report = loads.load_first(warehouse, feed_df)
    assert (
        report.records_fetched,
        report.records_inserted,
        report.records_rejected,
    ) == (2, 2, 2)
    assert read_loads_by_week(warehouse) == [(51, -5.0), (51, 62.4)]
    assert values(warehouse.table("rejects", "wastewater_feed").read(), "line") == [
        "",
        "cut,short",
    ]
    assert loads.load_first(warehouse, feed_df).status == "SKIPPED"


def test_incremental_load_appends_only_later_weeks_and_is_idempotent(spark, filled):
    feed_df = make_download(
        spark,
        line(51, 1),
        line(52, 2),
        line(1, 3, year=2026),
        line(52, 4, "Saltreach"),
        "junk",
    )
    with pytest.raises(SimulatedCrash), failing_publish("raw/"):
        loads.load_new_weeks(filled, feed_df)
    first_run, rerun = (loads.load_new_weeks(filled, feed_df) for _ in range(2))
    assert (first_run.records_fetched, first_run.records_inserted) == (4, 2)
    assert (rerun.status, rerun.records_fetched, rerun.records_inserted) == (
        "SUCCESS",
        4,
        0,
    )
    assert read_loads_by_week(filled) == [(1, 3.0), (50, 10.0), (51, 20.0), (52, 2.0)]
    assert len(set(values(filled.raw(loads.TABLE).read(), "id"))) == 4
    assert filled.table("rejects", "wastewater_feed").read().count() == 1


def test_province_filter_can_be_disabled(spark, warehouse):
    feed_df = make_download(spark, line(52, 4, "Saltreach"), line("", 5))
    assert (
        loads.load_new_weeks(warehouse, feed_df, home_only=False).records_inserted == 1
    )


def test_merge_is_idempotent_and_later_merges_rewrite_only_affected_weeks(
    spark, warehouse
):
    records = [(50, 9.0), (50, 10.0), (51, 20.0), (None, 1.0)]
    rows = [
        {"epi_week": week, "viral_load_avg": viral_load} for week, viral_load in records
    ]
    seed_raw_table(warehouse, loads.TABLE, rows, **SITE)
    feed_df = make_download(spark, line(49, 5), line(51, 99), line(51, 21))
    with pytest.raises(SimulatedCrash), failing_publish("raw/"):
        loads.merge_revisions(warehouse, feed_df)
    assert read_loads_by_week(warehouse) == records

    report = loads.merge_revisions(warehouse, feed_df)
    assert (report.records_inserted, report.records_updated) == (1, 1)
    assert read_loads_by_week(warehouse) == [(49, 5.0), (50, 10.0), (51, 21.0)]
    assert values(warehouse.table("rejects", loads.TABLE).read(), "viral_load_avg") == [
        1.0
    ]

    version = warehouse.raw(loads.TABLE).version
    rerun = loads.merge_revisions(warehouse, feed_df)
    assert (rerun.records_inserted, rerun.records_updated) == (0, 0)
    assert warehouse.raw(loads.TABLE).version == version

    loads.merge_revisions(
        warehouse, make_download(spark, line(50, ""), fetched_at="2026-01-21")
    )
    table = warehouse.raw(loads.TABLE)
    assert read_loads_by_week(warehouse) == [(49, 5.0), (50, None), (51, 21.0)]
    assert values(read_last_written_rows(table), "epi_week") == [50]
    assert len(set(values(table.read(), "id"))) == 3


def read_changes_after(warehouse, version):
    changes_df = warehouse.raw(loads.TABLE).read_changes(version)
    return values(
        changes_df.selectExpr(
            "change", "before.viral_load_avg AS old", "viral_load_avg"
        )
    )


@pytest.mark.parametrize(
    ("ids", "keep_unkeyed", "deleted"),
    [
        ((1, 2, 3, 4, 5, 6), False, [1.0, 9.0, 20.0]),
        ((1, 2, 3, 4, 5, 6), True, [9.0, 20.0]),
        # No delete is logged for a removed row if its id is still in the table.
        ((1, 2, 3, 3, 1, None), False, [1.0]),
    ],
)
def test_merge_handles_null_keys_and_duplicate_ids(
    spark, warehouse, ids, keep_unkeyed, deleted
):
    records = [(50, 9.0), (50, 10.0), (51, 20.0), (51, 20.0), (52, None), (None, 1.0)]
    columns = ("id", "epi_week", "viral_load_avg")
    rows = [
        dict(zip(columns, (row_id, *record))) for row_id, record in zip(ids, records)
    ]
    seed_raw_table(warehouse, loads.TABLE, rows, **SITE)
    feed_df = make_download(spark, line(49, 5), line(50, 11), line(52, ""), line("", 7))
    report = loads.merge_revisions(warehouse, feed_df, keep_unkeyed=keep_unkeyed)

    assert (
        report.records_fetched,
        report.records_inserted,
        report.records_updated,
    ) == (4, 1, 1)
    expected_actions = [
        (49, "inserted"),
        (50, "updated"),
        (51, "kept"),
        (52, "unchanged"),
    ]
    merged_df = warehouse.raw(loads.TABLE).read()
    assert (
        values(merged_df, "epi_week", "merge_action")
        == expected_actions + [(None, None)] * keep_unkeyed
    )
    assert read_changes_after(warehouse, 1) == [
        *(("delete", viral_load, None) for viral_load in deleted),
        ("insert", None, 5.0),
        ("update", 10.0, 11.0),
    ]


def test_merges_into_empty_table_count_insert_and_later_update_once_each(
    spark, warehouse
):
    downloads = (
        make_download(spark, *lines) for lines in ([], [line(50, 1)], [line(50, 2)])
    )
    reports = [loads.merge_revisions(warehouse, feed_df) for feed_df in downloads]
    assert [
        (report.records_inserted, report.records_updated) for report in reports
    ] == [(0, 0), (1, 0), (0, 1)]
    assert read_changes_after(warehouse, 0) == [
        ("insert", None, 1.0),
        ("update", 1.0, 2.0),
    ]
    assert values(
        warehouse.raw(loads.TABLE).read_changes(2), "before.merge_action"
    ) == ["inserted"]


def test_weekly_mart_recomputes_only_changed_weeks_regardless_of_ingestion_time(filled):
    assert refresh.refresh_weekly_mart(filled) == [202550, 202551]
    seed_raw_table(
        filled, loads.TABLE, [{"id": 3, "epi_week": 51, "viral_load_avg": 30.0}], **SITE
    )
    with pytest.raises(SimulatedCrash), failing_publish("weekly_virus_loads"):
        refresh.refresh_weekly_mart(filled)
    assert refresh.refresh_weekly_mart(filled) == [202551]
    assert refresh.refresh_weekly_mart(filled) == []

    mart = refresh.get_weekly_mart(filled)
    assert values(mart.read(), "epi_week", "sites_reporting", "avg_viral_load") == [
        (50, 1, 10.0),
        (51, 1, 30.0),
    ]
    assert (mart.version, read_last_written_rows(mart).count()) == (2, 1)


def test_streams_and_weekly_mart_process_merged_rows_once_with_equal_timestamps(
    spark, filled
):
    def run_stream(name):
        return jobs.define(
            name, filled, lambda table: filled.raw(table).read_stream()
        ).catch_up()

    loads.load_new_weeks(filled, make_download(spark, line(52, 1)))
    run_stream("wastewater_fact")
    refresh.refresh_weekly_mart(filled)
    feed_df = make_download(spark, line(49, 5), line(52, 2), line(53, 3))
    loads.merge_revisions(filled, feed_df)
    loads.load_new_weeks(filled, feed_df)
    upkeep.compact(filled, loads.TABLE)
    refresh.refresh_weekly_mart(filled)

    raw_loads = read_loads_by_week(filled)
    assert raw_loads == [(49, 5.0), (50, 10.0), (51, 20.0), (52, 2.0), (53, 3.0)]
    assert (
        values(run_stream("wastewater_fact"), "epi_week", "viral_load_avg") == raw_loads
    )
    assert (
        values(refresh.get_weekly_mart(filled).read(), "epi_week", "avg_viral_load")
        == raw_loads
    )
    assert values(run_stream("sites_reporting"), "measurements") == [1, 1, 1, 1, 2]
    assert (52, 1.5) in values(run_stream("viral_trends"), "epi_week", "avg_viral_load")
    assert values(run_stream("freshness_monitor"), "records") == [2, 4]


def assert_live_marts_equal_a_rebuild(warehouse, **options):
    trends_df = live.following_marts(warehouse, **options).catch_up()
    raw_df = warehouse.raw(loads.TABLE).read()
    fact_df = live.get_fact_table(warehouse).read()
    for actual_df, expected_df in (
        (trends_df, marts.viral_trends(raw_df)),
        (fact_df, marts.build_weekly_fact(raw_df)),
    ):
        assert_same_rows(
            collect_dicts(actual_df.select(*expected_df.columns)),
            collect_dicts(expected_df),
        )


def test_live_marts_apply_deletes_updates_and_province_changes_despite_crashes(
    spark, filled
):
    loads.load_new_weeks(filled, make_download(spark, line(52, 99), line(52, 30)))
    assert_live_marts_equal_a_rebuild(filled)
    upkeep.deduplicate(filled, loads.TABLE)
    loads.merge_revisions(
        filled, make_download(spark, line(50, 11, "Saltreach"), line(51, 21))
    )
    with pytest.raises(StreamingQueryException), failing_publish(
        "mart_viral_trends", OSError
    ):
        live.following_marts(filled).catch_up()
    for _ in range(2):
        assert_live_marts_equal_a_rebuild(filled)
    assert live.following_marts(filled).table.version == 2
    history_df = live.get_refresh_history_table(filled).read()
    assert values(history_df, "inserts", "updates", "deletes") == [(0, 2, 1), (4, 0, 0)]


def test_live_marts_handle_delete_arriving_before_insert(spark, warehouse, tmp_path):
    for row_id in (3, 2, 1):
        row = {**SITE, "id": row_id, "epi_week": 50, "viral_load_avg": float(row_id)}
        make_df(spark, loads.TABLE, [row]).write.mode("append").parquet(
            str(tmp_path / "stored")
        )
    warehouse.raw(loads.TABLE).adopt(str(tmp_path / "stored"))
    upkeep.deduplicate(warehouse, loads.TABLE)
    assert_live_marts_equal_a_rebuild(warehouse, maxFilesPerTrigger=1)


@pytest.mark.parametrize(
    "load", [loads.load_first, loads.load_new_weeks, loads.merge_revisions]
)
def test_positional_loads_fail_on_reordered_or_added_columns(spark, warehouse, load):
    for header in (HEADER[::-1], (*HEADER, "lab")):
        with pytest.raises(ValueError, match="a.csv has other columns"):
            load(warehouse, make_download(spark, line(52, 1), header=header))
    assert warehouse.contents() == []


def test_load_files_uses_per_file_headers_and_is_idempotent(spark, warehouse):
    lines_by_file = {
        "moved.csv": [
            'max,"EpiWeek",lab,w_avg,province,EpiYear,w_avg,Location',
            '75.0,52,L1,62.4,Lakemark,2025,1,"North, ""B"""',
            'max,"EpiWeek",lab,w_avg,province,EpiYear,w_avg,Location',
            "75.0,52,L1",
        ],
        "usual.csv": [",".join(HEADER), line(51, 5).replace("Borealia", ""), ""],
        "weekless.csv": ["province,EpiYear", "Lakemark,2025"],
        "bare.csv": ["province"],
    }
    feed_rows = [
        (name, at("2026-01-14"), text)
        for name, lines in lines_by_file.items()
        for text in lines
    ]
    feed_df = make_df(
        spark, "wastewater_feed", [(n, *row) for n, row in enumerate(feed_rows)]
    )
    first_run, rerun = (files.load_files(warehouse, feed_df) for _ in range(2))
    assert (
        first_run.status,
        first_run.records_inserted,
        first_run.records_rejected,
    ) == ("FAILED", 2, 3)
    assert (rerun.records_fetched, rerun.records_inserted, rerun.records_rejected) == (
        2,
        0,
        0,
    )

    raw_df = warehouse.raw(loads.TABLE).read()
    assert values(
        raw_df, "location", "viral_load_avg", "viral_load_max", "country", "virus_code"
    ) == [
        ("North", 5.0, None, None, "fluA"),
        ('North, "B"', 62.4, 75.0, "Borealia", ""),
    ]
    (raw_record,) = map(json.loads, values(raw_df.filter("epi_week = 52"), "raw_json"))
    assert (raw_record["lab"], raw_record["w_avg"], len(raw_record)) == (
        "L1",
        "62.4",
        7,
    )
    rejected_rows = values(files.rejected_lines(warehouse).read(), "line_id", "outcome")
    assert rejected_rows == [(3, "malformed"), (6, "malformed"), (8, "refused")]
    assert values(files.file_reports(warehouse).read().drop("fetched_at")) == [
        ("bare.csv", "FAILED", 0, 0, 0),
        ("moved.csv", "SUCCESS", 1, 1, 0),
        ("usual.csv", "SUCCESS", 1, 1, 0),
        ("weekless.csv", "FAILED", 0, 0, 1),
    ]


def test_line_removed_by_deduplication_is_not_reloaded(spark, warehouse):
    feed_df = make_download(spark, line(52, 99), line(52, 30))
    files.load_files(warehouse, feed_df)
    upkeep.deduplicate(warehouse, loads.TABLE)
    files.load_files(warehouse, feed_df)
    assert read_loads_by_week(warehouse) == [(52, 30.0)]


def test_name_based_and_positional_parsing_match_for_standard_header(spark, medium_dir):
    loaded_df = queries.ingest_feed_by_header(spark, medium_dir).filter(
        "outcome = 'loaded'"
    )
    assert_matches_sql(
        loaded_df.drop("file_name", "outcome"), medium_dir, sql.ALL_DOWNLOAD_ROWS
    )


@pytest.mark.parametrize(
    "stopped_at", ["raw/wastewater_surveillance/00000003", "serving/"]
)
def test_weekly_pipeline_resumes_and_publishes_despite_failed_checks(
    spark, filled, stopped_at
):
    feed_df = make_download(spark, line(52, 99), line(52, 30), line(54, 1))
    with pytest.raises(SimulatedCrash), failing_publish(stopped_at):
        weekly.refresh_dashboard(filled, feed_df)
    weekly.refresh_dashboard(filled, feed_df)
    trends_df = filled.table("serving", "viral_trends").read()
    expected_pct_changes = [(50, None), (51, 100.0), (52, 50.0), (54, -96.7)]
    assert values(trends_df, "epi_week", "week_over_week_pct") == expected_pct_changes
    sync.sync_tables(filled)
    assert values(filled.table("serving", "viral_trends").read()) == values(trends_df)
    failed_checks_df = (
        filled.table("ops", "wastewater_checks").read().filter("status = 'error'")
    )
    assert values(failed_checks_df, "column_name", "test") == [
        ("epi_week", "accepted_range")
    ]


def test_deduplication_after_first_run_rewrites_only_weeks_with_new_rows(spark, filled):
    upkeep.deduplicate_new_weeks(filled)
    loads.load_new_weeks(filled, make_download(spark, line(52, 99), line(52, 30)))
    for _ in range(2):
        upkeep.deduplicate_new_weeks(filled)
    table = filled.raw(loads.TABLE)
    assert read_loads_by_week(filled) == [(50, 10.0), (51, 20.0), (52, 30.0)]
    assert (table.version, values(read_last_written_rows(table), "epi_week")) == (
        4,
        [52],
    )


def test_incremental_weekly_run_shuffles_full_rows_once_each_for_load_and_dedup(
    spark, filled
):
    upkeep.deduplicate_new_weeks(filled)
    feed_df = make_download(spark, line(52, 99), line(52, 30), line(53, 1))
    with shuffles_carrying(spark, "source_file") as shuffle_row_counts:
        weekly.refresh_dashboard(filled, feed_df)
    # The last shuffle contains the removed duplicate, which is written to the change log.
    assert shuffle_row_counts == [3, 3, 1]


def test_incremental_deduplication_handles_null_keys_and_duplicate_ids(filled):
    upkeep.deduplicate_new_weeks(filled)
    records = [(3, 51, 21.0), (3, 51, 21.0), (4, None, 1.0), (5, None, 2.0)]
    rows = [
        dict(zip(("id", "epi_week", "viral_load_avg"), record)) for record in records
    ]
    seed_raw_table(filled, loads.TABLE, rows, **SITE)
    upkeep.deduplicate_new_weeks(filled)
    assert read_loads_by_week(filled) == [(50, 10.0), (51, 21.0), (None, 2.0)]
    assert read_changes_after(filled, 3) == [
        ("delete", 1.0, None),
        ("delete", 20.0, None),
    ]
