"""Tests for the archive and scraped-page loads, and the entry point that runs and logs all loads."""

import json
from pathlib import Path

import pytest

from fluvane.plans.archive import loads as archive
from fluvane.plans.archive.sql import INGEST_SCHOOL_CASES
from fluvane.plans.operations import ingestion, queries
from fluvane.plans.scraping import loads as scraping
from fluvane.plans.units import reports
from fluvane.plans.wastewater.sql import INGEST_WASTEWATER_INCREMENTAL
from fluvane.sources.warehouse import Warehouse
from tests import plain_pages
from tests.support import (
    SimulatedCrash,
    at,
    collect_dicts,
    failing_publish,
    make_df,
    run_sql,
    read_table_rows,
    values,
    write_tables,
)


def replies(spark, dataset, *bodies):
    rows = [
        (i, dataset, "resource", 0, at("2025-12-28"), body)
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, "catalogue_pages", rows)


def make_response(*records):
    return json.dumps({"success": True, "result": {"records": records}})


def pages(spark, *fetches):
    rows = [
        (i, network, "", at("2025-12-28"), *rest)
        for i, (network, *rest) in enumerate(fetches)
    ]
    return make_df(spark, "wait_pages", rows)


def test_school_cases_load_once_from_latest_valid_response(spark, warehouse):
    record = {
        "school": "A",
        "confirmed_student_cases": "2",
        "confirmed_staff_cases": "1.5",
    }
    error_response = json.dumps({"success": False, "error": "Busy"})
    responses_df = replies(
        spark,
        "school_cases",
        make_response({"school": "old"}),
        make_response(record),
        error_response,
        None,
    )
    with pytest.raises(SimulatedCrash), failing_publish("raw/"):
        archive.load_school_cases(warehouse, responses_df)
    assert not warehouse.raw("school_cases").has_rows()

    assert archive.load_school_cases(warehouse, responses_df).records_inserted == 1
    assert archive.load_school_cases(warehouse, responses_df).status == "SKIPPED"
    (row,) = collect_dicts(warehouse.raw("school_cases").read())
    assert (row["school_name"], row["confirmed_cases"]) == ("A", 3)
    assert row["source_file"] == "catalogue_school_cases_20251228"
    assert (json.loads(row["raw_json"]), row["ingested_at"]) == (
        record,
        at("2025-12-28"),
    )
    rejects_df = warehouse.table("rejects", "school_cases_replies").read()
    assert values(rejects_df, "page_id", "error") == [(2, "Busy"), (3, None)]


@pytest.mark.parametrize(
    ("schools_only", "kept"), [(True, ["1"]), (False, ["1", "2", "3"])]
)
def test_outbreak_school_filter_can_be_disabled(spark, warehouse, schools_only, kept):
    records = [
        {"_id": 1, "institution_type": "DAYCARE"},
        {"_id": 2, "outbreak_group": "Farm"},
    ]
    responses_df = replies(spark, "outbreaks", make_response(*records, {"_id": 3}))
    report = archive.load_outbreaks(warehouse, responses_df, schools_only=schools_only)
    assert (report.records_fetched, report.records_inserted) == (3, len(kept))
    assert values(warehouse.raw("outbreaks").read(), "outbreak_id") == kept


def test_coded_page_load_warns_about_pages_without_readings(spark, warehouse, caplog):
    html = """<p>Last Updated: Dec 28, 9:00 AM</p>
        <b>aldermoss</b>01 Hour(s) and 48 Minute(s) <b>corvale</b>04 Hour(s) and 04 Minute(s)"""
    pages_df = pages(spark, ("Home", 200, html), ("Home", 200, "<p>redesigned</p>"))
    hospital_rows = [(code, code, "Home", "coded") for code in ("aldermoss", "corvale")]
    hospitals_df = make_df(spark, "hospitals", hospital_rows)
    report = scraping.load_coded_pages(warehouse, pages_df, hospitals_df)
    assert (report.records_inserted, report.records_rejected) == (2, 1)
    assert "set 1 rows aside" in caplog.text
    readings_df = warehouse.raw("ed_wait_times").read()
    assert values(
        readings_df, "wait_total_minutes", "source_updated", "source_file"
    ) == [
        (minutes, "Dec 28, 9:00 AM", "coded_ed_20251228_000000")
        for minutes in (108, 244)
    ]


def test_network_failures_are_isolated_and_new_network_needs_only_hospital_row(
    spark, warehouse
):
    pages_df = pages(
        spark,
        ("North", 200, "<li>Ashby: 1h</li>"),
        ("North", 503, "<li>Ashby: 9h</li>"),
        ("Feed", 200, '{"hospitals": [{"name": "cut off'),
        ("New", 200, "<li>Brook: 5 min</li>"),
    )
    hospital_rows = [
        ("a", "Ashby Hospital", "North", "inline"),
        ("f", "Fell", "Feed", "api"),
    ]
    scraping.load_networks(
        warehouse, pages_df, make_df(spark, "hospitals", hospital_rows)
    )
    load_stats_df = warehouse.table("ops", "network_loads").read()
    assert values(
        load_stats_df, "network", "readings", "failed_pages", "empty_pages"
    ) == [
        ("Feed", 0, 0, 1),
        ("New", 0, 0, 1),
        ("North", 1, 1, 0),
    ]
    rejects_df = (
        warehouse.table("rejects", "wait_pages").read().filter("network = 'Feed'")
    )
    assert values(rejects_df, "html") == ['{"hospitals": [{"name": "cut off']

    hospital_rows.append(("b", "Brook Hospital", "New", "inline"))
    scraping.load_networks(
        warehouse, pages_df, make_df(spark, "hospitals", hospital_rows)
    )
    readings_df = warehouse.raw("ed_wait_times").read()
    assert values(readings_df, "hospital_code", "wait_total_minutes") == [
        ("a", 60),
        ("b", 5),
    ]


def test_mixed_layout_page_readings_are_deduplicated_across_loads(spark, warehouse):
    pages_df = pages(
        spark, ("Home", 200, "<p>c01 Hour(s) and 00 Minute(s)<p>Ashby: 5 min")
    )
    hospitals_df = make_df(
        spark,
        "hospitals",
        [("c", "Corvale", "Home", "coded"), ("a", "Ashby", "Home", "inline")],
    )
    loaders = scraping.load_coded_pages, scraping.load_networks, scraping.load_networks
    load_reports = [load(warehouse, pages_df, hospitals_df) for load in loaders]
    counts = [
        (report.records_fetched, report.records_inserted) for report in load_reports
    ]
    assert counts == [(1, 1), (2, 1), (0, 0)]
    assert values(warehouse.raw("ed_wait_times").read(), "wait_total_minutes") == [
        5,
        60,
    ]


def test_region_snapshot_overwrites_previous_snapshot(spark, warehouse):
    records = [(1, "n/a", "9001", "WRENMOOR"), (2, "Wren", "moor", "B")]
    metrics_df = make_df(spark, "unit_metrics", records)
    for term, expected_ids in (("Wrenmoor", [1]), ("2", [2]), ("nowhere", [])):
        assert reports.snapshot_region(
            warehouse, metrics_df, term
        ).records_inserted == len(expected_ids)
        assert (
            values(warehouse.table(*reports.REGION_TABLE).read(), "record_id")
            == expected_ids
        )


def test_running_all_loads_is_idempotent(spark, medium_dir):
    hospitals = read_table_rows(medium_dir, "hospitals")
    unique_pages = {
        page["page_id"]: page for page in read_table_rows(medium_dir, "wait_pages")
    }.values()
    expected_inserts = {
        "school_cases": len(run_sql(medium_dir, INGEST_SCHOOL_CASES)),
        "outbreaks": 0,
        "wastewater_surveillance": len(
            run_sql(medium_dir, INGEST_WASTEWATER_INCREMENTAL)
        ),
        "ed_wait_times": sum(
            len(plain_pages.parse_page(page, hospitals, "coded"))
            for page in unique_pages
        ),
    }
    initial_counts = {
        name: len(read_table_rows(medium_dir, name)) for name in expected_inserts
    } | {"school_cases": 0}
    skipped = {(1, "outbreaks"), (2, "outbreaks"), (2, "school_cases")}
    assert values(queries.run_all_ingestions(spark, medium_dir)) == sorted(
        (
            run_no,
            name,
            "SKIPPED" if (run_no, name) in skipped else "SUCCESS",
            expected_inserts[name] if run_no == 1 else 0,
            initial_counts[name] + expected_inserts[name],
        )
        for run_no in (1, 2)
        for name in expected_inserts
    )


def test_dry_run_reads_without_writing(spark, small_dir, tmp_path):
    load_reports = ingestion.run_loads(
        Warehouse(spark, str(tmp_path), dry_run=True), small_dir
    )
    assert all(report.records_inserted > 0 for report in load_reports)
    assert list(tmp_path.iterdir()) == []


def test_failed_load_is_logged_and_other_loads_still_run(warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    Path(data_dir, "wastewater_feed.parquet").write_text(
        "corrupted on purpose for the test"
    )
    ingestion.run_loads(warehouse, data_dir)
    entries = sorted(
        collect_dicts(warehouse.raw("ingestion_log").read()),
        key=lambda entry: entry["id"],
    )
    assert [entry["dataset_name"] for entry in entries] == list(ingestion.DEFAULT_LOADS)
    assert [entry["status"] for entry in entries] == [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "SUCCESS",
    ]
    assert "wastewater_feed.parquet" in entries[2]["error_message"]
    assert all(entry["started_at"] <= entry["completed_at"] for entry in entries)
    assert len({entry["run_id"] for entry in entries}) == 4


def test_logging_failure_does_not_fail_load(warehouse, small_dir):
    with failing_publish("ingestion_log", OSError):
        (report,) = ingestion.run_loads(warehouse, small_dir, "region_metrics")
    assert report.status == "SUCCESS"
    assert not warehouse.raw("ingestion_log").exists


def test_unknown_dataset_raises_value_error(warehouse, small_dir):
    with pytest.raises(ValueError, match="unknown dataset"):
        ingestion.run_loads(warehouse, small_dir, "weather")
