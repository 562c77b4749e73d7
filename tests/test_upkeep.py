"""Tests for the staging, deduplication, migration, mart build and data quality jobs."""

from pathlib import Path

import pytest

from fluvane.operators.checks import WARN, AcceptedRange, NotNull
from fluvane.plans.archive import staging
from fluvane.plans.emergency import migration
from fluvane.plans.operations import build, upkeep
from fluvane.plans.quality import quarantine, suites
from fluvane.sources.tables import read_table
from fluvane.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_dicts,
    failing_publish,
    seed_raw_table,
    make_df,
    get_reference_sql,
    read_table_rows,
    values,
)


@pytest.fixture
def adopted(warehouse, odd_dir):
    """Return a warehouse with the edge-case tables in its raw layer."""
    upkeep.create_raw_tables(warehouse, odd_dir)
    return warehouse


def assert_rows_match_originals(df, data_dir, table_name):
    originals_by_id = {row["id"]: row for row in read_table_rows(data_dir, table_name)}
    for row in collect_dicts(df):
        assert originals_by_id[row["id"]].items() <= row.items()


def test_staged_and_rejected_rows_reconcile_with_input_after_rerun(adopted):
    for _ in range(2):
        staged_df = staging.stage_school_cases(adopted).read()
    rejected_ids = values(adopted.table("rejects", "school_cases_clean").read(), "id")
    assert rejected_ids
    raw_ids = values(adopted.raw("school_cases").read(), "id")
    assert sorted(values(staged_df, "raw_id") + rejected_ids) == raw_ids
    assert len(set(values(staged_df, "id"))) == staged_df.count()
    assert None not in values(staged_df, "processed_at")


def test_staging_rejects_only_incomplete_school_outbreaks(adopted):
    staging.stage_school_outbreaks(adopted)
    rejected_rows = collect_dicts(
        adopted.table("rejects", "school_outbreaks_clean").read()
    )
    assert rejected_rows
    for row in rejected_rows:
        assert None in (row["outbreak_id"], row["date_outbreak_began"])
        assert row["institution_type"] not in ("Farm", None)


def test_deduplication_recovers_from_crash_refreshes_marts_and_is_idempotent(
    adopted, odd_dir
):
    with pytest.raises(SimulatedCrash), failing_publish("raw/school_cases"):
        upkeep.deduplicate_all(adopted)
    assert adopted.raw("school_cases").read().count() == len(
        read_table_rows(odd_dir, "school_cases")
    )

    results = upkeep.deduplicate_all(adopted)
    removed = {
        result.table_name: result.rows_before - result.rows_after for result in results
    }
    assert (
        removed["school_cases"]
        > 0
        == removed["outbreaks"]
        == removed["wastewater_surveillance"]
    )
    for name in removed:
        assert_rows_match_originals(adopted.raw(name).read(), odd_dir, name)
    home_province_df = (
        adopted.raw("wastewater_surveillance").read().filter("province = 'Lakemark'")
    )
    assert (
        adopted.table("surveillance", "fct_wastewater_weekly").read().count()
        == home_province_df.count()
    )
    assert adopted.table("surveillance", "viral_trends").has_rows()


def test_deduplication_handles_null_keys_and_duplicate_ids(warehouse):
    name = "wastewater_surveillance"
    early = at("2025-12-01")
    late = at("2025-12-02")
    records = [
        # Null keys compare equal, and ingestion time takes precedence over id.
        (1, None, None, late),
        (2, None, None, early),
        # One exact duplicate is retained, so no delete is logged for this id.
        (3, 50, "North", early),
        (3, 50, "North", early),
        # An id that is dropped under one key is retained under another.
        (4, 50, "South", early),
        (5, 50, "South", early),
        (4, 51, "South", early),
        (6, 52, "", None),
        (7, 52, "", None),
    ]
    columns = ("id", "epi_week", "location", "ingested_at")
    seed_raw_table(
        warehouse,
        name,
        [dict(zip(columns, record)) for record in records],
        epi_year=2025,
    )
    before_df = warehouse.raw(name).read()
    expected = [(1, None, 1), (3, 50, 1), (4, 51, 0), (5, 50, 1), (7, 52, 1)]
    for dry_run in (True, False):
        result = upkeep.deduplicate(
            Warehouse(warehouse.spark, warehouse.root, dry_run), name
        )
        assert (result.rows_before, result.rows_after) == (9, 5)
        assert result.survivors.columns == [*before_df.columns, "copies_removed"]
        assert values(result.survivors, "id", "epi_week", "copies_removed") == expected

    table = warehouse.raw(name)
    deleted_df = table.read_changes(after=1).select("before.*")
    assert_same_rows(
        collect_dicts(deleted_df), collect_dicts(before_df.filter("id IN (2, 6)"))
    )
    assert sorted(table.periods) == [202500, 202550, 202551, 202552]
    published = {path.name for path in Path(table.path, "00000002").glob("[a-z]*")}
    assert published == {"rewritten", "changed", "version.json"}


def test_deduplication_handles_empty_tables(warehouse):
    for _ in range(2):
        for result in upkeep.deduplicate_all(warehouse):
            assert (
                result.rows_before,
                result.rows_after,
                result.survivors.count(),
            ) == (0, 0, 0)
            assert warehouse.raw(result.table_name).read_changes().isEmpty()


def test_migration_changes_only_location_columns_and_is_idempotent(adopted, odd_dir):
    migration.migrate(adopted)
    first_run_df = adopted.raw("ed_wait_times").read()
    migration.migrate(adopted)
    assert_same_rows(
        collect_dicts(adopted.raw("ed_wait_times").read()), collect_dicts(first_run_df)
    )
    old_locations_df = read_table(adopted.spark, odd_dir, "ed_wait_times").select(
        "id", "network", "city"
    )
    reverted_df = first_run_df.drop("network", "city").join(old_locations_df, "id")
    assert_rows_match_originals(reverted_df, odd_dir, "ed_wait_times")


def test_migration_handles_legacy_schema_without_location_columns(spark, warehouse):
    legacy_df = make_df(
        spark,
        "id bigint, hospital_name string",
        [(1, "Corvale at Aldermoss"), (2, None)],
    )
    warehouse.raw("ed_wait_times").append(legacy_df)
    expected = [
        ("Wrenmoor Healthcare", city, "Wrenmoor") for city in ("Aldermoss", None)
    ]
    assert values(migration.migrate(warehouse).drop("readings")) == expected
    assert (
        values(
            migration.backfill_locations(legacy_df), "network", "city", "region_name"
        )
        == expected
    )


def test_built_marts_match_reference_sql(adopted, odd_dir):
    with pytest.raises(SimulatedCrash), failing_publish("site_trends"):
        build.build_marts(adopted, ["site_trends"])
    assert not adopted.table("surveillance", "site_trends").exists
    built_marts = values(build.build_marts(adopted), "layer", "mart")
    assert len(built_marts) == 16
    for layer, name in built_marts:
        assert_matches_sql(
            adopted.table(layer, name).read(), odd_dir, get_reference_sql(name)
        )
    with pytest.raises(ValueError, match="weather"):
        build.build_marts(adopted, ["weather"])


def test_valid_and_quarantined_rows_reconcile_with_input(spark, adopted, odd_dir):
    quarantine.quarantine(adopted, read_table(spark, odd_dir, "hospitals"))
    for name in quarantine.TABLES:
        valid_rows = collect_dicts(quarantine.read_valid_rows(adopted, name))
        quarantined_rows = collect_dicts(
            quarantine.read_quarantined_rows(adopted, name).drop("broken_rules")
        )
        assert_same_rows(
            valid_rows + quarantined_rows, collect_dicts(adopted.raw(name).read())
        )


@pytest.mark.parametrize(
    ("wait", "verdict"), [(5, "pass"), (999, "warn"), (None, "error")]
)
def test_data_quality_run_fails_only_on_errors(spark, wait, verdict):
    checks = [NotNull("wait"), AcceptedRange("wait", 0, 720, severity=WARN)]
    suite = suites.Suite("waits", make_df(spark, "wait int", [(wait,), (1,)]), checks)
    report = suites.run_suites(suite)
    assert (report.verdict, report.passed) == (verdict, verdict != "error")
    assert report.results.count() == 2
    assert suite.failing_rows("wait", "accepted_range").count() == (verdict == "warn")
