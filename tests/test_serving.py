"""Test syncing and exporting the dashboard's serving tables."""

import json
from dataclasses import replace
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from fluvane.plans.emergency.marts import WAIT_COLUMNS
from fluvane.plans.serving import cards, exports, queries, sync, waits
from fluvane.session import configured
from fluvane.settings import DEFAULTS
from fluvane.sources.warehouse import Warehouse
from tests.plain_pages import parse_all_layouts
from tests.support import (
    SimulatedCrash,
    at,
    collect_dicts,
    failing_publish,
    seed_raw_table,
    make_df,
    run_sql,
    get_reference_sql,
    stored,
    read_table_rows,
    values,
)

SERVING_TABLES = ("current_week", "ed_current", "viral_trends", "data_freshness")


def settings_as_of(timestamp):
    return replace(DEFAULTS, now=at(timestamp))


def read_exported_rows(table):
    (folder,) = table.folders
    files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.fixture
def filled(warehouse):
    measurement = {
        "province": "Lakemark",
        "epi_year": 2025,
        "epi_week": 50,
        "virus_name": "RSV",
    }
    seed_raw_table(warehouse, "wastewater_surveillance", [measurement])
    seed_raw_table(
        warehouse,
        "ed_wait_times",
        [{"hospital_name": "Ann's"}],
        scraped_at=at("2025-12-27"),
    )
    return warehouse


def test_sync_with_empty_marts_preserves_current_tables_and_clears_trends(filled):
    assert sync.sync_tables(filled) == dict(zip(SERVING_TABLES, (1, 1, 1, 2)))
    for name in sync.SOURCE_TABLES:
        filled.raw(name).replace(filled.raw(name).read().limit(0))
    sync.sync_tables(filled, settings_as_of("2025-12-29"))
    sync_times = {
        name: values(filled.table("serving", name).read(), "synced_at")
        for name in SERVING_TABLES
    }
    assert sync_times == {
        "current_week": [DEFAULTS.now],
        "ed_current": [DEFAULTS.now],
        "viral_trends": [],
        "data_freshness": [at("2025-12-29")] * 2,
    }


def test_history_sync_expires_old_rows_and_inserts_missing_rows_without_updates(
    warehouse,
):
    def make_reading(scraped_at, ingested_at, wait):
        timestamps = {
            "scraped_at": at(f"2025-12-{scraped_at}"),
            "ingested_at": at(f"2025-12-{ingested_at}"),
        }
        return {**timestamps, "hospital_name": "Ann's", "wait_total_minutes": wait}

    def read_history():
        return values(
            sync.history_table(warehouse).read(), "wait_total_minutes", "synced_at"
        )

    correction = make_reading("27 06:00", "27 20:00", 99)
    late_arrival = make_reading("27 00:00", "27 20:00", 3)
    initial_readings = [
        make_reading("26 18:00", "26 18:00", 1),
        make_reading("27 06:00", "27 06:00", 2),
    ]
    seed_raw_table(
        warehouse, "ed_wait_times", [correction, *initial_readings, late_arrival]
    )
    noon_settings = settings_as_of("2025-12-27 12:00")
    sync.sync_history(warehouse, noon_settings)
    with pytest.raises(SimulatedCrash), failing_publish("ed_history"):
        sync.sync_history(warehouse)
    assert read_history() == [(1, noon_settings.now), (2, noon_settings.now)]
    for _ in range(2):
        sync.sync_history(warehouse)
        assert read_history() == [(2, noon_settings.now), (3, DEFAULTS.now)]


def test_status_export_is_sorted_across_files_and_overwritten_on_rerun(
    spark, medium_dir
):
    warehouse = Warehouse.working_copy(spark, medium_dir, "ed_wait_times")
    first_export = read_exported_rows(exports.export_ed_status(warehouse))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert read_exported_rows(exports.export_ed_status(warehouse)) == first_export
    minutes = [row["wait_total_minutes"] for row in first_export]
    assert minutes == sorted(minutes, key=lambda wait: (wait is None, -(wait or 0)))


def test_dashboard_export_contains_serving_rows_in_order(spark, odd_dir):
    warehouse = Warehouse.working_copy(spark, odd_dir, *sync.SOURCE_TABLES)
    sync.sync_tables(warehouse)
    sync.sync_history(warehouse)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = {
            name: read_exported_rows(table)
            for name, table in exports.export_dashboard(warehouse).items()
        }

    def get_expected_rows(name, clauses, columns="*"):
        rows = run_sql(
            odd_dir, f"SELECT {columns} FROM ({get_reference_sql(name)}) {clauses}"
        ).to_pylist()
        assert len(rows) > 1
        return json.loads(
            json.dumps(rows, default=lambda timestamp: timestamp.isoformat()[:19])
        )

    assert actual == {
        "current_week": get_expected_rows(
            "current_week_summary", "WHERE virus_name NOT NULL ORDER BY virus_name"
        ),
        "ed_current": get_expected_rows(
            "ed_current",
            """WHERE hospital_name NOT NULL QUALIFY id = max(id) OVER (PARTITION BY hospital_name)
            ORDER BY wait_total_minutes DESC NULLS LAST, id""",
            "* EXCLUDE (id)",
        ),
        "ed_history": get_expected_rows(
            "stg_ed_wait_times",
            """WHERE hospital_name NOT NULL AND scraped_at >= '2025-12-27'
            AND ingested_at <= '2025-12-28'
            QUALIFY id = min(id) OVER (PARTITION BY hospital_name, scraped_at)
            ORDER BY scraped_at, hospital_name""",
            f"hospital_name, scraped_at, {', '.join(WAIT_COLUMNS)}, wait_severity",
        ),
        "viral_trends": get_expected_rows(
            "viral_trends",
            """WHERE virus_name NOT NULL AND epi_year = 2025 AND epi_week >= 48
            ORDER BY epi_week DESC, virus_name""",
        ),
        "data_freshness": get_expected_rows(
            "data_freshness", "WHERE category = 'surveillance' ORDER BY dataset"
        ),
    }
    query_rows = collect_dicts(
        queries.export_dashboard_json(spark, odd_dir).orderBy("position")
    )
    for name, exported_rows in actual.items():
        assert [
            json.loads(row["payload"])
            for row in query_rows
            if row["table_name"] == name
        ] == exported_rows


def test_cards_are_formatted_and_sorted_for_display(spark):
    shared_fields = {
        "province": "Lakemark",
        "epi_year": 2025,
        "epi_week": 50,
        "location": "North",
    }
    viral_loads = {"RSV": 1204.5, "Influenza A": -0.001, "COVID-19": None}
    measurements = [
        {"virus_name": name, "viral_load_avg": load}
        for name, load in viral_loads.items()
    ]
    wait_rows = [
        ("b", 0, 45, 45),
        ("C", 0, 45, 45),
        ("A", 2, None, None),
        ("d", 2, 0, 120),
    ] * 300
    readings = [dict(zip(("hospital_name", *WAIT_COLUMNS), row)) for row in wait_rows]
    serving_tables = sync.build_serving_tables(
        make_df(
            spark, "wastewater_surveillance", stored(measurements, **shared_fields)
        ),
        make_df(
            spark, "ed_wait_times", stored(readings, scraped_at=at("2025-12-27 21:00"))
        ),
    )
    assert [row[1:] for row in values(cards.cards(serving_tables))] == [
        (1, "COVID-19", None, "Low | 1 sites", "status-low"),
        (2, "Influenza A", "0.00", "Low | 1 sites", "status-low"),
        (3, "RSV", "1204.50", "Very High | 1 sites", "status-very-high"),
        (1, "ED_WAIT_TIMES", "1,200", "2025-12-27", None),
        (2, "WASTEWATER_SURVEILLANCE", "3", "N/A", None),
        (1, "d", "2h 0m", "Moderate", "status-moderate"),
        (2, "C", "0h 45m", "Low", "status-low"),
        (3, "b", "0h 45m", "Low", "status-low"),
        (4, "A", None, "Critical", "status-critical"),
    ]


def test_ed_refresh_serves_existing_and_newly_parsed_waits(spark, medium_dir):
    hospitals = read_table_rows(medium_dir, "hospitals")
    pages = {
        page["page_id"]: page for page in read_table_rows(medium_dir, "wait_pages")
    }
    readings = sorted(
        read_table_rows(medium_dir, "ed_wait_times"), key=itemgetter("id")
    )
    readings += [
        row
        for page_id in sorted(pages)
        for row in parse_all_layouts(pages[page_id], hospitals)
    ]
    latest_scraped_at = max(row["scraped_at"] for row in readings)
    history_cutoff = max(page["fetched_at"] for page in pages.values()) - timedelta(
        hours=24
    )
    expected = {}
    for row in filter(itemgetter("hospital_name"), readings):
        key, wait = (row["hospital_name"], row["scraped_at"]), row["wait_total_minutes"]
        if row["scraped_at"] == latest_scraped_at:
            expected["ed_current", *key] = wait
        if row["scraped_at"] >= history_cutoff:
            expected.setdefault(("ed_history", *key), wait)
    result_df = queries.refresh_pages_to_dashboard(spark, medium_dir)
    actual = values(
        result_df, "table_name", "hospital_name", "scraped_at", "wait_total_minutes"
    )
    assert actual == sorted((*key, wait) for key, wait in expected.items())


def test_ed_refresh_orders_duplicates_by_page_id_and_resumes_after_crash(
    spark, warehouse
):
    hospitals = make_df(spark, "hospitals", [("a", "Ann", "North", "inline")])
    fetch_metadata = "North", "https://waits.example", DEFAULTS.now, 200
    page_rows = [
        (page_id, *fetch_metadata, f"<li>Ann {page_id} min")
        for page_id in (5, 9, 1, 7, 3)
    ] + [(4, *fetch_metadata, "{")]
    pages = make_df(spark, "wait_pages", page_rows)
    with pytest.raises(SimulatedCrash), failing_publish("serving/ed_history"):
        waits.refresh_waits(warehouse, pages, hospitals)
    waits.refresh_waits(warehouse, pages, hospitals)
    for name, wait in (("ed_current", 9), ("ed_history", 1)):
        assert values(
            warehouse.table("serving", name).read(), "wait_total_minutes"
        ) == [wait]
    assert values(warehouse.raw("ingestion_log").read(), "records_inserted") == [0, 5]
    assert warehouse.table("ops", "ed_checks").read().count() == 10
