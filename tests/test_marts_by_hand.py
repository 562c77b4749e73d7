"""Tests for marts and reports against hand-computed results: ties, nulls and boundary values."""

import json
from datetime import timedelta

import pytest

from fluvane.plans.archive import marts as archive
from fluvane.plans.catalogue import audits, packages
from fluvane.plans.emergency import marts as emergency
from fluvane.plans.operations import reports
from fluvane.plans.quality import targets
from fluvane.plans.units import pressure
from fluvane.plans.wastewater import coverage, marts
from tests.support import at, day, collect_dicts, make_df, stored, values

SITE = {
    "province": "Lakemark",
    "epi_year": 2025,
    "virus_code": "rsv",
    "virus_name": "RSV",
}


@pytest.fixture
def table(spark):
    """Return a DataFrame factory taking a table name, column names, rows and shared values."""

    def build_df(name, columns, *rows, **defaults):
        return make_df(
            spark,
            name,
            stored([dict(zip(columns.split(), row)) for row in rows], **defaults),
        )

    return build_df


@pytest.fixture
def measured(table):
    return lambda *args, **overrides: table(
        "wastewater_surveillance", *args, **SITE | overrides
    )


def collect_tuples(df, *columns):
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]


def nth_sunday(week_offset):
    return day("2025-01-05") + timedelta(weeks=week_offset)


def test_trends_span_year_boundary_and_pct_change_from_zero_is_null(measured):
    raw_df = measured(
        "epi_year epi_week viral_load_avg",
        *(
            (2023, 52, 9.0),
            (2024, 52, 1.0),
            (2024, 52, 1.01),
            (2025, 2, 0.0),
            (2025, 3, 4.0),
        ),
        (2025, None, None),
    )
    assert values(marts.viral_trends(raw_df).drop("virus_name")) == [
        (2024, 52, 1.01, None, None),
        (2025, 2, 0.0, 1.01, -100.0),
        (2025, 3, 4.0, 0.0, None),
        (2025, None, None, 4.0, None),
    ]


def test_null_location_is_included_in_averages_but_not_site_counts(measured):
    raw_df = measured(
        "epi_week location viral_load_avg",
        *(
            (34, "early", 1.0),
            (48, "b", 10.0),
            (48, "b", 20.0),
            (48, "Z", None),
            (48, None, 60.0),
        ),
    )
    assert values(marts.current_week(raw_df)) == [
        (2025, 48, "RSV", 2, 30.0, 60.0, 10.0, "High")
    ]
    assert values(marts.season_summary(raw_df)) == [(48, "RSV", 2, 30.0, 60.0, "Z, b")]
    assert values(marts.build_season_sites(raw_df), "location", "loads") == [
        ("Z", 0),
        ("b", 2),
    ]
    assert values(marts.build_trend_chart(raw_df)) == [
        (2025, 48, "Week 48", None, None, None, 30.0)
    ]
    pct_changes = values(
        marts.site_trends(raw_df).filter("location = 'b'"), "week_over_week_pct_change"
    )
    assert pct_changes == [100.0, None]


def test_95_percent_completeness_meets_target_and_missing_week_has_zero_coverage(
    measured,
):
    rows = [("a", nth_sunday(week)) for week in range(20) if week != 5] + [
        ("b", nth_sunday(18))
    ] * 2
    raw_df = measured("location week_start", *rows, viral_load_avg=1.0)
    actual = values(
        coverage.completeness(raw_df), "weeks_present", "weeks_expected", "meets_target"
    )
    assert actual == [(1, 2, False), (19, 20, True)]
    weeks = values(
        coverage.site_coverage(raw_df), "week_start", "sites_open", "coverage"
    )
    assert [weeks[i][1:] for i in (4, 5, 18, 19)] == [
        (1, 1.0),
        (1, 0.0),
        (2, 1.0),
        (1, 1.0),
    ]


def test_rolling_total_spans_seven_report_dates_and_weeks_start_on_monday(table):
    rows = [(day("2021-09-05") + timedelta(days=i**2), 1 + i) for i in range(8)] + [
        (None, 99)
    ]
    cases_df = table(
        "school_cases", "reported_date confirmed_cases", *rows, school_name="A"
    )
    assert values(archive.infection_trends(cases_df), "cases_7d_total") == [
        1,
        3,
        6,
        10,
        15,
        21,
        28,
        35,
    ]
    earliest_weeks = collect_tuples(
        archive.weekly_summary(cases_df), "week_start", "avg_cases_per_report"
    )[-2:]
    assert earliest_weeks == [(day("2021-09-06"), 2.5), (day("2021-08-30"), 1.0)]


def test_location_rankings_break_ties_by_name_and_apply_limit(table):
    rows = [
        ("b", "x", 1),
        ("b", "y", 1),
        ("b", "z", 0),
        ("a", None, 2),
        ("c", "x", 2),
        ("d", "x", None),
    ]
    rows_with_board = [
        (location, location, *rest) for location, *rest in rows + [(None, "x", 9)]
    ]
    cases_df = table(
        "school_cases",
        "municipality school_board school_name confirmed_cases",
        *rows_with_board,
    )
    assert collect_tuples(archive.top_municipalities(cases_df, top=2)) == [
        ("a", 0, 2, None),
        ("b", 3, 2, 0.67),
    ]
    boards = collect_tuples(
        archive.cases_by_board(cases_df), "school_board", "total_cases"
    )
    assert boards == [("a", 2), ("b", 2), ("c", 2), ("d", None)]


def test_outbreak_type_match_is_case_sensitive_and_null_dates_sort_last(table):
    rows = (
        ("3 Education", None, None),
        ("3 Education", day("2021-01-01"), 2),
        ("education",),
    )
    outbreaks_df = table(
        "outbreaks", "institution_type date_outbreak_began total_cases", *rows
    )
    assert collect_tuples(archive.education_outbreaks(outbreaks_df), "id") == [
        (2,),
        (1,),
    ]
    expected = [("3 Education", None, 2, 2), ("education", None, 1, None)]
    assert collect_tuples(archive.outbreak_summary(outbreaks_df)) == expected


def test_wait_severity_respects_boundaries_and_null_waits_sort_last(table, measured):
    rows = zip("abcdef", (None, 60, 61, 240, 241, 61))
    readings_df = table(
        "ed_wait_times",
        "hospital_name wait_total_minutes",
        *rows,
        scraped_at=at("2025-12-27"),
    )
    expected = list(
        zip("edcfba", ("Critical", "High", "Moderate", "Moderate", "Low", "Critical"))
    )
    assert (
        collect_tuples(
            emergency.current_status(readings_df), "hospital_name", "wait_severity"
        )
        == expected
    )
    ranked_df = reports.status(measured(""), readings_df).orderBy("position")
    assert collect_tuples(ranked_df, "name", "detail") == expected


def test_24h_history_includes_window_start_and_keeps_first_duplicate(table):
    rows = (
        (at("2025-12-26 23:59:59"), 500),
        (at("2025-12-27"), 125),
        (at("2025-12-27"), 7),
    )
    hospital = {"hospital_name": "Corvale Memorial Hospital", "hospital_code": "c"}
    readings_df = table(
        "ed_wait_times", "scraped_at wait_total_minutes", *rows, **hospital
    )
    series_df = emergency.history_series(readings_df)
    assert values(series_df, "label", "points.wait_total_minutes", "peak_label") == [
        ("CM", [125], "2h 5m")
    ]
    latest_df = emergency.latest_per_hospital(readings_df)
    assert values(latest_df, "wait_total_minutes", "age_minutes") == [(7, 1440)]


def test_freshness_sla_is_met_at_threshold_and_breached_without_data(
    spark, table, measured
):
    sites_df = measured(
        "location week_start", ("on time", day("2025-12-14")), ("undated", None)
    )
    rows = ("on the dot", at("2025-12-27 18:00")), ("late", at("2025-12-27 17:59:59"))
    readings_df = table("ed_wait_times", "hospital_code scraped_at", *rows)
    hospitals_df = make_df(
        spark, "hospitals", [("on the dot",), ("late",), ("silent",)]
    )
    sla_df = targets.check_freshness_slas(sites_df, readings_df, hospitals_df)
    assert values(sla_df.filter("breached"), "source") == ["late", "silent", "undated"]
    assert values(sla_df.filter("NOT breached"), "lag_hours") == [6.0, 168.0]


def test_column_lengths_count_characters_not_bytes(table):
    log_df = table("ingestion_log", "api_url", ("é" * 2000,), ("x" * 2001,), (None,))
    profile_df = targets.profile_column_lengths({"ingestion_log": log_df})
    assert values(profile_df, "longest", "too_long") == [(2001, 1), (None, 0)]


def test_run_health_uses_latest_log_entry_per_run(table):
    rows = (
        ("r1", "FAILED", "lost", 1),
        ("r1", "SUCCESS", None, 5),
        ("r2", "FAILED", "refused"),
    )
    timestamps = {
        "started_at": at("2025-12-21 23:00"),
        "completed_at": at("2025-12-21 23:00:30"),
    }
    log_df = table(
        "ingestion_log",
        "run_id status error_message records_inserted",
        *rows,
        **timestamps,
    )
    expected = (None, day("2025-12-15"), 2, 1, 0.5, 5, 30.0, 30.0, "refused")
    assert values(reports.run_health(log_df)) == [expected]


def test_extra_beds_and_surge_trigger_require_exceeding_thresholds(
    spark, table, measured
):
    units = (
        ("at", "17", 85),
        ("beds", "17", 86),
        ("both", "18", 171),
        ("blank", "18", None),
    )
    rows = [
        (1, "2025-12-01", unit, unit, "100", positives, 100, occupied_beds)
        for unit, positives, occupied_beds in units
    ]
    metrics_df = make_df(spark, "unit_metrics", rows)
    gaps = values(pressure.bed_gap(metrics_df), "phu_id", "extra_beds")
    assert gaps == [("at", 0), ("beds", 2), ("both", 102)]
    empty_dfs = (
        table("ed_wait_times", ""),
        make_df(spark, "hospitals", []),
        measured(""),
    )
    assert values(
        pressure.pressure_board(metrics_df, *empty_dfs).filter("surge_trigger"),
        "phu_id",
    ) == ["both"]


def test_first_csv_is_preferred_over_json_and_search_requires_all_terms(spark):
    resources = [
        {"id": str(i), "format": fmt}
        for i, fmt in enumerate(["JSON", " csv", "csv", "CSV"])
    ]
    rows = [
        ("school-data", None, "Weekly CASES", resources),
        ("school-list", "Schools", None, None),
    ]
    catalogue_df = make_df(spark, "catalogue_packages", rows)
    assert values(packages.pick_resource(catalogue_df), "resource_id") == ["2", None]
    assert values(packages.list_resources(catalogue_df), "position") == [
        0,
        1,
        2,
        3,
        None,
    ]
    matches_df = packages.search(catalogue_df, ["school cases"])
    assert values(matches_df) == [
        ("school cases", "school-data", "", 4, ["0", "1", "2"])
    ]


def test_audits_use_latest_valid_response_per_page(spark):
    def make_response(*records):
        fields = [{"id": "reported_date", "type": "text"}]
        return json.dumps(
            {
                "success": True,
                "result": {"total": 3, "fields": fields, "records": records},
            }
        )

    bodies = (
        make_response({"old": 1}),
        make_response({"reported_date": "2022-01-31"}, {"n": ""}),
        "<html>",
    )
    rows = [
        (i, "school_cases", "r", 0, at("2025-12-28"), body)
        for i, body in enumerate(bodies)
    ]
    pages_df = make_df(spark, "catalogue_pages", rows)
    assert values(audits.reconcile_record_counts(pages_df)) == [
        ("school_cases", "r", 3, 1, 1, 2, 3, "PARTIAL")
    ]
    assert values(audits.preview_records(pages_df, 1), "value", "declared_type") == [
        ("2022-01-31", "text")
    ]
    assert values(audits.detect_schema_drift(pages_df).drop("dataset")) == [
        ("n", 1, 1, 1, 1, []),
        ("reported_date", 1, 1, 0, 0, ["text"]),
    ]
    date_profile_df = audits.profile_date_formats(pages_df).filter(
        "earliest IS NOT NULL"
    )
    assert values(date_profile_df, "field", "records", "latest") == [
        ("reported_date", 1, day("2022-01-31"))
    ]
