"""Streaming results match batch results regardless of arrival order, batch size or crashes."""

import random
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from fluvane.sources.tables import stream_table
from fluvane.sources.warehouse import Table
from fluvane.streaming import emergency, jobs, monitors, sql, wastewater
from tests.support import (
    TABLE_SCHEMAS,
    assert_matches_sql,
    at,
    day,
    failing_publish,
    make_df,
    read_last_written_rows,
    run_sql,
    get_reference_sql,
    stored,
    values,
)


def write_random_batch(source_dir, target_dir, batch_index, num_batches):
    """Write one random batch of each table's rows as a new Parquet file."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        indices = random.Random(5).sample(range(len(table)), len(table))[
            batch_index::num_batches
        ]
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(indices) if indices else table,
            table_dir / f"{batch_index}.parquet",
        )


def with_crash_after_write(job):
    def apply_then_crash(batch_df, notes):
        job.apply(batch_df, notes)
        raise OSError("stopped by the test")

    return replace(job, apply=apply_then_crash)


@pytest.mark.parametrize(
    "name", [name for name in jobs.JOB_NAMES if name != "wastewater_marts"]
)
def test_stream_matches_batch_despite_reordering_and_crashes(
    spark, warehouse, odd_dir, tmp_path, name
):
    landing_dir = tmp_path / "landing"
    create_job = partial(
        jobs.define, name, warehouse, partial(stream_table, spark, str(landing_dir))
    )

    write_random_batch(odd_dir, landing_dir, 0, 3)
    create_job().catch_up()

    write_random_batch(odd_dir, landing_dir, 1, 3)
    with pytest.raises(StreamingQueryException), failing_publish(
        create_job().table.path, OSError
    ):
        create_job().catch_up()
    with pytest.raises(StreamingQueryException):
        with_crash_after_write(create_job()).catch_up()

    write_random_batch(odd_dir, landing_dir, 2, 3)
    reference_sql = get_reference_sql(f"stream_{name}") or sql.EXACT_SITES_REPORTING
    columns = run_sql(odd_dir, reference_sql).schema.names
    assert_matches_sql(create_job().catch_up().select(*columns), odd_dir, reference_sql)
    assert create_job().table.version == 3


@pytest.fixture
def arrive(spark, warehouse):
    """Return a function that appends a hospital's readings to the raw table at given hour offsets."""

    def append_readings(*hours, code="a"):
        rows = [
            {
                "scraped_at": at("2025-12-01") + timedelta(hours=hour),
                "wait_total_minutes": hour,
            }
            for hour in hours
        ]
        readings = stored(rows, hospital_code=code, hospital_name=code)
        warehouse.raw("ed_wait_times").append(make_df(spark, "ed_wait_times", readings))

    return append_readings


def build_streaming_job(warehouse, job_factory, **options):
    return job_factory(
        warehouse, warehouse.raw("ed_wait_times").read_stream(), **options
    )


def test_late_readings_shorten_split_and_cancel_outages(warehouse, arrive):
    for hours, expected_gap_hours in (
        ((0, 24), [24]),
        ((6,), [18]),
        ((15,), [9, 9]),
        ((12, 18), []),
    ):
        arrive(*hours)
        outages_df = build_streaming_job(warehouse, emergency.outages).catch_up()
        assert values(outages_df, "silent_minutes") == [
            60 * gap for gap in expected_gap_hours
        ]
    assert warehouse.table("live", "ed_reporting_spells").read().count() == 1


def test_filtered_out_readings_still_advance_rolling_history_cutoff(warehouse, arrive):
    def refresh_history():
        return values(
            build_streaming_job(warehouse, emergency.rolling_history).catch_up(),
            "wait_total_minutes",
        )

    arrive(0, 6, 12)
    assert refresh_history() == [0, 6, 12]
    arrive(30, code=None)
    assert refresh_history() == [6, 12]
    arrive(3, 9)
    assert refresh_history() == [6, 9, 12]


def test_current_board_processes_appends_and_ignores_rewrites(warehouse, arrive):
    job = build_streaming_job(
        warehouse, emergency.current_board, target_lag=timedelta(milliseconds=200)
    )
    query = job.start()

    def refresh_board():
        query.processAllAvailable()
        return values(job.table.read(), "wait_total_minutes", "readings_seen")

    try:
        arrive(9)
        assert refresh_board() == [(9, 1)]
        arrive(12, code=None)
        assert refresh_board() == [(9, 1)]
        raw_table = warehouse.raw("ed_wait_times")
        raw_table.replace(raw_table.read())
        arrive(3)
        assert refresh_board() == [(9, 2)]
    finally:
        query.stop()


@pytest.fixture
def opened(monkeypatch):
    """Record the partition directories scanned by table reads."""
    scanned_partitions = set()
    original_scan = Table._scan

    def scan_spy(table, folders):
        df = original_scan(table, folders)
        scanned_partitions.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return scanned_partitions


def test_batch_scans_only_its_partition_and_rewrites_only_for_existing_key(
    warehouse, arrive, opened
):
    for hours, expected_written in (
        ((0, 24, 48), [0, 24, 48]),
        ((25,), [25]),
        ((24,), [24, 25]),
    ):
        arrive(*hours)
        job = build_streaming_job(
            warehouse, emergency.banded_history, target_lag=timedelta(milliseconds=200)
        )
        opened.clear()
        query = job.start()
        query.processAllAvailable()
        query.stop()
        assert opened <= {"period=20251202"}
        assert (
            values(read_last_written_rows(job.table), "wait_total_minutes")
            == expected_written
        )
    assert values(job.table.read(), "wait_total_minutes") == [0, 24, 25, 48]


def test_new_measurement_rewrites_only_affected_site_count(spark, warehouse):
    raw_table = warehouse.raw("wastewater_surveillance")
    group_key = {"province": "P", "virus_code": "rsv"}
    for weeks in ((1, 2, 3), (2,)):
        rows = stored(
            [{"epi_week": week} for week in weeks], epi_year=2025, **group_key
        )
        raw_table.append(make_df(spark, "wastewater_surveillance", rows))
        job = wastewater.sites_reporting(warehouse, raw_table.read_stream())
        counts_df = job.catch_up()
    assert values(counts_df, "epi_week", "measurements") == [(1, 1), (2, 2), (3, 1)]
    assert values(read_last_written_rows(job.table), "epi_week") == [2]


def test_new_report_recomputes_only_later_alerts_and_looks_back_across_gaps(
    spark, warehouse
):
    metrics_table = warehouse.table("landed", "metrics", TABLE_SCHEMAS["unit_metrics"])

    def process_reports(*reports):
        rows = [
            (1, date, unit, unit, "100", str(positives))
            for unit, date, positives in reports
        ]
        metrics_table.append(make_df(spark, "unit_metrics", rows))
        job = monitors.positivity_alerts(warehouse, metrics_table.read_stream())
        return (
            values(job.catch_up(), "phu_id", "report_date"),
            read_last_written_rows(job.table).count(),
        )

    steady_reports = [("steady", f"2025-{month:02d}-01", 0) for month in range(1, 9)]
    january_alert = ("gappy", day("2025-01-05"))
    assert process_reports(("gappy", "2025-01-05", 30), *steady_reports) == (
        [january_alert],
        1,
    )
    september_result = process_reports(
        ("gappy", "2025-09-02", 30), ("new", "2025-09-02", 30)
    )
    assert september_result == ([january_alert, ("new", day("2025-09-02"))], 1)


def test_approx_site_count_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark, warehouse
):
    group_key = {
        "province": "Lakemark",
        "epi_year": 2025,
        "epi_week": 1,
        "virus_code": "rsv",
    }
    columns = {name: lit(value) for name, value in group_key.items()}
    sites_df = spark.range(200_000).withColumns(
        {**columns, "location": col("id").cast("string")}
    )
    raw_table = warehouse.raw("wastewater_surveillance")
    estimates = []
    for batch_df in (sites_df, sites_df.filter("id % 3 = 0")):
        raw_table.append(batch_df)
        counts_df = wastewater.sites_reporting(
            warehouse, raw_table.read_stream()
        ).catch_up()
        estimates += values(counts_df, "sites_reporting")
    assert estimates[0] == estimates[1] == pytest.approx(200_000, rel=0.03)
