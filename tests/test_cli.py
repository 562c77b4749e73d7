"""End-to-end CLI tests, from initializing a warehouse to exporting the dashboard files."""

import pytest

from fluvane import cli
from fluvane.registry import QUERIES
from fluvane.sources.feed import HEADER
from tests.support import (
    assert_matches_sql,
    at,
    day,
    failing_publish,
    get_reference_sql,
    values,
)


@pytest.fixture
def run(spark, warehouse, small_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    common_args = [
        "--data",
        small_dir,
        "--warehouse",
        warehouse.root,
        "--now",
        "2025-12-28T22:00",
    ]
    return lambda command, *args: cli.main([command, *common_args, *args])


def test_pipeline_runs_from_empty_warehouse_to_dashboard(run, warehouse, capsys):
    assert run("init", "--data", "") == 0
    for (
        command
    ) in "ingest stage weekly waits refresh sync cards status freshness".split():
        assert run(command) == 0
    stdout = capsys.readouterr().out
    assert stdout.count(": SUCCESS") == 4
    assert "Influenza A" in stdout and "Corvale Memorial Hospital" in stdout
    assert warehouse.table("export", "ed_history").has_rows()
    sync_times = values(warehouse.table("serving", "ed_current").read(), "synced_at")
    assert set(sync_times) == {at("2025-12-28 22:00")}


def test_fetched_file_is_landed_and_ingested(run, warehouse, tmp_path):
    fetch_dir = tmp_path / "fetched" / "20260114T110000"
    fetch_dir.mkdir(parents=True)
    measurement = (
        "North,Plant,Corvale,Lakemark,Borealia,2026,1,2026-01-04,rsv,7.5,,,1200,71"
    )
    (fetch_dir / "weekly.csv").write_text(f"{','.join(HEADER)}\n{measurement}\n")
    data_args = "--data", str(tmp_path / "data")
    assert run("land", "wastewater_feed", str(fetch_dir.parent), *data_args) == 0
    assert run("ingest", "wastewater_surveillance", *data_args) == 0
    raw_df = warehouse.raw("wastewater_surveillance").read()
    assert values(raw_df, "source_file", "viral_load_avg") == [
        ("wastewater_20260114_110000", 7.5)
    ]


def test_maintenance_commands_run_on_imported_tables(run, capsys):
    for command in (
        "init",
        "dedupe",
        "migrate",
        "quarantine",
        "compact outbreaks",
        "tables",
    ):
        assert run(*command.split()) == 0
    assert "raw.outbreaks  version 3" in capsys.readouterr().out
    assert run("tables", "--unused") == 0
    unused_paths = [
        line for line in capsys.readouterr().out.splitlines() if "/changed" not in line
    ]
    assert [line.rpartition("/raw/")[2] for line in unused_paths] == [
        "outbreaks/00000002/rewritten"
    ]
    assert run("changes", "wastewater_surveillance", "--after", "1") == 0
    assert "delete" in capsys.readouterr().out


def test_analyses_are_written_and_forecasts_start_at_now(run, warehouse, small_dir):
    assert run("init") == run("analyse", "--now", "2025-12-28") == 0
    output_tables = [
        (layer, name) for layer, name in warehouse.contents() if layer != "raw"
    ]
    assert len(output_tables) == 24
    for layer, name in output_tables:
        if name in QUERIES and get_reference_sql(name):
            assert_matches_sql(
                warehouse.table(layer, name).read(), small_dir, get_reference_sql(name)
            )
    hours = values(warehouse.table("forecast", "ed_waits_48h").read(), "forecast_at")
    assert (hours[0], hours[-1]) == (at("2025-12-28"), at("2025-12-29 23:00"))
    days = values(warehouse.table("forecast", "bed_demand_14d").read(), "forecast_date")
    assert (days[0], days[-1]) == (day("2025-12-28"), day("2026-01-10"))


def test_failures_return_non_zero_exit_code(run, tmp_path, capsys):
    assert run("init") == 0
    assert run("ingest", "ed_wait_times", "--data", str(tmp_path / "absent")) == 1
    assert "ed_wait_times: FAILED" in capsys.readouterr().out
    assert run("check") == 1
    assert "verdict: error" in capsys.readouterr().out
    assert (
        run("check", "--failing", "stg_ed_wait_times", "wait_total_minutes", "not_null")
        == 1
    )
    assert "Critical" in capsys.readouterr().out
    with failing_publish("serving/", OSError):
        assert run("sync") == 1
    assert run("stream", "ed_current", "--once", "--dry-run") == 1


def test_settings_apply_to_marts_and_streams_and_sql_output_is_saved(
    spark, run, tmp_path
):
    (tmp_path / "home.toml").write_text('trend_first_year = 2025\ntowns = ["Ashby"]\n')
    settings_args = ("--settings", str(tmp_path / "home.toml"))
    output_dir = str(tmp_path / "years")
    statement = """
        SELECT epi_year FROM surveillance_viral_trends
        UNION SELECT epi_year FROM live_viral_trends"""
    assert run("init") == 0
    assert run("build", "viral_trends", *settings_args) == 0
    assert run("stream", "viral_trends", "--once", *settings_args) == 0
    assert run("sql", statement, "--output", output_dir) == 0
    assert values(spark.read.parquet(output_dir), "epi_year") == [2025]


def test_queries_are_listed_and_run_by_name(run, capsys):
    assert run("query") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert run("query", "data_freshness") == run("explore", "OUTBREAK listing") == 0
    stdout = capsys.readouterr().out
    assert "ED_WAIT_TIMES" in stdout and "Outbreak listing" in stdout


def test_missing_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["build"])
    assert exc_info.value.code == 2
    assert "build needs --warehouse" in capsys.readouterr().err
