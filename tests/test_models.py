"""Test models and approximations against brute force, for holdout accuracy and for data leakage."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, col, lit, when

from fluvane.operators.logistic import fit_logistic_trend
from fluvane.operators.shapes import union_by_name
from fluvane.plans.emergency import service
from fluvane.plans.forecasts import beds, queries, surges, untracked, waits
from fluvane.plans.units import positivity
from fluvane.session import run_concurrently
from fluvane.sources.sql import unit_days
from fluvane.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    at,
    day,
    collect_dicts,
    make_df,
    run_sql,
    stored,
    values,
)

VALID_READINGS_CTE = """
valid AS (
    SELECT hospital_code, scraped_at, wait_total_minutes AS wait
    FROM ed_wait_times SEMI JOIN hospitals USING (hospital_code)
    WHERE wait BETWEEN 0 AND 720
)"""

WAIT_FEATURES_SQL = f"""
WITH {VALID_READINGS_CTE},
hours AS (
    SELECT hospital_code, avg(wait) AS baseline_minutes,
           TIMESTAMP '2025-12-26' + to_hours(unnest(range(48))) AS forecast_at
    FROM valid WHERE scraped_at >= '2025-12-19' AND scraped_at < '2025-12-26' GROUP BY hospital_code
)
SELECT h.hospital_code, forecast_at, baseline_minutes, avg(wait) AS actual_minutes
FROM hours h LEFT JOIN valid v
  ON v.hospital_code = h.hospital_code AND date_trunc('hour', scraped_at) = forecast_at
GROUP BY ALL
"""

BED_FEATURES_SQL = f"""
WITH {unit_days()},
days AS (
    SELECT phu_id, arg_max(occupied_beds, report_date) AS baseline_beds,
           DATE '2025-12-14' + unnest(range(14))::INT AS forecast_date
    FROM unit_days WHERE report_date < '2025-12-14' AND occupied_beds IS NOT NULL GROUP BY phu_id
)
SELECT d.phu_id, forecast_date, baseline_beds, occupied_beds AS actual_beds
FROM days d LEFT JOIN unit_days u ON u.phu_id = d.phu_id AND report_date = forecast_date
"""

SURGE_FEATURES_SQL = f"""
WITH {VALID_READINGS_CTE},
days AS (
    SELECT hospital_code, scraped_at::DATE AS as_of_date, max(wait) > 240 AS critical
    FROM valid GROUP BY ALL
)
SELECT d.hospital_code, d.as_of_date, later.critical AS was_critical
FROM days d LEFT JOIN days later
  ON later.hospital_code = d.hospital_code AND later.as_of_date = d.as_of_date + 3
WHERE d.as_of_date >= '2025-12-18'
"""


def read_inputs(spark, data_dir):
    return read_tables(
        spark, data_dir, "ed_wait_times", "hospitals", "unit_metrics"
    ).values()


def compute_relative_mae(df, forecast_col, baseline_col, actual_col):
    labeled = np.array(
        values(df.dropna(subset=actual_col), forecast_col, baseline_col, actual_col)
    )
    return (
        np.abs(labeled[:, 0] - labeled[:, 2]).mean()
        / np.abs(labeled[:, 1] - labeled[:, 2]).mean()
    )


def override_values_since(df, date_col, start, column, value):
    """Set `column` to `value` in rows where `date_col` is on or after `start`."""
    should_override = col(date_col).cast("string") >= start
    return df.withColumn(column, when(should_override, value).otherwise(col(column)))


def assert_columns_close(left_df, right_df, *columns):
    *_, left_values = zip(*values(left_df, *columns))
    *_, right_values = zip(*values(right_df, *columns))
    assert left_values == pytest.approx(right_values, rel=1e-7)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_wait_forecast(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = queries.forecast_ed_waits_48h(spark, data_dir)
    assert_matches_sql(df.drop("forecast_minutes"), data_dir, WAIT_FEATURES_SQL)
    assert all(0 <= minutes <= 720 for minutes in values(df, "forecast_minutes"))
    if tables == "medium_dir":
        assert (
            compute_relative_mae(
                df, "forecast_minutes", "baseline_minutes", "actual_minutes"
            )
            < 0.7
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_bed_forecast(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = queries.forecast_bed_demand_14d(spark, data_dir)
    assert_matches_sql(df.drop("forecast_beds"), data_dir, BED_FEATURES_SQL)
    assert all(0 <= count < math.inf for count in values(df, "forecast_beds"))
    if tables == "medium_dir":
        assert (
            compute_relative_mae(df, "forecast_beds", "baseline_beds", "actual_beds")
            < 0.4
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_surge_predictions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = queries.predict_ed_surge_72h(spark, data_dir)
    assert_matches_sql(df.drop("probability"), data_dir, SURGE_FEATURES_SQL)
    assert all(0 <= probability <= 1 for probability in values(df, "probability"))
    if tables == "medium_dir":
        positive_scores = values(df.filter("was_critical"), "probability")
        negative_scores = values(df.filter("NOT was_critical"), "probability")
        assert np.greater.outer(positive_scores, negative_scores).mean() > 0.95


def test_forecasts_beat_baselines_at_earlier_cutoff(spark, medium_dir):
    readings, hospitals, metrics = read_inputs(spark, medium_dir)
    waits_df = waits.forecast_waits(readings, hospitals, metrics, at("2025-12-05"))
    beds_df = beds.forecast_beds(metrics, day("2025-11-23"))
    assert (
        compute_relative_mae(
            waits_df, "forecast_minutes", "baseline_minutes", "actual_minutes"
        )
        < 0.9
    )
    assert (
        compute_relative_mae(beds_df, "forecast_beds", "baseline_beds", "actual_beds")
        < 0.8
    )


def test_wait_forecast_ignores_future_data(spark, small_dir):
    readings, hospitals, metrics = read_inputs(spark, small_dir)
    cutoff = at("2025-12-26 13:00")
    altered_readings = override_values_since(
        readings, "scraped_at", str(cutoff), "wait_total_minutes", 700
    )
    altered_metrics = override_values_since(
        metrics, "report_date", "2025-12-26", "search_interest", 0
    )
    original_df = waits.forecast_waits(readings, hospitals, metrics, cutoff)
    altered_df = waits.forecast_waits(
        altered_readings, hospitals, altered_metrics, cutoff
    )
    assert_columns_close(
        original_df, altered_df, "hospital_code", "forecast_at", "forecast_minutes"
    )
    assert set(values(original_df.groupBy("hospital_code").count(), "count")) == {48}


def test_bed_forecast_ignores_future_data(spark, small_dir):
    metrics = read_table(spark, small_dir, "unit_metrics")
    original_df = beds.forecast_beds(metrics, day("2025-12-14"))
    altered_df = beds.forecast_beds(
        metrics.filter("report_date < '2025-12-14'"), day("2025-12-14")
    )
    assert_columns_close(
        original_df, altered_df, "phu_id", "forecast_date", "forecast_beds"
    )


def test_surge_prediction_ignores_future_data_and_duplicates(spark, small_dir):
    readings, hospitals, metrics = read_inputs(spark, small_dir)
    altered_readings = override_values_since(
        readings, "scraped_at", "2025-12-19", "wait_total_minutes", 700
    )
    altered_readings = altered_readings.union(
        altered_readings.filter("wait_total_minutes < 100")
    )
    altered_metrics = metrics.filter("report_date <= '2025-12-18'")
    original_df, altered_df = (
        surges.predict_surges(*inputs, day("2025-12-18")).filter(
            "as_of_date = '2025-12-18'"
        )
        for inputs in (
            (readings, hospitals, metrics),
            (altered_readings, hospitals, altered_metrics),
        )
    )
    assert_columns_close(original_df, altered_df, "hospital_code", "probability")


def test_models_handle_missing_test_counts_and_search_interest(spark, small_dir):
    readings, hospitals, metrics = read_inputs(spark, small_dir)
    incomplete_metrics = metrics.withColumns(
        {"total_tests": lit("n/a"), "search_interest": lit(None).cast("int")}
    )
    waits_df = waits.forecast_waits(
        readings, hospitals, incomplete_metrics, at("2025-12-26")
    )
    assert (
        compute_relative_mae(
            waits_df, "forecast_minutes", "baseline_minutes", "actual_minutes"
        )
        < 0.9
    )
    beds_df = beds.forecast_beds(incomplete_metrics, day("2025-12-14"))
    assert all(0 < count < math.inf for count in values(beds_df, "forecast_beds"))
    surges_df = surges.predict_surges(
        readings, hospitals, incomplete_metrics, day("2025-12-18")
    )
    positive_scores = values(surges_df.filter("was_critical"), "probability")
    negative_scores = values(surges_df.filter("NOT was_critical"), "probability")
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.85


def test_forecasts_carry_single_observation_forward(spark):
    hospitals = make_df(spark, "hospitals", [("a", "A", "North", "coded")])
    reading = {
        "hospital_code": "a",
        "scraped_at": at("2025-12-25"),
        "wait_total_minutes": 240,
    }
    readings = make_df(spark, "ed_wait_times", stored([reading]))
    report = {
        "record_id": 1,
        "phu_id": "1",
        "report_date": "2020-01-01",
        "occupied_beds": 7,
    }
    metrics = make_df(spark, "unit_metrics", [report])

    waits_df = waits.forecast_waits(readings, hospitals, metrics, at("2025-12-26"))
    assert values(waits_df, "forecast_minutes") == pytest.approx([240] * 48)
    beds_df = beds.forecast_beds(metrics, day("2025-12-14"))
    assert values(beds_df, "forecast_beds") == pytest.approx([7] * 14)
    surges_df = surges.predict_surges(readings, hospitals, metrics, day("2025-12-18"))
    assert values(surges_df, "probability") == pytest.approx([0.5])


@pytest.mark.parametrize(
    ("scale", "hidden_quarters", "bar"),
    [("sf0.001", 4, 1.0), ("sf0.01", 4, 1.0), ("sf0.1", 1, 0.95)],
)
def test_estimates_for_holdout_networks_beat_overall_mean(
    spark, data_root, scale, hidden_quarters, bar
):
    readings, hospitals, metrics = read_inputs(spark, str(data_root / scale))
    actual = (
        service.filter_valid_readings(readings.filter("scraped_at >= '2025-12-27'"))
        .groupBy("hospital_code")
        .agg(avg("wait_total_minutes").alias("actual"))
    )

    def predict_fold(fold):
        holdout_df = hospitals.filter(f"pmod(xxhash64(network), 4) = {fold}").select(
            "hospital_code"
        )
        train_df = actual.join(holdout_df, "hospital_code", "left_anti")
        estimates = untracked.estimate_untracked_waits(
            readings.join(holdout_df, "hospital_code", "left_anti"), hospitals, metrics
        )
        untracked_df = hospitals.join(train_df, "hospital_code", "left_anti")
        assert values(estimates, "hospital_code") == values(
            untracked_df, "hospital_code"
        )
        assert None not in values(estimates, "estimated_minutes")
        overall_mean = lit(float(np.mean(values(train_df, "actual"))))
        return estimates.join(actual, "hospital_code").withColumn(
            "overall", overall_mean
        )

    # At small scales a fold has only a few hospitals, so cross-validate over all four folds.
    folds = run_concurrently(
        spark, (partial(predict_fold, fold) for fold in range(hidden_quarters))
    )
    assert (
        compute_relative_mae(
            union_by_name(folds), "estimated_minutes", "overall", "actual"
        )
        < bar
    )


def test_hospital_with_stale_readings_is_estimated_from_own_history(spark):
    series = [
        ("slow", "2025-09-01", 185),
        ("quick", "2025-09-01", 35),
        ("quick", "2025-12-28", 85),
    ]
    rows = [
        {
            "hospital_code": code,
            "scraped_at": at(date) - timedelta(days_ago),
            "wait_total_minutes": wait,
        }
        for code, date, wait in series
        for days_ago in range(30)
    ]
    hospitals = make_df(
        spark,
        "hospitals",
        [(code, code, code) for code in ("slow", "quick", "unknown")],
    )
    estimates = untracked.estimate_untracked_waits(
        make_df(spark, "ed_wait_times", stored(rows)),
        hospitals,
        make_df(spark, "unit_metrics", []),
    )
    (unknown_basis, unknown_wait), (slow_basis, slow_wait) = values(
        estimates, "basis", "estimated_minutes"
    )
    assert (unknown_basis, slow_basis) == ("all_hospitals", "own_past")
    assert slow_wait > 1.8 * unknown_wait


def test_estimates_are_null_without_live_hospitals(spark, small_dir):
    readings, hospitals, metrics = read_inputs(spark, small_dir)
    estimates = untracked.estimate_untracked_waits(
        readings.limit(0), hospitals, metrics
    )
    actual = values(estimates, "basis", "estimated_minutes", "estimated_severity")
    assert actual == [("none", None, None)] * hospitals.count()


def assert_maximum_likelihood(fit, points):
    """Assert the score equations: expected positives match observed, in total and time-weighted."""
    t, tests, positives = np.array(points, dtype=float).T
    start_rate = fit["start_positivity"] / 100
    log_odds = (
        math.log(start_rate / (1 - start_rate))
        + math.log(fit["weekly_odds_ratio"]) / 7 * t
    )
    expected = tests / (1 + np.exp(-log_odds))
    assert expected.sum() == pytest.approx(positives.sum(), rel=1e-9)
    assert expected @ t == pytest.approx(positives @ t, rel=1e-9)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_growth_fits_maximize_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    monthly_points = defaultdict(list)
    valid_days_sql = (
        f"WITH {unit_days()} FROM unit_days WHERE tests > 0 AND positives <= tests"
    )
    for row in run_sql(data_dir, valid_days_sql).to_pylist():
        date = row["report_date"]
        point = (date.day - 1, row["tests"], row["positives"])
        monthly_points[row["phu_id"], date.replace(day=1)].append(point)
    eligible = {
        key: series
        for key, series in monthly_points.items()
        if sum(0 < k < n for _, n, k in series) >= 2
    }

    fits = collect_dicts(
        positivity.fit_monthly_growth(read_table(spark, data_dir, "unit_metrics"))
    )
    assert len(fits) == len(eligible) > 0
    for fit in fits:
        points = eligible[fit["phu_id"], fit["month_start"]]
        assert fit["days"] == len(points)
        assert_maximum_likelihood(fit, points)


def test_growth_fits_converge_on_extreme_counts(spark):
    max_count = 999_999_999
    points_by_unit = {
        "leap": [(0, max_count, 1), (1, max_count, max_count - 1)],
        "lopsided": [(0, 2, 1), (15, max_count, 1), (30, 3, 3)],
        "all but separated": [(n, max_count, 0) for n in range(9)]
        + [(9, 2, 1), (10, 2, 1), (11, max_count, max_count)],
    }
    daily_counts = [
        (unit, *point) for unit, points in points_by_unit.items() for point in points
    ]
    reports = [
        (record_id, f"2025-10-{t + 1:02d}", unit, None, str(tests), str(positives))
        for record_id, (unit, t, tests, positives) in enumerate(daily_counts)
    ]
    fits = collect_dicts(
        positivity.fit_monthly_growth(make_df(spark, "unit_metrics", reports))
    )
    assert len(fits) == len(points_by_unit)
    for fit in fits:
        assert_maximum_likelihood(fit, points_by_unit[fit["phu_id"]])


def test_logistic_fit_raises_when_not_converged(spark):
    points = [
        {"t": 0, "trials": 999, "successes": 1},
        {"t": 1, "trials": 999, "successes": 998},
    ]
    series = make_df(
        spark, "points array<struct<t:int, trials:int, successes:int>>", [(points,)]
    )
    with pytest.raises(PySparkException, match="not converged in 2 steps"):
        series.select(fit_logistic_trend(col("points"), max_steps=2)).collect()


def test_percentiles_are_within_rank_error(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sorted_waits_sql = """
        SELECT hospital_code, date_trunc('month', scraped_at)::DATE,
               list(wait_total_minutes ORDER BY wait_total_minutes)
        FROM ed_wait_times
        WHERE hospital_code IS NOT NULL AND wait_total_minutes BETWEEN 0 AND 720 GROUP BY ALL"""
    groups = {
        (code, month): minutes
        for code, month, minutes in map(
            dict.values, run_sql(data_dir, sorted_waits_sql).to_pylist()
        )
    }
    actual = values(
        service.wait_percentiles(read_table(spark, data_dir, "ed_wait_times"))
    )
    assert len(actual) == len(groups)
    for code, month, count, *percentiles in actual:
        sorted_waits = groups[code, month]
        assert count == len(sorted_waits) and percentiles == sorted(percentiles)
        for quantile, wait in zip((0.5, 0.8), percentiles):
            min_rank = bisect_left(sorted_waits, wait) + 1
            max_rank = bisect_right(sorted_waits, wait)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
