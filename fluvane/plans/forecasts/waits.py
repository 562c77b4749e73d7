"""Hourly forecasts of each hospital's ED wait time."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    datediff,
    exp,
    explode,
    get,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    struct,
    timestamp_add,
    when,
)

from fluvane.functions.dates import timestamp_to_date, timestamp_literal
from fluvane.functions.numbers import clamp
from fluvane.operators.joins import join_dimension
from fluvane.plans.emergency.service import (
    SLOTS_PER_DAY,
    filter_valid_readings,
    slot_of_day,
)
from fluvane.plans.forecasts.models import forecast_panel, lagged_means, weekday_flags
from fluvane.plans.units.reports import daily_reports, leading_indicators
from fluvane.schemas import MAX_PLAUSIBLE_WAIT_MINUTES

HORIZON_HOURS = 48

_KEY = ("hospital_code", "forecast_at")
_BASELINE_WINDOW = timedelta(days=7)
_LEVEL_HALF_LIFE_DAYS = 4
_RIDGE_PENALTY = 1e-4

# Searches lead visits by a few days. All lags are >= the horizon, so known at forecast time.
_SEARCH_LAGS = (range(2, 4), range(4, 6), range(6, 8))

# Added before taking logarithms, so that the shortest waits do not dominate.
_LOG_OFFSET_MINUTES = 15


def log_wait(minutes: Column) -> Column:
    """Log-transform a wait time for modelling, since effects on waits are multiplicative."""
    return log(minutes + _LOG_OFFSET_MINUTES)


def minutes_from_log(value: Column) -> Column:
    """Invert `log_wait` and clamp the result to the plausible wait range."""
    return clamp(
        exp(value) - _LOG_OFFSET_MINUTES, 0.0, float(MAX_PLAUSIBLE_WAIT_MINUTES)
    )


def forecast_seasonal_naive(readings: DataFrame, start: datetime) -> DataFrame:
    """Return a baseline forecast that repeats each hospital's latest mean wait per time slot."""
    slots = range(SLOTS_PER_DAY)

    def latest_slot_mean(slot: int) -> Column:
        day = when(col("slot") == slot, col("day"))
        mean = max_by("mean", day)
        return struct(F.max(day).alias("based_on"), mean.alias("forecast_minutes"))

    return (
        filter_valid_readings(readings)
        .filter(col("scraped_at") < timestamp_literal(start))
        .withColumns(
            {"day": timestamp_to_date("scraped_at"), "slot": slot_of_day("scraped_at")}
        )
        .groupBy("hospital_code", "day", "slot")
        .agg(avg("wait_total_minutes").alias("mean"))
        .groupBy("hospital_code")
        .agg(array(*map(latest_slot_mean, slots)).alias("by_slot"))
        .select("*", posexplode(_forecast_hours(start)).alias("ahead", "forecast_at"))
        .withColumn("repeated", get("by_slot", slot_of_day("forecast_at")))
        .select(
            "hospital_code",
            (col("ahead") + 1).alias("step"),
            "forecast_at",
            "repeated.*",
        )
    )


def forecast_waits(
    readings: DataFrame, hospitals: DataFrame, metrics: DataFrame, cutoff: datetime
) -> DataFrame:
    """Forecast waits from hour of day, weekday, lagged flu search interest and hospital level.

    Trains only on data before `cutoff`, which must be on the hour. Hospitals with readings in the
    preceding week get a forecast, along with that week's mean as a baseline and actual waits where
    available. Daily seasonality is removed first, so the rest of the model needs only one row per
    hospital and day.
    """
    scraped_at = col("scraped_at")
    wait = col("wait_total_minutes")
    hospital_units = hospitals.select("hospital_code", "phu_id")
    history = filter_valid_readings(readings).filter(
        scraped_at < timestamp_literal(cutoff)
    )
    seasonality = lit(_fit_daily_seasonality(history, hospital_units))

    training_days = (
        history.groupBy("hospital_code", timestamp_to_date("scraped_at").alias("day"))
        .agg(avg(log_wait(wait) - get(seasonality, F.hour(scraped_at))).alias("y"))
        .withColumn("age_days", datediff(lit(cutoff.date()), "day"))
    )
    horizon_days = (
        history.filter(scraped_at >= timestamp_literal(cutoff - _BASELINE_WINDOW))
        .groupBy("hospital_code")
        .agg(avg(wait).alias("baseline_minutes"))
        .withColumn(
            "day", explode(array_distinct(_forecast_hours(cutoff).cast("array<date>")))
        )
    )
    hospital_days = training_days.unionByName(horizon_days, allowMissingColumns=True)

    reports = daily_reports(metrics, "search_interest").filter(
        col("report_date") < cutoff.date()
    )
    search_interest = leading_indicators()["searches"]
    lag_specs = {
        f"searches_{lags[0]}": (search_interest, lags) for lags in _SEARCH_LAGS
    }
    panel = join_dimension(
        hospital_days.join(hospital_units, "hospital_code"),
        lagged_means(reports, lag_specs),
        ["phu_id", "day"],
    )
    features = {**weekday_flags(col("day")), **{name: col(name) for name in lag_specs}}
    forecast = minutes_from_log(
        col("prediction") + get(seasonality, F.hour("forecast_at"))
    )
    return (
        forecast_panel(
            panel, "hospital_code", features, _LEVEL_HALF_LIFE_DAYS, _RIDGE_PENALTY
        )
        .withColumn("forecast_at", explode(_forecast_hours(cutoff)))
        .filter(timestamp_to_date("forecast_at") == col("day"))
        .select(*_KEY, forecast.alias("forecast_minutes"), "baseline_minutes")
        .join(_actual_waits(readings, cutoff), list(_KEY), "left")
    )


def _fit_daily_seasonality(readings: DataFrame, hospitals: DataFrame) -> list[float]:
    """Estimate the additive hour-of-day effect on `log_wait` across the given hospitals.

    Fits two harmonics to the 24 hourly means, which also interpolates the hours between scrapes.
    """
    hourly_stats = (
        readings.groupBy("hospital_code", F.hour("scraped_at").alias("hour"))
        .agg(
            count("*").alias("n"),
            F.sum(log_wait(col("wait_total_minutes"))).alias("total"),
        )
        .join(hospitals, "hospital_code", "left_semi")
        .groupBy("hour")
        .agg(F.sum("n"), F.sum("total") / F.sum("n"))
        .collect()
    )
    angles = np.arange(24) * (2 * np.pi / 24)
    fourier_terms = np.column_stack(
        [fn(n * angles) for n in (1, 2) for fn in (np.sin, np.cos)]
    )
    if len(hourly_stats) <= fourier_terms.shape[1]:
        return [0.0] * 24
    hours, counts, means = map(np.array, zip(*hourly_stats))
    weights = np.sqrt(counts)
    design_matrix = (
        np.column_stack([np.ones(len(hours)), fourier_terms[hours]]) * weights[:, None]
    )
    amplitudes = np.linalg.lstsq(design_matrix, means * weights)[0][1:]
    return (fourier_terms @ amplitudes).tolist()


def _actual_waits(readings: DataFrame, start: datetime) -> DataFrame:
    scraped_at = col("scraped_at")
    end = start + timedelta(hours=HORIZON_HOURS)
    hour = timestamp_add(
        "HOUR",
        F.hour(scraped_at),
        timestamp_to_date("scraped_at").cast("timestamp_ntz"),
    )
    return (
        filter_valid_readings(readings)
        .filter(
            (scraped_at >= timestamp_literal(start))
            & (scraped_at < timestamp_literal(end))
        )
        .groupBy("hospital_code", hour.alias("forecast_at"))
        .agg(avg("wait_total_minutes").alias("actual_minutes"))
    )


def _forecast_hours(start: datetime) -> Column:
    hour = timedelta(hours=1)
    return sequence(
        timestamp_literal(start),
        timestamp_literal(start + (HORIZON_HOURS - 1) * hour),
        lit(hour),
    )
