"""Predict critical wait times at each hospital three days ahead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    col,
    date_add,
    lit,
    size,
    unix_date,
    when,
)

from fluvane.functions.bands import CRITICAL_WAIT
from fluvane.functions.dates import timestamp_to_date
from fluvane.operators.joins import join_dimension
from fluvane.operators.logistic import sigmoid
from fluvane.plans.emergency.service import (
    SLOTS_PER_DAY,
    filter_valid_readings,
    slot_of_day,
)
from fluvane.plans.forecasts.models import fit_predictor, lagged_means, weekday_flags
from fluvane.plans.forecasts.waits import log_wait
from fluvane.plans.units.reports import daily_reports, leading_indicators
from fluvane.session import materialize

LEAD_DAYS = 3

_RIDGE_PENALTY = 2e-3

# Slope of the prior: log-odds are 0 when a hospital's daily peaks are at the critical threshold,
# and increase by this much per unit of `log_wait` above it.
_PRIOR_STEEPNESS = 6

# Lags for recent signals not yet reflected in waits, and older ones reflected in last week's waits.
_FRESH_LAGS = range(0, 4)
_SPENT_LAGS = range(4, 11)


def predict_surges(
    readings: DataFrame, hospitals: DataFrame, metrics: DataFrame, start_date: date
) -> DataFrame:
    """Predict each hospital's three-day-ahead critical wait probability, daily from `start_date`.

    The logistic model trains on outcomes before `start_date`, and each day's features use data up
    to and including that day. `was_critical` is the actual outcome, where available.
    """
    day = col("day")
    signals = leading_indicators()
    lag_ranges = {"fresh": _FRESH_LAGS, "spent": _SPENT_LAGS}
    lag_features = lagged_means(
        daily_reports(metrics, "positivity", "search_interest"),
        {
            f"{prefix}_{name}": (signals[name], lag_ranges[prefix])
            for name in signals
            for prefix in lag_ranges
        },
    )
    hospital_units = hospitals.select("hospital_code", "phu_id")
    hospital_days = _aggregate_hospital_days(readings).join(
        hospital_units, "hospital_code"
    )
    examples = materialize(
        join_dimension(hospital_days, lag_features, ["phu_id", "day"])
    )

    week_peak = col("week_peak")
    features = [
        week_peak,
        col("week_mean") - week_peak,
        col("day_mean") - col("week_mean"),
        col("month_mean") - col("week_mean"),
        *((col(f"fresh_{name}") - col(f"spent_{name}")) * 10 for name in signals),
        *weekday_flags(day).values(),
    ]
    label = when(date_add(day, LEAD_DAYS) < start_date, col("was_critical"))
    log_odds = fit_predictor(
        examples,
        features,
        label,
        ridge=_RIDGE_PENALTY,
        family="binomial",
        prior=week_peak * _PRIOR_STEEPNESS,
    )
    return examples.filter(day >= start_date).select(
        "hospital_code",
        day.alias("as_of_date"),
        sigmoid(log_odds).alias("probability"),
        "was_critical",
    )


def _aggregate_hospital_days(readings: DataFrame) -> DataFrame:
    """Compute wait features and the `was_critical` label per hospital and day.

    Features are log waits relative to the critical threshold. They use each time slot's maximum,
    so duplicate readings have no effect.
    """
    wait = col("wait_total_minutes")
    slots = range(SLOTS_PER_DAY)
    slot_peaks = (
        F.max(when(slot_of_day("scraped_at") == slot, wait)) for slot in slots
    )

    def log_excess(minutes: Column) -> Column:
        return log_wait(minutes) - log_wait(lit(CRITICAL_WAIT))

    def rolling_agg(aggregate: Column, start_offset: int, end_offset: int) -> Column:
        window = Window.partitionBy("hospital_code").orderBy(unix_date("day"))
        return aggregate.over(window.rangeBetween(start_offset, end_offset))

    peak = array_max("peaks")
    total_excess = F.aggregate(
        "peaks", lit(0.0), lambda acc, minutes: acc + log_excess(minutes)
    )
    return (
        filter_valid_readings(readings)
        .groupBy("hospital_code", timestamp_to_date("scraped_at").alias("day"))
        .agg(array_compact(array(*slot_peaks)).alias("peaks"))
        .withColumn("day_mean", total_excess / size("peaks"))
        .select(
            "hospital_code",
            "day",
            "day_mean",
            rolling_agg(avg(log_excess(peak)), -6, 0).alias("week_peak"),
            rolling_agg(avg("day_mean"), -6, 0).alias("week_mean"),
            rolling_agg(avg("day_mean"), -27, 0).alias("month_mean"),
            rolling_agg(F.max(peak > CRITICAL_WAIT), LEAD_DAYS, LEAD_DAYS).alias(
                "was_critical"
            ),
        )
    )
