"""A two-week forecast of each health unit's occupied beds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    when,
)

from fluvane.functions.logic import all_not_null
from fluvane.plans.forecasts.models import forecast_panel, lagged_mean, weekday_flags
from fluvane.plans.units.reports import daily_reports, leading_indicators

HORIZON_DAYS = 14

_LEVEL_HALF_LIFE_DAYS = 21
_RIDGE_PENALTY = 1e-5

# Admissions lag infections by weeks. All lags are >= the horizon, so known at forecast time.
_SIGNAL_LAGS = (range(14, 16), range(16, 18), range(18, 21))


def forecast_beds(metrics: DataFrame, start_date: date) -> DataFrame:
    """Forecast occupied beds from lagged positivity and search interest, weekday and unit level.

    Trains only on reports dated before `start_date`. For comparison, the output includes the
    unit's last count before that date as a baseline, and the actual counts where available.
    """
    day = col("day")
    mean_beds = col("usual_beds")
    unit_window = Window.partitionBy("phu_id")
    observed_beds = when(day < start_date, col("occupied_beds"))
    observed_day = when(observed_beds.isNotNull(), day)
    lag_features = {
        f"{name}_{lags[0]}": lagged_mean(value, lags)
        for name, value in leading_indicators().items()
        for lags in _SIGNAL_LAGS
    }
    panel = (
        _build_history_and_horizon(metrics, start_date)
        .withColumns(
            {
                **lag_features,
                "usual_beds": greatest(avg(observed_beds).over(unit_window), lit(1.0)),
                "baseline_beds": max_by(observed_beds, observed_day).over(unit_window),
                "age_days": datediff(lit(start_date), observed_day),
            }
        )
        # Units differ tenfold in size, so normalise bed counts by each unit's historical mean.
        .withColumn("y", observed_beds / mean_beds)
        .filter(
            all_not_null("baseline_beds") & (all_not_null("y") | (day >= start_date))
        )
    )
    features = {**weekday_flags(day), **{name: col(name) for name in lag_features}}
    return forecast_panel(
        panel, "phu_id", features, _LEVEL_HALF_LIFE_DAYS, _RIDGE_PENALTY
    ).select(
        "phu_id",
        day.alias("forecast_date"),
        greatest(col("prediction") * mean_beds, lit(0.0)).alias("forecast_beds"),
        "baseline_beds",
        col("occupied_beds").alias("actual_beds"),
    )


def _build_history_and_horizon(metrics: DataFrame, start_date: date) -> DataFrame:
    end_date = start_date + timedelta(days=HORIZON_DAYS - 1)
    horizon_dates = (
        metrics.filter(all_not_null("phu_id"))
        .select("phu_id")
        .distinct()
        .withColumn("report_date", explode(sequence(lit(start_date), lit(end_date))))
    )
    return (
        daily_reports(metrics, "occupied_beds", "positivity", "search_interest")
        .filter(col("report_date") <= end_date)
        .join(horizon_dates, ["phu_id", "report_date"], "full")
        .withColumnRenamed("report_date", "day")
    )
