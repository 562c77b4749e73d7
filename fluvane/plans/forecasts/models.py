"""Shared feature and model-fitting helpers for the forecasts.

Each forecast fits one small MLlib model pooled across all hospitals or units. Series with a short
history benefit from the others' data, and no series has to fit in a single task. The fitted
coefficients become a column expression, so scoring is part of an ordinary query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from fluvane.session import materialize


def weekday_flags(day: Column) -> dict[str, Column]:
    """One-hot encode the day of the week, with Sunday as the reference category."""
    return {f"weekday_{n}": (dayofweek(day) == n).cast("double") for n in range(2, 8)}


def lagged_mean(value: Column, lags: range) -> Column:
    """Return the unit's rolling mean of `value` over the range of `lags` days before `day`."""
    window = Window.partitionBy("phu_id").orderBy(unix_date("day"))
    return avg(value).over(window.rangeBetween(-lags[-1], -lags[0]))


def lagged_means(
    reports: DataFrame, features: Mapping[str, tuple[Column, range]]
) -> DataFrame:
    """Compute each feature's `lagged_mean` per unit and `day`, including days with no report."""
    max_lag = max(lags[-1] for _, lags in features.values())
    next_date = lead("report_date").over(
        Window.partitionBy("phu_id").orderBy("report_date")
    )
    days_to_fill = least(datediff(next_date, "report_date") - 1, lit(max_lag))
    is_report_day = col("days_on") == 0
    return (
        reports.withColumn("days_to_fill", days_to_fill)
        .withColumn("days_on", explode(sequence(lit(0), "days_to_fill")))
        .withColumn("day", date_add("report_date", "days_on"))
        .select(
            "phu_id",
            "day",
            *(
                lagged_mean(when(is_report_day, value), lags).alias(name)
                for name, (value, lags) in features.items()
            ),
        )
    )


def fit_predictor(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    *,
    ridge: float,
    family: str = "gaussian",
    prior: Column | None = None,
) -> Column:
    """Fit a generalised linear model to the labelled examples, and return its linear predictor.

    Null features are imputed with 0. `prior` is the model's offset, and is returned without
    fitting when there are fewer than two distinct labels.
    """
    feature_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    prior = lit(0.0) if prior is None else prior
    training_data = examples.filter(label.isNotNull()).select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
        prior.alias("prior"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=ridge, offsetCol="prior"
    )
    training_data.persist()
    try:
        min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return prior
        model = estimator.fit(training_data)
    finally:
        training_data.unpersist()
    terms = (
        value * float(weight) for value, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, prior + model.intercept)


def forecast_panel(
    panel: DataFrame,
    series_key: str,
    features: Mapping[str, Column],
    half_life_days: float,
    ridge: float,
) -> DataFrame:
    """Forecast all series with a pooled model; return the rows to predict with their `prediction`.

    `panel` has one row per `series_key` and period. Historical rows have the target `y` and
    `age_days`; rows to predict have a null `y`. Coefficients are fitted after mean-centring the
    target and features within each series. Each series' level is then the exponentially weighted
    mean of its residuals. Missing features are imputed with the series' historical mean.
    """
    y = col("y")
    window = Window.partitionBy(series_key)

    def mean_centre(value: Column) -> Column:
        return value - avg(when(y.isNotNull(), value)).over(window)

    centred_features = {
        f"_{name}": mean_centre(value) for name, value in features.items()
    }
    centred_panel = materialize(
        panel.withColumns(
            {
                **centred_features,
                "_y": mean_centre(y),
                "_age": col("age_days") - F.min("age_days").over(window),
            }
        )
    )
    effects = fit_predictor(
        centred_panel, [col(name) for name in centred_features], col("_y"), ridge=ridge
    )
    weight = F.pow(0.5, col("_age") / half_life_days)
    level = F.sum(weight * (y - col("_effects"))).over(window) / F.sum(weight).over(
        window
    )
    return (
        centred_panel.withColumn("_effects", effects)
        .withColumn("prediction", level + col("_effects"))
        .filter(y.isNull())
        .select(*panel.columns, "prediction")
    )
