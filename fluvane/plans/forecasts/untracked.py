"""Estimate wait times for hospitals that do not publish them.

On a log scale, a hospital's daily mean wait is the sum of three components: the day's level across
all hospitals, a persistent hospital effect (`habit`), and a local daily deviation (`swing`). The
last two are each fitted on the full history, excluding a hospital's own network from its neighbour
features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    when,
)

from fluvane.functions.bands import wait_severity
from fluvane.functions.dates import timestamp_literal, seconds_between
from fluvane.functions.logic import all_not_null
from fluvane.operators.joins import join_dimension
from fluvane.plans.emergency.service import wait_totals
from fluvane.plans.forecasts.models import fit_predictor, lagged_means
from fluvane.plans.forecasts.waits import log_wait, minutes_from_log
from fluvane.plans.units.reports import daily_reports
from fluvane.session import materialize, run_concurrently
from fluvane.settings import DEFAULTS, Settings

_SECONDS_PER_DAY = 86_400
_SEARCH_LAGS = range(1, 8)

# Geographic levels used to find neighbours, nearest first, mapped to their grouping columns.
_AREAS = {"city": "city", "unit": "phu_id"}

# Number of tracked hospitals at which fitted effects are shrunk by half.
_SHRINKAGE_PRIOR_HOSPITALS = 200


def estimate_untracked_waits(
    readings: DataFrame,
    hospitals: DataFrame,
    metrics: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the mean wait over the last 24 hours for hospitals that reported none in that time.

    Uses the hospital's own history, if any, other networks' hospitals in the same city and health
    unit, and the unit's flu search interest. With little data, the estimate shrinks towards the
    mean of all hospitals. `basis` names the most specific data source available.
    """
    daily_levels = materialize(_aggregate_daily_levels(readings, hospitals, settings))
    hospital_effects = materialize(
        hospitals.join(_compute_hospital_effects(daily_levels), "hospital_code", "left")
    )
    is_live = (col("age") == 0) & all_not_null("level")
    base_level, tracked_count = (
        daily_levels.join(hospital_effects, "hospital_code")
        .agg(
            avg(when(is_live, col("level") - col("habit"))),
            count_distinct("hospital_code"),
        )
        .first()
    )
    shrinkage_factor = tracked_count / (tracked_count + _SHRINKAGE_PRIOR_HOSPITALS)
    estimated_effects, estimated_deviations = run_concurrently(
        readings.sparkSession,
        [
            lambda: _estimate_hospital_effects(hospital_effects, shrinkage_factor),
            lambda: _estimate_daily_deviations(
                hospital_effects,
                daily_levels,
                _compute_excess_search_interest(metrics, settings),
                shrinkage_factor,
            ),
        ],
    )

    level = lit(base_level) + col("likely_habit") + col("likely_swing")
    neighbour_count_cols = [f"{area}_neighbours" for area in _AREAS]
    basis = coalesce(
        when(level.isNull(), "none"),
        when(all_not_null("own_days"), "own_past"),
        *(when(col(f"{area}_neighbours") > 0, area) for area in _AREAS),
        when(all_not_null("search_interest"), "searches").otherwise("all_hospitals"),
    )
    return (
        estimated_deviations.join(estimated_effects, "hospital_code")
        .select(
            "hospital_code",
            "hospital_name",
            "network",
            *_AREAS.values(),
            basis.alias("basis"),
            "own_days",
            *neighbour_count_cols,
            "search_interest",
            when(level.isNotNull(), minutes_from_log(level)).alias("estimated_minutes"),
        )
        .fillna(0, ["own_days", *neighbour_count_cols])
        .withColumn(
            "estimated_severity", wait_severity(col("estimated_minutes"), unknown=None)
        )
    )


def _aggregate_daily_levels(
    readings: DataFrame, hospitals: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each listed hospital's log mean wait (`level`) by `age`, in 24-hour periods ago."""
    age_seconds = seconds_between(col("scraped_at"), timestamp_literal(settings.now))
    age = greatest(ceil(age_seconds / _SECONDS_PER_DAY) - 1, lit(0)).alias("age")
    return (
        wait_totals(
            readings.filter(col("scraped_at") <= timestamp_literal(settings.now)), age
        )
        .join(hospitals, "hospital_code", "left_semi")
        .withColumn("level", log_wait(col("total_wait") / col("readings")))
        .select("hospital_code", "age", "level")
    )


def _mean_centre(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add `output_col` as `value` minus its mean over rows with the same `age`."""
    means = df.groupBy("age").agg(avg(value).alias("mean"))
    return (
        join_dimension(df, means, ["age"])
        .withColumn(output_col, value - col("mean"))
        .drop("mean")
    )


def _compute_hospital_effects(daily_levels: DataFrame) -> DataFrame:
    centred_by_hospital = _mean_centre(daily_levels, col("level"), "surplus").groupBy(
        "hospital_code"
    )
    return centred_by_hospital.agg(
        avg("surplus").alias("habit"), count("*").alias("own_days")
    )


def _compute_excess_search_interest(
    metrics: DataFrame, settings: Settings
) -> DataFrame:
    """Compute prior-week mean `search_interest` by unit and age, and centre it across units."""
    lag_specs = {"search_interest": (col("search_interest"), _SEARCH_LAGS)}
    rolling_means = lagged_means(daily_reports(metrics, "search_interest"), lag_specs)
    with_age = rolling_means.withColumn(
        "age", datediff(lit(settings.today), "day").cast("bigint")
    )
    return _mean_centre(
        with_age.drop("day"), col("search_interest") / 100, "search_surplus"
    )


def _estimate_hospital_effects(
    hospital_effects: DataFrame, shrinkage_factor: float
) -> DataFrame:
    """Blend each hospital's observed effect with a neighbour-based prior weighted as one day."""
    examples, features = _with_neighbour_stats(hospital_effects, "habit")
    prior_effect = shrinkage_factor * fit_predictor(
        examples, features, col("habit"), ridge=1e-3
    )
    observed_days, observed_effect = (
        coalesce(name, lit(0)) for name in ("own_days", "habit")
    )
    estimated_effect = (observed_days * observed_effect + prior_effect) / (
        observed_days + 1
    )
    return examples.select("hospital_code", estimated_effect.alias("likely_habit"))


def _estimate_daily_deviations(
    hospital_effects: DataFrame,
    daily_levels: DataFrame,
    search_interest: DataFrame,
    shrinkage_factor: float,
) -> DataFrame:
    """Estimate today's deviation (`likely_swing`) for hospitals with no observed level today."""
    today_keys = hospital_effects.select(
        "hospital_code", lit(0).cast("bigint").alias("age")
    )
    panel = daily_levels.join(today_keys, ["hospital_code", "age"], "full").join(
        hospital_effects, "hospital_code"
    )
    panel = _mean_centre(panel, col("level") - col("habit"), "swing")
    panel = materialize(join_dimension(panel, search_interest, ["phu_id", "age"]))
    examples, features = _with_neighbour_stats(panel, "swing", ["age"])
    features.append(col("search_surplus"))
    estimated_deviation = shrinkage_factor * fit_predictor(
        examples, features, col("swing"), ridge=1e-3
    )
    return examples.filter(~all_not_null("level")).withColumn(
        "likely_swing", estimated_deviation
    )


def _with_neighbour_stats(
    df: DataFrame, value_col: str, extra_keys: Sequence[str] = ()
) -> tuple[DataFrame, list[Column]]:
    """Return `df` with counts and sums for neighbours in other networks, and their smoothed means.

    Subtracts each network's totals from the area totals to avoid a pairwise hospital self-join.
    """
    examples, features = df, []
    for area, area_col in _AREAS.items():
        keys = [area_col, *extra_keys]
        count_col = f"{area}_neighbours"
        total_col = f"{area}_total"
        network_totals = df.groupBy(*keys, "network").agg(
            count(value_col).alias("count"),
            coalesce(F.sum(value_col), lit(0.0)).alias("sum"),
        )
        area_totals = network_totals.groupBy(*keys).agg(
            F.sum("count").alias("counts"), F.sum("sum").alias("sums")
        )
        neighbour_totals = join_dimension(
            network_totals, area_totals, keys, "inner"
        ).select(
            *keys,
            "network",
            (col("counts") - col("count")).alias(count_col),
            (col("sums") - col("sum")).alias(total_col),
        )
        examples = join_dimension(examples, neighbour_totals, [*keys, "network"])
        # Divide by n + 1 to shrink the mean towards zero: a single neighbour gets half weight.
        features.append(col(total_col) / (col(count_col) + 1))
    return materialize(examples), features
