"""Wastewater marts for the home province, built from the raw table without deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    format_string,
    lag,
    sort_array,
    try_divide,
    when,
)

from fluvane.functions.bands import load_band
from fluvane.functions.numbers import percent_change, stable_round
from fluvane.operators.newest import rows_at_max
from fluvane.operators.ordering import with_lag
from fluvane.schemas import WEEK_KEY
from fluvane.settings import DEFAULTS, Settings

VIRAL_LOAD_COLUMNS = ("viral_load_avg", "viral_load_min", "viral_load_max")

_FACT_COLUMNS = (
    *WEEK_KEY,
    "week_start",
    "virus_code",
    "virus_name",
    "location",
    "site",
    "city",
    "province",
    *VIRAL_LOAD_COLUMNS,
    "population_coverage",
    "ingested_at",
)

_CHART_COLUMNS = {
    "COVID-19": "covid_19",
    "Influenza A": "influenza_a",
    "Influenza B": "influenza_b",
    "RSV": "rsv",
}


def build_weekly_fact(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all measurements for the home province, without the lineage columns."""
    return _filter_home_province(raw, settings).select(*_FACT_COLUMNS)


def staging(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the home province's recent measurements, used for trends and data quality checks."""
    recent = _filter_home_province(raw, settings).filter(
        col("epi_year") >= settings.trend_first_year
    )
    return recent.select("id", *_FACT_COLUMNS)


def current_week(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise the season's latest week per virus: site count, viral loads and mean load band."""
    return (
        rows_at_max(_filter_season_year(raw, settings), "epi_week")
        .groupBy(*WEEK_KEY, "virus_name")
        .agg(
            count_distinct("location").alias("sites_reporting"),
            _round_for_display(avg("viral_load_avg")).alias("avg_viral_load"),
            _round_for_display(F.max("viral_load_avg")).alias("max_viral_load"),
            _round_for_display(F.min("viral_load_avg")).alias("min_viral_load"),
        )
        .withColumn("load_band", load_band(col("avg_viral_load")))
    )


def compute_weekly_means(measurements: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the unrounded `mean_load` and any extra aggregates per week and virus."""
    mean_load = avg("viral_load_avg").alias("mean_load")
    return measurements.groupBy(*WEEK_KEY, "virus_name").agg(*extra_aggs, mean_load)


def compute_week_over_week(weekly_means: DataFrame) -> DataFrame:
    """Compare each weekly mean with the virus's previous one, across year boundaries and gaps.

    The percent change uses unrounded means. Each virus's window partition has one row per week.
    """
    virus_window = Window.partitionBy("virus_name").orderBy(
        *map(asc_nulls_last, WEEK_KEY)
    )
    mean_load = col("mean_load")
    previous_load = col("previous_load")
    return (
        weekly_means.withColumn("previous_load", lag(mean_load).over(virus_window))
        .withColumns(
            {
                "avg_viral_load": _round_for_display(mean_load),
                "prev_week_avg": _round_for_display(previous_load),
                "week_over_week_pct": percent_change(mean_load, previous_load),
            }
        )
        .drop("mean_load", "previous_load")
    )


def viral_trends(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the week-over-week change in mean viral load per virus."""
    return compute_week_over_week(compute_weekly_means(staging(raw, settings)))


def site_trends(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return measurements with the previous viral load and percent change per site and virus."""
    measurements = _filter_home_province(raw, settings).select(
        "id",
        *WEEK_KEY,
        "week_start",
        "virus_name",
        "location",
        "city",
        *VIRAL_LOAD_COLUMNS,
    )
    pct_change = percent_change(col("viral_load_avg"), col("prev_week_load"))
    return with_lag(
        measurements,
        "viral_load_avg",
        "prev_week_load",
        series=("location", "virus_name"),
        period=WEEK_KEY,
    ).withColumn("week_over_week_pct_change", pct_change)


def build_season_sites(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the season summary's site list in long format: one row per week, virus and site."""
    return _aggregate_season_by_site(raw, settings).filter(col("location").isNotNull())


def season_summary(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise the season by week and virus, with the names of all reporting sites.

    Rows are pre-aggregated by site, so each group's input is bounded by the size of its output.
    """
    site_names = sort_array(collect_list("location"))
    return (
        _aggregate_season_by_site(raw, settings)
        .groupBy("epi_week", "virus_name")
        .agg(
            count("location").alias("sites_reporting"),
            _round_for_display(try_divide(F.sum("total_load"), F.sum("loads"))).alias(
                "avg_viral_load"
            ),
            _round_for_display(F.max("max_load")).alias("max_viral_load"),
            array_join(site_names, ", ").alias("locations"),
        )
    )


def build_trend_chart(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot recent mean viral loads to one row per week and one column per virus, oldest first."""
    mean_exprs = (
        _round_for_display(
            avg(when(col("virus_name") == virus, col("viral_load_avg")))
        ).alias(column)
        for virus, column in _CHART_COLUMNS.items()
    )
    return (
        _filter_season_year(raw, settings)
        .filter(col("epi_week") >= settings.chart_first_week)
        .groupBy(*WEEK_KEY)
        .agg(format_string("Week %d", "epi_week").alias("week_label"), *mean_exprs)
        .orderBy(*WEEK_KEY)
    )


def _aggregate_season_by_site(raw: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate by week, virus and site, keeping null sites as they count towards weekly means."""
    return (
        _filter_season_year(raw, settings)
        .filter(col("epi_week") >= settings.season_first_week)
        .groupBy("epi_week", "virus_name", "location")
        .agg(
            count("viral_load_avg").alias("loads"),
            F.sum("viral_load_avg").alias("total_load"),
            F.max("viral_load_avg").alias("max_load"),
        )
    )


def _filter_home_province(raw: DataFrame, settings: Settings) -> DataFrame:
    return raw.filter(col("province") == settings.province)


def _filter_season_year(raw: DataFrame, settings: Settings) -> DataFrame:
    return _filter_home_province(raw, settings).filter(
        col("epi_year") == settings.season_year
    )


def _round_for_display(viral_load: Column) -> Column:
    return stable_round(viral_load, 2)
