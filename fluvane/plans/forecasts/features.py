"""Point-in-time features for each wait time reading, used to train demand models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, date_add

from fluvane.functions.dates import timestamp_to_date
from fluvane.functions.logic import all_not_null
from fluvane.operators.joins import join_dimension, join_as_of
from fluvane.plans.units.reports import daily_reports
from fluvane.plans.wastewater.signals import influenza_loads
from fluvane.session import materialize

_READING_COLUMNS = ("id", "hospital_code", "scraped_at", "wait_total_minutes")
_CONTEXT_COLUMNS = (
    "city",
    "phu_id",
    "signal_week",
    "flu_load",
    "interest_date",
    "search_interest",
)


def add_demand_features(
    readings: DataFrame, hospitals: DataFrame, wastewater: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Add the city's latest complete wastewater week and the unit's latest prior search interest.

    The as-of joins run on distinct hospital and day pairs, so the readings themselves need only a
    single equi-join and no window function.
    """
    dated_readings = readings.select(
        *_READING_COLUMNS, timestamp_to_date("scraped_at").alias("day")
    )
    locations = hospitals.select("hospital_code", "city", "phu_id")
    reading_days = dated_readings.select("hospital_code", "day").distinct()
    hospital_days = materialize(reading_days.join(locations, "hospital_code"))

    weekly_flu_loads = (
        influenza_loads(wastewater)
        .groupBy("city", col("week_start").alias("signal_week"))
        .agg(avg("viral_load_avg").alias("flu_load"))
        .withColumn("day", date_add("signal_week", 7))
    )
    search_interest = (
        daily_reports(metrics, "search_interest")
        .filter(all_not_null("search_interest"))
        .withColumnRenamed("report_date", "interest_date")
        .withColumn("day", date_add("interest_date", 1))
    )
    features = hospital_days
    for source, key in ((weekly_flu_loads, "city"), (search_interest, "phu_id")):
        features = join_dimension(
            features, join_as_of(hospital_days, source, key, "day"), [key, "day"]
        )
    return join_dimension(dated_readings, features, ["hospital_code", "day"]).select(
        *_READING_COLUMNS, *_CONTEXT_COLUMNS
    )
