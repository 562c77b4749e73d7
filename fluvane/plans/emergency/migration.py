"""Migration of legacy readings, scraped only from the home network, to the multi-network schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from fluvane.operators.shapes import add_missing_columns
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources.warehouse import Warehouse

_LOCATION_COLUMNS = {"network": "string", "city": "string", "region_name": "string"}


def backfill_locations(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Backfill the network, region and city columns.

    Rows with a null network get the home network and region. A null city is set to the first
    configured town that appears in the hospital name.
    """
    is_legacy = col("network").isNull()
    town_matches = (
        when(col("hospital_name").contains(town), town) for town in settings.towns
    )
    return add_missing_columns(readings, _LOCATION_COLUMNS).withColumns(
        {
            "network": coalesce("network", lit(settings.network)),
            "region_name": when(is_legacy, settings.region).otherwise(
                col("region_name")
            ),
            "city": coalesce("city", *town_matches),
        }
    )


def migrate(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Backfill the raw table, and return row counts by location for manual verification."""
    table = warehouse.raw("ed_wait_times")
    table.replace(backfill_locations(table.read(), settings))
    return table.read().groupBy(*_LOCATION_COLUMNS).agg(count("*").alias("readings"))
