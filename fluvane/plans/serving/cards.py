"""Format and order serving table rows as dashboard cards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc_nulls_last,
    format_number,
    format_string,
    lit,
    lower,
    translate,
)

from fluvane.functions.bands import format_wait_time, format_viral_load
from fluvane.operators.ordering import with_row_number
from fluvane.operators.shapes import conform_to_schema, union_by_name

_CARD_SCHEMA = """
    section string, title string, value_label string, status_label string, band string,
    urgency int"""


def cards(serving_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a card for each virus, hospital and dataset, numbered within its section.

    Hospitals are ordered by descending wait time, and all other cards by title.
    """
    columns_by_section = {
        "current_week": {
            "title": col("virus_name"),
            "value_label": format_viral_load(col("avg_viral_load")),
            "status_label": format_string(
                "%s | %d sites", "load_band", "sites_reporting"
            ),
            "band": col("load_band"),
        },
        "ed_current": {
            "title": col("hospital_name"),
            "value_label": format_wait_time(col("wait_hours"), col("wait_minutes")),
            "status_label": col("wait_severity"),
            "band": col("wait_severity"),
            "urgency": col("wait_total_minutes"),
        },
        "data_freshness": {
            "title": col("dataset"),
            "value_label": format_number("total_records", 0),
            "status_label": coalesce(
                col("latest_data_date").cast("string"), lit("N/A")
            ),
        },
    }
    formatted_cards = union_by_name(
        conform_to_schema(
            serving_tables[section].withColumns({"section": lit(section), **columns}),
            _CARD_SCHEMA,
        )
        for section, columns in columns_by_section.items()
    )
    sort_order = (desc_nulls_last("urgency"), "title")
    return with_row_number(
        formatted_cards, "position", sort_order, within=["section"]
    ).select(
        "section",
        "position",
        "title",
        "value_label",
        "status_label",
        _style_class(col("band")).alias("status_class"),
    )


def _style_class(band: Column) -> Column:
    return concat(lit("status-"), translate(lower(band), " ", "-"))
