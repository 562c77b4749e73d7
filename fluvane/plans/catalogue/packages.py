"""Dataset and resource discovery. All transformations are narrow, so nothing is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    lit,
    lower,
    posexplode_outer,
    transform,
    upper,
    when,
)

from fluvane.functions.logic import all_of

# Default search phrases for finding new sources in the catalogue.
SAVED_SEARCHES = ("school cases", "outbreak", "respiratory", "influenza children")

# Supported formats, in order of preference.
_LOADABLE_FORMATS = ("CSV", "JSON")


def list_resources(packages: DataFrame) -> DataFrame:
    """Return one row per dataset and resource; a dataset without resources keeps one row."""
    return (
        packages.select(
            "name", "title", posexplode_outer("resources").alias("position", "file")
        )
        .select(
            "name",
            "title",
            "position",
            col("file.id").alias("resource_id"),
            "file.format",
            col("file.name").alias("resource_name"),
        )
        .fillna("", ["title", "format", "resource_name"])
    )


def pick_resource(packages: DataFrame) -> DataFrame:
    """Select each dataset's first resource by format preference, or nulls if none is supported."""
    formats = transform("resources.format", upper)
    format_positions = (
        array_position(formats, fmt).cast("int") for fmt in _LOADABLE_FORMATS
    )
    position = coalesce(*(when(pos > 0, pos - 1) for pos in format_positions))
    selected_resource = get("resources", "position")
    return packages.withColumn("position", position).select(
        "name",
        selected_resource["id"].alias("resource_id"),
        upper(selected_resource["format"]).alias("format"),
        "position",
    )


def search(
    packages: DataFrame, phrases: Sequence[str] = SAVED_SEARCHES, max_resources: int = 3
) -> DataFrame:
    """Return one row per phrase and dataset whose name, title or notes contain all its words."""
    # Search words contain no spaces, so a space separator prevents matches spanning two columns.
    search_text = lower(concat_ws(" ", "name", "title", "notes"))

    def matches_phrase(phrase: str) -> Column:
        return all_of(col("text").contains(word) for word in phrase.lower().split())

    matched_phrases = array(
        *(when(matches_phrase(phrase), phrase) for phrase in phrases)
    )
    resource_ids = coalesce("resources.id", array())
    return (
        packages.withColumn("text", search_text)
        .select(
            explode_outer(matched_phrases).alias("search"),
            "name",
            coalesce("title", lit("")).alias("title"),
            array_size(resource_ids).alias("resource_count"),
            F.slice(resource_ids, 1, max_resources).alias("first_resource_ids"),
        )
        .filter(col("search").isNotNull())
    )
