"""Audits of landed API responses: completeness, schema drift, date formats and record previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline_outer,
    lit,
    max_by,
    row_number,
    sort_array,
    try_element_at,
    when,
)

from fluvane.functions.dates import source_date, source_date_form
from fluvane.functions.documents import quote_numbers
from fluvane.functions.logic import all_not_null, is_true
from fluvane.operators.joins import join_dimension
from fluvane.sources import replies

_RESOURCE_KEY = ("dataset", "resource_id")

_DATE_FIELDS = {
    "school_cases": ("reported_date", "collected_date"),
    "outbreaks": ("date_outbreak_began", "date_outbreak_declared_over"),
}


def reconcile_record_counts(pages: DataFrame) -> DataFrame:
    """Compare each resource's fetched record count with the total reported by the API.

    Counts are extracted before aggregating, so response bodies are never shuffled.
    """
    body, is_valid = col("body"), col("usable")
    valid_page_id = when(is_valid, col("page_id"))
    records_fetched = col("records_fetched")
    status = (
        when(col("pages_used") == 0, "FAILED")
        .when(records_fetched >= col("records_expected"), "SUCCESS")
        .otherwise("PARTIAL")
    )
    return (
        pages.select(*replies.PAGE_KEY, "page_id", replies.tally(body).alias("tally"))
        .select("*", "tally.*")
        .groupBy(*replies.PAGE_KEY)
        .agg(
            count("*").alias("replies"),
            count_if(~is_valid).alias("bad_replies"),
            max_by("records", valid_page_id).alias("records"),
            max_by("total", valid_page_id).alias("total"),
        )
        .groupBy(*_RESOURCE_KEY)
        .agg(
            F.sum("replies").alias("replies"),
            F.sum("bad_replies").alias("bad_replies"),
            count("records").alias("pages_used"),
            coalesce(F.sum("records"), lit(0)).alias("records_fetched"),
            F.max("total").alias("records_expected"),
        )
        .withColumn("status", status)
    )


def preview_records(pages: DataFrame, max_records: int = 5) -> DataFrame:
    """Return the first records of each resource, one row per field, preserving raw values."""
    body = col("body")
    first_records = F.slice(replies.parse_records(quote_numbers(body)), 1, max_records)
    resource_window = Window.partitionBy(*_RESOURCE_KEY).orderBy(
        "page_offset", "position"
    )
    field_def = get(F.filter("fields", lambda entry: entry["id"] == col("field")), 0)
    return (
        replies.explode_records(_with_declared_fields(pages), first_records)
        .withColumn("record_no", row_number().over(resource_window))
        .filter(col("record_no") <= max_records)
        .select("*", explode("record").alias("field", "value"))
        .select(
            *_RESOURCE_KEY,
            "record_no",
            "field",
            "value",
            field_def["type"].alias("declared_type"),
        )
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count present, absent, blank and undeclared values per dataset field; list declared types."""
    responses = _with_declared_fields(pages)
    key_cols = ["dataset", "field"]
    is_declared = is_true(array_contains("fields.id", col("field")))
    field_counts = (
        replies.explode_records(responses)
        .select("dataset", "fields", explode("record").alias("field", "value"))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("records_present"),
            count_if(~is_true(col("value") != "")).alias("records_blank"),
            count_if(~is_declared).alias("records_undeclared"),
        )
    )
    declared_types = (
        responses.select("dataset", inline_outer("fields").alias("field", "type"))
        .groupBy(*key_cols)
        .agg(sort_array(collect_set("type")).alias("types"))
    )
    totals = responses.groupBy("dataset").agg(
        F.sum(replies.tally(col("body")).records).alias("total")
    )
    return join_dimension(
        field_counts.join(declared_types, key_cols, "left"), totals, ["dataset"]
    ).select(
        *key_cols,
        "records_present",
        (col("total") - col("records_present")).alias("records_absent"),
        "records_blank",
        "records_undeclared",
        coalesce("types", array()).alias("declared_types"),
    )


def profile_date_formats(pages: DataFrame) -> DataFrame:
    """Return the record count and parsed date range for each date field and format.

    Identical strings are grouped first, so each is parsed only once.
    """
    raw_date = col("text")
    return (
        replies.explode_records(replies.get_latest_valid_responses(pages))
        .select("dataset", "record", explode_outer(_date_fields()).alias("field"))
        .filter(all_not_null("field"))
        .groupBy(
            "dataset", "field", try_element_at("record", col("field")).alias("text")
        )
        .count()
        .withColumns(
            {"form": source_date_form(raw_date), "date": source_date(raw_date)}
        )
        .groupBy("dataset", "field", "form")
        .agg(
            F.sum("count").alias("records"),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
    )


def _with_declared_fields(pages: DataFrame) -> DataFrame:
    return replies.get_latest_valid_responses(pages).withColumn(
        "fields", replies.parse_declared_fields(col("body"))
    )


def _date_fields() -> Column:
    return coalesce(
        *(
            when(col("dataset") == dataset, lit(list(fields)))
            for dataset, fields in _DATE_FIELDS.items()
        )
    )
