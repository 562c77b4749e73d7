"""Raw responses from the catalogue's paginated records API.

A page can be fetched several times. Only its latest valid response is used, so retries never
duplicate records. Records are parsed as string maps because their schema changes without notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
)

from fluvane.functions.documents import json_is_true, parse_json
from fluvane.functions.logic import bind
from fluvane.operators.newest import latest_per_key

PAGE_KEY = ("dataset", "resource_id", "page_offset")


def is_usable(body: Column) -> Column:
    """Check whether a response is valid JSON and reports success."""
    return json_is_true(parse_json(body, "struct<success:variant>").success)


def get_latest_valid_responses(pages_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each page."""
    valid_df = pages_df.filter(is_usable(col("body"))).select(
        *PAGE_KEY, "page_id", "body"
    )
    return latest_per_key(valid_df, PAGE_KEY, ["page_id"])


def get_invalid_responses(pages_df: DataFrame) -> DataFrame:
    """Return failed, truncated, empty and non-JSON responses, with the API's `error` if present."""
    error = parse_json(col("body"), "struct<error:string>").error
    return pages_df.filter(~is_usable(col("body"))).withColumn("error", error)


def parse_records(body: Column) -> Column:
    """Parse the records array from a response body."""
    return _parse_result(body, "records:array<map<string,string>>").records


def parse_declared_fields(body: Column) -> Column:
    """Parse the `id` and `type` of each field declared in a response body."""
    return _parse_result(body, "fields:array<struct<id:string,type:string>>").fields


def tally(body: Column) -> Column:
    """Summarize a response as a struct of its `usable` flag, `records` count and reported `total`.

    Parses the body once with a minimal schema that skips record contents. Missing counts are 0.
    """
    schema = "struct<success:variant,result:struct<total:bigint,records:array<struct<_id:string>>>>"
    return bind(
        parse_json(body, schema),
        lambda response: struct(
            json_is_true(response.success).alias("usable"),
            coalesce(array_size(response.result.records), lit(0)).alias("records"),
            coalesce(response.result.total, lit(0)).alias("total"),
        ),
    )


def explode_records(
    responses_df: DataFrame, records: Column | None = None
) -> DataFrame:
    """Explode responses into one row per `record`, with its zero-based `position`."""
    records = parse_records(col("body")) if records is None else records
    return (
        responses_df.select("*", posexplode_outer(records).alias("position", "record"))
        .filter(col("position").isNotNull())
        .drop("body")
    )


def _parse_result(body: Column, fields_ddl: str) -> Column:
    return parse_json(body, f"struct<result:struct<{fields_ddl}>>").result
