"""Parse the wastewater feed's CSV lines into typed measurements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    col,
    concat,
    explode_outer,
    from_csv,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    min_by,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    transform_values,
    translate,
    trim,
    when,
)

from fluvane.functions.dates import parse_iso_date
from fluvane.functions.documents import to_json_object
from fluvane.functions.logic import all_of, is_true
from fluvane.functions.numbers import parse_finite_double
from fluvane.functions.text import display_name, non_empty
from fluvane.operators.joins import join_dimension
from fluvane.schemas import VIRUS_NAMES

# The feed's columns, in file order.
HEADER = (
    "Location",
    "site",
    "city",
    "province",
    "country",
    "EpiYear",
    "EpiWeek",
    "weekstart",
    "measureid",
    "w_avg",
    "min",
    "max",
    "populationcoverage",
    "pruid",
)

FILE_KEY = ("file_name", "fetched_at")
LOADED = "loaded"
MALFORMED = "malformed"
REFUSED = "refused"

_REQUIRED_COLUMNS = ("province", "EpiYear", "EpiWeek")
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'

# Every field is read as a string, so that only a wrong field count makes a line malformed.
_LINE_SCHEMA = ", ".join(f"`{name}` string" for name in (*HEADER, "malformed"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}


def measurements(lines: DataFrame) -> DataFrame:
    """Parse each data line into the raw table's columns. Unparseable values become null."""
    fields = col("fields")
    raw_json = to_json_object(fields.dropFields("malformed"))
    data_lines = _parse_csv_lines(lines).filter(~_is_malformed() & ~_is_header())
    return data_lines.select(
        *_build_typed_columns(fields.getField), raw_json.alias("raw_json")
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line (`header`) into column `names` and their first indexes (`places`).

    `is_usable` is true if the header contains the required province, year and week columns.
    """
    distinct_names = array_distinct("names")
    indexes = transform(
        distinct_names, lambda name: (array_position("names", name) - 1).cast("int")
    )
    return (
        lines.groupBy(*FILE_KEY)
        .agg(min_by("line", "line_id").alias("header"))
        .withColumn("names", _split_csv_fields(col("header")))
        .withColumn("places", map_from_arrays(distinct_names, indexes))
        .withColumn(
            "is_usable",
            all_of(array_contains("names", name) for name in _REQUIRED_COLUMNS),
        )
    )


def validate_headers(lines: DataFrame) -> None:
    """Raise if a file's first line has at least two expected column names but is not `HEADER`."""
    expected_names = lit([name.lower() for name in HEADER])
    normalized_names = transform("names", lambda name: lower(trim(name)))
    is_header = size(array_intersect(normalized_names, expected_names)) >= 2
    if (
        mismatch := parse_headers(lines)
        .filter(is_header & (col("names") != lit(list(HEADER))))
        .first()
    ):
        raise ValueError(
            f"{mismatch.file_name} has other columns than usual: {mismatch.header}"
        )


def parse_lines_by_header(lines: DataFrame) -> DataFrame:
    """Return each non-header line with its `values`, its file's column `names` and its `outcome`.

    A line is refused if its header is unusable, or malformed if the two differ in field count.
    """
    outcome = (
        when(~col("is_usable"), REFUSED)
        .when(size("values") != size("names"), MALFORMED)
        .otherwise(LOADED)
    )
    return (
        join_dimension(lines, parse_headers(lines), FILE_KEY, "inner")
        .filter(col("line") != col("header"))
        .withColumn("values", explode_outer(array(_split_csv_fields(col("line")))))
        .withColumn("outcome", outcome)
    )


def extract_measurements_by_header(
    parsed_lines: DataFrame, default_country: str
) -> DataFrame:
    """Map the valid lines from `parse_lines_by_header` to the raw table's columns.

    Duplicate column names resolve to the first occurrence. Missing columns are null, except
    `country` (`default_country`) and `measureid` (empty). Unknown columns are kept in `raw_json`.
    """
    defaults = {"country": default_country, "measureid": ""}

    def get_value(index: Column) -> Column:
        return non_empty(get("values", index))

    def get_field(name: str) -> Column:
        index = col("places")[name]
        return when(index.isNotNull(), get_value(index)).otherwise(defaults.get(name))

    raw_json = to_json_object(
        transform_values("places", lambda _, index: get_value(index))
    )
    valid_lines = parsed_lines.filter(col("outcome") == LOADED)
    return valid_lines.select(
        *_build_typed_columns(get_field), raw_json.alias("raw_json")
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with the wrong field count, including blank lines."""
    # Most lines have no quotes and the expected number of commas, so they can skip CSV parsing.
    is_trivially_valid = col("line").rlike(
        rf'\A(?:[^,"]*+,){{{len(HEADER) - 1}}}[^,"]*+\z'
    )
    return (
        _parse_csv_lines(lines.filter(~is_trivially_valid))
        .filter(_is_malformed())
        .drop("fields")
    )


def _build_typed_columns(get_field: Callable[[str], Column]) -> list[Column | str]:
    """Build lineage and typed measurement columns; `get_field` looks up a raw string by name."""
    year = get_field("EpiYear").try_cast("int")
    week = get_field("EpiWeek").try_cast("int")
    week_start = when(
        year.isNotNull() & week.isNotNull(), parse_iso_date(get_field("weekstart"))
    )
    timestamp_suffix = translate(
        substring(col("fetched_at").cast("string"), 1, 19), " -:", "_"
    )
    return [
        "line_id",
        *FILE_KEY,
        concat(lit("wastewater_"), timestamp_suffix).alias("source_file"),
        get_field("Location").alias("location"),
        *(
            get_field(name).alias(name)
            for name in ("site", "city", "province", "country")
        ),
        year.alias("epi_year"),
        week.alias("epi_week"),
        week_start.alias("week_start"),
        get_field("measureid").alias("virus_code"),
        display_name(get_field("measureid"), VIRUS_NAMES).alias("virus_name"),
        parse_finite_double(get_field("w_avg")).alias("viral_load_avg"),
        parse_finite_double(get_field("min")).alias("viral_load_min"),
        parse_finite_double(get_field("max")).alias("viral_load_max"),
        parse_finite_double(get_field("populationcoverage")).alias(
            "population_coverage"
        ),
    ]


def _split_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, unlike `from_csv`, which needs a fixed schema."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, which would otherwise reparse the line for each filter.
    fields = from_csv("line", _LINE_SCHEMA, _CSV_OPTIONS)
    return lines.withColumn("fields", explode_outer(array(fields)))


def _is_malformed() -> Column:
    return col("fields.malformed").isNotNull() | (col("line") == "")


def _is_header() -> Column:
    return is_true(
        (col("fields.EpiYear") == "EpiYear") & (col("fields.EpiWeek") == "EpiWeek")
    )
