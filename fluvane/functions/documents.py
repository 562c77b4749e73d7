"""JSON parsing that enforces strict syntax but tolerates type mismatches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from fluvane.functions.logic import bind

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}

# The sentinel field name is random so that input documents cannot spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.eE0-9]*+)'
)


def parse_json(text: Column, schema: str) -> Column:
    """Parse a JSON object into a `schema` struct; return null unless the whole text is valid JSON.

    A value with a mismatched type is cast or set to null without affecting the other fields.
    Only documents with a mismatch fall back to the slower variant parsing.
    """
    # Spark ignores anything after the first value, so wrap the text in an array with a trailing
    # sentinel. The sentinel is the second element only if the text is exactly one value.
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    array_schema = f"array<{schema.strip().removesuffix('>')}, {_SENTINEL}:boolean>>"
    strict_result = from_json(
        wrapped_json,
        f"{_SENTINEL} {array_schema}, misfit string",
        _STRICT_PARSE_OPTIONS,
    )
    variant_fallback = try_variant_get(
        try_parse_json(wrapped_json), f"$.{_SENTINEL}", array_schema
    )
    return bind(
        bind(
            strict_result,
            lambda result: when(result.misfit.isNull(), result[_SENTINEL]).otherwise(
                variant_fallback
            ),
        ),
        lambda parsed: when(
            get(parsed, 1)[_SENTINEL], get(parsed, 0).dropFields(_SENTINEL)
        ),
    )


def json_text(value: Column) -> Column:
    """Extract a JSON string from a variant; return null for other types."""
    return when(to_json(value).startswith('"'), value.cast("string"))


def json_count(value: Column) -> Column:
    """Extract a non-negative JSON integer from a variant; return null for anything else."""
    count = to_json(value).try_cast("int")
    return when(count >= 0, count)


def json_is_true(value: Column) -> Column:
    """Check whether a variant is the JSON literal `true`, rather than a truthy string or number."""
    return to_json(value).eqNullSafe("true")


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in valid JSON so that parsing preserves their original formatting."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def to_json_object(value: Column) -> Column:
    """Serialize a struct or map to compact JSON with nulls kept and second-precision timestamps."""
    return to_json(value, _WRITE_OPTIONS)
