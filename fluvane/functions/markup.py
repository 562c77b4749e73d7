"""Extract visible text from HTML. Unclosed markup extends to the end of the page."""

from __future__ import annotations

import json
from html import entities, unescape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from fluvane.functions.logic import bind
from fluvane.functions.text import non_empty, trim_whitespace

_NAME_END = r"(?![^\s/>])"
_TAG_REST = r"[^>]*+>?"
_HIDDEN = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1{_NAME_END}{_TAG_REST}|\z))"
_TAG = rf"<[A-Za-z/!]{_TAG_REST}"
_BLOCK_TAG = rf"(?i)</?(?:div|p|li|h[1-6]){_NAME_END}{_TAG_REST}"
_ENTITY = r"\A&((?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);?)"

# Spark map lookups are linear scans, so put the common characters first.
_NAMED_ENTITIES = json.dumps(
    dict(sorted(entities.html5.items(), key=lambda entry: entry[1]))
)

# Browsers decode numeric character references 128 to 159 as Windows-1252.
_WINDOWS_RANGE = range(128, 160)
_WINDOWS_CHARACTERS = "".join(
    unescape(f"&#{code_point};") for code_point in _WINDOWS_RANGE
)


def page_text(html: Column) -> Column:
    """Strip comments, scripts, styles and tags from the page, then decode its entities."""
    return _to_plain_text(_strip_hidden_markup(html))


def text_blocks(html: Column) -> Column:
    """Return the text of non-blank paragraphs, list items, headings and divs in document order."""
    blocks = split(_strip_hidden_markup(html), _BLOCK_TAG)
    return F.filter(
        transform(F.filter(blocks, _is_not_blank), _to_plain_text), _is_not_blank
    )


def extract_last_updated(html: Column) -> Column:
    """The page's own `Last Updated:` stamp as free text; null if it has none."""
    return bind(
        trim_whitespace(regexp_extract(html, "Last Updated:([^<]*)", 1)), non_empty
    )


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal entities in one pass, leaving unknown names as is."""

    def decode(entity_map: Column) -> Column:
        segments = split(text, "(?=&)")
        return array_join(
            transform(
                segments, lambda segment: _decode_leading_entity(segment, entity_map)
            ),
            "",
        )

    decoded = bind(from_json(lit(_NAMED_ENTITIES), "map<string,string>"), decode)
    return when(text.contains("&"), decoded).otherwise(text)


def _strip_hidden_markup(html: Column) -> Column:
    return regexp_replace(html, _HIDDEN, "")


def _to_plain_text(markup: Column) -> Column:
    return bind(regexp_replace(markup, _TAG, ""), decode_entities)


def _is_not_blank(text: Column) -> Column:
    return text.rlike(r"(?U)\S")


def _decode_leading_entity(segment: Column, entity_map: Column) -> Column:
    def decode(entity: Column) -> Column:
        character = when(
            entity.startswith("#"), bind(_parse_code_point(entity), _decode_code_point)
        ).when(entity != "", try_element_at(entity_map, entity))
        return coalesce(concat(character, substr(segment, length(entity) + 2)), segment)

    return bind(regexp_extract(segment, _ENTITY, 1), decode)


def _parse_code_point(entity: Column) -> Column:
    digits = regexp_extract(entity, r"(?i)\A#x?0*([0-9a-f]{1,7});?\z", 1)
    return (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _decode_code_point(code_point: Column) -> Column:
    first = _WINDOWS_RANGE[0]
    last = _WINDOWS_RANGE[-1]
    cp1252_char = substring(lit(_WINDOWS_CHARACTERS), code_point - first + 1, 1)
    is_unicode = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return (
        when(code_point.between(first, last), cp1252_char)
        .when(is_unicode, F.decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
