"""Readers that extract wait times from each page layout.

A reader takes a page and an array of the network's hospitals that use the layout. It returns an
array of readings, with null for any hospital that has no reading. To support a new layout, write
a reader and register it in `READERS`. A new network only needs rows in the hospitals table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from fluvane.functions import durations
from fluvane.functions.documents import json_count, json_text, parse_json
from fluvane.functions.logic import bind
from fluvane.functions.markup import page_text, text_blocks
from fluvane.functions.numbers import integer_divide
from fluvane.functions.text import folded, non_empty, text_after, text_before_any

# Reading fields other than the wait time. Fields a layout does not provide default to typed nulls.
_LISTED_FIELDS = ("hospital_code", "hospital_name", "city", "region")
_FIELDS = {
    **dict.fromkeys((*_LISTED_FIELDS, "found_in", "source_updated"), "string(NULL)"),
    **dict.fromkeys(("patients_total", "patients_waiting"), "int(NULL)"),
}

# A card spans the block containing the hospital name and the next three blocks.
_BLOCKS_PER_CARD = 4

# Match JSON objects with no nested braces. Requiring a double quote skips typical CSS rules.
_FLAT_OBJECT_PATTERN = r'\{[^{}"]*+"[^{}]*+\}'
_EMBEDDED_OBJECT_SCHEMA = "struct<hospital:variant,wait:variant,patients:variant>"
_FEED_PAYLOAD_SCHEMA = """struct<updated:string, hospitals:array<struct<
    name:string, wait_minutes:variant, patients_total:variant, patients_waiting:variant>>>"""


class Page:
    """An HTML column with case-folded text and text blocks for readers to search."""

    def __init__(self, html: Column) -> None:
        self.html = html

    @cached_property
    def text(self) -> Column:
        return folded(page_text(self.html))

    @cached_property
    def blocks(self) -> Column:
        return transform(text_blocks(self.html), folded)


def roster_entry() -> Column:
    """Build the hospital struct passed to readers, including case-folded search terms."""
    name = folded(col("hospital_name"))
    return struct(
        *_LISTED_FIELDS,
        "layout",
        folded(col("hospital_code")).alias("code"),
        name.alias("full_name"),
        replace(name, lit(" hospital"), lit("")).alias("short_name"),
        folded(non_empty(col("city"))).alias("town"),
    )


def search_terms(hospital: Column) -> Column:
    """Return a hospital's search terms. It can only affect a page's readings if one matches."""
    layout = hospital.layout
    return array_distinct(
        when(layout == "coded", array(hospital.code))
        .when(layout == "prose", array(hospital.full_name))
        .when(layout == "rendered", array(hospital.full_name, hospital.town))
        .when(layout != "api", array(hospital.full_name, hospital.short_name))
    )


def read_coded(page: Page, hospitals: Column) -> Column:
    """Extract the hours and minutes that directly follow each hospital code."""
    return _extract_hospital_waits(
        page.text,
        hospitals,
        lambda text, hospital: durations.extract_wait_after_code(text, hospital.code),
    )


def read_prose(page: Page, hospitals: Column) -> Column:
    """Extract wait times from pages with one sentence per hospital.

    The search stops at the next hospital name to avoid picking up that hospital's wait time.
    """

    def extract_wait(content: Column, hospital: Column) -> Column:
        other_names = array_remove(content.markers, hospital.full_name)
        passage = text_before_any(
            text_after(content.text, hospital.full_name), other_names
        )
        return durations.wait_in_sentence(passage)

    return _extract_hospital_waits(
        _text_and_markers(page, hospitals.full_name), hospitals, extract_wait
    )


def read_rendered(page: Page, hospitals: Column) -> Column:
    """Extract wait times from tiles headed by the hospital name, falling back to its city."""

    def extract_wait(content: Column, hospital: Column) -> Column:
        has_name = content.text.contains(hospital.full_name)
        heading = when(has_name, hospital.full_name).otherwise(hospital.town)
        return durations.wait_in_tile(
            text_before_any(text_after(content.text, heading), content.markers)
        )

    headings = concat(hospitals.full_name, hospitals.town)
    return _extract_hospital_waits(
        _text_and_markers(page, headings), hospitals, extract_wait
    )


def read_cards(page: Page, hospitals: Column) -> Column:
    """Extract wait times from multi-block cards headed by the hospital's short name."""

    def extract_wait(blocks: Column, hospital: Column) -> Column:
        def get_card_text(block: Column, index: Column) -> Column:
            text = array_join(F.slice(blocks, index + 1, _BLOCKS_PER_CARD), " ")
            return when(block.contains(hospital.short_name), text)

        return _first_positive_wait(transform(blocks, get_card_text))

    return _extract_hospital_waits(page.blocks, hospitals, extract_wait)


def read_inline(page: Page, hospitals: Column) -> Column:
    """Extract wait times from blocks that contain the hospital's full or short name."""

    def extract_wait(blocks: Column, hospital: Column) -> Column:
        def mentions_hospital(block: Column) -> Column:
            return block.contains(hospital.short_name) | block.contains(
                hospital.full_name
            )

        return _first_positive_wait(F.filter(blocks, mentions_hospital))

    return _extract_hospital_waits(page.blocks, hospitals, extract_wait)


def read_embedded(page: Page, hospitals: Column) -> Column:
    """Extract readings from JSON in page scripts, then append inline readings as a fallback."""

    def to_reading(entry: Column) -> Column:
        return _build_reading(
            durations.duration(json_text(entry.wait)),
            hospital_name=json_text(entry.hospital),
            found_in=lit("json"),
            patients_total=json_count(entry.patients),
        )

    json_strings = regexp_extract_all(page.html, lit(_FLAT_OBJECT_PATTERN), 0)
    objects = transform(
        json_strings, lambda text: parse_json(text, _EMBEDDED_OBJECT_SCHEMA)
    )
    return concat(transform(objects, to_reading), read_inline(page, hospitals))


def read_feed(page: Page, _hospitals: Column) -> Column:
    """Parse a JSON feed using its own hospital names, keeping entries that have no wait time."""

    def to_reading(payload: Column, entry: Column) -> Column:
        total_minutes = json_count(entry.wait_minutes)
        return _build_reading(
            bind(
                total_minutes,
                lambda minutes: durations.wait(
                    integer_divide(minutes, 60).cast("int"), minutes % 60
                ),
            ),
            hospital_name=entry["name"],
            found_in=lit("feed"),
            source_updated=payload.updated,
            patients_total=json_count(entry.patients_total),
            patients_waiting=json_count(entry.patients_waiting),
        )

    return bind(
        parse_json(page.html, _FEED_PAYLOAD_SCHEMA),
        lambda payload: transform(
            payload.hospitals, lambda entry: to_reading(payload, entry)
        ),
    )


# Ordered by precedence, in case two layouts on one page return the same hospital.
READERS: dict[str, Callable[[Page, Column], Column]] = {
    "coded": read_coded,
    "prose": read_prose,
    "cards": read_cards,
    "inline": read_inline,
    "rendered": read_rendered,
    "embedded": read_embedded,
    "api": read_feed,
}


def _first_positive_wait(texts: Column) -> Column:
    """Return the first positive duration in `texts`. Zero indicates an inactive wait clock."""
    waits = transform(texts, durations.duration)
    return get(F.filter(waits, lambda wait: wait.wait_total_minutes > 0), 0)


def _text_and_markers(page: Page, markers: Column) -> Column:
    """Return a struct of the page's `text` and the distinct `markers` found in it."""

    def build_struct(text: Column) -> Column:
        matched_markers = F.filter(
            array_distinct(markers), lambda marker: text.contains(marker)
        )
        return struct(text.alias("text"), matched_markers.alias("markers"))

    return bind(page.text, build_struct)


def _extract_hospital_waits(
    page_content: Column, hospitals: Column, wait: Callable[[Column, Column], Column]
) -> Column:
    """Evaluate `page_content` once and build each hospital's reading with the `wait` extractor."""

    def to_reading(content: Column, hospital: Column) -> Column:
        hospital_fields = {name: hospital[name] for name in _LISTED_FIELDS}
        return _build_reading(
            wait(content, hospital), found_in=lit("text"), **hospital_fields
        )

    return bind(
        page_content,
        lambda content: transform(
            hospitals, lambda hospital: to_reading(content, hospital)
        ),
    )


def _build_reading(wait: Column, **field_values: Column) -> Column:
    """Build a reading struct from the given fields, or null if the name or `wait` is null."""
    fields = [
        (
            field_values[name].alias(name)
            if name in field_values
            else expr(f"{null_expr} AS {name}")
        )
        for name, null_expr in _FIELDS.items()
    ]
    has_name = field_values["hospital_name"].isNotNull()
    return bind(
        wait,
        lambda value: when(
            has_name & value.isNotNull(), struct(*fields, value.alias("wait"))
        ),
    )
