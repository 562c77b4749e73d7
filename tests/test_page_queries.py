"""Test every page query against the Python reference parser, on sample and fuzzed pages."""

import json
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from fluvane.plans.scraping import pages as parsing
from fluvane.plans.scraping import queries
from fluvane.plans.scraping.rosters import MAX_ROSTER_SIZE
from fluvane.sources.tables import read_table
from tests import plain_pages
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    make_df,
    read_table_rows,
    values,
    write_tables,
)

# Synthetic test data: names that are edge cases for regexes, and malformed HTML fragments.
_NAMES = (
    "St. Ann's (East) Hospital",
    "Hôpital Île-Verte",
    "A+B & Co Hospital",
    r"Mill\E Hospital",
)
_CITIES = ("Ashby", "", None, "Port Ashby")
_HTML_FRAGMENTS = (
    *(
        "<p>",
        "</P>",
        "<div class='a'>",
        "</div>",
        "<li>",
        "<h3>",
        "<b>",
        "</b>",
        "<pre>",
        "<br/>",
    ),
    *(
        "<!-- 9 hours 9 min -->",
        "<script>'<p>8h 8m'</script>",
        "<STYLE>p{x:1m}</style >",
    ),
    *(
        "2h30m",
        "2 hours and 30 minutes",
        "1 hr&nbsp;5 min",
        "0 minutes",
        "45 Mins",
        "3 HRS",
    ),
    *(
        "12345 min",
        "7 hôpitaux",
        "4 hour(s) 2 minute(s)",
        "5 miles",
        "0 hours",
        "1 < 2",
        " ",
        "\n",
    ),
    *(
        "&amp;lt;",
        "&#x41;&#66;",
        "&#146;",
        "&#0;",
        "&unknown;",
        "&euro;",
        "&apos;",
        "&#128512;",
    ),
    *("Last Updated: noon\n", "Last Updated: ", " and ", "{", "}"),
)


def _make_random_page(rng, hospitals):
    def make_fragment():
        hospital = rng.choice(hospitals)
        name = hospital["hospital_name"]
        wait = rng.choice(["1h 2m", "0m", "pending", 5, None])
        embedded = {"hospital": rng.choice([name, "Unlisted Site", 7]), "wait": wait}
        hospital_fragments = (
            name,
            name.upper(),
            name.replace(" Hospital", "").replace("&", "&amp;"),
            hospital["city"] or "",
            f"{hospital['hospital_code'].upper()}<b>02</b> Hour(s) and\xa015 minute(s)",
            json.dumps(embedded),
        )
        return rng.choice(hospital_fragments if rng.random() < 0.3 else _HTML_FRAGMENTS)

    if rng.random() < 0.15:
        field_values = [0, 75, -1, "12", 2.5, None, True]
        entries = [
            {
                "name": rng.choice([*_NAMES, "Unlisted Site", None]),
                "wait_minutes": rng.choice(field_values),
                "patients_total": rng.choice(field_values),
            }
            for _ in range(rng.randrange(5))
        ]
        entries += rng.choice([[], [3]])
        payload = json.dumps({"updated": "noon", "hospitals": entries})
        return rng.choice([payload, payload, payload, payload[:-2], payload + "}"])
    suffix = rng.choice(["", "", "<!-- 3 hours", "<script>4 min", "<a href='5 min"])
    return "".join(make_fragment() + rng.choice(["", " "]) for _ in range(40)) + suffix


@pytest.fixture(scope="module")
def scrambled_dir(spark, tmp_path_factory):
    """Write random pages for one network per layout and for networks with mixed layouts."""
    rng = random.Random(7)
    hospitals, pages = [], []
    for network_index, layout in enumerate([*plain_pages.LAYOUTS, None, None, None]):
        network_hospitals = [
            {
                "hospital_code": f"{name.lower()[:6]}{network_index}",
                "hospital_name": name,
                "network": f"network {network_index}",
                "layout": layout or rng.choice(plain_pages.LAYOUTS),
                "city": city,
                "region": rng.choice(["North", None]),
            }
            for name, city in zip(_NAMES, _CITIES)
        ]
        hospitals += network_hospitals
        for _ in range(60):
            page = {
                "page_id": len(pages),
                "network": rng.choice(
                    [network_hospitals[0]["network"]] * 20 + ["unlisted network"]
                ),
                "url": "https://waits.example",
                "fetched_at": at("2025-12-28")
                + timedelta(hours=rng.randrange(network_index + 9)),
                "http_status": rng.choice([200] * 10 + [503, None]),
                "html": (
                    _make_random_page(rng, network_hospitals)
                    if rng.random() < 0.95
                    else None
                ),
            }
            pages += [page] * rng.choice([1, 1, 2])
    return write_tables(
        tmp_path_factory.mktemp("pages"), hospitals=hospitals, wait_pages=pages
    )


@pytest.fixture(params=["medium_dir", "scrambled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_distinct_pages(data_dir):
    return list(
        {
            page["page_id"]: page for page in read_table_rows(data_dir, "wait_pages")
        }.values()
    )


def assert_matches_expected(df, expected):
    assert expected
    assert_same_rows(
        collect_dicts(df),
        [{name: row[name] for name in df.columns} for row in expected],
    )


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (queries.ingest_ed_wait_times, "coded"),
        (queries.parse_prose_pages, "prose"),
        (queries.parse_card_pages, "cards"),
        (queries.parse_inline_pages, "inline"),
        (queries.parse_rendered_pages, "rendered"),
        (queries.parse_embedded_json_pages, "embedded"),
        (queries.ingest_ed_json_feed, "api"),
    ],
)
def test_each_layout(spark, data_dir, query, layout):
    hospitals = read_table_rows(data_dir, "hospitals")
    expected = [
        reading
        for page in read_distinct_pages(data_dir)
        for reading in plain_pages.parse_page(page, hospitals, layout)
    ]
    assert_matches_expected(query(spark, data_dir), expected)


def test_all_networks(spark, data_dir):
    hospitals = read_table_rows(data_dir, "hospitals")
    expected = [
        reading
        for page in read_distinct_pages(data_dir)
        for reading in plain_pages.parse_all_layouts(page, hospitals)
    ]
    assert_matches_expected(queries.ingest_ed_all_networks(spark, data_dir), expected)


def test_name_index_for_large_networks_returns_same_readings(spark, data_dir):
    inputs = read_table(spark, data_dir, "wait_pages"), read_table(
        spark, data_dir, "hospitals"
    )
    indexed_df = parsing.readings(parsing.parse_pages(*inputs, longest_roster=2))
    assert_matches_expected(
        indexed_df, collect_dicts(parsing.readings(parsing.parse_pages(*inputs)))
    )


def test_matching_is_case_insensitive_across_layouts_and_network_sizes(spark):
    # Synthetic names with letters whose upper and lower case do not map one to one.
    names = ("kırık", "οδος", "straße", "ſmith", "µhof", "île")
    templates = {"coded": "{}02 Hour(s) and 15 Minute(s)"}
    hospitals, pages = [], []
    for layout, name in product(plain_pages.LAYOUTS[:-1], names):
        hospitals.append((name, name, layout, layout))
        html = "<p>" + templates.get(layout, "{}X 2 hours 15 minutes").format(
            name.upper()
        )
        pages.append(
            (len(pages), layout, "https://waits.example", at("2025-12-28"), 200, html)
        )
    for network_size in (MAX_ROSTER_SIZE, MAX_ROSTER_SIZE + 1):
        extra_hospitals = [
            (f"other{i}", f"Other {i}", layout, layout)
            for layout, i in product(
                plain_pages.LAYOUTS[:-1], range(network_size - len(names))
            )
        ]
        inputs = make_df(spark, "wait_pages", pages), make_df(
            spark, "hospitals", hospitals + extra_hospitals
        )
        actual = values(
            parsing.readings(parsing.parse_pages(*inputs)),
            "page_id",
            "wait_total_minutes",
        )
        assert actual == [(page_id, 135) for page_id, *_ in pages]


def test_visible_text(spark, data_dir):
    def extract_text_fields(html):
        if html is None:
            return {"page_text": None, "source_updated": None}
        text = " ".join(plain_pages.page_text(html).split())
        return {
            "page_text": text,
            "source_updated": plain_pages.parse_last_updated(html),
        }

    expected = [
        {**page, **extract_text_fields(page["html"])}
        for page in read_distinct_pages(data_dir)
    ]
    assert_matches_expected(queries.page_visible_text(spark, data_dir), expected)


def test_block_durations(spark, data_dir):
    expected = []
    for page in read_distinct_pages(data_dir):
        html = page["html"] if page["http_status"] == 200 else None
        for block_no, block in enumerate(plain_pages.blocks(html or "")):
            if wait := plain_pages.duration(block):
                legacy_wait = plain_pages.duration(block, joint=r"\s+")
                expected.append(
                    {
                        "page_id": page["page_id"],
                        "block_no": block_no,
                        "wait_hours": wait[0],
                        "wait_minutes": wait[1],
                        "wait_total_minutes": 60 * wait[0] + wait[1],
                        "legacy_total_minutes": 60 * legacy_wait[0] + legacy_wait[1],
                    }
                )
    assert_matches_expected(queries.extract_wait_durations(spark, data_dir), expected)


def test_breakage_report(spark, data_dir):
    hospitals = read_table_rows(data_dir, "hospitals")
    pages = read_distinct_pages(data_dir)
    cutoff = max(page["fetched_at"] for page in pages) - timedelta(hours=6)
    pages_by_network = defaultdict(list)
    for page in pages:
        pages_by_network[page["network"]].append(page)
    expected = []
    for network, network_pages in pages_by_network.items():
        success_times = [
            page["fetched_at"]
            for page in network_pages
            if plain_pages.parse_all_layouts(page, hospitals)
        ]
        failed_count = sum(
            page["http_status"] != 200 or page["html"] is None for page in network_pages
        )
        expected.append(
            {
                "network": network,
                "pages": len(network_pages),
                "failed_pages": failed_count,
                "good_pages": len(success_times),
                "empty_pages": len(network_pages) - failed_count - len(success_times),
                "last_good_at": max(success_times, default=None),
                "is_broken": not success_times or max(success_times) < cutoff,
            }
        )
    assert_matches_expected(queries.scraper_breakage_report(spark, data_dir), expected)
