"""Example-based tests for column expressions."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import array, col, when

from fluvane.functions import bands, dates, documents, durations, markup, numbers, text
from fluvane.session import configured
from tests.support import at, collect_dicts, make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that a function maps each input to its expected value, with ANSI mode on and off."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
        with configured(spark, {"spark.sql.ansi.enabled": request.param}):
            rows = collect_dicts(
                input_df.select("value", column_fn(col("value")).alias("result"))
            )
        assert {row["value"]: row["result"] for row in rows} == cases

    return assert_cases


def parts(parser):
    """Wrap a duration parser to return [hours, minutes], or null if nothing matches."""
    return lambda value: when(
        parser(value).isNotNull(),
        array(parser(value).wait_hours, parser(value).wait_minutes),
    )


def test_counts_truncate_and_default_to_zero(check):
    cases = {"3": 3, " 3 ": 3, "3.9": 3, "-3.9": -3, "1e2": 100}
    check(
        numbers.whole_count,
        cases | dict.fromkeys(["", None, "<5", "NaN", "1e999", "7d"], 0),
    )


def test_plain_count_accepts_only_ascii_digits(check):
    cases = {"007": 7, "999999999": 999_999_999}
    check(
        numbers.plain_count,
        cases | dict.fromkeys(["1000000000", "+1", "1\n", " 1", "٣", ""]),
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(check):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        1.0049999999999997: 1.01,
        1.00499: 1.0,
        None: None,
    }
    check(lambda value: numbers.stable_round(value, 2), cases, "double")


def test_parses_source_dates(check):
    same_day = [
        "2021-09-15",
        "2021-9-15",
        "2021-09-15T23:00:00",
        "15/09/2021",
        "09/15/2021",
    ]
    same_day += ["1631664000", "1631750399999", "1631664000000000000"]
    cases = dict.fromkeys(same_day, date(2021, 9, 15))
    cases |= {
        "3/4/2021": date(2021, 4, 3),
        "20210915": date(1970, 8, 22),
        "-1": date(1969, 12, 31),
    }
    invalid = ["", None, "n/a", "2021-02-30", "0000-01-01", "1e12", "1e999", "2021-09"]
    check(dates.source_date, cases | dict.fromkeys(invalid))


def test_detects_source_date_formats(check):
    cases = {
        None: "missing",
        "": "missing",
        "2021-9-5": "iso",
        "3/4/2021": "day_first",
        "4/13/2021": "month_first",
        "20210915": "epoch_s",
        "1631664000000": "epoch_ms",
        "1631664000000000000": "epoch_ns",
        "1e12": "invalid",
        " ": "invalid",
    }
    check(dates.source_date_form, cases)


def test_weeks_start_on_sunday_or_monday(check):
    saturday = date(2025, 12, 27)
    sunday = date(2025, 12, 28)
    check(dates.sunday_of, {saturday: date(2025, 12, 21), sunday: sunday}, "date")
    check(
        dates.monday_of, dict.fromkeys([saturday, sunday], date(2025, 12, 22)), "date"
    )


def test_minutes_between_ignores_daylight_saving_and_rounds_down(check):
    end = dates.timestamp_literal(at("2025-11-02 12:00"))
    cases = {
        at("2025-11-02"): 720,
        at("2025-11-02 11:59:00.5"): 0,
        at("2025-11-02 12:00:01"): -1,
    }
    check(lambda start: dates.minutes_between(start, end), cases, "timestamp_ntz")


def test_wait_severity_upper_bounds_are_inclusive(check):
    cases = {
        -1: "Low",
        60: "Low",
        61: "Moderate",
        120: "Moderate",
        121: "High",
        240: "High",
    }
    check(bands.wait_severity, cases | {241: "Critical", None: "Critical"}, "int")
    check(lambda wait: bands.wait_severity(wait, unknown=None), {None: None}, "int")


def test_load_band_lower_bounds_are_inclusive(check):
    cases = {
        None: "Low",
        14.99: "Low",
        15.0: "Moderate",
        30.0: "High",
        50.0: "Very High",
    }
    check(bands.load_band, cases, "double")


def test_activity_tiers(check):
    cases = {
        0.0: "No Activity",
        0.1: "Low",
        17.0: "Moderate",
        17.01: "High",
        33.0: "Very High",
    }
    check(bands.activity_tier, cases, "double")


def test_wait_labels(check):
    check(
        bands.wait_label,
        {125: "2h 5m", 120: "2h 0m", 45: "45m", -1: "-1m", None: None},
        "int",
    )


def test_replaces_only_first_occurrence(check):
    cases = {"a.b a.b": "$ a.b", "axb": "axb", "é a.b": "é $", None: None}
    check(lambda value: text.replace_first(value, "a.b", "$"), cases)


def test_parses_durations(check):
    cases = {
        "2 hours 30 minutes": [2, 30],
        "2h30m": [2, 30],
        "2 Hour(s) and\xa030 Minute(s)": [2, 30],
        "10 min, or 1 hr, or 3 hrs 5 mins": [3, 5],
        "10 min, or 1 HR": [1, 0],
        "0 min": [0, 0],
    }
    check(
        parts(durations.duration),
        cases | dict.fromkeys(["12345 min", "5 hôpitaux", "", None]),
    )


def test_legacy_parser_misses_minutes_in_compound_formats(check):
    cases = {"2h30m": [2, 0], "2 hours and 30 minutes": [2, 0], "2h 30m": [2, 30]}
    check(parts(durations.legacy_duration), cases)


def test_sentence_parser_requires_minutes_and_tile_parser_requires_hours(check):
    both = "5 min walk; 2 hours, then 10 minutes"
    hours = "2 hours"
    minutes = "9 min, not 2 hours"
    check(
        parts(durations.wait_in_sentence), {both: [2, 10], hours: None, minutes: [0, 9]}
    )
    check(parts(durations.wait_in_tile), {both: [2, 10], hours: [2, 0], "9 min": None})


def test_page_text_strips_markup_and_decodes_entities(check):
    # The markup is intentionally malformed.
    cases = {
        "<title>A</title><b>b</b>c": "Abc",
        "a<!-- <p>x --><SCRIPT>1 < 2 '<p>'</script ><style>p>b{}</STYLE>b": "ab",
        "1 < 2 <scripture>x</scripture>": "1 < 2 x",
        "a<script>never closed": "a",
        "a<b never closed": "a",
        "&amp;lt; &eacute;&#232;&#xE0; &lt;b&gt; &#146; &nope; &": "&lt; éèà <b> ’ &nope; &",
        "&#xD800;&#99999999999;": "��",
        None: None,
    }
    check(markup.page_text, cases)


def test_splits_html_into_text_blocks(check):
    cases = {
        "a<DIV x><h2>b<i>c</i></h2>&nbsp;<pre> </pre><p>d<param>e": ["a", "bc", "de"],
        "": [],
    }
    check(markup.text_blocks, cases)


def test_large_page_is_parsed_without_truncation(check):
    page = "<p>open 24 hours &amp; more</p><!-- x -->" * 30_000 + "<p>3 hr 7 min</p>"
    check(
        parts(lambda html: durations.duration(markup.page_text(html))), {page: [3, 7]}
    )


def test_parse_json_rejects_malformed_input_but_tolerates_type_mismatches(check):
    cases = {
        '{"a": [{"b": 1}]} ': {"a": [{"b": 1}]},
        '{"a": [7, {"b": [2]}, {"b": 3}]}': {"a": [None, {"b": None}, {"b": 3}]},
        "{}": {"a": None},
    }
    invalid = [
        '{"a": []} x',
        '{"a": []}}',
        '{"a": [',
        "{'a': []}",
        '{"a": NaN}',
        "[]",
        "",
        None,
    ]
    invalid += [
        '{"a": []}}]} junk',
        '{"a": []}]}',
        '{"a": []},"x":1',
        '{"a": []},{}',
        '{}],"x":[{}',
    ]
    schema = "struct<a:array<struct<b:int>>>"
    check(
        lambda value: documents.parse_json(value, schema),
        cases | dict.fromkeys(invalid),
    )


def test_quote_numbers_preserves_strings(check):
    source = '{"a1": 3.10, "b": "x\\" 7", "c": [-1e3, true]}'
    quoted = json.dumps({"a1": "3.10", "b": 'x" 7', "c": ["-1e3", True]})
    check(documents.quote_numbers, {source: quoted})
