"""Tests that every job rejects JSON with trailing content. All test data is synthetic."""

import json

from fluvane.registry import QUERIES
from tests.support import at, stored, values, write_tables


def make_response(school):
    return json.dumps(
        {"success": True, "result": {"total": 1, "records": [{"school": school}]}}
    )


def test_corrupt_retry_does_not_override_valid_response(spark, tmp_path):
    bodies = enumerate(
        [
            make_response("valid"),
            make_response("corrupt") + "}]} junk",
            make_response("corrupt") + "]} junk",
        ]
    )
    pages = [
        (page_id, "school_cases", "resource", 0, at("2025-12-28"), body)
        for page_id, body in bodies
    ]
    data_dir = write_tables(tmp_path, catalogue_pages=pages)
    assert values(QUERIES["ingest_school_cases"](spark, data_dir), "school_name") == [
        "valid"
    ]
    assert values(
        QUERIES["catalogue_reconcile_pages"](spark, data_dir), "bad_replies"
    ) == [2]


def test_feed_with_trailing_brackets_yields_no_readings(spark, tmp_path):
    feed = '{"hospitals":[{"name":"A","wait_minutes":5}]}'
    fetch_metadata = "North", "https://waits.example", at("2025-12-28"), 200
    pages = [(1, *fetch_metadata, feed), (2, *fetch_metadata, feed + "}]}")]
    data_dir = write_tables(
        tmp_path, wait_pages=pages, hospitals=[("a", "A", "North", "api")]
    )
    assert values(QUERIES["ingest_ed_json_feed"](spark, data_dir), "page_id") == [1]


def test_raw_json_with_trailing_field_is_flagged_unreadable(spark, tmp_path):
    rows = [
        {"raw_json": '{"confirmed_student_cases":3}' + suffix}
        for suffix in ("", ',"x":1')
    ]
    data_dir = write_tables(tmp_path, school_cases=stored(rows))
    result_df = QUERIES["reprocess_school_raw_json"](spark, data_dir)
    assert values(result_df, "id", "readable") == [(1, True), (2, False)]
