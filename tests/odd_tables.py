"""Generate small random tables of edge cases: nulls, ties, boundary values and malformed input.

All data is synthetic, and some of the text is intentionally corrupted.
"""

import csv
import io
import json
import random
from datetime import timedelta

from fluvane.sources.feed import HEADER
from tests.support import at, day

CITIES = ["Corvale", "Corvale", "CORVALE", "Corvale ", "Île-Verte", "", None]
UNITS = ["9001", "9001", "10001", "10002", None]
UNIT_NAMES = [
    "Wrenmoor Region Health",
    "WRENMOOR REGION",
    "Santé Nord",
    "Santé Nord ",
    None,
]
CODES = ["corvale", "corvale", "CORVALE", "aldermoss", "st._ann's", "unlisted", None]
HOSPITAL_NAMES = [
    "Corvale Memorial Hospital",
    "Aldermoss Hospital Hospital",
    'St. Ann\'s "East"\\ \t😀',
    "Brindlemere at Corvale",
    "",
    None,
]
LOCATIONS = ["North", "North ", "north", 'Old "Mill", East', "Île", "😀", "ﬁ", None]
PROVINCES = ["Lakemark"] * 6 + ["LAKEMARK", "Lakemark ", "Saltreach", None]
VIRUSES = [
    ("covN2", "COVID-19"),
    ("fluA", "Influenza A"),
    ("fluA", "Influenza A"),
    ("x", "x"),
]
LOAD_TIMES = [
    at("2025-11-30 23:59:59.999999"),
    at("2025-12-01"),
    at("2025-12-27 12:00"),
]
SCHOOL_TYPES = [
    "Elementary",
    "3 Education",
    "3 EDUCATION",
    "Child Care/Secondary",
    "Farm",
    None,
]
SOURCE_DATES = [
    *(
        "2021-09-15",
        "2021-9-5",
        "2021-09-15T10:00:00",
        "2021-02-30",
        "15/09/2021",
        "09/15/2021",
    ),
    *(
        "3/4/2021",
        "13/13/2021",
        "20210915",
        "n/a",
        "",
        None,
        "NaN",
        "1e30",
        -86401,
        1.5,
    ),
    *(1631664000, 1631664000000, "1631664000000", 1631664000000000000, 999999999999),
]
SOURCE_COUNTS = [0, 3, "3", " 3 ", 3.9, "-3.9", "<5", "NaN", "", None, "1e2", True]


def make_edge_case_tables(seed):
    """Generate rows for every table except fetched pages, which are tested separately."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_date(start, n_days):
        return day(start) + timedelta(days=rng.randrange(n_days))

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def make_rows(count, row_factory):
        ids = rng.sample(range(-count, 3 * count), count)
        return [
            {
                "id": row_id,
                "ingested_at": pick(LOAD_TIMES),
                "source_file": "test",
                **row_factory(),
            }
            for row_id in ids
        ]

    def make_wait_time():
        # The 2025-11-01 start falls on the night DST ends in the session time zone.
        start = pick([at("2025-12-26"), at("2025-12-26"), at("2025-11-01 18:00")])
        recent = start + timedelta(
            hours=3 * rng.randrange(16), microseconds=pick([0, 0, 1])
        )
        scraped_at = pick(
            [recent, recent, at(f"{random_date('2025-11-03', 50)} 05:59:59.5")]
        )
        return {
            "scraped_at": scraped_at,
            "ingested_at": scraped_at + timedelta(hours=pick([0, 0, 6, 9, 30])),
            "source_updated": pick(["noon", "", "é" * 101, "😀" * 100, None]),
            "hospital_code": pick(CODES),
            "hospital_name": pick(HOSPITAL_NAMES),
            "wait_hours": maybe_null(rng.randrange(5)),
            "wait_minutes": maybe_null(rng.randrange(60)),
            "wait_total_minutes": pick(
                [None, -1, 0, 45, 60, 61, 120, 121, 240, 241, 720, 721]
            ),
            "network": pick(["North Health", "Unknown", None]),
            "city": pick(CITIES),
        }

    def random_viral_load():
        typical_value = round(rng.uniform(0, 99), 5)
        return pick([None, 0.0, -2.5, 1.005, 0.125, 15.0, 1000.0, typical_value])

    def make_measurement():
        code, name = pick([*VIRUSES, (None, None)])
        return {
            "location": pick(LOCATIONS),
            "site": pick(["Plant", "x" * 201, None]),
            "city": pick(CITIES),
            "province": pick(PROVINCES),
            "epi_year": pick([2025, 2025, 2025, 2024, 2023, 1925, None]),
            "epi_week": pick([0, 1, 34, 35, 47, 48, 49, 50, 51, None]),
            "week_start": maybe_null(random_date("2025-10-05", 72)),
            "virus_code": code,
            "virus_name": name,
            "viral_load_avg": random_viral_load(),
            "viral_load_min": pick([None, 0.0]),
            "viral_load_max": pick([None, 9.0]),
            "population_coverage": pick([None, 0.0, 1200.0, 350000.0]),
        }

    def make_feed_line():
        fields = [
            *(pick(LOCATIONS), " Plant ", pick(CITIES), pick(PROVINCES), "Borealia"),
            pick([2025, 2025, 2025, 2026, "", "NA", "2025.5"]),
            pick([1, 50, 51, 52, 54, ""]),
            pick(["2025-12-21", "2025-02-30", "2025-1-5", "pending", ""]),
            pick([*VIRUSES, ("", "")])[0],
            pick(
                [
                    random_viral_load(),
                    random_viral_load(),
                    "NaN",
                    "inf",
                    "1e999",
                    "1e1",
                    "7d",
                ]
            ),
            *(pick(["", "0", "<LOD"]), pick(["", "9.0"]), 1200, 71),
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            pick([fields] * 12 + [fields[:7], [*fields, ""], [], HEADER])
        )
        return buffer.getvalue()

    def make_source_record():
        fields = {
            "_id": rng.randrange(99),
            "outbreak_id": pick(["OB-1", "", None, 17]),
            "school": pick([' École "A" 1 ', "", None]),
            "school_id": pick([100, "0100", None]),
            "phu_num": pick([9001, "", None]),
            "phu_id": "10001",
            "outbreak_group": pick([*SCHOOL_TYPES, ""]),
            "institution_type": pick(SCHOOL_TYPES),
            **{
                name: pick(SOURCE_DATES) for name in ("reported_date", "collected_date")
            },
            **{
                f"date_outbreak_{event}": pick(SOURCE_DATES)
                for event in ("began", "declared_over")
            },
            **{
                f"confirmed_{role}_cases": pick(SOURCE_COUNTS)
                for role in ("student", "staff")
            },
            **{name: pick(SOURCE_COUNTS) for name in ("resident_cases", "cases_total")},
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def make_response_body():
        result = {
            "fields": [
                {
                    "id": pick(["_id", "school", "School"]),
                    "type": pick(["int", "text", None]),
                }
                for _ in range(3)
            ],
            "total": rng.randrange(12),
            "records": [make_source_record() for _ in range(rng.randrange(9))],
        }
        result.pop(pick([*result, *[""] * 9]), None)
        body = json.dumps(
            {"success": pick([True] * 8 + [False, "true", 1]), "result": result}
        )
        return pick([body] * 10 + [body[:-1], body + "}", "<html>", "", None])

    def make_resource():
        file_format = pick(["CSV", "csv", "CSV ", "Json", "GeoJSON", "", None])
        resource_id = maybe_null(f"r{rng.randrange(99)}")
        return maybe_null(
            {"id": resource_id, "format": file_format, "name": maybe_null("n")}
        )

    def make_unit_report(record_id):
        return {
            "record_id": record_id,
            "report_date": pick(
                [str(random_date("2025-10-25", 64))] * 20
                + ["n/a", "2025-11-31", "2025-11-1", None]
            ),
            "phu_id": pick(UNITS),
            "phu_name": pick(UNIT_NAMES),
            "total_tests": pick(
                ["100"] * 8 + ["300", "0", "", " 100", "1234567890", None]
            ),
            "positive_tests": pick(
                ["0", "5", "17", "17", "17", "29", "101", "<5", None]
            ),
            "staffed_beds": pick([100, 100, 100, 0, None]),
            "occupied_beds": pick([70, 85, 85, 100, 120, None]),
            "search_interest": maybe_null(rng.randrange(101)),
        }

    def make_ingestion_run():
        started_at = at("2025-11-01 23:00") + timedelta(hours=12 * rng.randrange(9))
        return {
            "run_id": f"run {rng.randrange(40)}",
            "started_at": maybe_null(started_at),
            "completed_at": maybe_null(
                started_at + timedelta(seconds=pick([0.25, 15000]))
            ),
            "dataset_name": pick(["outbreaks", "OUTBREAKS"]),
            "records_inserted": maybe_null(rng.randrange(9)),
            "status": pick(["SUCCESS", "FAILED", "PARTIAL"]),
            "error_message": pick(["two\nlines", "x" * 4001, None]),
        }

    def make_school_case():
        raw = json.dumps(make_source_record())
        return {
            "reported_date": maybe_null(
                pick([random_date("2021-12-20", 20), day("1970-01-01")])
            ),
            "school_board": pick(UNIT_NAMES),
            "school_name": pick(LOCATIONS),
            "municipality": pick(CITIES),
            "school_type": pick(SCHOOL_TYPES),
            "confirmed_cases": pick([None, -4, 0, 1, 7]),
            "raw_json": pick(
                [raw] * 6 + [raw[:-1], raw + "]", "[{}]", "null", "", None]
            ),
        }

    def make_outbreak():
        return {
            "outbreak_id": maybe_null(f"OB-{rng.randrange(30)}"),
            "date_outbreak_began": maybe_null(random_date("2021-03-01", 9)),
            "date_outbreak_declared_over": maybe_null(random_date("2021-03-01", 30)),
            "outbreak_status": pick(["Active", "Resolved", None]),
            "institution_type": pick(SCHOOL_TYPES),
            "total_cases": pick([None, -1, 4]),
            "phu_id": pick(UNITS),
            "phu_name": pick(UNIT_NAMES),
        }

    def make_age_group_count():
        return {
            "reported_date": maybe_null(random_date("2025-12-01", 20)),
            "age_group": pick(["0-4", "<20", "Under 20", "under 20", "65+", None]),
            "gender": pick(["Female", "Male", None]),
            "case_count": pick([None, -1, 2, 9]),
            "phu_id": pick(UNITS),
            "phu_name": pick(UNIT_NAMES),
        }

    reports = [make_unit_report(i) for i in range(500)]
    return {
        "hospitals": [
            (
                "corvale",
                "Corvale Hospital",
                "North Health",
                "coded",
                "Corvale",
                "",
                "9001",
            ),
            (
                "aldermoss",
                "Aldermoss Hospital",
                "North Health",
                "coded",
                "Corvale",
                None,
                "10001",
            ),
            ("st._ann's", "St. Ann's", "South Health", "prose", None, None, None),
            (
                "silent",
                "Silent Hospital",
                "South Health",
                "prose",
                "Île-Verte",
                None,
                "9001",
            ),
        ],
        "wastewater_feed": [
            (
                i - 50,
                "weekly.csv",
                pick([at("2025-12-31"), at("2026-01-14")]),
                make_feed_line(),
            )
            for i in range(700)
        ],
        "catalogue_packages": [
            {
                "name": f"{pick(['school', 'outbreak', 'flu'])}-{i}",
                "title": pick(["CASES", "Influenza", "réspiratory", "out", "", None]),
                "notes": pick(["for children", "break", "Respiratory", None]),
                "resources": maybe_null(
                    [make_resource() for _ in range(rng.randrange(6))]
                ),
            }
            for i in range(80)
        ],
        "catalogue_pages": [
            {
                "page_id": i,
                "dataset": pick(["school_cases", "outbreaks"] * 4 + ["other"]),
                "resource_id": f"r{rng.randrange(12)}",
                "page_offset": pick([0, 10, 100]),
                "fetched_at": at("2025-12-28"),
                "body": make_response_body(),
            }
            for i in range(160)
        ],
        "unit_metrics": reports + reports[::7],
        "ed_wait_times": make_rows(1200, make_wait_time),
        "wastewater_surveillance": make_rows(2000, make_measurement),
        "school_cases": make_rows(400, make_school_case),
        "outbreaks": make_rows(120, make_outbreak),
        "cases_by_age": make_rows(400, make_age_group_count),
        "ingestion_log": make_rows(120, make_ingestion_run),
    }
