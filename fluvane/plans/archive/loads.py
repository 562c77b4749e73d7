"""One-time loads of the school case and outbreak archives from catalogue responses.

Archives are immutable, so a load is skipped if its table already has rows. This is safe because
the write is atomic: an interrupted load leaves the table empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_add, when

from fluvane.functions.dates import source_date
from fluvane.functions.documents import parse_json, to_json_object
from fluvane.functions.numbers import whole_count
from fluvane.functions.text import contains_any, first_non_empty
from fluvane.plans.loading import (
    LoadReport,
    append_raw,
    observe_row_count,
    write_rejects,
)
from fluvane.settings import DEFAULTS, Settings
from fluvane.sources import replies
from fluvane.sources.warehouse import Warehouse

# Institution type keywords that identify a school or daycare.
CHILDCARE_KEYWORDS = ("daycare", "child care", "childcare")
SCHOOL_KEYWORDS = (
    "school",
    "elementary",
    "secondary",
    *CHILDCARE_KEYWORDS,
    "education",
)

# Maps each outbreak column to its source field and the fallback field used in older exports.
_OUTBREAK_FIELDS = {
    "outbreak_id": ("outbreak_id", "_id"),
    "institution_name": ("outbreak_setting", "institution_name"),
    "institution_type": ("outbreak_group", "institution_type"),
    "outbreak_type": ("outbreak_type", "causative_agent"),
    "phu_id": ("phu_num", "phu_id"),
    "phu_name": ("phu_name", "reporting_phu"),
}


def is_school_or_daycare(institution_type: Column) -> Column:
    """Return whether the institution type contains a school or daycare keyword; false for null."""
    return contains_any(institution_type, SCHOOL_KEYWORDS)


def school_cases(records: DataFrame) -> DataFrame:
    """Map catalogue records to the columns of the raw school cases table."""
    record = col("record")
    students = record["confirmed_student_cases"]
    staff = record["confirmed_staff_cases"]
    passthrough_fields = ("school_board", "school_id", "municipality", "school_type")
    return records.withColumns(
        {
            **{name: record[name] for name in passthrough_fields},
            "reported_date": source_date(record["reported_date"]),
            "collected_date": source_date(record["collected_date"]),
            "school_name": record["school"],
            "confirmed_cases": try_add(whole_count(students), whole_count(staff)),
            "cumulative_cases": whole_count(record["total_confirmed_cases"]),
        }
    )


def outbreaks(records: DataFrame) -> DataFrame:
    """Map catalogue records with current or legacy field names to the raw outbreak columns."""
    record = col("record")
    reported_total = whole_count(record["cases_total"])
    is_resolved = col("date_outbreak_declared_over").isNotNull()
    return records.withColumns(
        {
            **{
                column: first_non_empty(record[field], record[fallback])
                for column, (field, fallback) in _OUTBREAK_FIELDS.items()
            },
            "institution_address": record["institution_address"],
            "institution_city": record["institution_city"],
            "date_outbreak_began": source_date(record["date_outbreak_began"]),
            "date_outbreak_declared_over": source_date(
                record["date_outbreak_declared_over"]
            ),
            "resident_cases": whole_count(record["resident_cases"]),
            "staff_cases": whole_count(record["staff_cases"]),
        }
    ).withColumns(
        {
            "outbreak_status": when(is_resolved, "Resolved").otherwise("Active"),
            "total_cases": when(reported_total != 0, reported_total).otherwise(
                try_add("resident_cases", "staff_cases")
            ),
        }
    )


def load_school_cases(
    warehouse: Warehouse, pages: DataFrame, settings: Settings = DEFAULTS
) -> LoadReport:
    """Load the school case records unless they are already loaded."""
    return _load_new_records(warehouse, "school_cases", pages, school_cases, settings)


def load_outbreaks(
    warehouse: Warehouse,
    pages: DataFrame,
    settings: Settings = DEFAULTS,
    schools_only: bool = True,
) -> LoadReport:
    """Load outbreaks (schools and daycares only by default) unless they are already loaded."""

    def transform_outbreaks(records: DataFrame) -> DataFrame:
        df = outbreaks(records)
        return (
            df.filter(is_school_or_daycare(col("institution_type")))
            if schools_only
            else df
        )

    return _load_new_records(
        warehouse, "outbreaks", pages, transform_outbreaks, settings
    )


def recount_school_cases(cases: DataFrame) -> DataFrame:
    """Recompute student and staff cases from `raw_json` and compare them with the stored total."""
    record = col("record")
    is_parsed = record.isNotNull()
    students = when(is_parsed, whole_count(record["confirmed_student_cases"]))
    staff = when(is_parsed, whole_count(record["confirmed_staff_cases"]))
    totals_match = col("confirmed_cases").eqNullSafe(
        try_add("student_cases", "staff_cases")
    )
    schema = "struct<confirmed_student_cases:string,confirmed_staff_cases:string>"
    return (
        cases.withColumn("record", parse_json(col("raw_json"), schema))
        .select(
            "id",
            is_parsed.alias("readable"),
            students.alias("student_cases"),
            staff.alias("staff_cases"),
            "confirmed_cases",
        )
        .withColumn("differs", when(col("readable"), ~totals_match))
    )


def _load_new_records(
    warehouse: Warehouse,
    dataset: str,
    pages: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> LoadReport:
    table = warehouse.raw(dataset)
    if table.has_rows():
        return LoadReport.skipped(dataset)
    pages = pages.filter(col("dataset") == dataset)
    invalid_responses = replies.get_invalid_responses(pages)
    rejected_count = write_rejects(
        warehouse, f"{dataset}_replies", invalid_responses, "page_id"
    )
    records, get_fetched_count = observe_row_count(
        replies.explode_records(replies.get_latest_valid_responses(pages))
    )
    lineage = {
        "source_file": lit(f"catalogue_{dataset}_{settings.now:%Y%m%d}"),
        "raw_json": to_json_object(col("record")),
    }
    inserted_count = append_raw(
        table, transform(records).withColumns(lineage), settings.now
    )
    return LoadReport(
        dataset,
        records_fetched=get_fetched_count(),
        records_inserted=inserted_count,
        records_rejected=rejected_count,
    )
