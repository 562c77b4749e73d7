"""Data test suites for the raw tables, staging models and marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fluvane.functions.bands import WAIT_SEVERITIES
from fluvane.operators.checks import (
    ERROR,
    PASS,
    WARN,
    AcceptedRange,
    AcceptedValues,
    Check,
    ReferentialIntegrity,
    NotNull,
    Recency,
    Unique,
    failing_ids,
    run_checks,
    get_worst_status,
)
from fluvane.operators.shapes import get_schema_ddl, union_by_name, create_summary_df
from fluvane.plans.emergency import marts as emergency
from fluvane.plans.wastewater import marts as wastewater
from fluvane.schemas import (
    MAX_PLAUSIBLE_WAIT_MINUTES,
    PLAUSIBLE_WEEKS,
    PLAUSIBLE_YEARS,
    VIRUS_NAMES,
)
from fluvane.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

TESTED_TABLES = (
    "wastewater_surveillance",
    "ed_wait_times",
    "school_cases",
    "outbreaks",
)

_ID_CHECKS = (Unique("id"), NotNull("id"))


@dataclass(frozen=True)
class Suite:
    """A table or model together with its tests."""

    name: str
    rows: DataFrame
    checks: Sequence[Check]

    def results(self) -> DataFrame:
        return run_checks(self.rows, self.checks).select(
            lit(self.name).alias("table_name"), "*"
        )

    def failing_rows(self, column: str, test: str) -> DataFrame:
        """Return the rows that fail `test` on `column`."""
        checks_by_key = {(check.column, check.test): check for check in self.checks}
        return checks_by_key[column, test].failing_rows(self.rows)

    def failing_ids(self) -> DataFrame:
        """Return one row per test and failing row `id`."""
        return failing_ids(self.rows, self.checks).select(
            lit(self.name).alias("table_name"), "*"
        )


@dataclass(frozen=True)
class CheckReport:
    """Per-test results and their most severe status. Only errors fail a run."""

    results: DataFrame
    verdict: str

    @property
    def passed(self) -> bool:
        return self.verdict != ERROR


def run_suites(*suites: Suite) -> CheckReport:
    """Run the suites together and log the overall status. A failing test does not stop the rest."""
    results_df = union_by_name(suite.results() for suite in suites)
    result_rows = results_df.collect()
    overall_status = get_worst_status({row.status for row in result_rows})
    log_level = logging.INFO if overall_status == PASS else logging.WARNING
    log.log(
        log_level,
        "data tests of %s: %s",
        ", ".join(suite.name for suite in suites),
        overall_status,
    )
    return CheckReport(
        create_summary_df(
            results_df.sparkSession, result_rows, get_schema_ddl(results_df)
        ),
        overall_status,
    )


def raw_suites(
    tables: Mapping[str, DataFrame],
    hospitals_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> list[Suite]:
    """Build the test suites for the raw tables."""
    checks_by_table = {
        "wastewater_surveillance": (
            *map(NotNull, ("epi_year", "epi_week", "virus_code", "viral_load_avg")),
            AcceptedValues(
                "epi_year", range(PLAUSIBLE_YEARS[0], settings.today.year + 1)
            ),
            AcceptedValues("virus_code", tuple(VIRUS_NAMES)),
        ),
        "ed_wait_times": (
            *map(NotNull, ("hospital_code", "wait_total_minutes")),
            ReferentialIntegrity("hospital_code", hospitals_df),
        ),
        "school_cases": (NotNull("reported_date"),),
        "outbreaks": (),
    }
    return [
        Suite(name, tables[name], (*_ID_CHECKS, *checks_by_table[name]))
        for name in TESTED_TABLES
    ]


def wastewater_suite(raw_df: DataFrame, settings: Settings = DEFAULTS) -> Suite:
    """Build the test suite for the staged wastewater measurements used to compute trends."""
    two_weeks_ago = datetime.combine(settings.today - timedelta(days=14), time.min)
    checks = (
        *_ID_CHECKS,
        *map(
            NotNull,
            ("epi_year", "epi_week", "virus_name", "viral_load_avg", "location"),
        ),
        AcceptedRange("epi_year", *PLAUSIBLE_YEARS),
        AcceptedRange("epi_week", *PLAUSIBLE_WEEKS),
        AcceptedRange("viral_load_avg", 0, 1000, severity=WARN),
        AcceptedValues("virus_name", tuple(VIRUS_NAMES.values())),
        Recency("week_start", two_weeks_ago, severity=WARN),
    )
    return Suite("staging_wastewater", wastewater.staging(raw_df, settings), checks)


def readings_suite(
    raw_df: DataFrame, hospitals_df: DataFrame, settings: Settings = DEFAULTS
) -> Suite:
    """Build the test suite for the staged wait time readings shown on the dashboard."""
    required_cols = (
        "hospital_code",
        "hospital_name",
        "wait_total_minutes",
        "wait_severity",
    )
    checks = (
        *_ID_CHECKS,
        *map(NotNull, required_cols),
        ReferentialIntegrity("hospital_code", hospitals_df),
        AcceptedValues("wait_severity", WAIT_SEVERITIES),
        AcceptedRange(
            "wait_total_minutes", 0, MAX_PLAUSIBLE_WAIT_MINUTES, severity=WARN
        ),
        Recency("scraped_at", settings.now - timedelta(hours=6)),
    )
    return Suite("staging_ed_wait_times", emergency.staging(raw_df), checks)


def current_waits_suite(mart_df: DataFrame) -> Suite:
    """Build the test suite for the current wait times mart."""
    return Suite(
        "ed_current", mart_df, [AcceptedValues("wait_severity", WAIT_SEVERITIES)]
    )
