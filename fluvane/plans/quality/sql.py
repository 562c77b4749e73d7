"""DuckDB reference SQL used to test the data quality queries."""

from fluvane.plans.emergency.sql import ED_CURRENT
from fluvane.sources.sql import SEVERITY

_LISTED_HOSPITAL_CODES = "SELECT hospital_code FROM hospitals"
_VIRUSES = "'COVID-19', 'Influenza A', 'Influenza B', 'RSV'"
_WASTEWATER = "wastewater_surveillance"
_READINGS = "ed_wait_times"


def _test_result_sql(
    table: str, column: str, test: str, failures_sql: str, severity: str = "error"
) -> str:
    """Build SQL for one test result. `failures_sql` selects each failure's row count as `copies`."""
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test,
           '{severity}' AS severity, count(*) AS failures,
           coalesce(sum(copies), 0)::BIGINT AS failing_rows,
           (SELECT count(*) FROM {table}) AS rows_tested,
           if(failures = 0, 'pass', severity) AS status
    FROM ({failures_sql})"""


def _not_null_sql(table: str, *columns: str) -> str:
    return " UNION ALL ".join(
        _test_result_sql(
            table,
            column,
            "not_null",
            f"SELECT 1 AS copies FROM {table} WHERE {column} IS NULL",
        )
        for column in columns
    )


def _unique_id_sql(table: str) -> str:
    duplicates_sql = (
        f"SELECT count(id) AS copies FROM {table} GROUP BY id HAVING copies > 1"
    )
    return _test_result_sql(table, "id", "unique", duplicates_sql)


def _accepted_values_sql(table: str, column: str, accepted_values: str) -> str:
    invalid_rows_sql = f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({accepted_values})"
    failures_sql = f"SELECT count(*) AS copies {invalid_rows_sql} GROUP BY {column}"
    return _test_result_sql(table, column, "accepted_values", failures_sql)


def _accepted_range_sql(
    column: str, min_value: int, max_value: int, severity: str = "error"
) -> str:
    out_of_range_sql = f"SELECT 1 AS copies FROM staging WHERE {column} NOT BETWEEN {min_value} AND {max_value}"
    return _test_result_sql(
        "staging", column, "accepted_range", out_of_range_sql, severity
    )


def _recency_sql(column: str, cutoff: str, severity: str = "error") -> str:
    stale_sql = f"SELECT 1 AS copies WHERE NOT EXISTS (FROM staging WHERE {column} >= '{cutoff}')"
    return _test_result_sql("staging", column, "recency", stale_sql, severity)


_RAW_TESTS = f"""
FROM (
    {_not_null_sql(_WASTEWATER, "id", "epi_year", "epi_week", "virus_code", "viral_load_avg")}
    UNION ALL {_not_null_sql(_READINGS, "id", "hospital_code", "wait_total_minutes")}
    UNION ALL {_not_null_sql("school_cases", "id", "reported_date")}
    UNION ALL {_not_null_sql("outbreaks", "id")}
    UNION ALL {_unique_id_sql(_WASTEWATER)}
    UNION ALL {_unique_id_sql(_READINGS)}
    UNION ALL {_unique_id_sql("school_cases")}
    UNION ALL {_unique_id_sql("outbreaks")}
    UNION ALL {_accepted_values_sql(_WASTEWATER, "epi_year", "2020, 2021, 2022, 2023, 2024, 2025")}
    UNION ALL {_accepted_values_sql(_WASTEWATER, "virus_code", "'covN2', 'fluA', 'fluB', 'rsv'")}
    UNION ALL {_accepted_values_sql(_READINGS, "hospital_code", _LISTED_HOSPITAL_CODES)}
)
"""

CHECK_RAW_SOURCES = f"SELECT * EXCLUDE (severity, rows_tested) {_RAW_TESTS}"

CHECK_STAGING_WASTEWATER = f"""
WITH staging AS (FROM wastewater_surveillance WHERE province = 'Lakemark' AND epi_year >= 2024)
SELECT * EXCLUDE (table_name, failing_rows) FROM (
    {_not_null_sql("staging", "id", "epi_year", "epi_week", "virus_name", "viral_load_avg", "location")}
    UNION ALL {_unique_id_sql("staging")}
    UNION ALL {_accepted_range_sql("epi_year", 2020, 2030)}
    UNION ALL {_accepted_range_sql("epi_week", 1, 53)}
    UNION ALL {_accepted_range_sql("viral_load_avg", 0, 1000, "warn")}
    UNION ALL {_accepted_values_sql("staging", "virus_name", _VIRUSES)}
    UNION ALL {_recency_sql("week_start", "2025-12-14", "warn")}
)
"""

CHECK_STAGING_ED = f"""
WITH staging AS (SELECT *, {SEVERITY} AS wait_severity FROM ed_wait_times)
SELECT * EXCLUDE (table_name, failing_rows) FROM (
    {_not_null_sql("staging", "id", "hospital_code", "hospital_name")}
    UNION ALL {_not_null_sql("staging", "wait_total_minutes", "wait_severity")}
    UNION ALL {_unique_id_sql("staging")}
    UNION ALL {_accepted_values_sql("staging", "hospital_code", _LISTED_HOSPITAL_CODES)}
    UNION ALL {_accepted_values_sql("staging", "wait_severity", "'Low', 'Moderate', 'High', 'Critical'")}
    UNION ALL {_accepted_range_sql("wait_total_minutes", 0, 720, "warn")}
    UNION ALL {_recency_sql("scraped_at", "2025-12-27 18:00:00")}
)
"""

RUN_ALL_DATA_TESTS = f"""
WITH ed_current AS ({ED_CURRENT}),
results AS (
    SELECT 'raw' AS layer, * {_RAW_TESTS}
    UNION ALL BY NAME
    SELECT 'staging' AS layer, 'stg_wastewater' AS table_name, * FROM ({CHECK_STAGING_WASTEWATER})
    UNION ALL BY NAME
    SELECT 'staging' AS layer, 'stg_ed_wait_times' AS table_name, * FROM ({CHECK_STAGING_ED})
    UNION ALL BY NAME
    SELECT 'mart' AS layer, *
    FROM ({_accepted_values_sql("ed_current", "wait_severity", "'Low', 'Moderate', 'High', 'Critical'")})
)
SELECT layer, table_name AS model, column_name, test, severity, failures, rows_tested, status,
       bool_and(status <> 'error') OVER () AS run_passed
FROM results
"""


def _failing_rows_sql(table: str, test: str, **conditions: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test, id
        FROM {table} WHERE {column} {condition}"""
        for column, condition in conditions.items()
    )


def _common_failing_rows_sql(
    table: str, required_cols: str, date_col: str, cutoff: str
) -> str:
    duplicate_condition = f"IN (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)"
    stale_condition = (
        f"= (SELECT max({date_col}) FROM {table}) AND {date_col} < '{cutoff}'"
    )
    return f"""
    {_failing_rows_sql(table, "not_null", **dict.fromkeys(required_cols.split(), "IS NULL"))}
    UNION ALL {_failing_rows_sql(table, "unique", id=duplicate_condition)}
    UNION ALL {_failing_rows_sql(table, "recency", **{date_col: stale_condition})}"""


_FAILING_ROWS = (
    _common_failing_rows_sql(
        "staging_wastewater",
        "id epi_year epi_week virus_name viral_load_avg location",
        "week_start",
        "2025-12-14",
    ),
    _failing_rows_sql(
        "staging_wastewater",
        "accepted_range",
        epi_year="NOT BETWEEN 2020 AND 2030",
        epi_week="NOT BETWEEN 1 AND 53",
        viral_load_avg="NOT BETWEEN 0 AND 1000",
    ),
    _failing_rows_sql(
        "staging_wastewater", "accepted_values", virus_name=f"NOT IN ({_VIRUSES})"
    ),
    _common_failing_rows_sql(
        "staging_ed_wait_times",
        "id hospital_code hospital_name wait_total_minutes",
        "scraped_at",
        "2025-12-27 18:00:00",
    ),
    _failing_rows_sql(
        "staging_ed_wait_times",
        "accepted_range",
        wait_total_minutes="NOT BETWEEN 0 AND 720",
    ),
    _failing_rows_sql(
        "staging_ed_wait_times",
        "accepted_values",
        hospital_code=f"IS NOT NULL AND hospital_code NOT IN ({_LISTED_HOSPITAL_CODES})",
    ),
)

STAGING_FAILING_ROWS = f"""
WITH staging_wastewater AS (
    FROM wastewater_surveillance WHERE province = 'Lakemark' AND epi_year >= 2024
),
staging_ed_wait_times AS (FROM ed_wait_times)
{" UNION ALL ".join(_FAILING_ROWS)}
"""


def _column_lengths_sql(table: str, **max_lengths: int) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {max_length} AS width,
               max(length({column}))::INT AS longest,
               count(*) FILTER (length({column}) > {max_length}) AS too_long
        FROM {table}""" for column, max_length in max_lengths.items())


CHECK_COLUMN_LENGTHS = f"""
{_column_lengths_sql(_READINGS, source_updated=100, hospital_code=50, hospital_name=200, region=100)}
UNION ALL {_column_lengths_sql(_WASTEWATER, location=200, site=200, city=200)}
UNION ALL {_column_lengths_sql("school_cases", school_board=500, school_name=500, municipality=200)}
UNION ALL {_column_lengths_sql("ingestion_log", error_message=4000, api_url=2000)}
"""

FRESHNESS_SLA_BREACHES = """
WITH sources AS (
    SELECT 'wastewater' AS dataset, location AS source,
           (max(week_start) + 7)::TIMESTAMP AS latest_at, 168 AS limit_hours
    FROM wastewater_surveillance
    WHERE location IS NOT NULL
    GROUP BY location
    UNION ALL
    SELECT 'ed', hospital_code, max(scraped_at), 6
    FROM hospitals LEFT JOIN ed_wait_times USING (hospital_code)
    GROUP BY hospital_code
)
SELECT dataset, source, latest_at, epoch(TIMESTAMP '2025-12-28' - latest_at) / 3600 AS lag_hours,
       limit_hours, lag_hours IS NULL OR lag_hours > limit_hours AS breached
FROM sources
"""

QUARANTINE_RULE_FAILURES = f"""
WITH breaches AS (
    SELECT '{_WASTEWATER}' AS table_name, id,
           unnest([CASE WHEN province <> 'Lakemark' THEN 'province' END,
                   CASE WHEN viral_load_avg < 0 THEN 'load' END,
                   CASE WHEN epi_week NOT BETWEEN 1 AND 53 THEN 'week' END,
                   CASE WHEN viral_load_avg IS NULL OR epi_week IS NULL THEN 'missing' END]) AS rule
    FROM wastewater_surveillance
    UNION ALL
    SELECT '{_READINGS}', id,
           unnest([CASE WHEN wait_total_minutes > 720 THEN 'wait' END,
                   CASE WHEN hospital_code IS NOT NULL AND hospital_code NOT IN ({_LISTED_HOSPITAL_CODES})
                        THEN 'hospital' END,
                   CASE WHEN wait_total_minutes IS NULL OR hospital_code IS NULL
                        THEN 'missing' END])
    FROM ed_wait_times
)
SELECT table_name, id, list(rule ORDER BY rule) AS broken_rules
FROM breaches
WHERE rule IS NOT NULL
GROUP BY table_name, id
"""
