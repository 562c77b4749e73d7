"""DuckDB reference SQL used to test the case report queries."""

from fluvane.sources.sql import RESPONSE_CTES, count, deduplicate_by, parse_source_date

_IS_SCHOOL = """regexp_matches(
    institution_type, '(?i)school|elementary|secondary|daycare|child care|childcare|education')"""
_IS_HOME_UNIT = "coalesce(phu_id = '9001' OR phu_name ILIKE '%Wrenmoor Region%', false)"

FCT_SCHOOL_CASES = """
SELECT reported_date, school_board, school_name, school_id, municipality, confirmed_cases,
       cumulative_cases, ingested_at
FROM school_cases
"""

SCHOOL_INFECTION_TRENDS = """
WITH daily AS (
    SELECT reported_date, municipality, count(DISTINCT school_name) AS schools_with_cases,
           sum(confirmed_cases)::BIGINT AS daily_cases
    FROM school_cases
    WHERE reported_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(daily_cases) OVER last_seven AS cases_7d_avg,
       (sum(daily_cases) OVER last_seven)::BIGINT AS cases_7d_total
FROM daily
WINDOW last_seven AS (PARTITION BY municipality ORDER BY reported_date ROWS 6 PRECEDING)
"""

SCHOOL_CASES_BY_BOARD = """
SELECT school_board, count(DISTINCT school_name) AS total_schools,
       sum(confirmed_cases)::BIGINT AS total_cases, max(reported_date) AS latest_report_date,
       min(reported_date) AS earliest_report_date
FROM school_cases
WHERE school_board IS NOT NULL
GROUP BY ALL
ORDER BY total_cases DESC NULLS LAST, school_board
"""

SCHOOL_WEEKLY_SUMMARY = """
SELECT reported_date - (isodow(reported_date) - 1)::INT AS week_start,
       count(DISTINCT school_name) AS schools_affected,
       count(DISTINCT school_board) AS boards_affected,
       count(DISTINCT municipality) AS municipalities_affected,
       sum(confirmed_cases)::BIGINT AS total_cases, avg(confirmed_cases) AS avg_cases_per_report
FROM school_cases
WHERE reported_date IS NOT NULL
GROUP BY ALL
ORDER BY week_start DESC
"""

TOP_MUNICIPALITIES = """
SELECT *, (200 * total_cases + schools_affected) // nullif(2 * schools_affected, 0) / 100
          AS avg_cases_per_school
FROM (
    SELECT municipality, count(DISTINCT school_name) AS schools_affected,
           sum(confirmed_cases)::BIGINT AS total_cases
    FROM school_cases
    GROUP BY ALL
)
WHERE municipality IS NOT NULL AND total_cases > 0
ORDER BY total_cases DESC, municipality
LIMIT 50
"""

EDUCATION_OUTBREAKS = """
SELECT id, outbreak_id, institution_name, institution_city, institution_type, date_outbreak_began,
       date_outbreak_declared_over, outbreak_status, total_cases, phu_name
FROM outbreaks
WHERE contains(institution_type, 'Education')
ORDER BY date_outbreak_began DESC NULLS LAST, id
"""

OUTBREAK_SUMMARY = """
SELECT institution_type, outbreak_status, count(*) AS outbreak_count,
       sum(total_cases)::BIGINT AS total_cases
FROM outbreaks
GROUP BY ALL
ORDER BY outbreak_count DESC, institution_type NULLS FIRST, outbreak_status NULLS FIRST
"""


def _json_field(name: str) -> str:
    return f"(record ->> '{name}')"


def _json_field_with_fallback(name: str, fallback: str) -> str:
    return f"coalesce(nullif({_json_field(name)}, ''), {_json_field(fallback)})"


REPROCESS_SCHOOL_RAW_JSON = f"""
SELECT id, coalesce(json_type(record) = 'OBJECT', false) AS readable,
       CASE WHEN readable THEN {count(_json_field("confirmed_student_cases"))} END AS student_cases,
       CASE WHEN readable THEN {count(_json_field("confirmed_staff_cases"))} END AS staff_cases,
       confirmed_cases,
       CASE WHEN readable THEN confirmed_cases IS DISTINCT FROM student_cases + staff_cases END
           AS differs
FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS record FROM school_cases)
"""

INGEST_SCHOOL_CASES = f"""
WITH {RESPONSE_CTES}
SELECT page_id, position, {parse_source_date(_json_field("reported_date"))} AS reported_date,
       {parse_source_date(_json_field("collected_date"))} AS collected_date,
       {_json_field("school_board")} AS school_board, {_json_field("school")} AS school_name,
       {_json_field("school_id")} AS school_id, {_json_field("municipality")} AS municipality,
       {_json_field("school_type")} AS school_type,
       {count(_json_field("confirmed_student_cases"))} + {count(_json_field("confirmed_staff_cases"))}
           AS confirmed_cases,
       {count(_json_field("total_confirmed_cases"))} AS cumulative_cases
FROM records
WHERE dataset = 'school_cases'
"""

INGEST_OUTBREAKS = f"""
WITH {RESPONSE_CTES}
SELECT page_id, position, {_json_field_with_fallback("outbreak_id", "_id")} AS outbreak_id,
       {parse_source_date(_json_field("date_outbreak_began"))} AS date_outbreak_began,
       {parse_source_date(_json_field("date_outbreak_declared_over"))} AS date_outbreak_declared_over,
       if(date_outbreak_declared_over IS NULL, 'Active', 'Resolved') AS outbreak_status,
       {_json_field_with_fallback("outbreak_setting", "institution_name")} AS institution_name,
       {_json_field("institution_address")} AS institution_address,
       {_json_field("institution_city")} AS institution_city,
       {_json_field_with_fallback("outbreak_group", "institution_type")} AS institution_type,
       {_json_field_with_fallback("outbreak_type", "causative_agent")} AS outbreak_type,
       {count(_json_field("resident_cases"))} AS resident_cases,
       {count(_json_field("staff_cases"))} AS staff_cases,
       coalesce(nullif({count(_json_field("cases_total"))}, 0), resident_cases + staff_cases)
           AS total_cases,
       {_json_field_with_fallback("phu_num", "phu_id")} AS phu_id, {_json_field_with_fallback("phu_name", "reporting_phu")} AS phu_name
FROM records
WHERE dataset = 'outbreaks' AND {_IS_SCHOOL}
"""

STAGE_SCHOOL_CASES = """
SELECT id AS raw_id, reported_date, school_board, school_name, school_id, municipality, school_type,
       coalesce(confirmed_cases, 0) AS confirmed_cases,
       coalesce(cumulative_cases, 0) AS cumulative_cases,
       (school_type ILIKE '%elementary%') IS TRUE AS is_elementary,
       (school_type ILIKE '%secondary%') IS TRUE AS is_secondary,
       regexp_matches(school_type, '(?i)child care|childcare|daycare') IS TRUE AS is_childcare
FROM school_cases
WHERE reported_date IS NOT NULL AND school_name IS NOT NULL
"""

STAGE_SCHOOL_OUTBREAKS = f"""
SELECT id AS raw_id, outbreak_id, date_outbreak_began, date_outbreak_declared_over, outbreak_status,
       coalesce(date_outbreak_declared_over, DATE '2025-12-28') - date_outbreak_began
           AS duration_days,
       institution_name, institution_city, institution_type,
       coalesce(total_cases, 0) AS total_cases, phu_id, phu_name, {_IS_HOME_UNIT} AS is_home_region
FROM outbreaks
WHERE outbreak_id IS NOT NULL AND date_outbreak_began IS NOT NULL AND {_IS_SCHOOL}
"""

STAGE_PEDIATRIC_CASES = f"""
WITH kept AS (
    SELECT * FROM cases_by_age
    WHERE reported_date IS NOT NULL AND phu_id IS NOT NULL
      AND age_group IN ('0-4', '5-11', '12-19', '<20', 'Under 20')
    {deduplicate_by("reported_date, age_group, gender, phu_id")}
),
daily AS (
    SELECT reported_date, age_group, phu_id, sum(coalesce(case_count, 0))::BIGINT AS daily_cases,
           bool_or({_IS_HOME_UNIT}) AS is_home_region
    FROM kept
    GROUP BY ALL
)
SELECT d.reported_date, d.age_group, d.phu_id, d.daily_cases,
       sum(past.daily_cases)::BIGINT AS cumulative_cases, d.is_home_region,
       sum(past.daily_cases) FILTER (d.reported_date - past.reported_date < 7) / 7 AS cases_7d_avg,
       (sum(past.daily_cases) FILTER (d.reported_date - past.reported_date < 7))::BIGINT
           AS cases_7d_total
FROM daily d
JOIN daily past ON past.age_group = d.age_group AND past.phu_id = d.phu_id
               AND past.reported_date <= d.reported_date
GROUP BY ALL
"""
