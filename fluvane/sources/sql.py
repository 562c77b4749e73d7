"""DuckDB SQL fragments for the reference queries that define expected results.

The library never runs this SQL. The tests run it over the same tables and compare the results.
"""

# `measurements`: the feed's well-formed data lines, parsed into typed columns.
FEED_CTES = r"""
split_lines AS (
    SELECT line_id, fetched_at,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM wastewater_feed
),
numeric_lines AS (
    SELECT *, [CASE WHEN isfinite(try_cast(x AS DOUBLE)) THEN x::DOUBLE END FOR x IN f] AS number,
           [try_cast(regexp_extract(x, '^\s*[+-]?\d+\s*$') AS INT) FOR x IN f] AS whole
    FROM split_lines
    WHERE len(f) = 14 AND f[6] IS DISTINCT FROM 'EpiYear'
),
measurements AS (
    SELECT line_id, fetched_at, f[1] AS location, f[2] AS site, f[3] AS city, f[4] AS province,
           f[5] AS country, whole[6] AS epi_year, whole[7] AS epi_week,
           CASE WHEN epi_year IS NOT NULL AND epi_week IS NOT NULL
                 AND regexp_full_match(f[8], '\d{4}-\d\d-\d\d')
                THEN try_cast(f[8] AS DATE) END AS week_start,
           f[9] AS virus_code,
           CASE f[9] WHEN 'covN2' THEN 'COVID-19' WHEN 'fluA' THEN 'Influenza A'
                     WHEN 'fluB' THEN 'Influenza B' WHEN 'rsv' THEN 'RSV'
                     ELSE f[9] END AS virus_name,
           number[10] AS viral_load_avg, number[11] AS viral_load_min, number[12] AS viral_load_max,
           number[13] AS population_coverage
    FROM numeric_lines
)"""

# `replies`: the latest valid response per page. `records`: their records, as JSON.
RESPONSE_CTES = """
checked_replies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply,
           coalesce((reply -> 'success')::VARCHAR = 'true', false) AS usable
    FROM catalogue_pages
),
replies AS (
    SELECT *, json_extract(reply, '$.result.records[*]') AS items,
           json_extract(reply, '$.result.fields[*]') AS fields
    FROM checked_replies
    WHERE usable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY dataset, resource_id, page_offset)
),
records AS (
    SELECT dataset, resource_id, page_offset, page_id, fields, unnest(items) AS record,
           (generate_subscripts(items, 1) - 1)::INT AS position
    FROM replies
)"""

HAS_KEY = """epi_year IS NOT NULL AND epi_week IS NOT NULL
    AND virus_code IS NOT NULL AND location IS NOT NULL"""

SEVERITY = """CASE WHEN wait_total_minutes <= 60 THEN 'Low'
    WHEN wait_total_minutes <= 120 THEN 'Moderate'
    WHEN wait_total_minutes <= 240 THEN 'High' ELSE 'Critical' END"""


def unit_days(unit_col: str = "phu_id") -> str:
    """Build the `unit_days` CTE: the latest report per unit and day, with typed columns."""
    return rf"""
unit_days AS (
    SELECT phu_id, phu_name, try_cast(report_date AS DATE) AS report_date,
           try_cast(regexp_extract(total_tests, '^\d{{1,9}}$') AS INT) AS tests,
           try_cast(regexp_extract(positive_tests, '^\d{{1,9}}$') AS INT) AS positives,
           100 * positives::DOUBLE / nullif(tests, 0) AS rate,
           staffed_beds, occupied_beds, search_interest
    FROM unit_metrics m
    WHERE {unit_col} IS NOT NULL AND regexp_full_match(m.report_date, '\d{{4}}-\d\d-\d\d')
      AND try_cast(m.report_date AS DATE) IS NOT NULL
    {deduplicate_by(f"{unit_col}, m.report_date", "record_id DESC")}
)"""


def deduplicate_by(key: str, order_by: str = "ingested_at DESC, id DESC") -> str:
    """Build a QUALIFY clause that keeps one row per key, by default the most recently ingested."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def rounded(expr: str, decimals: int) -> str:
    """Build SQL that rounds a double to `decimals` places, rounding half away from zero."""
    return f"round(({expr})::DECIMAL(38, 9), {decimals})::DOUBLE"


def week_start_sql(date_expr: str) -> str:
    """Build SQL for the Sunday on or before a date or timestamp."""
    return f"({date_expr}::DATE - dayofweek({date_expr})::INT)"


def number(expr: str) -> str:
    """Build SQL that casts a string to a double, or NULL if it is not a finite number."""
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN ({expr})::DOUBLE END"


def count(expr: str) -> str:
    """Build SQL that truncates a numeric string toward zero, defaulting to 0 for invalid input."""
    return f"coalesce(trunc({number(expr)})::BIGINT, 0)"


def parse_epoch_date(expr: str) -> str:
    """Build SQL that parses an epoch string as a date, inferring the unit from its magnitude."""
    epoch = number(expr)
    divisor = (
        f"CASE WHEN {epoch} > 1e15 THEN 1e9 WHEN {epoch} > 1e12 THEN 1e3 ELSE 1 END"
    )
    days = f"floor({epoch} / {divisor} / 86400)"
    return f"CASE WHEN {days} BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + {days}::INT END"


def parse_formatted_date(expr: str, *formats: str) -> str:
    """Build SQL that parses a string's date prefix using the first matching format."""
    return f"try_strptime(left({expr}, 10), {list(formats)})::DATE"


def parse_source_date(expr: str) -> str:
    """Build SQL that parses a date in any of the catalogue's formats."""
    formatted_date = parse_formatted_date(expr, "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y")
    return f"coalesce({parse_epoch_date(expr)}, {formatted_date})"
