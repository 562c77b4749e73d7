"""DuckDB reference SQL used to test the warehouse-wide queries."""

from fluvane.plans.archive import sql as archive
from fluvane.plans.emergency import sql as emergency
from fluvane.plans.wastewater import sql as wastewater
from fluvane.sources.sql import deduplicate_by

STATUS_REPORT = f"""
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY value DESC NULLS LAST, name NULLS LAST)
           AS position,
       name, value, detail
FROM (
    SELECT 'respiratory' AS section, virus_name AS name, avg_viral_load AS value,
           sites_reporting || ' sites' AS detail
    FROM ({wastewater.CURRENT_WEEK_SUMMARY})
    UNION ALL
    SELECT 'ed', hospital_name, wait_total_minutes, wait_severity FROM ({emergency.ED_CURRENT})
)
"""


def _freshness_sql(table: str, category: str, date_col: str) -> str:
    return f"""
    SELECT upper('{table}') AS dataset, '{category}' AS category,
           max({date_col}::DATE) AS latest_data_date, max(ingested_at) AS latest_ingestion,
           count(*) AS total_records
    FROM {table}"""


DATA_FRESHNESS = f"""
{_freshness_sql("school_cases", "historical", "reported_date")}
UNION ALL {_freshness_sql("outbreaks", "historical", "date_outbreak_began")}
UNION ALL {_freshness_sql("wastewater_surveillance", "surveillance", "week_start")}
UNION ALL {_freshness_sql("ed_wait_times", "surveillance", "scraped_at")}
ORDER BY category, dataset
"""

INGESTION_RUN_HISTORY = """
SELECT id, run_id, dataset_name, started_at, completed_at, records_fetched, records_inserted,
       status, error_message
FROM ingestion_log
ORDER BY started_at DESC NULLS LAST, id
"""

INGESTION_RUN_HEALTH = f"""
SELECT dataset_name, date_trunc('week', started_at)::DATE AS week_start, count(*) AS runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       avg((status = 'SUCCESS')::INT) AS success_rate,
       sum(coalesce(records_inserted, 0))::BIGINT AS records_inserted,
       avg(epoch(completed_at - started_at)) AS avg_seconds,
       max(epoch(completed_at - started_at)) AS max_seconds,
       first(error_message ORDER BY started_at DESC, id DESC) FILTER (status = 'FAILED')
           AS last_error
FROM (FROM ingestion_log {deduplicate_by("run_id, dataset_name", "id DESC")})
WHERE started_at IS NOT NULL
GROUP BY ALL
"""


def _row_counts_sql(layer: str, **mart_queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS mart, '{layer}' AS layer, count(*) AS row_count FROM ({query})"
        for name, query in mart_queries.items()
    )


_SURVEILLANCE_ROW_COUNTS = _row_counts_sql(
    "surveillance",
    fct_wastewater_weekly=wastewater.FCT_WASTEWATER_WEEKLY,
    current_week_summary=wastewater.CURRENT_WEEK_SUMMARY,
    viral_trends=wastewater.VIRAL_TRENDS,
    site_trends=wastewater.SITE_TRENDS,
    season_summary=wastewater.SEASON_SUMMARY,
    ed_wait_history=emergency.ED_WAIT_HISTORY,
    ed_current=emergency.ED_CURRENT,
)
_HISTORICAL_ROW_COUNTS = _row_counts_sql(
    "historical",
    fct_school_cases=archive.FCT_SCHOOL_CASES,
    school_infection_trends=archive.SCHOOL_INFECTION_TRENDS,
    school_cases_by_board=archive.SCHOOL_CASES_BY_BOARD,
    school_weekly_summary=archive.SCHOOL_WEEKLY_SUMMARY,
    top_municipalities=archive.TOP_MUNICIPALITIES,
    education_outbreaks=archive.EDUCATION_OUTBREAKS,
    outbreak_summary=archive.OUTBREAK_SUMMARY,
)
_OPS_ROW_COUNTS = _row_counts_sql(
    "ops", data_freshness=DATA_FRESHNESS, ingestion_run_history=INGESTION_RUN_HISTORY
)

BUILD_ALL_MARTS = f"{_SURVEILLANCE_ROW_COUNTS} UNION ALL {_HISTORICAL_ROW_COUNTS} UNION ALL {_OPS_ROW_COUNTS}"


def _deduplicate_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, id, ingested_at,
           count(*) OVER (PARTITION BY {key}) - 1 AS copies_removed
    FROM {table}
    {deduplicate_by(key)}"""


DEDUPLICATE_RAW_TABLES = f"""
{_deduplicate_sql("wastewater_surveillance", wastewater.KEY)}
UNION ALL {_deduplicate_sql("school_cases", "school_name, reported_date")}
UNION ALL {_deduplicate_sql("outbreaks", "outbreak_id")}
"""

CAPTURE_RAW_CHANGES = f"""
WITH {wastewater.THREE_COMMITS}
SELECT 1 AS commit_no, 'delete' AS change, id AS stored_id, NULL::BIGINT AS line_id,
       {wastewater.KEY}, viral_load_avg AS old_load, NULL::DOUBLE AS new_load
FROM wastewater_surveillance ANTI JOIN cleaned USING (id)
UNION ALL
SELECT 2, if(stored_id IS NULL, 'insert', 'update'), stored_id, line_id, {wastewater.KEY}, old_load,
       viral_load_avg
FROM revisions
UNION ALL
SELECT 3, 'insert', NULL, line_id, {wastewater.KEY}, NULL, viral_load_avg FROM appended
"""
