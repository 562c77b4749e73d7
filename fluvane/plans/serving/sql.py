"""DuckDB reference SQL defining the expected results of the serving queries in tests."""

from fluvane.plans.emergency.sql import ED_CURRENT
from fluvane.plans.wastewater import sql as wastewater
from fluvane.sources.sql import SEVERITY, deduplicate_by

_ED_STATUS = f"""
FROM ({ED_CURRENT}) WHERE hospital_name IS NOT NULL {deduplicate_by("hospital_name", "id DESC")}"""

SYNC_SERVING_TABLES = f"""
SELECT * FROM (
    SELECT 'current_week' AS table_name, virus_name AS item, epi_week, avg_viral_load AS value
    FROM ({wastewater.CURRENT_WEEK_SUMMARY})
    UNION ALL
    SELECT 'ed_current', hospital_name, NULL, wait_total_minutes FROM ({_ED_STATUS})
    UNION ALL
    SELECT 'viral_trends', virus_name, epi_week, week_over_week_pct
    FROM ({wastewater.VIRAL_TRENDS})
    WHERE epi_year = 2025 AND epi_week >= 48
    UNION ALL
    SELECT 'data_freshness', 'WASTEWATER_SURVEILLANCE', NULL, count(*) FROM wastewater_surveillance
    UNION ALL
    SELECT 'data_freshness', 'ED_WAIT_TIMES', NULL, count(*) FROM ed_wait_times
)
WHERE item IS NOT NULL
"""

SYNC_ED_HISTORY = f"""
SELECT hospital_name, scraped_at, wait_hours, wait_minutes, wait_total_minutes,
       {SEVERITY} AS wait_severity,
       CASE WHEN ingested_at <= TIMESTAMP '2025-12-27 12:00:00' THEN TIMESTAMP '2025-12-27 12:00:00'
            ELSE TIMESTAMP '2025-12-28' END AS synced_at
FROM ed_wait_times
WHERE hospital_name IS NOT NULL AND scraped_at >= TIMESTAMP '2025-12-27'
  AND ingested_at <= TIMESTAMP '2025-12-28'
{deduplicate_by("hospital_name, scraped_at", "synced_at, id")}
"""

EXPORT_ED_STATUS_JSON = f"""
SELECT hospital_name,
       to_json(struct_pack(
           hospital_name, wait_hours, wait_minutes, wait_total_minutes, source_updated,
           scraped_at := strftime(scraped_at, '%Y-%m-%dT%H:%M:%S'), wait_severity := wait_severity
       ))::VARCHAR AS payload
FROM ({_ED_STATUS})
"""

REFRESH_FEED_TO_DASHBOARD = f"""
WITH cleaned AS (
    FROM (
        FROM wastewater_surveillance
        UNION ALL BY NAME
        FROM ({wastewater.INGEST_WASTEWATER_INCREMENTAL})
    )
    {deduplicate_by(wastewater.KEY, "line_id DESC NULLS LAST, ingested_at DESC, id DESC")}
)
SELECT *, epi_year = 2025 AS served
FROM ({wastewater.build_trends_sql("cleaned")})
WHERE epi_week IS NOT NULL AND virus_name IS NOT NULL
  AND (epi_year > 2025 OR epi_year = 2025 AND epi_week >= 48)
"""

DASHBOARD_CARDS = f"""
WITH freshness AS (
    SELECT 'WASTEWATER_SURVEILLANCE' AS dataset, count(*) AS records, max(week_start) AS latest
    FROM wastewater_surveillance
    UNION ALL
    SELECT 'ED_WAIT_TIMES', count(*), max(scraped_at)::DATE FROM ed_wait_times
),
cards AS (
    SELECT 'current_week' AS section, virus_name AS title,
           printf('%.2f', avg_viral_load) AS value_label,
           load_band || ' | ' || sites_reporting || ' sites' AS status_label, load_band AS band,
           NULL AS wait
    FROM ({wastewater.CURRENT_WEEK_SUMMARY})
    WHERE virus_name IS NOT NULL
    UNION ALL
    SELECT 'ed_current', hospital_name, wait_hours || 'h ' || wait_minutes || 'm', wait_severity,
           wait_severity, wait_total_minutes
    FROM ({_ED_STATUS})
    UNION ALL
    SELECT 'data_freshness', dataset, format('{{:,}}', records), coalesce(latest::VARCHAR, 'N/A'),
           NULL, NULL
    FROM freshness
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY wait DESC NULLS LAST, title) AS position,
       title, value_label, status_label, 'status-' || replace(lower(band), ' ', '-') AS status_class
FROM cards
"""
