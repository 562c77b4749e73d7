"""DuckDB reference SQL for testing the results of the streaming queries after they catch up."""

from fluvane.plans.units.sql import ALERT_DAYS
from fluvane.plans.wastewater.sql import KEY, THREE_COMMITS, build_trends_sql
from fluvane.sources.sql import FEED_CTES, HAS_KEY, SEVERITY, deduplicate_by

STREAM_WASTEWATER_INGEST = f"""
WITH {FEED_CTES}
SELECT {KEY}, virus_name, week_start, viral_load_avg, fetched_at
FROM measurements
WHERE province = 'Lakemark' AND {HAS_KEY}
{deduplicate_by(KEY, "fetched_at DESC, line_id DESC")}
"""

STREAM_WASTEWATER_FACT = f"""
SELECT {KEY}, virus_name, week_start, viral_load_avg, ingested_at,
       min(ingested_at) OVER (PARTITION BY {KEY}) AS first_ingested_at,
       count(*) OVER (PARTITION BY {KEY}) AS versions
FROM wastewater_surveillance
WHERE province = 'Lakemark' AND {HAS_KEY}
{deduplicate_by(KEY)}
"""

STREAM_VIRAL_TRENDS = f"""
SELECT * EXCLUDE (sites_reporting)
FROM ({build_trends_sql("wastewater_surveillance", "epi_week IS NOT NULL AND virus_name IS NOT NULL")})
"""

STREAM_MARTS_FOLLOW_CHANGES = f"""
WITH {THREE_COMMITS}
{build_trends_sql("(FROM merged UNION ALL BY NAME FROM appended)", counts="count(*) AS fact_rows,")}
"""

# Exact baseline for the stream's approximate distinct count of sites.
EXACT_SITES_REPORTING = """
SELECT province, epi_year, epi_week, virus_code, count(*) AS measurements,
       count(DISTINCT location) AS sites_reporting
FROM wastewater_surveillance
WHERE province IS NOT NULL AND epi_year IS NOT NULL AND epi_week IS NOT NULL
  AND virus_code IS NOT NULL
GROUP BY ALL
"""

STREAM_ED_SEVERITY = f"""
SELECT hospital_code, scraped_at, id, hospital_name, wait_total_minutes, {SEVERITY} AS wait_severity
FROM ed_wait_times
WHERE hospital_code IS NOT NULL
{deduplicate_by("hospital_code, scraped_at")}
"""

STREAM_ED_HISTORY_24H = f"""
SELECT DISTINCT hospital_name, scraped_at, wait_total_minutes, {SEVERITY} AS wait_severity
FROM ed_wait_times
WHERE hospital_name IS NOT NULL
  AND scraped_at >= (SELECT max(scraped_at) FROM ed_wait_times) - INTERVAL 24 HOUR
"""

STREAM_ED_CURRENT = f"""
SELECT hospital_code, hospital_name, scraped_at, wait_total_minutes, {SEVERITY} AS wait_severity,
       count(*) OVER (PARTITION BY hospital_code) AS readings_seen
FROM ed_wait_times
WHERE hospital_code IS NOT NULL AND wait_total_minutes IS NOT NULL
{deduplicate_by("hospital_code", "scraped_at DESC, ingested_at DESC, id DESC")}
"""

STREAM_ED_OUTAGES = """
WITH gaps AS (
    SELECT hospital_code, scraped_at AS silent_from,
           lead(scraped_at) OVER (PARTITION BY hospital_code ORDER BY scraped_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(scraped_at) OVER ())) - epoch_us(scraped_at) AS micros
    FROM (SELECT DISTINCT hospital_code, scraped_at FROM ed_wait_times)
    WHERE hospital_code IS NOT NULL
)
SELECT hospital_code, silent_from, resumed_at, micros // 60000000 AS silent_minutes
FROM gaps
WHERE micros > 6 * 3600e6
"""

STREAM_FRESHNESS_MONITOR = """
SELECT dataset, ingested_at::DATE AS load_date, count(*) AS records,
       count(*) FILTER (ingested_at > due_at) AS late_records, max(data_date) AS latest_data_date,
       max(ingested_at) AS latest_ingestion
FROM (
    SELECT 'WASTEWATER_SURVEILLANCE' AS dataset, ingested_at, week_start AS data_date,
           week_start + INTERVAL 14 DAY AS due_at
    FROM wastewater_surveillance
    UNION ALL
    SELECT 'ED_WAIT_TIMES', ingested_at, scraped_at::DATE, scraped_at + INTERVAL 6 HOUR
    FROM ed_wait_times
)
GROUP BY ALL
"""

STREAM_POSITIVITY_ALERTS = f"""
WITH {ALERT_DAYS}
SELECT phu_id, report_date, moving_avg_7d
FROM alert_days
QUALIFY on_alert AND NOT lag(on_alert, 1, false) OVER (PARTITION BY phu_id ORDER BY report_date)
"""
