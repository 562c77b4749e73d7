"""DuckDB reference SQL used to test the queries on stored ED wait time readings."""

from fluvane.sources.sql import SEVERITY, deduplicate_by

STG_ED_WAIT_TIMES = f"""
SELECT * EXCLUDE (source_file, raw_json), {SEVERITY} AS wait_severity FROM ed_wait_times
"""

ED_WAIT_HISTORY = f"""
SELECT id, scraped_at, source_updated, hospital_name, region, wait_hours, wait_minutes,
       wait_total_minutes, {SEVERITY} AS wait_severity
FROM ed_wait_times
"""

ED_CURRENT = f"""
SELECT id, hospital_name, wait_hours, wait_minutes, wait_total_minutes, source_updated, scraped_at,
       {SEVERITY} AS wait_severity
FROM ed_wait_times
WHERE scraped_at = (SELECT max(scraped_at) FROM ed_wait_times)
ORDER BY wait_total_minutes DESC NULLS LAST, id
"""

ED_LATEST_PER_HOSPITAL = f"""
SELECT hospital_code, hospital_name, network, scraped_at, wait_total_minutes,
       {SEVERITY} AS wait_severity,
       floor(epoch(TIMESTAMP '2025-12-28' - scraped_at) / 60)::BIGINT AS age_minutes
FROM ed_wait_times
WHERE hospital_code IS NOT NULL
{deduplicate_by("hospital_code", "scraped_at DESC, ingested_at DESC, id DESC")}
"""

ED_HISTORY_SERIES = f"""
WITH recent AS (
    SELECT * FROM ed_wait_times
    WHERE hospital_name IS NOT NULL AND scraped_at >= TIMESTAMP '2025-12-27'
    {deduplicate_by("hospital_name, scraped_at", "id")}
),
series AS (
    SELECT hospital_name, max(wait_total_minutes) AS peak,
           list(struct_pack(scraped_at, wait_total_minutes) ORDER BY scraped_at) AS points
    FROM recent
    GROUP BY hospital_name
)
SELECT hospital_name,
       hospital_name.regexp_replace(' Hospital', '').regexp_replace('Corvale Memorial', 'CM')
           AS label,
       points,
       CASE WHEN peak >= 60 THEN format('{{}}h {{}}m', peak // 60, peak % 60) ELSE peak || 'm' END
           AS peak_label
FROM series
"""

ED_SCRAPE_UPTIME = """
WITH slots AS (
    SELECT DISTINCT hospital_code, time_bucket(INTERVAL 3 HOUR, scraped_at) AS slot
    FROM ed_wait_times
    WHERE wait_total_minutes IS NOT NULL AND scraped_at < TIMESTAMP '2025-12-28'
)
SELECT hospital_code, count(slot) AS slots_present,
       coalesce(date_diff('hour', min(slot), TIMESTAMP '2025-12-28') // 3, 0) AS slots_expected,
       slots_present / nullif(slots_expected, 0) AS uptime,
       coalesce(uptime >= 0.9, false) AS meets_target
FROM hospitals LEFT JOIN slots USING (hospital_code)
GROUP BY hospital_code
"""

MIGRATE_ED_MULTI_NETWORK = """
SELECT coalesce(e.network, 'Wrenmoor Healthcare') AS network,
       CASE WHEN e.city IS NOT NULL THEN e.city
            WHEN contains(hospital_name, 'Aldermoss') THEN 'Aldermoss'
            WHEN contains(hospital_name, 'Brindlemere') THEN 'Brindlemere'
            WHEN contains(hospital_name, 'Corvale') THEN 'Corvale' END AS city,
       CASE WHEN e.network IS NULL THEN 'Wrenmoor' END AS region_name,
       count(*) AS readings
FROM ed_wait_times e
GROUP BY 1, 2, 3
"""
