"""DuckDB reference SQL used to test the health unit report queries."""

from fluvane.sources.sql import week_start_sql, unit_days

# `alert_days` CTE: each reported day's moving average and whether it exceeds the surge threshold.
ALERT_DAYS = f"""{unit_days()},
alert_days AS (
    SELECT phu_id, report_date,
           avg(rate) OVER (PARTITION BY phu_id ORDER BY report_date ROWS 6 PRECEDING)
               AS moving_avg_7d,
           coalesce(moving_avg_7d::DECIMAL(38, 9) > 17, false) AS on_alert
    FROM unit_days
)"""

_WAITS_WITH_LOCATION = """
placed_waits AS (
    SELECT h.phu_id, h.city, scraped_at, wait_total_minutes AS wait
    FROM ed_wait_times JOIN hospitals h USING (hospital_code)
    WHERE wait_total_minutes BETWEEN 0 AND 720
)"""

INGEST_REGION_METRICS = """
SELECT DISTINCT * FROM unit_metrics
WHERE concat_ws(' ', *COLUMNS(*)) ILIKE '%Wrenmoor%'
"""

POSITIVITY_TRENDS = f"""
WITH {unit_days("phu_name")}
SELECT phu_name, report_date, tests AS test_volume, positives AS case_count,
       rate AS positivity_rate,
       avg(rate) OVER (PARTITION BY phu_name ORDER BY report_date ROWS 6 PRECEDING)
           AS moving_avg_7d,
       contains(phu_name, 'Wrenmoor') AS is_home_region
FROM unit_days
"""

POSITIVITY_ACTIVITY_TIERS = f"""
WITH {unit_days()},
weekly AS (
    SELECT phu_id, {week_start_sql("report_date")} AS week_start, sum(tests)::BIGINT AS tests,
           sum(positives)::BIGINT AS positives
    FROM unit_days
    WHERE tests > 0 AND positives IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * positives / tests AS positivity,
       CASE WHEN positivity = 0 THEN 'No Activity' WHEN positivity < 8 THEN 'Low'
            WHEN positivity <= 17 THEN 'Moderate' WHEN positivity < 25 THEN 'High'
            ELSE 'Very High' END AS tier
FROM weekly
"""

POSITIVITY_ALERT_EPISODES = f"""
WITH {ALERT_DAYS}
SELECT phu_id, min(report_date) AS started_on, max(report_date) AS ended_on, count(*) AS alert_days,
       max(moving_avg_7d) AS peak_avg, ended_on = max(last_reported) AS ongoing
FROM (
    SELECT *, max(report_date) OVER (PARTITION BY phu_id) AS last_reported,
           sum((NOT on_alert)::INT) OVER (PARTITION BY phu_id ORDER BY report_date) AS calm_days
    FROM alert_days
)
WHERE on_alert
GROUP BY phu_id, calm_days
"""

BED_OCCUPANCY_GAP = f"""
WITH {unit_days()}
SELECT phu_id, date_trunc('month', report_date)::DATE AS month_start, count(*) AS days,
       100 * sum(occupied_beds) / sum(staffed_beds) AS occupancy_pct,
       greatest(ceil((20 * sum(occupied_beds) - 17 * sum(staffed_beds)) / (17 * days)), 0)::BIGINT
           AS extra_beds,
       extra_beds > 0 AS over_target
FROM unit_days
WHERE staffed_beds > 0 AND occupied_beds IS NOT NULL
GROUP BY phu_id, month_start
"""

REGIONAL_PRESSURE_BOARD = f"""
WITH {unit_days()}, {_WAITS_WITH_LOCATION},
reported AS (
    SELECT phu_id, {week_start_sql("report_date")} AS week_start,
           100 * sum(positives) FILTER (rate IS NOT NULL) / sum(tests) FILTER (rate IS NOT NULL)
               AS positivity,
           100 * sum(occupied_beds) FILTER (staffed_beds > 0)
               / sum(staffed_beds) FILTER (staffed_beds > 0 AND occupied_beds IS NOT NULL)
               AS occupancy_pct
    FROM unit_days
    GROUP BY ALL
),
waits AS (
    SELECT phu_id, {week_start_sql("scraped_at")} AS week_start, avg(wait) AS avg_wait,
           avg((wait > 240)::INT) AS critical_share
    FROM placed_waits
    GROUP BY ALL
),
loads AS (
    SELECT phu_id, {week_start_sql("w.week_start")} AS week_start, avg(viral_load_avg) AS flu_load
    FROM wastewater_surveillance w JOIN (SELECT DISTINCT phu_id, city FROM hospitals) USING (city)
    WHERE virus_code = 'fluA'
    GROUP BY ALL
)
SELECT *, coalesce(positivity > 17 AND occupancy_pct > 85, false) AS surge_trigger
FROM reported LEFT JOIN waits USING (phu_id, week_start) LEFT JOIN loads USING (phu_id, week_start)
"""

WASTEWATER_ED_LEAD_LAG = f"""
WITH {_WAITS_WITH_LOCATION},
waits AS (
    SELECT city, {week_start_sql("scraped_at")} AS week, avg(wait) AS y FROM placed_waits GROUP BY ALL
),
loads AS (
    SELECT city, {week_start_sql("week_start")} AS week, avg(viral_load_avg) AS x
    FROM wastewater_surveillance
    WHERE virus_code = 'fluA' AND viral_load_avg IS NOT NULL
    GROUP BY ALL
),
lags AS (
    SELECT city, ((waits.week - loads.week) // 7)::INT AS lag_weeks, count(*) AS pairs,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM loads JOIN waits USING (city)
    WHERE waits.week - loads.week BETWEEN 0 AND 28
    GROUP BY city, lag_weeks
    HAVING pairs >= 4
)
SELECT *, correlation IS NOT NULL
          AND row_number() OVER (PARTITION BY city ORDER BY correlation DESC, lag_weeks) = 1
          AS is_best
FROM lags
"""

POSITIVITY_ED_REGRESSION = f"""
WITH {unit_days()}, {_WAITS_WITH_LOCATION},
waits AS (SELECT phu_id, scraped_at::DATE AS day, avg(wait) AS y FROM placed_waits GROUP BY ALL)
SELECT u.phu_id, count(*) AS pairs,
       CASE WHEN min(rate) < max(rate) THEN regr_slope(y, rate) END AS slope,
       CASE WHEN min(rate) < max(rate) THEN regr_intercept(y, rate) END AS intercept,
       CASE WHEN min(rate) < max(rate) AND min(y) < max(y) THEN regr_r2(y, rate) END AS r_squared
FROM unit_days u JOIN waits w ON w.phu_id = u.phu_id AND w.day = u.report_date + 3
WHERE rate IS NOT NULL
GROUP BY u.phu_id
HAVING pairs >= 7
"""
