"""DuckDB reference SQL that gives the expected results of the wastewater queries in tests."""

from fluvane.sources.sql import (
    FEED_CTES,
    HAS_KEY,
    deduplicate_by,
    rounded,
    week_start_sql,
)

KEY = "epi_year, epi_week, virus_code, location"

STG_WASTEWATER = """
SELECT id, epi_year, epi_week, week_start, virus_code, virus_name, location, site, city, province,
       viral_load_avg, viral_load_min, viral_load_max, population_coverage, ingested_at
FROM wastewater_surveillance
WHERE province = 'Lakemark' AND epi_year >= 2024
"""

FCT_WASTEWATER_WEEKLY = """
SELECT epi_year, epi_week, week_start, virus_code, virus_name, location, site, city, province,
       viral_load_avg, viral_load_min, viral_load_max, population_coverage, ingested_at
FROM wastewater_surveillance
WHERE province = 'Lakemark'
"""

CURRENT_WEEK_SUMMARY = f"""
WITH season AS (
    SELECT * FROM wastewater_surveillance WHERE province = 'Lakemark' AND epi_year = 2025
)
SELECT epi_year, epi_week, virus_name, count(DISTINCT location) AS sites_reporting,
       {rounded("avg(viral_load_avg)", 2)} AS avg_viral_load,
       {rounded("max(viral_load_avg)", 2)} AS max_viral_load,
       {rounded("min(viral_load_avg)", 2)} AS min_viral_load,
       CASE WHEN avg_viral_load >= 50 THEN 'Very High' WHEN avg_viral_load >= 30 THEN 'High'
            WHEN avg_viral_load >= 15 THEN 'Moderate' ELSE 'Low' END AS load_band
FROM season
WHERE epi_week = (SELECT max(epi_week) FROM season)
GROUP BY epi_year, epi_week, virus_name
"""


def build_trends_sql(relation: str, condition: str = "true", counts: str = "") -> str:
    """Build SQL for the configured province's recent week-over-week trends and `sites_reporting`."""
    return f"""
SELECT * EXCLUDE (mean, previous), {rounded("mean", 2)} AS avg_viral_load,
       {rounded("previous", 2)} AS prev_week_avg,
       {rounded("100 * (mean - previous) / nullif(previous, 0)", 1)} AS week_over_week_pct
FROM (
    SELECT epi_year, epi_week, virus_name, {counts} count(DISTINCT location) AS sites_reporting,
           avg(viral_load_avg) AS mean,
           lag(mean) OVER (PARTITION BY virus_name ORDER BY epi_year, epi_week NULLS LAST)
               AS previous
    FROM {relation}
    WHERE province = 'Lakemark' AND epi_year >= 2024 AND {condition}
    GROUP BY epi_year, epi_week, virus_name
)"""


VIRAL_TRENDS = f"SELECT * EXCLUDE (sites_reporting) FROM ({build_trends_sql('wastewater_surveillance')})"

SITE_TRENDS = f"""
SELECT *, {rounded("100 * (viral_load_avg - prev_week_load) / nullif(prev_week_load, 0)", 1)}
          AS week_over_week_pct_change
FROM (
    SELECT id, epi_year, epi_week, week_start, virus_name, location, city, viral_load_avg,
           viral_load_min, viral_load_max, lag(viral_load_avg) OVER series AS prev_week_load
    FROM wastewater_surveillance
    WHERE province = 'Lakemark'
    WINDOW series AS (
        PARTITION BY location, virus_name ORDER BY epi_year NULLS LAST, epi_week NULLS LAST, id
    )
)
"""

SEASON_SUMMARY = f"""
SELECT epi_week, virus_name, count(DISTINCT location) AS sites_reporting,
       {rounded("avg(viral_load_avg)", 2)} AS avg_viral_load,
       {rounded("max(viral_load_avg)", 2)} AS max_viral_load,
       coalesce(string_agg(DISTINCT location, ', ' ORDER BY location), '') AS locations
FROM wastewater_surveillance
WHERE province = 'Lakemark' AND epi_year = 2025 AND epi_week >= 35
GROUP BY epi_week, virus_name
"""

SEASON_SITES = """
SELECT epi_week, virus_name, location, count(viral_load_avg) AS loads,
       sum(viral_load_avg) AS total_load, max(viral_load_avg) AS max_load
FROM wastewater_surveillance
WHERE province = 'Lakemark' AND epi_year = 2025 AND epi_week >= 35 AND location IS NOT NULL
GROUP BY ALL
"""


def _avg_load_sql(virus: str) -> str:
    return rounded(f"avg(viral_load_avg) FILTER (virus_name = '{virus}')", 2)


TREND_CHART_PIVOT = f"""
SELECT epi_year, epi_week, 'Week ' || epi_week AS week_label, {_avg_load_sql("COVID-19")} AS covid_19,
       {_avg_load_sql("Influenza A")} AS influenza_a, {_avg_load_sql("Influenza B")} AS influenza_b,
       {_avg_load_sql("RSV")} AS rsv
FROM wastewater_surveillance
WHERE province = 'Lakemark' AND epi_year = 2025 AND epi_week >= 48
GROUP BY epi_year, epi_week
ORDER BY epi_week
"""

_CURRENT_MEASUREMENTS = f"(SELECT * FROM wastewater_surveillance {deduplicate_by(KEY)})"

CITY_WEIGHTED_LOAD = f"""
SELECT province, city, epi_year, epi_week, virus_code, count(*) AS sites,
       sum(population_coverage) AS population,
       sum(viral_load_avg * population_coverage) / population AS weighted_load
FROM {_CURRENT_MEASUREMENTS}
WHERE {HAS_KEY} AND province IS NOT NULL AND city IS NOT NULL AND viral_load_avg IS NOT NULL
  AND population_coverage > 0
GROUP BY province, city, epi_year, epi_week, virus_code
"""

LOAD_VS_35_DAY_BASELINE = f"""
WITH kept AS (
    SELECT * FROM wastewater_surveillance
    WHERE location IS NOT NULL AND virus_code IS NOT NULL AND week_start IS NOT NULL
    {deduplicate_by("location, virus_code, week_start")}
)
SELECT k.location, k.virus_code, k.week_start, k.viral_load_avg,
       avg(earlier.viral_load_avg) AS baseline, count(earlier.viral_load_avg) AS baseline_weeks,
       k.viral_load_avg / nullif(baseline, 0) AS ratio,
       k.viral_load_avg::DECIMAL(28, 9) * baseline_weeks
           > sum(earlier.viral_load_avg::DECIMAL(28, 9)) AS above_baseline
FROM kept k
LEFT JOIN kept earlier ON earlier.location = k.location AND earlier.virus_code = k.virus_code
                      AND k.week_start - earlier.week_start BETWEEN 1 AND 35
GROUP BY k.location, k.virus_code, k.week_start, k.viral_load_avg
"""

LOAD_VS_PAST_SEASONS = f"""
WITH weekly AS (
    SELECT city, virus_code, epi_year, epi_week, avg(viral_load_avg) AS avg_viral_load
    FROM {_CURRENT_MEASUREMENTS}
    WHERE city IS NOT NULL AND virus_code IS NOT NULL AND viral_load_avg IS NOT NULL
      AND epi_year BETWEEN 2020 AND 2030 AND epi_week BETWEEN 1 AND 53
    GROUP BY ALL
)
SELECT w.*, count(past.epi_year) AS past_years, avg(past.avg_viral_load) AS historical_norm,
       w.avg_viral_load / nullif(historical_norm, 0) AS ratio_to_norm
FROM weekly w
LEFT JOIN weekly past ON past.city = w.city AND past.virus_code = w.virus_code
                     AND past.epi_week = w.epi_week AND past.epi_year < w.epi_year
GROUP BY w.city, w.virus_code, w.epi_year, w.epi_week, w.avg_viral_load
"""

WASTEWATER_COMPLETENESS = f"""
WITH taken AS (
    SELECT location, virus_code, {week_start_sql("week_start")} AS week
    FROM wastewater_surveillance
    WHERE location IS NOT NULL AND virus_code IS NOT NULL AND week_start IS NOT NULL
      AND viral_load_avg IS NOT NULL
)
SELECT location, virus_code, min(week) AS first_week, count(DISTINCT week) AS weeks_present,
       (max(last_week) - first_week) // 7 + 1 AS weeks_expected,
       weeks_present / weeks_expected AS completeness, completeness >= 0.95 AS meets_target
FROM (SELECT *, max(week) OVER () AS last_week FROM taken)
GROUP BY location, virus_code
"""

WASTEWATER_SITE_COVERAGE = f"""
WITH reported AS (
    SELECT DISTINCT province, location, {week_start_sql("week_start")} AS week_start, true AS has_row
    FROM wastewater_surveillance
    WHERE province IS NOT NULL AND location IS NOT NULL AND week_start IS NOT NULL
      AND viral_load_avg IS NOT NULL
),
open_weeks AS (
    SELECT province, location,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM reported
    GROUP BY province, location
)
SELECT province, week_start, count(*) AS sites_open, count(has_row) AS sites_reporting,
       sites_reporting / sites_open AS coverage
FROM open_weeks LEFT JOIN reported USING (province, location, week_start)
GROUP BY province, week_start
"""


def build_download_sql(agg_func: str) -> str:
    return f"""(
    SELECT * FROM measurements
    WHERE fetched_at = (SELECT {agg_func}(fetched_at) FROM wastewater_feed) AND {HAS_KEY}
    {deduplicate_by(KEY, "line_id DESC")}
)"""


WASTEWATER_FEED_CHANGES = f"""
WITH {FEED_CTES}
SELECT {KEY},
       CASE WHEN a.line_id IS NULL THEN 'insert' WHEN b.line_id IS NULL THEN 'delete'
            WHEN a.viral_load_avg IS DISTINCT FROM b.viral_load_avg THEN 'update' END AS change,
       a.viral_load_avg AS old_load, b.viral_load_avg AS new_load
FROM {build_download_sql("min")} a FULL JOIN {build_download_sql("max")} b USING ({KEY})
WHERE change IS NOT NULL
"""

# Expected rows of the initial load, without `id` and `raw_json`, whose exact values are unspecified.
FIRST_DOWNLOAD_ROWS = f"""
WITH {FEED_CTES}
SELECT line_id, strftime(fetched_at, 'wastewater_%Y%m%d_%H%M%S') AS source_file,
       * EXCLUDE (line_id, fetched_at)
FROM measurements
WHERE fetched_at = (SELECT min(fetched_at) FROM wastewater_feed)
"""

# Expected rows of a header-based load when every file has the standard header.
ALL_DOWNLOAD_ROWS = f"WITH {FEED_CTES} SELECT * EXCLUDE (fetched_at) FROM measurements"

INGEST_WASTEWATER_INCREMENTAL = f"""
WITH {FEED_CTES}
SELECT * EXCLUDE (fetched_at)
FROM measurements m
WHERE fetched_at = (SELECT max(fetched_at) FROM wastewater_feed)
  AND province = 'Lakemark' AND epi_year IS NOT NULL AND epi_week IS NOT NULL
  AND NOT EXISTS (
      FROM wastewater_surveillance s
      WHERE s.epi_week IS NOT NULL
        AND (s.epi_year > m.epi_year OR s.epi_year = m.epi_year AND s.epi_week >= m.epi_week)
  )
"""

UPSERT_WASTEWATER_REVISIONS = f"""
WITH {FEED_CTES},
paired AS (
    SELECT {KEY},
           CASE WHEN s.id IS NOT NULL
                THEN [s.viral_load_avg, s.viral_load_min, s.viral_load_max] END AS stored_loads,
           CASE WHEN d.line_id IS NOT NULL
                THEN [d.viral_load_avg, d.viral_load_min, d.viral_load_max] END AS new_loads,
           coalesce(new_loads, stored_loads) AS loads
    FROM (FROM {_CURRENT_MEASUREMENTS} WHERE {HAS_KEY}) s FULL JOIN {build_download_sql("max")} d USING ({KEY})
)
SELECT {KEY}, loads[1] AS viral_load_avg, loads[2] AS viral_load_min, loads[3] AS viral_load_max,
       CASE WHEN stored_loads IS NULL THEN 'inserted' WHEN new_loads IS NULL THEN 'kept'
            WHEN stored_loads IS DISTINCT FROM new_loads THEN 'updated'
            ELSE 'unchanged' END AS action
FROM paired
"""

REFRESH_WEEKLY_MART_INCREMENTAL = f"""
SELECT epi_year, epi_week, virus_code, count(*) AS sites_reporting,
       avg(viral_load_avg) AS avg_viral_load, max(viral_load_avg) AS max_viral_load,
       bool_or(ingested_at >= TIMESTAMP '2025-12-01') AS refreshed
FROM (FROM wastewater_surveillance WHERE province = 'Lakemark' AND {HAS_KEY} {deduplicate_by(KEY)})
GROUP BY epi_year, epi_week, virus_code
"""

# CTEs for three raw table commits: deduplicate (`cleaned`), upsert (`merged`), append (`appended`).
THREE_COMMITS = f"""{FEED_CTES},
cleaned AS {_CURRENT_MEASUREMENTS},
revisions AS (
    SELECT d.*, s.id AS stored_id, s.viral_load_avg AS old_load
    FROM {build_download_sql("min")} d LEFT JOIN cleaned s USING ({KEY})
    WHERE s.id IS NULL OR [s.viral_load_avg, s.viral_load_min, s.viral_load_max]
        IS DISTINCT FROM [d.viral_load_avg, d.viral_load_min, d.viral_load_max]
),
merged AS (
    FROM cleaned ANTI JOIN revisions ON id = stored_id
    UNION ALL BY NAME
    FROM revisions
),
appended AS (
    FROM measurements m
    WHERE fetched_at = (SELECT max(fetched_at) FROM wastewater_feed)
      AND province = 'Lakemark' AND epi_year IS NOT NULL AND epi_week IS NOT NULL
      AND NOT EXISTS (
          FROM merged s
          WHERE s.epi_week IS NOT NULL
            AND (s.epi_year > m.epi_year OR s.epi_year = m.epi_year AND s.epi_week >= m.epi_week)
      )
)"""
