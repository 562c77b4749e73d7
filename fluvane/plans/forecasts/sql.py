"""DuckDB reference SQL used to test the forecast queries that need no trained model."""

from fluvane.sources.sql import unit_days

ED_DEMAND_FEATURES = f"""
WITH {unit_days()},
signals AS (
    SELECT city, week_start AS signal_week, avg(viral_load_avg) AS flu_load
    FROM wastewater_surveillance
    WHERE virus_code = 'fluA' AND viral_load_avg IS NOT NULL AND week_start IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT id, hospital_code, scraped_at, wait_total_minutes, h.city, h.phu_id
    FROM ed_wait_times LEFT JOIN hospitals h USING (hospital_code)
)
SELECT p.*, signal_week, flu_load, u.report_date AS interest_date, search_interest
FROM placed p
ASOF LEFT JOIN signals s ON s.city = p.city AND scraped_at::DATE - 7 >= signal_week
ASOF LEFT JOIN (FROM unit_days WHERE search_interest IS NOT NULL) u
    ON u.phu_id = p.phu_id AND scraped_at::DATE > u.report_date
"""

FORECAST_ED_SEASONAL_NAIVE = """
WITH latest AS (
    SELECT hospital_code, hour(scraped_at) // 3 AS slot, scraped_at::DATE AS based_on,
           avg(wait_total_minutes) AS forecast_minutes
    FROM ed_wait_times
    WHERE scraped_at < TIMESTAMP '2025-12-28' AND hospital_code IS NOT NULL
      AND wait_total_minutes BETWEEN 0 AND 720
    GROUP BY hospital_code, slot, based_on
    QUALIFY based_on = max(based_on) OVER (PARTITION BY hospital_code, slot)
),
steps AS (
    SELECT hospital_code, unnest(range(1, 49))::INT AS step FROM latest GROUP BY hospital_code
)
SELECT s.hospital_code, step, TIMESTAMP '2025-12-28' + to_hours(step - 1) AS forecast_at, based_on,
       forecast_minutes
FROM steps s
LEFT JOIN latest l ON l.hospital_code = s.hospital_code AND l.slot = (step - 1) % 24 // 3
"""
