"""DuckDB reference queries for the final output of the streaming jobs, over views named after the source tables.

The tests run each job on shuffled batches with a restart, then compare its output with its reference query.
"""

from gatelag.plans.sql import FLIGHTS_CTE, MERGED_CTE, WEATHER_CTE
from gatelag.schemas import WEATHER_FLAGS
from gatelag.sources.sql import PAGES_CTE

STREAM_REPORT_PAGES = f"""
WITH {PAGES_CTE},
current_pages AS (
    SELECT airport, report_date, file_path, count(*) OVER (PARTITION BY airport, report_date) AS n_pages
    FROM judged_pages WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY airport, report_date ORDER BY saved_at DESC, file_path DESC) = 1
)
SELECT current_pages.*, count(row_no) AS n_rows, coalesce(sum(scheduled_departures), 0)::BIGINT AS total_departures,
       coalesce(sum(scheduled_arrivals), 0)::BIGINT AS total_arrivals
FROM current_pages LEFT JOIN page_hours USING (file_path) GROUP BY ALL"""

STREAM_DAILY_DELAYS = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, sched_dep::DATE AS dep_day, count(*) AS n_flights,
       100 * avg(dep_del15) AS dep_rate, 100 * avg(arr_del15) AS arr_rate
FROM departures GROUP BY ALL"""

STREAM_LATEST_WEATHER = f"""
WITH {WEATHER_CTE}
SELECT ds_airport, count(*) OVER (PARTITION BY ds_airport) AS n_reports, src_seq, obs_time, visibility, wind_speed,
       ({" + ".join(WEATHER_FLAGS)} > 0)::INTEGER AS adverse_weather
FROM decoded WHERE obs_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ds_airport ORDER BY obs_time DESC, src_seq DESC) = 1"""

STREAM_REPEATED_FLIGHT_KEYS = """
SELECT min(src_seq) AS first_seq, max(src_seq) AS last_seq, count(*) AS n_rows,
       flight_date, airline, flight_number, origin, dest,
       CASE WHEN NOT isnan(crs_dep_time) THEN crs_dep_time END AS crs_dep_time
FROM flights GROUP BY ALL HAVING n_rows > 1"""

STREAM_DEPARTURE_CONGESTION = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, src_seq, sched_dep, lookup_hour, total_traffic, apt_avg_taxi_out_delay, apt_age_minutes
FROM analysis"""

STREAM_DEPARTURE_WEATHER = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, src_seq, sched_dep, obs_seq, obs_time, obs_age_minutes
FROM merged LEFT JOIN weather_matches USING (src_seq)"""
