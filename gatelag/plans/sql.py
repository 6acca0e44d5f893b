"""Reference DuckDB SQL for the pipeline stages and their audits, run over views named after the source tables.

The tests compare each job's output with its reference query. The queries use whole-group windows and
a native as-of join, so they also verify that the jobs' block-partitioned implementations give the
same results. Names ending in `_CTE` are shared common table expressions.
"""

from gatelag.plans.merged_csv import SOURCE_TIMES, STAGE_FILES
from gatelag.plans.weather import CONDITION_CODES
from gatelag.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS,
    HOUR_AVERAGES,
    HOUR_COLUMNS,
    HOUR_METRICS,
    HOURLY_FIELDS,
    WEATHER_COLUMNS,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
)
from gatelag.sources.sql import PAGES_CTE, strict_cast_sql


def render_each(template: str, names: list[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for `{0}`, and join the results."""
    return separator.join(template.replace("{0}", name) for name in names)


def snap_to_zero_sql(expr: str) -> str:
    """Return a SQL expression that replaces values whose magnitude is below 1e-9 with 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


_NAN_AS_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}"
_FLIGHT_DOUBLES = [
    field.name for field in FLIGHTS if field.dataType.simpleString() == "double"
]
FLIGHTS_CTE = f"""
extracted AS (
    SELECT airport AS ds_airport, flight_year AS ds_year, flight.* EXCLUDE (airport)
    FROM (SELECT * REPLACE ({render_each(_NAN_AS_NULL, _FLIGHT_DOUBLES)}),
                 unnest(list_distinct([origin, dest])) AS airport FROM flights) AS flight
    JOIN stations USING (airport) WHERE flight_year IS NOT NULL
),
processed_flights AS (
    SELECT ds_airport, ds_year, src_seq, {", ".join(FLIGHT_COLUMNS)}
    FROM extracted WHERE cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
),
cleaned_flights AS (
    SELECT *, flight_date + to_hours(floor(trunc(crs_dep_time) / 100)::BIGINT)
                          + to_minutes((trunc(crs_dep_time)::BIGINT % 100 + 100) % 100) AS sched_dep
    FROM (SELECT * REPLACE ({strict_cast_sql("flight_date", "date")} AS flight_date) FROM processed_flights)
),
departures AS (SELECT * FROM cleaned_flights WHERE origin = ds_airport AND sched_dep IS NOT NULL)"""

HOURS_CTE = rf"""
processed_hours AS (
    SELECT ds_airport, ds_year, src_seq, airport, report_date, report_hour, scheduled_departures, scheduled_arrivals,
           {render_each(_NAN_AS_NULL, HOUR_AVERAGES)}
    FROM airport_hours
),
audited_hours AS (
    SELECT *, CASE convention WHEN '0-23' THEN day + to_hours(report_hour)
                              WHEN '1-24' THEN day + to_hours(report_hour - 1) END AS audit_time
    FROM (SELECT *, {strict_cast_sql("report_date", "date")} AS day, upper(regexp_replace(airport, '^\s+|\s+$', '', 'g')) AS code,
                 CASE WHEN bool_and(coalesce(report_hour BETWEEN 0 AND 23, false)) OVER file THEN '0-23'
                      WHEN bool_and(coalesce(report_hour BETWEEN 1 AND 24, false)) OVER file THEN '1-24'
                      ELSE 'invalid or mixed' END AS convention
          FROM processed_hours WINDOW file AS (PARTITION BY ds_airport, ds_year))
),
cleaned_hours AS (
    SELECT ds_airport, ds_year, src_seq,
           row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY code, audit_time, src_seq) AS position,
           airport, day AS report_date, report_hour, {", ".join(HOUR_METRICS)},
           day + to_hours(report_hour) AS hour_start
    FROM audited_hours
)"""

_WHOLE_WORD_FLAGS = {
    flag: code for flag, code in CONDITION_CODES.items() if flag != "freezing_precip"
}
_FLAGS = ", ".join(
    f"list_contains(words, '{code}')::INTEGER AS {flag}"
    for flag, code in _WHOLE_WORD_FLAGS.items()
)
_NUMBERS = [
    "dew_point",
    "dry_bulb",
    "humidity",
    "visibility",
    "wind_speed",
    "wind_direction",
]
_SERIES = [*WEATHER_MEASURES, "east", "north"]
_NEIGHBOURS = """
    last_value(CASE WHEN {0} IS NOT NULL THEN [n, {0}] END IGNORE NULLS) OVER earlier AS {0}_p,
    first_value(CASE WHEN {0} IS NOT NULL THEN [n, {0}] END IGNORE NULLS) OVER later AS {0}_n"""
_FILLED = "coalesce({0}, {0}_p[2] + ({0}_n[2] - {0}_p[2]) * (n - {0}_p[1]) / ({0}_n[1] - {0}_p[1]), {0}_p[2], {0}_n[2])"

WEATHER_CTE = rf"""
processed_weather AS (
    SELECT airport AS ds_airport, ds_year, src_seq, obs_time, {", ".join(HOURLY_FIELDS)}
    FROM weather_obs JOIN stations USING (station) WHERE coalesce({", ".join(HOURLY_FIELDS)}) IS NOT NULL
),
decoded AS (
    SELECT *, (coalesce(amount, 0) > 0 OR rain + snow + drizzle > 0)::INTEGER AS precip_occurred,
           CASE WHEN amount IS NULL AND rain + snow + drizzle = 0 THEN 0 ELSE amount END AS precipitation,
           -sin(radians(wind_direction)) AS east, -cos(radians(wind_direction)) AS north,
           row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY src_seq) AS n
    FROM (SELECT ds_airport, ds_year, src_seq, {strict_cast_sql("obs_time", "timestamp")} AS obs_time,
                 {render_each(strict_cast_sql("{0}", "double") + " AS {0}", _NUMBERS)}, {_FLAGS},
                 contains(upper(coalesce(weather_type, '')), 'FZ')::INTEGER AS freezing_precip,
                 CASE WHEN precipitation IN ('T', '0.00T') THEN 0.001
                      ELSE {strict_cast_sql("precipitation", "double")} END AS amount
          FROM (SELECT *, regexp_extract_all(upper(coalesce(weather_type, '')), '[\pL\pN_]+') AS words
                FROM processed_weather))
),
neighbours AS (
    SELECT *, {render_each(_NEIGHBOURS, _SERIES)}
    FROM decoded
    WINDOW earlier AS (PARTITION BY ds_airport, ds_year ORDER BY n),
           later AS (PARTITION BY ds_airport, ds_year ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
cleaned_weather AS (
    SELECT ds_airport, ds_year, src_seq,
           row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY obs_time, src_seq) AS position, obs_time,
           {render_each(snap_to_zero_sql("{0}") + " AS {0}", WEATHER_MEASURES)}, {", ".join(WEATHER_FLAGS)}, precip_occurred,
           CASE WHEN norm >= 1e-12 THEN {snap_to_zero_sql("east / norm * wind_speed")} END AS wind_x,
           CASE WHEN norm >= 1e-12 THEN {snap_to_zero_sql("north / norm * wind_speed")} END AS wind_y
    FROM (SELECT *, sqrt(east * east + north * north) AS norm
          FROM (SELECT * REPLACE ({render_each(_FILLED + " AS {0}", _SERIES)}) FROM neighbours))
)"""

MERGED_CTE = f"""{FLIGHTS_CTE}, {HOURS_CTE}, {WEATHER_CTE},
single_hours AS (
    SELECT * FROM cleaned_hours QUALIFY count(*) OVER (PARTITION BY ds_airport, ds_year, airport, hour_start) = 1
),
weather_matches AS (
    SELECT flight.src_seq, obs_seq
    FROM departures AS flight
    ASOF JOIN (SELECT ds_airport, ds_year, obs_time, max(src_seq) AS obs_seq
               FROM decoded WHERE obs_time IS NOT NULL GROUP BY ALL) AS report
      ON flight.ds_airport = report.ds_airport AND flight.ds_year = report.ds_year AND sched_dep >= obs_time
    WHERE date_diff('second', obs_time, sched_dep) <= 5400
),
merged AS (
    SELECT flight.*, {render_each("apt.{0} AS apt_{0}", [*HOUR_COLUMNS, "hour_start"])},
           date_diff('second', hour_start, sched_dep) / 60 AS apt_age_minutes,
           obs_time, {", ".join(WEATHER_COLUMNS)}, date_diff('second', obs_time, sched_dep) / 60 AS obs_age_minutes
    FROM (SELECT *, date_trunc('hour', sched_dep) - INTERVAL 1 HOUR AS lookup_hour FROM departures) AS flight
    LEFT JOIN single_hours AS apt ON apt.ds_airport = flight.ds_airport AND apt.ds_year = flight.ds_year
         AND apt.airport = origin AND hour_start = lookup_hour
    LEFT JOIN weather_matches ON weather_matches.src_seq = flight.src_seq
    LEFT JOIN cleaned_weather ON cleaned_weather.src_seq = obs_seq
),
analysis AS (
    SELECT *, hour(sched_dep)::INTEGER AS dep_hour, month(sched_dep)::INTEGER AS dep_month,
           strftime(sched_dep, '%b') AS month_name, strftime(sched_dep, '%a') AS day_name,
           CASE WHEN dep_hour <= 4 THEN 'Overnight' WHEN dep_hour <= 11 THEN 'Morning'
                WHEN dep_hour <= 16 THEN 'Afternoon' WHEN dep_hour <= 20 THEN 'Evening'
                ELSE 'Late night' END AS time_of_day,
           apt_scheduled_departures + apt_scheduled_arrivals AS total_traffic,
           {render_each("coalesce({0}, 0)", WEATHER_FLAGS, " + ")} AS condition_count,
           (condition_count > 0)::INTEGER AS adverse_weather,
           CASE WHEN round(visibility, 9) < 2 THEN 'Very low (<2)' WHEN round(visibility, 9) < 5 THEN 'Low (2–5)'
                WHEN round(visibility, 9) < 8 THEN 'Moderate (5–8)'
                WHEN visibility IS NOT NULL THEN 'Good (8+)' END AS visibility_band,
           CASE dep_del15 WHEN 0 THEN 'On time' WHEN 1 THEN 'Delayed 15+ min' END AS dep_label,
           CASE arr_del15 WHEN 0 THEN 'On time' WHEN 1 THEN 'Delayed 15+ min' END AS arr_label
    FROM merged
)"""

PROCESS_FLIGHTS = f"WITH {FLIGHTS_CTE} SELECT * FROM processed_flights"

CLEAN_FLIGHTS = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, src_seq,
       row_number() OVER (PARTITION BY ds_airport, ds_year
                          ORDER BY flight_date, crs_dep_time, airline, flight_number, src_seq) AS position,
       * EXCLUDE (ds_airport, ds_year, src_seq)
FROM cleaned_flights"""

FLIGHT_ATTRITION = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, extracted.ds_year, count(*) AS n_extracted, coalesce(sum(cancelled), 0) AS cancelled_total,
       coalesce(sum(diverted), 0) AS diverted_total, count(kept.src_seq) AS n_completed,
       count(kept.src_seq) FILTER (kept.origin IS DISTINCT FROM ds_airport) AS n_inbound,
       count(*) FILTER (kept.origin = ds_airport AND sched_dep IS NULL) AS n_untimed,
       count(sched_dep) FILTER (kept.origin = ds_airport) AS n_departures
FROM extracted LEFT JOIN cleaned_flights AS kept USING (ds_airport, src_seq) GROUP BY ALL"""

AUDIT_FLIGHT_DATES = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows, count(*) - count(flight_date) AS bad_dates,
       count(*) FILTER (year(flight_date) <> ds_year) AS outside_year,
       min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(*) FILTER (coalesce(flight_year <> year(flight_date), true)) AS year_mismatches,
       count(*) FILTER (coalesce(flight_quarter <> quarter(flight_date), true)) AS quarter_mismatches,
       count(*) FILTER (coalesce(flight_month <> month(flight_date), true)) AS month_mismatches,
       count(*) FILTER (coalesce(day_of_month <> day(flight_date), true)) AS day_mismatches,
       count(*) FILTER (coalesce(day_of_week NOT BETWEEN 1 AND 7, true)) AS bad_weekdays,
       bool_and(flight_date IS NOT NULL AND coalesce(previous <= flight_date, true)) AS in_order
FROM (SELECT *, lag(flight_date) OVER (PARTITION BY ds_airport, ds_year ORDER BY src_seq) AS previous
      FROM cleaned_flights)
GROUP BY ds_airport, ds_year"""

AUDIT_FLIGHT_DUPLICATES = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows,
       count(*) - count(DISTINCT row({", ".join(FLIGHT_COLUMNS)})) AS surplus_rows,
       count(DISTINCT row({", ".join(FLIGHT_KEY)})) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (copies > 1) AS repeated_key_rows
FROM (SELECT *, count(*) OVER (PARTITION BY ds_airport, ds_year, {", ".join(FLIGHT_KEY)}) AS copies
      FROM cleaned_flights)
GROUP BY ALL"""

_CLOCKS = ["crs_dep_time", "dep_time", "wheels_off", "crs_arr_time"]
AUDIT_FLIGHT_CLOCKS = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, column_name, count(*) - count(clock) AS n_missing,
       count(*) FILTER (clock <> floor(clock)) AS n_fractional,
       count(*) FILTER (clock < 0 OR clock <> 2400 AND (clock > 2359 OR clock % 100 >= 60)) AS n_invalid
FROM (SELECT *, unnest({_CLOCKS}) AS column_name, unnest([{", ".join(_CLOCKS)}]) AS clock FROM processed_flights)
GROUP BY ALL"""

AUDIT_FLIGHT_RANGES = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows, count(*) FILTER (dep_delay_minutes < 0) AS negative_delay_minutes,
       count(*) FILTER (taxi_out < 0) AS negative_taxi_out,
       count(*) FILTER (crs_elapsed_time <= 0) AS nonpositive_elapsed,
       count(*) FILTER (distance <= 0) AS nonpositive_distance,
       count(*) FILTER (dep_del15 IS NULL OR dep_del15 NOT IN (0, 1)) AS bad_dep_del15,
       count(*) FILTER (arr_del15 IS NULL OR arr_del15 NOT IN (0, 1)) AS bad_arr_del15
FROM processed_flights GROUP BY ALL"""

AUDIT_FLIGHT_CODES = rf"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows,
       count(*) FILTER (origin IS NULL OR NOT regexp_full_match(origin, '[A-Z][A-Z][A-Z]')) AS bad_origins,
       count(*) FILTER (dest IS NULL OR NOT regexp_full_match(dest, '[A-Z][A-Z][A-Z]')) AS bad_dests,
       count(*) FILTER (airline <> upper(airline) OR regexp_matches(airline, '^\s|\s$')) AS untidy_airlines
FROM processed_flights GROUP BY ALL"""

AUDIT_DELAY_LABELS = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows,
       count(*) FILTER (dep_del15 <> (dep_delay_minutes >= 15)::INTEGER) AS dep_label_vs_minutes,
       count(*) FILTER (dep_del15 <> (departure_delay_groups > 0)::INTEGER) AS dep_label_vs_group,
       count(*) FILTER (arr_del15 <> (arrival_delay_groups > 0)::INTEGER) AS arr_label_vs_group,
       count(dep_delay) FILTER (abs(dep_delay_minutes - greatest(dep_delay, 0)) > 1e-9) AS minutes_vs_delay
FROM processed_flights GROUP BY ALL"""

PROCESS_AIRPORT_HOURS = f"WITH {HOURS_CTE} SELECT * FROM processed_hours"
CLEAN_AIRPORT_HOURS = f"WITH {HOURS_CTE} SELECT * FROM cleaned_hours"

AUDIT_HOUR_CONVENTION = f"""
WITH {HOURS_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows, count(*) - count(report_hour) AS null_hours,
       min(report_hour) AS min_hour, max(report_hour) AS max_hour, convention, count(*) - count(day) AS bad_dates,
       count(*) FILTER (year(day) <> ds_year) AS outside_year, min(day) AS first_date, max(day) AS last_date
FROM audited_hours GROUP BY ds_airport, ds_year, convention"""

_COVERAGE_CTE = f"""{HOURS_CTE},
coverage AS (
    SELECT ds_airport, ds_year, airport, min(audit_time) AS first_hour, max(audit_time) AS last_hour,
           count(DISTINCT audit_time) AS observed_hours, date_diff('hour', first_hour, last_hour) + 1 AS expected_hours,
           expected_hours - observed_hours AS missing_hours
    FROM audited_hours WHERE airport IS NOT NULL AND audit_time IS NOT NULL GROUP BY ds_airport, ds_year, airport
)"""
AUDIT_HOURLY_COVERAGE = f"WITH {_COVERAGE_CTE} SELECT * FROM coverage"

AIRPORT_HOUR_GAPS = f"""
WITH {_COVERAGE_CTE},
missing AS (
    SELECT ds_airport, ds_year, airport, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS audit_time
    FROM coverage
    EXCEPT SELECT ds_airport, ds_year, airport, audit_time FROM audited_hours
)
SELECT ds_airport, ds_year, airport, min(audit_time) AS gap_start, max(audit_time) AS gap_end, count(*) AS n_hours
FROM (SELECT *, row_number() OVER (PARTITION BY ds_airport, ds_year, airport ORDER BY audit_time) AS n FROM missing)
GROUP BY ds_airport, ds_year, airport, audit_time - to_hours(n)"""

AUDIT_AIRPORT_HOUR_ROWS = f"""
WITH {HOURS_CTE}
SELECT ds_airport, ds_year, count(*) - count(DISTINCT row({", ".join(HOUR_COLUMNS)})) AS surplus_rows,
       count(*) FILTER (copies > 1) AS repeated_key_rows,
       count(*) FILTER (scheduled_departures < 0) AS negative_departures,
       count(*) FILTER (scheduled_arrivals < 0) AS negative_arrivals,
       count(*) - count(code) AS null_codes, count(DISTINCT code) AS distinct_codes,
       count(*) FILTER (code <> airport) AS untidy_codes, count(*) FILTER (code <> ds_airport) AS foreign_codes,
       count(*) - count(audit_time) AS null_times, bool_and(source_rank = sorted_rank) AS in_order
FROM (SELECT *, count(*) OVER (PARTITION BY ds_airport, ds_year, airport, report_date, report_hour) AS copies,
             row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY src_seq) AS source_rank,
             row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY code, audit_time, src_seq) AS sorted_rank
      FROM audited_hours)
GROUP BY ds_airport, ds_year"""

PROCESS_WEATHER = f"WITH {WEATHER_CTE} SELECT * FROM processed_weather"
CLEAN_WEATHER = f"WITH {WEATHER_CTE} SELECT * FROM cleaned_weather"

WEATHER_CONDITION_FLAGS = f"""
WITH {WEATHER_CTE}
SELECT ds_airport, ds_year, src_seq, amount, {", ".join(WEATHER_FLAGS)}, precip_occurred FROM decoded"""

WIND_COMPONENTS = f"""
WITH {WEATHER_CTE} SELECT ds_airport, ds_year, src_seq, wind_speed, wind_x, wind_y FROM cleaned_weather"""

POINT_IN_TIME_WEATHER = f"""
WITH {WEATHER_CTE}
SELECT ds_airport, ds_year, src_seq, obs_time,
       {render_each("last_value({0} IGNORE NULLS) OVER history AS {0}", [*WEATHER_MEASURES, "wind_direction"])}
FROM decoded WHERE obs_time IS NOT NULL WINDOW history AS (PARTITION BY ds_airport ORDER BY obs_time, src_seq)"""

AUDIT_WEATHER_TIMES = f"""
WITH {WEATHER_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows, count(*) - count(obs_time) AS null_times,
       count(*) FILTER (year(obs_time) <> ds_year) AS outside_year,
       min(obs_time) AS first_time, max(obs_time) AS last_time,
       count(*) FILTER (copies > 1) AS repeated_time_rows,
       count(*) - count(DISTINCT row(obs_time, {render_each("round({0}, 9)", WEATHER_COLUMNS)})) AS surplus_rows,
       bool_and(obs_time IS NOT NULL AND coalesce(previous <= obs_time, true)) AS in_order
FROM (SELECT *, count(*) OVER (PARTITION BY ds_airport, ds_year, obs_time) AS copies,
             lag(obs_time) OVER (PARTITION BY ds_airport, ds_year ORDER BY src_seq) AS previous
      FROM cleaned_weather)
GROUP BY ds_airport, ds_year"""

AUDIT_WEATHER_VALUES = f"""
WITH {WEATHER_CTE}
SELECT ds_airport, ds_year, count(*) AS n_rows, count(*) FILTER (precipitation < 0) AS negative_precipitation,
       count(*) FILTER (visibility < 0) AS negative_visibility, count(*) FILTER (wind_speed < 0) AS negative_wind,
       count(*) FILTER (humidity IS NULL OR round(humidity, 9) NOT BETWEEN 0 AND 100) AS bad_humidity,
       {render_each("count(*) FILTER (coalesce({0}, 2) NOT IN (0, 1))", [*WEATHER_FLAGS, "precip_occurred"], " + ")}
           AS bad_flags,
       count(*) FILTER (precip_occurred <> (coalesce(precipitation, 0) > 0 OR rain + snow + drizzle > 0)::INTEGER)
           AS precip_mismatches,
       count(*) FILTER (gap > 0.001) AS wind_mismatches, {snap_to_zero_sql("max(gap)")} AS max_wind_gap
FROM (SELECT *, abs(sqrt(wind_x * wind_x + wind_y * wind_y) - wind_speed) AS gap FROM cleaned_weather)
GROUP BY ds_airport, ds_year"""

WEATHER_INTERVAL_FREQUENCIES = f"""
WITH {WEATHER_CTE},
gaps AS (
    SELECT *, date_diff('second', lag(obs_time) OVER (PARTITION BY ds_airport, ds_year ORDER BY obs_time), obs_time)
                  AS gap_seconds
    FROM (SELECT DISTINCT ds_airport, ds_year, obs_time FROM decoded)
)
SELECT ds_airport, ds_year,
       row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY n_gaps DESC, gap_seconds)::INTEGER AS position,
       gap_seconds, n_gaps
FROM (SELECT ds_airport, ds_year, gap_seconds, count(*) AS n_gaps FROM gaps WHERE gap_seconds > 0 GROUP BY ALL)
QUALIFY position <= 10"""

MERGE_DEPARTURES = f"WITH {MERGED_CTE} SELECT * FROM merged"
MERGE_FROM_LOOKUPS = MERGE_DEPARTURES

ANALYSIS_VIEW = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, src_seq, dep_hour, dep_month, month_name, day_name, time_of_day, total_traffic,
       condition_count, adverse_weather, visibility_band, dep_label, arr_label
FROM analysis"""

MERGED_CSV_CATALOG = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, count(*) AS n_flights, min(sched_dep) AS first_departure, max(apt_hour_start) AS last_hour,
       max(obs_time) AS last_obs, count(DISTINCT airline) AS n_airlines, count(*) - count(tail_number) AS null_tails,
       avg(visibility) AS mean_visibility
FROM merged GROUP BY ALL"""

_SOURCE_COUNTS_CTE = f"""{MERGED_CTE},
source_counts AS (
    SELECT ds_airport, ds_year,
           {render_each("count(*) FILTER (source = '{0}') AS {0}_rows", ["flight", "hour", "weather"])},
           {render_each("count(*) FILTER (source = '{0}' AND time IS NULL) AS null_{0}_times", ["flight", "hour", "weather"])},
           {render_each("count(time) FILTER (source = '{0}' AND copies > 1) AS repeated_{0}_rows", ["hour", "weather"])}
    FROM (SELECT *, count(*) OVER (PARTITION BY source, ds_airport, ds_year, airport, time) AS copies
          FROM (SELECT 'hour' AS source, ds_airport, ds_year, airport, hour_start AS time FROM cleaned_hours
                UNION ALL SELECT 'flight', ds_airport, ds_year, NULL, sched_dep FROM cleaned_flights
                UNION ALL SELECT 'weather', ds_airport, ds_year, NULL, obs_time FROM decoded))
    GROUP BY ALL
)"""

MERGE_KEY_GATE = f"""
WITH {_SOURCE_COUNTS_CTE}
SELECT *, CASE WHEN 0 IN (flight_rows, hour_rows, weather_rows) THEN 'missing input'
               WHEN null_flight_times + null_hour_times + null_weather_times > 0 THEN 'null times'
               WHEN repeated_hour_rows > 0 THEN 'repeated hours' ELSE 'ok' END AS verdict
FROM source_counts"""

RAW_TO_MERGED_RUN = f"""
WITH {_SOURCE_COUNTS_CTE}
SELECT ds_airport, ds_year, flight_rows, hour_rows, weather_rows, count(src_seq) AS merged_rows,
       count(apt_hour_start) AS with_hour, count(obs_time) AS with_weather
FROM source_counts LEFT JOIN merged USING (ds_airport, ds_year) GROUP BY ALL"""

# Maps each stored table to the CTE for its actual rows and the upstream CTE that gives its expected row count.
_STORED_ROWS = {
    "processed/flights": ("processed_flights", None),
    "processed/airport_hours": ("processed_hours", None),
    "processed/weather": ("processed_weather", None),
    "cleaned/flights": ("cleaned_flights", "processed_flights"),
    "cleaned/airport_hours": ("cleaned_hours", "processed_hours"),
    "cleaned/weather": ("cleaned_weather", "processed_weather"),
    "merged": ("merged", "departures"),
}
_STORED_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, ds_airport, ds_year, '{role}' AS role, count(*) AS n FROM {cte} GROUP BY ALL"
    for table, ctes in _STORED_ROWS.items()
    for role, cte in zip(["held", "expected"], ctes)
    if cte
)
DATASET_INVENTORY = f"""
WITH {MERGED_CTE}
SELECT table_name, ds_airport, ds_year, max(n) FILTER (role = 'held') AS listed_rows,
       max(n) FILTER (role = 'held') AS found_rows, max(n) FILTER (role = 'expected') AS expected_rows,
       'intact' AS status
FROM ({_STORED_COUNTS}) GROUP BY table_name, ds_airport, ds_year"""

AUDIT_MERGED = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, departure_rows, count(*) AS merged_rows, count(*) - departure_rows AS row_difference,
       count(*) - count(apt_hour_start) AS no_hour, count(*) FILTER (apt_hour_start <> lookup_hour) AS wrong_hour,
       count(*) - count(obs_time) AS no_weather, count(*) FILTER (obs_time > sched_dep) AS future_weather,
       count(*) FILTER (obs_age_minutes > 90) AS stale_weather, count(*) FILTER (copies > 1) AS repeated_key_rows
FROM (SELECT *, count(*) OVER (PARTITION BY ds_airport, ds_year, {", ".join(FLIGHT_KEY)}) AS copies FROM merged)
JOIN (SELECT ds_airport, ds_year, count(*) AS departure_rows FROM departures GROUP BY ALL) USING (ds_airport, ds_year)
GROUP BY ds_airport, ds_year, departure_rows"""

_PROVENANCE = """
    SELECT report.src_seq AS obs_seq, '{0}' AS measure, later.obs_time AS next_time,
           report.{0} IS NULL AND coalesce(report.{0}_p, report.{0}_n) IS NOT NULL AS filled
    FROM neighbours AS report LEFT JOIN decoded AS later
      ON later.ds_airport = report.ds_airport AND later.ds_year = report.ds_year AND later.n = report.{0}_n[1]"""
WEATHER_LEAKAGE_AUDIT = f"""
WITH {MERGED_CTE}, provenance AS ({render_each(_PROVENANCE, WEATHER_MEASURES, " UNION ALL ")})
SELECT ds_airport, ds_year, measure, count(obs_seq) AS n_matched, count(*) FILTER (filled) AS n_filled,
       count(*) FILTER (filled AND next_time > sched_dep) AS n_leaking
FROM (SELECT *, unnest({WEATHER_MEASURES}) AS measure FROM departures LEFT JOIN weather_matches USING (src_seq))
LEFT JOIN provenance USING (obs_seq, measure) GROUP BY ALL"""

_VERSIONS_CTE = f"""{PAGES_CTE},
stored AS (
    SELECT ds_airport AS airport, report_date, report_hour, {", ".join(HOUR_METRICS)}
    FROM cleaned_hours WHERE hour_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ds_airport, report_date, report_hour ORDER BY src_seq DESC) = 1
),
incoming AS (
    SELECT airport, report_date, report_hour, {", ".join(HOUR_METRICS)}, file_path
    FROM page_hours JOIN report_pages USING (file_path) WHERE report_hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport, report_date, report_hour
                               ORDER BY saved_at DESC, file_path DESC, row_no DESC) = 1
)"""
UPSERT_AIRPORT_HOURS = f"""
WITH {HOURS_CTE}, {_VERSIONS_CTE}
SELECT incoming.*, CASE WHEN stored.airport IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM incoming LEFT JOIN stored USING (airport, report_date, report_hour)
UNION ALL SELECT *, NULL, 'kept' FROM stored ANTI JOIN incoming USING (airport, report_date, report_hour)"""

_MATCHABLE = """(
    SELECT *, year(report_date) AS report_year, report_date + to_hours(report_hour) AS hour_start FROM {0}
    QUALIFY count(*) OVER (PARTITION BY airport, year(report_date), report_date + to_hours(report_hour)) = 1
) AS {1} ON {1}.airport = ds_airport AND {1}.report_year = ds_year
    AND {1}.hour_start = date_trunc('hour', sched_dep) - INTERVAL 1 HOUR"""
REFRESH_MERGED_DEPARTURES = f"""
WITH {FLIGHTS_CTE}, {HOURS_CTE}, {_VERSIONS_CTE},
updated AS (
    SELECT * EXCLUDE (file_path) FROM incoming
    UNION ALL SELECT * FROM stored ANTI JOIN incoming USING (airport, report_date, report_hour)
)
SELECT ds_airport, ds_year, src_seq, sched_dep, {render_each("latest.{0} AS apt_{0}", ["hour_start", *HOUR_METRICS])},
       CASE WHEN initial.airport IS NULL AND latest.airport IS NOT NULL THEN 'gained'
            WHEN initial.airport IS NOT NULL AND latest.airport IS NULL THEN 'lost'
            WHEN {render_each("initial.{0} IS DISTINCT FROM latest.{0}", HOUR_METRICS, " OR ")} THEN 'revised'
            ELSE 'same' END AS match_change
FROM departures LEFT JOIN {_MATCHABLE.format("stored", "initial")} LEFT JOIN {_MATCHABLE.format("updated", "latest")}"""

BACKFILL_LATE_FLIGHTS = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, count(*) FILTER (NOT late) AS first_rows, count(*) FILTER (late) AS late_rows,
       count(*) AS final_rows, count(*) FILTER (dep_del15 = 1) AS final_delayed, bool_or(late) AS rebuilt
FROM (SELECT *, flight_date < max(flight_date) OVER (PARTITION BY ds_airport, ds_year ORDER BY src_seq) AS late
      FROM departures)
GROUP BY ALL"""

_STAGE_ROWS = {
    (source, stage): f"{stage}_{source.removeprefix('airport_')}"
    for source, stage in STAGE_FILES
}
_STAGE_ROWS["flights", "cleaned"] = f"({CLEAN_FLIGHTS})"
_STAGE_CHECKS = [f"""
SELECT '{source}' AS source, '{stage}' AS stage, ds_airport, ds_year, count(*) AS n_rows, {len(schema)} AS n_columns,
       {render_each("count(*) - count({0})", schema.names, " + ")} AS null_cells, count(*) FILTER (steps_back) AS n_backward
FROM (SELECT *, {SOURCE_TIMES[source]} < lag({SOURCE_TIMES[source]}) OVER (
                 PARTITION BY ds_airport, ds_year ORDER BY {"position" if stage == "cleaned" else "src_seq"}
             ) AS steps_back
      FROM {_STAGE_ROWS[source, stage]})
GROUP BY ALL""" for (source, stage), schema in STAGE_FILES.items()]
EXPORT_STAGE_CSV = f"WITH {FLIGHTS_CTE}, {HOURS_CTE}, {WEATHER_CTE} {' UNION ALL '.join(_STAGE_CHECKS)}"
