"""DuckDB reference queries for the report jobs, run against views named after the source tables.

The tests compare each job's output with its query. Names ending in `_CTE` are shared CTE definitions.
"""

from gatelag.plans.sql import (
    FLIGHTS_CTE,
    HOURS_CTE,
    MERGED_CTE,
    WEATHER_CTE,
    render_each,
    snap_to_zero_sql,
)
from gatelag.reports.comparison import DRIFT_MEASURES
from gatelag.reports.conditions import CONGESTION_MEASURES, CORRELATED_MEASURES
from gatelag.schemas import (
    AIRPORT_HOURS,
    FLIGHT_COLUMNS,
    FLIGHTS,
    HOUR_COLUMNS,
    HOUR_METRICS,
    MATCH_AGES,
    MERGED,
    TARGETS,
    WEATHER_COLUMNS,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
    WEATHER_OBS,
)

VIEW_TYPES = {
    field.name: field.dataType.simpleString() for field in MERGED.fields[3:]
} | {
    "dep_hour": "int",
    "dep_month": "int",
    "month_name": "string",
    "day_name": "string",
    "time_of_day": "string",
    "total_traffic": "int",
    "condition_count": "int",
    "adverse_weather": "int",
    "visibility_band": "string",
    "dep_label": "string",
    "arr_label": "string",
}
VIEW_COLUMNS = list(VIEW_TYPES)
RATES = "100 * avg(dep_del15) AS dep_rate, 100 * avg(arr_del15) AS arr_rate"


def unpivot_sql(table: str, measures: list[str]) -> str:
    """Return SQL that unpivots `measures` into `measure` and `value` columns, keeping the original columns."""
    return f"(SELECT *, unnest({measures}) AS measure, unnest([{', '.join(measures)}]::DOUBLE[]) AS value FROM {table})"


def non_null_counts_sql(
    source: str, table: str, site_column: str, columns: list[str]
) -> str:
    """Return SQL that counts rows (`n_rows`) and each column's non-null values (`n_filled`) per site and year."""
    return f"""
        SELECT '{source}' AS source, site, ds_year, n_rows, unnest({columns}) AS column_name, unnest(n) AS n_filled
        FROM (SELECT {site_column} AS site, ds_year, count(*) AS n_rows, [{render_each("count({0})", columns)}] AS n
              FROM {table} GROUP BY 1, 2)"""


def histogram_sql(partition_by: str, num_bins: int) -> str:
    """Return SQL that bins the `kept` CTE per airport-year and measure, sharing bin edges within `partition_by`."""
    return f"""
    SELECT ds_airport, ds_year, measure, bin_no::INTEGER AS bin_no,
           {snap_to_zero_sql("low + (bin_no - 1) * width")} AS lower_edge,
           {snap_to_zero_sql("low + bin_no * width")} AS upper_edge,
           coalesce(sum(n) FILTER (value >= low + (bin_no - 1) * width - 1e-9
                                   AND (value < low + bin_no * width - 1e-9 OR bin_no = {num_bins})), 0)::BIGINT
               AS n_flights
    FROM (SELECT *, lowest - margin AS low, (highest - lowest + 2 * margin) / {num_bins} AS width,
                 unnest(generate_series(1, {num_bins})) AS bin_no
          FROM (SELECT *, min(value) OVER edges AS lowest, max(value) OVER edges AS highest,
                       CASE WHEN highest - lowest <= 1e-9 THEN 0.5 ELSE 0 END AS margin
                FROM (SELECT ds_airport, ds_year, measure, value, count(*) AS n FROM kept GROUP BY ALL)
                WINDOW edges AS (PARTITION BY {partition_by})))
    GROUP BY ds_airport, ds_year, measure, bin_no, low, width"""


def box_stats_sql(by: str) -> str:
    """Return SQL that computes box plot statistics per group from the `kept` CTE."""
    whisker_filter = "FILTER (value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9)"
    return f"""
    SELECT {by}, count(*) AS n_values, min(value) {whisker_filter} AS low_whisker, q1, median_value, q3,
           max(value) {whisker_filter} AS high_whisker
    FROM kept JOIN (SELECT {by}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value,
                           quantile_cont(value, 0.75) AS q3 FROM kept GROUP BY ALL) USING ({by})
    GROUP BY {by}, q1, median_value, q3"""


def quantile_cap_sql(values: str, by: str, quantile: float) -> str:
    """Return SQL that joins long-format values to their group's quantile, exposed as `cap`."""
    caps_sql = f"(SELECT {by}, quantile_cont(value, {quantile}) AS cap FROM {values} GROUP BY ALL)"
    return f"{values} JOIN {caps_sql} USING ({by})"


QUALITY_REPORT = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, count(*) AS n_flights, min(sched_dep) AS first_departure, max(sched_dep) AS last_departure,
       count(DISTINCT airline) AS n_airlines, count(DISTINCT dest) AS n_destinations,
       count(*) - count(DISTINCT row({", ".join(VIEW_COLUMNS)})) AS surplus_rows,
       count(*) FILTER (copies > 1) AS repeated_key_rows,
       100 * surplus_rows / n_flights AS surplus_pct, 100 * repeated_key_rows / n_flights AS repeated_key_pct,
       {render_each("bool_or({0} IS NULL)::INTEGER", VIEW_COLUMNS, " + ")} AS columns_with_nulls
FROM (SELECT *, count(*) OVER (PARTITION BY ds_airport, ds_year, sched_dep, airline, flight_number, origin, dest)
                 AS copies
      FROM analysis)
GROUP BY ds_airport, ds_year"""

_DISTINCT_COUNTS = ", ".join(
    f"count(DISTINCT {f'round({name}, 9)' if dtype == 'double' else name})"
    for name, dtype in VIEW_TYPES.items()
)
COLUMN_PROFILE = f"""
WITH {MERGED_CTE},
profile AS (
    SELECT ds_airport, ds_year, n_rows, unnest({VIEW_COLUMNS}) AS column_name,
           unnest({list(VIEW_TYPES.values())}) AS data_type, unnest(filled) AS n_filled, unnest(different) AS n_distinct
    FROM (SELECT ds_airport, ds_year, count(*) AS n_rows, [{render_each("count({0})", VIEW_COLUMNS)}] AS filled,
                 [{_DISTINCT_COUNTS}] AS different FROM analysis GROUP BY 1, 2)
)
SELECT ds_airport, ds_year, column_name, data_type, n_filled, n_rows - n_filled AS n_missing,
       100 * n_missing / n_rows AS missing_pct, n_distinct,
       row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY n_filled, n_distinct, column_name)::INTEGER
           AS position
FROM profile"""

DUPLICATE_FLIGHT_EXAMPLES = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year,
       row_number() OVER (PARTITION BY ds_airport, ds_year
                          ORDER BY sched_dep, airline, flight_number, dest, src_seq)::INTEGER AS example_no,
       src_seq, sched_dep, airline, flight_number, dest, n_copies
FROM (SELECT *, count(*) OVER (PARTITION BY ds_airport, ds_year, sched_dep, airline, flight_number, dest) AS n_copies
      FROM departures)
WHERE n_copies > 1 QUALIFY example_no <= 20"""

TARGET_BALANCE = f"""
WITH {FLIGHTS_CTE}
SELECT *, 100 * n_flights / sum(n_flights) OVER (PARTITION BY ds_airport, ds_year, target) AS share_pct
FROM (SELECT ds_airport, ds_year, measure AS target,
             CASE WHEN value IS NULL THEN 'Missing' WHEN value = 1 THEN 'Delayed 15+ min' ELSE 'On time' END AS status,
             count(*) AS n_flights
      FROM {unpivot_sql("departures", TARGETS)} GROUP BY ALL)"""

DAILY_VOLUME = f"""
WITH {FLIGHTS_CTE},
calendar AS (
    SELECT ds_airport, ds_year, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS dep_day
    FROM (SELECT ds_airport, ds_year, min(sched_dep)::DATE AS first_day, max(sched_dep)::DATE AS last_day
          FROM departures GROUP BY ALL)
)
SELECT *, avg(n_flights) OVER (PARTITION BY ds_airport, ds_year ORDER BY dep_day ROWS 6 PRECEDING) AS mean_7d
FROM (SELECT ds_airport, ds_year, dep_day, count(src_seq) AS n_flights
      FROM calendar
      LEFT JOIN (SELECT *, sched_dep::DATE AS dep_day FROM departures) USING (ds_airport, ds_year, dep_day)
      GROUP BY ALL)"""

SOURCE_AGE_SUMMARY = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, measure, count(value) AS n_values, count(*) FILTER (value < 0) AS n_negative,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       {render_each("quantile_cont(value, 0.{0}) AS p{0}", ["01", "05", "50", "95", "99"])}, max(value) AS max_value
FROM {unpivot_sql("merged", MATCH_AGES)} GROUP BY ALL"""

SOURCE_AGE_DENSITY = f"""
WITH {MERGED_CTE},
kept AS (SELECT * FROM {quantile_cap_sql(unpivot_sql("merged", MATCH_AGES), "ds_airport, ds_year", 0.995)}
         WHERE value <= cap + 1e-9)
SELECT *, n_flights / (upper_edge - lower_edge) / sum(n_flights) OVER (PARTITION BY ds_airport, ds_year, measure)
              AS density
FROM ({histogram_sql("ds_airport, ds_year", 60)})"""

EMPTY_COLUMNS = f"""
WITH {FLIGHTS_CTE}
SELECT source, site, ds_year, column_name, n_rows
FROM ({non_null_counts_sql("flights", "extracted", "ds_airport", FLIGHTS.names)}
      UNION ALL {non_null_counts_sql("airport_hours", "airport_hours", "ds_airport", AIRPORT_HOURS.names)}
      UNION ALL {non_null_counts_sql("weather_obs", "weather_obs", "station", WEATHER_OBS.names)})
WHERE n_filled = 0"""

AUDIT_MISSING_VALUES = f"""
WITH {FLIGHTS_CTE}, {HOURS_CTE}, {WEATHER_CTE}
SELECT source, site AS ds_airport, ds_year, column_name, n_rows - n_filled AS n_missing,
       100 * n_missing / n_rows AS missing_pct
FROM ({non_null_counts_sql("flights", "cleaned_flights", "ds_airport", FLIGHT_COLUMNS)}
      UNION ALL {non_null_counts_sql("airport_hours", "processed_hours", "ds_airport", HOUR_COLUMNS)}
      UNION ALL {non_null_counts_sql("weather", "cleaned_weather", "ds_airport", ["obs_time", *WEATHER_COLUMNS])})"""

DESCRIBE_MEASURES = f"""
WITH {HOURS_CTE}, {WEATHER_CTE}
SELECT source, ds_airport, ds_year, measure AS column_name, count(value) AS n_values,
       {snap_to_zero_sql("avg(value)")} AS mean_value, {snap_to_zero_sql("stddev_samp(value)")} AS std_value, min(value) AS min_value,
       {render_each("quantile_cont(value, 0.{0}) AS p{0}", ["25", "50", "75"])}, max(value) AS max_value
FROM (SELECT 'airport_hours' AS source, ds_airport, ds_year, measure, value
      FROM {unpivot_sql("processed_hours", ["report_hour", *HOUR_METRICS])}
      UNION ALL SELECT 'weather', ds_airport, ds_year, measure, value
      FROM {unpivot_sql("cleaned_weather", WEATHER_COLUMNS)})
GROUP BY 1, 2, 3, 4"""

DELAY_PATTERNS_REPORT = f"""
WITH {FLIGHTS_CTE},
members AS (
    SELECT *, unnest(['month', 'hour', 'distance_group', 'weekday', 'time_of_day']) AS dimension,
           unnest([flight_month, h, distance_group, isodow(sched_dep),
                   CASE WHEN h <= 4 THEN 1 WHEN h <= 11 THEN 2 WHEN h <= 16 THEN 3 WHEN h <= 20 THEN 4 ELSE 5 END])
               AS ordinal
    FROM (SELECT *, hour(sched_dep) AS h FROM departures)
),
listed AS (
    SELECT ds_airport, ds_year, dimension, ordinal, ordinal::VARCHAR AS label
    FROM members WHERE ordinal IS NOT NULL AND dimension NOT IN ('weekday', 'time_of_day')
    UNION SELECT ds_airport, ds_year, 'weekday', unnest(range(1, 8)),
                 unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) FROM departures
    UNION SELECT ds_airport, ds_year, 'time_of_day', unnest(range(1, 6)),
                 unnest(['Overnight', 'Morning', 'Afternoon', 'Evening', 'Late night']) FROM departures
)
SELECT ds_airport, ds_year, dimension, ordinal::INTEGER AS ordinal, label, count(src_seq) AS n_flights, {RATES}
FROM listed LEFT JOIN members USING (ds_airport, ds_year, dimension, ordinal) GROUP BY ALL"""

RATE_BY_MONTH = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, flight_month, strftime(sched_dep, '%b') AS month_name, measure AS target,
       100 * avg(value) AS delay_rate
FROM {unpivot_sql("departures", TARGETS)} WHERE flight_month IS NOT NULL GROUP BY ALL"""

_BUSIEST = f"""
SELECT ds_airport, ds_year, {{0}},
       row_number() OVER (PARTITION BY ds_airport, ds_year ORDER BY n_flights DESC, {{0}})::INTEGER AS position,
       n_flights, dep_rate, arr_rate
FROM (SELECT ds_airport, ds_year, {{0}}, count(*) AS n_flights, {RATES}
      FROM departures WHERE {{0}} IS NOT NULL GROUP BY ALL)
QUALIFY position <= 15"""
RATE_BY_TOP_AIRLINES = f"WITH {FLIGHTS_CTE} {_BUSIEST.format('airline')}"
RATE_BY_TOP_DESTINATIONS = f"WITH {FLIGHTS_CTE} {_BUSIEST.format('dest')}"

ROUTE_DELAY_RATES = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, dest, airline, count(*) AS n_flights, avg(arr_del15) AS delay_share
FROM departures WHERE dest IS NOT NULL AND airline IS NOT NULL GROUP BY ALL HAVING n_flights >= 3"""

OUTCOME_CROSSTAB = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, ds_year, ['Departure on time', 'Departure delayed'][dep + 1] AS dep_outcome,
       ['Arrival on time', 'Arrival delayed'][arr + 1] AS arr_outcome,
       count(*) FILTER (dep_del15 = dep AND arr_del15 = arr) AS n_flights, 100 * n_flights / count(*) AS share_pct
FROM (SELECT *, unnest([0, 0, 1, 1]) AS dep, unnest([0, 1, 0, 1]) AS arr FROM departures)
WHERE dep_del15 IN (0, 1) AND arr_del15 IN (0, 1) GROUP BY ds_airport, ds_year, dep, arr"""

DELAY_MINUTES_HISTOGRAM = f"""
WITH {FLIGHTS_CTE},
kept AS (
    SELECT * FROM {quantile_cap_sql(unpivot_sql("departures", ["dep_delay_minutes"]), "ds_airport, ds_year", 0.99)}
    WHERE value BETWEEN 0 AND cap + 1e-9
)
SELECT * EXCLUDE (measure) FROM ({histogram_sql("ds_airport, ds_year", 60)})"""

_BANDS = ["Very low (<2)", "Low (2–5)", "Moderate (5–8)", "Good (8+)"]
WEATHER_CONGESTION_REPORT = f"""
WITH {MERGED_CTE},
members AS (
    SELECT *, 'flag' AS dimension, unnest({WEATHER_FLAGS}) AS label, unnest([{", ".join(WEATHER_FLAGS)}]) = 1 AS member
    FROM analysis
    UNION ALL SELECT *, 'adverse', unnest(['Adverse weather reported', 'No reported adverse weather']),
                     unnest([1, 0]) = adverse_weather FROM analysis
    UNION ALL SELECT *, 'visibility', unnest({_BANDS}), unnest({_BANDS}) = visibility_band FROM analysis
)
SELECT ds_airport, ds_year, dimension, label, count(*) FILTER (member) AS n_flights,
       100 * n_flights / count(*) AS share_pct,
       100 * avg(dep_del15) FILTER (member) AS dep_rate, 100 * avg(arr_del15) FILTER (member) AS arr_rate
FROM members GROUP BY 1, 2, 3, 4"""

ADVERSE_WEATHER_LIFT = f"""
WITH {MERGED_CTE}
SELECT ds_airport, count(*) FILTER (adverse_weather = 1) AS adverse_flights,
       count(*) FILTER (adverse_weather = 0) AS clear_flights,
       100 * avg(dep_del15) FILTER (adverse_weather = 1) AS adverse_rate,
       100 * avg(dep_del15) FILTER (adverse_weather = 0) AS clear_rate, adverse_rate / nullif(clear_rate, 0) AS lift
FROM analysis GROUP BY ds_airport"""

_SERIES = "ds_airport, ds_year, measure"
CONDITION_HISTOGRAMS = f"""
WITH {MERGED_CTE},
kept AS (
    SELECT * FROM {quantile_cap_sql(unpivot_sql("analysis", [*WEATHER_MEASURES, "total_traffic"]), _SERIES, 0.995)}
    WHERE value <= cap + 1e-9 OR measure = 'total_traffic' AND value IS NOT NULL
)
{histogram_sql(_SERIES, 50)}"""

TRAFFIC_LEVELS_CTE = f"""{MERGED_CTE},
edges AS (
    SELECT DISTINCT ds_airport, ds_year, round(unnest(quintiles), 6) AS edge
    FROM (SELECT ds_airport, ds_year, quantile_cont(total_traffic::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS quintiles
          FROM analysis GROUP BY ALL)
),
levels AS (
    SELECT ds_airport, ds_year, row_number() OVER ascending::INTEGER AS traffic_level, edge AS lower_edge,
           coalesce(lead(edge) OVER ascending, edge) AS upper_edge
    FROM edges WINDOW ascending AS (PARTITION BY ds_airport, ds_year ORDER BY edge)
),
levelled AS (
    SELECT * FROM analysis JOIN levels USING (ds_airport, ds_year)
    WHERE total_traffic <= upper_edge AND (total_traffic > lower_edge OR traffic_level = 1)
)"""

RATE_BY_TRAFFIC_LEVEL = f"""
WITH {TRAFFIC_LEVELS_CTE}
SELECT ds_airport, ds_year, traffic_level, lower_edge, upper_edge, count(*) AS n_flights, {RATES}
FROM levelled GROUP BY ALL"""

WEATHER_TRAFFIC_INTERACTION = f"""
WITH {TRAFFIC_LEVELS_CTE}
SELECT ds_airport, ds_year, adverse_weather, count(*) AS n_flights,
       {render_each("100 * avg(dep_del15) FILTER (traffic_level = {0}) AS rate_{0}", list("12345"))}
FROM levelled GROUP BY ALL"""

CONGESTION_BOX_STATS = f"""
WITH {MERGED_CTE},
kept AS (
    SELECT *, dep_label AS outcome FROM {quantile_cap_sql(unpivot_sql("analysis", CONGESTION_MEASURES), _SERIES, 0.99)}
    WHERE value <= cap + 1e-9 AND dep_label IS NOT NULL
)
{box_stats_sql(_SERIES + ", outcome")}"""

CORRELATION_MATRIX = f"""
WITH {MERGED_CTE},
pairs AS (
    SELECT ds_airport, ds_year, measure AS measure_a, value AS a, unnest({CORRELATED_MEASURES}) AS measure_b,
           unnest([{", ".join(CORRELATED_MEASURES)}]) AS b
    FROM {unpivot_sql("analysis", CORRELATED_MEASURES)}
)
SELECT ds_airport, ds_year, measure_a, measure_b, count(a + b) AS n_pairs,
       CASE WHEN max(a + 0 * b) - min(a + 0 * b) >= 1e-9 AND max(b + 0 * a) - min(b + 0 * a) >= 1e-9
            THEN {snap_to_zero_sql("corr(a, b)")} END AS correlation
FROM pairs GROUP BY 1, 2, 3, 4"""

AIRPORT_YEAR_COMPARISON = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, count(*) AS n_flights, min(sched_dep) AS first_departure, max(sched_dep) AS last_departure,
       {RATES}, count(DISTINCT airline) AS n_airlines, count(DISTINCT dest) AS n_destinations,
       100 * avg({render_each("({0} IS NULL)::INTEGER", VIEW_COLUMNS, " + ")}) / 70 AS missing_cells_pct,
       count(*) - count(DISTINCT row({", ".join(VIEW_COLUMNS)})) AS surplus_rows,
       100 * avg(adverse_weather) AS adverse_pct,
       median(total_traffic::DOUBLE) AS median_traffic, median(visibility) AS median_visibility,
       median(apt_age_minutes) AS median_apt_age, median(obs_age_minutes) AS median_obs_age
FROM analysis GROUP BY ALL"""

AIRPORT_YEAR_BOX_STATS = f"""
WITH {MERGED_CTE},
kept AS (SELECT * FROM {unpivot_sql("analysis", ["total_traffic", "visibility", *MATCH_AGES])} WHERE value IS NOT NULL)
{box_stats_sql(_SERIES)}"""

RATE_MATRIX = f"""
WITH {FLIGHTS_CTE}
SELECT ds_airport, CASE measure WHEN 'dep_del15' THEN 'Departure delay' ELSE 'Arrival delay' END AS target,
       {render_each("100 * avg(value) FILTER (ds_year = {0}) AS rate_{0}", ["2019", "2023", "2024"])}
FROM {unpivot_sql("departures", TARGETS)} GROUP BY ALL"""

YEAR_DRIFT = f"""
WITH {MERGED_CTE},
cells AS (
    SELECT ds_airport, ds_year, unnest({list(DRIFT_MEASURES)}) AS measure,
           unnest([{render_each("round({0}::DOUBLE, 9)", DRIFT_MEASURES)}]) AS value
    FROM analysis
),
sides AS (
    SELECT ds_airport, years.ds_year, measure, value, CASE WHEN cells.ds_year <> 2019 THEN value END AS own,
           CASE WHEN cells.ds_year = 2019 THEN value END AS base
    FROM (SELECT DISTINCT ds_airport, ds_year FROM analysis WHERE ds_year <> 2019) AS years
    JOIN cells USING (ds_airport) WHERE cells.ds_year IN (2019, years.ds_year)
)
SELECT ds_airport, ds_year, measure, count(own) AS n_values, count(base) AS n_base,
       {snap_to_zero_sql("avg(own)")} AS mean_value, {snap_to_zero_sql("avg(base)")} AS base_mean, max(abs(gap)) AS max_gap
FROM (SELECT *, count(own) OVER upto / nullif(count(own) OVER series, 0)
                - count(base) OVER upto / nullif(count(base) OVER series, 0) AS gap
      FROM sides WINDOW series AS (PARTITION BY ds_airport, ds_year, measure), upto AS (series ORDER BY value))
GROUP BY ALL"""

_WORST = """first(ordinal ORDER BY round(dep_rate, 9) DESC, ordinal)
    FILTER (dimension = '{0}' AND dep_rate IS NOT NULL) AS worst_{0}"""
MERGED_TO_REPORTS_RUN = f"""
SELECT * FROM (SELECT ds_airport, ds_year, n_flights, repeated_key_rows FROM ({QUALITY_REPORT}))
NATURAL JOIN (SELECT ds_airport, ds_year, count(*) FILTER (n_flights = 0) AS empty_days
              FROM ({DAILY_VOLUME}) GROUP BY ALL)
NATURAL JOIN (SELECT ds_airport, ds_year, (count(*) FILTER (n_distinct <= 1))::INTEGER AS constant_columns
              FROM ({COLUMN_PROFILE}) GROUP BY ALL)
NATURAL JOIN (SELECT ds_airport, ds_year, {render_each(_WORST, ["month", "hour"])}
              FROM ({DELAY_PATTERNS_REPORT}) GROUP BY ALL)
NATURAL JOIN (SELECT ds_airport, ds_year, max(dep_rate) FILTER (label LIKE 'Adverse%') AS adverse_rate,
                     max(dep_rate) FILTER (label LIKE 'No reported%') AS clear_rate
              FROM ({WEATHER_CONGESTION_REPORT}) GROUP BY ALL)
NATURAL JOIN (SELECT ds_airport, ds_year, dep_rate, arr_rate, missing_cells_pct FROM ({AIRPORT_YEAR_COMPARISON}))"""
