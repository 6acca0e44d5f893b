"""DuckDB reference queries for the feature jobs and the baseline, over views named after the source tables.

The tests compare each job with its query. Fitted models have no reference query and are tested on held-out flights.
"""

from gatelag.plans.sql import FLIGHTS_CTE, MERGED_CTE, render_each, snap_to_zero_sql
from gatelag.schemas import HOUR_AVERAGES, WEATHER_COLUMNS

FLIGHT_FEATURES = f"""
WITH {MERGED_CTE}
SELECT ds_airport, ds_year, src_seq, sched_dep, airline, dest, origin || '-' || dest AS route,
       CASE WHEN dep_month IN (12, 1, 2) THEN 'Winter' WHEN dep_month <= 5 THEN 'Spring'
            WHEN dep_month <= 8 THEN 'Summer' ELSE 'Autumn' END AS season,
       dep_month, isodow(sched_dep)::INTEGER AS dep_weekday, dep_hour,
       {snap_to_zero_sql("sin(dep_hour * pi() / 12)")} AS hour_sin, {snap_to_zero_sql("cos(dep_hour * pi() / 12)")} AS hour_cos,
       time_of_day, distance, distance_group, crs_elapsed_time, total_traffic, {render_each("apt_{0}", HOUR_AVERAGES)},
       {", ".join(WEATHER_COLUMNS)}, adverse_weather, dep_time, dep_delay, dep_del15, arr_del15
FROM analysis"""

MODEL_DATASETS = f"""
SELECT scenario, src_seq,
       CASE WHEN sched_dep < '2023-01-01' THEN 'train' WHEN sched_dep < '2024-01-01' THEN 'dev'
            ELSE 'test' END AS split,
       outcome::INTEGER AS label,
       * EXCLUDE (scenario, outcome, src_seq, sched_dep, dep_time, dep_delay, dep_del15, arr_del15),
       {render_each("CASE WHEN scenario = 'm2b' THEN {0} END AS {0}", ["dep_time", "dep_delay"])}
FROM (SELECT *, unnest(['m1', 'm2a', 'm2b']) AS scenario, unnest([dep_del15, arr_del15, arr_del15]) AS outcome
      FROM ({FLIGHT_FEATURES}))
WHERE outcome IN (0, 1)"""

BASELINE_RISK_EVALUATION = f"""
WITH {FLIGHTS_CTE},
labelled AS (SELECT *, hour(sched_dep) AS dep_hour FROM departures WHERE dep_del15 IN (0, 1)),
history AS (SELECT * FROM labelled WHERE sched_dep < '2024-01-01'),
scored AS (
    SELECT ds_airport, dep_del15, (SELECT sum(dep_del15) / count(*) FROM history) AS overall, hourly
    FROM labelled
    LEFT JOIN (SELECT ds_airport, dep_hour, sum(dep_del15) / count(*) AS hourly FROM history GROUP BY ALL)
        USING (ds_airport, dep_hour)
    WHERE sched_dep >= '2024-01-01' AND EXISTS (FROM history)
),
risks AS (SELECT ds_airport, dep_del15, coalesce(hourly, overall) AS risk, count(*) AS n FROM scored GROUP BY ALL),
pairs AS (
    SELECT ds_airport, sum(late.n * timely.n * (sign(late.risk - timely.risk) + 1) / 2) / sum(late.n * timely.n) AS auc
    FROM risks AS late JOIN risks AS timely USING (ds_airport)
    WHERE late.dep_del15 = 1 AND timely.dep_del15 = 0 GROUP BY ALL
)
SELECT ds_airport, count(*) AS n_test, count(*) FILTER (dep_del15 = 1) AS n_delayed,
       count(*) FILTER (hourly > overall) AS n_warned, count(*) FILTER (hourly > overall AND dep_del15 = 1) AS n_caught,
       avg((coalesce(hourly, overall) - dep_del15) ** 2) AS brier, auc
FROM scored LEFT JOIN pairs USING (ds_airport) GROUP BY ds_airport, auc"""
