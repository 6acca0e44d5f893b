"""Tests for each audit, using synthetic rows with known data quality issues and hand-computed expected counts."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gatelag.functions.scope import Scope
from gatelag.operators.audits import count_distinct_values
from gatelag.plans import airport_hours, flights, merge, weather
from tests.building import make_flight, make_airport_hour, observation, write_tables


@pytest.fixture
def findings(spark, tmp_path):
    """Return a function that runs an audit for AAA in 2023 and returns its rows without the airport-year key.

    Out-of-scope rows for BBB are added to the input.
    """

    def run_audit(audit, **tables) -> list[tuple]:
        out_of_scope_rows = {
            "flights": make_flight(origin="BBB"),
            "airport_hours": make_airport_hour(1, ds_airport="BBB"),
            "weather_obs": observation(station="002"),
        }
        input_dir = write_tables(
            tmp_path,
            **{
                name: [*tables.get(name, []), row]
                for name, row in out_of_scope_rows.items()
            },
        )
        return sorted(
            row[2:]
            for row in audit(spark, input_dir, scope=Scope(["AAA"], [2023])).collect()
        )

    return run_audit


def make_timestamp(time_of_day: str) -> str:
    return f"2023-05-01T{time_of_day}:00"


def test_flight_dates(findings):
    date_parts = {"flight_quarter": 2, "day_of_month": 1, "day_of_week": 1}
    rows = [
        make_flight(**date_parts),
        make_flight("2022-12-01", **date_parts),
        make_flight("soon", **date_parts | {"day_of_week": 8}),
    ]
    min_date = date(2022, 12, 1)
    max_date = date(2023, 5, 1)
    assert findings(flights.audit_flight_dates, flights=rows) == [
        (3, 1, 1, min_date, max_date, 2, 2, 2, 1, 1, False)
    ]


def test_flight_ranges(findings):
    rows = [
        make_flight(taxi_out=-1, distance=0, dep_del15=2),
        make_flight(dep_delay_minutes=0, distance=-5, dep_del15=None),
    ]
    assert findings(flights.audit_flight_ranges, flights=rows) == [
        (2, 0, 1, 0, 2, 2, 0)
    ]


def test_flight_codes(findings):
    rows = [
        make_flight(dest=None),
        make_flight(dest="ZZZZ", airline=" Q1"),
        make_flight(origin="zzz", dest="AAA", airline=None),
    ]
    assert findings(flights.audit_flight_codes, flights=rows) == [(3, 1, 2, 1)]


def test_delay_labels(findings):
    rows = [
        make_flight(dep_delay=15, dep_delay_minutes=15, departure_delay_groups=1),
        make_flight(
            dep_delay=-4, dep_delay_minutes=0, dep_del15=1, arrival_delay_groups=0
        ),
        make_flight(
            dep_delay=3, dep_delay_minutes=4, arr_del15=None, arrival_delay_groups=2
        ),
    ]
    assert findings(flights.audit_delay_labels, flights=rows) == [(3, 2, 1, 0, 1)]


def test_coverage_and_gaps_with_one_based_hours(findings):
    rows = [make_airport_hour(hour) for hour in [1, 2, 2, 5, 24]]
    midnight = datetime(2023, 5, 1)
    hours = [midnight + timedelta(hours=hour) for hour in range(24)]
    coverage = findings(airport_hours.audit_hourly_coverage, airport_hours=rows)
    assert coverage == [("AAA", hours[0], hours[23], 4, 24, 20)]
    gaps = findings(airport_hours.airport_hour_gaps, airport_hours=rows)
    assert gaps == [("AAA", hours[2], hours[3], 2), ("AAA", hours[5], hours[22], 18)]


def test_airport_codes_are_counted_without_normalization(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        airport_hours=[
            make_airport_hour(1, airport=code) for code in ["aaa", None, "aaa", "AAA"]
        ],
    )
    counts = airport_hours.count_codes(
        spark.read.parquet(f"{input_dir}/airport_hours.parquet")
    )
    assert [row[2:] for row in counts.collect()] == [("aaa", 2), (None, 1), ("AAA", 1)]


def test_weather_values(findings):
    rows = [
        observation(humidity="130", visibility="-1"),
        observation(humidity="*"),
        observation(humidity="80"),
    ]
    assert findings(weather.audit_weather_values, weather_obs=rows) == [
        (3, 0, 3, 0, 2, 0, 0, 0, None)
    ]


def test_weather_observation_intervals(findings):
    timestamps = [
        make_timestamp("23:00"),
        make_timestamp("21:50"),
        make_timestamp("22:00"),
        make_timestamp("22:00"),
        "2023-05-02T00:00:00",
        "soon",
    ]
    intervals = findings(
        weather.weather_interval_frequencies,
        weather_obs=list(map(observation, timestamps)),
    )
    assert intervals == [(1, 3600, 2), (2, 600, 1)]


def test_leakage_audit_flags_values_imputed_from_future_observations(findings):
    observations = [
        observation(make_timestamp("10:00")),
        observation(make_timestamp("11:00"), dry_bulb="50"),
        observation(make_timestamp("12:00")),
    ]
    rows = [make_flight(clock=hhmm) for hhmm in [900, 1030, 1130, 1230]]
    leakage = {
        name: counts
        for name, *counts in findings(
            merge.weather_leakage_audit, flights=rows, weather_obs=observations
        )
    }
    assert (leakage["dry_bulb"], leakage["humidity"], leakage["visibility"]) == (
        [3, 2, 1],
        [3, 0, 0],
        [3, 0, 0],
    )


def test_merge_audit_accepts_valid_output_and_detects_corruption(
    spark, findings, tmp_path
):
    rows = [make_flight()] * 4 + [make_flight(clock=1500)]
    tables = {
        "flights": rows,
        "airport_hours": [make_airport_hour(9)],
        "weather_obs": [observation()],
    }
    assert findings(merge.audit_merged, **tables) == [(5, 5, 0, 1, 0, 1, 0, 0, 4)]

    valid_df = merge.full_analysis_view(
        spark, str(tmp_path), Scope(["AAA"]), weather_columns=[]
    )
    src_seq = F.col("src_seq")
    corruptions = {
        "apt_hour_start": F.when(src_seq == 1, F.col("sched_dep")),
        "obs_time": F.when(src_seq <= 2, F.col("sched_dep") + timedelta(seconds=1)),
        "obs_age_minutes": F.when(src_seq <= 3, 90.5),
    }
    corrupted_df = valid_df.withColumns(
        {name: expr.otherwise(F.col(name)) for name, expr in corruptions.items()}
    )
    assert merge.check_merged(valid_df, corrupted_df.filter(src_seq != 5)).first()[
        2:
    ] == (5, 4, -1, 0, 1, 0, 2, 3, 4)


def test_counts_distinct_values_per_column_without_explode(spark, configure, capsys):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    noon = datetime(2023, 5, 1, 12)
    rows = [
        ("a", "x", 0.0, 1, noon, noon.date()),
        ("a", "", -0.0, 1, noon + timedelta(microseconds=1), noon.date()),
        ("a", None, 1e-12, None, None, None),
        ("a", "X", float("nan"), 2, noon, date(1969, 1, 1)),
        (None, None, None, 1, None, None),
    ]
    df = spark.createDataFrame(
        rows * 5,
        "site string, text string, x double, count int, time timestamp_ntz, day date",
    )
    counts = count_distinct_values(df, ["site"], df.columns[1:])
    actual = {
        (row.site, row.column_name): (row.n_filled, row.n_missing, row.n_distinct)
        for row in counts.collect()
    }
    assert [actual["a", name] for name in df.columns[1:]] == [
        (15, 5, 3),
        (20, 0, 2),
        *[(15, 5, 2)] * 3,
    ]
    assert [actual[None, name] for name in df.columns[1:]] == [
        (0, 5, 0),
        (0, 5, 0),
        (5, 0, 1),
        (0, 5, 0),
        (0, 5, 0),
    ]
    counts.explain()
    assert "explode" not in capsys.readouterr().out
