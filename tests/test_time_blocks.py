"""Tests for time-block joins: shuffle count, block size limits, and matches across block boundaries."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gatelag.operators import time_blocks
from gatelag.plans import merge, sql
from gatelag.schemas import MERGED
from tests.building import make_flight, make_airport_hour, observation, write_tables
from tests.comparing import assert_matches_sql

DAYS = [f"2023-05-{day:02d}" for day in range(1, 29)]


def test_merge_shuffles_each_source_once(spark, small_dir, capsys):
    merge.full_analysis_view(spark, small_dir, weather_columns=["rain"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Exchange ") == 3 and "hashpartitioning" not in plan


@pytest.mark.parametrize("block_events", [5, 30])
def test_merge_matches_rows_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_events
):
    monkeypatch.setattr(time_blocks, "MAX_BLOCK_EVENTS", block_events)
    flights = [
        make_flight(day, departure_time)
        for day in DAYS
        for departure_time in [0.0, 45.0, 2359.0]
    ]
    airport_hours = [
        *[make_airport_hour(23, day) for day in DAYS],
        make_airport_hour(23, DAYS[3]),
        make_airport_hour(22, DAYS[5]),
    ]
    indexed_obs_times = enumerate(["23:30", "23:30", "00:40"])
    observations = [
        observation(f"{day}T{obs_time}:00", humidity=str(index))
        for index, obs_time in indexed_obs_times
        for day in DAYS
    ]
    data_dir = write_tables(
        tmp_path, flights=flights, airport_hours=airport_hours, weather_obs=observations
    )
    assert_matches_sql(
        merge.full_analysis_view(spark, data_dir).select(*MERGED.names),
        sql.MERGE_DEPARTURES,
        data_dir,
    )


def test_block_size_is_bounded_for_skewed_and_null_timestamps(spark, monkeypatch):
    monkeypatch.setattr(time_blocks, "MAX_BLOCK_EVENTS", 100)
    start = datetime(2023, 1, 1, 12)
    timestamps = [
        *[None, start] * 500,
        *[start + timedelta(days=day) for day in range(500)],
    ]
    rows = [("hub", src_seq, timestamp) for src_seq, timestamp in enumerate(timestamps)]
    events_df = spark.createDataFrame(
        rows, "site string, src_seq long, time timestamp_ntz"
    )
    partitioned_df = time_blocks.plan_time_blocks(
        events_df, ["site"], "time"
    ).deal_events(events_df, "time")
    partition_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500 and max(partition_sizes) < 150
