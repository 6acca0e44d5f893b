"""Verify that streaming results match batch results regardless of arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gatelag.sources import sql as sources_sql
from gatelag.streaming import departures, monitors, sql
from tests.building import (
    TABLE_SCHEMAS,
    list_data_files,
    make_flight,
    observation,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import assert_matches_sql

STREAMED_TABLES = {
    monitors.stream_report_pages: ["report_pages"],
    monitors.stream_daily_delays: ["flights"],
    monitors.stream_latest_weather: ["weather_obs"],
    monitors.stream_repeated_flight_keys: ["flights"],
    departures.stream_departure_congestion: ["flights"],
    departures.stream_departure_weather: ["flights", "weather_obs"],
}


def inject_failure_before_commit(patch):
    """Patch foreachBatch to fail after writing a micro-batch but before committing it, so a restart replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_and_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    tables = {name: read_rows(odd_dir, name) for name in TABLE_SCHEMAS}
    shuffled_tables = {
        name: random.Random(1).sample(tables[name], len(tables[name]))
        for name in STREAMED_TABLES[job]
    }
    data_dir = write_tables(
        tmp_path / "in",
        **tables | {name: rows[::2] for name, rows in shuffled_tables.items()},
    )
    output_dir = str(tmp_path / "out")

    if job is departures.stream_departure_congestion:
        job(spark, data_dir, output_dir)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_failure_before_commit(patch)
            job(spark, data_dir, output_dir)

    write_tables(
        data_dir,
        "part-1",
        **{name: rows[1::2] for name, rows in shuffled_tables.items()},
    )
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1),
        getattr(sql, job.__name__.upper()),
        odd_dir,
    )

    if job is monitors.stream_report_pages:
        for table, reference_sql in [
            ("hours", sources_sql.EXTRACT_AIRPORT_HOURS),
            ("failures", sources_sql.PAGE_FAILURES),
        ]:
            stored_df = spark.read.parquet(f"{output_dir}/streams/report_pages/{table}")
            assert_matches_sql(stored_df.drop("batch_id"), reference_sql, odd_dir)


def test_late_observation_updates_match_across_month_boundary(spark, tmp_path):
    initial_tables = {
        "flights": [make_flight("2023-05-01", 10)],
        "weather_obs": [observation("2023-04-30T23:00:00")],
    }
    data_dir = write_tables(tmp_path / "in", **initial_tables)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_tuples(
        departures.stream_departure_weather(spark, data_dir, output_dir),
        "obs_seq",
        "obs_age_minutes",
    ) == [(1, 70)]

    write_tables(
        data_dir, "part-1", weather_obs=[observation("2023-04-30T23:59:30", src_seq=2)]
    )
    assert collect_sorted_tuples(
        departures.stream_departure_weather(spark, data_dir, output_dir),
        "obs_seq",
        "obs_age_minutes",
    ) == [(2, 10.5)]


def test_invalid_observations_are_quarantined_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        weather_obs=[observation(), observation("soon"), observation(station="1")],
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            monitors.stream_latest_weather(spark, data_dir, f"{tmp_path}/out"),
            "n_reports",
        ) == [(1,)]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/streams/latest_weather/quarantine"
    )
    assert collect_sorted_tuples(quarantine_df, "src_seq", "reason") == [
        (2, "unreadable time"),
        (3, "unlisted station"),
    ]


def test_detects_duplicate_keys_when_first_batch_has_no_valid_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, flights=[make_flight(None), make_flight("soon"), make_flight(None)]
    )
    assert collect_sorted_tuples(
        monitors.stream_repeated_flight_keys(spark, data_dir),
        "first_seq",
        "last_seq",
        "n_rows",
    ) == [(1, 3, 2)]


def test_single_row_batch_rewrites_only_affected_week_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        flights=[make_flight(), make_flight("2023-05-20"), make_flight(origin="BBB")],
    )
    output_dir = tmp_path / "out"
    file_snapshots = []
    for index, obs_time in enumerate(
        ["2023-05-01T09:00:00", "2023-05-01T15:00:00", "2023-05-01T09:30:00"]
    ):
        write_tables(
            data_dir,
            f"report-{index}",
            weather_obs=[observation(obs_time, src_seq=index)],
        )
        matches_df = departures.stream_departure_weather(
            spark, data_dir, str(output_dir)
        )
        file_snapshots.append(
            list_data_files(output_dir / "streams/departure_weather/matches")
        )

    assert collect_sorted_tuples(matches_df, "src_seq", "obs_seq") == [
        (1, 2),
        (2, None),
        (3, None),
    ]
    assert file_snapshots[0] == file_snapshots[1]
    [rewritten_partition] = {
        file.rpartition("/")[0] for file in file_snapshots[1] ^ file_snapshots[2]
    }
    assert rewritten_partition.startswith("week=2023-05-01/shard=")


def test_weather_stream_partition_count_is_bounded_by_airport_shards(spark, tmp_path):
    stations = [{"station": str(index), "airport": f"A{index}"} for index in range(30)]
    flights = [make_flight(origin=station["airport"]) for station in stations]
    data_dir = write_tables(
        tmp_path,
        flights=flights,
        stations=stations,
        weather_obs=[observation(station="7")],
    )
    matches_df = departures.stream_departure_weather(spark, data_dir, data_dir)
    assert matches_df.count() == 30 and collect_sorted_tuples(
        matches_df.dropna(), "ds_airport"
    ) == [("A7",)]
    assert (
        len(list_data_files(tmp_path / "streams/departure_weather/matches"))
        == departures.AIRPORT_SHARDS
    )


def test_single_row_batch_rewrites_only_affected_day_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", flights=[make_flight(), make_flight("2023-05-02")] * 2
    )
    output_dir = tmp_path / "out"
    monitors.stream_repeated_flight_keys(spark, data_dir, str(output_dir))
    unaffected_files = {
        file for file in list_data_files(output_dir) if "day=2023-05-02" in file
    }

    write_tables(data_dir, "part-1", flights=[make_flight(src_seq=9)])
    duplicates_df = monitors.stream_repeated_flight_keys(
        spark, data_dir, str(output_dir)
    )
    assert collect_sorted_tuples(duplicates_df, "first_seq", "last_seq", "n_rows") == [
        (1, 9, 3),
        (2, 4, 2),
    ]
    assert len(unaffected_files) == 2 and unaffected_files <= list_data_files(
        output_dir
    )
