"""Test pipeline stages against hand-computed results, including their write, rerun and resume behaviour."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatelag.__main__ import main
from gatelag.functions.scope import Scope
from gatelag.plans import merge, sql
from gatelag.plans.airport_hours import audit_hour_convention, process_airport_hours
from gatelag.plans.flights import (
    audit_flight_clocks,
    clean_flights,
    flight_attrition,
    process_flights,
)
from gatelag.plans.incremental import backfill_late_flights, upsert_airport_hours
from gatelag.plans.weather import clean_weather, point_in_time_weather, process_weather
from gatelag.schemas import MATCH_AGES
from tests.building import (
    list_data_files,
    make_flight,
    make_airport_hour,
    make_html_table,
    observation,
    make_report_page,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import assert_matches_sql


def collect_in_source_order(df, column) -> list:
    return df.toArrow().sort_by("src_seq")[column].to_pylist()


def drop_stored_columns(input_dir, table, *columns) -> None:
    file = Path(input_dir, f"{table}.parquet/part-0.parquet")
    pq.write_table(pq.read_table(file).drop_columns(list(columns)), file)


def test_cleaned_flights_are_timestamped_sorted_and_audited(spark, tmp_path):
    flights = [make_flight("2023-12-31", hhmm) for hhmm in [2400, None, 5, 1275]] + [
        make_flight(origin="BBB")
    ]
    input_dir = write_tables(tmp_path / "in", flights=flights)
    output_dir = tmp_path / "out"
    drop_stored_columns(input_dir, "flights", "taxi_out", "div2_airport")

    cleaned = clean_flights(spark, input_dir, str(output_dir), Scope(["aaa"], [2023]))
    expected = [
        datetime(2024, 1, 1),
        None,
        datetime(2023, 12, 31, 0, 5),
        datetime(2023, 12, 31, 13, 15),
    ]
    assert collect_in_source_order(cleaned, "sched_dep") == expected
    assert pq.read_table(output_dir / "cleaned/flights")["src_seq"].to_pylist() == [
        3,
        4,
        1,
        2,
    ]
    column_audit = spark.read.parquet(
        f"{output_dir}/audits/AAA_2023/clean_flights/columns"
    )
    assert column_audit.collect() == [("AAA", 2023, 4, 26, ["taxi_out"], [])]


def test_clock_audit(spark, tmp_path):
    flights = [
        make_flight(clock=hhmm) for hhmm in [0, 2359, 2400, 2401, 1260, -1, 930.5, None]
    ]
    audit = audit_flight_clocks(spark, write_tables(tmp_path, flights=flights))
    assert audit.where(F.col("column_name") == "crs_dep_time").collect() == [
        ("AAA", 2023, "crs_dep_time", 1, 1, 3)
    ]


def test_hour_conventions(spark, tmp_path):
    hours_by_year = [[1, 23], [1, 24], [0, 24], [5, None]]
    hours = [
        make_airport_hour(h, ds_year=year)
        for year, year_hours in enumerate(hours_by_year)
        for h in year_hours
    ]
    audit = audit_hour_convention(spark, write_tables(tmp_path, airport_hours=hours))
    assert collect_sorted_tuples(audit, "ds_year", "convention") == list(
        enumerate(["0-23", "1-24", *["invalid or mixed"] * 2])
    )


def test_rerun_overwrites_only_partitions_in_scope(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        airport_hours=[make_airport_hour(1), make_airport_hour(2, ds_airport="BBB")],
    )
    output_dir = tmp_path / "out"
    process_airport_hours(spark, input_dir, str(output_dir))
    files_before = list_data_files(
        output_dir / "processed/airport_hours/ds_airport=BBB"
    )

    write_tables(
        input_dir,
        airport_hours=[make_airport_hour(3), make_airport_hour(4, ds_airport="BBB")],
    )
    process_airport_hours(spark, input_dir, str(output_dir), Scope(["AAA"]))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/processed/airport_hours"), "report_hour"
    ) == [(2,), (3,)]
    assert (
        list_data_files(output_dir / "processed/airport_hours/ds_airport=BBB")
        == files_before
    )


def test_attrition_pushes_down_airport_filter_and_handles_huge_hhmm_values(
    spark, tmp_path, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    input_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(clock=3e9),
            make_flight(clock=1e300),
            make_flight(origin="BBB"),
        ],
    )
    attrition = flight_attrition(spark, input_dir, Scope(["AAA"]))
    assert collect_sorted_tuples(
        attrition, "ds_airport", "n_untimed", "n_departures"
    ) == [("AAA", 1, 1)]
    attrition.explain()
    assert "Or(EqualTo(origin,AAA),EqualTo(dest,AAA))" in capsys.readouterr().out


def test_clean_weather_reports_missing_and_unexpected_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", weather_obs=[observation()])
    file = Path(input_dir, "weather_obs.parquet/part-0.parquet")
    pq.write_table(
        pq.read_table(file)
        .rename_columns({"visibility": "sight"})
        .drop_columns("wind_direction"),
        file,
    )
    clean_weather(spark, input_dir, f"{tmp_path}/out")
    column_audit = spark.read.parquet(
        f"{tmp_path}/out/audits/all/clean_weather/columns"
    )
    assert column_audit.collect() == [
        ("AAA", 2023, 1, 16, ["visibility", "wind_x", "wind_y"], ["sight"])
    ]


def test_merge_is_validated_audited_and_reused_only_on_request(spark, tmp_path):
    flights = [
        make_flight(clock=1020),
        make_flight(clock=1040),
        make_flight(origin="BBB"),
    ]
    data_dir = write_tables(
        tmp_path,
        flights=flights,
        airport_hours=[make_airport_hour(9)] * 2,
        weather_obs=[observation()],
    )
    with pytest.raises(ValueError, match="repeated hours"):
        merge.merge_departures(spark, data_dir, data_dir, Scope(["AAA"]), strict=True)
    assert not (tmp_path / "merged").exists()

    merged = merge.merge_departures(
        spark, data_dir, data_dir, Scope(["AAA"]), tolerance=timedelta(minutes=30)
    )
    assert collect_in_source_order(merged, "obs_age_minutes") == [20, None]
    audit_dir = f"{data_dir}/audits/AAA/merge_departures"
    assert collect_sorted_tuples(
        spark.read.parquet(f"{audit_dir}/keys"), "repeated_hour_rows", "verdict"
    ) == [(2, "repeated hours")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{audit_dir}/matches"), "no_hour", "no_weather"
    ) == [(2, 1)]
    assert [
        merge.analysis_view(spark, data_dir, from_merged=from_merged).count()
        for from_merged in (False, True)
    ] == [3, 2]


def test_process_weather_audits_dropped_rows_and_empty_columns(spark, tmp_path):
    rows = [
        observation(),
        observation(humidity=None, daily_max_temp="70"),
        observation(station="1"),
    ]
    assert (
        process_weather(
            spark, write_tables(tmp_path / "in", weather_obs=rows), f"{tmp_path}/out"
        ).count()
        == 1
    )
    audit_dir = f"{tmp_path}/out/audits/all/process_weather"
    assert spark.read.parquet(f"{audit_dir}/empty_rows").collect() == [
        ("AAA", 2023, 2, 1)
    ]
    assert spark.read.parquet(f"{audit_dir}/unlisted_stations").collect() == [
        ("1", 2023, 1)
    ]
    empty_columns = {
        row.column_name
        for row in spark.read.parquet(f"{audit_dir}/empty_columns").collect()
    }
    assert (
        "remarks" in empty_columns
        and not {"humidity", "daily_max_temp"} & empty_columns
    )


def test_clean_weather_interpolates_by_position_and_handles_wind_wraparound(
    spark, tmp_path
):
    series = {
        "dry_bulb": [None, "10", "45s", None, "40", None],
        "precipitation": ["0.4", None, None, "T", "t", "0.00T"],
        "weather_type": [None, "-ra:02 br", "TSRA", "FZFG", None, None],
        "wind_direction": ["350", "VRB", "10", "90", None, "270"],
        "wind_speed": ["10"] * 6,
    }
    rows = [
        observation(**dict(zip(series, values))) for values in zip(*series.values())
    ]
    cleaned = (
        clean_weather(spark, write_tables(tmp_path, weather_obs=rows))
        .toArrow()
        .sort_by("src_seq")
        .to_pydict()
    )
    assert cleaned["dry_bulb"] == pytest.approx([10, 10, 20, 30, 40, 40])
    assert cleaned["precipitation"] == pytest.approx([0.4, 0.2, 0, 0.001, 0, 0.001])
    assert cleaned["dew_point"] == [None] * 6
    assert [cleaned[flag].index(1) for flag in ["rain", "mist", "freezing_precip"]] == [
        1,
        1,
        3,
    ]
    assert not any(cleaned["thunderstorm"] + cleaned["fog"])
    assert (cleaned["wind_x"][1], cleaned["wind_y"][1], cleaned["wind_x"][4]) == (
        0,
        pytest.approx(-10),
        None,
    )


def test_point_in_time_weather_forward_fills_across_sorted_blocks(
    spark, odd_dir, many_blocks
):
    assert_matches_sql(
        point_in_time_weather(spark, odd_dir), sql.POINT_IN_TIME_WEATHER, odd_dir
    )


def test_hour_join_matches_only_unique_previous_hour(spark, tmp_path):
    flights = [make_flight(clock=hhmm) for hhmm in [259, 300, 500, 830]]
    input_dir = write_tables(
        tmp_path,
        flights=flights,
        airport_hours=[
            make_airport_hour(1),
            make_airport_hour(4),
            make_airport_hour(7),
            make_airport_hour(7),
        ],
    )
    view = merge.full_analysis_view(spark, input_dir, weather_columns=[])
    assert collect_in_source_order(view, "apt_age_minutes") == [119, None, 60, None]


def test_weather_join_matches_latest_report_within_tolerance(spark, tmp_path):
    flights = [make_flight(clock=hhmm) for hhmm in [959, 1000, 1130, 1131]]
    reports = [
        observation(visibility="1"),
        observation(visibility="2"),
        observation(visibility="3", ds_year=2024),
    ]
    input_dir = write_tables(tmp_path, flights=flights, weather_obs=reports)
    view = merge.full_analysis_view(spark, input_dir, weather_columns=["visibility"])
    assert collect_sorted_tuples(
        view, "src_seq", "visibility_band", "obs_age_minutes"
    ) == [
        (1, None, None),
        (2, "Low (2–5)", 0),
        (3, "Low (2–5)", 90),
        (4, None, None),
    ]


def test_hour_and_weather_joins_split_skewed_partitions(
    spark, odd_dir, tmp_path, configure
):
    tables = {
        name: read_rows(odd_dir, name)
        for name in ["flights", "airport_hours", "weather_obs", "stations"]
    }
    input_dir = write_tables(tmp_path, **tables)
    for part in range(1, 9):
        write_tables(
            input_dir,
            f"part-{part}",
            flights=[make_flight(src_seq=-part * 5000 - i) for i in range(5000)],
        )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    merged = merge.full_analysis_view(spark, input_dir, weather_columns=[]).select(
        "src_seq", *MATCH_AGES
    )
    partition_counts = (
        merged.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_counts.sum() > 40_000 and partition_counts.max() < 15_000


def test_full_view_has_70_columns_and_derived_columns_require_their_inputs(
    spark, small_dir
):
    view = merge.full_analysis_view(spark, small_dir)
    assert len(view.drop("ds_airport", "ds_year", "src_seq").columns) == 70
    partial_view = merge.with_analysis_columns(
        view.select("fog", "apt_scheduled_arrivals")
    )
    assert partial_view.columns[2:] == ["condition_count", "adverse_weather"]


def test_strict_join_key_validation_reports_failures(spark, tmp_path):
    tables = {
        "flights": [make_flight(dest="BBB")],
        "airport_hours": [make_airport_hour(9)] * 2,
        "weather_obs": [observation()] * 2,
    }
    with pytest.raises(
        ValueError, match=r"AAA 2023 \(repeated hours\), BBB 2023 \(missing input\)"
    ):
        merge.merge_key_gate(spark, write_tables(tmp_path, **tables), strict=True)
    with pytest.raises(ValueError, match="lacks the key columns"):
        merge.check_merge_keys(*[spark.range(1)] * 3)


def test_validate_sources_rejects_missing_required_column(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    drop_stored_columns(input_dir, "weather_obs", "remarks", "visibility")
    with pytest.raises(
        ValueError, match="^weather_obs.visibility is missing, expected string$"
    ):
        merge.validate_sources(spark, input_dir)


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path / "in",
        flights=[make_flight(), make_flight(clock=1500, dest="BBB")],
        airport_hours=[make_airport_hour(9)],
    )
    output_dir = str(tmp_path / "out")
    clean_hours = merge.run_hour_cleaning

    def write_then_fail(*args):
        clean_hours(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "run_hour_cleaning", write_then_fail)
        merge.run_stages(spark, input_dir, output_dir)
    assert merge.run_stages(spark, input_dir, output_dir) == [
        "clean_airport_hours",
        "merge_departures",
    ]

    files_before = list_data_files(output_dir)
    manifest = merge.raw_to_merged_run(spark, input_dir, output_dir)
    assert sorted(manifest.collect()) == [
        ("AAA", 2023, 2, 1, 0, 2, 1, 0),
        ("BBB", 2023, 1, 0, 0, 0, 0, 0),
    ]
    assert list_data_files(output_dir) == files_before


def test_airport_hour_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    def make_page(run, day_saved, rows):
        html = make_html_table(["Hour", "Scheduled Departures"], rows)
        return make_report_page(
            f"{run}/AAA_2023-05-01.html", html, datetime(2025, 1, day_saved)
        )

    newer = make_page("a", 2, [[1, ""], ["?", 8]])
    older = make_page("b", 1, [[1, 10], [2, 20]])
    hours = [
        make_airport_hour(0),
        make_airport_hour(1),
        make_airport_hour(None),
        make_airport_hour(5, ds_airport="BBB"),
    ]
    output_dir = tmp_path / "out"
    file_snapshots = []
    for batch_id, pages in enumerate([[newer], [older, newer]]):
        input_dir = write_tables(
            tmp_path / f"in{batch_id}", airport_hours=hours, report_pages=pages
        )
        table = upsert_airport_hours(spark, input_dir, str(output_dir), str(batch_id))
        file_snapshots.append(list_data_files(output_dir / "current_hours/airport=BBB"))

    assert collect_sorted_tuples(
        table, "report_hour", "scheduled_departures", "action"
    ) == [
        (0, 3, "kept"),
        (1, None, "updated"),
        (2, 20, "inserted"),
        (5, 3, "kept"),
    ]
    assert file_snapshots[0] == file_snapshots[1]
    assert spark.read.parquet(f"{output_dir}/quarantine/stored_hours").count() == 1
    assert (
        spark.read.parquet(f"{output_dir}/quarantine/page_hours/delivery=0").count()
        == 1
    )


def test_backfill_is_idempotent_and_rewrites_only_partitions_with_late_data(
    spark, tmp_path
):
    flights = [
        make_flight("2023-05-02"),
        make_flight("2023-05-01", dep_del15=1),
        make_flight("2023-05-02"),
        make_flight(origin="BBB"),
    ]
    input_dir = write_tables(tmp_path / "in", flights=flights)
    output_dir = tmp_path / "out"
    file_snapshots = []
    for _ in range(2):
        counts = backfill_late_flights(spark, input_dir, str(output_dir))
        assert sorted(counts.collect()) == [
            ("AAA", 2023, 2, 1, 3, 1, True),
            ("BBB", 2023, 1, 0, 1, 0, False),
        ]
        file_snapshots.append(list_data_files(output_dir / "departures/ds_airport=BBB"))
    assert file_snapshots[0] == file_snapshots[1]


def test_backfill_after_appending_input_matches_full_load(spark, tmp_path):
    flights = [make_flight("2023-05-02"), make_flight("2023-05-03")]
    backfill_late_flights(
        spark, write_tables(tmp_path / "in", flights=flights), f"{tmp_path}/out"
    )
    input_dir = write_tables(
        tmp_path / "in",
        flights=[*flights, make_flight("2023-05-04"), make_flight("2023-05-01")],
    )
    assert backfill_late_flights(spark, input_dir, f"{tmp_path}/out").collect() == [
        ("AAA", 2023, 2, 1, 4, 0, True)
    ]


def test_cli_runs_job_and_rejects_unsupported_options(spark, tmp_path):
    path_args = [
        "--input",
        write_tables(tmp_path / "in", flights=[make_flight()]),
        "--output",
        f"{tmp_path}/out",
    ]
    main(["flight_attrition", *path_args])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/results/flight_attrition"), "n_departures"
    ) == [(1,)]
    with pytest.raises(SystemExit):
        main(["flight_attrition", *path_args, "--strict"])
