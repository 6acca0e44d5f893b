"""Tests for building the merged table with unknown columns, stored lookups, incremental refresh, or existing files."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gatelag.functions.scope import Scope
from gatelag.plans import lookups, merge, refresh, sql
from gatelag.plans.flights import (
    assign_to_airports,
    filter_completed_flights,
    select_departures,
    with_scheduled_departure,
)
from gatelag.schemas import CLEANED_HOURS, CLEANED_WEATHER, MERGED, REPORT_PAGES
from tests.building import (
    list_data_files,
    make_flight,
    make_airport_hour,
    make_html_table,
    observation,
    make_report_page,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import assert_matches_sql


def add_columns(input_dir, table, **columns) -> None:
    path = Path(input_dir, f"{table}.parquet/part-0.parquet")
    arrow_table = pq.read_table(path)
    for name, values in columns.items():
        arrow_table = arrow_table.append_column(
            name, values if isinstance(values, pa.Array) else pa.array(values)
        )
    pq.write_table(arrow_table, path)


def test_merge_and_audits_scan_flights_once(spark, tmp_path):
    flights = [
        make_flight(),
        make_flight(clock=None),
        make_flight(origin="ZZZ", dest="AAA"),
        make_flight(origin="ZZZ", dest="BBB"),
    ]
    data_dir = write_tables(tmp_path, flights=flights)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    raw_flights, stations = (
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        for table in ["flights", "stations"]
    )
    completed = with_scheduled_departure(
        filter_completed_flights(assign_to_airports(raw_flights, stations))
    )
    hours, weather = (
        spark.createDataFrame([], schema) for schema in [CLEANED_HOURS, CLEANED_WEATHER]
    )
    assert (
        merge.store_merge(
            completed.mapInArrow(count_rows, completed.schema),
            hours,
            lambda: weather,
            data_dir,
        ).count()
        == 1
    )
    assert rows_scanned.value == len(flights)

    key_audit, match_audit = (
        spark.read.parquet(f"{data_dir}/audits/all/merge_departures/{name}")
        for name in ["keys", "matches"]
    )
    assert collect_sorted_tuples(
        key_audit, "ds_airport", "flight_rows", "null_flight_times"
    ) == [("AAA", 3, 1), ("BBB", 1, 0)]
    assert collect_sorted_tuples(
        match_audit, "ds_airport", "departure_rows", "row_difference"
    ) == [("AAA", 1, 0)]
    assert collect_sorted_tuples(
        merge.stored_datasets(spark, data_dir), "table_name", "ds_airport", "n_rows"
    ) == [("merged", "AAA", 1)]


def test_merge_preserves_unknown_columns_of_any_name_and_type(spark, tmp_path):
    observations = [
        observation("2023-05-01T09:00:00"),
        observation("2023-05-01T09:30:00"),
        observation(humidity=None),
    ]
    tables = {
        "flights": [make_flight(), make_flight(clock=2000)],
        "airport_hours": [make_airport_hour(9)],
        "weather_obs": observations,
    }
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = f"{tmp_path}/out"
    gates = pa.array([[("pier", 4)], None], pa.map_(pa.string(), pa.int32()))
    edge_case_columns = {
        "slot": [" a ", None],
        "a.b `c`": gates,
        "Position": [7, 8],
        "note": [1.5, float("inf")],
    }
    add_columns(
        input_dir, "flights", **edge_case_columns, spare=pa.nulls(2, pa.string())
    )
    add_columns(input_dir, "airport_hours", note=[[1, 2]], hour_start=["noon"])
    add_columns(
        input_dir,
        "weather_obs",
        note=["early", None, "no hourly field"],
        block=[None, b"\x00", None],
    )

    merge.run_stages(spark, input_dir, output_dir, keep_unknown=True)
    merged = spark.read.parquet(f"{output_dir}/merged").orderBy("src_seq")
    unknown_fields = [
        {name: row[name] for name in merged.columns if name not in MERGED.names}
        for row in merged.collect()
    ]
    assert unknown_fields[0] == {
        **{"slot": " a ", "a.b `c`": {"pier": 4}, "flight_Position": 7, "note": 1.5},
        **{
            "apt_note": [1, 2],
            "apt_apt_hour_start": "noon",
            "obs_note": None,
            "block": b"\x00",
        },
    }
    assert {name: value for name, value in unknown_fields[1].items() if value} == {
        "flight_Position": 8,
        "note": float("inf"),
    }
    assert_matches_sql(
        merged.select(*MERGED.names),
        sql.MERGE_DEPARTURES,
        write_tables(tmp_path / "plain", **tables),
    )
    assert {"Position", "slot"} <= set(
        spark.read.parquet(f"{output_dir}/processed/flights").columns
    )

    column_audit = spark.read.parquet(
        f"{output_dir}/audits/all/process_flights/unknown_columns"
    )
    assert collect_sorted_tuples(
        column_audit.filter(~F.col("kept")), "column_name", "data_type"
    ) == [("spare", "string")]
    for job, expected in [
        ("clean_flights", sorted(edge_case_columns)),
        ("clean_weather", ["block", "note"]),
    ]:
        assert (
            spark.read.parquet(f"{output_dir}/audits/all/{job}/columns")
            .first()
            .unexpected_columns
            == expected
        )

    direct_merge = merge.merge_departures(spark, input_dir, keep_unknown=True)
    assert direct_merge.columns[len(MERGED) :] == [
        name.removeprefix("flight_") for name in unknown_fields[0]
    ]


def test_bucketed_lookups_are_not_shuffled_and_skewed_key_is_split(
    spark, odd_dir, tmp_path, configure, capsys
):
    lookups.merge_from_lookups(spark, odd_dir, str(tmp_path), Scope(["AAA"]))
    lookup_files = list_data_files(tmp_path / "lookups")
    stored_lookups = lookups.open_lookups(spark, f"{tmp_path}/lookups/initial")
    assert (
        lookups.merge_from_lookups(
            spark, odd_dir, str(tmp_path), Scope(["BBB"])
        ).count()
        > 0
    )
    assert (
        list_data_files(tmp_path / "lookups") == lookup_files
        and not spark.catalog.listTables()
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    flights, stations = (
        spark.read.parquet(f"{odd_dir}/{table}.parquet")
        for table in ["flights", "stations"]
    )
    departures = select_departures(flights, stations).checkpoint()
    merged = lookups.merge_with_lookups(departures, stored_lookups)
    merged.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("Bucketed: true") == 2
    assert_matches_sql(merged, sql.MERGE_DEPARTURES, odd_dir)

    matched_row = merged.filter(
        F.isnotnull("apt_hour_start") & F.isnotnull("obs_time")
    ).first()
    single_departure = departures.filter(F.col("src_seq") == matched_row.src_seq)
    duplicates = (
        single_departure.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
        )
        .drop("copy")
        .repartition(4)
    )
    merged = lookups.merge_with_lookups(
        departures.union(duplicates).checkpoint(), stored_lookups, min_crowded_rows=1
    )
    assert (
        max(
            partition["count"]
            for partition in merged.groupBy(F.spark_partition_id()).count().collect()
        )
        < 8_000
    )
    assert (
        merged.filter(F.col("src_seq") == matched_row.src_seq).collect()
        == [matched_row] * 20_001
    )


def test_refresh_rebuilds_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    hhmm_times = [100, 900, 1000, 1100, 1200]
    flights = [
        *[make_flight(clock=hhmm) for hhmm in hhmm_times],
        make_flight(origin="BBB"),
    ]
    hours = [
        make_airport_hour(0),
        make_airport_hour(8),
        make_airport_hour(9),
        make_airport_hour(9, ds_airport="BBB"),
    ]
    headers = ["Hour", "Scheduled Departures", "Scheduled Arrivals"]
    pages = [
        make_report_page(
            "AAA_2023-05-01.html",
            make_html_table(headers, [[8, 3, 4], [9, 30, 4], [10, 5, 6]]),
        ),
        make_report_page("AAA_2023-04-30.html", make_html_table(headers, [[24, 1, 1]])),
    ]
    input_dir = write_tables(tmp_path / "in", flights=flights, airport_hours=hours)
    output_dir = str(tmp_path / "out")
    assert {
        row.match_change
        for row in refresh.refresh_merged_departures(
            spark, input_dir, output_dir
        ).collect()
    } == {"same"}
    unaffected_files = list_data_files(f"{output_dir}/merged/ds_airport=BBB")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "refresh_hour_matches", lambda *args: 1 / 0)
        refresh.refresh_with_pages(
            spark.createDataFrame(pages, REPORT_PAGES), output_dir, "first"
        )
    changes = refresh.refresh_with_pages(
        spark.createDataFrame([], REPORT_PAGES), output_dir, "second"
    )
    assert [
        change
        for _, change in collect_sorted_tuples(changes, "src_seq", "match_change")
    ] == [*["lost", "same", "revised", "gained", "same", "same"]]
    assert_matches_sql(
        changes,
        sql.REFRESH_MERGED_DEPARTURES,
        write_tables(input_dir, report_pages=pages),
    )
    assert list_data_files(f"{output_dir}/merged/ds_airport=BBB") == unaffected_files
    audit = spark.read.parquet(f"{output_dir}/audits/refresh/delivery=second/matches")
    assert collect_sorted_tuples(
        audit, "ds_airport", "departure_rows", "row_difference", "no_hour"
    ) == [("AAA", 5, 0, 2)]

    rebuilt_files = list_data_files(f"{output_dir}/merged/ds_airport=AAA")
    refresh.refresh_merged_departures(spark, input_dir, output_dir)
    assert list_data_files(f"{output_dir}/merged/ds_airport=AAA") == rebuilt_files


# Synthetic merged CSV files with varying column orders and line endings, malformed values, and nonconforming names.
MERGED_FILES = {
    "AAA_2023.csv": "﻿DATE,FlightDate,Origin,DepDel15,ASPM_Hour,Extra,Tail_Number,NOAA_DATE,Rain\r\n"
    '2023-03-12 02:30:00,2023-03-12,AAA,1.0,12.0,x,"N,\r\n""1""",2023-03-12,1.0\r\n\r\n'
    "2023-03-12 01:00:00,12/03/2023,AAA,0.0,12.5,x,NA,soon,\r\n",
    "bbb_2024.csv": "DepDel15,DATE\n0.0,2024-01-01 10:00:00\n0.0,2024-01-01 10:00:00\n1.0",
    "AAA_2023 (1).csv": "DATE\n2023-01-01",
    "old/CCC_2019.csv": "DATE\n2019-01-01",
}


def test_refresh_shuffles_stored_departures_once(spark, tmp_path, monkeypatch, capsys):
    html_table = make_html_table(
        ["Hour", "Scheduled Departures", "Scheduled Arrivals"], [[9, 30, 4]]
    )
    input_dir = write_tables(
        tmp_path / "in",
        flights=[make_flight()],
        report_pages=[make_report_page("AAA_2023-05-01.html", html_table)],
    )
    original_write = DataFrameWriter.parquet

    def explain_staging_write(writer, path, **options):
        if path.endswith("merged_staging/rows"):
            writer._df.explain()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_staging_write)
    assert (
        refresh.refresh_merged_departures(spark, input_dir).first().match_change
        == "gained"
    )
    departures_plan = capsys.readouterr().out.partition("FileScan")[0]
    assert (
        departures_plan.count("- Exchange ") == 1 and "REBALANCE" not in departures_plan
    )
