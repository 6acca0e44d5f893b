"""Tests for detecting and rebuilding corrupted airport-year partitions in a run's output tables."""

from pathlib import Path

from gatelag.functions.scope import Scope
from gatelag.plans.flights import process_flights
from gatelag.plans.inventory import (
    audit_stored_datasets,
    dataset_inventory,
    plan_repairs,
    repair_stored_datasets,
)
from tests.building import (
    list_data_files,
    make_flight,
    make_airport_hour,
    observation,
    collect_sorted_tuples,
    write_tables,
)


def test_repair_detects_each_corruption_type_and_rebuilds_only_affected_partitions(
    spark, tmp_path
):
    flights = [
        make_flight(),
        make_flight(clock=1100),
        make_flight(origin="BBB"),
        make_flight("2024-05-01", flight_year=2024),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        flights=flights,
        airport_hours=[make_airport_hour(9)],
        weather_obs=[observation()],
    )
    output_dir = str(tmp_path / "out")
    assert set(
        collect_sorted_tuples(dataset_inventory(spark, input_dir, output_dir), "status")
    ) == {("intact",)}

    def find_part_file(table: str) -> Path:
        return next(
            Path(output_dir, table, "ds_airport=AAA/ds_year=2023").glob("part-*")
        )

    # Simulate a truncated file, a duplicated file, an unlisted partition, and a stage rerun in isolation.
    weather_file, merged_file, hours_file = map(
        find_part_file, ["cleaned/weather", "merged", "cleaned/airport_hours"]
    )
    weather_file.write_bytes(weather_file.read_bytes()[:100])
    merged_file.with_name("part-copy.parquet").write_bytes(merged_file.read_bytes())
    unlisted_partition = Path(
        output_dir, "cleaned/airport_hours/ds_airport=CCC/ds_year=2023"
    )
    unlisted_partition.mkdir(parents=True)
    (unlisted_partition / hours_file.name).write_bytes(hours_file.read_bytes())
    write_tables(input_dir, flights=[*flights, make_flight(origin="BBB", clock=1200)])
    process_flights(spark, input_dir, output_dir, Scope(["BBB"]))
    unaffected_files = {
        file
        for file in list_data_files(output_dir)
        if "ds_year=2024" in file or "CCC" in file
    }

    repaired = repair_stored_datasets(spark, input_dir, output_dir).filter(
        "status != 'intact' OR status_after != 'intact'"
    )
    assert collect_sorted_tuples(
        repaired,
        "table_name",
        "ds_airport",
        "status",
        "found_rows",
        "status_after",
        "rows_after",
    ) == [
        ("cleaned/airport_hours", "CCC", "unlisted", 1, "unlisted", 1),
        ("cleaned/flights", "BBB", "stale", 1, "intact", 2),
        ("cleaned/weather", "AAA", "missing", 0, "intact", 1),
        ("merged", "AAA", "changed", 4, "intact", 2),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(output_dir)


def test_repair_plan_skips_intact_partitions_unless_airport_code_is_invalid(spark):
    rows = [
        ("AAA", 2019, "stale"),
        ("BBB", 2019, "intact"),
        ("BBB", 2023, "missing"),
        ("CCC", 2023, "unlisted"),
    ]
    findings = spark.createDataFrame(
        [*rows, (" aaa", 2024, "changed")], ["ds_airport", "ds_year", "status"]
    )
    assert [scope.name for scope in plan_repairs(findings)] == [
        "AAA_2019",
        "BBB_2023",
        "2024",
    ]


def test_large_scopes_have_valid_distinct_directory_names(tmp_path):
    names = {
        Scope([f"A{i}" for i in range(n_airports)], [2023]).name
        for n_airports in (500, 501)
    }
    for name in names:
        (tmp_path / name).mkdir()
    assert len(names) == 2


def test_audit_of_empty_directory_has_no_findings(spark, tmp_path):
    assert audit_stored_datasets(spark, str(tmp_path)).isEmpty()
