"""Test that jobs avoid redundant scans, materialisation and shuffles."""

from datetime import datetime

from pyspark.sql import functions as F

from gatelag.operators import audits, unknown_columns
from gatelag.plans import merge
from gatelag.schemas import CLEANED_FLIGHTS, CLEANED_HOURS, CLEANED_WEATHER, MERGED
from tests.building import collect_sorted_tuples


def test_drop_empty_unknown_uses_precomputed_counts_without_rescanning(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "a", None), (2, "b", None), (2, None, None)],
        "key int, slot string, spare int",
    )
    df = unknown_columns.pack_unknown_columns(df, ["key"])
    counts = df.groupBy("key").agg(unknown_columns.count_unknown(df)).drop("key")
    fail_on_scan_df = df.filter(F.assert_true(F.col("key") < 0).isNull())
    result = unknown_columns.drop_empty_unknown(fail_on_scan_df, str(tmp_path), counts)
    assert unknown_columns.unknown_column_names(result) == ["slot"]
    audit_rows = sorted(
        map(tuple, spark.read.parquet(f"{tmp_path}/unknown_columns").collect())
    )
    assert audit_rows == [("slot", "string", 2, True), ("spare", "int", 0, False)]


def test_column_audits_scan_input_once(spark):
    df = spark.createDataFrame(
        [("a", 1, float("-inf")), ("a", None, 2.0)], "group string, n int, x double"
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    tables = audits.audit_columns(
        df.mapInArrow(count_rows, df.schema), ["group"], ["n", "x"], ["n", "y"]
    )
    assert {
        name: sorted(map(tuple, table.collect())) for name, table in tables.items()
    } == {
        "missing_values": [("a", "n", 2, 1, 50.0), ("a", "x", 2, 0, 0.0)],
        "numbers": [("a", "n", 0), ("a", "x", 1)],
        "columns": [("a", 2, 2, ["x"], ["y"])],
    }
    assert rows_scanned.value == 2


def test_merge_does_not_rematerialise_stored_flights(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(merge, "computed_once")
    departure = {
        "ds_airport": "AAA",
        "ds_year": 2023,
        "src_seq": 1,
        "origin": "AAA",
        "sched_dep": datetime(2023, 5, 1),
    }
    rows = [
        departure,
        departure | {"src_seq": 2, "origin": "ZZZ"},
        departure | {"src_seq": 3, "sched_dep": None},
    ]
    flights = spark.createDataFrame(rows, CLEANED_FLIGHTS)
    hours, weather = (
        spark.createDataFrame([], schema) for schema in [CLEANED_HOURS, CLEANED_WEATHER]
    )
    merged = merge.store_merge(
        flights, hours, lambda: weather, str(tmp_path), from_stored=True
    )
    assert merged.columns == MERGED.names and collect_sorted_tuples(
        merged, "src_seq"
    ) == [(1,)]
    key_audit = spark.read.parquet(f"{tmp_path}/audits/all/merge_departures/keys")
    assert collect_sorted_tuples(key_audit, "flight_rows", "null_flight_times") == [
        (3, 1)
    ]
