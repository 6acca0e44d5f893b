"""Test table manifests, cleanup of intermediate results and directory listing on executors."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from gatelag.operators.partitions import PartitionedTable, merge_into_table
from gatelag.plans.merge import merge_departures
from gatelag.plans.weather import clean_weather
from gatelag.workspace import (
    StoragePath,
    checkpoint,
    removing_intermediates,
    run_concurrently,
    get_checkpoint_dir,
    store_intermediate,
)
from tests.building import (
    list_data_files,
    make_flight,
    observation,
    collect_sorted_tuples,
    write_tables,
)

SCHEMA = StructType().add("value", "string").add("part", "string")


def make_partitioned_df(spark, **values):
    return spark.createDataFrame(
        [
            (value, part)
            for part, part_values in values.items()
            for value in part_values
        ],
        SCHEMA,
    )


def list_checkpoint_files(spark) -> set[Path]:
    checkpoint_dirs = [
        get_checkpoint_dir(spark),
        spark.sparkContext.getCheckpointDir().removeprefix("file:"),
    ]
    return {
        path
        for directory in checkpoint_dirs
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    "file_format, options", [("parquet", {}), ("csv", {"header": True})]
)
def test_emptied_partition_is_removed_from_manifest_and_rewritten_once(
    spark, tmp_path, file_format, options
):
    table = PartitionedTable(
        spark, f"{tmp_path}/a b", SCHEMA, ["part"], file_format, **options
    )
    assert table.manifest().isEmpty()
    table.replace(
        make_partitioned_df(spark, a=["1", "two\nlines"], c=["4"], **{"b/+%": ["3"]})
    )
    assert collect_sorted_tuples(table.manifest(), "part", "n_rows") == [
        ("a", 2),
        ("b/+%", 1),
        ("c", 1),
    ]

    assert table.replace(
        make_partitioned_df(spark, a=["5"]), "part={a,b*}"
    ).collect() == [("5", "a")]
    assert collect_sorted_tuples(table.manifest(), "part", "n_rows") == [
        ("a", 1),
        ("c", 1),
    ]
    assert collect_sorted_tuples(table.read(), "value") == [("4",), ("5",)]
    empty_partition_files = {
        file for file in list_data_files(tmp_path) if "part=b" in file
    }
    table.replace(make_partitioned_df(spark, a=["6"]))
    assert empty_partition_files and empty_partition_files <= list_data_files(tmp_path)
    assert collect_sorted_tuples(table.manifest(), "part", "n_rows") == [("a", 1)]


def test_reads_and_reruns_stay_correct_after_failure_before_manifest_update(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["part"])
    table.replace(make_partitioned_df(spark, a=["1"], b=["2"]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_record", lambda entries: 1 / 0)
        table.replace(make_partitioned_df(spark, a=["3"], b=["4", "5"], c=["6"]))
    assert collect_sorted_tuples(table.manifest(), "part", "n_rows") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]
    assert table.replace(make_partitioned_df(spark, a=["7"])).collect() == [("7", "a")]


def test_missing_manifest_is_created_without_globbing_part_files(
    spark, tmp_path, monkeypatch
):
    make_partitioned_df(spark, a=["1"], b=["2"], c=["3"]).write.partitionBy(
        "part"
    ).parquet(f"{tmp_path}/table")
    table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA, ["part"])
    globbed_paths = []
    original_glob = StoragePath.glob
    monkeypatch.setattr(
        StoragePath,
        "glob",
        lambda *args: globbed_paths.extend(original_glob(*args))
        or original_glob(*args),
    )
    table.replace(make_partitioned_df(spark, a=["4"]), "part={a,b}")
    assert {path.rpartition("/")[2] for path in globbed_paths} == {"part=a", "part=b"}

    table.rebuild(
        make_partitioned_df(spark, c=["any"]), lambda existing: existing.union(existing)
    )
    assert collect_sorted_tuples(table.manifest(), "part", "n_rows") == [
        ("a", 1),
        ("c", 2),
    ]
    assert table.replace(make_partitioned_df(spark, a=["5"])).collect() == [("5", "a")]


def test_read_touched_handles_nulls_and_special_characters_in_partition_keys(
    spark, tmp_path
):
    keys = [
        None,
        "a b+c",
        "x,y",
        "%41",
        *[f"k{char}" for char in "\t\"#%'*/:=?[\\]^{}<|~"],
    ]
    schema = (
        StructType()
        .add("value", "long")
        .add("part", "string")
        .add("day", "date")
        .add("shard", "integer")
    )
    existing_rows = [
        (i, key, date(2023, 5, 1) if i % 2 else None, -1) for i, key in enumerate(keys)
    ]
    table = PartitionedTable(
        spark, f"{tmp_path}/table", schema, ["part", "day", "shard"]
    )
    updates = spark.createDataFrame(
        [*existing_rows, (0, "", None, -1), (0, "not stored", None, 0)], schema
    )
    assert table.read_touched(updates).isEmpty()

    unaffected_row = (-1, "k", date(2023, 5, 1), -1)
    spark.createDataFrame([*existing_rows, unaffected_row], schema).write.partitionBy(
        table.partition_by
    ).parquet(table.path)
    assert sorted(table.read_touched(updates).collect()) == existing_rows
    assert table.read_touched(updates.limit(0)).isEmpty()


def test_merge_lists_only_affected_partitions(spark, tmp_path):
    path = f"{tmp_path}/table"
    make_partitioned_df(spark, a=["1"], b=["2"]).write.partitionBy("part").parquet(path)
    # A conflicting directory layout makes partition discovery fail if the whole table is listed.
    make_partitioned_df(spark, c=["3"]).write.parquet(f"{path}/other=layout")
    merge_into_table(
        make_partitioned_df(spark, a=["4"], c=["5"]),
        path,
        ["part"],
        lambda existing, new: existing.unionByName(new),
    )
    merged = PartitionedTable(spark, path, SCHEMA, ["part"]).read_touched(
        make_partitioned_df(spark, a=[""], b=[""], c=[""])
    )
    assert collect_sorted_tuples(merged, "part", "value") == [
        ("a", "1"),
        ("a", "4"),
        ("b", "2"),
        ("c", "5"),
    ]


def test_intermediates_are_removed_only_when_their_context_exits(spark):
    outer_df = checkpoint(spark.range(3))
    files_before = list_checkpoint_files(spark)
    with pytest.raises(InterruptedError), removing_intermediates():
        checkpointed_dfs = run_concurrently(
            spark,
            lambda task: task(),
            [lambda: checkpoint(outer_df), lambda: checkpoint(outer_df)],
        )
        with removing_intermediates():
            assert store_intermediate(checkpointed_dfs[0], "numbers").count() == 3
        assert [df.count() for df in checkpointed_dfs] == [
            3,
            3,
        ] and list_checkpoint_files(spark) > files_before
        raise InterruptedError
    assert list_checkpoint_files(spark) <= files_before and outer_df.count() == 3


@pytest.mark.parametrize("job", [clean_weather, merge_departures])
def test_job_leaves_no_checkpoint_files_after_writing_output(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, flights=[make_flight()], weather_obs=[observation()]
    )
    files_before = list_checkpoint_files(spark)
    assert collect_sorted_tuples(job(spark, data_dir, data_dir), "humidity") == [(50,)]
    assert list_checkpoint_files(spark) <= files_before


NESTED_FILES = {
    f"{run}/raw html/{day}.html": "<p>é</p>" * day
    for run in ["a", "b+c", "d/e"]
    for day in range(3)
}
HIDDEN_FILES = {"_SUCCESS": "", "a/.1.html.crc": "x", "_temporary/0.html": "x"}
