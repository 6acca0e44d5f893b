"""Test the block-wise operators against pandas and NumPy references computed over entire groups."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatelag.functions.parsing import (
    normalize_code,
    parse_date,
    parse_number,
    parse_time,
)
from gatelag.functions.scope import Scope
from gatelag.operators import audits
from gatelag.operators.audits import compare_columns, count_infinite, count_duplicates
from gatelag.operators.distributions import (
    box_stats,
    count_values,
    describe,
    histogram,
    trim_above_quantile,
)
from gatelag.operators.ordering import (
    asof_join,
    check_source_order,
    interpolate,
    build_validity_spans,
    with_position,
)
from gatelag.operators.partitions import merge_into_table
from gatelag.workspace import StoragePath, broadcast_if_small, new_scratch_path
from tests.building import list_data_files, collect_sorted_tuples

SEEDS = [1, 2]


def to_shuffled_spark_df(spark, pdf: pd.DataFrame):
    """Convert a pandas DataFrame to Spark in random row order, mapping NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1, random_state=0), preserve_index=False)
    )


def generate_random_series(seed: int, size: int = 300) -> pd.DataFrame:
    """Generate series with a skewed group, a single-row group, ties, gaps of varying length and an all-null column."""
    rng = np.random.default_rng(seed)
    return pd.DataFrame(
        {
            "group": ["single", *rng.choice(["hub", "hub", "hub", "a", "b"], size - 1)],
            "src_seq": np.cumsum(rng.integers(1, 6, size)) - 200,
            "dense": np.where(
                rng.random(size) < 0.3, np.nan, rng.normal(0, 20, size).round()
            ),
            "sparse": np.where(rng.random(size) < 0.95, np.nan, rng.normal(5, 1, size)),
            "absent": np.nan,
        }
    )


@pytest.mark.parametrize("seed, block_rows", [(1, 1), (2, 25), (3, 10**6)])
def test_interpolation_matches_pandas(spark, seed, block_rows):
    rows = generate_random_series(seed)
    columns = ["dense", "sparse", "absent"]
    interpolated = (
        interpolate(to_shuffled_spark_df(spark, rows), ["group"], columns, block_rows)
        .orderBy("src_seq")
        .toPandas()
    )
    expected = rows.groupby("group")[columns].transform(
        lambda series: series.interpolate(limit_direction="both")
    )
    np.testing.assert_allclose(interpolated[columns].astype(float), expected, atol=1e-9)


@pytest.mark.parametrize("seed, block_rows", [(1, 1), (2, 100), (3, 10**6)])
def test_positions_match_a_stable_sort(spark, seed, block_rows):
    rows = generate_random_series(seed)
    numbered = with_position(
        to_shuffled_spark_df(spark, rows), ["group"], ["dense", "src_seq"], block_rows
    )
    numbered = numbered.orderBy("src_seq").toPandas()
    expected = (
        rows.sort_values("dense", kind="stable")
        .groupby("group")
        .cumcount()
        .sort_index()
        + 1
    )
    assert list(numbered["position"]) == list(expected)


def test_with_position_splits_skewed_group_across_partitions(spark):
    skewed_df = spark.range(2000).select(
        F.lit("hub").alias("group"), F.lit(0).alias("key"), "id"
    )
    partition_counts = (
        with_position(skewed_df, ["group"], ["key", "id"], 500)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 800


def test_with_position_evaluates_and_shuffles_full_rows_once(spark, capsys):
    udf_calls = spark.sparkContext.accumulator(0)
    payload_udf = F.udf(lambda _: udf_calls.add(1), "string", useArrow=False)
    df = spark.range(300).select(
        (F.col("id") % 3).alias("group"), "id", payload_udf("id").alias("payload")
    )
    numbered = with_position(df, ["group"], [-F.col("id")], 50)
    assert [row.id for row in numbered.collect()] == [
        id for group in range(3) for id in range(297 + group, -1, -3)
    ]
    assert udf_calls.value == 300

    numbered.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("block_rows", [1, 2, 100])
def test_source_order_is_checked_across_block_boundaries(spark, block_rows):
    series = {
        "sorted": [1, 1, 2, None],
        "border": [1, 3, 2, 4],
        "inside": [2, 1, 3, 4],
        "null": [None, 1],
        "one": [1],
    }
    rows = [
        (group, seq, key)
        for group, keys in series.items()
        for seq, key in enumerate(keys)
    ]
    df = spark.createDataFrame(rows, "group string, src_seq long, key int")
    is_sorted = dict(check_source_order(df, ["group"], ["key"], block_rows).collect())
    assert is_sorted == {
        "sorted": True,
        "border": False,
        "inside": False,
        "null": False,
        "one": True,
    }


@pytest.mark.parametrize("minutes", [0, 90, 3000])
def test_asof_join_matches_pandas(spark, minutes):
    rng = np.random.default_rng(minutes)
    tolerance = timedelta(minutes=minutes)
    reports = generate_random_series(1)
    events = generate_random_series(2)[["group", "src_seq"]]
    reports["minute"], events["minute"] = rng.integers(0, 700, (2, 300)) * 30
    reports["report"] = reports["src_seq"]

    timestamp = F.timestamp_add(
        "MINUTE", "minute", F.lit("2024-03-05").cast("timestamp_ntz")
    )
    right = (
        to_shuffled_spark_df(spark, reports)
        .withColumn("reported", timestamp)
        .drop("minute")
    )
    spans = build_validity_spans(right, ["group"], "reported", tolerance)
    joined = asof_join(
        to_shuffled_spark_df(spark, events).withColumn("time", timestamp),
        spans,
        ["group"],
        "time",
        "reported",
    )

    sorted_inputs = [
        pdf.sort_values("minute", kind="stable")
        for pdf in [events, reports.drop(columns="src_seq")]
    ]
    expected = pd.merge_asof(
        *sorted_inputs, on="minute", by="group", tolerance=minutes
    ).sort_values("src_seq")
    actual = (
        joined.orderBy("src_seq").select("report", "dense").toPandas().astype(float)
    )
    np.testing.assert_array_equal(actual, expected[["report", "dense"]])


@pytest.mark.parametrize("seed", SEEDS)
def test_summary_statistics_match_pandas(spark, seed):
    rows = generate_random_series(seed)
    columns = ["absent", "dense", "sparse"]
    counts = count_values(to_shuffled_spark_df(spark, rows), ["group"], columns)
    summary = describe(
        counts, ["group", "measure"], {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )
    actual = (
        summary.orderBy("group", "measure")
        .drop("group", "measure", "n_negative")
        .toPandas()
        .astype(float)
    )
    expected = (
        rows.melt("group", columns)
        .groupby(["group", "variable"])["value"]
        .describe([0.01, 0.5, 0.99])
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_trimmed_histogram_matches_numpy(spark):
    values = np.random.default_rng(1).exponential(10, 400)
    rows = pd.DataFrame(
        {"group": ["varied"] * 400 + ["constant"] * 3, "x": [*values, 7, 7, 7]}
    )
    trimmed = trim_above_quantile(
        count_values(to_shuffled_spark_df(spark, rows), ["group"], ["x"]),
        ["group"],
        0.9,
    )
    bins = histogram(trimmed, ["group"], 8).orderBy("bin_no").toPandas()
    for group, data in [
        ("varied", values[values <= np.quantile(values, 0.9)]),
        ("constant", [7, 7, 7]),
    ]:
        counts, edges = np.histogram(data, 8)
        assert list(bins[bins.group == group].n_flights) == list(counts)
        np.testing.assert_allclose(bins[bins.group == group].upper_edge, edges[1:])


def test_box_plot_whiskers_exclude_outliers(spark):
    df = spark.createDataFrame(
        [("a", value) for value in [1, 2, 3, 4, 100, None]], "group string, x int"
    )
    assert box_stats(count_values(df, ["group"], ["x"]), ["group"]).collect() == [
        ("a", 5, 1, 2, 3, 4, 4)
    ]


def test_table_audits(spark):
    rows = [("a", None, 1.0)] * 3 + [
        ("a", 1, 1.0),
        ("a", 1, float("-inf")),
        ("a", 2, None),
    ]
    df = spark.createDataFrame(rows, "group string, key int, x double")
    assert count_duplicates(df, ["group"], ["key"], ["x"]).collect() == [
        ("a", 6, 2, 2, 5)
    ]
    assert collect_sorted_tuples(
        count_infinite(df, ["group"], df.columns), "column_name", "n_infinite"
    ) == [("key", 0), ("x", 1)]
    assert compare_columns(df, ["group"], ["key", "x"], ["key", "y"]).collect() == [
        ("a", 6, 2, ["y"], ["x"])
    ]


@pytest.mark.parametrize(
    "parse, accepted, refused",
    [
        (
            parse_number,
            {" -1.5e1 ": "-15.0", ".5": "0.5", "7.": "7.0"},
            ["1d", "1f", "NaN", "inf", "1,0", "", "1\n"],
        ),
        (
            parse_date,
            {"2024-02-29": "2024-02-29"},
            ["2023-02-29", "2024-1-5", "2024-01-05T", "0000-01-01"],
        ),
        (
            parse_time,
            {"2024-03-10T02:35:00": "2024-03-10 02:35:00"},
            ["2024-03-10 02:35:00", "2024-03-10T24:00:00"],
        ),
        (normalize_code, {"\t jfk \n": "JFK"}, [None]),
    ],
)
def test_parsers_accept_valid_text_and_return_null_otherwise(
    spark, parse, accepted, refused
):
    df = spark.createDataFrame(
        [(text,) for text in [*accepted, *refused]], "text string"
    )
    parsed = dict(df.select("text", parse(F.col("text")).cast("string")).collect())
    assert parsed == accepted | dict.fromkeys(refused)


def test_scope_builds_name_and_rejects_invalid_airports():
    assert [Scope().name, Scope([" jfk", "ATL"], [2023]).name] == [
        "all",
        "ATL-JFK_2023",
    ]
    for airports in ["JFK", ["../x"]]:
        with pytest.raises(ValueError):
            Scope(airports)


def test_lookup_is_broadcast_only_within_row_limit(spark, capsys):
    for max_rows, expect_hint in [(10, True), (9, False)]:
        spark.range(5).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        ).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_merge_recovers_from_interruption_after_staging(spark, tmp_path, monkeypatch):
    path = tmp_path / "table"

    def merge(*rows):
        updates = spark.createDataFrame(rows, "value int, part string")
        merge_into_table(
            updates,
            str(path),
            ["part"],
            lambda existing, new: existing.unionByName(new).distinct(),
        )

    merge((1, "a"), (2, "b"))
    files_before = list_data_files(path / "part=b")

    original_touch = StoragePath.touch

    def touch_then_fail(marker):
        original_touch(marker)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "touch", touch_then_fail)
        merge((3, "a"))
    # Simulate the worst-case failure: the old partition is deleted but its replacement is not yet in place.
    spark.createDataFrame([], "value int").write.mode("overwrite").parquet(
        str(path / "part=a")
    )

    merge((4, "c"))
    assert collect_sorted_tuples(spark.read.parquet(str(path)), "value", "part") == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "c"),
    ]
    assert list_data_files(path / "part=b") == files_before


@pytest.mark.parametrize(
    "max_rows, join", [(100, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_count_duplicates_prefilters_by_key_hash_and_handles_collisions(
    spark, monkeypatch, capsys, max_rows, join
):
    monkeypatch.setattr(audits, "MAX_BROADCAST_ROWS", max_rows, raising=False)
    # Spark's hash functions skip nulls, so the first two keys collide.
    rows = [
        ("a", 1, None, 1.0),
        ("a", None, 1, 1.0),
        ("a", 2, 2, 0.0),
        ("a", 2, 2, -0.0),
        ("a", 2, 2, 5.0),
    ]
    rows += [("b", 2, 2, 0.0), *[(None, None, None, float("nan"))] * 3]
    df = spark.createDataFrame(rows, "group string, left int, right int, x double")
    duplicate_counts = count_duplicates(df, ["group"], ["left", "right"], ["x"])
    duplicate_counts.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_tuples(duplicate_counts, *duplicate_counts.columns) == [
        (None, 3, 2, 1, 3),
        ("a", 5, 1, 1, 3),
        ("b", 1, 0, 0, 0),
    ]
    keyless_counts = count_duplicates(df, ["group"], [], ["left", "right", "x"])
    assert collect_sorted_tuples(keyless_counts, *keyless_counts.columns) == [
        (None, 3, 2, 1, 3),
        ("a", 5, 1, 1, 5),
        ("b", 1, 0, 0, 0),
    ]


def test_validity_spans_deduplicate_timestamps_in_one_shuffle(spark, capsys):
    rows = [
        (3, "2023-05-02 00:10:00"),
        (1, "2023-05-02 00:10:00"),
        (2, "2023-05-01 23:50:00"),
        (4, None),
    ]
    reports = spark.createDataFrame(rows, "src_seq long, time string").withColumn(
        "site", F.lit("a")
    )
    reports = reports.withColumn("time", F.col("time").cast("timestamp_ntz"))
    spans = build_validity_spans(reports, ["site"], "time", timedelta(minutes=90))
    spans.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    span_ends = spans.withColumn("end", F.col("valid_through").cast("string"))
    cross_bucket_rows = [(2, "2023-05-02 00:09:59.999999")] * 2
    assert collect_sorted_tuples(span_ends, "src_seq", "end") == [
        *cross_bucket_rows,
        (3, "2023-05-02 01:40:00"),
    ]


def test_block_lookup_codegen_avoids_checked_arithmetic(spark, configure, capsys):
    configure({"spark.sql.adaptive.enabled": False})
    with_position(spark.range(200), [], ["id"], 50).explain("codegen")
    [lookup_code] = [
        stage
        for stage in capsys.readouterr().out.split("== Subtree")
        if "range_nextIndex" in stage
    ]
    assert "addExact" not in lookup_code and "subtractExact" not in lookup_code
