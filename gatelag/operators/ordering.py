"""Order-dependent operations: row numbering, sort order checks, gap filling and the as-of join.

A window over a whole airport-year runs in one task, and the data is skewed: a hub can hold a third of all rows.
These operations partition their windows by *blocks* of adjacent rows instead, and carry state across
block boundaries through a summary with one row per block. Grouping columns must not be null.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.workspace import broadcast_if_small, checkpoint, computed_once

# `src_seq` is unique, so a range of this many values holds at most this many rows.
BLOCK_ROWS = 20_000
SAMPLED_KEYS_PER_BLOCK = 50
# Boundary values take about half a kilobyte per block.
MAX_BROADCAST_BLOCKS = 50_000
# The as-of join partitions by day to find the next report, and joins on time slots that hold one or two reports.
DAY_SECONDS = 24 * 3600
SLOT_SECONDS = 2 * 3600


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ascending with nulls last, and add each row's `block` and a `row_id` that increases within the block.

    `order_by` must end in a unique column, which keeps the range partitions balanced despite duplicate keys.
    Spark resamples the range bounds for every action, so the result is checkpointed to keep them stable.
    Sampling takes an extra pass, so checkpoint `df` first if it is expensive to compute.
    """
    ordered = df.orderBy(*[F.asc_nulls_last(key) for key in order_by])
    return checkpoint(
        ordered.withColumns(
            {"block": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()}
        )
    )


def _sort_key(order_by: Sequence[Column | str]) -> Column:
    """Build a composite sort key that orders by each column in turn, ascending with nulls last."""
    return F.struct(*[part for key in order_by for part in (F.isnull(key), key)])


def _find_bounds(keys: DataFrame, n_rows: int, n_blocks: int) -> DataFrame:
    """Return one row of ascending `sort_key` bounds for roughly equal blocks, estimated from a bounded sample."""
    sample = keys.sample(
        min(1.0, SAMPLED_KEYS_PER_BLOCK * n_blocks / max(n_rows, 1)), seed=0
    )
    stride = F.size("sample") / n_blocks
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(n_blocks - 1)),
        lambda n: F.get("sample", (n * stride).cast("int")),
    )
    return checkpoint(
        sample.agg(F.sort_array(F.collect_list("sort_key")).alias("sample")).select(
            bounds
        )
    )


def _with_block(keyed_df: DataFrame, bounds: DataFrame, n_blocks: int) -> DataFrame:
    """Add `block`, the number of bounds at or below `sort_key`, using a binary search in generated code."""
    keyed_df = keyed_df.withColumn("block", F.lit(0))
    block = F.col("block")
    for step in [1 << bit for bit in reversed(range((n_blocks - 1).bit_length()))]:
        # The lower bits of `block` are still 0, so bitwise OR acts as addition without the expensive overflow check.
        at_or_above_bound = F.col("sort_key") >= F.get(
            bounds.scalar(), block.bitwiseOR(step - 1)
        )
        keyed_df = keyed_df.withColumn(
            "block", block.bitwiseOR(F.when(at_or_above_bound, step).otherwise(0))
        )
    return keyed_df


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Sort by group and then `order_by`, ascending with nulls last, and add each row's `position` in its group.

    `order_by` must end in a unique column, which keeps the blocks balanced despite duplicate keys. One pass over
    just the keys determines the block bounds and sizes. The full rows are then computed once, shuffled once
    and never persisted, so `df` must be deterministic. There is at most one block per shuffle partition.
    """
    keyed_df = df.withColumn("sort_key", _sort_key([*by, *order_by]))
    sort_exprs = [F.asc_nulls_last(key) for key in order_by]
    with computed_once(keyed_df.select(*by, "sort_key")) as keys:
        n_rows = keys.count()
        if by and n_rows <= block_rows:
            group_window = Window.partitionBy(*by).orderBy(*sort_exprs)
            return df.withColumn(
                "position", F.row_number().over(group_window).cast("long")
            )

        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = max(2, min(math.ceil(n_rows / block_rows), n_partitions))
        bounds = _find_bounds(keys, n_rows, n_blocks)
        # Only a block's first group can start in an earlier block, so there is at most one offset per block.
        preceding_blocks = (
            Window.partitionBy(*by)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_offsets = checkpoint(
            _with_block(keys, bounds, n_blocks)
            .groupBy(*by, "block")
            .agg(F.count("*").alias("n_rows"))
            .select(
                *by,
                "block",
                F.sum("n_rows").over(preceding_blocks).alias("rows_before"),
            )
            .filter(F.isnotnull("rows_before"))
        )
    return (
        _with_block(keyed_df, bounds, n_blocks)
        .drop("sort_key")
        .repartitionById(n_blocks, "block")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("block", *by).orderBy(*sort_exprs)),
        )
        .join(F.broadcast(block_offsets), [*by, "block"], "left")
        .select(
            *df.columns,
            (F.col("position") + F.coalesce("rows_before", F.lit(0))).alias("position"),
        )
    )


def check_source_order(
    df: DataFrame, by: Sequence[str], keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `in_order` per group: whether the keys, each with nulls last, are non-decreasing in `src_seq` order."""
    block = F.floor(F.col("src_seq") / block_rows).alias("block")
    keyed_df = df.select(*by, "src_seq", block, _sort_key(keys).alias("key"))
    previous_key = F.lag("key").over(
        Window.partitionBy(*by, "block").orderBy("src_seq")
    )
    block_stats = (
        keyed_df.withColumn("steps_back", previous_key > F.col("key"))
        .groupBy(*by, "block")
        .agg(
            F.bool_or("steps_back").alias("steps_back"),
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
        )
    )
    previous_max = F.lag("highest").over(Window.partitionBy(*by).orderBy("block"))
    return (
        block_stats.withColumn(
            "steps_back", F.col("steps_back") | (previous_max > F.col("lowest"))
        )
        .groupBy(*by)
        .agg((F.count_if("steps_back") == 0).alias("in_order"))
    )


def with_nearest_non_null(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each null in `columns`, add the previous and next non-null values in `src_seq` order.

    The structs `<column>_before` and `<column>_after` hold that `value` and its `row_no`, or two nulls
    if there is none. All row numbers, including the row's own `row_no`, are relative to the start of the row's
    block. All `columns` must have the same type. `df` is checkpointed, so drop unused columns first.
    """
    block_window = Window.partitionBy(*by, "block").orderBy("src_seq")
    blocked_df = df.withColumn("block", F.floor(F.col("src_seq") / block_rows))
    # Cross-block row numbers are longs. Using the same type here avoids a struct cast per row and column.
    blocked_df = blocked_df.withColumn(
        "row_no", F.row_number().over(block_window).cast("long")
    )

    # Search within each block first. IGNORE NULLS is written as SQL because the Python functions don't
    # support it; an unbounded following frame would give the same result, but is rescanned for every row.
    non_null, nearest = {}, {}
    for column in columns:
        non_null[f"{column}_known"] = F.when(
            F.isnotnull(column), F.struct("row_no", F.col(column).alias("value"))
        )
        nearest[f"{column}_before"] = F.expr(
            f"lag(`{column}_known`) IGNORE NULLS"
        ).over(block_window)
        nearest[f"{column}_after"] = F.expr(
            f"lead(`{column}_known`) IGNORE NULLS"
        ).over(block_window)
    in_block = {
        f"{name}_in_block": F.when(F.isnull(name.rpartition("_")[0]), expr)
        for name, expr in nearest.items()
    }
    # The summaries and the result share this checkpoint, so the source is read, shuffled and sorted once.
    blocked_df = checkpoint(
        blocked_df.withColumns(non_null).withColumns(in_block).drop(*non_null)
    )

    # Summarise each block and column by its first and last non-null value.
    endpoints = []
    for column in columns:
        pos = F.when(F.isnotnull(column), F.col("row_no"))
        endpoints.append(
            F.struct(
                F.min(pos), F.min_by(column, pos), F.max(pos), F.max_by(column, pos)
            ).alias(column)
        )
    summaries = (
        blocked_df.groupBy(*by, "block")
        .agg(F.count("*").alias("n_rows"), *endpoints)
        .repartition(*by)
        .unpivot([*by, "block", "n_rows"], list(columns), "column", "ends")
        .select(*by, "block", "column", "n_rows", "ends.*")
        .toDF(*by, "block", "column", "n_rows", "first_at", "first", "last_at", "last")
    )

    # Use only the summaries to find the nearest non-null values outside each block's boundaries.
    series_window = Window.partitionBy(*by, "column")
    rows_before = F.col("rows_before")
    boundaries = summaries.withColumn(
        "rows_before",
        F.sum("n_rows").over(series_window.orderBy("block")) - F.col("n_rows"),
    )
    for side, endpoint, order in [
        ("before", "last", F.asc("block")),
        ("after", "first", F.desc("block")),
    ]:
        other_blocks = series_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        row_no = (
            F.last(rows_before + F.col(f"{endpoint}_at"), ignorenulls=True).over(
                other_blocks
            )
            - rows_before
        )
        value = F.last(endpoint, ignorenulls=True).over(other_blocks)
        boundaries = boundaries.withColumn(
            side, F.struct(row_no.alias("row_no"), value.alias("value"))
        )
    boundaries = (
        boundaries.groupBy(*by, "block")
        .pivot("column", list(columns))
        .agg(F.first("before").alias("before"), F.first("after").alias("after"))
    )
    return (
        blocked_df.join(
            broadcast_if_small(boundaries, MAX_BROADCAST_BLOCKS), [*by, "block"], "left"
        )
        .withColumns({name: F.coalesce(f"{name}_in_block", name) for name in nearest})
        .select(*df.columns, "row_no", *nearest)
    )


def interpolate(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Linearly interpolate nulls by row position in `src_seq` order, not by elapsed time, with no limit on gap length.

    Leading and trailing gaps take the nearest non-null value, and an all-null series stays null.
    """
    if not columns:
        return df
    row_no = F.col("row_no")
    fill_exprs = {}
    for column in columns:
        start = F.col(f"{column}_before.row_no")
        start_value = F.col(f"{column}_before.value")
        end = F.col(f"{column}_after.row_no")
        end_value = F.col(f"{column}_after.value")
        interpolated = start_value + (end_value - start_value) / (end - start) * (
            row_no - start
        )
        fill_exprs[column] = F.coalesce(column, interpolated, start_value, end_value)
    return (
        with_nearest_non_null(df, by, columns, block_rows)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def build_validity_spans(
    reports: DataFrame, by: Sequence[str], report_time: str, tolerance: timedelta
) -> DataFrame:
    """Build the right side of `asof_join` by adding a validity span to each report.

    A report is valid from its `report_time` until the next report, but no longer than `tolerance`. Reports with the
    same timestamp are deduplicated, keeping the highest `src_seq`. Each is exploded to one row per `slot` that its
    span overlaps. The result can be persisted and joined repeatedly, such as with each micro-batch of a stream.
    """
    if tolerance < timedelta(0):
        raise ValueError("The tolerance must not be negative.")
    start = F.col(report_time)
    value_columns = [
        column for column in reports.columns if column not in [*by, report_time]
    ]

    # A report shortly after midnight may end a span from the previous day, so replicate it into that day's partition.
    # A report followed by another with the same timestamp gets an empty span, so this window also deduplicates.
    report_day = _period(start, DAY_SECONDS)
    next_start = F.lead(report_time).over(
        Window.partitionBy("day", *by).orderBy(report_time, "src_seq")
    )
    slots = F.sequence(time_slot(start), time_slot(F.col("valid_through")))
    return (
        reports.withColumn(
            "day",
            F.explode(F.sequence(_period(start - tolerance, DAY_SECONDS), report_day)),
        )
        .withColumn(
            "valid_through",
            F.least(start + tolerance, next_start - timedelta(microseconds=1)),
        )
        .filter((F.col("day") == report_day) & (F.col("valid_through") >= start))
        .select(
            *by,
            report_time,
            *value_columns,
            "valid_through",
            F.explode(slots).alias("slot"),
        )
    )


def asof_join(
    events: DataFrame,
    spans: DataFrame,
    by: Sequence[str],
    event_time: str,
    report_time: str,
) -> DataFrame:
    """Left join each event to the full report whose validity span contains `event_time`.

    Spans never overlap, so each event appears exactly once. This is an equi-join on group and slot: the
    events need no window, and adaptive query execution splits skewed slots.
    """
    return join_spans(
        events.withColumn("slot", time_slot(F.col(event_time))),
        spans,
        by,
        event_time,
        report_time,
    )


def time_slot(timestamp: Column) -> Column:
    """Return the time slot containing `timestamp`, used as a join key for validity spans."""
    return _period(timestamp, SLOT_SECONDS)


def join_spans(
    events: DataFrame,
    spans: DataFrame,
    by: Sequence[str],
    event_time: str,
    report_time: str,
) -> DataFrame:
    """Run `asof_join` for events that already have a `slot` column and may be partitioned by it."""
    span_keys = {key: f"span_{key}" for key in [*by, "slot"]}
    key_conditions = [
        F.col(key) == F.col(span_key) for key, span_key in span_keys.items()
    ]
    in_span = F.col(event_time).between(F.col(report_time), F.col("valid_through"))
    joined = events.join(
        spans.drop("src_seq").withColumnsRenamed(span_keys),
        [*key_conditions, in_span],
        "left",
    )
    return joined.drop("slot", "valid_through", *span_keys.values())


def _period(timestamp: Column, seconds: int) -> Column:
    """Return the index of the `seconds`-long wall-clock period containing `timestamp`, in any session time zone."""
    return F.floor(
        (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long") / seconds
    )
