"""Exact quantiles, summary statistics, histograms and box plot statistics.

All of them operate on *value counts*: one row per group and distinct `value`, with its frequency `n`.
Counting uses partial aggregation, so the large table is scanned once and little data is shuffled. Spark's built-in
`percentile` would hold all of a group's values in one task's memory; ranking in blocks avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions.measures import TOLERANCE, snap_to_zero
from gatelag.workspace import checkpoint


def count_values(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count values per group and `measure`, including nulls. Checkpointed because every consumer reads them twice."""
    unpivoted = df.unpivot(list(by), list(measures), "measure", "value")
    counts = unpivoted.groupBy(
        *by, "measure", F.col("value").cast("double").alias("value")
    ).agg(F.count("*").alias("n"))
    return checkpoint(counts)


def rank_values(
    counts: DataFrame, by: Sequence[str], block_width: float = 1e-3
) -> DataFrame:
    """Add `n_below`, the count of smaller values in the group, and the group's `n_values` and `mean_value`.

    Null values are kept with a frequency of 0. Several rows may hold the same value. Values are ranked in
    log-scale blocks: `block_width` is an absolute width near zero and a relative width at larger magnitudes.
    """
    value, n = F.col("value"), F.col("n")
    log_magnitude = F.least(F.log1p(F.abs(value)), F.lit(1000.0))
    blocked_counts = counts.withColumns(
        {
            "block": F.coalesce(
                F.floor(F.signum(value) * log_magnitude / block_width), F.lit(0)
            ),
            "n": F.when(value.isNotNull(), n).otherwise(0),
        }
    )
    cumulative_window = Window.partitionBy(*by).orderBy("block")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats = (
        blocked_counts.groupBy(*by, "block")
        .agg(F.sum(n).alias("n"), F.sum(n * value).alias("total"))
        .select(
            *by,
            "block",
            F.sum(n).over(cumulative_window).alias("n_through_block"),
            F.sum(n).over(group_window).alias("n_values"),
            F.try_divide(
                F.sum("total").over(group_window), F.sum(n).over(group_window)
            ).alias("mean_value"),
        )
    )
    n_at_or_above = F.sum(n).over(
        Window.partitionBy(*by, "block").orderBy(value.desc())
    )
    return (
        blocked_counts.join(block_stats, [*by, "block"])
        .withColumn("n_below", F.col("n_through_block") - n_at_or_above)
        .drop("block", "n_through_block")
    )


def quantile(fraction: float | Column) -> Column:
    """Aggregate `rank_values` rows to the quantile interpolated at zero-based rank fraction * (n - 1)."""
    value, n_below = F.col("value"), F.col("n_below")
    rank = (F.col("n_values") - 1) * fraction
    lower = F.max(F.when(n_below <= F.floor(rank), value))
    upper = F.max(F.when(n_below <= F.ceil(rank), value))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(rank % 1)
    )


def describe(
    counts: DataFrame, by: Sequence[str], quantiles: dict[str, float]
) -> DataFrame:
    """Return counts, mean, sample standard deviation, min, max and named quantiles of each group's non-null values."""
    value, n = F.col("value"), F.col("n")
    squared_deviations = F.sum(n * F.pow(value - F.col("mean_value"), 2))
    return (
        rank_values(counts, by)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_values"),
            F.sum(F.when(value < 0, n).otherwise(0)).alias("n_negative"),
            snap_to_zero(F.max("mean_value")).alias("mean_value"),
            snap_to_zero(F.sqrt(F.try_divide(squared_deviations, F.sum(n) - 1))).alias(
                "std_value"
            ),
            snap_to_zero(F.min(value)).alias("min_value"),
            *[
                snap_to_zero(quantile(fraction)).alias(name)
                for name, fraction in quantiles.items()
            ],
            snap_to_zero(F.max(value)).alias("max_value"),
        )
    )


def trim_above_quantile(
    counts: DataFrame, by: Sequence[str], fraction: float | Column
) -> DataFrame:
    """Drop nulls and values above each group's quantile from the value counts."""
    cutoffs = rank_values(counts, by).groupBy(*by).agg(quantile(fraction).alias("cap"))
    return checkpoint(
        counts.join(cutoffs, list(by))
        .filter(F.col("value") <= F.col("cap") + TOLERANCE)
        .drop("cap")
    )


def histogram(
    counts: DataFrame, by: Sequence[str], bins: int, series: Sequence[str] = ()
) -> DataFrame:
    """Return `n_flights` in equal-width bins from each group's minimum to its maximum, including empty bins.

    Bins are left-closed and the last is closed on both sides. A constant group's range is padded by 0.5
    on each side. A group's `series` should be low-cardinality and are counted separately on the same bins.
    """
    counts = counts.filter(F.isnotnull("value"))
    keys = [*by, *series]
    low = F.col("low")
    high = F.col("high")
    width = F.col("width")
    bin_no = F.col("bin_no")
    padding = F.when(high - low <= TOLERANCE, 0.5).otherwise(0.0)
    group_window = Window.partitionBy(*by)
    ranges = (
        counts.groupBy(*keys)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .select(
            *keys,
            F.min(low).over(group_window).alias("low"),
            F.max(high).over(group_window).alias("high"),
        )
        .select(
            *keys,
            (low - padding).alias("low"),
            ((high - low + padding * 2) / bins).alias("width"),
        )
    )
    assigned_bin = F.least(
        F.floor((F.col("value") - low + TOLERANCE) / width) + 1, F.lit(bins)
    )
    bin_counts = (
        counts.join(ranges, keys)
        .groupBy(*keys, assigned_bin.cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(bin_counts, [*keys, "bin_no"], "left")
        .select(
            *keys,
            bin_no,
            snap_to_zero(low + (bin_no - 1) * width).alias("lower_edge"),
            snap_to_zero(low + bin_no * width).alias("upper_edge"),
            F.coalesce("n", F.lit(0)).alias("n_flights"),
        )
    )


def box_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return quartiles per group, with whiskers at the furthest values within 1.5 interquartile ranges of the box."""
    counts = counts.filter(F.isnotnull("value"))
    quartiles = (
        rank_values(counts, by)
        .groupBy(*by)
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median_value"),
            quantile(0.75).alias("q3"),
        )
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_whisker_length = (q3 - q1) * 1.5 + TOLERANCE
    inlier_value = F.when(
        value.between(q1 - max_whisker_length, q3 + max_whisker_length), value
    )
    return (
        counts.join(quartiles, list(by))
        .groupBy(*by, "q1", "median_value", "q3")
        .agg(
            F.sum("n").alias("n_values"),
            F.min(inlier_value).alias("low_whisker"),
            F.max(inlier_value).alias("high_whisker"),
        )
        .select(
            *by, "n_values", "low_whisker", "q1", "median_value", "q3", "high_whisker"
        )
    )
