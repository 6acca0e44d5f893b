"""Co-partition timestamped events and their lookup tables so that several joins share one shuffle.

A *time block* is a range of consecutive periods, ordered by group and time and sized so that all blocks hold roughly
the same number of events. Joins with `TIME_BLOCK` among their keys need no further shuffle, and their result can be
written per group without repartitioning. Group columns must not be null.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.workspace import MAX_BROADCAST_ROWS, checkpoint

TIME_BLOCK = "time_block"
PERIOD_SECONDS = 8 * 24 * 3600
UNTIMED_PERIOD = -(1 << 62)
# Target one block per shuffle partition, with the block size clamped to these bounds.
MIN_BLOCK_EVENTS = 10_000
MAX_BLOCK_EVENTS = 150_000
# Caps the lookup rows per block when events are sparse: about 100,000 rows for an hourly source.
MAX_BLOCK_PERIODS = 512


def _period(time_col: str, offset: timedelta = timedelta(0)) -> Column:
    """Return the index of the wall-clock period containing `time_col` plus `offset`."""
    seconds = (
        F.col(time_col) - F.lit("1970-01-01").cast("timestamp_ntz") + offset
    ).cast("long")
    return F.floor(seconds / PERIOD_SECONDS)


class TimeBlocks(NamedTuple):
    """A partitioning plan mapping each group's non-empty `period` to its `first_block` and block count, `n_parts`."""

    layout: DataFrame
    by: Sequence[str]
    n_blocks: int

    def deal_events(self, events: DataFrame, time_col: str) -> DataFrame:
        """Assign each event to one `TIME_BLOCK` and repartition by it. Skewed periods are salted by `src_seq`."""
        bucketed_df = events.withColumn(
            "period", F.coalesce(_period(time_col), F.lit(UNTIMED_PERIOD))
        )
        block_id = F.col("first_block") + F.pmod(F.hash("src_seq"), "n_parts")
        assigned_df = bucketed_df.join(
            self.layout, [*self.by, "period"], "left"
        ).withColumn(TIME_BLOCK, block_id)
        return assigned_df.select(*events.columns, TIME_BLOCK).repartitionById(
            self.n_blocks, TIME_BLOCK
        )

    def deal_lookup(
        self,
        lookup: DataFrame,
        time_col: str,
        min_offset: timedelta,
        max_offset: timedelta,
    ) -> DataFrame:
        """Replicate each row to every `TIME_BLOCK` that may hold events `min_offset` to `max_offset` after `time_col`.

        Within a block, a row appears once for each period that overlaps this range.
        """
        bucketed_df = lookup.withColumn(
            "period",
            F.explode(
                F.sequence(_period(time_col, min_offset), _period(time_col, max_offset))
            ),
        )
        block_ids = F.sequence(
            "first_block", F.col("first_block") + F.col("n_parts") - 1
        )
        assigned_df = bucketed_df.join(self.layout, [*self.by, "period"]).withColumn(
            TIME_BLOCK, F.explode(block_ids)
        )
        return assigned_df.select(*lookup.columns, TIME_BLOCK).repartitionById(
            self.n_blocks, TIME_BLOCK
        )


def plan_time_blocks(events: DataFrame, by: Sequence[str], time_col: str) -> TimeBlocks:
    """Plan blocks in one pass over the events' group keys and times, which must not change before `deal_events`."""
    period = F.coalesce(_period(time_col), F.lit(UNTIMED_PERIOD)).alias("period")
    n_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # These unpartitioned windows process only one row per group and period.
    window = Window.orderBy(*by, "period")
    n_events = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    block_size = F.least(
        F.greatest(n_events / n_partitions, F.lit(MIN_BLOCK_EVENTS)),
        F.lit(MAX_BLOCK_EVENTS),
    )

    # A period that exceeds the block size starts a new block and shares its blocks with no other period.
    fill_ratio = F.col("share")
    n_parts = F.col("n_parts")
    weight = F.when(n_parts > 1, n_parts + 1).otherwise(
        F.greatest(fill_ratio, F.lit(1 / MAX_BLOCK_PERIODS))
    )
    block_offset = F.coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    layout = checkpoint(
        events.groupBy(*by, period)
        .count()
        .withColumn("share", F.col("count") / block_size)
        .withColumn("n_parts", F.ceil(fill_ratio).cast("int"))
        .select(
            *by,
            "period",
            n_parts,
            (block_offset.cast("int") + (n_parts > 1).cast("int")).alias("first_block"),
        )
    )
    n_periods, n_blocks = layout.agg(
        F.count("*"), F.max(F.col("first_block") + n_parts)
    ).first()
    return TimeBlocks(
        F.broadcast(layout) if n_periods <= MAX_BROADCAST_ROWS else layout,
        by,
        max(n_blocks or 0, 2),
    )
