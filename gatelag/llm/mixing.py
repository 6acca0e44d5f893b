"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source, the weights are converted to a sampling rate per source, and each
document is emitted floor(rate) times, plus once more with probability equal to the rate's fractional
part. Sampling hashes the document id, so it is deterministic across reruns and task retries. Only built-in
functions are used, and texts are not shuffled as long as the source table is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import WORD_PATTERN
from gatelag.operators.ordering import with_position
from gatelag.workspace import broadcast_if_small, checkpoint

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0


def count_words(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_source_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Sum `size` per `source` and assign weights round-robin, ordered by source name with nulls last."""
    sources = checkpoint(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weight_idx = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weight_cycle]), weight_idx)
    return with_position(sources, [], ["source"]).select(
        "source", "source_size", weight.alias("weight")
    )


def plan_mix(
    sources: DataFrame, total_share: float = 1.0, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Compute the `target` size and sampling `rate` from one row per `source` with `source_size` and `weight`.

    A budget of `total_share` times the total size is allocated by weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed until no source exceeds its cap.
    If all sources are capped, the mix falls short of the budget. A zero or null size or weight gives a target of 0.
    """
    sources = checkpoint(
        sources.select("source", "source_size", "weight").fillna(
            0, ["source_size", "weight"]
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)

    # The size per unit of weight never decreases, so a capped source stays capped.
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(
                F.col("source_size") * float(total_share)
                - F.when(is_capped, cap).otherwise(0)
            ).alias("to_share"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        size_per_weight = max(size_per_weight, totals.to_share / totals.open_weight)
        n_capped = totals.n_full

    target = F.least(cap, weight * size_per_weight)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row of `docs` at its source's `rate` in `plan`, preserving all columns.

    Copies keep their `doc_id`. A null source is treated like any other, and sources missing from `plan` are
    dropped. Rows with the same id, including null, share one random draw. Empty input gives empty output.
    """
    rates = broadcast_if_small(
        plan.select(F.col("source").alias("planned_source"), "rate")
    )
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "row.doc_id"), 11
    ) / float(1 << 53)
    n_copies = F.floor("rate").cast("int") + (
        uniform_draw < F.col("rate") - F.floor("rate")
    ).cast("int")
    return (
        docs.select("source", F.struct("*").alias("row"))
        .join(rates, F.col("source").eqNullSafe(F.col("planned_source")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), n_copies)))
        .select("row.*")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1, and report the number of words sampled from each.

    Returns one row per input row, including duplicates: its `size` in words, its source's size and `target`,
    and `taken`, the total word count of its copies, which is 0 if the document was not sampled.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    row_id = F.monotonically_increasing_id().alias("row_id")
    doc_sizes = checkpoint(
        docs.select(row_id, "doc_id", "source", count_words("text").alias("size"))
    )
    plan = plan_mix(assign_source_weights(doc_sizes))
    sampled_sizes = (
        mix_sources(doc_sizes, plan)
        .withColumn("taken", F.col("size"))
        .unionByName(doc_sizes.withColumn("taken", F.lit(0)))
        .groupBy("row_id", "doc_id", "source", "size")
        .agg(F.sum("taken").alias("taken"))
    )
    targets = broadcast_if_small(plan.withColumnRenamed("source", "planned_source"))
    return sampled_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("planned_source"))
    ).select("doc_id", "size", "source_size", "target", "taken", "source", "rate")
