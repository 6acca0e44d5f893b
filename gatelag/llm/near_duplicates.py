"""Near-duplicate detection with DartMinHash (Christiani, 2020) and exact verification.

Each document is represented as a weighted set of five-word shingles, where a shingle that occurs n times
has weight 1 + ln n. Two documents share an edge if their weighted Jaccard similarity (the sum of minimum
weights over the sum of maximum weights) meets the threshold. A duplicate class is a connected component.

Locality-sensitive hashing (LSH) splits signatures into bands and buckets documents that match in a band.
Each member is first compared with its bucket's lowest id and, if still unmatched, with one block of the
bucket. This merges even very large duplicate classes at linear cost. Only the remaining unmatched members
are compared with the whole bucket, in tiles of bounded size. No similar pair that shares a bucket is
missed, and no edge relies on signatures alone.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import (
    HASH_FACTOR,
    mix64,
    split_words,
    iter_text_slices,
    window_hashes,
)
from gatelag.workspace import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# The LSH false negative rate is 1 in 17,000 at a similarity of 0.8, and 1 in 4 million at 0.85.
N_BANDS = 32
ROWS_PER_BAND = 6
# A tile compares two blocks of a bucket, each limited to roughly this many documents or characters.
BLOCK_DOCS = 256
BLOCK_CHARS = 4 << 20
SLICE_BYTES = 1 << 20
# Even a short document needs about a thousand darts, so signatures are computed in small batches.
SIGNATURE_BATCH_DOCS = 32
# Number of salt values used to spread one document's edges across join keys.
LINK_SALTS = 256
EPSILON = 1e-9
# Inverse CDF sampling: the number of thresholds that a uniform 64-bit integer exceeds is Poisson(1) distributed.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]) * 2.0**64
).astype(np.uint64)

WeightedSet = tuple[np.ndarray, np.ndarray]


def weighted_shingles(texts: pa.Array) -> list[WeightedSet]:
    """Return each text's distinct shingle hashes and weights. A text of under five words is a single shingle."""
    words = split_words(texts)
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.zeros(len(words.codes) + SHINGLE_WORDS * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + SHINGLE_WORDS * words.owners()] = (
        words.hashes()[words.codes]
    )
    shingles = window_hashes(padded, SHINGLE_WORDS)
    starts = words.bounds[:-1] + SHINGLE_WORDS * np.arange(len(texts))
    ends = starts + np.maximum(np.diff(words.bounds) - SHINGLE_WORDS + 1, 1)
    shingle_counts = (
        np.unique(shingles[start:end], return_counts=True)
        for start, end in zip(starts, ends)
    )
    return [(elements, 1 + np.log(counts)) for elements, counts in shingle_counts]


def _flatten_sets(sets: list[WeightedSet]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten weighted sets into parallel arrays of set indices, elements and weights."""
    elements, weights = zip(*sets)
    return (
        np.repeat(np.arange(len(sets)), list(map(len, elements))),
        np.concatenate(elements),
        np.concatenate(weights),
    )


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count, and number its repeats from 0."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def dart_signatures(sets: list[WeightedSet], n_hashes: int) -> np.ndarray:
    """Compute one DartMinHash signature per set.

    Two signatures match at a coordinate with probability equal to the sets' weighted Jaccard similarity.
    Each element has a weight-by-rank plane divided into unit regions. A region's hash determines the number,
    positions and signature coordinates of its darts (random points), identically for all sets. A dart hits a
    set if it falls below the set's weight for that element, and each coordinate keeps its lowest-ranked hit.
    """

    def derive_seeds(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
        return mix64(seeds + (counters + 1).view(np.uint64) * np.uint64(HASH_FACTOR))

    set_idx, elements, weights = _flatten_sets(sets)
    total_weights = np.bincount(set_idx, weights)
    idx, level = _expand(np.ceil(weights).astype(np.int64))
    strip_set_idx = set_idx[idx]
    strip_seeds = derive_seeds(elements[idx], level)
    strip_heights = weights[idx] - level

    sentinel = np.iinfo(np.int64).max
    min_ranks = np.full(len(sets) * n_hashes, sentinel)
    rank_offsets = np.zeros(len(sets), np.int64)
    is_incomplete = np.ones(len(sets), bool)
    target_darts = n_hashes * math.log(n_hashes + 1)
    while is_incomplete.any():
        # The hit rate equals a set's total weight, so low-weight sets need more regions.
        rank_spans = (
            np.ceil(target_darts / total_weights).astype(np.int64) * is_incomplete
        )
        strip_idx, step = _expand(rank_spans[strip_set_idx])
        region_ranks = rank_offsets[strip_set_idx][strip_idx] + step
        region_seeds = derive_seeds(strip_seeds[strip_idx], region_ranks)
        region_idx, dart_idx = _expand(
            np.searchsorted(POISSON_CDF_THRESHOLDS, region_seeds)
        )
        darts = derive_seeds(region_seeds[region_idx], dart_idx)
        dart_strips = strip_idx[region_idx]

        # Dart bit layout: rank within the region (32), signature coordinate (16), height (16).
        coordinates = ((darts >> 16 & 0xFFFF) * n_hashes >> 16).view(np.int64)
        ranks = region_ranks[region_idx] << 32 | (darts >> 32).view(np.int64)
        ranks[(darts & 0xFFFF) >= (strip_heights * 0x10000)[dart_strips]] = sentinel
        np.minimum.at(
            min_ranks, strip_set_idx[dart_strips] * n_hashes + coordinates, ranks
        )

        rank_offsets += rank_spans
        is_incomplete = (min_ranks == sentinel).reshape(len(sets), -1).any(axis=1)
        target_darts = 2 * n_hashes
    return min_ranks.reshape(len(sets), -1)


def compute_lsh_buckets(docs: DataFrame, n_bands: int, rows_per_band: int) -> DataFrame:
    """Return each row's `doc_id`, a `digest` of its exact text, and its LSH `buckets`, one per band."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_hashes = n_bands * rows_per_band
        salts = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            sets = weighted_shingles(texts)
            chunks = [
                sets[start : start + SIGNATURE_BATCH_DOCS]
                for start in range(0, len(sets), SIGNATURE_BATCH_DOCS)
            ]
            signatures = np.vstack(
                [dart_signatures(chunk, n_hashes) for chunk in chunks]
            )
            buckets = (
                mix64(signatures.view(np.uint64) + salts)
                .reshape(-1, rows_per_band)
                .sum(axis=1)
            )
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * n_bands, buckets.view(np.int64)
            )
            yield batch.select(["doc_id", "digest"]).append_column(
                "buckets", bucket_lists
            )

    return docs.select(
        "doc_id", F.unhex(F.md5("text")).alias("digest"), "text"
    ).mapInArrow(hash_partition, "doc_id long, digest binary, buckets array<long>")


def assign_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Return the members of each `bucket` with more than one `side`, adding its tile grid's `rows` and `columns`.

    Members on the same side need no comparison, so only those outside the largest side are marked as `probes`.
    Each bucket becomes a grid with one block of probes per row and one block of all members per column.
    """
    load = F.greatest(F.lit(1 / block_docs), F.col("n_chars") / BLOCK_CHARS)
    # AQE only splits a skewed key when both join inputs are fresh shuffles, hence the checkpoint.
    grids = checkpoint(
        members.groupBy("bucket", "side")
        .agg(F.sum(load).alias("load"))
        .groupBy("bucket")
        .agg(
            F.max_by("side", "load").alias("largest_side"),
            F.ceil(F.sum("load") - F.max("load")).alias("rows"),
            F.ceil(F.sum("load")).alias("columns"),
        )
        .filter(F.col("rows") > 0)
    )
    is_probe = F.col("side") != F.col("largest_side")
    return members.join(grids, "bucket").select(
        *members.columns, "rows", "columns", is_probe.alias("probes")
    )


def find_edges_in_tiles(
    members: DataFrame, texts: DataFrame, threshold: float, all_columns: bool = True
) -> DataFrame:
    """Compare each tile's probes with its other documents, and return edges between matching components.

    A tile only emits edges that merge two of its components, so it never emits more edges than it has documents.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        doc_idx, elements, weights = _flatten_sets(
            weighted_shingles(tile["text"].combine_chunks())
        )
        totals = np.bincount(doc_idx, weights)
        _, elements, doc_freq = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        doc_idx, elements, weights = (
            values[doc_freq[elements] > 1] for values in (doc_idx, elements, weights)
        )
        is_candidate = (
            np.bincount(doc_idx, weights, len(totals)) >= threshold * totals - EPSILON
        )

        initial_labels = tile["component"].to_numpy()
        labels, edges = initial_labels.copy(), []
        for probe in np.flatnonzero(tile["probes"].to_numpy() & is_candidate):
            probe_weights = np.zeros(len(doc_freq))
            probe_weights[elements[doc_idx == probe]] = weights[doc_idx == probe]
            overlaps = np.bincount(
                doc_idx, np.minimum(weights, probe_weights[elements]), len(totals)
            )
            is_similar = (
                overlaps >= threshold * (totals + totals[probe] - overlaps) - EPSILON
            )
            for other in np.flatnonzero(is_similar & (labels != labels[probe])):
                if labels[other] != labels[probe]:
                    edges.append(sorted([initial_labels[probe], initial_labels[other]]))
                    labels[labels == labels[other]] = labels[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["low", "high"]
        )

    n_rows, n_cols = F.col("rows"), F.col("columns")
    row_idx = F.pmod(F.xxhash64("doc_id"), n_rows)
    col_idx = F.pmod(F.xxhash64("doc_id", "bucket"), n_cols)
    last_col = n_cols - 1 if all_columns else F.lit(0)
    no_tiles = F.array().cast("array<long>")
    member_tiles = F.when(
        col_idx <= last_col, F.sequence(col_idx, n_rows * n_cols - 1, n_cols)
    )
    probe_tiles = F.when(
        F.col("probes"), F.sequence(row_idx * n_cols, row_idx * n_cols + last_col)
    )
    tiles = F.array_union(
        member_tiles.otherwise(no_tiles), probe_tiles.otherwise(no_tiles)
    )
    return (
        members.withColumn("tile", F.explode(tiles))
        .withColumn(
            "probes", F.col("probes") & (F.floor(F.col("tile") / n_cols) == row_idx)
        )
        .join(texts, "doc_id")
        .select("bucket", "tile", "component", "probes", "text")
        .groupBy("bucket", "tile")
        .applyInArrow(find_tile_edges, "low long, high long")
    )


def find_isolated_members(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return members whose weighted overlap with all other components combined is too small for any match.

    Shared boilerplate can put many unrelated documents in one bucket. This finds them for pruning at linear cost.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches, SLICE_BYTES):
            doc_idx, elements, weights = _flatten_sets(weighted_shingles(batch_texts))
            normalized_weights = weights / np.bincount(doc_idx, weights)[doc_idx]
            id_columns = {
                name: batch[name].take(doc_idx) for name in ("doc_id", "component")
            }
            yield pa.record_batch(
                {
                    **id_columns,
                    "shingle": elements.view(np.int64),
                    "share": normalized_weights,
                }
            )

    docs = members.select("doc_id", "component").distinct().join(texts, "doc_id")
    shingles = docs.mapInArrow(
        explode_shingles, "doc_id long, component long, shingle long, share double"
    )
    is_unshared = F.min("component") == F.max("component")
    unshared_shingles = (
        shingles.groupBy("shingle")
        .agg(is_unshared.alias("is_private"))
        .filter(F.col("is_private"))
    )
    return (
        shingles.join(checkpoint(unshared_shingles), "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("private_share"))
        .filter(F.col("private_share") > 1 - threshold + EPSILON)
        .select("doc_id")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from `high` to `low` ids until each points to the lowest id in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They never increase the edge
    count, and they collapse even a long chain in a logarithmic number of rounds.
    """
    edges = checkpoint(edges.distinct())
    while True:
        pairs = F.array(
            F.struct("high", "low"),
            F.struct(F.col("low").alias("high"), F.col("high").alias("low")),
        )
        neighbours = edges.select(F.inline(pairs).alias("node", "neighbour"))
        min_id = F.least(F.min("neighbour"), F.col("node")).alias("lowest")
        nodes = checkpoint(
            neighbours.groupBy("node").agg(min_id, F.count("*").alias("degree"))
        )
        if nodes.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges

        # Connect each node's higher (large-star), then lower (small-star) neighbours to its neighbourhood's minimum.
        large_star = edges.join(nodes, F.col("low") == F.col("node")).select(
            F.col("lowest").alias("low"), "high"
        )
        large_star = checkpoint(
            large_star.withColumn("salt", F.pmod(F.xxhash64("low"), F.lit(LINK_SALTS)))
        )
        min_neighbours = (
            large_star.groupBy("high")
            .agg(F.min("low").alias("lowest"), F.collect_set("salt").alias("salts"))
            .select("high", "lowest", F.explode("salts").alias("salt"))
        )
        edges = checkpoint(
            large_star.join(min_neighbours, ["high", "salt"])
            .select(
                F.col("lowest").alias("low"),
                F.when(F.col("low") == F.col("lowest"), F.col("high"))
                .otherwise(F.col("low"))
                .alias("high"),
            )
            .distinct()
        )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    n_bands: int = N_BANDS,
    rows_per_band: int = ROWS_PER_BAND,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return `doc_id`, `class_id` (the lowest id in its duplicate class) and `is_duplicate` for each row of `docs`.

    Texts without words, including nulls, form one class. Duplicate rows get the same result. A row with a
    null id cannot be referenced, so it has no class and is not flagged as a duplicate. Other columns are
    ignored. A threshold well below 0.8 needs a lower `rows_per_band` to maintain recall.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    hashed_docs = checkpoint(compute_lsh_buckets(docs, n_bands, rows_per_band))

    # Deduplicate identical texts, keeping the lowest id as their representative.
    unique_docs = checkpoint(
        hashed_docs.filter(F.col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    )
    doc_buckets = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    leaders = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_members")
    )
    leaders = checkpoint(leaders.filter(F.col("n_members") > 1))
    candidates = checkpoint(
        doc_buckets.join(leaders, "bucket").filter(F.col("doc_id") != F.col("leader"))
    )

    # Compare each leader (the lowest id in a bucket) with its candidates from all bands.
    pairs = checkpoint(
        candidates.select(
            "leader", F.explode(F.array("leader", "doc_id")).alias("doc_id")
        ).distinct()
    )
    texts = checkpoint(
        docs.join(pairs.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    lengths = texts.select("doc_id", F.length("text").alias("n_chars"))
    tile_cols = {
        "bucket": F.col("leader"),
        "component": F.col("doc_id"),
        "side": F.col("doc_id") == F.col("leader"),
    }
    members = assign_tiles(
        checkpoint(pairs.join(lengths, "doc_id").withColumns(tile_cols)), block_docs
    )
    edges = connected_components(find_edges_in_tiles(members, texts, threshold))

    # Compare candidates outside their bucket's largest component with one block, then with all if still unmatched.
    candidates = (
        candidates.filter(F.col("n_members") > 2)
        .join(lengths, "doc_id")
        .select("bucket", "doc_id", "n_chars")
    )
    component = F.coalesce("component", "doc_id")
    for all_columns in (False, True):
        members = candidates.join(edges.toDF("component", "doc_id"), "doc_id", "left")
        members = checkpoint(
            members.withColumns({"component": component, "side": component})
        )
        members = checkpoint(assign_tiles(members, block_docs))
        is_hot_bucket = F.col("rows") > 1
        if all_columns and not members.filter(is_hot_bucket).isEmpty():
            isolated = find_isolated_members(
                members.filter(is_hot_bucket), texts, threshold
            ).withColumnRenamed("doc_id", "loner")
            members = members.join(
                isolated,
                is_hot_bucket & (F.col("doc_id") == F.col("loner")),
                "left_anti",
            )
            members = assign_tiles(
                checkpoint(members.drop("rows", "columns", "probes")), block_docs
            )

        new_edges = checkpoint(
            find_edges_in_tiles(members, texts, threshold, all_columns)
        )
        if not new_edges.isEmpty():
            edges = connected_components(edges.unionByName(new_edges))
        candidates = members.filter(F.col("columns") > 1).select(candidates.columns)
        if candidates.isEmpty():
            break

    classes = unique_docs.join(
        edges.toDF("component", "doc_id"), "doc_id", "left"
    ).select("digest", F.coalesce("component", "doc_id").alias("class_id"))
    return hashed_docs.join(classes, "digest", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("doc_id") != F.col("class_id"), F.lit(False)).alias(
            "is_duplicate"
        ),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the lowest-id row of each duplicate class and all rows with a null id, preserving all columns.

    An id identifies one document, so an arbitrary row is kept if several share it. Empty input gives empty output.
    """
    classes = find_near_duplicates(docs, threshold)
    canonical_ids = classes.filter(~F.col("is_duplicate")).select("doc_id")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return docs.filter(F.col("doc_id").isNull()).unionByName(
        docs_with_id.join(canonical_ids, "doc_id", "left_semi")
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign every document to its class of exact and near duplicates."""
    return find_near_duplicates(spark.read.parquet(f"{input_dir}/documents.parquet"))
