"""Pack tokenized documents into fixed-length training sequences using hierarchical best-fit bin packing.

Each task tokenizes its documents, splits those longer than a sequence, and packs the pieces with
best-fit decreasing. Nearly full bins are finalized locally, so their tokens are never shuffled. All
underfull bins become items in further best-fit rounds, which merge them up a tree of partitions using
only their sizes.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import iter_text_slices
from gatelag.llm.tokens import (
    ID_BYTES,
    SLICE_BYTES,
    PreTokenEncoder,
    broadcast_tokenizer,
    worker_encoder,
)
from gatelag.workspace import checkpoint, new_scratch_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
NEARLY_FULL = 0.99
# A task packs its buffered pieces whenever they reach this many bytes, regardless of partition size.
WINDOW_BYTES = 24 << 20
# Each node of the merge tree combines the underfull bins of this many children.
FAN_IN = 16
# A bin id is the partition id followed by a counter of this many bits.
COUNTER_BITS = 36

LOCAL_PIECES = "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, fill long, residual boolean"
MOVED_BINS = "bin long, sequence_id long, shift long, fill long, residual boolean"


def best_fit(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items with best-fit decreasing, and return each item's bin and offset and each bin's fill level."""
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        best_idx = bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, np.bincount(bins, sizes).astype(np.int64)


def choose_residue(fills: np.ndarray, capacity: int, n_nodes: int) -> np.ndarray:
    """Return a mask of the node's underfull bins to carry into the next round because a later merge may need them.

    Every merge involves a bin that is at most half full, and best fit leaves at most one such bin in each of the
    round's `n_nodes`. At most `n_nodes` bins can therefore receive one, and anything that fits a fuller bin
    also fits an emptier one. It is thus enough to keep a node's own half-empty bin and its next `n_nodes` emptiest.
    """
    is_residual = np.zeros(len(fills), bool)
    is_residual[np.argsort(fills, kind="stable")[: n_nodes + 1]] = True
    return is_residual & (fills < NEARLY_FULL * capacity)


def pack_windows(
    batches: Iterator[pa.RecordBatch],
    capacity: int,
    first_bin_id: int,
    window_bytes: int,
):
    """Pack a stream of pieces, adding `bin`, `offset`, the bin's `fill`, and a `residual` flag for underfull bins.

    Pieces in a window's underfull bins are carried over and repacked with the next window. If they would take up
    at least half of it, those bins are emitted for the merge tree instead, as are those of the last window.
    """
    window, n_bytes = [], 0
    for pieces in chain(batches, [None]):
        if pieces is not None:
            window.append(pieces)
            n_bytes += pieces.nbytes
        if n_bytes == 0 or (pieces is not None and n_bytes < window_bytes):
            continue

        lengths = np.concatenate([batch["length"].to_numpy() for batch in window])
        bins, offsets, fills = best_fit(lengths, capacity)
        is_residual = (fills < NEARLY_FULL * capacity)[bins]
        placements = {
            "bin": first_bin_id + bins,
            "offset": offsets,
            "fill": fills[bins],
            "residual": is_residual,
        }
        carryover = pa.Table.from_batches(window).filter(is_residual)
        should_repack = pieces is not None and carryover.nbytes < window_bytes / 2
        yield from _drain(
            window, pa.record_batch(placements), with_residual=not should_repack
        )
        window, n_bytes = (
            (carryover.to_batches(), carryover.nbytes) if should_repack else ([], 0)
        )
        first_bin_id += len(fills)
        del carryover


def _drain(
    window: list[pa.RecordBatch], placements: pa.RecordBatch, with_residual: bool
) -> Iterator[pa.RecordBatch]:
    """Pop and yield each buffered batch with its `placements`, so tokens are never held in memory twice."""
    while window:
        pieces = window.pop(0)
        current = placements.slice(0, len(pieces))
        placements = placements.slice(len(pieces))
        packed = pa.record_batch(
            [*pieces.columns, *current.columns],
            [*pieces.column_names, *current.column_names],
        )
        yield packed if with_residual else packed.filter(pc.invert(current["residual"]))


def tokenize_into_pieces(
    doc_ids: pa.Array,
    texts: pa.Array,
    encoder: PreTokenEncoder,
    capacity: int,
    eos_id: int,
):
    """Tokenize texts, append `eos_id` to each, and split them into a batch of pieces of at most `capacity` tokens."""
    pre_tokens = encoder.split(texts)
    distinct_ids = pa.array(
        encoder.encode(pre_tokens.distinct.to_numpy(zero_copy_only=False)),
        pa.large_binary(),
    )
    ids_per_text = pa.LargeListArray.from_arrays(
        pre_tokens.bounds, distinct_ids.take(pre_tokens.codes)
    )
    encoded_texts = pc.binary_join(
        ids_per_text, pa.scalar(b"", pa.large_binary())
    ).to_numpy(zero_copy_only=False)

    row_indices, starts, pieces = [], [], []
    for row_idx, token_ids in enumerate(encoded_texts):
        token_ids += eos_id.to_bytes(ID_BYTES, "little")
        for start in range(0, len(token_ids) // ID_BYTES, capacity):
            row_indices.append(row_idx)
            starts.append(start)
            pieces.append(token_ids[start * ID_BYTES : (start + capacity) * ID_BYTES])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": pa.array([start // capacity for start in starts], pa.int32()),
            "start": starts,
            "length": [len(piece) // ID_BYTES for piece in pieces],
            "ids": pieces,
        }
    )


def merge_underfull_bins(
    bins: DataFrame, capacity: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Merge underfull bins, and return each `bin` with its `sequence_id` and its offset in that sequence as `shift`."""

    def merge_node(child_bins: pd.DataFrame) -> pd.DataFrame:
        n_nodes = child_bins.pop("n_nodes").iloc[0]
        item_ids, first_row, row_to_item = np.unique(
            child_bins["sequence_id"], return_index=True, return_inverse=True
        )
        item_to_bin, offsets, fills = best_fit(
            child_bins["fill"].to_numpy()[first_row], capacity
        )
        # A merged bin inherits the id of its first item.
        merged_ids = np.zeros(len(fills), np.int64)
        merged_ids[item_to_bin[offsets == 0]] = item_ids[offsets == 0]
        row_to_bin = item_to_bin[row_to_item]
        return child_bins.assign(
            sequence_id=merged_ids[row_to_bin],
            shift=child_bins["shift"] + offsets[row_to_item],
            fill=fills[row_to_bin],
            residual=choose_residue(fills, capacity, n_nodes)[row_to_bin],
        )

    pending = checkpoint(
        bins.select(
            "bin",
            F.col("bin").alias("sequence_id"),
            F.lit(0).alias("shift"),
            "fill",
            "residual",
        )
    )
    max_partition_id = (pending.agg(F.max("bin")).first()[0] or 0) >> COUNTER_BITS
    finalized, partitions_per_node = [], 1
    while not finalized or partitions_per_node <= max_partition_id:
        partitions_per_node *= fan_in
        node_id = F.floor(F.shiftright("bin", COUNTER_BITS) / partitions_per_node)
        pending = pending.withColumn(
            "n_nodes", F.lit(max_partition_id // partitions_per_node + 1)
        )
        merged = checkpoint(
            pending.groupBy(node_id).applyInPandas(merge_node, MOVED_BINS)
        )
        finalized.append(merged.where(~F.col("residual")))
        pending = merged.where(F.col("residual"))
    return reduce(DataFrame.unionByName, finalized, pending).select(
        "bin", "sequence_id", "shift"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Broadcast,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Pack every row of `docs` into sequences of at most `capacity` tokens, and return one row per piece.

    Each document is encoded as its token ids followed by `eos_id`. Only documents longer than a sequence are
    split, into full-length pieces and a remainder. A piece has a `doc_id`, a zero-based `piece` index, its `start`
    in the document, its `length`, its `ids` as little-endian unsigned 32-bit integers, a `sequence_id`, and its
    `offset` in that sequence. The pieces of a sequence are contiguous from offset 0.

    A null or empty text is encoded as `eos_id` alone. Rows with null or duplicate ids are each packed, since
    source mixing emits copies with the same id. Other columns are ignored. Empty input gives empty output.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError(
            "A sequence must hold a token, and a node of the tree must have two children."
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(*tokenizer.value)
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            yield tokenize_into_pieces(
                batch["doc_id"], texts, encoder, capacity, eos_id
            )
            # Arrow's memory pool would otherwise retain about 100 MB of freed memory per worker.
            pa.default_memory_pool().release_unused()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_bin_id = TaskContext.get().partitionId() << COUNTER_BITS
        return pack_windows(
            tokenize_partition(batches), capacity, first_bin_id, WINDOW_BYTES
        )

    # Materialize the local bins so that the two reads below stay consistent if an executor is lost.
    spark = docs.sparkSession
    path = new_scratch_path(spark, "local_bins")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, LOCAL_PIECES
    ).write.parquet(path)
    pieces = spark.read.schema(LOCAL_PIECES).parquet(path)

    residual_pieces = pieces.where(F.col("residual"))
    bin_mapping = merge_underfull_bins(
        residual_pieces.where(F.col("offset") == 0), capacity, fan_in
    )
    merged_pieces = residual_pieces.join(bin_mapping, "bin").withColumn(
        "offset", F.col("offset") + F.col("shift")
    )
    finalized_pieces = pieces.where(~F.col("residual")).withColumn(
        "sequence_id", F.col("bin")
    )
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return finalized_pieces.select(columns).unionByName(merged_pieces.select(columns))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece's placement and token id checksum.

    The tokenizer defaults to `word_bpe_49k.json` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    tokenizer = broadcast_tokenizer(
        spark, tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return pack_documents(docs, tokenizer).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )
