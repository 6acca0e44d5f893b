"""Detect exact consecutive word repetitions, such as the repetition loops in generated text.

A *run* is a span of at least 2q words with smallest period q that cannot be extended in either
direction. Its first q or more words match those q positions later, so they cover a whole aligned
block of any size up to about q / 2. At each dyadic scale, every block is therefore compared with
all offsets of the following window at once: the sum of squared differences between word codes is a
convolution, computed exactly with a number-theoretic transform (NTT), and is zero at a match. Each
match is a seed that is extended in both directions, with its distance as the period, to find the run.

The worst-case cost is O(n log^2 n) for n words. The job is map-only, and a task holds one slice of texts at a time.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import split_words, iter_text_slices

MIN_RUN_WORDS = 12
# The prime 15 * 2**27 + 1 and one of its primitive roots. Products of two residues fit in 63 bits.
MODULUS = 2013265921
GENERATOR = 31
MAX_TRANSFORM_SIZE = 1 << 27
# Window length in blocks, and the approximate number of window words per NTT batch.
WINDOW_BLOCKS = 4
TRANSFORM_WORDS = 1 << 16
SLICE_BYTES = 1 << 20
RUN_FIELDS = ["start", "length", "period"]


@cache
def _twiddles(size: int) -> np.ndarray:
    """Return the first `size / 2` powers of a root of unity of order `size`."""
    powers = np.ones(1, np.int64)
    while 2 * len(powers) < size:
        powers = np.append(
            powers,
            powers
            * pow(GENERATOR, (MODULUS - 1) // size * len(powers), MODULUS)
            % MODULUS,
        )
    return powers


def transform(columns: np.ndarray) -> np.ndarray:
    """Compute the NTT of each column (of power-of-two length). Applying it twice reverses and scales the columns."""
    parts = columns[None]
    while half := parts.shape[1] // 2:
        even = parts[:, :half]
        odd = parts[:, half:] * _twiddles(2 * len(parts))[:, None, None] % MODULUS
        parts = np.concatenate([even + odd, even - odd]) % MODULUS
    return parts[:, 0]


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum the squared differences between a block and its window for each column and offset, modulo `MODULUS`."""
    size = len(windows)
    n_offsets = len(windows) - len(blocks) + 1
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[-np.arange(len(blocks))] = blocks
    correlations = transform(transform(reversed_blocks) * transform(windows) % MODULUS)[
        -np.arange(n_offsets)
    ]
    cumsum_sq = np.cumsum(np.pad(windows * windows % MODULUS, [(1, 0), (0, 0)]), axis=0)
    block_sum_sq = (blocks * blocks % MODULUS).sum(axis=0)
    cross_terms = correlations * (2 * pow(size, -1, MODULUS) % MODULUS) % MODULUS
    return (
        block_sum_sq + cumsum_sq[len(blocks) :] - cumsum_sq[:n_offsets] - cross_terms
    ) % MODULUS


def scales(max_period: int, min_length: int) -> Iterator[tuple[int, int, int]]:
    """Yield each block size with the minimum and maximum distance its window covers, up to `max_period`."""
    min_dist = 1
    while min_dist <= max_period:
        # At least this many words of a run match one period later, and 2 * size - 1 words cover an aligned block.
        n_matching = max(min_dist, (min_length + 1) // 2)
        size = min(
            1 << (n_matching + 1).bit_length() - 2, MAX_TRANSFORM_SIZE // WINDOW_BLOCKS
        )
        max_dist = min_dist + (WINDOW_BLOCKS - 1) * size
        yield size, min_dist, max_dist
        min_dist = max_dist + 1


def find_seeds(
    codes: np.ndarray, gaps: np.ndarray, size: int, min_dist: int, max_dist: int
) -> tuple[np.ndarray, ...]:
    """Return the block start and distance for each match of an aligned block between `min_dist` and `max_dist`.

    `gaps` holds the distance to each word's next occurrence. A block with any gap beyond the window cannot
    match, so it is pruned before the NTT.
    """
    n_blocks = len(codes) // size
    starts = size * np.flatnonzero(
        gaps[: n_blocks * size].reshape(n_blocks, size).max(axis=1) <= max_dist
    )
    window_idx = np.arange(WINDOW_BLOCKS * size)[:, None]
    seeds = [np.zeros((2, 0), np.int64)]
    for batch in np.array_split(
        starts, 1 + len(starts) * len(window_idx) // TRANSFORM_WORDS
    ):
        if len(batch):
            blocks = codes[window_idx[:size] + batch]
            windows = codes.take(window_idx + batch + min_dist, mode="clip")
            offsets, block_idx = np.nonzero(squared_differences(blocks, windows) == 0)
            seeds.append(np.stack([batch[block_idx], min_dist + offsets]))
    return tuple(np.concatenate(seeds, axis=1))


class SubstringIndex:
    """Index for exact comparison of substrings of any length in a logarithmic number of steps.

    `names[k][i]` labels the substring of `2**k` codes at position `i`, and labels are equal if and only if
    the substrings are (Karp, Miller and Rosenberg, 1972). The exception is -1, which marks substrings that
    occur only once, including any that contain such a substring.
    """

    def __init__(self, codes: np.ndarray):
        self.names = []
        positions, keys = np.arange(len(codes)), codes
        while len(positions):
            key_ids = pd.factorize(keys)[0]
            is_repeated = np.bincount(key_ids)[key_ids] > 1
            positions = positions[is_repeated]
            # The extra entry is a sentinel for out-of-bounds positions.
            labels = np.full(len(codes) + 1, -1, np.int32)
            labels[positions] = key_ids[is_repeated]
            next_labels = labels.take(positions + (1 << len(self.names)), mode="clip")
            positions = positions[next_labels >= 0]
            keys = (
                labels[positions].astype(np.int64) << 32 | next_labels[next_labels >= 0]
            )
            self.names.append(labels)

    def match(
        self, level: int, starts: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Return whether the `2**level` codes at each start repeat at the corresponding distance."""
        if level >= len(self.names):
            return np.zeros(len(starts), bool)
        labels = self.names[level]
        start_labels = labels[np.clip(starts, -1, len(labels) - 1)]
        return (start_labels >= 0) & (
            start_labels == labels.take(starts + distances, mode="clip")
        )

    def extend(
        self, seeds: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the longest span around each seed that has its distance as a period."""
        starts, ends = seeds.copy(), seeds.copy()
        for level in reversed(range(len(self.names))):
            starts -= self.match(level, starts - (1 << level), distances) << level
            ends += self.match(level, ends, distances) << level
        return starts, ends + distances


def runs_in_sequence(
    codes: np.ndarray, max_period: int, min_length: int = MIN_RUN_WORDS
) -> np.ndarray:
    """Return all runs of at least `min_length` codes as (start, end, period) rows, sorted by start and period."""
    sort_idx = np.argsort(codes, kind="stable")
    has_next = codes[sort_idx[1:]] == codes[sort_idx[:-1]]
    gaps = np.full(len(codes), np.iinfo(np.int64).max)
    gaps[sort_idx[:-1][has_next]] = np.diff(sort_idx)[has_next]

    substring_index = SubstringIndex(codes)
    candidate_runs = [np.zeros((0, 3), np.int64)]
    for size, min_dist, max_dist in scales(max_period, min_length):
        seeds, distances = find_seeds(codes, gaps, size, min_dist, max_dist)
        # Adjacent blocks that match at the same distance belong to the same run, so only extend the first.
        is_first = ~substring_index.match(
            size.bit_length() - 1, seeds - size, distances
        )
        seeds = seeds[is_first]
        distances = distances[is_first]
        starts, ends = substring_index.extend(seeds, distances)
        is_run = ends - starts >= np.maximum(min_length, 2 * distances)
        candidate_runs.append(np.column_stack([starts, ends, distances])[is_run])

    # Multiples of a run's period give the same span, so deduplicate and keep the smallest distance as the period.
    runs = np.concatenate(candidate_runs)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    return runs[np.sort(np.unique(runs[:, 0] << 32 | runs[:, 1], return_index=True)[1])]


def find_runs(docs: DataFrame, min_length: int = MIN_RUN_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, all `runs` of at least `min_length` words, and the `collapsed` text.

    Each run has a `start` (zero-based word index), `length` and `period`. Runs are sorted by start, then
    period, and may overlap. `collapsed` drops the words after the first period of each run and joins the rest
    with single spaces. A null or empty text has no words or runs, and collapses to ''. Null ids and duplicate
    rows get no special handling, and other columns are ignored. Empty input gives empty output.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words.")

    def find_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            words = split_words(texts)
            n_words = np.diff(words.bounds)
            doc_idx = words.owners()
            # Give each text disjoint codes, so the slice can be one sequence without any run spanning two texts.
            codes = pd.factorize(doc_idx << 32 | words.codes)[0]
            starts, ends, periods = runs_in_sequence(
                codes, int(n_words.max()) // 2, min_length
            ).T

            fields = [starts - words.bounds[doc_idx[starts]], ends - starts, periods]
            runs = pa.StructArray.from_arrays(
                [pa.array(field) for field in fields], RUN_FIELDS
            )
            start_counts, end_counts = (
                np.bincount(pos, minlength=len(codes) + 1)
                for pos in [starts + periods, ends]
            )
            retained_idx = np.flatnonzero(
                np.cumsum(start_counts - end_counts)[:-1] == 0
            )
            retained_words = words.distinct.take(words.codes[retained_idx])
            retained_per_text = pa.ListArray.from_arrays(
                np.searchsorted(retained_idx, words.bounds), retained_words
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "runs": pa.ListArray.from_arrays(
                        np.searchsorted(starts, words.bounds), runs
                    ),
                    "collapsed": pc.binary_join(
                        retained_per_text, pa.scalar(" ", retained_words.type)
                    ),
                }
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find_partition_runs, schema
    )


def summarize_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarize each `find_runs` row as `n_runs`, the longest run, and checksums of the runs and collapsed text.

    Ties for the longest run go to the first. Its `start`, `length`, `period` and `exponent_milli` (the
    repetition count in thousandths) are null if the document has no runs.
    """

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *[run[name] for name in RUN_FIELDS]), F.lit("\n")
        )

    lengths = F.col("runs.length")
    longest_run = F.get(
        "runs", F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )
    return doc_runs.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def periodic_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all periodic runs in each document, and return them with its text after removing the repetitions."""
    return find_runs(spark.read.parquet(f"{input_dir}/documents.parquet"))
