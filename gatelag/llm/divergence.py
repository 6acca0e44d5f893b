"""Measure vocabulary divergence between sources of the same language, and find each source's overrepresented terms.

Term counting dominates the cost, so it avoids allocating strings. Each task packs terms of up to
16 bytes into one or two 64-bit words, radix-sorts them and counts the runs; longer terms are bucketed
by length and sorted bytewise. Only each task's distinct terms are shuffled, so a dominant source or
term causes no skew. Divergences are chi-square sums computed in exact integer arithmetic.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.llm.batches import text_bytes, iter_text_slices
from gatelag.workspace import broadcast_if_small, checkpoint

MIN_DOCS = 3
TOP_TERMS = 200
# Shares (relative frequencies) are stored as integer billionths, so a squared difference fits in 63 bits.
SHARE_UNITS = 1_000_000_000
GROUP = ["lang", "source"]

# Byte lookup table: lowercases ASCII letters, preserves non-ASCII bytes and maps separators to 0.
TERM_BYTES = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalpha() for byte in range(128)]
    + [*range(128, 256)],
    "u1",
)
# Masks that keep the first 0 to 8 bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], "<u8")
MAX_RADIX_WORDS = 2
SLICE_BYTES = 2 << 20
# A task merges and flushes its buffered term counts whenever they exceed this many bytes.
TALLY_BYTES = 32 << 20
# Target number of term-by-source cells per shard when comparing sources.
SHARD_CELLS = 1 << 20


class TermCounts(NamedTuple):
    """Counts per term and group for one length bucket. Each key is a term packed into zero-padded 64-bit words."""

    keys: np.ndarray
    groups: np.ndarray
    n_occurrences: np.ndarray
    n_docs: np.ndarray


def pack_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield packed terms in input order with their text indices, per length bucket (1, 2, 4, ... 64-bit words)."""
    data, text_offsets = text_bytes(texts)
    # Insert a zero separator before each text, and pad the end with eight zeros so 64-bit reads stay in bounds.
    data = np.insert(TERM_BYTES[data], np.append(text_offsets[:-1], [len(data)] * 8), 0)
    starts, ends = (np.flatnonzero(np.diff(data > 0)) + 1).reshape(-1, 2).T
    lengths = ends - starts
    text_ids = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))),
    )
    word_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    buckets = np.frexp((lengths - 1) >> 3)[1]
    for bucket in np.flatnonzero(np.bincount(buckets)):
        indices = np.flatnonzero(buckets == bucket)
        offsets = 8 * np.arange(1 << bucket)
        words = word_view[
            np.minimum(starts[indices, None] + offsets, len(word_view) - 1)
        ]
        yield words & BYTE_MASKS[
            np.clip(lengths[indices, None] - offsets, 0, 8)
        ], text_ids[indices]


def sort_terms(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices that make equal terms adjacent."""
    if keys.shape[1] > MAX_RADIX_WORDS:
        return np.argsort(keys.view(f"S{keys[0].nbytes}").ravel(), kind="stable")
    # NumPy's stable sort of 16-bit integers is a radix sort, and one pass per digit extends it to whole keys.
    order = np.arange(len(keys))
    for digits in np.ascontiguousarray(keys.view("<u2").T[::-1]):
        order = order[np.argsort(digits[order], kind="stable")]
    return order


def find_term_runs(
    keys: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by term and group, and the start offset of each (term, group) run."""
    group_order = np.argsort(groups, kind="stable")
    order = group_order[sort_terms(keys[group_order])]
    keys, groups = keys[order], groups[order]
    return order, np.flatnonzero(
        np.append(
            True, (keys[1:] != keys[:-1]).any(axis=1) | (groups[1:] != groups[:-1])
        )
    )


def count_slice_terms(texts: pa.Array, group_ids: np.ndarray) -> Iterator[TermCounts]:
    """Yield a slice's term counts per length bucket. The stable sort keeps each text's occurrences adjacent."""
    for keys, text_ids in pack_terms(texts):
        groups = group_ids[text_ids]
        order, starts = find_term_runs(keys, groups)
        is_first_in_text = np.diff(text_ids[order], prepend=-1) != 0
        is_first_in_text[starts] = True
        n_docs = np.add.reduceat(is_first_in_text, starts, dtype=np.int64)
        yield TermCounts(
            keys[order[starts]],
            groups[order[starts]],
            np.diff(starts, append=len(order)),
            n_docs,
        )


def merge_tallies(tallies: list[TermCounts]) -> TermCounts:
    """Sum the partial counts of one length bucket by term and group."""
    keys, groups, *counts = map(np.concatenate, zip(*tallies))
    order, runs = find_term_runs(keys, groups)
    return TermCounts(
        keys[order[runs]],
        groups[order[runs]],
        *[np.add.reduceat(count[order], runs) for count in counts],
    )


def unpack_terms(keys: np.ndarray) -> pa.Array:
    """Decode packed terms to strings. Terms never contain a zero byte, so all zeros are padding."""
    padded = keys.view(np.uint8)
    offsets = np.append(0, np.cumsum(np.count_nonzero(padded, axis=1))).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(keys), pa.py_buffer(offsets), pa.py_buffer(padded[padded > 0])
    )


def count_terms(docs: DataFrame) -> DataFrame:
    """Count occurrences (`n_occurrences`) and documents (`n_docs`) per `lang`, `source` and `term` over full texts.

    A term is a run of ASCII letters and non-ASCII characters; only A to Z are lowercased. Every group also
    gets a placeholder row with term '' and zero counts, so groups without terms still appear. A null text,
    language or source is treated as '', duplicate rows are counted each time, and other columns are ignored.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_to_id, buffers = {}, defaultdict(list)

        def flush() -> Iterator[pa.RecordBatch]:
            langs, sources = (
                pa.array([group[i] for group in group_to_id], pa.string())
                for i in range(2)
            )
            zeros = np.zeros(len(group_to_id), np.int64)
            placeholders = TermCounts(
                np.zeros((len(group_to_id), 1), "<u8"),
                np.arange(len(group_to_id)),
                zeros,
                zeros,
            )
            for keys, groups, *counts in [
                placeholders,
                *map(merge_tallies, buffers.values()),
            ]:
                columns = [
                    langs.take(groups),
                    sources.take(groups),
                    unpack_terms(keys),
                    *counts,
                ]
                yield from pa.table(
                    columns, [*GROUP, "term", "n_occurrences", "n_docs"]
                ).to_batches(1 << 16)
            group_to_id.clear()
            buffers.clear()

        for rows, texts in iter_text_slices(batches, SLICE_BYTES):
            groups = zip(rows["lang"].to_pylist(), rows["source"].to_pylist())
            group_ids = np.array(
                [group_to_id.setdefault(group, len(group_to_id)) for group in groups]
            )
            for counts in count_slice_terms(
                texts, group_ids.astype(np.min_scalar_type(len(group_to_id)))
            ):
                buffers[counts.keys.shape[1]].append(counts)
            if (
                sum(
                    array.nbytes
                    for buffer in buffers.values()
                    for counts in buffer
                    for array in counts
                )
                > TALLY_BYTES
            ):
                yield from flush()
        yield from flush()

    # Tasks have already pre-aggregated, so shuffle their output directly: one row per task, group and term.
    group_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in GROUP
    ]
    return (
        docs.select(*group_columns, "text")
        .mapInArrow(
            count_partition,
            "lang string, source string, term string, n_occurrences long, n_docs long",
        )
        .repartition("lang", "term")
        .groupBy(*GROUP, "term")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_docs").alias("n_docs"),
        )
    )


def share(count: Column, total_col: str) -> Column:
    """Return a term's share of the occurrences in `total_col`, in billionths, with add-one smoothing."""
    scaled = (count + 1).cast("decimal(20,0)") * SHARE_UNITS
    return 1 + F.call_function(
        "div", scaled, F.greatest(F.col(total_col) + F.col("n_terms"), F.lit(1))
    )


def _chi_square(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return (observed - expected) ** 2 // expected


def compare_shard(shares: pa.Table, groups: pa.Table) -> pa.Table:
    """Compute one term shard's chi-square excess per ordered source pair, relative to both lacking all its terms.

    A missing term defaults to the source's `least_share`, so only observed shares are compared with all sources.
    """
    groups = groups.sort_by("source_no")
    min_shares = groups["least_share"].to_numpy()
    terms = shares["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    source_ids = shares["source_no"].to_numpy()
    values = shares["share"].to_numpy()
    share_matrix = np.tile(min_shares, (len(terms.dictionary), 1))
    share_matrix[term_ids, source_ids] = values

    present_ids = np.unique(source_ids)
    forward_excess = []
    reverse_excess = []
    for source_id in present_ids:
        mask = source_ids == source_id
        own_shares = values[mask, None]
        all_shares = share_matrix[term_ids[mask]]
        own_min = min_shares[source_id]
        forward_excess.append(
            (
                _chi_square(own_shares, all_shares) - _chi_square(own_min, all_shares)
            ).sum(axis=0)
        )
        reverse_excess.append(
            (
                _chi_square(min_shares, own_shares) - _chi_square(min_shares, own_min)
            ).sum(axis=0)
        )

    left = np.repeat(present_ids, len(min_shares))
    right = np.tile(np.arange(len(min_shares)), len(present_ids))
    return pa.table(
        {
            "lang": pa.repeat(groups["lang"][0], 2 * len(left)),
            "source_no": np.concatenate([left, right]),
            "other_no": np.concatenate([right, left]),
            "excess": np.array(forward_excess + reverse_excess, np.int64).ravel(),
        }
    )


def compare_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each source's full-vocabulary chi-square `value` against every other source (`item`) of its language."""
    shard = F.pmod(F.xxhash64("term"), F.col("n_shards")).alias("shard")
    all_shards = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard")
    # Both sides derive from `groups`, so re-alias their columns to avoid ambiguous references.
    observed = shares.select("lang", shard, "term", "source_no", "share")
    sources = groups.select("lang", all_shards, "source_no", "least_share")
    observed, sources = (
        df.toDF(*df.columns).groupBy("lang", "shard") for df in [observed, sources]
    )
    excess = (
        observed.cogroup(sources)
        .applyInArrow(
            compare_shard, "lang string, source_no long, other_no long, excess long"
        )
        .groupBy("lang", "source_no", "other_no")
        .agg(F.sum("excess").alias("excess"))
    )
    others = groups.select("lang", "source", "source_no", "least_share").toDF(
        "lang", "item", "other_no", "other_least"
    )
    divergence = F.col("n_terms") * _chi_square_column(
        "least_share", "other_least"
    ) + F.coalesce("excess", F.lit(0))
    return (
        groups.join(others, "lang")
        .filter(F.col("source_no") != F.col("other_no"))
        .join(excess, ["lang", "source_no", "other_no"], "left")
        .select(*GROUP, "item", divergence.alias("value"))
    )


def _chi_square_column(observed_col: str, expected_col: str) -> Column:
    """Return the Spark column equivalent of `_chi_square`."""
    diff = F.col(observed_col) - F.col(expected_col)
    return F.call_function("div", diff * diff, F.col(expected_col))


def audit_sources(
    docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """For each `lang` and `source`, rank the other sources by divergence and rank its overrepresented terms.

    A language's vocabulary is the terms in at least `min_docs` of its documents. Let p be a source's share of a
    term. Where `part` is 'pair', `item` is another source with share q, and `value` sums floor((p - q)^2 / q)
    over the vocabulary (0 if it is empty). Where `part` is 'term', `item` is a term that occurs in the source
    with p above the language-wide share q; only the `top_terms` highest values are returned.

    `rank` starts at 1 in descending order of value, with ties broken by the item's UTF-8 bytes. Nulls, duplicate
    rows and other columns are handled as in `count_terms`. A language with a single source has no pairs, and
    empty input returns no rows.
    """
    # Each term has one row per source regardless of frequency, and those rows are already in the same partition.
    term_window = Window.partitionBy("lang", "term")
    is_term = F.col("term") != ""
    counts = checkpoint(
        count_terms(docs)
        .withColumns(
            {
                "in_lang": F.sum("n_occurrences").over(term_window),
                "is_kept": F.sum("n_docs").over(term_window) >= min_docs,
                "opens_term": is_term
                & (F.col("source") == F.min("source").over(term_window)),
            }
        )
        .filter(F.col("is_kept") | ~is_term)
        .drop("n_docs", "is_kept")
    )

    lang_window = Window.partitionBy("lang")
    n_cells = F.sum("n_opened").over(lang_window) * F.count("*").over(lang_window)
    groups = checkpoint(
        counts.groupBy(*GROUP)
        .agg(
            F.sum("n_occurrences").alias("group_total"),
            F.count_if("opens_term").alias("n_opened"),
        )
        .withColumns(
            {
                "source_no": F.row_number()
                .over(lang_window.orderBy("source"))
                .cast("long")
                - 1,
                "lang_total": F.sum("group_total").over(lang_window),
                "n_terms": F.sum("n_opened").over(lang_window),
                "n_shards": 1 + F.floor(n_cells / SHARD_CELLS),
            }
        )
        .withColumn("least_share", share(F.lit(0), "group_total"))
    )
    shares = (
        counts.filter(is_term)
        .join(broadcast_if_small(groups), GROUP)
        .withColumn("share", share(F.col("n_occurrences"), "group_total"))
        .withColumn("lang_share", share(F.col("in_lang"), "lang_total"))
    )
    terms = shares.filter(F.col("share") > F.col("lang_share")).select(
        *GROUP,
        F.col("term").alias("item"),
        _chi_square_column("share", "lang_share").alias("value"),
    )

    # With a rank limit, Spark keeps only each group's top rows within every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    )
    ranked_pairs = compare_sources(shares, groups).withColumns(
        {"part": F.lit("pair"), "rank": rank}
    )
    ranked_terms = terms.withColumns({"part": F.lit("term"), "rank": rank}).filter(
        F.col("rank") <= top_terms
    )
    return ranked_pairs.unionByName(ranked_terms).select(
        *GROUP, "part", "item", "value", "rank"
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each language and source, rank the most divergent sources and the 200 most overrepresented terms."""
    return audit_sources(spark.read.parquet(f"{input_dir}/documents.parquet"))
