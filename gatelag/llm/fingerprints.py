"""Compact document fingerprints using one-permutation MinHash, implemented with built-in Spark functions.

Every five-word shingle is hashed once. The hash's high bits select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification
(Shrivastava, 2017). Only a few low bits per bin are stored, and comparisons correct for chance
collisions (Li and König, 2010). The default fingerprint is 64 bytes, hex-encoded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import WORD_PATTERN
from gatelag.workspace import checkpoint

SHINGLE_WORDS = 5
N_BINS = 128
BITS_PER_BIN = 4
# Bits are packed and compared in chunks of eight hex digits.
CHUNK_BITS = 32
CHUNK_DIGITS = CHUNK_BITS // 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. A direct reference in a lambda is re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def fingerprint(
    text: Column | str, n_bins: int = N_BINS, bits: int = BITS_PER_BIN
) -> Column:
    """Return the MinHash fingerprint of the full text as `n_bins * bits / 4` lowercase hex digits.

    A text with fewer than five words is a single shingle. Null texts and texts without words all get the
    same fingerprint. Whitespace differences and shingle frequency do not affect the result.
    """
    if n_bins < CHUNK_BITS or n_bins.bit_count() != 1 or bits not in (1, 2, 4, 8):
        raise ValueError(
            "n_bins must be a power of two from 32 up, and bits one of 1, 2, 4 and 8."
        )
    bins_per_chunk = CHUNK_BITS // bits

    def get_bin(shingle_hash: Column) -> Column:
        return F.shiftrightunsigned(shingle_hash, 65 - n_bins.bit_length())

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, SHINGLE_WORDS))
        )

    def find_bin_minima(sorted_hashes: Column) -> Column:
        # Sorting groups hashes by bin, so a hash is its bin's minimum if the previous hash is not in that bin.
        minima = F.filter(
            sorted_hashes,
            lambda value, i: ~get_bin(value).eqNullSafe(
                get_bin(F.get(sorted_hashes, i - 1))
            ),
        )
        return F.map_from_entries(
            F.transform(minima, lambda value: F.struct(get_bin(value), value))
        )

    def densify(minima: Column) -> Column:
        def fill_empty_bin(empty_bin: Column) -> Column:
            # Each bin probes the others in its own pseudorandom order, the same for all texts, until it finds
            # a non-empty one. Hashing the two bin ids gives the probe rank, and the lowest rank is the donor.
            probe_ranks = F.transform(
                F.map_keys(minima),
                lambda bin_id: F.xxhash64(empty_bin, bin_id)
                .bitwiseAND(-n_bins)
                .bitwiseOR(bin_id),
            )
            donor_bin = F.array_min(probe_ranks).bitwiseAND(n_bins - 1)
            # Rehash so that a chance low-bit collision does not repeat in every bin filled from this donor.
            return F.xxhash64(empty_bin, minima[donor_bin])

        bins = F.sequence(F.lit(0).cast("long"), F.lit(n_bins - 1))
        return F.transform(
            bins,
            lambda bin_id: F.coalesce(
                F.try_element_at(minima, bin_id), fill_empty_bin(bin_id)
            ),
        )

    def pack_low_bits(values: Column) -> Column:
        def pack_chunk(start: Column) -> Column:
            packed = F.aggregate(
                F.slice(values, start, bins_per_chunk),
                F.lit(0).cast("long"),
                lambda acc, value: F.shiftleft(acc, bits).bitwiseOR(
                    value.bitwiseAND((1 << bits) - 1)
                ),
            )
            return F.lpad(F.hex(packed), CHUNK_DIGITS, "0")

        starts = F.sequence(F.lit(1), F.lit(n_bins), F.lit(bins_per_chunk))
        return F.lower(F.array_join(F.transform(starts, pack_chunk), ""))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    hashes = F.sort_array(_let(words, hash_shingles))
    minima = _let(hashes, find_bin_minima)
    return _let(_let(minima, densify), pack_low_bits)


def likeness(
    left: Column | str,
    right: Column | str,
    n_bins: int = N_BINS,
    bits: int = BITS_PER_BIN,
) -> Column:
    """Estimate shingle Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null.

    Unrelated bins collide with probability `1 / 2**bits`, so the match rate is corrected for that.
    """
    low_bit_mask = sum(1 << offset for offset in range(0, CHUNK_BITS, bits))

    def xor_chunks(start: Column) -> Column:
        first, second = (
            F.conv(F.substring(side, start, CHUNK_DIGITS), 16, 10).cast("long")
            for side in (left, right)
        )
        return first.bitwiseXOR(second)

    def add_differing_bins(acc: Column, diff_bits: Column) -> Column:
        any_diff = diff_bits
        for shift in range(1, bits):
            any_diff = any_diff.bitwiseOR(F.shiftright(diff_bits, shift))
        return acc + F.bit_count(any_diff.bitwiseAND(low_bit_mask))

    starts = F.sequence(F.lit(1), F.lit(n_bins * bits // 4), F.lit(CHUNK_DIGITS))
    match_rate = (
        1
        - F.aggregate(F.transform(starts, xor_chunks), F.lit(0), add_differing_bins)
        / n_bins
    )
    collision_rate = 0.5**bits
    return _let(
        (match_rate - collision_rate) / (1 - collision_rate),
        lambda x: F.when(x < 0, 0.0).otherwise(x),
    )


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Compare each `text` by fingerprint with its `edited_text` and with the document referenced by `next_id`.

    Returns, per row, `doc_id`, the text's `n_chars`, the `edited_sha256` that identifies the revision, both
    fingerprints, and the similarities `near_edited` and `near_next`. Null texts are treated as empty. `near_next`
    is null if no row has that id, and uses the minimum fingerprint if several do. Other columns are ignored.
    """
    fingerprints = checkpoint(
        revisions.select(
            "doc_id",
            "next_id",
            F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
            F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
            fingerprint("text").alias("fingerprint"),
            fingerprint("edited_text").alias("edited_fingerprint"),
        )
    )
    lookup = fingerprints.groupBy(F.col("doc_id").alias("next_id")).agg(
        F.min("fingerprint").alias("next_fingerprint")
    )
    return fingerprints.join(lookup, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint every document in a single pass without a shuffle."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))
