"""Test line deduplication, near-duplicate clustering and fingerprints against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gatelag.llm import fingerprints, lines, near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    make_documents_df,
    apply_random_edits,
    generate_text,
    get_shingles,
)


def remove_repeated_lines(texts: list[str], threshold: Fraction) -> list[str]:
    seen, cleaned = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            words = frozenset(WORD_PATTERN.findall(line))
            if not words or all(
                Fraction(len(words & other), len(words | other)) < threshold
                for other in seen
            ):
                retained_lines.append(line)
            seen.add(words)
        cleaned.append("\n".join(retained_lines))
    return cleaned


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_line_dedup_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    originals = [
        generate_text(rng, size)
        for size in [1, 3, 4, 5, 9, 20, 40, 85, 100, 130, 400] * 3
    ]
    variants = [
        apply_random_edits(rng, line, rng.randint(0, 1 + line.count(" ") // 4))
        for line in originals
        for _ in range(8)
    ]
    large_cluster = [
        apply_random_edits(rng, originals[6], rng.randint(1, 4)) for _ in range(150)
    ]
    small_vocab_lines = [
        " ".join(rng.sample("abcdefghij", rng.randint(3, 9))) for _ in range(100)
    ]
    whitespace_cases = ["", "  ", "\t", "a\tb  c d\r", " d c b a "]
    shuffled = rng.sample(
        all_lines := [
            *originals,
            *variants,
            *large_cluster,
            *small_vocab_lines,
            *whitespace_cases,
        ],
        len(all_lines),
    )
    texts = [
        "\n".join(shuffled[start : start + 6]) for start in range(0, len(shuffled), 6)
    ]

    rows = (
        lines.remove_repeated_lines(make_documents_df(spark, texts), float(threshold))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == remove_repeated_lines(texts, threshold)
    assert 200 < sum(row.n_removed_lines for row in rows) < len(shuffled) - 30


def test_removes_line_at_exact_threshold_even_if_its_match_is_removed(spark):
    chain = [" ".join(f"w{i}" for i in range(size)) for size in (64, 80, 100, 125, 157)]
    [row] = lines.remove_repeated_lines(
        make_documents_df(spark, ["\n".join(chain)])
    ).collect()
    assert (row.text.split("\n"), row.n_removed_lines) == ([chain[0], chain[4]], 3)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 4), Fraction(1)])
def test_line_dedup_threshold_boundary_across_line_lengths(spark, threshold):
    texts = []
    for n_shared in [*range(1, 36), *range(60, 84), *range(124, 133)]:
        max_diff = math.floor(n_shared / threshold) - n_shared
        for n_first, n_second in [
            (0, max_diff),
            (max_diff, 0),
            (max_diff // 2, (max_diff + 1) // 2),
            (1, max_diff),
        ]:
            words = [f"t{len(texts)}w{i}" for i in range(n_first + n_shared + n_second)]
            texts.append(
                " ".join(words[: n_first + n_shared])
                + "\n"
                + " ".join(reversed(words[n_first:]))
            )

    rows = (
        lines.remove_repeated_lines(make_documents_df(spark, texts), float(threshold))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed_lines for row in rows] == [1, 1, 1, 0] * (len(texts) // 4)


def test_tiling_skewed_keys_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(lines, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(lines, "ENTRIES_PER_TILE", 20)
    captured = []
    find_skewed_keys = lines.find_crowded_keys
    monkeypatch.setattr(
        lines,
        "find_crowded_keys",
        lambda df: captured.append(find_skewed_keys(df)) or captured[0],
    )
    rng = random.Random(4)
    texts = [
        " ".join(map(str, rng.sample(range(20), rng.randint(7, 12))))
        for _ in range(900)
    ]

    rows = (
        lines.remove_repeated_lines(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == remove_repeated_lines(texts, Fraction(4, 5))
    assert 20 < sum(row.n_removed_lines for row in rows) < 500
    assert captured[0].agg(F.max("n_tiles")).first()[0] == 4


def test_line_dedup_inherits_session_config_without_mutating_it(
    spark, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "12345"})
    original_conf = spark.conf.getAll
    snapshots = []
    checkpoint = lines.checkpoint

    def checkpoint_spy(df):
        snapshots.append((spark.conf.getAll, df.sparkSession.conf.getAll))
        return checkpoint(df)

    monkeypatch.setattr(lines, "checkpoint", checkpoint_spy)
    result_df = lines.remove_repeated_lines(make_documents_df(spark, ["a b", "b a\nc"]))
    assert result_df.sparkSession is spark and [
        row.text for row in result_df.orderBy("doc_id").collect()
    ] == ["a b", "c"]
    assert snapshots and all(
        snapshot == (original_conf, original_conf | lines.JOB_SETTINGS)
        for snapshot in snapshots
    )


def test_line_dedup_distinguishes_lines_with_xor_hash_collision(spark):
    # Any 65 64-bit hashes have a subset whose XOR is zero. Splitting it gives two distinct lines with the same XOR.
    basis = {}
    for word in (f"w{i}" for i in range(65)):
        xor_sum, subset = spark_hash(word.encode()) % 2**64, {word}
        while xor_sum.bit_length() in basis:
            basis_xor, basis_subset = basis[xor_sum.bit_length()]
            xor_sum, subset = xor_sum ^ basis_xor, subset ^ basis_subset
        if xor_sum == 0:
            break
        basis[xor_sum.bit_length()] = xor_sum, subset
    texts = [" ".join(sorted(subset)[start::2]) for start in range(2)]
    rows = (
        lines.remove_repeated_lines(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == texts


def test_line_dedup_preserves_edge_case_rows_and_columns(spark, odd_docs, no_docs):
    result_df = lines.remove_repeated_lines(odd_docs)
    assert result_df.columns == [*odd_docs.columns, "n_removed_lines"]
    extra = ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    expected = [(*row, *extra, 0) for row in EDGE_CASE_ROWS[:-1]] + [
        (-(2**63), "same line here", "en", "web", *extra, 1)
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert lines.remove_repeated_lines(no_docs).isEmpty()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def brute_force_duplicate_clusters(texts: list[str]) -> list[int]:
    weights = [
        Counter(
            {
                shingle: 1 + math.log(n)
                for shingle, n in Counter(get_shingles(text)).items()
            }
        )
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(weights), 2):
        if (left & right).total() >= 0.8 * (left | right).total() - 1e-9:
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("block_docs", [256, 3])
def test_near_duplicate_clusters_match_brute_force(spark, block_docs):
    rng = random.Random(2)
    originals = [generate_text(rng, size) for size in (3, 30, 150, 150, 600)]
    variants = [
        apply_random_edits(rng, text, rng.randint(0, 5))
        for text in originals
        for _ in range(12)
    ]
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    prefix = generate_text(rng, 100)
    prefixed = [f"{prefix} {generate_text(rng, rng.randint(8, 35))}" for _ in range(50)]
    repeated = [" ".join([originals[1]] * n_repeats) for n_repeats in (2, 3, 9)]
    texts = rng.sample(
        all_texts := [*originals, *variants, *chain, *prefixed, *repeated],
        len(all_texts),
    )

    rows = near_duplicates.find_near_duplicates(
        make_documents_df(spark, texts), block_docs=block_docs
    ).collect()
    expected = brute_force_duplicate_clusters(texts)
    assert sorted(map(tuple, rows)) == [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


@pytest.mark.parametrize("n_elements", [2, 40, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    elements = rng.integers(0, 2**64, n_elements, dtype=np.uint64)
    left, right = rng.exponential(2, (2, n_elements))
    left_sig, right_sig = near_duplicates.dart_signatures(
        [(elements, left), (elements, right)], 4096
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        np.fmin(left, right).sum() / np.fmax(left, right).sum(), abs=0.03
    )
    assert (
        near_duplicates.dart_signatures([(elements, right)], 4096) == right_sig
    ).all()


def test_connected_components_merges_long_chain(spark):
    edges_df = spark.createDataFrame(
        [(node, node + 1) for node in range(20)] + [(40, 41)], "low long, high long"
    )
    expected = [(0, node) for node in range(1, 21)] + [(40, 41)]
    assert (
        sorted(map(tuple, near_duplicates.connected_components(edges_df).collect()))
        == expected
    )


def test_connected_components_merges_all_neighbours_of_high_degree_node(spark):
    edges_df = spark.range(3000).select(
        F.col("id").alias("low"), F.lit(3000).cast("long").alias("high")
    )
    expected = [(0, node) for node in range(1, 3001)]
    assert (
        sorted(map(tuple, near_duplicates.connected_components(edges_df).collect()))
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_on_edge_cases(
    odd_docs, no_docs
):
    deduped_df = near_duplicates.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 8, 9, None, -(2**63)]
    )
    assert near_duplicates.drop_near_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize("n_bins, bits", [(128, 4), (256, 1)])
def test_fingerprint_similarity_is_unbiased_jaccard_estimate(spark, n_bins, bits):
    rng = random.Random(3)
    originals = [generate_text(rng, size) for size in [12, 40, 400] * 25]
    pairs = [
        (text, apply_random_edits(rng, text, 1 + text.count(" ") // 25))
        for text in originals
    ]
    shingle_sets = [
        (set(get_shingles(left)), set(get_shingles(right))) for left, right in pairs
    ]
    exact_jaccard = [
        len(left & right) / len(left | right) for left, right in shingle_sets
    ]

    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {name: fingerprints.fingerprint(name, n_bins, bits) for name in "ab"}
    )
    rows = fingerprints_df.select(
        "a", fingerprints.likeness("a", "b", n_bins, bits).alias("likeness"), "b"
    ).collect()
    errors = np.array([row.likeness for row in rows]) - exact_jaccard
    assert {len(row.a) for row in rows} == {n_bins * bits // 4}
    assert (
        np.abs(errors.reshape(-1, 3).mean(axis=0)).max() < 0.03 and errors.std() < 0.07
    )


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs_df = spark.range(100).select(
        *[F.concat(F.lit(name), "id").alias(name) for name in "ab"]
    )
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprints.fingerprint(name) for name in "ab"}
    )
    assert fingerprints_df.agg(F.max(fingerprints.likeness("a", "b"))).first()[0] < 0.15


def test_compare_revisions_handles_edge_case_rows(odd_docs):
    revisions_df = odd_docs.withColumns(
        {"edited_text": F.concat("text", F.lit("\n")), "next_id": F.col("doc_id") + 1}
    )
    rows = fingerprints.compare_revisions(revisions_df).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.near_edited for row in rows} == {
        1.0
    }
    assert all(
        by_id[doc_id].n_chars == len(text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (by_id[1].near_next, by_id[2].near_next, by_id[9].near_next) == (
        1.0,
        1.0,
        None,
    )
    assert by_id[8].near_next < 0.15
    assert fingerprints.compare_revisions(revisions_df.limit(0)).isEmpty()


def spark_hash(*parts: bytes) -> int:
    """Return Spark's xxhash64 of the values as a signed 64-bit integer. Each value's hash seeds the next."""
    hashed = reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)
    return hashed - (hashed >> 63 << 64)


def plain_fingerprint(text: str | None) -> str:
    def as_bytes(*numbers: int) -> list[bytes]:
        return [number.to_bytes(8, "little", signed=True) for number in numbers]

    min_hashes = {}
    for hashed in sorted(
        spark_hash(*map(str.encode, shingle)) for shingle in get_shingles(text)
    ):
        min_hashes.setdefault((hashed >> 57) % 128, hashed)
    bin_hashes = []
    for bin_id in range(128):
        source_bin = min(
            min_hashes,
            key=lambda candidate: (
                spark_hash(*as_bytes(bin_id, candidate)) >> 7,
                candidate,
            ),
        )
        bin_hashes.append(
            min_hashes[bin_id]
            if bin_id in min_hashes
            else spark_hash(*as_bytes(bin_id, min_hashes[source_bin]))
        )
    return "".join(f"{bin_hash % 16:x}" for bin_hash in bin_hashes)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *[text for _, text, _, _ in EDGE_CASE_ROWS],
        *[generate_text(random.Random(size), size) for size in [4, 5, 6, 150]],
    ]
    rows = (
        make_documents_df(spark, texts)
        .orderBy("doc_id")
        .select(fingerprints.fingerprint("text"))
        .collect()
    )
    assert [fingerprint for (fingerprint,) in rows] == list(
        map(plain_fingerprint, texts)
    )
