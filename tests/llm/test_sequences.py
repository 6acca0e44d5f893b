"""Tests for token counting and packing (against the reference tokenizers), source mixing, and the full pipeline."""

import math
import os
import random
import tracemalloc
from collections import Counter
from itertools import product
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models
from xxhash import xxh64_intdigest

import corpus_pipeline
from gatelag.llm import mixing, packing, tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    make_documents_df,
    apply_random_edits,
    generate_text,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
# Spark's xxhash64 chains its inputs, starting from seed 42. This is the state after hashing the mixing seed, 0.
SEED_HASH = xxh64_intdigest(bytes(4), 42)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, texts) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(texts)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_token_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 50)
    rng = random.Random(1)
    fragments = [
        *"    \n\n\r\t..,'s1Σé×▁漢😀\u0301\u0085  　\x1c",
        "the",
        "'ll",
        ");",
        "<s>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = tokens.worker_encoder(
        *tokens.broadcast_tokenizer(spark, get_tokenizer_path(name)).value
    )
    pre_tokens = encoder.split(pa.array(texts))
    for text_codes, expected in zip(
        np.split(pre_tokens.codes, pre_tokens.bounds[1:-1]),
        reference_token_ids(name, texts),
    ):
        ids = b"".join(encoder.encode(pre_tokens.distinct.take(text_codes).to_pylist()))
        assert np.frombuffer(ids, "<u4").tolist() == expected


def test_pre_token_cache_is_compact_and_avoids_reencoding():
    name = "word_bpe_49k.json"
    words = [f" {''.join(letters)}" for letters in product("abcdefghijkl", repeat=4)]
    encoder = tokens.PreTokenEncoder(
        ".json", Path(get_tokenizer_path(name)).read_bytes()
    )
    encoder.encode([b" first"])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode([word.encode() for word in words])
    python_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 50 * len(
        words
    )

    encoder.encode_texts = None
    cached_ids = encoder.encode([word.encode() for word in reversed(words)])
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in cached_ids
    ] == reference_token_ids(name, reversed(words))


def test_packing_memory_is_bounded_by_window_size():
    slices = (
        pa.record_batch({"length": [2048] * 8, "ids": [bytes(8192)] * 8})
        for _ in range(100)
    )
    window_bytes = 2 << 20
    baseline_bytes = pa.total_allocated_bytes()
    samples = [
        (len(batch), pa.total_allocated_bytes())
        for batch in packing.pack_windows(slices, 2048, 0, window_bytes)
    ]
    assert sum(n_pieces for n_pieces, _ in samples) == 800
    assert max(n_bytes for _, n_bytes in samples) - baseline_bytes < 1.5 * window_bytes


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(
        str(tmp_path / "merging.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        tokens.broadcast_tokenizer(spark, str(tmp_path / "merging.json"))


def test_token_counts_match_reference_tokenizer(spark, small_dir):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id").text
    counts = map(len, reference_token_ids("piece_bpe_32k.model", texts))
    expected = [
        (len(text.encode()), n_tokens, n_tokens > 4096)
        for text, n_tokens in zip(texts, counts)
    ]
    assert [
        row[1:]
        for row in tokens.token_counts(spark, small_dir).orderBy("doc_id").collect()
    ] == expected


def test_edge_case_token_counts_are_independent_of_length_table(
    spark, odd_docs, no_docs
):
    tokenizer = tokens.broadcast_tokenizer(
        spark, get_tokenizer_path("piece_bpe_32k.model")
    )
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = Counter(
        zip(doc_ids, map(len, reference_token_ids("piece_bpe_32k.model", texts)))
    )
    length_tables = [
        tokens.build_length_table(docs, tokenizer, 64) for docs in (odd_docs, no_docs)
    ]
    assert length_tables[0]["count"].min() > 1 and not length_tables[1]["count"].any()
    for table in length_tables:
        rows = tokens.count_tokens(odd_docs, tokenizer, table).collect()
        assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected


def test_best_fit_selects_tightest_bin():
    bins, offsets, fills = packing.best_fit(np.array([1, 7, 4, 5]), 10)
    assert (bins.tolist(), offsets.tolist(), fills.tolist()) == (
        [1, 0, 1, 1],
        [9, 0, 5, 0],
        [7, 10],
    )


def expected_pieces(doc_ids, texts, capacity: int) -> Counter:
    return Counter(
        (
            doc_id,
            start // capacity,
            start,
            np.array([*ids, 0][start : start + capacity], "<u4").tobytes(),
        )
        for doc_id, ids in zip(
            doc_ids, reference_token_ids(packing.TOKENIZER_FILE, texts)
        )
        for start in range(0, len(ids) + 1, capacity)
    )


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


def test_packing_is_lossless_and_near_optimal(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    pieces = packing.packed_pieces(spark, medium_dir).collect()
    expected = [
        (*piece_key, len(ids) // 4, crc32(ids))
        for *piece_key, ids in expected_pieces(docs.doc_id, docs.text, 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_tree_merge_combines_underfull_bins_across_partitions(spark):
    tokenizer = tokens.broadcast_tokenizer(
        spark, get_tokenizer_path(packing.TOKENIZER_FILE)
    )
    docs = spark.range(16, numPartitions=16).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text")
    )
    assert get_sequence_lengths(
        packing.pack_documents(docs, tokenizer, capacity=32, fan_in=2).collect()
    ) == [32, 32]


@pytest.mark.parametrize(
    "smallest, largest", [(1, 2048), (1025, 1400), (600, 800), (900, 1200)]
)
def test_propagating_only_emptiest_bins_adds_no_sequences(smallest, largest):
    rng = np.random.default_rng(smallest)
    leaves = [
        rng.integers(smallest, largest + 1, rng.integers(200, 400))
        for _ in range(packing.FAN_IN**2)
    ]
    leaves = [np.append(sizes, rng.integers(1, 1025)) for sizes in leaves]

    def select_all_underfull_bins(
        fills: np.ndarray, capacity: int, n_nodes: int
    ) -> np.ndarray:
        return fills < packing.NEARLY_FULL * capacity

    def count_sequences(select_residual_bins) -> int:
        nodes, n_finalized = leaves, 0
        while True:
            fills = [packing.best_fit(sizes, 2048)[2] for sizes in nodes]
            if len(nodes) == 1:
                return n_finalized + len(fills[0])
            select_bins = (
                select_residual_bins
                if nodes is not leaves
                else select_all_underfull_bins
            )
            residuals = [
                node_fills[select_bins(node_fills, 2048, len(nodes))]
                for node_fills in fills
            ]
            n_finalized += sum(map(len, fills)) - sum(map(len, residuals))
            nodes = [
                np.concatenate(residuals[i : i + packing.FAN_IN])
                for i in range(0, len(nodes), packing.FAN_IN)
            ]

    assert count_sequences(packing.choose_residue) == count_sequences(
        select_all_underfull_bins
    )


def test_residual_bins_from_all_nodes_can_merge_into_one_node(spark):
    target_bins = [(bin_id, 1100) for bin_id in range(150)]
    residual_bins = [
        (128 * node << packing.COUNTER_BITS, 900) for node in range(1, 101)
    ]
    bins = spark.createDataFrame(
        target_bins + residual_bins, "bin long, fill long"
    ).withColumn("residual", F.lit(True))
    assignments = packing.merge_underfull_bins(bins, 2048, fan_in=128).collect()
    assert (
        len(assignments) == 250 and len({row.sequence_id for row in assignments}) == 150
    )


@pytest.mark.parametrize("n_long, n_short", [(200, 200), (3000, 0)])
def test_underfull_bins_carry_over_to_next_window_within_memory_limit(n_long, n_short):
    slices = [
        pa.record_batch({"length": [size] * 100})
        for size in [60] * (n_long // 100) + [40] * (n_short // 100)
    ]
    if n_short:
        slices.insert(2, pa.record_batch({"length": [100] * 300}))
    packed = pa.Table.from_batches(
        packing.pack_windows(iter(slices), 100, 0, 4000)
    ).to_pandas()
    assert sorted(packed.length) == sorted(
        size for batch in slices for size in batch["length"].to_pylist()
    )
    assert (
        packed.groupby("bin").length.transform("sum") == packed.fill
    ).all() and packed.fill.max() <= 100
    assert packed.residual.sum() == n_long - n_short


def test_packing_and_assembly_preserve_edge_case_rows(
    spark, odd_docs, no_docs, monkeypatch
):
    monkeypatch.setattr(packing, "SLICE_BYTES", 100)
    monkeypatch.setattr(packing, "WINDOW_BYTES", 100)
    tokenizer = tokens.broadcast_tokenizer(
        spark, get_tokenizer_path(packing.TOKENIZER_FILE)
    )
    packed = packing.pack_documents(odd_docs, tokenizer, capacity=512)
    pieces = packed.collect()
    assert Counter(
        (*piece[:3], bytes(piece.ids)) for piece in pieces
    ) == expected_pieces(*[*zip(*EDGE_CASE_ROWS)][:2], 512)
    assert max(get_sequence_lengths(pieces)) == 512

    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    assert packing.pack_documents(no_docs, tokenizer).isEmpty()


def test_plan_mix_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [("b", 60), (None, 0), ("é", 100), ("Z", 10), ("c", 500), ("c", 330)]
    sources = mixing.assign_source_weights(
        spark.createDataFrame(rows, "source string, size long")
    )
    assert {row.source: row.weight for row in sources.collect()} == {
        "Z": 5,
        "b": 2,
        "c": 1,
        "é": 5,
        None: 2,
    }
    targets = {row.source: row.target for row in mixing.plan_mix(sources).collect()}
    assert targets == pytest.approx({"Z": 30, "b": 180, "c": 490, "é": 300, None: 0})
    assert {row.rate for row in mixing.plan_mix(sources, total_share=5).collect()} == {
        0,
        3,
    }


def test_each_source_is_sampled_at_its_planned_rate(spark, tmp_path):
    rng = random.Random(2)
    sources = ["a"] * 300 + ["b"] * 900 + ["c"] * 3000
    texts = [generate_text(rng, rng.randint(0, 20)) for _ in sources]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts, "source": sources})
    docs.to_parquet(tmp_path / "documents.parquet")
    mix = mixing.source_mix(spark, str(tmp_path)).orderBy("doc_id").toPandas()

    assert list(mix["size"]) == [len(WORD_PATTERN.findall(text)) for text in texts]
    assert mix.taken.between(
        np.floor(mix.rate) * mix["size"], np.ceil(mix.rate) * mix["size"]
    ).all()
    per_source = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "rate": "first"}
    )
    assert (
        per_source.target.sum() == pytest.approx(mix["size"].sum())
        and per_source.rate["a"] == 3
    )
    np.testing.assert_allclose(per_source.taken, per_source.target, rtol=0.08)


def test_source_mix_reports_each_edge_case_row_once_and_respects_cap(
    spark, odd_docs, no_docs, tmp_path
):
    odd_docs.write.parquet(f"{tmp_path}/odd/documents.parquet")
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = mixing.source_mix(spark, f"{tmp_path}/odd").collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], len(WORD_PATTERN.findall(row[1] or ""))) for row in EDGE_CASE_ROWS
    )
    for row in rows:
        uniform_draw = (
            xxh64_intdigest(
                (row.doc_id or 0).to_bytes(8, "little", signed=True), SEED_HASH
            )
            >> 11
        ) / 2**53
        assert row.doc_id is None or row.taken == row.size * (
            math.floor(row.rate) + (uniform_draw < row.rate % 1)
        )
        assert row.taken <= 3 * row.size
    assert mixing.source_mix(spark, f"{tmp_path}/none").isEmpty()


def test_mixing_edge_case_rows_is_deterministic_and_preserves_columns(spark, odd_docs):
    plan = spark.createDataFrame(
        [(None, 2.0), ("web", 1.5)], "source string, rate double"
    )
    row_counts = Counter(mixing.mix_sources(odd_docs, plan).collect())
    assert row_counts == Counter(
        mixing.mix_sources(odd_docs.repartition(3), plan).collect()
    )
    assert set(row_counts) == {
        row for row in odd_docs.collect() if row.source != "books"
    }
    assert {n_copies for row, n_copies in row_counts.items() if row.source is None} == {
        2
    }


def test_pipeline_applies_every_stage(spark, medium_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    docs, labels = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    filtered, cleaned, deduped, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        stage_df.dtypes.equals(docs.dtypes)
        for stage_df in (filtered, cleaned, deduped, mixed)
    )

    retention_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.15
    assert (
        cleaned.text.str.split("\n").explode().is_unique
        and (cleaned.n_chars == cleaned.text.str.len()).all()
    )
    assert (
        len(cleaned) > 0.8 * len(filtered)
        and deduped.text.is_unique
        and set(deduped.doc_id) <= set(cleaned.doc_id)
    )
    assert set(mixed.doc_id) < set(
        deduped.doc_id
    ) and mixed.doc_id.value_counts().max() in (2, 3)
    packed = Counter((*piece[:3], bytes(piece.ids)) for piece in pieces)
    assert packed == expected_pieces(mixed.doc_id, mixed.text, 2048)


def test_line_deduplication_drops_near_duplicate_documents_entirely(spark):
    rng = random.Random(3)
    footer = generate_text(rng, 30)
    originals = [
        [generate_text(rng, 4), *[generate_text(rng, 40) for _ in range(10)], footer]
        for _ in range(12)
    ]
    # Near duplicates have a new title, one new line and an edit in each remaining line. Quotations are half new text.
    near_duplicates = [
        [
            generate_text(rng, 4),
            generate_text(rng, 40),
            *[apply_random_edits(rng, line, 1) for line in lines[2:]],
        ]
        for lines in originals
    ]
    quotations = [
        [*[generate_text(rng, 40) for _ in range(5)], *lines[1:6]]
        for lines in originals
    ]
    docs = make_documents_df(
        spark, list(map("\n".join, originals + near_duplicates + quotations))
    )

    actual = dict(
        corpus_pipeline.deduplicate_lines(spark, docs, "")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: lines[:-1] if doc_id else lines
        for doc_id, lines in enumerate(originals)
    }
    expected |= {doc_id: lines[:5] for doc_id, lines in enumerate(quotations, start=24)}
    assert actual == {doc_id: "\n".join(lines) for doc_id, lines in expected.items()}


@pytest.mark.parametrize("n_rows", [len(EDGE_CASE_ROWS), 0])
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, tmp_path, n_rows
):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    odd_docs.limit(n_rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert bool(result.collect()) == bool(n_rows) and (
            name == "packing" or result.dtypes == docs.dtypes
        )
