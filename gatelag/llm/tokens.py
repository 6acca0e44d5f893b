"""Exact token counts using a two-tier map-side lookup.

A BPE tokenizer never merges a word with the whitespace, comma or period that follows it. A text can
therefore be split at these boundaries into *pre-tokens* that are encoded independently. A small set of
pre-tokens covers most of any corpus, so their token counts are broadcast in a fixed-size hash table. The
rest are encoded by the tokenizer library and cached in each Python worker. Pre-tokens are never shuffled.
"""

import math
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatelag.llm.batches import SegmentedTexts, iter_text_slices

TABLE_SLOTS = 1 << 18
SLOT = np.dtype([("key", "<u8"), ("count", "<i8"), ("length", "<i4")])
# Entries take about 35 bytes each. Pre-tokens longer than MAX_CACHED_BYTES rarely recur, so they are not cached.
CACHE_ENTRIES = 1_000_000
MAX_CACHED_BYTES = 48
CACHE_SCHEMA = pa.schema({"pre_token": pa.binary(), "ids": pa.binary()})
MAX_CACHE_CHUNKS = 256
SLICE_BYTES = 4 << 20
ID_BYTES = 4
CONTEXT_TOKENS = 4096

# Examples of the word boundaries a tokenizer must never merge across for lookups to be exact.
PROBE_TEXTS = [
    "It's 12.5,  not 3.\nSo:\n\n\tif (x);\r\n",
    " of the in a, e.g. Mr. Li, etc. at www.example.com ",
    "é ü\u00a0 \u2581 \u3000 x \n y",
    " ",
    "",
]


class PreTokenEncoder:
    """Encodes individual pre-tokens with the underlying tokenizer library, using a bounded cache."""

    def __init__(self, suffix: str, content: bytes):
        # Use flat arrays, since a dict of Python objects takes four times the memory in every worker.
        self._cache = CACHE_SCHEMA.empty_table()
        self._text_prefix, self._anchor = b"", ""
        if suffix == ".model":
            processor = SentencePieceProcessor(model_proto=content)
            self.encode_texts = lambda texts: processor.encode(texts, num_threads=1)
            # SentencePiece prepends a space to its input. It must be added once per text, not per pre-token,
            # so each pre-token is encoded after an anchor word whose ids are then stripped.
            self._text_prefix = b" " * (len(processor.normalize("a")) - 1)
            self._anchor = "a"
        elif suffix == ".json":
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode_texts = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        else:
            raise ValueError(
                f"Expected a .model or a .json tokenizer file, got {suffix!r}"
            )
        self._anchor_ids = len(self.encode_texts([self._anchor])[0])

    def split(self, texts: pa.Array) -> SegmentedTexts:
        """Split before a space or newline that follows a visible character, or a comma or period that follows a letter."""
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        encoded = [self._text_prefix + text if text else text for text in encoded]
        text_starts = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)

        space_indices = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        prev1, prev2, prev3 = (
            data.take(space_indices - lag, mode="clip") for lag in (1, 2, 3)
        )
        # Non-ASCII whitespace and SentencePiece's space marker have UTF-8 lead bytes C2 or E1 to E3.
        after_visible = (
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        punct_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        after_letter = np.char.isalpha(
            data.take(punct_indices - 1, mode="clip").view("S1")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices[after_visible]] = is_boundary[
            punct_indices[after_letter]
        ] = is_boundary[text_starts] = True

        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        return SegmentedTexts(
            pre_tokens.dictionary,
            pre_tokens.indices.to_numpy(),
            np.searchsorted(offsets, text_starts),
        )

    def encode(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each pre-token, packed as little-endian uint32 values."""
        if len(self._cache) > CACHE_ENTRIES:
            # Frequent pre-tokens tend to be cached first, so evict the newer entries.
            self._cache = self._cache.slice(0, CACHE_ENTRIES // 2)
        if self._cache["ids"].num_chunks > MAX_CACHE_CHUNKS:
            self._cache = self._cache.combine_chunks()

        # Use the cache as the probe side, so the hash table is built only from the requested pre-tokens.
        requested = pa.array(pre_tokens, pa.binary())
        match_indices = pc.index_in(self._cache["pre_token"], requested)
        hits = match_indices.drop_null().to_numpy()
        encoded = np.empty(len(requested), object)
        is_miss = np.ones(len(requested), bool)
        encoded[hits], is_miss[hits] = (
            self._cache["ids"].filter(match_indices.is_valid()).to_numpy(),
            False,
        )

        misses = iter(np.flatnonzero(is_miss).tolist())
        while chunk := list(islice(misses, 1024)):
            for i, ids in zip(
                chunk,
                self.encode_texts(
                    [self._anchor + pre_tokens[i].decode() for i in chunk]
                ),
            ):
                encoded[i] = pack(
                    f"<{len(ids) - self._anchor_ids}I", *ids[self._anchor_ids :]
                )
        should_cache = is_miss & (
            pc.binary_length(requested).to_numpy() <= MAX_CACHED_BYTES
        )
        if should_cache.any():
            new_entries = pa.table(
                [requested.filter(should_cache), encoded[should_cache]],
                schema=CACHE_SCHEMA,
            )
            self._cache = pa.concat_tables([self._cache, new_entries])
        return encoded.tolist()


@lru_cache(maxsize=1)
def worker_encoder(suffix: str, content: bytes) -> PreTokenEncoder:
    """Return the per-process encoder for a tokenizer file. Spark reuses workers, so its cache persists across tasks."""
    return PreTokenEncoder(suffix, content)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a SentencePiece `.model` or `tokenizers` `.json` file as the arguments for `worker_encoder`.

    The file only needs to exist on the driver. Raises `ValueError` if the tokenizer merges across word boundaries.
    """
    tokenizer_file = (Path(path).suffix, Path(path).read_bytes())
    encoder = worker_encoder(*tokenizer_file)
    for text, expected in zip(PROBE_TEXTS, encoder.encode_texts(PROBE_TEXTS)):
        pre_tokens = encoder.split(pa.array([text]))
        ids = b"".join(
            encoder.encode(pre_tokens.distinct.take(pre_tokens.codes).to_pylist())
        )
        if np.frombuffer(ids, "<u4").tolist() != expected:
            raise ValueError(
                f"{path} encodes {text!r} differently word by word, so it can't be looked up."
            )
    return spark.sparkContext.broadcast(tokenizer_file)


def build_length_table(
    docs: DataFrame, tokenizer: Broadcast, n_slots: int = TABLE_SLOTS
) -> np.ndarray:
    """Build a hash table that stores the hash and token count of the most frequent pre-token in each slot.

    Each partition builds a table from all its texts, and the tables are merged slot by slot with `treeReduce`.
    The contents only affect the performance of `count_tokens`, never its result.
    """

    def merge_tables(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.where(right["count"] > left["count"], right, left)
        merged["count"] = np.where(
            left["key"] == right["key"], left["count"] + right["count"], merged["count"]
        )
        return merged

    def build_partition_table(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(*tokenizer.value)
        table = np.zeros(n_slots, SLOT)
        for _, texts in iter_text_slices(batches, SLICE_BYTES):
            pre_tokens = encoder.split(texts)
            keys = pre_tokens.hashes()
            counts = np.bincount(pre_tokens.codes)
            frequency_order = np.argsort(-counts)[: np.count_nonzero(counts > 1)]
            slots, first_in_slot = np.unique(
                keys[frequency_order] % n_slots, return_index=True
            )
            top_indices = frequency_order[first_in_slot]
            ids = encoder.encode(
                pre_tokens.distinct.take(top_indices).to_numpy(zero_copy_only=False)
            )

            slice_table = np.zeros(n_slots, SLOT)
            slice_table["key"][slots], slice_table["count"][slots] = (
                keys[top_indices],
                counts[top_indices],
            )
            slice_table["length"][slots] = (
                np.fromiter(map(len, ids), np.int64) // ID_BYTES
            )
            table = merge_tables(table, slice_table)
        yield pa.record_batch({"table": [table.tobytes()]})

    tables = (
        docs.select("text")
        .mapInArrow(build_partition_table, "table binary")
        .rdd.map(lambda row: np.frombuffer(row[0], SLOT))
    )
    if tables.getNumPartitions() == 0:
        return np.zeros(n_slots, SLOT)
    return tables.treeReduce(
        merge_tables, depth=max(2, math.ceil(math.log(tables.getNumPartitions(), 16)))
    )


def count_tokens(
    docs: DataFrame, tokenizer: Broadcast, length_table: np.ndarray
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (excluding BOS and EOS) for each row of `docs`.

    `length_table` must be built with the same tokenizer but may come from another corpus, so it can be
    reused across runs. Null text has zero bytes and tokens. Texts are never truncated, null ids and
    duplicate rows are counted normally, and other columns are ignored.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        (length_table["key"].copy(), length_table["length"].copy())
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(*tokenizer.value)
        table_keys, table_lengths = broadcast_table.value
        for rows, texts in iter_text_slices(batches, SLICE_BYTES):
            pre_tokens = encoder.split(texts)
            keys = pre_tokens.hashes()
            slots = keys % len(table_keys)
            lengths = table_lengths[slots]
            misses = np.flatnonzero(table_keys[slots] != keys)
            ids = encoder.encode(
                pre_tokens.distinct.take(misses).to_numpy(zero_copy_only=False)
            )
            lengths[misses] = np.fromiter(map(len, ids), np.int64) // ID_BYTES
            yield rows.drop_columns("text").append_column(
                "n_tokens", pa.array(pre_tokens.sum_per_text(lengths))
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        F.col("doc_id").cast("long"), n_bytes.alias("n_bytes"), "text"
    ).mapInArrow(count_batch_tokens, "doc_id long, n_bytes long, n_tokens long")


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that exceed a 4,096-token context window.

    The tokenizer defaults to `piece_bpe_32k.model` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    tokenizer = broadcast_tokenizer(
        spark, tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    counts = count_tokens(docs, tokenizer, build_length_table(docs, tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
