r"""Byte-level BPE using dynamic programming (DP) over prefixes, with decoding and exact incremental re-encoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning
that BPE encodes the pair's bytes as that same pair. So exactly one of the tokens that end a prefix is
compatible with the last token of the preceding prefix (van Antwerpen and Neubeck, 2024). A single forward
pass stores that token for every prefix, and the encoding is reconstructed from the end. Appending bytes
only extends the DP table.

Texts are pre-tokenised into pieces with the standard split pattern, and tokens never cross piece boundaries:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The jobs are map-only. A task processes one slice of texts at a time and fills the DP tables of all its
distinct pieces together, one prefix length per step.
"""

import math
import os
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import slice_batch_by_size, text_bytes, iter_text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The contraction suffixes and whitespace code points matched by the split pattern.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
OTHER, LETTER, NUMBER, SPACE = range(4)

SLICE_BYTES = 3 << 20
SLICE_IDS = 1 << 19
MAX_CACHED_PAIRS = 1 << 18
# Longer pieces are too rare to benefit from batching, so they are encoded individually.
MAX_BATCHED_BYTES = 64


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other."""
    points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    encoded = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = _split_at_offsets(
        encoded, np.flatnonzero(np.append(encoded >> 6 != 2, True))
    ).cast(pa.large_string())
    kinds = np.full(0x110000, OTHER, np.uint8)
    is_space = pc.match_substring_regex(characters, WHITE_SPACE)
    masks = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        SPACE: is_space,
    }
    for kind, mask in masks.items():
        kinds[points[mask.to_numpy(zero_copy_only=False)]] = kind
    return kinds


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offset of each split pattern match in the concatenated texts, followed by the end offset."""
    offsets = np.flatnonzero(np.append(data >> 6 != 2, True))
    # Pad with two characters so that the contraction lookahead stays in bounds.
    points = np.frombuffer(
        (data.tobytes().decode() + "\0\0").encode("utf-32-le"), "<u4"
    )
    kinds = character_kinds()[points]
    is_text_start = np.zeros(len(points), bool)
    is_text_start[np.searchsorted(offsets, text_bounds)] = True

    # Each run of one character class is a piece, except that the last whitespace character before non-whitespace
    # is split off. If it is a literal space, it becomes part of the next piece.
    is_space = kinds == SPACE
    prev_kinds = np.roll(kinds, 1)
    after_space = np.roll(points == ord(" "), 1)
    is_start = (
        (kinds != prev_kinds) & ~after_space
        | is_space & np.roll(~is_space & ~is_text_start, -1)
        | is_text_start
    )

    apostrophes = np.flatnonzero(is_start & (points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, start=1):
            matches = matches[
                (points[matches + shift] == ord(letter))
                & ~is_text_start[matches + shift]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return offsets[is_start[: len(offsets)]]


class Vocabulary:
    """BPE vocabulary and piece encoder loaded from a rank file. Token bytes are stored as Latin-1 strings."""

    def __init__(self, ranks_file: bytes):
        entries = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {
            b64decode(token).decode("latin-1"): int(rank) for token, rank in entries
        }
        if not all(chr(byte) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._history: Callable[[str], tuple] = cache(self._replay_merges)
        self.may_follow: Callable[[str, str], bool] = lru_cache(MAX_CACHED_PAIRS)(
            self._may_follow
        )

        # Build a trie of token prefixes. The root (the empty prefix) sorts last, so it is also node -1.
        prefixes = sorted(
            {token[:end] for token in self.ranks for end in range(len(token) + 1)},
            reverse=True,
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | ord(prefix[-1]) for prefix in prefixes[:-1]]
        )
        self._texts = np.array(prefixes, object)
        self._lengths = np.array(list(map(len, prefixes)))
        self._ids = np.array(
            [self.ranks.get(prefix, -1) for prefix in prefixes], np.int32
        )
        # Suffix links: map each token to its longest proper suffix that is also a token.
        self._shorter = np.full(len(prefixes), -1)
        for token in self.ranks:
            suffixes = (
                nodes[token[start:]]
                for start in range(1, len(token))
                if token[start:] in self.ranks
            )
            self._shorter[nodes[token]] = next(suffixes, -1)

    def _replay_merges(self, token: str) -> tuple[tuple[str, str, float], ...]:
        """Return (first part, last part, next merge rank) for each BPE step, or () if the token is unreachable."""
        parts, steps = list(token), []
        while True:
            pair_ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            rank = min(pair_ranks, default=math.inf)
            steps.append((parts[0], parts[-1], rank))
            if rank == math.inf:
                return tuple(steps) if len(parts) == 1 else ()
            merge_idx = pair_ranks.index(rank)
            parts[merge_idx : merge_idx + 2] = [self.tokens[rank]]

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE encodes the concatenated bytes as these two tokens, with no merge across the boundary.

        `left` is empty at the start of a piece. Ties in rank are broken in favour of the leftmost merge.
        """
        if not left:
            return bool(self._history(right))
        left_steps = self._history(left)
        right_steps = self._history(right)
        if not left_steps or not right_steps or left + right in self.ranks:
            return False
        left_idx = right_idx = 0
        while True:
            (_, left_suffix, left_rank), (right_prefix, _, right_rank) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_rank = self.ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < math.inf:
                left_idx += 1
            else:
                return True

    def _longest_suffixes(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the trie node of the longest token ending at each byte, without crossing piece boundaries."""
        longest = np.zeros(len(data), np.int64)
        has_next = np.ones(len(data), bool)
        has_next[bounds[1:] - 1] = False
        positions = np.arange(len(data))
        nodes = np.full(len(data), len(self._texts) - 1)
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions])
            is_token = self._ids[nodes] >= 0
            longest[positions[is_token]] = nodes[is_token]
            is_active = (nodes >= 0) & has_next[positions]
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        return longest

    def last_tokens(self, piece: str, prefix_table: Sequence[str] = ("",)) -> list[str]:
        """Return the last token of each prefix, indexed by length from 0, resuming from the partial `prefix_table`."""
        table = list(prefix_table)
        data = np.frombuffer(piece.encode("latin-1"), np.uint8)
        for node in self._longest_suffixes(data, np.array([0, len(data)]))[
            len(table) - 1 :
        ].tolist():
            while not self.may_follow(
                table[-len(self._texts[node])], self._texts[node]
            ):
                node = self._shorter[node]
            table.append(self._texts[node])
        return table

    def encode(
        self, piece: str, prefix: Sequence[str] = (), suffix: Sequence[str] = ()
    ) -> list[str]:
        """Tokenise a piece. A piece in the vocabulary is returned as one token, even if merges would not produce it.

        `prefix` and `suffix` are tokens from a previous encoding that match the start and end of the piece. Only
        the gap between them is encoded, and it is widened until the tokens at both boundaries are compatible.
        """
        if piece in self.ranks:
            return [piece]
        if not prefix and not suffix:
            return _backtrack_tokens(self.last_tokens(piece))
        n_prefix = max(len(prefix) - 1, 0)
        n_suffix = max(len(suffix) - 1, 0)
        step = 1
        table = [""]
        while True:
            head = prefix[:n_prefix]
            tail = suffix[len(suffix) - n_suffix :]
            table = self.last_tokens(
                piece[sum(map(len, head)) : len(piece) - sum(map(len, tail))], table
            )
            middle = _backtrack_tokens(table)
            if head and not self.may_follow(head[-1], middle[0]):
                n_prefix, table = max(n_prefix - step, 0), [""]
            elif tail and not self.may_follow(middle[-1], tail[0]):
                n_suffix = max(n_suffix - step, 0)
            else:
                return [*head, *middle, *tail]
            step *= 2

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Equivalent to `encode`, but vectorised across short pieces."""
        data, bounds = text_bytes(pieces)
        starts, lengths = bounds[:-1], np.diff(bounds)
        last_nodes = self._longest_suffixes(data, bounds)
        is_single_token = self._lengths[last_nodes[bounds[1:] - 1]] == lengths
        is_batched = is_single_token | (lengths <= MAX_BATCHED_BYTES)

        active_pieces = np.flatnonzero(is_batched & ~is_single_token)
        prefix_len = 1
        while len(active_pieces):
            # For each prefix, follow suffix links until the candidate token is compatible with the preceding token.
            positions = starts[active_pieces] + prefix_len - 1
            while len(positions):
                token_lengths = self._lengths[last_nodes[positions]]
                prev_nodes = np.where(
                    token_lengths < prefix_len,
                    last_nodes[positions - token_lengths],
                    -1,
                )
                pair_codes, pairs = pd.factorize(
                    prev_nodes << 32 | last_nodes[positions]
                )
                is_compatible = map(
                    self.may_follow,
                    self._texts[pairs >> 32],
                    self._texts[pairs & 0xFFFFFFFF],
                )
                positions = positions[
                    ~np.fromiter(is_compatible, bool, len(pairs))[pair_codes]
                ]
                last_nodes[positions] = self._shorter[last_nodes[positions]]
            active_pieces = active_pieces[lengths[active_pieces] > prefix_len]
            prefix_len = prefix_len + 1

        # Backtrack from the end of each piece, storing each token's id at the position of its last byte.
        ids = np.full(len(data), -1, np.int32)
        positions = bounds[1:][is_batched] - 1
        active_starts = starts[is_batched]
        while len(positions):
            ids[positions] = self._ids[last_nodes[positions]]
            positions = positions - self._lengths[last_nodes[positions]]
            positions, active_starts = (
                positions[positions >= active_starts],
                active_starts[positions >= active_starts],
            )
        for piece_idx in np.flatnonzero(~is_batched):
            tokens = self.encode(pieces[piece_idx].as_py().decode("latin-1"))
            ids[starts[piece_idx] - 1 + np.cumsum(list(map(len, tokens)))] = [
                self.ranks[token] for token in tokens
            ]
        token_ends = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, bounds), ids[token_ends]
        )


def _backtrack_tokens(table: Sequence[str]) -> list[str]:
    """Reconstruct a piece's token sequence from the last token of each prefix."""
    tokens, end = [], len(table) - 1
    while end:
        tokens.append(table[end])
        end -= len(table[end])
    return tokens[::-1]


@lru_cache(maxsize=1)
def worker_vocabulary(ranks_file: bytes) -> Vocabulary:
    """Load a vocabulary and cache it per process. Spark reuses Python workers, so the cache persists across tasks."""
    return Vocabulary(ranks_file)


def broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a rank file to the executors. Each line contains a base64-encoded token and its id."""
    ranks_file = Path(path).read_bytes()
    worker_vocabulary(ranks_file)
    return spark.sparkContext.broadcast(ranks_file)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct piece only once."""
    data, text_bounds = text_bytes(texts)
    bounds = piece_bounds(data, text_bounds)
    pieces = _split_at_offsets(data, bounds).dictionary_encode()
    ids = vocabulary.encode_pieces(pieces.dictionary).take(pieces.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.to_numpy()[np.searchsorted(bounds, text_bounds)], ids.values
    )


def reencode_ids(ids: Sequence[int], text: str, vocabulary: Vocabulary) -> list[int]:
    """Return the token ids of `text`, reusing the `ids` of a previous version and encoding only the changed span."""
    old_tokens = [vocabulary.tokens[token_id] for token_id in ids]
    old_ends = np.cumsum([0, *map(len, old_tokens)])
    old, new = (
        np.frombuffer(data, np.uint8)
        for data in ["".join(old_tokens).encode("latin-1"), text.encode()]
    )
    old_bounds, new_bounds = (
        piece_bounds(data, np.array([0, len(data)])) for data in [old, new]
    )

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
        length = min(len(left), len(right))
        return int(np.argmin(np.append(left[:length] == right[:length], False)))

    # Find the common byte prefix and suffix, and the piece boundaries within them that match in both versions.
    prefix_len = common_prefix_length(old, new)
    size_delta = len(new) - len(old)
    suffix_start = len(new) - common_prefix_length(
        old[prefix_len:][::-1], new[prefix_len:][::-1]
    )
    first_changed = (
        common_prefix_length(old_bounds, new_bounds[new_bounds <= prefix_len]) - 1
    )
    n_suffix_bounds = common_prefix_length(
        old_bounds[::-1] + size_delta, new_bounds[new_bounds >= suffix_start][::-1]
    )
    changed_bounds = new_bounds[
        first_changed : len(new_bounds) - n_suffix_bounds + 1
    ].tolist()

    def get_old_tokens(start: int, end: int) -> list[str]:
        return old_tokens[
            np.searchsorted(old_ends, start) : max(
                np.searchsorted(old_ends, end, "right") - 1, 0
            )
        ]

    # The first and last changed pieces each reuse tokens from a single old piece.
    old_piece_end = old_bounds[min(first_changed + 1, len(old_bounds) - 1)]
    old_piece_start = old_bounds[max(len(old_bounds) - n_suffix_bounds - 1, 0)]
    tokens = get_old_tokens(0, changed_bounds[0])
    for start, end in zip(changed_bounds, changed_bounds[1:]):
        prefix = (
            get_old_tokens(start, min(prefix_len, end, old_piece_end))
            if start == changed_bounds[0]
            else []
        )
        old_suffix_start = max(
            suffix_start - size_delta, start - size_delta, old_piece_start
        )
        suffix = (
            get_old_tokens(old_suffix_start, end - size_delta)
            if end == changed_bounds[-1]
            else []
        )
        tokens += vocabulary.encode(
            new[start:end].tobytes().decode("latin-1"), prefix, suffix
        )
    return [
        vocabulary.ranks[token]
        for token in tokens + get_old_tokens(changed_bounds[-1] - size_delta, len(old))
    ]


def encode_documents(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Tokenise each row's full `text` and return `doc_id` and `ids`. `ranks` comes from `broadcast_ranks`.

    No special tokens are added, and special-token strings are treated as ordinary text. Null or empty text
    produces an empty array. Rows with a null `doc_id` and duplicate rows are encoded normally, other columns
    are ignored, and empty input produces empty output.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(ranks.value)
        for rows, texts in iter_text_slices(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "ids": encode_texts(texts, vocabulary)}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded_docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Decode each row's token ids and return `doc_id`, `ids` and `decoded`.

    `decoded` is binary rather than a string because truncated or sampled ids may end mid-character. It is
    null if `ids` is null or contains a null or out-of-vocabulary id. Other columns are ignored.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [line.split() for line in ranks.value.splitlines() if line]
        tokens = pa.array([b64decode(token) for token, _ in entries], pa.binary())
        token_ids = np.array([int(rank) for _, rank in entries])
        index_by_id = np.full(token_ids.max() + 2, -1)
        index_by_id[token_ids] = np.arange(len(entries))
        for batch in batches:
            n_ids = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for rows in slice_batch_by_size(batch, n_ids, SLICE_IDS):
                ids = rows["ids"]
                indices = index_by_id[
                    np.clip(
                        ids.flatten().fill_null(-1).to_numpy(), -1, len(index_by_id) - 1
                    )
                ]
                bounds = np.append(
                    0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
                )
                flat_tokens = tokens.take(pa.array(indices, mask=indices < 0))
                tokens_per_row = pa.ListArray.from_arrays(
                    bounds, flat_tokens, mask=ids.is_null()
                )
                yield rows.append_column("decoded", pc.binary_join(tokens_per_row, b""))

    input_df = encoded_docs.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def reencode_documents(updated_docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Incrementally re-encode `text`, given the `ids` that `encode_documents` produced for a previous version.

    The result matches encoding from scratch, but only the region around an append or edit is encoded,
    even within a single very large piece. Null `ids` are treated as the encoding of an empty text.
    """

    def reencode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(ranks.value)
        for rows, texts in iter_text_slices(batches, SLICE_BYTES):
            updates = zip(rows["ids"], texts.to_pylist())
            ids = [
                reencode_ids(old_ids.as_py() or [], text, vocabulary)
                for old_ids, text in updates
            ]
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))}
            )

    input_df = updated_docs.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"), "text"
    )
    return input_df.mapInArrow(reencode, "doc_id long, ids array<int>")


def token_round_trips(
    spark: SparkSession, input_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of its ids and decoded bytes.

    `ranks_path` defaults to `byte_bpe_multi_50k.tiktoken` in the directory set by `TOKENIZER_DIR`.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    ranks = broadcast_ranks(
        spark, ranks_path or f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"
    )
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
