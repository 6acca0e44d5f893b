"""Vectorised text utilities for operators that process Arrow batches inside Spark tasks.

Texts are converted to flat NumPy arrays of word codes or code points, so that Python code runs once per
batch or per distinct word, and never per character.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Standard Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_FACTOR = 0x9E3779B97F4A7C15


class SegmentedTexts(NamedTuple):
    """Dictionary-encoded segments, such as words. Text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the parent text of each segment."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct segment, deterministic across processes."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's segments, given one integer value per distinct segment."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[self.codes], dtype=np.int64)]
        )
        return np.diff(prefix_sums[self.bounds])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield `(rows, texts)` slices with about `max_bytes` of text each, with nulls in `texts` replaced by "".

    This limits the size of a task's working arrays. Texts are never split, so a slice can exceed the limit by one text.
    """
    for batch in batches:
        for rows in slice_batch_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield rows, rows["text"].fill_null("")


def slice_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row `sizes` sum to about `max_size`."""
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // max_size, return_index=True, return_counts=True
    )
    return (batch.slice(start, length) for start, length in zip(starts, lengths))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, from 0 to the end. Texts must be non-null."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> SegmentedTexts:
    """Split each text into words as defined by `WORD_PATTERN`."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return SegmentedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets[word_lists.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of `window_size` words, indexed by start position."""
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(window_size):
        hashes = (
            hashes * np.uint64(HASH_FACTOR) + word_hashes[shift : shift + n_windows]
        )
    return mix64(hashes)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and text start offsets."""
    padded = [f" {text} " for text in texts.to_numpy(zero_copy_only=False)]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    return (
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
        np.cumsum(lengths) - lengths,
    )


@cache
def character_class(test: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Build a lookup table by applying a predicate such as `np.char.isalpha` to every code point."""
    return test(np.arange(0x110000, dtype="<u4").view("<U1"))


def normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `code_points`, but lowercase the texts and collapse each run of non-letters into one space.

    A text with no letters becomes a single space.
    """
    points, starts = code_points(pc.utf8_lower(texts))
    is_letter = character_class(np.char.isalpha)[points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    return np.where(is_letter, points, ord(" "))[keep_mask], np.searchsorted(
        np.flatnonzero(keep_mask), starts
    )


def ngram_buckets(
    points: np.ndarray, starts: np.ndarray, max_order: int, bits: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `max_order`, hash the n-gram ending at each code point into one of `2**bits` buckets.

    N-grams never cross text boundaries.
    """
    hashes = np.zeros(len(points), np.uint64)
    for order in range(max_order):
        hashes = np.roll(hashes, 1)
        hashes[starts] = order << 32
        hashes += points
        hashes *= np.uint64(HASH_FACTOR)
        yield (hashes >> (64 - bits)).view(np.int64)
