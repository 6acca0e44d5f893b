"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
SYLLABLES = [
    "an",
    "bel",
    "co",
    "der",
    "en",
    "fi",
    "gor",
    "hu",
    "is",
    "ka",
    "lo",
    "mé",
    "nu",
    "or",
    "pra",
    "st",
    "ti",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of `n_words` random words, each with one to four syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` random word substitutions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + 1] = rng.choice(
            [
                [generate_text(rng, 1)],
                [words[idx], generate_text(rng, 1)],
                words[idx:idx] or [words[0]],
            ]
        )
    return " ".join(words)


def get_shingles(text: str | None) -> list[tuple[str, ...]]:
    words = WORD_PATTERN.findall(text or "")
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def brute_force_runs(
    words: Sequence, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each maximal repetition by trying every period at every position."""
    periods = {}
    word_ids = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        matches = word_ids[period:] == word_ids[:-period]
        start = 0
        if matches.sum() >= period:
            for is_match, group in groupby(matches.tolist()):
                n_words = len(list(group))
                if is_match and n_words + period >= max(min_length, 2 * period):
                    periods.setdefault((start, n_words + period), period)
                start += n_words
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_run_summary(words: Sequence[str]) -> tuple:
    """Return the run count, the longest run and its exponent, and checksums of all runs and the retained words."""
    runs = brute_force_runs(words)
    dropped_indices = {
        idx
        for start, length, period in runs
        for idx in range(start + period, start + length)
    }
    longest = max(runs, key=lambda run: run[1], default=None)
    retained_words = [
        word for idx, word in enumerate(words) if idx not in dropped_indices
    ]
    checksum_inputs = [
        "".join("%d,%d,%d\n" % run for run in runs),
        " ".join(retained_words),
    ]
    longest_run_stats = (
        [*longest, 1000 * longest[1] // longest[2]] if runs else [None] * 4
    )
    return (
        len(runs),
        *longest_run_stats,
        *[sha256(text.encode()).hexdigest() for text in checksum_inputs],
    )


def make_documents_df(spark: SparkSession, rows: Sequence) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples, or from plain texts with IDs assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "web")
        for doc_id, row in enumerate(rows)
    ]
    if not rows:
        return spark.createDataFrame(
            [], "doc_id long, text string, lang string, source string"
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
        )
    )


# Synthetic edge-case test data.
LONG_TEXT = "\n".join(generate_text(random.Random(line), 300) for line in range(100))
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\f\n", "en", None),
    (4, "12 + 7 = 19 ###", "fr", "web"),
    (5, "one", None, "books"),
    (
        6,
        "  İstanbul ß 漢字 😀 e\u0301 ▁x <s> <|endoftext|> \x00 a  b\r\n\r\nend. ",
        "tr",
        "books",
    ),
    (7, LONG_TEXT, "en", "web"),
    (8, "x" * 20_000, "en", "web"),
    (9, generate_text(random.Random(-1), 40), "en", "web"),
    (9, generate_text(random.Random(-1), 40), "en", "web"),
    (None, generate_text(random.Random(1000), 30), "en", "web"),
    (-(2**63), "same line here\nsame line here", "en", "web"),
]
EDGE_CASE_LABELS = [
    (7, 1, 0),
    (7, 1, 0),
    (1, 0, 1),
    (4, 0, 1),
    (None, 1, 1),
    (5, None, None),
]
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "score",
    "rate",
    "copy",
    "document",
    "line",
    "lines",
    "words",
    "size",
    "bucket",
    "bin",
    "a.b",
]
