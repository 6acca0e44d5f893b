"""Test periodic run detection against a brute-force reference implementation."""

import random
from hashlib import sha256

import numpy as np
import pytest

from gatelag.llm import periodic_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    make_documents_df,
    expected_run_summary,
    brute_force_runs,
    generate_text,
)


def detect_runs(sequence, min_length=12) -> list[tuple]:
    runs = periodic_runs.runs_in_sequence(
        np.array(sequence, np.int64), len(sequence) // 2, min_length
    )
    return [(start, end - start, period) for start, end, period in runs.tolist()]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 4))
    unit = generate_nested_repeats(rng, depth - 1) + rng.choices(
        range(6), k=rng.randint(0, 3)
    )
    return (unit * 4)[: rng.randint(len(unit), 4 * len(unit))] + rng.choices(
        range(6), k=rng.randint(0, 2)
    )


def test_convolution_sums_squared_differences_exactly():
    rng = np.random.default_rng(0)
    blocks, windows = (
        rng.integers(periodic_runs.MODULUS, size=(length, 3)) for length in [16, 64]
    )
    expected = [
        ((blocks.astype(object) - windows[offset : offset + 16]) ** 2).sum(axis=0)
        for offset in range(49)
    ]
    assert (
        periodic_runs.squared_differences(blocks, windows)
        == np.array(expected) % periodic_runs.MODULUS
    ).all()


@pytest.mark.parametrize("min_length", [2, 5, 12, 40])
def test_runs_match_brute_force(min_length):
    rng = random.Random(min_length)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [
        [],
        [0],
        [0] * 100,
        fibonacci[-1],
        [i.bit_count() % 2 for i in range(512)],
    ]
    sequences += [[0, 1] * 40 + [0] + [0, 1] * 40, [0] * 70 + [1] + [0] * 70]
    sequences += [rng.choices(range(2), k=rng.randint(0, 90)) for _ in range(60)]
    sequences += [generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(100)]
    for sequence in sequences:
        assert detect_runs(sequence, min_length) == brute_force_runs(
            sequence, min_length
        )


def test_detects_single_tandem_repeat_across_periods_and_offsets():
    for period in range(6, 110):
        for start in range(0, 40, 1 + period // 4):
            sequence = [
                *range(1000, 1000 + start),
                *range(period),
                *range(period),
                2000,
            ]
            assert detect_runs(sequence) == [(start, 2 * period, period)]


def test_modular_collisions_do_not_produce_false_runs(monkeypatch):
    sequence = generate_nested_repeats(random.Random(5), 4)
    monkeypatch.setattr(
        periodic_runs,
        "squared_differences",
        lambda blocks, windows: 0 * windows[len(blocks) - 1 :],
    )
    assert detect_runs(sequence) == brute_force_runs(sequence)


def test_detects_long_runs_without_splitting():
    n = 100_000
    assert detect_runs([0] * n + [1] + [0] * n) == [(0, n, 1), (n + 1, n, 1)]
    assert detect_runs([*range(n), *range(n), 0]) == [(0, 2 * n + 1, n)]


def test_find_runs_returns_runs_and_collapsed_text_per_document(
    spark, odd_docs, no_docs
):
    rng = random.Random(0)
    texts = [
        " \n".join(f"wé{code}" for code in generate_nested_repeats(rng, 3))
        for _ in range(40)
    ]
    # Add adjacent documents that would form a run if concatenated, and a document with two equal-length runs.
    texts += [
        "a " * 7,
        "a " * 7,
        "a " * 12 + "b " * 12,
        generate_text(rng, 5) + " x y" * 8,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[(100 + i, text, "en", "web") for i, text in enumerate(texts)],
    ]
    runs_df = periodic_runs.find_runs(
        odd_docs.unionByName(
            make_documents_df(spark, rows[len(EDGE_CASE_ROWS) :]), True
        )
    )

    expected = [
        (doc_id, *expected_run_summary(WORD_PATTERN.findall(text or "")))
        for doc_id, text, _, _ in rows
    ]
    assert sorted(
        map(tuple, periodic_runs.summarize_runs(runs_df).collect()), key=repr
    ) == sorted(expected, key=repr)
    tie_row = runs_df.filter("doc_id = 142").first()
    assert (tie_row.n_words, tie_row.collapsed, list(map(tuple, tie_row.runs))) == (
        24,
        "a b",
        [(0, 12, 1), (12, 12, 1)],
    )
    assert expected[0] == (
        1,
        0,
        None,
        None,
        None,
        None,
        sha256().hexdigest(),
        sha256().hexdigest(),
    )
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(no_docs)).isEmpty()
