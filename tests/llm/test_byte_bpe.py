"""Test byte-level BPE against tiktoken: encoding, decoding, and incremental re-encoding after appends and edits."""

import os
import random
from base64 import b64decode, b64encode
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from gatelag.llm import byte_bpe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Synthetic fragments that cover every branch of the pre-tokenizer pattern.
FRAGMENTS = [
    *"  ''stredmvlS1.,\n\t\r",
    "\x85",
    "\xa0",
    " ",
    "\x1c",
    "é",
    "漢",
    "😀",
    "²",
    "́",
    "\0",
    "ll",
    "the",
]


def make_tiktoken_encoding(
    ranks_file: bytes, pattern: str = PRETOKENIZER_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def serialize_ranks(tokens) -> bytes:
    byte_tokens = [bytes([byte]) for byte in range(256)]
    return b"\n".join(
        b"%s %d" % (b64encode(token), rank)
        for rank, token in enumerate([*byte_tokens, *tokens])
    )


def generate_random_text(
    rng: random.Random, max_fragments: int, fragments=FRAGMENTS
) -> str:
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def ranks_file(ranks_path):
    return Path(ranks_path).read_bytes()


def test_character_classes_match_tiktoken():
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for char_class, pattern in [
        (byte_bpe.LETTER, r"\p{L}"),
        (byte_bpe.NUMBER, r"\p{N}"),
        (byte_bpe.SPACE, r"\s"),
    ]:
        matched = bytes(
            make_tiktoken_encoding(serialize_ranks([]), pattern).encode_ordinary(
                all_chars
            )
        ).decode()
        assert np.flatnonzero(
            byte_bpe.character_kinds() == char_class
        ).tolist() == list(map(ord, matched))


@pytest.mark.parametrize("name", [byte_bpe.RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    ranks_file = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    rng = random.Random(0)
    texts = [generate_random_text(rng, 12) for _ in range(20_000)] + [
        generate_text(rng, 50) for _ in range(50)
    ]
    texts += [" " * 999, "ab" * 999, "=" * 999 + "-", "\n" * 500 + "x", "7" * 999]
    encoded = byte_bpe.encode_texts(pa.array(texts), byte_bpe.Vocabulary(ranks_file))
    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoding(ranks_file).encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(12))
def test_handles_arbitrary_rank_order_and_tokens_unreachable_by_merges(seed):
    rng = random.Random(seed)
    candidate_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    ranks_file = serialize_ranks(rng.sample(candidate_tokens, 25))
    vocabulary = byte_bpe.Vocabulary(ranks_file)
    encode = make_tiktoken_encoding(ranks_file).encode_ordinary
    texts = [generate_random_text(rng, 30, "aaabbb ") for _ in range(300)]
    assert byte_bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == list(
        map(encode, texts)
    )
    for text in texts:
        revised = (
            text[: rng.randint(0, len(text))]
            + generate_random_text(rng, 2, "ab ")
            + text[rng.randint(0, len(text)) :]
        )
        assert byte_bpe.reencode_ids(encode(text), revised, vocabulary) == encode(
            revised
        )


def test_last_token_table_covers_every_prefix_and_extends_incrementally(ranks_file):
    vocabulary = byte_bpe.Vocabulary(ranks_file)
    piece = "antidisestablishmentarianismxxxxxxxxxxxyz"
    encode = make_tiktoken_encoding(ranks_file).encode_ordinary
    table = vocabulary.last_tokens(piece)
    assert table[1:] == [
        vocabulary.tokens[encode(piece[:end])[-1]] for end in range(1, len(piece) + 1)
    ]
    assert all(
        vocabulary.last_tokens(piece, table[:n_cached]) == table
        for n_cached in range(1, len(table))
    )


def test_reencoding_after_appends_and_edits_matches_full_encoding(ranks_file):
    vocabulary = byte_bpe.Vocabulary(ranks_file)
    encode = make_tiktoken_encoding(ranks_file).encode_ordinary
    rng = random.Random(1)
    for _ in range(2_000):
        prefix, old, new, suffix = (
            generate_random_text(rng, length)
            for length in [8, 3, 3, rng.choice([0, 8])]
        )
        revised = prefix + new + suffix
        assert byte_bpe.reencode_ids(
            encode(prefix + old + suffix), revised, vocabulary
        ) == encode(revised)


def test_edit_in_long_piece_reencodes_only_local_window(ranks_file, monkeypatch):
    vocabulary = byte_bpe.Vocabulary(ranks_file)
    encode = make_tiktoken_encoding(ranks_file).encode_ordinary
    text = generate_text(random.Random(2), 4_000).replace(" ", "")
    lengths, last_tokens = [], vocabulary.last_tokens
    monkeypatch.setattr(
        vocabulary,
        "last_tokens",
        lambda *args: lengths.append(len(args[0])) or last_tokens(*args),
    )
    for revised in [text + "ing", "un" + text, text[:9_000] + "q" + text[9_005:]]:
        assert byte_bpe.reencode_ids(encode(text), revised, vocabulary) == encode(
            revised
        )
    assert 0 < sum(lengths) < 200


def test_round_trip_job_computes_digests_for_edge_case_rows(
    spark, odd_docs, no_docs, ranks_file, tmp_path
):
    odd_docs.write.parquet(f"{tmp_path}/odd/documents.parquet")
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    expected = []
    for doc_id, text, _, _ in EDGE_CASE_ROWS:
        ids = make_tiktoken_encoding(ranks_file).encode_ordinary(text or "")
        digests = [
            sha256(data.encode()).hexdigest()
            for data in [",".join(map(str, ids)), text or ""]
        ]
        expected.append((doc_id, len(ids), *digests))
    result_df = byte_bpe.token_round_trips(spark, f"{tmp_path}/odd")
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert byte_bpe.token_round_trips(spark, f"{tmp_path}/none").isEmpty()


def test_unknown_and_null_ids_decode_to_null(spark, ranks_path, ranks_file):
    ranks = byte_bpe.broadcast_ranks(spark, ranks_path)
    lead_byte_id = make_tiktoken_encoding(ranks_file).encode_single_token(b"\xf0")
    rows = [
        (1, [lead_byte_id]),
        (2, []),
        (3, None),
        (4, [0, None]),
        (5, [10**6]),
        (6, [-5]),
    ]
    decoded_df = byte_bpe.decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_reencode_documents_matches_full_encoding(spark, ranks_path):
    ranks = byte_bpe.broadcast_ranks(spark, ranks_path)
    docs_df = make_documents_df(spark, [text for _, text, _, _ in EDGE_CASE_ROWS])
    revised_df = docs_df.withColumn(
        "text", F.when(F.col("doc_id") != 4, F.concat_ws("s", "text", F.lit(" more")))
    )
    previous_ids_df = byte_bpe.encode_documents(docs_df.filter("doc_id > 0"), ranks)
    result_df = byte_bpe.reencode_documents(
        revised_df.join(previous_ids_df, "doc_id", "left"), ranks
    )
    assert sorted(result_df.collect()) == sorted(
        byte_bpe.encode_documents(revised_df, ranks).collect()
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary(b"YQ== 0\n")
