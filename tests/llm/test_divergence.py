"""Test the source divergence audit against pure-Python term counts and the reference SQL query."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gatelag.llm import divergence
from gatelag.llm.sql import SOURCE_DIVERGENCE
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def extract_terms(text: str | None) -> list[str]:
    return [
        term.decode() for term in TERM_PATTERN.findall((text or "").encode().lower())
    ]


def generate_synthetic_rows() -> list[tuple]:
    """Generate rows with term lengths around the bucket boundaries, skewed sources, and groups with no retained terms."""
    rng = random.Random(0)
    boundary_terms = [
        char * length + suffix
        for char in "aÉ"
        for length in range(1, 36)
        for suffix in ["", "Z"]
    ]
    rows = []
    for i in range(400):
        text = (
            generate_text(rng, rng.randint(0, 150))
            + "_1["
            + "@".join(rng.sample(boundary_terms, 9))
        )
        source = rng.choice(["web"] * 5 + ["books", "Ａ", "😀", "", None])
        rows.append((100 + i, text, rng.choice(["en", "de", None]), source))
    rows += [
        (600, "123", "en", "numbers"),
        (601, "only here", "la", "one"),
        (602, "and there", "la", "two"),
    ]
    return [*rows, *[(700, "same " + "x" * 20_000, "eo", "alone")] * 3]


def run_reference_sql(docs_table: pa.Table) -> list[tuple]:
    return sorted(
        duckdb.connect()
        .register("documents", docs_table)
        .sql(SOURCE_DIVERGENCE)
        .fetchall()
    )


def test_packed_term_counts_match_string_counts():
    texts = [
        text or "" for _, text, _, _ in [*EDGE_CASE_ROWS, *generate_synthetic_rows()]
    ]
    groups = np.arange(len(texts)) % 3
    batches = [
        (pa.array(texts)[part], groups[part])
        for part in [slice(0, 200), slice(200, None)]
    ]
    partial_counts = [
        counts for batch in batches for counts in divergence.count_slice_terms(*batch)
    ]
    actual = {}
    for width in {counts.keys.shape[1] for counts in partial_counts}:
        merged = divergence.merge_tallies(
            [counts for counts in partial_counts if counts.keys.shape[1] == width]
        )
        terms = zip(merged.groups, divergence.unpack_terms(merged.keys).to_pylist())
        actual |= dict(
            zip(terms, zip(merged.n_occurrences, merged.n_docs), strict=True)
        )

    n_occurrences = Counter(
        (group, term)
        for group, text in zip(groups, texts)
        for term in extract_terms(text)
    )
    n_docs = Counter(
        (group, term)
        for group, text in zip(groups, texts)
        for term in set(extract_terms(text))
    )
    assert actual == {key: (count, n_docs[key]) for key, count in n_occurrences.items()}


def test_audit_matches_reference_sql_on_edge_case_rows(
    spark, odd_docs, no_docs, monkeypatch
):
    monkeypatch.setattr(divergence, "SHARD_CELLS", 500)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(divergence, "TALLY_BYTES", 50_000)
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, generate_synthetic_rows()), True
    ).withColumn("term", F.lit("extra"))
    actual = sorted(map(tuple, divergence.audit_sources(docs_df).collect()))
    assert actual == run_reference_sql(docs_df.toArrow())
    assert ("la", "one", "pair", "two", 0, 1) in actual and max(
        row[5] for row in actual
    ) == divergence.TOP_TERMS
    assert divergence.audit_sources(no_docs).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    result_df = divergence.source_divergence(spark, small_dir)
    assert [data_type for _, data_type in result_df.dtypes] == ["string"] * 4 + [
        "bigint",
        "int",
    ]
    docs_table = spark.read.parquet(f"{small_dir}/documents.parquet").toArrow()
    assert sorted(map(tuple, result_df.collect())) == run_reference_sql(docs_table)


def test_share_is_exact_when_product_exceeds_long_range(spark):
    count, total = 10**13 + 7, 3 * 10**13
    df = spark.createDataFrame(
        [(count, total, 11)], "count long, total long, n_terms long"
    )
    assert df.select(divergence.share(F.col("count"), "total")).first()[
        0
    ] == 1 + 10**9 * (count + 1) // (total + 11)
