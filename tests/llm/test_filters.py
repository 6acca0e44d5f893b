"""Test quality rules against pure-Python references and evaluate the classifiers on held-out documents."""

import math
import random
import re
from collections import Counter
from itertools import combinations, cycle, groupby
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from gatelag.llm import (
    language,
    quality_classifier,
    quality_rules,
    supervision,
    toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_LABELS,
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    make_documents_df,
    generate_text,
)


def base_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    nonblank_lines = [
        line for line in (text or "").split("\n") if WORD_PATTERN.search(line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated),
    )
    return *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def join_labels(result_df, data_dir: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/labels.parquet"), on="doc_id"
    )


def test_quality_rules_match_reference_counts_and_reject_low_quality_docs(
    spark, medium_dir
):
    result_df = quality_rules.quality_verdicts(spark, medium_dir)
    texts = pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id").text
    assert {row.doc_id: row[1:7] for row in result_df.collect()} == dict(
        texts.map(base_counts)
    )
    pass_rate = (
        join_labels(result_df.where(~F.col("base_failed")), medium_dir)
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.1


def test_quality_rules_handle_edge_case_rows(spark, odd_docs, no_docs):
    rows = quality_rules.apply_quality_rules(odd_docs).collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (row[0], *base_counts(row[1])) for row in EDGE_CASE_ROWS
    )
    assert Counter(row.doc_id for row in rows if row.kept) == Counter([7, 9, 9, None])
    assert quality_rules.apply_quality_rules(no_docs).isEmpty()
    assert quality_rules.apply_quality_rules(make_documents_df(spark, [""])).first()[
        -4:
    ] == (True, False, None, None)


def test_detects_outliers_per_source_with_20_percent_contamination(spark):
    rng = random.Random(1)
    doc_specs = (
        [("tables", True)] * 40
        + [("web", False)] * 48
        + [("web", True)] * 12
        + [("tables", False)]
    )
    texts = [
        generate_text(rng, 80).replace(" ", " | " if is_table else " ")
        for _, is_table in doc_specs
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, text, "en", doc_specs[doc_id][0])
            for doc_id, text in enumerate(texts)
        ],
    )
    rows = quality_rules.apply_quality_rules(docs_df).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 88 + [False] * 13


def reference_robust_distances(texts: list[str]) -> np.ndarray:
    """Compute robust Mahalanobis distances for one group of single-line texts, using C-steps on raw feature vectors."""

    def extract_features(text: str) -> list[float]:
        n_words, n_chars, n_symbols, _, n_repeated, _ = base_counts(text)
        n_uppercase = sum(map(str.isupper, text))
        n_non_alpha = n_chars - sum(map(str.isalpha, text))
        ratios = [
            n_symbols / n_chars,
            0,
            n_repeated / n_words,
            n_uppercase / n_chars,
            n_non_alpha / n_chars,
        ]
        return [math.log((n_chars + 1) / (n_words + 1)), *np.arcsin(np.sqrt(ratios))]

    points = np.array(list(map(extract_features, texts)))
    lengths = np.array([len(text.split()) for text in texts])
    geomean_length = math.exp(np.log(lengths).mean())
    variance_floor = np.diag(
        0.25
        / np.array(
            [
                geomean_length,
                geomean_length,
                1,
                geomean_length / 10,
                geomean_length,
                geomean_length,
            ]
        )
    )
    fits = []
    for centre in (np.median(points, axis=0), points.mean(axis=0)):
        covariance = variance_floor
        for _ in range(30):
            sq_distances = (
                (points - centre) @ np.linalg.inv(covariance) * (points - centre)
            ).sum(axis=1)
            support = points[np.argsort(sq_distances)[: math.ceil(0.75 * len(points))]]
            centre = support.mean(axis=0)
            covariance = 1.3616 * np.cov(support.T, bias=True) + variance_floor
        fits.append(
            (
                np.linalg.det(covariance),
                np.sqrt(sq_distances * np.minimum(lengths / geomean_length, 1)),
            )
        )
    return min(fits, key=lambda fit: fit[0])[1]


def test_detects_outliers_that_only_violate_feature_correlation(spark):
    rng = random.Random(4)

    def make_text(symbol_ratio: float, upper_ratio: float) -> str:
        """Generate random ten-character words with approximately the given symbol and uppercase ratios."""
        charsets = rng.choices(
            ["#%&", "ABCDEFGH", "abcdefgh"],
            [symbol_ratio, upper_ratio, 1 - symbol_ratio - upper_ratio],
            k=2000,
        )
        return " ".join(re.findall(".{10}", "".join(map(rng.choice, charsets))))

    # In the last two texts, each ratio is within the inlier range; only the combination is anomalous.
    ratios = [(ratio, ratio) for ratio in np.linspace(0.02, 0.48, 150)] + [
        (0.46, 0.03),
        (0.03, 0.46),
    ]
    texts = [make_text(*pair) for pair in ratios]
    result_pdf = (
        quality_rules.apply_quality_rules(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .toPandas()
    )
    assert result_pdf.kept.tolist() == [True] * 150 + [False] * 2
    # The cutoff is the square root of the 99.9% chi-square quantile with six degrees of freedom.
    assert (
        result_pdf.kept.tolist()
        == (reference_robust_distances(texts) <= 4.739).tolist()
    )


def test_outlier_thresholds_adapt_to_corpus_and_text_length(spark):
    rng = random.Random(2)

    def make_symbol_text(n_words: int, interval: int) -> str:
        return " ".join(
            "&" if i % interval == 1 else word
            for i, word in enumerate(generate_text(rng, n_words).split())
        )

    # One symbol per 12 words is sampling noise in a 12-word text, but significant in a 2,000-word text.
    texts = [generate_text(rng, 2000) for _ in range(40)] + [
        make_symbol_text(12, 12),
        make_symbol_text(2000, 12),
    ]
    result_pdf = (
        quality_rules.apply_quality_rules(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .toPandas()
    )
    assert result_pdf.kept.tolist() == [True] * 41 + [False]
    np.testing.assert_allclose(
        result_pdf.distance[-2:], reference_robust_distances(texts)[-2:], rtol=0.02
    )


def test_robust_estimate_matches_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(1)
    scales = np.array([0.08, 0.04, 0.2, 0.15, 0.07, 0.08])
    points = np.vstack([rng.normal(0, 1, (12, 6)), rng.normal(6, 3, (4, 6))]) * scales

    def compute_covariance(subset: np.ndarray) -> np.ndarray:
        # 1.3616 is the consistency factor for a 75% support fraction in six dimensions.
        return 1.3616 * np.cov(subset.T, bias=True) + np.diag(scales**2)

    best_subset = min(
        map(np.array, combinations(points, 12)),
        key=lambda subset: np.linalg.det(compute_covariance(subset)),
    )
    vectors_df = spark.createDataFrame(
        [(["a"], row) for row in points.tolist()], ["peers", "vector"]
    )
    estimate = quality_rules.fit_robust_estimates(vectors_df, scales).first().estimate
    whitening = np.reshape(estimate.whitening, (6, 6))
    np.testing.assert_allclose(estimate.centre, best_subset.mean(axis=0))
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening),
        compute_covariance(best_subset),
        rtol=1e-3,
    )


def test_shrinkage_toward_language_estimate_depends_on_group_size(spark):
    def make_row(group_key, n_docs, centre, variance):
        return (
            group_key,
            n_docs,
            ([centre] * 6, (np.eye(6) * variance).ravel().tolist()),
            True,
        )

    # Per-source covariances are pooled, so the large language- and corpus-level covariances must have no effect.
    sizes = [1, 2, 29, 30, 10**4]
    estimates = [
        make_row([], 10**15, 5.0, 99.0),
        make_row(["en"], 10**15, 0.0, 99.0),
        make_row(["en", "big"], 10**15, 0.0, 1.0),
    ]
    estimates += [make_row(["en", str(size)], size, 1.0, 4.0) for size in sizes]
    estimate_ddl = "estimate struct<centre: array<double>, covariance: array<double>>"
    estimates = spark.createDataFrame(
        estimates,
        f"peers array<string>, n_docs long, {estimate_ddl}, converged boolean",
    )
    groups = [*[("en", str(size)) for size in sizes], ("en", "unfitted"), (None, None)]
    shrunk_df = quality_rules.shrink_estimates(
        spark.createDataFrame(groups, "lang string, source string"), estimates
    )
    actual = {
        row.peers[1]: (row.centre[0], row.whitening[0] ** -2)
        for row in shrunk_df.collect()
    }
    assert [*actual.pop(None), *actual.pop("unfitted")] == pytest.approx(
        [5, 1, 0, 1], abs=1e-6
    )
    assert actual == {
        str(n): pytest.approx(((n - 1) / n, 1 + 3 * (n - 1) / (n + 29)), abs=1e-6)
        for n in sizes
    }


def test_labelled_sample_is_capped_and_reweighted_to_class_totals(spark):
    docs_df = make_documents_df(spark, ["x" * 100] * 1000)
    labels_df = docs_df.select(
        "doc_id",
        F.when(F.col("doc_id") >= 10, (F.col("doc_id") < 30).cast("int")).alias(
            "label"
        ),
    )
    sample = (
        supervision.sample_labelled(docs_df.union(docs_df), labels_df, 100, 5000, 2)
        .toPandas()
        .groupby("label")
    )
    assert dict(sample.size()) == {0: 50, 1: 20} and dict(sample.fold.sum()) == {
        0: 25,
        1: 10,
    }
    assert dict(sample.weight.sum()) == pytest.approx({0: 970, 1: 20})


def test_calibration_recovers_known_logistic_curve(spark):
    rng = np.random.default_rng(2)
    raw_scores = rng.normal(10, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(12 - raw_scores))).astype(int)
    scored_df = spark.createDataFrame(
        pa.table({"label": labels, "weight": np.ones(5000), "raw": raw_scores})
    )
    probabilities = supervision.fit_calibration(scored_df, ["raw"]).probability(
        np.array([[10.0], [12.0]])
    )
    assert probabilities == pytest.approx([1 / (1 + math.e**2), 0.5], abs=0.03)


def test_quality_scores_are_accurate_and_calibrated_on_held_out_texts(
    spark, medium_dir
):
    scores_pdf = join_labels(
        quality_classifier.quality_scores(spark, medium_dir), medium_dir
    ).query("held_out")
    assert (
        scores_pdf.predicted == scores_pdf.quality
    ).mean() >= 0.95 and scores_pdf.predicted[scores_pdf.quality == 0].mean() < 0.3
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.quality.mean(), abs=0.05)


def predict_probability(
    calibration: supervision.Calibration, *features: float
) -> float:
    return 1 / (
        1
        + math.exp(-calibration.intercept - float(np.dot(calibration.slopes, features)))
    )


def test_quality_score_matches_calibrated_compression_gain(spark, small_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = quality_classifier.fit_quality_model(docs_df, labels_df)

    def compression_ratio(text: bytes, dictionary: bytes) -> float:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        offsets = np.linspace(
            0, len(text) + 1e-6, max(1, round(len(text) / 512)) + 1
        ).astype(int)
        frames = [
            compressor.compress(text[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return sum(
            len(frame) - len(compressor.compress(b"")) for frame in frames
        ) / len(text)

    for row in quality_classifier.score_quality(
        docs_df.where("text <> ''").limit(40), model
    ).collect():
        bad_ratio, good_ratio = np.mean(
            [
                [compression_ratio(row.text.encode(), zdict) for zdict in pair]
                for pair in model.dictionaries
            ],
            axis=0,
        )
        assert row.score == pytest.approx(
            predict_probability(model.calibration, bad_ratio - good_ratio, good_ratio),
            abs=1e-9,
        )


def test_toxicity_score_matches_calibrated_cue_weights_after_deobfuscation(
    spark, small_dir, toxicity_model
):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    weights = dict(zip(*toxicity_model.cues.to_pydict().values()))
    scores = dict(toxicity.score_toxicity(docs_df, toxicity_model).collect())
    for doc_id, text in toxicity.deobfuscate(
        docs_df, toxicity_model.ngram_counts
    ).collect():
        words = "".join(
            char if char.isalpha() else " " for char, _ in groupby(text)
        ).split()
        word_cues = {
            word: [f"{word} ", *[f"{word} "[:length] for length in range(3, 8)]]
            for word in words
        }
        raw_score = sum(
            max(weights.get(cue, 0) for cue in word_cues[word]) * n**0.75
            for word, n in Counter(words).items()
        )
        features = math.sqrt(raw_score / (len(words) + 50)), math.log1p(raw_score)
        assert scores[doc_id] == pytest.approx(
            predict_probability(toxicity_model.calibration, *features), abs=1e-9
        )


def test_detects_toxicity_in_held_out_texts(spark, medium_dir):
    scores_pdf = join_labels(
        toxicity.toxicity_scores(spark, medium_dir), medium_dir
    ).query("held_out")
    positive_rate = scores_pdf.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.6 and positive_rate[0] <= 0.02


@pytest.mark.parametrize(
    "job", [quality_classifier.quality_scores, toxicity.toxicity_scores]
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_dir, tmp_path, job
):
    scores_pdf = job(spark, small_dir).toPandas()
    labels_pdf = pd.read_parquet(f"{small_dir}/labels.parquet")
    labels_pdf.loc[
        labels_pdf.doc_id.isin(scores_pdf.doc_id[scores_pdf.held_out]),
        ["quality", "toxic"],
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    docs_pdf.assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    pd.testing.assert_frame_equal(job(spark, str(tmp_path)).toPandas(), scores_pdf)


@pytest.mark.parametrize("label_rows", [[], EDGE_CASE_LABELS])
def test_classifiers_fit_and_score_edge_case_rows(spark, odd_docs, no_docs, label_rows):
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    model = quality_classifier.fit_quality_model(odd_docs, labels_df)
    scores = quality_classifier.score_quality(odd_docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score <= 1 if row.text else row.score == 0 for row in scores
    )
    filtered_df = quality_classifier.filter_by_quality(odd_docs, model)
    assert (
        filtered_df.columns == odd_docs.columns
        and filtered_df.where(F.col("doc_id") == 7).first().score == "extra"
    )
    assert quality_classifier.score_quality(no_docs, model).isEmpty()

    model = toxicity.fit_toxicity_model(odd_docs if label_rows else no_docs, labels_df)
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < toxicity.TOXICITY_THRESHOLD for row in scores
    )
    assert toxicity.score_toxicity(no_docs, model).isEmpty()


@pytest.fixture(scope="module")
def toxicity_model(spark, medium_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(docs_df, labels_df)


# Synthetic obfuscated insults, mapped to their expected deobfuscated text.
OBFUSCATION_CASES = {
    "the 1d10t and the M0R0N, a $tup1d l0s3r": "the idiot and the moron, a stupid loser",
    "the i d i o t and the m.o.r.o.n of s-c-u-m": "the idiot and the moron of scum",
    "the iiiidiooot and the mooooron is worthlesssss": "the idiot and the moron is worthless",
    "that p @ t h 3 t 1 c cl0wwwwn and l000ser": "that pathetic clown and loser",
    "the id.iot and the i.d.iot and the i  d  i  o  t": "the idiot and the idiot and the idiot",
    "the idiiot and the path etic moron": "the idiot and the pathetic moron",
}


def test_obfuscated_insults_are_restored_and_score_same_as_plain_text(
    spark, toxicity_model
):
    benign_text = "call 555-0100, pay $15 by 10:30!\n\n\tthat is all"
    restored_df = toxicity.deobfuscate(
        make_documents_df(spark, [*OBFUSCATION_CASES, benign_text, None]),
        toxicity_model.ngram_counts,
    )
    assert [row.restored for row in restored_df.orderBy("doc_id").collect()] == [
        *OBFUSCATION_CASES.values(),
        benign_text,
        "",
    ]

    scores_df = toxicity.score_toxicity(
        make_documents_df(
            spark, [*OBFUSCATION_CASES, *OBFUSCATION_CASES.values(), benign_text]
        ),
        toxicity_model,
    )
    *toxic_scores, benign_score = (
        row.score for row in scores_df.orderBy("doc_id").collect()
    )
    assert (
        toxic_scores[: len(OBFUSCATION_CASES)] == toxic_scores[len(OBFUSCATION_CASES) :]
    )
    assert min(toxic_scores) > toxicity.TOXICITY_THRESHOLD > 0.1 > benign_score


OBFUSCATORS = {
    "leetspeak": lambda word: word.translate(str.maketrans("aeios", "43105")),
    "spacing": " ".join,
    "inner dot": lambda word: f"{word[:2]}.{word[2:]}",
    "doubling": lambda word: word[:3] + word[2:],
}


def test_detects_toxicity_when_fitted_on_obfuscated_corpus(
    spark, medium_dir, toxicity_model, tmp_path
):
    flagged_pdf = join_labels(
        toxicity.toxicity_scores(spark, medium_dir), medium_dir
    ).query("held_out and predicted")
    docs_pdf = pd.read_parquet(f"{medium_dir}/documents.parquet")
    cues = set(toxicity_model.cues["cue"].to_pylist())
    obfuscator_by_id = dict(zip(flagged_pdf.doc_id, cycle(OBFUSCATORS.values())))

    def obfuscate_text(doc_id: int, text: str) -> str:
        def obfuscate_match(match: re.Match) -> str:
            cue = re.sub(r"(.)\1+", r"\1", match[0].lower())
            return (
                obfuscator_by_id[doc_id](match[0])
                if any(f"{cue} "[:length] in cues for length in range(3, 20))
                else match[0]
            )

        return (
            re.sub(r"[^\W\d_]{4,}", obfuscate_match, text)
            if doc_id in obfuscator_by_id
            else text
        )

    texts = list(map(obfuscate_text, docs_pdf.doc_id, docs_pdf.text))
    assert sum(texts != docs_pdf.text) == len(obfuscator_by_id) >= 2 * len(OBFUSCATORS)
    docs_pdf.assign(text=texts).to_parquet(tmp_path / "documents.parquet")
    pd.read_parquet(f"{medium_dir}/labels.parquet").to_parquet(
        tmp_path / "labels.parquet"
    )
    scores_pdf = toxicity.toxicity_scores(spark, str(tmp_path)).toPandas()
    assert scores_pdf.predicted[scores_pdf.doc_id.isin(obfuscator_by_id)].mean() >= 0.95


def test_long_span_is_fully_decoded_and_not_cached(toxicity_model):
    decoder = toxicity.Decoder(toxicity_model.ngram_counts.value)
    assert toxicity.deobfuscate_texts(
        pa.array(["l0ser" * 2_000]), decoder
    ).to_pylist() == ["loser" * 2_000]
    assert decoder._decode_cached.cache_info().currsize == 0


@pytest.mark.parametrize(
    "job, modulus, remainder, limit",
    [
        (quality_classifier.quality_scores, 5, 0, 0.3),
        (toxicity.toxicity_scores, 3, 1, 0.7),
    ],
)
def test_held_out_and_predicted_are_derived_from_id_and_score(
    spark, small_dir, job, modulus, remainder, limit
):
    for row in job(spark, small_dir).collect():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % modulus == remainder)
        assert row.predicted == (row.score >= limit)


def test_viterbi_finds_minimum_cost_path(toxicity_model):
    decoder = toxicity.Decoder(toxicity_model.ngram_counts.value)

    def total_cost(text: str, channel_cost: float) -> float:
        padded = f" {text} "
        ngrams = [
            padded[max(end - toxicity.MODEL_ORDER, 0) : end]
            for end in range(2, len(padded) + 1)
        ]
        return channel_cost + sum(map(decoder.surprise, ngrams))

    rng = random.Random(3)
    for span in ("".join(rng.choices("the1130. ", k=8)) for _ in range(50)):
        paths = [("", 0.0)]
        for candidates in toxicity.build_lattice(span):
            paths = [
                (text + candidate, cost + step_cost)
                for text, cost in paths
                for candidate, step_cost in candidates
            ]
        decoded_cost = min(
            total_cost(*path) for path in paths if path[0] == decoder.decode(span)
        )
        assert decoded_cost == pytest.approx(min(total_cost(*path) for path in paths))


def test_identifies_languages_of_held_out_texts(spark, medium_dir):
    predictions_pdf = (
        language.language_predictions(spark, medium_dir).toPandas().query("held_out")
    )
    predictions_pdf = predictions_pdf.merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet"), on="doc_id"
    )
    assert (
        len(predictions_pdf) > 200
        and (predictions_pdf.lang_pred == predictions_pdf.lang).mean() >= 0.98
    )


def test_language_score_matches_naive_bayes_posterior(spark):
    def count_ngrams(word: str) -> Counter:
        padded = f"^^^ {word} "
        return Counter(
            padded[end - order : end]
            for order in range(1, 5)
            for end in range(4, len(padded) + 1)
        )

    train_rows = [
        (0, "Abab!", "aa", None),
        (1, "abba", "aa", None),
        (2, "12 cbac", "cc", None),
        (3, "ba", None, None),
    ]
    counts = {
        "aa": count_ngrams("abab") + count_ngrams("abba"),
        "cc": count_ngrams("cbac"),
    }
    joint = {"aa": 2 / 3, "cc": 1 / 3}
    for lang, lang_counts in counts.items():
        total = lang_counts.total() + language.SMOOTHING * 2**language.BUCKET_BITS
        joint[lang] *= math.prod(
            (lang_counts[ngram] + language.SMOOTHING) / total
            for ngram in count_ngrams("ca").elements()
        )

    model = language.fit_language_model(make_documents_df(spark, train_rows))
    row = language.identify_languages(
        make_documents_df(spark, ["other", "CA"]), model
    ).collect()[1]
    assert row.lang_pred == max(joint, key=joint.get)
    assert row.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), rel=1e-4
    )


def test_language_is_undetermined_for_texts_without_letters(odd_docs, no_docs):
    rows = language.identify_languages(
        odd_docs, language.fit_language_model(odd_docs)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    }
    empty_model = language.fit_language_model(no_docs)
    assert {
        row.lang_pred
        for row in language.identify_languages(odd_docs, empty_model).collect()
    } == {"und"}


def test_language_model_excludes_held_out_labels_and_breaks_ties_by_name(
    spark, tmp_path
):
    held_out = [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(40)]
    train_ids = [doc_id for doc_id in range(40) if not held_out[doc_id]][:2]
    langs = dict.fromkeys(np.flatnonzero(held_out).tolist(), "aa") | dict(
        zip(train_ids, ["cc", "bb"])
    )
    docs_df = make_documents_df(
        spark, [(doc_id, "same text", langs.get(doc_id), None) for doc_id in range(40)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        language.language_predictions(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row[1:] for row in rows] == [
        (is_held_out, "bb", 0.5) for is_held_out in held_out
    ]
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit_language_model(docs_df, max_languages=2)
