"""Unsupervised quality rules that reject documents whose text statistics are outliers in their peer group.

Each text is reduced to a few counts, then to a feature vector of transformed ratios. For each language
and source, the minimum covariance determinant (MCD) estimator (Rousseeuw and Van Driessen, 1999) fits a
centre and covariance to the most concentrated 75% of documents, so outliers can't inflate their own
rejection threshold. Documents are then filtered by Mahalanobis distance from that centre.

Most clean texts have no symbols or repetition, so the raw covariance is singular and would reject a
single "&". It is regularised with the sampling noise expected at the corpus's typical text length.

The fit uses every document without collecting any group: each concentration step (C-step) aggregates
moments into narrow distance bands and derives the closest 75% from those aggregates.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.llm.batches import (
    character_class,
    code_points,
    mix64,
    split_words,
    iter_text_slices,
    window_hashes,
)
from gatelag.workspace import broadcast_if_small, checkpoint

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SLICE_BYTES = 1 << 20
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
]

FEATURES = [
    "word_length",
    "symbols",
    "repeated_lines",
    "repeated_words",
    "capitals",
    "non_letters",
]
DIMENSIONS = len(FEATURES)
FEATURE_PAIRS = list(combinations_with_replacement(range(DIMENSIONS), 2))
SUPPORT_FRACTION = 0.75
CONFIDENCE = 0.999
# Prior weight of the parent group's estimate, in documents. A covariance needs far more data than a centre.
CENTRE_PRIOR_DOCS = 1
COVARIANCE_PRIOR_DOCS = 5 * DIMENSIONS
BANDS_PER_LOG_UNIT = 16
# The fit has converged once no log determinant decreases by more than this.
TOLERANCE = 0.01
MAX_STEPS = 30
ESTIMATES_PER_TASK = 2_000
ESTIMATE_SCHEMA = (
    "peers array<string>, start int, n_docs long, "
    "centre array<double>, covariance array<double>, whitening array<double>, log_det double"
)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and the `COUNT_COLUMNS` of each row's full text; null text gives all zeros.

    `word_chars` counts code points in words, `n_lines` non-blank lines, `n_dup_lines` duplicates of an
    earlier line, and `n_repeat_words` words covered by a 5-gram that occurs more than once.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_symbol = np.isin(np.arange(0x110000), list(map(ord, SYMBOLS)))
        class_masks = [
            is_symbol,
            character_class(np.char.isupper),
            character_class(np.char.isalpha),
        ]
        for rows, texts in iter_text_slices(batches, SLICE_BYTES):
            words = split_words(texts)
            word_chars = words.sum_per_text(pc.utf8_length(words.distinct).to_numpy())
            char_codes, offsets = code_points(texts)
            n_symbols, n_capitals, n_letters = (
                np.add.reduceat(mask[char_codes], offsets, dtype=int)
                for mask in class_masks
            )

            lines_per_doc = [
                [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
                for text in texts.to_pylist()
            ]
            n_lines = [len(lines) for lines in lines_per_doc]
            n_dup_lines = [len(lines) - len(set(lines)) for lines in lines_per_doc]

            # Salt each word with its document index so that n-grams only match within a document.
            doc_indices = words.owners()
            ngram_hashes = window_hashes(
                mix64((doc_indices << 32 | words.codes).astype(np.uint64)),
                REPEAT_WINDOW,
            )
            repeated_starts = np.flatnonzero(
                pd.Series(ngram_hashes).duplicated(keep=False)
            )
            is_repeated = np.zeros(len(doc_indices), bool)
            for shift in range(REPEAT_WINDOW):
                is_repeated[repeated_starts + shift] = True
            n_repeat_words = np.bincount(doc_indices[is_repeated], minlength=len(texts))

            counts = [
                np.diff(words.bounds),
                word_chars,
                n_symbols,
                n_dup_lines,
                n_repeat_words,
            ]
            counts += [n_lines, n_capitals, n_letters]
            yield pa.record_batch(
                [*rows.columns[:3], *counts],
                ["doc_id", "lang", "source", *COUNT_COLUMNS],
            )

    schema = ", ".join(
        [
            "doc_id long, lang string, source string",
            *[f"{name} long" for name in COUNT_COLUMNS],
        ]
    )
    keys = [
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
    ]
    return docs.select(*keys, "text").mapInArrow(compute_batch_stats, schema)


def build_feature_vector() -> Column:
    """Build the `FEATURES` vector from the counts. The arcsine square root stabilises the variance of proportions."""

    def arcsine_proportion(numerator: Column, denominator_col: str) -> Column:
        return F.asin(F.sqrt(numerator / F.greatest(denominator_col, F.lit(1))))

    return F.array(
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        arcsine_proportion(F.col("n_symbols"), "word_chars"),
        arcsine_proportion(F.col("n_dup_lines"), "n_lines"),
        arcsine_proportion(F.col("n_repeat_words"), "n_words"),
        arcsine_proportion(F.col("n_capitals"), "word_chars"),
        arcsine_proportion(F.col("word_chars") - F.col("n_letters"), "word_chars"),
    )


def geometric_mean_lengths(text_stats: DataFrame) -> tuple[float, float]:
    """Return the geometric mean word and line counts, which are robust to a few huge texts; both are 1 for empty input."""
    return tuple(
        text_stats.select(
            *[F.exp(F.avg(F.log(name))) for name in ["n_words", "n_lines"]]
        )
        .fillna(1.0)
        .first()
    )


def estimate_sampling_noise(n_words: float, n_lines: float) -> np.ndarray:
    """Estimate the sampling standard deviation of each of `FEATURES` for texts of the given length.

    A transformed proportion over n independent samples has standard deviation 1 / (2 sqrt(n)), whatever its
    value. Characters are correlated within a word, so words are their sampling unit; a repeat spans two n-grams.
    """
    sample_sizes = {
        "repeated_lines": n_lines,
        "repeated_words": n_words / (2 * REPEAT_WINDOW),
    }
    return 0.5 / np.sqrt([sample_sizes.get(feature, n_words) for feature in FEATURES])


def _chi_square_cdf(value: float, even_dof: int) -> float:
    return 1 - math.exp(-value / 2) * sum(
        (value / 2) ** k / math.factorial(k) for k in range(even_dof // 2)
    )


def _chi_square_quantile(probability: float) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, DIMENSIONS) < probability
            else (low, middle)
        )
    return high


def _squared_distance() -> Column:
    """Return the squared Mahalanobis distance from `vector` to `centre`; `whitening` is lower triangular, row-major."""
    deviations = [F.col("vector")[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    whitened = [
        sum(
            F.col("whitening")[row * DIMENSIONS + i] * deviations[i]
            for i in range(row + 1)
        )
        for row in range(DIMENSIONS)
    ]
    return sum(coordinate**2 for coordinate in whitened)


def _whitening(covariances: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the inverse Cholesky factor of each covariance. Inputs and outputs are flattened in row-major order."""
    factors = np.linalg.cholesky(
        np.stack(covariances).reshape(-1, DIMENSIONS, DIMENSIONS)
    )
    return list(np.linalg.inv(factors).reshape(len(factors), -1))


def fit_robust_estimates(
    vectors: DataFrame,
    noise_std: np.ndarray,
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Fit a `centre` and `whitening` matrix to the most concentrated `support_fraction` of each `peers` group.

    C-steps run from two initialisations, the median and the mean, and the fit with the lower determinant is used.
    Each feature's squared `noise_std` is added to its variance, which keeps every covariance invertible.
    `converged` is true if both runs stopped improving within `MAX_STEPS`.
    """
    # Correct for the variance lost by truncating a normal distribution to its central fraction.
    consistency_factor = support_fraction / _chi_square_cdf(
        _chi_square_quantile(support_fraction), DIMENSIONS + 2
    )

    def estimate_from_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        rows, cols = np.array(FEATURE_PAIRS).T
        for batch in batches:
            centres, second_moments = np.hsplit(
                np.stack(batch.pop("moments")), [DIMENSIONS]
            )
            scatter = np.zeros((len(batch), DIMENSIONS, DIMENSIONS))
            scatter[:, rows, cols] = scatter[:, cols, rows] = (
                second_moments - centres[:, rows] * centres[:, cols]
            )
            covariances = consistency_factor * scatter + np.diag(noise_std**2)
            flat_covs = list(covariances.reshape(len(batch), -1))
            log_dets = np.linalg.slogdet(covariances)[1]
            yield batch.assign(
                centre=list(centres),
                covariance=flat_covs,
                whitening=_whitening(flat_covs),
                log_det=log_dets,
            )

    # The initial centres can be approximate, so compute them from a histogram of rounded values.
    value, count = F.col("value"), F.col("count")
    feature_window = Window.partitionBy("peers", "axis")
    reaches_median = F.sum(count).over(feature_window.orderBy(value)) * 2 >= F.sum(
        count
    ).over(feature_window)
    feature_filters = [F.col("axis") == i for i in range(DIMENSIONS)]
    n_docs = F.sum(F.when(feature_filters[0], count))
    median = F.array(
        *[
            F.min(F.when(is_feature & F.col("reaches_half"), value))
            for is_feature in feature_filters
        ]
    )
    mean = F.array(
        *[
            F.sum(F.when(is_feature, value * count)) / n_docs
            for is_feature in feature_filters
        ]
    )
    estimates = checkpoint(
        vectors.select("peers", F.posexplode("vector").alias("axis", "value"))
        .groupBy("peers", "axis", (F.rint(value * 50) / 50).alias("value"))
        .count()
        .withColumn("reaches_half", reaches_median)
        .groupBy("peers")
        .agg(n_docs.alias("n_docs"), F.array(median, mean).alias("centres"))
        .select("peers", "n_docs", F.posexplode("centres").alias("start", "centre"))
        .withColumns(
            {
                "whitening": F.lit(np.diag(1 / noise_std).ravel().tolist()),
                "log_det": F.lit(math.inf),
            }
        )
    )
    n_partitions = 1 + estimates.count() // ESTIMATES_PER_TASK

    coordinates = [F.col("vector")[i] for i in range(DIMENSIONS)]
    moments = [
        *coordinates,
        *[coordinates[i] * coordinates[j] for i, j in FEATURE_PAIRS],
    ]
    moment_sums = [F.sum(moment).alias(f"sum_{i}") for i, moment in enumerate(moments)]
    band = F.floor(BANDS_PER_LOG_UNIT * F.log(_squared_distance() + 0.01)).alias("band")
    # The band that straddles the support cutoff is weighted by the fraction that falls within it.
    n_preceding = F.sum("n_in_band").over(
        Window.partitionBy("peers", "start").orderBy("band")
    ) - F.col("n_in_band")
    n_support = F.ceil(F.col("n_docs") * support_fraction)
    band_fraction = F.least(
        F.lit(1.0),
        F.greatest(F.lit(0.0), (n_support - n_preceding) / F.col("n_in_band")),
    )
    mean_moments = F.array(
        *[F.sum(F.col("weight") * F.col(f"sum_{i}")) for i in range(len(moments))]
    )

    for _ in range(MAX_STEPS):
        previous = broadcast_if_small(
            estimates.withColumnRenamed("log_det", "previous_log_det").coalesce(
                n_partitions
            )
        )
        estimates = checkpoint(
            vectors.join(previous, "peers")
            .groupBy("peers", "start", "n_docs", band)
            .agg(F.count("*").alias("n_in_band"), *moment_sums)
            .withColumn("weight", band_fraction / n_support)
            .groupBy("peers", "start", "n_docs")
            .agg(mean_moments.alias("moments"))
            .coalesce(n_partitions)
            .mapInPandas(estimate_from_moments, ESTIMATE_SCHEMA)
        )
        has_improved = F.col("log_det") < F.col("previous_log_det") - TOLERANCE
        unconverged = (
            estimates.join(previous, ["peers", "start"])
            .where(has_improved)
            .select("peers")
            .distinct()
        )
        if unconverged.isEmpty():
            break

    best_estimate = F.min_by(
        F.struct("centre", "covariance", "whitening"), F.struct("log_det", "start")
    )
    return (
        estimates.groupBy("peers", "n_docs")
        .agg(best_estimate.alias("estimate"))
        .join(unconverged.withColumn("converged", F.lit(False)), "peers", "left")
        .fillna(True, "converged")
    )


def shrink_estimates(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Shrink each (`lang`, `source`) group's estimate towards its language's, and that towards the corpus estimate.

    Estimates are weighted by `n_docs - 1`, so the same formula works for any group size. Language and corpus
    covariances are pooled from the within-source covariances, since source centres may be far apart.
    """
    n_docs = F.col("n_docs")
    parent_keys = F.explode(F.array(F.slice("peers", 1, 0), F.slice("peers", 1, 1)))
    pooled_entries = [
        F.sum(n_docs * F.col("estimate.covariance")[i]) / F.sum(n_docs)
        for i in range(DIMENSIONS**2)
    ]
    source_estimates = estimates.where(F.size("peers") == 2).withColumn(
        "peers", parent_keys
    )
    pooled = source_estimates.groupBy("peers").agg(
        F.array(*pooled_entries).alias("pooled")
    )
    covariance = F.coalesce("pooled", "estimate.covariance").alias("covariance")
    level_estimates = estimates.join(pooled, "peers", "left").select(
        "peers",
        F.struct("n_docs", "converged", "estimate.centre", covariance).alias("own"),
    )

    def blend_with_prior(name: str, prior_docs: int) -> Column:
        weight = (F.col("own.n_docs") - 1) / (F.col("own.n_docs") - 1 + prior_docs)
        return F.coalesce(
            F.zip_with(
                name,
                f"own.{name}",
                lambda prior, observed: prior + (observed - prior) * weight,
            ),
            name,
        )

    def add_whitening(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(whitening=_whitening(batch["covariance"].tolist())).drop(
                columns="covariance"
            )

    shrunk = groups.withColumn("peers", F.slice(F.array("lang"), 1, 0)).join(
        level_estimates, "peers"
    )
    shrunk = shrunk.select("lang", "source", "own.*")
    for group_key in [F.array("lang"), F.array("lang", "source")]:
        blended = {
            "centre": blend_with_prior("centre", CENTRE_PRIOR_DOCS),
            "covariance": blend_with_prior("covariance", COVARIANCE_PRIOR_DOCS),
            "converged": F.col("converged") & F.coalesce("own.converged", F.lit(True)),
        }
        shrunk = (
            shrunk.withColumn("peers", group_key)
            .join(level_estimates, "peers", "left")
            .withColumns(blended)
            .drop("own")
        )
    schema = "peers array<string>, centre array<double>, whitening array<double>, converged boolean"
    return shrunk.select("peers", "centre", "converged", "covariance").mapInPandas(
        add_whitening, schema
    )


def apply_quality_rules(
    docs: DataFrame,
    support_fraction: float = SUPPORT_FRACTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return `doc_id`, the first five `COUNT_COLUMNS`, `base_failed`, `kept`, `distance` and `converged` per row.

    A text fails the base rules if it has fewer than ten words (including null and empty texts) or if more
    than 20% of its words are in repeated n-grams. The remaining texts are used for the fit, and kept unless
    their distance exceeds the `confidence` quantile for normally distributed data. Small groups are shrunk
    towards their language's estimate (see `shrink_estimates`), and `converged` is true if every contributing
    fit converged. Shorter-than-typical texts have noisier proportions, so their distance is scaled down to match.

    A null language or source forms its own group, duplicate rows are each counted, other columns are
    ignored, and empty input gives empty output. `distance` is null only if no text passes the base rules.
    """
    if not 0.5 <= support_fraction <= 1:
        raise ValueError("The support must be from one half to all of a group.")
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    text_stats = checkpoint(
        compute_text_stats(docs).withColumns(
            {"base_failed": base_failed, "vector": build_feature_vector()}
        )
    )

    group_keys = [F.slice(F.array("lang", "source"), 1, n_keys) for n_keys in (2, 1, 0)]
    valid_stats = text_stats.where(~F.col("base_failed"))
    typical_words, typical_lines = geometric_mean_lengths(valid_stats)
    vectors = valid_stats.select(
        F.explode(F.array(*group_keys)).alias("peers"), "vector"
    )
    raw_estimates = checkpoint(
        fit_robust_estimates(
            vectors,
            estimate_sampling_noise(typical_words, typical_lines),
            support_fraction,
        )
    )
    estimates = broadcast_if_small(
        shrink_estimates(text_stats.select("lang", "source").distinct(), raw_estimates)
    )

    passes_rules = ~F.col("base_failed") & (
        F.col("distance") <= math.sqrt(_chi_square_quantile(confidence))
    )
    return (
        text_stats.withColumn("peers", group_keys[0])
        .join(estimates, "peers", "left")
        .withColumn(
            "distance",
            F.sqrt(_squared_distance() * F.least(n_words / typical_words, F.lit(1.0))),
        )
        .select(
            "doc_id",
            *COUNT_COLUMNS[:5],
            "base_failed",
            passes_rules.alias("kept"),
            "distance",
            "converged",
        )
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag whether it passes the base rules and robust outlier test."""
    return apply_quality_rules(spark.read.parquet(f"{input_dir}/documents.parquet"))
