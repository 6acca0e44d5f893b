"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled document, pre-aggregating within each task before the shuffle.
The counts become a matrix of log probabilities with one row per language and one column per hash
bucket, so its size is independent of corpus size. The matrix is broadcast, so scoring needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import normalized_code_points, ngram_buckets, iter_text_slices

MAX_ORDER = 4
BUCKET_BITS = 17
# With four bytes per cell, the broadcast matrix is at most 128 MB.
MAX_LANGUAGES = 256
SMOOTHING = 0.1
# Small slices keep each step's arrays in the CPU cache.
SLICE_BYTES = 128 << 10
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted language labels, their log priors and per-bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`. Duplicate rows are counted each time.

    Raises ValueError for more than `max_languages` distinct labels, since each adds 0.5 MB to the broadcast model.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The labels name more than {max_languages} languages, too many to broadcast a model for."
        )
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for language_id in np.unique(language_ids):
                for _, texts in iter_text_slices(
                    [batch.filter(language_ids == language_id)], SLICE_BYTES
                ):
                    for buckets in ngram_buckets(
                        *normalized_code_points(texts), MAX_ORDER, BUCKET_BITS
                    ):
                        totals[language_id] += np.bincount(
                            buckets, minlength=1 << BUCKET_BITS
                        )
        for language_id, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": (language_id << BUCKET_BITS) + nonzero,
                    "count": counts[nonzero],
                }
            )

    language_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    cells = (
        labelled.select(language_id.alias("language"), "text")
        .mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    counts.ravel()[cells["cell"].to_numpy()] += cells["count"].to_numpy()
    priors = np.array([doc_counts[language] for language in languages], float)
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the most likely language of its full text (`lang_pred`) and the posterior `score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name. Null ids and duplicate rows are scored normally,
    only `text` affects a prediction, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities)
    )
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_priors, log_probabilities = broadcast_model.value
        for rows, texts in iter_text_slices(batches, SLICE_BYTES):
            code_points, starts = normalized_code_points(texts)
            label_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if len(log_priors):
                # `buckets` and `starts` are the column indices and row pointers of a sparse (CSR) count matrix,
                # so gathering and summing per row multiplies it by the model matrix.
                log_joint = np.tile(log_priors[:, None], len(texts))
                for buckets in ngram_buckets(
                    code_points, starts, MAX_ORDER, BUCKET_BITS
                ):
                    for totals, bucket_log_probs in zip(log_joint, log_probabilities):
                        totals += np.add.reduceat(
                            bucket_log_probs.take(buckets), starts, dtype=np.float64
                        )
                has_letter = np.diff(starts, append=len(code_points)) > 1
                label_ids = np.where(has_letter, log_joint.argmax(axis=0), -1)
                scores = has_letter / np.exp(log_joint - log_joint.max(axis=0)).sum(
                    axis=0
                )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "lang_pred": labels[label_ids],
                    "score": scores,
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of all of them; `held_out` flags the holdout set."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
