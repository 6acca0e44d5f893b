"""Compression-based text quality classifier.

Zstandard dictionaries are trained separately on good and bad labelled texts. The bytes saved by the
good dictionary relative to the bad one, normalised by text size, are calibrated into a probability.
The sample is split into three folds with one dictionary pair each. Averaging the pairs reduces
variance, and the folds allow calibration on out-of-fold scores.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.supervision import Calibration, fit_calibration, sample_labelled
from gatelag.workspace import repartition_for_parallelism

MAX_DOCS_PER_CLASS = 5_000
MAX_BYTES_PER_CLASS = 12 << 20
N_PAIRS = 3
DICTIONARY_BYTES = 32 << 10
COMPRESSION_LEVEL = 3
# Compress texts in independent chunks of about this size; otherwise matches within a long text outweigh the dictionary.
CHUNK_BYTES = 512
MIN_QUALITY_SCORE = 0.3
FEATURES = ["saving", "ratio"]


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) dictionary pairs and the calibration that maps compression features to a probability."""

    dictionaries: list[tuple[bytes, bytes]]
    calibration: Calibration


def _split_into_chunks(text: bytes) -> list[bytes]:
    n_chunks = max(1, round(len(text) / CHUNK_BYTES))
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def train_dictionary(texts: Sequence[str]) -> bytes:
    """Train a Zstandard dictionary, falling back to raw content if there is too little training data."""
    # The trainer selects segments from each region of its input, so shuffle the chunks deterministically.
    chunks = sorted(
        (
            chunk
            for text in texts
            if text
            for chunk in _split_into_chunks(text.encode())
        ),
        key=crc32,
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES,
            chunks,
            k=64,
            d=6,
            split_point=1.0,
            level=COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:DICTIONARY_BYTES]


def measure_compression(
    texts: pa.Array, dictionaries: Sequence[tuple[bytes, bytes]]
) -> np.ndarray:
    """Compute the compression features of each text, normalised by its size in bytes.

    `saving` is the gain of the good dictionaries over the bad ones, and `ratio` is the compressed size
    with the good ones. The ratio catches repetitive texts, which compress to almost nothing with any
    dictionary, making their saving alone inconclusive.
    """
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        )
        for pair in dictionaries
        for content in pair
    ]
    frame_overhead = len(compressors[0].compress(b""))
    features = np.zeros((len(texts), len(FEATURES)))
    for row, text in enumerate(texts.cast(pa.large_binary())):
        if text := text.as_py():
            chunks = _split_into_chunks(text)
            sizes = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            bad_size, good_size = (
                sum(sizes[label::2]) / len(dictionaries) - frame_overhead * len(chunks)
                for label in (0, 1)
            )
            features[row] = (bad_size - good_size) / len(text), good_size / len(text)
    return features


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_DOCS_PER_CLASS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
) -> QualityModel:
    """Fit a model from `labels`, where `quality` is 1 for a good `doc_id` and 0 for a bad one.

    Dictionaries are trained on the driver, on a sample capped at about `max_docs` texts and `max_bytes` per class.
    """
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    sample = sample_labelled(docs, labels, max_docs, max_bytes, N_PAIRS)
    texts = defaultdict(list)
    for row in sample.collect():
        texts[row.fold, row.label].append(row.text)
    dictionaries = [
        (train_dictionary(texts[fold, 0]), train_dictionary(texts[fold, 1]))
        for fold in range(N_PAIRS)
    ]

    def compute_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in range(N_PAIRS):
                fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
                features = measure_compression(
                    fold_rows["text"], dictionaries[:fold] + dictionaries[fold + 1 :]
                )
                yield pa.record_batch(
                    [fold_rows["label"], fold_rows["weight"], *features.T],
                    ["label", "weight", *FEATURES],
                )

    scored = sample.mapInArrow(
        compute_out_of_fold_features,
        "label int, weight double, saving double, ratio double",
    )
    return QualityModel(dictionaries, fit_calibration(scored, FEATURES))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is good, computed only from its full `text`.

    Null and empty texts score 0. Null ids and duplicate rows are scored normally. A model fitted
    without labels predicts 0.5, so it rejects nothing.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = measure_compression(texts, model.dictionaries)
        return pa.array(
            np.where(features[:, 1] > 0, model.calibration.probability(features), 0.0)
        )

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for a downstream filter.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, with all columns unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on 80% of the labels and score every document's quality; `held_out` flags the holdout split."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_quality_model(docs, labels.filter(~is_held_out))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(
        repartition_for_parallelism(docs.select("doc_id", "text")), model
    ).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
