"""Shared utilities for the supervised filters: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelag.workspace import broadcast_if_small, checkpoint

RIDGE = 0.1
MAX_NEWTON_STEPS = 100


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int, n_folds: int
) -> DataFrame:
    """Sample whole texts by `doc_id` hash, taking about `max_docs` per class or stopping once it reaches `max_bytes`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, conflicting labels resolve
    to 1, and documents are deduplicated by id. Returns `text` (empty if null), `label`, a `fold` for
    cross-fitting, and a `weight` that restores the original class proportions.
    """
    labels = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    class_counts = labels.groupBy("label").agg(F.count("*").alias("n_labelled"))
    sampled_labels = (
        labels.join(F.broadcast(class_counts), "label")
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
        )
        .filter(F.col("draw") * F.col("n_labelled") < max_docs)
        .groupBy("doc_id", "draw")
        .agg(
            F.max("label").cast("int").alias("label"),
            F.max_by("n_labelled", "label").alias("n_labelled"),
        )
    )
    texts = checkpoint(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "draw", "label", "n_labelled")
        .agg(F.min("text").alias("text"))
    )

    # These windows only process the byte sizes of the sampled texts.
    class_window = Window.partitionBy("label")
    ordered_window = class_window.orderBy("draw", "doc_id")
    within_budget = (
        texts.withColumn("n_bytes", F.octet_length("text"))
        .withColumn(
            "bytes_before", F.sum("n_bytes").over(ordered_window) - F.col("n_bytes")
        )
        .filter(F.col("bytes_before") < max_bytes)
        .select(
            "doc_id",
            (F.row_number().over(ordered_window) % n_folds).alias("fold"),
            (F.col("n_labelled") / F.count("*").over(class_window)).alias("weight"),
        )
    )
    return texts.join(broadcast_if_small(within_budget), "doc_id").select(
        "text", "label", "fold", "weight"
    )


@dataclass(frozen=True)
class Calibration:
    """Logistic model that maps a row of raw scores to the probability of label 1."""

    intercept: float
    slopes: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((self.intercept + features @ self.slopes) / 2)


def fit_calibration(scored: DataFrame, feature_cols: list[str]) -> Calibration:
    """Fit Platt scaling on `label`, `weight` and the raw scores in `feature_cols`, collecting them to the driver.

    With only one class, predictions are close to that class's label. With no rows, they are 0.5.
    """
    sample = (
        scored.select("label", "weight", *feature_cols)
        .toArrow()
        .sort_by([(name, "ascending") for name in feature_cols])
    )
    if sample.num_rows == 0:
        return Calibration(0.0, np.zeros(len(feature_cols)))
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    weights = weights / weights.mean()
    features = np.column_stack([sample[name].to_numpy() for name in feature_cols])
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 1e-6)
    design_matrix = np.column_stack([np.ones(len(labels)), (features - means) / scales])

    # Platt's label smoothing keeps the coefficients finite when the classes are separable.
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ coefficients / 2)
        gradient = (
            design_matrix.T @ (weights * (probs - targets)) + RIDGE * coefficients
        )
        hessian = (
            design_matrix.T * weights * probs * (1 - probs)
        ) @ design_matrix + RIDGE * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    slopes = coefficients[1:] / scales
    return Calibration(float(coefficients[0] - means @ slopes), slopes)
