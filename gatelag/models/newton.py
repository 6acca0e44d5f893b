"""Fit MLlib's logistic regression on large datasets in a few passes using Newton's method.

MLlib's gradient-based optimiser takes up to a hundred passes over rows cached in memory. With a few dozen features,
each pass can also aggregate the Hessian, so Newton's method minimises the same regularised loss in about ten passes.
The rows are persisted to executor disk as compressed matrices; only aggregates are sent to the driver.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# Convergence threshold on the step size, in standardised units. The remaining error is about its square.
STEP_TOLERANCE = 1e-4
MAX_SWEEPS = 2000


def _pack(
    batches: Iterator[pa.RecordBatch], centres: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        matrix = np.stack(
            [
                np.asarray(column, np.float64) - centre
                for column, centre in zip(batch.columns, centres)
            ]
        )
        matrix[~np.isfinite(matrix)] = 0
        compressed = pa.compress(matrix.tobytes(), "zstd", asbytes=True)
        yield pa.record_batch(
            {"n_columns": [len(matrix)], "n_rows": [len(batch)], "packed": [compressed]}
        )


def _unpack(block: Row) -> np.ndarray:
    buffer = pa.decompress(block.packed, 8 * block.n_columns * block.n_rows, "zstd")
    return np.frombuffer(buffer).reshape(block.n_columns, block.n_rows)


@contextmanager
def as_matrices(rows: DataFrame, centres: Sequence[float]) -> Iterator[RDD]:
    """Yield numeric rows as an RDD of (n_columns, n_rows) matrices, persisted for the duration of the context.

    Each column is centred on its entry in `centres`. Missing and infinite values are imputed with that centre.
    """
    blocks = rows.mapInArrow(
        partial(_pack, centres=centres), "n_columns long, n_rows long, packed binary"
    ).rdd
    try:
        # Materialise eagerly, or one fit's tasks would hold cores while waiting for another fit to persist a block.
        blocks.persist(StorageLevel.DISK_ONLY).count()
        yield blocks.map(_unpack)
    finally:
        blocks.unpersist()


def _sum_derivatives(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log loss, gradient and flattened Hessian as one array, summed over the matrix's samples."""
    labels, features = matrix[0], matrix[1:]
    logits = weights @ features
    exp_neg_abs = np.exp(-np.abs(logits))
    loss = np.sum(np.log1p(exp_neg_abs) + np.maximum(logits, 0) - labels * logits)
    probabilities = np.where(logits > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
    weighted = features * (np.sqrt(exp_neg_abs) / (1 + exp_neg_abs))
    return np.concatenate(
        [[loss], features @ (probabilities - labels), (weighted @ weighted.T).ravel()]
    )


def _minimise_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic approximation around `start` plus a per-weight L1 penalty.

    Coordinate descent finds the active set and its signs. Once these are correct, a linear solve gives the exact minimum.
    """
    weights = start.copy()
    rhs = hessian @ start - gradient
    for _ in range(MAX_SWEEPS):
        for i, row in enumerate(hessian):
            partial_residual = rhs[i] - row @ weights + row[i] * weights[i]
            weights[i] = (
                math.copysign(max(abs(partial_residual) - l1[i], 0), partial_residual)
                / row[i]
            )
        active = weights != 0
        solution = np.zeros_like(weights)
        solution[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (rhs - l1 * np.sign(weights))[active]
        )
        sign_changed = (solution * weights < 0) & (l1 > 0)
        if sign_changed.any():
            weights += (solution - weights) * np.min(
                weights[sign_changed] / (weights - solution)[sign_changed]
            )
        elif (np.abs(rhs - hessian @ solution) <= l1)[~active].all():
            return solution
        else:
            weights = solution
    return weights


def fit_weights(
    matrices: RDD, n_features: int, delay_rate: float, params: dict
) -> np.ndarray:
    """Return the intercept followed by the coefficients that `LogisticRegression(**params)` converges to.

    Each matrix stacks the label, a constant 1 and the features, which should be roughly centred. The penalty must
    include an L2 term. As in MLlib, it applies to standardised features, and constant features get zero weight.
    """
    n_weights = n_features + 1

    def compute_loss_and_derivatives(
        weights: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        sums = matrices.map(partial(_sum_derivatives, weights=weights)).treeReduce(
            np.add
        )
        return (
            sums[0],
            sums[1 : n_weights + 1],
            sums[n_weights + 1 :].reshape(n_weights, n_weights),
        )

    weights = np.zeros(n_weights)
    weights[0] = math.log(delay_rate / (1 - delay_rate))
    loss, gradient, hessian = compute_loss_and_derivatives(weights)

    # The intercept-only model predicts a constant probability, so its Hessian gives the row count and feature moments.
    n_rows = round(hessian[0, 0] / (delay_rate * (1 - delay_rate)))
    second_moments = np.diag(hessian) / hessian[0, 0]
    variances = (
        (second_moments - (hessian[0] / hessian[0, 0]) ** 2) * n_rows / (n_rows - 1)
    )
    variances[0] = 1
    valid = np.isfinite(variances) & (variances > 1e-12 * second_moments)
    stds = np.sqrt(variances[valid])
    penalty = params["regParam"] * (np.arange(len(stds)) > 0)
    l1 = penalty * params["elasticNetParam"]
    l2 = penalty * (1 - params["elasticNetParam"])

    best = candidate = weights[valid] * stds
    best_objective = math.inf
    for _ in range(params["maxIter"]):
        objective = loss / n_rows + l1 @ np.abs(candidate) + l2 @ candidate**2 / 2
        if objective <= best_objective:
            best, best_objective = candidate, objective
            scaled_gradient = gradient[valid] / stds / n_rows + l2 * best
            scaled_hessian = hessian[np.ix_(valid, valid)] / np.outer(
                stds, stds
            ) / n_rows + np.diag(l2)
            candidate = _minimise_quadratic(best, scaled_gradient, scaled_hessian, l1)
        else:
            candidate = (best + candidate) / 2
        weights[valid] = candidate / stds
        if np.max(np.abs(candidate - best)) < STEP_TOLERANCE:
            return weights
        loss, gradient, hessian = compute_loss_and_derivatives(weights)
    logger.warning(
        "A logistic regression hadn't converged after %d steps", params["maxIter"]
    )
    weights[valid] = best / stds
    return weights


def compute_risk_histogram(
    matrices: RDD, weights: np.ndarray, n_bins: int
) -> DataFrame:
    """Count training rows (`n`) per `label` and predicted probability bin, with the bin midpoint as `probability`."""

    def count_partition(
        partition: Iterator[np.ndarray],
    ) -> Iterator[tuple[float, int, int]]:
        counts = np.zeros(2 * n_bins + 2, np.int64)
        for matrix in partition:
            bin_ids = np.floor(np.exp(-np.logaddexp(0, -weights @ matrix[1:])) * n_bins)
            counts += np.bincount(
                (2 * bin_ids + matrix[0]).astype(np.int64), minlength=len(counts)
            )
        return (
            ((i // 2 + 0.5) / n_bins, i % 2, n)
            for i, n in enumerate(counts.tolist())
            if n
        )

    return matrices.mapPartitions(count_partition).toDF(
        "probability double, label int, n long"
    )


def as_mllib_model(
    spark: SparkSession, intercept: float, coefficients: np.ndarray
) -> LogisticRegressionModel:
    """Build an MLlib model with these weights. It has no public constructor, so fit two rows with equal bounds."""
    coef_matrix = Matrices.dense(1, len(coefficients), coefficients)
    intercept_vector = Vectors.dense([intercept])
    bounds = {
        f"{side}BoundsOn{kind}": bound
        for side in ["lower", "upper"]
        for kind, bound in [
            ("Coefficients", coef_matrix),
            ("Intercepts", intercept_vector),
        ]
    }
    label = F.col("id").cast("double")
    features = array_to_vector(F.array_repeat(label, len(coefficients)))
    dummy_df = spark.range(2, numPartitions=1).select(
        label.alias("label"), features.alias("features")
    )
    model = LogisticRegression(maxIter=0, **bounds).fit(dummy_df)
    for name in [*bounds, "maxIter"]:
        model.clear(model.getParam(name))
    return model
