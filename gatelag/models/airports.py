"""Per-airport logistic regressions, fitted together with a distributed Newton solver.

Calling MLlib once per airport would launch thousands of small jobs, and a grouped pandas function
would put all of a hub's flights into one task. Instead, each Newton iteration makes one pass over
blocks of flights and sums the per-block loss, gradient and Hessian for each airport.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.functions.measures import TOLERANCE
from gatelag.functions.scope import ALL
from gatelag.models.datasets import (
    AT_PUSHBACK,
    BEFORE_PUSHBACK,
    cut_dataset,
    prepare_features,
)
from gatelag.models.training import (
    CATEGORIES,
    MEASURES,
    evaluate,
    fit_logistic,
    with_effects,
    with_probability,
)
from gatelag.plans.merge import full_analysis_view
from gatelag.schemas import WEATHER_FLAGS
from gatelag.workspace import checkpoint, run_concurrently, new_scratch_path

logger = logging.getLogger(__name__)

MAX_NEWTON_STEPS = 60
# Newton's method converges quadratically, so a step this small leaves coefficients accurate to about ten digits.
CONVERGED_STEP = 1e-5
ROUNDING_NOISE = 1e-12
MAX_BROADCAST_COEFFICIENTS = 2_000_000

ODDS_FACTORS = [
    "dep_hour",
    "distance",
    "total_traffic",
    "apt_avg_taxi_out_delay",
    "visibility",
    "wind_speed",
    "adverse_weather",
]
ODDS_PENALTY = 0.005

# The per-airport L2 penalty is this value divided by the flight count, so small airports stay near their base rate.
AIRPORT_PRIOR_STRENGTH = 40.0
# Target encoding smoothing: a pseudo-count added to each category value, at the airport's own delay rate.
CODE_PRIOR_FLIGHTS = 40
AIRPORT_CATEGORIES = [name for name in CATEGORIES if name != "ds_airport"]


def compute_airport_stats(rows: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Compute `n_flights`, `delayed_share` and the feature `centres` and `scales` for each `ds_airport`.

    Values are exploded to long format because four aggregates per feature are too many for Spark's codegen.
    """
    scale = F.when(
        F.max("value") - F.min("value") >= TOLERANCE, 1 / F.stddev_pop("value")
    ).otherwise(0.0)
    moments = F.struct(
        "place",
        F.coalesce(F.avg("value"), F.lit(0.0)).alias("centre"),
        scale.alias("scale"),
    )
    return (
        rows.select(
            "ds_airport",
            F.posexplode(F.array("label", *feature_columns)).alias("place", "value"),
        )
        .groupBy("ds_airport", "place")
        .agg(F.count("*").alias("n_flights"), moments.alias("moments"))
        .groupBy("ds_airport", "n_flights")
        .agg(F.sort_array(F.collect_list("moments")).alias("moments"))
        .select(
            "ds_airport",
            "n_flights",
            F.col("moments.centre")[0].alias("delayed_share"),
            F.slice("moments.centre", 2, len(feature_columns)).alias("centres"),
            F.slice("moments.scale", 2, len(feature_columns)).alias("scales"),
        )
    )


def fit_airport_models(
    rows: DataFrame, feature_columns: Sequence[str], penalty: Column
) -> DataFrame:
    """Fit an L2-regularised logistic regression for each `ds_airport` that has both label classes.

    The objective is mean log loss plus `penalty` times the sum of squared coefficients. The penalty may
    depend on `n_flights`. Features are standardised and mean-imputed within each airport.

    Returns `n_flights`, the `centres` and `scales` used for standardisation, a `converged` flag,
    and the `coefficients`: the unpenalised intercept followed by one per feature.
    """
    n_coefficients = 1 + len(feature_columns)

    def pack_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for airport, flights in batch.groupby("ds_airport", sort=False):
                matrix = flights[["label", *feature_columns]].to_numpy(dtype=float)
                yield pd.DataFrame(
                    {
                        "ds_airport": [airport],
                        "n_rows": len(matrix),
                        "matrix": matrix.tobytes(),
                    }
                )

    def compute_derivatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            derivatives = []
            for block in batch.itertuples():
                matrix = np.frombuffer(block.matrix).reshape(block.n_rows, -1)
                labels = matrix[:, 0]
                design = matrix - np.r_[0, block.centres]
                design *= np.r_[0, block.scales]
                design[np.isnan(design)] = 0
                design[:, 0] = 1
                log_odds = design @ block.coefficients
                probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
                loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
                weighted_design = (
                    design * np.sqrt(probability * (1 - probability))[:, None]
                )
                gradient = design.T @ (probability - labels)
                hessian = weighted_design.T @ weighted_design
                derivatives.append(
                    np.r_[gradient, hessian.ravel(), loss] / block.n_flights
                )
            yield pd.DataFrame(
                {"ds_airport": batch["ds_airport"], "derivatives": derivatives}
            )

    def apply_newton_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            airport_models = batch.to_dict("records")
            for model in airport_models:
                gradient, hessian, (mean_loss,) = np.split(
                    model.pop("derivatives"), [n_coefficients, -1]
                )
                coefficients = model["coefficients"]
                ridge = 2 * model["penalty"] * (np.arange(n_coefficients) > 0)
                loss = mean_loss + ridge @ coefficients**2 / 2
                if loss > model["loss"] + ROUNDING_NOISE:
                    # The previous step overshot, which can happen far from the optimum, so backtrack by half.
                    model.update(
                        coefficients=coefficients + model["step"] / 2,
                        step=model["step"] / 2,
                    )
                else:
                    ridge_hessian = hessian.reshape(
                        n_coefficients, n_coefficients
                    ) + np.diag(ridge + ROUNDING_NOISE)
                    step = np.linalg.solve(
                        ridge_hessian, gradient + ridge * coefficients
                    )
                    converged = bool(np.abs(step).max() < CONVERGED_STEP)
                    model.update(
                        coefficients=coefficients - step,
                        step=step,
                        loss=loss,
                        converged=converged,
                    )
            yield pd.DataFrame(airport_models)

    # A block holds one airport's rows from one Arrow batch. Pack once to avoid converting rows on every iteration.
    blocks = checkpoint(
        rows.select("ds_airport", "label", *feature_columns)
        .hint("rebalance", "ds_airport")
        .sortWithinPartitions("ds_airport")
        .mapInPandas(pack_blocks, "ds_airport string, n_rows int, matrix binary")
    )

    base_rate = F.col("delayed_share")
    models = checkpoint(
        compute_airport_stats(rows, feature_columns)
        .where((base_rate > 0) & (base_rate < 1))
        .withColumn(
            "coefficients",
            F.array_prepend(
                F.array_repeat(F.lit(0.0), n_coefficients - 1),
                F.log(base_rate / (1 - base_rate)),
            ),
        )
        .withColumns({"penalty": penalty, "converged": F.lit(False)})
        .withColumns(
            {
                "loss": F.lit(float("inf")),
                "step": F.array_repeat(F.lit(0.0), n_coefficients),
            }
        )
        .drop("delayed_share")
    )
    model_schema = (
        "ds_airport string, n_flights long, centres array<double>, scales array<double>, "
        "coefficients array<double>, penalty double, converged boolean, loss double, step array<double>"
    )

    for _ in range(MAX_NEWTON_STEPS):
        unconverged = models.where(~F.col("converged"))
        n_unconverged = unconverged.count()
        if n_unconverged == 0:
            break
        if n_unconverged * n_coefficients <= MAX_BROADCAST_COEFFICIENTS:
            unconverged = F.broadcast(unconverged)
        updated_models = (
            blocks.join(unconverged, "ds_airport")
            .mapInPandas(
                compute_derivatives, "ds_airport string, derivatives array<double>"
            )
            .groupBy("ds_airport")
            .agg(
                vector_to_array(Summarizer.sum(array_to_vector("derivatives"))).alias(
                    "derivatives"
                )
            )
            .join(unconverged, "ds_airport")
            .mapInPandas(apply_newton_step, model_schema)
        )
        models = checkpoint(
            updated_models.unionByName(models.where(F.col("converged")))
        )
    return models.drop("loss", "step")


def airport_delay_odds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_merged: bool = False,
) -> DataFrame:
    """Estimate per-airport adjusted odds ratios of departure delay for schedule, congestion and weather features.

    Each odds ratio is the multiplicative change in delay odds for a one standard deviation increase.
    Each airport's convergence status and count of flights excluded for infinite feature values are
    written to `audits/all/airport_delay_odds`.
    """
    output_dir = output_dir or new_scratch_path(spark, "airport_delay_odds")
    rows = checkpoint(
        full_analysis_view(
            spark,
            input_dir,
            ALL,
            from_merged,
            ["visibility", "wind_speed", *WEATHER_FLAGS],
        )
        .where(F.col("dep_del15").isin(0, 1))
        .select(
            "ds_airport",
            F.col("dep_del15").alias("label"),
            *[F.col(name).cast("double") for name in ODDS_FACTORS],
        )
        .dropna()
    )
    is_infinite = F.greatest(*map(F.abs, ODDS_FACTORS)) == float("inf")
    models = fit_airport_models(
        rows.where(~is_infinite), ODDS_FACTORS, F.lit(ODDS_PENALTY)
    )

    excluded_counts = rows.groupBy("ds_airport").agg(
        F.count_if(is_infinite).alias("n_infinite")
    )
    convergence = models.select("ds_airport", "n_flights", "converged").join(
        excluded_counts, "ds_airport", "right"
    )
    convergence.write.mode("overwrite").parquet(
        f"{output_dir}/audits/all/airport_delay_odds"
    )
    if n_unconverged := convergence.where(~F.col("converged")).count():
        logger.warning(
            "%d airports didn't converge; see %s/audits/all/airport_delay_odds",
            n_unconverged,
            output_dir,
        )

    coef_map = F.map_from_arrays(F.lit(["intercept", *ODDS_FACTORS]), "coefficients")
    return models.select(
        "ds_airport", "n_flights", F.explode(coef_map).alias("factor", "coefficient")
    ).select(
        "ds_airport", "factor", "n_flights", F.exp("coefficient").alias("odds_ratio")
    )


def learn_airport_effects(rows: DataFrame) -> DataFrame:
    """Compute target encodings per airport and `code`: a map from category to its delay rate effect in each `half`.

    An airport has few flights per code, so in-sample encodings would cause target leakage.
    Training therefore uses two-fold cross-fitting, encoding each half with the effects of the other.
    """
    fold_window = Window.partitionBy("ds_airport", "category", "half")
    expected_delays = (
        F.col("n") * F.sum("n_delayed").over(fold_window) / F.sum("n").over(fold_window)
    )
    fold_effects = F.array(
        *[
            F.sum(F.when(F.col("half") == fold, F.col("effect")).otherwise(0))
            for fold in (0, 1)
        ]
    )
    return (
        rows.withColumns(
            {name: F.col(name).cast("string") for name in AIRPORT_CATEGORIES}
        )
        .unpivot(
            ["ds_airport", "half", "label"], AIRPORT_CATEGORIES, "category", "code"
        )
        .groupBy("ds_airport", "category", "half", "code")
        .agg(F.count("*").alias("n"), F.sum("label").alias("n_delayed"))
        .withColumn(
            "effect",
            (F.col("n_delayed") - expected_delays) / (F.col("n") + CODE_PRIOR_FLIGHTS),
        )
        .groupBy("ds_airport", "code", "category")
        .agg(fold_effects.alias("effect"))
        .groupBy("ds_airport", "code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "effect"))).alias(
                "effects"
            )
        )
    )


def shared_vs_airport_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_merged: bool = False,
) -> DataFrame:
    """Compare a single shared model with per-airport models for predicting departure delays.

    Both approaches use the same predictors. Saves the shared pipeline to `models/shared` and the
    per-airport models to the tables `models/per_airport` and `models/per_airport_effects`, writes
    per-airport metrics for both, and returns the test set scores.
    """
    output_dir = output_dir or new_scratch_path(spark, "shared_vs_airport_models")
    dataset = cut_dataset(
        prepare_features(spark, input_dir, from_merged),
        "m1",
        [*BEFORE_PUSHBACK, "sched_dep"],
    )
    effect_columns = [f"{name}_effect" for name in AIRPORT_CATEGORIES]
    feature_columns = [
        *[name for name in MEASURES if name not in AT_PUSHBACK],
        *effect_columns,
    ]

    def fit_shared():
        model = fit_logistic(dataset)
        if model is not None:
            model.write().overwrite().save(f"{output_dir}/models/shared")
        return model

    def fit_per_airport():
        # Assign folds by scheduled departure time so that duplicates of a flight are in the same fold.
        rows = dataset.where(F.col("split") != "test").withColumn(
            "half", F.pmod(F.hash("sched_dep"), F.lit(2))
        )
        learn_airport_effects(rows).write.mode("overwrite").parquet(
            f"{output_dir}/models/per_airport_effects"
        )
        effects = spark.read.parquet(f"{output_dir}/models/per_airport_effects")
        out_of_fold_effects = {
            name: F.col(name)[1 - F.col("half")] for name in effect_columns
        }
        rows = with_effects(
            rows, effects, AIRPORT_CATEGORIES, ["ds_airport"]
        ).withColumns(out_of_fold_effects)
        models = fit_airport_models(
            rows, feature_columns, AIRPORT_PRIOR_STRENGTH / F.col("n_flights")
        )
        models.write.mode("overwrite").parquet(f"{output_dir}/models/per_airport")
        return spark.read.parquet(f"{output_dir}/models/per_airport"), effects

    shared_model, (airport_models, effects) = run_concurrently(
        spark, lambda fit: fit(), [fit_shared, fit_per_airport]
    )

    coefficients = F.col("coefficients")
    centres = F.col("centres")
    scales = F.col("scales")
    terms = F.transform(
        F.array(*feature_columns),
        lambda x, i: (x - centres[i]) * scales[i] * coefficients[i + 1],
    )
    log_odds = F.aggregate(
        F.array_compact(terms), coefficients[0], lambda acc, term: acc + term
    )
    path = f"{output_dir}/scores/shared_vs_airport"
    (
        with_probability(
            dataset.where(F.col("split") == "test"), shared_model, "shared_probability"
        )
        .transform(with_effects, effects, AIRPORT_CATEGORIES, ["ds_airport"])
        .withColumns(
            {name: (F.col(name)[0] + F.col(name)[1]) / 2 for name in effect_columns}
        )
        .join(airport_models, "ds_airport", "left")
        .withColumn("airport_probability", 1 / (1 + F.exp(-log_odds)))
        .select(
            "ds_airport",
            "src_seq",
            "label",
            "shared_probability",
            "airport_probability",
        )
        .write.mode("overwrite")
        .parquet(path)
    )
    scores = spark.read.parquet(path)

    probability_columns = ["shared_probability", "airport_probability"]
    unpivoted = scores.unpivot(
        ["ds_airport", "label"], probability_columns, "model", "probability"
    )
    metrics = evaluate(unpivoted, ["ds_airport", "model"]).select(
        "ds_airport", "model", "n_flights", "auc", "log_loss"
    )
    metrics.write.mode("overwrite").parquet(f"{output_dir}/metrics/shared_vs_airport")
    return scores
