"""Delay explanations: permutation importance, per-prediction feature attribution and adjusted delay rates.

These results are associations intended to support decisions. They do not establish causation.
"""

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.models.datasets import (
    ALLOWED_PREDICTORS,
    AT_PUSHBACK,
    CALENDAR_PREDICTORS,
    CLOCK_PREDICTORS,
    CONGESTION_PREDICTORS,
    LENGTH_PREDICTORS,
    SCENARIOS,
    WEATHER_PREDICTORS,
    cut_dataset,
    prepare_features,
)
from gatelag.models.training import (
    CATEGORIES,
    fit_logistic,
    fit_scenarios,
    log_loss,
    with_effects,
)
from gatelag.operators.ordering import sort_into_blocks
from gatelag.plans.flights import select_departures
from gatelag.schemas import FLIGHTS, HOUR_AVERAGES, STATIONS
from gatelag.workspace import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    new_scratch_path,
)

logger = logging.getLogger(__name__)

# Coarse feature groups for permutation importance.
FACTORS = {
    "schedule": ["airline", *CALENDAR_PREDICTORS, *CLOCK_PREDICTORS],
    "route": ["ds_airport", "dest", "route", *LENGTH_PREDICTORS],
    "congestion": CONGESTION_PREDICTORS,
    "weather": WEATHER_PREDICTORS,
    "pushback": AT_PUSHBACK,
}
# Finer feature groups for explaining individual predictions. Correlated predictors share a group.
CONDITIONS = {
    ("schedule", "time of day"): CLOCK_PREDICTORS,
    ("schedule", "day and season"): CALENDAR_PREDICTORS,
    ("schedule", "airline"): ["airline"],
    ("route", "departure airport"): ["ds_airport"],
    ("route", "destination and distance"): ["dest", "route", *LENGTH_PREDICTORS],
    ("congestion", "scheduled traffic"): ["total_traffic"],
    ("congestion", "recent airport delays"): [f"apt_{name}" for name in HOUR_AVERAGES],
    ("weather", "visibility"): ["visibility", "fog", "mist"],
    ("weather", "wind"): ["wind_speed", "wind_x", "wind_y"],
    ("weather", "temperature and humidity"): ["dry_bulb", "dew_point", "humidity"],
    ("weather", "precipitation and storms"): [
        "precipitation",
        "precip_occurred",
        "rain",
        "drizzle",
        "snow",
        "showers",
        "freezing_precip",
        "thunderstorm",
        "adverse_weather",
    ],
    ("pushback", "departure delay"): AT_PUSHBACK,
}
SHUFFLE_SEED = 42

# L2 penalty on the effects, equivalent to adding this many flights at the overall delay rate to each level.
EFFECT_PENALTY = 10.0
MAX_SOLVER_STEPS = 200
SOLVER_TOLERANCE = 1e-10
RATE_FACTORS = ["airline", "origin", "dest", "hour"]
LEVEL = ["factor", "factor_level"]


def decompose_log_odds(model: PipelineModel, groups: dict) -> tuple[float, dict]:
    """Decompose a logistic model's log odds into an average-flight baseline and one Column per predictor group.

    The model is additive, so the contributions are exact. Groups with no predictors in the model are omitted.
    """
    encoder, regression = model.stages
    columns = encoder.encoded_columns()
    means = encoder.getOrDefault(encoder.means)
    weights = dict(zip(columns, regression.coefficients.toArray().tolist()))
    terms = {
        name: (column - means.get(name, 0.0)) * weights[name]
        for name, column in columns.items()
    }
    baseline = regression.intercept + sum(
        weights[name] * mean for name, mean in means.items()
    )
    terms_by_group = {
        group: [terms[name] for name in names if name in terms]
        for group, names in groups.items()
    }
    return baseline, {
        group: sum(group_terms)
        for group, group_terms in terms_by_group.items()
        if group_terms
    }


def shuffle_within_airports(rows: DataFrame, column: str) -> DataFrame:
    """Add `shuffled`, a pseudorandom cyclic permutation of `column` within each airport.

    Rows are sorted into blocks so that a hub spans many tasks. Each row takes the next row's value, and the
    last row of a block takes the first value of the next block. The order depends only on `src_seq`.
    """
    sort_key = F.xxhash64(F.lit(SHUFFLE_SEED), "src_seq")
    sorted_rows = sort_into_blocks(rows, ["ds_airport", sort_key, "src_seq"])
    airport_window = Window.partitionBy("ds_airport").orderBy("block")
    next_block_value = F.coalesce(
        F.lead("first").over(airport_window), F.first("first").over(airport_window)
    )
    boundary_values = (
        sorted_rows.groupBy("ds_airport", "block")
        .agg(F.min_by(column, "row_id").alias("first"))
        .select("ds_airport", "block", next_block_value.alias("beyond_block"))
    )
    next_in_block = F.lead(column).over(
        Window.partitionBy("ds_airport", "block").orderBy("row_id")
    )
    return sorted_rows.join(
        broadcast_if_small(boundary_values), ["ds_airport", "block"]
    ).select(*rows.columns, F.coalesce(next_in_block, "beyond_block").alias("shuffled"))


def factor_importance(
    spark: SparkSession, input_dir: str, from_merged: bool = False
) -> DataFrame:
    """Compute grouped permutation importance for each scenario's model, per airport.

    Importance is the increase in mean test log loss when a factor's columns are permuted together
    within an airport. For an additive model this is equivalent to permuting the factor's log odds
    contribution, so only one value is permuted instead of all its columns.
    """
    features = prepare_features(spark, input_dir, from_merged)
    models = fit_scenarios(features)

    def compute_importance(scenario: str) -> DataFrame:
        dataset = cut_dataset(features, scenario)
        factors = [
            factor
            for factor, names in FACTORS.items()
            if set(names) & set(ALLOWED_PREDICTORS[scenario])
        ]
        test_rows = dataset.filter(F.col("split") == "test")
        if (model := models[scenario]) is None:
            baseline = 0.0
            contributions = dict.fromkeys(factors, F.lit(None).cast("double"))
        else:
            baseline, contributions = decompose_log_odds(model, FACTORS)
            test_rows = with_effects(test_rows, model.stages[0].effects, CATEGORIES)

        def mean_loss(log_odds: Column) -> Column:
            return F.avg(log_loss(1 / (1 + F.exp(-log_odds)), F.col("label")))

        original = F.col("own")
        shuffled = F.col("shuffled")
        log_odds = sum(original[factor] for factor in factors) + baseline
        deltas = [
            mean_loss(log_odds - original[factor] + shuffled[factor])
            - mean_loss(log_odds)
            for factor in factors
        ]
        return (
            test_rows.withColumns(contributions)
            .select("ds_airport", "src_seq", "label", F.struct(*factors).alias("own"))
            .transform(shuffle_within_airports, "own")
            .groupBy("ds_airport")
            .agg(
                F.count("*").alias("n_test"),
                F.map_from_arrays(F.lit(factors), F.array(*deltas)).alias("rises"),
            )
            .select("*", F.explode("rises").alias("factor", "importance"))
            .select(
                F.lit(scenario).alias("scenario"),
                "ds_airport",
                "factor",
                "n_test",
                "importance",
            )
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, compute_importance, SCENARIOS)
    )


def explain_flight_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scenario: str = "m1",
    from_merged: bool = False,
) -> DataFrame:
    """Attribute the predicted delay risk of each flight from 2024 on to schedule, airport and weather conditions.

    Writes one row per flight and condition to `explanations/<scenario>`. `log_odds_change` is the condition's
    exact contribution relative to an average flight, whose prediction is `base_probability`. A flight's
    contributions sum to logit(`probability`) - logit(`base_probability`). Returns no rows if no model is fitted.
    """
    features = prepare_features(spark, input_dir, from_merged)
    model = fit_logistic(cut_dataset(features, scenario))
    if model is None:
        return spark.createDataFrame(
            [],
            "ds_airport string, src_seq long, sched_dep timestamp_ntz, probability double, base_probability double, "
            "factor string, condition string, log_odds_change double, effect string",
        )

    baseline, contributions = decompose_log_odds(model, CONDITIONS)
    contribution_structs = [
        F.struct(
            F.lit(factor).alias("factor"),
            F.lit(condition).alias("condition"),
            expr.alias("log_odds_change"),
        )
        for (factor, condition), expr in contributions.items()
    ]
    probabilities = {
        "probability": 1 / (1 + F.exp(-sum(contributions.values()) - baseline)),
        "base_probability": 1 / (1 + F.exp(F.lit(-baseline))),
    }
    change = F.col("log_odds_change")
    path = f"{output_dir or new_scratch_path(spark, 'explain_flight_predictions')}/explanations/{scenario}"
    (
        features.filter(F.col("split") == "test")
        .transform(with_effects, model.stages[0].effects, CATEGORIES)
        .withColumns(probabilities)
        .select(
            "ds_airport",
            "src_seq",
            "sched_dep",
            *probabilities,
            F.inline(F.array(*contribution_structs)),
        )
        .withColumn(
            "effect",
            F.when(change > 0, "raised").when(change < 0, "lowered").otherwise("none"),
        )
        .write.mode("overwrite")
        .parquet(path)
    )
    return spark.read.parquet(path)


def solve_effects(
    levels: DataFrame, cooccurrences: DataFrame
) -> tuple[DataFrame, bool]:
    """Return each level's `effect`, solved by distributed preconditioned conjugate gradient, and a convergence flag.

    Updates are projected to keep each factor's flight-weighted mean effect at zero. The Chronopoulos-Gear
    variant needs a single global reduction per iteration, so each iteration collects only one row to the
    driver, regardless of the number of levels.
    """
    n = F.col("n_flights")
    residual = F.col("residual")
    matvec = F.col("pull")
    diagonal = n + EFFECT_PENALTY
    preconditioned_residual = residual / diagonal

    def compute_multipliers(column: Column) -> Column:
        """Return, per factor, the multiple of `n` to subtract so the preconditioned `column` has zero weighted mean."""
        weights = [
            F.when(F.col("factor") == factor, n / diagonal) for factor in RATE_FACTORS
        ]
        return F.array(
            *[F.sum(weight * column) / F.sum(weight * n) for weight in weights]
        )

    def project(column: Column, multipliers: list[float]) -> Column:
        return (
            column
            - n
            * F.map_from_arrays(F.lit(RATE_FACTORS), F.lit(list(multipliers)))[
                F.col("factor")
            ]
        )

    agg_exprs = [
        F.sum(residual * preconditioned_residual).alias("error"),
        F.sum(matvec * preconditioned_residual).alias("curvature"),
        F.max(F.abs(preconditioned_residual)).alias("largest_move"),
        compute_multipliers(residual).alias("of_residual"),
        compute_multipliers(matvec).alias("of_pull"),
    ]
    state = levels.withColumns(
        dict.fromkeys(["effect", "direction", "direction_pull"], F.lit(0.0))
    )
    state = state.withColumn("residual", F.col("excess_delays"))
    if levels.isEmpty():
        return state, True
    state = state.withColumn(
        "residual",
        project(residual, state.agg(compute_multipliers(residual)).first()[0]),
    )

    previous_error, step_size = float("inf"), 1.0
    for _ in range(MAX_SOLVER_STEPS):
        off_diagonal_products = (
            state.select(*LEVEL, preconditioned_residual)
            .toDF("other_factor", "other_level", "move")
            .join(cooccurrences, ["other_factor", "other_level"])
            .groupBy(*LEVEL)
            .agg(F.sum(F.col("n_shared") * F.col("move")).alias("pull"))
        )
        state = checkpoint(
            state.join(off_diagonal_products, LEVEL).withColumn(
                "pull", matvec + residual
            )
        )
        stats = state.agg(*agg_exprs).first()
        if stats.largest_move < SOLVER_TOLERANCE:
            return state, True

        beta = stats.error / previous_error
        step_size = stats.error / (stats.curvature - beta * stats.error / step_size)
        previous_error = stats.error
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = project(matvec, stats.of_pull) + beta * F.col(
            "direction_pull"
        )
        updates = {
            "direction": direction,
            "direction_pull": direction_matvec,
            "effect": F.col("effect") + step_size * direction,
            "residual": project(residual, stats.of_residual)
            - step_size * direction_matvec,
        }
        state = state.withColumns(updates).drop("pull")
    return state, False


def adjusted_delay_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute delay rates by airline, origin, destination and hour, each adjusted for the other factors.

    A departure's outcome is modelled as the overall rate plus one effect per factor, fitted by ridge
    regression with each factor's weighted mean effect constrained to zero. Flights are scanned once, since
    the fit needs only per-level totals and pairwise co-occurrence counts. Convergence status is
    written to `audits/all/adjusted_delay_rates`.
    """
    output_dir = output_dir or new_scratch_path(spark, "adjusted_delay_rates")
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    group_counts = checkpoint(
        select_departures(flights, stations)
        .filter(
            F.isnotnull("airline") & F.isnotnull("dest") & F.col("dep_del15").isin(0, 1)
        )
        .withColumn("hour", F.hour("sched_dep").cast("string"))
        .groupBy(*RATE_FACTORS)
        .agg(F.count("*").alias("n"), F.sum("dep_del15").alias("n_delayed"))
    )
    overall_rate = group_counts.agg(F.sum("n_delayed") / F.sum("n")).first()[0] or 0.0

    level_map = F.map_from_arrays(F.lit(RATE_FACTORS), F.array(*RATE_FACTORS))
    exploded_counts = group_counts.select("*", F.explode(level_map).alias(*LEVEL))
    levels = checkpoint(
        exploded_counts.groupBy(*LEVEL).agg(
            F.sum("n").alias("n_flights"),
            (F.sum("n_delayed") * 100 / F.sum("n")).alias("raw_rate"),
            (F.sum("n_delayed") - F.sum("n") * overall_rate).alias("excess_delays"),
        )
    )
    cooccurrences = (
        exploded_counts.select(
            *LEVEL, "n", F.explode(level_map).alias("other_factor", "other_level")
        )
        .filter(F.col("factor") != F.col("other_factor"))
        .groupBy(*LEVEL, "other_factor", "other_level")
        .agg(F.sum("n").alias("n_shared"))
    )

    effects, converged = solve_effects(levels, checkpoint(cooccurrences))
    if not converged:
        logger.warning("The effects hadn't converged after %d steps", MAX_SOLVER_STEPS)
    convergence = levels.groupBy("factor").agg(
        F.count("*").alias("n_levels"), F.lit(converged).alias("converged")
    )
    convergence.write.mode("overwrite").parquet(
        f"{output_dir}/audits/all/adjusted_delay_rates"
    )
    adjusted_rate = (F.col("effect") + overall_rate) * 100
    return effects.select(
        *LEVEL, "n_flights", "raw_rate", adjusted_rate.alias("adjusted_rate")
    )
