"""Evaluate models on held-out flights, and check solvers and metrics against brute-force references."""

import re
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatelag.models import airports, explanation
from gatelag.plans.merge import full_analysis_view
from gatelag.plans.sql import MERGED_CTE
from gatelag.schemas import TARGETS
from gatelag.streaming.departures import stream_delay_warnings
from tests.building import make_flight, write_tables
from tests.comparing import run_sql


def brute_force_auc(labels, probabilities) -> float:
    labels, probabilities = np.asarray(labels), np.asarray(probabilities)
    on_time = probabilities[labels == 0]
    return np.mean(
        [
            (p > on_time).mean() + (p == on_time).mean() / 2
            for p in probabilities[labels == 1]
        ]
    )


def reference_log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def write_merged_table(view, input_dir) -> str:
    """Write a view as the merged table of a new input directory, so jobs can skip the merge."""
    view.write.parquet(f"{input_dir}/merged")
    return str(input_dir)


@pytest.fixture(scope="module")
def merged_dir(spark, medium_dir, tmp_path_factory):
    return write_merged_table(
        full_analysis_view(spark, medium_dir), tmp_path_factory.mktemp("medium")
    )


@pytest.fixture(scope="module")
def medium_view(spark, merged_dir, from_merged=True):
    return full_analysis_view(spark, merged_dir, from_merged=True)


def flip_test_labels(flights):
    """Invert the target labels of flights from 2024 onward."""
    labels = {
        name: F.when(F.year("sched_dep") < 2024, F.col(name)).otherwise(1 - F.col(name))
        for name in TARGETS
    }
    return flights.withColumns(labels)


@pytest.fixture(scope="module")
def flipped_dir(medium_view, tmp_path_factory):
    return write_merged_table(
        flip_test_labels(medium_view), tmp_path_factory.mktemp("flipped")
    )


def assert_same_scores(result: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that predicted probabilities match for every flight, ignoring labels."""
    left, right = (
        table.set_index("src_seq").sort_index().filter(like="probability")
        for table in (result, expected)
    )
    pd.testing.assert_frame_equal(left, right, atol=1e-6)


def test_shared_and_airport_models_beat_baseline_without_leakage(
    spark, medium_view, tmp_path
):
    # The hub has no delays before the test period, so no per-airport model can be fitted for it.
    is_hub_before_test = (F.col("ds_airport") == "XQZ") & (F.year("sched_dep") < 2024)
    view = medium_view.where(
        ~is_hub_before_test | ((F.col("dep_del15") == 0) & (F.col("dep_hour") == 12))
    )
    data_dir = write_merged_table(view, tmp_path)
    scores = airports.shared_vs_airport_models(
        spark, data_dir, data_dir, from_merged=True
    ).toPandas()
    assert (scores.airport_probability.isna() == (scores.ds_airport == "XQZ")).all()
    assert scores.shared_probability.notna().all()
    scored = scores.dropna()
    assert brute_force_auc(scored.label, scored.shared_probability) >= 0.66
    assert brute_force_auc(scored.label, scored.airport_probability) >= 0.62
    assert reference_log_loss(
        scored.label, scored.airport_probability
    ) < reference_log_loss(scored.label, scored.label.mean())
    expected_outputs = [
        "models/shared",
        "models/per_airport",
        "metrics/shared_vs_airport",
    ]
    assert all(Path(tmp_path, name).exists() for name in expected_outputs)

    flipped_labels_dir = write_merged_table(
        flip_test_labels(view), tmp_path / "flipped"
    )
    assert_same_scores(
        airports.shared_vs_airport_models(
            spark, flipped_labels_dir, from_merged=True
        ).toPandas(),
        scores,
    )
    airport = scored.ds_airport.min()
    single_airport_dir = write_merged_table(
        view.where(F.col("ds_airport") == airport), tmp_path / "alone"
    )
    rescored = (
        airports.shared_vs_airport_models(spark, single_airport_dir, from_merged=True)
        .drop("shared_probability")
        .toPandas()
    )
    assert_same_scores(rescored, scores[scores.ds_airport == airport][rescored.columns])


def test_airport_odds_minimise_regularised_log_loss(spark, odd_dir):
    odds = airports.airport_delay_odds(spark, odd_dir).toPandas()
    coefficients = np.log(
        odds.pivot(index="ds_airport", columns="factor", values="odds_ratio")
    )
    rows = run_sql(
        f"WITH {MERGED_CTE} SELECT * FROM analysis WHERE dep_del15 IN (0, 1)", odd_dir
    ).to_pandas()
    rows = (
        rows.dropna(subset=airports.ODDS_FACTORS)
        .groupby("ds_airport")
        .filter(lambda g: g.dep_del15.nunique() == 2)
    )
    assert set(coefficients.index) == set(rows.ds_airport)

    for airport, flights in rows.groupby("ds_airport"):
        features = flights[airports.ODDS_FACTORS].astype(float)
        design = (
            ((features - features.mean()) / features.std(ddof=0))
            .fillna(0)
            .assign(intercept=1.0)
        )
        beta = coefficients.loc[airport, design.columns]
        residuals = 1 / (1 + np.exp(-design @ beta)) - flights.dep_del15
        gradient = design.T @ residuals / len(flights) + 0.01 * beta * (
            design.columns != "intercept"
        )
        assert gradient.abs().max() < 1e-9


def test_airport_model_converges_with_heavily_duplicated_flight(spark):
    rng = np.random.default_rng(3)
    distinct_rows = pd.DataFrame(
        {
            "label": (rng.random(40) < 0.5) * 1.0,
            "a": rng.normal(5, 1, 40),
            "b": rng.normal(0, 1, 40),
        }
    )
    rows = pd.concat(
        [distinct_rows, pd.DataFrame(0.0, range(20_000), distinct_rows.columns)],
        ignore_index=True,
    )
    df = spark.createDataFrame(pa.Table.from_pandas(rows.assign(ds_airport="AAA")))
    [model] = airports.fit_airport_models(df, ["a", "b"], F.lit(1e-4)).collect()

    design = np.c_[
        np.ones(len(rows)), (rows[["a", "b"]] - model.centres) * model.scales
    ]
    beta = np.array(model.coefficients)
    gradient = design.T @ (1 / (1 + np.exp(-design @ beta)) - rows.label) / len(
        rows
    ) + 2e-4 * beta * [0, 1, 1]
    assert model.converged and np.abs(gradient).max() < 1e-9


def test_adjusted_rates_match_flight_level_least_squares(spark, tmp_path):
    rng = np.random.default_rng(2)
    levels = {
        "airline": ["Q1", "Q1", "Q2", "q2"],
        "origin": ["AAA", "BBB"],
        "dest": ["AAA", "ZZZ"],
        "hour": ["9"],
    }
    rows = pd.DataFrame(
        {factor: rng.choice(values, 300) for factor, values in levels.items()}
    )
    rows.loc[rows.airline == "Q2", "origin"] = "BBB"
    delayed = (rng.random(300) < np.where(rows.origin == "BBB", 0.5, 0.1)).astype(float)
    flights = [
        make_flight(clock=930, dep_del15=label, **row)
        for row, label in zip(rows.to_dict("records"), delayed)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        flights=[*flights, make_flight(airline=None), make_flight(dep_del15=2)],
    )
    rates = explanation.adjusted_delay_rates(
        spark, input_dir, f"{tmp_path}/out"
    ).collect()

    # Solve in the null space of the constraints, so each factor's effects average zero.
    design = pd.get_dummies(rows).astype(float)
    constraints = np.array(
        [design.sum() * design.columns.str.startswith(factor) for factor in levels]
    )
    basis = np.linalg.svd(constraints)[2][len(levels) :].T
    reduced = design.to_numpy() @ basis
    effects = basis @ np.linalg.solve(
        reduced.T @ reduced + 10 * np.eye(basis.shape[1]), reduced.T @ delayed
    )
    expected = dict(zip(design.columns, 100 * (delayed.mean() + effects)))
    assert {
        f"{row.factor}_{row.factor_level}": row.adjusted_rate for row in rates
    } == pytest.approx(expected, abs=1e-7)
    assert all(
        row.converged
        for row in spark.read.parquet(
            f"{tmp_path}/out/audits/all/adjusted_delay_rates"
        ).collect()
    )


def test_permutation_forms_one_cycle_per_airport_across_blocks(spark, many_blocks):
    airport = (
        F.when(F.col("id") == 0, "AAA").when(F.col("id") < 50, "BBB").otherwise("HUB")
    )
    df = spark.range(1000).select(
        airport.alias("ds_airport"),
        F.col("id").alias("src_seq"),
        F.col("id").alias("own"),
    )
    permutation = dict(
        explanation.shuffle_within_airports(df, "own")
        .select("own", "shuffled")
        .collect()
    )
    for flight_ids in [range(1), range(1, 50), range(50, 1000)]:
        visited = [flight_ids[0]]
        for _ in flight_ids:
            visited.append(permutation[visited[-1]])
        assert sorted(visited[1:]) == list(flight_ids)


def test_permutation_importance_identifies_predictive_factors(
    spark, merged_dir, from_merged=True
):
    result = explanation.factor_importance(
        spark, merged_dir, from_merged=True
    ).toPandas()
    assert len(result) == 13 * result.ds_airport.nunique()
    weighted_importance = (
        (result.importance * result.n_test)
        .groupby([result.scenario, result.factor])
        .sum()
    )
    assert (weighted_importance.loc[["m1", "m2a"], ["congestion", "weather"]] > 0).all()
    assert weighted_importance["m2b"].idxmax() == "pushback"


def test_contributions_sum_to_log_odds_change_per_flight(
    spark, medium_view, merged_dir
):
    flights = (
        explanation.explain_flight_predictions(spark, merged_dir, from_merged=True)
        .toPandas()
        .groupby("src_seq")
    )
    assert flights.ngroups == medium_view.where(F.year("sched_dep") >= 2024).count()
    probabilities = flights[["probability", "base_probability"]].first()
    log_odds = np.log(probabilities / (1 - probabilities))
    total_change = log_odds.probability - log_odds.base_probability
    np.testing.assert_allclose(flights.log_odds_change.sum(), total_change, atol=1e-9)


def test_airport_stats_use_whole_stage_codegen_with_many_features(
    spark, configure, capsys
):
    feature_cols = [f"measure_{i}" for i in range(37)]
    rows = pd.DataFrame(
        np.random.default_rng(4).normal(3, 2, (60, 37)), columns=feature_cols
    )
    rows = rows.mask(rows > 6).assign(
        measure_0=7.0, measure_1=np.nan, label=[0, 1, 0] * 20, ds_airport="AAA"
    )
    configure({"spark.sql.adaptive.enabled": False})
    stats_df = airports.compute_airport_stats(
        spark.createDataFrame(pa.Table.from_pandas(rows)), feature_cols
    )
    [airport] = stats_df.collect()
    assert (airport.n_flights, airport.delayed_share) == (60, pytest.approx(1 / 3))
    np.testing.assert_allclose(airport.centres, rows[feature_cols].mean().fillna(0))
    np.testing.assert_allclose(
        airport.scales, [0, 0, *1 / rows[feature_cols[2:]].std(ddof=0)]
    )

    stats_df.explain()
    [aggregate_node] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "partial_stddev_pop" in line
    ]
    assert "*(" in aggregate_node


def test_explain_flight_predictions_prunes_to_test_partitions(
    spark, merged_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        explanation, "with_effects", lambda df, *_: df.explain("formatted") or 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        explanation.explain_flight_predictions(spark, merged_dir, from_merged=True)
    assert any(
        "PartitionFilters" in line and "= test" in line
        for line in capsys.readouterr().out.splitlines()
    )
