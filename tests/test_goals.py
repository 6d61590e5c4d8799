"""Test the goal and win models against NumPy reference implementations on DuckDB query results."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import made_up
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    expected_frame,
    expected_rows,
    read_report,
)
from touchline.models.preprocessing import Preprocessor
from touchline.models.weights import load_network
from touchline.operators.sampling import train_validation_test
from touchline.plans.goals import linear, network, wins
from touchline.plans.goals.inputs import GOAL_MEASURES, prepare_goal_inputs
from touchline.plans.results.cleaning import read_matches
from touchline.schemas import MATCH_KEY

MEASURES = list(GOAL_MEASURES)


def sort_by_match(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(MATCH_KEY, ignore_index=True)


def fitted_values(
    features: pd.DataFrame, target: pd.Series, is_train: pd.Series
) -> np.ndarray:
    x = features.to_numpy(float)
    y = target.to_numpy(float)
    fit_mask = is_train.to_numpy() & np.isfinite(y)
    x -= x[fit_mask].mean(axis=0)
    y_mean = y[fit_mask].mean()
    return (
        x @ np.linalg.lstsq(x[fit_mask], y[fit_mask] - y_mean, rcond=1e-10)[0] + y_mean
    )


def r_squared(predicted, actual) -> float:
    return 1 - np.mean((predicted - actual) ** 2) / np.var(actual)


@pytest.fixture(params=["data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def matches(data_dir) -> pd.DataFrame:
    return sort_by_match(expected_frame(data_dir, "clean_team_matches"))


def test_linear_goals_match_least_squares(spark, data_dir, matches):
    prepared = sort_by_match(expected_frame(data_dir, "prepare_goal_inputs"))
    features = prepared[MEASURES].join(pd.get_dummies(prepared.h_a_index))
    result = sort_by_match(linear.fit_linear_goals(spark, data_dir).toPandas())
    expected = fitted_values(features, matches.scored, prepared.is_train)
    assert_allclose(result.predicted, expected, atol=1e-9)


def test_models_support_high_cardinality_side_column(spark, tmp_path):
    loads = [
        made_up.load(
            n,
            n,
            made_up.week_kickoff(0),
            n % 3,
            h_a=f"side {n % 20_000}",
            deep=float(n % 7),
        )
        for n in range(22_000)
    ]
    folder = made_up.write_tables(
        tmp_path, team_matches=loads, model_weights=made_up.model_weights()
    )
    assert_same_rows(
        prepare_goal_inputs(spark, folder), expected_rows(folder, "prepare_goal_inputs")
    )
    # A categorical level that occurs in only one row is fitted exactly.
    predictions_df = linear.fit_linear_goals(spark, folder)
    singleton_rows = predictions_df.where("team_id BETWEEN 2000 AND 19999").toPandas()
    assert_allclose(singleton_rows.predicted, singleton_rows.scored, atol=1e-9)
    assert wins.tanh_network_step(spark, folder).dropna().count() == 57
    assert wins.train_win_network(spark, folder, steps=1).count() == 1


def test_expected_goals_match_least_squares(spark, data_dir, matches):
    complete_rows = matches.dropna(subset=linear.PLAY_STYLE_MEASURES)
    features = complete_rows[[*linear.PLAY_STYLE_MEASURES, "is_home"]]
    is_train = complete_rows.kickoff < datetime(2021, 8, 1)
    result = sort_by_match(linear.fit_expected_goals(spark, data_dir).toPandas())
    for target in ("npxg", "npxga"):
        expected = fitted_values(features, complete_rows[target], is_train)
        assert_allclose(result[f"predicted_{target}"], expected, atol=1e-9)


def test_league_metrics_and_saved_coefficients_match_least_squares(
    spark, data_dir, matches, tmp_path
):
    result = (
        linear.league_goal_models(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("league")
    )
    models_df = spark.read.parquet(f"{tmp_path}/league_goal_models")
    saved_models = {row.league: row for row in models_df.collect()}
    leagues = matches.dropna(subset=["scored", *MEASURES]).groupby("league")
    assert (
        set(result.index)
        == {league for league, rows in leagues if len(rows) >= 30}
        != set()
    )
    for league, metrics in result.iterrows():
        rows = leagues.get_group(league)
        expected = fitted_values(
            rows[[*MEASURES, "is_home"]], rows.scored, rows.scored.notna()
        )
        mse = np.mean((expected - rows.scored) ** 2)
        assert tuple(metrics) == pytest.approx(
            (len(rows), mse, r_squared(expected, rows.scored))
        )
        terms = (
            rows[name] * value
            for name, value in saved_models[league].coefficients.items()
        )
        assert_allclose(sum(terms, saved_models[league].intercept), expected, atol=1e-9)


class ReferenceWinNetwork:
    """Full-batch NumPy reference implementation of the win classifier."""

    def __init__(self, data_dir: str, matches: pd.DataFrame, tanh: bool):
        rows = matches[matches.wins.isin([0, 1])]
        x = rows[MEASURES].fillna(rows[MEASURES].mean())
        x = (x - x.min()) / (x.max() - x.min())
        x = x.assign(h_a_a=rows.h_a == "a", h_a_h=rows.h_a == "h", bias=1)
        self.x = x.to_numpy(float)
        self.y = rows.wins.to_numpy(float)
        self.tanh = tanh
        self.layers = [np.zeros((7, 7)), np.zeros((1, 8))]
        weights_query = """
            SELECT layer, out_unit, in_unit, weight FROM model_weights WHERE model = 'win_start'
        """
        for layer, out_unit, in_unit, weight in (
            connect_duckdb(data_dir).execute(weights_query).fetchall()
        ):
            self.layers[layer - 1][out_unit, in_unit] = weight

    def step(self, learning_rate: float) -> tuple[float, list[np.ndarray]]:
        w1, (w2,) = self.layers
        pre_activations = self.x @ w1.T
        hidden = (
            np.tanh(pre_activations) if self.tanh else np.maximum(pre_activations, 0)
        )
        p = 1 / (1 + np.exp(-(hidden @ w2[:-1] + w2[-1])))
        error = (p - self.y) / len(p)
        hidden_error = np.outer(error, w2[:-1]) * (
            1 - hidden**2 if self.tanh else pre_activations > 0
        )
        gradients = [
            hidden_error.T @ self.x,
            np.append(error @ hidden, error.sum())[None],
        ]
        self.layers = [
            layer - learning_rate * gradient
            for layer, gradient in zip(self.layers, gradients)
        ]
        return -np.mean(self.y * np.log(p) + (1 - self.y) * np.log(1 - p)), gradients


def test_tanh_gradient_step_matches_reference(spark, data_dir, matches):
    reference = ReferenceWinNetwork(data_dir, matches, tanh=True)
    _, gradients = reference.step(1.2)
    rows = wins.tanh_network_step(spark, data_dir).collect()
    assert len(rows) == 57
    for layer, out_unit, in_unit, *actual in rows:
        expected = [
            gradients[layer - 1][out_unit, in_unit],
            reference.layers[layer - 1][out_unit, in_unit],
        ]
        assert actual == pytest.approx(expected, abs=1e-13)


@pytest.mark.parametrize(
    "data_dir, steps", [("data", 3000), ("odd_data", 201)], indirect=["data_dir"]
)
def test_win_network_loss_curve_and_weights_match_reference(
    spark, data_dir, matches, steps, tmp_path
):
    reference = ReferenceWinNetwork(data_dir, matches, tanh=False)
    losses = [reference.step(0.0075)[0] for _ in range(steps)]
    loss_curve = sorted(
        wins.train_win_network(spark, data_dir, tmp_path, steps).collect()
    )
    assert_allclose(loss_curve, list(enumerate(losses))[::100], atol=1e-9, rtol=0)
    saved_model = load_network(spark, tmp_path / "win_model", wins.WIN_MODEL)
    for actual, expected in zip(saved_model.layers, reference.layers, strict=True):
        assert_allclose(actual, expected, atol=1e-7)


def test_goal_network_matches_linear_baseline_and_generalizes(spark, data, tmp_path):
    result = sort_by_match(network.goal_model_study(spark, data, tmp_path).toPandas())
    matches = expected_frame(data, "clean_team_matches")
    played = sort_by_match(matches.dropna(subset=["scored", "missed"]))
    report = read_report(tmp_path, "goal_study")
    split_sizes = train_validation_test(len(played))
    assert result.split.value_counts().to_dict() == report["sizes"] == split_sizes

    r2 = {}
    for metrics, (split, rows) in zip(
        report["splits"], result.groupby("split"), strict=True
    ):
        r2[split] = r_squared(rows.predicted_scored, rows.scored)
        accuracy_pct = 100 * np.mean(rows.predicted_result == rows.actual_result)
        expected = {"split": split, "r2": r2[split], "agreeing_pct": accuracy_pct}
        assert metrics == pytest.approx(expected)
    is_train = result.split == "train"
    features = played[MEASURES].fillna(played[MEASURES][is_train].mean())
    linear_baseline = fitted_values(
        features.join(pd.get_dummies(played.h_a)), played.scored, is_train
    )
    assert (
        r2["train"]
        > r_squared(linear_baseline[is_train], played.scored[is_train]) - 0.03
    )
    assert r2["test"] > 0
    assert r_squared(result.predicted_missed, result.missed) > 0

    model = load_network(spark, tmp_path / "goal_study_model", network.GOAL_MODEL)
    preprocessor = Preprocessor.load(spark, tmp_path / "goal_study_preprocessor")
    model = replace(model, indexes=("h_a_index",), n_levels=preprocessor.levels.count())
    matches_df = read_matches(spark, data)
    rescored_df = network.with_predicted_results(matches_df, model, preprocessor.apply)
    rescored_result = sort_by_match(
        rescored_df.dropna(subset=["scored", "missed"]).toPandas()
    )
    assert preprocessor.scaling.fitted_rows == is_train.sum()
    assert_allclose(rescored_result.predicted_missed, result.predicted_missed)
