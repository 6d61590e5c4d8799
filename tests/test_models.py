"""Test distributed model training against single-node reference implementations."""

import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Row

from tests.support import settings, values
from touchline.models import examples, fullbatch, network, weights
from touchline.models.least_squares import (
    fit_linear,
    fit_linear_by_group,
    fit_fixed_effects,
)
from touchline.models.minibatch import Adam, SGD, Run, train_epochs
from touchline.models.preprocessing import Preprocessor, fit_preprocessor
from touchline.models.softmax import fit_softmax
from touchline.operators.frames import create_small_df

INPUT_COLUMNS = ("a", "b", "c")
N_ROWS = 600
X = np.random.default_rng(0).normal(size=(len(INPUT_COLUMNS), N_ROWS))
NOISY_TARGET = X[0] - X[1] + np.random.default_rng(1).normal(size=N_ROWS)
BINARY = (NOISY_TARGET > 0).astype(float)
CLASSES = np.digitize(NOISY_TARGET, [-0.5, 0.5]).astype(float)


def frame(spark, y: np.ndarray, x: np.ndarray = X):
    rows = [(row_id, *row) for row_id, row in enumerate(np.vstack([x, y]).T.tolist())]
    return create_small_df(
        spark, rows, {"id": "int", **dict.fromkeys([*INPUT_COLUMNS, "y"], "double")}
    )


def make_shards(df, **options):
    return examples.sharded(df, ["id"], INPUT_COLUMNS, "y", N_ROWS, **options)


def fit_min_norm(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    centred = x.T - x.mean(axis=1)
    coefficients = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-12)[0]
    return coefficients, y.mean() - coefficients @ x.mean(axis=1)


@pytest.mark.parametrize("activation", ["relu", "tanh"])
@pytest.mark.parametrize(
    "loss, outputs, y",
    [
        (network.cross_entropy, 3, CLASSES),
        (network.log_loss, 1, BINARY),
        (network.squared_loss, 1, NOISY_TARGET),
    ],
)
def test_gradients_match_finite_differences(activation, loss, outputs, y):
    model = replace(
        network.init_glorot(INPUT_COLUMNS, [4, 3, outputs], seed=1),
        activation=activation,
    )
    perturbations = 1e-7 * np.eye(model.weights.size)
    _, loss_plus, _ = model.with_weights(model.weights + perturbations).gradient(
        X, y, loss
    )
    _, loss_minus, _ = model.with_weights(model.weights - perturbations).gradient(
        X, y, loss
    )
    assert_allclose(
        model.gradient(X, y, loss)[2], (loss_plus - loss_minus) / 2e-7, atol=1e-4
    )


def test_shard_aggregation_counts_each_example_once_despite_task_retry(
    spark, monkeypatch
):
    monkeypatch.setattr(examples, "shard_count", lambda spark, rows: 40)
    monkeypatch.setattr(examples, "_FAN_IN", 2)

    def sum_shard(shard):
        if TaskContext.get().attemptNumber() == 0 and shard.number == 17:
            raise OSError("this executor is lost")
        return len(shard), shard.x.sum(axis=1), 1

    with make_shards(frame(spark, BINARY)) as shards:
        n_rows, sums, n_shards = shards.total(sum_shard)
        shards.blocks.unpersist(blocking=True)
        assert_allclose(shards.total(sum_shard)[1], sums)
    assert (n_rows, n_shards) == (N_ROWS, 40)
    assert_allclose(sums, X.sum(axis=1))


@pytest.mark.parametrize("rows", [1, 4_000, 4_001, 32_000, 10**7, 10**12])
def test_shard_count_is_ceiling_of_rows_over_shard_size(spark, rows):
    assert examples.shard_count(spark, rows) == math.ceil(
        rows / examples.DEFAULT_SHARD_ROWS
    )
    with settings(spark, {examples.SHARD_ROWS_SETTING: "50"}):
        assert examples.shard_count(spark, rows) == math.ceil(rows / 50)


@pytest.mark.parametrize("window, steps", [(1, 4), (256, 150)])
def test_full_batch_descent_matches_sequential_steps(spark, monkeypatch, window, steps):
    monkeypatch.setattr(fullbatch, "_MAX_WINDOW", window)
    initial_model = model = network.init_glorot(INPUT_COLUMNS, [5, 1], seed=2)
    costs = []
    for _ in range(steps):
        _, cost, gradient = model.gradient(X, BINARY, network.log_loss)
        model = model.with_weights(model.weights - 0.01 * gradient / N_ROWS)
        costs.append(cost / N_ROWS)

    with make_shards(frame(spark, BINARY)) as shards:
        result = fullbatch.run_gradient_descent(
            shards, initial_model, network.log_loss, 0.01, steps
        )
    assert_allclose(result.costs, costs, atol=1e-9, rtol=0)
    assert_allclose(result.network.weights, model.weights, atol=1e-8, rtol=0)


def test_descent_needs_few_passes_when_relu_oscillates(spark, monkeypatch):
    # Descent drives the first example's pre-activation to 0 from both sides, so its ReLU oscillates.
    x = np.array([[1.0, 1.0], [0.0, 1.0], [0.0, 0.0]])
    y = np.array([0.0, 1.0])
    initial_model = model = network.Network(
        INPUT_COLUMNS, (np.array([[0.0, 1, 0, 0]]), np.array([[1.0, 0]]))
    )
    is_active = []
    for _ in range(200):
        is_active.append(model.layers[0][0, [0, -1]].sum() > 0)
        gradient = model.gradient(x, y, network.log_loss)[2]
        model = model.with_weights(model.weights - 0.01 * gradient / 2)
    assert np.count_nonzero(np.diff(is_active)) > 100

    calls, original_measure = [], fullbatch._measure
    monkeypatch.setattr(
        fullbatch,
        "_measure",
        lambda *args: calls.append(args) or original_measure(*args),
    )
    with make_shards(frame(spark, y, x)) as shards:
        result = fullbatch.run_gradient_descent(
            shards, initial_model, network.log_loss, 0.01, 200
        )
    assert_allclose(result.network.weights, model.weights, atol=1e-9)
    assert len(calls) < 5


def test_epoch_with_one_batch_per_shard_matches_full_gradient_step(spark):
    initial_model = network.init_glorot(INPUT_COLUMNS, [4, 3], seed=3)
    outputs, loss, gradient = initial_model.gradient(X, CLASSES, network.cross_entropy)
    run = Run(initial_model, network.cross_entropy, SGD(0.5), batch_size=N_ROWS, seed=0)
    with make_shards(frame(spark, CLASSES)) as shards:
        ((epoch,),) = train_epochs(shards, [run], 1)
    assert_allclose(
        epoch.network.weights, initial_model.weights - 0.5 * gradient / N_ROWS
    )
    assert_allclose(epoch.loss, loss / N_ROWS)
    assert_allclose(epoch.accuracy, np.mean(outputs.argmax(0) == CLASSES))


def test_multi_epoch_training_matches_numpy_reference(spark):
    df = frame(spark, CLASSES)
    initial_model = network.init_glorot(INPUT_COLUMNS, [4, 3], seed=3)
    run = Run(initial_model, network.cross_entropy, SGD(0.3), batch_size=64, seed=9)
    with settings(spark, {examples.SHARD_ROWS_SETTING: "200"}), make_shards(
        df
    ) as shards:
        epochs = [epoch for (epoch,) in train_epochs(shards, [run], 7)]

    hashed_ids = sorted(values(df.selectExpr("xxhash64(id)", "id")))
    ids_by_shard = [
        np.array([row_id for id_hash, row_id in hashed_ids if id_hash % 3 == shard])
        for shard in range(3)
    ]
    layers = initial_model.layers
    for epoch_index, epoch in enumerate(epochs):
        avg_layers, loss = [0, 0], 0
        for shard, row_ids in enumerate(ids_by_shard):
            w1, w2 = (layer.copy() for layer in layers)
            shuffled_ids = row_ids[
                np.random.default_rng([9, epoch_index, shard]).permutation(len(row_ids))
            ]
            for batch in np.split(shuffled_ids, range(64, len(shuffled_ids), 64)):
                x = np.vstack([X[:, batch], np.ones(len(batch))])
                hidden = np.vstack([np.maximum(w1 @ x, 0), np.ones(len(batch))])
                probs = np.exp(w2 @ hidden) / np.exp(w2 @ hidden).sum(axis=0)
                one_hot = np.eye(3)[:, CLASSES[batch].astype(int)]
                loss -= (one_hot * np.log(probs)).sum() / N_ROWS
                error = (probs - one_hot) / len(batch)
                w1 -= 0.3 * (w2[:, :-1].T @ error * (hidden[:-1] > 0)) @ x.T
                w2 -= 0.3 * error @ hidden.T
            avg_layers = [
                acc + len(row_ids) / N_ROWS * w for acc, w in zip(avg_layers, (w1, w2))
            ]
        layers = avg_layers
        assert_allclose(
            epoch.network.weights, np.concatenate([layer.ravel() for layer in layers])
        )
        assert epoch.loss == pytest.approx(loss)


def test_training_is_independent_of_partitioning_and_concurrent_runs(spark):
    initial_models = (
        network.init_glorot(INPUT_COLUMNS, [4, 1], seed) for seed in (4, 5)
    )
    run_a, run_b = (
        Run(model, network.squared_loss, Adam(0.01), 32, 0, 0.01)
        for model in initial_models
    )

    def train_and_get_last_run(df, runs):
        with settings(spark, {examples.SHARD_ROWS_SETTING: "300"}), make_shards(
            df
        ) as shards:
            return [epochs[-1] for epochs in train_epochs(shards, runs, 10)]

    standalone = train_and_get_last_run(frame(spark, NOISY_TARGET), [run_b])
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        concurrent = train_and_get_last_run(
            frame(spark, NOISY_TARGET).orderBy("a").repartition(5), [run_a, run_b]
        )
    assert_allclose(concurrent[-1].network.weights, standalone[-1].network.weights)
    assert standalone[-1].loss < 0.6 * standalone[0].loss


def test_category_indexes_match_one_hot_encoding():
    dense_model = network.init_glorot(
        [*INPUT_COLUMNS, "p", "q", "r", "s"], [4, 3], seed=7
    )
    indexed_model = replace(dense_model, indexes=("first", "second"), n_levels=4)
    indexes = np.vstack([np.arange(N_ROWS) % 3 - 1, np.arange(N_ROWS) % 2 + 2])
    one_hot = (np.arange(4)[:, None, None] == indexes).any(axis=1)
    expected = dense_model.gradient(
        np.vstack([X, one_hot]), CLASSES, network.cross_entropy
    )
    actual = indexed_model.gradient(
        np.vstack([X, indexes]), CLASSES, network.cross_entropy
    )
    assert indexed_model.sources == (*INPUT_COLUMNS, "first", "second")
    for actual_value, expected_value in zip(actual, expected, strict=True):
        assert_allclose(actual_value, expected_value)


def test_softmax_fit_raises_when_not_converged(spark):
    with make_shards(frame(spark, CLASSES)) as shards, pytest.raises(
        ArithmeticError, match="converge"
    ):
        fit_softmax(shards, 3, training_parts=[[0]], max_passes=2)


def test_softmax_fit_reaches_optimum_on_each_training_split(spark):
    collinear_x = np.vstack([1000 * X[0], X[1], 1 - X[1]])
    df = frame(spark, CLASSES, collinear_x)
    with make_shards(df, part=df.id % 3) as shards:
        models = fit_softmax(shards, 3, training_parts=[[0], [0, 1]])
    for n_parts, model in enumerate(models, start=1):
        mask = np.arange(N_ROWS) % 3 < n_parts
        _, actual_loss, _ = model.gradient(
            collinear_x[:, mask], CLASSES[mask], network.cross_entropy
        )
        reference = network.Network(INPUT_COLUMNS[:2], (np.zeros((3, 3)),))
        for _ in range(1000):
            _, min_loss, gradient = reference.gradient(
                X[:2, mask], CLASSES[mask], network.cross_entropy
            )
            reference = reference.with_weights(
                reference.weights - gradient / mask.sum()
            )
        assert actual_loss == pytest.approx(min_loss, rel=1e-4)


def test_softmax_fit_stays_finite_with_separable_or_absent_classes(spark):
    separable_y = (X[0] > 0).astype(float)
    with make_shards(frame(spark, separable_y)) as shards:
        (model,) = fit_softmax(shards, 3, training_parts=[[0]])
    assert np.isfinite(model.weights).all()
    assert (model.outputs(X).argmax(0) == separable_y).all()


@pytest.mark.parametrize(
    "x",
    [
        X,
        np.vstack([X[0], 250 * X[0] + 3, X[1]]),
        np.vstack([X[0], np.full(N_ROWS, 0.1), 0 * X[0]]),
        X[:, :2],
    ],
    ids=["independent", "collinear", "constant", "fewer rows than inputs"],
)
def test_least_squares_returns_minimum_norm_solution(spark, x):
    y = NOISY_TARGET[: x.shape[1]]
    fit = fit_linear(frame(spark, y, x), INPUT_COLUMNS, ["y"])["y"]
    coefficients, intercept = fit_min_norm(x, y)
    assert_allclose(
        [*fit.coefficients, fit.intercept], [*coefficients, intercept], atol=1e-9
    )
    assert fit.mse == pytest.approx(
        np.mean((coefficients @ x + intercept - y) ** 2), abs=1e-9
    )


@pytest.mark.parametrize("n_levels", [1, 7, 500])
def test_fixed_effects_match_one_hot_least_squares(spark, n_levels):
    levels = np.arange(N_ROWS) % n_levels
    # The last feature is constant within each level, so only the minimum-norm constraint
    # determines its coefficient.
    x = np.vstack([X[:2], levels % 5])
    df = frame(spark, NOISY_TARGET, x)
    fit = fit_fixed_effects(df, INPUT_COLUMNS, df.id % n_levels, "y")
    coefficients, intercept = fit_min_norm(
        np.vstack([x, np.eye(n_levels)[:, levels]]), NOISY_TARGET
    )
    effects = [effect for _, effect in values(fit.effects)]
    assert_allclose(
        [*fit.coefficients, *effects, fit.intercept],
        [*coefficients, intercept],
        atol=1e-8,
    )


def test_linear_models_match_mllib(spark):
    df = frame(spark, CLASSES)
    assembled_df = VectorAssembler(
        inputCols=INPUT_COLUMNS, outputCol="features"
    ).transform(df)
    mllib_model = LinearRegression(labelCol="y", solver="normal").fit(assembled_df)
    assert_allclose(
        fit_linear(df, INPUT_COLUMNS, ["y"])["y"].coefficients, mllib_model.coefficients
    )

    mllib_model = LogisticRegression(labelCol="y", family="multinomial").fit(
        assembled_df
    )
    with make_shards(df) as shards:
        (model,) = fit_softmax(shards, 3, training_parts=[[0]])
    _, loss, _ = model.gradient(X, CLASSES, network.cross_entropy)
    assert loss / N_ROWS == pytest.approx(
        mllib_model.summary.objectiveHistory[-1], rel=1e-4
    )


def test_least_squares_handles_groups_and_constant_or_null_targets(spark):
    extra_exprs = [
        "id % 2 AS half",
        "if(id % 2 = 0, y, 2) AS z",
        "double(NULL) AS none",
    ]
    df = frame(spark, NOISY_TARGET).selectExpr("*", *extra_exprs)
    even_fit, odd_fit = sorted(
        fit_linear_by_group(df, ["half"], INPUT_COLUMNS, "z").collect()
    )
    assert_allclose(
        even_fit.coefficients, fit_min_norm(X[:, ::2], NOISY_TARGET[::2])[0]
    )
    assert (odd_fit.n_rows, odd_fit.mse, odd_fit.r2) == (
        N_ROWS // 2,
        pytest.approx(0),
        None,
    )
    assert fit_linear(df, INPUT_COLUMNS, ["none"]) == {"none": None}


def test_saved_preprocessor_applies_training_statistics_to_new_data(spark, tmp_path):
    schema = {"x": "double", "constant": "double", "none": "double", "side": "string"}
    train_rows = [
        (1.0, 4.0, None, "h"),
        (3.0, 4.0, math.nan, None),
        (math.inf, 4.0, None, "h"),
    ]
    fitted = fit_preprocessor(
        create_small_df(spark, train_rows, schema), list(schema)[:3], ["side"]
    )
    fitted.save(spark, tmp_path)
    loaded = Preprocessor.load(spark, tmp_path)

    assert loaded.scaling == fitted.scaling
    assert values(loaded.levels, "index", "level") == [(0, "h"), (1, "missing")]
    test_df = create_small_df(
        spark, [(5.0, 4.0, 7.0, "unseen"), (math.nan, 6.0, None, None)], schema
    )
    transformed = values(loaded.apply(test_df), *loaded.scaling.inputs(), "side_index")
    assert transformed == [(0.5, 2, 0, 1), (2, 0, 0, None)]


@pytest.mark.parametrize(
    "units", [[3, 2], [40, 20, 2]], ids=["as expressions", "as matrices"]
)
def test_saved_network_resolves_input_columns_by_name(spark, tmp_path, units):
    model = network.init_glorot(INPUT_COLUMNS[::-1], units, seed=6)
    weights.save_network(spark, model, tmp_path / "model", "net")
    loaded = weights.load_network(spark, tmp_path / "model", "net")
    df = frame(spark, NOISY_TARGET).selectExpr(
        "id", "if(id = 0, NULL, a) AS a", "b", "c"
    )

    scored_df = weights.with_network_outputs(df, loaded, "outputs")
    null_row_output, *outputs = (
        output for _, output in sorted(scored_df.select("id", "outputs").collect())
    )
    assert scored_df.columns == [*df.columns, "outputs"]
    assert null_row_output is None
    assert_allclose(outputs, model.outputs(X[::-1]).T[1:])


def weight(
    layer: int, out_unit: int, in_unit: int, input_name: str | None = None
) -> Row:
    coordinates = {"layer": layer, "out_unit": out_unit, "in_unit": in_unit}
    return Row(model="net", **coordinates, input_name=input_name, weight=1.0)


def test_missing_weights_default_to_zero():
    loaded = weights.network_from_rows(
        [weight(1, 1, 0, "a"), weight(1, 0, -1), weight(2, 0, 1)]
    )
    assert [layer.tolist() for layer in loaded.layers] == [
        [[0, 1], [1, 0]],
        [[0, 1, 0]],
    ]


@pytest.mark.parametrize("second", [weight(2, 0, 1), weight(3, 0, 0), weight(2, -1, 0)])
def test_incompatible_layers_are_rejected(second):
    with pytest.raises(ValueError, match="layer"):
        weights.network_from_rows([weight(1, 0, 0, "a"), second])


def test_unknown_model_error_includes_model_name(spark, odd_data):
    with pytest.raises(ValueError, match="no model 'other'"):
        weights.load_network(spark, f"{odd_data}/model_weights.parquet", "other")
