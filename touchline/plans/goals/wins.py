"""Binary win classifier with a single hidden layer."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from touchline.functions import scores
from touchline.functions.match_terms import side_flags
from touchline.models.examples import ShardedDataset, sharded
from touchline.models.fullbatch import run_gradient_descent, compute_mean_gradient
from touchline.models.network import Network, log_loss
from touchline.models.preprocessing import fit_scaling
from touchline.models.weights import (
    load_network,
    network_from_rows,
    save_network,
    get_weight_column_index,
    collect_weight_rows,
    with_network_outputs,
)
from touchline.operators.frames import create_small_df
from touchline.plans.goals.inputs import GOAL_MEASURES
from touchline.plans.results.cleaning import read_matches
from touchline.schemas import MATCH_KEY
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import read_table, table_path

WIN_MODEL = "win_net"
INITIAL_WIN_MODEL = "win_start"
TRAINING_STEPS = 3_000
LEARNING_RATE = 0.0075
TANH_LEARNING_RATE = 1.2
REPORT_INTERVAL_STEPS = 100

_IS_LABELLED = "wins IN (0, 1)"
_COST_CURVE_SCHEMA = {"step": "int", "cost": "double"}
_WEIGHT_UPDATE_SCHEMA = {
    "layer": "int",
    "out_unit": "int",
    "in_unit": "int",
    "gradient": "double",
    "new_weight": "double",
}


@contextmanager
def _prepare_win_examples(
    matches: DataFrame, network: Network, scaling_path: str | None = None
) -> Iterator[ShardedDataset | None]:
    """Yield labelled matches with imputed and scaled features, or ``None`` if there are none."""
    labelled = matches.filter(_IS_LABELLED)
    scaling = fit_scaling(labelled, GOAL_MEASURES)
    if not scaling.fitted_rows:
        yield None
        return
    if scaling_path is not None:
        scaling.save(matches.sparkSession, scaling_path)
    scaled_cols = {measure: scaling.scaled(measure) for measure in GOAL_MEASURES}
    preprocessed = labelled.withColumns(scaled_cols | side_flags())
    with sharded(
        preprocessed, MATCH_KEY, network.inputs, "wins", scaling.fitted_rows
    ) as examples:
        yield examples


def train_win_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = TRAINING_STEPS,
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Train the classifier by full-batch gradient descent, save it and return its cost curve."""
    output_folder = resolve_output_folder(spark, output_dir)
    initial_network = load_network(
        spark, table_path(data_dir, "model_weights"), INITIAL_WIN_MODEL
    )
    matches = read_matches(spark, data_dir)
    with _prepare_win_examples(
        matches, initial_network, f"{output_folder}/win_scaling.json"
    ) as examples:
        if examples is None:
            return create_small_df(spark, [], _COST_CURVE_SCHEMA)
        result = run_gradient_descent(
            examples, initial_network, log_loss, learning_rate, steps
        )
    save_network(spark, result.network, f"{output_folder}/win_model", WIN_MODEL)
    return create_small_df(
        spark,
        list(enumerate(result.costs))[::REPORT_INTERVAL_STEPS],
        _COST_CURVE_SCHEMA,
    )


def tanh_network_step(
    spark: SparkSession, data_dir: str, learning_rate: float = TANH_LEARNING_RATE
) -> DataFrame:
    """Return the exact gradients and updated weights for one step of the tanh win classifier."""
    weight_rows = collect_weight_rows(
        read_table(spark, data_dir, "model_weights"), INITIAL_WIN_MODEL
    )
    network = replace(network_from_rows(weight_rows), activation="tanh")
    weight_keys = [(row.layer, row.out_unit, row.in_unit) for row in weight_rows]
    with _prepare_win_examples(read_matches(spark, data_dir), network) as examples:
        if examples is None:
            return create_small_df(
                spark,
                [(*key, None, None) for key in weight_keys],
                _WEIGHT_UPDATE_SCHEMA,
            )
        gradient = compute_mean_gradient(examples, network, log_loss)

    layer_grads = network.with_weights(gradient).layers
    updates = []
    for row, key in zip(weight_rows, weight_keys):
        col_index = get_weight_column_index(row, network.inputs)
        weight_grad = (
            0.0
            if col_index is None
            else float(layer_grads[row.layer - 1][row.out_unit, col_index])
        )
        updates.append((*key, weight_grad, row.weight - learning_rate * weight_grad))
    return create_small_df(spark, updates, _WEIGHT_UPDATE_SCHEMA)


def win_network_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved win classifier's log loss and accuracy per season."""
    network = load_network(spark, table_path(data_dir, "model_weights"), WIN_MODEL)
    labelled = (
        read_matches(spark, data_dir).filter(_IS_LABELLED).dropna(subset=GOAL_MEASURES)
    )
    predictions = with_network_outputs(labelled, network, "logits", side_flags())
    p_win = scores.sigmoid(col("logits")[0])
    return (
        predictions.withColumn("p_win", p_win)
        .groupBy("season")
        .agg(
            count("*").alias("n_rows"),
            scores.log_loss("p_win", "wins").alias("log_loss"),
            scores.accuracy((col("p_win") > 0.5).cast("int"), "wins").alias("accuracy"),
        )
    )
