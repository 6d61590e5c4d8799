"""Train the goal network and derive match results from both teams' predicted goals."""

import math
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from touchline.functions.match_terms import result_from_margin, side_flags
from touchline.functions.scores import accuracy, mean_squared_error, r_squared
from touchline.models.examples import sharded
from touchline.models.minibatch import Adam, EpochResult, Run, train_epochs
from touchline.models.network import Network, init_glorot, squared_loss
from touchline.models.preprocessing import Preprocessor
from touchline.models.weights import (
    collect_indicator_names,
    load_network,
    save_network,
    with_network_outputs,
)
from touchline.operators.sampling import (
    DEFAULT_SEED,
    random_split,
    train_validation_test,
)
from touchline.plans.goals.inputs import (
    OPPONENT_COLUMN_MAP,
    GOAL_MEASURES,
    fit_goal_preprocessor,
    swap_sides,
)
from touchline.plans.results.cleaning import read_matches
from touchline.schemas import MATCH_KEY
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import save_parquet, save_report, table_path

GOAL_MODEL = "goal_net"
HIDDEN_UNITS = (100, 50)
L2_PENALTY = 0.01
BATCH_SIZE = 200
MAX_EPOCHS = 50_000
NETWORK_SEED = 1

# Stop early after PATIENCE consecutive epochs fail to lower the best loss by MIN_IMPROVEMENT.
PATIENCE = 10
MIN_IMPROVEMENT = 1e-4

_PREDICTION_COLUMNS = [
    "predicted_scored",
    "predicted_missed",
    "predicted_result",
    "actual_result",
]

# Adds a network's input columns to a DataFrame of matches.
PreprocessFn = Callable[[DataFrame], DataFrame]


def _with_side_flags(matches: DataFrame) -> DataFrame:
    return matches.withColumns(side_flags())


def with_predicted_goals(
    matches: DataFrame,
    network: Network,
    output_col: str,
    preprocess: PreprocessFn = _with_side_flags,
) -> DataFrame:
    """Add the network's predicted goals for each row's team as ``output_col``."""
    return with_network_outputs(preprocess(matches), network, output_col).withColumn(
        output_col, col(output_col)[0]
    )


def with_predicted_results(
    matches: DataFrame, network: Network, preprocess: PreprocessFn = _with_side_flags
) -> DataFrame:
    """Add predicted goals for each team and its opponent, plus the predicted and actual results."""
    team_df = with_predicted_goals(matches, network, "predicted_scored", preprocess)
    opponent_df = with_predicted_goals(
        swap_sides(team_df), network, "predicted_missed", preprocess
    )
    return swap_sides(opponent_df).withColumns(
        {
            "predicted_result": result_from_margin(
                "predicted_scored", "predicted_missed"
            ),
            "actual_result": result_from_margin("scored", "missed"),
        }
    )


def run_with_early_stopping(
    epochs: Iterable[EpochResult],
) -> tuple[Network, list[float]]:
    """Consume epochs until the loss plateaus. Return the last network and the per-epoch losses."""
    losses: list[float] = []
    best_loss = math.inf
    epochs_without_improvement = 0
    for epoch in epochs:
        losses.append(epoch.loss)
        epochs_without_improvement = (
            0
            if losses[-1] < best_loss - MIN_IMPROVEMENT
            else epochs_without_improvement + 1
        )
        best_loss = min(best_loss, losses[-1])
        if epochs_without_improvement >= PATIENCE:
            break
    return epoch.network, losses


def fit_goal_network(
    train_df: DataFrame, preprocessor: Preprocessor
) -> tuple[Network, list[float]]:
    """Train on the rows used to fit the preprocessor. Return the network and per-epoch losses."""
    levels = collect_indicator_names(preprocessor.levels, HIDDEN_UNITS[0])
    input_names = [*preprocessor.scaling.inputs(), *levels]
    initial_network = init_glorot(input_names, [*HIDDEN_UNITS, 1], NETWORK_SEED)
    initial_network = replace(
        initial_network, indexes=preprocessor.index_names, n_levels=len(levels)
    )
    if not (n_rows := preprocessor.scaling.fitted_rows):
        return initial_network, []
    run = Run(
        initial_network, squared_loss, Adam(), BATCH_SIZE, NETWORK_SEED, L2_PENALTY
    )
    with sharded(
        preprocessor.apply(train_df),
        MATCH_KEY,
        initial_network.sources,
        "scored",
        n_rows,
    ) as examples:
        return run_with_early_stopping(
            epoch for (epoch,) in train_epochs(examples, [run], MAX_EPOCHS)
        )


def _accuracy_pct() -> Column:
    return (100 * accuracy("predicted_result", "actual_result")).alias("agreeing_pct")


def goal_model_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the matches, fit the goal network on the training set and predict every result.

    Saves the preprocessor, the network and a report with each split's size, R-squared and
    result accuracy as a percentage.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    played_matches = read_matches(spark, data_dir).dropna(subset=["scored", "missed"])
    input_df = played_matches.select(
        *MATCH_KEY, "h_a", *OPPONENT_COLUMN_MAP, *OPPONENT_COLUMN_MAP.values()
    )
    split = random_split(
        materialize(input_df, "goal-study"), MATCH_KEY, train_validation_test, seed
    )
    train_df = split.rows.filter("split = 'train'")

    preprocessor = fit_goal_preprocessor(train_df)
    network, losses = fit_goal_network(train_df, preprocessor)
    preprocessor.save(spark, f"{output_folder}/goal_study_preprocessor")
    save_network(spark, network, f"{output_folder}/goal_study_model", GOAL_MODEL)

    predictions = with_predicted_results(split.rows, network, preprocessor.apply)
    results = save_parquet(
        predictions.select(
            *MATCH_KEY, "split", "scored", "missed", *_PREDICTION_COLUMNS
        ),
        f"{output_folder}/goal_study_results",
    )
    r2 = r_squared("predicted_scored", "scored").alias("r2")
    metrics = results.groupBy("split").agg(r2, _accuracy_pct())
    report = {
        "sizes": split.sizes,
        "splits": [row.asDict() for row in sorted(metrics.collect())],
        "training_loss": losses,
    }
    save_report(spark, output_folder, "goal_study", report)
    return results


def _load_goal_network(spark: SparkSession, data_dir: str) -> Network:
    return load_network(spark, table_path(data_dir, "model_weights"), GOAL_MODEL)


def explain_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score both teams with the saved goal network and compare predicted and actual results."""
    output_folder = resolve_output_folder(spark, output_dir)
    network = _load_goal_network(spark, data_dir)
    predictions = with_predicted_results(read_matches(spark, data_dir), network)
    is_correct = (col("predicted_result") == col("actual_result")).alias("agrees")
    results = save_parquet(
        predictions.select(*MATCH_KEY, *_PREDICTION_COLUMNS, is_correct),
        f"{output_folder}/explained_results",
    )
    summary = results.agg(count("agrees").alias("compared"), _accuracy_pct())
    save_report(spark, output_folder, "result_agreement", summary.first().asDict())
    return results


def goal_model_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved goal network's MSE and R-squared per league and season."""
    network = _load_goal_network(spark, data_dir)
    complete_rows = read_matches(spark, data_dir).dropna(
        subset=["scored", *GOAL_MEASURES]
    )
    predictions = with_predicted_goals(complete_rows, network, "predicted")
    return predictions.groupBy("league", "season").agg(
        count("*").alias("n_rows"),
        mean_squared_error("predicted", "scored").alias("mse"),
        r_squared("predicted", "scored").alias("r2"),
    )
