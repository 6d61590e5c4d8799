"""Softmax regression for match outcomes: a baseline model and a walk-forward backtest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col

from touchline.functions.scores import weighted_sum
from touchline.models.examples import sharded
from touchline.models.softmax import fit_softmax, build_uniform_model
from touchline.models.weights import save_network
from touchline.operators.frames import create_small_df
from touchline.operators.sampling import DEFAULT_SEED, train_test
from touchline.plans.outcomes.examples import read_examples
from touchline.plans.outcomes.presets import RECENT_FORM, SEASON_TOTALS
from touchline.plans.outcomes.scoring import (
    NUM_CLASSES,
    PROBABILITY_COLUMNS,
    quality,
    with_logits,
    with_probabilities,
)
from touchline.plans.outcomes.training import PREDICTION_COLUMNS, split_examples
from touchline.schemas import MATCH_KEY
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import save_report

SOFTMAX_MODEL = "softmax"
MIN_BACKTEST_EXAMPLES = 100

_SEASON_MODEL_SCHEMA = {
    "season": "int",
    "train_rows": "bigint",
    "weights": "array<array<double>>",
}


def _save_metrics_report(
    scored: DataFrame, group_column: str, folder: str, name: str
) -> None:
    rows = sorted(quality(scored, [group_column]).collect())
    save_report(scored.sparkSession, folder, name, [row.asDict() for row in rows])


def train_softmax_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save a softmax model on season totals and expected points, then score all examples.

    Expected points come from the match itself, so this model explains results but cannot forecast.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    labelled = read_examples(spark, data_dir, [*SEASON_TOTALS.features, "xpts"])
    split = split_examples(labelled, train_test, seed)
    inputs = [*SEASON_TOTALS.inputs, "xpts"]
    model = build_uniform_model(inputs, NUM_CLASSES)
    if num_rows := split.sizes["train"]:
        train_df = split.rows.filter("split = 'train'")
        with sharded(train_df, MATCH_KEY, inputs, "label", num_rows) as shards:
            (model,) = fit_softmax(shards, NUM_CLASSES, training_parts=[[0]])
        save_network(
            spark, model, f"{output_folder}/models/{SOFTMAX_MODEL}", SOFTMAX_MODEL
        )

    scored = with_probabilities(with_logits(split.rows, model))
    _save_metrics_report(scored, "split", output_folder, "softmax_training")
    return scored.select(*PREDICTION_COLUMNS)


def fit_season_models(examples: DataFrame, min_examples: int) -> DataFrame:
    """Fit a model per season on prior seasons with enough examples in total and return ``weights``."""
    counts = dict(examples.groupBy("season").count().collect())
    prior_seasons = {
        season: [other for other in counts if other < season] for season in counts
    }
    train_counts = {
        season: sum(map(counts.get, prior)) for season, prior in prior_seasons.items()
    }
    seasons = sorted(
        season for season in counts if train_counts[season] >= max(min_examples, 1)
    )

    models = []
    if seasons:
        train_df = examples.filter(col("season") < seasons[-1])
        num_rows = train_counts[seasons[-1]]
        with sharded(
            train_df, MATCH_KEY, RECENT_FORM.inputs, "label", num_rows, "season"
        ) as shards:
            models = fit_softmax(
                shards, NUM_CLASSES, [prior_seasons[season] for season in seasons]
            )
    season_models = zip(seasons, models)
    rows = [
        (season, train_counts[season], model.layers[0].tolist())
        for season, model in season_models
    ]
    return create_small_df(examples.sparkSession, rows, _SEASON_MODEL_SCHEMA)


def season_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_examples: int = MIN_BACKTEST_EXAMPLES,
) -> DataFrame:
    """Predict each season from both teams' form with a model trained only on prior seasons."""
    labelled = read_examples(spark, data_dir, RECENT_FORM.features, keep=["season"])
    examples = materialize(labelled, "examples")
    # The model table has one row per season, so it is safe to broadcast.
    with_weights = examples.join(
        broadcast(fit_season_models(examples, min_examples)), "season"
    )

    inputs = [col(name) for name in RECENT_FORM.inputs]
    logits = []
    for class_params in (col("weights")[label] for label in range(NUM_CLASSES)):
        *weights, bias = (class_params[i] for i in range(len(inputs) + 1))
        logits.append(weighted_sum(inputs, weights, bias))
    scored = with_probabilities(with_weights.withColumn("logits", array(logits)))
    _save_metrics_report(
        scored, "season", resolve_output_folder(spark, output_dir), "season_backtest"
    )
    return scored.select(
        *MATCH_KEY, "season", "train_rows", "label", *PROBABILITY_COLUMNS, "predicted"
    )
