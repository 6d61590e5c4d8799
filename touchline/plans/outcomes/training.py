"""Jobs that train, validate and save match outcome networks."""

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.models.weights import collect_indicator_names
from touchline.operators.encoding import build_indicator_table, with_indicator_indexes
from touchline.operators.frames import create_small_df, filter_allowed_values
from touchline.operators.sampling import (
    DEFAULT_SEED,
    SplitResult,
    SplitSizes,
    random_split,
    train_test,
    train_validation_test,
)
from touchline.plans.features.table import (
    FEATURES_SCHEMA,
    build_match_features,
    processed_path,
    read_features,
)
from touchline.plans.outcomes.classifier import (
    EPOCH_REPORT_SCHEMA,
    Classifier,
    fit_classifiers,
    model_path,
    save_classifier,
    save_classifier_if_passed,
)
from touchline.plans.outcomes.examples import build_labelled_examples, read_examples
from touchline.plans.outcomes.presets import PRESETS, RECENT_FORM, SEASON_TOTALS, Preset
from touchline.plans.outcomes.scoring import (
    NUM_CLASSES,
    PROBABILITY_COLUMNS,
    with_logits,
    with_probabilities,
)
from touchline.schemas import MATCH_KEY
from touchline.sources.filesystem import Location
from touchline.sources.processed_file import read_processed_file
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import read_parquet, save_parquet, table_path

CANDIDATE_LEARNING_RATES = (0.2, 0.5)
PREDICTION_COLUMNS = [*MATCH_KEY, "label", "split", *PROBABILITY_COLUMNS, "predicted"]

_CANDIDATE_SCHEMA = {
    "candidate": "int",
    "preset": "string",
    "rate": "double",
    "train_rows": "bigint",
    "validation_rows": "bigint",
    "test_rows": "bigint",
    "validation_acc": "double",
    "test_acc": "double",
    "chosen": "boolean",
}


def split_examples(examples: DataFrame, sizes: SplitSizes, seed: int) -> SplitResult:
    """Materialize the labelled examples and split them randomly."""
    return random_split(materialize(examples, "examples"), MATCH_KEY, sizes, seed)


def train_classifier(
    features: DataFrame, preset: Preset, output_dir: str, seed: int = DEFAULT_SEED
) -> tuple[Classifier, DataFrame]:
    """Train on 80% of a processed table's examples, write a report and save the model if it passes.

    Categorical levels come from all rows matching the preset's filters, including rows not used as
    examples, and are saved alongside the model. Returns the classifier and its predictions for all
    examples.
    """
    filtered = filter_allowed_values(
        features, league=preset.leagues, season=preset.seasons
    )
    indicators, levels = None, []
    if preset.categories:
        filtered = materialize(filtered, "scope")
        indicators = build_indicator_table(filtered, preset.categories)
        levels = collect_indicator_names(
            indicators, [*preset.hidden_units, NUM_CLASSES][0]
        )
        filtered = with_indicator_indexes(filtered, indicators, preset.categories)

    examples = build_labelled_examples(filtered, preset.features, keep=preset.indexes)
    split = split_examples(examples, train_test, seed)
    (classifier,) = fit_classifiers(split, [preset], seed, levels)
    network = save_classifier_if_passed(features.sparkSession, classifier, output_dir)
    if classifier.passed and indicators is not None:
        save_parquet(indicators, f"{model_path(output_dir, preset)}_levels")
    predictions = with_probabilities(with_logits(split.rows, network))
    return classifier, predictions.select(*PREDICTION_COLUMNS, *preset.indexes)


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    preset: Preset,
    output_dir: str | None,
    seed: int,
) -> tuple[Classifier, DataFrame]:
    columns = [
        *MATCH_KEY,
        "league",
        "season",
        "h_a",
        "pts",
        *preset.features,
        *preset.categories,
    ]
    features = read_features(spark, data_dir, columns, preset.seasons)
    return train_classifier(
        features, preset, resolve_output_folder(spark, output_dir), seed
    )


def train_form_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: Preset = RECENT_FORM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, validate and save a network on both teams' recent form, and return predictions."""
    return _train_and_predict(spark, data_dir, preset, output_dir, seed)[1]


def train_totals_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: Preset = SEASON_TOTALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, validate and save a network on both teams' season totals, and return predictions."""
    return _train_and_predict(spark, data_dir, preset, output_dir, seed)[1]


def train_configured_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numeric: Sequence[str] = RECENT_FORM.features,
    categorical: Sequence[str] = ("league",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, validate and save a network on the given numeric and categorical columns.

    Either list may be empty, and the side is an input only if ``h_a`` is listed. The predictions
    include each row's one-hot indexes as ``<column>_index``, and the model's ``n_inputs``.
    """
    columns = {"features": tuple(numeric), "categories": tuple(categorical)}
    preset = replace(
        RECENT_FORM, name="configured", model="configured_net", side=False, **columns
    )
    classifier, predictions = _train_and_predict(
        spark, data_dir, preset, output_dir, seed
    )
    n_inputs = lit(len(classifier.network.inputs)).alias("n_inputs")
    return predictions.select(
        *MATCH_KEY,
        "label",
        *preset.indexes,
        n_inputs,
        "split",
        *PROBABILITY_COLUMNS,
        "predicted",
    )


def train_from_table(
    spark: SparkSession,
    processed_table: str,
    output_dir: str,
    preset: Preset = RECENT_FORM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, validate and save a network from a saved processed table, and return epoch metrics.

    Paths ending in ``.csv`` are read as CSV (legacy column names are accepted), others as Parquet.
    """
    reader = (
        read_processed_file if str(processed_table).endswith(".csv") else read_parquet
    )
    features = reader(spark, processed_table, FEATURES_SCHEMA)
    classifier, _ = train_classifier(features, preset, str(output_dir), seed)
    return create_small_df(
        spark,
        (list(epoch.values()) for epoch in classifier.epochs),
        EPOCH_REPORT_SCHEMA,
    )


def process_then_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: Preset = RECENT_FORM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and save the processed table, train from it, and return epoch metrics.

    A fingerprint of the inputs is written once the table is complete. Later runs skip the rebuild
    if the fingerprint is unchanged.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    sources = [
        Location(spark, table_path(data_dir, name))
        for name in ("team_matches", "rosters")
    ]
    fingerprint = json.dumps(
        [(s.qualified(), s.file_count(), s.size(), s.modified()) for s in sources]
    )
    fingerprint_file = Location(spark, processed_path(output_folder)) / "_INPUTS"
    if not fingerprint_file.exists() or fingerprint_file.read_text() != fingerprint:
        build_match_features(spark, data_dir, output_folder)
        fingerprint_file.write_text(fingerprint)
    return train_from_table(
        spark, processed_path(output_folder), output_folder, preset, seed
    )


def select_outcome_preset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning_rates: Sequence[float] = CANDIDATE_LEARNING_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search presets and learning rates on one split and save the best by validation accuracy."""
    presets = [
        replace(preset, rate=rate)
        for preset in PRESETS.values()
        for rate in learning_rates
    ]
    columns = list(
        dict.fromkeys(name for preset in presets for name in preset.features)
    )
    split = split_examples(
        read_examples(spark, data_dir, columns), train_validation_test, seed
    )
    candidates = fit_classifiers(split, presets, seed)
    best = max(candidates, key=lambda candidate: candidate.accuracy["validation"] or 0)
    if split.sizes["train"]:
        save_classifier(spark, best, resolve_output_folder(spark, output_dir))
    rows = [
        (
            candidate_id,
            candidate.preset.name,
            candidate.preset.rate,
            *split.sizes.values(),
            candidate.accuracy["validation"],
            candidate.accuracy["test"],
            candidate is best,
        )
        for candidate_id, candidate in enumerate(candidates, start=1)
    ]
    return create_small_df(spark, rows, _CANDIDATE_SCHEMA)
