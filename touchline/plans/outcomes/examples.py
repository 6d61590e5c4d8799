"""Build labelled examples and assign them to splits and batches."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence, when, xxhash64

from touchline.functions.columns import alias_columns
from touchline.functions.match_terms import outcome_label, side_flags
from touchline.operators.frames import union_by_name, filter_allowed_values
from touchline.operators.running import with_row_index
from touchline.operators.sampling import (
    DEFAULT_SEED,
    random_split,
    train_validation_test,
    with_shuffled_index,
)
from touchline.operators.skew import materialize_if_large, repartition_by_key
from touchline.plans.features.linking import read_linked_matches
from touchline.plans.features.table import read_features
from touchline.plans.goals.inputs import HOLDOUT_START, with_time_split
from touchline.plans.outcomes.presets import RECENT_FORM, SEASON_TOTALS
from touchline.plans.results.cleaning import read_matches
from touchline.schemas import CHRONOLOGICAL_ORDER, MATCH_KEY
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import save_report


def build_labelled_examples(
    features: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select features, side indicators and the label, dropping rows missing a feature or label."""
    encoded_cols = alias_columns(side_flags() | {"label": outcome_label()})
    return features.select(*MATCH_KEY, *keep, *feature_cols, *encoded_cols).dropna(
        subset=[*feature_cols, "label"]
    )


def read_examples(
    spark: SparkSession,
    data_dir: str,
    feature_cols: Sequence[str],
    keep: Sequence[str] = (),
    seasons: Collection[int] | None = None,
) -> DataFrame:
    """Read a data folder's features and apply ``build_labelled_examples``."""
    features = read_features(
        spark, data_dir, [*MATCH_KEY, "h_a", "pts", *keep, *feature_cols], seasons
    )
    return build_labelled_examples(features, feature_cols, keep)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default classifier's examples: both teams' form, the side and the outcome."""
    return read_examples(spark, data_dir, RECENT_FORM.features)


def scoped_training_table(
    spark: SparkSession,
    data_dir: str,
    leagues: Collection[str] | None = ("Open Regional League",),
    seasons: Collection[int] | None = (2015, 2016),
) -> DataFrame:
    """Return season-total examples filtered by league and season. ``None`` disables a filter.

    Totals include matches in other leagues, so only the season filter is pushed down.
    """
    examples = read_examples(
        spark, data_dir, SEASON_TOTALS.features, ["league", "season"], seasons
    )
    return filter_allowed_values(examples, league=leagues)


def split_by_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split matches 80/20, keeping both sides of a match in the same split."""
    linked_matches = read_linked_matches(spark, data_dir).filter("match_id IS NOT NULL")
    match_keys = materialize(
        linked_matches.select(*MATCH_KEY, "match_id", "season"), "linked-matches"
    )
    split = random_split(
        match_keys,
        ["match_id"],
        seed=seed,
        units=match_keys.select("match_id").distinct(),
    )
    save_report(
        spark,
        resolve_output_folder(spark, output_dir),
        "match_split_sizes",
        split.sizes,
    )
    return split.rows


def split_three_way(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split team rows 80/10/10 into training, validation and test sets."""
    match_keys = materialize_if_large(
        read_matches(spark, data_dir).select(*MATCH_KEY, "season"), "match-keys"
    )
    split = random_split(match_keys, MATCH_KEY, train_validation_test, seed)
    save_report(
        spark, resolve_output_folder(spark, output_dir), "split_sizes", split.sizes
    )
    return split.rows


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = RECENT_FORM.batch_size,
    epochs: int = RECENT_FORM.epochs,
    seed: int = DEFAULT_SEED,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Assign each row to a batch per epoch. Training rows are reshuffled; test rows stay in order.

    Rows are indexed once, and every epoch's ordering is derived from that index.
    """
    if batch_size < 1 or epochs < 1:
        raise ValueError("batch size and epochs must be at least 1")
    match_keys = read_matches(spark, data_dir).select(*MATCH_KEY)
    indexed_rows = with_time_split(
        with_row_index(match_keys, CHRONOLOGICAL_ORDER, "place"), holdout_start
    )
    n_train = indexed_rows.filter("is_train").count()

    epoch_col = explode(sequence(lit(0), lit(epochs - 1)))
    epoch_rows = repartition_by_key(indexed_rows, "place").withColumn(
        "epoch", epoch_col
    )
    epoch_seed = xxhash64(lit(seed), "epoch")
    train_df = with_shuffled_index(
        epoch_rows.filter("is_train"), "place", n_train, epoch_seed
    )
    test_df = epoch_rows.filter("NOT is_train").withColumn(
        "place", col("place") - n_train
    )
    return union_by_name(train_df, test_df).select(
        *MATCH_KEY,
        "epoch",
        when(col("is_train"), "train").otherwise("test").alias("split"),
        floor(col("place") / batch_size).alias("batch_no"),
    )
