"""Scoring and evaluation of outcome networks on played matches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
)

from touchline.functions.match_terms import outcome_label, side_flags
from touchline.functions.scores import accuracy, arg_max, cross_entropy, softmax
from touchline.models.network import Network
from touchline.models.weights import BIAS_INDEX, load_network, with_network_outputs
from touchline.plans.features.table import FEATURES_SCHEMA, read_features
from touchline.plans.outcomes.presets import PRESETS
from touchline.schemas import MATCH_KEY
from touchline.sources.tables import read_table, table_path

# Probability columns, in label order.
PROBABILITY_COLUMNS = ("p_loss", "p_draw", "p_win")
NUM_CLASSES = len(PROBABILITY_COLUMNS)

# Columns of the processed table required for scoring, in addition to the network inputs.
_CONTEXT_COLUMNS = [*MATCH_KEY, "league", "season", "h_a", "pts", "season_points_adv"]


def with_probabilities(
    df: DataFrame, output_columns: Sequence[str] = PROBABILITY_COLUMNS
) -> DataFrame:
    """Add class probabilities and the most likely label, ``predicted``, from ``logits``."""
    probabilities = dict(
        zip(output_columns, softmax("logits", NUM_CLASSES), strict=True)
    )
    return df.withColumns(probabilities | {"predicted": arg_max("logits")})


def with_logits(
    df: DataFrame,
    network: Network,
    output_column: str = "logits",
    inputs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add an array column with the loss, draw and win logits."""
    if len(network.layers[-1]) != NUM_CLASSES:
        raise ValueError(
            f"an outcome model has {NUM_CLASSES} outputs, not {len(network.layers[-1])}"
        )
    return with_network_outputs(df, network, output_column, inputs)


def quality(scored: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute accuracy, cross-entropy and majority-class baseline accuracy per group."""
    majority_count = greatest(
        *(count_if(col("label") == label) for label in range(NUM_CLASSES))
    )
    return (
        scored.filter("label IS NOT NULL")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("n_rows"),
            accuracy("predicted", "label").alias("accuracy"),
            cross_entropy("logits", "label", NUM_CLASSES).alias("cross_entropy"),
            (majority_count / count("*")).alias("majority_share"),
        )
    )


def score_matches(features: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Score each feature row that has an opponent, emitting one row per ``model`` in one pass."""
    df = features.filter("season_points_adv IS NOT NULL")
    logit_columns = [f"logits{i}" for i in range(len(networks))]
    for name, network in zip(logit_columns, networks.values()):
        df = with_logits(df, network, name, side_flags())
    logits_by_model = explode(
        map_from_arrays(lit(list(networks)), array(logit_columns))
    )
    label = outcome_label().alias("label")
    scored = df.select(
        *MATCH_KEY, "league", "season", label, logits_by_model.alias("model", "logits")
    )
    return with_probabilities(scored)


def _score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "model_weights")
    networks = {p.model: load_network(spark, path, p.model) for p in PRESETS.values()}
    inputs = [
        name
        for network in networks.values()
        for name in network.inputs
        if name in FEATURES_SCHEMA
    ]
    return score_matches(
        read_features(spark, data_dir, [*_CONTEXT_COLUMNS, *inputs]), networks
    )


def score_outcome_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict loss, draw and win probabilities for every played match with both saved networks."""
    scored = _score_with_saved_models(spark, data_dir)
    return scored.select(
        "model", *MATCH_KEY, *PROBABILITY_COLUMNS, "predicted", "label"
    )


def evaluate_outcome_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and cross-entropy of both saved networks per league and season."""
    return quality(
        _score_with_saved_models(spark, data_dir), ["model", "league", "season"]
    )


def outcome_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's confusion matrix, e.g. to see if it never predicts draws."""
    labelled = _score_with_saved_models(spark, data_dir).filter("label IS NOT NULL")
    counts = labelled.groupBy("model", "label", "predicted").agg(
        count("*").alias("n_rows")
    )
    # Each window partition has at most three rows.
    label_total = F.sum("n_rows").over(Window.partitionBy("model", "label"))
    return counts.withColumn("label_share", col("n_rows") / label_total)


def outcome_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compare each saved network's mean predicted probability with the observed frequency per bin."""
    labelled = _score_with_saved_models(spark, data_dir).filter("label IS NOT NULL")
    probabilities = labelled.select(
        "*", posexplode(array(*PROBABILITY_COLUMNS)).alias("outcome", "p")
    )
    bin_number = greatest(ceil(col("p") * bins), lit(1)).cast("int")
    return probabilities.groupBy("model", "outcome", bin_number.alias("bin")).agg(
        count("*").alias("n_rows"),
        avg("p").alias("mean_probability"),
        accuracy("outcome", "label").alias("observed_share"),
    )


def model_parameter_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved layer's shape and whether it is compatible with the previous layer."""
    weights = (
        read_table(spark, data_dir, "model_weights")
        .drop("input_name", "weight")
        .distinct()
    )
    layers = weights.groupBy("model", "layer").agg(
        (F.max("in_unit") + 1).alias("n_inputs"),
        (F.max("out_unit") + 1).alias("n_units"),
        count_if(col("in_unit") != BIAS_INDEX).alias("n_weights"),
        count_if(col("in_unit") == BIAS_INDEX).alias("n_biases"),
    )
    previous_layer = Window.partitionBy("model").orderBy("layer").rangeBetween(-1, -1)
    is_compatible = col("n_inputs") <= F.max("n_units").over(previous_layer)
    return layers.withColumn(
        "fits", (col("layer") == 1) | is_compatible.eqNullSafe(True)
    )
