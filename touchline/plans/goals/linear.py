"""Least-squares models of goals and expected goals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, zeroifnull

from touchline.functions.columns import ColumnOrName, column
from touchline.functions.scores import weighted_sum
from touchline.models.least_squares import (
    FixedEffectsFit,
    LinearFit,
    fit_linear,
    fit_linear_by_group,
    fit_fixed_effects,
)
from touchline.models.preprocessing import fit_scaling, fill_missing_level
from touchline.plans.goals.inputs import (
    GOAL_MEASURES,
    HOLDOUT_START,
    read_goal_rows,
    with_time_split,
)
from touchline.plans.results.cleaning import read_matches
from touchline.schemas import MATCH_KEY
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import save_parquet

PLAY_STYLE_MEASURES = (
    "deep",
    "deep_allowed",
    "ppda_att",
    "ppda_allowed_att",
    "ppda_allowed_def",
)
MIN_LEAGUE_ROWS = 30


def _linear_prediction(
    fit: LinearFit | FixedEffectsFit | None, feature_cols: Sequence[ColumnOrName]
) -> Column:
    if fit is None:
        return lit(None).cast("double")
    return weighted_sum(map(column, feature_cols), fit.coefficients, fit.intercept)


def fit_linear_goals(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Regress goals scored on the preprocessed training features, then predict for all matches."""
    matches = read_goal_rows(spark, data_dir, holdout_start).withColumn(
        "level", fill_missing_level("h_a")
    )
    train_df = matches.filter("is_train")
    feature_cols = list(fit_scaling(train_df, GOAL_MEASURES).inputs().values())
    fit = fit_fixed_effects(train_df, feature_cols, "level", "scored")
    prediction = _linear_prediction(fit, feature_cols)
    if fit is not None:
        matches = matches.join(fit.effects, "level", "left")
        prediction += zeroifnull("effect")
    return matches.select(
        *MATCH_KEY, "is_train", "scored", prediction.alias("predicted")
    )


def fit_expected_goals(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict expected goals for and against from passing and pressing, one model per target."""
    matches = with_time_split(read_matches(spark, data_dir), holdout_start)
    complete_rows = matches.dropna(subset=PLAY_STYLE_MEASURES)
    feature_cols = [*PLAY_STYLE_MEASURES, "is_home"]
    fits = fit_linear(complete_rows.filter("is_train"), feature_cols, ["npxg", "npxga"])
    prediction_cols = (
        _linear_prediction(fit, feature_cols).alias(f"predicted_{target}")
        for target, fit in fits.items()
    )
    return complete_rows.select(*MATCH_KEY, "is_train", *prediction_cols)


def league_goal_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rows: int = MIN_LEAGUE_ROWS,
) -> DataFrame:
    """Fit and save a linear goal model per league with enough rows, and return the fit metrics."""
    feature_cols = [*GOAL_MEASURES, "is_home"]
    fits = fit_linear_by_group(
        read_matches(spark, data_dir), ["league"], feature_cols, "scored"
    )
    coefficient_map = map_from_arrays(lit(feature_cols), "coefficients")
    models = fits.filter(col("n_rows") >= min_rows).withColumn(
        "coefficients", coefficient_map
    )
    saved_models = save_parquet(
        models, f"{resolve_output_folder(spark, output_dir)}/league_goal_models"
    )
    return saved_models.select("league", "n_rows", "mse", "r2")
