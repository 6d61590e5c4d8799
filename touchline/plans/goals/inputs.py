"""Input features for the goal models, from the team's or the opponent's perspective."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, unwrap_udt

from touchline.functions.dates import timestamp_ntz_lit
from touchline.functions.match_terms import opposite_side
from touchline.models.preprocessing import Preprocessor, fit_preprocessor
from touchline.operators.skew import join_lookup, materialize_if_large
from touchline.plans.results.cleaning import read_matches
from touchline.schemas import MATCH_KEY
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import save_parquet

GOAL_MEASURES = ("deep", "ppda_att", "ppda_def", "npxg")

# Inclusive start of the holdout period for all time-based splits.
HOLDOUT_START = datetime(2021, 8, 1)

# Maps each team column to the corresponding opponent column.
OPPONENT_COLUMN_MAP = {
    "deep": "deep_allowed",
    "ppda_att": "ppda_allowed_att",
    "ppda_def": "ppda_allowed_def",
    "npxg": "npxga",
    "scored": "missed",
}


def swap_sides(df: DataFrame) -> DataFrame:
    """Swap the side, goals and goal measures with the opponent's. Swapping twice is a no-op."""
    swapped_cols = {"h_a": opposite_side()}
    for team_col, opponent_col in OPPONENT_COLUMN_MAP.items():
        swapped_cols |= {team_col: col(opponent_col), opponent_col: col(team_col)}
    return df.withColumns(swapped_cols)


def with_time_split(
    matches: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Add ``is_train``, which is true for matches played before the holdout period."""
    return matches.withColumn(
        "is_train", col("kickoff") < timestamp_ntz_lit(holdout_start)
    )


def read_goal_rows(
    spark: SparkSession, data_dir: str, holdout_start: datetime
) -> DataFrame:
    """Read each match's side, goal measures and goals scored, and add ``is_train``."""
    matches = read_matches(spark, data_dir).select(
        *MATCH_KEY, "h_a", *GOAL_MEASURES, "scored"
    )
    return with_time_split(materialize_if_large(matches, "goal-rows"), holdout_start)


def fit_goal_preprocessor(train_df: DataFrame) -> Preprocessor:
    return fit_preprocessor(train_df, GOAL_MEASURES, ["h_a"])


def swap_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opponent's features and target per row, so one goal model can score both teams."""
    return swap_sides(read_matches(spark, data_dir)).select(
        *MATCH_KEY, "h_a", *OPPONENT_COLUMN_MAP
    )


def prepare_goal_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Fit imputation, scaling and side encoding on training rows, then save and apply them."""
    matches = read_goal_rows(spark, data_dir, holdout_start)
    preprocessor = fit_goal_preprocessor(matches.filter("is_train"))
    preprocessor.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/goal_preprocessor"
    )
    return preprocessor.apply(matches).select(
        *MATCH_KEY,
        "is_train",
        *(
            preprocessor.scaling.scaled(measure).alias(measure)
            for measure in GOAL_MEASURES
        ),
        *preprocessor.index_names,
        lit(preprocessor.levels.count()).alias("h_a_levels"),
    )


def build_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numeric: Sequence[str] = GOAL_MEASURES,
    categorical: Sequence[str] = ("h_a", "league", "team"),
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Encode each match as a vector of scaled numeric and one-hot categorical features.

    Fits the preprocessor on training rows and saves it, then saves the vectors as
    ``design_matrix``. Returns one row per vector entry with its index and name, omitting
    indicators that are 0.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    required_cols = dict.fromkeys([*MATCH_KEY, *numeric, *categorical])
    input_df = read_matches(spark, data_dir).select(*required_cols)
    matches = with_time_split(
        materialize_if_large(input_df, "design-rows"), holdout_start
    )
    preprocessor = fit_preprocessor(matches.filter("is_train"), numeric, categorical)
    preprocessor.save(spark, f"{output_folder}/design_preprocessor")

    id_cols = [*MATCH_KEY, "is_train"]
    vectors = preprocessor.with_vector(matches).select(*id_cols, "features")
    sparse_vector = unwrap_udt("features")
    entry = inline(arrays_zip(sparse_vector["indices"], sparse_vector["values"]))
    entries = save_parquet(vectors, f"{output_folder}/design_matrix").select(
        *id_cols, entry.alias("input_index", "input_value")
    )
    return join_lookup(entries, preprocessor.input_table(), ["input_index"]).select(
        *id_cols,
        "input_index",
        "input_name",
        "input_value",
        lit(preprocessor.width).alias("width"),
    )
