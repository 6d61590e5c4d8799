"""The ``processed`` feature table: one row per team and match, with team and opponent history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from touchline.functions.dates import SEASON_START_MONTH, in_seasons, season_start_year
from touchline.plans.features.history import (
    FORM_FEATURES,
    FORM_LENGTH,
    HISTORY_FEATURES,
    TOTAL_FEATURES,
    build_legacy_history,
    build_season_history,
)
from touchline.plans.features.linking import (
    read_match_sides,
    with_match_id,
    with_opponent,
)
from touchline.plans.results.cleaning import clean_loads, read_loads
from touchline.plans.rosters.matches import get_match_sides
from touchline.schemas import CALENDAR_SCHEMA, TEAM_ROW_SCHEMA
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import read_table, save_parquet

# Season means that describe how a team presses and passes.
STYLE_FEATURES = [
    "avg_ppda_att",
    "avg_ppda_def",
    "avg_ppda_allowed_att",
    "avg_ppda_allowed_def",
    "avg_deep",
    "avg_deep_allowed",
]

# Map each opponent column (suffix "_adv", for adversary) to its source feature.
OPPONENT_FEATURE_SOURCES = {
    f"{name}_adv": name for name in [*TOTAL_FEATURES, *STYLE_FEATURES, *FORM_FEATURES]
}

FEATURES_SCHEMA = {
    **TEAM_ROW_SCHEMA,
    **CALENDAR_SCHEMA,
    "match_id": "bigint",
    **dict.fromkeys([*HISTORY_FEATURES, *OPPONENT_FEATURE_SOURCES], "double"),
}


def match_features(
    team_matches: DataFrame,
    rosters: DataFrame,
    columns: Collection[str] = FEATURES_SCHEMA,
    form_length: int = FORM_LENGTH,
    start_month: int = SEASON_START_MONTH,
    seasons: Collection[int] | None = None,
) -> DataFrame:
    """Build the feature table, or a subset of its columns. No match leaks into its own features.

    Features never cross season boundaries, so the inputs can be filtered to ``seasons`` up front.
    """
    sides = get_match_sides(rosters)
    if seasons is not None:
        team_matches = team_matches.filter(in_seasons("kickoff", seasons, start_month))
        sides = sides.filter(
            season_start_year("match_date", start_month).isin(list(seasons))
        )
    opponent_sources = {
        name: source_col
        for name, source_col in OPPONENT_FEATURE_SOURCES.items()
        if name in columns
    }
    features = [
        name
        for name in HISTORY_FEATURES
        if name in {*columns, *opponent_sources.values()}
    ]
    loads = clean_loads(team_matches, start_month)
    history_df = build_season_history(loads, features, form_length=form_length)
    linked_df = with_match_id(history_df, sides, start_month)
    return with_opponent(linked_df, opponent_sources).select(*dict.fromkeys(columns))


def read_features(
    spark: SparkSession,
    data_dir: str,
    columns: Collection[str] = FEATURES_SCHEMA,
    seasons: Collection[int] | None = None,
) -> DataFrame:
    """Build the feature table from the source tables in ``data_dir``."""
    tables = (read_table(spark, data_dir, name) for name in ("team_matches", "rosters"))
    return match_features(*tables, columns, seasons=seasons)


def processed_path(folder: str) -> str:
    return f"{folder}/processed"


def build_match_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    form_length: int = FORM_LENGTH,
    start_month: int = SEASON_START_MONTH,
) -> DataFrame:
    """Save the feature table: both teams' season history and form before every match."""
    tables = (read_table(spark, data_dir, name) for name in ("team_matches", "rosters"))
    features_df = match_features(
        *tables, form_length=form_length, start_month=start_month
    )
    return save_parquet(
        features_df, processed_path(resolve_output_folder(spark, output_dir))
    )


def build_match_features_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the legacy feature table for parity checks. It has target leakage: never train on it.

    Its history includes the match itself, and its opponent columns repeat the team's own values.
    """
    linked_df = with_match_id(
        build_legacy_history(read_loads(spark, data_dir)),
        read_match_sides(spark, data_dir),
    )
    has_match_id = isnotnull("match_id")
    opponent_columns = {
        name: when(has_match_id, col(source_col))
        for name, source_col in OPPONENT_FEATURE_SOURCES.items()
    }
    features_df = linked_df.withColumns(opponent_columns).select(*FEATURES_SCHEMA)
    return save_parquet(
        features_df, f"{resolve_output_folder(spark, output_dir)}/processed_legacy"
    )
