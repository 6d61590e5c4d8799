"""Match-level tables with home and away team features pivoted into one row per match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from touchline.operators.skew import join_lookup
from touchline.plans.features.history import (
    RECENT_MATCH_COUNT,
    build_season_history,
    with_recent_points,
)
from touchline.plans.features.linking import read_match_sides, with_match_id
from touchline.plans.features.table import STYLE_FEATURES
from touchline.plans.results.cleaning import read_loads
from touchline.plans.rosters.players import compute_max_player_totals
from touchline.sources.tables import read_table


def _pivot_home_away(linked_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot team rows into ``home`` and ``away`` structs.

    Keeps only matches with exactly one home row and one away row, from different teams.
    """
    side = struct("team_id", "league", "season", "kickoff", *columns)
    matches = (
        linked_df.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(
            F.count("*").alias("sides"),
            F.max(when(col("h_a") == "h", side)).alias("home"),
            F.max(when(col("h_a") == "a", side)).alias("away"),
        )
    )
    return matches.filter("sides = 2 AND home.team_id != away.team_id")


def _match_identity_columns() -> list[Column]:
    return [
        *map(col, ["match_id", "home.league", "home.season", "home.kickoff"]),
        col("home.team_id").alias("home_team_id"),
        col("away.team_id").alias("away_team_id"),
    ]


def _side_suffixed_columns(columns: Sequence[str]) -> list[Column]:
    return [
        col(f"{side}.{name}").alias(f"{name}_{side[0]}")
        for side in ("home", "away")
        for name in columns
    ]


def home_away_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its score and both teams' pre-match season totals and style features."""
    features = ["scored_goals_season", "missed_goals_season", *STYLE_FEATURES]
    history_df = build_season_history(
        read_loads(spark, data_dir), ["season_points", *features]
    )
    linked_df = with_match_id(history_df, read_match_sides(spark, data_dir))
    return _pivot_home_away(
        linked_df, ["scored", "missed", "season_points", *features]
    ).select(
        *_match_identity_columns(),
        col("home.scored").alias("home_goals"),
        col("home.missed").alias("away_goals"),
        col("home.season_points").alias("home_points"),
        col("away.season_points").alias("away_points"),
        *_side_suffixed_columns(features),
    )


def match_previews(
    spark: SparkSession, data_dir: str, count: int = RECENT_MATCH_COUNT
) -> DataFrame:
    """Return each match with both teams' recent points and highest player goal and assist totals."""
    features = ["n_points", "top_goals", "top_assists"]
    recent_df = with_recent_points(read_loads(spark, data_dir), count)
    linked_df = with_match_id(recent_df, read_match_sides(spark, data_dir))
    max_totals_df = compute_max_player_totals(
        read_table(spark, data_dir, "rosters")
    ).drop("match_date", "season")
    sides = join_lookup(linked_df, max_totals_df, ["match_id", "team_id"])
    return _pivot_home_away(sides, features).select(
        *_match_identity_columns(), *_side_suffixed_columns(features)
    )
