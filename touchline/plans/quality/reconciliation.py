"""Cross-table reconciliation checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from touchline.functions.numbers import total
from touchline.functions.scores import correlation, share
from touchline.operators.frames import union_by_name
from touchline.operators.running import RollingSum, RunningSum
from touchline.operators.skew import join_lookup, apply_per_group, with_group_aggregates
from touchline.plans.features.history import FORM_LENGTH, build_legacy_history
from touchline.plans.features.linking import read_linked_matches, read_paired_matches
from touchline.plans.results.cleaning import read_loads
from touchline.schemas import MATCH_KEY
from touchline.sources.tables import read_table

_MATCH_TEAM_KEY = ["match_id", "team_id"]


def _roster_id_when(condition: Column) -> Column:
    """Null ``roster_id`` unless ``condition`` holds, so ``distinct`` has fewer rows to shuffle."""
    return when(condition, col("roster_id")).alias("roster_id")


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team rows excluded from training for a missing opponent, per league and season."""
    return (
        read_paired_matches(spark, data_dir)
        .groupBy("league", "season")
        .agg(
            count("*").alias("team_rows"),
            count("match_id").alias("linked_rows"),
            count("opponent_id").alias("paired_rows"),
            share(isnull("opponent_id")).alias("lost_share"),
        )
    )


def compute_roster_scores(rosters: DataFrame) -> DataFrame:
    """Return goals summed from player rows and the recorded match score, per match and team."""

    def aggregate_scores(df: DataFrame, is_skewed: bool) -> DataFrame:
        team_scores = df.groupBy(*_MATCH_TEAM_KEY).agg(
            total("goals").alias("goals"),
            total(when(isnotnull("team_id"), col("own_goals"))).alias("own_goals"),
            F.max("home_score").alias("home"),
            F.max("away_score").alias("away"),
        )
        match_aggs = {
            "all_own_goals": F.sum("own_goals"),
            "home_score": F.max("home"),
            "away_score": F.max("away"),
        }
        return with_group_aggregates(team_scores, ["match_id"], match_aggs, is_skewed)

    scorer_roster_id = _roster_id_when((col("goals") != 0) | (col("own_goals") != 0))
    goal_rows = rosters.select(
        *_MATCH_TEAM_KEY,
        scorer_roster_id,
        "goals",
        "own_goals",
        "home_score",
        "away_score"
    )
    team_scores = apply_per_group(
        goal_rows.distinct(), ["match_id"], aggregate_scores, sized_by=rosters
    )
    player_goals = col("goals") + col("all_own_goals") - col("own_goals")
    return team_scores.select(
        *_MATCH_TEAM_KEY, player_goals.alias("player_goals"), "home_score", "away_score"
    )


def reconcile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team rows whose goals differ from their players' goals or from the roster's score."""
    matches = read_linked_matches(spark, data_dir).filter("scored IS NOT NULL")
    joined = join_lookup(
        matches,
        compute_roster_scores(read_table(spark, data_dir, "rosters")),
        _MATCH_TEAM_KEY,
    )
    side = col("h_a")
    header_goals = when(side == "h", col("home_score")).when(
        side == "a", col("away_score")
    )
    return joined.select(
        *MATCH_KEY,
        "match_id",
        "scored",
        "player_goals",
        header_goals.alias("header_goals")
    ).filter("scored != player_goals OR scored != header_goals")


def reconcile_player_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's season goals between snapshots and rosters, adding a ``verdict``."""
    player_key = ["league", "season", "player_id"]
    goals = zeroifnull("goals")
    snapshots = read_table(spark, data_dir, "player_seasons").distinct()
    linked = read_linked_matches(spark, data_dir).filter("match_id IS NOT NULL")
    competitions = linked.select(*_MATCH_TEAM_KEY, "league", "season").distinct()
    appearances = join_lookup(
        read_table(spark, data_dir, "rosters"), competitions, _MATCH_TEAM_KEY
    )
    combined = union_by_name(
        snapshots.select(*player_key, goals.alias("snapshot_goals")),
        appearances.select(
            *player_key, _roster_id_when(goals != 0), goals.alias("roster_goals")
        ).distinct(),
    )

    snapshot_total = F.sum("snapshot_goals")
    roster_total = F.sum("roster_goals")
    verdict = (
        when(roster_total.isNull(), "snapshot_only")
        .when(snapshot_total.isNull(), "roster_only")
        .when(snapshot_total == roster_total, "equal")
        .otherwise("different")
    )
    return (
        combined.filter("player_id IS NOT NULL")
        .groupBy(*player_key)
        .agg(
            snapshot_total.alias("snapshot_goals"),
            roster_total.alias("roster_goals"),
            verdict.alias("verdict"),
        )
    )


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy features with pre-match features to measure target leakage per season."""
    prematch_aggs = {
        "prematch_points": RunningSum("pts"),
        "prematch_recent": RollingSum("pts", FORM_LENGTH),
    }
    history = build_legacy_history(
        read_loads(spark, data_dir), ["season_points", "avgn_points"], prematch_aggs
    )
    prematch_form = when(isnotnull("avgn_points"), col("prematch_recent") / FORM_LENGTH)
    return history.groupBy("season").agg(
        count("*").alias("n_rows"),
        count_if(isnull("season_points")).alias("legacy_null"),
        count_if(col("season_points") != col("prematch_points")).alias(
            "legacy_different"
        ),
        correlation("pts", "avgn_points").alias("corr_legacy"),
        correlation("pts", prematch_form).alias("corr_prematch"),
    )
