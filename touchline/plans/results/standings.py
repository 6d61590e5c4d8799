"""League standings, and how well expected goals predict match results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by

from touchline.functions.match_terms import result_from_margin
from touchline.functions.numbers import total
from touchline.operators.skew import join_lookup, materialize_if_large
from touchline.plans.results.cleaning import read_matches


def compute_standings(matches: DataFrame) -> DataFrame:
    """Compute each team's season totals and rank. Teams tied on points share a rank."""
    totals = matches.groupBy("league", "season", "team_id").agg(
        max_by("team", "kickoff").alias("team"),
        count("*").alias("played"),
        total("pts").alias("points"),
        *(total(name).alias(name) for name in ("scored", "missed", "xpts")),
    )
    teams = materialize_if_large(totals, "season-totals")

    # Rank over distinct point totals, which keeps the window small however large the league is.
    points_key = ["league", "season", "points"]
    rank_window = Window.partitionBy("league", "season").orderBy(desc("points"))
    teams_ahead = F.sum("count").over(rank_window) - col("count")
    ranks = (
        teams.groupBy(*points_key)
        .count()
        .withColumn("place", teams_ahead.cast("int") + 1)
    )
    return join_lookup(teams, ranks, points_key).select(*teams.columns, "place")


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings per league and season, with actual and expected points."""
    return compute_standings(read_matches(spark, data_dir))


def xg_margin_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confusion matrix of xG-implied and actual results per league and season."""
    results = read_matches(spark, data_dir).select(
        "league",
        "season",
        result_from_margin("xg", "xga").alias("expected_result"),
        result_from_margin("scored", "missed").alias("actual_result"),
    )
    counts = results.dropna().groupBy(results.columns).agg(count("*").alias("n_rows"))
    # Each window partition has at most nine rows.
    season_total = F.sum("n_rows").over(Window.partitionBy("league", "season"))
    return counts.withColumn("share", col("n_rows") / season_total)
