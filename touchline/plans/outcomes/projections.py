"""Projected standings for unfinished seasons: current points plus forecast expected points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, isnull, struct

from touchline.functions.dates import season_start_year
from touchline.functions.numbers import total
from touchline.models.network import Network
from touchline.models.weights import load_network
from touchline.operators.frames import union_by_name
from touchline.operators.running import RunningSum, with_running_aggregates
from touchline.operators.skew import join_lookup
from touchline.plans.outcomes.forecasts import (
    forecast_fixtures,
    get_latest_announcements,
)
from touchline.plans.outcomes.presets import RECENT_FORM
from touchline.plans.refresh.stores import open_store
from touchline.plans.refresh.team_matches import append_new_matches
from touchline.plans.results.cleaning import deduplicate_loads, clean_loads
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import read_table, table_path

POINTS_PER_WIN = 3

# Teams are tied if their projected points are equal when rounded to this many decimals.
TIE_DECIMALS = 6

_LEAGUE_SEASON_KEY = ["league", "season"]


def remaining_fixtures(announcements: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the latest announcements with no nulls and a kickoff after both teams' last results."""
    last_results = loads.groupBy("team_id").agg(F.max("kickoff"))
    remaining = get_latest_announcements(announcements).dropna()
    for team_column in ("home_team_id", "away_team_id"):
        joined = join_lookup(
            remaining,
            last_results.toDF(team_column, "last_result"),
            [team_column],
            "left",
        )
        remaining = joined.filter("last_result IS NULL OR last_result < kickoff").drop(
            "last_result"
        )
    return remaining


def compute_projected_standings(
    announcements: DataFrame, loads: DataFrame, network: Network
) -> DataFrame:
    """Compute projected standings for every league season that has a remaining fixture."""
    remaining = materialize(
        remaining_fixtures(announcements, loads), "remaining-fixtures"
    )

    def build_team_points(team_column: str, p_win_column: str) -> Column:
        expected_points = POINTS_PER_WIN * col(p_win_column) + col("p_draw")
        return struct(
            col(team_column).alias("team_id"), expected_points.alias("expected")
        )

    leagues = remaining.select("match_id", "league")
    forecasts = forecast_fixtures(remaining, loads, network).join(leagues, "match_id")
    team_points = inline(
        array(
            build_team_points("home_team_id", "p_home_win"),
            build_team_points("away_team_id", "p_away_win"),
        )
    )
    upcoming = forecasts.select(
        "league", season_start_year("kickoff").alias("season"), team_points
    )
    unfinished_seasons = remaining.select(
        "league", season_start_year("kickoff").alias("season")
    ).distinct()
    played = join_lookup(
        deduplicate_loads(loads), unfinished_seasons, _LEAGUE_SEASON_KEY, "left_semi"
    )
    totals = (
        union_by_name(played, upcoming)
        .groupBy(*_LEAGUE_SEASON_KEY, "team_id")
        .agg(
            count("row_id").alias("played"),
            total("pts").alias("points"),
            count_if(isnull("row_id")).alias("remaining"),
            (total("pts") + total("expected")).alias("projected_points"),
        )
    )

    projections = materialize(totals, "projections")
    with_sort_key = projections.withColumn(
        "level", -F.round("projected_points", TIE_DECIMALS)
    )
    tie_counts = with_sort_key.groupBy(*_LEAGUE_SEASON_KEY, "level").count()
    ranks = with_running_aggregates(
        tie_counts, _LEAGUE_SEASON_KEY, ["level"], {"better": RunningSum("count")}
    )
    rank = (col("better") + 1).cast("int").alias("place")
    return join_lookup(with_sort_key, ranks, [*_LEAGUE_SEASON_KEY, "level"]).select(
        *projections.columns, rank
    )


def project_final_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = RECENT_FORM.model,
) -> DataFrame:
    """Update results, forecast remaining fixtures and project standings for unfinished seasons."""
    store = open_store(
        spark, resolve_output_folder(spark, output_dir), "team_matches", data_dir
    )
    append_new_matches(store, read_table(spark, data_dir, "league_pages"))
    network = load_network(spark, table_path(data_dir, "model_weights"), model)
    fixtures = read_table(spark, data_dir, "fixtures")
    return compute_projected_standings(fixtures, clean_loads(store.read()), network)
