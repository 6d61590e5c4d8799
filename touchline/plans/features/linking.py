"""Link team rows, which have no match id, to their match and opponent using the rosters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from touchline.functions.dates import SEASON_START_MONTH, season_start_year
from touchline.operators.pairs import with_counterpart
from touchline.operators.running import (
    RunningMax,
    RollingSum,
    PrecedingRowCount,
    apply_running_aggregates,
)
from touchline.operators.skew import join_lookup, apply_per_group
from touchline.plans.features.history import RECENT_MATCH_COUNT, TEAM_SEASON_KEY
from touchline.plans.results.cleaning import read_matches
from touchline.plans.rosters.matches import get_match_sides
from touchline.schemas import MATCH_KEY
from touchline.sources.tables import read_table


def with_match_id(
    matches: DataFrame, sides: DataFrame, start_month: int = SEASON_START_MONTH
) -> DataFrame:
    """Add the number of ``sides`` rows with the same team and date, and their highest ``match_id``.

    Rows with no ``candidates`` are kept with a null ``match_id``. The join never duplicates rows.

    Each team's match dates for a season (at most 366) are collected into one map. The join key is
    then team and season, by which the history features already partition the much wider team rows.
    """
    match_dates_df = (
        sides.dropna()
        .groupBy("team_id", "match_date")
        .agg(
            struct(
                F.max("match_id").alias("id"), F.count("*").alias("candidates")
            ).alias("match")
        )
    )
    calendars_df = match_dates_df.groupBy(
        "team_id", season_start_year("match_date", start_month).alias("season")
    ).agg(
        map_from_entries(collect_list(struct("match_date", "match"))).alias("calendar")
    )
    match = try_element_at("calendar", "match_date")
    match_columns = {
        "match_id": match["id"],
        "candidates": zeroifnull(match["candidates"]),
    }
    return (
        join_lookup(matches, calendars_df, TEAM_SEASON_KEY, "left")
        .withColumns(match_columns)
        .drop("calendar")
    )


def with_opponent(linked_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns from the opponent's row, which exists if exactly two teams' rows share a match."""
    return with_counterpart(linked_df, MATCH_KEY, "match_id", "team_id", columns)


def read_match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rosters in ``data_dir`` and apply ``get_match_sides``."""
    return get_match_sides(read_table(spark, data_dir, "rosters"))


def read_linked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated matches in ``data_dir`` with their ``match_id``."""
    return with_match_id(
        read_matches(spark, data_dir), read_match_sides(spark, data_dir)
    )


def read_paired_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated matches in ``data_dir`` with their ``match_id`` and ``opponent_id``."""
    return with_opponent(
        read_linked_matches(spark, data_dir), {"opponent_id": "team_id"}
    )


def attach_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match id and opponent for every team row."""
    paired_df = read_paired_matches(spark, data_dir)
    return paired_df.select(*MATCH_KEY, "match_id", "candidates", "opponent_id")


def head_to_head_points(
    spark: SparkSession, data_dir: str, count: int = RECENT_MATCH_COUNT
) -> DataFrame:
    """Return each team's points from its previous ``count`` meetings with the same opponent."""
    aggregates = {
        "n_meetings": PrecedingRowCount(),
        "n_points": RollingSum("pts", count),
        "last_meeting": RunningMax("kickoff"),
    }
    meetings_df = apply_per_group(
        read_paired_matches(spark, data_dir).filter("opponent_id IS NOT NULL"),
        ["team_id"],
        lambda df, hot: apply_running_aggregates(
            df, ["team_id", "opponent_id"], ["kickoff"], aggregates, hot
        ),
        sized_by=read_table(spark, data_dir, "team_matches"),
    )
    capped_df = meetings_df.withColumn(
        "n_meetings", least("n_meetings", lit(count)).cast("int")
    )
    return capped_df.select(*MATCH_KEY, "opponent_id", *aggregates)
