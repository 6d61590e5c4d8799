"""Match teams and dates derived from the rosters.

A match's date is the earliest parseable date on any of its rows. Rows with the same ``roster_id``
are duplicates and are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from touchline.functions.dates import parse_match_date, season_start_year
from touchline.operators.frames import get_last_rows, latest, nullify_non_finite
from touchline.operators.skew import join_lookup, apply_per_group, with_group_aggregates
from touchline.schemas import ROSTERS_SCHEMA
from touchline.sources.tables import read_table

# Roster columns recording that a team played a match on a given date.
OBSERVATION_COLUMNS = ["match_id", "team_id", "date_text"]
MATCH_SIDE_SCHEMA = {"match_id": "bigint", "team_id": "bigint", "match_date": "date"}


def sightings(rosters: DataFrame) -> DataFrame:
    """Return the observed ``match_date`` values per match and team; they may differ or be null."""
    # A team's player rows repeat these values, so deduplicate before shuffling or parsing dates.
    observations = rosters.select(*OBSERVATION_COLUMNS).distinct()
    return observations.select(
        "match_id", "team_id", parse_match_date("date_text").alias("match_date")
    )


def with_earliest_date(
    observations: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add ``earliest``, the minimum date per match, to rows returned by ``sightings``."""

    def add_earliest_date(df: DataFrame, is_skewed: bool) -> DataFrame:
        return with_group_aggregates(
            df, ["match_id"], {"earliest": F.min("match_date")}, is_skewed
        )

    return apply_per_group(observations, ["match_id"], add_earliest_date, sized_by)


def get_match_sides(rosters: DataFrame) -> DataFrame:
    """Return one row per match and team, with its ``match_date``. Team and date may be null."""
    dated = with_earliest_date(sightings(rosters), sized_by=rosters)
    return (
        dated.select("match_id", "team_id", "earliest")
        .distinct()
        .toDF(*MATCH_SIDE_SCHEMA)
    )


def with_match_date(df: DataFrame, rosters: DataFrame) -> DataFrame:
    """Add ``match_date`` and ``season`` from the rosters, dropping rows whose match has no date."""
    date_strings = rosters.select("match_id", "date_text").distinct()
    parsed_dates = date_strings.withColumn("day", parse_match_date("date_text"))
    # With a plain min, Spark would optimize away the distinct and parse the date on every row.
    match_dates = parsed_dates.groupBy("match_id").agg(
        min_by("day", "day").alias("match_date")
    )
    dated = join_lookup(df, match_dates.filter("match_date IS NOT NULL"), ["match_id"])
    return dated.withColumn("season", season_start_year("match_date"))


def match_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team in the rosters, with the match date and team count."""

    def aggregate_participants(df: DataFrame, is_skewed: bool) -> DataFrame:
        sides = (
            df.distinct()
            .groupBy(*OBSERVATION_COLUMNS)
            .count()
            .groupBy("match_id", "team_id")
            .agg(
                F.sum("count").alias("n_rows"),
                F.min(parse_match_date("date_text")).alias("day"),
            )
        )
        match_aggs = {"match_date": F.min("day"), "n_teams": F.count("team_id")}
        return with_group_aggregates(sides, ["match_id"], match_aggs, is_skewed)

    rosters = read_table(spark, data_dir, "rosters").select(
        "roster_id", *OBSERVATION_COLUMNS
    )
    teams = apply_per_group(rosters, ["match_id"], aggregate_participants).filter(
        "team_id IS NOT NULL"
    )
    return teams.select(*MATCH_SIDE_SCHEMA, "n_rows", "n_teams")


def last_roster_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the last ``count`` roster rows by match and roster id, to show load progress."""
    rosters = read_table(spark, data_dir, "rosters")
    # Every match has at least one row, so the last N rows are within the last N matches.
    last_matches = get_last_rows(
        rosters.select("match_id").distinct(), ["match_id"], count
    ).collect()
    candidates = rosters.filter(
        col("match_id").isin([row.match_id for row in last_matches])
    )
    deduplicated = latest(candidates, ["roster_id"], ["match_id"])
    return nullify_non_finite(
        get_last_rows(deduplicated, ["match_id", "roster_id"], count)
    ).select(*ROSTERS_SCHEMA)
