"""Data profiling for the feature table, the goal-model measures and the rosters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from touchline.functions.dates import parse_match_date, season_start_year
from touchline.operators import profiling
from touchline.operators.skew import aggregate_partial_sketches
from touchline.plans.features.table import read_features
from touchline.plans.goals.inputs import GOAL_MEASURES
from touchline.plans.results.cleaning import read_matches
from touchline.sources.tables import read_table

PERCENTILES = (1, 25, 50, 75, 99)
SUSPICIOUS_SHARE = 0.01

# Theta sketches with 2**14 entries are exact up to that cardinality, with 0.8% error above it.
_SKETCH_BITS = 14


def feature_missing_profile(
    spark: SparkSession, data_dir: str, season: int = 2021
) -> DataFrame:
    """Compute the percentage of missing values per feature column for one season, highest first."""
    return profiling.profile_missing_values(
        read_features(spark, data_dir, seasons=[season])
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the missing values, mean and range of each goal-model measure per league."""
    return profiling.summarize(read_matches(spark, data_dir), ["league"], GOAL_MEASURES)


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Build an equal-width histogram of each goal-model measure to show outliers."""
    return profiling.histogram(read_matches(spark, data_dir), GOAL_MEASURES, bins)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles per goal-model measure and season to show drift."""
    matches = read_matches(spark, data_dir)
    return profiling.approx_quantiles(matches, ["season"], GOAL_MEASURES, PERCENTILES)


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players, teams and matches in each season's rosters."""
    rosters = read_table(spark, data_dir, "rosters").withColumn(
        "day", parse_match_date("date_text")
    )
    id_columns = {"players": "player_id", "teams": "team_id", "matches": "match_id"}
    sketches = {
        name: theta_sketch_agg(column, _SKETCH_BITS)
        for name, column in id_columns.items()
    }
    partial_sketches = aggregate_partial_sketches(
        rosters.withColumn("season", season_start_year("day")),
        ["season"],
        sketches | {"n": count("day")},
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in id_columns
    )
    seasons = partial_sketches.groupBy("season").agg(
        F.sum("n").alias("n_rows"), *estimates
    )
    # Filter out undated rows after aggregating to avoid parsing each date twice.
    return seasons.filter("n_rows > 0")


def approx_frequent_players(
    spark: SparkSession, data_dir: str, min_share: float = SUSPICIOUS_SHARE
) -> DataFrame:
    """Find implausibly frequent roster player ids, such as placeholders for unlisted players."""
    return profiling.find_frequent_values(
        read_table(spark, data_dir, "rosters"), "player_id", min_share
    )
