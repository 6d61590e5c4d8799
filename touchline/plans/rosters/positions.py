"""Player position mapping, aggregation and encoding, and substitution chain resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull

from touchline.functions.match_terms import base_position
from touchline.functions.numbers import total
from touchline.operators.chains import resolve_chain_ends
from touchline.operators.encoding import build_indicator_table, with_indicator_indexes
from touchline.operators.frames import nullify_non_finite
from touchline.operators.skew import apply_per_group
from touchline.plans.rosters.matches import with_match_date
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import read_table, save_parquet

PERFORMANCE_MEASURES = ("minutes", "goals", "assists", "xg", "xa")


def with_macro_position(df: DataFrame, position_codes: DataFrame) -> DataFrame:
    """Add ``base_position`` and ``macro_position``. Unknown positions use the ``Default`` row."""
    lookup = position_codes.withColumnRenamed("abbreviation", "base_position")
    default_group = (
        lookup.filter("base_position = 'Default'").select("macro_position").scalar()
    )
    joined = df.withColumn("base_position", base_position()).join(
        lookup, "base_position", "left"
    )
    return joined.withColumn(
        "macro_position", coalesce("macro_position", default_group)
    )


def map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each appearance to its position group."""
    positions = (
        read_table(spark, data_dir, "rosters")
        .select("roster_id", "position")
        .distinct()
    )
    mapped = with_macro_position(
        positions, read_table(spark, data_dir, "position_codes")
    )
    return mapped.select("roster_id", "position", "base_position", "macro_position")


def position_group_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate playing time and attacking output by team, season and position group."""
    rosters = read_table(spark, data_dir, "rosters")
    position_codes = read_table(spark, data_dir, "position_codes")

    def aggregate_measures(df: DataFrame, hot: bool) -> DataFrame:
        mapped = with_macro_position(df.distinct(), position_codes)
        return mapped.groupBy("team_id", "season", "macro_position").agg(
            count("*").alias("appearances"),
            *(total(c).alias(c) for c in PERFORMANCE_MEASURES),
        )

    columns = ["roster_id", "match_id", "team_id", "position", *PERFORMANCE_MEASURES]
    appearances = nullify_non_finite(
        rosters.filter("team_id IS NOT NULL").select(columns)
    )
    with_season = with_match_date(appearances, rosters).drop("match_id", "match_date")
    return apply_per_group(
        with_season, ["team_id"], aggregate_measures, sized_by=appearances
    )


def one_hot_roster_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each appearance's side and position, and save the ordered indicator names."""
    columns = ["h_a", "position"]
    rosters = read_table(spark, data_dir, "rosters").select("roster_id", *columns)
    path = f"{resolve_output_folder(spark, output_dir)}/roster_indicators"
    indicators = save_parquet(build_indicator_table(rosters, columns), path)
    encoded = with_indicator_indexes(rosters.distinct(), indicators, columns)
    width = indicators.agg(count("*").cast("int")).scalar()
    return encoded.select(
        "roster_id", "h_a_index", "position_index", width.alias("width")
    )


def substitution_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each appearance's substitution chain to its final roster ID, flagging cycles."""
    edges = read_table(spark, data_dir, "rosters").select(
        "match_id", "roster_id", "roster_in"
    )
    return resolve_chain_ends(edges.toDF("scope", "node", "target")).select(
        col("node").alias("roster_id"),
        col("scope").alias("match_id"),
        col("last").alias("final_roster_id"),
        col("hops").cast("int"),
        isnull("last").alias("is_loop"),
    )
