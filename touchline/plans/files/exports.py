"""CSV exports for tools that do not read Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.running import with_row_index
from touchline.operators.skew import (
    repartition_for_write,
    is_small,
    repartition_by_block,
)
from touchline.plans.features.table import FEATURES_SCHEMA, read_features
from touchline.plans.results.cleaning import read_matches
from touchline.schemas import CHRONOLOGICAL_ORDER, MATCH_KEY, TEAM_ROW_SCHEMA
from touchline.sources.processed_file import get_legacy_names, read_processed_file
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import read_table, save_csv, write_csv


def save_csv_per_group(
    df: DataFrame, path: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Overwrite ``path`` with one sorted CSV file per group, then read it back.

    A file has a single writer, so each group goes through one task, which spills to disk if needed.
    """
    partition_args = (
        [df.sparkSession.sparkContext.defaultParallelism] if is_small(df) else []
    )
    sorted_df = df.repartition(*partition_args, *by).sortWithinPartitions(*by, *order)
    return save_csv(sorted_df, path, by, maxRecordsPerFile="0")


def export_team_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV file per league and team, in kickoff order, and read the files back."""
    matches = read_matches(spark, data_dir).select(*TEAM_ROW_SCHEMA)
    path = f"{resolve_output_folder(spark, output_dir)}/team_files"
    return save_csv_per_group(matches, path, ["league", "team_id"], ["kickoff"])


def export_player_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the player snapshots as CSV, partitioned by league and season, and read them back."""
    partition_columns = ["league", "season"]
    snapshots_df = repartition_for_write(
        read_table(spark, data_dir, "player_seasons"), partition_columns
    )
    return save_csv(
        snapshots_df,
        f"{resolve_output_folder(spark, output_dir)}/player_files",
        partition_columns,
    )


def export_chronological(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all team rows by kickoff and write CSV files whose names sort in that same order."""
    detail_columns = ["match_date", "league", "team", "h_a", "scored", "missed", "pts"]
    matches = read_matches(spark, data_dir).select(*MATCH_KEY, *detail_columns)
    indexed_df = with_row_index(matches, CHRONOLOGICAL_ORDER, "row_no")
    export_df = indexed_df.select(*MATCH_KEY, "row_no", *detail_columns)
    write_csv(
        export_df.orderBy("row_no"),
        f"{resolve_output_folder(spark, output_dir)}/chronological",
    )
    return export_df


def export_processed_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature table for older notebooks, with a chronological index and legacy column names.

    Returns the table as read back from CSV.
    """
    schema = {"row_no": "bigint", **FEATURES_SCHEMA}
    indexed_df = with_row_index(
        read_features(spark, data_dir), CHRONOLOGICAL_ORDER, "row_no"
    )
    renamed_df = indexed_df.select(*schema).toDF(*get_legacy_names(schema).values())
    path = f"{resolve_output_folder(spark, output_dir)}/processed.csv"
    write_csv(renamed_df.orderBy("row_no"), path)
    return read_processed_file(spark, path, schema)


def roster_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the rosters as CSV with a header and read them back with their declared schema."""
    rosters = repartition_by_block(read_table(spark, data_dir, "rosters"))
    return save_csv(rosters, f"{resolve_output_folder(spark, output_dir)}/rosters.csv")
