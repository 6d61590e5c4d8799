"""Jobs that ingest a raw folder of CSV files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, struct

from touchline.operators.frames import (
    nullify_non_finite,
    union_by_name,
    filter_allowed_values,
)
from touchline.operators.skew import materialize_if_large, repartition_by_block
from touchline.plans.features.table import FEATURES_SCHEMA, match_features
from touchline.plans.results.cleaning import read_matches, with_calendar
from touchline.plans.rosters.matches import OBSERVATION_COLUMNS
from touchline.schemas import TEAM_ROW_SCHEMA
from touchline.sources import raw_folder, raw_writer
from touchline.sources.league_pages import history_entries, parse_team_pages
from touchline.sources.named_files import write_files
from touchline.sources.scratch import resolve_output_folder, scratch_path
from touchline.sources.tables import read_table, save_csv


def process_folder(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    leagues: Collection[str] | None = None,
    with_origin: bool = False,
) -> DataFrame:
    """Turn a raw folder of CSV files into the processed table, and overwrite ``processed.csv``.

    Of lines that repeat a team and kickoff, the last one of the last file by name counts.
    ``with_origin`` adds the ``file_path`` and ``line_index`` of that line.
    """
    lineage_cols = ["file_path", "line_index"]
    raw_rows = filter_allowed_values(
        raw_folder.read_team_folder(spark, raw_dir), league=leagues
    )
    rosters = raw_folder.read_rosters(spark, raw_dir, reduced_to=OBSERVATION_COLUMNS)
    # Text parsing dominates the cost, so materialize large inputs to parse them only once.
    team_rows = materialize_if_large(raw_rows, "team-lines").withColumn(
        "row_id", struct(*lineage_cols)
    )
    columns = [*lineage_cols, *FEATURES_SCHEMA] if with_origin else FEATURES_SCHEMA
    features = match_features(
        team_rows, materialize_if_large(rosters, "sightings"), columns
    )
    return save_csv(features, f"{output_dir}/processed.csv")


def _write_raw_rosters(spark: SparkSession, data_dir: str, raw_dir: str) -> None:
    rosters = read_table(spark, data_dir, "rosters")
    raw_writer.write_rosters(
        repartition_by_block(rosters), raw_dir, stored_in=rosters.inputFiles()
    )


def write_raw_folder(spark: SparkSession, data_dir: str, raw_dir: str) -> None:
    """Write the current results and all rosters of a data folder in the raw layout."""
    raw_writer.write_team_folder(read_matches(spark, data_dir), raw_dir)
    _write_raw_rosters(spark, data_dir, raw_dir)


def unpack_team_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived team files to a scratch directory and return its path."""
    raw_dir = scratch_path(spark, "raw")
    # Strip the trailing newline because the writer appends its own.
    content = regexp_replace("body", r"\n\z", "")
    write_files(
        read_table(spark, data_dir, "team_files").withColumn("line", content), raw_dir
    )
    return raw_dir


def read_team_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived raw folder and read its team files into one typed table."""
    return with_calendar(
        raw_folder.read_team_folder(spark, unpack_team_files(spark, data_dir))
    )


def process_raw_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived raw folder, add the rosters as CSV and build the processed CSV table."""
    raw_dir = unpack_team_files(spark, data_dir)
    _write_raw_rosters(spark, data_dir, raw_dir)
    return process_folder(spark, raw_dir, resolve_output_folder(spark, output_dir))


def export_raw_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Export the stored results and rosters to a raw folder, then process the exported files.

    ``raw_dir`` defaults to ``raw`` under the output folder.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    raw_dir = raw_dir or f"{output_folder}/raw"
    write_raw_folder(spark, data_dir, raw_dir)
    return process_folder(spark, raw_dir, output_folder, with_origin=True)


def team_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archived files are team files, with their team and any missing columns."""
    return raw_folder.build_file_inventory(read_table(spark, data_dir, "team_files"))


def union_team_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the team rows from the store, raw files and league pages without deduplicating."""
    sources = {
        "store": nullify_non_finite(read_table(spark, data_dir, "team_matches")),
        "file": raw_folder.parse_team_files(read_table(spark, data_dir, "team_files")),
        "page": history_entries(
            parse_team_pages(read_table(spark, data_dir, "league_pages"))
        ),
    }
    team_rows = union_by_name(
        *(df.withColumn("source", lit(name)) for name, df in sources.items())
    )
    return team_rows.select(
        "source", "row_id", "file_path", "fetch_id", *TEAM_ROW_SCHEMA
    )
