"""Streaming ingestion of fetched pages into the roster and team result tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.results.cleaning import read_matches
from touchline.schemas import MATCH_KEY, ROSTERS_SCHEMA, TEAM_ROW_SCHEMA, to_ddl
from touchline.sources.league_pages import history_entries, parse_team_pages
from touchline.sources.match_pages import page_rosters, roster_pages
from touchline.sources.pages import REJECTED_FETCH_SCHEMA, rejected_fetches
from touchline.sources.scratch import resolve_output_folder
from touchline.streaming.keyed_table import KeyedTable
from touchline.streaming.runner import replay_as_stream, start

# Store a match's players in one row so that a newer page replaces the entire roster at once.
_MATCH_ROSTER_SCHEMA = {
    "match_id": "bigint",
    "fetch_id": "bigint",
    "players": f"array<struct<{to_ddl(ROSTERS_SCHEMA)}>>",
}

# Team rows are versioned by source page and entry. Both are null for seed rows, which sort lowest.
_VERSION_SCHEMA = {"fetch_id": "bigint", "entry_no": "int"}


def rejects_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of fetches that yielded no usable data, with their rejection reasons."""
    return KeyedTable(
        spark, f"{folder}/rejected_fetches", REJECTED_FETCH_SCHEMA, ["fetch_id"]
    )


def roster_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/rosters", _MATCH_ROSTER_SCHEMA, ["match_id"], ["fetch_id"]
    )


def results_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = TEAM_ROW_SCHEMA | _VERSION_SCHEMA
    return KeyedTable(
        spark, f"{folder}/team_matches", schema, MATCH_KEY, list(_VERSION_SCHEMA)
    )


def read_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingested rosters, one row per player and match."""
    return roster_table(spark, folder).read().select(inline("players"))


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current team rows, each with the ``fetch_id`` of its source page, if any."""
    return results_table(spark, folder).read().select(*TEAM_ROW_SCHEMA, "fetch_id")


def _start_ingest(
    parsed_pages: DataFrame,
    extract_records: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    rejects = rejects_table(parsed_pages.sparkSession, folder)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            table.upsert(extract_records(batch_df))
            rejects.upsert(rejected_fetches(batch_df))
        finally:
            batch_df.unpersist()

    return start(parsed_pages, process_batch, folder, interval)


def start_roster_ingest(
    pages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts each match's roster from its latest valid page."""
    table = roster_table(pages.sparkSession, folder)
    return _start_ingest(roster_pages(pages), page_rosters, table, folder, interval)


def start_team_match_upsert(
    pages: DataFrame, seed_matches: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Seed the results table if it does not exist, then upsert matches from incoming pages."""
    table = results_table(pages.sparkSession, folder)
    if not table.exists():
        null_version_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in _VERSION_SCHEMA.items()
        }
        table.upsert(seed_matches.withColumns(null_version_columns))

    def extract_dated_entries(parsed_pages: DataFrame) -> DataFrame:
        return history_entries(parsed_pages).filter("kickoff IS NOT NULL")

    return _start_ingest(
        parse_team_pages(pages), extract_dated_entries, table, folder, interval
    )


def stream_roster_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream match pages into the roster table, tolerating late and duplicate pages."""
    folder = f"{resolve_output_folder(spark, output_dir)}/roster_stream"
    start_roster_ingest(
        replay_as_stream(spark, data_dir, "match_pages", folder), folder
    ).awaitTermination()
    return read_rosters(spark, folder)


def stream_team_match_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream league pages and upsert new and revised matches into the stored results."""
    folder = f"{resolve_output_folder(spark, output_dir)}/team_match_stream"
    pages = replay_as_stream(spark, data_dir, "league_pages", folder)
    start_team_match_upsert(
        pages, read_matches(spark, data_dir), folder
    ).awaitTermination()
    return read_results(spark, folder)
