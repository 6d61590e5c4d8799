"""Incrementally update each team's season totals and current form as results arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.dates import season_start_year
from touchline.operators.running import FollowingRowCount
from touchline.plans.features.history import (
    FORM_FEATURES,
    TEAM_SEASON_KEY,
    TOTAL_FEATURES,
    build_season_history,
)
from touchline.schemas import MATCH_KEY, TEAM_MATCHES_SCHEMA
from touchline.sources.scratch import resolve_output_folder
from touchline.streaming.keyed_table import KeyedTable
from touchline.streaming.runner import replay_as_stream, start

TEAM_FORM_SCHEMA = {
    "team_id": "bigint",
    "season": "int",
    "played": "bigint",
    "last_kickoff": "timestamp_ntz",
    **dict.fromkeys([*TOTAL_FEATURES, *FORM_FEATURES], "double"),
}

_RESULT_SCHEMA = {
    name: TEAM_MATCHES_SCHEMA[name]
    for name in (*MATCH_KEY, "row_id", "pts", "scored", "missed")
}


def form_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/team_form", TEAM_FORM_SCHEMA, TEAM_SEASON_KEY)


def compute_current_form(team_matches: DataFrame) -> DataFrame:
    """Return each team's totals and form as of its latest match in each season."""
    extra_aggregates = {"later_matches": FollowingRowCount()}
    history = build_season_history(
        team_matches,
        [*TOTAL_FEATURES, *FORM_FEATURES],
        inclusive=True,
        also=extra_aggregates,
    )
    summary_columns = {
        "played": col("earlier_matches") + 1,
        "last_kickoff": col("kickoff"),
    }
    return (
        history.filter("later_matches = 0")
        .withColumns(summary_columns)
        .select(*TEAM_FORM_SCHEMA)
    )


def start_team_form(
    team_matches: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Recompute and upsert totals and form for the team seasons affected by each micro-batch.

    A correction may replace any earlier match, so results are stored in a separate table.
    Using streaming state would require a team's entire season to fit in a single state value.
    """
    spark = team_matches.sparkSession
    schema = _RESULT_SCHEMA | {"season": "int"}
    results = KeyedTable(
        spark, f"{folder}/results", schema, ["season", *MATCH_KEY], ["row_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_results = results.read_matching(
            results.upsert(batch_df), TEAM_SEASON_KEY
        )
        form_table(spark, folder).upsert(compute_current_form(affected_results))

    dated_results = team_matches.filter("kickoff IS NOT NULL").withColumn(
        "season", season_start_year("kickoff")
    )
    return start(dated_results.select(*schema), process_batch, folder, interval)


def stream_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay stored results as a stream and return each team's season totals and form."""
    folder = f"{resolve_output_folder(spark, output_dir)}/team_form_stream"
    team_matches = replay_as_stream(
        spark, data_dir, "team_matches", folder, _RESULT_SCHEMA
    )
    start_team_form(team_matches, folder).awaitTermination()
    return form_table(spark, folder).read()
