"""Link team results to roster matches, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.dates import season_start_year
from touchline.operators.frames import union_by_name
from touchline.operators.skew import materialize_if_large
from touchline.plans.features.linking import with_match_id
from touchline.plans.rosters.matches import (
    MATCH_SIDE_SCHEMA,
    OBSERVATION_COLUMNS,
    sightings,
    with_earliest_date,
)
from touchline.schemas import MATCH_KEY
from touchline.sources.scratch import resolve_output_folder
from touchline.streaming.keyed_table import KeyedTable
from touchline.streaming.runner import replay_as_stream, start

LINK_SCHEMA = {
    "team_id": "bigint",
    "kickoff": "timestamp_ntz",
    "pts": "int",
    "match_id": "bigint",
}

_RESULT_SCHEMA = {
    "team_id": "bigint",
    "kickoff": "timestamp_ntz",
    "row_id": "bigint",
    "pts": "int",
}
_TEAM_DATE_KEY = ["match_date", "team_id"]


def links_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/links", LINK_SCHEMA, MATCH_KEY)


def _resolve_match_dates(observations: DataFrame) -> DataFrame:
    """Return all candidate dates per match and team, flagging the earliest with ``holds``."""
    candidate_dates = explode(array_distinct(array("match_date", "earliest")))
    candidates = with_earliest_date(observations).withColumn(
        "match_date", candidate_dates
    )
    return candidates.withColumn("holds", col("match_date") == col("earliest"))


def start_match_linking(
    team_matches: DataFrame,
    rosters: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps each result's match ID up to date.

    A late roster row can move a match to an earlier date and invalidate a link, which a
    stream-stream join cannot express. Both inputs are therefore stored in tables. Each micro-batch
    recomputes links for its own results and for those on any date ever recorded for its matches.
    """
    spark = rosters.sparkSession
    dated_result_schema = _RESULT_SCHEMA | {"match_date": "date", "season": "int"}
    results = KeyedTable(
        spark,
        f"{folder}/results",
        dated_result_schema,
        [*_TEAM_DATE_KEY, "kickoff"],
        ["row_id"],
    )
    sides = KeyedTable(
        spark,
        f"{folder}/sides",
        MATCH_SIDE_SCHEMA | {"holds": "boolean"},
        list(MATCH_SIDE_SCHEMA),
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_results = results.upsert(batch_df.filter("row_id IS NOT NULL"))
        observations = materialize_if_large(
            sightings(batch_df.filter("match_id IS NOT NULL")), "sightings"
        )
        existing_sides = sides.read_matching(observations, ["match_id"]).select(
            *MATCH_SIDE_SCHEMA
        )
        affected_rows = union_by_name(
            new_results,
            sides.upsert(
                _resolve_match_dates(union_by_name(existing_sides, observations))
            ),
        )
        matches, candidates = (
            table.read_matching(affected_rows, _TEAM_DATE_KEY)
            for table in (results, sides)
        )
        links_table(spark, folder).upsert(
            with_match_id(matches, candidates.filter("holds"))
        )

    date_columns = {
        "match_date": to_date("kickoff"),
        "season": season_start_year("kickoff"),
    }
    dated_results = (
        team_matches.select(*_RESULT_SCHEMA)
        .filter("kickoff IS NOT NULL")
        .withColumns(date_columns)
    )
    return start(
        union_by_name(dated_results, rosters.select(*OBSERVATION_COLUMNS)),
        process_batch,
        folder,
        interval,
    )


def stream_match_linking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay results and rosters as streams and link them on match date and team."""
    folder = f"{resolve_output_folder(spark, output_dir)}/match_link_stream"
    team_matches = replay_as_stream(
        spark, data_dir, "team_matches", folder, _RESULT_SCHEMA
    )
    rosters = replay_as_stream(spark, data_dir, "rosters", folder, OBSERVATION_COLUMNS)
    start_match_linking(team_matches, rosters, folder).awaitTermination()
    return links_table(spark, folder).read()
