"""Update match forecasts from a stream of fixture announcements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.models.network import Network
from touchline.models.weights import load_network
from touchline.plans.outcomes.forecasts import (
    FORECAST_SCHEMA,
    forecast_fixtures,
    get_latest_announcements,
)
from touchline.plans.outcomes.presets import RECENT_FORM
from touchline.plans.results.cleaning import read_loads
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import table_path
from touchline.streaming.keyed_table import KeyedTable
from touchline.streaming.runner import replay_as_stream, start


def _forecast_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = {**FORECAST_SCHEMA, "announced_at": "timestamp_ntz"}
    return KeyedTable(
        spark, f"{folder}/forecasts", schema, ["match_id"], ["announced_at"]
    )


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current forecasts, excluding tombstones."""
    return (
        _forecast_table(spark, folder)
        .read()
        .filter("kickoff IS NOT NULL")
        .select(*FORECAST_SCHEMA)
    )


def start_fixture_predictions(
    announcements: DataFrame,
    loads: DataFrame,
    network: Network,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Forecast each match from its latest announcement and the timestamped loads of team rows.

    An announcement without a kickoff or a team deletes the forecast. A tombstone with the match id
    and announcement time is kept, so a late-arriving older announcement cannot restore it.
    """
    table = _forecast_table(announcements.sparkSession, folder)

    def process_batch(batch: DataFrame) -> None:
        latest_announcements = get_latest_announcements(batch).select(
            "match_id", "announced_at"
        )
        table.upsert(
            latest_announcements.join(
                forecast_fixtures(batch, loads, network), "match_id", "left"
            )
        )

    return start(announcements, process_batch, folder, trigger_interval)


def stream_fixture_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream fixture announcements and update or delete forecasts as matches are rescheduled."""
    folder = f"{resolve_output_folder(spark, output_dir)}/forecast_stream"
    network = load_network(
        spark, table_path(data_dir, "model_weights"), RECENT_FORM.model
    )
    announcements = replay_as_stream(spark, data_dir, "fixtures", folder)
    loads = read_loads(spark, data_dir)
    start_fixture_predictions(announcements, loads, network, folder).awaitTermination()
    return read_forecasts(spark, folder)
