"""Hourly counts of successful, rejected and failed page fetches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.dates import hour_start
from touchline.functions.scores import share
from touchline.operators.frames import union_by_name
from touchline.plans.pages.extraction import PAGE_TABLES
from touchline.sources.pages import FETCH_ATTEMPT_SCHEMA, FETCH_OUTCOMES, fetch_outcome
from touchline.sources.scratch import resolve_output_folder
from touchline.streaming.keyed_table import KeyedTable
from touchline.streaming.runner import replay_as_stream, start

FETCH_HEALTH_SCHEMA = {
    "source": "string",
    "hour_start": "timestamp_ntz",
    "n_ok": "bigint",
    "n_not_ok": "bigint",
    "n_error": "bigint",
    "failure_share": "double",
}


def health_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/fetch_health", FETCH_HEALTH_SCHEMA, ["source", "hour_start"]
    )


def start_fetch_health(
    fetch_streams: Mapping[str, DataFrame],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query counting hourly attempts per source. State is one row per source and hour."""
    attempts = union_by_name(
        *(df.withColumn("source", lit(name)) for name, df in fetch_streams.items())
    )
    outcome = fetch_outcome()
    hourly_counts = attempts.groupBy(
        "source", hour_start("fetched_at").alias("hour_start")
    ).agg(
        *(count_if(outcome == name).alias(f"n_{name}") for name in FETCH_OUTCOMES),
        share(outcome != "ok").alias("failure_share"),
    )
    return start(
        hourly_counts,
        health_table(attempts.sparkSession, folder).upsert,
        folder,
        trigger_interval,
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all fetch attempts and maintain hourly counts by outcome."""
    folder = f"{resolve_output_folder(spark, output_dir)}/fetch_health_stream"
    fetch_streams = {
        name: replay_as_stream(spark, data_dir, table, folder, FETCH_ATTEMPT_SCHEMA)
        for name, table in PAGE_TABLES.items()
    }
    start_fetch_health(fetch_streams, folder).awaitTermination()
    return health_table(spark, folder).read()
