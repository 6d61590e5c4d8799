"""Read file streams with explicit schemas and run checkpointed streaming queries."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.schemas import TABLE_SCHEMAS, to_ddl
from touchline.sources.filesystem import Location
from touchline.sources.scratch import temporary_scratch
from touchline.sources.tables import read_table, table_path

# Limits the on-disk bytes read per micro-batch, which bounds reprocessing after a failure.
BATCH_BYTES_SETTING = "spark.touchline.maxBatchBytes"
DEFAULT_BATCH_BYTES = 1 << 30

MIN_REPLAY_BATCHES = 3


def max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    Each micro-batch reads up to ``batch_bytes`` (default: the session limit), but at least one file.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    reader = reader.option("maxBytesPerTrigger", batch_bytes or max_batch_bytes(spark))
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(str(path))


def replay_as_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    folder: str,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Replay a stored table, or selected columns, as a stream of size-limited micro-batches.

    A table directory with enough files is streamed in place. Otherwise, the table is first split
    into staging files under ``folder``. These are written once so a restart reads the same files.
    """
    columns = list(columns or TABLE_SCHEMAS[table_name])
    source = Location(spark, table_path(source_dir, table_name))
    staging_dir = Location(spark, f"{folder}/arrivals/{table_name}")
    num_batches = max(source.size() // max_batch_bytes(spark) + 1, MIN_REPLAY_BATCHES)
    if staging_dir.exists() or source.file_count() <= MIN_REPLAY_BATCHES:
        if not (staging_dir / "_SUCCESS").exists():
            source_df = read_table(spark, source_dir, table_name).select(columns)
            writer = source_df.write.option(
                "maxRecordsPerFile", source_df.count() // num_batches + 1
            )
            writer.mode("overwrite").parquet(staging_dir.path)
        source = staging_dir
    batch_bytes = min(max_batch_bytes(spark), source.size() // MIN_REPLAY_BATCHES + 1)
    return read_file_stream(spark, source.path, table_name, batch_bytes).select(columns)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    With a trigger ``interval`` such as "1 minute", the query runs indefinitely; otherwise it stops
    after processing all available data. A batch may be redelivered after a restart, so
    ``process_batch`` must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
