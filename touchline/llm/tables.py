"""Corpus table schemas, and helpers to materialize results and join them back to documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.sources.scratch import materialize, scratch_path, temporary_scratch
from touchline.sources.tables import read_parquet, table_path

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}

# A composite key of two numbers takes about 100 bytes in a hash table.
MAX_BROADCAST_KEYS = 1_000_000
_BYTES_PER_KEY = 100

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), CORPUS_TABLES[name])


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size and enable shuffle file cleanup."""
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, using the ``frugally`` settings.

    Downstream steps read the written table, so they depend on neither its shuffle files nor the
    executors that held them, and a long job uses no more local disk than its largest step.
    """
    with frugally(df.sparkSession):
        return materialize(df, label)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` like ``settle``, then delete its intermediate tables."""
    path = scratch_path(spark, label)
    with temporary_scratch(spark), frugally(spark):
        result_df = build()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def is_held_out() -> Column:
    """Flag the fixed 25% holdout set, whose labels must never be used for training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def hash_sample(df: DataFrame, limit: int, *cols: str) -> DataFrame:
    """Sample up to ``limit`` rows into one partition, with the same rows and order on any cluster."""
    row_hash = xxhash64(*cols)
    # Without this prefilter, every task would send its own top rows to the final limit task.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *cols)
        .limit(limit)
    )


def row_key(*content_cols: str) -> Column:
    """Build a join key from a document's id and content hash, to handle null and duplicate ids.

    Null struct fields compare as equal, which makes joins on this key null-safe.
    """
    return struct("doc_id", xxhash64("text", *content_cols).alias("content")).alias(
        "row"
    )


def exclude_by_row_key(
    docs: DataFrame, keys_df: DataFrame, *content_cols: str
) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys_df``, preserving all columns.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast, which avoids shuffling the texts. Larger key
    sets use a shuffle hash join, which avoids sorting them.
    """
    return _filter_by_keys(
        _pack_with_row_key(docs, *content_cols), keys_df, "left_anti"
    )


def filter_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys_df``; see ``exclude_by_row_key``."""
    return _filter_by_keys(_pack_with_row_key(docs), keys_df, "left_semi")


def deduplicate_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one deterministically chosen document for each ``row_key`` in ``keys_df``."""
    grouped = _pack_with_row_key(docs).join(keys_df, "row", "left_semi").groupBy("row")
    first_document = min_by("document", to_json("document")).alias("document")
    return grouped.agg(first_document).select("document.*")


def rewrite_texts(
    docs: DataFrame,
    edits_df: DataFrame,
    edit_fn: Callable[[Column], Column],
    **extra_cols: Column,
) -> DataFrame:
    """Replace ``text`` with ``edit_fn(text)`` for each document that has a row in ``edits_df``.

    ``edits_df`` holds one row per ``row_key``. Its columns are available to ``edit_fn`` and
    ``extra_cols``, and never collide with those of ``docs``. ``n_chars`` is updated if present.

    Edits are broadcast if their estimated size is at most that of ``MAX_BROADCAST_KEYS`` keys.
    Otherwise a shuffle hash join is used.
    """
    edits_df = settle(edits_df, "edits")
    # In memory, short array elements are padded to several times their serialized size.
    row_size = _BYTES_PER_KEY + 3 * octet_length(
        to_json(struct(*edits_df.drop("row").columns))
    )
    (n_bytes,) = edits_df.agg(zeroifnull(F.sum(row_size))).first()
    join_strategy = (
        "broadcast"
        if n_bytes <= MAX_BROADCAST_KEYS * _BYTES_PER_KEY
        else "shuffle_hash"
    )
    flagged_df = edits_df.withColumn("is_edited", lit(True)).hint(join_strategy)
    text = when(col("is_edited"), edit_fn(col("document.text")))
    return unpack_with_text(
        _pack_with_row_key(docs).join(flagged_df, "row", "left"), text, **extra_cols
    )


def unpack_with_text(
    packed_df: DataFrame, text: Column, **extra_cols: Column
) -> DataFrame:
    """Flatten the ``document`` struct, overwriting its text wherever ``text`` is not null."""
    packed_df = packed_df.withColumn("new_text", text)
    updates = {"text": coalesce("new_text", "document.text")}
    if "n_chars" in packed_df.schema["document"].dataType.names:
        updates["n_chars"] = coalesce(length("new_text"), "document.n_chars")
    document = col("document")
    for name, value in (updates | extra_cols).items():
        document = document.withField(name, value)
    return packed_df.select(document.alias("document")).select("document.*")


def _pack_with_row_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    return docs.select(struct("*").alias("document"), row_key(*content_cols))


def _filter_by_keys(packed_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    distinct_keys_df = settle(keys_df.select("row").distinct(), "listed")
    join_strategy = (
        "broadcast"
        if distinct_keys_df.count() <= MAX_BROADCAST_KEYS
        else "shuffle_hash"
    )
    return packed_df.join(distinct_keys_df.hint(join_strategy), "row", how).select(
        "document.*"
    )
