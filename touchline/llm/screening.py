"""Prefilter that rules out texts sharing too few segments with others to be near-duplicates.

Segment digests are shuffled into hash buckets as packed arrays. A segment that repeats within a
batch is already known to be shared, so only one placeholder is sent to its bucket. The number of
buckets scales with corpus size, and each bucket is streamed and stores each key once. A worker
therefore holds about a million segments, regardless of corpus size or skew from common passages.

A segment's *holder* is the integer ID of the document that contains it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    md5,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm import batches
from touchline.llm.parity import JaccardThreshold, build_foldable_sketches
from touchline.llm.tables import filter_by_row_key, row_key, settle
from touchline.operators.frames import union_by_name
from touchline.operators.skew import get_shuffle_partitions

_BUCKET_TEXT_BYTES = 8 << 20
_SEGMENTS_AT_ONCE = 1 << 20
_HOLDERS_PER_ROW = 1 << 16

# Sentinels: the key of a segment already known to be shared, and the holder of its placeholder.
_SHARED_HOLDER_ID = 0
_NO_HOLDER_ID = np.iinfo(np.int64).min


def screened(
    docs: DataFrame, shingle_size: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``n_shingles`` per row, plus shingles, sketch and fingerprint for candidates only."""

    def compute_shingle_columns(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            text_indices, shingles = _build_shingle_sets(batch["text"], shingle_size)
            sizes = np.bincount(text_indices)
            packed_columns = batches.pack_binary(shingles, sizes), batches.pack_binary(
                *build_foldable_sketches(text_indices, shingles)
            )
            yield pa.record_batch(
                [batch["row"], sizes, *packed_columns], names=schema.names
            )

    texts_df = docs.select("doc_id", "text")
    counts_df = settle(
        _compute_screening_counts(texts_df, shingle_size, threshold), "findings"
    )
    shared_counts_df = counts_df.where("row is null").select(
        "holder", col("count").alias("shared")
    )
    rows_df = counts_df.where("row is not null").join(
        shared_counts_df, "holder", "left"
    )
    is_candidate = (col("shared") >= col("needed")).eqNullSafe(True)
    repeated_row_key = explode(array_repeat("row", col("count").cast("int"))).alias(
        "row"
    )
    rows_df = settle(
        rows_df.select(repeated_row_key, "n_shingles", is_candidate.alias("passes")),
        "verdicts",
    )

    schema = StructType([rows_df.schema["row"], rows_df.schema["n_shingles"]])
    schema = schema.add("shingles", "binary").add("sketch", "binary")
    candidates_df = filter_by_row_key(texts_df, rows_df.where("passes")).select(
        row_key(), "text"
    )
    shingles_df = candidates_df.mapInArrow(compute_shingle_columns, schema).withColumn(
        "fingerprint", md5("shingles")
    )
    return union_by_name(shingles_df, rows_df.where("not passes").drop("passes"))


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, vocab_indices, vocabulary = batches.split_words(pc.ascii_lower(texts))
    word_hashes = batches.digests(vocabulary)[vocab_indices]
    return batches.deduplicate_per_group(
        *batches.hash_ngrams(text_indices, word_hashes, shingle_size)
    )


def _compute_screening_counts(
    texts_df: DataFrame, shingle_size: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute two kinds of ``count`` per ``holder`` in a single pass over the texts.

    Records with a ``row`` key count the texts with that key, and carry ``n_shingles`` and the
    minimum number of shared segments ``needed``. The count with a null ``row`` is an upper bound
    on the number of the holder's shared segments.
    """
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    (n_bytes,) = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_buckets = n_partitions * (n_bytes // (n_partitions * _BUCKET_TEXT_BYTES) + 1)

    # Rows with the same ID have their counts combined, which can only add false positives.
    holder_id = coalesce(col("doc_id").try_cast("bigint"), xxhash64("doc_id", "text"))
    keyed_df = texts_df.select(row_key(), holder_id.alias("holder"), "text")
    row_key_type = keyed_df.schema["row"].dataType.simpleString()
    # Grouping by position within the task (``place``) keeps counts small for heavily duplicated rows.
    text_fields_ddl = f"row {row_key_type}, n_shingles long, needed long, place long"
    shuffle_schema = StructType.fromDDL(
        f"{text_fields_ddl}, holder long, bucket int, keys binary, holders binary"
    )
    result_schema = StructType.fromDDL(f"{text_fields_ddl}, holders array<long>")
    make_shuffle_batch, make_result_batch = (
        partial(_make_null_padded_batch, to_arrow_schema(schema))
        for schema in (shuffle_schema, result_schema)
    )

    def bucket_segments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for batch in batches.split_batches(record_batches):
            text_indices, shingles = _build_shingle_sets(batch["text"], shingle_size)
            segments = threshold.segments(text_indices, shingles)
            holders = batch["holder"].to_numpy()
            min_shared = np.full(len(batch), np.iinfo(np.int64).max)
            np.minimum.at(min_shared, segments.owners, segments.needed)
            yield make_shuffle_batch(
                row=batch["row"],
                n_shingles=np.bincount(text_indices, minlength=len(batch)),
                needed=min_shared,
                place=row_offset + np.arange(len(batch)),
                holder=holders,
                bucket=_digest_to_bucket(_make_passthrough_digests(holders), n_buckets),
            )
            yield make_shuffle_batch(
                **_group_by_bucket(
                    segments.digests, holders[segments.owners], n_buckets
                )
            )
            row_offset += len(batch)

    def find_shared_segments(
        bucket_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _BucketSegmentCounter()
        for batch in bucket_batches:
            is_text_row = pc.is_valid(batch["holder"])
            text_columns = {
                name: batch[name].filter(is_text_row)
                for name in result_schema.names[:-1]
            }
            yield make_result_batch(
                **text_columns,
                holders=_to_chunked_list_array(batch["holder"].drop_null(), 1),
            )
            if counter.add(batch.filter(pc.invert(is_text_row))) >= _SEGMENTS_AT_ONCE:
                yield make_result_batch(
                    holders=_to_chunked_list_array(
                        counter.newly_shared(), _HOLDERS_PER_ROW
                    )
                )
        yield make_result_batch(
            holders=_to_chunked_list_array(counter.newly_shared(), _HOLDERS_PER_ROW)
        )

    # Sort so that a retried task produces the same batches regardless of input row order.
    segments_df = keyed_df.sortWithinPartitions("holder", "text").mapInArrow(
        bucket_segments, shuffle_schema
    )
    grouped_by_bucket = segments_df.repartitionById(n_partitions, "bucket").groupBy(
        "bucket"
    )
    exploded_df = grouped_by_bucket.applyInArrow(
        find_shared_segments, result_schema
    ).withColumn("holder", explode("holders"))
    return exploded_df.groupBy("holder", *result_schema.names[:-1]).count()


def _digest_to_bucket(digests: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map digests to buckets by their high 32 bits. The low 32 bits are the key within a bucket."""
    return ((digests >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))


def _make_passthrough_digests(holders: np.ndarray) -> np.ndarray:
    """Build digests for records that need no matching and can pass through any bucket."""
    return batches.mix64(holders.view(np.uint64)) << 32 | _SHARED_HOLDER_ID


def _group_by_bucket(digests: np.ndarray, holders: np.ndarray, n_buckets: int) -> dict:
    """Group a batch's segments into packed ``keys`` and ``holders`` arrays per ``bucket``."""
    is_shared = _is_duplicated(digests)
    placeholders = np.unique(digests[is_shared])
    digests = np.concatenate([digests, placeholders])
    digests[np.flatnonzero(is_shared)] = _make_passthrough_digests(holders[is_shared])
    holders = np.concatenate([holders, np.full(len(placeholders), _NO_HOLDER_ID)])

    buckets = _digest_to_bucket(digests, n_buckets)
    order = np.argsort(buckets, kind="stable")
    starts = batches.find_run_starts(buckets[order])
    counts = np.diff(starts, append=len(order))
    return {
        "bucket": buckets[order[starts]],
        "keys": batches.pack_binary(digests.astype(np.uint32)[order], counts),
        "holders": batches.pack_binary(holders[order], counts),
    }


class _BucketSegmentCounter:
    """Tracks one bucket's segments, collapsing each shared key into a single placeholder."""

    def __init__(self):
        self.keys = [np.empty(0, np.uint32)]
        self.holders = [np.empty(0, np.int64)]
        self.n_waiting = 0

    def add(self, batch: pa.RecordBatch) -> int:
        """Buffer packed segments and return the number added since ``newly_shared`` last ran."""
        self.keys.append(batches.unpack_binary(batch["keys"], np.uint32)[1])
        self.holders.append(batches.unpack_binary(batch["holders"], np.int64)[1])
        self.n_waiting += len(self.keys[-1])
        return self.n_waiting

    def newly_shared(self) -> np.ndarray:
        """Return the holder of each segment found to be shared since the last call."""
        keys = np.concatenate(self.keys)
        holders = np.concatenate(self.holders)
        is_shared = (keys == _SHARED_HOLDER_ID) | _is_duplicated(keys)
        placeholders = np.unique(keys[is_shared])
        self.keys, self.n_waiting = [keys[~is_shared], placeholders], 0
        self.holders = [holders[~is_shared], np.full(len(placeholders), _NO_HOLDER_ID)]
        return holders[is_shared & (holders != _NO_HOLDER_ID)]


def _to_chunked_list_array(values: np.ndarray | pa.Array, chunk_size: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        [*range(0, len(values), chunk_size), len(values)], values
    )


def _make_null_padded_batch(
    schema: pa.Schema, **given: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling all other columns with nulls."""
    n_rows = len(next(iter(given.values())))
    columns = [
        given[field.name] if field.name in given else pa.nulls(n_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
