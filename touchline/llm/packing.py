"""Pack documents into training sequences with best-fit decreasing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than the context window are split. Chunks are then placed longest first, each in the open sequence
with the least remaining capacity that still fits it, found with a segment tree over the capacities.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The
packing of a whole corpus can therefore be derived from its length histogram, as a plan whose size
depends only on the window. Each chunk looks up its position in the plan by its rank among chunks of
the same length. The result matches sequential placement, regardless of cluster or partitioning.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from touchline.llm.expressions import floor_div, let
from touchline.llm.offsets import (
    hash_prefix_bucket,
    compute_bucket_totals,
    with_offsets,
)
from touchline.llm.tables import MAX_BROADCAST_KEYS, settle
from touchline.llm.vocabularies import ID_BYTES, TokenEncoder, pack_token_ids
from touchline.operators.frames import create_small_df

WINDOW_TOKENS = 4096


class Run(NamedTuple):
    """Equal-length chunks, starting at ``first_rank``, spread evenly over consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, encode: TokenEncoder, eos_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split it into full windows plus a remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``ids``
    (little-endian 32-bit token ids), their checksum ``ids_crc32``, and ``doc_tokens``, the token
    count of the whole document.

    A null or empty text yields one chunk containing only the EOS id, and texts are never truncated.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are
    ignored. Empty input yields empty output.
    """

    def split_into_chunks(token_ids: Column) -> Column:
        n_tokens = floor_div(F.length(token_ids), ID_BYTES)

        def build_chunk(start: Column) -> Column:
            chunk_ids = substring(
                token_ids, (start * ID_BYTES + 1).cast("int"), window * ID_BYTES
            )
            return struct(
                start.alias("start"),
                least(n_tokens - start, lit(window)).alias("length"),
                chunk_ids.alias("ids"),
                n_tokens.alias("doc_tokens"),
            )

        return transform(sequence(lit(0), n_tokens - 1, lit(window)), build_chunk)

    ids_with_eos = concat(encode(col("text")), lit(pack_token_ids([eos_id])))
    encoded = docs.select("doc_id", ids_with_eos.alias("closed"))
    chunks = encoded.select("doc_id", inline(let(col("closed"), split_into_chunks)))
    return chunks.withColumn("ids_crc32", crc32("ids"))


def pack_chunks(
    chunks: DataFrame,
    window: int = WINDOW_TOKENS,
    key_cols: Sequence[str] = ("doc_id", "start", "ids_crc32", "doc_tokens"),
    seed: int = 0,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, using best-fit decreasing on ``length``.

    Sequences are numbered from 0 and filled without gaps. Ties in remaining capacity go to the
    lowest sequence id. Chunks of equal length are ordered by a seeded hash of ``key_cols``, which
    also shuffles the documents. Duplicate rows each get their own position.

    Raises if a length is null or outside 1 to ``window``. Existing ``sequence_id`` and ``offset``
    columns are overwritten and all others are preserved. Empty input yields empty output.
    """
    shuffle_key = xxhash64(lit(seed), *key_cols)
    keyed_chunks = chunks.select(
        struct("*").alias("piece"),
        col("length").cast("bigint"),
        shuffle_key.alias("draw"),
    )
    new_columns = {
        "lane": hash_prefix_bucket(chunks.sparkSession, col("draw")),
        "one": lit(1),
    }
    keyed_chunks = settle(keyed_chunks, "pieces").withColumns(new_columns)

    bucket_totals = compute_bucket_totals(keyed_chunks, ["length"], "one")
    # At most `window` distinct lengths are valid, so one extra is enough for plan_runs to raise.
    histogram = dict(bucket_totals.groupBy("length").sum("lane_size").take(window + 1))
    runs = plan_runs(histogram, window)
    plan = create_small_df(
        chunks.sparkSession, runs, dict.fromkeys(Run._fields, "bigint")
    )
    plan = plan.hint("broadcast" if len(runs) <= MAX_BROADCAST_KEYS else "shuffle_hash")

    ranked = with_offsets(keyed_chunks, ["length"], ["draw"], "one", bucket_totals)
    rank_in_run = col("start") - col("first_rank")
    per_sequence = col("per_sequence")
    matched = ranked.join(plan, "length").filter(
        (rank_in_run >= 0) & (rank_in_run < col("n_pieces"))
    )
    packed_chunk = (
        col("piece")
        .withField(
            "sequence_id", col("first_sequence") + floor_div(rank_in_run, per_sequence)
        )
        .withField(
            "offset", col("first_offset") + rank_in_run % per_sequence * col("length")
        )
    )
    return matched.select(packed_chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Return ``doc_ids``, chunk ``lengths``, ``n_tokens`` and all ``ids`` per ``sequence_id``.

    Token ids are padded to the window unless their count is a power of two, which kernels accept
    unpadded. The lengths mark the boundaries that attention must not cross. Null document ids are
    kept as nulls. Other columns are ignored. Empty input yields empty output.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        rpad(
            token_ids,
            (padded_length * ID_BYTES).cast("int"),
            lit(pack_token_ids([pad_id])),
        ).alias("ids"),
    )


def plan_runs(histogram: Mapping[int, int], window: int) -> list[Run]:
    """Plan a best-fit decreasing packing from the number of chunks of each length.

    Each length splits at most two ranges of sequences, and every other run more than halves the
    remaining capacity of the range it fills. There are therefore fewer than
    ``2 * window * (2 + log2(window))`` runs.
    """
    if not all(length in range(1, window + 1) for length in histogram):
        raise ValueError(f"every piece must have from 1 to {window} tokens")
    capacity_tree = _FreeCapacityTree(window)
    runs = []
    capacity_tree.add(window, 0, sum(histogram.values()))
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            capacity, first_sequence, n_sequences = capacity_tree.take_tightest(length)
            per_sequence = min(capacity // length, remaining)
            n_used = min(n_sequences, remaining // per_sequence)
            runs.append(
                Run(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    window - capacity,
                )
            )
            capacity_tree.add(capacity - per_sequence * length, first_sequence, n_used)
            capacity_tree.add(capacity, first_sequence + n_used, n_sequences - n_used)
            rank += n_used * per_sequence
    return runs


class _FreeCapacityTree:
    """Segment tree that indexes ranges of consecutive sequences by their remaining capacity.

    There is one leaf per capacity, and each node holds the largest capacity present in its subtree.
    """

    def __init__(self, window: int):
        self.first_leaf = 1 << window.bit_length()
        self.tree = [0] * (2 * self.first_leaf)
        self.stretches: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, capacity: int, first_sequence: int, n_sequences: int) -> None:
        if capacity and n_sequences:
            heapq.heappush(self.stretches[capacity], (first_sequence, n_sequences))
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int, int]:
        """Pop the lowest best-fit range and return its capacity, first sequence id and size."""
        node = 1
        while node < self.first_leaf:
            node = 2 * node + (self.tree[2 * node] < length)
        capacity = node - self.first_leaf
        first_sequence, n_sequences = heapq.heappop(self.stretches[capacity])
        self._refresh(capacity)
        return capacity, first_sequence, n_sequences

    def _refresh(self, capacity: int) -> None:
        node = self.first_leaf + capacity
        self.tree[node] = capacity if self.stretches[capacity] else 0
        while node := node // 2:
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])
