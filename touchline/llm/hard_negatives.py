"""Mine (anchor, positive, hard negative) triples for contrastive training.

A hard negative scores highly against the anchor, but one that scores almost as high as the
positive is likely a false negative. Negatives are therefore selected from a score window below
each positive's score (Moreira et al., "NV-Retriever", 2024).

The search is exact. A bounded block of anchors is broadcast, and each task scores its partition
against it block by block, using ``residues``. Vectors are never shuffled, regardless of label skew
or duplicates; only each block's top-k candidates per window are. Each anchor block is processed and
written before the next, so memory and shuffle space do not grow with the number of anchors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    row_number,
    size,
    sort_array,
)

from touchline.llm.residues import inner_products
from touchline.llm.tables import frugally, settle
from touchline.llm.vectors import (
    QUANTISATION_SCALE,
    is_usable,
    quantise_vectors,
    rebatch,
)
from touchline.operators.running import with_row_index
from touchline.schemas import to_ddl
from touchline.sources.scratch import scratch_path, temporary_scratch

# Minimum vector width assumed when sizing blocks, which also caps the number of rows per block.
_MIN_VECTOR_WIDTH = 64

# Anchor blocks are smaller than row blocks by this factor, since each anchor has many candidates.
_ROWS_PER_ANCHOR = 4

_CANDIDATE_SCHEMA = dict.fromkeys(
    ["anchor_no", "anchor_id", "window", "vec_id", "score"], "bigint"
)
_CANDIDATE_SCHEMA |= {"is_own": "boolean"}

# Parallel arrays of anchor index, window number, row index and score.
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _VectorBlock:
    """A block of anchors or rows. Labels are indices into the anchors' labels, or -1 if absent."""

    table: pa.Table
    vectors: np.ndarray
    labels: np.ndarray


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = QUANTISATION_SCALE,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Mine triples from rows with an integer ``vec_id``, an ``embedding`` and a ``label``.

    The score is the inner product of a row and the anchor, both quantised as floor(``scale`` * x).
    Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives
    are the top ``n_positives`` other rows with the same label. Each positive is paired with the top
    ``n_negatives`` rows with a different label whose score is within ``window``, an inclusive range
    in percent of the positive's score. The output columns are ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. Each task holds
    about ``block_components`` values in memory; this setting does not affect the result.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are not deduplicated, so a duplicate is a
    positive of its copy. Other columns are ignored. With no rows or no anchors, the result is empty.
    """
    spark = vectors.sparkSession
    valid_df = vectors.filter(is_usable()).dropna(subset=["vec_id", "label"])
    columns = col("vec_id").cast("bigint"), "label", "embedding"
    rows = valid_df.select(*columns)
    width = rows.agg(F.max(size("embedding"))).first()[0] or 1
    block_rows = max(
        block_components // max(width, _MIN_VECTOR_WIDTH), _ROWS_PER_ANCHOR
    )
    block_anchors = block_rows // _ROWS_PER_ANCHOR
    search = partial(_search_top_k, rows, block_rows, width, scale)

    output_path = scratch_path(spark, "triples")
    all_anchors = with_row_index(
        valid_df.filter(is_anchor).select(*columns), ["vec_id"], "anchor_no"
    )
    for start in range(0, all_anchors.count() or 1, block_anchors):
        anchors = all_anchors.filter(
            col("anchor_no").between(start, start + block_anchors - 1)
        )
        with temporary_scratch(spark), frugally(spark):
            # Fetch one extra candidate, since the anchor also matches itself.
            positives = _exclude_anchor(
                search(anchors, _find_positives, n_positives + 1), n_positives
            )
            scores = sort_array(collect_list("positive_score"), asc=False).alias(
                "scores"
            )
            scored_anchors = anchors.join(
                positives.groupBy("anchor_no").agg(scores), "anchor_no"
            )
            negatives = search(
                scored_anchors, partial(_find_negatives, window=window), n_negatives
            )
            triples = negatives.join(positives, ["anchor_no", "window"]).select(
                *(
                    "anchor_id",
                    "positive_id",
                    "rank",
                    col("vec_id").alias("negative_id"),
                ),
                *("positive_score", col("score").alias("negative_score")),
            )
            triples.write.mode("append").parquet(output_path)
    return spark.read.schema(triples.schema).parquet(output_path)


def _exclude_anchor(candidates: DataFrame, count: int) -> DataFrame:
    """Drop each anchor's first self-match and return its top ``count``, ranked as ``window``."""
    by_rank = Window.partitionBy("anchor_no").orderBy("rank")
    is_anchor = col("is_own") & (count_if("is_own").over(by_rank) == 1)
    positives = (
        candidates.withColumn("is_anchor", is_anchor)
        .filter("not is_anchor")
        .select(
            "anchor_no",
            row_number().over(by_rank).alias("window"),
            col("vec_id").alias("positive_id"),
            col("score").alias("positive_score"),
        )
    )
    return positives.filter(col("window") <= count)


def _search_top_k(
    rows: DataFrame,
    block_rows: int,
    width: int,
    scale: int,
    anchors: DataFrame,
    find: Callable[[_VectorBlock, _VectorBlock, int], Iterator[_Candidates]],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows by ``score`` per ``anchor_no`` and ``window``, with ``rank``."""
    anchors_bc = rows.sparkSession.sparkContext.broadcast(anchors.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_block(table: pa.Table) -> _VectorBlock:
            labels = (
                pc.index_in(table["label"], anchors_bc.value["label"])
                .fill_null(-1)
                .to_numpy()
            )
            return _VectorBlock(
                table, quantise_vectors(table["embedding"], width, scale), labels
            )

        anchor_block = to_block(anchors_bc.value)
        anchor_nos, anchor_ids = (
            anchor_block.table[name].to_numpy() for name in ("anchor_no", "vec_id")
        )
        self_scores = np.square(anchor_block.vectors).sum(axis=1)
        for batch in rebatch(batches, block_rows):
            block = to_block(batch.sort_by("vec_id"))
            ids = block.table["vec_id"].to_numpy()
            for anchor, window, row, score in find(anchor_block, block, count):
                is_self_match = (ids[row] == anchor_ids[anchor]) & (
                    score == self_scores[anchor]
                )
                arrays = [
                    anchor_nos[anchor],
                    anchor_ids[anchor],
                    window,
                    ids[row],
                    score,
                    is_self_match,
                ]
                yield pa.record_batch(arrays, names=list(_CANDIDATE_SCHEMA))

    by_score = Window.partitionBy("anchor_no", "window").orderBy(
        desc("score"), "vec_id"
    )
    ranked = rows.mapInArrow(search_partition, to_ddl(_CANDIDATE_SCHEMA)).withColumn(
        "rank", row_number().over(by_score)
    )
    try:
        return settle(ranked.filter(col("rank") <= count), "finds")
    finally:
        anchors_bc.destroy()


def _find_positives(
    anchors: _VectorBlock, block: _VectorBlock, count: int
) -> Iterator[_Candidates]:
    """Yield each anchor's top rows with the same label. Rows with other labels are not scored."""
    rows_by_label = _group_by_label(block.labels)
    for label, anchor_indices in _group_by_label(anchors.labels).items():
        if (row_indices := rows_by_label.get(label)) is not None:
            for chunk, scores in inner_products(
                anchors.vectors[anchor_indices], block.vectors[row_indices]
            ):
                anchor, row = _top_k_per_row(scores, np.ones(scores.shape, bool), count)
                yield anchor_indices[chunk][anchor], np.zeros_like(row), row_indices[
                    row
                ], scores[anchor, row]


def _find_negatives(
    anchors: _VectorBlock, block: _VectorBlock, count: int, window: tuple[int, int]
) -> Iterator[_Candidates]:
    """Yield the top rows with other labels in each positive's score window, keyed by its rank."""
    n_windows = pc.list_value_length(anchors.table["scores"]).to_numpy()
    has_window = np.arange(n_windows.max(initial=0)) < n_windows[:, None]
    # Divide by 100 before multiplying by the percentages to avoid integer overflow.
    quotient, remainder = np.divmod(
        pc.list_flatten(anchors.table["scores"]).to_numpy(), 100
    )
    min_scores = np.ones(has_window.shape, np.int64)
    max_scores = np.zeros(has_window.shape, np.int64)
    min_scores[has_window] = window[0] * quotient - (-window[0] * remainder // 100)
    max_scores[has_window] = window[1] * quotient + window[1] * remainder // 100

    for chunk, scores in inner_products(anchors.vectors, block.vectors):
        label_differs = anchors.labels[chunk, None] != block.labels
        for window_idx in range(has_window.shape[1]):
            low = min_scores[chunk, window_idx, None]
            high = max_scores[chunk, window_idx, None]
            anchor, row = _top_k_per_row(
                scores, label_differs & (scores >= low) & (scores <= high), count
            )
            yield chunk.start + anchor, np.full_like(row, window_idx + 1), row, scores[
                anchor, row
            ]


def _group_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(order, starts[1:])))


def _top_k_per_row(
    scores: np.ndarray, is_eligible: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top eligible scores, breaking ties by column."""
    kth = max(scores.shape[1] - count, 0)
    masked_scores = np.where(is_eligible, scores, np.iinfo(np.int64).min)
    masked_scores.partition(kth, axis=1)
    rows, columns = np.nonzero(is_eligible & (scores >= masked_scores[:, kth, None]))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    return rows[top_k], columns[top_k]
