"""Product quantisation of vectors to one byte per subvector (Jégou et al., 2011).

Codebooks are trained on all vectors with Lloyd's algorithm in integer arithmetic, so they are
identical on any cluster. Each task sorts its vectors into blocks (see ``point_blocks``), which are
materialized once. In each iteration, a block with a single candidate centroid contributes its
precomputed sum without a scan of its points, and only per-centroid sums are shuffled. Encoding uses
the same block pruning and needs no shuffle.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, size

from touchline.llm import batches
from touchline.llm.point_blocks import (
    POINTS_PER_BLOCK,
    Blocks,
    build_hilbert_blocks,
    find_nearest_candidates,
    compute_candidate_mask,
)
from touchline.llm.tables import frugally, settle
from touchline.llm.vectors import (
    QUANTISATION_SCALE,
    is_usable,
    quantise_vectors,
    rebatch,
)
from touchline.sources.scratch import temporary_scratch

# Number of components a task sorts at a time. Larger chunks give tighter bounding boxes but never
# change the codes.
_COMPONENTS_PER_CHUNK = 1 << 21

_BLOCK_SCHEMA = (
    "part long, count long, low binary, high binary, total binary, points binary"
)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors multiplied by ``scale``.

    ``entries`` is indexed by subvector, centroid and component.
    """

    entries: np.ndarray
    scale: int = QUANTISATION_SCALE

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of all components in decimal, to link codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the vector that a code represents."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = QUANTISATION_SCALE,
) -> Codebooks:
    """Fit a codebook to each of the ``n_parts`` consecutive subvectors of ``embedding``.

    Centroids are initialised from the vectors with the smallest ``vec_id``s. Each iteration assigns
    every subvector to its nearest centroid (the lowest index wins ties) and moves the centroid of
    each non-empty cluster to its mean, rounded down.

    Null vectors and vectors with a null or non-finite component are dropped. Shorter vectors,
    including empty ones, are zero-padded to the maximum length, rounded up to a multiple of
    ``n_parts``. Null ids sort last, equal ids are ordered by vector, and rows are not deduplicated.
    Other columns are ignored. With fewer than ``n_entries`` rows there is one centroid per row, so
    empty input gives empty codebooks.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError(f"a byte can name from 1 to 256 entries, not {n_entries}")
    valid_df = vectors.select("vec_id", "embedding").filter(is_usable())
    (max_length,) = valid_df.agg(F.max(size("embedding"))).first()
    subvector_dim = -(-(max_length or 1) // n_parts)
    seed_rows = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    seeds = quantise_vectors(seed_rows["embedding"], n_parts * subvector_dim, scale)
    codebooks = Codebooks(
        seeds.reshape(len(seeds), n_parts, subvector_dim).swapaxes(0, 1), scale
    )
    if not len(seeds) or not n_rounds:
        return codebooks

    with temporary_scratch(vectors.sparkSession), frugally(vectors.sparkSession):
        blocks_df = settle(_build_block_table(valid_df, codebooks), "point-blocks")
        for _ in range(n_rounds):
            codebooks = Codebooks(
                _update_centroids(blocks_df, codebooks.entries), scale
            )
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Keep rows with a valid ``embedding``, adding its ``code`` and squared quantisation ``error``.

    A code holds one byte per subvector: the index of its nearest centroid (the lowest wins ties).
    Shorter vectors are zero-padded. Raises if a vector is wider than the codebooks or the codebooks
    are empty. Rows are encoded independently, including duplicates. Existing ``code`` and ``error``
    columns are replaced and all others are kept. Empty input gives empty output.
    """
    centroids = codebooks.entries
    n_parts = len(codebooks.entries)

    @arrow_udf("code binary, error long")
    def encode(embeddings: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_quantised_chunks(embeddings, codebooks):
            if not centroids.size:
                raise ValueError("the codebooks have no entry")
            blocks, row_indices = build_hilbert_blocks(chunk, n_parts)
            codes, errors = (
                np.zeros((len(chunk), n_parts), dtype) for dtype in (np.uint8, np.int64)
            )
            indices = row_indices, blocks.part[:, None]
            codes[indices], errors[indices] = find_nearest_candidates(
                blocks, centroids, compute_candidate_mask(blocks, centroids)
            )
            packed = batches.pack_binary(codes.ravel(), np.full(len(chunk), n_parts))
            yield pa.StructArray.from_arrays(
                [packed, errors.sum(axis=1)], ["code", "error"]
            )

    result = encode("embedding")
    return vectors.filter(is_usable()).withColumns(
        {"code": result.code, "error": result.error}
    )


def _iter_quantised_chunks(
    embeddings: Iterable[pa.Array], codebooks: Codebooks
) -> Iterator[np.ndarray]:
    """Yield the quantised vectors in order, as matrices of about ``_COMPONENTS_PER_CHUNK`` values."""
    n_rows = max(_COMPONENTS_PER_CHUNK // codebooks.width, POINTS_PER_BLOCK)
    for chunk in rebatch(
        (pa.record_batch({"embedding": array}) for array in embeddings), n_rows
    ):
        yield quantise_vectors(chunk["embedding"], codebooks.width, codebooks.scale)


def _build_block_table(valid_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    def build_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_quantised_chunks(
            (batch["embedding"] for batch in record_batches), codebooks
        ):
            (part, count, *arrays), _ = build_hilbert_blocks(
                chunk, len(codebooks.entries)
            )
            packed = (
                batches.pack_binary(arr.ravel(), np.full(len(arr), arr[0].size))
                for arr in arrays
            )
            yield pa.record_batch([part, count, *packed], names=Blocks._fields)

    return valid_df.select("embedding").mapInArrow(build_blocks, _BLOCK_SCHEMA)


def _deserialize_blocks(batch: pa.RecordBatch) -> Blocks:
    low, high, total, points = (
        batches.unpack_binary(batch[name], np.int64)[1].reshape(len(batch), -1)
        for name in Blocks._fields[2:]
    )
    points = points.reshape(len(batch), -1, POINTS_PER_BLOCK)
    return Blocks(
        batch["part"].to_numpy(), batch["count"].to_numpy(), low, high, total, points
    )


def _update_centroids(blocks_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""
    n_parts, n_entries, subvector_dim = centroids.shape

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_parts * n_entries, np.int64)
        totals = np.zeros((subvector_dim, len(counts)), np.int64)

        def accumulate(
            centroid_ids: np.ndarray, count: np.ndarray | int, values_by_dim: np.ndarray
        ) -> None:
            np.add.at(counts, centroid_ids, count)
            for total, values in zip(totals, values_by_dim):
                np.add.at(total, centroid_ids, values)

        for blocks in map(_deserialize_blocks, record_batches):
            candidate_mask = compute_candidate_mask(blocks, centroids)
            is_resolved = candidate_mask.sum(axis=1) == 1
            resolved = blocks.only(is_resolved)
            ambiguous = blocks.only(~is_resolved)
            sole_candidate = candidate_mask[is_resolved].argmax(axis=1)
            accumulate(
                resolved.part * n_entries + sole_candidate,
                resolved.count,
                resolved.total.T,
            )
            nearest, _ = find_nearest_candidates(
                ambiguous, centroids, candidate_mask[~is_resolved]
            )
            centroid_ids, is_filled = (
                ambiguous.part[:, None] * n_entries + nearest,
                ambiguous.is_filled(),
            )
            accumulate(
                centroid_ids[is_filled],
                1,
                ambiguous.points.swapaxes(0, 1)[:, is_filled],
            )

        counts = np.repeat(counts, subvector_dim)
        indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": indices, "n": counts[indices], "total": totals.T.ravel()[indices]}
        )

    partial_sums_df = blocks_df.mapInArrow(
        aggregate_partition, "cell long, n long, total long"
    )
    sums = partial_sums_df.groupBy("cell").sum("n", "total").toArrow()
    indices, counts, totals = (column.to_numpy() for column in sums.columns)
    updated = centroids.flatten()
    updated[indices] = totals // counts
    return updated.reshape(centroids.shape)
