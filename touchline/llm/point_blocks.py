"""Nearest-centroid search over flat blocks of points sorted along a Hilbert curve.

The curve preserves spatial locality, so each block has a small bounding box. A codebook centroid
can be pruned if some other centroid is closer to every point of the box. This leaves a short
candidate list per block, which is searched using exact integer distances.
"""

from typing import NamedTuple

import numpy as np

POINTS_PER_BLOCK = 32


class Blocks(NamedTuple):
    """Arrays with one row per block. ``points`` is indexed by block, axis and offset in the block.

    A block whose ``count`` is below ``POINTS_PER_BLOCK`` is padded by repeating its last point.
    The padding is excluded from ``total``.
    """

    part: np.ndarray
    count: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    points: np.ndarray

    def only(self, selection: np.ndarray) -> "Blocks":
        return Blocks(*(field[selection] for field in self))

    def is_filled(self) -> np.ndarray:
        return np.arange(POINTS_PER_BLOCK) < self.count[:, None]


def build_hilbert_blocks(
    vectors: np.ndarray, n_subspaces: int
) -> tuple[Blocks, np.ndarray]:
    """Return the blocks for each subspace of ``vectors`` and the source row index of each point."""
    n_rows = len(vectors)
    n_blocks = -(-n_rows // POINTS_PER_BLOCK)
    subvectors = np.ascontiguousarray(vectors.T).reshape(n_subspaces, -1, n_rows)
    order = np.argsort(_compute_hilbert_positions(subvectors), axis=1)
    order = np.pad(
        order, ((0, 0), (0, n_blocks * POINTS_PER_BLOCK - n_rows)), mode="edge"
    )

    sorted_points = np.take_along_axis(subvectors, order[:, None, :], axis=2)
    by_block = sorted_points.reshape(
        n_subspaces, -1, n_blocks, POINTS_PER_BLOCK
    ).swapaxes(1, 2)
    points = by_block.reshape(n_subspaces * n_blocks, -1, POINTS_PER_BLOCK)
    counts = np.tile(
        np.minimum(n_rows - POINTS_PER_BLOCK * np.arange(n_blocks), POINTS_PER_BLOCK),
        n_subspaces,
    )
    totals = (
        points.sum(axis=2) - (POINTS_PER_BLOCK - counts)[:, None] * points[:, :, -1]
    )
    subspace_ids = np.repeat(np.arange(n_subspaces), n_blocks)
    blocks = Blocks(
        subspace_ids, counts, points.min(axis=2), points.max(axis=2), totals, points
    )
    return blocks, order.reshape(-1, POINTS_PER_BLOCK)


def compute_candidate_mask(blocks: Blocks, centroids: np.ndarray) -> np.ndarray:
    """For each block, flag the centroids of its subspace that may be nearest to a point in its box.

    Each centroid is compared with a reference: the centroid whose farthest box corner is closest.
    The difference of two squared distances is linear in the point, so its minimum also lies at a
    corner (Kanungo et al., 2002).
    """
    block_centroids = centroids[blocks.part]
    dist_low, dist_high = (
        np.square(bound[:, None] - block_centroids)
        for bound in (blocks.low, blocks.high)
    )
    reference = (
        np.maximum(dist_low, dist_high).sum(axis=2).argmin(axis=1)[:, None, None]
    )
    deltas = (
        dist - np.take_along_axis(dist, reference, 1) for dist in (dist_low, dist_high)
    )
    return np.minimum(*deltas).sum(axis=2) <= 0


def find_nearest_candidates(
    blocks: Blocks, centroids: np.ndarray, candidate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest candidate and squared distance. Ties go to the lowest index."""
    candidates = np.argsort(~candidate_mask, axis=1, kind="stable")
    n_candidates = candidate_mask.sum(axis=1)
    nearest = np.zeros((len(candidates), POINTS_PER_BLOCK), np.uint8)
    min_distances = np.full(nearest.shape, np.iinfo(np.int64).max)
    for i in range(n_candidates.max(initial=0)):
        active = np.flatnonzero(n_candidates > i)
        centroid_ids = candidates[active, i]
        diffs = (
            blocks.points[active]
            - centroids[blocks.part[active], centroid_ids][:, :, None]
        )
        distances = np.einsum("bap,bap->bp", diffs, diffs)
        previous_min = min_distances[active]
        nearest[active] = np.where(
            distances < previous_min, centroid_ids[:, None], nearest[active]
        )
        min_distances[active] = np.minimum(distances, previous_min)
    return nearest, min_distances


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each cell. The first axis holds the cell coordinates.

    Based on Skilling, "Programming the Hilbert Curve" (2004). A cell's coordinates may use at most
    64 bits in total.
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # A set bit inverts the first axis's lower bits; a clear bit swaps them with this axis's.
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ low_bits_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros(axes.shape[1:], np.uint64)
    parity = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            index <<= 1
            index |= parity
    return index


def _compute_hilbert_positions(subvectors: np.ndarray) -> np.ndarray:
    """Return Hilbert indices on a grid that spans the points' range with many cells per point."""
    leading_dims = subvectors[:, :32]
    bits = min(max(20 // leading_dims.shape[1], 2), 8)
    offsets = leading_dims - leading_dims.min(axis=2, keepdims=True)
    cells = offsets * ((1 << bits) / (offsets.max(axis=2, keepdims=True) + 1))
    return hilbert_index(cells.astype(np.uint8).swapaxes(0, 1), bits)
