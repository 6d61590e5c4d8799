"""Parity sketches for Jaccard similarity joins over sets of 64-bit tokens.

Each set is treated as a vector of 2**64 bits with one bit set per token. The Hamming distance
between two such vectors equals the size of the sets' symmetric difference, and XOR-ing bits
together can only lower that distance. The vector is compressed in two ways:

* into segments with one XOR digest each, used as join keys. Sets that differ in at most k tokens
  differ in at most k segments, so any k + 1 segments of one set include a match in the other;
* into a sketch of a few bits per token, whose Hamming distance filters out most of the join's
  false positives.

Based on Arasu et al., "Efficient Exact Set-Similarity Joins" (2006), and Mitzenmacher et al.,
"Efficient Estimation for High Similarities using Odd Sketches" (2014).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from touchline.llm.batches import find_run_starts, mix64

# Maximum set size in band 0. Each subsequent band doubles both the size and the segment count.
FIRST_BAND_SIZE = 512

# Using more than the required k + 1 segments lets a set skip its most frequent ones.
_SEGMENTS_PER_DIFFERENCE = 1.75

_SKETCH_BITS_PER_TOKEN = 4
_SKETCH_WORDS_PER_BATCH = 1 << 17


class Segments(NamedTuple):
    """Parallel arrays with one entry per set, band and non-empty segment."""

    owners: np.ndarray
    bands: np.ndarray
    digests: np.ndarray
    # Minimum number of the set's segments in this band that any similar set must share.
    needed: np.ndarray


@dataclass(frozen=True)
class JaccardThreshold:
    """Treats two sets as similar when their intersection is at least ``percent`` of their union."""

    percent: int

    def __post_init__(self):
        if not 60 <= self.percent <= 100:
            raise ValueError(f"percent must be from 60 to 100, not {self.percent}")

    def max_difference(self, size, other_size):
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def holds(self, tokens: np.ndarray, other_tokens: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(tokens, other_tokens, assume_unique=True))
        return 100 * n_shared >= self.percent * (
            len(tokens) + len(other_tokens) - n_shared
        )

    def segments(self, set_indices: np.ndarray, tokens: np.ndarray) -> Segments:
        """Compute the segments of sorted token sets.

        Two sets are matched in the size band of the larger one, so a set near a band boundary is
        also segmented for the next band.
        """
        sizes = np.bincount(set_indices)
        max_match_sizes = 100 * sizes // self.percent
        own_bands = _get_size_band(sizes)
        next_bands = _get_size_band(max_match_sizes)
        parts = []
        for bands, selection in (
            (own_bands, slice(None)),
            (next_bands, (next_bands > own_bands)[set_indices]),
        ):
            match_sizes = np.minimum(max_match_sizes, FIRST_BAND_SIZE << bands)
            max_diffs = self.max_difference(sizes, match_sizes)
            parts.append(
                self._segments_in(
                    bands, max_diffs, set_indices[selection], tokens[selection]
                )
            )
        return Segments(*map(np.concatenate, zip(*parts)))

    def _segments_in(
        self,
        bands: np.ndarray,
        max_diffs: np.ndarray,
        set_indices: np.ndarray,
        tokens: np.ndarray,
    ) -> Segments:
        first_band_max_diff = max(
            self.max_difference(FIRST_BAND_SIZE, FIRST_BAND_SIZE), 1
        )
        prefix_bits = (
            math.ceil(math.log2(_SEGMENTS_PER_DIFFERENCE * first_band_max_diff)) + bands
        )
        starts = find_run_starts(
            set_indices, tokens >> (64 - prefix_bits).astype(np.uint64)[set_indices]
        )
        digests = np.bitwise_xor.reduceat(mix64(tokens), starts)
        segment_counts = np.bincount(set_indices[starts], minlength=len(bands))

        # Similar sets may match only on empty segments, so both emit a sentinel digest for those.
        sparse_sets = np.flatnonzero(
            (segment_counts > 0) & (segment_counts <= max_diffs)
        )
        set_indices = np.concatenate([set_indices[starts], sparse_sets])
        digests = np.concatenate([digests, np.zeros(len(sparse_sets), np.uint64)])
        min_shared = np.maximum(segment_counts - max_diffs, 1)
        salts = mix64(bands.astype(np.uint64) + 1)
        return Segments(
            set_indices,
            bands[set_indices],
            digests ^ salts[set_indices],
            min_shared[set_indices],
        )

    def merge_classes(
        self, cluster_ids: np.ndarray, sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Assign each connected component of similar sets its lowest cluster ID.

        Sets already in the same cluster are not compared, so n near-duplicates take about n
        comparisons.
        """
        cluster_ids = cluster_ids.copy()
        is_candidate = self._sketch_filter(sets)
        for i, tokens in enumerate(sets):
            other_indices = i + np.flatnonzero(cluster_ids[i:] != cluster_ids[i])
            for j in (
                other_indices[is_candidate(i, other_indices)]
                if len(other_indices)
                else ()
            ):
                low_id, high_id = sorted((cluster_ids[i], cluster_ids[j]))
                if low_id != high_id and self.holds(tokens, sets[j]):
                    cluster_ids[cluster_ids == high_id] = low_id
        return cluster_ids

    def pairs(self, sets: Sequence[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield the indices of every pair of similar sets."""
        is_candidate = self._sketch_filter(sets)
        for i, tokens in enumerate(sets):
            other_indices = np.arange(i + 1, len(sets))
            candidates = other_indices[is_candidate(i, other_indices)]
            yield from ((i, j) for j in candidates if self.holds(tokens, sets[j]))

    def near_pairs(
        self,
        sizes: np.ndarray,
        sketches: Sequence[bytes],
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs, each a ``left`` index and a greater ``right`` index.

        Candidates are selected using only their sketches from ``build_foldable_sketches``. The
        sketch widths of similar sets differ by at most a factor of two.
        """
        widths = np.array([len(sketch) // 8 for sketch in sketches])

        def fold_sketches(indices: np.ndarray, width: int) -> np.ndarray:
            words = np.frombuffer(b"".join(sketches[i] for i in indices), np.uint64)
            return np.bitwise_xor.reduce(
                words.reshape(len(indices), -1, width), axis=1
            ).T.copy()

        for width_pair in product(set(widths[left]), set(widths[right])):
            if max(width_pair) > 2 * min(width_pair):
                continue
            left_indices = left[widths[left] == width_pair[0]]
            right_indices = right[widths[right] == width_pair[1]]
            left_words = fold_sketches(left_indices, min(width_pair))
            right_words = fold_sketches(right_indices, min(width_pair))
            batch_size = max(_SKETCH_WORDS_PER_BATCH // right_words.size, 1)
            for start in range(0, len(left_indices), batch_size):
                right_start = np.searchsorted(right_indices, left_indices[start])
                left_batch = left_indices[start : start + batch_size, None]
                right_batch = right_indices[right_start:]
                diff_bits = (
                    left_words[:, start : start + batch_size, None]
                    ^ right_words[:, None, right_start:]
                )
                distances = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint32)
                is_candidate = distances <= self.max_difference(
                    sizes[left_batch], sizes[right_batch]
                )
                rows, columns = np.nonzero(is_candidate & (left_batch < right_batch))
                yield left_batch[rows, 0], right_batch[columns]

    def _sketch_filter(
        self, sets: Sequence[np.ndarray]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a prefilter that compares one set against others with no false negatives."""
        sizes = np.array([len(tokens) for tokens in sets])
        sketches = build_bit_sketches(sets)

        def is_candidate(index: int, other_indices: np.ndarray) -> np.ndarray:
            distances = np.bitwise_count(sketches[other_indices] ^ sketches[index]).sum(
                axis=1
            )
            return distances <= self.max_difference(sizes[index], sizes[other_indices])

        return is_candidate


def build_bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one sketch per set, as a row of 64-bit words.

    The Hamming distance between two rows never exceeds the size of the sets' symmetric difference.
    """
    sizes = [len(tokens) for tokens in sets]
    width = _SKETCH_BITS_PER_TOKEN * max(sizes) // 64 + 1
    tokens = np.concatenate(sets)
    word_indices = np.repeat(np.arange(len(sets)) * width, sizes) + (
        tokens // 64 % width
    ).astype(np.int64)
    sketches = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (tokens % 64))
    return sketches.reshape(len(sets), width)


def build_foldable_sketches(
    set_indices: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sketches of all sets and the width of each in 64-bit words.

    Widths are powers of two, so XOR-ing the halves of a sketch gives the next narrower sketch.
    """
    max_widths = np.maximum(_SKETCH_BITS_PER_TOKEN * np.bincount(set_indices) // 64, 1)
    widths = 1 << np.log2(max_widths).astype(np.int64)
    word_indices = (np.cumsum(widths) - widths)[set_indices] + (tokens >> 6).view(
        np.int64
    ) % widths[set_indices]
    sketches = np.zeros(widths.sum(), np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (tokens % 64))
    return sketches, widths


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(FIRST_BAND_SIZE << np.arange(32), sizes)
