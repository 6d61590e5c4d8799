"""Vectorized tokenization and n-gram hashing of Arrow text batches, for use in Spark tasks.

Values from all texts are stored in one flat NumPy array. A parallel array, ``row_indices``, maps
each value to its source row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_texts_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of about ``n_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = find_run_starts(end_offsets // n_bytes).tolist()
    return list(map(slice, starts, [*starts[1:], len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize on ASCII whitespace and return (row indices, vocabulary indices, vocabulary)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != pc.index(encoded.dictionary, "").as_py()
    return (
        pc.list_parent_indices(tokens).to_numpy()[is_word],
        indices[is_word],
        encoded.dictionary,
    )


def digests(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _SPLITMIX64_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX64_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(
    row_indices: np.ndarray, codes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's row index and hash. Texts shorter than ``ngram_size`` yield one."""
    if not len(codes):
        return row_indices, codes
    positions = np.arange(len(codes)) + row_indices * ngram_size
    padded = np.zeros(positions[-1] + ngram_size, np.uint64)
    padded[positions] = codes
    hashes = np.zeros(positions[-1] + 1, np.uint64)
    for offset in range(ngram_size):
        hashes *= _GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    is_start = np.zeros(len(codes), bool)
    end_row_indices = row_indices[ngram_size - 1 :]
    is_start[: len(end_row_indices)] = (
        row_indices[: len(end_row_indices)] == end_row_indices
    )
    is_start[find_run_starts(row_indices)] = True
    return row_indices[is_start], mix64(hashes[positions[is_start]])


def deduplicate_per_group(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values per row index, in ascending order. Sorts ``values`` in place."""
    starts = find_run_starts(row_indices).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        values[start:end].sort()
    unique_positions = find_run_starts(row_indices, values)
    return row_indices[unique_positions], values[unique_positions]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive values that are equal in every column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive runs of values into binary blobs, which Spark treats as opaque bytes."""
    offsets = (
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack_binary(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blobs created by ``pack_binary`` into row indices and values."""
    values = np.frombuffer(b"".join(blobs.to_pylist()), dtype)
    counts = pc.binary_length(blobs).to_numpy() // values.itemsize
    return np.repeat(np.arange(len(blobs)), counts), values
