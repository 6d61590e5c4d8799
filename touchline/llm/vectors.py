"""Integer quantisation of embeddings, so that distances and inner products are exact."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains

QUANTISATION_SCALE = 256


def is_usable(vector: str = "embedding") -> Column:
    """Return whether a vector is non-null and has only finite components."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    non_finite_checks = [
        array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)
    ]
    return (
        non_finite_checks[0] | non_finite_checks[1] | non_finite_checks[2]
    ).eqNullSafe(False)


def quantise_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int, scale: int
) -> np.ndarray:
    """Quantise valid vectors to matrix rows of floor(scale * x), zero-padded to ``width``.

    Raises if a vector is longer than ``width``, or so large that a squared distance could overflow
    64 bits.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(scale * pc.list_flatten(vectors).to_numpy().astype(np.float64))
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a vector has {lengths.max()} components, but there is room for {width}"
        )
    if np.abs(values).max(initial=0) * math.sqrt(width) > 2**30:
        raise ValueError(f"the components are too large to be scaled by {scale}")
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows, preserving order. The last may be smaller."""
    pending = []
    for batch in batches:
        buffered = pa.Table.from_batches([*pending, batch])
        while len(buffered) >= n_rows:
            yield buffered[:n_rows]
            buffered = buffered[n_rows:]
        pending = buffered.to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
