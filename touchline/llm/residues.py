"""Exact integer inner products at the speed of float32 matrix multiplication.

A residue number system represents an integer by its residues modulo several primes. The residues
are small enough for float32 to multiply and add without rounding. Each signed result is then
reconstructed from its residues by the Chinese remainder theorem, in Garner's mixed-radix form.
"""

from collections.abc import Iterator
from itertools import accumulate
from operator import mul

import numpy as np

# The largest primes below 256. Their product still fits in 63 bits.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)

# Residues are at most 125 in magnitude, so a sum of this many products stays below 2**24, where
# float32 is exact.
_MAX_EXACT_TERMS = 1024

_SCORES_PER_BATCH = 1 << 20


def inner_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(row_slice, left[row_slice] @ right.T)`` for each batch of rows in ``left``."""
    n_dims = left.shape[1]
    max_magnitude = int(np.abs(left).sum(axis=1).max(initial=0)) * int(
        np.abs(right).max(initial=0)
    )
    primes = select_primes(max_magnitude)
    chunks = [
        slice(start, start + _MAX_EXACT_TERMS)
        for start in range(0, n_dims, _MAX_EXACT_TERMS)
    ]
    right_by_prime = [
        _centered_residues(right, prime).astype(np.float32).T for prime in primes
    ]

    batch_size = max(_SCORES_PER_BATCH // max(len(right), 1), 1)
    for start in range(0, len(left), batch_size):
        row_slice = slice(start, start + batch_size)
        scores = 0
        modulus = 1
        for prime, right_residues in zip(primes, right_by_prime):
            left_residues = _centered_residues(left[row_slice], prime).astype(
                np.float32
            )
            products = sum(
                (left_residues[:, chunk] @ right_residues[chunk]).astype(np.int64)
                for chunk in chunks
            )
            correction = _centered_residues(products - scores, prime)
            scores += (
                _centered_residues(correction * pow(modulus, -1, prime), prime)
                * modulus
            )
            modulus *= prime
        yield row_slice, scores


def select_primes(max_magnitude: int) -> tuple[int, ...]:
    """Return the fewest ``PRIMES`` that uniquely represent ``[-max_magnitude, max_magnitude]``."""
    for count, modulus in enumerate(accumulate(PRIMES, mul), start=1):
        if modulus > 2 * max_magnitude:
            return PRIMES[:count]
    raise ValueError(f"products of up to {max_magnitude} do not fit into 64 bits")


def _centered_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues closest to zero, so that their mixed-radix sum has the correct sign."""
    return values - (values + prime // 2) // prime * prime
