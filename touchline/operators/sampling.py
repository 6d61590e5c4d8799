"""Random splits and batches of exact size that repeat however the input is ordered or divided."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 23
TRAIN_SHARE = Fraction(4, 5)

# A draw is a hash of this many bits. Each counting pass settles some more of them, until few
# enough draws are left in question to look at them one by one.
_HASH_BITS = 63
_BITS_PER_PASS = 10
_FEW_DRAWS = 4096

_MIXING_STEPS = 4

SplitSizes = Callable[[int], dict[str, int]]


def train_test(rows: int, train_share: Fraction = TRAIN_SHARE) -> dict[str, int]:
    """Sizes of a two-way split. A fraction of a row goes to the test set."""
    train = math.floor(rows * train_share)
    return {"train": train, "test": rows - train}


def train_validation_test(
    rows: int, train_share: Fraction = TRAIN_SHARE
) -> dict[str, int]:
    """Sizes of a three-way split. Held-out rows are halved, and an odd one goes to the test set."""
    train, held_out = train_test(rows, train_share).values()
    return {
        "train": train,
        "validation": held_out // 2,
        "test": held_out - held_out // 2,
    }


@dataclass(frozen=True)
class SplitResult:
    """Rows with a ``split`` column, and the number of keys that each of its values was given to."""

    rows: DataFrame
    sizes: dict[str, int]


def random_split(
    df: DataFrame,
    key: Sequence[str],
    sizes: SplitSizes = train_test,
    seed: int = DEFAULT_SEED,
    units: DataFrame | None = None,
) -> SplitResult:
    """Split rows at random into parts of exactly the given sizes, without sorting or moving them.

    Keys must be distinct, unless ``units`` lists the distinct ones; rows of one key then stay
    together. Each key draws a seeded hash, and a part takes all draws between two borders.
    """
    draw = shiftrightunsigned(xxhash64(lit(seed), *key), 1)
    draws = (df if units is None else units).select(draw.alias("draw"))
    open_bits = _HASH_BITS - _BITS_PER_PASS
    buckets = _count_by_bucket(draws, open_bits)
    counts = sizes(sum(buckets.values()))

    parts = [name for name, count in counts.items() if count] or list(counts)[:1]
    starts = accumulate(counts[name] for name in parts)
    split = lit(parts[0])
    for name, start in zip(parts[1:], starts):
        split = when(
            draw >= _find_hash_at_rank(start, draws, buckets, open_bits), name
        ).otherwise(split)
    return SplitResult(df.withColumn("split", split), counts)


def _count_by_bucket(draws: DataFrame, open_bits: int) -> dict[int, int]:
    """How many draws agree in all but their last bits, in ascending order."""
    return dict(sorted(draws.groupBy(shiftright("draw", open_bits)).count().collect()))


def _find_hash_at_rank(
    rank: int, draws: DataFrame, buckets: dict[int, int], open_bits: int
) -> int:
    """The draw with exactly ``rank`` smaller ones, found by narrowing down its bucket."""
    for bucket, size in buckets.items():
        if rank < size:
            break
        rank -= size
    if rank == 0:
        return bucket << open_bits
    if open_bits == 0:
        raise ValueError(
            "rows that draw the same hash cannot be split: are their keys distinct?"
        )
    inside = draws.filter(shiftright("draw", open_bits) == bucket)
    open_bits = 0 if size <= _FEW_DRAWS else max(open_bits - _BITS_PER_PASS, 0)
    return _find_hash_at_rank(
        rank, inside, _count_by_bucket(inside, open_bits), open_bits
    )


def with_shuffled_index(
    df: DataFrame, index: str, rows: int, seed: Column
) -> DataFrame:
    """Replace an index that runs from 0 to ``rows`` - 1 by its place in a random order.

    Each value of ``seed`` gives its own order, and no row is moved or sorted for any of them. The
    indexes are laid out in a square grid whose lines and columns are then rotated in turns, each
    by a hash of its own number. Rotations lose no cell, so neither do all of them together (a
    Feistel network: Black and Rogaway 2002).
    """
    width = math.isqrt(max(rows - 1, 0)) + 1
    line, cell = col("_line"), col("_cell")
    line_length = least(lit(width), rows - line * width)
    column_length = floor((rows - 1 - cell) / width) + 1

    grid = df.withColumns(
        {"_line": floor(col(index) / width), "_cell": col(index) % width}
    )
    for step in range(_MIXING_STEPS):
        for moving, fixed, length in (
            ("_cell", line, line_length),
            ("_line", cell, column_length),
        ):
            turn = pmod(xxhash64(lit(f"{moving}{step}"), seed, fixed), length)
            grid = grid.withColumn(moving, pmod(col(moving) + turn, length))
    return grid.withColumn(index, line * width + cell).drop("_line", "_cell")
