"""Training examples, hash-partitioned into shards of bounded size and cached as matrices."""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from touchline.functions.columns import ColumnOrName, column
from touchline.operators.skew import get_task_count

# Rows per shard. Together with the batch size, this sets how many steps run before the weights are
# averaged.
SHARD_ROWS_SETTING = "spark.touchline.shardRows"
DEFAULT_SHARD_ROWS = 4_000

# Maximum number of partial sums merged at one node of the tree aggregation.
_FAN_IN = 64

Sums = Sequence[np.ndarray | float]
CombineFn = Callable[[Sums, Sums], Sums]


def add_sums(left: Sums, right: Sums) -> Sums:
    return [a + b for a, b in zip(left, right, strict=True)]


@dataclass(frozen=True)
class Shard:
    """Inputs ``x`` (one column per example), targets ``y`` and each example's ``part`` label."""

    number: int
    x: np.ndarray
    y: np.ndarray
    part: np.ndarray

    def __len__(self) -> int:
        return len(self.y)

    def take(self, chosen: np.ndarray | slice) -> "Shard":
        """Return the examples selected by a boolean mask, an index array or a slice."""
        x = np.ascontiguousarray(self.x[:, chosen])
        return Shard(self.number, x, self.y[chosen], self.part[chosen])


@dataclass(frozen=True)
class ShardedDataset:
    """Cached shards of examples, reused across training passes."""

    inputs: tuple[str, ...]
    blocks: DataFrame
    rows: int
    shards: int
    partitions: int

    @property
    def rows_per_task(self) -> float:
        return self.rows / self.partitions

    def total(
        self, map_fn: Callable[[Shard], Sums], combine: CombineFn = add_sums
    ) -> Sums:
        """Run one pass: apply ``map_fn`` to each shard and tree-reduce the results with ``combine``."""
        n_fields = len(self.inputs) + 2

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in zip(*batch.columns))
            return _combine_results(
                (map_fn(_deserialize_shard(*block, n_fields)) for block in blocks),
                combine,
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = (
                pickle.loads(sums.as_py()) for batch in batches for sums in batch[0]
            )
            return _combine_results(results, combine)

        partials_df, n_partitions = (
            self.blocks.mapInArrow(aggregate_partition, "sums binary"),
            self.partitions,
        )
        while n_partitions > _FAN_IN:
            n_partitions = math.ceil(n_partitions / _FAN_IN)
            partials_df = partials_df.repartition(n_partitions).mapInArrow(
                merge_partials, "sums binary"
            )
        return reduce(
            combine, (pickle.loads(row.sums) for row in partials_df.collect())
        )


def shard_count(spark: SparkSession, rows: int) -> int:
    """Return the number of shards for ``rows`` examples.

    It depends only on the row count and ``SHARD_ROWS_SETTING``, so cluster size never affects the
    trained model.
    """
    return math.ceil(
        rows / int(spark.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))
    )


@contextmanager
def sharded(
    df: DataFrame,
    key: Sequence[str],
    inputs: Sequence[str] | Mapping[str, ColumnOrName],
    target: str,
    rows: int,
    part: ColumnOrName | None = None,
) -> Iterator[ShardedDataset]:
    """Shard and cache ``df`` for the duration of the ``with`` block.

    ``df`` must hold about ``rows`` examples, and at least one, with no missing values. Rows are
    assigned by a hash of the unique ``key``, so shards are balanced and are recomputed identically
    after executor loss. ``inputs`` lists column names or maps names to expressions. ``part`` is an
    integer label, such as a split or season, that lets passes distinguish examples; it defaults
    to 0.
    """
    n_shards = shard_count(df.sparkSession, rows)
    n_partitions = min(n_shards, get_task_count(df.sparkSession))

    input_columns = inputs.values() if isinstance(inputs, Mapping) else inputs
    values = map(column, [*input_columns, target, lit(0) if part is None else part])
    key_hash = xxhash64(*key)
    hashed_df = df.select(
        pmod(key_hash, n_shards).cast("int").alias("shard"),
        key_hash.alias("draw"),
        *(
            value.cast("double").alias(f"value{index}")
            for index, value in enumerate(values)
        ),
    )
    groups = hashed_df.repartitionById(n_partitions, "shard").groupBy("shard")
    blocks_df = groups.applyInArrow(_serialize_shard, "shard int, matrix binary")
    blocks_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield ShardedDataset(tuple(inputs), blocks_df, rows, n_shards, n_partitions)
    finally:
        blocks_df.unpersist()


def _serialize_shard(rows: pa.Table) -> pa.Table:
    matrix = np.stack(
        [values.to_numpy() for values in rows.sort_by("draw").columns[2:]]
    )
    if not np.isfinite(matrix).all():
        raise ValueError("examples must not hold nulls or non-finite numbers")
    return pa.table({"shard": rows["shard"][:1], "matrix": [matrix.tobytes()]})


def _deserialize_shard(number: pa.Scalar, block: pa.Scalar, n_fields: int) -> Shard:
    matrix = np.frombuffer(block.as_py()).reshape(n_fields, -1)
    return Shard(number.as_py(), matrix[:-2], matrix[-2], matrix[-1])


def _combine_results(
    results: Iterator[Sums], combine: CombineFn
) -> Iterator[pa.RecordBatch]:
    if (first := next(results, None)) is not None:
        yield pa.record_batch(
            {"sums": [pickle.dumps(list(reduce(combine, results, first)))]}
        )
