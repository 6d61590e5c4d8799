"""Resolve chains of linked rows to their terminal nodes, for chains of any length.

Both implementations use pointer jumping: each pass replaces a link's target with that target's own
target, so a chain of n links takes about log2(n) passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from touchline.operators.frames import union_by_name
from touchline.operators.skew import apply_per_group
from touchline.sources.scratch import materialize

_CHAIN_ENDS_SCHEMA = "scope bigint, node bigint, last bigint, hops bigint"


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Find each chain's terminal node, given integer columns ``scope``, ``node`` and ``target``.

    A node links to its target only if that node exists in the same scope. Rows for the same node
    must be exact duplicates. Returns one row per node with ``scope``, ``node``, the ``last`` node
    reached and the number of ``hops``. The last two are null if the chain enters a cycle.
    """

    def resolve(df: DataFrame, hot: bool) -> DataFrame:
        if hot:
            return _resolve_with_joins(df)
        return df.sortWithinPartitions("scope").mapInArrow(
            _resolve_partition, _CHAIN_ENDS_SCHEMA
        )

    return apply_per_group(links.select("scope", "node", "target"), ["scope"], resolve)


def _resolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve batches sorted by scope, buffering only the last scope, which may span batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        scopes = combined["scope"].to_numpy()
        last_scope_start = np.searchsorted(scopes, scopes[-1])
        yield _resolve_batch(combined[:last_scope_start])
        pending = combined[last_scope_start:]
    if pending is not None:
        yield _resolve_batch(pending)


def _resolve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    nodes, first_idx = np.unique(batch["node"].to_numpy(), return_index=True)
    batch = batch.take(first_idx)
    scopes = batch["scope"].to_numpy()
    targets = batch["target"].fill_null(0).to_numpy()
    target_idx = np.searchsorted(nodes, targets).clip(max=len(nodes) - 1)
    has_target = batch["target"].is_valid().to_numpy(zero_copy_only=False)
    is_linked = (
        has_target & (nodes[target_idx] == targets) & (scopes[target_idx] == scopes)
    )

    pointers = np.where(is_linked, target_idx, np.arange(len(nodes)))
    hops = is_linked.astype(np.int64)
    for _ in range(len(nodes).bit_length()):
        pointers, hops = pointers[pointers], hops + hops[pointers]
    has_cycle = is_linked[pointers]
    ends = {
        "last": pa.array(nodes[pointers], mask=has_cycle),
        "hops": pa.array(hops, mask=has_cycle),
    }
    return pa.record_batch({"scope": scopes, "node": nodes, **ends})


def _resolve_with_joins(df: DataFrame) -> DataFrame:
    nodes = materialize(df.distinct(), "nodes")
    targets = nodes.selectExpr("scope", "node AS target")
    # Filter out any "no target" sentinel, which would skew the join. It is usually below all
    # real IDs.
    candidates = nodes.filter(col("target") >= nodes.agg(F.min("node")).scalar())
    links = candidates.join(targets, ["scope", "target"], "left_semi")
    state, n_unfinished = _checkpoint_state(
        links.selectExpr("node", "target", "1L AS hops", "FALSE AS ended")
    )
    # Every pass resolves a node while acyclic chains remain, so no progress means only cycles
    # are left.
    prev_unfinished = None
    while n_unfinished and n_unfinished != prev_unfinished:
        prev_unfinished = n_unfinished
        state, n_unfinished = _checkpoint_state(_pointer_jump(state))

    is_unlinked = isnull("ended")
    has_ended = col("ended")
    return (
        nodes.drop("target")
        .join(state, "node", "left")
        .select(
            "scope",
            "node",
            when(is_unlinked, col("node")).when(has_ended, col("target")).alias("last"),
            when(is_unlinked, 0).when(has_ended, col("hops")).alias("hops"),
        )
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    successors = state.select(col("node").alias("target"), struct("*").alias("next"))
    advanced = (
        state.filter("NOT ended")
        .join(successors, "target", "left")
        .select(
            "node",
            coalesce("next.target", "target").alias("target"),
            (col("hops") + zeroifnull("next.hops")).alias("hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
    )
    return union_by_name(state.filter("ended"), advanced)


def _checkpoint_state(state: DataFrame) -> tuple[DataFrame, int]:
    progress = Observation()
    observed = state.observe(progress, count_if(~col("ended")).alias("unfinished"))
    return materialize(observed, "chains"), progress.get["unfinished"]
