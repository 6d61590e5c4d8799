"""Exact Jaccard similarity self-join over word shingles, using parity sketches.

1. *Prefilter.* Segment digests are matched in packed arrays. A text that shares too few segments
   with other texts cannot have a match, which eliminates most texts.
2. *Deduplicate.* Identical shingle sets are merged into one node.
3. *Pigeonhole join.* A node that may differ from a match in k tokens joins on its k + 1 rarest
   segments per size band. Segments are grouped into cells by the lowest node that contains them, so
   any two similar nodes share a cell and candidate pairs are never materialized.
4. *Verify.* Cells are split into tiles of bounded size. The first pass sends each set to about one
   tile and finds edges there. The second pass compares only nodes that are still in different
   components, which leaves almost no work for a large cluster of near-duplicates. Its tiles carry
   only bit sketches, and a full set is fetched only for the blocks in which Hamming distances
   indicate a possible match.

See ``screening`` for step 1 and ``parity`` for the sketches. Shingles are stored as 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm import batches
from touchline.llm.components import connected_components, with_component
from touchline.llm.expressions import ceil_div, floor_div, index_range
from touchline.llm.parity import JaccardThreshold
from touchline.llm.screening import screened
from touchline.llm.tables import (
    deduplicate_by_row_key,
    settle,
    materialize_with_cleanup,
    exclude_by_row_key,
)
from touchline.operators.skew import get_task_count

# Added to each set's token count, so that the number of sets per block is also bounded.
_TOKEN_OVERHEAD_PER_SET = 512

# One in this many sets is also assigned to a second block of its cell, to connect the blocks.
_BRIDGE_NODE_INTERVAL = 8

# A sketch is at most 1/16 the size of its set, so a tile can hold sketches for this many blocks.
_BLOCKS_PER_SKETCH_GROUP = 16

_ROWS_PER_BATCH = 1 << 16


class JaccardJoin(NamedTuple):
    """``membership``: ``doc_id``, ``representative_id``. ``pairs``: ``left_id``, ``right_id``."""

    membership: DataFrame
    pairs: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    block_tokens: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``doc_id`` and ``text`` row.

    A text's shingle set holds its distinct ``width``-word n-grams, with A-Z lowercased; a shorter
    text is a single shingle. Two texts are linked when their Jaccard similarity is at least
    ``threshold_pct`` percent, and ``component_id`` is the smallest id in the connected component.
    A task compares at most two blocks of about ``block_tokens`` shingles at a time; this setting
    never affects the result.

    Null and blank texts have no shingles and no links. Texts are never truncated. Each input row is
    evaluated on its own text and yields one output row, even if the row or its id is duplicated.
    Rows with a null id are linked as usual, but null is never chosen over another id as the
    component id. Other columns are ignored. Empty input yields empty output.
    """
    return _compute_clusters(
        docs, width, JaccardThreshold(threshold_pct), block_tokens
    ).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    block_tokens: int = 1 << 19,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows with that id and identical text are deduplicated to one. Different texts that tie for the
    smallest id are all kept, including in a cluster whose ids are all null. Texts without words are
    always kept. See ``cluster_near_duplicates``.
    """
    clusters = _compute_clusters(
        docs, width, JaccardThreshold(threshold_pct), block_tokens
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    key_counts = (
        clusters.filter(is_canonical & (col("n_shingles") > 0)).groupBy("row").count()
    )
    duplicate_keys = settle(key_counts.filter("count > 1").select("row"), "repeated")
    unique_docs = exclude_by_row_key(
        docs, clusters.filter(~is_canonical).select("row").union(duplicate_keys)
    )
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(deduplicate_by_row_key(docs, duplicate_keys))
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    block_tokens: int = 1 << 19,
) -> JaccardJoin:
    """Return every similar pair, for when clusters are not enough. See ``cluster_near_duplicates``.

    Texts with identical shingle sets are represented by their smallest id. Each similar pair of
    representatives is listed once, with the smaller id first. Rows with a null id are dropped.
    """
    similarity = JaccardThreshold(threshold_pct)
    screened_docs = settle(
        screened(docs.dropna(subset="doc_id"), width, similarity), "screened"
    )
    nodes = settle(_deduplicate_sets(screened_docs), "sets")
    singletons = _assign_candidate_cells(nodes, similarity).withColumn(
        "component", col("node")
    )
    tiles = _build_cross_component_tiles(singletons, nodes, similarity, block_tokens)

    def find_similar_pairs(
        node_ids: np.ndarray, shingle_sets: list[np.ndarray]
    ) -> np.ndarray:
        return np.sort(
            node_ids[np.fromiter(similarity.pairs(shingle_sets), (np.intp, 2))]
        )

    node_pairs = _compare_within_tiles(tiles, nodes, find_similar_pairs).distinct()
    id_lookup = nodes.select("node", "first_id")
    id_pairs = node_pairs.join(id_lookup.toDF("one", "a"), "one").join(
        id_lookup.toDF("other", "b"), "other"
    )
    pairs = id_pairs.select(
        least("a", "b").alias("left_id"), greatest("a", "b").alias("right_id")
    )
    membership = _map_fingerprints_to_ids(
        screened_docs, nodes.select("fingerprint", "first_id"), "representative_id"
    )
    return JaccardJoin(membership.select("doc_id", "representative_id"), pairs)


def _compute_clusters(
    docs: DataFrame, width: int, similarity: JaccardThreshold, block_tokens: int
) -> DataFrame:
    build_clusters = partial(
        _assign_component_ids, docs, width, similarity, block_tokens
    )
    return materialize_with_cleanup(docs.sparkSession, build_clusters, "classes")


def _assign_component_ids(
    docs: DataFrame, width: int, similarity: JaccardThreshold, block_tokens: int
) -> DataFrame:
    screened_docs = settle(screened(docs, width, similarity), "screened")
    nodes = settle(_deduplicate_sets(screened_docs), "sets")
    cells = settle(_assign_candidate_cells(nodes, similarity), "cells")

    first_pass = connected_components(
        _links(_build_initial_tiles(cells, block_tokens), nodes, similarity)
    )
    remaining_tiles = _build_cross_component_tiles(
        with_component(cells, first_pass), nodes, similarity, block_tokens
    )
    components = connected_components(
        first_pass.union(_links(remaining_tiles, nodes, similarity))
    )

    members = settle(
        with_component(nodes.drop("shingles", "sketch"), components), "members"
    )
    component_ids = settle(
        members.groupBy("component").agg(F.min("first_id").alias("name")), "names"
    )
    id_lookup = members.join(component_ids, "component").select("fingerprint", "name")
    return _map_fingerprints_to_ids(screened_docs, id_lookup, "component_id")


def _map_fingerprints_to_ids(
    screened_docs: DataFrame, names: DataFrame, name: str
) -> DataFrame:
    """Look up each row's id by fingerprint; rows without a fingerprint use their own ``doc_id``."""
    has_fingerprint = isnotnull("fingerprint")
    matched = screened_docs.filter(has_fingerprint).join(
        names.toDF("fingerprint", name), "fingerprint"
    )
    singletons = screened_docs.filter(~has_fingerprint).withColumn(
        name, col("row.doc_id")
    )
    return matched.unionByName(singletons).select(
        "row", "row.doc_id", "n_shingles", name
    )


def _deduplicate_sets(screened_docs: DataFrame) -> DataFrame:
    by_fingerprint = screened_docs.filter("fingerprint is not null").groupBy(
        "fingerprint"
    )
    first_values = (
        first(name).alias(name) for name in ("n_shingles", "shingles", "sketch")
    )
    distinct_sets = by_fingerprint.agg(
        F.min("row.doc_id").alias("first_id"), *first_values
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _assign_candidate_cells(
    nodes: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return ``node``, ``weight`` and ``cell``, such that any two similar nodes share a cell."""

    def extract_segments(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            for row_slice in batches.slice_texts_by_bytes(batch["shingles"]):
                row_indices, shingles = batches.unpack_binary(
                    batch["shingles"][row_slice], np.uint64
                )
                segments = similarity.segments(row_indices, shingles)
                yield pa.record_batch(
                    {
                        "node": batch["node"][row_slice].take(segments.owners),
                        "weight": np.bincount(row_indices)[segments.owners]
                        + _TOKEN_OVERHEAD_PER_SET,
                        "band": segments.bands,
                        "needed": segments.needed,
                        "digest": segments.digests.view(np.int64),
                    }
                )

    schema = "node long, weight long, band long, needed long, digest long"
    segments = nodes.select("node", "shingles").mapInArrow(extract_segments, schema)
    digest_counts = segments.groupBy("digest").agg(
        F.count("*").alias("n"), F.min("node").alias("cell")
    )
    shared_segments = segments.join(
        settle(digest_counts.filter("n > 1"), "segments"), "digest"
    )
    segment_counts = shared_segments.groupBy(
        "node", "weight", "band", "needed", "n", "cell"
    ).count()

    # Prefix filter: a match shares `needed` of a node's segments, so at least one of them is
    # outside the needed - 1 most frequent.
    by_frequency_desc = Window.partitionBy("node", "band").orderBy(desc("n"), "cell")
    ranked = segment_counts.withColumn("rank", F.sum("count").over(by_frequency_desc))
    return ranked.filter("rank >= needed").select("node", "weight", "cell").distinct()


def _hash_to_block(count: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), count)


def _build_initial_tiles(cells: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each node to one block of its lowest cell, and a few bridge nodes to two."""
    primary_cells = cells.groupBy("node", "weight").agg(F.min("cell").alias("cell"))
    n_blocks = ceil_div(F.sum("weight"), block_tokens).alias("blocks")
    cell_sizes = (
        primary_cells.groupBy("cell")
        .agg(n_blocks, F.count("*").alias("n"))
        .filter("n > 1")
    )
    bridge_block = when(
        _hash_to_block(lit(_BRIDGE_NODE_INTERVAL), 1) == 0, _hash_to_block("blocks", 2)
    )
    node_blocks = array_distinct(
        array_compact(array(_hash_to_block("blocks"), bridge_block))
    )
    tiles = transform(node_blocks, lambda block: xxhash64("cell", block))
    return primary_cells.join(settle(cell_sizes, "cell-sizes"), "cell").select(
        "node", col("node").alias("component"), tiles.alias("tiles")
    )


def _build_cross_component_tiles(
    members: DataFrame,
    nodes: DataFrame,
    similarity: JaccardThreshold,
    block_tokens: int,
) -> DataFrame:
    """Build tiles for node pairs with a shared cell, different components and similar sketches.

    Sketches are compared in groups of blocks. Only groups that contain outsiders are paired, both
    with each other and with groups of insiders (see ``_assign_blocks_by_leader``).
    """

    def filter_by_sketch(*columns: tuple) -> np.ndarray:
        *scalar_columns, sketches = columns
        node, component, leader, block, sizes, is_outsider, is_mirrored = map(
            np.array, scalar_columns
        )
        in_upper_group = (
            block // _BLOCKS_PER_SKETCH_GROUP == block.max() // _BLOCKS_PER_SKETCH_GROUP
        )
        left_rows = np.flatnonzero(is_outsider & (is_mirrored | ~in_upper_group))
        block_ids, block_idx = np.unique(block, return_inverse=True)
        has_candidate = np.zeros((len(node), len(block_ids)), bool)
        for left, right in similarity.near_pairs(
            sizes, sketches, left_rows, np.flatnonzero(in_upper_group)
        ):
            differs = component[left] != component[right]
            has_candidate[left[differs], block_idx[right[differs]]] = has_candidate[
                right[differs], block_idx[left[differs]]
            ] = True
        rows, candidate_idx = np.nonzero(has_candidate)
        low, high = np.sort([block[rows], block_ids[candidate_idx]], axis=0).astype(
            np.uint64
        )
        tile = batches.mix64(leader[rows].astype(np.uint64)) + (low << 32 | high)
        return np.column_stack([node[rows], component[rows], tile.view(np.int64)])

    group = floor_div(col("block"), _BLOCKS_PER_SKETCH_GROUP)
    n_outsider_groups, n_groups = (
        ceil_div(col(n), _BLOCKS_PER_SKETCH_GROUP) for n in ("outside", "blocks")
    )
    with_sketches = _assign_blocks_by_leader(members, block_tokens).join(nodes, "node")
    group_pairs = with_sketches.withColumn(
        "other",
        explode(
            index_range(
                when(group < n_outsider_groups, n_groups).otherwise(n_outsider_groups)
            )
        ),
    )
    tiles = group_pairs.select(
        struct("leader", least(group, "other"), greatest(group, "other")).alias("tile"),
        *("node", "component", "leader", "block", "n_shingles", "is_outsider"),
        (group == col("other")).alias("is_mirrored"),
        "sketch",
    )
    candidates = _apply_per_tile(
        tiles, filter_by_sketch, ["node", "component", "tile"], "block"
    )
    return (
        settle(candidates, "survivors").withColumn("tiles", array("tile")).drop("tile")
    )


def _assign_blocks_by_leader(members: DataFrame, block_tokens: int) -> DataFrame:
    """Assign the nodes of multi-component cells to numbered blocks, keyed by ``leader``.

    A cell's ``leader`` is its largest component. Cells with the same leader are merged, so that a
    node is not replicated to each of them. Insiders need not be compared with each other there:
    they are either the leader's component or, if more numerous, the nodes that are already compared
    under one larger leader. Of the ``blocks``, the first ``outside`` hold the remaining nodes, the
    outsiders.
    """
    members = settle(members, "cell-members")
    component_sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    cell_components = members.select("cell", "component").distinct()
    leader = F.max(struct("size", "component"))["component"].alias("leader")
    by_cell = cell_components.join(
        settle(component_sizes, "sizes"), "component"
    ).groupBy("cell")
    mixed_cells = settle(
        by_cell.agg(leader, F.count("*").alias("n")).filter("n > 1"), "divided"
    )

    leader_nodes = settle(
        members.join(mixed_cells, "cell").drop("cell", "n").distinct(), "led"
    )
    leader_nodes = settle(_with_outsider_flag(leader_nodes), "outsiders")
    is_outsider = col("is_outsider")

    def count_blocks(condition: Column) -> Column:
        return ceil_div(F.sum(when(condition, col("weight"))), block_tokens)

    block_counts = leader_nodes.groupBy("leader").agg(
        count_blocks(is_outsider).alias("outside"),
        count_blocks(~is_outsider).alias("inside"),
    )
    n_outside = col("outside")
    n_inside = col("inside")
    block = when(is_outsider, _hash_to_block(n_outside)).otherwise(
        n_outside + _hash_to_block(n_inside)
    )
    with_counts = leader_nodes.join(settle(block_counts, "block-counts"), "leader")
    return with_counts.withColumns({"block": block, "blocks": n_outside + n_inside})


def _with_outsider_flag(leader_nodes: DataFrame) -> DataFrame:
    leader = col("leader")
    largest_leader = F.max(struct("count", leader)).over(Window.partitionBy("node"))[
        "leader"
    ]
    candidate_groups = when(col("component") == leader, leader), nullif(
        largest_leader, leader
    )
    with_counts = leader_nodes.join(
        settle(leader_nodes.groupBy(leader).count(), "followers"), "leader"
    )
    with_groups = with_counts.select(
        *leader_nodes.columns, array_compact(array(*candidate_groups)).alias("circles")
    )
    by_group = with_groups.select(leader, explode("circles").alias("inner")).groupBy(
        leader, "inner"
    )
    insider_group = F.max(struct("count", "inner"))["inner"].alias("inner")
    joined = with_groups.join(
        settle(by_group.count().groupBy(leader).agg(insider_group), "circles"), "leader"
    )
    is_outsider = ~array_contains("circles", col("inner"))
    return joined.select(*leader_nodes.columns, is_outsider.alias("is_outsider"))


def _links(
    placed: DataFrame, nodes: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return edges between components that verified matches connect.

    Each tile yields fewer edges than it has nodes.
    """

    def merge_components(
        components: np.ndarray, shingle_sets: list[np.ndarray]
    ) -> np.ndarray:
        roots = similarity.merge_classes(components, shingle_sets)
        return np.column_stack([components, roots])[components != roots]

    return _compare_within_tiles(placed, nodes, merge_components)


def _compare_within_tiles(
    placed: DataFrame,
    nodes: DataFrame,
    compare: Callable[[np.ndarray, list[np.ndarray]], np.ndarray],
) -> DataFrame:
    """Return the pairs that ``compare`` produces from each tile's components and shingle sets."""

    def compare_tile(components: tuple[int], packed_sets: tuple[bytes]) -> np.ndarray:
        return compare(
            np.array(components),
            [np.frombuffer(packed, np.uint64) for packed in packed_sets],
        )

    tiles = (
        placed.hint("shuffle_hash")
        .join(nodes, "node")
        .select(explode("tiles").alias("tile"), "component", "shingles")
    )
    return _apply_per_tile(
        tiles.limit(0) if placed.isEmpty() else tiles, compare_tile, ["one", "other"]
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[..., np.ndarray], names: list[str], *sort_cols: str
) -> DataFrame:
    """Apply ``func`` to the other columns of each ``tile`` and return its integer rows."""

    def process_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in input_batches for row in zip(*batch.to_pydict().values())
        )
        results, n_rows = [], 0
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, *columns = zip(*tile_rows)
            if len(result := func(*columns)):
                results.append(result)
                n_rows += len(result)
            if n_rows >= _ROWS_PER_BATCH:
                yield to_record_batch(results)
                results, n_rows = [], 0
        if results:
            yield to_record_batch(results)

    def to_record_batch(results: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(list(np.concatenate(results).T), names=names)

    # Tiles are compute-heavy for their size, so Spark must not coalesce small partitions.
    partitioned_df = df.repartition(get_task_count(df.sparkSession), "tile")
    sorted_df = partitioned_df.sortWithinPartitions("tile", *sort_cols)
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in names)
    )
