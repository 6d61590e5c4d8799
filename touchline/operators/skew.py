"""Utilities for skewed tables, where one key may account for a large share of the rows.

Size estimates only select the execution plan. Every plan returns the same rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    lit,
    spark_partition_id,
    xxhash64,
)

from touchline.functions.columns import ColumnOrName, alias_columns
from touchline.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.touchline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Above this many stored bytes per allowed row and column, treat a table as large and skip the count.
_BYTES_PER_CELL = 2

# Typical input split size. Also the typical Parquet row group, which cannot be split across tasks.
SPLIT_BYTES = 128 << 20

_BLOCK_ROWS = 1024

# Expected number of sampled rows for a group at the size limit.
_PROBE_SAMPLE_ROWS = 200

# Target rows per task when aggregating and sorting regular (non-hot) groups.
TASK_ROWS = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession) -> int:
    """Return a task count that uses every core and keeps a large table's partitions manageable."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task handles (at least 2)."""
    return max(
        int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))), 2
    )


def _get_source_plans(df: DataFrame) -> list[JavaObject]:
    """Return the logical plan leaf of each table that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_size_in_bytes(source: JavaObject) -> int:
    """Return Spark's size estimate, which is a very large value if the size is unknown."""
    return source.stats().sizeInBytes()


@lru_cache(maxsize=1024)
def _count_parquet_rows(spark: SparkSession, paths: str, stored_bytes: int) -> int:
    """Count rows from Parquet footers. A change in ``stored_bytes`` invalidates the cached count."""
    reader = spark.read.schema("_none int").option("recursiveFileLookup", "true")
    return reader.parquet(*paths.split("\0")).coalesce(1).count()


def is_small(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is within the per-group row limit.

    Parquet can compress any number of identical rows into a few bytes, so small files also get a
    row count.
    """
    max_rows = get_max_group_rows(df.sparkSession)

    def is_within_limit(source: JavaObject) -> bool:
        size = _get_size_in_bytes(source)
        if size > source.output().size() * max_rows * _BYTES_PER_CELL:
            return False
        if (
            source.nodeName() != "LogicalRelation"
            or source.relation().toString() != "parquet"
        ):
            return True
        paths = source.relation().location().rootPaths().mkString("\0")
        return _count_parquet_rows(df.sparkSession, paths, size) <= max_rows

    return not df.isStreaming and all(map(is_within_limit, _get_source_plans(df)))


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df, label)


def repartition_by_key(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Repartition a possibly single-split input by key across all cores, for costly per-row work."""
    if df.isStreaming or all(
        _get_size_in_bytes(source) <= SPLIT_BYTES for source in _get_source_plans(df)
    ):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    return df


def repartition_by_block(scan_df: DataFrame) -> DataFrame:
    """Apply ``repartition_by_key`` to a Parquet scan with no unique key, in blocks of adjacent rows."""
    return repartition_by_key(scan_df, floor(col("_metadata.row_index") / _BLOCK_ROWS))


def aggregate_partial_sketches(
    df: DataFrame, by: Sequence[str], sketches: Mapping[str, Column]
) -> DataFrame:
    """Compute a bounded number of partial sketches per group, for the caller to merge.

    Each input split keeps its own task, and salting means no task merges the sketches of all splits.
    """
    salt = spark_partition_id() % get_task_count(df.sparkSession)
    return (
        df.withColumn("_lane", salt)
        .groupBy(*by, "_lane")
        .agg(*alias_columns(sketches))
        .drop("_lane")
    )


def repartition_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Co-locate the rows of each output partition, splitting large partitions across tasks."""
    if is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)
    return df.hint("rebalance", *by)


def build_hot_group_condition(df: DataFrame, by: Sequence[str]) -> Column | None:
    """Return a predicate matching groups too large for one task, or ``None`` if there are none.

    It matches at most one group per shuffle partition. Any further group is smaller than an
    average partition, which every task has to handle anyway.
    """
    return _detect_hot_groups(df, by)[0]


def _detect_hot_groups(df: DataFrame, by: Sequence[str]) -> tuple[Column | None, int]:
    """Return the hot-group predicate and the other groups' estimated row count (0 if ``df`` is small)."""
    if is_small(df):
        return None, 0
    max_rows = get_max_group_rows(df.sparkSession)
    sample_threshold = min(max_rows, _PROBE_SAMPLE_ROWS)
    group_hash = xxhash64(*by)
    counts_df = (
        df.sample(sample_threshold / max_rows, seed=0)
        .select(group_hash.alias("group"))
        .rollup("group")
        .count()
    )
    largest_df = counts_df.filter(col("count") > sample_threshold).orderBy(
        desc("count"), "group"
    )
    hot_counts = dict(largest_df.take(get_shuffle_partitions(df.sparkSession) + 1))
    # Hashes are never null, so the null key holds the rollup's grand total.
    regular_count = hot_counts.pop(None, 0) - sum(hot_counts.values())
    return (
        group_hash.isin(list(hot_counts)) if hot_counts else None
    ), regular_count * max_rows // sample_threshold


def apply_per_group(
    df: DataFrame,
    by: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(df, hot)`` to regular and hot groups separately. It must not mix groups.

    Regular groups are partitioned by ``by`` first, so all aggregations and windows on those keys
    share one shuffle. Hot groups keep their existing partitioning and must stay distributed.
    ``sized_by`` is a table with the same keys whose groups are cheaper to measure and no smaller.

    A large table gets one task per ``TASK_ROWS`` rows. Adaptive query execution would size tasks by
    compressed bytes, but the transform's hash tables and sorts need many times that in memory.
    """
    is_hot, regular_row_count = _detect_hot_groups(
        df if sized_by is None else sized_by, by
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_args = (
        [max(parallelism, regular_row_count // TASK_ROWS)]
        if regular_row_count > TASK_ROWS
        else []
    )
    if is_hot is None:
        return transform(df.repartition(*partition_args, *by), False)
    regular_df = transform(df.filter(~is_hot).repartition(*partition_args, *by), False)
    return regular_df.unionByName(transform(df.filter(is_hot), True))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregated lookup with about one row per key.

    A large lookup is materialized first. Spark then broadcasts it only if its files are small.
    Otherwise it reshuffles both sides, which AQE needs in order to split a hot key: it skips
    skew-join optimization when one side comes directly from an aggregation on the same keys.
    """
    return df.join(materialize_if_large(lookup_df, "lookup"), list(join_keys), how)


def semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join keys occur at least once in ``other_df``.

    A large table is first filtered to the range of those keys, enabling Parquet data skipping.
    """
    keys_df = materialize_if_large(other_df.select(*join_keys).distinct(), "keys")
    candidates_df = df if is_small(df) else _filter_to_key_range(df, keys_df)
    return candidates_df.join(keys_df, list(join_keys), "left_semi")


def _filter_to_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    # Collect the bounds as strings so that time zone conversion cannot shift them.
    ranges = (
        array(F.min(name), F.max(name)).cast("array<string>")
        for name in keys_df.columns
    )
    for (name, dtype), bounds in zip(keys_df.dtypes, keys_df.agg(*ranges).first()):
        df = df.filter(col(name).between(*(lit(bound).cast(dtype) for bound in bounds)))
    return df


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column], hot: bool
) -> DataFrame:
    """Add group-level aggregates to every row. Grouping keys must not be null."""
    if hot:
        hot_df = materialize_if_large(df, "hot-groups")
        return join_lookup(
            hot_df, hot_df.groupBy(*by).agg(*alias_columns(aggregates)), by
        )
    window = Window.partitionBy(*by)
    return df.withColumns({name: agg.over(window) for name, agg in aggregates.items()})
