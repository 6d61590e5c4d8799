"""Prefix sums within groups of any size.

The caller splits each group into consecutive buckets, identified by the ``lane`` column. Rows are
summed within their bucket, and only the per-bucket totals are combined across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, zeroifnull

from touchline.functions.columns import ColumnOrName
from touchline.llm.tables import settle
from touchline.operators.skew import get_task_count


def hash_prefix_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Bucket by a hash's leading bits. The bit count scales with the cluster and preserves order."""
    n_bits = (4 * get_task_count(spark)).bit_length()
    return (shiftright(hash_col, 64 - n_bits) + (1 << n_bits - 1)).alias("lane")


def exclusive_prefix_sum(size_col: ColumnOrName, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(size_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def compute_bucket_totals(
    df: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Return the sum of ``size_col`` for each bucket as ``lane_size``."""
    return settle(
        df.groupBy(*group_cols, "lane").agg(F.sum(size_col).alias("lane_size")), "lanes"
    )


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    size_col: str,
    bucket_totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``start`` (total size of the group's preceding rows) and ``place`` (rank in the bucket).

    Group keys and ``lane`` must not be null. If the result of ``compute_bucket_totals`` is already
    available, pass it as ``bucket_totals`` to save a pass over the data.
    """
    keys = [*group_cols, "lane"]
    bucket_totals = (
        compute_bucket_totals(df, group_cols, size_col)
        if bucket_totals is None
        else bucket_totals
    )
    bucket_start = exclusive_prefix_sum(
        "lane_size", Window.partitionBy(*group_cols).orderBy("lane")
    )
    bucket_window = Window.partitionBy(*keys).orderBy(*order_cols)
    new_columns = {
        "start": col("lane_start") + exclusive_prefix_sum(size_col, bucket_window),
        "place": row_number().over(bucket_window),
    }
    bucket_offsets = bucket_totals.select(*keys, bucket_start.alias("lane_start"))
    return df.join(bucket_offsets, keys).withColumns(new_columns).drop("lane_start")
