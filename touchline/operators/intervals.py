"""Compute the maximum over the intervals containing each point, without a range join.

Each interval is covered by at most two aligned blocks per power-of-two length, and each point falls
in exactly one block per length. This reduces the lookup to an equi-join on blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, explode, lit, sequence


def with_interval_maximum(
    points: DataFrame,
    intervals: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add each measure's maximum over the same-group intervals containing a point, or null if none.

    ``points`` must be distinct, with a 0-based position ``place`` and their group's ``n_places``.
    ``intervals`` are half-open: ``[start, end)``.
    """

    def get_block(position: Column, level: Column) -> Column:
        return call_function("shiftright", position, level)

    def explode_levels(length: Column) -> Column:
        return explode(sequence(lit(0), F.length(F.bin(length)) - 1))

    start = col("start")
    end = col("end")
    level = col("level")
    first_block = -get_block(-start, level)
    last_block = get_block(end, level) - 1
    block_maxima = (
        intervals.withColumn("level", explode_levels(end - start))
        .filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(*group_cols, "level", "block")
        .agg(*(F.max(name).alias(name) for name in measures))
    )
    return (
        points.withColumn("level", explode_levels(col("n_places")))
        .withColumn("block", get_block(col("place"), level))
        .join(block_maxima, [*group_cols, "level", "block"], "left")
        .groupBy(*points.columns)
        .agg(*(F.max(name).alias(name) for name in measures))
    )
