"""Exact running aggregates over ordered groups of any size::

    aggregates = {"points": RunningSum("pts"), "form": RollingSum("pts", 3)}
    with_running_aggregates(matches, by=["team_id", "season"], order=["kickoff"], aggregates=aggregates)

Regular groups use a single window. A hot group is range-partitioned into slices that are windowed
in parallel, and each slice's results are then merged with the partial aggregates of the others.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    reverse,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.columns import ColumnOrName
from touchline.operators.skew import apply_per_group, get_shuffle_partitions
from touchline.sources.scratch import materialize


def _cumulative_frame(window: WindowSpec, inclusive: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(ABC):
    """Base running aggregate. ``over`` defines it; the other methods extend it across slices."""

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate over an ordered window."""

    @abstractmethod
    def closing(self) -> Column:
        """Return the partial aggregate for an entire slice."""

    def carried(self, partial: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the partial aggregates of its group's slices."""
        return F.sum(partial).over(_cumulative_frame(slice_window))

    def merged(self, local_value: Column, carry: Column) -> Column:
        """Merge the slice-local value with ``carry``, which is null if nothing carries over."""
        return local_value + zeroifnull(carry)


class PrecedingRowCount(RunningAggregate):
    """Count of the rows before the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.count("*").over(_cumulative_frame(window))

    def closing(self) -> Column:
        return F.count("*")


class FollowingRowCount(RunningAggregate):
    """Count of the rows after the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.count("*").over(_unbounded_frame(window)) - row_number().over(window)

    def closing(self) -> Column:
        return F.count("*")

    def carried(self, partial: Column, slice_window: WindowSpec) -> Column:
        total = F.sum(partial)
        return total.over(_unbounded_frame(slice_window)) - total.over(
            _cumulative_frame(slice_window, inclusive=True)
        )


@dataclass(frozen=True, eq=False)
class RunningSum(RunningAggregate):
    """Sum over preceding rows, plus the current row if ``inclusive``. Nulls count as 0."""

    value: ColumnOrName
    inclusive: bool = False

    def over(self, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(self.value).over(_cumulative_frame(window, self.inclusive))
        )

    def closing(self) -> Column:
        return F.sum(self.value)


@dataclass(frozen=True, eq=False)
class RunningMax(RunningAggregate):
    """Maximum over preceding rows, or null if they have no non-null value."""

    value: ColumnOrName

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(_cumulative_frame(window))

    def closing(self) -> Column:
        return F.max(self.value)

    def carried(self, partial: Column, slice_window: WindowSpec) -> Column:
        return F.max(partial).over(_cumulative_frame(slice_window))

    def merged(self, local_value: Column, carry: Column) -> Column:
        return greatest(local_value, carry)


@dataclass(frozen=True, eq=False)
class RollingSum(RunningAggregate):
    """Sum over ``count`` rows ending at the previous row, or at the current row if ``inclusive``.

    Nulls count as 0 but still occupy a position in the window.
    """

    value: ColumnOrName
    count: int
    inclusive: bool = False

    def __post_init__(self):
        if self.count < 1:
            raise ValueError(f"count must be at least 1, not {self.count}")

    @property
    def _reach(self) -> int:
        return self.count - self.inclusive

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(-self._reach, 0 if self.inclusive else -1)
        return zeroifnull(F.sum(self.value).over(frame))

    def closing(self) -> Column:
        """Collect the slice's last ``count`` values, latest first."""
        item = struct("_after", zeroifnull(self.value).alias("value"))
        return sort_array(collect_list(when(col("_after") < self.count, item)))["value"]

    def carried(self, partial: Column, slice_window: WindowSpec) -> Column:
        # Slices are never empty, so looking back `count` slices always covers the window.
        tails = collect_list(partial).over(slice_window.rowsBetween(-self.count, -1))
        return flatten(reverse(tails))

    def merged(self, local_value: Column, carry: Column) -> Column:
        num_missing = self._reach - col("_before")
        prior_values = when(num_missing > 0, F.slice(carry, 1, num_missing.cast("int")))
        return coalesce(
            aggregate(prior_values, local_value, lambda acc, x: acc + x), local_value
        )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add one column per aggregate. The ``order`` key must be unique within each group."""
    return apply_per_group(
        df,
        by,
        lambda groups_df, hot: apply_running_aggregates(
            groups_df, by, order, aggregates, hot
        ),
        sized_by,
    )


def apply_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    hot: bool,
) -> DataFrame:
    """Add running aggregates to groups already classified as hot or not, as in ``apply_per_group``."""
    if hot:
        return _aggregate_in_slices(df, by, order, aggregates)
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumns({name: agg.over(window) for name, agg in aggregates.items()})


def _aggregate_in_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_key = [*by, "_slice"]
    partitioned_df = (
        df.repartitionByRange(*by, *order)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
    )
    local_aggs = {f"_own_{name}": agg for name, agg in aggregates.items()}
    position_aggs = {"_before": PrecedingRowCount(), "_after": FollowingRowCount()}
    # Spark resamples range bounds for every job, so materialize the slices before reading them twice.
    sliced_df = materialize(
        apply_running_aggregates(
            partitioned_df, slice_key, order, local_aggs | position_aggs, hot=False
        ),
        "slices",
    )

    partials_df = sliced_df.groupBy(*slice_key).agg(
        *(agg.closing().alias(name) for name, agg in local_aggs.items())
    )
    slice_window = Window.partitionBy(*by).orderBy("_slice")
    carry_df = partials_df.select(
        struct(*slice_key).alias("_piece"),
        F.count("*").over(_unbounded_frame(slice_window)).alias("_slices"),
        *(
            agg.carried(col(name), slice_window).alias(f"_carried{name}")
            for name, agg in local_aggs.items()
        ),
    )
    # Safe to broadcast: each range boundary splits at most one group, which leaves fewer than
    # two rows per shuffle partition.
    broadcast_carry_df = broadcast(carry_df.filter("_slices > 1"))
    merged_columns = {
        name: agg.merged(col(f"_own_{name}"), col(f"_carried_own_{name}"))
        for name, agg in aggregates.items()
    }
    merged_df = sliced_df.join(
        broadcast_carry_df, struct(*slice_key) == col("_piece"), "left"
    ).withColumns(merged_columns)
    return merged_df.drop("_slice", *local_aggs, *position_aggs, *carry_df.columns)


def with_row_index(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a contiguous, zero-based row index in the given order.

    Range partitions are sorted, numbered and materialized in parallel. Only each partition's first
    id and row count are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(position_columns), "numbered")

    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, start = {}, 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = start - first_id
        start += size
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return numbered_df.withColumn(name, col("_id") + offset_array[col("_range")]).drop(
        *position_columns
    )
