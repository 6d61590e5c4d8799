"""Column profiling: missing values, distributions and frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    bround,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from touchline.functions.columns import column
from touchline.functions.numbers import finite_or_null
from touchline.operators.frames import nullify_non_finite
from touchline.operators.skew import aggregate_partial_sketches

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Padding on each side of a zero-width range: relative to the value, or absolute if it is zero.
_CONSTANT_RANGE_MARGIN = 0.001


def _unpivot_measures(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    unpivoted = df.unpivot(list(group_cols), list(measures), "measure", "value")
    return unpivoted.withColumn("value", finite_or_null(col("value").cast("double")))


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count null or non-finite values per column, ranked so ``place`` 1 has the most."""
    counts = nullify_non_finite(df).agg(
        count("*").alias("n_rows"),
        array(*(count(column(name)) for name in df.columns)).alias("n_known"),
        lit(df.columns).alias("column_name"),
    )
    sorted_counts = sort_array(arrays_zip("n_known", "column_name"))
    n_missing = col("n_rows") - col("col.n_known")
    return counts.select("n_rows", posexplode(sorted_counts)).select(
        "col.column_name",
        "n_rows",
        n_missing.alias("n_missing"),
        bround(try_divide(100.0 * n_missing, "n_rows"), 2).alias("missing_pct"),
        (col("pos") + 1).alias("place"),
    )


def summarize(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the row count, missing count, mean, minimum and maximum per group and measure."""
    return (
        _unpivot_measures(df, group_cols, measures)
        .groupBy(*group_cols, "measure")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_missing"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def histogram(df: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each measure's finite values in equal-width bins, including empty bins.

    Bins are closed on the right, and the first bin also includes the minimum.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    values = _unpivot_measures(df, [], measures).filter("value IS NOT NULL")
    min_val, max_val = F.min("value"), F.max("value")
    margin = _CONSTANT_RANGE_MARGIN * when(min_val < max_val, 0).when(
        min_val == 0, 1
    ).otherwise(F.abs(min_val))
    bounds = (min_val - margin).alias("lo"), (max_val + margin).alias("hi")
    ranges = values.groupBy("measure").agg(*bounds)

    lo = col("lo")
    width = col("hi") - col("lo")
    bin_number = col("bin")
    raw_bin = ceil(bins * (col("value") - lo) / width).cast("int")
    # Safe to broadcast: there is only one row per measure.
    binned = values.join(broadcast(ranges), "measure")
    binned = binned.withColumn("bin", least(greatest(raw_bin, lit(1)), lit(bins)))
    bin_counts = (
        binned.groupBy("measure", "lo", "hi", "bin")
        .count()
        .groupBy("measure", "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    return bin_counts.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        "measure",
        "bin",
        (lo + (bin_number - 1) * width / bins).alias("lower_edge"),
        (lo + bin_number * width / bins).alias("upper_edge"),
        zeroifnull(try_element_at("counts", bin_number)).alias("n_values"),
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of the finite values per group and measure, without interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]
    values = _unpivot_measures(df, group_cols, measures).filter("value IS NOT NULL")
    summary = values.groupBy(*group_cols, "measure").agg(
        lit(list(percentiles)).alias("pct"),
        count("*").alias("n_values"),
        percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimate"),
    )
    exploded = summary.select(
        *group_cols, "measure", "n_values", inline(arrays_zip("pct", "estimate"))
    )
    return exploded.select(summary.columns)


def find_frequent_values(df: DataFrame, col_name: str, share: float) -> DataFrame:
    """Find values that make up roughly ``share`` or more of a column's non-null rows, in one pass.

    All values with a frequency of at least ``share`` are reported, and none below ``share / 2``. A
    fixed-size frequent-items sketch bounds the error of each frequency by ``share / 4``.
    """
    k = int(2 / share)
    max_tracked = k * 20
    sketch = call_function(
        "approx_top_k_accumulate", column(col_name), lit(max_tracked)
    )
    non_null = df.filter(column(col_name).isNotNull())
    partials = aggregate_partial_sketches(
        non_null, [], {"sketch": sketch, "n_rows": count("*")}
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", merged, lit(k))
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    grouped = partials.groupBy(lit(True))
    summary = grouped.agg(top_k.alias("leaders"), F.sum("n_rows").alias("total_rows"))
    candidates = summary.select(
        inline("leaders").alias(col_name, "estimated_rows"), "total_rows"
    )
    return candidates.filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
