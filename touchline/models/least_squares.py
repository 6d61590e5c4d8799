"""Least squares regression from cross-product sums, aggregated in one pass within the JVM."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from touchline.functions.columns import ColumnOrName, alias_columns, column
from touchline.functions.scores import weighted_sum
from touchline.schemas import to_ddl
from touchline.sources.scratch import materialize

# Directions whose variance, relative to the inputs' scale, is below this are treated as constant.
_RANK_TOLERANCE = 1e-11

_FIT_COLUMNS = {
    "n_rows": "bigint",
    "mse": "double",
    "r2": "double",
    "intercept": "double",
    "coefficients": "array<double>",
}


@dataclass(frozen=True)
class LinearFit:
    """The least squares fit, with an intercept, whose coefficients have the minimum L2 norm."""

    n_rows: int
    mse: float
    r2: float | None
    intercept: float
    coefficients: list[float]


@dataclass(frozen=True)
class FixedEffectsFit:
    """A minimum-norm least squares fit with one indicator variable per level.

    ``effects`` holds each ``level`` and its ``effect``.
    """

    intercept: float
    coefficients: list[float]
    effects: DataFrame


def fit_linear(
    df: DataFrame, inputs: Sequence[ColumnOrName], targets: Sequence[str]
) -> dict[str, LinearFit | None]:
    """Fit one model per target, on the rows where neither it nor any input is missing.

    A target with no such rows maps to ``None``.
    """
    target_values = array(*map(column, targets))
    exploded_df = df.select("*", posexplode(target_values).alias("_place", "_target"))
    sums = dict(
        _aggregate_cross_products(exploded_df, ["_place"], inputs, "_target").collect()
    )
    return {
        target: _solve_linear_fit(sums[index], len(inputs)) if index in sums else None
        for index, target in enumerate(targets)
    }


def fit_linear_by_group(
    df: DataFrame, by: Sequence[str], inputs: Sequence[ColumnOrName], target: str
) -> DataFrame:
    """Return one row per group with the fields of its ``LinearFit``. Groups may be of any size."""
    sums_df = _aggregate_cross_products(df, by, inputs, target)
    arrow_types = [
        pa.int64(),
        pa.float64(),
        pa.float64(),
        pa.float64(),
        pa.list_(pa.float64()),
    ]
    n_inputs = len(inputs)

    def solve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [
                _solve_linear_fit(group_sums, n_inputs)
                for group_sums in batch["sums"].to_pylist()
            ]
            result = batch.drop_columns(["sums"])
            for name, arrow_type in zip(_FIT_COLUMNS, arrow_types):
                values = [getattr(fit, name) for fit in fits]
                result = result.append_column(name, pa.array(values, arrow_type))
            yield result

    return sums_df.mapInArrow(
        solve_groups, to_ddl({**dict(sums_df.dtypes[:-1]), **_FIT_COLUMNS})
    )


def fit_fixed_effects(
    df: DataFrame, inputs: Sequence[ColumnOrName], level: ColumnOrName, target: str
) -> FixedEffectsFit | None:
    """Fit on the inputs plus one indicator per level, or return ``None`` if no row is complete.

    The indicator columns are never built. Coefficients come from the within-level covariance and
    each level's effect from its means, so the query plan is the same for any number of levels.
    """
    sums_df = _aggregate_cross_products(
        df.withColumn("_level", column(level)), ["_level"], inputs, target
    )
    levels_df = materialize(sums_df, "level-sums")
    sums, n_inputs = col("sums"), len(inputs)
    means = [sums[index] / sums[0] for index in range(n_inputs + 2)]
    mean_products = [a * b for a, b in combinations_with_replacement(means, 2)]
    terms = (
        [sums[index] for index in range(len(mean_products))],
        [sums[0] * p for p in mean_products],
        mean_products,
    )
    totals = levels_df.agg(*(array(*map(F.sum, row)) for row in terms)).first()
    if totals[0][0] is None:
        return None

    moments, weighted_moments, unweighted_moments = (
        _build_moment_matrix(row, n_inputs) for row in totals
    )
    mean_of_means = unweighted_moments[0, 1:]
    between_scatter = totals[2][0] * (
        unweighted_moments[1:, 1:] - np.outer(mean_of_means, mean_of_means)
    )
    coefficients = _solve_min_norm(
        (moments - weighted_moments)[1:, 1:], moments, between_scatter
    )
    intercept = float(mean_of_means[-1] - coefficients @ mean_of_means[:-1])
    effect = means[-1] - weighted_sum(means[1:-1], coefficients.tolist(), intercept)
    effects_df = levels_df.select(col("_level").alias("level"), effect.alias("effect"))
    return FixedEffectsFit(intercept, coefficients.tolist(), effects_df)


def _aggregate_cross_products(
    df: DataFrame, by: Sequence[str], inputs: Sequence[ColumnOrName], target: str
) -> DataFrame:
    """Compute the upper triangle of the Gram matrix of (1, inputs, target) for each group."""
    values = (column(value).cast("double") for value in [lit(1), *inputs, target])
    terms = {f"_term{index}": value for index, value in enumerate(values)}
    complete_df = df.select(*by, *alias_columns(terms)).dropna(subset=list(terms))
    products = (
        F.sum(a * b) for a, b in combinations_with_replacement(map(col, terms), 2)
    )
    return complete_df.groupBy(*by).agg(array(*products).alias("sums"))


def _build_moment_matrix(sums: Sequence[float], n_inputs: int) -> np.ndarray:
    """Build the symmetric second-moment matrix from upper-triangle cross-product sums."""
    moments = np.zeros((n_inputs + 2, n_inputs + 2))
    moments[np.triu_indices(n_inputs + 2)] = np.divide(sums, sums[0])
    return moments + np.triu(moments, 1).T


def _solve_min_norm(
    covariance: np.ndarray, moments: np.ndarray, between_scatter: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm least squares coefficients.

    ``between_scatter``, the between-level scatter matrix, includes the level effects in the norm.
    """
    # Determine rank on inputs scaled to equal magnitude, so that their units do not matter.
    scale = np.sqrt(np.diag(moments)[1:-1])
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[:-1, :-1] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    eigenvectors = eigenvectors / scale[:, None]
    range_space = eigenvectors[:, is_nonzero]
    null_space = eigenvectors[:, ~is_nonzero]
    coefficients = range_space @ (
        range_space.T @ covariance[:-1, -1] / eigenvalues[is_nonzero]
    )
    # Moving within the null space changes no fitted value, so pick the offset with minimum norm.
    basis = np.linalg.qr(null_space).Q
    norm_matrix = np.eye(len(scale)) + between_scatter[:-1, :-1]
    rhs = basis.T @ (between_scatter[:-1, -1] - norm_matrix @ coefficients)
    return coefficients + basis @ np.linalg.solve(basis.T @ norm_matrix @ basis, rhs)


def _solve_linear_fit(sums: Sequence[float], n_inputs: int) -> LinearFit:
    n_rows = sums[0]
    moments = _build_moment_matrix(sums, n_inputs)
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    coefficients = _solve_min_norm(covariance, moments, np.zeros_like(covariance))
    variance = covariance[-1, -1]
    mse = max(float(variance - coefficients @ covariance[:-1, -1]), 0.0)
    r2 = (
        float(1 - mse / variance)
        if variance > _RANK_TOLERANCE * moments[-1, -1]
        else None
    )
    intercept = float(means[-1] - coefficients @ means[:-1])
    return LinearFit(int(n_rows), mse, r2, intercept, coefficients.tolist())
