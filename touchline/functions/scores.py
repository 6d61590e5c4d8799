"""Column expressions for model scoring and aggregate evaluation metrics."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    covar_pop,
    exp,
    isnotnull,
    lit,
    log,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from touchline.functions.columns import ColumnOrName, column

PROBABILITY_FLOOR = 1e-15


def weighted_sum(
    inputs: Iterable[Column], weights: Iterable[Column | float], bias: Column | float
) -> Column:
    """Compute a linear unit's output: the dot product of inputs and weights, plus the bias."""
    return sum(
        (value * weight for value, weight in zip(inputs, weights, strict=True)),
        lit(bias),
    )


def softmax(logits: ColumnOrName, n_classes: int) -> list[Column]:
    """Compute a numerically stable softmax of a logits array, returning one column per class."""
    exponentials = _shifted_exponentials(column(logits), n_classes)
    denominator = sum(exponentials)
    return [value / denominator for value in exponentials]


def arg_max(values: ColumnOrName) -> Column:
    """Return the zero-based index of an array's maximum, choosing the lowest index on ties."""
    return array_position(values, array_max(values)).cast("int") - 1


def sigmoid(logit: ColumnOrName) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-column(logit)))


def share(condition: ColumnOrName) -> Column:
    """Aggregate: the fraction of rows where the condition is true, ignoring nulls."""
    return avg(column(condition).cast("double"))


def accuracy(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Aggregate: the fraction of correct predictions, ignoring null predictions and labels."""
    return share(column(prediction) == column(label))


def cross_entropy(logits: ColumnOrName, label: ColumnOrName, n_classes: int) -> Column:
    """Aggregate: the mean cross-entropy loss of a logits array, using the natural logarithm."""
    logits = column(logits)
    gap_to_max = array_max(logits) - logits[column(label)]
    return avg(log(sum(_shifted_exponentials(logits, n_classes))) + gap_to_max)


def log_loss(probability: ColumnOrName, label: ColumnOrName) -> Column:
    """Aggregate: the mean binary log loss, with P(label = 1) clipped away from 0 and 1."""
    p, label = column(probability), column(label)
    low = PROBABILITY_FLOOR
    high = 1 - PROBABILITY_FLOOR
    p = when(p < low, low).when(p > high, high).otherwise(p)
    return avg(-log(when(label == 1, p).when(label == 0, 1 - p)))


def mean_squared_error(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    """Aggregate: the mean squared difference between prediction and target."""
    return avg((column(prediction) - column(target)) ** 2)


def r_squared(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    """Aggregate: the coefficient of determination, or null if the target has zero variance."""
    variance = var_pop(_mask_where_null(prediction, target))
    return 1 - try_divide(mean_squared_error(prediction, target), variance)


def ratio_of_sums(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Aggregate: the ratio of sums over rows with a non-null numerator; null on division by 0."""
    return try_divide(F.sum(numerator), F.sum(_mask_where_null(numerator, denominator)))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: the weighted mean of non-null values, or null if their weights sum to 0."""
    return ratio_of_sums(column(value) * column(weight), weight)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: Pearson correlation, or null if either input is constant (``corr`` would fail)."""
    x, y = _mask_where_null(y, x), _mask_where_null(x, y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def _shifted_exponentials(logits: Column, n_classes: int) -> list[Column]:
    max_logit = array_max(logits)
    return [exp(logits[label] - max_logit) for label in range(n_classes)]


def _mask_where_null(other: ColumnOrName, value: ColumnOrName) -> Column:
    return when(isnotnull(other), column(value))
