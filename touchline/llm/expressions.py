"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

from touchline.functions.columns import ColumnOrName

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def matches(text: ColumnOrName, pattern: Column | str) -> Column:
    """Return all regex matches in order. Null text is treated as empty."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this binding, Spark inlines a column into any ``transform`` or ``filter`` lambda that
    references it and re-evaluates it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(length: Column) -> Column:
    """Return the array 0, 1, ..., ``length - 1``, or an empty array if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def total(values: ColumnOrName, data_type: str = "bigint") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down without floating-point error."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return floor_div(dividend + divisor - 1, divisor)
