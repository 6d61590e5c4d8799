"""Parse numbers from untrusted strings. Invalid and non-finite values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, zeroifnull

from touchline.functions.columns import ColumnOrName, column

# Validate before casting, because Spark's cast also accepts strings such as "1d" or "0x1p3".
_DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\s*\z"
_INTEGER_PATTERN = r"^-?\d+\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, or return null."""
    text = column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a string as an integer. "2" and "2.0" are valid, while "1.5" becomes null."""
    text = column(text)
    as_decimal = text.try_cast("decimal(38, 18)")
    is_integral = text.rlike(_DECIMAL_PATTERN) & (as_decimal % 1 == 0)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)).when(
        is_integral, as_decimal.try_cast(data_type)
    )


def total(value: ColumnOrName) -> Column:
    """Sum a column, treating nulls as 0 so that the result is never null."""
    return zeroifnull(F.sum(value))
