"""Helpers for resolving, aliasing and naming columns."""

from collections.abc import Mapping
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, get, translate

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact name, even if it contains dots."""
    return _quoted_col(value) if isinstance(value, str) else value


@cache
def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` and ``struct``."""
    return [value.alias(name) for name, value in columns.items()]


def column_name(field: Column) -> Column:
    """Normalize a source field name to a column name: lowercase it and replace "." with "_"."""
    return translate(field, ascii_uppercase + ".", ascii_lowercase + "_")


def lookup_by_name(names: Column, values: Column, name: Column | str) -> Column:
    """Return the element of ``values`` at the index of ``name`` in ``names``, or null if absent."""
    return get(values, array_position(names, name).cast("int") - 1)
