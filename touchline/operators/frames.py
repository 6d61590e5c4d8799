"""General-purpose DataFrame utilities."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, lit, row_number
from pyspark.sql.types import DataType, StructType

from touchline.functions.columns import alias_columns, column
from touchline.functions.numbers import parse_double, parse_integer, finite_or_null
from touchline.schemas import Schema, to_ddl


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions rank lowest.

    Spark runs this as a window group limit: each task keeps one row per key before the shuffle, so
    keys with many versions cause no skew, and unused columns are pruned.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, version_cols))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def get_last_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, descending. Each task keeps at most ``n`` rows."""
    return df.orderBy(*map(desc, order_by)).limit(n)


def get_high_water_mark(df: DataFrame, name: str) -> int:
    """Return the maximum ID in a column, or 0 if there is none."""
    return df.agg(F.max(name)).first()[0] or 0


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def filter_allowed_values(
    df: DataFrame, /, **allowed: Collection[object] | None
) -> DataFrame:
    """Filter rows by per-column allowlists. ``None`` allows any value; an empty list, none."""
    for name, values in allowed.items():
        if values is not None:
            df = df.filter(column(name).isin(list(values)))
    return df


def conform_to_schema(
    df: DataFrame, schema: Schema, source_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly.

    ``source_cols`` maps schema column names to input column names where they differ.
    Missing columns and values that cannot be cast to their declared type become null.
    """
    input_types = dict(df.dtypes)
    columns = {}
    for name, dtype in schema.items():
        source = name if name in input_types else (source_cols or {}).get(name)
        if source not in input_types:
            columns[name] = lit(None).cast(dtype)
        elif input_types[source] == "string":
            columns[name] = _try_cast_column(source, dtype)
        else:
            columns[name] = column(source).try_cast(dtype)
    return df.select(alias_columns(columns))


@cache
def _try_cast_column(name: str, kind: str) -> Column:
    """Cast a string column. Cached to avoid rebuilding large expressions for every micro-batch."""
    return try_cast_text(column(name), kind)


def try_cast_text(text: Column, kind: str) -> Column:
    """Cast a string to the given type, returning null if it cannot be parsed."""
    match kind:
        case "string":
            return text
        case "double":
            return parse_double(text)
        case "int" | "bigint":
            return parse_integer(text, kind)
    return text.try_cast(kind)


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into ``parent_child`` columns. Arrays are left unchanged."""

    def flatten(name: str, value: Column, kind: DataType) -> Iterator[Column]:
        if isinstance(kind, StructType):
            for field in kind:
                yield from flatten(
                    name + separator + field.name, value[field.name], field.dataType
                )
        else:
            yield value.alias(name)

    fields = (
        flatten(field.name, column(field.name), field.dataType) for field in df.schema
    )
    return df.select([leaf for field in fields for leaf in field])


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as weights or a report."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_df(spark, [], schema)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
