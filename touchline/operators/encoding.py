"""One-hot (indicator) encoding of string columns, with levels inferred from the data.

Each distinct non-null value is a level, and its indicator is named ``<column>_<level>``.
Indicators are ordered by column and then by code point. Nulls are encoded as all zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, posexplode

from touchline.functions.columns import column
from touchline.operators.running import with_row_index

INDICATOR_SCHEMA = {
    "column": "string",
    "level": "string",
    "index": "int",
    "name": "string",
}


def _levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = array(*(column(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    exploded = df.select(posexplode(values).alias("column_no", "level"))
    return exploded.filter("level IS NOT NULL").distinct()


def build_indicator_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per indicator with its ``column``, ``level``, 0-based ``index`` and ``name``.

    The levels stay in a DataFrame, so there is no limit on cardinality.
    """
    source_col = lit(list(columns)).cast("array<string>")[col("column_no")]
    return with_row_index(_levels(df, columns), ["column_no", "level"], "index").select(
        source_col.alias("column"),
        "level",
        col("index").cast("int"),
        concat_ws("_", source_col, "level").alias("name"),
    )


def with_indicator_indexes(
    df: DataFrame, indicators: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` with the active indicator's index, or null (all zeros) if none.

    Spark broadcasts a saved indicator table if its files are small, and shuffles it otherwise.
    """
    for name in columns:
        levels = indicators.filter(col("column") == name).select("level", "index")
        df = df.join(levels.toDF(name, f"{name}_index"), name, "left")
    return df
