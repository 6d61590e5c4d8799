"""Exchange values between the two rows that describe opposite sides of the same event."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lag, lead, when

from touchline.operators.skew import build_hot_group_condition


def with_counterpart(
    df: DataFrame,
    keys: Sequence[str],
    event_col: str,
    party_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the other row of the same event, using one shuffle and no self-join.

    Rows are counterparts when exactly two share a non-null event and their parties differ.
    ``columns`` maps each new column to the counterpart's source column; unpaired rows get nulls.

    Rows with a null or hot event key cannot be paired, so they are salted by ``keys`` to avoid
    skew.
    """
    needs_salt = isnull(event_col)
    if (is_hot := build_hot_group_condition(df, [event_col])) is not None:
        needs_salt |= is_hot
    salted = df.withColumn("_scatter", when(needs_salt, F.hash(*keys)))

    window = Window.partitionBy(event_col, "_scatter").orderBy(party_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_rows = count("*").over(full_window)

    def get_counterpart(name: str) -> Column:
        return coalesce(lead(name).over(window), lag(name).over(window))

    is_paired = (
        isnull("_scatter")
        & (n_rows == 2)
        & (get_counterpart(party_col) != col(party_col))
    )
    new_cols = {
        name: when(is_paired, get_counterpart(source))
        for name, source in columns.items()
    }
    return salted.withColumns(new_cols).drop("_scatter")
