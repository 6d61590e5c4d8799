"""Column expressions for home/away sides, match results, outcome labels and player positions."""

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, regexp_replace, when

from touchline.functions.columns import ColumnOrName, column

DRAW_MARGIN = 0.5
WIN_LABEL = 2

# One-hot side features used by every model, mapped to the h_a value that each one encodes.
SIDE_FLAGS = {"h_a_a": "a", "h_a_h": "h"}


def side_flag(side: str, h_a: ColumnOrName = "h_a") -> Column:
    """Return 1 if ``h_a`` equals ``side`` (``h`` or ``a``), and 0 otherwise, including for null."""
    return column(h_a).eqNullSafe(side).cast("int")


def side_flags() -> dict[str, Column]:
    """Return the one-hot side columns keyed by name. Both are 0 for an unknown side."""
    return {name: side_flag(side) for name, side in SIDE_FLAGS.items()}


def opposite_side(h_a: ColumnOrName = "h_a") -> Column:
    """Swap home and away, leaving any other value unchanged."""
    h_a = column(h_a)
    return when(h_a == "h", "a").when(h_a == "a", "h").otherwise(h_a)


def outcome_label(points: ColumnOrName = "pts", max_label: int = WIN_LABEL) -> Column:
    """Map points to a class label: 0 loss, 1 draw, 2 win. Null or negative points give null."""
    points = column(points)
    return when(points >= 0, least(points, lit(max_label)))


def result_from_margin(
    goals_for: ColumnOrName, goals_against: ColumnOrName, margin: float = DRAW_MARGIN
) -> Column:
    """Return ``w`` or ``l`` if a side leads by more than ``margin``, else ``d``. Preserve nulls."""
    goal_diff = column(goals_for).cast("double") - column(goals_against)
    return (
        when(goal_diff > margin, "w")
        .when(goal_diff < -margin, "l")
        .when(goal_diff.isNotNull(), "d")
    )


def base_position(position: ColumnOrName = "position") -> Column:
    """Strip a single trailing ``R`` or ``L`` (the flank suffix) from a position code."""
    return regexp_replace(position, r"[RL]\z", "")
