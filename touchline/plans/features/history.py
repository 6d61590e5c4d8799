"""Season-to-date team features: totals, means and recent form."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when

from touchline.operators.frames import latest
from touchline.operators.running import (
    RunningAggregate,
    RollingSum,
    FollowingRowCount,
    PrecedingRowCount,
    RunningSum,
    apply_running_aggregates,
)
from touchline.operators.skew import apply_per_group
from touchline.plans.results.cleaning import read_loads
from touchline.schemas import MATCH_KEY

TEAM_SEASON_KEY = ["team_id", "season"]
FORM_LENGTH = 3
RECENT_MATCH_COUNT = 5

# Map each feature name to its source column.
TOTAL_FEATURES = {
    "season_points": "pts",
    "scored_goals_season": "scored",
    "missed_goals_season": "missed",
}
MEAN_FEATURES = {
    "avg_season_points": "pts",
    "avg_scored_goals_season": "scored",
    "avg_missed_goals_season": "missed",
    "avg_xg_season": "xg",
    "avg_xga_season": "xga",
    "avg_ppda_att": "ppda_att",
    "avg_ppda_def": "ppda_def",
    "avg_ppda_allowed_att": "ppda_allowed_att",
    "avg_ppda_allowed_def": "ppda_allowed_def",
    "avg_deep": "deep",
    "avg_deep_allowed": "deep_allowed",
}
FORM_FEATURES = {
    "avgn_points": "pts",
    "avgn_scored_goals": "scored",
    "avgn_missed_goals": "missed",
}
HISTORY_FEATURES = {**TOTAL_FEATURES, **MEAN_FEATURES, **FORM_FEATURES}

# The first and the last season for which the legacy table has features.
LEGACY_SEASONS = (2014, 2021)


def build_team_history(
    loads: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    by: Sequence[str] = TEAM_SEASON_KEY,
) -> DataFrame:
    """Keep the latest loaded record per team match and add running aggregates in kickoff order.

    Deduplication and aggregation share one shuffle and one sort.
    """

    def deduplicate_and_aggregate(df: DataFrame, hot: bool) -> DataFrame:
        return apply_running_aggregates(
            latest(df, [*by, "kickoff"], ["row_id"]), by, ["kickoff"], aggregates, hot
        )

    return apply_per_group(loads, by, deduplicate_and_aggregate)


def build_season_history(
    loads: DataFrame,
    features: Collection[str] = HISTORY_FEATURES,
    inclusive: bool = False,
    form_length: int = FORM_LENGTH,
    also: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Return deduplicated matches with pre-match history features, or post-match if ``inclusive``.

    Nulls count as 0. Means divide by all matches played, and form by ``form_length`` even if fewer
    were played. ``earlier_matches`` and any aggregates in ``also`` are computed in the same pass.
    """
    sums = {
        name: (
            RollingSum(FORM_FEATURES[name], form_length, inclusive)
            if name in FORM_FEATURES
            else RunningSum(HISTORY_FEATURES[name], inclusive)
        )
        for name in features
    }
    history_df = build_team_history(
        loads, {"earlier_matches": PrecedingRowCount(), **sums, **(also or {})}
    )
    matches_played = greatest(col("earlier_matches") + int(inclusive), lit(1))
    divisors = dict.fromkeys(MEAN_FEATURES, matches_played) | dict.fromkeys(
        FORM_FEATURES, form_length
    )
    return history_df.withColumns(
        {name: col(name) / divisors.get(name, 1) for name in features}
    )


def build_legacy_history(
    loads: DataFrame,
    features: Collection[str] = HISTORY_FEATURES,
    also: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Return deduplicated matches with the legacy features, which leak each match's own result.

    A season's first match has zeros and its last two have nulls. A feature is also null if its
    source column is null for the current match or, for form features, for the entire window.
    """
    non_null_counts = {
        f"known_{name}": RollingSum(
            isnotnull(source_col).cast("int"), FORM_LENGTH, inclusive=True
        )
        for name, source_col in FORM_FEATURES.items()
    }
    aggregates = {
        "later_matches": FollowingRowCount(),
        **non_null_counts,
        **(also or {}),
    }
    history_df = build_season_history(loads, features, inclusive=True, also=aggregates)

    is_legacy_season = col("season").between(*LEGACY_SEASONS)
    is_first_match = is_legacy_season & (col("earlier_matches") == 0)
    is_populated = is_legacy_season & (col("later_matches") >= 2)
    legacy_columns = {}
    for name in features:
        source_col = HISTORY_FEATURES[name]
        has_value = (
            col(f"known_{name}") > 0 if name in FORM_FEATURES else isnotnull(source_col)
        )
        legacy_columns[name] = when(is_first_match, 0.0).when(
            is_populated & has_value, col(name)
        )
    return history_df.withColumns(legacy_columns).drop(*non_null_counts)


def with_recent_points(loads: DataFrame, count: int = RECENT_MATCH_COUNT) -> DataFrame:
    """Deduplicate and add each team's points and match count over its previous ``count`` matches."""
    aggregates = {
        "n_matches": PrecedingRowCount(),
        "n_points": RollingSum("pts", count),
    }
    history_df = build_team_history(loads, aggregates, by=["team_id"])
    return history_df.withColumn(
        "n_matches", least("n_matches", lit(count)).cast("int")
    )


def season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's match number, running totals and running means after every match."""
    history_df = build_season_history(
        read_loads(spark, data_dir), [*TOTAL_FEATURES, *MEAN_FEATURES], inclusive=True
    )
    match_no = col("earlier_matches").cast("int") + 1
    return history_df.select(
        *MATCH_KEY,
        "season",
        match_no.alias("match_no"),
        *TOTAL_FEATURES,
        *MEAN_FEATURES,
    )


def rolling_form(
    spark: SparkSession, data_dir: str, form_length: int = FORM_LENGTH
) -> DataFrame:
    """Return each team's rolling form before and after every match."""
    sums = {
        f"{name}_{suffix}": RollingSum(
            source_col, form_length, inclusive=suffix == "after"
        )
        for suffix in ("before", "after")
        for name, source_col in (
            ("points", "pts"),
            ("scored", "scored"),
            ("missed", "missed"),
        )
    }
    form_columns = ((col(name) / form_length).alias(name) for name in sums)
    return build_team_history(read_loads(spark, data_dir), sums).select(
        *MATCH_KEY, "season", *form_columns
    )


def recent_points(
    spark: SparkSession, data_dir: str, count: int = RECENT_MATCH_COUNT
) -> DataFrame:
    """Return each team's points from the ``count`` matches before every match, across seasons."""
    recent_df = with_recent_points(read_loads(spark, data_dir), count)
    return recent_df.select(*MATCH_KEY, "n_matches", "n_points")
