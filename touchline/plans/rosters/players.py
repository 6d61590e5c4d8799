"""Season-to-date player statistics before each match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, when, zeroifnull

from touchline.functions.numbers import total
from touchline.operators.frames import nullify_non_finite, union_by_name
from touchline.operators.intervals import with_interval_maximum
from touchline.operators.running import (
    RunningMax,
    RollingSum,
    FollowingRowCount,
    PrecedingRowCount,
    RunningSum,
    apply_running_aggregates,
    with_running_aggregates,
)
from touchline.operators.skew import join_lookup, apply_per_group, get_task_count
from touchline.plans.features.history import FORM_LENGTH, TEAM_SEASON_KEY
from touchline.plans.rosters.matches import with_match_date
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table

_MATCH_ORDER = ["match_date", "match_id"]
_PLAYER_SEASON_KEY = [*TEAM_SEASON_KEY, "player_id"]
_SCORING_MEASURES = ["goals", "assists"]
_RUNNING_TOTALS = {name: RunningSum(name, inclusive=True) for name in _SCORING_MEASURES}


def _sum_per_match(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per group and match.

    All unlisted players share a placeholder id, so a player id may have several rows in a match.
    """
    return df.groupBy(*group_by, *_MATCH_ORDER).agg(
        *(total(name).alias(name) for name in measures)
    )


def compute_max_player_totals(rosters: DataFrame) -> DataFrame:
    """Compute the highest pre-match season totals of any player, per dated match and team.

    Avoids joining players to matches they did not play in. Teams with a negative count, such as a
    disallowed goal, use a more expensive code path.
    """
    team_rosters = rosters.filter("team_id IS NOT NULL")
    corrected_teams = team_rosters.filter("goals < 0 OR assists < 0").select("team_id")
    if corrected_teams.isEmpty():
        max_totals = _max_monotonic_totals(team_rosters, rosters)
    else:
        monotonic, non_monotonic = (
            join_lookup(team_rosters, corrected_teams.distinct(), ["team_id"], how)
            for how in ("left_anti", "left_semi")
        )
        max_totals = union_by_name(
            _max_monotonic_totals(monotonic, rosters),
            _max_non_monotonic_totals(non_monotonic, rosters),
        )
    top_cols = (zeroifnull(name).alias(f"top_{name}") for name in _SCORING_MEASURES)
    return max_totals.select("match_id", "team_id", "match_date", "season", *top_cols)


def _max_monotonic_totals(team_rosters: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute the highest totals as a running maximum, which requires that they never decrease."""

    def compute_running_max(df: DataFrame, is_skewed: bool) -> DataFrame:
        match_totals = _sum_per_match(df, _PLAYER_SEASON_KEY, _SCORING_MEASURES)
        totals = apply_running_aggregates(
            match_totals, _PLAYER_SEASON_KEY, _MATCH_ORDER, _RUNNING_TOTALS, is_skewed
        )
        grouped = totals.groupBy(*TEAM_SEASON_KEY, *_MATCH_ORDER)
        max_totals = grouped.agg(
            *(F.max(name).alias(name) for name in _SCORING_MEASURES)
        )
        return apply_running_aggregates(
            max_totals,
            TEAM_SEASON_KEY,
            _MATCH_ORDER,
            {n: RunningMax(n) for n in _SCORING_MEASURES},
            is_skewed,
        )

    # Most appearances change no total. Nulling their details collapses them to one row per match
    # and team, which keeps the match in the output.
    has_contribution = isnotnull("player_id") & (greatest(*_SCORING_MEASURES) > 0)
    masked_cols = (
        when(has_contribution, col(n)).alias(n)
        for n in ["roster_id", "player_id", *_SCORING_MEASURES]
    )
    contributions = team_rosters.select("match_id", "team_id", *masked_cols).distinct()
    return apply_per_group(
        with_match_date(contributions, rosters),
        ["team_id"],
        compute_running_max,
        team_rosters,
    )


def _max_non_monotonic_totals(team_rosters: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute the highest totals over validity intervals, for totals that can decrease.

    Each total is valid only until the player's next appearance.
    """
    deduplicated = team_rosters.select(
        "roster_id", "match_id", "team_id", "player_id", *_SCORING_MEASURES
    ).distinct()
    appearances = materialize(with_match_date(deduplicated, rosters), "appearances")
    match_key = [*TEAM_SEASON_KEY, *_MATCH_ORDER]
    position_aggs = {"place": PrecedingRowCount(), "later": FollowingRowCount()}
    matches = with_running_aggregates(
        appearances.select(*match_key).distinct(),
        TEAM_SEASON_KEY,
        _MATCH_ORDER,
        position_aggs,
    )
    matches = materialize(
        matches.withColumn("n_places", expr("place + later + 1")), "matches"
    )

    match_totals = _sum_per_match(
        appearances.filter("player_id IS NOT NULL"),
        _PLAYER_SEASON_KEY,
        _SCORING_MEASURES,
    )
    totals = with_running_aggregates(
        match_totals.join(matches, match_key),
        _PLAYER_SEASON_KEY,
        ["place"],
        _RUNNING_TOTALS,
    )
    totals = with_running_aggregates(
        totals, _PLAYER_SEASON_KEY, ["later"], {"after_next": RunningMax("later")}
    )
    bounds = {
        "start": col("place") + 1,
        "end": col("n_places") - zeroifnull("after_next"),
    }
    return with_interval_maximum(
        matches, totals.withColumns(bounds), TEAM_SEASON_KEY, _SCORING_MEASURES
    )


def compute_player_history(
    rosters: DataFrame, form_length: int = FORM_LENGTH
) -> DataFrame:
    """Compute pre-match season totals and scoring form per player and dated match.

    The placeholder id for unlisted players appears in most matches, which makes it a skewed key.
    """
    measures = ["minutes", "goals", "assists", "xg"]
    player_key = ["player_id", "season"]
    history_aggs = {
        "prior_matches": PrecedingRowCount(),
        **{f"prior_{name}": RunningSum(name) for name in measures},
        "form_goals": RollingSum("goals", form_length),
    }

    def aggregate_history(df: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            # These rows compress well, so AQE would otherwise coalesce them into a few large tasks.
            df = df.repartition(get_task_count(df.sparkSession), "roster_id")
        match_totals = _sum_per_match(df.distinct(), player_key, measures)
        return apply_running_aggregates(
            match_totals, player_key, _MATCH_ORDER, history_aggs, is_skewed
        )

    player_rows = rosters.filter("player_id IS NOT NULL")
    appearances = nullify_non_finite(
        player_rows.select("roster_id", "match_id", "player_id", *measures)
    )
    history = apply_per_group(
        with_match_date(appearances, rosters),
        ["player_id"],
        aggregate_history,
        sized_by=player_rows,
    )
    history = history.withColumn("form_goals", col("form_goals") / form_length)
    return history.select("player_id", "match_id", "season", *history_aggs)


def squad_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each squad's highest individual goal and assist totals before each match."""
    return compute_max_player_totals(read_table(spark, data_dir, "rosters"))


def player_prematch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season totals and scoring form before every match, across clubs."""
    return compute_player_history(read_table(spark, data_dir, "rosters"))
