"""Data quality rules for stored team rows and roster rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    forall,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from touchline.functions.dates import parse_match_date
from touchline.functions.numbers import finite_or_null
from touchline.operators.frames import latest
from touchline.operators.skew import join_lookup, apply_per_group, materialize_if_large
from touchline.schemas import MATCH_KEY
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import read_table, save_parquet

NPXGD_TOLERANCE = 0.001

# Columns derived from the score, and their expected values for a win, a draw and a loss.
_OUTCOME_COLUMNS = ("result", "pts", "wins", "draws", "loses")
_WIN_VALUES = ("w", 3, 1, 0, 0)
_DRAW_VALUES = ("d", 1, 0, 1, 0)
_LOSS_VALUES = ("l", 0, 0, 0, 1)

_COUNT_COLUMNS = ("minutes", "goals", "own_goals", "shots", "key_passes", "assists")


def rules() -> dict[str, Column]:
    """Return the violation condition for each team row rule, keyed by rule name."""

    def outcome_differs_from(expected: tuple) -> Column:
        return ~struct(*_OUTCOME_COLUMNS).eqNullSafe(struct(*map(lit, expected)))

    scored = col("scored")
    conceded = col("missed")
    npxgd_error = finite_or_null(col("npxgd") - (col("npxg") - col("npxga")))
    return {
        "no_kickoff": isnull("kickoff"),
        "superseded": col("row_id") < col("current_row_id"),
        "bad_side": isnull("h_a") | ~col("h_a").isin("h", "a"),
        "no_score": scored.isNull() | conceded.isNull(),
        "bad_outcome": (
            when(scored > conceded, outcome_differs_from(_WIN_VALUES))
            .when(scored == conceded, outcome_differs_from(_DRAW_VALUES))
            .when(scored < conceded, outcome_differs_from(_LOSS_VALUES))
        ),
        "bad_npxgd": F.abs(npxgd_error) > NPXGD_TOLERANCE,
    }


def with_broken_rules(loads: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each loaded row violates."""
    grouped = loads.filter("kickoff IS NOT NULL").groupBy(*MATCH_KEY)
    versions = grouped.agg(
        F.count("*").alias("loads"), F.max("row_id").alias("current_row_id")
    )
    joined = join_lookup(loads, versions.filter("loads > 1"), MATCH_KEY, "left")
    return joined.select(*loads.columns, _collect_broken_rules(rules()))


def roster_rules() -> dict[str, Column]:
    """Return the violation condition for each roster rule. Nulls fail the value checks."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "no_id": isnull("team_id") | isnull("player_id"),
        "player_twice": col("n_appearances") > 1,
        "bad_side": is_not_true(col("h_a").isin("h", "a")),
        "bad_date": parse_match_date("date_text").isNull(),
        "bad_cards": is_not_true(
            col("yellow_card").isin(0, 1, 2) & col("red_card").isin(0, 1)
        ),
        "bad_count": is_not_true(
            forall(array(*_COUNT_COLUMNS), lambda count: count >= 0)
        ),
        "bad_link": col("is_unanswered"),
    }


def with_broken_roster_rules(rosters: DataFrame) -> DataFrame:
    """Deduplicate roster rows and add ``broken_rules``.

    Every rule is scoped to a single match, so one shuffle on ``match_id`` covers all of them.
    """

    def apply_rules(df: DataFrame, is_skewed: bool) -> DataFrame:
        checked = (
            _cross_check_with_joins(df)
            if is_skewed
            else _cross_check_within_partitions(df)
        )
        return checked.select(*rosters.columns, _collect_broken_rules(roster_rules()))

    return apply_per_group(rosters, ["match_id"], apply_rules)


def _substitution_pairs() -> Column:
    """Return a row's (``leaves``, ``enters``) pairs. Both players' rows must record each pair."""

    def build_pair(link_col: str, outgoing_col: str, incoming_col: str) -> Column:
        pair = struct(
            col(outgoing_col).alias("leaves"), col(incoming_col).alias("enters")
        )
        return when(col(link_col) != 0, pair)

    pairs = array(
        build_pair("roster_in", "roster_id", "roster_in"),
        build_pair("roster_out", "roster_out", "roster_id"),
    )
    return array_compact(pairs)


def _cross_check_within_partitions(rosters: DataFrame) -> DataFrame:
    """Deduplicate rows partitioned by match, and add ``n_appearances`` and ``is_unanswered``."""
    pair_window = Window.partitionBy("match_id", "leaves", "enters")
    is_unmatched = F.min("roster_id").over(pair_window) == F.max("roster_id").over(
        pair_window
    )
    exploded = rosters.select("*", inline_outer(_substitution_pairs()))
    flagged = exploded.withColumn("is_unanswered", isnotnull("leaves") & is_unmatched)
    deduplicated = latest(flagged, ["match_id", "roster_id"], ["is_unanswered"])
    player_window = Window.partitionBy("match_id", "player_id")
    return deduplicated.withColumn(
        "n_appearances", F.count("player_id").over(player_window)
    )


def _cross_check_with_joins(rosters: DataFrame) -> DataFrame:
    """Deduplicate and run the cross-row checks with joins, for matches too large for one task."""
    deduplicated = materialize_if_large(
        latest(rosters, ["roster_id"], ["match_id"]), "roster-rows"
    )
    player_key = ["match_id", "player_id"]
    appearances = deduplicated.groupBy(*player_key).agg(
        F.count("player_id").alias("n_appearances")
    )
    unmatched_links = (
        deduplicated.select("match_id", "roster_id", inline(_substitution_pairs()))
        .groupBy("match_id", "leaves", "enters")
        .agg(
            F.min("roster_id").alias("roster_id"), F.max("roster_id").alias("other_id")
        )
        .filter("roster_id = other_id")
        .select("roster_id", lit(True).alias("is_unanswered"))
        .distinct()
    )
    with_counts = join_lookup(
        deduplicated, appearances.filter("n_appearances > 1"), player_key, "left"
    )
    return join_lookup(with_counts, unmatched_links, ["roster_id"], "left")


def _collect_broken_rules(conditions: dict[str, Column]) -> Column:
    names = (when(is_violated, name) for name, is_violated in conditions.items())
    return array_compact(array(*names)).alias("broken_rules")


def _write_accepted_and_quarantined(validated: DataFrame, path: str) -> DataFrame:
    """Write the accepted and quarantined rows, and return one row per ``rule`` violation."""
    verdict = when(size("broken_rules") > 0, "quarantine").otherwise("accepted")
    saved = save_parquet(validated.withColumn("verdict", verdict), path, ["verdict"])
    return saved.filter("verdict = 'quarantine'").withColumn(
        "rule", explode("broken_rules")
    )


def validate_team_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the stored results into accepted and quarantine partitions, and return all violations.

    One pass writes both ``validated/verdict=accepted`` and ``validated/verdict=quarantine``.
    """
    validated = with_broken_rules(read_table(spark, data_dir, "team_matches"))
    violations = _write_accepted_and_quarantined(
        validated, f"{resolve_output_folder(spark, output_dir)}/validated"
    )
    return violations.select("row_id", "rule", "league", "team_id")


def validate_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the roster rows into accepted and quarantine partitions, and return all violations.

    Both are written under ``validated_rosters``, in the same layout as ``validate_team_matches``.
    """
    validated = with_broken_roster_rules(read_table(spark, data_dir, "rosters"))
    violations = _write_accepted_and_quarantined(
        validated, f"{resolve_output_folder(spark, output_dir)}/validated_rosters"
    )
    return violations.select("roster_id", "rule", "match_id", "team_id")
