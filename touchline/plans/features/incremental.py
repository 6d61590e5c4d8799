"""Incremental updates to the stored feature table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from touchline.functions.dates import timestamp_ntz_lit, season_start_year
from touchline.operators.frames import union_by_name, filter_allowed_values
from touchline.operators.skew import semi_join
from touchline.plans.features.history import TEAM_SEASON_KEY, build_season_history
from touchline.plans.features.linking import (
    read_match_sides,
    with_match_id,
    with_opponent,
)
from touchline.plans.features.table import FEATURES_SCHEMA, OPPONENT_FEATURE_SOURCES
from touchline.plans.results.cleaning import read_loads
from touchline.schemas import CALENDAR_SCHEMA, MATCH_KEY, TEAM_ROW_SCHEMA
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.stored_table import StoredTable

FIRST_LOAD_END = datetime(2022, 1, 1)

# Store row_id so that later updates can distinguish corrections from stale versions.
_VERSIONED_FEATURE_SCHEMA = {**FEATURES_SCHEMA, "row_id": "bigint"}
_LOADED_COLUMNS = [*TEAM_ROW_SCHEMA, *CALENDAR_SCHEMA, "row_id"]
_NON_OPPONENT_COLUMNS = [
    name for name in _VERSIONED_FEATURE_SCHEMA if name not in OPPONENT_FEATURE_SOURCES
]


def open_feature_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the feature table, partitioned by league and season, and finish any interrupted update."""
    store = StoredTable(spark, path, _VERSIONED_FEATURE_SCHEMA, ["league", "season"])
    store.recover()
    return store


def rebuild_features(store: StoredTable, loads: DataFrame, sides: DataFrame) -> None:
    """Overwrite the store using all loaded records and the output of ``get_match_sides``."""
    store.overwrite(
        with_opponent(
            with_match_id(build_season_history(loads), sides), OPPONENT_FEATURE_SOURCES
        )
    )


def update_features(store: StoredTable, loads: DataFrame, sides: DataFrame) -> None:
    """Idempotently upsert new, late-arriving and corrected records.

    A record affects the rest of its team's season and the opponent features derived from it. Only
    those rows are recomputed, and only league-season partitions with a changed row are rewritten.
    """
    # Both rows of a match have the same date, so no other season can be affected.
    seasons = [row.season for row in loads.select("season").distinct().collect()]
    stored_df = filter_allowed_values(store.read(), season=seasons)
    sides = sides.filter(season_start_year("match_date").isin(seasons))

    stale_df = semi_join(stored_df, loads, TEAM_SEASON_KEY)
    history_df = build_season_history(
        union_by_name(stale_df.select(_LOADED_COLUMNS), loads.select(_LOADED_COLUMNS))
    )
    rebuilt_df = materialize(
        with_match_id(history_df, sides).select(_NON_OPPONENT_COLUMNS),
        "rebuilt-seasons",
    )

    affected_matches_df = semi_join(
        stored_df, union_by_name(stale_df, rebuilt_df), ["match_id"]
    )
    opponents_df = affected_matches_df.join(rebuilt_df, MATCH_KEY, "left_anti")
    updated_df = with_opponent(
        union_by_name(rebuilt_df, opponents_df.select(_NON_OPPONENT_COLUMNS)),
        OPPONENT_FEATURE_SOURCES,
    )

    row_struct = struct(*store.schema)
    previous_df = union_by_name(stale_df, opponents_df).select(
        *MATCH_KEY, row_struct.alias("before")
    )
    changed_df = updated_df.join(previous_df, MATCH_KEY, "left").filter(
        ~row_struct.eqNullSafe(col("before"))
    )
    store.upsert(
        materialize(changed_df.drop("before"), "changed-features"),
        MATCH_KEY,
        among=stored_df,
    )


def incremental_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Save features for the rows loaded before ``first_load_end``, then upsert all later rows.

    Returns the updated table with each row's ``change_kind``: inserted, replaced or kept.
    """
    loads = read_loads(spark, data_dir)
    is_initial_load = col("loaded_at") < timestamp_ntz_lit(first_load_end)
    sides = materialize(read_match_sides(spark, data_dir), "sides")
    store = open_feature_store(
        spark, f"{resolve_output_folder(spark, output_dir)}/processed_by_season"
    )
    rebuild_features(store, loads.filter(is_initial_load), sides)
    update_features(store, loads.filter(~is_initial_load), sides)

    initial_versions_df = (
        loads.filter(is_initial_load)
        .groupBy(*MATCH_KEY)
        .agg(F.max("row_id").alias("first_row_id"))
    )
    change_kind = (
        when(isnull("first_row_id"), "inserted")
        .when(col("row_id") > col("first_row_id"), "replaced")
        .otherwise("kept")
    )
    joined_df = store.read().join(initial_versions_df, MATCH_KEY, "left")
    return joined_df.select(*FEATURES_SCHEMA, change_kind.alias("change_kind"))
