"""Refresh of the player snapshots, one per league and season."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from touchline.operators.frames import nullify_non_finite
from touchline.operators.skew import join_lookup
from touchline.plans.refresh.stores import open_store
from touchline.schemas import PLAYER_RECORD_SCHEMA
from touchline.sources.league_pages import (
    get_latest_pages,
    player_pages,
    player_records,
    with_league_and_season,
)
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import read_table

REFRESHABLE_SEASONS = (2020,)

_SNAPSHOT_KEY = ["league", "season"]


def update_snapshots(
    store: StoredTable,
    pages: DataFrame,
    refreshable: Collection[int] = REFRESHABLE_SEASONS,
) -> DataFrame:
    """Add missing snapshots and overwrite those of refreshable seasons, leaving others unchanged.

    Only a valid page can change a snapshot, and pages for stored, non-refreshable snapshots are
    not parsed. Returns the keys of the written snapshots with their ``origin``.
    """
    stored_keys = (
        store.read().select(*_SNAPSHOT_KEY, lit(True).alias("is_stored")).distinct()
    )
    is_refreshable = col("season").isin(list(refreshable))
    candidate_pages = join_lookup(
        with_league_and_season(pages),
        stored_keys.filter(~is_refreshable),
        _SNAPSHOT_KEY,
        "left_anti",
    )
    latest_pages = get_latest_pages(player_pages(candidate_pages)).join(
        stored_keys, _SNAPSHOT_KEY, "left"
    )
    updates = materialize(latest_pages, "player-pages")
    store.replace_partitions(updates, player_records(updates))
    origin = when(col("is_stored"), "replaced").otherwise("added")
    return updates.select(*_SNAPSHOT_KEY, origin.alias("origin"))


def refresh_player_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshable: Collection[int] = REFRESHABLE_SEASONS,
) -> DataFrame:
    """Refresh the player snapshots from the league pages.

    Returns all records after the refresh, each with its ``origin``: stored, added or replaced.
    """
    store = open_store(
        spark, resolve_output_folder(spark, output_dir), "player_seasons", data_dir
    )
    written_keys = update_snapshots(
        store, read_table(spark, data_dir, "league_pages"), refreshable
    )
    records = join_lookup(
        nullify_non_finite(store.read()), written_keys, _SNAPSHOT_KEY, "left"
    )
    return records.fillna({"origin": "stored"}).select(*PLAYER_RECORD_SCHEMA, "origin")
