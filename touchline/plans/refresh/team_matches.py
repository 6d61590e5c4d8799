"""Incremental match load from league pages, and change detection for stored matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    localtimestamp,
    when,
)

from touchline.operators.frames import get_high_water_mark, latest
from touchline.operators.running import with_row_index
from touchline.plans.refresh.stores import open_store
from touchline.plans.results.cleaning import (
    deduplicate_loads,
    clean_loads,
    read_matches,
)
from touchline.schemas import MATCH_KEY, TEAM_ROW_SCHEMA
from touchline.sources.league_pages import (
    history_entries,
    get_latest_pages,
    parse_team_pages,
)
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import read_table

REVISABLE_MEASURES = ["xg", "xga", "npxg", "npxga", "xpts", "scored", "missed", "pts"]
REVISION_TOLERANCE = 1e-6


def published_matches(entries: DataFrame) -> DataFrame:
    """Return the latest entry per match key by fetch and entry order, ignoring null kickoffs."""
    return latest(
        entries.filter("kickoff IS NOT NULL"), MATCH_KEY, ["fetch_id", "entry_no"]
    )


def assign_load_ids(
    df: DataFrame, order_by: Sequence[str], max_row_id: int
) -> DataFrame:
    """Add ``loaded_at`` and a sequential ``row_id`` after ``max_row_id``, in the given order."""
    load_metadata = {
        "row_id": col("row_id") + 1 + max_row_id,
        "loaded_at": localtimestamp(),
    }
    return with_row_index(df, order_by, "row_id").withColumns(load_metadata)


def append_new_matches(store: StoredTable, pages: DataFrame) -> int:
    """Append published matches not yet stored, and return the previous maximum ``row_id``."""
    stored = store.read()
    max_row_id = get_high_water_mark(stored, "row_id")
    published = published_matches(history_entries(parse_team_pages(pages)))
    new_matches = published.join(
        stored.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti"
    )
    store.append(assign_load_ids(new_matches, MATCH_KEY, max_row_id))
    return max_row_id


def append_new_seasons(store: StoredTable, pages: DataFrame) -> DataFrame:
    """Append whole team seasons whose first match is not stored, and return the appended rows.

    This is the legacy behavior: later matches of a partially stored season are never loaded.
    """
    team_season_key = ["league", "page_season", "team_id"]
    league_match_key = ["league", *MATCH_KEY]
    stored = store.read()
    entries = materialize(
        history_entries(get_latest_pages(parse_team_pages(pages))), "history-entries"
    )
    first_matches = entries.filter("entry_no = 1 AND kickoff IS NOT NULL")
    new_seasons = first_matches.join(
        stored.select(*league_match_key).distinct(), league_match_key, "left_anti"
    )
    new_entries = entries.join(new_seasons, team_season_key, "left_semi")
    loads = assign_load_ids(
        new_entries,
        [*team_season_key, "entry_no"],
        get_high_water_mark(stored, "row_id"),
    )
    store.append(loads)
    return loads.select("page_season", "entry_no", *TEAM_ROW_SCHEMA)


def refresh_team_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new matches from the league pages to the stored results.

    Returns the deduplicated matches after the refresh, each with its ``origin``: stored or new.
    """
    store = open_store(
        spark, resolve_output_folder(spark, output_dir), "team_matches", data_dir
    )
    max_row_id = append_new_matches(store, read_table(spark, data_dir, "league_pages"))
    origin = when(col("row_id") > max_row_id, "new").otherwise("stored")
    return deduplicate_loads(clean_loads(store.read())).select(
        *TEAM_ROW_SCHEMA, origin.alias("origin")
    )


def refresh_team_matches_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each team season from the league pages whose first match is not stored yet."""
    store = open_store(
        spark, resolve_output_folder(spark, output_dir), "team_matches", data_dir
    )
    return append_new_seasons(store, read_table(spark, data_dir, "league_pages"))


def detect_team_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values since changed or backfilled upstream, which append-only loads miss."""
    entries = history_entries(
        parse_team_pages(read_table(spark, data_dir, "league_pages"))
    )
    values = array(*REVISABLE_MEASURES)
    published = published_matches(entries).withColumn("published_value", values)
    stored = read_matches(spark, data_dir).select(
        *MATCH_KEY,
        lit(REVISABLE_MEASURES).alias("measure"),
        values.alias("stored_value")
    )
    unpivot_expr = inline(arrays_zip("measure", "stored_value", "published_value"))
    comparisons = stored.join(published, MATCH_KEY).select(
        *MATCH_KEY, unpivot_expr, "fetch_id"
    )

    old = col("stored_value")
    new = col("published_value")
    return comparisons.filter(
        new.isNotNull() & (old.isNull() | (F.abs(new - old) > REVISION_TOLERANCE))
    )
