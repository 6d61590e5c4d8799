"""In-place refresh of a raw folder of CSV files from fetched pages."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.operators.frames import get_high_water_mark, latest
from touchline.operators.skew import materialize_if_large, repartition_by_key
from touchline.plans.features import linking
from touchline.plans.files.imports import write_raw_folder
from touchline.plans.files.wide_snapshots import write_snapshots
from touchline.plans.refresh.players import REFRESHABLE_SEASONS
from touchline.plans.refresh.team_matches import published_matches
from touchline.plans.results.cleaning import with_calendar
from touchline.plans.rosters.matches import OBSERVATION_COLUMNS, get_match_sides
from touchline.schemas import MATCH_KEY
from touchline.sources import named_files, raw_folder, raw_writer
from touchline.sources.filesystem import Location, TempFolder
from touchline.sources.league_pages import history_entries, parse_team_pages
from touchline.sources.match_pages import (
    get_latest_pages,
    roster_pages,
    roster_rows,
    with_match_id,
)
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import read_table


def update_raw_folder(
    raw_dir: str,
    league_pages: DataFrame,
    match_pages: DataFrame,
    refreshable: Collection[int] = REFRESHABLE_SEASONS,
) -> DataFrame:
    """Write new data from the pages to a raw folder, and return the keys of the added matches.

    Appends new matches to the team files and matches above the high-water mark to ``Rosters``, and
    writes each league's missing and ``refreshable`` player snapshots. The folder may be empty or
    missing. State comes only from its files and invalid pages are ignored, so a run is safe to
    interrupt or repeat.
    """
    spark = league_pages.sparkSession
    Location(spark, raw_dir).make_folder()
    named_files.recover_staged_files(spark, raw_dir)

    stored_keys = (
        raw_folder.read_team_folder(spark, raw_dir).select(*MATCH_KEY).distinct()
    )
    published = published_matches(history_entries(parse_team_pages(league_pages)))
    new_matches = materialize(
        published.join(stored_keys, MATCH_KEY, "left_anti"), "unseen-matches"
    )
    if not new_matches.isEmpty():
        raw_writer.append_to_team_files(new_matches, raw_dir)

    write_snapshots(league_pages, raw_dir, refreshable)

    high_water_mark = get_high_water_mark(
        raw_folder.read_rosters(spark, raw_dir, ["match_id"]), "match_id"
    )
    new_pages = get_latest_pages(
        roster_pages(
            with_match_id(match_pages).filter(col("match_id") > high_water_mark)
        )
    )
    new_rosters = materialize(
        roster_rows(repartition_by_key(new_pages, "match_id")), "new-rosters"
    )
    raw_writer.append_rosters(new_rosters, raw_dir, high_water_mark)
    return new_matches.select(*MATCH_KEY)


def refresh_folder(
    spark: SparkSession,
    raw_dir: str,
    pages_dir: str,
    refreshable: Collection[int] = REFRESHABLE_SEASONS,
) -> DataFrame:
    """Update a raw folder in place from the league and match pages of a data folder.

    Returns the folder's latest row per team and match, with the ``match_id`` from the rosters
    and an ``origin``: ``new`` if this run added it, otherwise ``stored``.
    """
    pages = (
        read_table(spark, pages_dir, name) for name in ("league_pages", "match_pages")
    )
    added_keys = update_raw_folder(raw_dir, *pages, refreshable).withColumn(
        "origin", lit("new")
    )

    lines = raw_folder.read_team_lines(spark, raw_dir).filter("kickoff IS NOT NULL")
    latest_lines = with_calendar(latest(lines, MATCH_KEY, raw_folder.LINE_ORDER))
    observations = raw_folder.read_rosters(
        spark, raw_dir, reduced_to=OBSERVATION_COLUMNS
    )
    linked = linking.with_match_id(
        latest_lines, get_match_sides(materialize_if_large(observations, "sightings"))
    )
    with_origin = linked.join(added_keys, MATCH_KEY, "left").fillna(
        {"origin": "stored"}
    )
    return with_origin.select(*raw_folder.TEAM_FILE_ROW_SCHEMA, "match_id", "origin")


def refresh_raw_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ``raw`` folder from the pages, seeding it from ``data_dir`` if it is missing."""
    output_folder = resolve_output_folder(spark, output_dir)
    raw_location = Location(spark, f"{output_folder}/raw")
    if not raw_location.exists():
        staging = TempFolder(spark, output_folder, "_raw")
        write_raw_folder(spark, data_dir, staging.path)
        staging.rename_to(raw_location)
    return refresh_folder(spark, raw_location.path, data_dir)
