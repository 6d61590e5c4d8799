"""Parse team match histories and player lists from league pages (one per league and season)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    inline,
    isnotnull,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    transform,
)

from touchline.functions.columns import alias_columns, column_name, lookup_by_name
from touchline.functions.dates import parse_kickoff
from touchline.functions.numbers import parse_integer
from touchline.functions.payloads import (
    flatten_json_objects,
    parse_json_array,
    json_members,
    starts_with_bracket,
)
from touchline.operators.frames import conform_to_schema, flatten_structs, latest
from touchline.schemas import MATCH_STATS_SCHEMA, PLAYER_SEASONS_SCHEMA, TEAM_ROW_SCHEMA
from touchline.sources.pages import (
    FETCH_ATTEMPT_SCHEMA,
    extract_url_group,
    with_payload,
)

HISTORY_ENTRY_SCHEMA = {
    "fetch_id": "bigint",
    "page_season": "int",
    "entry_no": "int",
    **TEAM_ROW_SCHEMA,
}

_LEAGUE_URL_PATTERN = r"/league/([^/]+)/(\d+)"

# History entry fields: pressing stats are nested "att"/"def" objects, and the rest are scalars.
_PRESSING_FIELDS = ("ppda", "ppda_allowed")
_SCALAR_FIELDS = [
    "date",
    *(name for name in MATCH_STATS_SCHEMA if not name.startswith(_PRESSING_FIELDS)),
]

# Source schema of a player record, followed by the source field for each renamed column.
_PLAYER_FIELDS_DDL = """
    id string, player_name string, team_title string, position string, games string, time string,
    goals string, assists string, cards struct<yellow: string, red: string>, xG string, xA string
"""
_PLAYER_SOURCE_FIELDS = {
    "player_id": "id",
    "minutes": "time",
    "xg": "xG",
    "xa": "xA",
    "saved_at": "fetched_at",
}


def with_league_and_season(pages: DataFrame) -> DataFrame:
    """Add ``league`` and ``season`` from the URL suffix. ``season`` is null if it doesn't match."""
    season = extract_url_group(_LEAGUE_URL_PATTERN, 2).try_cast("int")
    return pages.withColumns(
        {"league": extract_url_group(_LEAGUE_URL_PATTERN, 1), "season": season}
    )


def _parse_pages(pages: DataFrame, variable: str, bracket: str) -> DataFrame:
    parsed = with_payload(
        with_league_and_season(pages), isnotnull("season"), variable, bracket
    )
    return parsed.select(
        *FETCH_ATTEMPT_SCHEMA, "league", "season", "is_usable", "payload"
    )


def parse_team_pages(pages: DataFrame) -> DataFrame:
    """Return each fetch attempt with its ``league``, ``season`` and teams payload, if usable."""
    return _parse_pages(pages, "teamsData", "{")


def player_pages(pages: DataFrame) -> DataFrame:
    """Return each fetch attempt with its ``league``, ``season`` and players payload, if usable."""
    return _parse_pages(pages, "playersData", "[")


def get_latest_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest usable fetch for each league and season."""
    return latest(parsed.filter("is_usable"), ["league", "season"], ["fetch_id"])


def history_entries(parsed: DataFrame) -> DataFrame:
    """Explode each usable ``parse_team_pages`` page into one typed row per team history entry."""
    page_cols = ["fetch_id", "league", "season"]
    teams = parsed.select(*page_cols, explode(json_members("payload"))).select(
        *page_cols,
        parse_integer("key").alias("team_id"),
        from_json("value", "title string, history array<string>").alias("listing"),
    )
    history = transform("listing.history", json_members)
    entries = teams.filter("team_id IS NOT NULL").select(
        *page_cols,
        "team_id",
        "listing.title",
        posexplode(history).alias("place", "entry"),
    )
    entries = entries.withColumns(
        {
            "names": transform(map_keys("entry"), column_name),
            "cells": map_values("entry"),
        }
    )

    names, values = col("names"), col("cells")
    fields = {name: lookup_by_name(names, values, name) for name in _SCALAR_FIELDS}
    for name in _PRESSING_FIELDS:
        fields[name] = from_json(
            lookup_by_name(names, values, name), "att string, def string"
        )
    fields["entry_no"] = col("place") + 1
    flattened = flatten_structs(
        entries.select(*page_cols, "team_id", "title", *alias_columns(fields))
    )
    with_kickoff = flattened.withColumn("kickoff", parse_kickoff("date"))
    return conform_to_schema(
        with_kickoff, HISTORY_ENTRY_SCHEMA, {"page_season": "season", "team": "title"}
    )


def player_records(parsed: DataFrame) -> DataFrame:
    """Explode usable ``player_pages`` into typed records, using the fetch time as ``saved_at``."""
    json_objects = F.filter(
        parse_json_array("payload"), lambda item: starts_with_bracket(item, "{")
    )
    records = transform(json_objects, lambda item: from_json(item, _PLAYER_FIELDS_DDL))
    exploded = parsed.select("league", "season", "fetched_at", inline(records))
    return conform_to_schema(
        flatten_structs(exploded), PLAYER_SEASONS_SCHEMA, _PLAYER_SOURCE_FIELDS
    )


def flatten_player_records(parsed: DataFrame) -> DataFrame:
    """Explode usable ``player_pages`` into one row per record, with all its leaf ``fields``."""
    page_cols = ["fetch_id", "league", "season"]
    items = posexplode_outer(flatten_json_objects("payload")).alias("place", "fields")
    records = (
        parsed.filter("is_usable")
        .select(*page_cols, items)
        .filter("fields IS NOT NULL")
    )
    return records.select(*page_cols, (col("place") + 1).alias("record_no"), "fields")


def explode_player_fields(parsed: DataFrame) -> DataFrame:
    """Explode usable ``player_pages`` into one row per record and leaf field, declared or not."""
    fields = flatten_player_records(parsed).select("*", inline("fields"))
    return fields.select(
        "fetch_id", "record_no", "field", "league", "season", "field_value"
    )
