"""Parse headers, home and away lineups, and roster payloads from match pages (one per match)."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    map_values,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from touchline.functions.dates import parse_match_date
from touchline.functions.markup import (
    after_end_tag,
    extract_attribute,
    element,
    split_sections,
    html_to_text,
    strip_non_rendered,
)
from touchline.functions.numbers import parse_integer
from touchline.functions.payloads import parse_json_array, json_members
from touchline.operators.frames import conform_to_schema, latest, try_cast_text
from touchline.operators.skew import repartition_by_key
from touchline.schemas import ROSTERS_SCHEMA, to_ddl
from touchline.sources.pages import (
    FETCH_ATTEMPT_SCHEMA,
    is_fetched,
    extract_url_group,
    with_payload,
)

# Maps roster column names to source field names.
ROSTER_SOURCE_FIELDS = {
    "roster_id": "id",
    "position_order": "positionOrder",
    "minutes": "time",
    "xg": "xG",
    "xa": "xA",
    "xg_chain": "xGChain",
    "xg_buildup": "xGBuildup",
}

# Columns copied from the page to each of its player records.
_MATCH_LEVEL_COLUMNS = ["match_id", "date_text", "home_score", "away_score"]
_ROSTER_RECORD_DDL = to_ddl(
    {
        ROSTER_SOURCE_FIELDS.get(name, name): "string"
        for name in ROSTERS_SCHEMA
        if name not in _MATCH_LEVEL_COLUMNS
    }
)

_HEADER_COLUMNS = ["match_date", "home_team", "away_team", "home_score", "away_score"]
_SCORE_PATTERN = r"^(\d{1,9})\s+-\s+(\d{1,9})\z"


def with_match_id(pages: DataFrame) -> DataFrame:
    """Add ``match_id`` from the URL suffix, or null if it doesn't match."""
    return pages.withColumn(
        "match_id", extract_url_group(r"/match/(\d+)").try_cast("bigint")
    )


def _get_fetched_match_pages(pages: DataFrame) -> DataFrame:
    match_pages = with_match_id(pages.filter(is_fetched())).filter(
        "match_id IS NOT NULL"
    )
    return repartition_by_key(match_pages, "fetch_id")


def _with_header(pages: DataFrame) -> DataFrame:
    """Add the page's visible ``markup`` and the date, teams and score parsed from it."""
    title = element(element("markup", "div", "header-wrapper"), "span")
    section_cols = {
        "crumbs": split_sections(element("markup", "ul", "breadcrumb"), "li"),
        "links": split_sections(title, "a"),
    }
    home_link = get("links", 0)
    away_link = get("links", 1)
    text_cols = {
        "date_text": html_to_text(element(try_element_at("crumbs", lit(-1)), "li")),
        "home_team": html_to_text(element(home_link, "a")),
        "away_team": html_to_text(element(away_link, "a")),
        "score": when(
            away_link.isNotNull(), html_to_text(after_end_tag(home_link, "a"))
        ),
    }
    typed_cols = {
        "match_date": parse_match_date("date_text"),
        "home_score": regexp_extract("score", _SCORE_PATTERN, 1).try_cast("int"),
        "away_score": regexp_extract("score", _SCORE_PATTERN, 2).try_cast("int"),
    }
    with_markup = pages.withColumn("markup", strip_non_rendered("html"))
    return (
        with_markup.withColumns(section_cols)
        .withColumns(text_cols)
        .withColumns(typed_cols)
    )


def parse_match_headers(pages: DataFrame) -> DataFrame:
    """Parse the date, teams and score from each fetched match page. Missing values are null."""
    headers = _with_header(_get_fetched_match_pages(pages))
    return headers.select("fetch_id", "match_id", "date_text", *_HEADER_COLUMNS)


def roster_pages(pages: DataFrame) -> DataFrame:
    """Return each fetch attempt with its match ID, date, score and, if usable, roster ``sides``."""
    parsed = with_payload(
        with_match_id(pages), isnotnull("match_id"), "rostersData", "{"
    )
    sides = from_json("payload", "h string, a string")
    return _with_header(parsed).select(
        *FETCH_ATTEMPT_SCHEMA, *_MATCH_LEVEL_COLUMNS, "is_usable", sides.alias("sides")
    )


def get_latest_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest usable fetch for each match."""
    return latest(parsed.filter("is_usable"), ["match_id"], ["fetch_id"])


def _raw_roster_records() -> Column:
    """Parse the home and away roster records into one array of structs with string fields."""

    def extract_records(side_col: str) -> Column:
        return coalesce(
            map_values(json_members(side_col)), parse_json_array(side_col), array()
        )

    json_records = concat(extract_records("sides.h"), extract_records("sides.a"))
    return transform(json_records, lambda record: from_json(record, _ROSTER_RECORD_DDL))


def roster_rows(parsed: DataFrame) -> DataFrame:
    """Explode usable ``roster_pages`` into typed rows, dropping records without an integer ID."""
    exploded = parsed.filter("is_usable").select(
        "fetch_id", *_MATCH_LEVEL_COLUMNS, inline_outer(_raw_roster_records())
    )
    rosters = conform_to_schema(
        exploded, {"fetch_id": "bigint", **ROSTERS_SCHEMA}, ROSTER_SOURCE_FIELDS
    )
    return rosters.filter("roster_id IS NOT NULL")


def page_rosters(parsed: DataFrame) -> DataFrame:
    """Return one row per usable ``roster_pages`` page, with its roster as a ``players`` array."""
    return parsed.filter("is_usable").select(
        "match_id", "fetch_id", _typed_roster_records().alias("players")
    )


@cache
def _typed_roster_records() -> Column:
    """Build the typed roster array. Cached to avoid rebuilding a large expression per micro-batch."""

    def cast_record(record: Column) -> Column:
        def get_field(name: str, data_type: str) -> Column:
            source_field = ROSTER_SOURCE_FIELDS.get(name, name)
            return (
                col(name)
                if name in _MATCH_LEVEL_COLUMNS
                else try_cast_text(record[source_field], data_type)
            )

        return struct(
            *(
                get_field(name, data_type).alias(name)
                for name, data_type in ROSTERS_SCHEMA.items()
            )
        )

    return F.filter(
        transform(_raw_roster_records(), cast_record),
        lambda player: player["roster_id"].isNotNull(),
    )


def parse_match_lineups(pages: DataFrame) -> DataFrame:
    """Parse one row per player from the HTML of each match's latest page that lists players."""

    def parse_side(h_a: str, css_class: str) -> Column:
        labels = split_sections(element("markup", "div", css_class), "label", "player")
        return struct(lit(h_a).alias("h_a"), labels.alias("labels"))

    both_sides = array(parse_side("h", "roster-home"), parse_side("a", "roster-away"))
    lineups = _with_header(_get_fetched_match_pages(pages)).withColumn(
        "sides", both_sides
    )
    lineups = lineups.withColumn(
        "has_players", exists("sides", lambda s: size(s.labels) > 0)
    )
    latest_lineups = latest(lineups, ["match_id"], ["has_players", "fetch_id"])

    sides = repartition_by_key(latest_lineups, "fetch_id").select(
        "match_id", *_HEADER_COLUMNS, inline("sides")
    )
    label_elements = transform("labels", lambda label: element(label, "label"))
    players = sides.select(
        "match_id",
        "h_a",
        *_HEADER_COLUMNS,
        posexplode(label_elements).alias("pos", "label"),
    )
    return players.withColumn("data_id", extract_attribute("label", "data-id")).select(
        "match_id",
        "h_a",
        (col("pos") + 1).alias("slot"),
        *_HEADER_COLUMNS,
        parse_integer("data_id").alias("player_id"),
        html_to_text(element("label", "span", "player-name")).alias("player"),
        html_to_text(element("label", "span", "player-position")).alias("position"),
        html_to_text(element("label", "span", "player-time")).alias("player_time"),
    )
