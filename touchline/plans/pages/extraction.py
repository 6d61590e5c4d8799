"""Table extraction from fetched pages. Repeated fetches are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, inline, lit, struct, transform

from touchline.functions.payloads import is_valid_json, script_payloads
from touchline.operators.frames import union_by_name
from touchline.operators.skew import repartition_by_key
from touchline.sources import league_pages, match_pages
from touchline.sources.pages import is_fetched
from touchline.sources.tables import read_table

PAGE_TABLES = {"league": "league_pages", "match": "match_pages"}
PAYLOAD_VARIABLES = ("teamsData", "playersData", "rostersData")


def read_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetch attempts in ``data_dir``, tagged with their ``source``: league or match."""
    return union_by_name(
        *(
            read_table(spark, data_dir, table).withColumn("source", lit(source))
            for source, table in PAGE_TABLES.items()
        )
    )


def extract_script_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decoded text of every script payload and flag whether it is valid JSON."""

    def extract_tagged_payloads(variable: str) -> Column:
        return transform(
            script_payloads("html", variable),
            lambda text: struct(
                lit(variable).alias("variable"), text.alias("json_text")
            ),
        )

    pages = repartition_by_key(
        read_all_pages(spark, data_dir).filter(is_fetched()), "fetch_id"
    )
    payloads = inline(concat(*map(extract_tagged_payloads, PAYLOAD_VARIABLES)))
    return pages.select("source", "fetch_id", payloads).withColumn(
        "is_valid", is_valid_json("json_text")
    )


def extract_team_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per league page, team and listed match."""
    pages = read_table(spark, data_dir, "league_pages")
    return league_pages.history_entries(league_pages.parse_team_pages(pages))


def extract_player_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every field of every player record as a string, preserving new source fields."""
    pages = read_table(spark, data_dir, "league_pages")
    return league_pages.explode_player_fields(league_pages.player_pages(pages))


def extract_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, team names and score from each match page."""
    return match_pages.parse_match_headers(read_table(spark, data_dir, "match_pages"))


def extract_match_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per match page and player, with the match id, date and score."""
    pages = read_table(spark, data_dir, "match_pages")
    return match_pages.roster_rows(match_pages.roster_pages(pages))


def load_match_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each match's home and away line-ups from the HTML of its latest page that has any."""
    return match_pages.parse_match_lineups(read_table(spark, data_dir, "match_pages"))
