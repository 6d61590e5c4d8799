"""Cleaning and deduplication of the stored team rows.

The stored results hold one row for each time a team's result in a match was loaded. Among loads
with the same team and kickoff, the one with the highest ``row_id`` is the current version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from touchline.functions.dates import SEASON_START_MONTH, season_start_year
from touchline.functions.match_terms import side_flag
from touchline.operators.frames import latest, nullify_non_finite
from touchline.schemas import CALENDAR_SCHEMA, MATCH_KEY, TEAM_ROW_SCHEMA
from touchline.sources.tables import read_table


def with_calendar(df: DataFrame, start_month: int = SEASON_START_MONTH) -> DataFrame:
    """Add each team row's ``match_date``, ``season`` and ``is_home`` flag."""
    return df.withColumns(
        {
            "match_date": to_date("kickoff"),
            "season": season_start_year("kickoff", start_month),
            "is_home": side_flag("h"),
        }
    )


def clean_loads(loads: DataFrame, start_month: int = SEASON_START_MONTH) -> DataFrame:
    """Drop rows without a kickoff, set non-finite numbers to null and add calendar columns."""
    return with_calendar(
        nullify_non_finite(loads.filter("kickoff IS NOT NULL")), start_month
    )


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``team_matches`` from a data folder, without deduplicating."""
    return clean_loads(read_table(spark, data_dir, "team_matches"))


def deduplicate_loads(loads: DataFrame) -> DataFrame:
    """Keep the latest cleaned row per team and match. Nulls are not filled from older versions."""
    return latest(loads, MATCH_KEY, ["row_id"])


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and deduplicate ``team_matches`` from a data folder."""
    return deduplicate_loads(read_loads(spark, data_dir))


def clean_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per team and match, with its date, season and home flag."""
    return read_matches(spark, data_dir).select(*TEAM_ROW_SCHEMA, *CALENDAR_SCHEMA)
