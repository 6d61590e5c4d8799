"""Match date, kickoff and season expressions, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    month,
    trim,
    try_to_date,
    when,
)

from touchline.functions.columns import ColumnOrName, column

SEASON_START_MONTH = 8

_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_MONTH_NAME_DATE_PATTERN = r"^[A-Za-z]{3} \d\d \d{4}\z"
_KICKOFF_PATTERN = r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def season_start_year(
    date: ColumnOrName, start_month: int = SEASON_START_MONTH
) -> Column:
    """Return the start year of the season that contains a date or timestamp."""
    return F.year(date) - (month(date) < start_month).cast("int")


def in_seasons(
    timestamp: ColumnOrName,
    seasons: Iterable[int],
    start_month: int = SEASON_START_MONTH,
) -> Column:
    """Check if a timestamp is in any given season, using ranges for Parquet predicate pushdown."""
    timestamp = column(timestamp)
    predicate = lit(False)
    for season in seasons:
        start, end = (
            timestamp_ntz_lit(datetime(year, start_month, 1))
            for year in (season, season + 1)
        )
        predicate |= (timestamp >= start) & (timestamp < end)
    return predicate


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would skip hours in some time zones."""
    midnight = column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def parse_kickoff(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (as midnight). Return null if invalid."""
    text = column(text)
    return when(text.rlike(_KICKOFF_PATTERN), text.try_cast("timestamp_ntz"))


def parse_match_date(text: ColumnOrName) -> Column:
    """Trim and parse a date like ``Aug 08 2020`` or ``2020-08-08``. Return null if invalid."""
    trimmed = trim(text)
    month_name_date = try_to_date(trimmed, "MMM dd yyyy")
    return when(trimmed.rlike(_MONTH_NAME_DATE_PATTERN), month_name_date).when(
        trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date")
    )
