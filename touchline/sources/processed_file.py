"""Read the processed CSV table with current column names or the legacy ones older notebooks use."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import Schema
from touchline.sources.tables import read_csv_by_header

# Legacy naming rules: exact column renames, and substring replacements for all other columns.
_LEGACY_COLUMNS = {
    "team": "H team",
    "kickoff": "datetime",
    "match_date": "date",
    "is_home": "h_a_boolean",
    "match_id": "matchId",
}
_LEGACY_REPLACEMENTS = {
    "xga": "xGA",
    "xgd": "xGD",
    "xg": "xG",
    "_att": ".att",
    "_def": ".def",
}


def get_legacy_names(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its legacy name."""

    def apply_replacements(name: str) -> str:
        for substring, replacement in _LEGACY_REPLACEMENTS.items():
            name = name.replace(substring, replacement)
        return name

    return {
        name: _LEGACY_COLUMNS.get(name) or apply_replacements(name) for name in columns
    }


def read_processed_file(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the ``schema`` columns from a processed CSV table, accepting current or legacy names."""
    return read_csv_by_header(spark, path, schema, get_legacy_names(schema))
