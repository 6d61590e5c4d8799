"""Read the raw data folder: ``<league>/<team id>-<team>.csv`` files and the ``Rosters`` folder.

Column sets and column order vary between team files. Spark applies a CSV schema by position, so
the files are read as text lines and cells are mapped to columns using each file's own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    count_if,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from touchline.functions.columns import alias_columns, column_name
from touchline.functions.csv_text import csv_cells
from touchline.functions.dates import parse_kickoff
from touchline.operators.frames import conform_to_schema, create_empty_df, union_by_name
from touchline.operators.running import PrecedingRowCount, RunningSum
from touchline.operators.skew import join_lookup, repartition_by_key, get_task_count
from touchline.schemas import ROSTERS_SCHEMA, TEAM_ROW_SCHEMA
from touchline.sources import named_files
from touchline.sources.filesystem import Location
from touchline.sources.match_pages import ROSTER_SOURCE_FIELDS
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_csv, read_csv_by_header

ROSTER_FILE = "Rosters/rosters.csv"
APPENDED_ROSTERS_PATH = "Rosters/appended.csv"

TEAM_FILE_PATTERN = "[0-9]*-*.csv"
TEAM_FILE_ROW_SCHEMA = {
    "file_path": "string",
    "line_index": "bigint",
    **TEAM_ROW_SCHEMA,
}

# Deduplication order: for lines with the same team and kickoff, the last one is kept.
LINE_ORDER = ["file_path", "line_index", "line_no"]

# The standard team file header and its normalized column names (lowercase, "." replaced by "_").
TEAM_FILE_HEADER = (
    ",h_a,xG,xGA,npxG,npxGA,deep,deep_allowed,scored,missed,xpts,result,date,wins,draws,loses,pts,"
    "npxGD,ppda.att,ppda.def,ppda_allowed.att,ppda_allowed.def"
)
TEAM_FILE_COLUMNS = TEAM_FILE_HEADER.lower().replace(".", "_").split(",")[1:]

# Older roster files also use the source field names for these columns.
_ROSTER_FILE_SOURCE_FIELDS = {
    **ROSTER_SOURCE_FIELDS,
    "match_id": "matchId",
    "date_text": "date",
    "home_score": "homeScore",
    "away_score": "awayScore",
}

# About 6,000 matches, which is over a century of data for one team.
MAX_WHOLE_FILE_BYTES = 1 << 20

_TEAM_FILE_PATH_REGEX = r"^([^/]+)/(\d+)-([^/]+)\.csv\z"

# The cells to extract from each line, and the metadata ``_with_layout`` computes once per file.
_CELL_NAMES = ["line_index", *TEAM_FILE_COLUMNS]
_FILE_METADATA_COLUMNS = ["file_path", "league", "team_id", "team"]
_LAYOUT_COLUMNS = [*_FILE_METADATA_COLUMNS, "places"]


def is_team_file() -> Column:
    return col("file_path").rlike(_TEAM_FILE_PATH_REGEX)


def parse_file_path() -> dict[str, Column]:
    """Extract the league, team id and team name from a team file's ``file_path``."""
    return {
        "league": regexp_extract("file_path", _TEAM_FILE_PATH_REGEX, 1),
        "team_id": regexp_extract("file_path", _TEAM_FILE_PATH_REGEX, 2).try_cast(
            "bigint"
        ),
        "team": regexp_extract("file_path", _TEAM_FILE_PATH_REGEX, 3),
    }


def parse_header_names(header: Column) -> Column:
    """Parse a header into normalized column names. The first column is always ``line_index``."""

    def normalize_name(cell: Column, position: Column) -> Column:
        return when(position == 0, "line_index").otherwise(column_name(cell))

    return transform(csv_cells(header), normalize_name)


def has_text(line: Column) -> Column:
    return line.rlike(r"\S")


def parse_team_files(files: DataFrame) -> DataFrame:
    """Parse team files, given as ``file_path`` and ``body``, into one typed row per data line."""
    team_files = repartition_by_key(files.filter(is_team_file()), "file_path")
    return _parse_lines(_extract_lines_from_bodies(team_files)).select(
        *TEAM_FILE_ROW_SCHEMA
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List every file, with path metadata, line counts and header checks for team files."""

    def is_unknown(name: Column, position: Column) -> Column:
        return (position > 0) & (name.isNull() | ~name.isin(TEAM_FILE_COLUMNS))

    inventory_columns = parse_file_path() | {
        "data_lines": size("lines").cast("bigint"),
        "absent_columns": size(array_except(lit(TEAM_FILE_COLUMNS), "names")),
        "unknown_columns": size(F.filter("names", is_unknown)),
    }
    return _with_lines(files).select(
        "file_path",
        is_team_file().alias("is_team_file"),
        *(
            when(is_team_file(), expr).alias(name)
            for name, expr in inventory_columns.items()
        ),
    )


def read_team_lines(
    spark: SparkSession, root: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read every data line of the team files under ``root``. Other files are not opened.

    Returns the ``TEAM_FILE_ROW_SCHEMA`` columns plus the raw ``line``, its 1-based ``line_no``
    among the file's data lines, and ``unreadable``, the sorted names of cells that failed to parse.

    Files up to ``max_whole_bytes`` are read whole and split into lines by a single task. Larger
    files are read in input splits by Spark's reader. Both paths use the same line parser.
    """
    if not Location(spark, root).exists():
        raise FileNotFoundError(root)
    read_args = spark, root, named_files.folder_names(spark, root), TEAM_FILE_PATTERN
    files = named_files.read_whole_files(*read_args).filter(is_team_file())
    is_large = col("file_size") > max_whole_bytes
    lines = _extract_lines_from_bodies(files.filter(~is_large))
    if not files.filter(is_large).isEmpty():
        split_lines = named_files.read_file_lines(*read_args, is_large & is_team_file())
        lines = lines.unionByName(
            _extract_lines_from_splits(materialize(split_lines, "split-lines"))
        )
    return _parse_lines(lines)


def read_team_folder(
    spark: SparkSession, root: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read team files under ``root`` as one typed row per data line. See ``read_team_lines``."""
    return read_team_lines(spark, root, max_whole_bytes).select(*TEAM_FILE_ROW_SCHEMA)


def read_rosters(
    spark: SparkSession, root: str, reduced_to: Sequence[str] = ()
) -> DataFrame:
    """Read any rosters under ``root``, matching columns by header name and casting to the schema.

    ``reduced_to`` selects a subset of columns and deduplicates them before casting, so the match
    and date repeated for every player on a team are converted only once. Each combination of
    values is returned at least once, but duplicates may remain.
    """
    schema = {name: ROSTERS_SCHEMA[name] for name in reduced_to or ROSTERS_SCHEMA}
    deduplicate = bool(reduced_to)
    base, appended = (
        Location(spark, f"{root}/{name}")
        for name in (ROSTER_FILE, APPENDED_ROSTERS_PATH)
    )
    dfs = []
    if base.exists():
        dfs.append(
            read_csv_by_header(
                spark, base.path, schema, _ROSTER_FILE_SOURCE_FIELDS, deduplicate
            )
        )
    if appended.exists():
        dfs.append(read_csv(spark, appended.path, ROSTERS_SCHEMA).select(*schema))
    return union_by_name(*dfs) if dfs else create_empty_df(spark, schema)


def _with_lines(files: DataFrame) -> DataFrame:
    """Add the header ``names`` and the non-blank data ``lines`` of each file's ``body``."""
    return files.withColumn("lines", split("body", r"\r\n?|\n")).withColumns(
        {
            "names": parse_header_names(get("lines", 0)),
            "lines": F.filter(
                "lines", lambda line, position: (position > 0) & has_text(line)
            ),
        }
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Add path metadata and ``places``, each cell's index in the header (-1 if missing)."""
    positions = array(*(array_position("names", name) - 1 for name in _CELL_NAMES))
    return files.withColumns(
        parse_file_path() | {"places": positions.cast("array<int>")}
    )


def _extract_lines_from_bodies(files: DataFrame) -> DataFrame:
    team_files = _with_layout(_with_lines(files))
    lines = team_files.select(
        *_LAYOUT_COLUMNS, posexplode_outer("lines").alias("n", "line")
    )
    line_no = (col("n") + 1).cast("bigint").alias("line_no")
    return lines.filter("line IS NOT NULL").select(*_LAYOUT_COLUMNS, line_no, "line")


def _extract_lines_from_splits(lines: DataFrame) -> DataFrame:
    """Number the data lines by joining each input split to its file layout and line offset."""
    split_keys = ["file_path", "split"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.min("place").alias("first_place"),
        make_valid_utf8(min_by("line", "place")).alias("opening"),
        count_if(has_text(col("line"))).alias("n_lines"),
    )
    has_header = col("split") == 0
    file_window = Window.partitionBy("file_path").orderBy("split")
    n_data_lines = col("n_lines") - (has_header & has_text(col("opening"))).cast("int")
    splits = split_stats.withColumn("n_lines", n_data_lines).select(
        *split_keys,
        when(has_header, col("first_place")).alias("header_place"),
        first("opening").over(file_window).alias("header"),
        RunningSum("n_lines").over(file_window).alias("earlier"),
    )
    layouts = _with_layout(
        splits.withColumn("names", parse_header_names(col("header")))
    )
    joined = join_lookup(lines, layouts, split_keys)
    data_lines = joined.filter(
        has_text(col("line")) & ~col("place").eqNullSafe(col("header_place"))
    )
    data_lines = data_lines.repartition(get_task_count(lines.sparkSession), *split_keys)
    line_no = (
        col("earlier")
        + PrecedingRowCount().over(Window.partitionBy(*split_keys).orderBy("place"))
        + 1
    )
    return data_lines.select(
        *_LAYOUT_COLUMNS,
        line_no.alias("line_no"),
        make_valid_utf8("line").alias("line"),
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns using its file's ``_LAYOUT_COLUMNS``."""
    raw_cells = {
        name: get("cells", get("places", i)) for i, name in enumerate(_CELL_NAMES)
    }
    raw_rows = lines.withColumn("cells", csv_cells("line")).select(
        *_FILE_METADATA_COLUMNS, "line_no", "line", *alias_columns(raw_cells)
    )
    checked_columns = sorted(TEAM_FILE_COLUMNS)
    derived_columns = {
        "kickoff": parse_kickoff("date"),
        "is_filled": array(*map(isnotnull, checked_columns)),
    }
    schema = {
        **TEAM_FILE_ROW_SCHEMA,
        "line_no": "bigint",
        "line": "string",
        "is_filled": "array<boolean>",
    }
    typed_rows = conform_to_schema(raw_rows.withColumns(derived_columns), schema)

    def flag_parse_error(position: int, name: str) -> Column:
        is_null_after_parse = isnull("kickoff" if name == "date" else name)
        return when(col("is_filled")[position] & is_null_after_parse, name)

    parse_errors = array(
        *(flag_parse_error(*item) for item in enumerate(checked_columns))
    )
    return typed_rows.withColumn("unreadable", array_compact(parse_errors)).drop(
        "is_filled"
    )
