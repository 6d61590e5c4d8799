"""Wide player snapshots at ``<league>/PLAYERS/<season>.csv``, one column per published field."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    format_string,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    transform,
)

from touchline.functions.columns import lookup_by_name
from touchline.functions.csv_text import (
    csv_cell,
    csv_cells,
    format_csv_record,
    split_csv_records,
)
from touchline.operators.frames import union_by_name, filter_allowed_values
from touchline.operators.skew import join_lookup
from touchline.plans.refresh.players import REFRESHABLE_SEASONS
from touchline.sources import named_files
from touchline.sources.filesystem import PlainLocation
from touchline.sources.league_pages import (
    flatten_player_records,
    get_latest_pages,
    player_pages,
    with_league_and_season,
)
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import read_table

_SNAPSHOT_PATH_PATTERN = r"^([^/]+)/PLAYERS/(\d+)\.csv\z"


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the snapshots under ``root`` as ``file_path``, ``league``, ``season`` and ``body``."""
    folders = (f"{league}/PLAYERS" for league in named_files.folder_names(spark, root))
    root_location = PlainLocation(spark, root)
    existing_folders = [
        folder for folder in folders if (root_location / folder).exists()
    ]
    league, season = (
        regexp_extract("file_path", _SNAPSHOT_PATH_PATTERN, group) for group in (1, 2)
    )
    files = named_files.read_whole_files(spark, root, existing_folders, "*.csv")
    snapshots = files.withColumns({"league": league, "season": season.try_cast("int")})
    return snapshots.filter("season IS NOT NULL")


def write_snapshots(
    pages: DataFrame, root: str, refreshable: Collection[int] = REFRESHABLE_SEASONS
) -> None:
    """Write the latest valid page of each league season that has no file yet or is refreshable."""
    named_files.recover_staged_files(pages.sparkSession, root)
    existing = read_snapshot_files(pages.sparkSession, root).drop("body")
    finalized = materialize(
        existing.filter(~col("season").isin(list(refreshable))), "final-snapshots"
    )
    path = format_string(
        "%s/PLAYERS/%d.csv", named_files.sanitize_path_segment("league"), "season"
    )
    candidate_pages = (
        with_league_and_season(pages)
        .withColumn("file_path", path)
        .join(finalized, "file_path", "left_anti")
    )
    latest_pages = materialize(
        get_latest_pages(player_pages(candidate_pages)), "player-pages"
    )
    records = materialize(
        flatten_player_records(latest_pages).withColumn("file_path", path),
        "player-records",
    )

    field_names = records.select("file_path", explode("fields.field").alias("name"))
    columns_by_file = (
        union_by_name(latest_pages.select(path.alias("file_path")), field_names)
        .groupBy("file_path")
        .agg(sort_array(collect_set("name")).alias("names"))
    )
    cells = transform(
        "names",
        lambda name: lookup_by_name(
            col("fields.field"), col("fields.field_value"), name
        ),
    )
    index_cell = array((col("record_no") - 1).cast("string"))
    headers = columns_by_file.select(
        "file_path", array_prepend("names", "").alias("cells")
    )
    data_rows = join_lookup(records, columns_by_file, ["file_path"]).select(
        "file_path", "record_no", concat(index_cell, cells).alias("cells")
    )
    line = format_csv_record(transform("cells", csv_cell))
    named_files.write_files(
        union_by_name(headers, data_rows).withColumn("line", line), root, ["record_no"]
    )


def read_snapshot_cells(spark: SparkSession, root: str) -> DataFrame:
    """Unpivot the snapshots to one row per file, record and named column. Empty cells are null."""
    records = _parse_snapshot_records(read_snapshot_files(spark, root))
    cells = records.select("*", posexplode_outer("names").alias("column_no", "field"))
    return cells.filter("cells IS NOT NULL AND column_no > 0").select(
        "league",
        "season",
        (get("cells", 0).try_cast("int") + 1).alias("record_no"),
        "field",
        "column_no",
        get("cells", "column_no").alias("field_value"),
    )


def read_wide_snapshot(
    spark: SparkSession, root: str, league: str, season: int
) -> DataFrame:
    """Read one snapshot with a string column per field. An empty snapshot has no columns."""
    records = _parse_snapshot_records(
        filter_allowed_values(
            read_snapshot_files(spark, root), league=[league], season=[season]
        )
    )
    if not (header := records.select("names").first()):
        raise ValueError(f"there is no snapshot of {league!r} in {season}")
    cells = (get("cells", index) for index in range(1, len(header.names)))
    return records.filter("cells IS NOT NULL").select(*cells).toDF(*header.names[1:])


def _parse_snapshot_records(files: DataFrame) -> DataFrame:
    """Parse the header ``names`` and each record's ``cells`` (null if a file has no records).

    A snapshot comes from a single page, so its file is read whole.
    """
    # Name the index column so a header with no other columns is not mistaken for a blank line.
    with_records = files.withColumn(
        "records", split_csv_records(concat(lit("index"), "body"))
    )
    names = transform(
        csv_cells(col("records")[0]), lambda name: coalesce(name, lit(""))
    )
    cells = transform(F.slice("records", 2, size("records")), csv_cells)
    with_header = with_records.withColumn("names", names)
    return with_header.select(
        "league", "season", "names", explode_outer(cells).alias("cells")
    )


def save_wide_player_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshable: Collection[int] = REFRESHABLE_SEASONS,
) -> DataFrame:
    """Save each league season's players as a wide CSV file and return all cells in long format.

    Reruns add missing files and overwrite only those of the ``refreshable`` seasons.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/raw"
    write_snapshots(read_table(spark, data_dir, "league_pages"), root, refreshable)
    return read_snapshot_cells(spark, root)
