"""Write and append to a raw data folder. See ``raw_folder`` for its layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from touchline.functions.columns import lookup_by_name
from touchline.functions.csv_text import csv_cell, format_csv_record
from touchline.functions.numbers import parse_integer
from touchline.operators.frames import nullify_non_finite, union_by_name
from touchline.operators.skew import join_lookup
from touchline.schemas import MATCH_STATS_SCHEMA, ROSTERS_SCHEMA
from touchline.sources import named_files
from touchline.sources.filesystem import PlainLocation, TempFolder
from touchline.sources.mounted_tables import append_csv_files, list_row_groups
from touchline.sources.raw_folder import (
    APPENDED_ROSTERS_PATH,
    TEAM_FILE_COLUMNS,
    ROSTER_FILE,
    TEAM_FILE_HEADER,
    TEAM_FILE_PATTERN,
    parse_file_path,
    has_text,
    parse_header_names,
    is_team_file,
)
from touchline.sources.scratch import materialize
from touchline.sources.tables import max_rows_per_csv_file, write_csv


def write_team_folder(matches: DataFrame, root: str) -> None:
    """Write one team file per league and team, in kickoff order, using the team's latest name.

    Any other team file in the folder, such as one for a former name or league, is archived.
    """
    spark = matches.sparkSession
    team_window = Window.partitionBy("league", "team_id")
    rows = nullify_non_finite(matches).withColumn(
        "league", named_files.sanitize_path_segment("league")
    )
    indexed_rows = rows.withColumns(
        {
            "file_path": _team_file_path(max_by("team", "kickoff").over(team_window)),
            "line_index": row_number().over(team_window.orderBy("kickoff")) - 1,
        }
    )
    header = when(col("line_index") == 0, TEAM_FILE_HEADER)
    lines = indexed_rows.withColumn(
        "line", concat_ws("\n", header, format_csv_record(_format_row_cells()))
    )

    named_files.recover_staged_files(spark, root)
    leagues = named_files.folder_names(spark, root)
    existing_files = named_files.read_whole_files(
        spark, root, leagues, TEAM_FILE_PATTERN
    ).filter(is_team_file())
    written_paths = named_files.write_files(lines, root, ["line_index"])
    file_metadata = existing_files.withColumns(parse_file_path()).select(
        "file_path", "league", "team_id"
    )
    archive_moves = (
        (path, f"{league}/{team_id}.{index}.bak")
        for index, (path, league, team_id) in enumerate(file_metadata.toLocalIterator())
        if path not in written_paths
    )
    named_files.archive_superseded_files(spark, root, archive_moves)


def append_to_team_files(matches: DataFrame, root: str) -> None:
    """Append each match to the file for its league, team id and team name.

    New lines are sorted by kickoff, continue the line index, and follow the file's existing header
    and line ending. Missing or blank files get the standard header. Each file is updated atomically
    with its existing bytes preserved, and files with no new rows are not rewritten. Raises
    ``ValueError`` before modifying any file if a target file's header has no date column.
    """
    spark = matches.sparkSession
    rows = nullify_non_finite(matches).withColumn(
        "league", named_files.sanitize_path_segment("league")
    )
    rows = rows.withColumn("file_path", _team_file_path(col("team")))
    read_args = spark, root, named_files.folder_names(spark, root), TEAM_FILE_PATTERN
    existing_lines = named_files.read_file_lines(
        *read_args, is_team_file(), ending="\n"
    )
    target_paths = rows.select("file_path").distinct()
    target_lines = materialize(
        join_lookup(existing_lines, target_paths, ["file_path"], "left_semi"),
        "kept-lines",
    )
    layouts = materialize(_detect_file_layouts(target_lines), "layouts")
    if invalid_layout := layouts.filter(array_position("names", "date") == 0).first():
        raise ValueError(
            f"{invalid_layout.file_path} has no date column to append matches under"
        )

    needs_bom = col("has_mark") & (struct("split", "place") == col("opening"))
    restored_line = concat_ws("", when(needs_bom, named_files.BYTE_ORDER_MARK), "line")
    original_lines = target_lines.join(layouts, "file_path").withColumn(
        "line", restored_line
    )

    row_offset = (
        row_number().over(Window.partitionBy("file_path").orderBy("kickoff")) - 1
    )
    new_rows = rows.join(layouts, "file_path", "left")
    new_rows = new_rows.withColumn("line_index", zeroifnull("next_index") + row_offset)
    standard_columns = lit(["line_index", *TEAM_FILE_COLUMNS])
    reordered_cells = transform(
        "names", lambda name: lookup_by_name(standard_columns, col("cells"), name)
    )
    header = when(isnull("names") & (col("line_index") == 0), TEAM_FILE_HEADER + "\n")
    line = concat_ws(
        "", header, format_csv_record(coalesce(reordered_cells, "cells")), "ending"
    )
    new_lines = new_rows.withColumn("cells", _format_row_cells()).withColumn(
        "line", line
    )

    sort_columns = ["line_index", "split", "place"]
    named_files.write_files(
        union_by_name(original_lines, new_lines).select(
            "file_path", *sort_columns, "line"
        ),
        root,
        sort_columns,
    )


def write_rosters(rosters: DataFrame, root: str, stored_in: Sequence[str] = ()) -> None:
    """Overwrite the folder's rosters and archive any that were previously appended.

    ``stored_in`` lists the paths of Parquet files containing exactly these rows. If source and
    target are both on mounted filesystems, tasks convert those files in columnar form, which is
    much cheaper than row by row.
    """
    spark = rosters.sparkSession
    target = PlainLocation(spark, f"{root}/{ROSTER_FILE}")
    row_groups = (
        list_row_groups(spark, stored_in, ROSTERS_SCHEMA) if target.mounted else None
    )
    if row_groups is not None:
        staging = TempFolder(spark, root, named_files.STAGING)
        staged = PlainLocation(spark, staging.path)
        try:
            append_csv_files(
                row_groups, rosters.columns, staged, max_rows_per_csv_file(rosters)
            )
            # Replace the existing rosters only after the new ones are fully staged.
            write_csv(rosters.limit(0), target.path)
            staged.move_into(target)
        finally:
            staging.remove()
    else:
        write_csv(rosters, target.path)
    if PlainLocation(spark, f"{root}/{APPENDED_ROSTERS_PATH}").exists():
        named_files.archive_superseded_files(
            spark, root, [(APPENDED_ROSTERS_PATH, APPENDED_ROSTERS_PATH)]
        )


def append_rosters(rosters: DataFrame, root: str, high_water_mark: int) -> None:
    """Append rosters above ``high_water_mark``, the largest stored match id, as new CSV files.

    A match never spans files, and files are published in match id order. If a run is interrupted,
    the largest stored id therefore identifies exactly which matches are still missing.
    """
    if rosters.isEmpty():
        return
    spark = rosters.sparkSession
    staging = TempFolder(spark, root, named_files.STAGING)
    staged = PlainLocation(spark, f"{staging.path}/rosters")
    range_partitioned = rosters.select(*ROSTERS_SCHEMA).repartitionByRange("match_id")
    write_csv(
        range_partitioned.sortWithinPartitions("match_id"),
        staged.path,
        maxRecordsPerFile="0",
    )

    target = PlainLocation(spark, f"{root}/{APPENDED_ROSTERS_PATH}")
    target.make_folder()
    for part_number, name in sorted(
        (int(name.split("-")[1]), name) for name in staged.data_names()
    ):
        (staged / name).rename_to(
            target / f"after-{high_water_mark}-{part_number:05}.csv"
        )
    staging.remove()


def _team_file_path(team: Column) -> Column:
    name = regexp_replace(coalesce(team, lit("")), r"/|^\z", "_")
    return format_string("%s/%d-%s.csv", "league", "team_id", name)


def _format_row_cells() -> Column:
    """Format cells in standard header order. A match is one line, so line breaks become spaces."""

    def format_cell(name: str) -> Column:
        if name == "date":
            return col("kickoff").cast("string")[1:19]
        if MATCH_STATS_SCHEMA.get(name) == "string":
            return csv_cell(translate(name, "\r\n", "  "))
        return col(name).cast("string")

    return array(*map(format_cell, ["line_index", *TEAM_FILE_COLUMNS]))


def _detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Detect the header, line ending, next line index and BOM of each non-blank file.

    ``lines`` must be split on line feeds only, with carriage returns preserved.
    """
    segments = lines.select("*", posexplode(split("line", "\r")).alias("step", "text"))
    sort_key = struct("split", "place", "step")
    line_index = parse_integer(btrim(substring_index("text", ",", 1), lit('"')))
    line_bytes = when(col("step") == 0, octet_length("line") + 1)
    file_stats = segments.groupBy("file_path", "file_size").agg(
        F.min(struct("split", "place")).alias("opening"),
        min_by("text", sort_key).alias("header"),
        min_by(when(col("line").endswith("\r"), "\r"), sort_key).alias("ending"),
        F.max(line_index).alias("last_index"),
        count_if(has_text(col("text"))).alias("n_lines"),
        F.sum(line_bytes).alias("n_bytes"),
    )
    return file_stats.filter("n_lines > 0").select(
        "file_path",
        "opening",
        "ending",
        parse_header_names(col("header")).alias("names"),
        coalesce(col("last_index") + 1, col("n_lines") - 1).alias("next_index"),
        # The reader strips a byte order mark, so infer it from bytes that no line accounts for.
        (col("file_size") > col("n_bytes")).alias("has_mark"),
    )
