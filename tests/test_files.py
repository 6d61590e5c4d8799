"""Tests for raw folders, CSV exports and data quality output tables, using synthetic files."""

import csv
import re
from datetime import datetime
from pathlib import Path
from statistics import median_low
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.made_up import (
    make_league_page,
    load,
    week_kickoff,
    write_files,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    connect_duckdb,
    expected_rows,
    read_all_files,
    count_jvm_calls,
    records,
    settings,
    table,
    values,
)
from touchline.operators.frames import create_small_df
from touchline.plans.features.table import FEATURES_SCHEMA
from touchline.plans.files.exports import export_chronological, export_team_files
from touchline.plans.files.imports import (
    export_raw_folder,
    process_folder,
    process_raw_folder,
    read_team_files,
    team_file_inventory,
    write_raw_folder,
)
from touchline.plans.files.wide_snapshots import (
    read_wide_snapshot,
    save_wide_player_snapshots,
)
from touchline.plans.pages.fetching import classify_fetches
from touchline.plans.quality.validation import validate_team_matches
from touchline.plans.refresh.folder import refresh_raw_folder
from touchline.plans.results.cleaning import with_calendar
from touchline.plans.rosters.matches import OBSERVATION_COLUMNS
from touchline.sources import named_files, raw_folder
from touchline.sources.filesystem import PlainLocation
from touchline.sources.processed_file import get_legacy_names, read_processed_file
from touchline.sources.tables import read_table, save_csv, write_csv

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}


def read_csv_rows(path: Path) -> list[dict]:
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def test_process_folder_accepts_source_column_names(spark, tmp_path):
    team_csv = (
        f",h_a,xG,pts,date\n0,h,1.5,3,{week_kickoff(0)}\n1,a,0.5,0,{week_kickoff(1)}\n"
    )
    roster_csv = (
        "id,time,team_id,date,matchId\n1,90,7,Aug 15 2020,81.0\n2,9,8,Aug 15 2020,81\n"
    )
    files = {
        "La liga/7-St. A-B+C.csv": team_csv,
        "La liga/8-Other.csv": f",date,pts\n0,{week_kickoff(1)},3\n",
        "La liga/PLAYERS/2020.csv": ",id\n0,1\n",
        "Left out/9-Third.csv": team_csv,
        "Rosters/rosters.csv": roster_csv,
    }
    root = write_files(tmp_path / "raw data+1", files)
    processed_df = process_folder(spark, root, tmp_path, leagues=["La liga"])
    columns = ["team", "kickoff", "match_id", "avg_xg_season", "season_points_adv"]
    assert values(processed_df, *columns) == [
        ("Other", week_kickoff(1), 81, 0.0, 3.0),
        ("St. A-B+C", week_kickoff(0), None, 0.0, None),
        ("St. A-B+C", week_kickoff(1), 81, 1.5, 0.0),
    ]


def test_process_raw_folder_avoids_per_file_jvm_calls(spark, tmp_path):
    def process(num_teams: int) -> None:
        body = f",date,pts\n0,{week_kickoff(0)},3\n1,{week_kickoff(1)},0\n"
        files = [
            {"file_path": f"L/{team}-A.csv", "body": body} for team in range(num_teams)
        ]
        folder = write_tables(tmp_path / str(num_teams), team_files=files, rosters=[])
        points_df = process_raw_folder(spark, folder).groupBy("season_points").count()
        assert values(points_df) == [(0, num_teams), (3, num_teams)]

    baseline_calls = count_jvm_calls(lambda: process(2))
    assert count_jvm_calls(lambda: process(400)) < baseline_calls + 400


def test_roster_export_bypasses_spark_csv_writer_with_same_output(
    spark, tmp_path, monkeypatch
):
    def read_sorted_rows(folder: Path) -> list[list[tuple]]:
        files = [
            read_csv_rows(folder / name) for name in list_data_files(folder, "csv")
        ]
        assert max(map(len, files)) <= 4
        return sorted(list(row.items()) for rows in files for row in rows)

    players = [
        None,
        "",
        " a ",
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        '\\"',
        "#",
        "null",
        "é😀",
    ]
    xg_values = [None, 0.0, -0.0, -3.0, 0.1 + 0.2, float("nan"), float("-inf")]
    rosters = [
        {
            "roster_id": 2**62 + n,
            "match_id": -n,
            "player": players[n % 12],
            "xg": xg_values[n % 7],
        }
        for n in range(40)
    ]
    folder = write_tables(tmp_path / "a b+é%41", team_matches=[], rosters=2 * rosters)
    parquet_path = Path(folder, "rosters.parquet")
    pq.write_table(pq.read_table(parquet_path), parquet_path, row_group_size=7)
    monkeypatch.setattr("touchline.sources.tables.CSV_FILE_CELLS", 100)
    write_csv(read_table(spark, folder, "rosters"), tmp_path / "by_row")

    original_csv = DataFrameWriter.csv
    with patch.object(
        DataFrameWriter, "csv", autospec=True, side_effect=original_csv
    ) as csv_spy:
        for _ in range(2):
            write_raw_folder(spark, folder, f"{tmp_path}/raw")
    assert all(call.args[0]._df.isEmpty() for call in csv_spy.call_args_list)
    assert read_sorted_rows(
        tmp_path / "raw" / raw_folder.ROSTER_FILE
    ) == read_sorted_rows(tmp_path / "by_row")
    assert raw_folder.read_rosters(spark, f"{tmp_path}/raw").count() == 80


def test_roster_export_conforms_to_declared_schema(spark, tmp_path):
    folder = write_tables(tmp_path, team_matches=[])
    pq.write_table(
        pa.table({"MATCH_ID": [81], "coach": ["B"]}), tmp_path / "rosters.parquet"
    )
    write_raw_folder(spark, folder, f"{tmp_path}/raw")
    df = raw_folder.read_rosters(spark, f"{tmp_path}/raw")
    assert values(df, "match_id", "player") == [(81, None)]


def test_read_rosters_deduplicates_before_parsing(spark, tmp_path, capsys):
    body = "id,date,matchId\n" + "".join(
        f"{n},Aug 15 2020,8{n % 2}.0\n" for n in range(20)
    )
    root = write_files(tmp_path, {raw_folder.ROSTER_FILE: body + "20,,n/a\n"})
    df = raw_folder.read_rosters(spark, root, reduced_to=OBSERVATION_COLUMNS)
    df.explain("formatted")
    pre_shuffle_plan, _, post_shuffle_plan = capsys.readouterr().out.rpartition(
        "Exchange"
    )
    assert "RLIKE" in post_shuffle_plan and "RLIKE" not in pre_shuffle_plan
    assert values(df) == values(
        raw_folder.read_rosters(spark, root).select(*OBSERVATION_COLUMNS).distinct()
    )
    assert values(df, "match_id") == [(None,), (80,), (81,)]


def test_write_files_moves_new_directory_with_single_rename(spark, tmp_path):
    root = write_files(tmp_path, {"0/0": "earlier\n", "0/kept": "kept\n"})
    lines_df = spark.range(100).selectExpr(
        "least(id, 1) || '/' || id AS file_path", "'a' AS line"
    )
    original_replace = PlainLocation.replace
    with patch.object(
        PlainLocation, "replace", autospec=True, side_effect=original_replace
    ) as replace_spy:
        written_paths = named_files.write_files(lines_df, root)
    assert replace_spy.call_count == 2 and len(written_paths) == 100
    assert read_all_files(tmp_path) == dict.fromkeys(written_paths, "a\n") | {
        "0/kept": "kept\n"
    }


def test_special_characters_in_league_and_team_names_do_not_drop_rows(spark, tmp_path):
    paths = [
        "A/1-x.csv",
        "_B/2-y.csv",
        ".C/3-z.csv",
        "A/4-FC: y.csv",
        "_a=b/5-w.csv",
        "D: 1/6-*.csv",
    ]
    paths += ["_B/7-é: %41.csv", "_B/notes.csv", "_B/old/8-v.csv"]
    files = [
        {
            "file_path": path,
            "body": ",pts\r\n" + "".join(f"{n},3\r\n" for n in range(1500 * index)),
        }
        for index, path in enumerate(paths, start=1)
    ]
    folder = write_tables(tmp_path, team_files=files)
    row_counts_df = (
        read_team_files(spark, folder)
        .where("pts = 3")
        .groupBy("league", "team")
        .count()
    )
    inventory_df = team_file_inventory(spark, folder).where("is_team_file")
    assert values(row_counts_df) == values(inventory_df, "league", "team", "data_lines")
    assert inventory_df.count() == 7


def test_raw_reexport_supersedes_stale_files_and_rows(spark, tmp_path):
    def run_export(*loads: dict) -> list[tuple]:
        folder = write_tables(tmp_path / "data", team_matches=list(loads), rosters=[])
        return values(
            export_raw_folder(spark, folder, tmp_path), "file_path", "line_index", "pts"
        )

    first_load = load(1, 1, week_kickoff(1), team="A/B: 1", xg=1.5, deep=float("nan"))
    assert run_export(first_load, load(2, 2, week_kickoff(0))) == [
        ("North/1-A_B: 1.csv", 0, 3),
        ("North/2-Team 2.csv", 0, 3),
    ]
    (row,) = read_csv_rows(tmp_path / "raw/North/1-A_B: 1.csv")
    assert len(row) == 22
    assert [row[name] for name in ("", "xG", "deep", "date")] == [
        "0",
        "1.5",
        "",
        str(week_kickoff(1)),
    ]

    renamed_load = load(3, 1, week_kickoff(2), 0, 1, team="New")
    assert run_export(renamed_load, first_load) == [
        ("North/1-New.csv", 0, 3),
        ("North/1-New.csv", 1, 0),
    ]
    assert {path.name for path in (tmp_path / "raw/North").iterdir()} == {"1-New.csv"}

    previous_text = (tmp_path / "raw/North/1-New.csv").read_text()
    assert run_export(load(4, 1, week_kickoff(3), league="", team="")) == [
        ("_/1-_.csv", 0, 3)
    ]
    files = read_all_files(tmp_path / "raw")
    assert [
        name for name in files if name.endswith(".csv") and "Rosters" not in name
    ] == ["_/1-_.csv"]
    superseded = [
        text for name, text in files.items() if name.startswith(named_files.SUPERSEDED)
    ]
    assert len(superseded) == 3 and previous_text in superseded


def test_wide_snapshots_have_per_file_schemas_and_are_selectively_overwritten(
    spark, tmp_path
):
    def make_page(fetch_id: int, season: int, players, **overrides) -> dict:
        return make_league_page(
            fetch_id, players=players, path=f"league/_A b/{season}", **overrides
        )

    def save_snapshots(*pages: dict) -> list[tuple]:
        folder = write_tables(tmp_path / "data", league_pages=list(pages))
        cells_df = save_wide_player_snapshots(spark, folder, tmp_path)
        return values(cells_df, "season", "record_no", "field", "field_value")

    special_text = ' "Zoë",\r\n007 '
    player_records = [
        {"id": special_text},
        "no object",
        {},
        {"ID": "", "cards": {"red": 1}},
    ]
    assert (
        len(
            save_snapshots(
                make_page(1, 2019, player_records), make_page(2, 2020, [{"id": 1}])
            )
        )
        == 10
    )
    wide_df = read_wide_snapshot(spark, tmp_path / "raw", "_A b", 2019)
    assert wide_df.columns == ["ID", "cards_red", "id"]
    assert values(wide_df) == [
        (None, None, None),
        (None, None, special_text),
        (None, "1", None),
    ]
    assert [
        row[""] for row in read_csv_rows(tmp_path / "raw/_A b/PLAYERS/2019.csv")
    ] == ["0", "2", "3"]

    updated = save_snapshots(
        *(make_page(season, season, [{"new": season}]) for season in (2019, 2020, 2021))
    )
    assert updated[9:] == [(2020, 1, "new", "2020"), (2021, 1, "new", "2021")]
    assert (
        save_snapshots(make_page(7, 2020, [], status=500), make_page(8, 2020, "[{"))
        == updated
    )


def test_large_team_file_header_applies_to_all_splits(spark, tmp_path):
    body = ",pts,xG\n" + "".join(f"{line},{line % 4},0.5\n" for line in range(1000))
    with settings(spark, SMALL_PARTITIONS_CONF):
        root = write_files(tmp_path, {"L/1-A.csv": body})
        df = raw_folder.read_team_folder(spark, root, max_whole_bytes=2000)
        assert df.rdd.getNumPartitions() > 1
        assert values(df, "line_index", "pts") == [
            (line, line % 4) for line in range(1000)
        ]


def test_malformed_lines_parse_identically_in_whole_file_and_split_reads(
    spark, tmp_path
):
    lines = [
        '1,"h,d,1',
        '2,h",d,"1',
        '3,"h""",d',
        '4,"h"x,"d,e",0',
        " ",
        '"5",,"",x',
        '",",d,3,9',
    ]
    body = (
        "".join(line + ending for ending in ("\n", "\r\n", "\r") for line in lines) * 60
    )
    root = write_files(
        tmp_path, {"_L/1-A: b.csv": f'\ufeff"i,x",h_a,result,pts\n{body}'}
    )
    (tmp_path / "_L/2-B.csv").write_bytes(b"\n,h_a\n0,\xff\n")
    with settings(spark, SMALL_PARTITIONS_CONF):
        whole_file_rows, split_rows = (
            records(raw_folder.read_team_lines(spark, root, limit))
            for limit in (10**9, 0)
        )
    assert_same_rows(split_rows, whole_file_rows)

    team_rows = sorted(
        (row for row in split_rows if row["team_id"] == 1),
        key=lambda row: row["line_no"],
    )
    assert [row["line_no"] for row in team_rows] == list(range(1, 6 * 180 + 1))
    columns = ["line_index", "h_a", "result", "pts", "unreadable"]
    assert [[row[name] for name in columns] for row in team_rows] == 180 * [
        [1, '"h', "d", 1, []],
        [2, 'h"', "d", None, ["pts"]],
        [3, 'h"', "d", None, []],
        [4, '"h"x', "d,e", 0, []],
        [5, None, None, None, ["pts"]],
        [None, "d", "3", 9, []],
    ]


def test_small_team_files_are_scanned_once(spark, tmp_path, capsys):
    root = write_files(
        tmp_path, {"L/1-A.csv": "\ufeff,pts\n0,3\n", "L/2-Empty.csv": ""}
    )
    df = raw_folder.read_team_folder(spark, root)
    df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert values(df, "team", "line_index", "pts") == [("A", 0, 3)]


def test_path_and_header_are_parsed_once_per_file(spark, tmp_path, capsys):
    root = write_files(tmp_path, {"L/1-A.csv": ",pts,coach,xG,PTS\n0,3,B,0.5,1\n1,0\n"})
    df = raw_folder.read_team_folder(spark, root)
    df.explain()
    per_line_plan, _, per_file_plan = capsys.readouterr().out.partition("Generate")
    assert "array_position" in per_file_plan and not re.search(
        r"array_position|_extract\(", per_line_plan
    )
    assert values(df, "team", "pts", "xg", "xga") == [
        ("A", 0, None, None),
        ("A", 3, 0.5, None),
    ]


@pytest.mark.parametrize("folder", ["data", "odd_data"])
def test_whole_file_and_split_reads_return_same_rows(spark, tmp_path, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = dict(
        connect_duckdb(data_dir)
        .execute("SELECT file_path, body FROM team_files")
        .fetchall()
    )
    root = write_files(tmp_path, files)
    expected = expected_rows(data_dir, "read_team_files")
    for limit in (0, median_low(map(len, files.values()))):
        assert_same_rows(
            with_calendar(raw_folder.read_team_folder(spark, root, limit)), expected
        )


@pytest.mark.parametrize(
    "name, is_split", [('Bo ""B"", Jr', True), ("two\nlines", False)]
)
def test_large_roster_file_is_split_unless_multiline(
    spark, tmp_path, monkeypatch, name, is_split
):
    body = "id,player\n" + "".join(f'{line},"{name}"\n' for line in range(500))
    monkeypatch.setattr("touchline.sources.tables.SPLIT_BYTES", 100)
    with settings(spark, SMALL_PARTITIONS_CONF):
        root = write_files(tmp_path, {raw_folder.ROSTER_FILE: body})
        df = raw_folder.read_rosters(spark, root)
        assert (df.rdd.getNumPartitions() > 1) == is_split
        expected = [(line, name.replace('""', '"')) for line in range(500)]
        assert values(df, "roster_id", "player") == expected


def test_read_processed_file_maps_legacy_column_names(spark, tmp_path):
    header = (
        ",npxGD,date,H team,h_a_boolean,matchId,avg_xGA_season,avg_ppda_allowed.def_adv"
    )
    write_files(
        tmp_path, {"processed.csv": f"{header}\n7,-0.5,2020-08-08,A,1,81.0,1.5,\n"}
    )
    columns = (
        "npxgd match_date team is_home match_id avg_xga_season avg_ppda_allowed_def_adv"
    )
    schema = {name: FEATURES_SCHEMA[name] for name in columns.split()}
    assert list(get_legacy_names(schema).values()) == header.split(",")[1:]
    df = read_processed_file(spark, tmp_path / "processed.csv", schema)
    assert values(df) == [(-0.5, week_kickoff(0).date(), "A", 1, 81, 1.5, None)]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = table(spark, "team_files", [{"file_path": "../1-Out.csv", "body": ""}])
    with pytest.raises(SparkRuntimeException, match="not a path inside"):
        named_files.write_files(
            files_df.withColumnRenamed("body", "line"), str(tmp_path / "raw")
        )
    assert read_all_files(tmp_path) == {}


def test_write_files_sorts_lines_within_each_file(spark, tmp_path):
    names = ["a.txt", "_b/.c: 100% [x]=é.csv", "d/e/f"]
    lines_df = (
        spark.range(30_000)
        .selectExpr("id", "string(id) AS line", "-id AS rank")
        .repartition(5)
    )
    with_path_df = lines_df.withColumn("file_path", lit(names)[col("id") % 3])
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        assert named_files.write_files(with_path_df, str(tmp_path), ["rank"]) == set(
            names
        )
    assert read_all_files(tmp_path) == {
        name: "".join(f"{line}\n" for line in reversed(range(index, 30_000, 3)))
        for index, name in enumerate(names)
    }


def test_write_files_avoids_per_file_jvm_calls_on_local_filesystem(spark, tmp_path):
    def write(num_files: int) -> None:
        lines_df = spark.range(num_files).selectExpr(
            "id % 9 || '/' || id AS file_path", "'é' AS line"
        )
        named_files.write_files(lines_df, str(tmp_path))

    baseline_calls = count_jvm_calls(lambda: write(3))
    assert count_jvm_calls(lambda: write(300)) < baseline_calls + 100
    assert read_all_files(tmp_path) == {
        f"{number % 9}/{number}": "é\n" for number in range(300)
    }


def test_small_team_files_are_packed_into_few_partitions_without_shuffle(
    spark, tmp_path, capsys
):
    root = write_files(
        tmp_path, {f"L/{team}-A.csv": ",pts\n0,3\n" for team in range(600)}
    )
    files_df = named_files.read_whole_files(spark, root, ["L"], "*.csv")
    assert (
        1 < files_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    )
    assert files_df.sparkSession is spark
    assert "spark.sql.files.openCostInBytes" not in spark.conf.getAll
    df = raw_folder.read_team_folder(spark, root)
    df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert values(df, "team_id", "pts") == [(team, 3) for team in range(600)]


@pytest.mark.parametrize(
    "job", [export_raw_folder, save_wide_player_snapshots, refresh_raw_folder]
)
def test_named_file_jobs_run_on_hadoop_filesystem_without_python_udfs(
    spark, odd_data, tmp_path, monkeypatch, capsys, job
):
    mount = f"mount{uuid4().hex}"
    link_conf_key = f"fs.viewfs.mounttable.{mount}.link./data"
    spark._jsc.hadoopConfiguration().set(link_conf_key, tmp_path.as_uri())
    original_text = DataFrameWriter.text

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", explain_and_write)
    result = job(spark, odd_data, f"viewfs://{mount}/data/out")
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert_same_rows(result, expected_rows(odd_data, job.__name__))
    assert list(tmp_path.glob("out/raw/*/**/[0-9]*.csv"))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        " a ",
        " ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#",
        "\t",
        "null",
    ]
    texts.append("é😀")
    rows = list(enumerate([*texts, "x" * 100_000], start=2**62))
    saved_df = save_csv(
        spark.createDataFrame(rows, "id bigint, text string"), tmp_path / "texts"
    )
    assert values(saved_df) == rows


def test_single_partition_csv_is_read_back_as_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("touchline.sources.tables.CSV_FILE_CELLS", 200)
    rows = [(number, f'two\n"lines" {number}') for number in range(1000)]
    input_df = spark.createDataFrame(rows, "id bigint, text string").coalesce(1)
    with settings(spark, SMALL_PARTITIONS_CONF):
        saved_df = save_csv(input_df, tmp_path / "texts")
        assert (
            values(saved_df.groupBy(spark_partition_id()).count(), "count")
            == [(100,)] * 10
        )
        assert values(saved_df) == rows


def test_team_export_writes_single_file_regardless_of_cell_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("touchline.sources.tables.CSV_FILE_CELLS", 50)
    folder = write_tables(
        tmp_path, team_matches=[load(n, 1, week_kickoff(n)) for n in range(9)]
    )
    assert export_team_files(spark, folder, tmp_path).count() == 9
    assert len(list_data_files(tmp_path, "csv")) == 1


def test_csv_round_trip_preserves_timestamps_in_dst_gap(spark, tmp_path):
    dst_gap_time = datetime(2022, 3, 27, 2, 30)
    timestamps = [
        (dst_gap_time.replace(microsecond=micros),) for micros in (0, 1, 500_000)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        df = create_small_df(spark, timestamps, {"kickoff": "timestamp_ntz"})
        assert values(save_csv(df, tmp_path / "times")) == timestamps


def test_team_reexport_leaves_one_sorted_file_per_team(spark, data, odd_data, tmp_path):
    export_team_files(spark, data, tmp_path)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        export_team_files(spark, odd_data, tmp_path)

    matches = expected_rows(odd_data, "clean_team_matches")
    teams = {(row["league"], row["team_id"]) for row in matches}
    files = list_data_files(tmp_path, "csv")
    assert len(files) == len({file.parent for file in files}) == len(teams)
    for file in files:
        kickoffs = [row["kickoff"] for row in read_csv_rows(tmp_path / file)]
        assert kickoffs == sorted(kickoffs)


def test_chronological_export_is_globally_sorted_across_files(
    spark, odd_data, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_count = export_chronological(spark, odd_data, tmp_path).count()
    files = sorted(list_data_files(tmp_path, "csv"))
    assert len(files) > 1
    row_numbers = [
        int(row["row_no"]) for file in files for row in read_csv_rows(tmp_path / file)
    ]
    assert row_numbers == list(range(row_count))


def test_every_row_is_accepted_or_quarantined(spark, odd_data, tmp_path):
    invalid_ids = set(
        values(validate_team_matches(spark, odd_data, tmp_path), "row_id")
    )
    all_ids = set(
        connect_duckdb(odd_data).execute("SELECT row_id FROM team_matches").fetchall()
    )
    for verdict, expected in (
        ("accepted", all_ids - invalid_ids),
        ("quarantine", invalid_ids),
    ):
        saved_df = spark.read.parquet(f"{tmp_path}/validated/verdict={verdict}")
        assert values(saved_df, "row_id") == sorted(expected)


def test_unsuccessful_fetches_are_written_to_rejects_table(spark, odd_data, tmp_path):
    attempts_df = classify_fetches(spark, odd_data, tmp_path)
    columns = ["source", "fetch_id", "status", "outcome"]
    rejects = values(spark.read.parquet(f"{tmp_path}/fetch_rejects"), *columns)
    assert rejects == values(attempts_df.where("outcome != 'ok'"), *columns) != []
