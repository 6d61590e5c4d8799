"""Tests for in-place refresh and import of a raw folder, using synthetic files and pages."""

from itertools import count
from pathlib import Path

import pytest

from tests.made_up import (
    entry,
    make_fetch,
    make_league_page,
    load,
    make_match_page,
    make_payload_script,
    week_kickoff,
    write_files,
    write_tables,
)
from tests.support import (
    SimulatedJobFailure,
    list_data_files,
    read_all_files,
    count_jvm_calls,
    settings,
    table,
    values,
)
from touchline.plans.files.imports import export_raw_folder, process_folder
from touchline.plans.files.wide_snapshots import read_snapshot_files
from touchline.plans.refresh.folder import (
    refresh_folder,
    refresh_raw_folder,
    update_raw_folder,
)
from touchline.plans.refresh.team_files import (
    flagged_lines_path,
    import_folder,
    import_team_files,
)
from touchline.sources.filesystem import PlainLocation
from touchline.sources.raw_folder import TEAM_FILE_HEADER, read_rosters
from touchline.sources.tables import read_table

INITIAL_FILES = {
    "North/1-Team 1.csv": f'\ufeff,PTS,coach,date\r\n4,0,"B\udcff, J",{week_kickoff(1)}\r\n\r\n',
    "North/2-Former name.csv": f",date\n0,{week_kickoff(0)}\n",
    "North/3-Team 3.csv": f",date,h_a\nx,{week_kickoff(0)},a",
    "North/4-Team 4.csv": "",
    "North/5-Team 5.csv": f",date\n0,{week_kickoff(0)}\n",
    "North/PLAYERS/2019.csv": ",id\n0,old\n",
    "North/PLAYERS/2020.csv": ",id\n0,old\n",
    "Rosters/rosters.csv": ",id,team_id,date,matchId\n0,1,1,Aug 15 2020,10.0\n",
}
HISTORIES = {
    1: [
        entry(week_kickoff(2)),
        entry(week_kickoff(1)),
        entry(week_kickoff(0), pts=1),
        entry("postponed"),
    ],
    2: [entry(week_kickoff(0)), entry(week_kickoff(1))],
    3: [entry(week_kickoff(1), h_a='"h",\n')],
    4: [entry(week_kickoff(0))],
    5: [entry(week_kickoff(0))],
}
LEAGUE_PAGES = [
    make_league_page(1, HISTORIES, [{"id": "new"}]),
    *(
        make_league_page(n, None, [{"id": "new"}], f"league/North/{n}")
        for n in (2019, 2021)
    ),
    make_fetch(
        2,
        "league/South/2020",
        make_payload_script("teamsData", {6: {"history": [entry(week_kickoff(0))]}}),
    ),
]
MATCH_PAGES = [
    make_match_page(
        match_id, match_id, [{"id": match_id, "team_id": 1}], day="Aug 22 2020"
    )
    for match_id in range(9, 15)
]


def make_csv_line(index: int, week: int) -> str:
    return f"{index},h{',' * 11}{week_kickoff(week)},,,,3,,,,,\n"


REFRESHED_FILES = INITIAL_FILES | {
    "North/1-Team 1.csv": f"{INITIAL_FILES['North/1-Team 1.csv']}5,1,,{week_kickoff(0)}\r\n6,3,,{week_kickoff(2)}\r\n",
    "North/2-Team 2.csv": f"{TEAM_FILE_HEADER}\n{make_csv_line(0, 1)}",
    "North/3-Team 3.csv": f',date,h_a\nx,{week_kickoff(0)},a\n1,{week_kickoff(1)},"""h"", "\n',
    "North/4-Team 4.csv": f"{TEAM_FILE_HEADER}\n{make_csv_line(0, 0)}",
    "North/PLAYERS/2020.csv": ",id\n0,new\n",
    "North/PLAYERS/2021.csv": ",id\n0,new\n",
    "South/6-_.csv": f"{TEAM_FILE_HEADER}\n{make_csv_line(0, 0)}",
}


def update(spark, root: str, league_pages=LEAGUE_PAGES, match_pages=MATCH_PAGES) -> int:
    page_dfs = table(spark, "league_pages", league_pages), table(
        spark, "match_pages", match_pages
    )
    return update_raw_folder(root, *page_dfs).count()


def read_output_files(root: str) -> dict[str, str]:
    contents = read_all_files(root).items()
    return {
        name: text
        for name, text in contents
        if not name.startswith(("_", "Rosters/appended"))
    }


def get_file_stats(root: str) -> dict[str, tuple[int, int]]:
    stats = ((name, Path(root, name).stat()) for name in read_all_files(root))
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in stats}


def test_refresh_preserves_each_file_layout_and_is_idempotent(spark, tmp_path):
    root = write_files(tmp_path / "raw", INITIAL_FILES)
    pages_dir = write_tables(
        tmp_path, league_pages=LEAGUE_PAGES, match_pages=MATCH_PAGES
    )
    stats_before = get_file_stats(root)

    refreshed_df = refresh_folder(spark, root, pages_dir).filter("team_id = 1")
    assert values(
        refreshed_df, "line_index", "kickoff", "pts", "match_id", "origin"
    ) == [
        (4, week_kickoff(1), 0, 10, "stored"),
        (5, week_kickoff(0), 1, None, "new"),
        (6, week_kickoff(2), 3, 14, "new"),
    ]
    assert read_output_files(root) == REFRESHED_FILES
    assert values(read_rosters(spark, root), "match_id") == [
        (n,) for n in range(10, 15)
    ]
    stats_after = get_file_stats(root)
    assert all(
        stats_after[name] == stats_before[name]
        for name in INITIAL_FILES
        if REFRESHED_FILES[name] == INITIAL_FILES[name]
    )

    assert (
        values(refresh_folder(spark, root, pages_dir), "origin") == [("stored",)] * 10
    )
    assert [name for name, _ in get_file_stats(root).items() - stats_after.items()] == [
        "North/PLAYERS/2020.csv"
    ]
    assert read_output_files(root) == REFRESHED_FILES


@pytest.mark.parametrize("ending", ["\r\n", "\r"])
def test_append_to_multi_split_file_preserves_bytes_and_continues_index(
    spark, tmp_path, ending
):
    lines = [
        "\ufeff,date",
        *(f"{index},{week_kickoff(-index)}" for index in range(1000)),
    ]
    body = "".join(line + ending for line in lines)
    root = write_files(tmp_path, {"North/1-Team 1.csv": body})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert (
            update(
                spark,
                root,
                [
                    make_league_page(
                        1, {1: [entry(week_kickoff(0)), entry(week_kickoff(1))]}
                    )
                ],
                [],
            )
            == 1
        )
    (text,) = read_all_files(root).values()
    assert text.startswith(body) and text.splitlines() == [
        *lines,
        f"1000,{week_kickoff(1)}",
    ]


def test_snapshot_discovery_jvm_calls_do_not_scale_with_league_count(spark, tmp_path):
    def check_snapshots() -> None:
        assert values(read_snapshot_files(spark, str(tmp_path)), "season") == [
            (2019,),
            (2020,),
        ]

    write_files(tmp_path, INITIAL_FILES)
    baseline_calls = count_jvm_calls(check_snapshots)
    write_files(
        tmp_path, {f"League {number}/1-A.csv": ",date\n" for number in range(300)}
    )
    assert count_jvm_calls(check_snapshots) < baseline_calls + 100


def test_failed_and_malformed_pages_leave_files_unchanged(spark, tmp_path):
    def make_invalid_pages(pages: list[dict]) -> list[dict]:
        malformed = (
            page | {"html": page["html"].replace("');", "}');")} for page in pages
        )
        return [
            *malformed,
            *(page | {"status": status} for page in pages for status in (None, 503)),
        ]

    root = write_files(tmp_path, INITIAL_FILES)
    stats_before = get_file_stats(root)
    assert (
        update(
            spark,
            root,
            make_invalid_pages(LEAGUE_PAGES),
            make_invalid_pages(MATCH_PAGES),
        )
        == 0
    )
    assert get_file_stats(root) == stats_before


def test_missing_folder_is_created_from_pages_and_can_be_processed(spark, tmp_path):
    assert update(spark, f"{tmp_path}/raw") == 9
    processed_df = process_folder(spark, f"{tmp_path}/raw", tmp_path).filter(
        "team_id = 1"
    )
    assert values(processed_df, "season_points", "match_id") == [
        (0, None),
        (1, None),
        (4, 14),
    ]


@pytest.mark.parametrize("step", ["replace", "rename_to"])
def test_interrupted_refresh_recovers_without_lost_or_duplicate_lines(
    spark, tmp_path, monkeypatch, step
):
    root = write_files(tmp_path, INITIAL_FILES)
    call_counter = count()
    original_move = getattr(PlainLocation, step)

    def failing_move(source: PlainLocation, target: PlainLocation) -> None:
        if target.path.endswith("1-Team 1.csv"):
            # Simulate a non-atomic replace on an object store, which deletes the old file first.
            Path(target.path).unlink()
            raise SimulatedJobFailure
        if next(call_counter) == 2:
            raise SimulatedJobFailure
        original_move(source, target)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(PlainLocation, step, failing_move)
            update(spark, root)
    update(spark, root)
    assert read_output_files(root) == REFRESHED_FILES
    assert values(read_rosters(spark, root), "match_id") == [
        (n,) for n in range(10, 15)
    ]


def test_missing_date_column_fails_refresh_before_any_write(spark, tmp_path):
    files = INITIAL_FILES | {"North/5-Team 5.csv": ",pts,,xG\n0,3\n"}
    with pytest.raises(ValueError, match="5-Team 5.csv has no date"):
        update(spark, write_files(tmp_path, files))
    assert read_all_files(tmp_path) == files


def test_export_overwrites_data_added_by_refresh(spark, tmp_path):
    stored_tables = {
        "team_matches": [load(1, 2, week_kickoff(0), team="Old")],
        "rosters": [],
    }
    data_dir = write_tables(
        tmp_path, league_pages=LEAGUE_PAGES, match_pages=MATCH_PAGES, **stored_tables
    )
    for origin in ("new", "stored"):
        refreshed_df = refresh_raw_folder(spark, data_dir, tmp_path).filter(
            "team_id = 2"
        )
        assert values(refreshed_df, "team", "origin") == [
            ("Old", "stored"),
            ("Team 2", origin),
        ]
    assert values(export_raw_folder(spark, data_dir, tmp_path), "file_path") == [
        ("North/2-Old.csv",)
    ]
    assert read_rosters(spark, f"{tmp_path}/raw").isEmpty()


def test_import_reports_outcome_per_line_and_is_idempotent(spark, tmp_path):
    lines = [
        f"0,{week_kickoff(0)},0,",
        f"7,{week_kickoff(1)},1.5,NaN",
        "",
        f"7,{week_kickoff(1)},2.0, ",
        f",{week_kickoff(1)},0",
    ]
    lines += ["9,postponed,3,n/a", "10,,3", f"11,{week_kickoff(2)},0"]
    files = {"L/1-A.csv": "\n".join([",date,pts,ppda.att", *lines])}
    root = write_files(
        tmp_path / "raw", files | {"L/1-B.csv": f",date,pts\n0,{week_kickoff(2)},1"}
    )
    seed_dir = write_tables(tmp_path, team_matches=[load(5, 1, week_kickoff(0))])
    store_dir = f"{tmp_path}/store"

    audit_df = import_folder(spark, root, store_dir, seed_dir)
    assert values(audit_df, "file_path", "line_no", "outcome", "unreadable") == [
        ("L/1-A.csv", 1, "already_stored", None),
        ("L/1-A.csv", 2, "superseded", "ppda_att,pts"),
        ("L/1-A.csv", 3, "imported", "ppda_att"),
        ("L/1-A.csv", 4, "superseded", None),
        ("L/1-A.csv", 5, "no_kickoff", "date,ppda_att"),
        ("L/1-A.csv", 6, "no_kickoff", None),
        ("L/1-A.csv", 7, "superseded", None),
        ("L/1-B.csv", 1, "imported", None),
    ]
    stored_rows = values(
        read_table(spark, store_dir, "team_matches"), "row_id", "team", "kickoff", "pts"
    )
    assert stored_rows == [
        (5, "Team 1", week_kickoff(0), 3),
        (6, "A", week_kickoff(1), 2),
        (7, "B", week_kickoff(2), 1),
    ]
    flagged_lines = values(
        spark.read.parquet(flagged_lines_path(store_dir)), "line_no", "line"
    )
    assert flagged_lines == [(2, lines[1]), (3, lines[3]), (5, lines[5]), (6, lines[6])]

    files_before = list_data_files(f"{store_dir}/team_matches.parquet")
    assert (
        import_folder(spark, root, store_dir).filter("outcome = 'imported'").isEmpty()
    )
    assert list_data_files(f"{store_dir}/team_matches.parquet") == files_before


def test_unparseable_team_id_is_not_coerced_to_zero_and_is_imported_once(
    spark, tmp_path
):
    body = f",date\n0,{week_kickoff(0)}"
    root = write_files(tmp_path / "raw", {"L/0-A.csv": body, f"L/{2**70}-B.csv": body})
    seed_dir = write_tables(tmp_path, team_matches=[load(5, 0, week_kickoff(0))])
    store_dir = f"{tmp_path}/store"
    for outcome in ("imported", "already_stored"):
        audit_df = import_folder(spark, root, store_dir, seed_dir)
        assert values(audit_df, "team_id", "outcome") == [
            (None, outcome),
            (0, "already_stored"),
        ]


def test_archive_import_avoids_per_file_jvm_calls(spark, tmp_path):
    def run_import(num_teams: int) -> None:
        body = f",date,pts\n0,{week_kickoff(0)},3\n1,postponed,0\n"
        files = [
            {"file_path": f"L/{team_id}-A.csv", "body": body}
            for team_id in range(num_teams)
        ]
        data_dir = write_tables(
            tmp_path / str(num_teams), team_files=files, team_matches=[]
        )
        outcome_counts_df = (
            import_team_files(spark, data_dir).groupBy("outcome").count()
        )
        assert values(outcome_counts_df) == [
            ("imported", num_teams),
            ("no_kickoff", num_teams),
        ]

    baseline_calls = count_jvm_calls(lambda: run_import(2))
    assert count_jvm_calls(lambda: run_import(400)) < baseline_calls + 400
