"""Tests for stored table refreshes (idempotency and failure recovery) and job scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.made_up import (
    make_appearance,
    entry,
    make_league_page,
    load,
    make_match_page,
    week_kickoff,
    write_tables,
)
from tests.support import (
    FORCE_SKEW_CONF,
    SimulatedJobFailure,
    assert_same_rows,
    list_data_files,
    expected_rows,
    settings,
    values,
)
from touchline.plans.refresh.players import refresh_player_snapshots
from touchline.plans.refresh.processing import update_then_process
from touchline.plans.refresh.rosters import refresh_rosters, skipped_fetches_path
from touchline.plans.refresh.team_matches import (
    refresh_team_matches,
    refresh_team_matches_by_season,
)
from touchline.sources import mounted_tables, scratch
from touchline.sources.filesystem import Location
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import read_table

NUMBERS_SCHEMA = {"id": "bigint", "part": "string"}


@pytest.fixture
def partly_stored(tmp_path) -> str:
    """Return a data directory storing 2 of team 1's 3 published matches and 0 of team 2's 2."""
    histories = {
        1: [
            entry(week_kickoff(0), pts=0),
            entry(week_kickoff(1)),
            entry(week_kickoff(2)),
        ],
        2: [
            entry(week_kickoff(0), pts=0),
            entry(week_kickoff(0), pts=1),
            entry(week_kickoff(1)),
            entry("postponed"),
        ],
    }
    return write_tables(
        tmp_path / "data",
        team_matches=[load(1, 1, week_kickoff(0)), load(2, 1, week_kickoff(1))],
        league_pages=[
            make_league_page(1, histories),
            make_league_page(2, {3: [entry(week_kickoff(0))]}, status=503),
        ],
    )


def test_refresh_inserts_new_matches_once_and_keeps_stored_values(
    spark, partly_stored, tmp_path
):
    store_dir = tmp_path / "store"
    merged_df = refresh_team_matches(spark, partly_stored, store_dir)
    assert values(merged_df, "team_id", "kickoff", "pts", "origin") == [
        (1, week_kickoff(0), 3, "stored"),
        (1, week_kickoff(1), 3, "stored"),
        (1, week_kickoff(2), 3, "new"),
        (2, week_kickoff(0), 1, "new"),
        (2, week_kickoff(1), 3, "new"),
    ]
    files = list_data_files(store_dir)
    assert {file.parent.name for file in files} == {"league=North"}
    assert (
        values(refresh_team_matches(spark, partly_stored, store_dir), "origin")
        == [("stored",)] * 5
    )
    assert list_data_files(store_dir) == files
    assert values(read_table(spark, store_dir, "team_matches"), "row_id") == [
        (n,) for n in range(1, 6)
    ]


def test_legacy_refresh_skips_partially_stored_seasons(spark, partly_stored, tmp_path):
    appended_df = refresh_team_matches_by_season(spark, partly_stored, tmp_path)
    assert values(appended_df, "team_id", "entry_no") == [
        (2, number) for number in range(1, 5)
    ]
    assert refresh_team_matches_by_season(spark, partly_stored, tmp_path).isEmpty()
    assert read_table(spark, tmp_path, "team_matches").count() == 6


def test_only_missing_and_refreshable_snapshots_are_written(spark, tmp_path):
    def make_page(
        fetch_id: int, league: str, season: int, *player_ids: int, **fetch_fields
    ) -> dict:
        players = [{"id": player_id} for player_id in player_ids]
        return make_league_page(
            fetch_id, players=players, path=f"league/{league}/{season}", **fetch_fields
        )

    league_seasons = [("A", 2019), ("A", 2020), ("B", 2020), ("C", 2020)]
    stored_rows = [
        {
            "league": league,
            "season": season,
            "player_id": 1,
            "saved_at": week_kickoff(0),
        }
        for league, season in league_seasons
    ]
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    write_tables(data_dir, player_seasons=stored_rows, league_pages=[])
    refresh_player_snapshots(spark, data_dir, store_dir)
    files_before = list_data_files(store_dir)

    pages = [
        make_page(1, "A", 2019, 2),
        make_page(2, "A", 2020, 2),
        make_page(3, "A", 2020, 3, 3),
    ]
    pages += [
        make_page(4, "A", 2021, 4),
        make_page(5, "B", 2020, 5, status=500),
        make_page(6, "C", 2020),
    ]
    write_tables(data_dir, league_pages=pages)
    for latest_season_origin in ("added", "stored"):
        refreshed_df = refresh_player_snapshots(spark, data_dir, store_dir)
        assert values(refreshed_df, "league", "season", "player_id", "origin") == [
            ("A", 2019, 1, "stored"),
            ("A", 2020, 3, "replaced"),
            ("A", 2020, 3, "replaced"),
            ("A", 2021, 4, latest_season_origin),
            ("B", 2020, 1, "stored"),
        ]
    unchanged_partitions = {
        file.parts[1:3] for file in files_before & list_data_files(store_dir)
    }
    assert unchanged_partitions == {
        ("league=A", "season=2019"),
        ("league=B", "season=2020"),
    }


class TestRosterRefresh:
    PAGES = [
        make_match_page(1, 4, home=[{"id": 40}]),
        make_match_page(2, 6, home=[{"id": 60}, {"id": 61}]),
        make_match_page(3, 6, home=[{"id": 62}]),
        make_match_page(4, 6, home=[{"id": 63}], status=429),
        *(
            make_match_page(match_id, match_id, away=[{"id": match_id}])
            for match_id in range(100, 110)
        ),
    ]
    NEW_IDS = [(62,), *((match_id,) for match_id in range(100, 110))]

    @pytest.fixture
    def data_dir(self, tmp_path) -> str:
        rosters = [make_appearance(50, 5, 1, week_kickoff(0))]
        return write_tables(tmp_path / "data", rosters=rosters, match_pages=self.PAGES)

    def test_resumes_from_high_water_mark_and_is_idempotent(
        self, spark, data_dir, tmp_path
    ):
        assert (
            values(refresh_rosters(spark, data_dir, tmp_path), "roster_id")
            == self.NEW_IDS
        )
        files_before = list_data_files(tmp_path / "rosters.parquet")
        assert refresh_rosters(spark, data_dir, tmp_path).isEmpty()
        assert files_before <= list_data_files(tmp_path / "rosters.parquet")
        skipped_df = spark.read.parquet(skipped_fetches_path(tmp_path))
        assert values(skipped_df, "mark", "fetch_id", "status") == [(5, 4, 429)]

    def test_failure_before_initial_commit_recovers_without_lost_or_duplicate_rows(
        self, spark, data_dir, tmp_path, monkeypatch
    ):
        def failing_rename(*args):
            raise SimulatedJobFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(Location, "rename_to", failing_rename)
            refresh_rosters(spark, data_dir, tmp_path)
        refresh_rosters(spark, data_dir, tmp_path)
        assert values(read_table(spark, tmp_path, "rosters"), "roster_id") == [
            (50,),
            *self.NEW_IDS,
        ]


def test_partial_append_recovers_without_lost_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    store = StoredTable(spark, str(tmp_path / "table"), NUMBERS_SCHEMA)
    store.append(spark.range(3).selectExpr("id", "'a' AS part"))

    def write_half_then_fail(table: StoredTable, df):
        df.filter("id % 2 = 0").write.mode("append").parquet(table.path)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(StoredTable, "_writer", write_half_then_fail)
        store.append(spark.range(3, 10).selectExpr("id", "'a' AS part"))
    assert store.read().count() == 6
    for _ in range(2):
        store.recover()
        assert values(store.read(), "id") == [(number,) for number in range(10)]


def test_replace_partitions_clears_many_partitions_in_one_rewrite(spark, tmp_path):
    df = spark.range(20).selectExpr("id", "concat('part ', id) AS part")
    store = StoredTable(spark, str(tmp_path / "table"), NUMBERS_SCHEMA, ["part"])
    store.append(df)
    store.replace_partitions(
        df.filter("id > 0"), df.filter("id = 1").selectExpr("7L AS id", "part")
    )
    assert values(store.read()) == [(0, "part 0"), (7, "part 1")]
    assert len(list_data_files(tmp_path / "table")) == 2


def test_tables_can_be_bootstrapped_from_pages_only(spark, tmp_path):
    rosters_by_side = {
        "home": [{"id": 1, "team_id": 1}],
        "away": [{"id": 2, "team_id": 2}],
    }
    data_dir = write_tables(
        tmp_path / "data",
        league_pages=[
            make_league_page(
                1,
                {1: [entry(week_kickoff(0))], 2: [entry(week_kickoff(0))]},
                [{"id": 7}],
            )
        ],
        match_pages=[make_match_page(1, 81, **rosters_by_side)],
    )
    processed_df = update_then_process(spark, data_dir, tmp_path)
    assert values(processed_df, "team_id", "match_id", "season_points_adv") == [
        (1, 81, 0),
        (2, 81, 0),
    ]
    assert values(read_table(spark, tmp_path, "player_seasons"), "player_id") == [(7,)]


def test_update_is_optional_and_idempotent(spark, odd_data, tmp_path):
    no_update_df = update_then_process(spark, odd_data, tmp_path, update=False)
    assert_same_rows(no_update_df, expected_rows(odd_data, "build_match_features"))
    update_then_process(spark, odd_data, tmp_path)
    rerun_df = update_then_process(spark, odd_data, tmp_path)
    assert_same_rows(rerun_df, expected_rows(odd_data, "update_then_process"))


def test_task_retries_do_not_duplicate_appended_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    df = spark.range(0, 100, numPartitions=4).selectExpr("id", "'x' AS part")
    store = StoredTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    store.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert values(store.read(), "id") == [(number,) for number in range(100)]


def test_partially_staged_write_is_discarded(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), NUMBERS_SCHEMA, ["part"])
    store.append(spark.range(1).selectExpr("id", "'a' AS part"))
    with pytest.raises(Exception, match="stopped"):
        failing_expr = "if(id < 8, 'a', raise_error('stopped')) AS part"
        store.append(spark.range(9).selectExpr("id", failing_expr))
    store.recover()
    assert values(store.read()) == [(0, "a")]


def test_arbitrary_string_partition_values_round_trip(spark, tmp_path):
    partition_values = ["", "007", "a/b=c", "50% + Ü", " x "]
    df = spark.createDataFrame(
        list(enumerate(partition_values)), "id bigint, part string"
    )
    store = StoredTable(spark, str(tmp_path), NUMBERS_SCHEMA, ["part"])
    store.append(df)
    assert values(store.read()) == list(enumerate(partition_values))
    store.replace_partitions(df, df.filter("id = 1"))
    assert values(store.read()) == [(1, "007")]


def test_direct_task_writes_of_large_table_match_spark_partition_layout(
    spark, tmp_path
):
    partition_values = [
        "",
        "007",
        " é😀 ",
        "%41",
        "".join(map(chr, range(1, 48))),
        ":;<=>?@[\\]^_`{|}~\x7f",
    ]
    schema = {
        "part": "string",
        "season": "int",
        "xg": "double",
        "kickoff": "timestamp_ntz",
    }
    rows = [
        (part, n % 2, n / 3, week_kickoff(n) if n else None)
        for part in partition_values
        for n in range(80)
    ]
    df = spark.createDataFrame(rows, ", ".join(map(" ".join, schema.items())))
    df.write.partitionBy("part", "season").parquet(str(tmp_path / "usual"))

    store = StoredTable(spark, str(tmp_path / "table"), schema, ["part", "season"])
    with settings(
        spark, FORCE_SKEW_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        store.append(df.filter("xg < 1"))
        store.append(df.filter("xg >= 1"))
    assert_same_rows(store.read(), df)
    expected_dirs, actual_dirs = (
        {file.parent for file in list_data_files(tmp_path / n)}
        for n in ("usual", "table")
    )
    assert actual_dirs == expected_dirs
    assert (
        spark.read.parquet(store.path).schema
        == spark.read.parquet(f"{tmp_path}/usual").schema
    )
    # The Hadoop client, which spawns a process per file, would have left .crc checksum files.
    assert not list(tmp_path.glob("table/part=*/*/*.crc"))


def test_task_failure_after_writing_partitions_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    original_partition_runs = mounted_tables._partition_runs

    def fail_first_attempt(batches, partition_cols):
        yield from original_partition_runs(batches, partition_cols)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    monkeypatch.setattr(mounted_tables, "_partition_runs", fail_first_attempt)
    store = StoredTable(spark, str(tmp_path / "table"), NUMBERS_SCHEMA, ["part"])
    with settings(spark, FORCE_SKEW_CONF):
        store.append(spark.range(100).selectExpr("id", "string(id % 20) AS part"))
    assert values(store.read()) == [(number, str(number % 20)) for number in range(100)]
    assert not list(tmp_path.glob("table/_drafts*"))


def test_append_rejects_mismatched_partition_layout(spark, tmp_path):
    df = spark.range(1).selectExpr("id", "'a' AS part")
    df.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="not divided by part"):
        StoredTable(spark, str(tmp_path / "flat"), NUMBERS_SCHEMA, ["part"]).append(df)


def test_scratch_space_uses_checkpoint_dir_and_temporary_files_are_cleaned_up(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    persistent_files = get_input_paths(scratch.materialize(spark.range(1), "lasting"))
    with scratch.temporary_scratch(spark):
        temp_files = get_input_paths(scratch.materialize(spark.range(1), "passing"))
    checkpoint_root = Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).parent
    assert all(
        file.is_relative_to(checkpoint_root) for file in persistent_files + temp_files
    )
    assert all(file.exists() for file in persistent_files)
    assert not any(file.exists() for file in temp_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
