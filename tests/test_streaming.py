"""Tests that streaming results are independent of arrival order, micro-batching and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    make_appearance,
    entry,
    make_fixture,
    make_league_page,
    load,
    make_match_page,
    week_kickoff,
    write_table,
)
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    expected_rows,
    records,
    run_ahead,
    settings,
    table,
    values,
)
from touchline.catalog import jobs
from touchline.models.weights import load_network
from touchline.operators.frames import create_small_df
from touchline.plans.results.cleaning import clean_loads
from touchline.sources.tables import table_path
from touchline.streaming import forecasts, match_linking, page_ingest, team_form
from touchline.streaming.keyed_table import KeyedTable
from touchline.streaming.runner import (
    BATCH_BYTES_SETTING,
    read_file_stream,
    replay_as_stream,
    start,
)

VERSIONED_SCHEMA = {"key": "int", "version": "int", "text": "string"}


class StreamSourceDir:
    """Input directory for a file stream of a single table."""

    def __init__(self, spark, base_dir: Path, name: str):
        self.folder = base_dir / f"inbox-{name}"
        self.name = name
        self.folder.mkdir()
        self.stream = read_file_stream(spark, self.folder, name)

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self.folder.iterdir()))
        write_table(self.folder / f"{file_index}.parquet", self.name, list(rows))


@pytest.fixture(scope="class")
def restarted_runs(request, spark, odd_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    original_upsert = KeyedTable.upsert
    failed_dirs = set()

    def fail_once_in_second_batch(target: KeyedTable, df):
        written_df = original_upsert(target, df)
        output_dir = Path(target.path).parent
        if (
            output_dir / "checkpoint" / "commits" / "0"
        ).exists() and output_dir not in failed_dirs:
            failed_dirs.add(output_dir)
            raise SimulatedJobFailure
        return written_df

    def run_with_restart(name):
        with pytest.raises(StreamingQueryException):
            jobs()[name](spark, odd_data, root / name)
        return records(jobs()[name](spark, odd_data, root / name))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", fail_once_in_second_batch)
        with run_ahead(request, run_with_restart) as runs:
            yield runs


class TestRestart:
    @pytest.mark.parametrize(
        "name", [name for name in jobs() if name.startswith("stream_")]
    )
    def test_replay_of_partially_applied_batch_is_idempotent(
        self, request, restarted_runs, odd_data, name
    ):
        assert_same_rows(
            restarted_runs[request.node.name].result(), expected_rows(odd_data, name)
        )


def test_newer_page_replaces_entire_roster_and_stale_page_is_ignored(spark, tmp_path):
    page_source = StreamSourceDir(spark, tmp_path, "match_pages")

    def ingest_and_read(*rows: dict) -> list[tuple]:
        page_source.deliver(*rows)
        page_ingest.start_roster_ingest(page_source.stream, tmp_path).awaitTermination()
        return values(
            page_ingest.read_rosters(spark, tmp_path), "match_id", "roster_id"
        )

    initial_pages = [
        make_match_page(5, 8, [{"id": 1}, {"id": 2}]),
        make_match_page(6, 9, [{"id": 3}]),
    ]
    assert ingest_and_read(*initial_pages) == [(8, 1), (8, 2), (9, 3)]
    newer_pages = [
        make_match_page(7, 8, [{"id": 2}]),
        make_match_page(8, 9),
        make_match_page(9, 8, status=500),
    ]
    late_pages = [
        make_match_page(1, 8, [{"id": 4}]),
        make_match_page(2, 1, [{"id": 5}]),
    ]
    assert ingest_and_read(*newer_pages, *late_pages) == [(1, 5), (8, 2)]
    rejects_df = page_ingest.rejects_table(spark, tmp_path).read()
    assert values(rejects_df, "fetch_id", "reason") == [(9, "not_ok")]


def test_match_upsert_overwrites_stored_row_including_nulls(spark, tmp_path):
    page_source = StreamSourceDir(spark, tmp_path, "league_pages")
    stored_rows = [
        load(1, 1, week_kickoff(0), xg=1.0),
        load(2, 1, week_kickoff(1), xg=2.0),
    ]
    stored_df = table(spark, "team_matches", stored_rows)
    page_source.deliver(
        make_league_page(
            5, {1: [entry(week_kickoff(0), pts=0), entry(week_kickoff(0), pts=1)]}
        )
    )
    page_source.deliver(
        make_league_page(
            4,
            {
                1: [
                    entry(week_kickoff(2)),
                    entry(week_kickoff(2)),
                    entry(week_kickoff(0), xG=9),
                ]
            },
        )
    )
    page_ingest.start_team_match_upsert(
        page_source.stream, stored_df, tmp_path
    ).awaitTermination()
    results_df = page_ingest.read_results(spark, tmp_path)
    assert values(results_df, "kickoff", "pts", "xg", "fetch_id") == [
        (week_kickoff(0), 1, None, 5),
        (week_kickoff(1), 3, 2.0, None),
        (week_kickoff(2), 3, None, 4),
    ]


def test_running_query_updates_team_form_after_each_batch(spark, tmp_path):
    result_source = StreamSourceDir(spark, tmp_path, "team_matches")
    query = team_form.start_team_form(
        result_source.stream, tmp_path, interval="100 milliseconds"
    )

    def ingest_and_read(*rows: dict) -> list[tuple]:
        result_source.deliver(*rows)
        query.processAllAvailable()
        form_df = team_form.form_table(spark, tmp_path).read()
        return values(form_df, "played", "season_points", "avgn_points")

    try:
        assert ingest_and_read(
            *(load(10 + n, 1, week_kickoff(n)) for n in range(1, 4))
        ) == [(3, 9, 3)]
        late_row = load(1, 1, week_kickoff(0))
        stale_row = load(2, 1, week_kickoff(1), 0, 1)
        corrected_row = load(20, 1, week_kickoff(3), 0, 1)
        assert ingest_and_read(late_row, stale_row, corrected_row) == [(4, 9, 2)]
    finally:
        query.stop()


def test_late_roster_row_can_create_and_reassign_match_link(spark, tmp_path):
    result_source = StreamSourceDir(spark, tmp_path, "team_matches")
    roster_source = StreamSourceDir(spark, tmp_path, "rosters")

    def run_linking() -> list:
        query = match_linking.start_match_linking(
            result_source.stream, roster_source.stream, tmp_path
        )
        query.awaitTermination()
        links = values(
            match_linking.links_table(spark, tmp_path).read(), "kickoff", "match_id"
        )
        return [match_id for _, match_id in links]

    result_source.deliver(load(1, 1, week_kickoff(0)), load(2, 1, week_kickoff(1)))
    assert run_linking() == [None, None]
    roster_source.deliver(make_appearance(1, 81, 1, week_kickoff(1)))
    assert run_linking() == [None, 81]
    roster_source.deliver(make_appearance(2, 81, None, week_kickoff(0)))
    assert run_linking() == [81, None]


def test_stale_fixture_update_does_not_restore_retracted_forecast(
    spark, odd_data, tmp_path
):
    fixture_source = StreamSourceDir(spark, tmp_path, "fixtures")
    network = load_network(spark, table_path(odd_data, "model_weights"), "form_net")
    matches_df = clean_loads(
        table(
            spark,
            "team_matches",
            [load(1, 1, week_kickoff(0)), load(2, 1, week_kickoff(5))],
        )
    )

    def ingest_and_read(*rows: dict) -> list[tuple]:
        fixture_source.deliver(*rows)
        query = forecasts.start_fixture_predictions(
            fixture_source.stream, matches_df, network, tmp_path
        )
        query.awaitTermination()
        return values(
            forecasts.read_forecasts(spark, tmp_path), "match_id", "home_form"
        )

    assert ingest_and_read(
        make_fixture(1, week_kickoff(5), 1, 2), make_fixture(2, week_kickoff(5), 1, 2)
    ) == [(1, 1), (2, 1)]
    assert ingest_and_read(
        make_fixture(1, None, 1, 2, 2), make_fixture(2, week_kickoff(6), 1, 2, 2)
    ) == [(2, 2)]
    assert ingest_and_read(make_fixture(1, week_kickoff(7), 1, 2, 1)) == [(2, 2)]


def test_compaction_merges_small_batches_without_rewriting_large_batch(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], ["version"], max_folders=3
    )
    large_batch_df = keyed_table.upsert(
        create_small_df(
            spark, [(n, 1, f"text {n}") for n in range(5000)], VERSIONED_SCHEMA
        )
    )
    for row in [
        (1, 3, "kept"),
        (2, 1, "first"),
        (1, 2, "late"),
        (2, 1, "written last"),
    ]:
        keyed_table.upsert(create_small_df(spark, [row], VERSIONED_SCHEMA))

    rows = values(keyed_table.read())
    assert rows[:3] == [(0, 1, "text 0"), (1, 3, "kept"), (2, 1, "written last")]
    assert len(rows) == 5000
    active_files = keyed_table.read().inputFiles()
    obsolete_dirs = keyed_table.obsolete_folders()
    assert set(large_batch_df.inputFiles()) < set(active_files)
    assert len(obsolete_dirs) == 3
    assert not any(folder in file for folder in obsolete_dirs for file in active_files)


def test_cleanup_removes_only_compacted_folders_from_current_run(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA,
        ["key"],
        ["version"],
        max_folders=2,
        grace=3,
    )
    previous_run_dir = tmp_path / "commits-000000000-to-000000000"
    spark.sql("SELECT -1 key, 1 version, 'old' text, 0L _commit").write.parquet(
        str(previous_run_dir)
    )
    for key in range(12):
        keyed_table.upsert(create_small_df(spark, [(key, 1, "new")], VERSIONED_SCHEMA))
    assert values(keyed_table.read(), "key") == [(key,) for key in range(-1, 12)]
    assert len(list(tmp_path.iterdir())) <= 8
    assert str(previous_run_dir) in keyed_table.obsolete_folders()


def test_micro_batch_size_respects_byte_limit(spark, odd_data, tmp_path):
    def get_batch_row_counts(output_dir: Path) -> list[int]:
        counts = []
        stream_df = replay_as_stream(spark, odd_data, "team_matches", output_dir)
        start(
            stream_df,
            lambda batch_df: counts.append(batch_df.count()),
            output_dir,
            None,
        ).awaitTermination()
        return counts

    default_counts = get_batch_row_counts(tmp_path / "usual")
    with settings(spark, {BATCH_BYTES_SETTING: "2500"}):
        limited_counts = get_batch_row_counts(tmp_path / "limited")
    assert sum(limited_counts) == sum(default_counts)
    assert len(default_counts) > 1
    assert max(limited_counts) < max(default_counts) / 1.5


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], ["version"]
    )
    for row in [(1, 1, "whole"), (1, 2, "half")]:
        keyed_table.upsert(create_small_df(spark, [row], VERSIONED_SCHEMA))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert values(keyed_table.read()) == [(1, 1, "whole")]
    keyed_table.upsert(create_small_df(spark, [(2, 1, "next")], VERSIONED_SCHEMA))
    assert values(keyed_table.read()) == [(1, 1, "whole"), (2, 1, "next")]
