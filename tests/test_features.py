"""Tests for full builds and incremental updates of the match feature table."""

from datetime import datetime

import pytest

from tests.made_up import make_appearance, load, week_kickoff, write_tables
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    list_data_files,
    records,
    table,
    values,
)
from touchline.plans.features.history import HISTORY_FEATURES, build_legacy_history
from touchline.plans.features.incremental import (
    open_feature_store,
    rebuild_features,
    update_features,
)
from touchline.plans.features.table import (
    FEATURES_SCHEMA,
    OPPONENT_FEATURE_SOURCES,
    build_match_features,
    build_match_features_as_written,
    match_features,
)
from touchline.plans.results.cleaning import clean_loads
from touchline.plans.rosters.matches import get_match_sides
from touchline.sources.stored_table import StoredTable

# Team 1 earns 3, 1, 0, 3, 3 and 1 points against team 2.
SCORES = [(2, 0), (1, 1), (0, 1), (3, 1), (1, 0), (0, 0)]


def make_head_to_head_rows(
    scores=SCORES, teams=(1, 2), season=2020, **overrides
) -> tuple[list[dict], list[dict]]:
    """Build ``team_matches`` and ``rosters`` rows for two teams that play each other weekly."""
    loads, rosters = [], []
    for week, goals in enumerate(scores):
        kickoff = week_kickoff(week, season)
        match_id = season * 1000 + teams[0] * 10 + week
        for team, side, (scored, missed) in zip(teams, "ha", (goals, goals[::-1])):
            row_id = match_id * 10 + team
            loads.append(
                load(row_id, team, kickoff, scored, missed, h_a=side, **overrides)
            )
            rosters.append(make_appearance(row_id, match_id, team, kickoff))
    return loads, rosters


def get_team_values(rows: list[dict], team_id: int, column: str) -> list:
    return [
        row[column]
        for row in sorted(rows, key=lambda r: r["kickoff"])
        if row["team_id"] == team_id
    ]


def compute_features(
    spark, loads: list[dict], rosters: list[dict], **options
) -> list[dict]:
    input_dfs = table(spark, "team_matches", loads), table(spark, "rosters", rosters)
    return records(match_features(*input_dfs, **options))


def test_features_aggregate_prior_matches_in_season(spark, tmp_path):
    loads, rosters = make_head_to_head_rows()
    data_dir = write_tables(tmp_path / "data", team_matches=loads, rosters=rosters)
    build_match_features(spark, data_dir, tmp_path / "out")
    saved_df = build_match_features(spark, data_dir, tmp_path / "out")
    rows = records(saved_df)

    assert saved_df.dtypes == list(FEATURES_SCHEMA.items())
    assert get_team_values(rows, 1, "season_points") == [0, 3, 4, 4, 7, 10]
    assert get_team_values(rows, 1, "avg_season_points") == [0, 3, 2, 4 / 3, 7 / 4, 2]
    assert get_team_values(rows, 1, "avgn_points") == [0, 1, 4 / 3, 4 / 3, 4 / 3, 2]
    assert get_team_values(rows, 1, "season_points_adv") == [0, 0, 1, 4, 4, 4]
    for opponent_col, source_col in OPPONENT_FEATURE_SOURCES.items():
        assert get_team_values(rows, 1, opponent_col) == get_team_values(
            rows, 2, source_col
        )


def test_result_only_affects_features_of_later_matches(spark):
    before = compute_features(spark, *make_head_to_head_rows())
    after = compute_features(
        spark, *make_head_to_head_rows([*SCORES[:3], (0, 9), *SCORES[4:]])
    )
    for column in [*HISTORY_FEATURES, *OPPONENT_FEATURE_SOURCES]:
        assert (
            get_team_values(before, 1, column)[:4]
            == get_team_values(after, 1, column)[:4]
        )
    assert get_team_values(after, 1, "missed_goals_season")[4:] == [11, 11]


def test_form_length_and_season_start_are_configurable(spark):
    rows = compute_features(
        spark, *make_head_to_head_rows(), form_length=2, start_month=9
    )
    assert get_team_values(rows, 1, "season") == [2019] * 4 + [2020] * 2
    assert get_team_values(rows, 1, "avgn_points") == [0, 1.5, 2, 0.5, 0, 1.5]
    assert get_team_values(rows, 2, "avgn_points_adv") == get_team_values(
        rows, 1, "avgn_points"
    )


def test_rows_without_roster_are_kept_and_not_joined_on_null_match_id(spark):
    loads, _ = make_head_to_head_rows(SCORES[:1])
    rows = compute_features(spark, loads, [])
    assert [(row["match_id"], row["season_points_adv"]) for row in rows] == [
        (None, None)
    ] * 2


def test_legacy_features_leak_result_and_copy_own_values_to_opponent_columns(
    spark, tmp_path
):
    loads, rosters = make_head_to_head_rows()
    data_dir = write_tables(tmp_path, team_matches=loads, rosters=rosters)
    rows = records(build_match_features_as_written(spark, data_dir))
    assert get_team_values(rows, 1, "season_points") == [0, 4, 4, 7, None, None]
    assert get_team_values(rows, 1, "season_points_adv") == [0, 4, 4, 7, None, None]


def test_legacy_features_handle_very_short_seasons(spark):
    loads = [
        load(10 * team + n, team, week_kickoff(n))
        for team in (1, 2, 3)
        for n in range(team)
    ]
    rows = records(
        build_legacy_history(clean_loads(table(spark, "team_matches", loads)))
    )
    points = [get_team_values(rows, team, "season_points") for team in (1, 2, 3)]
    assert points == [[0], [0, None], [0, None, None]]


class TestIncrementalUpdate:
    @pytest.fixture(autouse=True)
    def saved_store(self, spark, tmp_path):
        seasons = [
            make_head_to_head_rows(),
            make_head_to_head_rows(season=2019),
            make_head_to_head_rows(SCORES[:1], (3, 4), league="South"),
        ]
        self.spark, self.path = spark, tmp_path / "features"
        self.loads = [row for loads, _ in seasons for row in loads]
        self.rosters = [row for _, rosters in seasons for row in rosters]
        self.late = self.loads.pop(2)
        self.apply(rebuild_features, self.loads)

    def apply(self, step, loads: list[dict]) -> None:
        sides_df = get_match_sides(table(self.spark, "rosters", self.rosters))
        store = open_feature_store(self.spark, str(self.path))
        step(store, clean_loads(table(self.spark, "team_matches", loads)), sides_df)

    def assert_equals_a_rebuild_with(self, new_loads: list[dict]) -> None:
        saved_df = (
            open_feature_store(self.spark, str(self.path))
            .read()
            .select(*FEATURES_SCHEMA)
        )
        assert_same_rows(
            saved_df, compute_features(self.spark, self.loads + new_loads, self.rosters)
        )

    def test_rewrites_only_affected_partitions_and_is_idempotent(self):
        stale_row = load(1, 1, week_kickoff(0, 2019), scored=9)
        files_before = list_data_files(self.path)
        self.apply(update_features, [self.late, stale_row])
        self.assert_equals_a_rebuild_with([self.late, stale_row])
        rewritten_partitions = {
            str(file.parent) for file in files_before ^ list_data_files(self.path)
        }
        assert rewritten_partitions == {"league=North/season=2020"}

        files_before = list_data_files(self.path)
        self.apply(update_features, [self.late, stale_row])
        assert list_data_files(self.path) == files_before

    def test_correction_can_empty_a_partition(self):
        moved_rows = [
            load(10**9 + team, team, week_kickoff(0), league="North") for team in (3, 4)
        ]
        self.apply(update_features, moved_rows)
        self.assert_equals_a_rebuild_with(moved_rows)
        assert set(values(self.spark.read.parquet(str(self.path)), "league")) == {
            ("North",)
        }

    def test_retry_recovers_partition_lost_in_interrupted_update(self, monkeypatch):
        def fail_mid_replace(store, staged):
            for file in (self.path / "league=North" / "season=2020").iterdir():
                file.unlink()
            raise SimulatedJobFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(StoredTable, "_replace_from", fail_mid_replace)
            self.apply(update_features, [self.late])
        self.apply(update_features, [self.late])
        self.assert_equals_a_rebuild_with([self.late])

    def test_moving_row_to_another_match_unpairs_former_opponent(self):
        self.rosters.append(make_appearance(1, 10**9, 3, week_kickoff(0)))
        reloaded_row = load(
            10**9, 3, week_kickoff(0), league="South", loaded_at=datetime(2022, 2, 1)
        )
        self.apply(update_features, [reloaded_row])
        self.assert_equals_a_rebuild_with([reloaded_row])
