"""Test jobs against their reference SQL, with forced skew handling and on empty tables."""

import pytest

from tests.support import (
    FORCE_SKEW_CONF,
    assert_same_rows,
    expected_rows,
    records,
    run_ahead,
    settings,
)
from touchline.catalog import has_sql, jobs

JOBS_WITH_SQL = [name for name in jobs() if has_sql(name)]

# One job for each code path that can encounter a hot key.
GROUPED_JOBS = [
    "build_match_features",
    "build_match_features_as_written",
    "classify_fetches",
    "head_to_head_points",
    "incremental_feature_upsert",
    "match_participants",
    "player_prematch_history",
    "position_group_output",
    "predict_fixtures",
    "project_final_standings",
    "recent_points",
    "reconcile_scores",
    "rolling_form",
    "season_standings",
    "squad_leaders",
    "stream_match_linking",
    "stream_team_form",
    "substitution_chains",
    "validate_rosters",
    "validate_team_matches",
]

# These jobs emit rows per column, weight, epoch or candidate even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "feature_missing_profile": 57,
    "model_parameter_shapes": 11,
    "process_then_train": 30,
    "select_outcome_preset": 4,
    "tanh_network_step": 57,
}


@pytest.fixture(scope="class")
def stated_runs(request, spark, data, odd_data):
    def run_job(name, folder):
        data_dir = {"stored": data, "odd": odd_data}[folder]
        return records(jobs()[name](spark, data_dir)), expected_rows(data_dir, name)

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.fixture(scope="class")
def hot_runs(request, spark, odd_data):
    def run_job(name):
        return records(jobs()[name](spark, odd_data))

    large_table_conf = FORCE_SKEW_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, large_table_conf), run_ahead(request, run_job) as futures:
        yield futures


@pytest.fixture(scope="class")
def empty_runs(request, spark, empty_data):
    with run_ahead(
        request, lambda name: records(jobs()[name](spark, empty_data))
    ) as futures:
        yield futures


class TestStatedResults:
    @pytest.mark.parametrize("folder", ["stored", "odd"])
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, request, stated_runs, name, folder):
        actual, expected = stated_runs.pop(request.node.name).result()
        assert expected
        assert_same_rows(actual, expected)


class TestHotGroups:
    @pytest.mark.parametrize("name", GROUPED_JOBS)
    def test_skew_handling_preserves_results(self, request, hot_runs, odd_data, name):
        assert_same_rows(
            hot_runs[request.node.name].result(), expected_rows(odd_data, name)
        )


class TestEmptyTables:
    @pytest.mark.parametrize("name", jobs())
    def test_job_handles_empty_input(self, request, empty_runs, name):
        assert len(
            empty_runs[request.node.name].result()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
