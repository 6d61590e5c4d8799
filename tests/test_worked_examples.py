"""Test jobs against hand-calculated results for a small synthetic season.

    week  match  home  away  score  scorers
    0     2      1     2     2 - 0  player 11 twice
    1     3      2     1     1 - 1  player 21, who also scores an own goal
    2     7      1     2     0 - 3  player 22, but the roster records only two of the goals
    3     8      2     1     0 - 1  player 12, assisted by player 11

Team 3 has one win with no roster data.
"""

import math

import pytest

from tests.made_up import (
    BASE_URL,
    make_appearance,
    entry,
    make_fixture,
    make_league_page,
    load,
    make_match_page,
    week_kickoff,
    write_tables,
)
from tests.support import (
    FORCE_SKEW_CONF,
    assert_same_rows,
    expected_rows,
    settings,
    values,
)
from touchline.catalog import jobs

MATCHES = [(2, 1, 2, 2, 0), (3, 2, 1, 1, 1), (7, 1, 2, 0, 3), (8, 2, 1, 0, 1)]
PLAYER_STATS = {
    (2, 11): {"goals": 2},
    (3, 21): {"goals": 1, "own_goals": 1},
    (7, 22): {"goals": 2},
    (8, 12): {"goals": 1},
    (8, 11): {"assists": 1},
}


def batch(
    run_id: int,
    epoch: int,
    phase: str,
    batch_no: int,
    n_rows: int,
    hits: int,
    loss=None,
) -> dict:
    keys = {"run_id": run_id, "epoch": epoch, "phase": phase, "batch_no": batch_no}
    return keys | {"n_rows": n_rows, "hits": hits, "mean_loss": loss}


def make_constant_model(name: str, probabilities: list[float]) -> list[dict]:
    return [
        {
            "model": name,
            "layer": 1,
            "out_unit": unit,
            "in_unit": -1,
            "weight": math.log(p),
        }
        for unit, p in enumerate(probabilities)
    ]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    team_matches = [load(0, 1, week_kickoff(0), 0, 5), load(1, 3, week_kickoff(0))]
    rosters = []
    for week, (match_id, home, away, home_goals, away_goals) in enumerate(MATCHES):
        kickoff = week_kickoff(week)
        score = {"home_score": home_goals, "away_score": away_goals}
        team_matches.append(
            load(len(team_matches), home, kickoff, home_goals, away_goals)
        )
        team_matches.append(
            load(len(team_matches), away, kickoff, away_goals, home_goals, h_a="a")
        )
        for player in (11, 12, 21, 22):
            stats = {"player_id": player, "minutes": 90} | PLAYER_STATS.get(
                (match_id, player), {}
            )
            rosters.append(
                make_appearance(
                    len(rosters), match_id, player // 10, kickoff, **score, **stats
                )
            )
    snapshot = {"league": "North", "season": 2020}
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        team_matches=team_matches,
        rosters=rosters + rosters[:4],
        player_seasons=[
            snapshot | {"player_id": player, "goals": 2} for player in (11, 11, 12, 99)
        ],
        fixtures=[make_fixture(1008, week_kickoff(9), 1, 2)],
        match_pages=[
            make_match_page(1, 5),
            make_match_page(2, 5),
            make_match_page(3, 6, status=404),
        ],
        league_pages=[
            make_league_page(1, {1: [entry(week_kickoff(0), scored=9)]}),
            make_league_page(
                2,
                {
                    1: [
                        entry(week_kickoff(0), scored=2, xG=1.5),
                        entry(week_kickoff(1)),
                        entry(week_kickoff(8)),
                    ]
                },
            ),
        ],
        batch_log=[
            *[batch(1, 0, "train", 0, 30, 15, loss=1.0)] * 2,
            batch(1, 0, "train", 1, 10, 1, loss=3.0),
            batch(1, 0, "train", 2, 10, 4, loss=math.nan),
            batch(1, 0, "test", 0, 10, 4),
            batch(2, 0, "test", 0, 10, 9),
            batch(2, 4, "train", 0, 10, 9),
            batch(3, 0, "train", 0, 10, 9),
            batch(3, 0, "test", 0, 10, 3),
        ],
        model_weights=make_constant_model("form_net", [0.15, 0.28, 0.57])
        + make_constant_model("totals_net", [0.45, 0.33, 0.22]),
    )
    return lambda job_name, *columns: values(
        jobs()[job_name](spark, data_dir), *columns
    )


def test_standings(result):
    columns = ["team_id", "played", "points", "scored", "missed", "place"]
    assert result("season_standings", *columns) == [
        (1, 4, 7, 4, 4, 1),
        (2, 4, 4, 4, 4, 2),
        (3, 1, 3, 1, 0, 3),
    ]


def test_head_to_head_points(result):
    assert result(
        "head_to_head_points", "team_id", "n_meetings", "n_points", "last_meeting"
    ) == [
        *[
            (1, 0, 0, None),
            (1, 1, 3, week_kickoff(0)),
            (1, 2, 4, week_kickoff(1)),
            (1, 3, 4, week_kickoff(2)),
        ],
        *[
            (2, 0, 0, None),
            (2, 1, 0, week_kickoff(0)),
            (2, 2, 1, week_kickoff(1)),
            (2, 3, 4, week_kickoff(2)),
        ],
    ]


def test_home_away_match_table(result):
    columns = ["match_id", "home_team_id", "away_goals", "home_points", "away_points"]
    assert result("home_away_match_table", *columns, "scored_goals_season_a") == [
        (2, 1, 0, 0, 0, 0),
        (3, 2, 1, 0, 3, 2),
        (7, 1, 3, 4, 1, 1),
        (8, 2, 1, 4, 4, 3),
    ]


def test_match_previews(result):
    columns = ["match_id", "n_points_h", "n_points_a", "top_goals_h", "top_goals_a"]
    expected = [(2, 0, 0, 0, 0), (3, 0, 3, 0, 2), (7, 4, 1, 2, 1), (8, 4, 4, 2, 2)]
    assert result("match_previews", *columns) == expected


def test_player_prematch_history(result):
    columns = [
        "player_id",
        "match_id",
        "prior_matches",
        "prior_minutes",
        "prior_goals",
        "form_goals",
    ]
    assert result("player_prematch_history", *columns)[8:12] == [
        (21, 2, 0, 0, 0, 0),
        (21, 3, 1, 90, 0, 0),
        (21, 7, 2, 180, 1, 1 / 3),
        (21, 8, 3, 270, 1, 1 / 3),
    ]


def test_reconcile_scores_flags_only_match_with_missing_goal(result):
    assert result("reconcile_scores") == [(2, week_kickoff(2), 7, 3, 2, 3)]


def test_reconciles_player_snapshots_with_rosters(result):
    columns = ["player_id", "snapshot_goals", "roster_goals", "verdict"]
    assert result("reconcile_player_snapshots", *columns) == [
        (11, 2, 2, "equal"),
        (12, 2, 1, "different"),
        (21, None, 1, "roster_only"),
        (22, None, 2, "roster_only"),
        (99, 2, None, "snapshot_only"),
    ]


def test_finds_missing_ranges_below_max_match_id(result):
    assert result("missing_match_ranges") == [(1, 1, 1, 0), (4, 6, 3, 1)]


def test_pending_match_ids_end_with_partial_chunk(result):
    pending = result("pending_match_ids")
    assert [row[:3] for row in pending[:-1]] == [
        (match_id, 8, 0) for match_id in range(9, 1008)
    ]
    assert pending[-1] == (1008, 8, 1, f"{BASE_URL}/match/1008")


def test_team_revisions_use_latest_page(result):
    expected = [
        (1, week_kickoff(0), "xg", None, 1.5, 2),
        (1, week_kickoff(1), "pts", 1, 3, 2),
    ]
    assert result("detect_team_revisions") == expected


def test_epoch_metrics_weight_batches_by_row_count(result):
    assert result("epoch_metrics")[:3] == [
        (1, 0, 50, 10, 1.5, 0.4, 0.4),
        (2, 0, 0, 10, None, None, 0.9),
        (2, 4, 10, 0, None, 0.9, None),
    ]


def test_training_gate_requires_both_final_epoch_accuracies_above_threshold(result):
    assert result("training_run_gate") == [
        (1, 0, 1, 0.4, 0.4, True),
        (2, 4, 2, 0.9, None, False),
        (3, 0, 1, 0.9, 0.3, False),
    ]


def test_leakage_audit(result):
    # Five rows have legacy values. Their points are 3, 0, 3, 1, 1, and their form multiplied by 3
    # is 0, 0, 0, 4, 1 for the legacy feature and 0, 0, 0, 3, 0 for the pre-match feature.
    correlations = (-3 / math.sqrt(7.2 * 12), -1.8 / 7.2)
    assert result("feature_leakage_audit") == [
        pytest.approx((2020, 9, 4, 2, *correlations))
    ]


def test_confusion_matrix_for_constant_models(result):
    assert result("outcome_confusion") == [
        (model, label, predicted, n_rows, 1)
        for model, predicted in (("form_net", 2), ("totals_net", 0))
        for label, n_rows in enumerate([3, 2, 3])
    ]


def test_calibration_for_constant_model(result):
    expected = [(0, 2, 8, 0.15, 3 / 8), (1, 3, 8, 0.28, 2 / 8), (2, 6, 8, 0.57, 3 / 8)]
    form_net_rows = [row[1:] for row in result("outcome_calibration")[:3]]
    assert form_net_rows == list(map(pytest.approx, expected))


@pytest.mark.parametrize("changes", [{}, FORCE_SKEW_CONF], ids=["ordinary", "hot"])
def test_squad_leaders_handle_decreasing_totals(spark, tmp_path, changes):
    # Goals per match, keyed by (team, player). None means the player did not appear.
    goals = {
        (1, 11): [2, -1, 0, 0, 0],
        (2, 21): [5, None, -5, 0, 0],
        (2, 22): [1, 0, None, None, None],
        (3, 31): [-2, 0, 0, 0, 0],
        (3, 32): [None, None, 0, None, None],
        (4, 41): [1, 0, 2, 0, 0],
    }
    rosters = [
        make_appearance(
            10 * player + week,
            week,
            team,
            week_kickoff(week),
            player_id=player,
            goals=scored,
        )
        for (team, player), goals_per_match in goals.items()
        for week, scored in enumerate(goals_per_match)
        if scored is not None
    ]
    data_dir = write_tables(tmp_path, rosters=rosters * 2)
    with settings(spark, changes):
        leaders = [
            row.asDict() for row in jobs()["squad_leaders"](spark, data_dir).collect()
        ]
    top_goals = [
        row["top_goals"]
        for row in sorted(leaders, key=lambda r: (r["team_id"], r["match_id"]))
    ]
    assert top_goals == [
        *[0, 2, 1, 1, 1],
        *[0, 5, 5, 1, 1],
        *[0, -2, -2, 0, 0],
        *[0, 1, 1, 3, 3],
    ]
    assert_same_rows(leaders, expected_rows(data_dir, "squad_leaders"))


def test_validate_rosters_reports_violations_and_quarantines_invalid_rows(
    spark, tmp_path
):
    count_columns = (
        "minutes goals own_goals shots key_passes assists yellow_card red_card".split()
    )

    def make_row(roster_id: int, match_id: int = 1, **overrides) -> dict:
        defaults = dict.fromkeys(count_columns, 0) | {
            "player_id": roster_id,
            "h_a": "h",
            "roster_in": 0,
        }
        return (
            make_appearance(roster_id, match_id, 1, week_kickoff(0))
            | defaults
            | overrides
        )

    rosters = [
        *[make_row(1, roster_in=2), make_row(2, roster_out=1, h_a=None)] * 2,
        make_row(3, roster_in=3, roster_out=3),
        make_row(4, roster_in=5),
        make_row(5, match_id=2, roster_out=4),
        make_row(6, player_id=7, yellow_card=3),
        make_row(7, shots=None, date_text="Feb 30 2021"),
        make_row(8, player_id=None, goals=-1),
        make_row(9, player_id=None),
    ]
    data_dir = write_tables(tmp_path / "data", rosters=rosters)
    assert values(
        jobs()["validate_rosters"](spark, data_dir, tmp_path), "roster_id", "rule"
    ) == [
        *[(2, "bad_side"), (3, "bad_link"), (4, "bad_link"), (5, "bad_link")],
        *[(6, "bad_cards"), (6, "player_twice"), (7, "bad_count"), (7, "bad_date")],
        *[(7, "player_twice"), (8, "bad_count"), (8, "no_id"), (9, "no_id")],
    ]
    saved_df = spark.read.parquet(f"{tmp_path}/validated_rosters")
    expected = [
        (1, "accepted"),
        *((roster_id, "quarantine") for roster_id in range(2, 10)),
    ]
    assert values(saved_df, "roster_id", "verdict") == expected


def test_projected_standings(spark, tmp_path):
    def make_weight(
        out_unit: int, in_unit: int, input_name: str | None, odds: float
    ) -> dict:
        keys = {
            "model": "form_net",
            "layer": 1,
            "out_unit": out_unit,
            "in_unit": in_unit,
        }
        return keys | {"input_name": input_name, "weight": math.log(odds)}

    # P(home win) = 1/2 and P(draw) = 1/4, so expected points are 1.75 at home and 1 away.
    weights = [
        make_weight(0, 0, "h_a_a", 2),
        make_weight(1, -1, None, 1),
        make_weight(2, 1, "h_a_h", 2),
    ]
    results = [
        load(1, 1, week_kickoff(0), 2, 0),
        load(2, 2, week_kickoff(0), 0, 2),
        load(3, 1, week_kickoff(0, 2019)),
    ]
    results += [
        load(4, 4, week_kickoff(0), pts=None),
        load(5, 9, week_kickoff(0), league="Finished"),
    ]
    fixtures = [
        make_fixture(1, week_kickoff(2), 2, 1),
        make_fixture(2, week_kickoff(3), 3, 2),
        make_fixture(3, week_kickoff(4), 1, 3),
    ]
    fixtures += [
        make_fixture(4, week_kickoff(1), 1, 2),
        make_fixture(5, week_kickoff(5), 1, 2),
        make_fixture(5, None, 1, 2, 1),
    ]
    fixtures += [make_fixture(6, week_kickoff(6), 5, 3)]
    data_dir = write_tables(
        tmp_path,
        team_matches=results,
        league_pages=[make_league_page(1, {2: [entry(week_kickoff(1), pts=1)]})],
        fixtures=[row | {"league": "North"} for row in fixtures]
        + [make_fixture(7, week_kickoff(7), 1, 2)],
        model_weights=weights,
    )
    standings_df = jobs()["project_final_standings"](spark, data_dir)
    assert values(standings_df, "league", "season") == [("North", 2020)] * 5
    assert values(standings_df.drop("league", "season")) == [
        (1, 1, 3, 2, pytest.approx(3 + 1 + 1.75), 1),
        (2, 2, 1, 2, pytest.approx(1 + 1.75 + 1), 2),
        (3, 0, 0, 3, pytest.approx(1.75 + 1 + 1), 2),
        (4, 1, 0, 0, 0, 5),
        (5, 0, 0, 1, pytest.approx(1.75), 4),
    ]
