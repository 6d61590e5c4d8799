"""Tests for DataFrame transformation, encoding and profiling operators."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, when

from tests.support import connect_duckdb, expected_rows, records, values
from touchline.operators import encoding, frames, profiling
from touchline.plans.quality import profiles


def test_latest_keeps_entire_row_with_highest_version(spark):
    df = spark.createDataFrame(
        [
            (1, 1, "old"),
            (1, 2, None),
            (1, None, "unnumbered"),
            (2, 1, "a"),
            (2, 1, "a"),
        ],
        "id int, version int, text string",
    )
    assert values(frames.latest(df, ["id"], ["version"])) == [(1, 2, None), (2, 1, "a")]


def test_filter_allowed_values_keeps_all_rows_for_none_and_no_rows_for_empty_list(
    spark,
):
    df = spark.range(4)
    counts = [
        frames.filter_allowed_values(df, id=allowed).count()
        for allowed in (None, [], [1, 3, 9])
    ]
    assert counts == [4, 0, 2]


def test_conform_to_schema_renames_casts_and_adds_missing_columns(spark):
    df = spark.createDataFrame(
        [("2.0", "n/a", 3, "x")], ["ppda.att", "xg", "pts", "surplus"]
    )
    schema = {"ppda_att": "int", "xg": "double", "pts": "bigint", "absent": "date"}
    conformed_df = frames.conform_to_schema(df, schema, {"ppda_att": "ppda.att"})
    assert conformed_df.dtypes == list(schema.items())
    assert values(conformed_df) == [(2, None, 3, None)]


def test_flatten_structs_is_recursive_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT 1 AS a, struct(2 AS `c.d`, struct(array(3) AS f) AS e) AS b"
    )
    assert records(frames.flatten_structs(nested_df)) == [
        {"a": 1, "b_c.d": 2, "b_e_f": [3]}
    ]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(frames.collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        frames.collect_at_most(spark.range(4), 3, "ids")


def test_indicators_are_ordered_by_column_and_code_point(spark):
    df = spark.createDataFrame(
        [("h", "é"), ("a", "Z.1"), (None, "")], "side string, role string"
    )
    names = ["side_a", "side_h", "role_", "role_Z.1", "role_é"]
    indicators_df = encoding.build_indicator_table(df, ["side", "role"])
    assert values(indicators_df, "index", "name") == list(enumerate(names))

    indexed_df = encoding.with_indicator_indexes(df, indicators_df, ["side", "role"])
    assert values(indexed_df, "side_index", "role_index") == [(None, 2), (0, 3), (1, 4)]


def test_histogram_bins_are_closed_on_the_right(spark):
    df = spark.range(11).selectExpr(
        "id AS n", "5D AS five", "0 AS zero", "double('nan') AS none"
    )
    bins = records(profiling.histogram(df, df.columns).orderBy("bin"))

    def get_bin_values(measure: str, column: str) -> list:
        return [row[column] for row in bins if row["measure"] == measure]

    assert get_bin_values("n", "n_values") == [2] + [1] * 9
    assert get_bin_values("n", "upper_edge") == pytest.approx(range(1, 11))
    assert get_bin_values("five", "lower_edge")[0] == pytest.approx(4.995)
    assert get_bin_values("five", "upper_edge")[-1] == pytest.approx(5.005)
    assert get_bin_values("zero", "n_values") == [0, 0, 0, 0, 11, 0, 0, 0, 0, 0]
    assert get_bin_values("none", "bin") == []


def test_missing_percentages_round_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "if(id < 1, NULL, '') AS one",
        "if(id < 3, double('nan'), 1) AS three",
        "id AS b",
        "id AS a",
    )
    assert values(
        profiling.profile_missing_values(df), "place", "column_name", "missing_pct"
    ) == [
        (1, "three", 0.38),
        (2, "one", 0.12),
        (3, "a", 0.0),
        (4, "b", 0.0),
    ]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 200_000
    bucket = col("id") % 1000
    repeated_value = (
        when(bucket < 333, -1).when(bucket < 343, -2).when(bucket < 347, -3)
    )
    value = coalesce(repeated_value, "id")
    frequent_df = profiling.find_frequent_values(
        spark.range(num_rows).select(value.alias("v")), "v", share=0.01
    )
    estimates = dict(values(frequent_df, "v", "estimated_rows"))
    assert estimates == pytest.approx(
        {-1: 0.333 * num_rows, -2: 0.01 * num_rows}, abs=0.0025 * num_rows
    )


@pytest.mark.parametrize("folder", ["data", "odd_data"])
class TestEstimatesAgainstExactFigures:
    def test_frequent_players(self, request, spark, folder):
        data_dir = request.getfixturevalue(folder)
        ids = (
            connect_duckdb(data_dir).execute("SELECT player_id FROM rosters").fetchall()
        )
        counts = Counter(player for (player,) in ids if player is not None)
        estimates = values(profiles.approx_frequent_players(spark, data_dir))

        reported_players = {player for player, _, _ in estimates}
        assert reported_players >= {
            player for player, n in counts.items() if n >= 0.01 * counts.total()
        }
        for player, estimate, total_rows in estimates:
            assert total_rows == counts.total()
            assert (
                abs(estimate - counts[player]) <= 0.005 * total_rows <= counts[player]
            )

    def test_quantiles(self, request, spark, folder):
        data_dir = request.getfixturevalue(folder)
        values_by_group = {}
        for row in expected_rows(data_dir, "goal_measure_values"):
            if row["x"] is not None:
                values_by_group.setdefault((row["season"], row["measure"]), []).append(
                    row["x"]
                )
        estimates = values(profiles.approx_measure_quantiles(spark, data_dir))

        assert len(estimates) == len(profiles.PERCENTILES) * len(values_by_group)
        for season, measure, pct, n_values, estimate in estimates:
            sorted_values = sorted(values_by_group[season, measure])
            ranks = [
                rank for rank, x in enumerate(sorted_values, start=1) if x == estimate
            ]
            assert n_values == len(sorted_values)
            assert (
                min(abs(rank - n_values * pct / 100) for rank in ranks)
                <= n_values / 1000 + 1
            )

    def test_season_coverage(self, request, spark, folder):
        data_dir = request.getfixturevalue(folder)
        query = """
            SELECT
                year(day - INTERVAL 7 MONTH) AS season, count(*),
                count(DISTINCT player_id), count(DISTINCT team_id), count(DISTINCT match_id)
            FROM (
                SELECT *, try_strptime(trim(date_text), ['%b %d %Y', '%Y-%m-%d']) AS day
                FROM rosters
            )
            WHERE day IS NOT NULL GROUP BY season ORDER BY season
        """
        exact_counts = connect_duckdb(data_dir).execute(query).fetchall()
        estimates = values(profiles.approx_season_coverage(spark, data_dir))
        for estimated, exact in zip(estimates, exact_counts, strict=True):
            assert estimated[:2] == exact[:2]
            assert all(
                math.isclose(a, b, rel_tol=0.05) for a, b in zip(estimated, exact)
            )
