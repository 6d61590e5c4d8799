"""Test running aggregates, pairing and chain resolution against brute force, with and without skew."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import FORCE_SKEW_CONF, assert_same_rows, settings, values
from touchline.operators import skew
from touchline.operators.chains import resolve_chain_ends
from touchline.operators.frames import create_small_df
from touchline.operators.intervals import with_interval_maximum
from touchline.operators.pairs import with_counterpart
from touchline.operators.running import (
    RunningMax,
    RollingSum,
    FollowingRowCount,
    PrecedingRowCount,
    RunningSum,
    with_row_index,
    with_running_aggregates,
)
from touchline.sources.scratch import materialize


@pytest.fixture(params=["ordinary", "hot"])
def either_way(request, spark):
    with settings(spark, FORCE_SKEW_CONF if request.param == "hot" else {}):
        yield


def test_running_aggregates_match_brute_force(spark, either_way):
    rng = random.Random(1)
    group_sizes = {
        "one row": 1,
        "few": 3,
        "fewer than slices": 5,
        None: 11,
        "a third": 90,
    }
    groups = {
        key: rng.choices([None, -2, 0, 1, 7], k=size)
        for key, size in group_sizes.items()
    }
    groups["all null"] = [None] * 9

    def sum_non_null(items: list) -> int:
        return sum(item or 0 for item in items)

    expected = [
        {
            "key": key,
            "at": i,
            "x": x,
            "before": i,
            "after": len(items) - i - 1,
            "total": sum_non_null(items[:i]),
            "with_own": sum_non_null(items[: i + 1]),
            "previous": sum_non_null(items[max(i - 1, 0) : i]),
            "only_own": x or 0,
            "last_three": sum_non_null(items[max(i - 2, 0) : i + 1]),
            "twenty_before": sum_non_null(items[max(i - 20, 0) : i]),
            "largest": max(
                (item for item in items[:i] if item is not None), default=None
            ),
        }
        for key, items in groups.items()
        for i, x in enumerate(items)
    ]
    aggregates = {
        "before": PrecedingRowCount(),
        "after": FollowingRowCount(),
        "total": RunningSum("x"),
        "with_own": RunningSum("x", inclusive=True),
        "previous": RollingSum("x", 1),
        "only_own": RollingSum("x", 1, inclusive=True),
        "last_three": RollingSum("x", 3, inclusive=True),
        "twenty_before": RollingSum("x", 20),
        "largest": RunningMax("x"),
    }
    input_rows = [
        (row["key"], row["at"], row["x"]) for row in rng.sample(expected, len(expected))
    ]
    df = create_small_df(spark, input_rows, {"key": "string", "at": "int", "x": "int"})
    assert_same_rows(with_running_aggregates(df, ["key"], ["at"], aggregates), expected)


def test_rolling_sum_rejects_empty_window():
    with pytest.raises(ValueError, match="at least 1"):
        RollingSum("x", 0)


def test_row_index_is_contiguous_across_range_partitions(spark):
    df = spark.range(0, 1000, numPartitions=5).select(
        (col("id") * 37 % 1000).alias("x")
    )
    with settings(spark, FORCE_SKEW_CONF):
        indexed_df = with_row_index(df, ["x"], "index")
    assert len(indexed_df.inputFiles()) > 1
    assert values(indexed_df) == [(x, x) for x in range(1000)]


def test_hot_key_is_detected_and_split_across_partitions(spark):
    n_rows = 90_000
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = materialize(spark.range(n_rows).withColumn("key", key), "skewed")
    with settings(spark, FORCE_SKEW_CONF | {skew.MAX_GROUP_ROWS_SETTING: "2000"}):
        hot_df = df.filter(skew.build_hot_group_condition(df, ["key"]))
        assert values(hot_df.select("key").distinct()) == [(-1,)]
        counted_df = with_running_aggregates(
            df, ["key"], ["id"], {"before": PrecedingRowCount()}
        ).filter("key = -1")
        partition_sizes = dict(values(counted_df.groupBy(spark_partition_id()).count()))
        assert counted_df.filter("before * 3 = id").count() == n_rows // 3
    assert max(partition_sizes.values()) < n_rows // 9


def test_hot_key_is_detected_in_highly_compressible_data(spark):
    df = materialize(
        spark.range(600_000).selectExpr("7L AS key", "'same' AS text"), "copies"
    )
    assert not skew.is_small(df)
    assert skew.build_hot_group_condition(df, ["key"]) is not None
    assert skew.is_small(materialize(df.limit(1000), "few"))


def test_interval_maximum_matches_brute_force(spark):
    rng = random.Random(3)
    points = [
        (group, position, size)
        for group, size in enumerate([1, 8, 37])
        for position in range(size)
    ]
    intervals = [
        (group, start, rng.randint(start, size), rng.randint(-50, 50))
        for group, start, size in rng.sample(points, 20)
    ]

    def brute_force_max(group: int, position: int) -> int | None:
        candidates = (
            x
            for key, start, end, x in intervals
            if key == group and start <= position < end
        )
        return max(candidates, default=None)

    result_df = with_interval_maximum(
        create_small_df(
            spark, points, dict.fromkeys(["group", "place", "n_places"], "bigint")
        ),
        create_small_df(
            spark, intervals, dict.fromkeys(["group", "start", "end", "x"], "bigint")
        ),
        ["group"],
        ["x"],
    )
    assert values(result_df) == [
        (*point, brute_force_max(*point[:2])) for point in points
    ]


def test_is_small_returns_false_for_unknown_size(spark):
    known_size_df = spark.range(3)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert skew.is_small(known_size_df)
    assert not skew.is_small(known_size_df.union(unknown_size_df))


def test_counterpart_requires_exactly_two_rows_with_distinct_parties(spark, either_way):
    parties_by_event = {
        "pair": ["A", "B"],
        "alone": ["A"],
        "same party": ["A", "A"],
        "three": ["A", "B", "C"],
        "crowd": [f"P{n}" for n in range(60)],
        None: ["A", "B"],
    }
    rows = [
        (event, party)
        for event, parties in parties_by_event.items()
        for party in parties
    ]
    schema = {"key": "int", "event": "string", "party": "string", "x": "int"}
    input_rows = [
        (key, *row, None if row[1] == "B" else 7) for key, row in enumerate(rows)
    ]
    paired_df = with_counterpart(
        create_small_df(spark, input_rows, schema),
        ["key"],
        "event",
        "party",
        {"other": "party", "y": "x"},
    )
    actual = values(paired_df, "key", "other", "y")
    assert actual[:2] == [(0, "B", None), (1, "A", 7)]
    assert actual[2:] == [(key, None, None) for key in range(2, len(rows))]


def test_chain_ends_match_sequential_traversal(spark, either_way):
    rng = random.Random(2)
    edges = {node: (1, node + 1) for node in range(1, 40)}
    edges |= {
        100: (2, 100),
        101: (2, 102),
        102: (2, 101),
        103: (2, 101),
        104: (2, 1),
        0: (2, None),
    }
    edges |= {
        node: (3, rng.choice([0, None, *range(200, 230)])) for node in range(200, 225)
    }

    def traverse_chain(start: int) -> tuple:
        scope, node = edges[start][0], start
        for hops in range(len(edges)):
            target = edges[node][1]
            if target not in edges or edges[target][0] != scope:
                return scope, start, node, hops
            node = target
        return scope, start, None, None

    input_rows = [(scope, node, target) for node, (scope, target) in edges.items()] * 2
    df = create_small_df(
        spark, input_rows, dict.fromkeys(["scope", "node", "target"], "bigint")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert values(resolve_chain_ends(df)) == sorted(map(traverse_chain, edges))
