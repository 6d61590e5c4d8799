"""Test the physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import FORCE_SKEW_CONF, settings, values
from touchline.catalog import jobs
from touchline.functions.dates import season_start_year
from touchline.operators.skew import MAX_GROUP_ROWS_SETTING, semi_join, apply_per_group
from touchline.plans.features.linking import with_match_id
from touchline.plans.features.table import read_features
from touchline.plans.quality.validation import with_broken_roster_rules
from touchline.plans.rosters.matches import with_match_date
from touchline.sources.match_pages import page_rosters, roster_pages
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table


def get_plan_without_broadcast(spark, build_df) -> str:
    """Return the physical plan with automatic broadcast joins disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with settings(spark, conf), redirect_stdout(io.StringIO()) as output:
        build_df().explain()
    return output.getvalue()


def uses_aqe_skew_join(spark, build_df) -> bool:
    """Return whether AQE applies a skew join, with size thresholds scaled down for test data."""
    scaled_down_conf = {
        MAX_GROUP_ROWS_SETTING: 10,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }

    def execute_query():
        df = build_df().agg(F.max(F.hash("*")))
        df.collect()
        return df

    with settings(spark, scaled_down_conf):
        return "skew=true" in get_plan_without_broadcast(spark, execute_query)


def get_shuffle_keys(plan: str) -> list[list[str]]:
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def test_read_features_scans_team_matches_once_and_shuffles_twice(spark, data):
    plan = get_plan_without_broadcast(spark, lambda: read_features(spark, data))
    plan_above_team_scan, _, roster_plan = plan.partition("team_matches.parquet")
    assert plan.count("FileScan") == 2
    assert get_shuffle_keys(plan_above_team_scan) == [
        ["match_id", "_scatter"],
        ["team_id", "season"],
    ]
    assert (
        "ReadSchema: struct<match_id:bigint,team_id:bigint,date_text:string>"
        in roster_plan
    )


def test_roster_validation_uses_one_scan_and_one_shuffle(spark, odd_data):
    plan = get_plan_without_broadcast(
        spark, lambda: with_broken_roster_rules(read_table(spark, odd_data, "rosters"))
    )
    assert plan.count("FileScan") == 1
    assert get_shuffle_keys(plan) == [["match_id"]]


def test_season_filter_is_pushed_down(spark, data):
    plan = get_plan_without_broadcast(
        spark, lambda: read_features(spark, data, seasons=[2021])
    )
    assert "GreaterThanOrEqual(kickoff,2021-08-01T00:00)" in plan


def test_semi_join_pushes_key_range_down_to_large_table_scan(spark, data):
    rosters_df = read_table(spark, data, "rosters")
    keys_df = spark.range(300, 310).toDF("match_id")
    with settings(spark, FORCE_SKEW_CONF):
        plan = get_plan_without_broadcast(
            spark, lambda: semi_join(rosters_df, keys_df, ["match_id"])
        )
    assert "GreaterThanOrEqual(match_id,300), LessThanOrEqual(match_id,309)" in plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a ``day`` column in which a third of the rows have ``key`` 0."""
    return spark.range(0, 90_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS id",
        "if(id % 3 = 0, 0, id DIV 30) AS key",
        "date_add(DATE '2020-08-01', int(id % 300)) AS day",
    )


def test_with_match_id_uses_skew_join_for_hot_team(spark, skewed):
    matches_df = skewed.toDF("id", "team_id", "match_date")
    matches_df = matches_df.withColumn("season", season_start_year("match_date"))
    sides_df = skewed.toDF("match_id", "team_id", "match_date")
    assert uses_aqe_skew_join(spark, lambda: with_match_id(matches_df, sides_df))


def test_with_match_date_uses_skew_join_for_hot_match(spark, skewed):
    rosters_df = skewed.selectExpr("id", "key AS match_id", "string(day) AS date_text")
    assert uses_aqe_skew_join(spark, lambda: with_match_date(rosters_df, rosters_df))


@pytest.mark.parametrize("count", [30_000, 90_000])
def test_non_skewed_partition_size_stays_bounded_as_table_grows(
    spark, monkeypatch, count
):
    def select_partition_id(df, hot):
        return df.select(spark_partition_id().alias("task"), lit(hot).alias("hot"))

    monkeypatch.setattr("touchline.operators.skew.TASK_ROWS", 2000)
    df = spark.range(count).selectExpr("if(id % 10 = 0, -1, id DIV 10) AS key")
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 1000}):
        sizes = values(
            apply_per_group(df, ["key"], select_partition_id)
            .filter("NOT hot")
            .groupBy("task")
            .count()
        )
    assert sum(size for _, size in sizes) == count * 9 // 10
    assert max(size for _, size in sizes) < 3000


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, data):
    plan = get_plan_without_broadcast(
        spark, lambda: jobs()["swap_perspective"](spark, data)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "xpts" not in plan


@pytest.mark.parametrize("name", ["extract_team_histories", "extract_match_rosters"])
def test_payload_is_decoded_once_per_page(spark, data, name):
    assert (
        get_plan_without_broadcast(spark, lambda: jobs()[name](spark, data)).count(
            r"JSON\.parse"
        )
        == 1
    )


def test_page_rosters_does_not_shuffle(spark, data):
    parsed_df = materialize(
        roster_pages(read_table(spark, data, "match_pages")), "pages"
    )
    assert "Exchange" not in get_plan_without_broadcast(
        spark, lambda: page_rosters(parsed_df)
    )


@pytest.mark.parametrize("name", ["classify_fetches", "league_page_manifest"])
def test_fetch_reports_prune_html_column(spark, data, name):
    assert "html" not in get_plan_without_broadcast(
        spark, lambda: jobs()[name](spark, data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "epoch_batches",
        "evaluate_outcome_models",
        "extract_player_fields",
        "head_to_head_points",
        "load_match_lineups",
        "match_previews",
        "measure_histograms",
        "missing_match_ranges",
        "player_prematch_history",
        "reconcile_player_snapshots",
        "reconcile_scores",
        "season_standings",
        "split_three_way",
        "union_team_sources",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, data, name):
    plan = get_plan_without_broadcast(spark, lambda: jobs()[name](spark, data))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )
