"""Tests for preprocessing numeric and categorical columns into feature vectors."""

import math

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import expr, lit

from tests.support import values
from touchline.models.preprocessing import Preprocessor, fit_preprocessor
from touchline.operators.frames import create_small_df
from touchline.plans.goals.inputs import build_design_matrix

SCHEMA = {"id": "int", "ppda.att": "double", "side": "string", "level": "int"}
TRAIN_ROWS = [
    (1, 2.0, "h", 10),
    (2, 6.0, None, 9),
    (3, math.nan, "", 9),
    (4, 4.0, "H", None),
]
TEST_ROWS = [(5, 2.0, "missing", 9), (6, 10.0, "h ", 10), (7, None, "a", 11)]


def vectors(preprocessor: Preprocessor, df) -> list[list[float]]:
    rows = sorted(preprocessor.with_vector(df).select("id", "features").collect())
    return [vector.toArray().tolist() for _, vector in rows]


def test_reloaded_preprocessor_indexes_names_and_imputes_all_inputs(spark, tmp_path):
    train_df, test_df = (
        create_small_df(spark, rows, SCHEMA) for rows in (TRAIN_ROWS, TEST_ROWS)
    )
    fit_preprocessor(train_df, ["ppda.att"], ["side", "level", "side"]).save(
        spark, tmp_path
    )
    loaded = Preprocessor.load(spark, tmp_path)

    feature_names = "ppda.att side_ side_H side_h side_missing level_10 level_9 level_missing".split()
    assert values(loaded.input_table()) == list(enumerate(feature_names))
    assert vectors(loaded, test_df) == [
        [0, 0, 0, 0, 1, 0, 1, 0],
        [2, 0, 0, 0, 0, 1, 0, 0],
        [0.5, 0, 0, 0, 0, 0, 0, 0],
    ]
    name_collision_df = test_df.withColumns(
        {"side_index": lit("own"), "features": lit("own")}
    )
    assert loaded.with_vector(name_collision_df).columns == name_collision_df.columns
    assert values(loaded.with_vector(name_collision_df), "side_index") == [("own",)] * 3


@pytest.mark.parametrize(
    "numeric, categorical, first",
    [
        ([], ["level"], [0, 1, 0]),
        (["level"], [], [0]),
        (["level"], ["level"], [0, 0, 1, 0]),
    ],
)
def test_accepts_empty_or_overlapping_column_lists(spark, numeric, categorical, first):
    preprocessor = fit_preprocessor(
        create_small_df(spark, TRAIN_ROWS, SCHEMA), numeric, categorical
    )
    assert vectors(preprocessor, create_small_df(spark, TEST_ROWS, SCHEMA))[0] == first


def test_mllib_fits_on_feature_vectors(spark):
    df = spark.range(60).selectExpr("id", "id % 3 AS a", "id % 4 AS b")
    df = df.withColumn("label", expr("id + 10 * int(a = 1) - 5 * int(b = 2)"))
    train_df = fit_preprocessor(df, ["id"], ["a", "b"]).with_vector(df)
    assert LinearRegression(regParam=1e-9).fit(train_df).summary.r2 == pytest.approx(1)


def test_job_accepts_custom_columns_and_saves_one_vector_per_match(
    spark, odd_data, tmp_path
):
    entries_df = build_design_matrix(
        spark, odd_data, tmp_path, ["xg"], ["team_id", "result"]
    )
    width = Preprocessor.load(spark, tmp_path / "design_preprocessor").width
    expected = [
        (row.team_id, row.kickoff, index, value, row.features.size)
        for row in spark.read.parquet(f"{tmp_path}/design_matrix").collect()
        for index, value in zip(
            row.features.indices.tolist(), row.features.values.tolist()
        )
    ]
    actual = values(
        entries_df, "team_id", "kickoff", "input_index", "input_value", "width"
    )
    assert actual == sorted(expected)
    assert {row[-1] for row in actual} == {width}
