"""Tests for date, numeric, match result and model metric column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tests.support import evaluate_expression, settings
from touchline.functions import dates, match_terms, numbers, scores


def assert_expression_results(spark, expression, cases: dict, input_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, input_type)))
        == cases
    )


def test_season_starts_on_first_day_of_start_month(spark):
    july_end = datetime(2020, 7, 31, 23, 59, 59)
    august_start = datetime(2020, 8, 1)
    assert_expression_results(
        spark,
        dates.season_start_year("x"),
        {july_end: 2019, august_start: 2020, None: None},
        "timestamp_ntz",
    )
    assert_expression_results(
        spark,
        dates.season_start_year("x", start_month=7),
        {july_end: 2020},
        "timestamp_ntz",
    )
    assert_expression_results(
        spark,
        dates.in_seasons("x", [2017, 2020]),
        {july_end: False, august_start: True},
        "timestamp_ntz",
    )
    assert_expression_results(
        spark, dates.in_seasons("x", []), {august_start: False}, "timestamp_ntz"
    )


def test_parse_match_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(
        ["Aug 08 2020", "  Aug 08 2020 ", "2020-08-08"], date(2020, 8, 8)
    )
    invalid = [
        "Feb 30 2020",
        "Aug 8 2020",
        "2020-8-8",
        "2020-08-08 10:00:00",
        "Xyz 08 2020",
    ]
    assert_expression_results(
        spark,
        dates.parse_match_date("x"),
        valid | dict.fromkeys([*invalid, "TBD", "", None]),
    )


def test_parse_kickoff_defaults_to_midnight(spark):
    valid = {
        "2020-08-08 15:30:00": datetime(2020, 8, 8, 15, 30),
        "2020-08-08": datetime(2020, 8, 8),
    }
    invalid = ["2020-08-08 25:00:00", "2020-08-08T15:30:00", "2020", "postponed", None]
    assert_expression_results(
        spark, dates.parse_kickoff("x"), valid | dict.fromkeys(invalid)
    )


def test_timestamps_in_session_time_zone_dst_gap_are_preserved(spark):
    dst_gap_time = datetime(2022, 3, 27, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_expression_results(
            spark, dates.parse_kickoff("x"), {str(dst_gap_time): dst_gap_time}
        )
        assert_expression_results(
            spark,
            dates.hour_start("x"),
            {dst_gap_time: datetime(2022, 3, 27, 2)},
            "timestamp_ntz",
        )
        assert_expression_results(
            spark,
            col("x") == dates.timestamp_ntz_lit(dst_gap_time),
            {dst_gap_time: True},
            "timestamp_ntz",
        )


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    inputs = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(
        spark, numbers.finite_or_null("x"), inputs, "double"
    ) == [-1.5, None, None, None, None]


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {"1.5": 1.5, " -2 ": -2.0, ".5": 0.5, "1e-3": 0.001}
    invalid = ["NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "", None]
    assert_expression_results(
        spark, numbers.parse_double("x"), valid | dict.fromkeys(invalid)
    )


def test_parse_integer_preserves_precision(spark):
    large_int = 2**53 + 1
    valid = {"2": 2, "2.0": 2, "-3": -3, "5.0E9": 5 * 10**9}
    valid |= {f"{large_int}": large_int, f"{large_int}.0": large_int}
    invalid = ["1.5", "-0.5", "2.000000000000000001", "n/a", "9" * 20, "", None]
    assert_expression_results(
        spark, numbers.parse_integer("x"), valid | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark,
        numbers.parse_integer("x", "int"),
        {str(2**31 - 1): 2**31 - 1, str(2**31): None},
    )


def test_outcome_label_caps_points_and_is_null_for_negative_or_null_input(spark):
    assert_expression_results(
        spark,
        match_terms.outcome_label("x"),
        {0: 0, 1: 1, 3: 2, -1: None, None: None},
        "int",
    )


def test_margin_of_exactly_half_a_goal_is_a_draw(spark):
    cases = {0.51: "w", 0.5: "d", -0.5: "d", -0.51: "l", None: None}
    assert_expression_results(
        spark, match_terms.result_from_margin("x", lit(0)), cases, "double"
    )


def test_side_codes_require_exact_match(spark):
    assert_expression_results(
        spark,
        match_terms.side_flag("h", "x"),
        {"h": 1, "a": 0, "H": 0, " h": 0, None: 0},
    )
    assert_expression_results(
        spark,
        match_terms.opposite_side("x"),
        {"h": "a", "a": "h", "H": "H", None: None},
    )


def test_base_position_strips_one_trailing_flank_letter(spark):
    cases = {
        "DR": "D",
        "AML": "AM",
        "DLR": "DL",
        "GK": "GK",
        "L": "",
        "dr": "dr",
        "R\n": "R\n",
    }
    assert_expression_results(spark, match_terms.base_position("x"), cases)


def test_softmax_is_numerically_stable_and_arg_max_breaks_ties_by_lowest_index(spark):
    logits = [[0.4, 0.4, 0.2], [1e6, -1e6, 1e6 + math.log(3)]]
    probabilities = evaluate_expression(
        spark, array(scores.softmax("x", 3)), logits, "array<double>"
    )
    assert sum(probabilities[0]) == pytest.approx(1)
    assert probabilities[1] == pytest.approx([0.25, 0, 0.75])
    assert evaluate_expression(spark, scores.arg_max("x"), logits, "array<double>") == [
        0,
        2,
    ]


def test_losses_are_finite_for_confident_wrong_predictions(spark):
    df = spark.createDataFrame(
        [([0.0, 5000.0, 0.0], 0, 1.0), ([0.0, 0.0, 0.0], 1, 0.5), (None, 1, None)],
        "logits array<double>, label int, p double",
    )
    losses_df = df.agg(
        scores.cross_entropy("logits", "label", 3), scores.log_loss("p", "label")
    )
    clipped_loss = -math.log(1 - (1 - 1e-15))
    assert losses_df.first() == pytest.approx(
        ((5000 + math.log(3)) / 2, (clipped_loss + math.log(2)) / 2)
    )


def test_regression_metrics_skip_incomplete_rows_and_are_null_for_zero_variance(spark):
    x = np.array([1.0, 2.0, 4.0])
    y = np.array([1.0, 3.0, 2.0])
    df = spark.createDataFrame(
        [*zip(x.tolist(), y.tolist()), (None, 9.0), (9.0, None)], "x double, y double"
    )
    result = df.withColumn("constant", lit(0.1)).agg(
        scores.r_squared("x", "y"),
        scores.correlation("x", "y"),
        scores.weighted_mean("x", "y"),
        scores.r_squared("x", "constant"),
        scores.correlation("x", "constant"),
    )
    r2 = 1 - np.mean((x - y) ** 2) / y.var()
    expected = (r2, np.corrcoef(x, y)[0, 1], np.average(x, weights=y), None, None)
    assert result.first() == pytest.approx(expected)
