"""Test text statistics against a Python reference and decision lists against ground-truth rules."""

import math
import random
import zlib

import pytest
from pyspark.sql.functions import col, expr, pmod, struct, xxhash64

from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    documents,
    sort_rows,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import values
from touchline.llm.decision_lists import DecisionList, Threshold, learn_decision_list
from touchline.llm.jobs import apply_quality_rules
from touchline.llm.text_statistics import RATIOS, compute_text_statistics
from touchline.operators.frames import create_small_df

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
EXAMPLE_SCHEMA = {"a": "double", "b": "double", "noise": "double", "bad": "boolean"}


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#<|",
        "\xa0",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(0, 400, 5)]
    texts += [" ".join(random_words(rng, count, 2)) for count in range(30)]
    texts += ["x " * 5, "x " * 6, "a\n \n \na\na \n", *BLANK_TEXTS]
    # Use enough windows to cause collisions in the partial hash that finds candidate repeats.
    texts.append(" ".join(random_words(rng, 300_000, 100)))
    for n_filler_words in (39, 40):
        texts.append(
            " ".join(["p q r s t", *random_words(rng, n_filler_words), "p q r s t"])
        )
    rows = [*enumerate(texts), (0, texts[9]), (0, texts[9]), (None, texts[9])]

    stats_df = compute_text_statistics(
        with_clashing_columns(documents(spark, rows))
    ).select("doc_id", *BASE_STAT_COLUMNS)
    expected = [
        (doc_id, *brute_force.compute_base_statistics(text)) for doc_id, text in rows
    ]
    assert sort_rows(stats_df.collect()) == sort_rows(expected)


def test_ratios_match_hand_computed_values(spark):
    stats_df = compute_text_statistics(
        documents(spark, [(1, "AB, 1$\nAB, 1$"), (2, None)])
    )
    assert values(stats_df, *RATIOS) == [(0,) * 8, (2.5, 0.2, 0.4, 0.2, 0.2, 0.5, 0, 2)]
    assert compute_text_statistics(documents(spark, [])).collect() == []


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = random.Random(2)

    def generate_examples(count: int, noise: float):
        points = [
            (rng.random(), rng.uniform(-50, 50), rng.random()) for _ in range(count)
        ]
        labels = (
            (a > 0.5 and b > 10 or a <= 0.1) != (rng.random() < noise)
            for a, b, _ in points
        )
        return create_small_df(
            spark,
            [(*point, is_bad) for point, is_bad in zip(points, labels)],
            EXAMPLE_SCHEMA,
        )

    missing_values_df = create_small_df(
        spark,
        [(None, math.nan, None, False), (0.3, 0.0, 0.0, None)] * 20,
        EXAMPLE_SCHEMA,
    )
    train_df = with_clashing_columns(
        generate_examples(3000, noise=0.02).union(missing_values_df)
    ).coalesce(2)
    decision_list = learn_decision_list(train_df, ["noise", "a", "b"], col("bad"))
    rule_conditions = [
        sorted({(threshold.statistic, threshold.above) for threshold in rule})
        for rule in decision_list.rules
    ]
    assert sorted(rule_conditions) == [[("a", False)], [("a", True), ("b", True)]]

    sql_predicate = expr(" OR ".join(decision_list.describe()))
    results = values(
        generate_examples(1000, noise=0).select(
            "bad", decision_list.rejected_by().isNotNull(), sql_predicate
        )
    )
    assert sum(is_bad == rejected for is_bad, rejected, _ in results) > 970
    assert all(rejected == rejected_by_sql for _, rejected, rejected_by_sql in results)


@pytest.fixture(scope="module")
def grid(spark):
    """Return examples with integer features (one histogram bin per value), labelled by two rules."""
    rng = random.Random(3)
    points = [[float(rng.randint(1, 8)) for _ in range(3)] for _ in range(1500)]
    rows = [
        (a, b, c, (a > 4 and b > 3 or a < 2) and rng.random() < 0.97)
        for a, b, c in points
    ]
    return create_small_df(spark, rows, EXAMPLE_SCHEMA).coalesce(1)


def test_rules_match_reference_sequential_covering(grid):
    feature_cols = ["a", "b", "noise"]
    rows = grid.select(
        struct(*feature_cols), "bad", pmod(xxhash64(*feature_cols), 3) > 0
    ).collect()
    expected = brute_force.fit_decision_list(
        [(row[0].asDict(), *row[1:]) for row in rows]
    )
    rules = learn_decision_list(grid, feature_cols, col("bad")).rules
    actual = [
        [(t.statistic, t.above, math.floor(t.value) + 0.5) for t in rule]
        for rule in rules
    ]
    assert actual == expected and len(actual) == 2


@pytest.mark.parametrize("limit", ["max_rules", "max_thresholds"])
def test_logs_when_a_limit_stops_training(grid, caplog, limit):
    rules = learn_decision_list(grid, ["a", "b"], col("bad"), **{limit: 1}).rules
    assert len(rules) <= 1 and limit in caplog.text


def test_threshold_ties_are_broken_by_widest_margin(spark):
    rows = [(1.0 + n % 2, 1.0 + 8 * (n % 2), float(n), n % 2 == 1) for n in range(60)]
    decision_list = learn_decision_list(
        create_small_df(spark, rows, EXAMPLE_SCHEMA), ["a", "b", "noise"], col("bad")
    )
    assert decision_list.describe() == ["b > 5"]


def test_returns_first_matching_rule_and_never_matches_null_or_nan(spark):
    decision_list = DecisionList(
        (
            (Threshold("a", True, 2),),
            (Threshold("a", True, 1), Threshold("b", False, 0)),
        )
    )
    rows = [(3.0, 0.0), (1.5, 0.0), (1.5, 1.0), (1.5, None), (math.nan, 0.0)]
    actual = (
        spark.createDataFrame(rows, "a double, b double")
        .select(decision_list.rejected_by())
        .collect()
    )
    assert [matched_rule for (matched_rule,) in actual] == [
        "a > 2",
        "a > 1 AND b <= 0",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(float(n), 0.0, 0.0, False) for n in range(9)]])
def test_learns_no_rules_without_bad_examples(spark, rows):
    assert (
        learn_decision_list(
            create_small_df(spark, rows, EXAMPLE_SCHEMA), ["a"], col("bad")
        ).rules
        == ()
    )


def test_job_matches_reference_statistics_and_predicts_held_out_labels(spark, data):
    actual = values(
        apply_quality_rules(spark, data), "doc_id", *BASE_STAT_COLUMNS, "kept"
    )
    texts, labels = (
        dict(read_stored_rows(data, table_name, 2))
        for table_name in ("documents", "labels")
    )
    assert [row[:7] for row in actual] == [
        (doc_id, *brute_force.compute_base_statistics(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in actual)
    held_out_rows = [
        row
        for row in actual
        if zlib.crc32(str(row[0]).encode()) % 4 == 2 and not row[6]
    ]
    for label in (0, 1):
        predictions = [row[7] for row in held_out_rows if labels.get(row[0]) == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
