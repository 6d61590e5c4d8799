"""Tests for dataset splitting, shuffling and mini-batch assignment."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import expected_rows, read_report, values
from touchline.operators import sampling
from touchline.operators.sampling import random_split, train_test, train_validation_test
from touchline.plans.outcomes.examples import (
    epoch_batches,
    split_by_match,
    split_three_way,
)


def test_split_sizes():
    assert train_test(11) == {"train": 8, "test": 3}
    assert train_validation_test(11) == {"train": 8, "validation": 1, "test": 2}
    assert train_validation_test(1) == {"train": 0, "validation": 0, "test": 1}


@pytest.mark.parametrize("rows", [0, 1, 4, 11, 20_003])
def test_random_split_produces_exact_sizes(spark, rows):
    split = random_split(spark.range(rows), ["id"], train_validation_test)
    assert split.sizes == train_validation_test(rows)
    assert Counter(dict(values(split.rows.groupBy("split").count()))) == Counter(
        split.sizes
    )


def test_random_split_depends_only_on_keys_and_seed(spark, monkeypatch):
    df = spark.range(3000)
    baseline = values(random_split(df, ["id"]).rows)
    assert (
        values(random_split(df.orderBy(desc("id")).repartition(5), ["id"]).rows)
        == baseline
    )
    assert values(random_split(df, ["id"], seed=24).rows) != baseline

    # Force a multi-pass search for the split boundary, as on a very large table.
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "_FEW_DRAWS", 10)
    assert values(random_split(df, ["id"]).rows) == baseline


def test_random_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="distinct"):
        random_split(spark.range(10).withColumn("id", lit(1)), ["id"])


def get_shuffled_positions(spark, num_rows: int, seeds: int) -> np.ndarray:
    """Return the shuffled position of each index, as an array with one row per seed."""
    seed_expr = f"explode(sequence(1, {seeds})) AS seed"
    grid_df = spark.range(num_rows).selectExpr("id", "id AS place", seed_expr)
    shuffled_df = sampling.with_shuffled_index(grid_df, "place", num_rows, col("seed"))
    return np.array(values(shuffled_df, "seed", "id", "place"))[:, 2].reshape(
        seeds, num_rows
    )


@pytest.mark.parametrize("rows", [1, 2, 7, 16, 17, 1000])
def test_shuffled_index_is_a_permutation(spark, rows):
    assert (
        np.sort(get_shuffled_positions(spark, rows, seeds=3)) == np.arange(rows)
    ).all()


def test_shuffled_orders_are_uncorrelated_with_input_and_each_other(spark):
    num_rows, batch_size = 5000, 200
    orders = np.vstack(
        [np.arange(num_rows), get_shuffled_positions(spark, num_rows, seeds=10)]
    )
    correlations = np.corrcoef(orders)[np.triu_indices(len(orders), 1)]
    assert np.abs(correlations).max() < 4 / num_rows**0.5

    batches = orders[1:] // batch_size
    expected_collision_rate = pytest.approx(batch_size / num_rows, rel=0.1)
    assert (batches[:, 1:] == batches[:, :-1]).mean() == expected_collision_rate
    assert (batches[1:] == batches[:-1]).mean() == expected_collision_rate


def test_split_by_match_assigns_both_teams_to_same_split(spark, odd_data, tmp_path):
    split_pdf = split_by_match(spark, odd_data, tmp_path).toPandas()
    linked_rows = [
        row for row in expected_rows(odd_data, "attach_match_ids") if row["match_id"]
    ]
    sizes = train_test(len({row["match_id"] for row in linked_rows}))
    assert len(split_pdf) == len(linked_rows)
    assert split_pdf.groupby("match_id").split.nunique().max() == 1
    assert split_pdf.groupby("split").match_id.nunique().to_dict() == sizes
    assert read_report(tmp_path, "match_split_sizes") == sizes


def test_three_way_split_is_balanced_across_seasons(spark, data, tmp_path):
    split_pdf = split_three_way(spark, data, tmp_path).toPandas()
    sizes = train_validation_test(len(expected_rows(data, "clean_team_matches")))
    assert (
        split_pdf.split.value_counts().to_dict()
        == read_report(tmp_path, "split_sizes")
        == sizes
    )
    for _, season_pdf in split_pdf.groupby("season"):
        assert (season_pdf.split == "train").mean() == pytest.approx(
            0.8, abs=1.6 / len(season_pdf) ** 0.5
        )


def test_batches_are_full_except_last_and_only_training_rows_are_shuffled(
    spark, odd_data
):
    batches_pdf = epoch_batches(spark, odd_data, batch_size=10, epochs=3).toPandas()
    matches = expected_rows(odd_data, "clean_team_matches")
    assert len(batches_pdf) == 3 * len(matches)
    assert not batches_pdf.duplicated(["team_id", "kickoff", "epoch"]).any()
    assert (
        (batches_pdf.kickoff < datetime(2021, 8, 1)) == (batches_pdf.split == "train")
    ).all()

    training_orders = set()
    for (_, split), group in batches_pdf.sort_values(["kickoff", "team_id"]).groupby(
        ["epoch", "split"]
    ):
        sequential_batches = [position // 10 for position in range(len(group))]
        assert sorted(group.batch_no) == sequential_batches
        assert (list(group.batch_no) == sequential_batches) == (split == "test")
        if split == "train":
            training_orders.add(tuple(group.batch_no))
    assert len(training_orders) == 3
