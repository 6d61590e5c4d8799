"""Test hard negative mining against brute force, and modular inner products for exactness."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    INVALID_VECTORS,
    create_corpus_df,
    sort_rows,
    random_vector,
)
from tests.support import values
from touchline.llm.hard_negatives import mine_negatives
from touchline.llm.residues import PRIMES, inner_products, select_primes


def make_edge_case_rows() -> list[tuple]:
    """Build coarse vectors with many ties, a skewed label and vector, and edge-case rows."""
    rng = random.Random(1)
    vectors = [random_vector(rng, 6, rng.choice([4, 300])) for _ in range(300)]
    vectors += [vectors[0]] * 150 + [[], [0.5], [90_000.0] * 6, *INVALID_VECTORS] * 4
    rng.shuffle(vectors)
    labels = rng.choices([None, 0, 0, 0, 1, 2, 3, -4], k=len(vectors))
    rows = list(zip(range(-50, len(vectors)), vectors, labels))
    rare_label_rows = [
        (1000, [0.5] * 6, 77),
        (1010, [0.5] * 6, 78),
        (1011, [-0.5] * 6, 78),
    ]
    return [
        *rows,
        *rows[:25],
        *rare_label_rows,
        (None, [0.5] * 6, 0),
        (20, [0.25] * 6, 1),
        (1020, [], 0),
    ]


@pytest.mark.parametrize(
    "block_components", [1 << 22, 64 * 50], ids=["one wave", "many"]
)
def test_triplets_match_brute_force(spark, block_components):
    rows = make_edge_case_rows()
    extra_columns = [
        name
        for name in [*COLLIDING_COLUMN_NAMES, "row_no", "block", "scores"]
        if name != "label"
    ]
    vectors_df = create_corpus_df(spark, "embeddings", rows).withColumns(
        dict.fromkeys(extra_columns, lit("x"))
    )
    triplets_df = mine_negatives(
        vectors_df, col("vec_id") % 10 == 0, block_components=block_components
    )
    assert (
        sort_rows(triplets_df.collect())
        == sort_rows(brute_force.triples(rows, 10))
        != []
    )


def test_score_range_is_inclusive_and_string_labels_are_supported(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29, 6: 90}
    rows = [(0, [1.0], "a"), *((n, [float(s)], "ab"[n > 1]) for n, s in scores.items())]
    vectors_df = spark.createDataFrame(
        rows, "vec_id int, embedding array<double>, label string"
    )
    actual = values(mine_negatives(vectors_df, col("vec_id") == 0, scale=1))
    assert actual == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 4, 100, 30),
    ]
    assert mine_negatives(vectors_df, lit(None).cast("boolean")).collect() == []


@hypothesis_settings(deadline=None, database=None)
@given(st.sampled_from([1, 3, 64, 1024, 2500]), st.integers(0, 25), st.integers(0, 99))
def test_modular_inner_products_are_exact(dim, bits, seed):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**bits), 2**bits, (n, dim), endpoint=True) for n in (4, 5)
    )
    left[0], right[0], right[1] = 2**bits, 2**bits, -(2**bits)
    ((_, scores),) = inner_products(left, right)
    assert scores.tolist() == (left.astype(object) @ right.T.astype(object)).tolist()


def test_largest_residues_accumulate_without_rounding_error():
    matrix = np.full((2, 5001), 125)
    ((_, scores),) = inner_products(matrix, -matrix)
    assert (scores == -5001 * 125**2).all()


def test_large_inputs_are_multiplied_in_chunks():
    left = np.arange(7)[:, None]
    right = np.arange(400_000)[:, None]
    chunks = list(inner_products(left, right))
    assert len(chunks) == 4
    assert all((scores == left[rows] * right.T).all() for rows, scores in chunks)


def test_selects_fewest_primes_that_cover_score_range():
    assert [len(select_primes(n)) for n in (0, 125, 126, 2**20, 2**61)] == [
        1,
        1,
        2,
        3,
        len(PRIMES),
    ]
    with pytest.raises(ValueError, match="64 bits"):
        select_primes(2**62)
