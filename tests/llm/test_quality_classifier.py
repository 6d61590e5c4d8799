"""Tests for the quality classifier: optimiser convergence and scores on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit, when

from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    create_corpus_df,
    documents,
    preserves_colliding_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, values
from touchline.llm.jobs import score_quality
from touchline.llm.quality_classifier import (
    Example,
    fit_linear_svm,
    log_count_ratios,
    train_quality_model,
    with_quality_score,
)
from touchline.llm.tables import is_held_out, read_corpus


def make_review(rng: random.Random, label: int) -> str:
    """Generate a review whose class is identifiable from bigrams, but not unigrams or shapes."""
    filler = rng.choices("the plot was and cast is long it".split(), k=12)
    bigrams = ["not bad", "quite good"] if label else ["not good", "quite bad"]
    return " ".join([*filler[:4], bigrams[0], *filler[4:8], bigrams[1], *filler[8:]])


@pytest.fixture(scope="module")
def reviews(spark):
    rng = random.Random(1)
    rows = [(n, make_review(rng, n % 2)) for n in range(300)]
    docs_df = documents(
        spark,
        [*rows, rows[0], (None, rows[1][1]), *((-1, text) for text in BLANK_TEXTS)],
    )
    labels = [(n, n % 2) for n in range(200)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    return with_clashing_columns(docs_df), with_clashing_columns(
        create_corpus_df(spark, "labels", labels)
    )


def test_dual_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 4))
    signs = np.sign(x[:, 0] - x[:, 1] + rng.normal(size=80) + 0.5)
    examples = [Example(np.arange(4), row, sign) for row, sign in zip(x, signs)]

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5 * np.maximum(1 - signs * (x @ params[:4] + params[4]), 0).sum()
        )

    *fitted_params, converged = fit_linear_svm(
        examples, 4, cost=0.5, tolerance=1e-7, max_epochs=100_000
    )
    optimum = np.append(*fitted_params)
    assert converged
    assert all(
        objective(optimum + step) > objective(optimum)
        for step in rng.normal(0, 0.01, (500, 5))
    )


def test_reports_non_convergence_at_max_epochs(spark, reviews, caplog):
    assert train_quality_model(*reviews).converged
    assert "not converged" not in caplog.text
    assert not train_quality_model(*reviews, max_epochs=1).converged
    assert "not converged" in caplog.text


def test_log_count_ratios_match_hand_computed_values():
    examples = [
        Example(np.array(indices), None, sign)
        for indices, sign in [([0, 1], 1), ([0], 1), ([2], -1)]
    ]
    assert_allclose(
        np.exp(log_count_ratios(examples, 3)),
        np.divide([3, 2, 1], 6) / [0.25, 0.25, 0.5],
    )


def test_learns_bigrams_and_scores_texts_without_truncation(spark, reviews):
    docs_df, labels_df = reviews
    model = train_quality_model(docs_df, labels_df)
    rows = records(with_quality_score(docs_df.withColumn("score", lit("own")), model))
    held_out_rows = [row for row in rows if (row["doc_id"] or 0) >= 200]
    assert all(abs(row["score"] - row["doc_id"] % 2) < 0.3 for row in held_out_rows)
    assert len({row["score"] for row in rows if row["doc_id"] == -1}) == 1
    assert len({row["score"] for row in rows if row["doc_id"] in (1, None)}) == 1
    assert len(rows) == docs_df.count()
    assert preserves_colliding_columns(rows)

    long_docs = [
        (label, "so " * 1_000_000 + make_review(random.Random(2), label))
        for label in (0, 1)
    ]
    (_, negative_score), (_, positive_score) = values(
        with_quality_score(documents(spark, long_docs), model), "doc_id", "score"
    )
    assert 0 <= negative_score < 0.5 < positive_score <= 1


def test_scores_are_sigmoid_of_reference_margins(spark):
    rng = random.Random(3)
    words = "good Good fine. poor POOR bad! the a of it".split()

    def generate_text(label: int) -> str:
        weights = [1 + label] * 3 + [2 - label] * 3 + [2] * 4
        return " ".join(rng.choices(words, weights, k=rng.randint(1, 25)))

    labelled_texts = [(generate_text(n % 2), n % 2) for n in range(300)]
    docs_df = documents(spark, enumerate(text for text, _ in labelled_texts))
    labels_df = create_corpus_df(spark, "labels", [(n, n % 2) for n in range(200)])
    scored_rows = values(
        with_quality_score(docs_df, train_quality_model(docs_df, labels_df)),
        "doc_id",
        "score",
    )
    scores = np.array([score for _, score in scored_rows])
    margins = brute_force.compute_nbsvm_margins(
        labelled_texts[:200], [text for text, _ in labelled_texts]
    )
    assert np.corrcoef(np.log(scores / (1 - scores)), margins)[0, 1] > 0.999


def test_training_sample_is_bounded_and_independent_of_partitioning(reviews):
    docs_df, labels_df = reviews
    baseline_model = train_quality_model(docs_df, labels_df, max_examples=20)
    repartitioned_model = train_quality_model(
        docs_df.repartition(5), labels_df.repartition(3), max_examples=20
    )
    ngram_capped_model = train_quality_model(
        docs_df, labels_df, max_examples=20, max_ngrams=200
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)
    assert np.count_nonzero(ngram_capped_model.weights) < np.count_nonzero(
        baseline_model.weights
    )


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (3, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, reviews, labels, expected):
    model = train_quality_model(reviews[0], create_corpus_df(spark, "labels", labels))
    assert_allclose(values(with_quality_score(reviews[0], model), "score"), expected)
    assert with_quality_score(documents(spark, []), model).collect() == []


def test_job_predicts_held_out_labels_without_leakage(spark, data, tmp_path):
    actual = values(score_quality(spark, data))
    labels = dict(read_stored_rows(data, "labels", 2))
    assert len(actual) == len(read_stored_rows(data, "documents"))
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == (score >= 0.7)
    for label in (0, 1):
        predictions = [
            row[3] for row in actual if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels_df = read_corpus(spark, data, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data}/documents.parquet")
    assert values(score_quality(spark, tmp_path)) == actual
