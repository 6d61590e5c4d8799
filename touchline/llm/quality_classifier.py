"""Text quality scoring with a support vector machine over Naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012): n-gram indicators are scaled by their
log-count ratio between the two classes. The hinge loss is minimised by the dual coordinate
descent of Hsieh et al. (2008), and Platt scaling, fitted on cross-validated margins, converts
margins to probabilities.

There are two feature families. Word n-grams capture a text's topic. Word-shape n-grams, such as
"Aa a a." or "A!! A!!", capture its writing style in any language.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from touchline.llm import batches
from touchline.llm.tables import hash_sample

logger = logging.getLogger(__name__)

WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 4)

# Hash buckets per feature family. Word features use the first index range and shapes the second.
_NUM_HASH_BUCKETS = 1 << 19
_SHAPE_RULES = {r"[\p{Ll}\p{Lo}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
_NUM_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model where the log odds of label 1 are ``weights @ feature_values + bias``.

    ``converged`` is false if training hit the epoch limit before meeting its tolerance.
    """

    weights: np.ndarray
    bias: float
    converged: bool = True


class Example(NamedTuple):
    """A sparse feature vector and its class label, which is 1 or -1."""

    features: np.ndarray
    values: np.ndarray
    sign: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    max_ngrams: int = 20_000_000,
    cost: float = 1.0,
    max_epochs: int = 200,
) -> QualityModel:
    """Train a model on a hash sample of ``labels``, joined to ``docs`` on ``doc_id``.

    Training runs in a single task, so the sample is capped at ``max_examples`` documents and
    ``max_ngrams`` total n-grams. Texts that do not fit are skipped, never truncated. ``cost``
    weights the hinge loss against L2 regularisation. A warning is logged if training does not
    converge within ``max_epochs``.

    Labels other than 0 and 1, or with a null ID or no matching document, are ignored. Duplicate
    labels count once, and an ID with both labels is an example of both classes. If either class
    has no examples, every text scores the smoothed proportion of label 1, which is 0.5 when there
    are no examples at all.
    """
    labels_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sample_df = hash_sample(
        labels_df.filter("label in (0, 1)"), max_examples, "doc_id", "label"
    ).distinct()
    rank = xxhash64("doc_id", "text", "label").alias("rank")
    training_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")

    def extract_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            text_indices, features = _extract_ngram_features(batch["text"])
            packed_features = batches.pack_binary(
                features, np.bincount(text_indices, minlength=len(batch))
            )
            yield batch.drop_columns("text").append_column("features", packed_features)

    def fit_model(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, remaining_ngrams = [], max_ngrams
        for row in (row for batch in record_batches for row in batch.to_pylist()):
            features = np.frombuffer(row["features"], np.int32)
            if len(features) <= remaining_ngrams:
                values = _values(np.zeros(len(features), int), features)
                examples.append(Example(features, values, 2 * row["label"] - 1))
                remaining_ngrams -= len(features)
        model = _fit_calibrated_model(examples, cost, max_epochs)
        yield pa.RecordBatch.from_pylist(
            [vars(model) | {"weights": model.weights.tobytes()}]
        )

    features_df = training_df.select(rank, "label", "text").mapInArrow(
        extract_features, "rank long, label int, features binary"
    )
    sorted_df = features_df.repartition(1).sortWithinPartitions("rank")
    model_rows = sorted_df.mapInArrow(
        fit_model, "weights binary, bias double, converged boolean"
    ).collect()
    if not model_rows:
        return _fit_calibrated_model([], cost, max_epochs)
    weights, bias, converged = model_rows[0]
    if not converged:
        logger.warning("the quality model has not converged in %d epochs", max_epochs)
    return QualityModel(np.frombuffer(weights), bias, converged)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full ``text``.

    Null or blank texts have no n-grams and are scored from the model's bias alone. Identical texts
    get identical scores. An existing ``score`` column is replaced and all other columns are kept.
    Empty input produces empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.full(len(texts), bias)
        for row_slice in batches.slice_texts_by_bytes(texts):
            text_indices, features = _extract_ngram_features(texts[row_slice])
            contributions = broadcast_weights.value[features] * _values(
                text_indices, features
            )
            margins[row_slice] += np.bincount(
                text_indices, contributions, row_slice.stop - row_slice.start
            )
        return pa.array(_sigmoid(margins))

    return docs.withColumn("score", score("text"))


def log_count_ratios(examples: list[Example], n_features: int) -> np.ndarray:
    """Return each feature's log-count ratio of class 1 to class -1, with add-one smoothing."""
    counts = {sign: np.ones(n_features) for sign in (1, -1)}
    for example in examples:
        counts[example.sign][example.features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())


def fit_linear_svm(
    examples: list[Example],
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float, bool]:
    """Fit a linear SVM by dual coordinate descent and return ``(weights, bias, converged)``.

    Minimises half the squared norm of the weights and bias plus ``cost`` times the total hinge
    loss. Each step solves for one example's dual variable. Examples beyond the margin are dropped
    from the active set until the rest converge (shrinking). Training stops when no projected
    gradient exceeds ``tolerance``; ``converged`` is true if that happened within ``max_epochs``.
    """
    weights, bias = np.zeros(n_features), 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(example.values @ example.values) + 1 for example in examples]
    rng = np.random.default_rng(0)
    active_indices = all_indices = range(len(examples))
    for _ in range(max_epochs):
        max_gradient, updated_indices = 0.0, []
        for i in rng.permutation(active_indices).tolist():
            features, values, sign = examples[i]
            gradient = sign * (weights[features] @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if new_dual != duals[i]:
                step = (new_dual - duals[i]) * sign
                weights[features] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
                updated_indices.append(i)
        if max_gradient <= tolerance and active_indices is all_indices:
            return weights, bias, True
        active_indices = updated_indices if max_gradient > tolerance else all_indices
    return weights, bias, False


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature index of each text's distinct n-grams."""
    text_indices, vocab_indices, vocabulary = batches.split_words(texts)
    word_hashes = batches.digests(pc.utf8_lower(vocabulary))[vocab_indices]
    for pattern, symbol in _SHAPE_RULES.items():
        encoded = pc.replace_substring_regex(
            vocabulary, pattern, symbol
        ).dictionary_encode()
        vocab_indices = encoded.indices.to_numpy()[vocab_indices]
        vocabulary = encoded.dictionary
    shape_hashes = batches.digests(vocabulary)[vocab_indices]
    # A word that repeats the previous word gets a dedicated shape.
    shape_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = 1

    keys = []
    for family, (token_hashes, ngram_sizes) in enumerate(
        [(word_hashes, WORD_NGRAM_SIZES), (shape_hashes, SHAPE_NGRAM_SIZES)]
    ):
        for ngram_size in ngram_sizes:
            ngram_text_indices, ngram_hashes = batches.hash_ngrams(
                text_indices, token_hashes, ngram_size
            )
            keys.append(
                (2 * ngram_text_indices + family) * _NUM_HASH_BUCKETS
                + (ngram_hashes % _NUM_HASH_BUCKETS).astype(np.int64)
            )
    sorted_keys = np.sort(np.concatenate(keys))
    text_indices, features = np.divmod(
        sorted_keys[batches.find_run_starts(sorted_keys)], 2 * _NUM_HASH_BUCKETS
    )
    return text_indices, features.astype(np.int32)


def _values(text_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return indicators L2-normalised per text and family, so that long texts do not dominate."""
    group_ids = 2 * text_indices + features // _NUM_HASH_BUCKETS
    return (np.bincount(group_ids)[group_ids] ** -0.5).astype(np.float32)


def _fit_nbsvm(
    examples: list[Example], cost: float, max_epochs: int
) -> tuple[np.ndarray, float, bool]:
    ratios = log_count_ratios(examples, 2 * _NUM_HASH_BUCKETS).astype(np.float32)
    scaled_examples = [
        example._replace(values=example.values * ratios[example.features])
        for example in examples
    ]
    weights, bias, converged = fit_linear_svm(
        scaled_examples, 2 * _NUM_HASH_BUCKETS, cost, max_epochs=max_epochs
    )
    return weights * ratios, bias, converged


def _fit_calibrated_model(
    examples: list[Example], cost: float, max_epochs: int
) -> QualityModel:
    examples = sorted(examples, key=lambda example: example.sign)
    is_positive = np.array([example.sign > 0 for example in examples], bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if not n_positive or not n_negative:
        return QualityModel(
            np.zeros(2 * _NUM_HASH_BUCKETS),
            float(np.log((n_positive + 1) / (n_negative + 1))),
        )

    margins = np.empty(len(examples))
    for fold in range(_NUM_FOLDS):
        train_examples = [
            example for i, example in enumerate(examples) if i % _NUM_FOLDS != fold
        ]
        weights, bias, _ = _fit_nbsvm(train_examples, cost, max_epochs)
        held_out = examples[fold::_NUM_FOLDS]
        margins[fold::_NUM_FOLDS] = [
            weights[example.features] @ example.values + bias for example in held_out
        ]
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = _fit_sigmoid(margins, targets)
    weights, bias, converged = _fit_nbsvm(examples, cost, max_epochs)
    return QualityModel(slope * weights, float(slope * bias + intercept), converged)


def _fit_sigmoid(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression's slope and intercept, using a fixed upper bound on the Hessian."""
    design_matrix = np.stack([margins, np.ones_like(margins)], axis=1)
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
