"""A binary linear-chain conditional random field (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights of every item labelled 1, plus a
transition weight for each pair of adjacent labels.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FeatureSequence = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: FeatureSequence) -> list[int]:
        """Return the highest-scoring label sequence by Viterbi decoding. Ties go to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, 0.0, []
        for position, features in enumerate(sequence):
            if position:
                scores_to_0 = score_0 + trans_00, score_1 + trans_10
                scores_to_1 = score_0 + trans_01, score_1 + trans_11
                backpointers.append(
                    (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
                )
                score_0 = max(scores_to_0)
                score_1 = max(scores_to_1)
            score_1 += sum(self.weights.get(feature, 0.0) for feature in features)
        labels = [int(score_1 > score_0)] if sequence else []
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


class CRFLogLikelihood:
    """Log-likelihood of labelled sequences.

    The parameter vector holds the feature weights followed by the four transition weights.
    """

    def __init__(
        self,
        sequences: Sequence[FeatureSequence],
        labels: Sequence[Sequence[int]],
        names: list[str],
    ):
        feature_ids = {name: feature_id for feature_id, name in enumerate(names)}
        items = [
            sorted(feature_ids[f] for f in item if f in feature_ids)
            for sequence in sequences
            for item in sequence
        ]
        self.features = np.array(
            [feature_id for item in items for feature_id in item], np.intp
        )
        self.owners = np.repeat(np.arange(len(items)), [len(item) for item in items])
        self.labels = np.concatenate(labels).astype(int)
        self.lengths = np.array([len(sequence) for sequence in sequences])
        starts = np.cumsum(self.lengths) - self.lengths
        # Group item indices by time step to vectorise forward-backward across all sequences.
        self.steps = [
            starts[self.lengths > step] + step for step in range(1, self.lengths.max())
        ]
        self.later = np.setdiff1d(np.arange(len(items)), starts)

    def with_gradient(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        scores = np.zeros((len(self.labels), 2))
        scores[:, 1] = np.bincount(self.owners, weights[self.features], len(scores))
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for idx in self.steps:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions, axis=1
            )
        for idx in reversed(self.steps):
            suffix_scores = (scores[idx] + backward[idx])[:, None, :]
            backward[idx - 1] = np.logaddexp.reduce(transitions + suffix_scores, axis=2)
        log_z = np.logaddexp.reduce(forward[np.cumsum(self.lengths) - 1], axis=1)
        backward -= np.repeat(log_z, self.lengths)[:, None]

        idx = self.later
        pair_log_probs = (
            forward[idx - 1, :, None]
            + transitions
            + (scores[idx] + backward[idx])[:, None, :]
        )
        transition_counts = np.bincount(
            2 * self.labels[idx - 1] + self.labels[idx], minlength=4
        )
        residuals = self.labels - np.exp(forward[:, 1] + backward[:, 1])
        gradient = np.concatenate(
            [
                np.bincount(self.features, residuals[self.owners], len(weights)),
                transition_counts - np.exp(pair_log_probs).sum(axis=0).ravel(),
            ]
        )
        return (
            scores[:, 1] @ self.labels
            + transition_counts @ parameters[-4:]
            - log_z.sum(),
            gradient,
        )


def fit_crf(
    sequences: Sequence[FeatureSequence],
    labels: Sequence[Sequence[int]],
    l2_penalty: float = 1.0,
    min_sequences: int = 3,
    n_steps: int = 100,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood with Rprop.

    The regularisation term is ``l2_penalty`` times half the sum of squared parameters. Features
    that occur in fewer than ``min_sequences`` sequences are dropped. Requires at least one
    sequence, and none may be empty.
    """
    counts = Counter(
        name
        for sequence in sequences
        for name in {name for item in sequence for name in item}
    )
    names = sorted(
        name
        for name, count in counts.items()
        if count >= min(min_sequences, len(sequences))
    )
    likelihood = CRFLogLikelihood(sequences, labels, names)

    parameters = np.zeros(len(names) + 4)
    prev_direction = np.zeros(len(names) + 4)
    step_sizes = np.full(len(parameters), 0.05)
    for _ in range(n_steps):
        direction = np.sign(
            likelihood.with_gradient(parameters)[1] - l2_penalty * parameters
        )
        agreement = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_direction = np.where(agreement < 0, 0, direction)
        parameters += step_sizes * prev_direction
    return LinearChainCRF(
        dict(zip(names, parameters.tolist())), parameters[-4:].reshape(2, 2).tolist()
    )
