"""Exact full-batch gradient descent, using speculation to run far fewer passes than steps.

Step t depends on the weights from step t - 1, so sequential descent costs one Spark job per step.
Here each pass computes exact gradients at predicted weights for several upcoming steps. Their
cumulative sum refines the predictions, and steps are accepted up to the first misprediction
(Picard iteration on a sliding window: Shih et al. 2023). The first prediction is always correct, so
every pass makes progress, and the result matches sequential descent for any prediction method.
"""

from dataclasses import dataclass

import numpy as np

from touchline.models.examples import ShardedDataset, Shard, Sums, add_sums
from touchline.models.network import LossFn, Network

# A prediction is accepted if every weight is within this tolerance of the earlier steps' result.
SPECULATION_TOLERANCE = 1e-9

# Speculation trades redundant computation for fewer jobs, which only pays off while a step takes
# less time than a job. The window therefore shrinks as tasks grow, down to one sequential step.
_EXAMPLE_STEPS_PER_TASK = 3_000_000
_MAX_WINDOW = 256

# Small enough for a step's intermediate values to fit in the CPU cache.
_ROWS_PER_BATCH = 8_192

# Descent can pin an example at a ReLU's kink, where it toggles a unit between steps. Extrapolation
# cannot predict that, so predictions use exact gradients for this many examples nearest to a kink.
_BORDERLINE_EXAMPLES = 32


@dataclass(frozen=True)
class TrainingResult:
    """The final network, and the mean loss before each step."""

    network: Network
    costs: list[float]


def compute_mean_gradient(
    examples: ShardedDataset, network: Network, loss: LossFn
) -> np.ndarray:
    """Return the gradient of the mean loss over all examples."""
    n_rows, _, (gradient,), _ = _measure(examples, network, loss, network.weights[None])
    return gradient / n_rows


def run_gradient_descent(
    examples: ShardedDataset, network: Network, loss: LossFn, rate: float, steps: int
) -> TrainingResult:
    """Run full-batch gradient descent, updating all weights simultaneously at each step."""
    window_size = int(
        np.clip(_EXAMPLE_STEPS_PER_TASK / examples.rows_per_task, 1, _MAX_WINDOW)
    )
    candidates = np.tile(network.weights, (window_size, 1))
    costs = []

    def compute_gradient(borderline: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return network.with_weights(weights).gradient(
            borderline[1:-1], borderline[-1], loss
        )[2]

    while len(costs) < steps:
        candidates = candidates[: steps - len(costs)]
        n_rows, losses, gradients, borderline = _measure(
            examples, network, loss, candidates
        )
        updated_weights = candidates[0] - rate * np.cumsum(gradients / n_rows, axis=0)
        is_converged = (
            np.abs(updated_weights[:-1] - candidates[1:]).max(axis=1)
            <= SPECULATION_TOLERANCE
        )
        n_accepted = 1 + int(np.cumprod(is_converged).sum())
        costs += (losses[:n_accepted] / n_rows).tolist()

        smooth_gradients = gradients - compute_gradient(borderline, candidates)
        trajectory = [updated_weights[n_accepted - 1]]
        for estimate in (
            *smooth_gradients[n_accepted:],
            *_extrapolate_gradients(smooth_gradients, n_accepted - 1),
        ):
            trajectory.append(
                trajectory[-1]
                - rate
                * (estimate + compute_gradient(borderline, trajectory[-1]))
                / n_rows
            )
        candidates = np.array(trajectory)
    return TrainingResult(network.with_weights(candidates[0]), costs)


def _measure(
    examples: ShardedDataset, network: Network, loss: LossFn, candidates: np.ndarray
) -> Sums:
    """Evaluate all candidate weights in one pass.

    Returns the row count, the loss and gradient sums per candidate, and the borderline examples.
    """
    if network.inputs != examples.inputs:
        raise ValueError(f"the network takes {network.inputs}, not {examples.inputs}")
    first_layer = network.with_weights(candidates[0]).layers[0]

    def evaluate_shard(shard: Shard) -> Sums:
        losses = np.zeros(len(candidates))
        gradients = np.zeros_like(candidates)
        for start in range(0, len(shard), _ROWS_PER_BATCH):
            batch = shard.take(slice(start, start + _ROWS_PER_BATCH))
            for index, weights in enumerate(candidates):
                _, loss_sum, gradient = network.with_weights(weights).gradient(
                    batch.x, batch.y, loss
                )
                losses[index] += loss_sum
                gradients[index] += gradient
        # Borderline examples are only used for speculation, which a single step does not need.
        eligible = shard if len(candidates) > 1 else shard.take(slice(0))
        distance = np.abs(first_layer[:, :-1] @ eligible.x + first_layer[:, -1:]).min(
            axis=0
        )
        return (
            len(shard),
            losses,
            gradients,
            _select_borderline_examples(np.vstack([distance, eligible.x, eligible.y])),
        )

    def combine(left: Sums, right: Sums) -> Sums:
        return *add_sums(left[:-1], right[:-1]), _select_borderline_examples(
            np.hstack([left[-1], right[-1]])
        )

    return examples.total(evaluate_shard, combine)


def _select_borderline_examples(examples: np.ndarray) -> np.ndarray:
    """Return the examples nearest to a ReLU kink. Each column holds distance, inputs and target."""
    return examples[:, examples[0].argsort()[:_BORDERLINE_EXAMPLES]]


def _extrapolate_gradients(gradients: np.ndarray, steps: int) -> np.ndarray:
    """Linearly extrapolate the recent gradient trend over the next ``steps`` steps."""
    span = len(gradients) // 2
    trend = (gradients[-1] - gradients[-1 - span]) / max(span, 1)
    return gradients[-1] + np.outer(np.arange(1, steps + 1), trend)
