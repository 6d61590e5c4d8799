"""Data-parallel mini-batch training, with the weights averaged across shards after every epoch.

Running one Spark job per batch would take orders of magnitude longer than the computation itself.
Instead, each shard runs ordinary mini-batch steps from the same starting weights, and the results
are averaged, weighted by shard size (local SGD: Zinkevich et al. 2010, McMahan et al. 2017). An
epoch takes one pass regardless of input size, and any number of runs can share that pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from touchline.models.examples import ShardedDataset, Shard, Sums
from touchline.models.network import LossFn, Network

TRAIN_SPLIT = 0


@dataclass(frozen=True)
class SGD:
    """Plain gradient descent."""

    rate: float

    def start(self, size: int) -> np.ndarray:
        return np.zeros(0)

    def step(self, gradient: np.ndarray, state: np.ndarray) -> np.ndarray:
        return self.rate * gradient


@dataclass(frozen=True)
class Adam:
    """Adam (Kingma and Ba 2015). Its state holds the step count and both running moments."""

    rate: float = 0.001
    mean_decay: float = 0.9
    square_decay: float = 0.999
    epsilon: float = 1e-8

    def start(self, size: int) -> np.ndarray:
        return np.zeros(1 + 2 * size)

    def step(self, gradient: np.ndarray, state: np.ndarray) -> np.ndarray:
        state[0] += 1
        first_moment, second_moment = state[1:].reshape(2, -1)
        first_moment += (1 - self.mean_decay) * (gradient - first_moment)
        second_moment += (1 - self.square_decay) * (gradient**2 - second_moment)
        bias_correction = (1 - self.square_decay ** state[0]) ** 0.5 / (
            1 - self.mean_decay ** state[0]
        )
        return (
            self.rate
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + self.epsilon)
        )


@dataclass(frozen=True)
class Run:
    """An initial network and its training configuration. The ``l2`` penalty excludes biases."""

    network: Network
    loss: LossFn
    optimizer: SGD | Adam
    batch_size: int
    seed: int
    l2: float = 0.0


@dataclass(frozen=True)
class EpochResult:
    """The network after an epoch, with mean loss and accuracy measured before each batch update."""

    network: Network
    loss: float
    accuracy: float


def select_inputs(shard: Shard, columns: Sequence[str], network: Network) -> np.ndarray:
    """Select the rows of ``shard.x`` that the network uses, in the order it expects."""
    return shard.x[[columns.index(name) for name in network.sources]]


def train_epochs(
    examples: ShardedDataset, runs: Sequence[Run], epochs: int
) -> Iterator[list[EpochResult]]:
    """Train on the examples in ``TRAIN_SPLIT``, yielding every run's result after each epoch.

    Epochs run lazily, so the caller can stop training early by ending the iteration.
    """
    states = [run.optimizer.start(run.network.weights.size) for run in runs]
    for epoch in range(epochs):
        packed_results, states = _run_averaged_epoch(examples, runs, states, epoch)
        results = [
            EpochResult(run.network.with_weights(packed[2:]), *packed[:2].tolist())
            for run, packed in zip(runs, packed_results)
        ]
        yield results
        runs = [
            replace(run, network=result.network) for run, result in zip(runs, results)
        ]


def _run_averaged_epoch(
    examples: ShardedDataset,
    runs: Sequence[Run],
    states: Sequence[np.ndarray],
    epoch: int,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    columns = examples.inputs

    def train_all_runs(shard: Shard) -> Sums:
        shard = shard.take(shard.part == TRAIN_SPLIT)
        results = [
            _train_shard(shard, columns, *run_and_state, epoch)
            for run_and_state in zip(runs, states)
        ]
        return [len(shard), *(item for pair in results for item in pair)]

    n_rows, *sums = examples.total(train_all_runs)
    means = [item / n_rows for item in sums]
    return means[0::2], means[1::2]


def _train_shard(
    shard: Shard, columns: Sequence[str], run: Run, state: np.ndarray, epoch: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train on one shard for one epoch.

    Returns a vector of the loss sum, correct prediction count and weights, plus the optimizer
    state. The weights and state are multiplied by the row count for weighted averaging.
    """
    weights, state = run.network.weights, state.copy()
    network = run.network.with_weights(weights)
    penalty = np.full_like(weights, run.l2)
    for layer in network.with_weights(penalty).layers:
        layer[:, -1] = 0

    rng = np.random.default_rng([run.seed, epoch, shard.number])
    shuffled = shard.take(rng.permutation(len(shard)))
    inputs = select_inputs(shuffled, columns, network)
    loss_sum = n_correct = 0.0
    for start in range(0, len(shard), run.batch_size):
        batch = slice(start, start + run.batch_size)
        targets = shuffled.y[batch]
        outputs, loss, gradient = network.gradient(inputs[:, batch], targets, run.loss)
        weight_decay = penalty * weights
        loss_sum += loss + 0.5 * weight_decay @ weights
        n_correct += np.count_nonzero(outputs.argmax(0) == targets)
        weights -= run.optimizer.step((gradient + weight_decay) / len(targets), state)
    return np.concatenate([[loss_sum, n_correct], weights * len(shard)]), state * len(
        shard
    )
