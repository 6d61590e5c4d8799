"""Softmax regression fitted with Newton's method.

With few features, it converges in about six passes where L-BFGS needs dozens. Any number of fits
on overlapping training sets can share those passes.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np

from touchline.models.examples import ShardedDataset, Shard, Sums
from touchline.models.network import Network, cross_entropy

MAX_PASSES = 200

# A fit converges when the next step's predicted improvement is below this fraction of the loss.
_RELATIVE_TOLERANCE = 1e-5
_LOSS_TOLERANCE = 1e-10


@dataclass
class _NewtonSolver:
    parts: list[int]
    best: Network
    trial: Network
    loss: float = np.inf
    finished: bool = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Accept the trial and take a Newton step, or backtrack halfway if the loss got worse."""
        if not loss <= self.loss:
            self.trial = self.best.with_weights(
                (self.best.weights + self.trial.weights) / 2
            )
            return
        self.best, self.loss = self.trial, loss
        # Inputs may be collinear and vary widely in scale, so equilibrate the Hessian and use
        # its pseudoinverse.
        scale = np.sqrt(np.diag(hessian))
        scale[scale == 0] = 1
        inverse = np.linalg.pinv(
            hessian / np.outer(scale, scale), rcond=1e-12, hermitian=True
        )
        step = inverse @ (gradient / scale) / scale
        self.finished = (
            gradient @ step / 2 <= _RELATIVE_TOLERANCE * loss or loss < _LOSS_TOLERANCE
        )
        self.trial = self.best.with_weights(self.best.weights - step)


def build_uniform_model(inputs: Sequence[str], n_classes: int) -> Network:
    """Build a zero-weight model that assigns equal probability to every class."""
    return Network(tuple(inputs), (np.zeros((n_classes, len(inputs) + 1)),))


def fit_softmax(
    dataset: ShardedDataset,
    n_classes: int,
    training_parts: Sequence[Collection[int]],
    max_passes: int = MAX_PASSES,
) -> list[Network]:
    """Fit one unregularized model with intercepts for each set in ``training_parts``.

    Every set must contain examples. Raises ``ArithmeticError`` if any fit has not converged after
    ``max_passes``.
    """
    initial_model = build_uniform_model(dataset.inputs, n_classes)
    solvers = [
        _NewtonSolver(list(parts), initial_model, initial_model)
        for parts in training_parts
    ]
    passes = 0
    while active := [solver for solver in solvers if not solver.finished]:
        if passes == max_passes:
            raise ArithmeticError(f"a softmax fit did not converge in {passes} passes")
        for solver, n_rows, *sums in zip(active, *_measure(dataset, active)):
            solver.advance(*(total / n_rows for total in sums))
        passes += 1
    return [solver.best for solver in solvers]


def _measure(dataset: ShardedDataset, solvers: Sequence[_NewtonSolver]) -> Sums:
    trials = [(solver.parts, solver.trial) for solver in solvers]

    def evaluate_shard(shard: Shard) -> Sums:
        results = [
            _compute_loss_and_derivatives(
                network, shard.take(np.isin(shard.part, parts))
            )
            for parts, network in trials
        ]
        return [np.array(items) for items in zip(*results)]

    return dataset.total(evaluate_shard)


def _compute_loss_and_derivatives(
    network: Network, shard: Shard
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Return the example count and the summed loss, gradient and Hessian."""
    logits, loss, gradient = network.gradient(shard.x, shard.y, cross_entropy)
    p = np.exp(logits - logits.max(axis=0))
    p /= p.sum(axis=0)
    x = np.vstack([shard.x, np.ones(len(shard))])
    classes = range(len(p))
    blocks = [
        [(x * (p[j] * ((j == k) - p[k]))) @ x.T for k in classes] for j in classes
    ]
    return len(shard), loss, gradient, np.block(blocks)
