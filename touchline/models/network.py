"""Small feed-forward networks, as tasks apply them. Arrays hold one example per column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Literal

import numpy as np

# From outputs and targets to the summed loss and its derivative by the outputs.
LossFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Network:
    """Named inputs and one matrix per layer, with a row per unit and the bias in the last column.

    The activation follows every layer but the last. Layers with a leading axis make a stack of
    networks of one shape, which are computed together; every result then has that axis too.

    The last ``n_levels`` inputs may be indicators, of which few are 1. They are then fed as one row
    per name in ``indexes``, which holds the number of an indicator that is 1, or -1 for none.
    """

    inputs: tuple[str, ...]
    layers: tuple[np.ndarray, ...]
    activation: Literal["relu", "tanh"] = "relu"
    indexes: tuple[str, ...] = ()
    n_levels: int = 0

    @property
    def sources(self) -> tuple[str, ...]:
        """The names of the rows that the network is fed."""
        return (*self.inputs[: len(self.inputs) - self.n_levels], *self.indexes)

    @property
    def weights(self) -> np.ndarray:
        """All weights and biases as one vector."""
        return np.concatenate(
            [layer.reshape(*layer.shape[:-2], -1) for layer in self.layers], -1
        )

    def with_weights(self, weights: np.ndarray) -> "Network":
        """A network of the same shape whose layers are views of the vector, or a stack of them."""
        layers, start = [], 0
        for layer in self.layers:
            units, fed = layer.shape[-2:]
            own = weights[..., start : start + units * fed]
            layers.append(own.reshape(*weights.shape[:-1], units, fed))
            start += units * fed
        return replace(self, layers=tuple(layers))

    def describe(self) -> dict[str, list]:
        """The input order and the shapes of the parameters."""
        shapes = (layer.shape for layer in self.layers)
        layers = [
            {"weight": [units, fed - 1], "bias": [units]} for units, fed in shapes
        ]
        return {"inputs": list(self.inputs), "layers": layers}

    def outputs(self, x: np.ndarray) -> np.ndarray:
        return self._values(x)[-1]

    def gradient(
        self, x: np.ndarray, y: np.ndarray, loss: LossFn
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The outputs, the loss summed over the examples, and that sum's gradient as a vector."""
        *hidden, outputs = self._values(x)
        loss_sum, slope = loss(outputs, y)
        slopes = []
        for layer, values in zip(self.layers[:0:-1], hidden[::-1]):
            slopes.append(
                np.concatenate([slope @ values.mT, slope.sum(-1, keepdims=True)], -1)
            )
            back = layer[..., :-1].mT
            slope = back * slope if layer.shape[-2] == 1 else back @ slope
            slope *= values > 0 if self.activation == "relu" else 1 - values**2

        numbers, indexes = self._split(x)
        by_level = np.zeros((*slope.shape[:-1], self.n_levels))
        for index in indexes:
            np.add.at(by_level.T, index[index >= 0], slope[..., index >= 0].T)
        first = np.concatenate(
            [slope @ numbers.T, by_level, slope.sum(-1, keepdims=True)], -1
        )
        return outputs, loss_sum, Network(self.inputs, (first, *slopes[::-1])).weights

    def _split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(x) - len(self.indexes)
        return x[:count], x[count:].astype(int)

    def _values(self, x: np.ndarray) -> list[np.ndarray]:
        """The values of every layer's units."""
        first, *later = self.layers
        numbers, indexes = self._split(x)
        units = first[..., : len(numbers)] @ numbers
        units += first[..., -1:]
        for index in indexes:
            units[..., index >= 0] += first[..., len(numbers) + index[index >= 0]]
        hidden = []
        for layer in later:
            hidden.append(
                np.maximum(units, 0) if self.activation == "relu" else np.tanh(units)
            )
            units = layer[..., :-1] @ hidden[-1]
            units += layer[..., -1:]
        return [*hidden, units]


def init_normal(
    inputs: Sequence[str], units: Sequence[int], deviation: float, seed: int
) -> Network:
    """Normal weights, and biases drawn evenly within one over the root of a unit's inputs."""
    random = np.random.default_rng(seed)
    layers = tuple(
        np.column_stack(
            [
                random.normal(0, deviation, (width, fed)),
                random.uniform(-1, 1, width) / fed**0.5,
            ]
        )
        for fed, width in pairwise([len(inputs), *units])
    )
    return Network(tuple(inputs), layers)


def init_glorot(inputs: Sequence[str], units: Sequence[int], seed: int) -> Network:
    """Weights and biases drawn evenly within the bounds of Glorot and Bengio (2010)."""
    random = np.random.default_rng(seed)
    layers = tuple(
        random.uniform(-1, 1, (width, fed + 1)) * (6 / (fed + width)) ** 0.5
        for fed, width in pairwise([len(inputs), *units])
    )
    return Network(tuple(inputs), layers)


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The loss of one logit per class."""
    shifted = logits - logits.max(-2, keepdims=True)
    log_p = shifted - np.log(np.exp(shifted).sum(-2, keepdims=True))
    is_label = np.arange(logits.shape[-2])[:, None] == labels
    return -(log_p * is_label).sum((-2, -1)), np.exp(log_p) - is_label


def log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The loss of a single logit for labels 0 and 1."""
    softplus = np.maximum(logits, 0) + np.log(1 + np.exp(-np.abs(logits)))
    return (softplus - labels * logits).sum((-2, -1)), np.exp(
        logits - softplus
    ) - labels


def squared_loss(
    outputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Half the squared error of a single output."""
    error = outputs - targets
    return 0.5 * (error**2).sum((-2, -1)), error
