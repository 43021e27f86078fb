"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings feed one tanh layer. The output is a hierarchical softmax over frequency classes and symbols
within a class, so a prediction costs about O(sqrt(vocabulary size)) and the probabilities still sum to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

_LEARNING_RATE = 0.15
_INITIAL_SQUARED_GRADIENT = 1.0

# Number of examples per training step and per scoring batch.
BATCH_SIZE = 4_096

# Clip logits to this magnitude so that their exponentials, and ratios of those, stay within float32 range.
_MAX_LOGIT = 35


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: context size per side, embedding size, hidden layer size and number of classes."""

    window: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 32

    @property
    def offsets(self) -> list[int]:
        """Context offsets relative to the target. Offset 0 is excluded to mask the target."""
        return [offset for offset in range(-self.window, self.window + 1) if offset]


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-symbol model with parameters in `state[0]` and AdaGrad's accumulated squared gradients in `state[1]`.

    Class `c` contains the symbols from `class_bounds[c]` to `class_bounds[c + 1]` (exclusive).
    """

    shape: NetworkShape
    class_bounds: np.ndarray
    state: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, shape: NetworkShape) -> "WindowNetwork":
        """Initialize a network that predicts the unigram distribution for any context. Counts must be positive."""
        sqrt_cumsum = np.cumsum(np.sqrt(counts))
        class_starts = np.searchsorted(
            sqrt_cumsum, np.linspace(0, sqrt_cumsum[-1], shape.classes, endpoint=False)
        )
        bounds = np.unique([*class_starts, 1, len(counts)])
        n_parameters = sum(map(math.prod, _layer_shapes(shape, bounds)))
        network = cls(
            shape,
            bounds,
            np.full((2, n_parameters), [[0], [_INITIAL_SQUARED_GRADIENT]], np.float32),
        )
        embeddings, hidden_weights, class_weights, symbol_weights = network._layers(
            network.state[0]
        )
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:, :-1] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights[:, :-1].shape
        )
        class_weights[:, -1] = np.log(
            np.add.reduceat(counts, bounds[:-1]) / counts.sum()
        )
        symbol_weights[:, -1] = np.log(counts / counts.sum())
        return network

    @property
    def edge(self) -> int:
        """The padding symbol for context positions outside the text."""
        return int(self.class_bounds[-1])

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its row of context symbols."""
        order = self._by_target(targets)
        layers = self._layers(self.state[0])
        log_probs = np.zeros(len(targets))
        for start in range(0, len(order), BATCH_SIZE):
            batch = order[start : start + BATCH_SIZE]
            _, hidden = self._activate(contexts.take(batch, axis=0))
            for layer, units, rows, target_indices in self._decisions(targets[batch]):
                exp_logits = _unnormalized_softmax(layers[layer][units], hidden[rows])
                log_probs[batch[rows]] += np.log(
                    exp_logits.take(target_indices) / exp_logits.sum(axis=0)
                )
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the targets."""
        order = self._by_target(targets)
        contexts = contexts.take(order, axis=0)
        gradient = np.zeros_like(self.state[0])
        inputs, hidden = self._activate(contexts)
        layers = self._layers(self.state[0])
        layer_grads = self._layers(gradient)
        hidden_grad = np.zeros_like(hidden)
        for layer, units, rows, target_indices in self._decisions(targets[order]):
            weights = layers[layer][units]
            activations = hidden[rows]
            logit_grad = _unnormalized_softmax(weights, activations)
            logit_grad /= np.add.reduce(logit_grad)
            logit_grad.ravel()[target_indices] -= 1
            np.dot(logit_grad, activations, out=layer_grads[layer][units])
            hidden_grad[rows] += np.dot(logit_grad.T, weights)
        hidden_grad *= 1 - hidden**2
        layer_grads[1][:, :-1], layer_grads[1][:, -1] = (
            hidden_grad.T @ inputs,
            hidden[:, -1] @ hidden_grad,
        )
        _scatter_add(layer_grads[0], contexts, hidden_grad @ layers[1][:, :-1])
        return gradient

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Take one AdaGrad step, in place."""
        gradient = self.gradient(contexts, targets)
        parameters, squared_grad_sum = self.state
        scales = np.square(gradient)
        squared_grad_sum += scales
        gradient /= np.sqrt(squared_grad_sum, out=scales)
        gradient *= _LEARNING_RATE
        parameters -= gradient

    def _by_target(self, targets: np.ndarray) -> np.ndarray:
        """Return sort indices that group examples by class. Downcasting to small integers enables radix sort."""
        return np.argsort(targets.astype(np.min_scalar_type(self.edge)), kind="stable")

    def _layers(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings and the hidden, class and symbol weights (biases in the last column)."""
        layers, start = [], 0
        for rows, columns in _layer_shapes(self.shape, self.class_bounds):
            layers.append(flat[start : start + rows * columns].reshape(rows, columns))
            start += rows * columns
        return layers

    def _activate(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated embeddings and hidden activations. The last hidden unit is a bias fixed at 1."""
        embeddings, hidden_weights, *_ = self._layers(self.state[0])
        inputs = embeddings.take(contexts, axis=0).reshape(
            len(contexts), hidden_weights.shape[1] - 1
        )
        hidden = inputs @ hidden_weights[:, :-1].T
        hidden += hidden_weights[:, -1].copy()
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        return inputs, hidden

    def _decisions(
        self, targets: np.ndarray
    ) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
        """Yield the layer index, output units, example rows and target indices of each softmax.

        `targets` must be sorted. Target indices are flat indices into a matrix of shape (units, examples).
        """
        starts = np.searchsorted(targets, self.class_bounds)
        rows = np.arange(len(targets))
        class_counts = np.diff(starts)
        classes = np.repeat(np.arange(len(class_counts)), class_counts)
        yield 2, slice(None), slice(None), classes * len(targets) + rows
        target_indices = (
            (targets - self.class_bounds[classes]) * class_counts[classes]
            + rows
            - starts[classes]
        )
        spans = zip(
            pairwise(self.class_bounds.tolist()), pairwise(starts.tolist()), strict=True
        )
        for (low, high), (start, end) in spans:
            if start < end and high - low > 1:
                yield 3, slice(low, high), slice(start, end), target_indices[start:end]


def _layer_shapes(
    shape: NetworkShape, class_bounds: np.ndarray
) -> list[tuple[int, int]]:
    vocab_size = int(class_bounds[-1])
    input_size = 2 * shape.window * shape.embedding
    output_shapes = [(len(class_bounds) - 1, shape.hidden), (vocab_size, shape.hidden)]
    return [
        (vocab_size + 1, shape.embedding),
        (shape.hidden, input_size + 1),
        *output_shapes,
    ]


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` at possibly repeated row indices. Viewing float pairs as complex numbers halves the updates."""
    if matrix.shape[1] % 2 == 0:
        matrix = matrix.view(np.complex64)
        values = values.view(np.complex64)
    np.add.at(
        matrix.ravel(),
        _flat_indices(*matrix.shape).take(rows, axis=0).ravel(),
        values.ravel(),
    )


@cache
def _flat_indices(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _unnormalized_softmax(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Exponentiate the clipped logits, returning one row per output unit and one column per example."""
    logits = np.dot(weights, hidden.T)
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
