"""A small feed-forward network that predicts a masked token from the symbols in its context window.

The context embeddings are concatenated and passed through one hidden layer into a two-level hierarchical softmax.
The first level predicts a class. Classes in the upper half are shared and have a second softmax over their members.
Targets are encoded as ``class + classes * member``. Arrays hold one column per token to keep operations contiguous.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

# Sentinel target for positions that are not tokens.
NO_TARGET = -1


def _log_softmax_at_targets(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of the target row in each column. Overwrites ``logits``."""
    return logits[targets, np.arange(len(targets))] - np.log(
        np.exp(logits, out=logits).sum(axis=0)
    )


def _cross_entropy_gradient(
    logits: np.ndarray, targets: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Compute ``softmax(logits) - one_hot(targets)`` in place, zeroing the columns where ``mask`` is false."""
    np.exp(logits, out=logits)
    logits *= mask / logits.sum(axis=0)
    logits[targets, np.arange(len(targets))] -= mask
    return logits


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed as one flat vector so that Spark can average them.

    Methods expect ``symbols`` to extend ``radius`` positions beyond the targets on each side.
    """

    radius: int = 2
    symbols: int = 2048
    classes: int = 64
    embedding: int = 16
    hidden: int = 32
    members: int = 32

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.embedding, self.symbols),
            (self.hidden, 2 * self.radius * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
            # One layer for each shared class, with its biases in the last column.
            (self.classes - self.classes // 2, self.members, self.hidden + 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        bounds = pairwise(accumulate(map(math.prod, self._shapes), initial=0))
        return [
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, self._shapes)
        ]

    def initial_weights(
        self, class_priors: np.ndarray, target_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return random weights with output biases set to the log priors of classes and, if given, their members."""
        size = sum(map(math.prod, self._shapes))
        weights = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
        *_, b_class, w_member = self._layers(weights)
        b_class[:, 0] = np.log(class_priors)
        if target_counts is not None:
            member_counts = target_counts.reshape(self.members, self.classes)[
                :, self.classes // 2 :
            ]
            w_member[:, :, -1] = np.log(member_counts / member_counts.sum(axis=0)).T
        return weights

    def _neighbours(self, num_targets: int) -> list[slice]:
        return [
            slice(shift, shift + num_targets)
            for shift in range(2 * self.radius + 1)
            if shift != self.radius
        ]

    def _forward(
        self, weights: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embeddings, w_hidden, b_hidden, w_class, b_class, _ = self._layers(weights)
        embedded = embeddings.take(symbols, axis=1)
        context = np.concatenate(
            [
                embedded[:, span]
                for span in self._neighbours(len(symbols) - 2 * self.radius)
            ]
        )
        hidden = w_hidden @ context
        hidden += b_hidden
        np.maximum(hidden, 0, out=hidden)
        logits = w_class @ hidden
        logits += b_class
        logits -= logits.max(axis=0)
        return context, hidden, logits

    def _by_shared_class(self, targets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
        """Return the indices of targets in shared classes, sorted by class, and each class's slice of those indices."""
        classes = np.where(
            targets == NO_TARGET, NO_TARGET, targets % self.classes
        ).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(
            classes[order], np.arange(self.classes // 2, self.classes + 1)
        )
        return order[bounds[0] :], [
            slice(*pair) for pair in pairwise((bounds - bounds[0]).tolist())
        ]

    def _forward_members(
        self,
        w_member: np.ndarray,
        hidden: np.ndarray,
        shared_idx: np.ndarray,
        class_slices: list[slice],
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.ones((self.hidden + 1, len(shared_idx)), hidden.dtype)
        hidden.take(shared_idx, axis=1, out=inputs[:-1], mode="clip")
        logits = np.empty((self.members, len(shared_idx)), hidden.dtype)
        for layer, class_slice in zip(w_member, class_slices):
            np.matmul(layer, inputs[:, class_slice], out=logits[:, class_slice])
        logits -= logits.max(axis=0)
        return inputs, logits

    def log_probabilities(
        self, weights: np.ndarray, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        _, hidden, logits = self._forward(weights, symbols)
        log_probs = _log_softmax_at_targets(logits, targets % self.classes)
        shared_idx, class_slices = self._by_shared_class(targets)
        _, logits = self._forward_members(
            self._layers(weights)[-1], hidden, shared_idx, class_slices
        )
        log_probs[shared_idx] += _log_softmax_at_targets(
            logits, targets[shared_idx] // self.classes
        )
        return log_probs

    def gradient(
        self, weights: np.ndarray, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the targets' total negative log-likelihood with respect to the weights."""
        _, w_hidden, _, w_class, _, w_member = self._layers(weights)
        context, hidden, logits = self._forward(weights, symbols)
        d_logits = _cross_entropy_gradient(
            logits, targets % self.classes, targets != NO_TARGET
        )

        shared_idx, class_slices = self._by_shared_class(targets)
        inputs, logits = self._forward_members(
            w_member, hidden, shared_idx, class_slices
        )
        d_member_logits = _cross_entropy_gradient(
            logits, targets[shared_idx] // self.classes
        )
        # The extra column is zero padding for targets that are not in a shared class.
        d_inputs = np.zeros((self.hidden, len(shared_idx) + 1), weights.dtype)
        d_w_member = np.empty_like(w_member)
        for layer, d_layer, class_slice in zip(w_member, d_w_member, class_slices):
            np.matmul(
                d_member_logits[:, class_slice], inputs[:, class_slice].T, out=d_layer
            )
            np.matmul(
                layer[:, :-1].T,
                d_member_logits[:, class_slice],
                out=d_inputs[:, class_slice],
            )
        gather_idx = np.full(len(targets), len(shared_idx))
        gather_idx[shared_idx] = np.arange(len(shared_idx))

        d_hidden = w_class.T @ d_logits
        d_hidden += d_inputs.take(gather_idx, axis=1)
        d_hidden *= hidden > 0
        d_embedded = np.zeros((self.embedding, len(symbols)), weights.dtype)
        for span, d_span in zip(
            self._neighbours(len(targets)),
            np.split(w_hidden.T @ d_hidden, 2 * self.radius),
        ):
            d_embedded[:, span] += d_span
        d_embeddings = [np.bincount(symbols, row, self.symbols) for row in d_embedded]
        d_layers = [
            d_hidden @ context.T,
            d_hidden.sum(axis=1),
            d_logits @ hidden.T,
            d_logits.sum(axis=1),
        ]
        return np.concatenate(
            [*d_embeddings, *d_layers, d_w_member], axis=None, dtype=weights.dtype
        )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates a copy of the given weights."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights.copy()
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon terms keep the moment estimates of unused weights from decaying into slow subnormal floats.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-6 - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self.weights -= (
            self._rate * bias_correction * self._mean / np.sqrt(self._square)
        )
