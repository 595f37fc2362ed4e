"""A small neural network that predicts a masked word from its surrounding context window.

The context embeddings are concatenated and passed through one ReLU layer, as in Bengio et al., "A neural
probabilistic language model" (2003). The output is a hierarchical softmax with one leaf per word (Morin and
Bengio, "Hierarchical probabilistic neural network language model", 2005), so the cost grows only with the cube
root of the vocabulary size. All weights are stored in one flat vector so that Spark can average them.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LEVELS = 3
# Number of context words on each side of the target.
CONTEXT_RADIUS = 2
_BATCH_SIZE = 1024
_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)


class Network:
    """Network architecture and priors, given each leaf's frequency (``counts``) and input id (``symbols``).

    A text is an array of 1-based leaf ids, padded with 0. Each branch's prior is its share of the counts.
    """

    def __init__(
        self, counts: np.ndarray, symbols: np.ndarray, embedding: int, hidden: int
    ) -> None:
        self.symbol_of = np.append(0, symbols).astype(np.int32)
        self.branches = max(math.ceil(len(counts) ** (1 / LEVELS) + 1e-9), 2)
        leaf_counts = np.pad(counts, (0, self.branches**LEVELS - len(counts))) + 1e-9
        level_counts = (
            leaf_counts.reshape(self.branches**level, self.branches, -1).sum(axis=2)
            for level in range(LEVELS)
        )
        self.log_priors = [
            np.log(rows / rows.sum(axis=1, keepdims=True)).astype(np.float32)
            for rows in level_counts
        ]
        input_shapes = (int(self.symbol_of.max()) + 1, embedding), (
            len(_CONTEXT_OFFSETS) * embedding,
            hidden,
        )
        self._shapes = (*input_shapes, (hidden,), (hidden, LEVELS * self.branches))
        self._ends = list(accumulate(map(math.prod, self._shapes)))

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, hidden weights, hidden bias and output weights."""
        parts = np.split(weights, self._ends[:-1])
        return [
            part.reshape(shape) for part, shape in zip(parts, self._shapes, strict=True)
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights with a zero output layer, so initial predictions equal the leaf frequencies."""
        weights = np.zeros(self._ends[-1], np.float32)
        embeddings, hidden_weights, _, _ = self.layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, math.sqrt(2 / len(hidden_weights)), hidden_weights.shape
        )
        return weights

    def log_probabilities(self, weights: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word's leaf in the padded ``text``, given its context."""
        positions = np.flatnonzero(text)
        log_probs = np.zeros(len(positions))
        for start in range(0, len(positions), _BATCH_SIZE):
            *_, logits, target_indices = self._forward(
                weights, text, positions[start : start + _BATCH_SIZE]
            )
            target_logits = logits.take(target_indices)
            log_probs[start : start + _BATCH_SIZE] = (
                target_logits - np.log(np.exp(logits, out=logits).sum(axis=1))
            ).sum(axis=0)
        return log_probs

    def gradient(
        self, weights: np.ndarray, text: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss for the words at ``positions``."""
        contexts, inputs, hidden, logits, target_indices = self._forward(
            weights, text, positions
        )
        embeddings, hidden_weights, _, output_weights = self.layers(weights)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        grad_logits.reshape(-1)[target_indices] -= 1
        grad_logits = grad_logits.reshape(-1, len(positions))
        grad_hidden = (grad_logits.T @ output_weights.T) * (hidden > 0)
        embedding_indices = contexts.astype(np.int64)[:, :, None] * embeddings.shape[
            1
        ] + np.arange(embeddings.shape[1])
        layer_grads = (
            np.bincount(
                embedding_indices.ravel(),
                (grad_hidden @ hidden_weights.T).ravel(),
                embeddings.size,
            ),
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits.T,
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=weights.dtype
        ) / len(positions)

    def trained(
        self, weights: np.ndarray, text: np.ndarray, rate: float, seed: int
    ) -> np.ndarray:
        """Return the weights after one epoch of Adam over the words of ``text``, shuffled using ``seed``."""
        positions = np.random.default_rng(seed).permutation(np.flatnonzero(text))
        weights, first_moment, second_moment = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        for step, start in enumerate(range(0, len(positions), _BATCH_SIZE), 1):
            # The epsilon keeps the moment estimates of unused weights out of the slow subnormal range.
            grad = (
                self.gradient(weights, text, positions[start : start + _BATCH_SIZE])
                + 1e-15
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= (
                rate
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
                * first_moment
                / (np.sqrt(second_moment) + 1e-7)
            )
        return weights

    def _forward(
        self, weights: np.ndarray, text: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the context ids, inputs, hidden activations, logits and flat indices of the target logits.

        The logits are shifted to a maximum of 0 and indexed by level, branch and word.
        """
        embeddings, hidden_weights, hidden_bias, output_weights = self.layers(weights)
        contexts = self.symbol_of.take(text[positions[:, None] + _CONTEXT_OFFSETS])
        inputs = embeddings.take(contexts, axis=0).reshape(len(positions), -1)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        logits = (output_weights.T @ hidden.T).reshape(LEVELS, self.branches, -1)
        nodes = text[positions].astype(np.int64) - 1
        target_indices = np.empty((LEVELS, len(positions)), np.int64)
        for level in reversed(range(LEVELS)):
            nodes, branch = np.divmod(nodes, self.branches)
            logits[level] += self.log_priors[level].take(nodes, axis=0).T
            target_indices[level] = (level * self.branches + branch) * len(
                positions
            ) + np.arange(len(positions))
        logits -= logits.max(axis=1, keepdims=True)
        return contexts, inputs, hidden, logits, target_indices
