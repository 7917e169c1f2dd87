"""A small neural network that predicts a token from its left and right context.

Each context token has a position-specific embedding. The embeddings are summed and passed through
tanh into a two-level hierarchical softmax (Goodman, ICASSP 2001), which predicts the token's class
and then the token within that class. The target token is never an input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from sensorloom.llm.words import concat_ranges, prefix_sums

_BATCH_TOKENS = 8192
# Maximum distance of a logit from its bias, which keeps exp() within float32 range.
_LOGIT_LIMIT = 40.0


class WindowNetwork:
    """A context-window language model with all weights stored in one flat vector.

    Token IDs are indices into ``counts``, whose values must be positive. Before training, the
    network approximates the unigram distribution.
    """

    def __init__(self, counts: np.ndarray, reach: int, width: int, seed: int):
        self._reach = reach
        self._width = width
        self._tokens = len(counts)
        # Balancing classes by total sqrt(frequency) minimises the combined cost of both levels.
        cumulative_mass = prefix_sums(np.sqrt(counts))
        num_classes = int(np.ceil(np.sqrt(self._tokens / 2)))
        buckets = (cumulative_mass[:-1] / cumulative_mass[-1] * num_classes).astype(
            np.int16
        )
        _, class_starts, token_classes = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        self._class_of = token_classes.astype(np.int16)
        self._class_bounds = np.append(class_starts, self._tokens)
        self._biases = np.log(
            np.append(counts, np.add.reduceat(counts, class_starts)) / counts.sum()
        )
        self._biases = self._biases.astype(np.float32)[:, None]

        # Row layout: output weights for each token and class, then input embeddings for each
        # (context position, token) pair, including a padding token for text boundaries.
        self._outputs = len(self._biases)
        num_rows = self._outputs + 2 * reach * (self._tokens + 1)
        weights = np.random.default_rng(seed).normal(0, 0.05, num_rows * width)
        self.state = np.append(weights, np.ones(num_rows)).astype(np.float32)

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's conditional log-probability. ``lengths`` gives the tokens per text."""
        weights, _ = self._views()
        log_probs = np.empty(len(tokens))
        for batch, inputs in self._batches(tokens, lengths):
            hidden = _compute_hidden_layer(weights, inputs)
            batch_log_probs = np.zeros(len(batch))
            for rows, batch_slice, targets in self._softmaxes(tokens[batch]):
                exp_logits = self._odds(weights, rows, hidden[batch_slice])
                batch_log_probs[batch_slice] += np.log(
                    exp_logits[targets, np.arange(len(targets))]
                )
                batch_log_probs[batch_slice] -= np.log(exp_logits.sum(axis=0))
            log_probs[batch] = batch_log_probs
        return log_probs

    def learn(self, tokens: np.ndarray, lengths: np.ndarray, rate: float) -> None:
        """Run one training pass over the tokens using row-wise AdaGrad."""
        weights, squared_grad_sums = self._views()
        for batch, inputs in self._batches(tokens, lengths):
            hidden = _compute_hidden_layer(weights, inputs)
            hidden_grad = np.zeros_like(hidden)
            grad = np.zeros_like(weights)
            for rows, batch_slice, targets in self._softmaxes(tokens[batch]):
                logit_grad = self._odds(weights, rows, hidden[batch_slice])
                logit_grad *= 1 / logit_grad.sum(axis=0)
                logit_grad[targets, np.arange(len(targets))] -= 1
                grad[rows] = logit_grad @ hidden[batch_slice]
                hidden_grad[batch_slice] += logit_grad.T @ weights[rows]
            hidden_grad *= 1 - hidden * hidden
            for rows in inputs:
                flat_indices = rows[:, None] * self._width + np.arange(self._width)
                np.add.at(grad.ravel(), flat_indices.ravel(), hidden_grad.ravel())
            squared_grad_sums += np.einsum("ij,ij->i", grad, grad) / self._width
            grad *= (rate / np.sqrt(squared_grad_sums))[:, None]
            weights -= grad
            output_weights = weights[: self._outputs]
            limit = _LOGIT_LIMIT / self._width
            np.clip(output_weights, -limit, limit, out=output_weights)

    def _views(self) -> tuple[np.ndarray, np.ndarray]:
        num_rows = len(self.state) // (self._width + 1)
        return (
            self.state[:-num_rows].reshape(num_rows, self._width),
            self.state[-num_rows:],
        )

    def _batches(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield strided batches of token positions, sorted by class, with context embedding rows."""
        text_starts = prefix_sums(lengths + self._reach) + self._reach
        positions = concat_ranges(text_starts[:-1], lengths)
        padded_tokens = np.full(text_starts[-1], self._tokens)
        padded_tokens[positions] = tokens
        context_offsets = np.r_[-self._reach : 0, 1 : self._reach + 1][:, None]
        embedding_offsets = self._outputs + np.arange(2 * self._reach)[:, None] * (
            self._tokens + 1
        )
        num_batches = -(-len(tokens) // _BATCH_TOKENS)
        for start in range(num_batches):
            batch = start + num_batches * np.argsort(
                self._class_of[tokens[start::num_batches]], kind="stable"
            )
            yield batch, embedding_offsets + padded_tokens[
                positions[batch] + context_offsets
            ]

    def _softmaxes(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the output rows, batch slice and target indices for each softmax."""
        classes = self._class_of[targets]
        yield slice(self._tokens, self._outputs), slice(None), classes
        batch_bounds = np.searchsorted(
            classes, np.arange(len(self._class_bounds))
        ).tolist()
        class_ranges = pairwise(self._class_bounds.tolist())
        for (class_start, class_end), (start, end) in zip(
            class_ranges, pairwise(batch_bounds), strict=True
        ):
            if class_end - class_start > 1 and end > start:
                yield slice(class_start, class_end), slice(start, end), targets[
                    start:end
                ] - class_start

    def _odds(self, weights: np.ndarray, rows: slice, hidden: np.ndarray) -> np.ndarray:
        logits = weights[rows] @ hidden.T
        logits += self._biases[rows]
        return np.exp(logits, out=logits)


def _compute_hidden_layer(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return np.tanh(weights.take(inputs, axis=0).sum(axis=0))
