"""A linear-chain conditional random field (Lafferty et al., 2001) over named binary features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from matledger.llm.arrays import lengths_to_offsets, segment_sums

_LEARNING_RATE = 0.7


class LinearChainCRF(NamedTuple):
    """CRF with emission ``weights[feature, label]`` and ``transitions[label, next_label]``.

    Sequences are passed concatenated: one list of feature names per item, plus sequence lengths.
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, items: Sequence[Sequence[str]], lengths: Sequence[int]
    ) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi. Ties go to the smaller label."""
        best_scores = self.scores(*self.encode(items))
        backpointers = np.zeros(best_scores.shape, np.int64)
        timesteps = list(_iter_timestep_indices(lengths))
        for idx in timesteps:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(timesteps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def encode(self, items: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature ids and item offsets, skipping unknown features."""
        ids = [
            [self.features[name] for name in item if name in self.features]
            for item in items
        ]
        return np.fromiter(chain.from_iterable(ids), np.int64), lengths_to_offsets(
            list(map(len, ids))
        )

    def scores(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [segment_sums(weights[feature_ids], offsets) for weights in self.weights.T]
        )


def fit_crf(
    items: Sequence[Sequence[str]],
    lengths: Sequence[int],
    labels: np.ndarray,
    n_labels: int = 2,
    l2_penalty: float = 0.3,
    n_epochs: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of ``labels`` with AdaGrad."""
    vocab = {
        name: idx for idx, name in enumerate(sorted(set(chain.from_iterable(items))))
    }
    parameters = np.zeros((len(vocab) + n_labels, n_labels))
    model = LinearChainCRF(vocab, parameters[: len(vocab)], parameters[len(vocab) :])
    feature_ids, offsets = model.encode(items)
    item_indices = np.repeat(np.arange(len(items)), np.diff(offsets))
    timesteps = list(_iter_timestep_indices(lengths))
    one_hot = np.eye(n_labels)[labels]
    observed_counts = sum(one_hot[idx - 1].T @ one_hot[idx] for idx in timesteps)

    squared_grad_sum = np.full(parameters.shape, 1e-8)
    for _ in range(n_epochs):
        marginals, expected_counts = _forward_backward(
            model.scores(feature_ids, offsets), model.transitions, timesteps
        )
        errors = (one_hot - marginals).T
        feature_grads = [
            np.bincount(feature_ids, error[item_indices], len(vocab))
            for error in errors
        ]
        gradient = np.vstack(
            [np.column_stack(feature_grads), observed_counts - expected_counts]
        )
        gradient -= l2_penalty * parameters
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-item label marginals and expected transition counts using forward-backward."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = normalize(emissions)
    backward = np.ones(emissions.shape)
    expected_counts = np.zeros(exp_transitions.shape)
    for idx in timesteps:
        forward[idx] = normalize(forward[idx - 1] @ exp_transitions * emissions[idx])
    for idx in reversed(timesteps):
        weighted_backward = emissions[idx] * backward[idx]
        prev_backward = weighted_backward @ exp_transitions.T
        normalizer = (forward[idx - 1] * prev_backward).sum(axis=1, keepdims=True)
        expected_counts += (
            (forward[idx - 1] / normalizer).T @ weighted_backward * exp_transitions
        )
        backward[idx - 1] = normalize(prev_backward)
    return normalize(forward * backward), expected_counts


def _iter_timestep_indices(lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the item indices of all sequences at each timestep, starting from the second."""
    offsets = lengths_to_offsets(lengths)
    idx, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := idx < ends).any():
        idx, ends = idx[is_active], ends[is_active]
        yield idx
        idx = idx + 1
