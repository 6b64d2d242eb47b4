"""Linear-chain conditional random field (Lafferty et al., 2001) over hashed features, batched across sequences."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastemill.functions.arrays import list_lengths, flatten_lists
from tastemill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_local_indices,
)

TRAINING_STEPS = 120
CHAINS_PER_STEP = 64
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class Crf:
    """CRF parameters: emission ``weights[label, feature]`` and ``transitions[label, next_label]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: pa.ListArray) -> np.ndarray:
        """Return emission scores with one row per feature list and one column per label. Lists must be non-empty."""
        feature_ids = flatten_lists(features)
        starts = lengths_to_offsets(list_lengths(features))[:-1]
        return np.stack(
            [
                np.add.reduceat(weights.take(feature_ids), starts)
                for weights in self.weights
            ],
            axis=1,
        )

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal label probabilities of each word in concatenated sequences of the given lengths."""
        return _Lattice(scores, lengths, self.transitions).marginals()


def fit_crf(
    features: pa.ListArray,
    word_ids: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad.

    Args:
        features: The feature ids of each distinct word.
        word_ids: Equal-length sequences, one per row, as indices into ``features``.
        labels: The label of each word in ``word_ids``.
    """
    active_features, dense_ids = np.unique(flatten_lists(features), return_inverse=True)
    features = to_list_array(lengths_to_offsets(list_lengths(features)), dense_ids)
    crf = Crf(
        np.zeros((n_labels, len(active_features)), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    param_groups = [
        (crf.weights, LEARNING_RATE),
        (crf.transitions, TRANSITION_LEARNING_RATE),
    ]
    accumulators = [np.full_like(param, 1e-2) for param, _ in param_groups]
    for batch_indices in np.random.default_rng(0).integers(
        len(word_ids), size=(TRAINING_STEPS, CHAINS_PER_STEP)
    ):
        gradients = log_likelihood_gradients(
            crf, features.take(word_ids[batch_indices].ravel()), labels[batch_indices]
        )
        for (param, learning_rate), gradient, accumulator in zip(
            param_groups, gradients, accumulators, strict=True
        ):
            gradient -= WEIGHT_DECAY * param
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    weights = np.zeros((n_labels, n_features), np.float32)
    weights[:, active_features] = crf.weights
    return Crf(weights, crf.transitions)


def log_likelihood_gradients(
    crf: Crf, features: pa.ListArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected feature and transition counts. Each row of ``labels`` is one sequence."""
    lattice = _Lattice(
        crf.scores(features), np.full(len(labels), labels.shape[1]), crf.transitions
    )
    residuals = np.eye(len(crf.weights))[labels.ravel()] - lattice.marginals()
    feature_ids = flatten_lists(features)
    features_per_word = list_lengths(features)
    weight_grads = [
        np.bincount(
            feature_ids, np.repeat(column, features_per_word), crf.weights.shape[1]
        )
        for column in residuals.T
    ]
    transition_grads = -lattice.expected_transitions()
    np.add.at(transition_grads, (labels[:, :-1], labels[:, 1:]), 1)
    return np.array(weight_grads, np.float32), transition_grads


class _Lattice:
    """Incoming forward and backward messages for each word in a batch of concatenated sequences."""

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        self._is_first = lengths_to_local_indices(lengths) == 0
        self._moves = np.exp(transitions - transitions.max())
        self._emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        self._forward = _compute_messages(self._emissions, self._moves, self._is_first)
        self._backward = _compute_messages(
            self._emissions[::-1], self._moves.T, np.roll(self._is_first, -1)[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        joint = self._forward * self._emissions * self._backward
        return joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        next_indices = np.flatnonzero(~self._is_first)
        alpha = (self._forward * self._emissions)[next_indices - 1]
        beta = (self._backward * self._emissions)[next_indices]
        return self._moves * (
            (alpha / (alpha @ self._moves * beta).sum(axis=1, keepdims=True)).T @ beta
        )


def _compute_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the forward message at each word: its label weights given the preceding words in its sequence.

    Words are split into equal-sized chunks processed in lockstep, so one long sequence is as fast as many short ones.
    Each chunk's final message initialises the next chunk, and the pass repeats until these messages converge. Every
    pass finalises at least one more chunk; two usually suffice because the initial message's influence decays quickly.
    """
    n_words, n_labels = emissions.shape
    chunk_size = math.isqrt(n_words) + 1

    def to_chunks(values: np.ndarray) -> np.ndarray:
        padded = np.pad(
            values, ((0, chunk_size * chunk_size - n_words), (0, 0)), constant_values=1
        )
        return np.ascontiguousarray(
            padded.reshape(chunk_size, chunk_size, -1).swapaxes(0, 1)
        )

    emissions = to_chunks(emissions)
    reset_mask = to_chunks(is_first[:, None])
    sum_matrix = np.ones_like(transitions)
    incoming = np.empty_like(emissions)
    initial_messages = np.ones_like(emissions[0])
    for _ in range(chunk_size):
        message = initial_messages
        for step in range(chunk_size):
            incoming[step] = np.where(reset_mask[step], 1, message)
            message = (incoming[step] * emissions[step]) @ transitions
            message /= message @ sum_matrix
        if np.allclose(
            initial_messages[1:],
            message[:-1],
            rtol=16 * np.finfo(message.dtype).eps,
            atol=0,
        ):
            break
        initial_messages[1:] = message[:-1]
    return incoming.swapaxes(0, 1).reshape(-1, n_labels)[:n_words]
