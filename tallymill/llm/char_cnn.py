"""A small character-level CNN that classifies a candidate secret from its value and surrounding context.

The layers are embedding, convolution, ReLU and max pooling, followed by a linear layer that outputs a
logit. Logits are calibrated with Platt scaling on a held-out split. A third split is used to select
the highest decision threshold that meets the target recall.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.logistic import fit_logistic, sigmoid

BEFORE, AFTER = 32, 8

_STRETCH = (
    64  # Maximum value characters per window; longer values span multiple windows
)
_KERNEL, _EMBEDDING, _FILTERS = 6, 16, 96
_CODES = 129  # ASCII, plus one code for all non-ASCII characters
_BATCH, _STEPS, _LEARNING_RATE = 64, 500, 0.01


class Candidate(NamedTuple):
    before: str
    value: str
    after: str


class Network(NamedTuple):
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logit, pooled filter activations and per-filter argmax positions for each window."""
        embedded = self.embeddings[windows].reshape(len(windows), -1)
        patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        feature_maps = self.kernels @ np.ascontiguousarray(patches).swapaxes(1, 2)
        pooled = np.maximum(feature_maps.max(axis=2) + self.kernel_biases, 0)
        return pooled @ self.weights + self.bias, pooled, feature_maps.argmax(axis=2)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean logistic loss. Only each filter's argmax patch contributes."""
        logits, pooled, max_positions = self.forward(windows)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        conv_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        codes = windows[
            np.arange(len(windows))[:, None, None],
            max_positions[:, :, None] + np.arange(_KERNEL),
        ]
        n_taps = _FILTERS * _KERNEL
        flat_indices = codes.reshape(len(windows), n_taps) * n_taps + np.arange(n_taps)
        code_grads = np.bincount(
            flat_indices.ravel(),
            np.repeat(conv_grads, _KERNEL),
            len(self.embeddings) * n_taps,
        )
        code_grads = code_grads.reshape(-1, n_taps).astype(self.kernels.dtype)
        return Network(
            code_grads @ self.kernels.reshape(n_taps, _EMBEDDING),
            (code_grads.T @ self.embeddings).reshape(self.kernels.shape),
            conv_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        )

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the maximum logit across each candidate's windows."""
        windows, candidate_ids = encode(candidates)
        max_logits = np.full(len(candidates), -np.inf)
        for i in range(0, len(windows), _BATCH):
            np.maximum.at(
                max_logits,
                candidate_ids[i : i + _BATCH],
                self.forward(windows[i : i + _BATCH])[0],
            )
        return max_logits


@dataclass(frozen=True)
class Classifier:
    network: Network
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(candidates) + self.intercept)


def train_classifier(
    candidates: Sequence[Candidate], labels: np.ndarray, recall: float, seed: int = 0
) -> Classifier:
    """Train on 60% of the findings, calibrate on 20% and tune the decision threshold on the remaining 20%."""
    rng = np.random.default_rng(seed)
    train, calibration, tuning = np.split(
        rng.permutation(len(labels)), [len(labels) * 3 // 5, len(labels) * 4 // 5]
    )
    if any(len(np.unique(labels[split])) < 2 for split in (train, calibration, tuning)):
        raise ValueError(
            "too few labelled findings: each fifth needs both secrets and harmless values"
        )
    windows, candidate_ids = encode([candidates[i] for i in train])
    network = _fit(windows, labels[train][candidate_ids].astype(np.float32), rng)

    # Platt's smoothed targets prevent probabilities of 0 or 1 when the classes are perfectly separable.
    n_pos = labels[calibration].sum()
    targets = np.where(
        labels[calibration],
        (n_pos + 1) / (n_pos + 2),
        1 / (len(calibration) - n_pos + 2),
    )
    logits = network.logits([candidates[i] for i in calibration])
    slope, intercept = fit_logistic(
        np.column_stack([logits, np.ones(len(logits))]), targets, ridge=1e-3
    )

    pos_logits = network.logits([candidates[i] for i in tuning if labels[i]])
    return Classifier(
        network,
        slope,
        intercept,
        recall_threshold(sigmoid(slope * pos_logits + intercept), recall),
    )


def recall_threshold(positive_scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that meets ``recall`` with a margin of one standard error."""
    allowed_misses = len(positive_scores) * (1 - recall)
    return min(
        float(
            np.sort(positive_scores)[
                max(int(allowed_misses - math.sqrt(allowed_misses * recall)), 0)
            ]
        ),
        0.5,
    )


def encode(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return encoded windows and their candidate indices. Prefix, value and suffix use separate code ranges."""
    windows, candidate_ids = [], []
    for candidate_id, (before, value, after) in enumerate(candidates):
        last_start = max(len(value) - _STRETCH, 0)
        for start in (*range(0, last_start, _STRETCH - _KERNEL), last_start):
            chunk = value[start : start + _STRETCH]
            text = before[-BEFORE:].rjust(BEFORE, "\0") + (chunk + after[:AFTER]).ljust(
                _STRETCH + AFTER, "\0"
            )
            segments = np.repeat(
                [0, 1, 2], [BEFORE, len(chunk), _STRETCH + AFTER - len(chunk)]
            )
            windows.append(
                np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), _CODES - 1)
                + _CODES * segments
            )
            candidate_ids.append(candidate_id)
    return np.array(windows, np.intp), np.array(candidate_ids, np.intp)


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights. In values, each class (digit, uppercase, lowercase) shares an initial embedding."""
    shapes = [
        (3 * _CODES, _EMBEDDING),
        (_FILTERS, _KERNEL * _EMBEDDING),
        _FILTERS,
        _FILTERS,
        1,
    ]
    network = Network(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    for char_class in (
        string.digits,
        string.ascii_uppercase,
        string.ascii_lowercase,
        *string.punctuation,
    ):
        network.embeddings[[_CODES + ord(character) for character in char_class]] = (
            rng.normal(0, 0.7, _EMBEDDING)
        )
    return network


def _fit(windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> Network:
    """Train with Adam on random mini-batches, decaying the learning rate linearly towards zero."""
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    n_steps = max(_STEPS, 2 * len(labels) // _BATCH)
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(labels), size=_BATCH)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
