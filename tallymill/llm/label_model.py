"""Estimate labeler accuracies from their agreement using expectation-maximisation (EM).

Implements the Dawid and Skene (1979) model with one accuracy per labeler. It only needs the count of
each vote pattern, so the input size is independent of the corpus size.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.logistic import logit, sigmoid

PRIOR_ACCURACY, PRIOR_SHARE = 0.85, 0.4

# The prior's pseudo-count is a constant plus a fraction of the observed count. At any data size, this
# identifies the positive class and prevents a single labeler from reinforcing its own accuracy.
_PRIOR_ROWS, _PRIOR_WEIGHT = 4, 0.1


class LabelModel(NamedTuple):
    """The positive class prior and each labeler's accuracy when it does not abstain."""

    share: float
    accuracies: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        return sigmoid(logit(self.share) + votes @ logit(self.accuracies))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts. Votes are 1, -1 or 0 (abstain)."""

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        pseudo_count = _PRIOR_ROWS + _PRIOR_WEIGHT * trials
        return (successes + prior * pseudo_count) / (trials + pseudo_count)

    model = LabelModel(PRIOR_SHARE, np.full(votes.shape[1], PRIOR_ACCURACY))
    counts = counts * votes.any(axis=1)
    for _ in range(500):
        n_positive = counts * model.posteriors(votes)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        previous = model
        model = LabelModel(
            estimate_rate(n_positive.sum(), counts.sum(), PRIOR_SHARE),
            estimate_rate(n_correct, counts @ (votes != 0), PRIOR_ACCURACY),
        )
        if (
            max(
                abs(model.share - previous.share),
                *abs(model.accuracies - previous.accuracies)
            )
            < 1e-9
        ):
            break
    return model
