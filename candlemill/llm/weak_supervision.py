"""Weak supervision from noisy labeling functions that may abstain.

Both the label model and the classifier are fitted on deduplicated (votes, features) rows weighted by their counts, so
the input size depends on the number of labeling functions and features rather than on the corpus size.
"""

from typing import NamedTuple

import numpy as np

# Priors for the label model. PRIOR_VOTES is the pseudo-count of the reliability prior.
PRIOR_POSITIVE_RATE = 0.35
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20.0

_RELIABILITY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-7


class Cases(NamedTuple):
    """Deduplicated training cases: votes, additional features, a known-positive flag and occurrence counts."""

    votes: np.ndarray
    features: np.ndarray
    certain: np.ndarray
    counts: np.ndarray


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def compute_vote_posteriors(cases: Cases, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each case is positive, assuming independent labeling errors."""
    return np.where(
        cases.certain,
        1,
        _sigmoid(_logit(PRIOR_POSITIVE_RATE) + cases.votes @ _logit(reliabilities)),
    )


def estimate_reliabilities(cases: Cases) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    A vote with no other vote or known label to compare against is uninformative and is excluded. Estimates are
    clipped so that no labeling function is worse than random.
    """
    votes = cases.votes
    counts = cases.counts * (np.count_nonzero(votes, axis=1) + cases.certain > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        posteriors = compute_vote_posteriors(cases, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            return reliabilities


def fit_classifier(cases: Cases, reliabilities: np.ndarray) -> np.ndarray:
    """Fit a linear log-odds model and return its bias, vote weights and feature weights, in that order.

    Vote weights are the logits of the reliabilities. Feature weights come from a logistic regression that uses the
    posteriors as soft labels and excludes the votes, so they generalise to cases where the labeling functions abstain.
    """
    inputs = np.column_stack([np.ones(len(cases.counts)), cases.features])
    feature_weights = _fit_logistic_regression(
        inputs, compute_vote_posteriors(cases, reliabilities), cases.counts
    )[1:]
    feature_means = cases.counts @ cases.features / max(cases.counts.sum(), 1)
    bias = _logit(PRIOR_POSITIVE_RATE) - feature_means @ feature_weights
    return np.concatenate([[bias], _logit(reliabilities), feature_weights])


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the weights by Newton's method with step halving, under a standard normal prior."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            counts @ (np.logaddexp(0, margins) - targets * margins)
            + weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (probs - targets)) + weights
        step = np.linalg.solve(
            (inputs.T * counts * probs * (1 - probs)) @ inputs + np.eye(len(weights)),
            gradient,
        )
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step
