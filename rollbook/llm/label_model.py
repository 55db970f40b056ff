"""Estimate the reliability of overlapping labeling functions from their agreement alone.

See Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM
algorithm", 1979. Abstention is modeled as a third vote value because it is also informative.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

JUNK, ABSTAIN, GOOD = -1, 0, 1

# Prior probabilities of voting junk, abstain or good (columns) for junk and good documents (rows).
_PRIOR_VOTE_PROBS = np.array([[0.5, 0.4, 0.1], [0.01, 0.49, 0.5]])

# Pseudo-count per class for the prior, which keeps estimates from small samples close to it.
_PRIOR_DOCUMENT_COUNT = 10

# Within the junk class, the maximum ratio of documents with no junk vote to documents with one.
_UNFLAGGED_JUNK_RATE = 0.05


class LabelModel(NamedTuple):
    """The good-class prior and vote probabilities ``answers[labeler, class, vote + 1]``, junk first."""

    good_share: float
    answers: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeling function, excluding abstentions."""
        joint = self.answers * np.array([1 - self.good_share, self.good_share])[:, None]
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, ::2].sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        log_likelihood_ratios = np.log(self.answers[:, 1] / self.answers[:, 0])
        vote_log_ratios = log_likelihood_ratios[
            np.arange(len(log_likelihood_ratios)), votes + 1
        ]
        return sigmoid(self.prior_log_odds + vote_log_ratios.sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Run expectation-maximization on distinct vote patterns and their document counts.

    EM finds two classes in any corpus and would split a clean one by style or length. To prevent
    this, each iteration caps the junk-class weight of documents that received no junk vote.
    """
    model = LabelModel(0.5, np.tile(_PRIOR_VOTE_PROBS, (votes.shape[1], 1, 1)))
    one_hot_votes = np.eye(3)[votes + 1]
    is_flagged = (votes == JUNK).any(axis=1)
    for _ in range(max_iter):
        junk_weights = (1 - model.posterior(votes)) * counts
        unflagged_limit = _UNFLAGGED_JUNK_RATE * junk_weights[is_flagged].sum()
        unflagged_total = junk_weights[~is_flagged].sum()
        if unflagged_total > unflagged_limit:
            junk_weights[~is_flagged] *= unflagged_limit / unflagged_total
        class_weights = np.stack([junk_weights, counts - junk_weights], axis=1)
        vote_counts = (
            np.einsum("pc,plv->lcv", class_weights, one_hot_votes)
            + _PRIOR_DOCUMENT_COUNT * _PRIOR_VOTE_PROBS
        )
        class_totals = class_weights.sum(axis=0) + _PRIOR_DOCUMENT_COUNT
        previous_model = model
        model = LabelModel(
            class_totals[1] / class_totals.sum(), vote_counts / class_totals[:, None]
        )
        if np.abs(model.answers - previous_model.answers).max() < 1e-9:
            break
    return model
