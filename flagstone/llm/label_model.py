"""Estimate the accuracy of noisy labelling rules from their agreement alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, get, lit

JUNK, ABSTAIN, GOOD = -1, 0, 1

# Pseudo-counts (junk, abstain, good) for every rule on junk and on good rows. They assume rules are better than
# chance, which prevents label switching, and they smooth the estimates on small datasets.
_PRIOR_VOTES = np.array([[4.0, 3.0, 3.0], [0.5, 3.0, 6.5]])
_MAX_STEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The class prior and `vote_rates[rule, is_good, vote + 1]`. Rules are assumed independent given the class."""

    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on distinct vote patterns and row counts, initialised by soft majority vote."""
        one_hot = patterns[:, :, None] == (JUNK, ABSTAIN, GOOD)
        posterior = 1 / (1 + np.exp(-patterns.sum(axis=1)))
        for _ in range(_MAX_STEPS):
            weights = np.stack([1 - posterior, posterior]) * counts
            vote_counts = np.einsum("cp,prv->rcv", weights, one_hot) + _PRIOR_VOTES
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_posterior = posterior
            posterior = 1 / (
                1 + np.exp(-model._prior - (one_hot * model._evidence).sum(axis=(1, 2)))
            )
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    @property
    def _prior(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def _evidence(self) -> np.ndarray:
        """The log-likelihood ratio (good versus junk) for each rule and vote.

        Ratios are clipped so that abstentions contribute zero and no vote favours the opposite class. Otherwise, on a
        corpus with no junk, the classes could drift to an unrelated split such as long versus short texts.
        """
        log_ratios = np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])
        return log_ratios.clip([-np.inf, 0, 0], [0, 0, np.inf])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.vote_rates * np.array([[1 - self.good_share], [self.good_share]])
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return correct / (correct + incorrect)

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        terms = (
            get(lit(weights), vote + 1)
            for vote, weights in zip(votes, self._evidence.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(self._prior))))
