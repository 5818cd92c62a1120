"""A label model that estimates each rule's reliability from rule agreement, without labels (Dawid and Skene, 1979).

Each document has a latent class, good or bad. Given the class, each rule votes good, votes bad or abstains with its own
probabilities. Documents with the same votes are interchangeable, so Spark counts vote patterns over the whole corpus
and expectation-maximisation iterates over those counts: at most 3 ** `MAX_RULES` rows, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, GOOD, ABSTAIN = 0, 1, 2
MAX_RULES = 12

# Prior vote probabilities: one row per class, one column per vote. The prior's weight is a fixed pseudocount, which
# stabilises small corpora, plus a fraction of each class size, so that no single rule can veto the others.
_VOTE_PRIOR = np.array([[0.45, 0.25, 0.30], [0.05, 0.75, 0.20]])
_BELIEF_DOCUMENTS, _BELIEF_SHARE = 10, 0.1


@dataclass(frozen=True)
class LabelModel:
    """`shares[c]` is the prior of class `c`; `habits[r, c, v]` is the probability that rule `r` votes `v` given `c`."""

    shares: np.ndarray
    habits: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint_probs = self.shares[:, None] * self.habits[:, :, :ABSTAIN]
        return (
            joint_probs[:, BAD, BAD] + joint_probs[:, GOOD, GOOD]
        ) / joint_probs.sum(axis=(1, 2))

    @property
    def log_odds(self) -> tuple[float, np.ndarray]:
        """The prior log-odds of the good class, and the log-likelihood ratio for each rule and vote."""
        return float(np.log(self.shares[GOOD] / self.shares[BAD])), np.log(
            self.habits[:, GOOD] / self.habits[:, BAD]
        )

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability of the good class, given an array with one vote per rule."""
        prior, weights = self.log_odds
        evidence = (
            F.get(F.lit(weight.tolist()), votes[rule])
            for rule, weight in enumerate(weights)
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))


def _maximisation_step(
    one_hot_votes: np.ndarray, counts: np.ndarray, p_good: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from each vote pattern's count and probability of being good."""
    expected_counts = np.stack([counts * (1 - p_good), counts * p_good])
    class_sizes = expected_counts.sum(axis=1)
    vote_counts = (
        np.einsum("cp,prv->rcv", expected_counts, one_hot_votes)
        + (_BELIEF_DOCUMENTS + _BELIEF_SHARE * class_sizes)[:, None] * _VOTE_PRIOR
    )
    return LabelModel(
        (class_sizes + 1) / (class_sizes.sum() + 2),
        vote_counts / vote_counts.sum(axis=2, keepdims=True),
    )


def fit_label_model(
    votes_df: DataFrame,
    num_rules: int,
    max_iterations: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the model on the `votes` column of all rows. Empty input returns the prior."""
    if not 0 < num_rules <= MAX_RULES:
        raise ValueError(f"Between 1 and {MAX_RULES} rules are needed, not {num_rules}")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern["votes"] for pattern in patterns], dtype=int).reshape(
        -1, num_rules
    )
    counts = np.array([pattern["count"] for pattern in patterns], dtype=float)
    one_hot_votes = np.eye(3)[votes]

    # Initialise by halving P(good) for each BAD vote, which prevents label switching between the two classes.
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(max_iterations):
        prior, weights = _maximisation_step(one_hot_votes, counts, p_good).log_odds
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot_votes, weights))
        )
        if np.allclose(p_good, prev_p_good, rtol=0, atol=tolerance):
            break
    return _maximisation_step(one_hot_votes, counts, p_good)
