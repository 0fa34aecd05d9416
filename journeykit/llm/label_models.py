"""Generative label models that aggregate votes from noisy labelers into probabilities.

Both models are fitted by expectation-maximisation (EM) on the distinct vote patterns and their
counts. That table is a sufficient statistic, and its size is bounded in terms of the voter count.
"""

from dataclasses import dataclass, replace

import numpy as np

from journeykit.llm.logistic import log_odds, sigmoid

EM_STEPS = 100


@dataclass(frozen=True)
class IndependentVoters:
    """Label model with voters that are independent given the true label (Dawid and Skene, 1979).

    Votes are -1, 0 (abstain) or 1. ``chances[y, j, v + 1]`` is the probability that voter j votes v
    given true label y.
    """

    prevalence: float
    chances: np.ndarray

    def refit(
        self,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        prior_weight: float,
    ) -> "IndependentVoters":
        """Refit with EM, using this model as the initial estimate and as the prior.

        ``prior_weight`` is the prior's pseudo-count in rows. ``labels`` is 0 or 1 for labelled
        rows and NaN otherwise.
        """
        one_hot = votes[:, :, None] == np.array([-1, 0, 1])
        model = self
        for _ in range(EM_STEPS):
            posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
            class_counts = np.stack([1 - posteriors, posteriors]) * counts
            vote_counts = (
                np.einsum("yn,njv->yjv", class_counts, one_hot)
                + prior_weight * self.chances
            )
            positives = class_counts[1].sum() + prior_weight * self.prevalence
            vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)
            model = IndependentVoters(
                positives / (counts.sum() + prior_weight), vote_probs
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the true label is 1 for each row of votes."""
        vote_probs = self.chances[:, np.arange(votes.shape[1]), votes + 1]
        log_lik_false, log_lik_true = np.log(vote_probs).sum(axis=2)
        return sigmoid(log_odds(self.prevalence) + log_lik_true - log_lik_false)


@dataclass(frozen=True)
class CorrelatedVoters:
    """Label model with binary voters that each depend on the true label and one parent voter.

    The dependencies form the tree that captures the most correlation between voters given the true
    label (Chow and Liu, 1968), so redundant voters are not double-counted.
    ``firing[y, j, v]`` is the probability that voter j fires given true label y and parent vote v.
    Root voters have a parent of -1. Voters marked ``abstaining`` have partial coverage, such as a
    single language, so not firing is treated as an abstention rather than as evidence.
    """

    prevalence: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    abstaining: np.ndarray | bool = False

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        abstaining: np.ndarray | bool = False,
    ) -> "CorrelatedVoters":
        """Fit the model with EM. ``labels`` is 0 or 1 for labelled rows and NaN otherwise."""
        has_label = ~np.isnan(labels)
        posteriors = np.clip(votes.sum(axis=1) / 2, 0.01, 0.99)
        for _ in range(EM_STEPS):
            posteriors = np.where(has_label, labels, posteriors)
            model = cls._maximise(
                votes, np.stack([1 - posteriors, posteriors]) * counts
            )
            model = replace(model, abstaining=abstaining)
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the true label is 1 for each row of votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        fire_probs = self.firing[:, np.arange(votes.shape[1]), parent_votes]
        no_fire_probs = np.where(self.abstaining, 1, 1 - fire_probs)
        log_lik_false, log_lik_true = np.log(
            np.where(votes, fire_probs, no_fire_probs)
        ).sum(axis=2)
        return sigmoid(log_odds(self.prevalence) + log_lik_true - log_lik_false)

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, class_counts: np.ndarray
    ) -> "CorrelatedVoters":
        one_hot = np.stack([1 - votes, votes], axis=2)
        pair_counts = np.einsum(
            "yn,nia,njb->yijab", class_counts, one_hot, one_hot, optimize=True
        )
        parents = _fit_dependency_tree(pair_counts)
        voters = np.arange(votes.shape[1])
        joint_counts = pair_counts[:, parents, voters]
        marginals = np.einsum("yn,njb->yjb", class_counts, one_hot)
        joint_counts[:, parents < 0] = marginals[:, parents < 0, None, :]

        # Smooth with a pseudo-count of one so rarely firing voters avoid probabilities of 0 or 1.
        # The prior assumes that firing indicates the positive class.
        totals = class_counts.sum(axis=1)
        rates = (marginals[..., 1] + [[0.01], [0.1]]) / (totals[:, None] + 1)
        return cls(
            prevalence=(totals[1] + 0.1) / (totals.sum() + 1),
            parents=parents,
            firing=(joint_counts[..., 1] + rates[..., None])
            / (joint_counts.sum(axis=3) + 1),
            accuracies=(marginals[1, :, 1] + 0.5) / (marginals[..., 1].sum(axis=0) + 1),
        )


def _fit_dependency_tree(counts: np.ndarray) -> np.ndarray:
    """Find each voter's parent with Prim's algorithm on BIC-penalised log-likelihood gains."""
    eps = 1e-12
    totals = counts.sum(axis=(3, 4), keepdims=True)
    expected = (
        counts.sum(axis=4, keepdims=True)
        * counts.sum(axis=3, keepdims=True)
        / (totals + eps)
    )
    gains = (counts * np.log((counts + eps) / (expected + eps))).sum(axis=(0, 3, 4))
    gains -= np.log(totals[:, 0, 0].sum() + 2)

    parents = np.full(len(gains), -1)
    in_tree = np.zeros(len(gains), dtype=bool)
    in_tree[0] = True
    while not in_tree.all():
        candidate_gains = np.where(np.outer(in_tree, ~in_tree), gains, -np.inf)
        parent, child = np.unravel_index(candidate_gains.argmax(), gains.shape)
        parents[child], in_tree[child] = (
            parent if gains[parent, child] > 0 else -1
        ), True
    return parents
