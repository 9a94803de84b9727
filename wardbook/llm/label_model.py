"""Generative label model for correlated labelling functions (LFs) that flag a document or abstain.

Conditioned on the true class, the votes follow a Chow-Liu forest: each LF depends on at most one
other (Chow and Liu, 1968). Redundant LFs become adjacent nodes, so their agreement isn't counted as
independent evidence. Expectation-maximisation (EM) learns both the forest and the accuracies.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

UNKNOWN = -1

# Priors: an LF's flag rate for class 0 and class 1, the proportion of class 1, and the prior
# strength as a pseudo-count of documents.
_PRIOR_RATES = np.array([0.003, 0.1])
_PRIOR_SHARE = 0.1
_PRIOR_WEIGHT = 4.0
_MAX_ITERATIONS = 200

# Weaker dependencies are ignored, or they would explain away the agreement that reveals the class.
_MIN_CORRELATION = 0.3

# With fewer labelled documents than this, pseudo-labels from the prior supply the missing anchors.
_MIN_ANCHORS = 100


@dataclass(frozen=True)
class LabelModel:
    """Model parameters, where ``joint[c, i, a, j, b]`` is P(LF i = a, LF j = b | class c)."""

    share: float
    joint: np.ndarray
    parents: tuple[int | None, ...]

    @property
    def flag_rates(self) -> np.ndarray:
        """Each LF's flag rate by class: false positive rate in row 0, recall in row 1."""
        return np.einsum("cii->ci", self.joint[:, :, 1, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """Each LF's precision: the probability that a document it flags is in class 1."""
        false_positives, true_positives = self.flag_rates * [
            [1 - self.share],
            [self.share],
        ]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pooled within-class correlation of each pair of LFs."""
        rates = self.flag_rates
        class_covariances = (
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot([1 - self.share, self.share], class_covariances, 1)
        std_devs = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of 0/1 votes."""
        marginals = np.stack([1 - self.flag_rates, self.flag_rates], axis=2)
        log_odds = np.full(len(votes), np.log(self.share / (1 - self.share)))
        for lf, parent in enumerate(self.parents):
            if parent is None:
                likelihood = marginals[:, lf, votes[:, lf]]
            else:
                joint_prob = self.joint[:, lf, votes[:, lf], parent, votes[:, parent]]
                likelihood = joint_prob / marginals[:, parent, votes[:, parent]]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit(votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LabelModel:
    """Fit the model by EM to rows of ``votes``, weighted by ``counts``.

    ``labels`` holds each row's probability of class 1, or ``UNKNOWN``. The first pass assumes
    independent LFs to identify the classes; the second also learns their dependencies.
    """
    model = _build_prior_model(votes)
    no_parents = model.parents
    for learn_dependencies in (False, True):
        probs = np.full(len(votes), np.inf)
        for _ in range(_MAX_ITERATIONS):
            prev_probs = probs
            probs = np.where(labels == UNKNOWN, model.posterior(votes), labels)
            class_counts = counts * np.stack([1 - probs, probs])
            model = LabelModel(*_estimate_parameters(votes, class_counts), no_parents)
            if learn_dependencies:
                model = replace(
                    model, parents=_build_spanning_forest(model.correlations)
                )
            if np.allclose(probs, prev_probs, rtol=0, atol=1e-6):
                break
    return model


def fit_anchored(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Run ``fit`` with the total weight of unlabelled rows capped at that of the anchor rows.

    A few LFs that only agree with each other, such as those for a rare language, look like
    correlated false positives. Without the cap, a large corpus could outweigh the labels and make
    EM converge to that solution.
    """
    is_unlabelled = labels == UNKNOWN
    n_labelled = counts[~is_unlabelled].sum()
    n_unlabelled = counts[is_unlabelled].sum()
    n_anchors = max(n_labelled, min(n_unlabelled, _MIN_ANCHORS))
    unlabelled_shares = counts * is_unlabelled / max(n_unlabelled, 1)
    weights = np.where(
        is_unlabelled, unlabelled_shares * min(n_unlabelled, n_anchors), counts
    )
    return fit(
        np.concatenate([votes, votes]),
        np.concatenate([weights, unlabelled_shares * (n_anchors - n_labelled)]),
        np.concatenate([labels, _build_prior_model(votes).posterior(votes)]),
    )


def _build_prior_model(votes: np.ndarray) -> LabelModel:
    return LabelModel(
        *_estimate_parameters(votes, np.zeros((2, len(votes)))),
        (None,) * votes.shape[1],
    )


def _estimate_parameters(
    votes: np.ndarray, class_counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the class 1 proportion and pairwise joint tables from each row's class counts."""
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_lfs)
        .astype(float)
    )
    tables = []
    for weights, rate in zip(class_counts, _PRIOR_RATES):
        marginal = np.array([1 - rate, rate])
        prior = np.kron(1 - np.eye(n_lfs), np.outer(marginal, marginal))
        prior += np.kron(np.eye(n_lfs), np.diag(marginal))
        pair_counts = (one_hot.T * weights) @ one_hot
        tables.append(
            (pair_counts + _PRIOR_WEIGHT * prior) / (weights.sum() + _PRIOR_WEIGHT)
        )
    share = (class_counts[1].sum() + _PRIOR_WEIGHT * _PRIOR_SHARE) / (
        class_counts.sum() + _PRIOR_WEIGHT
    )
    return share, np.reshape(tables, (2, n_lfs, 2, n_lfs, 2))


def _build_spanning_forest(correlations: np.ndarray) -> tuple[int | None, ...]:
    """Return each LF's parent in the maximum-correlation spanning tree, with weak edges pruned."""
    lfs = range(len(correlations))
    parents: dict[int, int | None] = {0: None}
    while unvisited := [lf for lf in lfs if lf not in parents]:
        edges = ((lf, parent) for lf in unvisited for parent in parents)
        lf, parent = max(edges, key=correlations.__getitem__)
        parents[lf] = parent if correlations[lf, parent] >= _MIN_CORRELATION else None
    return tuple(parents[lf] for lf in lfs)
