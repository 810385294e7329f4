"""A tree-structured conditional random field (CRF), with exact inference by sum-product message passing.

Each node has a potential over its parent's state and its own state that is log-linear in the node's features. All trees
are processed as one batch, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from keyloom.llm.fitting import log_sum_exp, minimize

# Each root is treated as the child of a virtual parent in this state.
ROOT_PARENT_STATE = 0

# Approximate variance of a node's state under a fitted model. Only used to precondition the optimizer.
_TYPICAL_UNCERTAINTY = 0.01


def run_belief_propagation(
    log_potentials: np.ndarray, parents: np.ndarray, levels: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise parent-child state marginals and each tree's log partition function.

    ``log_potentials`` is indexed by ``[node, parent state, node state]``, and ``levels`` groups the nodes by depth.
    """
    child_messages = np.zeros(log_potentials.shape[:2])
    conditionals = np.empty(log_potentials.shape)
    for depth, level in reversed(list(enumerate(levels))):
        scores = log_potentials[level] + child_messages[level, None, :]
        upward = log_sum_exp(scores)
        conditionals[level] = np.exp(scores - upward[:, :, None])
        if depth:
            np.add.at(child_messages, parents[level], upward)

    # The parent's marginal is the product of the downward and upward messages.
    pair_marginals = conditionals
    marginals = np.zeros(log_potentials.shape[:2])
    for depth, level in enumerate(levels):
        downward = (
            marginals[parents[level]]
            if depth
            else np.eye(log_potentials.shape[1])[[ROOT_PARENT_STATE]]
        )
        pair_marginals[level] *= downward[:, :, None]
        marginals[level] = np.einsum("npo->no", pair_marginals[level])
    return pair_marginals, upward[:, ROOT_PARENT_STATE]


@dataclass(frozen=True)
class TreeCRF:
    """A CRF with ``weights[feature, parent state, node state]``; an extra, last parent state holds the shared weights.

    ``fixed[parent state, node state]`` is NaN for learned potentials and the constant log potential otherwise.
    """

    weights: np.ndarray
    fixed: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        learned = (self.weights[:, :-1] + self.weights[:, -1:]) * np.isnan(self.fixed)
        return np.tensordot(features, learned.astype(features.dtype), 1) + np.where(
            np.isnan(self.fixed), 0, self.fixed
        )

    def marginals(
        self, features: np.ndarray, parents: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        """Return the marginal probability of each state at each node."""
        return np.einsum(
            "npo->no",
            run_belief_propagation(self.potentials(features), parents, levels)[0],
        )


def fit_tree_crf(
    features: np.ndarray,
    parents: np.ndarray,
    levels: list[np.ndarray],
    states: np.ndarray,
    fixed: np.ndarray,
    l2_penalty: float = 1.0,
    max_iter: int = 50,
    normalization_penalty: float = 0.05,
) -> TreeCRF:
    """Fit a CRF to the labelled ``states`` by maximum likelihood with L2 regularization.

    Messages from children accumulate at their parent and could dominate in trees wider than those seen in training.
    ``normalization_penalty`` keeps these messages small by penalizing potentials that are far from normalized.
    """
    features, parent_states = features.astype(np.float64), states[parents]
    parent_states[levels[0]] = ROOT_PARENT_STATE
    observed = np.arange(len(states)), parent_states, states
    # Features are highly correlated. Whitening lets the optimizer reach the same weights in far fewer iterations.
    eigenvalues, eigenvectors = np.linalg.eigh(
        _TYPICAL_UNCERTAINTY * features.T @ features
    )
    whitening = eigenvectors / np.sqrt(eigenvalues + l2_penalty)

    def objective(whitened_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = np.tensordot(whitening, whitened_weights, 1)
        log_potentials = TreeCRF(weights, fixed).potentials(features)
        residuals, log_partitions = run_belief_propagation(
            log_potentials, parents, levels
        )
        residuals[observed] -= 1
        log_normalizers = log_sum_exp(log_potentials)[:, :, None]
        residuals += (
            normalization_penalty
            * log_normalizers
            * np.exp(log_potentials - log_normalizers)
        )
        gradient = np.tensordot(features, residuals, (0, 0)) * np.isnan(fixed)
        gradient = (
            np.concatenate([gradient, gradient.sum(axis=1, keepdims=True)], axis=1)
            + l2_penalty * weights
        )
        loss = log_partitions.sum() - log_potentials[observed].sum()
        loss += (
            l2_penalty * np.sum(weights**2)
            + normalization_penalty * np.sum(log_normalizers**2)
        ) / 2
        return loss, np.tensordot(whitening.T, gradient, 1)

    initial_weights = np.zeros((features.shape[1], len(fixed) + 1, len(fixed)))
    return TreeCRF(
        np.tensordot(whitening, minimize(objective, initial_weights, max_iter), 1),
        fixed,
    )
