"""A tree-structured conditional random field (CRF) that labels content nodes, with exact sum-product inference.

A content node's score is its weighted feature sum plus an edge weight that depends on the edge type and on whether
its parent is content. All trees in a batch are processed together, level by level.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.llm.tasks import sigmoid

NUM_EDGE_TYPES = 3


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as per-node arrays: parent index (-1 for roots), depth, parent edge type and features."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )


@dataclass(frozen=True)
class TreeModel:
    """Tree CRF parameters: feature weights followed by edge weights indexed by edge type and parent state."""

    weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability, both marginal and joint with its parent's state (non-content, content)."""
        feature_weights, edge_weights = np.split(self.weights, [-2 * NUM_EDGE_TYPES])
        edge_scores = edge_weights.reshape(NUM_EDGE_TYPES, 2)[forest.edge_kinds]
        roots, *non_root_levels = forest.levels

        # Upward pass: compute each node's log-odds given its subtree.
        subtree_log_odds = (
            forest.features @ feature_weights.astype(forest.features.dtype)
        ).astype(float)
        for nodes in reversed(non_root_levels):
            messages = np.logaddexp(
                0, subtree_log_odds[nodes, None] + edge_scores[nodes]
            )
            np.add.at(
                subtree_log_odds, forest.parents[nodes], messages[:, 1] - messages[:, 0]
            )

        # Downward pass: given its parent, a node is conditionally independent of everything outside its subtree.
        content_probs = np.zeros(len(subtree_log_odds))
        joint_probs = np.zeros((len(subtree_log_odds), 2))
        content_probs[roots] = sigmoid(subtree_log_odds[roots])
        for nodes in non_root_levels:
            parent_probs = content_probs[forest.parents[nodes]]
            joint_probs[nodes] = sigmoid(
                subtree_log_odds[nodes, None] + edge_scores[nodes]
            ) * np.stack([1 - parent_probs, parent_probs], axis=1)
            content_probs[nodes] = joint_probs[nodes].sum(axis=1)
        return content_probs, joint_probs

    def gradient(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the labels' log-likelihood: observed minus expected feature counts."""
        content_probs, joint_probs = self.marginals(forest)
        observed = (labels & (forest.parents >= 0))[:, None] * np.eye(2)[
            labels[forest.parents].astype(int)
        ]
        edge_gradient = np.eye(NUM_EDGE_TYPES)[:, forest.edge_kinds] @ (
            observed - joint_probs
        )
        return np.concatenate(
            [
                (labels - content_probs).astype(forest.features.dtype)
                @ forest.features,
                edge_gradient.ravel(),
            ]
        )


def fit_tree_model(
    forest: Forest, labels: np.ndarray, ridge: float = 2.0, steps: int = 150
) -> TreeModel:
    """Maximize the concave L2-regularized log-likelihood with resilient backpropagation (Rprop).

    Each weight has its own step size, which grows while its gradient keeps the same sign and shrinks when it flips.
    """
    num_weights = forest.features.shape[1] + 2 * NUM_EDGE_TYPES
    weights = np.zeros(num_weights)
    step_sizes = np.full(num_weights, 0.05)
    prev_signs = np.zeros(num_weights)
    for _ in range(steps):
        signs = np.sign(TreeModel(weights).gradient(forest, labels) - ridge * weights)
        sign_agreement = signs * prev_signs
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        weights = weights + step_sizes * prev_signs
    return TreeModel(weights)
