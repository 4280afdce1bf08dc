"""A tree-structured conditional random field with level-by-level sum-product inference."""

import numpy as np

# FRAME nodes contain the article plus other content. FURNITURE is boilerplate with no main text.
FRAME, ARTICLE, FURNITURE = range(3)
NUM_STATES = 3
LEARNING_RATE = 1.5
WEIGHT_DECAY = 0.01
# Log potentials that mask invalid transitions from a parent state (row) to a child state (column).
_TRANSITION_MASK = np.where(np.triu(np.ones((NUM_STATES, NUM_STATES))), 0, -np.inf)


class Trees:
    """A forest whose trees share one node index space. Roots have depth 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depths))[:-1]
        )

    def sum_up(
        self, values: np.ndarray, edge_weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute subtree sums, scaling each node's contribution to its parent by `edge_weights`."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            level_weights = 1 if edge_weights is None else edge_weights[level]
            np.add.at(sums, self.parents[level], sums[level] * level_weights)
        return sums

    def sum_down(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums = values.astype(np.float64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def marginals(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and the expected parent-child transition counts.

        `weights` has one row of log potentials per feature, followed by the transition potentials.
        """
        beliefs = weights[features].sum(axis=1)
        pairwise = weights[-NUM_STATES:] + _TRANSITION_MASK
        conditionals = []
        for level in reversed(self.levels):
            joint = pairwise + beliefs[level, None, :]
            messages = np.logaddexp.reduce(joint, axis=2)
            np.add.at(beliefs, self.parents[level], messages)
            conditionals.append(np.exp(joint - messages[:, :, None]))
        marginals = np.empty_like(beliefs)
        transition_counts = np.zeros((NUM_STATES, NUM_STATES))
        root_beliefs = beliefs[self.roots]
        marginals[self.roots] = np.exp(
            root_beliefs - np.logaddexp.reduce(root_beliefs, axis=1, keepdims=True)
        )
        for level, conditional in zip(self.levels, reversed(conditionals)):
            joint = marginals[self.parents[level], :, None] * conditional
            marginals[level] = joint.sum(axis=1)
            transition_counts += joint.sum(axis=0)
        return marginals, transition_counts

    def gradient(
        self, features: np.ndarray, states: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient for `states`: observed minus expected counts."""
        marginals, transition_counts = self.marginals(features, weights)
        observed = np.eye(NUM_STATES)[states]
        errors = np.repeat(observed - marginals, features.shape[1], axis=0)
        gradient = np.stack(
            [np.bincount(features.ravel(), e, len(weights)) for e in errors.T], 1
        )
        has_parent = self.depths > 0
        gradient[-NUM_STATES:] = (
            observed[self.parents[has_parent]].T @ observed[has_parent]
            - transition_counts
        )
        return gradient


def maximise_likelihood(
    batches: list[tuple[Trees, np.ndarray, np.ndarray]], feature_count: int, epochs: int
) -> np.ndarray:
    """Fit CRF weights to `(trees, features, states)` batches using AdaGrad with averaging.

    Messages sum features over whole subtrees, so each feature's learning rate is divided by its
    average count per tree. Otherwise, frequent features would make whole subtrees oscillate.
    """
    num_rows = feature_count + NUM_STATES
    occurrence_counts, tree_counts = np.ones((2, num_rows))
    for trees, features, _ in batches:
        tree_feature_keys = features + num_rows * np.cumsum(trees.depths == 0)[:, None]
        occurrence_counts += np.bincount(features.ravel(), minlength=num_rows)
        tree_counts += np.bincount(
            np.unique(tree_feature_keys) % num_rows, minlength=num_rows
        )
    occurrence_counts[-NUM_STATES:] = NUM_STATES
    learning_rates = LEARNING_RATE * (tree_counts / occurrence_counts)[:, None]
    weights, avg_weights, squared_grad_sum = np.zeros((3, num_rows, NUM_STATES))
    for step, (trees, features, states) in enumerate(batches * epochs):
        gradient = trees.gradient(features, states, weights) - WEIGHT_DECAY * weights
        squared_grad_sum += gradient**2
        weights += learning_rates * gradient / np.sqrt(1 + squared_grad_sum)
        avg_weights += (weights - avg_weights) * 3 / (step + 3)
    return avg_weights
