"""Exact inference and training for two-label graphical models whose graph is a tree.

Every node has a label, 0 or 1, a score for label 1 from its own features, and a
potential shared with its parent. A chain is the tree in which each node's
parent is the node before it. Nodes are listed with parents before children; the
parent of a root is -1.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

import numpy as np

Example = tuple[np.ndarray, list[int], np.ndarray]  # features by node, parents, labels


def _odds(value: float) -> float:
    return exp(min(max(value, -30.0), 30.0))


@dataclass
class BinaryTreeModel:
    """Weights of the features, and log potentials by the labels of parent and child."""

    weights: np.ndarray
    potentials: np.ndarray

    def messages(self, scores: list[float], parents: list[int]) -> tuple[list[float], list[float], list[float]]:
        """Log odds of label 1 for each node: from itself and below, of its parent without it, and from everything."""
        (p00, p01), (p10, p11) = np.exp(self.potentials).tolist()
        below, to_parent = list(scores), [0.0] * len(scores)
        for node in range(len(scores) - 1, -1, -1):
            own = _odds(below[node])
            if (parent := parents[node]) >= 0:
                to_parent[node] = log((p10 + p11 * own) / (p00 + p01 * own))
                below[parent] += to_parent[node]
        total, above = list(below), [0.0] * len(scores)
        for node, parent in enumerate(parents):
            if parent >= 0:
                above[node] = total[parent] - to_parent[node]
                rest = _odds(above[node])
                total[node] += log((p01 + p11 * rest) / (p00 + p10 * rest))
        return below, above, total

    def marginals(self, scores: list[float], parents: list[int]) -> np.ndarray:
        """The probability of label 1 for each node."""
        _, _, total = self.messages(scores, parents)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(examples: list[Example], passes: int = 10, rate: float = 0.3, decay: float = 1e-3) -> BinaryTreeModel:
    """Climb the likelihood of the labels, one example at a time, with a step size for each weight.

    The model is the mean over the second half of the passes, which doesn't hang on the last examples.
    """
    n_features = examples[0][0].shape[1] if examples else 0
    model = BinaryTreeModel(np.zeros(n_features), np.zeros((2, 2)))
    squares, pair_squares = np.full(n_features, 1e-6), np.full((2, 2), 1e-6)
    mean, n_averaged = BinaryTreeModel(np.zeros(n_features), np.zeros((2, 2))), 0
    for turn in range(passes):
        for features, parents, labels in examples:
            below, above, total = model.messages((features @ model.weights).tolist(), parents)
            slope = (labels - 1 / (1 + np.exp(-np.clip(total, -30, 30)))) @ features / len(labels)
            slope -= decay * model.weights
            squares += slope**2
            inner = np.flatnonzero(np.asarray(parents) >= 0)
            if len(inner):
                up, down = np.clip(np.array(above)[inner], -30, 30), np.clip(np.array(below)[inner], -30, 30)
                joint = np.exp(
                    model.potentials[None] + up[:, None, None] * [[0], [1]] + down[:, None, None] * [[0, 1]]
                )
                expected = (joint / joint.sum((1, 2), keepdims=True)).mean(0)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[np.asarray(parents)[inner]], labels[inner]), 1 / len(inner))
                pair_slope = seen - expected - decay * model.potentials
                pair_squares += pair_slope**2
                model.potentials += rate * pair_slope / np.sqrt(pair_squares)
            model.weights += rate * slope / np.sqrt(squares)
            if 2 * turn >= passes:
                n_averaged += 1
                mean.weights += (model.weights - mean.weights) / n_averaged
                mean.potentials += (model.potentials - mean.potentials) / n_averaged
    return mean
