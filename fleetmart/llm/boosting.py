"""Gradient-boosted decision trees for small bounded samples, in numpy.

Each tree has a fixed depth and splits on the bins of a feature; its leaves take
a Newton step on the logistic loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from fleetmart.llm.learning import calibration, sigmoid


@dataclass
class BoostedTrees:
    """Trees as arrays: the feature and limit of each inner node, and the value of each leaf."""

    features: list[np.ndarray] = field(default_factory=list)
    limits: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.max(initial=0) < len(features) and len(rows):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability of each row."""
        return sigmoid(self.slope * self.margin(rows) + self.offset)


def _split(binned: np.ndarray, steps: np.ndarray, weights: np.ndarray, bins: int) -> tuple[int, int]:
    """Feature and bin that part the rows with the largest gain."""
    best = (1e-6, 0, bins)
    total, weight = steps.sum(), weights.sum()
    for feature in range(binned.shape[1]):
        left = np.cumsum(np.bincount(binned[:, feature], steps, bins))
        mass = np.cumsum(np.bincount(binned[:, feature], weights, bins))
        gain = left ** 2 / (mass + 1) + (total - left) ** 2 / (weight - mass + 1) - total ** 2 / (weight + 1)
        at = int(gain.argmax())
        best = max(best, (float(gain[at]), feature, at))
    return best[1], best[2]


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
              bins: int = 32, seed: int = 7) -> BoostedTrees:
    """Fit on four fifths of ``rows`` and calibrate the probabilities on the rest."""
    model = BoostedTrees()
    order = np.random.default_rng(seed).permutation(len(rows))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    x, y = rows[used], labels[used]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    margin = np.zeros(len(x))
    for _ in range(trees):
        p = sigmoid(margin)
        steps, weights = y - p, np.maximum(p * (1 - p), 1e-6)
        inner = (1 << depth) - 1
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for at in range(inner):
            here = node == at
            feature, cut = _split(binned[here], steps[here], weights[here], bins)
            features[at], limits[at] = feature, edges[feature][cut] if cut < len(edges[feature]) else np.inf
            node[here] = 2 * at + 1 + (x[here, feature] > limits[at])
        leaf = node - inner
        values = rate * np.bincount(leaf, steps, inner + 1) / (np.bincount(leaf, weights, inner + 1) + 1)
        margin += values[leaf]
        model.features.append(features)
        model.limits.append(limits)
        model.leaves.append(values)
    check = held if len(held) >= 20 else order
    model.slope, model.offset = calibration(model.margin(rows[check]), labels[check])
    return model
