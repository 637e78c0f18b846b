"""A random forest for yes-or-no labels, small enough to travel with a task."""

from __future__ import annotations

import numpy as np


class Forest:
    """Trees over numeric features, each grown on a bootstrap sample with a
    random choice of features at every split."""

    def __init__(self, trees: int = 30, depth: int = 7, least: int = 4, seed: int = 42):
        self.trees, self.depth, self.least = trees, depth, least
        self.random = np.random.default_rng(seed)
        self.grown: list[list[tuple]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> Forest:
        for _ in range(self.trees):
            chosen = self.random.integers(0, len(rows), len(rows))
            nodes: list[tuple] = []
            self._grow(nodes, rows[chosen], labels[chosen].astype(float), self.depth)
            self.grown.append(nodes)
        return self

    def _grow(self, nodes: list[tuple], rows: np.ndarray, labels: np.ndarray, depth: int) -> int:
        """Add a subtree; a node is (feature, threshold, left, right, share of label 1)."""
        place = len(nodes)
        nodes.append((-1, 0.0, 0, 0, float(labels.mean())))
        best = (labels.var() * len(labels) - 1e-9, -1, 0.0)
        if depth and len(rows) >= 2 * self.least and best[0] > 0:
            for feature in self.random.choice(rows.shape[1], max(1, int(rows.shape[1] ** 0.5 + 0.5)), replace=False):
                order = np.argsort(rows[:, feature], kind="stable")
                values, ones = rows[order, feature], np.cumsum(labels[order])
                left = np.arange(1, len(rows))
                right = len(rows) - left
                impure = ones[:-1] * (1 - ones[:-1] / left) + (ones[-1] - ones[:-1]) * (1 - (ones[-1] - ones[:-1]) / right)
                impure[(values[1:] == values[:-1]) | (left < self.least) | (right < self.least)] = np.inf
                if len(impure) and impure[cut := int(impure.argmin())] < best[0]:
                    best = (impure[cut], int(feature), (values[cut] + values[cut + 1]) / 2)
        if best[1] >= 0:
            low = rows[:, best[1]] <= best[2]
            left = self._grow(nodes, rows[low], labels[low], depth - 1)
            right = self._grow(nodes, rows[~low], labels[~low], depth - 1)
            nodes[place] = (best[1], best[2], left, right, nodes[place][4])
        return place

    def score(self, row: list[float]) -> float:
        """Mean share of label 1 in the leaves that the row reaches."""
        total = 0.0
        for nodes in self.grown:
            node = nodes[0]
            while node[0] >= 0:
                node = nodes[node[2] if row[node[0]] <= node[1] else node[3]]
            total += node[4]
        return total / len(self.grown)
