"""Small gradient-boosted decision trees for yes/no labels, in arrays."""

from __future__ import annotations

import numpy as np

BINS, DEPTH, TREES, RATE = 32, 4, 60, 0.3
LEAST_WEIGHT, RIDGE = 2.0, 1.0


class BoostedTrees:
    """Complete trees of fixed depth: node k of a level has children 2k + 1 and 2k + 2."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = self._bin(x)
        inner = (1 << DEPTH) - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.cut = np.full((TREES, inner), BINS, np.int64)  # by default everything goes left
        self.leaf = np.zeros((TREES, inner + 1))
        margin = np.zeros(len(y))
        for t in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            for k in range(inner):
                rows = np.flatnonzero(node == k)
                best = 1e-6
                for f in range(x.shape[1] if len(rows) else 0):
                    g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))
                    h = np.cumsum(np.bincount(binned[rows, f], curve[rows], BINS))
                    gain = (g**2 / (h + RIDGE) + (g[-1] - g)**2 / (h[-1] - h + RIDGE) - g[-1]**2 / (h[-1] + RIDGE))
                    gain[(h < LEAST_WEIGHT / 8) | (h[-1] - h < LEAST_WEIGHT / 8)] = 0
                    if gain.max() > best:
                        best, self.feature[t, k], self.cut[t, k] = gain.max(), f, gain.argmax()
                node[rows] = 2 * k + 1 + (binned[rows, self.feature[t, k]] > self.cut[t, k])
            leaf = node - inner
            g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
            self.leaf[t] = RATE * g / (h + RIDGE)
            margin += self.leaf[t, leaf]
        return self

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column) for e, column in zip(self.edges, x.T)], axis=1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned, rows, total = self._bin(x), np.arange(len(x)), np.zeros(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return total
