"""Gradient-boosted trees for yes-or-no answers, in numpy.

All nodes of one level of a tree ask the same question, whether a feature lies
above a bound, so a tree is a table of values looked up by its answers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Bounds tried for each feature.
BOUNDS = 24


@dataclass
class Trees:
    """The log-odds that the answer is yes: a sum over trees, each with its features, bounds and table of values."""

    trees: list[tuple[list[int], list[float], np.ndarray]] = field(default_factory=list)

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """Log-odds for each example; ``features`` has an array for each feature."""
        total = np.zeros(len(features[0]))
        for asked, bounds, values in self.trees:
            total += values[_places(features, asked, bounds)]
        return total


def _places(features: list[np.ndarray], asked: list[int], bounds: list[float]) -> np.ndarray:
    at = np.zeros(len(features[0]), dtype=np.int64)
    for f, bound in zip(asked, bounds, strict=True):
        at = 2 * at + (features[f] > bound)
    return at


def train(features: list[np.ndarray], yes: np.ndarray, trees: int = 40, depth: int = 5, rate: float = 0.3) -> Trees:
    """Fit each tree to what those before it get wrong.  Without examples every score is 0."""
    model = Trees()
    if not len(yes):
        return model
    cuts = [np.unique(np.quantile(row.astype(np.float64), np.linspace(0, 1, BOUNDS + 2)[1:-1], method="lower")) for row in features]
    bins = np.stack([np.searchsorted(c, row, side="left") for c, row in zip(cuts, features, strict=True)])  # more than k bounds lie below
    useful = [f for f in range(len(bins)) if bins[f].any() and bins[f].min() < len(cuts[f])]
    score = np.zeros(len(yes))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = yes - p, p * (1 - p)
        at, asked, bounds = np.zeros(len(yes), dtype=np.int64), [], []
        for level in range(depth):
            best = (-1.0, 0, 0)
            for f in useful:
                width = len(cuts[f]) + 1
                sums = [np.bincount(at * width + bins[f], w, width << level).reshape(-1, width).cumsum(axis=1) for w in (slope, curve)]
                below = sums[0] ** 2 / (sums[1] + 1)
                above = (sums[0][:, -1:] - sums[0]) ** 2 / (sums[1][:, -1:] - sums[1] + 1)
                gain = (below + above)[:, :-1].sum(axis=0)
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), f, k))
            _, f, k = best
            asked.append(f)
            bounds.append(float(cuts[f][k]))
            at = 2 * at + (bins[f] > k)
        values = rate * np.bincount(at, slope, 1 << depth) / (np.bincount(at, curve, 1 << depth) + 1)
        model.trees.append((asked, bounds, values))
        score += values[at]
    return model
