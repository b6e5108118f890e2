"""Small gradient-boosted trees, fitted on a bounded sample and applied as a column expression."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A leaf's value, or (feature, threshold, tree at or below it, tree above it).
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class BoostedTrees:
    """Log-odds as a constant and a sum of trees."""

    base: float
    trees: tuple[Tree, ...]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for tree in self.trees:
            total += _values(tree, rows)
        return 1 / (1 + np.exp(-total))

    def column(self, feature: Callable[[int], Column]) -> Column:
        """The same probability over feature columns."""
        total = F.lit(self.base)
        for tree in self.trees:
            total = total + _expression(tree, feature)
        return 1 / (1 + F.exp(-total))


def _values(tree: Tree, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, _values(low, rows), _values(high, rows))


def _expression(tree: Tree, feature: Callable[[int], Column]) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    at, threshold, low, high = tree
    return F.when(feature(at) <= threshold, _expression(low, feature)).otherwise(_expression(high, feature))


def _grown(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, rate: float, ridge: float) -> Tree:
    """The tree that lowers the loss most, greedily, by Newton steps with an L2 penalty on leaves."""
    leaf = float(rate * slope.sum() / (bend.sum() + ridge))
    if depth == 0 or len(rows) < 2:
        return leaf
    whole = slope.sum() ** 2 / (bend.sum() + ridge)
    best = (1e-9, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            left, right = slope[low].sum(), slope[~low].sum()
            gain = left**2 / (bend[low].sum() + ridge) + right**2 / (bend[~low].sum() + ridge) - whole
            if gain > best[0]:
                best = (gain, (feature, float(threshold), low))
    if best[1] is None:
        return leaf
    feature, threshold, low = best[1]
    parts = [_grown(rows[side], slope[side], bend[side], depth - 1, rate, ridge) for side in (low, ~low)]
    return feature, threshold, *parts


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 12, depth: int = 2, rate: float = 0.5, ridge: float = 1.0) -> BoostedTrees:
    """Boost on the logistic loss.  Features should have few distinct values, as each is a threshold."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), ())
    for _ in range(trees):
        score = model.score(rows)
        tree = _grown(rows, labels - score, score * (1 - score), depth, rate, ridge)
        model = BoostedTrees(model.base, (*model.trees, tree))
    return model
