"""A classification tree (Breiman et al., 1984) for a small table, in a form that tasks can apply."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class Split(NamedTuple):
    """Rows with ``feature`` at most ``limit`` go to ``low``, the others to ``high``. A leaf is a bool."""

    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Split wherever the Gini impurity falls most, the first such place on ties. No rows give ``False``."""
    count, positive = len(labels), int(labels.sum())
    if not max_depth or positive in (0, count) or count < 2 * min_leaf:
        return 2 * positive > count
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, 0)
    low_positive = np.cumsum(labels[order], axis=0)[:-1]
    low_count = np.arange(1, count)[:, None]
    high_count = count - low_count
    high_positive = positive - low_positive
    impurity = low_positive * (1 - low_positive / low_count) + high_positive * (
        1 - high_positive / high_count
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(low_count, high_count) < min_leaf)
    ] = np.inf
    feature, row = divmod(int(impurity.T.argmin()), count - 1)
    if impurity[row, feature] == np.inf:
        return 2 * positive > count
    limit = float(values[row : row + 2, feature].mean())
    goes_low = features[:, feature] <= limit
    low, high = (
        fit_tree(features[side], labels[side], max_depth - 1, min_leaf)
        for side in (goes_low, ~goes_low)
    )
    return low if low == high else Split(feature, limit, low, high)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    verdicts = np.empty(len(features), bool)
    goes_low = features[:, tree.feature] <= tree.limit
    verdicts[goes_low] = classify(tree.low, features[goes_low])
    verdicts[~goes_low] = classify(tree.high, features[~goes_low])
    return verdicts
