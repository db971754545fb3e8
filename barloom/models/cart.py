"""Exact greedy splitting for decision tree nodes whose rows fit in a single task."""

from __future__ import annotations

from functools import reduce

import numpy as np

# Feature values within this tolerance are treated as equal and are never separated by a split.
FEATURE_TOLERANCE = 1e-7

# Log gains are quantized to this many steps per unit before comparison, so that floating-point summation order
# cannot affect ties. Ties are broken by lowest feature index, then lowest threshold.
GAIN_QUANTIZATION_STEPS = 1e10
MIN_GAIN = 1e-300


def build_tree(
    features: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    min_leaf: int,
    max_depth: float,
) -> tuple[np.ndarray, list[tuple[str, int, float]]]:
    """Build a tree and return each row's leaf and the splits as (node, feature index, threshold).

    Nodes are identified by paths of 0 (left) and 1 (right). ``features`` and ``targets`` have one column per
    input row. Zero-weight rows are assigned to leaves but not used for training. Targets are values for
    regression and class indicators for classification, so the reduction in their weighted variance equals
    the reduction in squared error or Gini impurity.
    """
    train_rows = np.flatnonzero(weights)
    weighted_targets = weights * targets
    sample_weights = None if (weights[train_rows] == 1).all() else weights
    leaves = np.empty(len(weights), dtype=object)
    splits = []
    stack = [
        (
            "",
            train_rows[np.argsort(features[:, train_rows], axis=1, kind="stable")],
            np.flatnonzero(weights == 0),
        )
    ]
    is_left = np.zeros(len(weights), dtype=bool)
    while stack:
        path, sorted_rows, holdout_rows = stack.pop()
        rows = sorted_rows[0]
        can_split = (
            len(path) < max_depth
            and len(rows) >= 2 * min_leaf
            and np.ptp(targets[:, rows], axis=1).any()
        )
        best_split = (
            _find_best_split(
                features, sample_weights, weighted_targets, sorted_rows, min_leaf
            )
            if can_split
            else None
        )
        if best_split is None:
            leaves[rows] = leaves[holdout_rows] = path
            continue
        feature, threshold = best_split
        splits.append((path, feature, threshold))
        is_left[rows] = features[feature, rows] <= threshold
        left_mask = is_left.take(sorted_rows.ravel())
        holdout_left_mask = features[feature, holdout_rows] <= threshold
        stack.append(
            (
                path + "0",
                sorted_rows.compress(left_mask).reshape(len(features), -1),
                holdout_rows[holdout_left_mask],
            )
        )
        stack.append(
            (
                path + "1",
                sorted_rows.compress(~left_mask).reshape(len(features), -1),
                holdout_rows[~holdout_left_mask],
            )
        )
    return leaves, splits


def _find_best_split(
    features: np.ndarray,
    weights: np.ndarray | None,
    weighted_targets: np.ndarray,
    sorted_rows: np.ndarray,
    min_leaf: int,
) -> tuple[int, float] | None:
    """Return the best (feature index, threshold), or None if there is no valid split.

    Rows have unit weight if ``weights`` is None. A feature's values are read only if one of its splits could
    improve on the current best.
    """
    best_split, best_score = None, -np.inf
    split_range = slice(min_leaf - 1, sorted_rows.shape[1] - min_leaf)
    counts = np.arange(1.0, sorted_rows.shape[1] + 1)
    for feature, rows in enumerate(sorted_rows):
        cum_weights = counts if weights is None else weights.take(rows).cumsum()
        cum_targets = [target.take(rows).cumsum() for target in weighted_targets]
        gains = (
            reduce(np.add, (sums[split_range] ** 2 for sums in cum_targets))
            / cum_weights[split_range]
        )
        gains += reduce(
            np.add, ((sums[-1] - sums[split_range]) ** 2 for sums in cum_targets)
        ) / (cum_weights[-1] - cum_weights[split_range])
        if np.log(gains.max() + MIN_GAIN) * GAIN_QUANTIZATION_STEPS < best_score:
            continue
        values = features[feature].take(rows)
        gains[np.diff(values)[split_range] <= FEATURE_TOLERANCE] = -1
        candidates = np.flatnonzero(
            gains >= max(gains.max(), 0) * (1 - 2 / GAIN_QUANTIZATION_STEPS)
        )
        scores = np.floor(
            np.log(gains[candidates] + MIN_GAIN) * GAIN_QUANTIZATION_STEPS + 0.5
        )
        if scores.max(initial=-np.inf) > best_score:
            split_index = candidates[scores.argmax()]
            best_score = scores.max()
            best_split = (
                feature,
                float(values[split_index + min_leaf - 1 :][:2].mean()),
            )
    return best_split
