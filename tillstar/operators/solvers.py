"""NumPy regression solvers for data that Spark has reduced to aggregates or a short series.

This module is serialized with Spark tasks, so it must not import anything else from the package.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def least_squares(cross_products: Sequence[Sequence]) -> list[float]:
    """Return the intercept and minimum-norm coefficients of the least-squares fit.

    ``cross_products[i][j]`` is the sum of term i times term j. Term 0 is the constant 1, followed
    by the features, and the last column is the label. The conjugate gradient method, started from
    zero, converges to the minimum-norm solution, and with exact rational arithmetic it needs at
    most one iteration per feature.
    """
    matrix = np.array([[Fraction(value) for value in row] for row in cross_products])
    row_count, totals = matrix[0, 0], matrix[0, 1:]
    centred = matrix[1:, 1:] - np.outer(totals[:-1], totals) / row_count
    gram, residual = centred[:, :-1], centred[:, -1]
    weights, direction = residual * 0, residual
    while squared_norm := residual @ residual:
        step = squared_norm / (direction @ gram @ direction)
        weights = weights + step * direction
        residual = residual - step * (gram @ direction)
        direction = residual + (residual @ residual) / squared_norm * direction
    intercept = (totals[-1] - weights @ totals[:-1]) / row_count
    return [float(value) for value in (intercept, *weights)]


def linear_predictions(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit :func:`least_squares` to the rows whose label is not NaN, and predict every row."""
    design_matrix = np.column_stack([np.ones(len(labels), dtype=np.int64), features])
    x_train = design_matrix[~np.isnan(labels)].astype(object)
    y_train = [Fraction(label) for label in labels[~np.isnan(labels)]]
    return design_matrix @ least_squares(
        x_train.T @ np.column_stack([x_train, y_train])
    )


def forest_predictions(
    features: np.ndarray, labels: np.ndarray, trees: int, seed: int
) -> np.ndarray:
    """Fit fully grown trees on bootstrap samples of the labelled rows, and predict every row.

    All trees are built together, level by level. Out-of-bag and unlabelled rows are routed through
    each tree with weight 0, so the trees do not need to be stored for scoring.
    """
    rng = np.random.default_rng(seed)
    labelled = ~np.isnan(labels)
    bootstrap = np.zeros((trees, len(labels)))
    bootstrap[:, labelled] = rng.multinomial(
        labelled.sum(), np.full(labelled.sum(), 1 / labelled.sum()), trees
    )
    weights = bootstrap.ravel()
    weighted_labels = (bootstrap * np.nan_to_num(labels)).ravel()

    splits = [np.zeros(len(labels), dtype=bool)]
    for values in features.T:
        distinct = np.unique(values[labelled])
        splits += [
            values <= threshold for threshold in (distinct[:-1] + distinct[1:]) / 2
        ]
    left_masks = np.tile(splits, trees)

    node_ids = np.repeat(np.arange(trees), len(labels))
    while True:
        node_size = np.bincount(node_ids, weights)
        node_sum = np.bincount(node_ids, weighted_labels)
        left_size = np.array(
            [np.bincount(node_ids, weights * mask) for mask in left_masks]
        )
        left_sum = np.array(
            [np.bincount(node_ids, weighted_labels * mask) for mask in left_masks]
        )
        size_product = left_size * (node_size - left_size)
        if not size_product.any():
            tree_predictions = (node_sum / node_size)[node_ids].reshape(trees, -1)
            return tree_predictions.mean(axis=0).clip(
                np.nanmin(labels), np.nanmax(labels)
            )
        gain = (left_sum * node_size - node_sum * left_size) ** 2 / np.maximum(
            size_product, 1
        )
        # Break ties randomly. Split 0 is a no-op, used when a node has no valid split.
        gain = np.where(
            size_product > 0, gain * (1 + 1e-9 * rng.random(gain.shape)), -1
        )
        goes_left = left_masks[gain.argmax(axis=0)[node_ids], np.arange(len(node_ids))]
        node_ids = np.unique(2 * node_ids + goes_left, return_inverse=True)[1]
