"""NumPy reference implementations of the supervised models, independent of MLlib and this library.

Each model is fitted on ``x_train`` and ``y_train`` and returns predictions for ``x_test``.
"""

import numpy as np

_NUM_BINS = 64


def _bin_features(x_train, x_test):
    edges = np.quantile(x_train, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0).T
    return [
        np.column_stack([*map(np.searchsorted, edges, x.T)]) for x in (x_train, x_test)
    ]


def _assign_leaves(
    bins, target, weights, max_depth, feature_sampler=None, min_leaf_weight=1
):
    """Fit a least-squares tree and return each row's leaf index. Zero-weight rows do not affect the splits."""
    leaf_ids = np.zeros(len(bins), int)
    num_features = bins.shape[1]
    active_rows = np.flatnonzero(weights)
    for level in range(max_depth):
        histogram_indices = (
            (leaf_ids[active_rows, None] * num_features + np.arange(num_features))
            * _NUM_BINS
            + bins[active_rows]
        ).ravel()
        shape = (2**level, num_features, _NUM_BINS)
        left_weight, left_sum = (
            np.bincount(
                histogram_indices,
                np.repeat(values[active_rows], num_features),
                np.prod(shape),
            )
            .reshape(shape)
            .cumsum(2)
            for values in (weights, weights * target)
        )
        right_weight = left_weight[..., -1:] - left_weight
        gain = left_sum**2 / np.maximum(left_weight, 1e-9) + (
            left_sum[..., -1:] - left_sum
        ) ** 2 / np.maximum(right_weight, 1e-9)
        gain *= (
            (left_weight >= min_leaf_weight)
            & (right_weight >= min_leaf_weight)
            & (
                True
                if feature_sampler is None
                else feature_sampler(gain.shape[:2])[..., None]
            )
        )
        split_feature, split_bin = np.divmod(
            gain.reshape(2**level, -1).argmax(1), _NUM_BINS
        )
        split_bin[gain.max(axis=(1, 2)) == 0] = _NUM_BINS
        leaf_ids = 2 * leaf_ids + (
            bins[np.arange(len(bins)), split_feature[leaf_ids]] > split_bin[leaf_ids]
        )
    return leaf_ids


def _compute_leaf_values(leaf_ids, weighted_targets, weights):
    return (
        np.bincount(leaf_ids, weighted_targets)
        / np.maximum(np.bincount(leaf_ids, weights), 1e-9)
    )[leaf_ids]


def _balanced_class_weights(labels):
    return 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())


def logistic_regression(x_train, y_train, x_test):
    mean = x_train.mean(0)
    std = np.maximum(x_train.std(0), 1e-9)
    design_matrix, x_test = (
        np.column_stack([(x - mean) / std, np.ones(len(x))]) for x in (x_train, x_test)
    )
    coefficients = np.zeros(design_matrix.shape[1])
    weights = _balanced_class_weights(y_train)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (
            design_matrix.T * (weights * probabilities * (1 - probabilities))
        ) @ design_matrix + np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (probabilities - y_train)) + coefficients,
        )
    return x_test @ coefficients


def random_forest(
    x_train, y_train, x_test, num_trees=150, max_depth=8, min_leaf_weight=20
):
    rng = np.random.default_rng(0)
    bins = np.vstack(_bin_features(x_train, x_test))
    y_padded = np.pad(y_train, (0, len(x_test)))
    votes = np.zeros(len(bins))
    for _ in range(num_trees):
        weights = np.pad(
            rng.poisson(size=len(y_train)) * _balanced_class_weights(y_train),
            (0, len(x_test)),
        )
        leaf_ids = _assign_leaves(
            bins,
            y_padded,
            weights,
            max_depth,
            lambda shape: rng.random(shape) < shape[1] ** -0.5,
            min_leaf_weight,
        )
        votes += _compute_leaf_values(leaf_ids, weights * y_padded, weights)
    return votes[len(y_train) :] / num_trees


def gradient_boosting(
    x_train, y_train, x_test, num_trees=150, max_depth=4, is_classifier=True
):
    rng = np.random.default_rng(0)
    bins = np.vstack(_bin_features(x_train, x_test))
    y_padded = np.pad(y_train, (0, len(x_test)))
    score = np.full(
        len(bins),
        (
            np.log(y_train.mean() / (1 - y_train.mean()))
            if is_classifier
            else y_train.mean()
        ),
    )
    for _ in range(num_trees):
        sample_mask = np.pad(rng.random(len(y_train)) < 0.8, (0, len(x_test))).astype(
            float
        )
        y_pred = 1 / (1 + np.exp(-score)) if is_classifier else score
        leaf_ids = _assign_leaves(bins, y_padded - y_pred, sample_mask, max_depth)
        hessian = y_pred * (1 - y_pred) if is_classifier else 1
        score = score + 0.05 * _compute_leaf_values(
            leaf_ids, sample_mask * (y_padded - y_pred), sample_mask * hessian
        )
    return score[len(y_train) :]
