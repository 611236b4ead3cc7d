"""NumPy reference implementation of Newton boosting, with an exhaustive search over split candidates."""

import numpy as np


def _newton_steps(
    features, gradients, hessians, is_train, candidate_splits, min_samples_leaf, depth
):
    """Fit a greedy tree on the training rows and return the Newton step of each row's leaf."""

    def newton_step(mask):
        return gradients[mask & is_train].sum() / hessians[mask & is_train].sum()

    def split_gain(left_mask):
        return sum(
            newton_step(mask) * gradients[mask & is_train].sum()
            for mask in (left_mask, ~left_mask)
        )

    left_masks = (
        features[:, feature] <= threshold for feature, threshold in candidate_splits
    )
    valid_masks = [
        mask
        for mask in left_masks
        if min(is_train[mask].sum(), is_train[~mask].sum()) >= min_samples_leaf
    ]
    steps = np.full(len(features), newton_step(is_train))
    if depth and valid_masks:
        left_mask = max(valid_masks, key=split_gain)
        for mask in (left_mask, ~left_mask):
            child_data = features[mask], gradients[mask], hessians[mask], is_train[mask]
            steps[mask] = _newton_steps(
                *child_data, candidate_splits, min_samples_leaf, depth - 1
            )
    return steps


def boosting_losses(train, val, options):
    """Return the mean training and validation loss per round, until early stopping or `max_trees`.

    `train` and `val` are (feature matrix, labels) pairs. Every node considers all features.
    Candidate thresholds are a feature's `max_bins` quantiles, plus a value just below each
    repeated quantile.
    """
    features, labels = (np.concatenate(parts) for parts in zip(train, val))
    is_train = np.arange(len(labels)) < len(train[1])
    weights = np.where(labels, max(1, (1 - train[1]).sum() / train[1].sum()), 1)
    quantile_levels = np.arange(1, options.max_bins) / options.max_bins
    candidate_splits = []
    for feature, values in enumerate(train[0].T):
        quantiles = np.quantile(values, quantile_levels, method="inverted_cdf")
        thresholds, counts = np.unique(quantiles, return_counts=True)
        thresholds_below_ties = np.nextafter(thresholds[counts > 1], -np.inf)
        candidate_splits += [
            (feature, threshold)
            for threshold in sorted([*thresholds, *thresholds_below_ties])
        ]

    margins = np.zeros(len(labels))
    losses = []
    best_round = 1
    while len(losses) < min(best_round + options.patience, options.max_trees):
        scores = 1 / (1 + np.exp(-margins))
        root_data = (
            features,
            weights * (labels - scores),
            weights * scores * (1 - scores),
            is_train,
        )
        steps = _newton_steps(
            *root_data, candidate_splits, options.min_leaf_pages, options.max_depth
        )
        margins += options.learning_rate * steps
        sample_losses = np.logaddexp(0, margins) - labels * margins
        losses.append((sample_losses[is_train].mean(), sample_losses[~is_train].mean()))
        best_round = np.argmin(losses, axis=0)[1] + 1
    return np.array(losses)
