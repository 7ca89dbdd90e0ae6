"""Executor-side computations for gradient boosting: gradient histograms and margin updates.

Trees are complete binary trees stored in level order, so the children of node ``i`` are ``2i + 1``
and ``2i + 2``. A node that does not split has a threshold that no value exceeds.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

BINS = 32

# Gradients are rounded to multiples of this step, so sums are exact regardless of task completion order.
_QUANTIZATION_STEP = 2.0**-16

# Split feature and threshold (last bin that goes left) per internal node, then the current leaf values.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]

# A fit's in-progress trees, the index of the first one, the row subsampling rate and the class weights.
HistogramRequest = tuple[Sequence[Tree], int, float, tuple[float, float]]

# A batch of rows: binned features, labels, row hashes for sampling, and margins keyed by fit id.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one fit. A row's weight in a leaf is its Hessian, at most 0.25."""

    trees: int
    learning_rate: float
    max_depth: int
    min_leaf_weight: float = 1.0
    row_share: float = 1.0
    class_weights: tuple[float, float] = (1.0, 1.0)
    l2_penalty: float = 1.0


def traverse_tree(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the leaf that each row of ``values`` reaches, as an index into the deepest level."""
    row_offsets = np.arange(len(values)) * values.shape[1]
    nodes = np.zeros(len(values), np.intp)
    for _ in range(len(features).bit_length()):
        nodes = (
            2 * nodes
            + 1
            + (values.take(row_offsets + features.take(nodes)) > thresholds.take(nodes))
        )
    return nodes - len(features)


def level_histograms(
    blocks: Iterable[Block], orders: Mapping[int, HistogramRequest]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield gradient and Hessian sums by node, feature and bin for the fits requested in ``orders``.

    The nodes are the deepest level of each in-progress tree, concatenated in tree order. A tree's
    gradients are computed from the margins of all preceding trees, including partially grown ones.
    """
    # Pack the gradient and Hessian into one complex number to accumulate both in a single pass.
    sums = {}
    for binned, labels, row_hashes, margins in blocks:
        num_features = binned.shape[1]
        bin_offsets = binned + np.arange(num_features) * BINS
        for fit_id in margins.keys() & orders.keys():
            active_trees, first_tree_id, row_share, class_weights = orders[fit_id]
            if fit_id not in sums:
                sums[fit_id] = [
                    np.zeros(len(leaves) * num_features * BINS, complex)
                    for *_, leaves in active_trees
                ]
            margin = margins[fit_id]
            weights = np.take(class_weights, labels) / _QUANTIZATION_STEP
            for tree_id, (histogram, (features, thresholds, leaves)) in enumerate(
                zip(sums[fit_id], active_trees), first_tree_id
            ):
                nodes = traverse_tree(binned, features, thresholds)
                sampled = _subsample_rows(row_hashes, tree_id, row_share)
                probability = 1 / (1 + np.exp(-margin[sampled]))
                grad_hess = np.empty(len(probability), complex)
                grad_hess.real = np.rint(
                    (probability - labels[sampled]) * weights[sampled]
                )
                grad_hess.imag = np.rint(
                    probability * (1 - probability) * weights[sampled]
                )
                flat_indices = (nodes[sampled] * (num_features * BINS)).repeat(
                    num_features
                )
                flat_indices += bin_offsets[sampled].ravel()
                np.add.at(histogram, flat_indices, grad_hess.repeat(num_features))
                margin = margin + leaves.take(nodes)
    for fit_id, histograms in sums.items():
        combined = np.concatenate(histograms).reshape(-1, num_features, BINS)
        yield fit_id, np.stack([combined.real, combined.imag]) * _QUANTIZATION_STEP


def best_splits(sums: np.ndarray, params: BoostingParams) -> tuple[np.ndarray, ...]:
    """Return the feature, threshold, child leaf values and gain of each node's best split."""
    left = sums.cumsum(axis=3).reshape(2, sums.shape[1], -1)
    parent = left[:, :, BINS - 1 : BINS]
    right = parent - left

    def compute_score(node_sums: np.ndarray) -> np.ndarray:
        return node_sums[0] ** 2 / (node_sums[1] + params.l2_penalty)

    gain = compute_score(left) + compute_score(right) - compute_score(parent)
    gain *= np.minimum(left[1], right[1]) >= params.min_leaf_weight
    # Encode "no split" as the first feature's last bin, which sends every row left.
    best = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), BINS - 1)
    nodes = np.arange(len(best))
    gradient, hessian = np.stack([left[:, nodes, best], right[:, nodes, best]], axis=2)
    leaves = -params.learning_rate * gradient / (hessian + params.l2_penalty)
    return *np.divmod(best, BINS), leaves, gain[nodes, best]


def choose_splits(
    sums: Iterable[tuple[int, np.ndarray]], plans: Sequence[BoostingParams]
) -> Iterator[tuple[int, int, tuple[np.ndarray, ...]]]:
    """Sum partial ``level_histograms`` by fit; yield each fit's id, feature count and ``best_splits``."""
    totals = {}
    for fit_id, partial_sums in sums:
        totals[fit_id] = totals.get(fit_id, 0) + partial_sums
    for fit_id, total in totals.items():
        yield fit_id, total.shape[2], best_splits(total, plans[fit_id])


def add_trees(
    blocks: Iterable[Block], finished: Sequence[tuple[int, Tree]]
) -> Iterator[Block]:
    """Yield the blocks with each finished tree's predictions added to the margins of its fit."""
    for binned, labels, row_hashes, margins in blocks:
        margins = dict(margins)
        for fit_id, (features, thresholds, leaves) in finished:
            if fit_id in margins:
                margins[fit_id] = margins[fit_id] + leaves.take(
                    traverse_tree(binned, features, thresholds)
                )
        yield binned, labels, row_hashes, margins


def _subsample_rows(
    row_hashes: np.ndarray, tree_id: int, row_share: float
) -> np.ndarray | slice:
    """Select a tree's training rows deterministically from their hashes."""
    if row_share >= 1:
        return slice(None)
    draws = (
        row_hashes * np.uint64(pow(0x9E3779B97F4A7C15, tree_id + 1, 1 << 64)) / 2.0**64
    )
    return np.flatnonzero(draws <= row_share)
