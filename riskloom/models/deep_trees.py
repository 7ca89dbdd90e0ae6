"""Random forest routines run inside tasks: bootstrap sampling, single-tree training and prediction."""

import zlib
from dataclasses import dataclass

import numpy as np

LEAF = -1

_NODES_PER_STEP = 256


@dataclass(frozen=True)
class DeepTree:
    """A decision tree with ``size`` nodes, compressed to two or three bytes per node.

    Nodes are stored in breadth-first order, so the children of the ``i``-th internal node are
    ``2i + 1`` and ``2i + 2``. Internal nodes store a feature index and a threshold (the highest bin
    routed left). Leaves store their class 1 probability.
    """

    depth: int
    size: int
    packed: bytes

    @classmethod
    def pack(
        cls,
        depth: int,
        features: np.ndarray,
        thresholds: np.ndarray,
        shares: np.ndarray,
    ) -> "DeepTree":
        """Serialize and compress the node arrays. ``shares`` holds each node's class 1 probability."""
        is_internal = features != LEAF
        arrays = (
            is_internal,
            features[is_internal].astype("<i4"),
            thresholds[is_internal].astype("u1"),
            shares[~is_internal].astype("<f8"),
        )
        return cls(
            depth,
            len(features),
            zlib.compress(b"".join(array.tobytes() for array in arrays)),
        )

    def vote(self, binned: np.ndarray) -> np.ndarray:
        """Return the class 1 probability of the leaf that each row reaches."""
        data = zlib.decompress(self.packed)
        num_splits = self.size // 2
        is_internal = np.frombuffer(data, bool, self.size)
        # Make traversal a no-op at leaves: each is its own left child, with a threshold no bin exceeds.
        left_children = np.arange(self.size)
        thresholds = np.full(self.size, 255, "u1")
        features = np.zeros(self.size, np.intp)
        features[is_internal] = np.frombuffer(data, "<i4", num_splits, self.size)
        thresholds[is_internal] = np.frombuffer(
            data, "u1", num_splits, self.size + 4 * num_splits
        )
        left_children[is_internal] = 2 * np.arange(num_splits) + 1
        probabilities = np.zeros(self.size)
        probabilities[~is_internal] = np.frombuffer(
            data, "<f8", offset=self.size + 5 * num_splits
        )

        active_rows = np.arange(len(binned))
        node_by_row = np.zeros(len(binned), np.intp)
        while len(active_rows):
            row_offsets = active_rows * binned.shape[1]
            node_ids = node_by_row.take(active_rows)
            for _ in range(5):
                node_ids = left_children.take(node_ids) + (
                    binned.take(row_offsets + features.take(node_ids))
                    > thresholds.take(node_ids)
                )
            node_by_row[active_rows] = node_ids
            active_rows = active_rows[is_internal.take(node_ids)]
        return probabilities.take(node_by_row)


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, given each feature's upper bin edges."""
    return np.ascontiguousarray(bins_by_feature(values, edges).T)


def bins_by_feature(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin values like ``to_bins``, but return one row per feature.

    With so few edges, counting those below each value is faster than a binary search.
    """
    binned = np.empty(values.shape[::-1], np.uint8)
    for feature_edges, column, feature_bins in zip(
        edges, values.T, binned, strict=True
    ):
        exceeds_edge = column.copy() > feature_edges[feature_edges < np.inf, None]
        exceeds_edge.view(np.uint8).sum(axis=0, dtype=np.uint8, out=feature_bins)
    return binned


def bootstrap_counts(
    row_keys: np.ndarray, seed: int, tree_index: int, sampling_rate: float
) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample.

    Counts are Poisson-distributed with mean ``sampling_rate`` (at most 1) and are deterministic for a
    given row key, seed and tree.
    """
    hashes = row_keys ^ np.random.SeedSequence([seed, tree_index]).generate_state(
        1, np.uint64
    )
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(multiplier)
    poisson_cdf = np.cumprod(
        [np.exp(-sampling_rate), *(sampling_rate / np.arange(1, 20))]
    ).cumsum()
    return poisson_cdf.searchsorted(hashes / 2.0**64).astype(np.uint8)


def grow(
    binned: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    rng: np.random.Generator,
    min_split_rows: int,
    max_depth: int,
) -> tuple[DeepTree, np.ndarray]:
    """Train a tree with ``counts`` as sample weights; return it and each feature's Gini impurity decrease.

    Each node evaluates only a few features, so ``binned`` is read in column-major order. It is not
    copied if it already has that layout.
    """
    (num_rows, num_features), num_bins = binned.shape, int(binned.max(initial=0)) + 1
    flat_bins = binned.ravel("F")
    features_per_node = int(np.ceil(np.sqrt(num_features)))
    active_rows = np.flatnonzero(counts)
    node_ids, num_nodes, levels, impurity_decrease = (
        np.zeros(len(active_rows), np.intp),
        1,
        [],
        np.zeros(num_features),
    )
    while num_nodes:
        classes, weights = labels.take(active_rows).astype(np.intp), counts.take(
            active_rows
        ).astype(float)
        neg_weight, pos_weight = np.bincount(
            classes * num_nodes + node_ids, weights, 2 * num_nodes
        ).reshape(2, num_nodes)
        features = np.full(num_nodes, LEAF)
        thresholds = np.zeros(num_nodes, np.intp)
        has_min_rows = np.bincount(node_ids, minlength=num_nodes) >= min_split_rows
        can_split = (
            (neg_weight > 0)
            & (pos_weight > 0)
            & has_min_rows
            & (len(levels) < max_depth)
        )
        levels.append(
            (features, thresholds, pos_weight / np.maximum(neg_weight + pos_weight, 1))
        )

        # Rows stay sorted by node, so each batch of nodes maps to a contiguous slice of rows.
        candidate_nodes, row_selector = np.flatnonzero(can_split), np.flatnonzero(
            can_split.take(node_ids)
        )
        active_rows, node_ids, classes, weights = (
            array.take(row_selector)
            for array in (active_rows, node_ids, classes, weights)
        )
        candidate_indices = (can_split.cumsum() - 1).take(node_ids)
        for start in range(0, len(candidate_nodes), _NODES_PER_STEP):
            batch_nodes = candidate_nodes[start : start + _NODES_PER_STEP]
            row_slice = slice(
                *candidate_indices.searchsorted([start, start + len(batch_nodes)])
            )
            sampled_features = (
                rng.random((len(batch_nodes), num_features))
                .argsort(axis=1)[:, :features_per_node]
                .T
            )
            local_node_ids = candidate_indices[row_slice] - start
            histogram_offsets = (
                classes[row_slice] * (num_bins * len(batch_nodes)) + local_node_ids
            )
            rows_per_node = np.bincount(local_node_ids)
            histograms = np.zeros((features_per_node, 2 * num_bins * len(batch_nodes)))
            for histogram, column_offsets in zip(
                histograms, sampled_features * num_rows, strict=True
            ):
                flat_indices = column_offsets.repeat(rows_per_node)
                flat_indices += active_rows[row_slice]
                np.multiply(
                    flat_bins.take(flat_indices),
                    np.intp(len(batch_nodes)),
                    out=flat_indices,
                )
                flat_indices += histogram_offsets
                np.add.at(histogram, flat_indices, weights[row_slice])
            best_indices, thresholds[batch_nodes], gains = _best_splits(
                histograms.reshape(features_per_node, 2, num_bins, len(batch_nodes))
            )
            best_features = sampled_features[best_indices, np.arange(len(batch_nodes))]
            features[batch_nodes] = np.where(gains > 0, best_features, LEAF)
            impurity_decrease += np.bincount(best_features, gains, num_features)

        is_internal = features != LEAF
        row_selector = is_internal.take(node_ids)
        active_rows, node_ids = active_rows[row_selector], node_ids[row_selector]
        goes_right = flat_bins.take(
            active_rows + num_rows * features.take(node_ids)
        ) > thresholds.take(node_ids)
        node_ids, num_nodes = 2 * (is_internal.cumsum() - 1).take(
            node_ids
        ) + goes_right, 2 * int(is_internal.sum())
        sort_order = node_ids.astype(np.min_scalar_type(num_nodes)).argsort(
            kind="stable"
        )
        active_rows, node_ids = active_rows.take(sort_order), node_ids.take(sort_order)
    return (
        DeepTree.pack(len(levels) - 1, *map(np.concatenate, zip(*levels, strict=True))),
        impurity_decrease,
    )


def _best_splits(histograms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sampled-feature index, threshold and Gini gain of each node's best split.

    ``histograms`` holds summed sample weights indexed by sampled feature, class, bin and node.
    """
    num_bins, num_nodes = histograms.shape[2:]
    for bin_index in range(1, num_bins):
        histograms[:, :, bin_index] += histograms[:, :, bin_index - 1]
    total_pos_weight = histograms[0, 1, -1]
    total_weight = histograms[0, :, -1].sum(axis=0)
    gains = np.empty((len(histograms), num_bins, num_nodes))
    for feature_gains, (left_neg_weight, left_pos_weight) in zip(
        gains, histograms, strict=True
    ):
        left_weight = left_neg_weight + left_pos_weight
        feature_gains[:] = np.square(
            left_pos_weight * total_weight - total_pos_weight * left_weight
        ) / np.maximum(left_weight * (total_weight - left_weight), 1)
    gains = gains.reshape(-1, num_nodes)
    best_indices = gains.argmax(axis=0)
    return (
        *np.divmod(best_indices, num_bins),
        2 * gains[best_indices, np.arange(num_nodes)] / total_weight,
    )
