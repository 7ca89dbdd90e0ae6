"""Spatial partitioning by cluster centre, for high-dimensional nearest-neighbour search.

With hundreds of features, an axis-aligned split separates most rows from their neighbours. Clustering
uses all features at once, so far fewer rows need to search other cells (the k-means tree of Muja and
Lowe, 2014).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from riskloom.operators.cells import LEAF, SplitTree

_LLOYD_STEPS = 8


@dataclass(frozen=True)
class CentreTree:
    """A k-means tree whose leaves partition the space into cells, each identified by its node index.

    Node ``i`` has ``children[i]`` children starting at index ``first[i]``, and routes a point to the
    child with the nearest ``centre``.
    """

    children: np.ndarray
    first: np.ndarray
    centre: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, target_size: int, min_size: int) -> "CentreTree":
        """Cluster into cells of about ``target_size`` points, between ``min_size`` and twice the target.

        A cell is larger only if duplicate points prevent it from being split.
        """
        node_rows = [np.arange(len(points))]
        centres = [np.zeros(points.shape[1])]
        nodes = []
        for rows in node_rows:
            child_centres = (
                _cluster(points[rows], target_size, min_size)
                if len(rows) > 2 * target_size or not nodes
                else []
            )
            nodes.append((len(child_centres), len(node_rows)))
            if len(child_centres):
                assignments = _excess_squared_distances(
                    points[rows], child_centres
                ).argmin(axis=1)
                node_rows.extend(
                    rows[assignments == child] for child in range(len(child_centres))
                )
                centres.extend(child_centres)
        return cls(*np.array(nodes).T, np.array(centres))

    def graft(self, subtrees: Mapping[int, "CentreTree"]) -> "CentreTree":
        """Return a new tree with the given leaf cells replaced by their subtrees."""
        children = [self.children.copy()]
        first = [self.first.copy()]
        centre = [self.centre]
        last_node = len(self.first) - 1
        for cell, subtree in subtrees.items():
            children[0][cell], first[0][cell] = (
                subtree.children[0],
                subtree.first[0] + last_node,
            )
            children.append(subtree.children[1:])
            first.append(subtree.first[1:] + last_node)
            centre.append(subtree.centre[1:])
            last_node += len(subtree.first) - 1
        return CentreTree(*map(np.concatenate, (children, first, centre)))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        rows, cells, _ = self.cells_within(points, np.full(len(points), -1))
        return cells[rows.argsort()]

    def cells_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(point, cell, distance lower bound)`` arrays for cells that may be within the radius.

        A point's own cell is always included. The bound holds because any other cell lies beyond the
        hyperplane halfway between its centre and the centre nearest to the point.
        """
        stack = [(0, np.arange(len(points)), np.zeros(len(points)))]
        results = []
        while stack:
            node, rows, lower_bound = stack.pop()
            if not self.children[node] or not len(rows):
                results.append((rows, np.full(len(rows), node), lower_bound))
                continue
            centres = self.centre[self.first[node] :][: self.children[node]]
            excess = _excess_squared_distances(points[rows], centres)
            assignments = excess.argmin(axis=1)
            centre_dist = np.sqrt(_excess_squared_distances(centres, centres))[
                assignments
            ]
            child_bounds = np.maximum(
                lower_bound[:, None],
                excess / np.where(centre_dist > 0, 2 * centre_dist, np.inf),
            )
            should_visit = child_bounds <= radius[rows, None]
            should_visit[np.arange(len(rows)), assignments] = True
            for child in np.flatnonzero(should_visit.any(axis=0)):
                mask = should_visit[:, child]
                stack.append(
                    (self.first[node] + child, rows[mask], child_bounds[mask, child])
                )
        return tuple(map(np.concatenate, zip(*results, strict=True)))


def _cluster(points: np.ndarray, size: int, min_size: int) -> np.ndarray:
    """Run k-means and return about one centre per ``size`` points, each with at least ``min_size`` points.

    The result is empty if the points cannot be split.
    """
    if len(points) <= size:
        return points[:0]
    rng = np.random.default_rng(0)
    centres = rng.choice(points, -(-len(points) // size), replace=False)
    for _ in range(_LLOYD_STEPS):
        assignments = _excess_squared_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in np.unique(assignments)
            ]
        )
    # Add jitter so that no grid-aligned point lies exactly on a boundary, where rounding would pick its cell.
    centres += 1e-6 * points.std(axis=0) * rng.standard_normal(centres.shape)
    sizes = np.bincount(
        _excess_squared_distances(points, centres).argmin(axis=1),
        minlength=len(centres),
    )
    return (
        centres[sizes >= min_size]
        if (sizes >= min_size).sum() > 1
        else _centres_from_axis_split(points, min_size)
    )


def _centres_from_axis_split(points: np.ndarray, min_size: int) -> np.ndarray:
    """Return two centres that reproduce an axis-aligned split, or an empty array if that fails.

    This is the fallback for when outliers capture all but one of the k-means centres.
    """
    split_tree = SplitTree.grow(points, len(points) - 1, min_size)
    if (axis := split_tree.axis[0]) == LEAF:
        return points[:0]
    centres = np.tile(np.median(points, axis=0), (2, 1))
    goes_left = points[:, axis] <= split_tree.cut[0]
    centres[:, axis] = points[goes_left, axis].max(), points[~goes_left, axis].min()
    return (
        centres
        if np.array_equal(
            _excess_squared_distances(points, centres).argmin(axis=1), ~goes_left
        )
        else points[:0]
    )


def _excess_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to each centre, minus that to its nearest centre."""
    offsets = centres - centres[0]
    relative_sq_dist = (
        np.square(offsets).sum(axis=1) - 2 * (points - centres[0]) @ offsets.T
    )
    return relative_sq_dist - relative_sq_dist.min(axis=1, keepdims=True)
