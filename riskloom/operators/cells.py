"""Spatial partitioning and per-cell search routines used by nearest-neighbour search tasks."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

Extent = tuple[np.ndarray, np.ndarray]

LEAF = -1

_ROWS_PER_BLOCK = 512
_QUERY_VALUES_PER_STEP = 400_000
_PAIRS_PER_STEP = 250_000
_ROUNDING_MARGIN = 1 + 1e-9

# Above this many features, a block's bounding box prunes too few queries to be worth checking.
_MAX_WIDTH_FOR_BOXES = 64


@dataclass(frozen=True)
class SplitTree:
    """A k-d tree whose leaves partition the space into cells, each identified by its node index.

    Node ``i`` routes a point to node ``left[i]`` if coordinate ``axis[i]`` is at most ``cut[i]``,
    and to node ``left[i] + 1`` otherwise.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, max_size: int, min_size: int) -> "SplitTree":
        """Bisect cells larger than ``max_size`` wherever both children get at least ``min_size`` points."""
        node_rows, nodes = [np.arange(len(points))], []
        for rows in node_rows:
            split = (
                _find_balanced_split(points[rows], min_size)
                if len(rows) > max_size
                else None
            )
            if split is None:
                nodes.append((LEAF, 0.0, LEAF))
                continue
            nodes.append((*split, len(node_rows)))
            goes_left = points[rows, split[0]] <= split[1]
            node_rows.extend((rows[goes_left], rows[~goes_left]))
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def graft(self, subtrees: Mapping[int, "SplitTree"]) -> "SplitTree":
        """Return a new tree with the given leaf cells replaced by their subtrees."""
        axis = [self.axis.copy()]
        cut = [self.cut.copy()]
        left = [self.left.copy()]
        last_node = len(self.axis) - 1
        for cell, subtree in subtrees.items():
            fields = (
                (axis, subtree.axis),
                (cut, subtree.cut),
                (left, subtree.left + last_node),
            )
            for arrays, values in fields:
                arrays[0][cell] = values[0]
                arrays.append(values[1:])
            last_node += len(subtree.axis) - 1
        return SplitTree(*map(np.concatenate, (axis, cut, left)))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        cells = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.axis[cells[rows]] != LEAF]):
            node = cells[rows]
            cells[rows] = self.left[node] + (
                points[rows, self.axis[node]] > self.cut[node]
            )
        return cells

    def cells_within(
        self, points: np.ndarray, radius: np.ndarray, extent: Extent
    ) -> tuple[np.ndarray, ...]:
        """Return ``(point, cell, distance to cell)`` arrays for all cells within each point's radius."""
        sq_radius = np.square(radius) * _ROUNDING_MARGIN
        low, high = extent
        rows = np.arange(len(points))
        node = np.zeros_like(rows)
        sq_dist = np.zeros(len(rows))
        results = []
        while True:
            is_leaf = self.axis[node] == LEAF
            results.append((rows[is_leaf], node[is_leaf], np.sqrt(sq_dist[is_leaf])))
            if is_leaf.all():
                return tuple(map(np.concatenate, zip(*results, strict=True)))
            rows = rows[~is_leaf]
            node = node[~is_leaf]
            sq_dist = sq_dist[~is_leaf]
            value = points[rows, self.axis[node]]
            cut = self.cut[node]
            left = self.left[node]
            axis_offset = value - np.clip(value, low[node], high[node])
            far_sq_dist = sq_dist + (np.square(value - cut) - np.square(axis_offset))
            visit_far = far_sq_dist <= sq_radius[rows]
            node = np.concatenate(
                [left + (value > cut), (left + (value <= cut))[visit_far]]
            )
            rows = np.concatenate([rows, rows[visit_far]])
            sq_dist = np.concatenate([sq_dist, far_sq_dist[visit_far]])

    def extent(self) -> Extent:
        """Return the lower and upper bounds of each node's region along its split axis."""
        num_nodes = len(self.axis)
        low = np.full(num_nodes, -np.inf)
        high = np.full(num_nodes, np.inf)
        parent = np.zeros(num_nodes, int)
        node = child = np.flatnonzero(self.axis != LEAF)
        parent[self.left[node]] = parent[self.left[node] + 1] = node
        while child.any():
            node, child = node[child > 0], child[child > 0]
            ancestor = parent[child]
            cut = np.where(
                self.axis[ancestor] == self.axis[node], self.cut[ancestor], np.nan
            )
            is_left_child = self.left[ancestor] == child
            high[node] = np.fmin(high[node], np.where(is_left_child, cut, np.nan))
            low[node] = np.fmax(low[node], np.where(is_left_child, np.nan, cut))
            child = ancestor
        return low, high


def to_matrix(vectors: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    """View an Arrow column of equal-length lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), num_features)


def to_list_array(
    parent_indices: np.ndarray, size: int, fields: Mapping[str, object]
) -> pa.ListArray:
    """Group records into ``size`` lists by ``parent_indices``, which must be in ascending order."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(size + 1)), records
    )


def nearest(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return ``(query, point, distance)`` arrays for each query's ``k`` nearest points within its radius.

    Results are sorted by query index, then distance, then point index.
    """
    tree = SplitTree.grow(points, _ROWS_PER_BLOCK, k)
    blocks = {
        cell: _Block(points, rows, k)
        for cell, rows in _group_indices(tree.cell_of(points))
    }
    results = []
    batch_size = max(_QUERY_VALUES_PER_STEP // points.shape[1], 1)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        query_idx, point_idx = _find_candidate_pairs(
            queries[batch], radius[batch], tree, blocks, k
        )
        query_idx += start
        distance = _distances(queries, query_idx, points, point_idx)
        order = np.lexsort((point_idx, distance, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[(rank < k) & (distance[order] <= radius[query_idx[order]])]
        results.append((query_idx[top_k], point_idx[top_k], distance[top_k]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


class _Block:
    """A subset of points with its bounding box and a precomputed matrix for pairwise distances."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, k: int):
        self.rows = _first_copies(points, rows, k)
        block_points = points[self.rows]
        norms = _squared_norms(block_points)
        self.low = block_points.min(axis=0)
        self.high = block_points.max(axis=0)
        self.largest_norm = norms.max()
        self.factors = np.vstack(
            [-2 * block_points.T, norms, np.ones(len(block_points))]
        )


def _find_candidate_pairs(
    queries: np.ndarray,
    radius: np.ndarray,
    tree: SplitTree,
    blocks: Mapping[int, _Block],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate ``(query, point)`` pairs using matrix products, with a tolerance for rounding error.

    ``bound`` is each query's squared search radius. It tightens whenever a block has ``k`` closer points.
    """
    query_norms = _squared_norms(queries)
    max_point_norm = max(block.largest_norm for block in blocks.values())
    tolerance = (
        8
        * (queries.shape[1] + 2)
        * np.finfo(float).eps
        * (query_norms.max() + max_point_norm)
    )
    bound = np.square(radius) + tolerance
    augmented_queries = np.column_stack([queries, np.ones(len(queries)), query_norms])
    pairs = []

    def search_block(query_indices: np.ndarray, block: _Block) -> None:
        size = len(block.rows)
        for batch in np.array_split(
            query_indices, len(query_indices) * size // _PAIRS_PER_STEP + 1
        ):
            sq_dist = augmented_queries.take(batch, axis=0) @ block.factors
            unbounded = np.isinf(bound[batch])
            if size >= k and unbounded.any():
                bound[batch[unbounded]] = (
                    np.partition(sq_dist[unbounded], k - 1)[:, k - 1] + tolerance
                )
            row, column = np.divmod(np.flatnonzero(sq_dist <= bound[batch, None]), size)
            if len(
                to_tighten := np.flatnonzero(
                    (np.bincount(row, minlength=len(batch)) >= k) & ~unbounded
                )
            ):
                bound[batch[to_tighten]] = (
                    np.partition(sq_dist[to_tighten], k - 1)[:, k - 1] + tolerance
                )
            within_bound = sq_dist[row, column] <= bound[batch[row]]
            row = row[within_bound]
            column = column[within_bound]
            pairs.append((batch[row], block.rows[column], sq_dist[row, column]))

    query_cells = tree.cell_of(queries)
    for cell, indices in _group_indices(query_cells):
        search_block(indices, blocks[cell])
    rows, cells, _ = tree.cells_within(queries, np.sqrt(bound), tree.extent())
    is_other_cell = cells != query_cells[rows]
    rows = rows[is_other_cell]
    for cell, positions in _group_indices(cells[is_other_cell]):
        indices, block = rows[positions], blocks[cell]
        if queries.shape[1] <= _MAX_WIDTH_FOR_BOXES:
            vectors = queries.take(indices, axis=0)
            indices = indices[
                _squared_norms(vectors - np.clip(vectors, block.low, block.high))
                <= bound[indices]
            ]
        search_block(indices, block)
    query_idx, point_idx, sq_dist = map(np.concatenate, zip(*pairs, strict=True))
    within_final_bound = sq_dist <= bound[query_idx]
    return query_idx[within_final_bound], point_idx[within_final_bound]


def _distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    points: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's exact distance, batching to limit memory since ties can produce many pairs."""
    num_batches = len(query_idx) * points.shape[1] // _QUERY_VALUES_PER_STEP + 1
    batches = zip(
        np.array_split(query_idx, num_batches),
        np.array_split(point_idx, num_batches),
        strict=True,
    )
    sq_diffs = (
        np.square(queries[query_batch] - points[point_batch])
        for query_batch, point_batch in batches
    )
    return np.concatenate(
        [np.sqrt(sq_diff.cumsum(axis=1)[:, -1]) for sq_diff in sq_diffs]
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _find_balanced_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Return the ``(axis, cut)`` closest to the median of the highest-variance splittable axis, if any."""
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= min_size) & (candidates <= len(values) - min_size)
        ]
        if len(candidates):
            split_idx = candidates[np.abs(2 * candidates - len(values)).argmin()]
            below, above = values[split_idx - 1 : split_idx + 1]
            return axis, min((below + above) / 2, np.nextafter(above, below))
    return None


def _first_copies(points: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Drop duplicates of a point beyond the first ``k``, as they can never be among the ``k`` nearest."""
    block_points = np.ascontiguousarray(points[rows] + 0.0)
    keys = block_points.view(f"V{block_points[0].nbytes}").ravel()
    order = keys.argsort(kind="stable")
    return np.delete(rows, order[k:][keys[order[k:]] == keys[order[:-k]]])


def _group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct label with the indices at which it occurs, in ascending order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts)[1:], strict=True)
