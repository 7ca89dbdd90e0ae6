"""Link all 64-bit fingerprints within a Hamming distance using a self-join on a binary trie.

The join traverses pairs of nodes, counting the bits in which their paths differ, and prunes a pair as
soon as it exceeds a mismatch budget that grows with depth. Split the bits into ``d + 1`` blocks: if
two fingerprints differ in at most ``d`` bits, there is a starting block from which, in cyclic order,
the first ``i`` blocks contain fewer than ``i`` mismatches for every ``i`` (the pigeonring principle;
Qin and Xiao, 2018). Each starting block therefore gets its own trie, which allows no mismatches in
its first block, one in its first two, and so on. No links are missed, and because the top levels
require an exact match, the subtrees below them can run as independent tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

BITS = 64
MAX_ROOT_BITS = 16
LEAVES_PER_SUBTREE = 2_000
MAX_LEAVES_PER_SLICE = 5_000_000
PAIRS_PER_STEP = 1 << 14


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES_PER_SLICE
) -> DataFrame:
    """Return ``(node, root)`` edges that connect distinct fingerprints within ``max_distance``.

    Each task emits a spanning forest, which has the same connected components as all its matching
    pairs. A subtree with more than ``max_leaves`` leaves is split into slices of about that size, and
    each pair of slices is processed in a separate task.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    num_blocks = max_distance + 1
    target_bits = math.ceil(
        math.log2(max(2, fingerprints.count() / LEAVES_PER_SUBTREE))
    )
    root_bits = min(target_bits, BITS // num_blocks, MAX_ROOT_BITS)
    rotations = [BITS * block // num_blocks for block in range(num_blocks)]
    path_expr = (
        f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)"
    )
    leaves = fingerprints.select(
        "fingerprint", explode(lit(rotations)).alias("turn")
    ).selectExpr(
        "*",
        f"{path_expr} AS path",
        f"shiftrightunsigned({path_expr}, {BITS - root_bits}) AS subtree",
    )

    def join_subtree(table: pa.Table) -> pa.Table:
        rotation = table["turn"][0].as_py()
        budgets = np.roll(np.isin(np.arange(BITS), rotations), -rotation).cumsum() - 1
        paths = table["path"].to_numpy().view(np.uint64)
        order = paths.argsort()
        nodes = table["fingerprint"].to_numpy()[order]
        components = _join_trie(paths[order], budgets, root_bits)
        roots = nodes.copy()
        np.minimum.at(roots, components, nodes)
        is_non_root = roots[components] != nodes
        return pa.table(
            {"node": nodes[is_non_root], "root": roots[components][is_non_root]}
        )

    tasks = _with_slice_pairs(leaves, max_leaves).groupBy("turn", "subtree", "slices")
    return tasks.applyInArrow(join_subtree, "node long, root long")


def _with_slice_pairs(leaves: DataFrame, max_leaves: int) -> DataFrame:
    # There are at most 2 ** MAX_ROOT_BITS rows per trie, so the broadcast size is bounded.
    oversized_subtrees = (
        leaves.groupBy("turn", "subtree").count().filter(col("count") > max_leaves)
    )
    num_slices = coalesce(ceil(col("count") / max_leaves), lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    pairs = transform(
        sequence(lit(0), num_slices - 1), lambda n: sort_array(array(slice_id, n))
    )
    with_counts = leaves.join(
        broadcast(oversized_subtrees), ["turn", "subtree"], "left"
    )
    return with_counts.select(*leaves.columns, explode(pairs).alias("slices"))


def _join_trie(paths: np.ndarray, budgets: np.ndarray, root_depth: int) -> np.ndarray:
    """Return the connected component id for each of the sorted, distinct ``paths``.

    A node is a range of ``paths``. Each column of ``pairs`` holds the start and end of two nodes and
    their running mismatch count. The traversal is depth-first in bounded batches, which keeps memory
    low and finds links early. Pairs whose leaves are all already connected are skipped, avoiding
    quadratic cost on dense clusters.
    """
    components = runs = np.arange(len(paths))
    stack = [(root_depth, np.array([[0], [len(paths)], [0], [len(paths)], [0]]))]
    pending_links, num_pending = [], 0
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        is_connected = (components[a] == components[b]) & (runs[a] == runs[a_end - 1])
        is_connected &= runs[b] == runs[b_end - 1]
        # Single-leaf nodes cannot branch further, so compute their full Hamming distance directly.
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        is_match = (
            is_leaf_pair
            & ~is_connected
            & (np.bitwise_count(paths[a] ^ paths[b]) <= budgets[-1])
        )
        pending_links.append(np.stack([a[is_match], b[is_match]]))
        num_pending += is_match.sum()
        if num_pending > len(paths) // 4:
            components = _union_groups(components, np.hstack(pending_links))
            runs = np.cumsum(np.diff(components, prepend=0) != 0)
            pending_links, num_pending = [], 0
        if (should_expand := ~(is_connected | is_leaf_pair)).any():
            children = _child_pairs(
                paths, pairs[:, should_expand], depth, budgets[depth]
            )
            for start in range(0, children.shape[1], PAIRS_PER_STEP):
                stack.append((depth + 1, children[:, start : start + PAIRS_PER_STEP]))
    return (
        _union_groups(components, np.hstack(pending_links))
        if pending_links
        else components
    )


def _child_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Return the non-empty child pairs within the mismatch budget, without symmetric duplicates."""
    a, a_end, b, b_end, mismatches = pairs
    shift = np.uint64(BITS - 1 - depth)
    a_mid, b_mid = (
        paths.searchsorted((paths[node] >> shift | 1) << shift) for node in (a, b)
    )
    children = np.hstack(
        [
            [a, a_mid, b, b_mid, mismatches],
            [a_mid, a_end, b_mid, b_end, mismatches],
            [a, a_mid, b_mid, b_end, mismatches + 1],
            [a_mid, a_end, b, b_mid, mismatches + 1],
        ]
    )
    a, a_end, b, b_end, mismatches = children
    return children[:, (mismatches <= budget) & (a < a_end) & (b < b_end) & (a <= b)]


def _union_groups(components: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Merge the components at both ends of each link, labelling each by its lowest member index."""
    components = components.copy()
    while ((endpoints := components[links])[0] != endpoints[1]).any():
        np.minimum.at(components, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := components[components]) != components).any():
            components = grandparents
    return components
