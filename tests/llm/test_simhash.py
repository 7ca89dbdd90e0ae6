"""Tests for SimHash, the Hamming trie join and connected components against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.hamming_trie import hamming_links
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.sources.small_tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance):
    bits = fingerprints.view(np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )
    return zip(fingerprints[left].tolist(), fingerprints[right].tolist())


@pytest.mark.parametrize(
    ("distance", "max_leaves"), [(4, 10_000), (4, 500), (1, 10_000), (6, 10_000)]
)
def test_trie_join_matches_brute_force_components_with_few_edges(
    spark, distance, max_leaves
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(1_000):
        centre = rng.getrandbits(64)
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints |= {centre ^ rng.getrandbits(11) << 20 for _ in range(1_000)}
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )

    edges = hamming_links(fingerprints_df, distance, max_leaves).distinct().collect()
    nodes = fingerprints.tolist()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(
        nodes, find_pairs_within_distance(fingerprints, distance)
    )
    assert len(edges) < 5 * len(fingerprints)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-20, 20), 14)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])]
    edges += [(1_000, n) for n in range(100, 300)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, root long")
    ).collect()
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_query_matches_brute_force_on_duplicates_and_edge_cases(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One two"),
        (2, "one\tTWO\n"),
        (3, "É"),
        (4, "é"),
        (5, "a\xa0b c"),
    ]
    for n in range(10, 50):
        rows.append((n, f"{generate_text(n % 8, 900)} {generate_text(n, n % 5)}"))
    create_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.near_duplicates(spark, str(tmp_path)).collect()

    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(np.array(fingerprints, np.uint64), 4)
    )
    expected = Counter()
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        group = [
            n
            for (n, _), other in zip(rows, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        canonical_id = min((n for n in group if n is not None), default=None)
        expected[
            doc_id,
            f"{fingerprint:016x}",
            canonical_id,
            len(group),
            doc_id == canonical_id,
        ] += 1
    assert Counter(map(tuple, actual)) == expected
    assert len(set(fingerprints)) > len(set(roots.values())) + 5


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents(spark, [])).count() == 0
