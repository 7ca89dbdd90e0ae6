"""Test greedy string tiling against a brute-force reference, and detection of benchmark leaks."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.decontamination import contamination_report, find_leaks, greedy_tiles
from riskloom.sources.small_tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text
from tests.support import get_data_dir, read_arrow


def reference_tiles(item, text, min_match):
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []

    def match_length(i, j):
        return 1 + match_length(i + 1, j + 1) if item[i] == text[j] else 0

    while True:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        )
        if -neg_length < min_match:
            return sorted(tiles)
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], text[j : j - neg_length] = ["used"] * -neg_length, [
            "marked"
        ] * -neg_length


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


@settings(deadline=None, max_examples=200, database=None)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_matches_brute_force_reference(item, text, min_match):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_tiles(item, text, min_match)


def test_finds_all_pairs_when_many_items_share_seeds(spark):
    items = [(n, generate_text(n, 4 + n, vocabulary=4)) for n in range(20)]
    rows = [(n, generate_text(-n, 25, vocabulary=5)) for n in range(1, 60)]
    leaks = find_leaks(
        create_documents(spark, rows), create_benchmark_df(spark, items), min_match=3
    )
    expected = {}
    for doc_id, text in rows:
        for item_id, item in items:
            covered_words = sum(
                size for _, _, size in reference_tiles(item.split(), text.split(), 3)
            )
            if covered_words >= len(item.split()) / 2:
                expected[doc_id, item_id] = covered_words / len(item.split())
    assert {
        (row.key.doc_id, row.item_id): row.coverage for row in leaks.collect()
    } == expected
    assert 50 < len(expected) < 1_000


def test_detects_reordered_and_edited_passages_among_edge_case_rows(spark):
    sentences = [generate_text(n, 8) for n in range(5)]
    item = ". ".join(sentences)
    shuffled = random.Random(3).sample(sentences, 5)
    rows = [
        (1, f"😀 {item.upper()}!"),
        (2, f" {generate_text(10, 50)} ".join(shuffled)),
        (
            3,
            " ".join(
                "edit" if n % 10 == 9 else word for n, word in enumerate(item.split())
            ),
        ),
        (4, f"{generate_text(11, 50)} {sentences[0]}"),
        (None, f"{generate_text(12, 100_000)} {item}"),
        *[(5, item)] * 2,
    ]
    items = create_benchmark_df(
        spark, [(7, item), (7, item), (8, None), (None, "too short")]
    )
    report = contamination_report(
        create_documents(spark, rows + EDGE_CASE_ROWS), items
    ).collect()
    assert len(report) == len(rows + EDGE_CASE_ROWS)
    contaminated = Counter(
        (row.doc_id, row.coverage, len(row.leaks)) for row in report if row.contaminated
    )
    assert contaminated == {
        (1, 1, 1): 1,
        (2, 1, 1): 1,
        (3, 0.9, 1): 1,
        (None, 1, 1): 1,
        (5, 1, 1): 2,
    }
    (leak,) = next(row.leaks for row in report if row.doc_id == 1)
    assert (leak.item_id, *map(tuple, leak.tiles)) == (7, (2, 2 + len(item), 0, 40))


def test_document_containing_entire_benchmark_has_one_tile_per_item(spark):
    items = [(n, generate_text(n, 12)) for n in range(12_000)]
    document = "\n".join(text for _, text in items)
    leaks = find_leaks(
        create_documents(spark, [(1, document), (2, generate_text(-1, 3))]),
        create_benchmark_df(spark, items),
    ).collect()
    matches = [
        (row.item_id, document[tile.start : tile.end])
        for row in leaks
        for tile in row.tiles
    ]
    assert sorted(matches) == items and {row.key.doc_id for row in leaks} == {1}


def test_handles_empty_documents_or_benchmark(spark):
    docs = create_documents(spark, [(1, generate_text(1, 9))])
    items = create_benchmark_df(spark, [(1, generate_text(1, 9))])
    assert [
        row.contaminated for row in contamination_report(docs, items.limit(0)).collect()
    ] == [False]
    assert contamination_report(docs.limit(0), items).count() == 0


def test_query_flags_only_documents_containing_benchmark_items(spark):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    folder = get_data_dir("sf0.01")
    items = [normalize_text(row) for row in read_arrow(folder, "benchmark").to_pylist()]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_arrow(folder, "documents").to_pylist()
    }
    actual = dict(
        queries.benchmark_contamination(spark, folder)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())
