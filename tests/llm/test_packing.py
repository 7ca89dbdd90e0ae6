"""Tests for token ID parity with the reference tokenizer and lossless sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    partition_into_pools,
    pack_documents,
    plan_steps,
)
from riskloom.llm.token_ids import CachingTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text
from tests.support import get_data_dir, read_arrow, collect_sorted_rows


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(texts, name=TOKENIZER_FILE):
    encoded = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0 　'.,1é²ªß中😀́",
        "  ",
        "'s",
        "'ll",
        "The",
        "re",
        "x9",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += ["a <|endoftext|> b", "".join(map(chr, range(0x300))), ""]
    actual = CachingTokenizer(read_tokenizer_definition(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == reference_token_ids(texts, name)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(1, 80), max_size=60),
    st.sampled_from([(8, 16, 32), (32,), (4, 64)]),
    st.integers(1, 4),
)
def test_packs_each_token_once_with_at_most_one_partial_window_per_tier(
    lengths, tiers, windows_per_step
):
    token_counts = Counter()
    partial_windows = Counter()
    costs = defaultdict(list)
    for tier, windows in plan_steps(lengths, tiers, windows_per_step):
        assert 0 < len(windows) <= windows_per_step
        for window in windows:
            num_tokens = sum(piece.length for piece in window)
            assert 0 < num_tokens <= tier and all(piece.length for piece in window)
            partial_windows[tier] += num_tokens < tier
            costs[tier].append(sum(piece.length**2 for piece in window))
            token_counts.update(
                (p.document, p.start + n) for p in window for n in range(p.length)
            )
    assert token_counts == Counter(
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    )
    assert all(count <= 1 for count in partial_windows.values())
    assert all(
        tier_costs == sorted(tier_costs, reverse=True) for tier_costs in costs.values()
    )


def test_long_windows_are_filled_from_shorter_tiers_without_splitting():
    steps = plan_steps([24, 20, 12, 8, 8, 5, 3], (8, 16, 32), 2)
    layout = [
        (tier, [[piece.length for piece in window] for window in step])
        for tier, step in steps
    ]
    assert layout == [(32, [[24, 8], [20, 12]]), (8, [[8], [5, 3]])]


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 7 * n)) for n in range(150)]
    docs = create_documents(spark, rows)
    pieces = pack_documents(docs, bytes_per_pool=200_000)
    assert collect_sorted_rows(pieces) == collect_sorted_rows(
        pack_documents(docs.repartition(7), bytes_per_pool=200_000)
    )
    sequences = assemble_sequences(pieces).collect()
    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    )
    assert token_counts == Counter(
        n
        for ids in reference_token_ids([text or "" for _, text in rows])
        for n in [*ids, 1]
    )
    assert all(
        row.offsets[0] == 0 and len(row.ids) <= 4 * row.tier for row in sequences
    )
    assert pack_documents(create_documents(spark, [])).count() == 0
    assert (
        pack_documents(create_documents(spark, [(1, None)])).first().ids == b"\1\0\0\0"
    )


def test_heavily_duplicated_rows_are_preserved_and_balanced_across_pools(spark):
    rows = [(n, generate_text(n, 20)) for n in range(3_000)]
    rows += (
        [(7, generate_text(7, 20))] * 2_000
        + [(None, "")] * 5_000
        + [(8, generate_text(8, 3_000))] * 2
    )
    pooled_rows = partition_into_pools(
        create_documents(spark, rows).select("doc_id", "text"), 20_000
    ).collect()
    assert Counter((row.doc_id, row.text) for row in pooled_rows) == Counter(rows)
    pool_sizes = Counter(row.pool for row in pooled_rows)
    assert len(pool_sizes) > 30 and max(pool_sizes.values()) < 1.5 * len(rows) / len(
        pool_sizes
    )


def test_query_packs_all_tokens_contiguously_with_little_padding(spark):
    data_dir = get_data_dir("sf0.01")
    docs = read_arrow(data_dir, "documents").to_pydict()
    pieces = queries.packed_pieces(spark, data_dir).toPandas()
    pieces_by_doc = pieces.sort_values("start").groupby("doc_id")
    for doc_id, reference_ids in zip(docs["doc_id"], reference_token_ids(docs["text"])):
        ids = np.array([*reference_ids, 1], "<u4")
        doc_pieces = pieces_by_doc.get_group(doc_id)
        assert [*doc_pieces.start, len(ids)] == [0, *accumulate(doc_pieces.length)]
        for piece in doc_pieces.itertuples():
            assert piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
    total_padded_length = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        *offsets, num_tokens = 0, *accumulate(sequence.length)
        assert list(sequence.offset) == offsets and num_tokens <= 2048
        total_padded_length += num_tokens if num_tokens.bit_count() == 1 else 2048
    assert (
        pieces.length.sum() > 0.99 * total_padded_length and pieces.tier.nunique() > 1
    )
