"""Tests for shard lookup table balance and stability, and for shard file round trips."""

import re
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.sharding import ShardTable
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, get_physical_plan
from tests.support import get_data_dir, read_arrow, collect_sorted_rows


def test_slot_allocation_is_balanced_and_respects_weights():
    assert (
        sorted(Counter(ShardTable.fill(range(10), 1009).owners).values())
        == [100] + [101] * 9
    )
    assert Counter(ShardTable.fill({7: 3, 2: 1}, 101).owners) == {7: 75, 2: 26}
    assert ShardTable.fill([3, 1, 2], 101) == ShardTable.fill([1, 2, 3], 101)


@pytest.mark.parametrize(
    ("shards", "size"), [([], 101), ([1], 100), (range(8), 7), ({1: 0}, 7)]
)
def test_rejects_invalid_table_parameters(shards, size):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, size)


def test_duplicate_texts_are_balanced_and_adding_a_shard_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'one text' AS text")
    table = ShardTable.fill(range(20))
    sharded_df = table.place(docs)
    assert not re.search(
        "Python|Arrow|RDD|Exchange hash", get_physical_plan(sharded_df)
    )
    rows = sharded_df.collect()
    assert all(table.owners[row.slot] == row.shard for row in rows)
    assert all(
        880 < size < 1_120 for size in Counter(row.shard for row in rows).values()
    )
    target_shards = [
        row.new_shard for row in ShardTable.fill(range(21)).moves(sharded_df).collect()
    ]
    assert 800 < target_shards.count(20) <= len(target_shards) < 1_200


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_rows_round_trip_through_shard_files(spark, tmp_path, rows):
    docs = create_documents(spark, rows)
    written_df = ShardTable.fill(range(4), 401).write(docs, f"{tmp_path}/shards")
    assert collect_sorted_rows(written_df.drop("slot", "shard")) == collect_sorted_rows(
        docs.drop("slot", "shard")
    )
    assert written_df.filter("doc_id = 9006").select(
        "shard"
    ).distinct().count() == bool(rows)


def test_query_assigns_every_document_to_a_shard(spark):
    data_dir = get_data_dir("sf0.01")
    actual = queries.sharded_documents(spark, data_dir).toArrow().sort_by("doc_id")
    assert actual["text"] == read_arrow(data_dir, "documents").sort_by("doc_id")["text"]
    assert set(actual["shard"].to_pylist()) == set(range(queries.SHARDS))
