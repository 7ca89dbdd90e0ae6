"""Pack tokenized documents into sequences of several lengths (based on Yao et al., 2025).

Each document is assigned to the shortest tier it fits in, so short documents avoid the attention
cost of a long context window. Tiers are packed from longest to shortest, and unused space in a tier's
windows is filled from the shorter tiers. The sequences of each tier are then batched into steps of
similar attention cost to balance the load across replicas.

Documents are hash-partitioned into pools of a few megabytes, which are packed independently. This is
the only shuffle of the full text. It also mixes the sources and makes the result independent of the
input partitioning.
"""

import os
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.llm.documents import text_or_empty
from riskloom.llm.token_ids import CachingTokenizer
from riskloom.operators.joins import broadcast_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"
TIERS = (512, 1024, 2048)
END_OF_DOCUMENT = 1
SEQUENCES_PER_STEP = 8
BYTES_PER_POOL = 2_000_000
POOLS_PER_TASK = 32

_BYTES_PER_ROW = 16
_IDS_PER_POOL = 1 << 32
_LAYOUT_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)


class Piece(NamedTuple):
    """A contiguous range of tokens from one document in a pool. Pieces sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    tiers: Sequence[int] = TIERS,
    sequences_per_step: int = SEQUENCES_PER_STEP,
    bytes_per_pool: int = BYTES_PER_POOL,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Each document gets an end-of-document token, and every token belongs to exactly one piece.
    A row has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, the sequence's ``tier`` and
    ``step_id``, and the token ``ids`` as little-endian 32-bit integers. At most one sequence per tier
    and pool is shorter than its tier. Null or empty text yields only the end-of-document token, and
    duplicate rows are packed once per occurrence. Ties are broken by id, then text.

    The tokenizer file is read on the driver, by default from ``$TOKENIZER_DIR``.
    """
    if not tiers or min(*tiers, sequences_per_step, bytes_per_pool) < 1:
        raise ValueError(
            "tiers, sequences_per_step and bytes_per_pool must be positive"
        )
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = docs.select("doc_id", text_or_empty())
    # Initialised once per task so that all pools in the task share the word cache.
    tokenizer = []

    def pack_pool(table: pa.Table) -> pa.Table:
        if not tokenizer:
            tokenizer.append(CachingTokenizer(tokenizer_json.value))
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        eod_token = np.array([END_OF_DOCUMENT], "<u4")
        token_ids = [
            np.append(ids, eod_token)
            for ids in tokenizer[0].encode(table["text"].combine_chunks())
        ]
        # Workers are reused across tasks, and Arrow would otherwise retain old cache buffers.
        pa.default_memory_pool().release_unused()
        first_id = table["pool"][0].as_py() * _IDS_PER_POOL
        rows = np.array(
            list(
                _compute_layout(
                    [*map(len, token_ids)], tiers, sequences_per_step, first_id
                )
            )
        )
        piece_bytes = [
            token_ids[i][start : start + length].tobytes()
            for i, start, length in rows[:, :3]
        ]
        columns = [
            table["doc_id"].take(rows[:, 0]),
            *rows.T[1:],
            pa.array(piece_bytes, pa.binary()),
        ]
        return pa.table(columns, names=["doc_id", *_LAYOUT_COLUMNS, "ids"])

    layout_ddl = ", ".join(f"{name} long" for name in _LAYOUT_COLUMNS)
    schema = f"doc_id {texts.dtypes[0][1]}, {layout_ddl}, ids binary"
    return (
        partition_into_pools(texts, bytes_per_pool)
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def partition_into_pools(texts: DataFrame, bytes_per_pool: int) -> DataFrame:
    """Assign each row a ``pool`` by hashing ``doc_id`` and ``text``, then repartition by pool.

    Duplicate rows share a hash. If they would overflow a pool, they are aggregated to a count and
    regenerated across tasks, each with an index that distributes them round-robin over the pools.
    """
    hashed = texts.withColumn("hash", xxhash64("doc_id", "text"))
    totals = hashed.groupBy("hash").agg(
        count("*").alias("count"),
        F.sum(octet_length("text") + _BYTES_PER_ROW).alias("size"),
    )
    is_hot_key = (col("count") > 1) & (col("size") > bytes_per_pool)
    total_bytes, num_hot_keys = totals.agg(F.sum("size"), count_if(is_hot_key)).first()
    num_pools = -(-(total_bytes or 1) // bytes_per_pool)
    num_tasks = min(
        num_pools,
        max(
            texts.sparkSession.sparkContext.defaultParallelism,
            num_pools // POOLS_PER_TASK,
        ),
    )
    indexed = hashed.withColumn("repeat", lit(0))
    if num_hot_keys:
        hot_keys = broadcast_if_small(totals.filter(is_hot_key).select("hash"))
        duplicates = _index_duplicates(
            hashed.join(hot_keys, "hash", "left_semi"), num_tasks
        )
        indexed = indexed.join(hot_keys, "hash", "left_anti").unionByName(duplicates)
    pool = (pmod("hash", lit(num_pools)) + col("repeat")) % num_pools
    return indexed.select("doc_id", "text", pool.alias("pool")).repartition(
        num_tasks, "pool"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``offsets`` where attention must reset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = pieces.groupBy("step_id", "sequence_id", "tier").agg(sorted_pieces)
    return sequences.withColumns(
        {"offsets": col("pieces.offset"), "ids": token_ids}
    ).drop("pieces")


def plan_steps(
    lengths: Sequence[int], tiers: Sequence[int], sequences_per_step: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Pack documents of the given lengths and yield the tier and sequences of each step."""
    sizes = sorted(set(tiers), reverse=True)
    pending = sorted(
        Piece(min(sizes[0], length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, sizes[0])
    )
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        split_index = _count_fitting(pending, next_size)
        pending, tier_pieces = pending[:split_index], pending[split_index:]
        windows = []
        while tier_pieces:
            windows.append(_fill_window([], size, tier_pieces))
        windows += [[] for _ in range(-len(windows) % sequences_per_step)]
        for window in windows:
            _fill_window(window, size, pending)
        windows = list(_fill_gaps_by_splitting(windows, size, pending))
        if pending and pending[-1].length > next_size:
            # A piece left over from an unpacked window is too long for any shorter tier.
            windows.append(_fill_window([], size, pending))
        windows.sort(key=_attention_cost, reverse=True)
        for step_start in range(0, len(windows), sequences_per_step):
            yield size, windows[step_start : step_start + sequences_per_step]


def _index_duplicates(df: DataFrame, num_tasks: int) -> DataFrame:
    """Add a zero-based ``repeat`` index within each group of identical rows."""
    last_index = col("count") - 1
    start_indices = sequence(lit(0), least(last_index, lit(num_tasks - 1)))
    salted_counts = (
        df.groupBy(*df.columns).count().withColumn("first", explode(start_indices))
    )
    repeat = explode(sequence("first", last_index, lit(num_tasks))).alias("repeat")
    return salted_counts.repartition(num_tasks, "hash", "first").select(
        *df.columns, repeat
    )


def _fill_window(window: list[Piece], size: int, pending: list[Piece]) -> list[Piece]:
    """Fill the window greedily, always taking the longest pending piece that fits."""
    gap = size - _used_length(window)
    while num_fitting := _count_fitting(pending, gap):
        window.append(pending.pop(num_fitting - 1))
        gap -= window[-1].length
    return window


def _fill_gaps_by_splitting(
    windows: list[list[Piece]], size: int, pending: list[Piece]
) -> Iterator[list[Piece]]:
    """Split one pending piece per gap. If none are pending, unpack the least-filled window."""
    windows = sorted(filter(None, windows), key=_used_length)
    while windows:
        window = windows.pop()
        while (gap := size - _used_length(_fill_window(window, size, pending))) and (
            pending or windows
        ):
            if pending:
                length, document, start = pending.pop(0)
                window.append(Piece(gap, document, start))
                insort(pending, Piece(length - gap, document, start + gap))
            else:
                pending += sorted(windows.pop(0))
        yield window


def _compute_layout(
    lengths: Sequence[int], tiers: Sequence[int], sequences_per_step: int, first_id: int
) -> Iterator[tuple[int, ...]]:
    """Yield the document index and the ``_LAYOUT_COLUMNS`` values for each piece."""
    sequence_id = first_id
    for step_id, (tier, windows) in enumerate(
        plan_steps(lengths, tiers, sequences_per_step), first_id
    ):
        for window in windows:
            offset = 0
            for length, document, start in window:
                yield document, start, length, lengths[
                    document
                ], sequence_id, offset, tier, step_id
                offset += length
            sequence_id += 1


def _count_fitting(pieces: list[Piece], max_length: int) -> int:
    return bisect_right(pieces, max_length, key=lambda piece: piece.length)


def _used_length(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _attention_cost(window: list[Piece]) -> int:
    return sum(piece.length**2 for piece in window)
