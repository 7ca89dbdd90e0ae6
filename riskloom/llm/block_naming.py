"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block a unique
integer id (its "name"). Adjacent ids are paired and ranked in the same way, level by level, until
each document has a single id. That id and its level identify the text with no risk of collision:
hashes are used only to partition the blocks. Everything runs in the JVM, and the text is shuffled
once.
"""

import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    greatest,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from riskloom.llm.documents import document_key, filter_documents_by_key, text_or_empty
from riskloom.llm.skew import with_group_totals
from riskloom.workspace import materialise

BLOCK_BYTES = 1024
BUCKETS = 1 << 16
MIN_ROWS_PER_SALT = 256


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses the built-in ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def exact_duplicate_groups(
    docs: DataFrame, ignore_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case by default.

    Returns one row per document with ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept`` (true for the one document with that id), ``identity`` and ``key``.

    Null and empty texts are equal. Rows with the same id and text count as one document. Null ids
    rank lowest, and ties on id are broken by the text checksum.
    """
    text_ids_df = compute_text_ids(docs, ignore_case, block_bytes)
    aggregations = {"last": (F.max, "key"), "group_size": (F.sum, lit(1))}
    return with_group_totals(text_ids_df, ["identity"], "key", aggregations).select(
        "key.doc_id",
        col("last.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("last")).alias("kept"),
        "identity",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Keep one row per group from ``exact_duplicate_groups``, preserving all columns."""
    return filter_documents_by_key(
        docs, exact_duplicate_groups(docs, ignore_case).filter("kept")
    )


def compute_text_ids(docs: DataFrame, ignore_case: bool, block_bytes: int) -> DataFrame:
    """Return each document's ``key`` and an ``identity`` that matches if and only if the texts match."""
    nodes_df = _split_into_blocks(docs, ignore_case, block_bytes)
    completed_dfs = []
    for level in count():
        pairs_df = materialise(_pair_adjacent_nodes(_rank_values(nodes_df)), "names")
        text_id = struct(lit(level).alias("level"), col("value.left").alias("name"))
        completed_dfs.append(
            pairs_df.filter("width = 0").select("key", text_id.alias("identity"))
        )
        nodes_df = pairs_df.filter("width > 0")
        if nodes_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs)


def _split_into_blocks(
    docs: DataFrame, ignore_case: bool, block_bytes: int
) -> DataFrame:
    """Split each text into ``width`` blocks as ``(key, width, position, value)``; empty text yields one."""
    text = text_or_empty()
    encoded_df = docs.select(
        document_key(),
        greatest(ceil(octet_length(text) / block_bytes), lit(1))
        .cast("int")
        .alias("width"),
        (lower_ascii(text) if ignore_case else text).cast("binary").alias("bytes"),
    )
    exploded_df = encoded_df.withColumn(
        "position", explode(sequence(lit(0), col("width") - 1))
    )
    block = substring("bytes", col("position") * block_bytes + 1, block_bytes)
    return exploded_df.select("key", "width", "position", block.alias("value"))


def _rank_values(nodes_df: DataFrame) -> DataFrame:
    """Replace each ``value`` with an id (``name``) based on its dense rank within a window partition.

    Each partition (``lane``) is a hash bucket, or a salted subset of a skewed bucket. A value that
    spans several partitions is assigned the smallest of its ids.
    """
    bucket = pmod(xxhash64("value"), lit(BUCKETS)).cast("int")
    salt_counts = _salt_counts_by_bucket(
        nodes_df.groupBy(bucket.alias("bucket")).count()
    )
    salt_counts_csv = ",".join(
        str(salt_counts.get(bucket_id, 1)) for bucket_id in range(BUCKETS)
    )
    num_salts = (
        split(lit(salt_counts_csv), ",").cast("array<int>")[bucket]
        if salt_counts
        else lit(1)
    )
    salted_bucket = pmod(xxhash64("key", "position"), num_salts) * BUCKETS + bucket
    window = Window.partitionBy("lane").orderBy("value")
    is_first_occurrence = ~col("value").eqNullSafe(lag("value").over(window))
    ranked_df = nodes_df.withColumns(
        {"lane": salted_bucket, "is_split": num_salts > 1}
    ).select(
        "key",
        "width",
        "position",
        (dense_rank().over(window) * BUCKETS**2 + col("lane")).alias("name"),
        when(col("is_split") & is_first_occurrence, col("value")).alias("specimen"),
    )
    if not salt_counts:
        return ranked_df.drop("specimen")

    ranked_df = materialise(ranked_df, "names")
    canonical_id = F.min("name").over(Window.partitionBy("specimen")).alias("shared")
    id_map_df = (
        ranked_df.filter("specimen IS NOT NULL")
        .select("name", canonical_id)
        .filter("name != shared")
    )
    return ranked_df.join(id_map_df, "name", "left").select(
        "key", "width", "position", coalesce("shared", "name").alias("name")
    )


def _salt_counts_by_bucket(bucket_counts_df: DataFrame) -> dict[int, int]:
    """Return salt counts for buckets larger than both twice the mean and ``MIN_ROWS_PER_SALT``."""
    large_bucket = when(col("count") > MIN_ROWS_PER_SALT, struct("bucket", "count"))
    total_rows, candidates = bucket_counts_df.agg(
        F.sum("count"), collect_list(large_bucket)
    ).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, 2 * (total_rows or 0) // BUCKETS)
    return {
        bucket: -(-size // rows_per_salt)
        for bucket, size in candidates
        if size > rows_per_salt
    }


def _pair_adjacent_nodes(ranked_df: DataFrame) -> DataFrame:
    """Pair adjacent nodes to build the next level. Single-node documents are complete and get width 0."""
    width = expr("if(width = 1, 0, (width + 1) DIV 2)").alias("width")
    left, right = (
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    )
    return ranked_df.groupBy(
        "key", width, expr("position DIV 2").alias("position")
    ).agg(struct(left.alias("left"), right.alias("right")).alias("value"))
