"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from riskloom.llm.components import connected_components
from riskloom.llm.documents import document_key, filter_documents_by_key, map_texts
from riskloom.llm.hamming_trie import MAX_LEAVES_PER_SLICE, hamming_links
from riskloom.llm.skew import salted_join, with_group_totals
from riskloom.workspace import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_LEAVES_PER_SLICE,
) -> DataFrame:
    """Group documents connected by fingerprints within a Hamming distance of ``max_distance``.

    For each row, returns ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its
    group), ``group_size``, ``kept`` (true for the one document with that id) and ``key``.

    Text with no words has fingerprint 0 and is matched like any other. Duplicate rows get the same
    result and each count towards the group size. A document with a null id is kept only if all ids in
    its group are null, in which case ``component_id`` is null. Ties on id are broken by the text
    checksum. Fingerprints are deduplicated before the search.
    """
    fingerprints = map_texts(
        docs,
        lambda texts: [[_compute_fingerprint(text, shingle_words) for text in texts]],
        "fingerprint long",
        [document_key()],
    )
    fingerprints = materialise(fingerprints, "fingerprints")
    distinct_fingerprints = materialise(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    components = connected_components(
        hamming_links(distinct_fingerprints, max_distance, max_leaves)
    )
    with_root = salted_join(
        fingerprints,
        components.toDF("fingerprint", "root"),
        ["fingerprint"],
        "key",
        "left",
    )
    with_root = materialise(
        with_root.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    sort_key = struct(col("key.doc_id").isNull(), "key")
    aggregations = {"first": (F.min, sort_key), "group_size": (F.sum, lit(1))}
    return with_group_totals(with_root, ["root"], "key", aggregations).select(
        "key.doc_id",
        "fingerprint",
        col("first.key.doc_id").alias("component_id"),
        "group_size",
        (col("key") == col("first.key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return filter_documents_by_key(docs, groups.filter("kept"))


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    """Compute SimHash by strict bitwise majority of the shingles' XXH64 hashes, counting duplicates.

    On bytes, ``lower`` only affects A-Z and ``split`` only splits on ASCII whitespace. Text with
    fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return (
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2)
        .view(np.int64)
        .item()
    )
