"""Shared helpers for corpus operators: identifying, sampling, storing and mapping documents."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BYTES_PER_BATCH = 1 << 19


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or reused ids. Duplicate rows share it."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("checksum")).alias(
        "key"
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is in ``keys``, deduplicated but otherwise unchanged."""
    # Matching key types avoid an implicit cast in the join, so later steps can reuse its partitioning.
    key = document_key().cast(keys.schema["key"].dataType).alias("key")
    keyed_docs = docs.select(key, struct("*").alias("row"))
    # Deduplicate before the shuffle so that a heavily duplicated row does not skew the join.
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keys.select("key"), "key", "left_semi")
        .select("row.*")
    )


def sample_by_bytes(
    docs: DataFrame, max_bytes: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Return a deterministic random sample of at most ``max_bytes`` per stratum.

    Each row counts as its text size plus one byte. Rows are hashed into a few thousand buckets of
    geometrically increasing size, and buckets that fit are selected from the smallest up. The limit
    is therefore never exceeded, and a stratum within the limit is returned in full.
    """
    row_hash = shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 1)
    bucket = floor(32 * log2(row_hash + 1.0))
    bucket_sizes = docs.groupBy(
        struct(*strata).alias("stratum"), bucket.alias("lot")
    ).agg(F.sum(octet_length(text_or_empty()) + 1).alias("size"))
    used_bytes, selected_buckets = Counter(), {}
    for stratum, bucket_id, size in sorted(
        bucket_sizes.collect(), key=lambda row: row.lot
    ):
        if used_bytes[stratum] + size <= max_bytes:
            used_bytes[stratum] += size
            selected_buckets.setdefault(stratum, []).append(bucket_id)
    sample_filter = lit(False)
    for stratum, bucket_ids in selected_buckets.items():
        stratum_filter = bucket.isin(bucket_ids)
        for name, value in zip(strata, stratum, strict=True):
            stratum_filter = col(name).eqNullSafe(value) & stratum_filter
        sample_filter |= stratum_filter
    return docs.where(sample_filter)


def sample_by_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows from a table with ``doc_id`` and no text."""
    return sample_by_bytes(df.withColumn("text", lit("")), max_rows).drop("text")


def text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split Arrow batches to fit the CPU cache, yielding the non-text columns and the decoded texts."""
    for batch in batches:
        raw_texts = batch.column("text").cast(pa.large_binary())
        chunk_ids = (
            np.cumsum(pc.binary_length(raw_texts).to_numpy() + 1) // BYTES_PER_BATCH
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            texts = [
                text.decode(errors="replace")
                for text in raw_texts[start:end].to_pylist()
            ]
            yield batch[start:end].drop_columns("text"), texts


def map_texts(
    docs: DataFrame,
    compute: Callable[[list[str]], Sequence],
    schema: str,
    carried: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Apply ``compute`` to batches of texts and append its output to the ``carried`` columns."""
    source = docs.select(*carried, text_or_empty())
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def map_batches(batches):
        for batch, texts in text_batches(batches):
            columns = [
                pa.array(*pair)
                for pair in zip(compute(texts), arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(
                batch.columns + columns, names=batch.schema.names + arrow_schema.names
            )

    return source.mapInArrow(
        map_batches, StructType(source.schema.fields[:-1] + computed_schema.fields)
    )
