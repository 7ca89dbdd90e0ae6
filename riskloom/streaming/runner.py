"""Shared streaming utilities: a file source and exactly-once append and upsert sinks.

Each job stores its checkpoint and table under one output folder and resumes when restarted with that
folder. Without a ``trigger_interval``, it processes all available files and then stops.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.keyed_table import KeyedTable

MAX_BYTES_PER_BATCH = 1 << 40

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query and a callable that reads its current output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file, or the Parquet files that arrive in a folder."""
    # Spark can stream a single file only through a glob pattern, so wrap the name in braces.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every row, so exact duplicates are first removed within
    each Arrow batch to keep a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def start_append_stream(
    df: DataFrame, output_folder: str, trigger_interval: str | None = None
) -> StreamingJob:
    """Start appending a stream's rows to a Parquet table."""
    path = f"{output_folder}/table"
    query = (
        _create_stream_writer(df, output_folder, trigger_interval)
        .format("parquet")
        .start(path)
    )
    return StreamingJob(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def start_upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_folder: str,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Start upserting the changed rows of a streaming aggregate into a ``KeyedTable``."""
    table = KeyedTable(
        agg_df.sparkSession, f"{output_folder}/table", agg_df.schema, keys
    )
    writer = _create_stream_writer(agg_df, output_folder, trigger_interval).outputMode(
        "update"
    )
    return StreamingJob(writer.foreachBatch(table.upsert).start(), table.read)


def _create_stream_writer(
    df: DataFrame, output_folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    # State grows with the number of calls or applicants, so default to RocksDB to keep it off-heap.
    conf = df.sparkSession.conf
    conf.set(STATE_STORE_SETTING, conf.get(STATE_STORE_SETTING, ROCKSDB_PROVIDER))
    writer = df.writeStream.option("checkpointLocation", f"{output_folder}/progress")
    if trigger_interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger_interval)
