"""Assign documents evenly to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of a prime number of slots. In round-robin order, each shard takes
the first free slot in its permutation. Slot counts differ by at most one between shards, and adding or
removing a shard reassigns few documents among the other shards.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

from riskloom.llm.documents import text_or_empty

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """A slot-to-shard lookup table whose size is independent of the data."""

    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: Sequence[int] | Mapping[int, int], size: int = TABLE_SIZE
    ) -> "ShardTable":
        """Build a table of ``size`` slots. Pass a mapping to set shard weights (slots per round).

        ``size`` must be prime, so that every stride visits all slots, and should be at least a
        hundred times the number of shards. The order in which shards are listed does not matter.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not (
            2 <= size <= MAX_TABLE_SIZE
            and all(size % n for n in range(2, math.isqrt(size) + 1))
        ):
            raise ValueError(f"size must be a prime up to {MAX_TABLE_SIZE}, not {size}")
        if not weights or min(weights.values()) < 1 or sum(weights.values()) > size:
            raise ValueError(
                "every shard needs a claim, and the table a slot for each claim"
            )
        preferences = {shard: _preferred_slots(shard, size) for shard in weights}
        fill_order = [shard for shard in sorted(weights) for _ in range(weights[shard])]
        owners = [None] * size
        for i in range(size):
            shard = fill_order[i % len(fill_order)]
            owners[
                next(slot for slot in preferences[shard] if owners[slot] is None)
            ] = shard
        return cls(tuple(owners))

    def place(self, docs: DataFrame, key: Column | None = None) -> DataFrame:
        """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

        The shard ``key`` defaults to ``doc_id``, or the text if the id is null, so duplicate texts and
        large sources are distributed evenly. Duplicate rows are preserved and go to the same shard.
        """
        if key is None:
            key = coalesce(col("doc_id").cast("string"), text_or_empty())
        slot = pmod(xxhash64(key), lit(len(self.owners))).cast("int")
        rows = docs.select(
            struct("*").dropFields("slot", "shard").alias("row"), slot.alias("slot")
        )
        lookup = broadcast(self.as_frame(docs.sparkSession))
        return rows.join(lookup, "slot").select("row.*", "slot", "shard")

    def write(self, docs: DataFrame, path: str, key: Column | None = None) -> DataFrame:
        """Write Parquet partitioned by ``shard`` to a new ``path`` and read the result back.

        A large shard is split across several tasks and files.
        """
        sharded = self.place(docs, key)
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
        return docs.sparkSession.read.schema(sharded.schema).parquet(path)

    def moves(self, sharded: DataFrame) -> DataFrame:
        """Return rows sharded by a previous table of the same size that must move to a ``new_shard``."""
        lookup = self.as_frame(sharded.sparkSession).toDF("slot", "new_shard")
        return (
            sharded.drop("new_shard")
            .join(broadcast(lookup), "slot")
            .filter("shard != new_shard")
        )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
        owners = split(lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(1, numPartitions=1).select(
            posexplode(owners).alias("slot", "shard")
        )


def _preferred_slots(shard: int, size: int) -> Iterator[int]:
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    stride = int.from_bytes(digest[16:]) % (size - 1) + 1
    return (slot % size for slot in count(offset, stride))
