"""A Parquet table that supports versioned upserts and exposes the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.functions.sql_text import quoted
from riskloom.sources import storage

CHANGES_PER_SNAPSHOT = 50

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert writes its own folder, and reads keep the latest row per key.

    A folder is visible only once it has a success marker, so a crash leaves the table unchanged, and
    retrying an upsert with the same version is idempotent. Periodic snapshots let readers skip older
    folders. Those folders are never deleted here; cleanup is left to a retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    changes_per_snapshot: int = CHANGES_PER_SNAPSHOT

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if there is none."""
        return max(
            [*self._complete("changes"), *self._complete("snapshots")], default=None
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert the rows of ``df``. Keys must be unique, and versions must not decrease."""
        self._write(df, "changes", version)
        if len(self._current_folders()) > self.changes_per_snapshot:
            self._write(self.read(), "snapshots", version)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self._current_folders()
        versioned_schema = StructType(
            [*self.schema, StructField("_version", LongType())]
        )
        df = self.spark.read.schema(versioned_schema).parquet(*folders)
        if len(folders) > 1:
            window_spec = f"PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY _version DESC"
            df = df.selectExpr(
                "*", f"row_number() OVER ({window_spec}) AS _age"
            ).filter("_age = 1")
        return df.drop("_version", "_age")

    def _write(self, df: DataFrame, subfolder: str, version: int) -> None:
        writer = df.selectExpr("*", f"{version}L AS _version").write.options(
            **_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.path}/{subfolder}/{version}", mode="overwrite")

    def _complete(self, subfolder: str) -> list[int]:
        markers = storage.glob_paths(
            self.spark, f"{self.path}/{subfolder}", f"*/{_SUCCESS_MARKER}"
        )
        return [int(marker.split("/")[-2]) for marker in markers]

    def _current_folders(self) -> list[str]:
        snapshot_version = max(self._complete("snapshots"), default=-1)
        change_paths = [
            f"{self.path}/changes/{v}"
            for v in self._complete("changes")
            if v > snapshot_version
        ]
        return (
            change_paths
            if snapshot_version < 0
            else [f"{self.path}/snapshots/{snapshot_version}", *change_paths]
        )
