"""Shared storage for intermediate results, so that jobs survive the loss of an executor."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if needed."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _create_local_folder(sc.master))
    return configured_folder or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates lineage like a checkpoint, and also gives later plans pruning and size statistics.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
