"""Shared test helpers for loading test tables and comparing Spark results with DuckDB."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN, INF = math.nan, math.inf


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql).arrow())


def read_arrow(data_dir: str, table_name: str) -> pa.Table:
    """Read a test table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, frame.collect()), key=_sort_key)


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[Counter]:
    """Record a block's ``jobs`` count, shuffle write bytes (``shuffled``) and result bytes (``returned``)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), returned=stage.resultSize()
            )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix between the rows of two arrays by brute force."""
    squared_diffs = (
        np.square(left[:, [axis]] - right[:, axis]) for axis in range(left.shape[1])
    )
    return np.sqrt(sum(squared_diffs))


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def assert_same_table(
    actual: pa.Table, expected: pa.Table, relative: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that schemas and rows match within floating-point tolerance, ignoring row order."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            for name, left, right in zip(
                actual.column_names, actual_row, expected_row, strict=True
            ):
                assert _is_close(left, right, relative, absolute), (
                    name,
                    left,
                    right,
                    actual_row[:3],
                )


def assert_matches_sql(
    frame: DataFrame, sql: str, data_dir: str, **tolerance: float
) -> None:
    """Assert that a Spark DataFrame matches the result of a DuckDB query over the same tables."""
    assert_same_table(frame.toArrow(), run_sql(sql, data_dir), **tolerance)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first so that rounding errors cannot reorder the rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in scalar_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, 0 if value is None else value) for value in row)


def _is_close(left, right, relative: float, absolute: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, relative, absolute)
            for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=relative, abs_tol=absolute)
    return left == right
