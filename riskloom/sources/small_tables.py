"""Helpers for small tables bounded by a schema or model, such as one row per feature."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import storage


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of rows on the driver.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and needs
    no Python worker to read them.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def save_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> None:
    """Write rows to Parquet with their positions, overwriting any previous output."""
    indexed_rows = [(position, *row) for position, row in enumerate(rows)]
    df = create_local_dataframe(spark, indexed_rows, f"position int, {schema}")
    storage.require_safe_overwrite(spark, path)
    df.coalesce(1).write.parquet(path, mode="overwrite")


def load_rows(spark: SparkSession, schema: str, path: str) -> list[tuple]:
    """Read the rows written by ``save_rows`` in their original order."""
    indexed_rows = spark.read.schema(f"position int, {schema}").parquet(path).collect()
    return [
        tuple(row)[1:] for row in sorted(indexed_rows, key=lambda row: row.position)
    ]
