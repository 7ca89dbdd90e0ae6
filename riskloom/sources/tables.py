"""Read and write named tables in a folder, stored as Parquet or as CSV with headers."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.sources import storage
from riskloom.sources.csv_deliveries import SOURCE_POSITION, read_csv
from riskloom.sources.csv_files import write_csv
from riskloom.workspace import checkpoint


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return f"{folder}/{name}.{file_format}"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    text_columns: Collection[str] = (),
    first_rows: int | None = None,
) -> DataFrame:
    """Read ``name.parquet``, falling back to a case-insensitive match on ``name.csv``.

    CSV headers are lowercased and types are inferred, except that ``text_columns`` remain strings.
    For a trial run, ``first_rows`` limits the result to that many rows in file order.
    """
    if storage.exists(spark, table_path(folder, name)):
        df = spark.read.parquet(table_path(folder, name))
        if first_rows is None:
            return df
        sorted_df = df.selectExpr("*", f"{SOURCE_POSITION} AS _place").orderBy("_place")
        return checkpoint(sorted_df.limit(first_rows).drop("_place"))
    for path in storage.glob_paths(spark, folder, "*"):
        if path.lower().endswith(f"/{name}.csv"):
            return read_csv(
                spark, path, text_columns=text_columns, first_rows=first_rows
            )
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    text_columns: Collection[str] = (),
    first_rows: int | None = None,
) -> dict[str, DataFrame]:
    """Read multiple tables, inferring their schemas concurrently."""
    dfs = map_concurrently(
        spark,
        lambda name: read_table(spark, folder, name, text_columns, first_rows),
        names,
    )
    return dict(zip(names, dfs, strict=True))


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and repartition a table so that expensive parsing uses all cores, even with few row groups.

    A table that already has more partitions than cores is returned unchanged.
    """
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def write_table(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a table, overwriting any previous output, and read it back."""
    path = table_path(folder, name, file_format)
    if file_format == "csv":
        return write_csv(df, path)
    storage.require_safe_overwrite(df.sparkSession, path)
    df.write.format(file_format).save(path, mode="overwrite")
    return df.sparkSession.read.format(file_format).schema(df.schema).load(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """Write multiple named Parquet tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
