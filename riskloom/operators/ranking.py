"""Running totals and row numbers for groups of any size.

A window function processes each group in a single task. To avoid that, large tables are range
partitioned: each partition's running totals are offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from riskloom.workspace import checkpoint

ROWS_PER_RANGE = 500_000


def add_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """For each ``{name: value}``, add the cumulative sum of the value per group, including the current row.

    ``order`` must have no ties within a group.
    """
    checkpointed = checkpoint(df)
    num_ranges = -(-checkpointed.count() // rows_per_range)
    grouped = checkpointed.withColumn("_group", struct(*groups))
    if num_ranges <= 1:
        sums = {
            name: _cumulative_sum(value, ["_group"], order)
            for name, value in values.items()
        }
        return grouped.withColumns(sums).drop("_group")

    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = checkpoint(
        grouped.repartitionByRange(num_ranges, *groups, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = ["_group", "_range"]
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_exprs = (
        (_cumulative_sum(col(name), ["_group"], ["_range"]) - col(name)).alias(name)
        for name in values
    )
    offsets = totals.select(*range_keys, struct(*offset_exprs).alias("_offset"))
    sums = {
        name: col("_offset")[name] + _cumulative_sum(value, range_keys, order)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, range_keys)
        .withColumns(sums)
        .drop(*range_keys, "_offset")
    )


def add_running_total(
    df: DataFrame,
    value: Column,
    output_column: str,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add a single running total column. See ``add_running_totals``."""
    return add_running_totals(df, {output_column: value}, order, groups, rows_per_range)


def add_row_number(
    df: DataFrame,
    output_column: str,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``output_column``, the 1-based row number within each group in the given order."""
    return add_running_total(df, lit(1), output_column, order, groups, rows_per_range)


def top_k(
    df: DataFrame, score_column: str, tie_breaker: str, k: int, output_column: str
) -> DataFrame:
    """Return the ``k`` highest-scoring rows, with their 1-based rank in ``output_column``."""
    order = [desc_nulls_last(score_column), asc(tie_breaker)]
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(output_column, row_number().over(Window.orderBy(*order)))


def _cumulative_sum(
    value: Column, partition_keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
