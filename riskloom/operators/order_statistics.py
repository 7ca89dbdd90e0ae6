"""Exact order statistics, computed without sorting or shuffling the rows.

The first pass builds a coarse histogram per group and finds the bucket containing each target rank.
Each later pass splits only those buckets into thousands of smaller ones, until the remaining values
can be collected to the driver. A billion values typically take three scans, and only bucket counts
are shuffled. Duplicates add no cost: a bucket whose minimum equals its maximum is resolved
regardless of its row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from riskloom.functions.sql_text import magnitude_bucket, quoted
from riskloom.sources.small_tables import create_local_dataframe

Number = int | float

MAX_COLLECTED_VALUES = 250_000

_BUCKETS_PER_SPLIT = 4096

# Approximate queries start with finer buckets, which nearly always resolve them in the first pass.
_COARSE_BITS = 7
_FINE_BITS = 10

_FULL_GROUP_WINDOW = "PARTITION BY group ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class OrderStatistics:
    """A group's count, minimum, maximum and value at each rank (None if the rank is out of range)."""

    count: int
    minimum: Number
    maximum: Number
    at_rank: list[Number | None]


def compute_order_statistics(
    values_df: DataFrame,
    ranks: Sequence[str],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> dict[int, OrderStatistics]:
    """Find the values at the given ranks in each group.

    Args:
        values_df: Columns ``group`` (int) and ``value`` (bigint, or finite double), without nulls.
            Expects few groups, such as class labels, but each may be of any size.
        ranks: Zero-based ascending ranks, as SQL expressions of the group's size ``n``.
        max_collected: The maximum number of values the final pass may collect, across all groups.
    """
    buckets = _find_initial_buckets(values_df, ranks, _COARSE_BITS)
    return _refine_buckets(buckets, lambda _: values_df, len(ranks), 0.0, max_collected)


def compute_column_order_statistics(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[str], rank_error: float = 0.0
) -> dict[str, OrderStatistics]:
    """Like ``compute_order_statistics`` over each column's finite values, omitting columns with none.

    A result's rank may be off by up to ``rank_error`` times the value count. Later passes read
    only the unresolved columns.
    """

    def unpivot_columns(column_indices: Sequence[int]) -> DataFrame:
        cast_exprs = ", ".join(
            f"double({quoted(columns[index])})" for index in column_indices
        )
        return (
            df.selectExpr(f"array({cast_exprs}) AS cells")
            .selectExpr("posexplode_outer(cells) AS (cell, value)")
            .filter("abs(value) < double('inf')")
            .selectExpr(
                f"array({', '.join(map(str, column_indices))})[cell] AS group", "value"
            )
        )

    if not columns:
        return {}
    bits = _FINE_BITS if rank_error else _COARSE_BITS
    buckets = _find_initial_buckets(unpivot_columns(range(len(columns))), ranks, bits)
    stats_by_group = _refine_buckets(
        buckets, unpivot_columns, len(ranks), rank_error, MAX_COLLECTED_VALUES
    )
    return {columns[index]: stats for index, stats in stats_by_group.items()}


def _find_initial_buckets(
    values_df: DataFrame, ranks: Sequence[str], bits: int
) -> list[Row]:
    """Find the initial bucket for each group and rank; ``slot`` is the index into ``ranks``."""
    histogram_df = _build_histogram(
        values_df, ["group"], magnitude_bucket("value", bits)
    ).selectExpr(
        "*",
        f"sum(size) OVER ({_FULL_GROUP_WINDOW}) AS n",
        f"min(low) OVER ({_FULL_GROUP_WINDOW}) AS minimum",
        f"max(high) OVER ({_FULL_GROUP_WINDOW}) AS maximum",
    )
    rank_exprs = ", ".join(f"bigint({rank})" for rank in ranks)
    return _collect_target_buckets(
        histogram_df.selectExpr("*", f"posexplode(array({rank_exprs})) AS (slot, rank)")
    )


def _refine_buckets(
    buckets: list[Row],
    read_groups: Callable[[Sequence[int]], DataFrame],
    num_ranks: int,
    rank_error: float,
    max_collected: int,
) -> dict[int, OrderStatistics]:
    stats_by_group = {
        b.group: OrderStatistics(b.n, b.minimum, b.maximum, [None] * num_ranks)
        for b in buckets
    }
    while True:
        unresolved = []
        for bucket in sorted(buckets, key=lambda row: (row.group, row.slot)):
            stats = stats_by_group[bucket.group]
            rank_tolerance = rank_error * stats.count
            if bucket.rank <= rank_tolerance or bucket.low == bucket.high:
                stats.at_rank[bucket.slot] = bucket.low
            elif bucket.size - 1 - bucket.rank <= rank_tolerance:
                stats.at_rank[bucket.slot] = bucket.high
            else:
                unresolved.append(bucket)
        if not unresolved:
            return stats_by_group
        bucket_values_df = _filter_to_buckets(
            read_groups(sorted({bucket.group for bucket in unresolved})), unresolved
        )
        if sum(bucket.size for bucket in unresolved) <= max_collected:
            for bucket, value in zip(
                unresolved,
                _collect_values_at_ranks(bucket_values_df, unresolved),
                strict=True,
            ):
                stats_by_group[bucket.group].at_rank[bucket.slot] = value
            return stats_by_group
        sub_bucket_expr = (
            f"int((value - start) / (stop - start) * {_BUCKETS_PER_SPLIT})"
        )
        buckets = _collect_target_buckets(
            _build_histogram(
                bucket_values_df, ["group", "slot", "rank"], sub_bucket_expr
            )
        )


def _filter_to_buckets(values_df: DataFrame, buckets: Sequence[Row]) -> DataFrame:
    """Return the values in each bucket, with its ``slot``, ``rank`` and bounds (``start``, ``stop``)."""
    value_type = values_df.schema["value"].dataType.simpleString()
    bounds_df = create_local_dataframe(
        values_df.sparkSession,
        [(row.group, row.slot, row.rank, row.low, row.high) for row in buckets],
        f"group int, slot int, rank bigint, start {value_type}, stop {value_type}",
    )
    return values_df.join(broadcast(bounds_df), "group").filter(
        "value BETWEEN start AND stop"
    )


def _collect_values_at_ranks(
    bucket_values_df: DataFrame, buckets: Sequence[Row]
) -> list[Number]:
    """Return the value at each bucket's target rank. ``buckets`` must be sorted by group and slot."""
    collected = bucket_values_df.select("group", "slot", "value").toArrow()
    values = collected.sort_by(
        [(name, "ascending") for name in collected.column_names]
    )["value"]
    sizes = np.array([bucket.size for bucket in buckets])
    return values.take(
        sizes.cumsum() - sizes + [bucket.rank for bucket in buckets]
    ).to_pylist()


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    counts_df = values_df.groupBy(*keys, expr(f"{bucket_expr} AS bucket")).agg(
        expr("count(1) AS size"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    cumulative_size = f"sum(size) OVER (PARTITION BY {', '.join(keys)} ORDER BY bucket)"
    return counts_df.selectExpr("*", f"{cumulative_size} - size AS before")


def _collect_target_buckets(histogram_df: DataFrame) -> list[Row]:
    """Collect the bucket containing each target rank, with ``rank`` made relative to that bucket."""
    relative_rank_df = histogram_df.withColumn("rank", expr("rank - before"))
    return relative_rank_df.filter("rank >= 0 AND rank < size").collect()
