"""Salted joins and group aggregations for data with skewed keys.

Salting distributes the rows of a hot key across all shuffle partitions. Data is reduced to one row
per key and salt before any shuffle on the unsalted key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from riskloom.workspace import materialise

AggregateFunction = Callable[[Column | str], Column]

MAX_BROADCAST_ROWS = 250_000


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[AggregateFunction, Column | str]],
) -> DataFrame:
    """Add group aggregates to each row, specified as ``{name: (F.sum or F.min or F.max, column)}``.

    ``salt_by`` names a column that varies within a group. Keys must not be null.
    """
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup``, whose keys are not.

    ``salt_by`` names a column of ``df`` that varies within a key. Each ``lookup`` row is replicated
    only for the salts that occur with its key.
    """
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Use a broadcast join if ``lookup`` has few enough rows, and a salted join otherwise.

    Assumes ``lookup`` has only a few fixed-width columns.
    """
    lookup = materialise(lookup, "lookup")
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(keys))
    return salted_join(df, lookup, keys, salt_by)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)).cast("int"))
