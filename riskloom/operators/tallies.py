"""Count categories per key in long format, so cardinality is limited only by the output size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.columns import unpivot_categories
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.workspace import checkpoint

CATEGORIES_PER_BLOCK = 128
MAX_BROADCAST_BYTES = 32 << 20


def get_distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``(column_name, category)`` pairs of the string columns, always including null."""
    null_rows = [(column, None) for column in columns]
    null_categories = create_local_dataframe(
        df.sparkSession, null_rows, "column_name string, category string"
    )
    return unpivot_categories(df, columns).union(null_categories).distinct()


def count_categories(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``amount``) of each observed combination of key, ``column_name`` and ``category``."""
    unpivoted = unpivot_categories(df, columns, [key])
    return unpivoted.groupBy(key, "column_name", "category").agg(
        expr("count(1) AS amount")
    )


def densify_category_counts(
    sparse_counts: DataFrame, key: str, categories: DataFrame
) -> DataFrame:
    """Zero-fill the ``categories`` missing from each key's columns, and add each column's ``total``.

    Zeros are generated after the last shuffle. Categories are hashed into blocks, with one small map
    of counts per key and block, so neither a hot key nor high cardinality produces a large row.
    """
    categories = checkpoint(categories)
    column_stats = categories.groupBy("column_name").agg(
        expr("count(1)"), expr("sum(64 + coalesce(octet_length(category), 0))")
    )
    _, cardinalities, estimated_bytes = zip(
        *column_stats.collect(), ("", 1, 0), strict=True
    )
    num_blocks = -(-max(cardinalities) // CATEGORIES_PER_BLOCK)
    block_id = expr(f"pmod(hash(category), {num_blocks}) AS block")
    # Map keys cannot be null, so wrap each category in an array.
    count_maps = sparse_counts.groupBy(key, "column_name", block_id).agg(
        expr("map_from_entries(collect_list((array(category), amount))) AS held"),
        expr("sum(amount) AS total"),
    )
    if num_blocks > 1:
        totals = count_maps.groupBy(key, "column_name").agg(expr("sum(total) AS total"))
        all_blocks = totals.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
        count_maps = all_blocks.join(
            count_maps.drop("total").hint("merge"),
            [key, "column_name", "block"],
            "left",
        )
    join_strategy = (
        "broadcast" if sum(estimated_bytes) <= MAX_BROADCAST_BYTES else "merge"
    )
    lookup = categories.select("*", block_id).hint(join_strategy)
    return count_maps.join(lookup, ["column_name", "block"]).selectExpr(
        key,
        "column_name",
        "category",
        "coalesce(held[array(category)], 0) AS amount",
        "total",
    )


def count_categories_dense(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return zero-filled row counts (``amount``) for every key and category, with each key's ``total``."""
    return densify_category_counts(
        count_categories(df, key, columns), key, get_distinct_categories(df, columns)
    )
