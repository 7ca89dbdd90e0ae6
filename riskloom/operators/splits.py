"""Exact, deterministic splits of a table with a unique integer key.

Each split computes a few boundary values and compares every row against them, so the rows are
neither shuffled nor sorted, and their order and partitioning do not affect the result.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from riskloom.functions.draws import DEFAULT_SEED, random_hash
from riskloom.functions.sql_text import quoted
from riskloom.operators.order_statistics import compute_order_statistics

HOLDOUT_FRACTION = 0.3
NUM_FOLDS = 4


def exact_sample_condition(
    frame: DataFrame, sampling_hash: Column, sample_size_expr: str
) -> Column:
    """Build a predicate that selects the rows of ``frame`` with the lowest ``sampling_hash`` values.

    ``sample_size_expr`` is the number of rows to select, as a SQL expression of the row count ``n``.
    """
    hashes = frame.select(lit(0).alias("group"), sampling_hash.alias("value"))
    stats = compute_order_statistics(hashes, [f"least({sample_size_expr}, n) - 1"])
    threshold = stats[0].at_rank[0] if stats else None
    return lit(False) if threshold is None else sampling_hash <= threshold


def with_holdout(
    frame: DataFrame,
    key: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``held_out``, true for a uniform random sample of exactly ``ceil(fraction * n)`` rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {fraction}")
    numerator, denominator = Fraction(fraction).limit_denominator().as_integer_ratio()
    sampling_hash = random_hash(key, "holdout", seed)
    sample_size_expr = f"(n * {numerator} + {denominator - 1}) div {denominator}"
    return frame.withColumn(
        "held_out", exact_sample_condition(frame, sampling_hash, sample_size_expr)
    )


def with_stratified_folds(
    frame: DataFrame, key: str, label_column: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold``, which splits each class evenly into contiguous key ranges.

    In a class of ``m`` rows, the row with 0-based rank ``r`` is in fold ``floor(num_folds * r / m)``.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")
    keys = frame.selectExpr(
        f"int({quoted(label_column)}) AS group", f"bigint({quoted(key)}) AS value"
    )
    boundary_ranks = [
        f"(n * {fold} + {num_folds - 1}) div {num_folds}"
        for fold in range(1, num_folds)
    ]
    boundary_indicators = [
        f"int({quoted(label_column)} = {label} AND {quoted(key)} >= {boundary_key})"
        for label, stats in compute_order_statistics(keys, boundary_ranks).items()
        for boundary_key in stats.at_rank
        if boundary_key is not None
    ]
    return frame.withColumn("fold", expr(" + ".join(["0", *boundary_indicators])))
