"""Distribution drift between the numeric columns of two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from riskloom.concurrency import run_concurrently
from riskloom.functions.sql_text import quoted
from riskloom.operators.ranking import ROWS_PER_RANGE, add_running_totals
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.workspace import checkpoint


def column_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return one row per ``feature`` with its missing rate and mean in each DataFrame, and its ``drift``.

    Drift is the exact Wasserstein-1 distance (the area between the empirical CDFs) of the finite
    values, divided by the standard deviation of the old values. It is null if either side has no
    finite values or the old values are constant.
    """
    values_expr = f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    old_values_df, new_values_df = (
        df.selectExpr(
            f"posexplode({values_expr}) AS (number, value)", f"{is_new} AS is_new"
        )
        for df, is_new in ((old_df, False), (new_df, True))
    )
    value_counts_df = (
        old_values_df.union(new_values_df)
        .filter("abs(value) < double('inf')")
        .groupBy("number", "value")
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
    )
    spark = old_df.sparkSession
    value_counts_df, num_old_rows, num_new_rows = run_concurrently(
        spark, lambda: checkpoint(value_counts_df), old_df.count, new_df.count
    )
    stats_df = value_counts_df.groupBy("number").agg(
        *(expr(f"sum({side}) AS {side}_count") for side in ("old", "new")),
        *(
            expr(f"try_divide(sum({side} * value), sum({side})) AS {side}_mean")
            for side in ("old", "new")
        ),
        expr("count_if(old > 0) > 1 AND sum(new) > 0 AS comparable"),
    )

    # The gap between the CDFs changes only at observed values. Using summation by parts, the area is
    # the sum of each value times the decrease in the gap there, which avoids a lead() window function.
    running_totals = {"old_so_far": col("old"), "new_so_far": col("new")}
    cdf_gap_before = (
        "abs((old_so_far - old) / old_count - (new_so_far - new) / new_count)"
    )
    cdf_gap_after = "abs(old_so_far / old_count - new_so_far / new_count)"
    area = (
        f"greatest(sum((value - old_mean) * ({cdf_gap_before} - {cdf_gap_after})), 0D)"
    )
    old_stddev = "sqrt(sum(old / old_count * pow(value - old_mean, 2)))"
    drift_df = (
        add_running_totals(
            value_counts_df, running_totals, ["value"], ["number"], rows_per_range
        )
        .join(broadcast(stats_df.filter("comparable")), "number")
        .groupBy("number")
        .agg(expr(f"try_divide({area}, {old_stddev}) AS drift"))
    )
    features_df = create_local_dataframe(
        spark, enumerate(columns), "number int, feature string"
    )
    return features_df.join(
        stats_df.join(drift_df, "number", "left"), "number", "left"
    ).selectExpr(
        "feature",
        f"try_divide({num_old_rows} - coalesce(old_count, 0), {num_old_rows}) AS old_missing",
        f"try_divide({num_new_rows} - coalesce(new_count, 0), {num_new_rows}) AS new_missing",
        "old_mean",
        "new_mean",
        "drift",
    )
