"""Binary classification metrics. Class 1 is the positive class."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from riskloom.functions.sql_text import magnitude_bucket, quoted
from riskloom.operators.ranking import (
    ROWS_PER_RANGE,
    add_running_total,
    add_running_totals,
)
from riskloom.sources.small_tables import create_local_dataframe

RECALL_WEIGHT = 2
AUC_TOLERANCE = 0.001

_SCORE_BITS = 10
_OUTCOME_COUNTS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
_PAIRS = "double(sum(positive)) * sum(negative)"

# Mann-Whitney AUC over ascending score levels: each positive counts 1 for every lower-scored
# negative and 0.5 for every tied negative.
_AREA = (
    "coalesce(sum(positive), 0) AS positives",
    "coalesce(sum(negative), 0) AS negatives",
    f"try_divide(sum(positive * (negative_so_far - negative / 2)), {_PAIRS}) AS roc_auc",
)


def confusion(
    scored: DataFrame,
    label: str,
    prediction: str,
    *group_columns: str,
    beta: float = RECALL_WEIGHT,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, with ``f_beta`` (0 if undefined)."""
    counts = [
        expr(
            f"count_if({quoted(label)} = {actual} AND {quoted(prediction)} = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in _OUTCOME_COUNTS.items()
    ]
    return scored.groupBy(*group_columns).agg(*counts).selectExpr("*", _f_beta(beta))


def best_cut_off(
    scored: DataFrame,
    label: str,
    score: str,
    beta: float = RECALL_WEIGHT,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return the ``confusion`` row for the highest threshold (``level``) that maximizes F-beta."""
    counts_df = scored.groupBy(expr(f"{quoted(score)} AS level")).agg(
        *_class_counts(label)
    )
    count_columns = {"tp": col("positive"), "fp": col("negative")}
    cumulative_df = add_running_totals(
        counts_df, count_columns, [desc("level")], rows_per_range=rows_per_range
    )
    positives, negatives = cumulative_df.selectExpr(
        "coalesce(max(tp), 0)", "coalesce(max(fp), 0)"
    ).first()
    confusion_df = cumulative_df.selectExpr(
        "level", "tp", "fp", f"{positives} - tp AS fn", f"{negatives} - fp AS tn"
    )
    return (
        confusion_df.selectExpr("*", _f_beta(beta))
        .orderBy(desc("f_beta"), desc("level"))
        .limit(1)
    )


def roc_auc(
    scored: DataFrame, label: str, score: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Return one row with ``positives``, ``negatives`` and exact ``roc_auc`` (null if either is 0)."""
    counts_df = scored.groupBy(expr(f"{quoted(score)} AS level")).agg(
        *_class_counts(label)
    )
    cumulative_df = add_running_total(
        counts_df,
        col("negative"),
        "negative_so_far",
        ["level"],
        rows_per_range=rows_per_range,
    )
    return cumulative_df.selectExpr(*_AREA)


def approximate_roc_auc(
    scored: DataFrame, label: str, score: str, tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance`` using a score histogram instead of a sort.

    Only pairs in the same bucket can be misranked, each by 0.5, so the histogram also gives an
    error bound. Falls back to the exact computation if that bound exceeds the tolerance.
    """
    histogram_df = scored.groupBy(
        expr(f"{magnitude_bucket(score, _SCORE_BITS)} AS level")
    ).agg(
        *_class_counts(label),
        expr(f"min({quoted(score)}) < max({quoted(score)}) AS mixed"),
    )
    *estimate, error_bound = (
        histogram_df.selectExpr(
            "*", "sum(negative) OVER (ORDER BY level) AS negative_so_far"
        )
        .selectExpr(
            *_AREA, f"try_divide(sum(IF(mixed, positive / 2 * negative, 0)), {_PAIRS})"
        )
        .first()
    )
    if error_bound is not None and error_bound > tolerance:
        return roc_auc(scored, label, score)
    return create_local_dataframe(
        scored.sparkSession,
        [estimate],
        "positives bigint, negatives bigint, roc_auc double",
    )


def _f_beta(beta: float) -> str:
    weighted_tp = f"{1 + beta**2}D * tp"
    return f"coalesce(try_divide({weighted_tp}, {weighted_tp} + {beta**2}D * fn + fp), 0D) AS f_beta"


def _class_counts(label: str):
    return (
        expr(f"count_if({quoted(label)} = 1) AS positive"),
        expr(f"count_if({quoted(label)} = 0) AS negative"),
    )
