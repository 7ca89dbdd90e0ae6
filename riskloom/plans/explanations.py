"""Reason codes for the saved scorecard's decisions, which lenders must provide to applicants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from riskloom.functions.sql_text import double_literal, finite_or_default, text_literal
from riskloom.models.scorecard import Scorecard
from riskloom.operators.columns import numeric_columns, union_by_name
from riskloom.operators.ranking import add_running_totals
from riskloom.plans.applications import filter_labelled, with_payment_rate
from riskloom.plans.catalog import APPLICATION_TABLES, KEY, LABEL
from riskloom.plans.portfolio import load_scorecard
from riskloom.sources.tables import read_tables

_REASON_TYPE = "struct<feature: string, feature_value: double, filled: boolean, contribution: double>"


def explain_decisions(
    new_df: DataFrame, labelled_df: DataFrame, scorecard: Scorecard
) -> DataFrame:
    """Return log-odds contributions, one row per new application and model feature.

    ``contribution`` is relative to the feature's imputation value, and ``reason_rank`` ranks it in
    descending order. ``repaid_below`` and ``defaulted_below`` are the exact fractions of labelled
    applications in each class with a smaller feature value. They are computed with a union and
    running totals instead of a join, which avoids skew when most applicants share a value.
    """
    sortable_reasons = f"transform({_reasons_sql(new_df, scorecard)}, r -> struct(-round(r.contribution, 9), r AS reason))"
    reasons_df = (
        scorecard.score(new_df)
        .selectExpr(
            KEY,
            "predicted",
            f"posexplode(sort_array({sortable_reasons})) AS (place, entry)",
        )
        .selectExpr(KEY, "entry.reason.*", "place + 1 AS reason_rank", "predicted")
    )
    count_exprs = {
        "repaid": f"count_if({LABEL} = 0)",
        "defaulted": f"count_if({LABEL} = 1)",
    }
    value_counts_df = (
        labelled_df.selectExpr(LABEL, f"inline({_reasons_sql(labelled_df, scorecard)})")
        .groupBy("feature", "feature_value")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    cumulative_df = add_running_totals(
        union_by_name([reasons_df, value_counts_df]),
        {f"{name}_so_far": F.expr(f"coalesce({name}, 0)") for name in count_exprs},
        order=["feature_value", asc_nulls_last(KEY)],
        groups=["feature"],
    )
    class_counts = labelled_df.selectExpr(*count_exprs.values()).first()
    share_exprs = (
        f"try_divide({name}_so_far, {count}) AS {name}_below"
        for name, count in zip(count_exprs, class_counts)
    )
    return cumulative_df.filter("reason_rank IS NOT NULL").selectExpr(
        *reasons_df.columns, *share_exprs
    )


def explain_new_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Explain the saved model's test scores, using labelled applications as the reference population."""
    train_df, test_df = map(
        with_payment_rate, read_tables(spark, folder, APPLICATION_TABLES).values()
    )
    return explain_decisions(
        test_df, filter_labelled(train_df), load_scorecard(spark, folder)
    )


def _reasons_sql(applications_df: DataFrame, scorecard: Scorecard) -> str:
    """Build a SQL array with one ``_REASON_TYPE`` struct per term. Missing columns are always imputed."""
    available_columns = set(numeric_columns(applications_df))
    reason_exprs = []
    for term in scorecard.terms:
        observed = (
            finite_or_default(term.feature)
            if term.feature in available_columns
            else "double(NULL)"
        )
        weight, fill_value, value_range = map(
            double_literal, (term.weight, term.fill_value, term.high - term.low or 1)
        )
        imputed = f"coalesce({observed}, {fill_value})"
        contribution = f"{weight} * ({imputed} - {fill_value}) / {value_range}"
        reason_exprs.append(
            f"struct({text_literal(term.feature)}, {imputed}, {observed} IS NULL, {contribution})"
        )
    return f"CAST(array({', '.join(reason_exprs)}) AS array<{_REASON_TYPE}>)"
