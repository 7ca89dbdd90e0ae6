"""Feature blocks that aggregate each type of credit history to one row per applicant.

History rows are unordered and are not deduplicated. A block includes category features for the
indicators in the supplied vocabulary, and none if the vocabulary is omitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.numeric import difference, excess, ratio, sentinel_to_null
from riskloom.operators import tallies
from riskloom.operators.columns import numeric_columns, text_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import (
    INDICATOR_AGGREGATE_TEMPLATES,
    ROW_COUNT,
    Aggregations,
    build_category_aggregations,
    flag_segments,
    aggregate_by_key,
    build_segment_aggregations,
    unpivot_segments,
    build_aggregations,
)
from riskloom.plans.catalog import CREDIT_KEY, KEY, LOAN_KEY, UNKNOWN_DAY_SENTINEL
from riskloom.sources.tables import read_table, read_tables

EMPTY_VOCABULARY = Vocabulary()

# Aggregations per history column, and the status segments that are also aggregated separately.
CREDIT_MONTHS_SPEC = {"months_balance": ("min", "max", "size")}

BUREAU_STATUS_COLUMN = "credit_active"
BUREAU_SEGMENTS = {"active": "Active", "closed": "Closed"}
BUREAU_SPEC = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}

PREVIOUS_STATUS_COLUMN = "name_contract_status"
PREVIOUS_SEGMENTS = {"approved": "Approved", "refused": "Refused"}
PREVIOUS_SPEC = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
}

POS_CASH_SPEC = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}

INSTALLMENT_SPEC = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}

CARD_STATISTICS = ("min", "max", "mean", "sum", "var")

# Day offset columns of previous applications that may contain the unknown-day sentinel.
PREVIOUS_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

BUREAU_AGGREGATIONS = {
    **build_aggregations(BUREAU_SPEC, "buro"),
    **build_segment_aggregations(BUREAU_SPEC, BUREAU_SEGMENTS),
}
PREVIOUS_AGGREGATIONS = {
    **build_aggregations(PREVIOUS_SPEC, "prev"),
    **build_segment_aggregations(PREVIOUS_SPEC, PREVIOUS_SEGMENTS),
}
POS_CASH_AGGREGATIONS = {
    **build_aggregations(POS_CASH_SPEC, "pos"),
    "pos_count": ROW_COUNT,
}
INSTALLMENT_AGGREGATIONS = {
    **build_aggregations(INSTALLMENT_SPEC, "instal"),
    "instal_count": ROW_COUNT,
}


def build_card_aggregations(card_df: DataFrame) -> Aggregations:
    """Build the ``CARD_STATISTICS`` aggregations for every non-key numeric column, plus a row count."""
    value_columns = numeric_columns(card_df, exclude=(KEY, LOAN_KEY))
    return {
        **build_aggregations(dict.fromkeys(value_columns, CARD_STATISTICS), "cc"),
        "cc_count": ROW_COUNT,
    }


def learn_categories(history: DataFrame, indicate_missing: bool = True) -> Vocabulary:
    """Fit a one-hot encoding vocabulary on all string columns of a history table."""
    return Vocabulary.fit(history, text_columns(history), indicate_missing)


def with_bureau_balance_features(
    bureau_df: DataFrame,
    balance_df: DataFrame,
    balance_vocabulary: Vocabulary = EMPTY_VOCABULARY,
) -> DataFrame:
    """Join monthly balance aggregates to each bureau credit. Credits without balance rows get nulls."""
    aggregations = build_aggregations(CREDIT_MONTHS_SPEC) | build_category_aggregations(
        balance_vocabulary
    )
    return bureau_df.join(
        aggregate_by_key(balance_df, CREDIT_KEY, aggregations), CREDIT_KEY, "left"
    )


def clean_previous_applications(previous_df: DataFrame) -> DataFrame:
    """Replace unknown-day sentinels with null and add the requested-to-granted amount ratio."""
    cleaned_days = {
        name: sentinel_to_null(name, UNKNOWN_DAY_SENTINEL)
        for name in PREVIOUS_DAY_COLUMNS
    }
    return previous_df.withColumns(
        {**cleaned_days, "app_credit_perc": ratio("amt_application", "amt_credit")}
    )


def with_payment_features(payments_df: DataFrame) -> DataFrame:
    """Add each payment's paid-to-due ratio, shortfall, days past due and days before due."""
    return payments_df.withColumns(
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": difference("amt_instalment", "amt_payment"),
            "dpd": excess("days_entry_payment", "days_instalment"),
            "dbd": excess("days_instalment", "days_entry_payment"),
        }
    )


def build_bureau_features(
    bureau_df: DataFrame,
    balance_df: DataFrame,
    bureau_vocabulary: Vocabulary = EMPTY_VOCABULARY,
    balance_vocabulary: Vocabulary = EMPTY_VOCABULARY,
) -> DataFrame:
    """Aggregate monthly balances by credit, then aggregate credits by applicant.

    Credits are weighted equally, regardless of how many months they have reported.
    """
    balance_share_spec = dict.fromkeys(
        build_category_aggregations(balance_vocabulary), ("mean",)
    )
    aggregations = (
        BUREAU_AGGREGATIONS
        | build_category_aggregations(bureau_vocabulary, "buro")
        | build_aggregations(balance_share_spec, "buro")
    )
    flagged_df = flag_segments(bureau_df, BUREAU_STATUS_COLUMN, BUREAU_SEGMENTS)
    return aggregate_by_key(
        with_bureau_balance_features(flagged_df, balance_df, balance_vocabulary),
        KEY,
        aggregations,
    )


def build_previous_application_features(
    previous_df: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Aggregate all, approved and refused previous applications per applicant."""
    aggregations = PREVIOUS_AGGREGATIONS | build_category_aggregations(
        vocabulary, "prev"
    )
    flagged_df = flag_segments(previous_df, PREVIOUS_STATUS_COLUMN, PREVIOUS_SEGMENTS)
    return aggregate_by_key(clean_previous_applications(flagged_df), KEY, aggregations)


def build_pos_cash_features(
    pos_cash_df: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Aggregate monthly point-of-sale (POS) and cash loan statements per applicant."""
    return aggregate_by_key(
        pos_cash_df,
        KEY,
        POS_CASH_AGGREGATIONS | build_category_aggregations(vocabulary, "pos"),
    )


def build_installment_features(
    payments_df: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Aggregate installment payment timeliness and amounts per applicant."""
    aggregations = INSTALLMENT_AGGREGATIONS | build_category_aggregations(
        vocabulary, "instal"
    )
    return aggregate_by_key(with_payment_features(payments_df), KEY, aggregations)


def build_credit_card_features(
    card_df: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Aggregate card statements per applicant, treating indicators like any other numeric column."""
    aggregations = build_card_aggregations(card_df) | build_category_aggregations(
        vocabulary, "cc", CARD_STATISTICS
    )
    return aggregate_by_key(card_df, KEY, aggregations)


def bureau_credit_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month range and number of monthly balance records for each bureau credit."""
    bureau_df = with_bureau_balance_features(*_read_bureau(spark, folder))
    return bureau_df.select(CREDIT_KEY, KEY, *build_aggregations(CREDIT_MONTHS_SPEC))


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return three rows per applicant, aggregating all, active and closed bureau credits."""
    features_df = build_bureau_features(*_read_bureau(spark, folder))
    return unpivot_segments(features_df, KEY, BUREAU_SPEC, ["buro", *BUREAU_SEGMENTS])


def bureau_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's share of bureau credits by status, currency, type and monthly status."""
    bureau_df, balance_df = _read_bureau(spark, folder)
    bureau_counts_df = tallies.count_categories_dense(
        bureau_df, KEY, text_columns(bureau_df)
    )
    # Normalise each credit's status counts to sum to 1 so that credits are weighted equally.
    credit_shares_df = tallies.count_categories(
        balance_df, CREDIT_KEY, ["status"]
    ).selectExpr(
        CREDIT_KEY,
        "category",
        f"amount / sum(amount) OVER (PARTITION BY {CREDIT_KEY}) AS amount",
    )
    status_weights_df = (
        bureau_df.select(CREDIT_KEY, KEY)
        .join(credit_shares_df, CREDIT_KEY, "left")
        .groupBy(KEY, expr("'status' AS column_name"), "category")
        .agg(expr("sum(amount) AS amount"))
    )
    dense_weights_df = tallies.densify_category_counts(
        status_weights_df, KEY, tallies.get_distinct_categories(balance_df, ["status"])
    )
    return _compute_category_shares(bureau_counts_df).union(
        _compute_category_shares(dense_weights_df)
    )


def previous_application_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned day offsets and requested-to-granted ratio for each previous application."""
    previous_df = clean_previous_applications(
        read_table(spark, folder, "previous_application")
    )
    return previous_df.select(LOAN_KEY, KEY, *PREVIOUS_DAY_COLUMNS, "app_credit_perc")


def previous_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return three rows per applicant, aggregating all, approved and refused previous applications."""
    features_df = build_previous_application_features(
        read_table(spark, folder, "previous_application")
    )
    return unpivot_segments(
        features_df, KEY, PREVIOUS_SPEC, ["prev", *PREVIOUS_SEGMENTS]
    )


def previous_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's distribution of decisions, loan types, refusal reasons, goods and channels."""
    previous_df = read_table(spark, folder, "previous_application")
    return _compute_category_shares(
        tallies.count_categories_dense(previous_df, KEY, text_columns(previous_df))
    )


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recency, days past due and count of each applicant's POS and cash loan statements."""
    return build_pos_cash_features(read_table(spark, folder, "pos_cash_balance"))


def pos_cash_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's share of POS and cash loan statements by status."""
    pos_cash_df = read_table(spark, folder, "pos_cash_balance")
    shares_df = _compute_category_shares(
        tallies.count_categories_dense(pos_cash_df, KEY, ["status"])
    )
    return shares_df.selectExpr(KEY, "category AS status", "share")


def installment_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's paid-to-due ratio, shortfall, days past due and days before due."""
    payments_df = with_payment_features(
        read_table(spark, folder, "installments_payments")
    )
    return payments_df.select(
        KEY,
        LOAN_KEY,
        "num_instalment_number",
        "payment_perc",
        "payment_diff",
        "dpd",
        "dbd",
    )


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return late payment, early payment, underpayment and schedule change features per applicant."""
    return build_installment_features(
        read_table(spark, folder, "installments_payments")
    )


def credit_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``CARD_STATISTICS`` per applicant for every non-key numeric card statement column."""
    return build_credit_card_features(read_table(spark, folder, "credit_card_balance"))


def credit_card_status_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``CARD_STATISTICS`` for each status indicator, one row per applicant and status."""
    card_df = read_table(spark, folder, "credit_card_balance")
    statistic_exprs = [
        f"{INDICATOR_AGGREGATE_TEMPLATES[name].format(ones='amount', rows='total')} AS indicator_{name}"
        for name in CARD_STATISTICS
    ]
    counts_df = tallies.count_categories_dense(card_df, KEY, ["status"])
    return counts_df.selectExpr(KEY, "category AS status", *statistic_exprs)


def _compute_category_shares(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        KEY, "column_name", "category", "amount / total AS share"
    )


def _read_bureau(spark: SparkSession, folder: str) -> list[DataFrame]:
    return list(read_tables(spark, folder, ["bureau", "bureau_balance"]).values())
