"""Features derived from the loan application form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.numeric import days_to_years, ratio, sentinel_to_null
from riskloom.functions.sql_text import quoted
from riskloom.operators.columns import nan_to_null, union_by_name, text_columns
from riskloom.operators.encoding import Vocabulary, build_code_tables, factorize
from riskloom.plans.catalog import APPLICATION_TABLES, KEY, LABEL, UNKNOWN_DAY_SENTINEL
from riskloom.sources.tables import read_table, read_tables
from riskloom.workspace import scratch_path

UNKNOWN_GENDER = "XNA"

# Categorical columns with two regular values are label encoded instead of one-hot encoded.
LABEL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")

# Affordability ratios as (numerator, denominator).
RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}

_ENCODING_ORDER = ("_is_test", KEY)


def union_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test tables, adding a ``source`` column; test rows get a null label."""
    return union_by_name(
        [
            train.selectExpr("'train' AS source", "*"),
            test.selectExpr("'test' AS source", "*"),
        ]
    )


def read_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read all training and test applications as one table."""
    return union_applications(*read_tables(spark, folder, APPLICATION_TABLES).values())


def drop_unknown_gender(applications: DataFrame) -> DataFrame:
    """Drop applications whose gender is ``UNKNOWN_GENDER``. Rows with a null gender are kept."""
    return applications.filter(f"code_gender IS DISTINCT FROM '{UNKNOWN_GENDER}'")


def filter_labelled(applications: DataFrame) -> DataFrame:
    """Keep applications labelled repaid (0) or defaulted (1), and cast the label to an integer."""
    return applications.filter(f"{LABEL} IN (0, 1)").withColumn(
        LABEL, expr(f"int({LABEL})")
    )


def with_payment_rate(applications: DataFrame) -> DataFrame:
    """Add ``payment_rate``, the only model feature that is not a raw application column."""
    return applications.withColumn("payment_rate", ratio(*RATIOS["payment_rate"]))


def build_application_features(applications: DataFrame) -> DataFrame:
    """Clean the unioned applications, label encode the binary categorical columns and add the ratios.

    Other categorical columns remain strings, to be encoded by a ``Vocabulary``.
    """
    cleaned = _with_encoding_order(nan_to_null(drop_unknown_gender(applications)))
    return (
        factorize(cleaned, LABEL_ENCODED_COLUMNS, _ENCODING_ORDER)
        .drop("_is_test")
        .withColumn(
            "days_employed", sentinel_to_null("days_employed", UNKNOWN_DAY_SENTINEL)
        )
        .withColumns({name: ratio(*operands) for name, operands in RATIOS.items()})
    )


def fit_application_vocabulary(
    applications: DataFrame, indicate_missing: bool = False
) -> Vocabulary:
    """Fit a one-hot vocabulary on the categorical columns that are not label encoded."""
    categorical_columns = text_columns(
        applications, exclude=("source", *LABEL_ENCODED_COLUMNS)
    )
    return Vocabulary.fit(applications, categorical_columns, indicate_missing)


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric features of every training and test application."""
    features = build_application_features(read_applications(spark, folder))
    return features.drop(*text_columns(features, exclude=["source"]))


def application_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode training and test applications with a vocabulary fitted on both."""
    applications = drop_unknown_gender(read_applications(spark, folder))
    vocabulary = fit_application_vocabulary(applications)
    return vocabulary.encode(applications).selectExpr(
        "source", KEY, _indicator_array_sql(vocabulary)
    )


def indicators_for_new_applications(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode test applications with a saved training vocabulary and count unseen values."""
    train, test = read_tables(spark, folder, APPLICATION_TABLES).values()
    path = scratch_path(spark, "vocabulary")
    fit_application_vocabulary(train, indicate_missing=True).save(spark, path)
    vocabulary = Vocabulary.load(spark, path)
    unseen_count_expr = f"{len(vocabulary.columns)} - size(array_remove(indicators, 0)) AS unseen_values"
    encoded = vocabulary.encode(test).selectExpr(KEY, _indicator_array_sql(vocabulary))
    return encoded.selectExpr("*", unseen_count_expr)


def first_appearance_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign integer codes to the values of each categorical column in order of first appearance."""
    applications = _with_encoding_order(read_applications(spark, folder))
    categorical_columns = text_columns(applications, exclude=["source"])
    return build_code_tables(applications, categorical_columns, _ENCODING_ORDER)


def applicant_age_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age in years of every applicant in the training set."""
    applications = read_table(spark, folder, "application_train")
    return applications.select(KEY, days_to_years("days_birth").alias("age_years"))


def _with_encoding_order(applications: DataFrame) -> DataFrame:
    return applications.selectExpr("*", "source = 'test' AS _is_test")


def _indicator_array_sql(vocabulary: Vocabulary) -> str:
    names = ", ".join(quoted(indicator.name) for indicator in vocabulary.indicators)
    return f"CAST(array({names}) AS array<int>) AS indicators"
