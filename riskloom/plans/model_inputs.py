"""Prepare applications for modelling: imputation, scaling, vector assembly and data splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql_text import double_literal, quoted
from riskloom.operators.columns import numeric_columns, with_expressions
from riskloom.operators.preparation import Preparation
from riskloom.operators.splits import with_stratified_folds, with_holdout
from riskloom.plans.applications import filter_labelled, with_payment_rate
from riskloom.plans.catalog import KEY, LABEL, MODEL_FEATURES
from riskloom.sources.tables import read_table, write_table
from riskloom.workspace import scratch_path


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled training applications."""
    return filter_labelled(read_table(spark, folder, "application_train"))


def fit_feature_preparation(labelled_df: DataFrame) -> Preparation:
    """Fit median imputation and min-max scaling on all numeric columns except the key and label."""
    return Preparation.fit(
        labelled_df, numeric_columns(labelled_df, exclude=(KEY, LABEL))
    )


def to_examples(labelled_df: DataFrame, preparation: Preparation) -> DataFrame:
    """Convert labelled rows to the ``(row_id, label, features)`` schema used by samplers and models."""
    return labelled_df.withColumn("features", preparation.vector()).selectExpr(
        f"bigint({KEY}) AS row_id", f"{LABEL} AS label", "features"
    )


def read_examples(spark: SparkSession, folder: str) -> tuple[DataFrame, Preparation]:
    """Return labelled examples with the deployed model's features, and the fitted ``Preparation``."""
    labelled_df = with_payment_rate(read_labelled(spark, folder))
    preparation = Preparation.fit(labelled_df, MODEL_FEATURES)
    return to_examples(labelled_df, preparation), preparation


def preparation_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's missing count, exact median and range over the labelled applications."""
    labelled_df = read_labelled(spark, folder)
    statistics_df = fit_feature_preparation(labelled_df).to_frame(spark)
    return statistics_df.selectExpr(
        "feature",
        "value_count > 0 AS kept",
        f"{labelled_df.count()} - value_count AS missing_count",
        "median_value",
        "min_value",
        "max_value",
    )


def scaled_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled applications scaled to [0, 1]. Dropped empty features are returned as null."""
    labelled_df = read_labelled(spark, folder)
    preparation = fit_feature_preparation(labelled_df)
    scaled_df = preparation.scale(labelled_df, keep=(KEY, LABEL))
    written_df = write_table(
        scaled_df, scratch_path(spark, "scaled"), "applications_scaled"
    )
    return _restore_empty_features(written_df, (KEY, LABEL), preparation)


def scale_new_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Scale test applications using saved statistics from the labelled data, without clipping."""
    path = scratch_path(spark, "preparation")
    fit_feature_preparation(read_labelled(spark, folder)).save(spark, path)
    preparation = Preparation.load(spark, path)
    scaled_df = preparation.scale(
        read_table(spark, folder, "application_test"), keep=[KEY]
    )
    return _restore_empty_features(scaled_df, [KEY], preparation)


def model_input_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return an array of the ten preprocessed model features for each labelled application."""
    examples_df, _ = read_examples(spark, folder)
    return examples_df.toDF(KEY, LABEL, "features")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag a reproducible random 30% of the labelled applications as the holdout set."""
    return with_holdout(read_labelled(spark, folder).select(KEY, LABEL), KEY)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the labelled applications to four folds, stratified by label."""
    return with_stratified_folds(
        read_labelled(spark, folder).select(KEY, LABEL), KEY, LABEL
    )


def _restore_empty_features(
    scaled_df: DataFrame, passthrough_columns: Sequence[str], preparation: Preparation
) -> DataFrame:
    dropped_features = set(preparation.names) - set(scaled_df.columns)
    restored_df = with_expressions(
        scaled_df, dict.fromkeys(dropped_features, double_literal(None))
    )
    return restored_df.selectExpr(*passthrough_columns, *map(quoted, preparation.names))
