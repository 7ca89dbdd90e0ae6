"""Nearest-neighbour search and resampling of labelled applications; defaults are the minority class."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import resampling
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.plans.catalog import KEY, LABEL
from riskloom.plans.model_inputs import (
    to_examples,
    fit_feature_preparation,
    read_examples,
    read_labelled,
)

NEIGHBOUR_RECALL = 0.95


def defaulter_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each defaulter's five nearest neighbours among defaulters, using the model features."""
    examples, _ = read_examples(spark, folder)
    return _find_neighbour_pairs(examples.filter("label = 1"), recall=1.0)


def approximate_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each application's five approximate nearest neighbours, using all numeric features."""
    labelled = read_labelled(spark, folder)
    return _find_neighbour_pairs(
        to_examples(labelled, fit_feature_preparation(labelled)), NEIGHBOUR_RECALL
    )


def tomek_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of a defaulted and a repaid loan that are mutual nearest neighbours."""
    examples, _ = read_examples(spark, folder)
    return resampling.find_tomek_links(examples, ["row_id"]).selectExpr(
        "one.row_id AS defaulted_id", "zero.row_id AS repaid_id", "distance"
    )


def edited_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of each row's three nearest neighbours share its label; flag it as kept if all do."""
    examples, _ = read_examples(spark, folder)
    edited = resampling.apply_edited_nearest_neighbours(examples, ["row_id"]).drop(
        "features"
    )
    return edited.withColumnsRenamed({"row_id": KEY, "label": LABEL})


def random_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly undersample by flagging an equal number of applications per class as kept."""
    labels = read_labelled(spark, folder).selectExpr(
        f"{KEY} AS row_id", f"{LABEL} AS label"
    )
    return resampling.undersample(labels).toDF(KEY, LABEL, "kept")


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Add SMOTE samples until the minority class is half the size of the majority class."""
    return _read_and_resample(spark, folder, resampling.oversample)


def smote_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample as in ``smote_oversample``, then flag an equal number of rows per class as kept."""
    return _read_and_resample(spark, folder, resampling.oversample_and_undersample)


def smote_tomek(spark: SparkSession, folder: str) -> DataFrame:
    """Balance the classes with SMOTE, then flag both rows of each Tomek link as not kept."""
    return _read_and_resample(spark, folder, resampling.oversample_and_unlink)


def smote_enn(spark: SparkSession, folder: str) -> DataFrame:
    """Balance the classes with SMOTE; flag a row as kept only if its three neighbours share its label."""
    return _read_and_resample(spark, folder, resampling.oversample_and_edit)


def _read_and_resample(spark: SparkSession, folder: str, sampler) -> DataFrame:
    examples, _ = read_examples(spark, folder)
    return sampler(examples).withColumnRenamed("label", LABEL)


def _find_neighbour_pairs(examples: DataFrame, recall: float) -> DataFrame:
    neighbours = nearest_neighbours(
        examples.drop("label"), ["row_id"], resampling.SMOTE_NEIGHBOURS, recall=recall
    )
    return neighbours.selectExpr(
        "row_id", "posexplode(neighbours) AS (position, other)"
    ).selectExpr(
        f"row_id AS {KEY}",
        "position + 1 AS neighbour_rank",
        "other.row_id AS neighbour_id",
        "other.distance AS distance",
    )
