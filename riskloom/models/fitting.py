"""Training set preparation and the common interface for classifiers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from riskloom.models.histograms import BINS
from riskloom.operators.resampling import ROW_KEY, ClassCounts
from riskloom.workspace import checkpoint

MIN_VALUES_PER_TASK = 200_000
MAX_VALUES_PER_TASK = 16_000_000

# Bin edges are quantiles of a random sample with about this many values.
BIN_EDGE_SAMPLE_VALUES = 1_000_000

# Declaring both classes saves MLlib a scan, and keeps the model binary if one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def task_count(num_values: int) -> int:
    """Return the number of partitions to use for training on ``num_values`` feature values.

    Training takes hundreds of passes, and in each pass every task sends model-sized statistics, so
    both partition size and partition count grow with the data. Cluster size is deliberately ignored
    because it must not affect the model.
    """
    return math.ceil(
        max(
            math.sqrt(num_values / MIN_VALUES_PER_TASK),
            num_values / MAX_VALUES_PER_TASK,
            1,
        )
    )


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training examples with ``width`` features, in MLlib's input format and reusable across fits."""

    rows: DataFrame
    counts: ClassCounts
    width: int

    @classmethod
    def of(cls, examples: DataFrame, num_values: int | None = None) -> "TrainingSet":
        """Repartition, sort and checkpoint the examples.

        Passing ``num_values``, the approximate total number of feature values, saves a scan.
        Tree learners sample rows by ``ticket``, a hash of the row's position, so partitioning and
        sort order depend only on the row key.
        """
        if num_values is None:
            num_values = examples.selectExpr(
                "coalesce(sum(size(features)), 0)"
            ).first()[0]
        key_columns = [name for name in ROW_KEY if name in examples.columns]
        partitioned_df = examples.repartition(
            task_count(num_values), *key_columns
        ).sortWithinPartitions(*key_columns)
        training_df = checkpoint(
            partitioned_df.select(
                expr("double(label)").alias("label", metadata=_BINARY_LABEL_METADATA),
                array_to_vector("features").alias("features"),
                xxhash64(monotonically_increasing_id()).alias("ticket"),
                size("features").alias("width"),
            )
        )
        *class_counts, num_features = training_df.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)", "coalesce(max(width), 0)"
        ).first()
        return cls(training_df.drop("width"), ClassCounts(*class_counts), num_features)

    @classmethod
    def in_place(cls, examples: DataFrame, num_features: int) -> "TrainingSet":
        """Build a training set without repartitioning or checkpointing, for fits of one or two passes.

        The ``ticket`` column is a hash of the row key.
        """
        row_hash = xxhash64(
            lit("fit"), *(name for name in ROW_KEY if name in examples.columns)
        )
        training_df = examples.select(
            expr("double(label)").alias("label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector("features").alias("features"),
            row_hash.alias("ticket"),
        )
        return cls(training_df, ClassCounts.of(examples), num_features)


def bin_edges(training: TrainingSet) -> np.ndarray:
    """Return the upper bin edges, one row per feature. Low-cardinality features get one bin per value.

    The sample is processed on an executor, so concurrent fits collect only their edges to the driver.
    """
    num_features = training.width

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = np.concatenate(
            [batch["values"].flatten().to_numpy() for batch in batches]
        )
        edges = np.full((num_features, BINS), np.inf)
        for feature_edges, values in zip(
            edges, sample.reshape(-1, num_features).T, strict=True
        ):
            thresholds = np.unique(values)
            if len(thresholds) >= BINS:
                thresholds = np.unique(np.quantile(values, np.arange(1, BINS) / BINS))
            feature_edges[: len(thresholds)] = thresholds
        yield pa.record_batch({"edges": [edges.ravel()]})

    sample_size = BIN_EDGE_SAMPLE_VALUES // num_features + BINS
    # Prefilter to avoid sorting every row. Hashes are uniform, so the smallest are well below this bound.
    fraction = min((2 * sample_size + 100) / training.counts.total, 1)
    candidates_df = training.rows.filter(
        col("ticket") <= int(fraction * 2**64) - 2**63 - 1
    )
    sample_df = (
        candidates_df.orderBy("ticket")
        .limit(sample_size)
        .select(vector_to_array("features").alias("values"))
    )
    [(flat_edges,)] = (
        sample_df.coalesce(1).mapInArrow(compute_edges, "edges array<double>").collect()
    )
    return np.reshape(flat_edges, (num_features, BINS))


FitSpec = tuple[TrainingSet, Mapping[str, Any]]


class Classifier(ABC):
    """A fitted binary classifier."""

    # Whether fitting several models together takes about as many passes over the data as fitting one.
    shares_passes: ClassVar[bool] = False

    @classmethod
    @abstractmethod
    def fit_all(cls, specs: Sequence[FitSpec]) -> list[Self]:
        """Fit one model for each pair of training set and parameters."""

    @abstractmethod
    def with_probability(self, examples: DataFrame) -> DataFrame:
        """Add a ``probability`` column for class 1, computed from ``features``."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing model of the same type."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""


def classify(classifier: Classifier, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``probability`` of class 1 and the ``predicted`` class."""
    scored_df = classifier.with_probability(examples).drop("features")
    return scored_df.selectExpr("*", "int(probability > 0.5) AS predicted")
