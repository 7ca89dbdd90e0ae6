"""A random forest of deep Gini trees (Breiman, 2001).

A single pass bins the rows and routes each to the trees whose bootstrap samples include it. After
that one shuffle, each task trains a few trees independently. By contrast, MLlib runs a job for every
few thousand nodes and holds the forest's millions of nodes as objects in a single process.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.concurrency import map_concurrently
from riskloom.models import deep_trees
from riskloom.models.deep_trees import (
    DeepTree,
    bins_by_feature,
    bootstrap_counts,
    grow,
    to_bins,
)
from riskloom.models.fitting import Classifier, FitSpec, TrainingSet, bin_edges
from riskloom.sources.small_tables import load_rows, save_rows

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(deep_trees)

MAX_TREE_DEPTH = 30

# An unpruned tree grows with its training rows, and scoring loads the whole forest in every task.
MAX_ROWS_PER_TREE = 100_000

# A row sampled by several trees in the same task is sent only once, which reduces the shuffle size.
_MAX_TREES_PER_TASK = 5
_MAX_BYTES_PER_TASK = 128_000_000

_TREE_SCHEMA = "depth bigint, size bigint, packed binary"
_FEATURE_SCHEMA = "edges array<double>, importance double"


@dataclass(frozen=True)
class BinnedTrees:
    """Trees that split on bin indices, with the upper bin edges (one row per feature)."""

    trees: Sequence[DeepTree]
    edges: np.ndarray

    @property
    def totalNumNodes(self) -> int:
        """The total node count across all trees, named to match MLlib's ensemble models."""
        return sum(tree.size for tree in self.trees)


@dataclass(frozen=True)
class Forest(Classifier):
    """A fitted random forest with normalised, impurity-based feature importances."""

    model: BinnedTrees
    importances: list[float]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        trees: int,
        seed: int,
        min_split_rows: int = 2,
        max_rows_per_tree: int = MAX_ROWS_PER_TREE,
    ) -> "Forest":
        """Train each tree on its own bootstrap sample, capped at about ``max_rows_per_tree`` rows.

        A node needs at least ``min_split_rows`` distinct rows to split.
        """
        edges, num_features, seed = bin_edges(training), training.width, seed % 2**64
        rate = min(1.0, max_rows_per_tree / training.counts.total)
        num_tasks = math.ceil(trees / _trees_per_task(training, rate))

        def sample_rows_by_task(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                binned = bins_by_feature(
                    batch["values"].flatten().to_numpy().reshape(-1, num_features),
                    edges,
                )
                labels = batch["label"].to_numpy().astype(np.uint8)
                row_hashes = batch["ticket"].to_numpy().view(np.uint64)
                for task_id in range(num_tasks):
                    counts = [
                        bootstrap_counts(row_hashes, seed, i, rate)
                        for i in range(task_id, trees, num_tasks)
                    ]
                    sampled = np.flatnonzero(np.any(counts, axis=0))
                    # A columnar layout compresses better.
                    block = b"".join(
                        part.take(sampled, -1).tobytes()
                        for part in (binned, labels, *counts)
                    )
                    yield pa.record_batch(
                        {"task": pa.array([task_id], pa.int32()), "block": [block]}
                    )

        def grow_trees(blocks: pa.Table) -> pa.Table:
            tree_ids = range(blocks["task"][0].as_py(), trees, num_tasks)
            tree_rows = []
            parts = (
                np.frombuffer(block.as_buffer(), np.uint8) for block in blocks["block"]
            )
            sample = np.hstack(
                [part.reshape(num_features + 1 + len(tree_ids), -1) for part in parts]
            )
            binned = sample[:num_features].T
            labels = sample[num_features]
            for tree_id, counts in zip(
                tree_ids, sample[num_features + 1 :], strict=True
            ):
                rng = np.random.default_rng([seed, tree_id])
                tree, gains = grow(
                    binned, labels, counts, rng, min_split_rows, MAX_TREE_DEPTH
                )
                tree_rows.append(
                    {
                        "number": tree_id,
                        "shares": gains / (gains.sum() or 1),
                        **vars(tree),
                    }
                )
            return pa.Table.from_pylist(tree_rows)

        training_df = training.rows.select(
            "label", "ticket", vector_to_array("features").alias("values")
        )
        samples_df = training_df.mapInArrow(
            sample_rows_by_task, "task int, block binary"
        ).repartitionById(num_tasks, "task")
        schema = f"number bigint, shares array<double>, {_TREE_SCHEMA}"
        tree_rows = sorted(
            samples_df.groupBy("task").applyInArrow(grow_trees, schema).collect()
        )
        importances = np.sum([row.shares for row in tree_rows], axis=0)
        model = BinnedTrees([DeepTree(*row[2:]) for row in tree_rows], edges)
        return cls(model, (importances / (importances.sum() or 1)).tolist())

    @classmethod
    def fit_all(cls, specs: Sequence[FitSpec]) -> list["Forest"]:
        """Fit one forest per spec concurrently, passing its parameters to ``fit``."""
        return map_concurrently(
            specs[0][0].rows.sparkSession,
            lambda spec: cls.fit(spec[0], **spec[1]),
            specs,
        )

    def with_probability(self, examples: DataFrame) -> DataFrame:
        trees, edges = self.model.trees, self.model.edges

        def predict_probability(vectors: pa.Array) -> pa.Array:
            binned = to_bins(
                vectors.flatten().to_numpy().reshape(len(vectors), len(edges)), edges
            )
            return pa.array(sum(tree.vote(binned) for tree in trees) / len(trees))

        return examples.withColumn(
            "probability", arrow_udf(predict_probability, "double")("features")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        feature_rows = zip(self.model.edges.tolist(), self.importances, strict=True)
        save_rows(spark, feature_rows, _FEATURE_SCHEMA, f"{path}/features")
        save_rows(spark, map(astuple, self.model.trees), _TREE_SCHEMA, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        edges, importances = zip(
            *load_rows(spark, _FEATURE_SCHEMA, f"{path}/features"), strict=True
        )
        trees = [
            DeepTree(*row) for row in load_rows(spark, _TREE_SCHEMA, f"{path}/trees")
        ]
        return cls(BinnedTrees(trees, np.array(edges)), list(importances))


def _trees_per_task(training: TrainingSet, rate: float) -> int:
    """Return the maximum number of trees whose combined samples fit in one task (at least one)."""
    num_values = training.counts.total * training.width
    candidates = range(1, _MAX_TREES_PER_TASK + 1)
    return max(
        (
            n
            for n in candidates
            if num_values * -math.expm1(-n * rate) <= _MAX_BYTES_PER_TASK
        ),
        default=1,
    )
