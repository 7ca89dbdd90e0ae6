"""Boosted trees under log loss with Newton steps (Friedman et al., 2000; Chen and Guestrin, 2016).

A tree grows one level per pass over the data: tasks sum gradients by node, feature and bin, and splits
are chosen from those histograms. Both steps run on the executors: each fit's histograms are merged in
one task, and only the chosen splits are collected to the driver.

MLlib's booster needs one pass per level, tree and model, which adds up to over ten thousand jobs for a
grid search. Here all candidates and folds share their passes, and successive trees are pipelined: each
starts one pass after the previous one. A tree's upper splits therefore use its last few predecessors
only down to the same depth or slightly deeper, but its final splits and leaf values use the fully grown
trees. A whole search takes as many passes as there are trees, plus their depth.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from riskloom.concurrency import map_concurrently
from riskloom.models import histograms
from riskloom.models.fitting import (
    Classifier,
    FitSpec,
    TrainingSet,
    bin_edges,
    task_count,
)
from riskloom.models.histograms import (
    BINS,
    BoostingParams,
    HistogramRequest,
    Tree,
    traverse_tree,
)
from riskloom.operators.columns import union_by_name
from riskloom.sources.small_tables import load_rows, save_rows

# Serialise the histogram code with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

PASSES_PER_CHECKPOINT = 8

_TASKS_PER_MERGE = 4

_EMPTY_TREE = (np.empty(0, np.intp), np.empty(0, np.intp), np.zeros(1), 0.0)
_SCHEMA = (
    "features array<int>, cuts array<double>, leaves array<double>, gains array<double>"
)


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Each tree's split features, thresholds and leaves (see ``histograms``), and its gain per feature."""

    trees: Sequence[tuple[np.ndarray, ...]]

    shares_passes = True

    @classmethod
    def fit_all(cls, fits: Sequence[FitSpec]) -> list["BoostedTrees"]:
        """Fit all models with their ``BoostingParams``, in as many passes as the largest fit needs."""
        datasets = list(dict.fromkeys(training for training, _ in fits))
        edges = dict(
            zip(
                datasets,
                map_concurrently(datasets[0].rows.sparkSession, bin_edges, datasets),
            )
        )
        boosting_params = [BoostingParams(**parameters) for _, parameters in fits]
        ensembles = _fit_ensembles(_binned_blocks(fits, edges), boosting_params)
        return [
            cls(
                [
                    (features, edges[training][features, split_bins], *rest)
                    for features, split_bins, *rest in trees
                ]
            )
            for (training, _), trees in zip(fits, ensembles, strict=True)
        ]

    @property
    def importances(self) -> list[float]:
        """Each feature's fraction of the total split gain."""
        gains = sum(gains for *_, gains in self.trees)
        return (gains / (gains.sum() or 1)).tolist()

    def with_probability(self, examples: DataFrame) -> DataFrame:
        trees = [tree[:3] for tree in self.trees]
        num_features = len(self.importances)

        def predict_probability(vectors: pa.Array) -> pa.Array:
            values = vectors.flatten().to_numpy().reshape(len(vectors), num_features)
            margin = sum(
                leaves[traverse_tree(values, features, thresholds)]
                for features, thresholds, leaves in trees
            )
            return pa.array(1 / (1 + np.exp(-margin)))

        return examples.withColumn(
            "probability", arrow_udf(predict_probability, "double")("features")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_rows(
            spark,
            ([part.tolist() for part in tree] for tree in self.trees),
            _SCHEMA,
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(
            [tuple(map(np.array, tree)) for tree in load_rows(spark, _SCHEMA, path)]
        )


def _binned_blocks(
    fits: Sequence[FitSpec], edges: dict[TrainingSet, np.ndarray]
) -> RDD:
    """Partition the rows of all training sets across tasks, as blocks of binned arrays.

    Given enough tasks, each holds rows from a single set and builds histograms only for that set's fits.
    Margins change after every tree, so the blocks are an RDD: it can be re-cached and scanned
    hundreds of times without repeated query planning and conversion.
    """
    edges_by_source = list(edges.values())
    fits_by_source = [
        [i for i, (training, _) in enumerate(fits) if training is dataset]
        for dataset in edges
    ]

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["source"].unique().to_pylist():
                rows = batch.filter(batch["source"].to_numpy() == source)
                columns = rows["values"].flatten().to_numpy().reshape(len(rows), -1).T
                binned = np.column_stack(
                    [*map(np.searchsorted, edges_by_source[source], columns)]
                )
                labels = rows["label"].to_numpy()
                row_hashes = rows["ticket"].to_numpy().view(np.uint64)
                margins = dict.fromkeys(fits_by_source[source], np.zeros(len(rows)))
                block = (
                    binned.astype(np.uint8),
                    labels.astype(np.uint8),
                    row_hashes,
                    margins,
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    sizes = np.array([training.counts.total * training.width for training in edges])
    task_counts = np.maximum(task_count(sizes.sum()) * sizes // sizes.sum(), 1).tolist()
    combined_df = union_by_name(
        training.rows.select(
            lit(source).alias("source"),
            expr(
                f"int({sum(task_counts[:source])} + pmod(ticket, {task_counts[source]})) AS task"
            ),
            "label",
            "ticket",
            vector_to_array("features").alias("values"),
        )
        for source, training in enumerate(edges)
    )
    partitioned_df = combined_df.repartitionById(
        min(sum(task_counts), task_count(sizes.sum())), "task"
    )
    sorted_df = partitioned_df.sortWithinPartitions("source")
    return sorted_df.mapInArrow(to_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _fit_ensembles(
    blocks: RDD, plans: Sequence[BoostingParams]
) -> list[list[tuple[np.ndarray, ...]]]:
    """Train each fit's trees, with thresholds as bin indices. Margins are checkpointed every few passes."""
    ensembles = [_Ensemble(params) for params in plans]
    num_partitions = blocks.getNumPartitions()
    previous_blocks = None
    while any(ensemble.growing for ensemble in ensembles):
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        current_blocks, finished = blocks, []
        for _ in range(PASSES_PER_CHECKPOINT):
            if requests := {
                fit_id: ensemble.order()
                for fit_id, ensemble in enumerate(ensembles)
                if ensemble.growing
            }:
                histograms_rdd = current_blocks.mapPartitions(
                    partial(histograms.level_histograms, orders=requests)
                )
                if num_partitions > 1:
                    histograms_rdd = histograms_rdd.partitionBy(
                        min(len(plans), -(-num_partitions // _TASKS_PER_MERGE)), int
                    )
                splits_rdd = histograms_rdd.mapPartitions(
                    partial(histograms.choose_splits, plans=plans)
                )
                for fit_id, num_features, splits in splits_rdd.collect():
                    finished += [
                        (fit_id, tree)
                        for tree in ensembles[fit_id].advance(splits, num_features)
                    ]
                current_blocks = blocks.mapPartitions(
                    partial(histograms.add_trees, finished=tuple(finished))
                )
        if previous_blocks:
            previous_blocks.unpersist()
        previous_blocks, blocks = blocks, current_blocks
    previous_blocks.unpersist()
    return [ensemble.finished for ensemble in ensembles]


class _Ensemble:
    """Training state for one fit. Each tree holds its per-feature gains as a fourth element."""

    def __init__(self, params: BoostingParams):
        self.plan = params
        self.finished = []
        self.growing = [_EMPTY_TREE]

    def order(self) -> HistogramRequest:
        trees = [tree[:3] for tree in self.growing]
        return trees, len(self.finished), self.plan.row_share, self.plan.class_weights

    def advance(self, splits: Sequence[np.ndarray], num_features: int) -> list[Tree]:
        """Add a level to every growing tree and start the next; return the completed tree, if any."""
        offsets = np.cumsum([len(leaves) for _, _, leaves, _ in self.growing])
        levels = zip(*(np.split(part, offsets) for part in splits), strict=True)
        self.growing = [
            (
                np.append(tree[0], features),
                np.append(tree[1], split_bins),
                leaves.ravel(),
                tree[3] + np.bincount(features, gains, num_features),
            )
            for tree, (features, split_bins, leaves, gains) in zip(self.growing, levels)
        ]
        if len(self.finished) + len(self.growing) < self.plan.trees:
            self.growing.append(_EMPTY_TREE)
        if len(self.growing[0][2]) < 2**self.plan.max_depth:
            return []
        self.finished.append(self.growing.pop(0))
        return [self.finished[-1][:3]]
