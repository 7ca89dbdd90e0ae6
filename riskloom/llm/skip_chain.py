"""A skip-chain conditional random field (Sutton and McCallum, 2004), trained on Spark.

Every token has a label. Potentials connect it to its own features, to the next token, and through
skip edges to similar distant tokens. Skip edges introduce cycles, so both training and inference
compute marginals with loopy belief propagation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

MAX_FEATURES = 200_000
MIN_FEATURE_COUNT = 4
SHARDS = 4
MIXING_ROUNDS = 3
EPOCHS_PER_ROUND = 2
EXAMPLES_PER_UPDATE = 32
LEARNING_RATE = 0.5
MAX_SWEEPS = 100
TOLERANCE = 0.02
EDGE_KINDS = 3


@dataclass(frozen=True)
class TokenGraph:
    """One array of feature hashes per template, and the endpoint token indices for each edge type.

    ``joints`` are the chain edges within a single expression, such as between the digit groups of a
    number. A token must not appear at the same end of two edges of the same type.
    """

    features: Sequence[np.ndarray]
    chain: tuple[np.ndarray, np.ndarray]
    joints: tuple[np.ndarray, np.ndarray]
    skip: tuple[np.ndarray, np.ndarray]

    @property
    def edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The edges grouped by type, in the same order as their potentials."""
        return [self.chain, self.joints, self.skip]


ExampleReader = Callable[[pa.RecordBatch], tuple[TokenGraph, np.ndarray]]


def marginals(features: pd.Index, weights: np.ndarray, graph: TokenGraph) -> np.ndarray:
    """Return the marginal label probabilities, with shape (labels, tokens)."""
    unary, potentials = _unpack_weights(weights)
    scores = sum(
        unary.take(features.get_indexer(keys), axis=0) for keys in graph.features
    )
    beliefs, _ = _propagate_beliefs(scores, graph, potentials)
    return _softmax(beliefs)


def fit(
    examples: DataFrame, read_batch: ExampleReader, num_labels: int
) -> tuple[pd.Index, np.ndarray]:
    """Learn features and weights by iterative parameter mixing (McDonald et al., 2010).

    ``read_batch`` converts a batch of examples to a graph and each token's label index. In each
    round, every shard runs AdaGrad from the shared weights and the results are averaged.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(
                np.concatenate(read_batch(batch)[0].features), return_counts=True
            )
            yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    grouped = examples.mapInArrow(count_features, "key long, count long").groupBy("key")
    frequent_df = grouped.agg(F.sum("count").alias("count")).where(
        col("count") >= MIN_FEATURE_COUNT
    )
    keys = (
        frequent_df.orderBy(desc("count"), "key").limit(MAX_FEATURES).toArrow()["key"]
    )
    features = pd.Index(keys.to_numpy().view(np.uint64))

    hashed_df = examples.withColumn("draw", xxhash64(*examples.columns))
    shards = hashed_df.withColumn("shard", pmod("draw", lit(SHARDS)).cast("int"))
    shards = shards.repartitionById(SHARDS, "shard").groupBy("shard")
    # The weights and AdaGrad's accumulated squared gradients.
    state = np.zeros(
        (2, EDGE_KINDS * num_labels + len(features) + 1, num_labels), np.float32
    )
    for _ in range(MIXING_ROUNDS):
        state_bc = examples.sparkSession.sparkContext.broadcast((features, state))

        def train_shard(table: pa.Table) -> pa.Table:
            batches = (
                table.sort_by("draw").combine_chunks().to_batches(EXAMPLES_PER_UPDATE)
            )
            return pa.table(
                {
                    "state": [
                        _run_gradient_descent(
                            *state_bc.value, map(read_batch, batches)
                        ).tobytes()
                    ]
                }
            )

        results = sorted(
            row.state
            for row in shards.applyInArrow(train_shard, "state binary").collect()
        )
        if results:
            states = np.frombuffer(b"".join(results), np.float32).reshape(
                -1, *state.shape
            )
            state = states.mean(axis=0)
        state_bc.unpersist()
    return features, state[0]


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the unary and pairwise weights. The last unary row is for unknown features."""
    num_labels = weights.shape[1]
    return weights[EDGE_KINDS * num_labels :], weights[
        : EDGE_KINDS * num_labels
    ].reshape(-1, num_labels, num_labels)


def _run_gradient_descent(
    features: pd.Index,
    state: np.ndarray,
    batches: Iterator[tuple[TokenGraph, np.ndarray]],
) -> np.ndarray:
    state = state.copy()
    weights, squared_gradients = state
    indexed_batches = [
        (g, [features.get_indexer(keys) for keys in g.features], y) for g, y in batches
    ]
    for graph, feature_ids, labels in indexed_batches * EPOCHS_PER_ROUND:
        gradient = _gradient(weights, graph, feature_ids, labels)
        squared_gradients += gradient**2
        weights += LEARNING_RATE * gradient / np.sqrt(squared_gradients + 1)
    return state


def _gradient(
    weights: np.ndarray,
    graph: TokenGraph,
    feature_ids: list[np.ndarray],
    labels: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gradient: observed minus expected feature and label-pair counts."""
    (unary, potentials), gradient = _unpack_weights(weights), np.zeros_like(weights)
    unary_grad, pairwise_grad = _unpack_weights(gradient)
    beliefs, messages = _propagate_beliefs(
        sum(unary.take(ids, axis=0) for ids in feature_ids), graph, potentials
    )
    observed = np.eye(len(beliefs), dtype=np.float32)[:, labels]
    flat_ids = np.concatenate(feature_ids) % len(unary)
    for label, errors in enumerate(observed - _softmax(beliefs)):
        unary_grad[:-1, label] = np.bincount(
            flat_ids, np.tile(errors, len(feature_ids)), len(unary)
        )[:-1]
    for kind, (src, dst) in enumerate(graph.edges):
        factor, (forward, backward) = (
            np.exp(potentials[kind]),
            messages[2 * kind : 2 * kind + 2],
        )
        left = _softmax(beliefs[:, src] - backward)
        right = _softmax(beliefs[:, dst] - forward)
        expected = factor * (left / (left * (factor @ right)).sum(axis=0) @ right.T)
        pairwise_grad[kind] = observed[:, src] @ observed[:, dst].T - expected
    # Skip edges are undirected and only score label disagreement, as repetition alone is not evidence.
    pairwise_grad[-1] = (pairwise_grad[-1] + pairwise_grad[-1].T) * (
        1 - np.eye(len(beliefs))
    )
    return gradient


def _propagate_beliefs(
    scores: np.ndarray, graph: TokenGraph, potentials: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run sum-product message passing until convergence; return log beliefs and log messages.

    After the first sweep, a token resends only if an incoming message has changed, which limits the
    work to the few tokens whose labels are uncertain.
    """
    beliefs = np.ascontiguousarray(scores.T)
    directions = []
    for (src, dst), factor in zip(graph.edges, np.exp(potentials)):
        directions += [(src, dst, factor.T), (dst, src, factor)]
    messages = [
        np.zeros((len(beliefs), len(senders)), np.float32)
        for senders, _, _ in directions
    ]
    needs_update = np.ones((len(directions), beliefs.shape[1]), bool)
    for _ in range(MAX_SWEEPS):
        if not needs_update.any():
            break
        for direction, (senders, receivers, factor) in enumerate(directions):
            edges = np.flatnonzero(needs_update[direction].take(senders))
            needs_update[direction] = False
            cavity_beliefs = beliefs.take(senders[edges], axis=1) - messages[
                direction ^ 1
            ].take(edges, axis=1)
            message = np.log(
                factor @ np.exp(cavity_beliefs - cavity_beliefs.max(axis=0))
            )
            delta = message - message[0] - messages[direction].take(edges, axis=1)
            targets = receivers[edges]
            for label in range(1, len(beliefs)):
                messages[direction][label, edges] += delta[label]
                beliefs[label, targets] += delta[label]
            changed_tokens = targets[np.abs(delta).max(axis=0) > TOLERANCE]
            for other in set(range(len(directions))) - {direction ^ 1}:
                needs_update[other, changed_tokens] = True
    return beliefs, messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
