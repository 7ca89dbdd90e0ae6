"""Toxicity scoring with two class-conditional Kneser-Ney language models (Kneser and Ney, 1995).

One model is trained on toxic documents and one on non-toxic ones. Both interpolate three levels:
bigrams, words counted by their distinct predecessors, and stems counted by their distinct words.
The stem level generalises to unseen variants of a known slur.

The classes share their backoff counts: each distinct n-gram adds one count to the level below, split
between the classes in proportion to its occurrences. An n-gram that is too rare, or too evenly spread,
to show a significant class association uses its backoff's proportions. The two models therefore differ
only where there is evidence, and the minority class is not penalised for having less training data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from riskloom.concurrency import map_concurrently
from riskloom.llm.characters import Words, combine_hashes
from riskloom.llm.documents import (
    sample_by_bytes,
    map_texts,
    text_batches,
    text_or_empty,
)
from riskloom.llm.skew import broadcast_or_salted_join
from riskloom.workspace import materialise

SAMPLE_BYTES_PER_CLASS = 100_000_000
STEM_LETTERS = 5
# Minimum G statistic for a class association to be significant (p is about 1 in 100,000).
MIN_EVIDENCE = 20.0
# Discount a full count, so that singleton n-grams need no entry: all their mass goes to backoff.
DISCOUNT = 1.0
# Every text's log-likelihood is normalised to this many words before it is combined with the prior.
NOMINAL_WORDS = 250

_POSSIBLE_STEMS = 1e7
_WORDS_PER_STEM = 1e3
_SIGNATURES, _HASHES_PER_SIGNATURE = 4, 3


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic class prior and the lookup tables of both language models, from stems up to bigrams.

    Each level holds sorted n-gram keys with their discounted counts per class, and sorted
    context keys with each class's total count and backoff mass.
    """

    prior: float
    levels: Sequence[tuple[np.ndarray, ...]]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
        min_evidence: float = MIN_EVIDENCE,
    ) -> "ToxicityModel":
        """Fit the model on the rows where ``toxic`` is 0 or 1.

        Each class is downsampled to ``sample_bytes_per_class`` if it is larger, which bounds the model
        size. Exact and near duplicates within a class are reduced to one id, though repeated rows of
        that id are kept. If a class has no words, every text's score equals the prior.
        """
        valid_df = labelled.select("doc_id", text_or_empty(), col("toxic").cast("int"))
        valid_df = valid_df.where("toxic IN (0, 1)")
        prior = valid_df.agg(
            (count_if(col("toxic") == 1) + 1) / (F.count("*") + 3)
        ).first()[0]
        sample_df = _drop_near_duplicates(
            sample_by_bytes(valid_df, sample_bytes_per_class, ["toxic"])
        )
        occurrences_df = sample_df.mapInArrow(
            _distinct_bigrams, "previous long, word long, stem long, toxic int"
        )
        bigrams_df = materialise(
            _aggregate_counts(
                occurrences_df, ["previous", "word", "stem"], col("toxic")
            ),
            "word-pairs",
        )
        base_rate = bigrams_df.agg(try_divide(F.sum("toxic"), F.sum("count"))).first()[
            0
        ]
        if base_rate in (None, 0, 1):
            return cls(prior, [])

        toxic_rate = col("toxic") / col("count")
        words_df = materialise(
            _aggregate_counts(bigrams_df, ["word", "stem"], toxic_rate), "words"
        )
        stems_df = _with_toxic_rate(
            _aggregate_counts(words_df, ["stem"], toxic_rate),
            lit(base_rate),
            min_evidence,
        )
        words_df = _apply_backoff(words_df, stems_df, "stem", base_rate, min_evidence)
        bigrams_df = _apply_backoff(
            bigrams_df, words_df, "word", base_rate, min_evidence
        )
        no_context = lit(0).cast("long")
        levels = [
            (stems_df, no_context, "stem"),
            (words_df, no_context, "word"),
            (bigrams_df, col("previous"), "word"),
        ]
        spark = labelled.sparkSession
        return cls(
            prior, map_concurrently(spark, lambda level: _collect_level(*level), levels)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, including duplicates, without a shuffle.

        Returns ``doc_id``, ``score`` (from 0 to 1), ``words`` and the log-likelihood per word under
        each model. The score is the logistic function of their difference, shifted by the prior; for
        a text without words it equals the prior.
        """
        levels_bc = docs.sparkSession.sparkContext.broadcast(self.levels)

        def compute_log_likelihoods(texts):
            words = Words(texts)
            word_counts = np.diff(words.first)
            log_probs = np.log(_word_probabilities(levels_bc.value, words))
            means = [
                np.bincount(words.owner, log_prob, len(texts)) / word_counts.clip(1)
                for log_prob in log_probs
            ]
            return word_counts, *means

        schema = (
            "words long, ordinary_log_likelihood double, toxic_log_likelihood double"
        )
        likelihoods_df = map_texts(docs, compute_log_likelihoods, schema)
        margin = col("toxic_log_likelihood") - col("ordinary_log_likelihood")
        odds_against = (1 - self.prior) / self.prior * exp(-NOMINAL_WORDS * margin)
        return likelihoods_df.select(
            "doc_id",
            (1 / (1 + odds_against)).alias("score"),
            *likelihoods_df.columns[1:],
        )


def _drop_near_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate within each class, keeping texts that have the lowest key in all their MinHash buckets.

    Many duplicates would dominate one model and bias all other text towards the other class.
    """
    keyed_df = df.select(
        xxhash64("doc_id", "text", "toxic").alias("key"), "toxic", "text"
    )
    signatures_df = map_texts(
        keyed_df, _minhash_signatures, "signatures array<long>", ["key", "toxic"]
    )
    exploded_df = signatures_df.select(
        "key", "toxic", posexplode("signatures").alias("number", "signature")
    )
    min_keys_df = exploded_df.groupBy("toxic", "number", "signature").agg(
        F.min("key").alias("key")
    )
    canonical_df = (
        min_keys_df.groupBy("key")
        .count()
        .where(col("count") == _SIGNATURES)
        .select("key")
    )
    return broadcast_or_salted_join(keyed_df, canonical_df, ["key"], "key").drop("key")


def _minhash_signatures(texts: list[str]) -> list[list]:
    words = Words(texts)
    trigrams = combine_hashes(
        words.hashes, *(words.neighbours(words.hashes, offset) for offset in (-1, -2))
    )
    min_hashes = np.full(
        (_HASHES_PER_SIGNATURE, _SIGNATURES, len(texts)), ~np.uint64(0)
    )
    for salt, hash_row in enumerate(min_hashes.reshape(-1, len(texts))):
        np.minimum.at(hash_row, words.owner, combine_hashes(salt, trigrams))
    return [combine_hashes(*min_hashes).view(np.int64).T.tolist()]


def _ngram_keys(words: Words) -> tuple[np.ndarray, ...]:
    """Return previous-word, word and stem hashes. The first is rehashed to make XOR keys order-sensitive."""
    previous = combine_hashes(words.neighbours(words.hashes, -1))
    return tuple(
        keys.view(np.int64)
        for keys in (previous, words.hashes, words.stems(STEM_LETTERS))
    )


def _distinct_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield bigrams deduplicated per document, so that one repetitive document cannot inflate counts."""
    for batch, texts in text_batches(batches):
        words = Words(texts)
        previous, word, stem = _ngram_keys(words)
        toxic = batch["toxic"].take(words.owner)
        bigrams = pa.record_batch(
            {"previous": previous, "word": word, "stem": stem, "toxic": toxic}
        )
        yield bigrams.filter(~pd.Index(previous ^ word ^ words.owner).duplicated())


def _aggregate_counts(df: DataFrame, keys: Sequence[str], toxic: Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("count"), F.sum(toxic).alias("toxic")
    )


def _with_toxic_rate(
    counts_df: DataFrame, expected: Column, min_evidence: float
) -> DataFrame:
    """Add ``share``: the observed toxic rate if a G-test rejects ``expected``, otherwise ``expected``."""
    count, toxic = col("count"), col("toxic")
    # Smooth towards the expected rate with a pseudocount of 0.01 to keep both classes above zero.
    observed = (toxic + 0.01 * expected) / (count + 0.01)
    g_statistic = 2 * (
        toxic * log(observed / expected)
        + (count - toxic) * log((1 - observed) / (1 - expected))
    )
    return counts_df.withColumn(
        "share", when(g_statistic >= min_evidence, observed).otherwise(expected)
    )


def _apply_backoff(
    counts_df: DataFrame,
    backoff_df: DataFrame,
    join_key: str,
    base_rate: float,
    min_evidence: float,
) -> DataFrame:
    """Test each n-gram's toxic rate against its backoff's rate, which is usually just the base rate."""
    significant_df = backoff_df.where(col("share") != base_rate).select(
        join_key, col("share").alias("expected")
    )
    # Broadcast to avoid skew, as the most frequent words are hot keys. The sample bounds the table size.
    joined_df = counts_df.join(
        broadcast(materialise(significant_df, "leanings")), join_key, "left"
    )
    return _with_toxic_rate(
        joined_df, coalesce("expected", lit(base_rate)), min_evidence
    )


def _collect_level(
    level_df: DataFrame, context: Column, token_col: str
) -> tuple[np.ndarray, ...]:
    count = col("count")
    class_rates = [1 - col("share"), col("share")]
    ngrams_df = level_df.where(count > DISCOUNT).select(
        context.bitwiseXOR(col(token_col)),
        *((count - DISCOUNT) * rate for rate in class_rates),
    )
    contexts_df = level_df.groupBy(context.alias("context")).agg(
        *(F.sum(weight * rate) for weight in (count, DISCOUNT) for rate in class_rates)
    )
    return *_collect_sorted_table(ngrams_df), *_collect_sorted_table(contexts_df)


def _collect_sorted_table(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the first column as sorted keys, and the other columns as matrix rows in key order."""
    value_cols = [f"value{i}" for i in range(len(df.columns) - 1)]
    float_df = df.toDF("key", *value_cols).select(
        "key", *(col(c).cast("float") for c in value_cols)
    )
    keys, *values = (
        column.to_numpy() for column in float_df.toArrow().sort_by("key").columns
    )
    return keys, np.array(values)


def _word_probabilities(
    levels: Sequence[tuple[np.ndarray, ...]], words: Words
) -> np.ndarray:
    """Return each word's probability under the non-toxic model (row 0) and the toxic model (row 1)."""
    previous, word, stem = _ngram_keys(words)
    no_context = np.zeros(1, np.int64)
    backoff_steps = [
        (no_context, stem, _POSSIBLE_STEMS),
        (no_context, word, _WORDS_PER_STEM),
    ]
    probability = np.ones((2, len(word)))
    for level, (context, token, num_outcomes) in zip(
        levels, [*backoff_steps, (previous, word, 1)]
    ):
        discounted_count = _look_up(*level[:2], context ^ token, missing=0)
        total, backoff_mass = np.split(_look_up(*level[2:], context, missing=1), 2)
        probability = (
            discounted_count + backoff_mass * probability / num_outcomes
        ) / total
    return probability


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: int
) -> np.ndarray:
    if not len(keys):
        return np.full((len(values), len(query_keys)), missing)
    unique_keys, inverse = np.unique(query_keys, return_inverse=True)
    indices = keys.searchsorted(unique_keys).clip(max=len(keys) - 1)
    return np.where(
        keys[indices] == unique_keys, values.take(indices, axis=1), missing
    ).take(inverse, axis=1)
