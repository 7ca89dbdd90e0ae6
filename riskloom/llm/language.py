"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (lengths 1 to 3) of a text or language, ordered by
frequency with ties broken alphabetically. Each document is assigned the language whose profile has
the smallest out-of-place distance from its own.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from riskloom.llm.characters import Characters
from riskloom.llm.documents import map_texts, text_batches, text_or_empty

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 400
MAX_LANGUAGES = 1000
MIN_SCORE = 0.15

_CODE_BITS = 21
_MAX_NGRAM_LENGTH = 3
# Chosen so that a text index and three letters from any alphabet fit in 63 bits.
_TEXTS_PER_SORT = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """The n-grams of each language, most frequent first, packed at 21 bits per character."""

    grams: dict[str, list[int]]
    size: int = LANGUAGE_PROFILE_SIZE

    @classmethod
    def fit(
        cls, labelled: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
    ) -> "LanguageProfiles":
        """Fit profiles on every ``text`` with a non-null ``lang``. Rows are not deduplicated."""
        train_df = labelled.select(col("lang").cast("string"), text_or_empty()).dropna(
            subset="lang"
        )
        counts = train_df.mapInArrow(
            _count_by_language, "lang string, gram long, count long"
        )
        totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        by_frequency = Window.partitionBy("lang").orderBy(desc("count"), "gram")
        ranked = totals.withColumn("rank", row_number().over(by_frequency))
        top_grams = ranked.where(col("rank") <= size).orderBy("lang", "rank")
        grams = {}
        for row in top_grams.limit(MAX_LANGUAGES * size + 1).collect():
            grams.setdefault(row.lang, []).append(row.gram)
        if len(grams) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {MAX_LANGUAGES} values; is it the right column?"
            )
        return cls(grams, size)

    def identify(
        self,
        docs: DataFrame,
        document_size: int = DOCUMENT_PROFILE_SIZE,
        carried: Sequence[Column | str] = ("doc_id",),
    ) -> DataFrame:
        """Predict ``lang_pred`` and ``score`` for every row, including duplicates, without a shuffle.

        The score is 1 minus the out-of-place distance divided by its maximum: 1 if the n-gram ranks
        are identical, 0 if the language has none of the n-grams. The result is ``und`` with score 0
        if the text has no letters or no languages were fitted. Ties between languages are broken
        alphabetically.
        """
        languages = np.array([*sorted(self.grams), UNDETERMINED])
        vocab = pd.Index(
            sorted({gram for grams in self.grams.values() for gram in grams}), "int64"
        )
        # The last row represents all out-of-vocabulary n-grams.
        ranks = np.full((len(vocab) + 1, len(languages)), -1, np.int32)
        for column, lang in enumerate(languages[:-1]):
            ranks[vocab.get_indexer(self.grams[lang]), column] = np.arange(
                len(self.grams[lang])
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast((vocab, ranks))
        penalty = self.size

        def predict_languages(texts):
            vocab, ranks = broadcast_model.value
            text_ids, grams, doc_ranks = _document_profiles(texts, document_size)
            gram_ids = vocab.get_indexer(grams)
            distances = np.empty((len(languages), len(texts)))
            for column, language_ranks in enumerate(ranks.T):
                rank = language_ranks[gram_ids]
                rank_distances = np.where(
                    rank < 0, penalty, np.minimum(abs(rank - doc_ranks), penalty)
                )
                distances[column] = np.bincount(text_ids, rank_distances, len(texts))
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            score = 1 - distances.min(axis=0) / np.maximum(distances[-1], 1)
            return (
                languages[np.where(has_letter, distances.argmin(axis=0), -1)],
                score * has_letter,
            )

        return map_texts(
            docs, predict_languages, "lang_pred string, score double", carried
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows of ``docs``, unchanged, that score at least ``min_score`` for a fitted language.

        If no languages were fitted, keep every row whose text contains a letter.
        """
        if not self.grams:
            return docs.where(text_or_empty().rlike(r"\p{L}"))
        predictions = self.identify(docs, carried=[struct("*").alias("row")])
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return predictions.where(is_identified).select("row.*")


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        text_by_lang = (
            pd.Series(texts).groupby(np.array(batch["lang"].to_pylist())).agg("\n".join)
        )
        lang_ids, grams, counts = _count_ngrams(text_by_lang.tolist())
        languages = pa.array(text_by_lang.index, pa.string()).take(lang_ids)
        yield pa.record_batch({"lang": languages, "gram": grams, "count": counts})


def _document_profiles(texts: Sequence[str], size: int) -> tuple[np.ndarray, ...]:
    """Return the text index, n-gram and zero-based rank of each text's ``size`` most frequent n-grams."""
    text_ids, grams, counts = _count_ngrams(texts)
    order = np.argsort((text_ids << 32) - counts, kind="stable")
    ranks = (
        np.arange(len(text_ids))
        - text_ids.searchsorted(np.arange(len(texts)))[text_ids]
    )
    in_profile = ranks < size
    return text_ids[in_profile], grams[order[in_profile]], ranks[in_profile]


def _count_ngrams(texts: Sequence[str]) -> np.ndarray:
    """Return an array with three rows (text index, n-gram, count), sorted by text and n-gram."""
    chunks = []
    for start in range(0, len(texts), _TEXTS_PER_SORT):
        text_ids, grams, counts = _count_ngrams_by_sorting(
            texts[start : start + _TEXTS_PER_SORT]
        )
        chunks.append([text_ids + start, grams, counts])
    return np.hstack(chunks)


def _count_ngrams_by_sorting(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Count the n-grams within space-padded words by sorting their bit-packed encodings."""
    characters = Characters(texts)
    # Index 0 is the padding for shorter n-grams, and index 1 is the space.
    alphabet = sorted(
        {0, *(_normalize_letter(chr(code)) for code in characters.alphabet)}
    )
    code_to_index = {code: index for index, code in enumerate(alphabet)}
    bits = (len(alphabet) - 1).bit_length()
    dtype = (
        np.int32
        if _MAX_NGRAM_LENGTH * bits + len(texts).bit_length() < 32
        else np.int64
    )
    letters = characters.translate(
        lambda character: code_to_index[_normalize_letter(character)], dtype
    )
    before = letters[:-2]
    letter = letters[1:-1]
    after = letters[2:]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=dtype), np.diff(characters.text_starts)
    )[:-1]
    in_word = letter > 1
    before = before[in_word]
    letter = letter[in_word]
    after = after[in_word]
    text_ids = text_ids[in_word]
    text_ids <<= 3 * bits
    unigrams = text_ids | letter << 2 * bits
    bigrams = text_ids | before << 2 * bits | letter << bits
    packed = np.concatenate(
        [unigrams, unigrams | after << bits, bigrams[before == 1], bigrams | after]
    )
    packed, counts = np.unique(packed, return_counts=True)
    codes, grams = np.array(alphabet), 0
    for shift in reversed(range(_MAX_NGRAM_LENGTH)):
        grams = grams << _CODE_BITS | codes[packed >> shift * bits & (1 << bits) - 1]
    return (packed >> 3 * bits).astype(np.int64), grams, counts


def _normalize_letter(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
