"""Detect personal data (PII) with regexes and a skip-chain conditional random field (CRF).

Regexes match email addresses, IP addresses, card numbers and international phone numbers. The CRF
uses those matches as features and also tags names, personal numbers and street addresses. Its skip
edges link repeated or similar words within a document, so a name identified in one context, such as
after a title or in an email address, is also detected where it appears without that context.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.llm import skip_chain
from riskloom.llm.characters import Words, combine_hashes
from riskloom.llm.documents import sample_by_bytes, map_texts, text_or_empty
from riskloom.llm.spans import SPANS_SCHEMA
from riskloom.workspace import materialise

LABELS = ("other", "pattern", "name", "number", "address")
MIN_PROBABILITY = 0.5
MAX_TRAINING_BYTES = 20_000_000
SIMILAR_LETTERS = 6

_PLAIN, _CAPITAL, _DIGIT = 1, 2, 3

Span = tuple[int, int, str, float | None]


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


# Maps each kind to (regex, validator). A match without group 1 is not a candidate; consuming it
# anyway keeps the search linear in the length of that run of characters.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": (re.compile(r"[0-9]((?: ?[0-9]|-[0-9])++)"), _is_card),
    "phone": (re.compile(r"\+([0-9][ ().0-9-]+[0-9])"), _is_phone),
}


@dataclass(frozen=True)
class PersonalDataTagger:
    """A trained CRF tagger, defined by its feature vocabulary and weights."""

    features: pd.Index
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, max_bytes: int = MAX_TRAINING_BYTES
    ) -> "PersonalDataTagger":
        """Train on ``text`` labelled with ``spans`` of kind name, number or address.

        Examples are downsampled to ``max_bytes`` of text if they exceed it.
        """
        labelled = examples.selectExpr("xxhash64(spans) AS doc_id", "text", "spans")
        sample = sample_by_bytes(materialise(labelled, "examples"), max_bytes).select(
            text_or_empty(), "spans"
        )
        return cls(*skip_chain.fit(sample, _read_examples, len(LABELS)))

    def find(
        self,
        docs: DataFrame,
        min_probability: float = MIN_PROBABILITY,
        carried: Sequence[Column | str] = ("doc_id",),
    ) -> DataFrame:
        """Return the personal data ``spans`` of every row, including duplicates, without a shuffle.

        Each pattern independently finds leftmost, non-overlapping matches, and a match that fails
        validation is not retried. Spans with the same start follow the order of ``PATTERNS``. Outside
        those spans, the CRF adds runs of words whose label probability is at least
        ``min_probability``. Null or empty text has no spans.
        """
        model = docs.sparkSession.sparkContext.broadcast((self.features, self.weights))

        def find_spans(texts):
            words = Words(texts)
            spans = _find_pattern_spans(texts, words)
            pattern_labels = _label_words(words, spans, list(PATTERNS))
            marginals = skip_chain.marginals(
                *model.value, _build_token_graph(words, pattern_labels)
            )
            for label in LABELS[2:]:
                probabilities = marginals[LABELS.index(label)]
                is_tagged = (probabilities >= min_probability) & (pattern_labels == 0)
                first, last = (
                    np.flatnonzero(is_tagged & ~words.neighbours(is_tagged, n))
                    for n in (-1, 1)
                )
                for i, j, start, end in zip(
                    first, last, words.spans(first)[0], words.spans(last)[1]
                ):
                    score = round(float(probabilities[i : j + 1].mean()), 3)
                    spans[words.owner[i]].append((start, end, label, score))
            return [
                [sorted(doc_spans, key=lambda span: span[0]) for doc_spans in spans]
            ]

        return map_texts(docs, find_spans, f"spans {SPANS_SCHEMA}", carried)


def _find_pattern_spans(texts: Sequence[str], words: Words) -> list[list[Span]]:
    """Match ``PATTERNS`` on lines containing a digit or ``@``. No pattern spans multiple lines."""
    codes = words.characters.codes
    text_starts = words.characters.text_starts
    newlines = np.flatnonzero(codes == ord("\n"))
    candidate_positions = np.flatnonzero((codes - ord("0") < 10) | (codes == ord("@")))
    spans = [[] for _ in texts]
    for line in np.unique(newlines.searchsorted(candidate_positions)):
        doc_index = text_starts.searchsorted(newlines[line]) - 1
        start = newlines[line - 1] + 1 - text_starts[doc_index]
        end = newlines[line] - text_starts[doc_index]
        for kind, (pattern, is_valid) in PATTERNS.items():
            matches = pattern.finditer(texts[doc_index], start, end)
            spans[doc_index] += [
                (*m.span(), kind, None) for m in matches if m[1] and is_valid(m[0])
            ]
    return spans


def _label_words(
    words: Words, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Label each word with the one-based index in ``kinds`` of an overlapping span, or 0 if none."""
    labels = np.zeros(len(words.hashes), np.uint64)
    for text_start, doc_spans in zip(words.characters.text_starts, spans):
        for start, end, kind, *_ in doc_spans:
            first = words.ends.searchsorted(text_start + start, "right")
            labels[first : words.starts.searchsorted(text_start + end)] = (
                kinds.index(kind) + 1
            )
    return labels


def _read_examples(batch: pa.RecordBatch) -> tuple[skip_chain.TokenGraph, np.ndarray]:
    texts = batch["text"].to_pylist()
    gold_spans = [
        [(s["start"], s["end"], s["kind"]) for s in spans or []]
        for spans in batch["spans"].to_pylist()
    ]
    words = Words(texts)
    pattern_labels = _label_words(
        words, _find_pattern_spans(texts, words), list(PATTERNS)
    )
    labels = np.where(
        pattern_labels,
        LABELS.index("pattern"),
        _label_words(words, gold_spans, LABELS[1:]),
    )
    return _build_token_graph(words, pattern_labels), labels


def _build_token_graph(
    words: Words, pattern_labels: np.ndarray
) -> skip_chain.TokenGraph:
    """Build the spelling and context features of each word, and the edges between words."""
    neighbours = words.neighbours
    word_hashes = words.hashes
    codes = words.characters.codes
    classes = words.characters.translate(_character_class, np.uint8)
    first_class = classes[words.starts]
    last_class = classes[words.ends - 1]
    length = words.ends - words.starts
    number_length = np.where(first_class == _DIGIT, length.clip(max=12), 0).astype(
        np.uint64
    )
    shape = (pattern_labels << 4 | number_length) << 4 | first_class << 2 | last_class
    # Encode the separator after each word by its first two characters.
    is_long_sep = neighbours(words.starts, 1) - words.ends > 1
    sep_after = (
        codes[words.ends].astype(np.uint64) << 21
        | codes[words.ends + is_long_sep] * is_long_sep
    )
    sep_before = neighbours(sep_after, -1)

    meets_min_length = length >= np.where(first_class == _DIGIT, 2, 3)
    candidates = np.flatnonzero(
        ((first_class != _PLAIN) | (pattern_labels > 0)) & meets_min_length
    )
    skip_src, skip_dst = _build_skip_edges(
        words, candidates, first_class[candidates] == _DIGIT
    )
    skip_degree = np.zeros(len(word_hashes), np.uint64)
    skip_degree[skip_src] += 1
    skip_degree[skip_dst] += 1

    left_context = neighbours(shape, -1) << 42 | sep_before
    right_context = neighbours(shape, 1) << 42 | sep_after
    templates = [
        (shape, skip_degree),
        (word_hashes,),
        (shape, left_context),
        (shape, right_context),
        (shape, neighbours(word_hashes, -1)),
        (shape, neighbours(word_hashes, 1)),
        (shape, neighbours(word_hashes, -1), neighbours(word_hashes, -2)),
        (shape, left_context, neighbours(word_hashes, -2)),
        (shape, right_context, neighbours(word_hashes, 2)),
    ]
    features = [
        combine_hashes(np.uint64(index), *parts)
        for index, parts in enumerate(templates)
    ]
    chain_src = np.flatnonzero(words.owner[:-1] == words.owner[1:])
    in_number = (
        (last_class[chain_src] == _DIGIT)
        & (first_class[chain_src + 1] == _DIGIT)
        & ~is_long_sep[chain_src]
    )
    chain_edges, number_edges = (
        (src, src + 1) for src in (chain_src[~in_number], chain_src[in_number])
    )
    return skip_chain.TokenGraph(
        features, chain_edges, number_edges, (skip_src, skip_dst)
    )


def _build_skip_edges(
    words: Words, candidates: np.ndarray, is_number: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Link each candidate word to the next with the same prefix in its document, unless adjacent.

    Numbers must match exactly. Chaining the mentions propagates evidence as far as a clique would.
    """
    match_keys = np.where(
        is_number, words.hashes[candidates], words.stems(SIMILAR_LETTERS)[candidates]
    )
    order = np.argsort(match_keys, kind="stable")
    src = candidates[order[:-1]]
    dst = candidates[order[1:]]
    is_edge = (np.diff(match_keys[order]) == 0) & (words.owner[src] == words.owner[dst])
    is_edge &= dst - src > 1
    return src[is_edge], dst[is_edge]


def _character_class(character: str) -> int:
    return (
        _DIGIT if character.isdigit() else _CAPITAL if character.isupper() else _PLAIN
    )
