"""Tests for PII detection: pattern parity with reference regexes, and spans added by the CRF.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom.llm import queries, skip_chain, spans
from riskloom.llm.mentions import generate_synthetic_mentions
from riskloom.llm.personal_data import PersonalDataTagger
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text
from tests.support import get_data_dir, read_arrow


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(n - 9 if n > 9 else n for n in weighted_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(extract_digits(m)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if text and re.search("[@0-9]", text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple(sorted(matches, key=lambda span: span[0]))


@pytest.fixture(scope="module")
def tagger(spark):
    background_rows = [(n, generate_text(n, 80).capitalize() + ".") for n in range(300)]
    return PersonalDataTagger.fit(
        generate_synthetic_mentions(
            create_documents(spark, background_rows + EDGE_CASE_ROWS)
        )
    )


def collect_tagger_spans(tagger, spark, texts):
    tagged_rows = sorted(
        tagger.find(create_documents(spark, enumerate(texts))).collect()
    )
    return [
        [(s.kind, texts[n][s.start : s.end]) for s in doc_spans if s.score]
        for n, doc_spans in tagged_rows
    ]


def test_pattern_spans_match_reference_regexes(spark, tagger):
    fragments = [
        "a@b.co",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "😀",
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "7",
    ]
    fragments += [
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "x_y",
        "+",
        "4111111111111112",
        "٣",
        "c.d",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=8))) for n in range(2_000)
    ] + EDGE_CASE_ROWS
    tagged_rows = tagger.find(create_documents(spark, rows)).collect()
    matches = Counter(
        (n, tuple(tuple(s)[:3] for s in doc_spans if s.score is None))
        for n, doc_spans in tagged_rows
    )
    assert matches == Counter((doc_id, reference_spans(text)) for doc_id, text in rows)


def test_context_cue_labels_distant_mentions_only_within_same_document(spark, tagger):
    without_cue = f"{generate_text(1, 300)} Okafor {generate_text(2, 300)} OKAFOR {generate_text(3, 9)} Belmont {generate_text(4, 9)}"
    with_title = f"{without_cue} Dr. Okafor {generate_text(5, 9)}"
    with_email = f"{generate_text(6, 9)} nia.okafor@mail.example {without_cue}"
    mentions = [("name", "Okafor"), ("name", "OKAFOR")]
    assert collect_tagger_spans(
        tagger, spark, [with_title, without_cue, with_email]
    ) == [[*mentions, mentions[0]], [], mentions]


def test_tags_numbers_and_addresses_without_false_positives(spark, tagger):
    texts = [
        f"{generate_text(1, 9)} SSN: 078-05-1120 {generate_text(2, 9)} lives at 42 Wallaby Road, {generate_text(3, 9)}"
    ]
    texts += [
        f"{generate_text(n, 40).capitalize()}. {generate_text(-n, 40).capitalize()} in 1984."
        for n in range(500)
    ]
    pii_spans, *clean_text_spans = collect_tagger_spans(tagger, spark, texts)
    assert pii_spans == [("number", "078-05-1120"), ("address", "42 Wallaby Road")]
    assert not any(clean_text_spans)


def test_redacts_spans_and_handles_empty_input(spark, tagger):
    docs = create_documents(spark, [(1, "😀 to 1.2.3.4@x.example or 10.0.0.1!")])
    tagged_df = tagger.find(docs, carried=[col("text").alias("original")])
    redacted = tagged_df.select(spans.redact(col("original"), col("spans"))).first()[0]
    assert redacted == "😀 to [email] or [ip]!"
    assert tagger.find(create_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("skip", "tolerance"), [(([], []), 1e-2), (([0, 1], [3, 4]), 5e-2)]
)
def test_message_passing_matches_exact_marginals(skip, tolerance):
    num_tokens, num_labels = 5, 3
    weights = (
        np.random.default_rng(1)
        .normal(0, 0.7, (3 * num_labels + num_tokens + 1, num_labels))
        .astype("f4")
    )
    edges = [
        np.array(endpoints, int)
        for endpoints in (([0, 1, 3], [1, 2, 4]), ([2], [3]), skip)
    ]
    exact = np.zeros((num_labels, num_tokens))
    for path in map(np.array, itertools.product(range(num_labels), repeat=num_tokens)):
        score = weights[3 * num_labels + np.arange(num_tokens), path].sum()
        score += sum(
            weights[edge_type * num_labels + path[a], path[b]].sum()
            for edge_type, (a, b) in enumerate(edges)
        )
        exact[path, np.arange(num_tokens)] += np.exp(score)
    graph = skip_chain.TokenGraph([np.arange(num_tokens)], *edges)
    actual = skip_chain.marginals(pd.Index(range(num_tokens)), weights, graph)
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_query_span_counts_and_hashes_match_reference(spark):
    data_dir = get_data_dir("sf0.01")
    texts = {
        row["doc_id"]: row["text"]
        for row in read_arrow(data_dir, "documents").to_pylist()
    }
    actual = queries.personal_data_spans(spark, data_dir).collect()
    false_positives = 0
    assert len(actual) == len(texts)
    for row in actual:
        expected = [
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s.startswith(k) for s in expected) for k in REFERENCE_PATTERNS
        ]
        assert set(expected) <= set(row.spans.split(","))
        false_positives += bool(row.spans and not expected)
    assert false_positives <= 2
