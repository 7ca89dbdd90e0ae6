"""Tests for language identification: reference implementation parity and held-out accuracy."""

import zlib
from collections import Counter

import pytest
import regex

from riskloom.llm import queries
from riskloom.llm.language import LanguageProfiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import get_data_dir, read_arrow

SIZE, DOCUMENT_SIZE = 60, 25
TRAINING_TEXTS = {
    "de": "Über den Fluß und durch die Wälder gehen sie schnell nach Hause, weil es schon dunkel ist.",
    "en": "The weather in the north is worse than they thought, and the others are staying with them.",
    "twin": "The weather in the north is worse than they thought, and the others are staying with them.",
    "zz": generate_text(1, 200),
}


def reference_ngram_profile(text, size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", text or ""):
        padded = " " + "".join(letter.lower()[0] for letter in word) + " "
        counts.update(
            padded[n : n + k] for k in (1, 2, 3) for n in range(len(padded) - k + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(text):
    doc_profile = reference_ngram_profile(text, DOCUMENT_SIZE)
    distances = {}
    for lang, training_text in TRAINING_TEXTS.items():
        lang_profile = reference_ngram_profile(training_text, SIZE)
        distances[lang] = sum(
            abs(lang_profile.index(g) - n) if g in lang_profile else SIZE
            for n, g in enumerate(doc_profile)
        )
    best_lang = min(distances, key=distances.get)
    return (
        (best_lang, round(1 - distances[best_lang] / (SIZE * len(doc_profile)), 9))
        if doc_profile
        else ("und", 0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()] + [
        (2, "qqq", None),
        (3, None, "xx"),
    ]
    return LanguageProfiles.fit(create_documents(spark, rows, ", lang string"), SIZE)


def test_predictions_match_reference_implementation(spark, profiles):
    texts = ["they are there", "SCHÖN, durch den Wald", "12 + 34 = 46", "Привет", "a"]
    texts += [
        "".join(map(chr, range(0x4E00, 0x9000))),
        *(generate_text(n, 2) for n in range(2_000)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = profiles.identify(create_documents(spark, rows), DOCUMENT_SIZE).collect()
    expected = Counter((doc_id, *reference_prediction(text)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, row.lang_pred, round(row.score, 9)) for row in actual)
        == expected
    )


def test_filter_drops_unknown_scripts_and_preserves_columns_without_shuffle(
    spark, profiles
):
    docs = create_documents(
        spark, enumerate(["the other weather", "Привет, как дела", "1234", None])
    )
    filtered_df = profiles.keep_identified(docs)
    assert get_physical_plan(filtered_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
    assert filtered_df.collect() == docs.where("doc_id = 0").collect()


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = LanguageProfiles.fit(create_documents(spark, [], ", lang string"))
    docs = create_documents(spark, [(1, "words"), (2, "12")])
    assert {tuple(row)[1:] for row in empty_profiles.identify(docs).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in empty_profiles.keep_identified(docs).collect()] == [1]
    assert profiles.identify(create_documents(spark, [])).count() == 0


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = queries.document_languages(spark, data_dir).toPandas()
    predictions = predictions.merge(
        read_arrow(data_dir, "documents").to_pandas(), validate="1:1", how="right"
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.99
