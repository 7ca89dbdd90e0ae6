"""Tests for toxicity scoring, using held-out accuracy and small synthetic corpora."""

import random

import pytest

from riskloom.llm import queries
from riskloom.llm.documents import sample_by_bytes
from riskloom.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text
from tests.support import get_data_dir, pairwise_auc, read_arrow

# Synthetic data: an invented slur with several suffixes, and a phrase whose individual words are non-toxic.
SLURS = [f"zorfl{suffix}" for suffix in ("e", "es", "ing", "er", "ish", "y", "ed", "o")]
TOXIC_PHRASE = "go away"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for n in range(600):
        is_toxic = n % 5 == 0
        phrases = [rng.choice(SLURS), TOXIC_PHRASE] if is_toxic else ["away", "go"]
        parts = [
            f"{generate_text(3 * n + k, 20, 300)} {phrase}"
            for k, phrase in enumerate(phrases)
        ]
        rows.append((n, " ".join([*parts, generate_text(-n, 10, 300)]), int(is_toxic)))
    # Half of the corpus consists of near-duplicates of one non-toxic document.
    rows += [
        (n, f"{generate_text(5_000, 80, 300)} {generate_text(n, 1, 300)}", 0)
        for n in range(2_000, 2_600)
    ]
    rows += [(1_000, None, 1), (1_001, "zorfle " * 50, None), (None, "", 0)]
    return ToxicityModel.fit(create_documents(spark, rows, ", toxic int"))


def test_detects_toxic_words_unseen_variants_and_phrases_at_any_length(spark, model):
    clean = generate_text(7_000, 40, 300)
    texts = [
        clean,
        f"away {clean} go",
        f"{clean} zorfle",
        f"ZORFLISSIMO, {clean}",
        f"{clean} go away",
    ]
    texts.append(" ".join([texts[2]] * 200))
    scores = dict(
        model.score(create_documents(spark, enumerate(texts)))
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[n] >= 0.5 for n in range(len(texts))] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]


def test_edge_cases_are_non_toxic_and_rows_without_words_score_the_prior(spark, model):
    scored = model.score(create_documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored
    )
    assert [row.score for row in scored if not row.words] == pytest.approx(
        [model.prior] * 3
    )
    assert model.score(create_documents(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, "only one class", 0)]])
def test_predicts_non_toxic_when_trained_on_fewer_than_two_classes(spark, rows):
    degenerate_model = ToxicityModel.fit(create_documents(spark, rows, ", toxic int"))
    assert (
        degenerate_model.score(create_documents(spark, [(1, "zorfle")])).first().score
        < 0.5
    )


def test_sampling_respects_byte_limit_and_keeps_entire_minority_class(spark):
    rows = [(n, generate_text(n, 20), int(n < 30)) for n in range(2_000)]
    sample = sample_by_bytes(
        create_documents(spark, rows, ", toxic int"), 20_000, ["toxic"]
    ).collect()
    assert sum(row.toxic for row in sample) == 30
    assert 19_000 <= sum(len(row.text) + 1 for row in sample if not row.toxic) <= 20_000


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scored) == read_arrow(data_dir, "documents").num_rows
    held_out = scored[scored.held_out].merge(read_arrow(data_dir, "labels").to_pandas())
    assert pairwise_auc(held_out.toxic.to_numpy(), held_out.score.to_numpy()) > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
