"""Tests for request and response handling against Python's JSON parser. Malformed bodies are synthetic."""

import json
import math
import random

import pytest

from riskloom.models.scorecard import Scorecard, Term
from riskloom.plans import model_inputs, service, service_sql
from riskloom.plans.catalog import MODEL_FEATURES
from riskloom.plans.portfolio import load_scorecard, score_applicant_range
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.sources.tables import read_table
from tests.support import assert_matches_sql, collect_sorted_rows

SCORECARD = Scorecard(
    -1.0, (Term("a", 0.5, 0.0, 2.0, 2.0), Term("b.c", 3.0, 1.0, 1.0, -0.5))
)

REQUEST_BODIES = [
    '{"a": 1, "b.c": 0.25}',
    ' {"b.c": -2e-1, "x": [1, {"y": null, "y": "}"}], "a": 0} ',
    '{"data": {"a": 0.5, "b.c": 1}, "a": "ignored"}',
    '{"data": {"a": {"7": 0.5}, "b.c": {"7": 1}}}',
    '{"data": "{\\"a\\":{\\"7\\":0.5},\\"b.c\\":1}"}',
    '{"data": 1, "data": {"a": "x", "a": 2, "b.c": 1}}',
    '{"data": {"a": 2, "b.c": 1}, "data": null}',
    '{"data": {"data": {"a": 2, "b.c": 1}}}',
    '{"a": 2, "b.c": 1, "a": "2"}',
    '{"\\u0061": 123456789012345678901234567890123456789012, "b.c": 1}',
    '{"a": 1e999, "b.c": 1}',
    '{"a": NaN, "b.c": 1}',
    '{"a": [1], "b.c": 1}',
    '{"a": {"7": {"8": 1}}, "b.c": 1}',
    '{"a": {"7": 1, "7": 0}, "b.c": 1}',
    '{"a": {"7": 1, "7": 0}, "a": 3, "b.c": 1}',
    '{"a": {"7": 1, "7": "1"}, "b.c": 1}',
    '{"a": {"7": 1, "8": 1}, "b.c": 1}',
    '{"a": "{\\"7\\": 1}", "b.c": 1}',
    '{"a~": 1, "b.c": 1}',
    '{"A": 1, "b.c": 1}',
    '{"a": 1, "b.c": 1},{"_seal": "0"}]}',
    '{"a": 1, "b.c": 1}{}',
    "null",
    "",
    None,
]


def expected_log_odds(body: str | None) -> float | None:
    try:
        record = json.loads(body)
        if "data" in record.keys():
            record = record["data"]
            record = json.loads(record) if isinstance(record, str) else record
        log_odds = SCORECARD.intercept
        for term in SCORECARD.terms:
            value = record[term.feature]
            if isinstance(value, dict):
                (value,) = value.values()
            if type(value) not in (int, float) or not math.isfinite(value):
                return None
            log_odds += term.weight * value
        return log_odds
    except (AttributeError, KeyError, TypeError, ValueError):
        return None


def generate_mutated_bodies(count: int) -> list[str]:
    rng = random.Random(4)
    mutated_bodies = []
    for _ in range(count):
        body = rng.choice(REQUEST_BODIES[:6])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body))
            insertion = rng.choice(["", *"{}[]\",:\\ 0.e-'x"])
            body = body[:position] + insertion + body[position + rng.randint(0, 1) :]
        mutated_bodies.append(body)
    return mutated_bodies


def test_request_validation_and_scoring_match_strict_json_parser(spark):
    bodies = REQUEST_BODIES + generate_mutated_bodies(4000)
    calls_df = create_local_dataframe(
        spark, [(body,) for body in bodies], "request_body string"
    ).repartition(4)
    for row in service.predict_requests(calls_df, SCORECARD).collect():
        log_odds = expected_log_odds(row.request_body)
        assert row.valid == (log_odds is not None), row.request_body
        if row.valid:
            assert (row.error, row.prediction) == (None, int(log_odds > 0))
            assert row.probability_1 == pytest.approx((1 + math.tanh(log_odds / 2)) / 2)
            assert row.probability_0 + row.probability_1 == pytest.approx(1)
        else:
            assert (
                row.error
                and row.prediction is row.probability_0 is row.probability_1 is None
            )


def test_each_logged_call_is_scored_once(spark, folder):
    predictions_df = service.score_requests(spark, folder)
    assert_matches_sql(
        predictions_df.selectExpr(
            "call_id", "valid", "prediction", "probability_1 AS probability"
        ),
        f"SELECT * EXCLUDE sent_at FROM ({service_sql.REQUEST_SCORES})",
        folder,
    )


def test_written_responses_decode_to_original_predictions(spark, folder, tmp_path):
    calls_df = read_table(spark, folder, "scoring_calls")
    predictions_df = service.write_responses(
        calls_df, load_scorecard(spark, folder), str(tmp_path)
    )
    responses_df = read_table(spark, str(tmp_path), service.RESPONSES_TABLE)
    decoded_df = service.parse_responses(
        responses_df.selectExpr("*", "200 AS status_code")
    )
    expected_df = predictions_df.filter("valid").select(
        "call_id", "prediction", "probability_0", "probability_1"
    )
    actual_df = decoded_df.select(
        "call_id", "remote_prediction", "remote_0", "remote_1"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    invalid_df = read_table(spark, str(tmp_path), service.INVALID_TABLE)
    assert collect_sorted_rows(
        invalid_df.select("call_id", "error")
    ) == collect_sorted_rows(
        predictions_df.filter("NOT valid").select("call_id", "error")
    )


def test_every_request_shape_contains_preprocessed_features(spark, folder):
    vectors = dict(
        model_inputs.model_input_vectors(spark, folder).drop("target").collect()
    )
    requests = service.encode_requests(spark, folder).collect()
    assert len(requests) == 4 * len(vectors)
    for key, shape, body in requests:
        flat = dict(zip(MODEL_FEATURES, vectors[key], strict=True))
        keyed = {name: {str(key): value} for name, value in flat.items()}
        payload = json.loads(body)
        if shape == "encoded":
            payload = {"data": json.loads(payload["data"])}
        assert payload == {"flat": flat, "wrapped": {"data": flat}}.get(
            shape, {"data": keyed}
        )


def test_scorecard_imputes_missing_or_non_numeric_inputs(spark):
    df = create_local_dataframe(spark, [(4.0, "9")], "A double, `b.c` string")
    assert SCORECARD.score(df).first().log_odds == -1 + 2 * 0.25 - 0.5 * 2
    assert Scorecard.from_table(SCORECARD.to_table(spark)) == SCORECARD


def test_single_applicant_lookup(spark, folder):
    rows = score_applicant_range(spark, folder, ids=1).collect()
    assert sorted((row.sk_id_curr, row.feature) for row in rows) == [
        (1, name) for name in sorted(MODEL_FEATURES)
    ]
