"""Batch jobs for the scoring service: encode requests, score them and parse logged responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import payloads
from riskloom.functions.sql_text import to_select_exprs, quoted, text_literal
from riskloom.models.scorecard import Scorecard
from riskloom.operators.columns import explode_rows
from riskloom.plans.catalog import KEY
from riskloom.plans.model_inputs import read_examples
from riskloom.plans.portfolio import load_scorecard
from riskloom.sources.tables import read_repartitioned, write_tables
from riskloom.workspace import checkpoint, scratch_path

RESPONSES_TABLE = "responses"
INVALID_TABLE = "requests_invalid"
HTTP_OK = 200

PREDICTION_COLUMNS = ("valid", "prediction", "probability_0", "probability_1", "error")


def predict_requests(calls: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add ``PREDICTION_COLUMNS`` for each ``request_body``, whose values are already scaled.

    A request is valid if its record has a finite number for every model feature. Invalid requests
    get an ``error`` instead of a score and never fail the job.
    """
    feature_exprs = [f"_inputs[{index}]" for index in range(len(scorecard.features))]
    validation_cases = " ".join(
        f"WHEN (abs({expr}) < double('inf')) IS NOT TRUE "
        f"THEN {text_literal(f'{name} is not given as one finite number')}"
        for name, expr in zip(scorecard.features, feature_exprs, strict=True)
    )
    error_expr = f"""CASE
        WHEN coalesce(request_body, '') = '' THEN 'the request is empty'
        WHEN _members IS NULL THEN 'the request holds no complete JSON object as its record'
        {validation_cases}
    END"""
    parsed = (
        calls.selectExpr(
            "*", f"{payloads.extract_request_record('request_body')} AS _record"
        )
        .selectExpr(
            "*",
            f"{payloads.extract_feature_values('_record', scorecard.features)} AS _members",
        )
        .selectExpr("*", f"{payloads.parse_numeric_values('_members')} AS _inputs")
        .selectExpr("*", f"{error_expr} AS error")
    )
    return scorecard.score_scaled(parsed, feature_exprs).selectExpr(
        *map(quoted, calls.columns),
        "error IS NULL AS valid",
        "IF(error IS NULL, predicted, NULL) AS prediction",
        "IF(error IS NULL, probability_0, NULL) AS probability_0",
        "IF(error IS NULL, probability_1, NULL) AS probability_1",
        "error",
    )


def parse_responses(calls: DataFrame) -> DataFrame:
    """Add ``succeeded`` and the fields parsed from each successful, complete ``response_body``.

    The predicted class is ``remote_prediction``; the probabilities are ``remote_0`` and ``remote_1``.
    """
    response_expr = payloads.parse_response("response_body")
    return (
        calls.selectExpr("*", f"status_code <=> {HTTP_OK} AS succeeded")
        .selectExpr("*", f"IF(succeeded, {response_expr}, NULL) AS _said")
        .selectExpr(
            "*",
            f"{payloads.response_class('_said')} AS remote_prediction",
            f"{payloads.response_probability('_said', 0)} AS remote_0",
            f"{payloads.response_probability('_said', 1)} AS remote_1",
        )
        .drop("_said")
    )


def deduplicate_calls(results: DataFrame) -> DataFrame:
    """Deduplicate the results of calls that were logged more than once.

    Duplicates are exact copies, so they are cheapest to remove after parsing and dropping the large bodies.
    """
    return results.distinct()


def write_responses(
    calls: DataFrame, scorecard: Scorecard, output_folder: str
) -> DataFrame:
    """Write a JSON response per valid call, quarantine invalid calls, and return the results of both."""
    scored = predict_requests(calls, scorecard)
    invalid_body_expr = "IF(valid, NULL, request_body) AS request_body"
    results = scored.selectExpr("call_id", *PREDICTION_COLUMNS, invalid_body_expr)
    results = checkpoint(deduplicate_calls(results))
    body_expr = payloads.response_body("prediction", "probability_0", "probability_1")
    outputs = {
        RESPONSES_TABLE: results.filter("valid").selectExpr(
            "call_id", f"{body_expr} AS response_body"
        ),
        INVALID_TABLE: results.filter("NOT valid").select(
            "call_id", "error", "request_body"
        ),
    }
    write_tables(outputs, output_folder)
    return results.drop("request_body")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the logged requests and write the responses to a scratch folder."""
    calls = read_repartitioned(spark, folder, "scoring_calls")
    return write_responses(
        calls, load_scorecard(spark, folder), scratch_path(spark, "responses")
    )


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build a scoring request for every labelled application in each of the four payload formats."""
    examples, preparation = read_examples(spark, folder)
    feature_exprs = {
        name: f"features[{index}]" for index, name in enumerate(preparation.names)
    }
    prepared = examples.selectExpr(f"row_id AS {KEY}", *to_select_exprs(feature_exprs))
    request_rows = [
        {"shape": text_literal(payload_format), "request_body": body_expr}
        for payload_format, body_expr in payloads.request_bodies(
            KEY, preparation.names
        ).items()
    ]
    return explode_rows(prepared, [KEY], request_rows)


def decode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the remote service's predicted class and probabilities for each call."""
    decoded = parse_responses(
        read_repartitioned(spark, folder, "scoring_calls")
    ).selectExpr(
        "call_id",
        "succeeded",
        "remote_prediction AS prediction",
        "remote_0 AS probability_0",
        "remote_1 AS probability_1",
    )
    return deduplicate_calls(decoded)


def remote_local_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls by remote service prediction and saved model prediction; -1 means no prediction."""
    calls = parse_responses(read_repartitioned(spark, folder, "scoring_calls"))
    predictions = predict_requests(calls, load_scorecard(spark, folder)).selectExpr(
        "call_id",
        "coalesce(remote_prediction, -1) AS remote_prediction",
        "coalesce(prediction, -1) AS local_prediction",
    )
    grouped = deduplicate_calls(predictions).groupBy(
        "remote_prediction", "local_prediction"
    )
    return grouped.agg(F.expr("count(1) AS calls"))
