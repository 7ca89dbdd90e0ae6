"""Streaming jobs over the scoring service's call log.

Duplicate calls can arrive arbitrarily late, so no watermark is set and the deduplication state
retains every call ID. It stores only IDs, because bodies are parsed and dropped before deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.models.scorecard import Scorecard
from riskloom.plans.catalog import SCHEMAS
from riskloom.plans.portfolio import load_scorecard
from riskloom.plans.service import predict_requests, parse_responses
from riskloom.sources.tables import table_path
from riskloom.streaming.runner import (
    StreamingJob,
    start_append_stream,
    deduplicate_stream,
    read_stream,
    start_upsert_stream,
)
from riskloom.workspace import scratch_path

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"


def read_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scoring call log as a stream."""
    return read_stream(
        spark, table_path(folder, "scoring_calls"), SCHEMAS["scoring_calls"]
    )


def start_request_scoring(
    calls: DataFrame,
    scorecard: Scorecard,
    output_folder: str,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Start a job that appends one prediction per call; malformed requests are flagged as invalid."""
    predictions = predict_requests(calls, scorecard).selectExpr(
        "call_id", "sent_at", "valid", "prediction", "probability_1 AS probability"
    )
    return start_append_stream(
        deduplicate_stream(predictions, ["call_id"]), output_folder, trigger_interval
    )


def start_daily_counts(
    calls: DataFrame, output_folder: str, trigger_interval: str | None = None
) -> StreamingJob:
    """Start a job that upserts counts of calls, failures and predictions per UTC day."""
    responses = parse_responses(calls).selectExpr(
        "call_id", f"{_UTC_DAY} AS call_date", "succeeded", "remote_prediction"
    )
    calls_by_date = deduplicate_stream(responses, ["call_id"]).groupBy("call_date")
    counts = calls_by_date.agg(
        expr("count(1) AS calls"),
        expr("count_if(NOT succeeded) AS failed_calls"),
        expr("count_if(remote_prediction = 0) AS predicted_repaid"),
        expr("count_if(remote_prediction = 1) AS predicted_default"),
    )
    return start_upsert_stream(counts, ["call_date"], output_folder, trigger_interval)


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole log through the saved model into a scratch table."""
    calls = read_calls(spark, folder)
    scorecard = load_scorecard(spark, folder)
    return start_request_scoring(
        calls, scorecard, scratch_path(spark, "answers")
    ).result()


def stream_daily_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole log into a scratch table of daily counts."""
    return start_daily_counts(
        read_calls(spark, folder), scratch_path(spark, "days")
    ).result()
