"""Update the saved model's counts of correct and incorrect predictions as labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.models.scorecard import Scorecard
from riskloom.plans.catalog import SCHEMAS
from riskloom.plans.portfolio import evaluate_predictions, load_scorecard
from riskloom.sources.tables import table_path
from riskloom.streaming.runner import StreamingJob, read_stream, start_upsert_stream
from riskloom.workspace import scratch_path


def read_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training applications as a stream."""
    table_name = "application_train"
    return read_stream(spark, table_path(folder, table_name), SCHEMAS[table_name])


def start_outcome_counts(
    applications: DataFrame,
    scorecard: Scorecard,
    output_folder: str,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Start a job that counts applications by prediction outcome, ignoring unlabelled rows."""
    by_outcome = evaluate_predictions(applications, scorecard).groupBy("result")
    counts = by_outcome.agg(expr("count(1) AS applications"))
    return start_upsert_stream(counts, ["result"], output_folder, trigger_interval)


def stream_outcome_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all training applications into a scratch table of outcome counts."""
    applications = read_applications(spark, folder)
    scorecard = load_scorecard(spark, folder)
    return start_outcome_counts(
        applications, scorecard, scratch_path(spark, "tally")
    ).result()
