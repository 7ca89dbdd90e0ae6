"""Incrementally update repayment features from a payment stream, including late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.rollup import aggregation_name, aggregate_by_key
from riskloom.plans.catalog import KEY, SCHEMAS
from riskloom.plans.histories import INSTALLMENT_AGGREGATIONS, with_payment_features
from riskloom.sources.tables import table_path
from riskloom.streaming.runner import StreamingJob, read_stream, start_upsert_stream
from riskloom.workspace import scratch_path

_VERSION_COLUMN = "num_instalment_version"


def read_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the installment payments as a stream."""
    table_name = "installments_payments"
    return read_stream(spark, table_path(folder, table_name), SCHEMAS[table_name])


def start_installment_features(
    payments: DataFrame, output_folder: str, trigger_interval: str | None = None
) -> StreamingJob:
    """Start a job that upserts the same features as ``histories.build_installment_features``.

    Streaming does not support exact distinct counts, so schedule versions are counted with
    ``collect_set``. Each applicant has only a few.
    """
    version_count_agg = {
        aggregation_name(
            "instal", _VERSION_COLUMN, "nunique"
        ): f"bigint(size(collect_set({_VERSION_COLUMN})))"
    }
    features = aggregate_by_key(
        with_payment_features(payments),
        KEY,
        INSTALLMENT_AGGREGATIONS | version_count_agg,
    )
    return start_upsert_stream(features, [KEY], output_folder, trigger_interval)


def stream_installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all payments into a scratch feature table."""
    output_folder = scratch_path(spark, "installments")
    return start_installment_features(
        read_payments(spark, folder), output_folder
    ).result()
