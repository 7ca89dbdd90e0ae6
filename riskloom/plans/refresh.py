"""Incrementally update the POS cash features each month, without rereading old loan statements."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql_text import to_select_exprs
from riskloom.operators import incremental
from riskloom.operators.rollup import aggregate_by_key
from riskloom.plans.catalog import KEY, SCHEMAS
from riskloom.plans.histories import POS_CASH_SPEC
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.small_tables import create_local_dataframe

_BATCH_RANGE_AGGREGATIONS = {
    "first_delivery": "min(first_delivery)",
    "last_delivery": "max(last_delivery)",
}


class IncrementalPosCashFeatures:
    """The features of ``histories.build_pos_cash_features``, stored as mergeable partial aggregates."""

    def __init__(self, spark: SparkSession, path: str):
        empty_df = create_local_dataframe(spark, [], SCHEMAS["pos_cash_balance"])
        self._table = KeyedTable(
            spark, path, _compute_partial_aggregates(empty_df, 0).schema, [KEY]
        )

    def merge(self, statements: DataFrame, batch_id: int) -> bool:
        """Merge a batch of statements, upserting only the applicants it contains.

        Batch ids are consecutive from 0. Return True after merging, or False if the batch was
        already merged and is skipped. Raise ``ValueError`` if an earlier batch is missing.
        """
        latest_version = self._table.latest_version()
        next_batch_id = 0 if latest_version is None else latest_version + 1
        if batch_id < next_batch_id:
            return False
        if batch_id > next_batch_id:
            raise ValueError(
                f"Delivery {next_batch_id} has to be merged before delivery {batch_id}"
            )
        updates = _compute_partial_aggregates(statements, batch_id).to(
            self._table.schema
        )
        if latest_version is not None:
            existing = self._table.read().join(updates, KEY, "left_semi")
            aggregations = (
                incremental.merge_measures(POS_CASH_SPEC) | _BATCH_RANGE_AGGREGATIONS
            )
            updates = aggregate_by_key(existing.unionByName(updates), KEY, aggregations)
        self._table.upsert(updates, batch_id)
        return True

    def read(self) -> DataFrame:
        """Return each applicant's features and change type in the latest batch."""
        latest_version = self._table.latest_version() or 0
        change_kind_expr = f"""CASE
            WHEN first_delivery = {latest_version} THEN 'inserted'
            WHEN last_delivery = {latest_version} THEN 'updated'
            ELSE 'unchanged'
        END AS change_kind"""
        feature_exprs = incremental.final_statistics(POS_CASH_SPEC, "pos")
        return self._table.read().selectExpr(
            KEY,
            change_kind_expr,
            *to_select_exprs(
                {**feature_exprs, "pos_count": incremental.ROW_COUNT_COLUMN}
            ),
        )


def _compute_partial_aggregates(statements: DataFrame, batch_id: int) -> DataFrame:
    batch_range_exprs = dict.fromkeys(_BATCH_RANGE_AGGREGATIONS, f"{batch_id}L")
    partial_aggregates = incremental.compute_partial_aggregates(
        statements, KEY, POS_CASH_SPEC
    )
    return partial_aggregates.selectExpr("*", *to_select_exprs(batch_range_exprs))
