"""Tests that streaming queries and incremental tables match the result of a single batch run."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import histories_sql, service_sql
from riskloom.plans.portfolio import load_scorecard
from riskloom.plans.refresh import IncrementalPosCashFeatures
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.sources.tables import read_table
from riskloom.streaming import calls, outcomes, payments, results_sql
from tests.support import assert_matches_sql, read_arrow, collect_sorted_rows


def start_requests(spark, inbox, output, scorecard):
    return calls.start_request_scoring(
        calls.read_calls(spark, inbox), scorecard, output
    )


def start_days(spark, inbox, output, _):
    return calls.start_daily_counts(calls.read_calls(spark, inbox), output)


def start_payments(spark, inbox, output, _):
    return payments.start_installment_features(
        payments.read_payments(spark, inbox), output
    )


def start_tally(spark, inbox, output, scorecard):
    return outcomes.start_outcome_counts(
        outcomes.read_applications(spark, inbox), scorecard, output
    )


STREAMS = {
    start_requests: ("scoring_calls", service_sql.REQUEST_SCORES),
    start_days: ("scoring_calls", results_sql.DAILY_RESPONSES),
    start_payments: ("installments_payments", histories_sql.INSTALLMENT_FEATURES),
    start_tally: ("application_train", results_sql.OUTCOME_COUNTS),
}


def write_half_to_inbox(folder: str, table_name: str, inbox, half_index: int) -> None:
    """Write every other row to the inbox, so that keys and duplicate rows span both halves."""
    rows = read_arrow(folder, table_name)
    target_dir = inbox / f"{table_name}.parquet"
    target_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.take(list(range(half_index, len(rows), 2))),
        target_dir / f"{half_index}.parquet",
    )


@pytest.mark.parametrize("start", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(spark, folder, tmp_path, start):
    table_name, sql = STREAMS[start]
    args = (
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        load_scorecard(spark, folder),
    )
    for half_index in (0, 1):
        write_half_to_inbox(folder, table_name, tmp_path / "in", half_index)
        start(*args).result()
    assert_matches_sql(start(*args).result(), sql, folder)


def test_batch_retry_is_idempotent_after_post_upsert_failure(spark, folder, tmp_path):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, rows, version):
        original_upsert(table, rows, version)
        raise OSError("made-up failure")

    table_name, sql = STREAMS[start_tally]
    args = (
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        load_scorecard(spark, folder),
    )
    write_half_to_inbox(folder, table_name, tmp_path / "in", 0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        start_tally(*args).result()
    write_half_to_inbox(folder, table_name, tmp_path / "in", 1)
    assert_matches_sql(start_tally(*args).result(), sql, folder)


def test_keyed_table_returns_latest_committed_row_per_key(spark, tmp_path):
    def create_df(*pairs):
        return create_local_dataframe(spark, pairs, "key int, value string").coalesce(1)

    table = KeyedTable(
        spark, str(tmp_path), create_df().schema, ["key"], changes_per_snapshot=2
    )
    assert table.latest_version() is None and collect_sorted_rows(table.read()) == []
    for version, change in enumerate(
        [[(1, "a"), (2, "b")], [(1, "c")], [(3, "d")], [(2, "e")]]
    ):
        table.upsert(create_df(*change), version)
    (tmp_path / "changes/4").mkdir()
    pq.write_table(
        create_df((1, "half written")).toArrow(), tmp_path / "changes/4/part.parquet"
    )

    assert table.latest_version() == 3
    assert collect_sorted_rows(table.read()) == [(1, "c"), (2, "e"), (3, "d")]
    assert {tuple(file.split("/")[-3:-1]) for file in table.read().inputFiles()} == {
        ("snapshots", "2"),
        ("changes", "3"),
    }


def test_incremental_merge_is_idempotent_and_enforces_batch_order(
    spark, folder, tmp_path
):
    statements_df = read_table(spark, folder, "pos_cash_balance")
    is_new = "months_balance <=> -1 OR sk_id_curr = 1"
    old_df = statements_df.filter(f"NOT ({is_new})")
    new_df = statements_df.filter(is_new)
    features = IncrementalPosCashFeatures(spark, str(tmp_path))
    assert [
        features.merge(old_df, 0),
        features.merge(new_df, 1),
        features.merge(new_df, 1),
    ] == [True, True, False]
    with pytest.raises(ValueError, match="Delivery 2"):
        features.merge(new_df, 3)

    assert_matches_sql(
        features.read().drop("change_kind"), histories_sql.POS_CASH_FEATURES, folder
    )
    old_ids, new_ids = (
        {row.sk_id_curr for row in df.collect()} for df in (old_df, new_df)
    )
    assert dict(features.read().select("sk_id_curr", "change_kind").collect()) == (
        dict.fromkeys(old_ids, "unchanged")
        | dict.fromkeys(new_ids, "inserted")
        | dict.fromkeys(old_ids & new_ids, "updated")
    )
