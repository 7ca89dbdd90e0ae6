"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pytest

from riskloom.plans import (
    feature_matrix,
    histories,
    model_inputs,
    portfolio,
    profiles,
    rebalancing,
    service,
)


@pytest.fixture
def plan_of(spark, folder, capsys):
    def explain(query) -> str:
        query(spark, folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        histories.previous_features,
        histories.pos_cash_features,
        histories.credit_card_features,
    ],
)
def test_history_features_use_one_scan_and_one_shuffle_with_partial_aggregation(
    plan_of, query
):
    plan = plan_of(query)
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 1)
    assert "partial_count" in plan


def test_category_shares_aggregate_before_shuffle_and_zero_fill_after(plan_of):
    plan = plan_of(histories.previous_category_shares)
    assert count("Scan parquet", plan) == count("BroadcastHashJoin", plan) == 1
    assert (
        plan.index("BroadcastHashJoin") < plan.index("Exchange")
        and "partial_count" in plan
    )


def test_block_row_counts_use_joined_matrix_without_rescanning_histories(
    spark, folder, plan_of
):
    blocks, _ = feature_matrix.build_feature_blocks(
        feature_matrix.read_sources(spark, folder)
    )
    matrix = feature_matrix.join_feature_blocks(blocks)
    assert count("Scan parquet", plan_of(lambda *_: matrix.frame)) == 0
    base_df, bureau_df, *_ = blocks.values()
    assert matrix.rows_by_block()[:2] == [
        base_df.count(),
        base_df.join(bureau_df, "sk_id_curr", "semi").count(),
    ]


@pytest.mark.parametrize(
    "query",
    [
        model_inputs.holdout_split,
        model_inputs.stratified_folds,
        model_inputs.model_input_vectors,
        rebalancing.random_undersample,
        portfolio.score_new_applications,
        service.encode_requests,
    ],
)
def test_splitting_preprocessing_and_scoring_avoid_shuffles_and_python_udfs(
    plan_of, query
):
    plan = plan_of(query)
    assert count("Exchange", plan) == 0 and "Python" not in plan


def test_id_range_filter_is_pushed_down_and_unused_columns_are_pruned(plan_of):
    plan = plan_of(portfolio.score_applicant_range)
    assert "GreaterThanOrEqual(sk_id_curr,100002)" in plan
    assert "organization_type" not in plan


def test_first_rows_per_prediction_applies_group_limit_before_shuffle(plan_of):
    assert count("WindowGroupLimit", plan_of(portfolio.first_rows_per_prediction)) == 2


def test_history_coverage_avoids_joins(plan_of):
    assert "Join" not in plan_of(profiles.history_coverage)


def test_json_bodies_are_parsed_once_per_nesting_level(plan_of):
    levels = ("request", "record", "keyed value", "response")
    assert plan_of(service.remote_local_agreement).count("from_json(") == len(levels)


def test_neighbour_search_avoids_cartesian_products_and_broadcasts(plan_of):
    plan = plan_of(rebalancing.smote_oversample)
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_small_tomek_link_set_is_broadcast_to_avoid_shuffle(plan_of):
    plan = plan_of(rebalancing.smote_tomek)
    assert (count("Exchange", plan), count("BroadcastHashJoin", plan)) == (0, 1)
