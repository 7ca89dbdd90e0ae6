"""Tests that every result expressible in SQL matches a DuckDB reference query on the same tables."""

import pyarrow.parquet as pq
import pytest

from riskloom.plans import (
    applications,
    applications_sql,
    deliveries,
    deliveries_sql,
    explanations,
    histories,
    histories_sql,
    model_inputs,
    model_inputs_sql,
    portfolio,
    portfolio_sql,
    profiles,
    profiles_sql,
    rebalancing,
    rebalancing_sql,
    service,
    service_sql,
)
from riskloom.streaming import calls, outcomes, payments, results_sql
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_matches_sql, read_arrow

REFERENCE_SQL_BY_JOB = {
    applications.application_features: applications_sql.APPLICATION_FEATURES,
    applications.application_indicators: applications_sql.APPLICATION_INDICATORS,
    applications.indicators_for_new_applications: applications_sql.NEW_APPLICATION_INDICATORS,
    applications.first_appearance_codes: applications_sql.FIRST_APPEARANCE_CODES,
    applications.applicant_age_years: applications_sql.APPLICANT_AGES,
    histories.bureau_credit_months: histories_sql.CREDIT_MONTHS,
    histories.bureau_features: histories_sql.BUREAU_FEATURES,
    histories.bureau_category_shares: histories_sql.BUREAU_CATEGORY_SHARES,
    histories.previous_application_cleanup: histories_sql.CLEANED_PREVIOUS,
    histories.previous_features: histories_sql.PREVIOUS_FEATURES,
    histories.previous_category_shares: histories_sql.PREVIOUS_CATEGORY_SHARES,
    histories.pos_cash_features: histories_sql.POS_CASH_FEATURES,
    histories.pos_cash_status_shares: histories_sql.POS_CASH_STATUS_SHARES,
    histories.installment_lateness: histories_sql.PAYMENT_LATENESS,
    histories.installment_features: histories_sql.INSTALLMENT_FEATURES,
    histories.credit_card_features: histories_sql.CREDIT_CARD_FEATURES,
    histories.credit_card_status_statistics: histories_sql.CARD_STATUS_STATISTICS,
    profiles.table_shapes: profiles_sql.TABLE_SHAPES,
    profiles.null_profile: profiles_sql.NULL_PROFILE,
    profiles.history_repeat_counts: profiles_sql.DUPLICATE_COUNTS,
    profiles.history_vocabulary: profiles_sql.HISTORY_VOCABULARY,
    profiles.history_coverage: profiles_sql.HISTORY_COVERAGE,
    profiles.category_value_counts: profiles_sql.VALUE_COUNTS,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    profiles.narrow_numeric_types: profiles_sql.DOWNCAST_TYPES,
    deliveries.csv_ingest_applications: deliveries_sql.INGESTED_LINES,
    deliveries.csv_infer_types: deliveries_sql.INFERRED_TYPES,
    deliveries.csv_first_rows: deliveries_sql.FIRST_RECORDS,
    deliveries.csv_export_and_select: deliveries_sql.EXPORTED_COLUMNS,
    model_inputs.preparation_statistics: model_inputs_sql.FEATURE_STATISTICS,
    model_inputs.scaled_training_table: model_inputs_sql.SCALED_TRAINING_TABLE,
    model_inputs.scale_new_applications: model_inputs_sql.SCALED_NEW_APPLICATIONS,
    model_inputs.model_input_vectors: model_inputs_sql.MODEL_INPUT_VECTORS,
    model_inputs.stratified_folds: model_inputs_sql.STRATIFIED_FOLDS,
    portfolio.portfolio_report: portfolio_sql.OUTCOME_BREAKDOWN,
    portfolio.score_new_applications: portfolio_sql.NEW_APPLICATION_SCORES,
    portfolio.score_applicant_range: portfolio_sql.APPLICANT_RANGE_INPUTS,
    portfolio.predicted_defaulters: portfolio_sql.PREDICTED_DEFAULTERS,
    portfolio.scored_outcomes: portfolio_sql.SCORED_OUTCOMES,
    portfolio.first_rows_per_prediction: portfolio_sql.FIRST_ROWS_PER_PREDICTION,
    portfolio.saved_model_f2: portfolio_sql.F2,
    portfolio.saved_model_roc_auc: portfolio_sql.ROC_AUC,
    portfolio.choose_decision_threshold: portfolio_sql.BEST_THRESHOLD,
    explanations.explain_new_decisions: portfolio_sql.DECISION_REASONS,
    service.decode_responses: service_sql.DECODED_RESPONSES,
    service.remote_local_agreement: service_sql.DECISION_AGREEMENT,
    calls.stream_score_requests: service_sql.REQUEST_SCORES,
    calls.stream_daily_responses: results_sql.DAILY_RESPONSES,
    payments.stream_installment_features: histories_sql.INSTALLMENT_FEATURES,
    outcomes.stream_outcome_tally: results_sql.OUTCOME_COUNTS,
    rebalancing.defaulter_nearest_neighbours: rebalancing_sql.DEFAULTER_NEIGHBOURS,
    rebalancing.tomek_links: rebalancing_sql.TOMEK_LINKS,
    rebalancing.edited_nearest_neighbours: rebalancing_sql.EDITED_APPLICATIONS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_JOB, ids=lambda query: query.__name__
)
def test_result_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), REFERENCE_SQL_BY_JOB[query], folder)


@pytest.mark.parametrize(
    "query",
    [
        applications.application_indicators,
        histories.bureau_category_shares,
        profiles.history_coverage,
        profiles.history_vocabulary,
        profiles.narrow_numeric_types,
        model_inputs.preparation_statistics,
        portfolio.saved_model_roc_auc,
        portfolio.choose_decision_threshold,
        explanations.explain_new_decisions,
        outcomes.stream_outcome_tally,
        rebalancing.tomek_links,
    ],
)
def test_result_matches_sql_on_empty_tables(spark, folder, tmp_path, query):
    for name in EDGE_CASE_ROWS:
        table = read_arrow(folder, name)
        pq.write_table(
            table if name == "saved_model" else table[:0], tmp_path / f"{name}.parquet"
        )
    assert_matches_sql(
        query(spark, str(tmp_path)), REFERENCE_SQL_BY_JOB[query], str(tmp_path)
    )
