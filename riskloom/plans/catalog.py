"""Source table names, keys, schemas and conventions shared by all jobs."""

KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
LOAN_KEY = "sk_id_prev"
LABEL = "target"

# The day offset that source systems write when a date is unknown.
UNKNOWN_DAY_SENTINEL = 365243

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
SOURCE_TABLES = (*APPLICATION_TABLES, *HISTORY_TABLES)

# Input features of the deployed model, in the order it expects.
MODEL_FEATURES = (
    "ext_source_3",
    "obs_60_cnt_social_circle",
    "ext_source_2",
    "obs_30_cnt_social_circle",
    "amt_req_credit_bureau_year",
    "cnt_children",
    "cnt_fam_members",
    "ext_source_1",
    "payment_rate",
    "flag_phone",
)

# Explicit schemas for tables that are ingested from text or incrementally.
SCHEMAS = {
    "application_train": """
        sk_id_curr bigint, target bigint, code_gender string, flag_own_car string,
        flag_own_realty string, segment string, name_income_type string, occupation_type string,
        organization_type string, days_birth bigint, days_employed bigint, days_registered bigint,
        cnt_children bigint, flag_phone bigint, flag_consent bigint, region_rating bigint,
        amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
        cnt_fam_members double, own_car_age double, ext_source_1 double, ext_source_2 double,
        ext_source_3 double, ext_source_retired double, obs_30_cnt_social_circle double,
        obs_60_cnt_social_circle double, amt_req_credit_bureau_year double
    """,
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
        credit_type string, days_credit bigint, days_credit_enddate bigint, days_credit_update bigint,
        credit_day_overdue bigint, cnt_credit_prolong bigint, amt_credit_max_overdue double,
        amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_limit double,
        amt_credit_sum_overdue double, amt_annuity double
    """,
    "bureau_balance": "sk_id_bureau bigint, months_balance bigint, status string",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_status string, name_contract_type string,
        code_reject_reason string, name_goods_category string, channel_type string,
        hour_appr_process_start bigint, days_decision bigint, days_first_drawing bigint,
        days_first_due bigint, days_last_due_1st_version bigint, days_last_due bigint,
        days_termination bigint, amt_annuity double, amt_application double, amt_credit double,
        amt_down_payment double, amt_goods_price double, rate_down_payment double, cnt_payment double
    """,
    "credit_card_balance": """
        sk_id_curr bigint, sk_id_prev bigint, months_balance bigint, cnt_drawings bigint,
        sk_dpd bigint, balance double, amt_credit_limit double, amt_drawings double,
        amt_payment double, status string
    """,
    "pos_cash_balance": """
        sk_id_curr bigint, sk_id_prev bigint, months_balance bigint, cnt_instalment_future bigint,
        sk_dpd bigint, sk_dpd_def bigint, status string
    """,
    "installments_payments": """
        sk_id_curr bigint, sk_id_prev bigint, num_instalment_version bigint,
        num_instalment_number bigint, days_instalment bigint, days_entry_payment bigint,
        amt_instalment double, amt_payment double
    """,
    "scoring_calls": """
        call_id bigint, sent_at timestamp, request_body string, status_code int,
        response_body string
    """,
}
SCHEMAS["application_test"] = SCHEMAS["application_train"].replace(
    f" {LABEL} bigint,", ""
)
