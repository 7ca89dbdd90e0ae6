"""DuckDB SQL fragments shared by the independent reference queries in the ``*_sql`` modules."""

APPLICATION_CATEGORY_COLUMNS = (
    "segment",
    "name_income_type",
    "occupation_type",
    "organization_type",
)
APPLICATION_STRING_COLUMNS = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    *APPLICATION_CATEGORY_COLUMNS,
)
APPLICATION_INTEGER_COLUMNS = (
    "days_birth",
    "days_employed",
    "days_registered",
    "cnt_children",
    "flag_phone",
    "flag_consent",
    "region_rating",
)
APPLICATION_DOUBLE_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "cnt_fam_members",
    "own_car_age",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "ext_source_retired",
    "obs_30_cnt_social_circle",
    "obs_60_cnt_social_circle",
    "amt_req_credit_bureau_year",
)
APPLICATION_NUMERIC_COLUMNS = (
    *APPLICATION_INTEGER_COLUMNS,
    *APPLICATION_DOUBLE_COLUMNS,
)

HISTORY_STRING_COLUMNS = {
    "bureau": ("credit_active", "credit_currency", "credit_type"),
    "bureau_balance": ("status",),
    "previous_application": (
        "name_contract_status",
        "name_contract_type",
        "code_reject_reason",
        "name_goods_category",
        "channel_type",
    ),
    "pos_cash_balance": ("status",),
    "credit_card_balance": ("status",),
}


def nan_to_null_sql(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def finite_or_null_sql(value: str) -> str:
    """Return SQL that casts the value to double and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio, where dividing a non-zero value by zero yields infinity."""
    return nan_to_null_sql(f"({numerator})::DOUBLE / (({denominator})::DOUBLE + 0.0)")


def unpivot_categories_sql(table: str, columns: tuple[str, ...]) -> str:
    """Return SQL that unpivots the columns into ``column_name`` and ``category``, keeping all input columns."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {name} AS category FROM {table}"
        for name in columns
    )


def vocabulary_sql(table: str, columns: tuple[str, ...]) -> str:
    """Return SQL that selects the distinct values of each column, always including null."""
    null_rows = " UNION ".join(f"SELECT '{name}', NULL" for name in columns)
    return f"SELECT column_name, category FROM ({unpivot_categories_sql(table, columns)}) UNION {null_rows}"


PAYMENT_RATE = f"{ratio_sql('amt_annuity', 'amt_credit')} AS payment_rate"

LABELLED_APPLICATIONS = f"""
SELECT * REPLACE (target::INTEGER AS target), {PAYMENT_RATE}
FROM application_train WHERE target IN (0, 1)
"""

APPLICATIONS = """
SELECT 'train' AS source, * FROM application_train
UNION ALL BY NAME SELECT 'test' AS source, * FROM application_test
"""

FILTERED_APPLICATIONS = (
    f"SELECT * FROM ({APPLICATIONS}) WHERE code_gender IS DISTINCT FROM 'XNA'"
)
