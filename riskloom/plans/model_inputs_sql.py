"""DuckDB SQL equivalents of the ``model_inputs`` queries."""

from riskloom.plans.catalog import MODEL_FEATURES
from riskloom.plans.common_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    LABELLED_APPLICATIONS,
    finite_or_null_sql,
)


def _feature_statistics_cte(features: tuple[str, ...]) -> str:
    statistics_sql = ", ".join(
        f"{statistic}({finite_or_null_sql(name)}) AS {name}_{statistic}"
        for name in features
        for statistic in ("median", "min", "max")
    )
    return f"WITH labelled AS ({LABELLED_APPLICATIONS}), learned AS (SELECT {statistics_sql} FROM labelled)"


def _impute_and_scale_sql(name: str) -> str:
    range_expr = f"coalesce(nullif({name}_max - {name}_min, 0), 1)"
    return f"(coalesce({finite_or_null_sql(name)}, {name}_median) - {name}_min) / {range_expr}"


def feature_vectors_sql(features: tuple[str, ...]) -> str:
    """Build SQL that imputes, scales and assembles each labelled application's features into a list."""
    features_sql = ", ".join(
        f"coalesce({_impute_and_scale_sql(name)}, 0)" for name in features
    )
    return f"""{_feature_statistics_cte(features)}
        SELECT sk_id_curr, target, [{features_sql}] AS features FROM labelled, learned"""


_SCALED_COLUMNS = ", ".join(
    f"{_impute_and_scale_sql(name)} AS {name}" for name in APPLICATION_NUMERIC_COLUMNS
)

FEATURE_STATISTICS = f"WITH labelled AS ({LABELLED_APPLICATIONS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(v) > 0 AS kept, count(*) - count(v) AS missing_count,
        median(v) AS median_value, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT {finite_or_null_sql(name)} AS v FROM labelled)"""
    for name in APPLICATION_NUMERIC_COLUMNS
)

SCALED_TRAINING_TABLE = f"""
{_feature_statistics_cte(APPLICATION_NUMERIC_COLUMNS)} SELECT sk_id_curr, target, {_SCALED_COLUMNS} FROM labelled, learned
"""

SCALED_NEW_APPLICATIONS = f"""
{_feature_statistics_cte(APPLICATION_NUMERIC_COLUMNS)} SELECT sk_id_curr, {_SCALED_COLUMNS} FROM application_test, learned
"""

MODEL_INPUT_VECTORS = feature_vectors_sql(MODEL_FEATURES)

STRATIFIED_FOLDS = f"""
SELECT sk_id_curr, target, (
    4 * (row_number() OVER (PARTITION BY target ORDER BY sk_id_curr) - 1)
    // count(*) OVER (PARTITION BY target)
)::INTEGER AS fold
FROM ({LABELLED_APPLICATIONS})
"""
