"""Tests for category shares and encoding, using high-cardinality data and small hand-computed cases."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators.encoding import (
    MAX_INDICATORS_SETTING,
    TooManyCategoriesError,
    Vocabulary,
    factorize,
)
from riskloom.plans import applications, feature_matrix, histories
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.sources.tables import write_table, write_tables
from tests.support import collect_sorted_rows


@pytest.fixture
def settings(spark):
    """Yield a setter for Spark session configs and unset them after the test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


def test_computes_shares_for_25000_categories(spark, tmp_path):
    statements_df = spark.range(25_004).selectExpr(
        "IF(id < 25000, 1L, 2L) AS sk_id_curr",
        "IF(id < 25000, string(id), IF(id > 25000, '7', NULL)) AS status",
    )
    write_table(statements_df, str(tmp_path), "pos_cash_balance")
    shares = {
        row[:2]: row.share
        for row in histories.pos_cash_status_shares(spark, str(tmp_path)).collect()
    }
    expected = {
        (key, str(n)): share
        for n in range(25_000)
        for key, share in ((1, 1 / 25_000), (2, 0))
    }
    assert shares == expected | {(1, None): 0, (2, None): 0.25, (2, "7"): 0.75}


def test_credits_are_weighted_equally_and_have_null_counts_without_reports(
    spark, tmp_path
):
    credits = [(10, 1, "Active"), (11, 1, "Closed"), (12, 1, "Closed"), (20, 2, None)]
    reports = [
        (10, -1, "late"),
        (11, -1, "ok"),
        (11, -2, "ok"),
        (11, -3, "ok"),
        (99, -1, "stray"),
    ]
    tables = {
        "bureau": create_local_dataframe(
            spark, credits, "sk_id_bureau long, sk_id_curr long, credit_active string"
        ),
        "bureau_balance": create_local_dataframe(
            spark, reports, "sk_id_bureau long, months_balance int, status string"
        ),
    }
    write_tables(tables, str(tmp_path))
    shares_df = histories.bureau_category_shares(spark, str(tmp_path)).where(
        "column_name = 'status'"
    )
    assert collect_sorted_rows(shares_df.drop("column_name")) == [
        *[(1, "late", 0.5), (1, "ok", 0.5), (1, "stray", 0), (1, None, 0)],
        *[(2, status, None) for status in ("late", "ok", "stray", None)],
    ]
    months_df = histories.bureau_credit_months(spark, str(tmp_path))
    assert [row[-1] for row in collect_sorted_rows(months_df)] == [1, 3, None, None]


def test_card_count_is_null_for_application_without_statements(spark):
    applications_df = create_local_dataframe(spark, [(1,), (2,)], "sk_id_curr long")
    cards_df = create_local_dataframe(
        spark, [(1, 5), (1, 5)], "sk_id_curr long, sk_id_prev long"
    )
    matrix = feature_matrix.join_feature_blocks(
        {
            "forms": applications_df,
            "cards": histories.build_credit_card_features(cards_df),
        }
    )
    assert collect_sorted_rows(
        matrix.unpack({"sk_id_curr": "long", "cc_count": "long"})
    ) == [(1, 2), (2, None)]


def test_drop_unknown_gender_removes_only_xna(spark):
    applications_df = create_local_dataframe(
        spark, [("M",), ("XNA",), ("xna",), (None,)], "code_gender string"
    )
    assert collect_sorted_rows(applications.drop_unknown_gender(applications_df)) == [
        ("M",),
        ("xna",),
        (None,),
    ]


def test_session_config_overrides_max_indicators(spark, settings):
    df = spark.range(5).selectExpr("string(id) AS c")
    settings(MAX_INDICATORS_SETTING, 4)
    with pytest.raises(TooManyCategoriesError, match=MAX_INDICATORS_SETTING):
        Vocabulary.fit(df, ["c"])
    settings(MAX_INDICATORS_SETTING, 5)
    assert len(Vocabulary.fit(df, ["c"]).indicators) == 6


def test_factorize_joins_only_high_cardinality_columns_and_avoids_skew(
    spark, settings, capsys
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    df = spark.range(6_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'common', string(id)) AS many",
        "IF(id % 3 = 0, 'Y', 'N') AS two",
    )
    encoded_df = factorize(df, ["many", "two"], ["id"])
    encoded_df.explain()
    shuffles = re.findall("Exchange .*", capsys.readouterr().out)
    assert shuffles and not any("two" in shuffle for shuffle in shuffles)
    encoded_pdf = (
        encoded_df.withColumn("task", spark_partition_id()).toPandas().sort_values("id")
    )
    assert encoded_pdf.many.tolist() == [n % 2 * (n + 1) // 2 for n in range(6_000)]
    assert encoded_pdf.two.tolist() == [int(n % 3 > 0) for n in range(6_000)]
    assert encoded_pdf.task.value_counts().max() < 1_000
