"""Tests for one-hot encoding and factorization."""

import pytest

from riskloom.operators.encoding import TooManyCategoriesError, Vocabulary, factorize
from riskloom.sources.small_tables import create_local_dataframe
from tests.odd_rows import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows


def test_colliding_and_edge_case_values_get_distinct_parquet_columns(spark, tmp_path):
    values = ["b", "b", "B", "nan", "", "x", None, *EDGE_CASE_STRINGS]
    df = create_local_dataframe(spark, enumerate(values), "c_x int, c string")
    vocabulary = Vocabulary.fit(df, ["c"])
    vocabulary.encode(df).write.parquet(str(tmp_path / "encoded"))
    encoded_df = spark.read.parquet(str(tmp_path / "encoded"))

    column_names = {
        indicator.value: indicator.name for indicator in vocabulary.indicators
    }
    assert [column_names[value] for value in ("b", None, "a.b`c")] == [
        "c_b",
        "c_nan",
        "c_a.b`c",
    ]
    assert all(
        column_names[value].startswith(f"c_{value}_") for value in ("B", "nan", "x")
    )
    for row_index, *flags in collect_sorted_rows(encoded_df):
        assert flags == [
            int(indicator.value == values[row_index])
            for indicator in vocabulary.indicators
        ]


def test_saved_vocabulary_overwrites_previous_and_round_trips(spark, tmp_path):
    df = create_local_dataframe(
        spark, [("z", None), ("a", None)], "b string, empty string"
    )
    for indicate_missing in (True, False):
        vocabulary = Vocabulary.fit(df, ["empty", "b"], indicate_missing)
        vocabulary.save(spark, str(tmp_path / "vocabulary"))
        assert Vocabulary.load(spark, str(tmp_path / "vocabulary")) == vocabulary


def test_fit_raises_on_too_many_categories_instead_of_truncating(spark):
    df = spark.range(11).selectExpr("string(id) AS c")
    assert len(Vocabulary.fit(df, ["c"], False, max_indicators=11).indicators) == 11
    with pytest.raises(TooManyCategoriesError):
        Vocabulary.fit(df, ["c"], max_indicators=10)


@pytest.mark.parametrize("max_inline_codes", [100, 1], ids=["inlined", "joined"])
def test_factorize_assigns_codes_in_order_of_first_appearance(spark, max_inline_codes):
    rows = [(1, 1, "a"), (0, 9, "a"), (0, 3, "z"), (0, 4, None), (1, 0, "Z")]
    df = create_local_dataframe(spark, rows, "part int, id int, c string")
    df = df.selectExpr("*", "string(NULL) AS empty")
    assert collect_sorted_rows(
        factorize(df, ["c", "empty"], ["part", "id"], max_inline_codes)
    ) == [
        (0, 3, 0, -1),
        (0, 4, -1, -1),
        (0, 9, 1, -1),
        (1, 0, 2, -1),
        (1, 1, 1, -1),
    ]
