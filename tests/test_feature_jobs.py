"""End-to-end tests for the feature engineering and cleaning jobs."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from riskloom.operators.columns import MissingColumnsError
from riskloom.plans import cleaning, feature_matrix, feature_matrix_sql, histories_sql
from riskloom.plans.catalog import SOURCE_TABLES
from riskloom.sources.small_tables import create_local_dataframe
from tests.support import (
    NAN,
    assert_matches_sql,
    get_data_dir,
    read_arrow,
    collect_sorted_rows,
    run_sql,
)

# Stored features may have been downcast to 32-bit floats.
FLOAT_TOLERANCE = {"relative": 2e-7, "absolute": 1e-6}


def test_feature_matrix_matches_sql(spark, folder):
    matrix_df = feature_matrix.build_feature_matrix(spark, folder)
    assert_matches_sql(
        matrix_df, feature_matrix_sql.FEATURE_MATRIX, folder, **FLOAT_TOLERANCE
    )


def test_cleaned_table_matches_sql(spark, folder):
    cleaned_df = cleaning.export_cleaned_table(spark, folder)
    assert_matches_sql(
        cleaned_df, feature_matrix_sql.CLEANED_TABLE, folder, **FLOAT_TOLERANCE
    )


def test_labelled_and_unlabelled_tables_share_downcast_schema(built_features):
    output_dir, _ = built_features
    labelled = read_arrow(output_dir, feature_matrix.LABELLED_TABLE)
    unlabelled = read_arrow(output_dir, feature_matrix.UNLABELLED_TABLE)
    assert labelled.schema == unlabelled.schema
    assert (labelled["target"].null_count, unlabelled["target"].null_count) == (
        0,
        len(unlabelled),
    )
    dtypes = {field.name: str(field.type) for field in labelled.schema}
    assert [
        dtypes[name] for name in ("sk_id_curr", "segment_Plus", "ext_source_2")
    ] == [
        "int32",
        "int8",
        "float",
    ]


def test_category_shares_are_written_as_columns(built_features, folder):
    labelled_pdf = read_arrow(
        built_features[0], feature_matrix.LABELLED_TABLE
    ).to_pandas()
    shares_pdf = run_sql(histories_sql.BUREAU_CATEGORY_SHARES, folder).to_pandas()
    for column, category in {
        "buro_credit_type_Misc._mean": "Misc.",
        "buro_status_END_mean_mean": "END",
    }.items():
        expected = (
            shares_pdf[shares_pdf.category == category].set_index("sk_id_curr").share
        )
        np.testing.assert_allclose(
            labelled_pdf[column], labelled_pdf.sk_id_curr.map(expected), rtol=2e-7
        )


def test_feature_block_shapes_match_written_table(spark, folder, built_features):
    shapes_df = feature_matrix.feature_block_shapes(spark, folder)
    shapes = {row.block: row for row in shapes_df.collect()}
    duplicate_key_columns = len(shapes) - 1
    column_count = (
        sum(shape.column_count for shape in shapes.values()) - duplicate_key_columns
    )
    assert column_count == len(built_features[1].labelled.columns)
    applicant_ids = read_arrow(folder, "bureau")["sk_id_curr"].unique()
    assert shapes["bureau_features"].row_count == len(applicant_ids)


def test_job_reads_csv_sources_with_extra_columns_and_overwrites_output(
    spark, built_features, tmp_path, caplog
):
    source_dir = get_data_dir("sf0.001")
    for name in SOURCE_TABLES:
        table = read_arrow(source_dir, name)
        if name == "credit_card_balance":
            table = table.append_column("fee", table["sk_dpd"])
        table = table.rename_columns([column.upper() for column in table.column_names])
        pyarrow.csv.write_csv(
            table, tmp_path / f"{name.replace('pos_cash', 'POS_CASH')}.csv"
        )
    output_dir = shutil.copytree(built_features[0], tmp_path / "out")
    with caplog.at_level("INFO", "riskloom"):
        tables = feature_matrix.build_feature_tables(
            spark, str(tmp_path), str(output_dir)
        )

    assert caplog.text.count("rows and") == 6
    key_exprs = {"source": "source", "sk_id_curr": "bigint(sk_id_curr)"}
    compact_df = tables.layout.compact(
        tables.labelled.union(tables.unlabelled), key_exprs
    )
    unaffected_columns = "* EXCLUDE (target, labelled, credit_card_features)"
    sql = f"SELECT {unaffected_columns} FROM ({feature_matrix_sql.FEATURE_MATRIX})"
    assert_matches_sql(
        compact_df.drop("credit_card_features"), sql, source_dir, **FLOAT_TOLERANCE
    )
    assert collect_sorted_rows(
        tables.labelled.select("cc_fee_var")
    ) == collect_sorted_rows(tables.labelled.select("cc_sk_dpd_var"))


def test_missing_column_fails_job_before_writing(spark, folder, tmp_path):
    source_dir = shutil.copytree(folder, tmp_path / "in")
    incomplete_table = read_arrow(folder, "bureau").drop_columns("amt_annuity")
    pq.write_table(incomplete_table, source_dir / "bureau.parquet")
    with pytest.raises(MissingColumnsError, match="bureau.*amt_annuity"):
        feature_matrix.build_feature_tables(
            spark, str(source_dir), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_cleaned_export_has_no_missing_values_or_empty_features(
    spark, built_features, tmp_path
):
    cleaning.write_cleaned_table(spark, built_features[0], str(tmp_path))
    part_files = (tmp_path / f"{cleaning.CLEANED_TABLE}.csv").glob("*.csv")
    exported_pdf = pd.concat(map(pd.read_csv, part_files))
    assert len(exported_pdf) == built_features[1].labelled.count()
    assert np.isfinite(exported_pdf.to_numpy(float)).all()
    assert "segment_Plus" in exported_pdf and "ext_source_retired" not in exported_pdf


def test_median_imputation_is_idempotent(spark):
    rows = [(1, 0, 1.0), (2, 1, None), (3, 0, 4.0)]
    imputed_df = cleaning.impute_medians(
        create_local_dataframe(spark, rows, "sk_id_curr int, target int, v double")
    )
    assert (
        collect_sorted_rows(cleaning.impute_medians(imputed_df))
        == collect_sorted_rows(imputed_df)
        == [(1, 0, 1.0), (2, 1, 2.5), (3, 0, 4.0)]
    )


@pytest.mark.parametrize("gap", [None, NAN])
def test_remaining_missing_value_fails_export(spark, gap):
    df = create_local_dataframe(spark, [(1, 1.0), (7, gap)], "sk_id_curr int, v double")
    with pytest.raises(Exception, match="missing for application 7"):
        cleaning.require_no_missing_values(df).collect()
