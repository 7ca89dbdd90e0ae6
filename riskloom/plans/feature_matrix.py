"""Feature engineering job that combines the eight source tables into one row per application."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from riskloom.concurrency import run_concurrently
from riskloom.functions.sql_text import to_select_exprs, quoted
from riskloom.operators.columns import numeric_columns, require_columns, union_by_name
from riskloom.operators.narrowing import narrowest_types
from riskloom.operators.packing import PackedTable
from riskloom.operators.rollup import build_aggregations
from riskloom.plans import applications, histories
from riskloom.plans.catalog import (
    APPLICATION_TABLES,
    CREDIT_KEY,
    HISTORY_TABLES,
    KEY,
    LABEL,
    LOAN_KEY,
    SCHEMAS,
    SOURCE_TABLES,
)
from riskloom.sources.tables import read_tables, write_tables
from riskloom.workspace import checkpoint, scratch_path

logger = logging.getLogger(__name__)

LABELLED_TABLE = "features_labelled"
UNLABELLED_TABLE = "features_unlabelled"

_REQUIRED_APPLICATION_COLUMNS = {KEY, *applications.LABEL_ENCODED_COLUMNS}.union(
    *applications.RATIOS.values()
)

# Required columns per source table. Additional columns are selected by data type.
REQUIRED_COLUMNS = {
    "application_train": {LABEL, *_REQUIRED_APPLICATION_COLUMNS},
    "application_test": _REQUIRED_APPLICATION_COLUMNS,
    "bureau": {
        KEY,
        CREDIT_KEY,
        histories.BUREAU_STATUS_COLUMN,
        *histories.BUREAU_SPEC,
    }.difference(build_aggregations(histories.CREDIT_MONTHS_SPEC)),
    "bureau_balance": {CREDIT_KEY, *histories.CREDIT_MONTHS_SPEC},
    "previous_application": {
        KEY,
        histories.PREVIOUS_STATUS_COLUMN,
        *histories.PREVIOUS_DAY_COLUMNS,
        *histories.PREVIOUS_SPEC.keys() - {"app_credit_perc"},
    },
    "pos_cash_balance": {KEY, *histories.POS_CASH_SPEC},
    "installments_payments": {
        KEY,
        "num_instalment_version",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    },
    "credit_card_balance": {KEY, LOAN_KEY},
}


@dataclass(frozen=True)
class FeatureLayout:
    """The feature columns that exist regardless of which categories appear in the data.

    Attributes:
        form: Application feature names mapped to their data types before downcasting.
        blocks: Aggregate column names for each history block.
    """

    form: dict[str, str]
    blocks: dict[str, list[str]]

    @property
    def features(self) -> list[str]:
        """All feature names in order: application features, then each history block."""
        return [*self.form, *(name for names in self.blocks.values() for name in names)]

    def compact(self, df: DataFrame, passthrough_exprs: Mapping[str, str]) -> DataFrame:
        """Select ``passthrough_exprs``, the application features and one array per history block.

        Features missing from ``df`` are returned as null to keep the output schema stable.
        """
        available_columns = set(df.columns)

        def cast_or_null(name: str, data_type: str) -> str:
            return f"CAST({quoted(name) if name in available_columns else 'NULL'} AS {data_type})"

        application_exprs = {
            name: cast_or_null(name, data_type) for name, data_type in self.form.items()
        }
        array_exprs = {
            block: f"array({', '.join(cast_or_null(name, 'double') for name in names)})"
            for block, names in self.blocks.items()
        }
        return df.selectExpr(
            *to_select_exprs({**passthrough_exprs, **application_exprs, **array_exprs})
        )


@dataclass(frozen=True)
class FeatureTables:
    """The written labelled and unlabelled feature tables, and their column layout."""

    labelled: DataFrame
    unlabelled: DataFrame
    layout: FeatureLayout


def read_sources(
    spark: SparkSession, folder: str, row_limit: int | None = None
) -> dict[str, DataFrame]:
    """Read the eight source tables from Parquet or CSV, raising if a required column is missing."""
    string_columns = (
        *applications.LABEL_ENCODED_COLUMNS,
        histories.BUREAU_STATUS_COLUMN,
        histories.PREVIOUS_STATUS_COLUMN,
    )
    sources = read_tables(spark, folder, SOURCE_TABLES, string_columns, row_limit)
    for name, df in sources.items():
        require_columns(df, name, REQUIRED_COLUMNS[name])
    return sources


def build_feature_blocks(
    sources: Mapping[str, DataFrame], indicate_missing: bool = True
) -> tuple[dict[str, DataFrame], FeatureLayout]:
    """Fit the category vocabularies, then lazily build the application block and five history blocks.

    ``indicate_missing`` adds a missing-value indicator for each categorical history column.
    """
    train_df, test_df = map(sources.get, APPLICATION_TABLES)
    bureau_df, balance_df, previous_df, pos_cash_df, payments_df, card_df = map(
        sources.get, HISTORY_TABLES
    )
    applications_df = applications.union_applications(train_df, test_df)
    fit_vocabulary = partial(
        histories.learn_categories, indicate_missing=indicate_missing
    )
    application_features_df, vocabulary, *history_blocks = run_concurrently(
        train_df.sparkSession,
        lambda: applications.build_application_features(applications_df),
        lambda: applications.fit_application_vocabulary(
            applications.drop_unknown_gender(applications_df)
        ),
        lambda: histories.build_bureau_features(
            bureau_df, balance_df, fit_vocabulary(bureau_df), fit_vocabulary(balance_df)
        ),
        lambda: histories.build_previous_application_features(
            previous_df, fit_vocabulary(previous_df)
        ),
        lambda: histories.build_pos_cash_features(
            pos_cash_df, fit_vocabulary(pos_cash_df)
        ),
        lambda: histories.build_installment_features(
            payments_df, fit_vocabulary(payments_df)
        ),
        lambda: histories.build_credit_card_features(card_df, fit_vocabulary(card_df)),
    )
    application_types = dict(application_features_df.dtypes) | _declared_numeric_types()
    layout = FeatureLayout(
        form={
            name: application_types[name]
            for name in numeric_columns(application_features_df, exclude=(KEY, LABEL))
        },
        blocks={
            "bureau_features": list(histories.BUREAU_AGGREGATIONS),
            "previous_features": list(histories.PREVIOUS_AGGREGATIONS),
            "pos_cash_features": list(histories.POS_CASH_AGGREGATIONS),
            "installment_features": list(histories.INSTALLMENT_AGGREGATIONS),
            "credit_card_features": list(histories.build_card_aggregations(card_df)),
        },
    )
    blocks_by_name = dict(zip(layout.blocks, history_blocks, strict=True))
    return {
        "application_features": vocabulary.encode(application_features_df),
        **blocks_by_name,
    }, layout


def join_feature_blocks(blocks: Mapping[str, DataFrame]) -> PackedTable:
    """Left join the history blocks to the first block and checkpoint the result."""
    base_df, *history_blocks = blocks.values()
    matrix = PackedTable.of(base_df, KEY)
    for block_df in history_blocks:
        matrix = matrix.left_join(block_df, KEY)
    return replace(matrix, frame=checkpoint(matrix.frame))


def get_block_shapes(blocks: Mapping[str, DataFrame]) -> DataFrame:
    """Return each block's row and column counts. Counting scans only the source's key column."""
    return union_by_name(
        block_df.selectExpr(
            f"'{name}' AS block",
            "count(1) AS row_count",
            f"{len(block_df.columns)} AS column_count",
        )
        for name, block_df in blocks.items()
    )


def build_feature_tables(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    indicate_missing: bool = True,
    trial_rows: int | None = None,
) -> FeatureTables:
    """Join the history blocks to the applications and write the labelled and unlabelled tables.

    Both tables share the same downcast schema and overwrite any previous output. An application
    with no rows in a history table gets nulls for that whole block, including counts. ``trial_rows``
    limits the rows read from each source. This truncates histories, so use it only for smoke tests.
    """
    blocks, layout = build_feature_blocks(
        read_sources(spark, input_folder, trial_rows), indicate_missing
    )
    matrix = join_feature_blocks(blocks)
    column_types, row_counts = run_concurrently(
        spark, lambda: narrowest_types(matrix), matrix.rows_by_block
    )
    for (name, block_df), row_count in zip(blocks.items(), row_counts, strict=True):
        logger.info(
            "Block %s has %d rows and %d columns in the matrix",
            name,
            row_count,
            len(block_df.columns),
        )

    downcast_df = matrix.unpack(column_types)
    tables = {
        LABELLED_TABLE: downcast_df.filter(f"{LABEL} IS NOT NULL"),
        UNLABELLED_TABLE: downcast_df.filter(f"{LABEL} IS NULL"),
    }
    return FeatureTables(*write_tables(tables, output_folder), layout)


def build_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job in a scratch folder and return the written rows without the per-category columns."""
    tables = build_feature_tables(spark, folder, scratch_path(spark, "features"))
    passthrough_exprs = {
        "source": "source",
        KEY: f"bigint({KEY})",
        LABEL: f"bigint({LABEL})",
        "labelled": f"{LABEL} IS NOT NULL",
    }
    return tables.layout.compact(
        tables.labelled.union(tables.unlabelled), passthrough_exprs
    )


def feature_block_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature block's row and column counts without computing the features."""
    blocks, _ = build_feature_blocks(read_sources(spark, folder))
    return get_block_shapes(blocks)


def _declared_numeric_types() -> dict[str, str]:
    """Return the declared types of numeric application columns, which may differ from CSV-inferred types."""
    schema = StructType.fromDDL(SCHEMAS["application_train"])
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    return {field.name: field.dataType.simpleString() for field in numeric_fields}
