"""Shared fixtures for the Spark session and test data."""

import pytest
from pyspark.sql import SparkSession

from riskloom.plans.feature_matrix import FeatureTables, build_feature_tables
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(tmp_path_factory) -> str:
    """Return the path to the smallest dataset, with edge-case rows added to each table."""
    output_folder = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(get_data_dir("sf0.001"), output_folder)
    return str(output_folder)


@pytest.fixture(scope="session")
def larger_folder() -> str:
    """Return the path to a dataset with enough applications to train a model."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def built_features(spark, folder, tmp_path_factory) -> tuple[str, FeatureTables]:
    """Run the feature job once and return its output folder and tables."""
    output_folder = str(tmp_path_factory.mktemp("features"))
    return output_folder, build_feature_tables(spark, folder, output_folder)
