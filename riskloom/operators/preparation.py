"""Feature preprocessing: exact median imputation and min-max scaling."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import (
    to_select_exprs,
    double_literal,
    finite_or_default,
    quoted,
)
from riskloom.operators.order_statistics import compute_column_order_statistics
from riskloom.sources.small_tables import load_rows, save_rows, create_local_dataframe

_MEDIAN_RANKS = ("(n - 1) div 2", "n div 2")
_SCHEMA = "feature string, value_count bigint, median_value double, min_value double, max_value double"


def impute_sql(column: str, fill_value: float) -> str:
    """Return SQL that casts a column to double, replacing null, NaN and infinity with ``fill_value``."""
    return finite_or_default(column, otherwise=double_literal(fill_value))


def min_max_scale_sql(value_expr: str, low: float, high: float) -> str:
    """Return SQL that maps ``low`` to 0 and ``high`` to 1, unclipped. A zero range is treated as 1."""
    return f"(({value_expr} - {double_literal(low)}) / {double_literal(high - low or 1.0)})"


@dataclass(frozen=True)
class FeatureStatistics:
    """Statistics of a feature's finite values; median, minimum and maximum are None if it has none."""

    name: str
    value_count: int = 0
    median: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @property
    def scaled(self) -> str:
        """SQL for the imputed and scaled feature. Empty features scale to 0, like constant ones."""
        if not self.value_count:
            return double_literal(0)
        return min_max_scale_sql(
            impute_sql(self.name, self.median), self.minimum, self.maximum
        )


@dataclass(frozen=True)
class Preparation:
    """Medians and ranges fitted on one DataFrame, used to impute and scale it or new data."""

    features: tuple[FeatureStatistics, ...]

    @classmethod
    def fit(cls, frame: DataFrame, columns: Sequence[str]) -> "Preparation":
        """Compute the statistics for all columns together, in two or three scans."""
        stats_by_column = compute_column_order_statistics(frame, columns, _MEDIAN_RANKS)

        def build_feature_statistics(name: str) -> FeatureStatistics:
            if name not in stats_by_column:
                return FeatureStatistics(name)
            stats = stats_by_column[name]
            lower, upper = stats.at_rank
            median = lower if lower == upper else lower / 2 + upper / 2
            return FeatureStatistics(
                name, stats.count, median, stats.minimum, stats.maximum
            )

        return cls(tuple(map(build_feature_statistics, columns)))

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return [feature.name for feature in self.features]

    def select(self, names: Sequence[str]) -> "Preparation":
        """Return a ``Preparation`` with only the named features, in the given order."""
        by_name = {feature.name: feature for feature in self.features}
        return Preparation(tuple(by_name[name] for name in names))

    def without_empty(self) -> "Preparation":
        """Drop the features that had no finite values."""
        return Preparation(
            tuple(feature for feature in self.features if feature.value_count)
        )

    def fill(self, frame: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns and every non-empty feature, imputed but not scaled."""
        imputed_exprs = {
            f.name: impute_sql(f.name, f.median) for f in self.without_empty().features
        }
        return frame.selectExpr(*map(quoted, keep), *to_select_exprs(imputed_exprs))

    def scale(self, frame: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns and every non-empty feature, imputed and scaled."""
        scaled_exprs = {
            feature.name: feature.scaled for feature in self.without_empty().features
        }
        return frame.selectExpr(*map(quoted, keep), *to_select_exprs(scaled_exprs))

    def vector(self) -> Column:
        """Return all features, imputed and scaled, as a single array column."""
        return expr(f"array({', '.join(feature.scaled for feature in self.features)})")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        return create_local_dataframe(spark, map(astuple, self.features), _SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature order, medians and ranges to ``path``, overwriting any existing data."""
        save_rows(spark, map(astuple, self.features), _SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load a ``Preparation`` written by ``save``."""
        return cls(
            tuple(FeatureStatistics(*row) for row in load_rows(spark, _SCHEMA, path))
        )
