"""Logistic regression trained with MLlib, stored as plain weights and scored with SQL expressions."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.concurrency import map_concurrently
from riskloom.functions.sql_text import double_literal
from riskloom.models.fitting import Classifier, FitSpec
from riskloom.sources.small_tables import load_rows, save_rows

_SCHEMA = "intercept double, weights array<double>, objective double"


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted logistic regression. ``objective`` is the final mean loss plus the regularisation term."""

    intercept: float
    weights: list[float]
    objective: float

    @classmethod
    def fit_all(cls, specs: Sequence[FitSpec]) -> list["LogisticModel"]:
        """Fit one model per spec concurrently, passing its parameters to MLlib's ``LogisticRegression``."""

        def fit_model(spec: FitSpec) -> LogisticModel:
            training, params = spec
            model = LogisticRegression(**params).fit(training.rows)
            weights = model.coefficients.toArray().tolist()
            return cls(model.intercept, weights, model.summary.objectiveHistory[-1])

        return map_concurrently(specs[0][0].rows.sparkSession, fit_model, specs)

    def with_probability(self, examples: DataFrame) -> DataFrame:
        terms = (
            f"{double_literal(weight)} * features[{i}]"
            for i, weight in enumerate(self.weights)
        )
        log_odds = " + ".join([double_literal(self.intercept), *terms])
        return examples.withColumn("probability", expr(f"1 / (1 + exp(-({log_odds})))"))

    def save(self, spark: SparkSession, path: str) -> None:
        save_rows(spark, [astuple(self)], _SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        return cls(*load_rows(spark, _SCHEMA, path)[0])
