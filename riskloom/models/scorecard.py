"""A logistic model stored as a table of weights and scored with SQL expressions."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql_text import double_literal
from riskloom.models.deployable import DeployableModel
from riskloom.operators.columns import numeric_columns
from riskloom.operators.preparation import impute_sql, min_max_scale_sql
from riskloom.sources.small_tables import create_local_dataframe

INTERCEPT = "intercept"
MAX_TERMS = 1_000


@dataclass(frozen=True, order=True)
class Term:
    """A feature with its imputation value, min-max scaling bounds and weight."""

    feature: str
    fill_value: float
    low: float
    high: float
    weight: float


@dataclass(frozen=True)
class Scorecard:
    """A logistic scorecard that adds ``log_odds``, ``predicted``, ``probability_0`` and ``probability_1``."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scorecard":
        """Build a scorecard from one row per ``Term``, taking the intercept from the ``intercept`` row."""
        rows = df.select("feature", "fill_value", "low", "high", "weight").take(
            MAX_TERMS + 1
        )
        if len(rows) > MAX_TERMS:
            raise ValueError(
                f"A scorecard has at most {MAX_TERMS} rows; is this the right table?"
            )
        return cls(
            intercept=sum(row.weight for row in rows if row.feature == INTERCEPT),
            terms=tuple(sorted(Term(*row) for row in rows if row.feature != INTERCEPT)),
        )

    @classmethod
    def from_model(cls, model: DeployableModel) -> "Scorecard":
        """Convert a trained logistic model and its preprocessing parameters to a scorecard."""
        terms = [
            Term(feature.name, feature.median, feature.minimum, feature.maximum, weight)
            for feature, weight in zip(
                model.preparation.features, model.classifier.weights, strict=True
            )
            if feature.value_count
        ]
        return cls(model.classifier.intercept, tuple(sorted(terms)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a DataFrame in the format that ``from_table`` reads."""
        terms = [*self.terms, Term(INTERCEPT, 1.0, 0.0, 1.0, self.intercept)]
        schema = (
            "feature string, fill_value double, low double, high double, weight double"
        )
        return create_local_dataframe(spark, map(astuple, terms), schema)

    @property
    def features(self) -> list[str]:
        """The names of the input features."""
        return [term.feature for term in self.terms]

    def scaled_inputs(self, df: DataFrame) -> dict[str, str]:
        """Return a SQL expression per feature that imputes and scales it.

        A feature with no numeric column in ``df`` uses its fill value for every row.
        """
        available_columns = set(numeric_columns(df))
        scaled_exprs = {}
        for term in self.terms:
            if term.feature in available_columns:
                imputed_expr = impute_sql(term.feature, term.fill_value)
            else:
                imputed_expr = double_literal(term.fill_value)
            scaled_exprs[term.feature] = min_max_scale_sql(
                imputed_expr, term.low, term.high
            )
        return scaled_exprs

    def score(self, df: DataFrame) -> DataFrame:
        """Score rows that contain raw, unscaled feature values."""
        return self.score_scaled(df, list(self.scaled_inputs(df).values()))

    def score_scaled(self, df: DataFrame, scaled_exprs: Sequence[str]) -> DataFrame:
        """Score rows given one SQL expression per feature for its already scaled value."""
        products = [
            f"{double_literal(term.weight)} * {expr}"
            for term, expr in zip(self.terms, scaled_exprs, strict=True)
        ]
        log_odds = " + ".join([double_literal(self.intercept), *products])
        return df.selectExpr("*", f"{log_odds} AS log_odds").selectExpr(
            "*",
            "int(nanvl(log_odds, 0D) > 0) AS predicted",
            "1 / (1 + exp(log_odds)) AS probability_0",
            "1 / (1 + exp(-log_odds)) AS probability_1",
        )
