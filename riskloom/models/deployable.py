"""A classifier of any family, persisted together with its fitted preprocessing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.boosting import BoostedTrees
from riskloom.models.fitting import Classifier, classify
from riskloom.models.forest import Forest
from riskloom.models.linear import LogisticModel
from riskloom.operators.columns import MissingColumnsError
from riskloom.operators.preparation import Preparation
from riskloom.sources import storage
from riskloom.sources.small_tables import load_rows, save_rows

_MODEL_CLASSES = {
    model_cls.__name__: model_cls for model_cls in (LogisticModel, BoostedTrees, Forest)
}


@dataclass(frozen=True)
class DeployableModel:
    """A classifier with its feature order, medians and ranges."""

    preparation: Preparation
    classifier: Classifier

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` to a DataFrame of raw feature columns."""
        columns = {name.lower() for name in df.columns}
        if missing := [
            name
            for name in self.preparation.without_empty().names
            if name.lower() not in columns
        ]:
            raise MissingColumnsError(
                f"The model needs columns that the table lacks: {', '.join(missing)}"
            )
        return classify(
            self.classifier, df.withColumn("features", self.preparation.vector())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one."""
        model_type = type(self.classifier).__name__
        self.preparation.save(spark, f"{path}/preparation")
        self.classifier.save(spark, f"{path}/{model_type}")
        save_rows(spark, [[model_type]], "kind string", f"{path}/kind")

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``save`` has finished writing a model to ``path``."""
        return storage.exists(spark, f"{path}/kind")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DeployableModel":
        """Load a model of any family written by ``save``."""
        [(model_type,)] = load_rows(spark, "kind string", f"{path}/kind")
        classifier = _MODEL_CLASSES[model_type].load(spark, f"{path}/{model_type}")
        return cls(Preparation.load(spark, f"{path}/preparation"), classifier)
