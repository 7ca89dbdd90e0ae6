"""Supported classifier families, their hyperparameter grids, and the mapping to learner parameters."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Any

from riskloom.functions.draws import DEFAULT_SEED
from riskloom.models.boosting import BoostedTrees
from riskloom.models.fitting import Classifier, TrainingSet
from riskloom.models.forest import Forest
from riskloom.models.linear import LogisticModel
from riskloom.operators.resampling import ClassCounts

Settings = Mapping[str, Any]

NUM_TREES = 100

_SUBSAMPLE_RATE = 0.3


@dataclass(frozen=True)
class Family:
    """A classifier type and its hyperparameter search space.

    Attributes:
        name: The identifier used for saved models.
        title: The display name used in reports.
        learner: The model class.
        grid: The candidate hyperparameter settings. Ties go to the first.
        fixed: Learner parameters shared by all candidates.
        translate: Maps settings and training class counts to the remaining learner parameters.
        while_searching: Parameter overrides applied only during hyperparameter search.
    """

    name: str
    title: str
    learner: type[Classifier]
    grid: tuple[Settings, ...]
    fixed: Mapping[str, Any]
    translate: Callable[[Settings, ClassCounts], Mapping[str, Any]]
    while_searching: Mapping[str, Any] = field(default_factory=dict)

    def parameters(self, settings: Settings, counts: ClassCounts) -> dict[str, Any]:
        """Return all learner parameters for the given settings and training class counts."""
        if not counts.total:
            raise ValueError(
                f"There are no labelled rows to fit the {self.name} model to"
            )
        return {**self.fixed, **self.translate(settings, counts)}

    def fit(self, training: TrainingSet, settings: Settings) -> Classifier:
        """Fit one candidate."""
        return self.learner.fit_all(
            [(training, self.parameters(settings, training.counts))]
        )[0]

    def with_fixed(self, **overrides: Any) -> "Family":
        """Return a copy of this family with the given fixed parameters overridden."""
        return replace(self, fixed={**self.fixed, **overrides})


def grid(**choices: Sequence[Any]) -> tuple[Settings, ...]:
    """Return the Cartesian product of the choices, with the last parameter varying fastest."""
    return tuple(
        dict(zip(choices, values, strict=True)) for values in product(*choices.values())
    )


def _identity_params(settings: Settings, _: ClassCounts) -> Settings:
    return settings


def _regularization_params(settings: Settings, counts: ClassCounts) -> dict[str, Any]:
    # The inverse regularisation strength c multiplies the summed loss, whereas MLlib penalises the mean loss.
    return {
        "regParam": 1 / (settings["c"] * counts.total),
        "elasticNetParam": {"l1": 1.0, "l2": 0.0}[settings["penalty"]],
    }


def _weighting_and_sampling_params(
    settings: Settings, counts: ClassCounts
) -> dict[str, Any]:
    weights = (1.0, 1.0)
    if settings["class_weighted"] and counts.rare:
        weights = (counts.total / 2 / counts.zeros, counts.total / 2 / counts.ones)
    return {
        "row_share": _SUBSAMPLE_RATE if settings["row_sampled"] else 1.0,
        "class_weights": weights,
    }


# The final model trains to full convergence. Predictions stabilise long before the coefficients of
# correlated features do, so hyperparameter search uses a looser tolerance.
LOGISTIC = Family(
    name="logistic",
    title="Logistic Regression",
    learner=LogisticModel,
    grid=grid(penalty=("l1", "l2"), c=(10.0, 1.0, 0.1)),
    fixed={"standardization": False, "maxIter": 1000, "tol": 1e-9},
    translate=_regularization_params,
    while_searching={"tol": 1e-4},
)
BASELINE = replace(LOGISTIC, grid=grid(penalty=["l2"], c=[1.0]))

BOOSTED_BY_DEPTH = Family(
    name="boosted_depth",
    title="xgb",
    learner=BoostedTrees,
    grid=grid(max_depth=(4, 5, 6), min_leaf_weight=(1, 3)),
    fixed={"trees": NUM_TREES, "learning_rate": 0.3},
    translate=_identity_params,
)

BOOSTED_BY_WEIGHTING = Family(
    name="boosted_weighting",
    title="LGBM",
    learner=BoostedTrees,
    grid=grid(class_weighted=(True, False), row_sampled=(True, False)),
    fixed={"trees": NUM_TREES, "learning_rate": 0.1, "max_depth": 5},
    translate=_weighting_and_sampling_params,
)

FOREST = Family(
    name="forest",
    title="rfc",
    learner=Forest,
    grid=grid(min_split_rows=(2, 4)),
    fixed={"trees": NUM_TREES, "seed": DEFAULT_SEED},
    translate=_identity_params,
)

TUNED_FAMILIES = {
    family.name: family
    for family in (LOGISTIC, BOOSTED_BY_DEPTH, BOOSTED_BY_WEIGHTING, FOREST)
}
