"""Rebalance binary classes by adding synthetic rows and flagging rows for removal.

Samplers take *examples*: ``row_id`` (a unique bigint), ``label`` (0 or 1) and ``features`` (an
array of finite doubles). Random draws depend only on ids and the seed, so results are reproducible.

The methods are SMOTE (Chawla et al., 2002), Tomek links (Tomek, 1976), edited nearest neighbours
(Wilson, 1972) and their combinations (Batista et al., 2004).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.draws import (
    DEFAULT_SEED,
    random_hash,
    uniform_fraction,
    uniform_index,
)
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.neighbours import (
    nearest_cross_class_neighbours,
    nearest_neighbours,
)
from riskloom.operators.ranking import add_row_number
from riskloom.operators.splits import exact_sample_condition
from riskloom.workspace import checkpoint

SMOTE_NEIGHBOURS = 5
ENN_NEIGHBOURS = 3
PARTIAL_SAMPLING_RATIO = 0.5

# Synthetic rows are numbered independently of the originals, so rows need a composite key.
ROW_KEY = ("synthetic", "row_id")

_SAMPLES_PER_TASK = 200_000


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for label 0 and label 1."""

    zeros: int
    ones: int

    @classmethod
    def of(cls, examples: DataFrame) -> "ClassCounts":
        """Count the rows of each class in one pass."""
        return cls(
            *examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )

    @property
    def total(self) -> int:
        """The total number of rows."""
        return self.zeros + self.ones

    @property
    def rare_label(self) -> int:
        """The minority class label, or 1 if the classes are the same size."""
        return int(self.ones <= self.zeros)

    @property
    def rare(self) -> int:
        """The size of the minority class."""
        return min(self.zeros, self.ones)

    def shortfall(self, ratio: float) -> int:
        """Return how many synthetic rows are needed to reach the minority-to-majority ``ratio``.

        Returns 0 if there are fewer than two minority rows to interpolate between.
        """
        target_count = int(ratio * (self.total - self.rare))
        return max(target_count - self.rare, 0) if self.rare >= 2 else 0


def oversample(
    examples: DataFrame,
    ratio: float = PARTIAL_SAMPLING_RATIO,
    seed: int = DEFAULT_SEED,
    recall: float = 1.0,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Oversample the minority class with SMOTE to ``ratio`` times the size of the majority class.

    Each synthetic row is interpolated by a random fraction (``gap``) from a random minority row (``base_id``)
    towards one of its nearest minority neighbours (``neighbour_id``). Synthetic rows are numbered from 1.
    """
    counts = counts or ClassCounts.of(examples)
    originals = examples.selectExpr(
        "false AS synthetic",
        "row_id",
        "label",
        "bigint(NULL) AS base_id",
        "bigint(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        "features",
    )
    num_synthetic = counts.shortfall(ratio)
    if not num_synthetic:
        return originals

    minority = checkpoint(
        examples.filter(f"label = {counts.rare_label}").selectExpr(
            "row_id AS base_id", "label", "features"
        )
    )
    base_rows = nearest_neighbours(
        minority, ["base_id"], SMOTE_NEIGHBOURS, recall=recall
    )
    neighbour_features = minority.selectExpr(
        "base_id AS neighbour_id", "features AS partner"
    )
    synthetic_ids = examples.sparkSession.range(
        1, num_synthetic + 1, 1, -(-num_synthetic // _SAMPLES_PER_TASK)
    )
    random_draws = synthetic_ids.select(
        "id",
        uniform_index("id", "base", seed, counts.rare) + 1,
        uniform_fraction("id", "neighbour", seed),
        uniform_fraction("id", "gap", seed),
    ).toDF("row_id", "position", "pick", "gap")
    base_positions = add_row_number(minority.select("base_id"), "position", ["base_id"])
    # Force sort-merge joins: Spark underestimates the size of array-derived tables and may broadcast them.
    synthetic = (
        random_draws.join(base_positions.hint("merge"), "position")
        .join(base_rows.hint("merge"), "base_id")
        .selectExpr(
            "*", "neighbours[int(pick * size(neighbours))].base_id AS neighbour_id"
        )
        .join(neighbour_features.hint("merge"), "neighbour_id")
        .selectExpr(
            "true AS synthetic",
            "row_id",
            "label",
            "base_id",
            "neighbour_id",
            "gap",
            "zip_with(features, partner, (a, b) -> a + gap * (b - a)) AS features",
        )
    )
    return originals.unionByName(synthetic)


def undersample(examples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``kept``, true for all minority rows and a random majority sample of exactly the same size."""
    counts = ClassCounts.of(examples)
    return examples.withColumn(
        "kept", _undersample_condition(examples, counts, counts.rare, seed)
    )


def find_tomek_links(
    examples: DataFrame, keys: Sequence[str], recall: float = 1.0, first_label: int = 1
) -> DataFrame:
    """Find pairs of mutual nearest neighbours with different labels.

    Returns ``one`` and ``zero``, the keys of the rows with those labels, and their ``distance``.
    Both rows of a link emit the same pair, so links are the pairs that occur twice. The search
    starts from ``first_label`` and is cheapest when that is the minority or oversampled class.
    """
    row_key = f"struct({', '.join(keys)})"
    neighbour_key = f"struct({', '.join(f'nearest.{key} AS {key}' for key in keys)})"
    return (
        nearest_cross_class_neighbours(
            examples.select(*keys, "label", "features"),
            keys,
            "label",
            first_label,
            recall=recall,
        )
        .selectExpr("*", "get(neighbours, 0) AS nearest")
        .filter("nearest.label != label")
        .groupBy(
            expr(f"IF(label = 1, {row_key}, {neighbour_key}) AS one"),
            expr(f"IF(label = 1, {neighbour_key}, {row_key}) AS zero"),
        )
        .agg(expr("count(1) AS mentions"), expr("min(nearest.distance) AS distance"))
        .filter("mentions = 2")
        .drop("mentions")
    )


def apply_edited_nearest_neighbours(
    examples: DataFrame, keys: Sequence[str], recall: float = 1.0
) -> DataFrame:
    """Add ``agreeing``, the number of nearest neighbours with the row's label, and ``kept``, true if all match."""
    with_neighbours = nearest_neighbours(
        examples, keys, ENN_NEIGHBOURS, carry=["label"], recall=recall
    )
    return (
        with_neighbours.selectExpr(
            "*", "size(filter(neighbours, n -> n.label = label)) AS agreeing"
        )
        .selectExpr("*", "agreeing = size(neighbours) AS kept")
        .drop("neighbours")
    )


def oversample_and_undersample(
    examples: DataFrame,
    seed: int = DEFAULT_SEED,
    recall: float = 1.0,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Oversample the minority class to half the majority's size, then undersample the majority to match."""
    counts = counts or ClassCounts.of(examples)
    oversampled = oversample(examples, PARTIAL_SAMPLING_RATIO, seed, recall, counts)
    sample_size = counts.rare + counts.shortfall(PARTIAL_SAMPLING_RATIO)
    return oversampled.withColumn(
        "kept", _undersample_condition(examples, counts, sample_size, seed)
    )


def oversample_and_unlink(
    examples: DataFrame,
    seed: int = DEFAULT_SEED,
    recall: float = 1.0,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Apply SMOTE-Tomek: oversample to a 1:1 ratio and flag rows in Tomek links for removal."""
    counts = counts or ClassCounts.of(examples)
    oversampled = checkpoint(oversample(examples, 1.0, seed, recall, counts))
    links = find_tomek_links(oversampled, ROW_KEY, recall, counts.rare_label)
    linked_rows = links.selectExpr("inline(array(one, zero))", "false AS kept")
    return oversampled.join(
        broadcast_if_small(linked_rows), list(ROW_KEY), "left"
    ).fillna({"kept": True})


def oversample_and_edit(
    examples: DataFrame,
    seed: int = DEFAULT_SEED,
    recall: float = 1.0,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Apply SMOTE-ENN: oversample to a 1:1 ratio and set ``kept`` if all nearest neighbours share the label."""
    oversampled = checkpoint(oversample(examples, 1.0, seed, recall, counts))
    return apply_edited_nearest_neighbours(oversampled, ROW_KEY, recall).drop(
        "agreeing"
    )


# Each sampler returns the output of ``oversample`` with an added ``kept`` column.
SAMPLERS: dict[str, Callable[..., DataFrame]] = {
    "SMOTE": oversample_and_undersample,
    "SMOTETOMEK": oversample_and_unlink,
    "SMOTEENN": oversample_and_edit,
}


def rebalance(
    examples: DataFrame,
    sampler: str,
    seed: int = DEFAULT_SEED,
    recall: float = 1.0,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Apply one of the ``SAMPLERS`` by name and return only the rows it keeps."""
    if sampler not in SAMPLERS:
        raise ValueError(
            f"Unknown sampler {sampler!r}; choose from {', '.join(SAMPLERS)}"
        )
    flagged = SAMPLERS[sampler](examples, seed, recall, counts)
    return flagged.filter("kept").select(*ROW_KEY, "label", "features")


def max_resampled_rows(sampler: str, counts: ClassCounts) -> int:
    """Return an upper bound on the number of rows ``rebalance`` outputs for these class counts."""
    if sampler == "SMOTE":
        return 2 * (counts.rare + counts.shortfall(PARTIAL_SAMPLING_RATIO))
    return counts.total + counts.shortfall(1.0)


def _undersample_condition(
    examples: DataFrame, counts: ClassCounts, sample_size: int, seed: int
) -> Column:
    """Build a predicate that selects all minority rows and ``sample_size`` random majority rows."""
    is_minority = expr(f"label = {counts.rare_label}")
    sampling_hash = random_hash("row_id", "undersample", seed)
    return is_minority | exact_sample_condition(
        examples.filter(~is_minority), sampling_hash, str(sample_size)
    )
