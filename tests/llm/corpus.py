"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.sources.small_tables import create_local_dataframe

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "score",
    "kept",
    "slot",
    "shard",
    "spans",
    "count",
    "_salt",
    "a.b",
)

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]


def generate_text(seed: int, num_words: int, vocabulary: int = 3_000) -> str:
    """Generate seeded random text from synthetic two-syllable words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        _SYLLABLES[n // len(_SYLLABLES)] + _SYLLABLES[n % len(_SYLLABLES)]
        for n in word_ids
    )


# Null, empty, blank and very long texts, a duplicate row, null IDs and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, generate_text(9004, 120_000)),
    (9005, "x" * 70_000),
    (9006, generate_text(9006, 30)),
    (9006, generate_text(9006, 30)),
    (None, generate_text(9007, 30)),
    (None, generate_text(9008, 30)),
    (9009, "Üñí 😀 côdé \x00 İ ǅ 中文 " + generate_text(9009, 30)),
    (9009, generate_text(9010, 30)),
]


def create_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with ID, text, ``extra_schema`` and clashing columns."""
    df = create_local_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
