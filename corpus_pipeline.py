"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages
but the last only filter rows and preserve the input schema. Null text is treated as empty, nulls in
other columns are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.block_naming import drop_exact_duplicates
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.packing import pack_documents
from riskloom.llm.queries import fit_language_profiles, with_checksums
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.sources.tables import read_repartitioned, read_table
from riskloom.workspace import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language profile fitted on the ``lang`` labels.

    If no profile can be fitted, all documents containing a letter are kept.
    Duplicate rows are either all kept or all dropped.
    """
    return fit_language_profiles(docs).keep_identified(docs)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per group, with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by SimHash (4-word shingles, within 4 bits). Keep one row per cluster, with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item. Duplicate rows are treated alike."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of 512, 1024 or 2048 tokens; return the chunks with their ids."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
