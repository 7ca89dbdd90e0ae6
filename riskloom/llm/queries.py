"""Queries that run each corpus operator with default settings on a folder's ``documents`` table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, format_string, sha2, size

from riskloom.llm import personal_data, secret_scan, spans
from riskloom.llm.block_naming import exact_duplicate_groups, lower_ascii
from riskloom.llm.decontamination import contamination_report
from riskloom.llm.documents import sample_by_rows, document_key, text_or_empty
from riskloom.llm.language import LanguageProfiles
from riskloom.llm.line_templates import remove_recurring_lines
from riskloom.llm.mentions import generate_synthetic_mentions
from riskloom.llm.packing import pack_documents
from riskloom.llm.sharding import ShardTable
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.toxicity import ToxicityModel
from riskloom.sources.tables import read_repartitioned, read_table
from riskloom.workspace import scratch_path

SHARDS = 64
MAX_LABELS = 1_000_000


def toxicity_scores(
    spark: SparkSession, folder: str, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Score every document for toxicity with a model trained on an 80% split.

    Training samples from at most ``max_labels`` labels, which are broadcast to avoid shuffling text.
    """
    docs = read_repartitioned(spark, folder, "documents")
    held_out = _in_fold(0, folds=5)
    labels = (
        read_table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(sample_by_rows(labels, max_labels)), "doc_id"
    )
    scored = ToxicityModel.fit(labelled).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scored.columns[2:]
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_repartitioned(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint")).drop(
        "key"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    docs = read_table(spark, folder, "documents")
    digest = sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    digests = docs.select(document_key(), digest).dropDuplicates(["key"])
    return exact_duplicate_groups(docs).join(digests, "key").drop("key", "identity")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data spans in every document."""
    docs = read_repartitioned(spark, folder, "documents")
    tagger = personal_data.PersonalDataTagger.fit(generate_synthetic_mentions(docs))
    return _span_report(tagger.find(docs), personal_data.PATTERNS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with profiles trained on a two-thirds split."""
    docs = read_repartitioned(spark, folder, "documents")
    held_out = _in_fold(1, folds=3).alias("held_out")
    return (
        fit_language_profiles(docs)
        .identify(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets in every document."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.generate_labelled_samples(docs))
    return _span_report(model.scan(docs), secret_scan.PATTERNS)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 64 shards in shared scratch space and return them with slot and shard."""
    docs = read_table(spark, folder, "documents")
    return ShardTable.fill(range(SHARDS)).write(docs, scratch_path(spark, "shards"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document without the lines whose template recurs across the corpus."""
    return remove_recurring_lines(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which items of the ``benchmark`` table leak into each document, and where."""
    docs = read_repartitioned(spark, folder, "documents")
    return contamination_report(docs, read_table(spark, folder, "benchmark"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return the pieces with token id checksums."""
    return with_checksums(pack_documents(read_table(spark, folder, "documents"))).drop(
        "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces, after the ``length`` column."""
    return pieces.select(
        *pieces.columns[:3], crc32("ids").alias("ids_crc32"), *pieces.columns[3:]
    )


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit profiles on the ``lang`` labels, holding out a third of the documents for evaluation."""
    return LanguageProfiles.fit(docs.filter(~_in_fold(1, folds=3)))


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _span_report(detections: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Return match counts per pattern, a digest of those spans, and all spans formatted as text."""

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    return detections.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(spans.format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
