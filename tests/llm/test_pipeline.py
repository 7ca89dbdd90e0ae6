"""End-to-end tests from documents to packed pieces, with a synthetic case for each pipeline stage."""

import corpus_pipeline
from riskloom.llm.documents import document_key, filter_documents_by_key
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.workspace import materialise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    get_physical_plan,
    generate_text,
)

BENCHMARK_TEXT = generate_text(500, 30)


def write_tables(spark, data_dir, rows):
    create_documents(spark, rows, ", lang string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    original = generate_text(600, 3_000)
    rows = [(n, generate_text(n, 60)) for n in range(40)] + [
        row for row in EDGE_CASE_ROWS if row[0] != 9004
    ]
    rows += [
        (101, "Это другой язык"),
        (102, generate_text(1, 60).upper()),
        (103, original),
    ]
    rows += [
        (104, f"{original} more"),
        (105, f"{generate_text(700, 40)} {BENCHMARK_TEXT}"),
    ]
    write_tables(
        spark,
        tmp_path,
        [(n, text, "zz" if n in range(30) else None) for n, text in rows],
    )
    docs = source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")

    remaining_rows, dropped_ids_by_stage = docs.collect(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.dtypes == source_df.dtypes
        output_rows = docs.collect()
        for row in output_rows:
            remaining_rows.remove(row)
        dropped_ids_by_stage.append(sorted(row.doc_id for row in remaining_rows))
        remaining_rows = output_rows
    assert dropped_ids_by_stage == [
        [101, 9001, 9002, 9003, 9005],
        [1, 9006],
        [104],
        [105],
    ]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert pieces.filter("start = 0").count() == len(remaining_rows)


def test_filter_by_key_partially_deduplicates_documents_before_single_shuffle(spark):
    docs = materialise(create_documents(spark, EDGE_CASE_ROWS[:3]), "documents")
    # Never executed; the range is only this large to prevent a broadcast join.
    keys = (
        spark.range(10**12)
        .selectExpr("id AS doc_id", "'' AS text")
        .select(document_key())
    )
    keys = keys.union(materialise(docs.select(document_key()), "keys"))
    _, documents_subplan, _ = get_physical_plan(
        filter_documents_by_key(docs, keys)
    ).split("Exchange")
    assert "partial_first" in documents_subplan


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.count() == 0 and "sequence_id" in pieces.columns
