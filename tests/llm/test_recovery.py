"""Tests that results are unchanged when shuffle output is lost and recomputed."""

import pytest

import corpus_pipeline
from riskloom.llm import queries
from tests.lost_shuffles import losing_shuffles
from tests.support import get_data_dir, collect_sorted_rows

SHUFFLING_JOBS = [
    queries.exact_duplicates,
    queries.secret_spans,
    queries.sharded_documents,
    queries.documents_without_boilerplate,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_loss(spark, job):
    data_dir = get_data_dir("sf0.001")
    expected = collect_sorted_rows(job(spark, data_dir))
    with losing_shuffles(spark) as affected_job_ids:
        assert collect_sorted_rows(job(spark, data_dir)) == expected
    assert affected_job_ids
