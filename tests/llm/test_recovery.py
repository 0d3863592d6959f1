"""Test that operators with shuffles return the same rows after repeated intermediate data loss."""

import pytest

import corpus_pipeline
from rangeloom.llm.queries import exact_repeats, fuzzy_passages
from tests.support import losing_executors


@pytest.mark.parametrize("query", [corpus_pipeline.run, exact_repeats, fuzzy_passages])
def test_executor_loss_does_not_change_results(spark, small_dir, query):
    with losing_executors(spark):
        rows = query(spark, small_dir).collect()
    assert sorted(rows) == sorted(query(spark, small_dir).collect())
