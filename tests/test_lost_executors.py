"""Plans for large, skewed data return the same rows despite repeated loss of intermediate output."""

import pytest

from rangeloom.plans import (
    attribution,
    attribution_sql,
    feeds,
    feeds_sql,
    ranges,
    ranges_sql,
    records,
    records_sql,
)
from tests.support import to_multiset, losing_executors, run_sql

QUERIES = {
    "range join": (attribution.attribute_log_job, attribution_sql.ATTRIBUTE_LOG_JOB),
    "salted join": (feeds.outer_join_job, feeds_sql.OUTER_JOIN_JOB),
    "window in pieces": (records.number_duplicates, records_sql.NUMBER_DUPLICATES),
    "graph": (ranges.linked_network_groups, ranges_sql.LINKED_NETWORK_GROUPS),
}


@pytest.mark.parametrize("plan", QUERIES)
def test_executor_loss_does_not_drop_or_duplicate_rows(strained, odd_dir, plan):
    query, sql = QUERIES[plan]
    with losing_executors(strained):
        actual = to_multiset(query(strained, odd_dir))
    assert actual == to_multiset(run_sql(odd_dir, sql))
