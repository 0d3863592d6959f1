"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from rangeloom.plans import feeds, traffic
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (traffic.slice_load, "line:string"),
        (traffic.network_daily_traffic, "line:string"),
        (feeds.join_coverage, "rec_key:string"),
        (feeds.approx_join_sizes, "rec_key:string"),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, query, columns):
    plan = physical_plan(query(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}


def test_top_clients_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(traffic.top_clients_per_network(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(network.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_outer_join_shuffles_each_dataset_and_its_keys_once(spark, small_dir):
    assert physical_plan(feeds.unpivot_join(spark, small_dir)).count("Exchange") == 4
