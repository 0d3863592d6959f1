"""Sampling, estimation and file assignment have no fixed result but must meet their guarantees."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from rangeloom.operators import sampling, traffic
from rangeloom.operators.generate import generate_pairs
from rangeloom.plans import (
    feeds,
    feeds_sql,
    items,
    items_sql,
    pairs,
    pairs_sql,
    records,
)
from rangeloom.plans import traffic as traffic_plans
from rangeloom.plans.custom_code_sql import USER_COMBINER
from rangeloom.plans.inputs import read_text_records
from rangeloom.plans.traffic_sql import NETWORK_TRAFFIC_SUMMARY
from tests.support import to_multiset, make_df, run_sql, values


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sample_keys_selects_about_ten_percent_of_each_file(spark, data_dir):
    sample_df = records.sample_keys(spark, data_dir)
    lines_df = read_text_records(spark, data_dir).select(*sample_df.columns)
    sampled_rows = to_multiset(sample_df)
    all_rows = to_multiset(lines_df)
    assert sampled_rows <= all_rows
    sample_counts = Counter(file for _, file, _ in sampled_rows)
    for file, row_count in Counter(file for _, file, _ in all_rows).items():
        assert abs(sample_counts[file] - row_count / 10) <= 2 * math.sqrt(row_count)
    assert (
        to_multiset(
            sampling.sample_lines(lines_df.repartition(7, "rec_key"), 0.1, seed=0)
        )
        == sampled_rows
    )


def test_different_seeds_produce_independent_samples(spark):
    lines_df = spark.range(100_000).toDF("line_id")
    overlap_df = sampling.sample_lines(
        sampling.sample_lines(lines_df, 0.5, seed=1), 0.5, seed=2
    )
    assert overlap_df.count() == pytest.approx(25_000, rel=0.03)


def test_split_points_are_keys_at_evenly_spaced_quantiles(spark, data_dir):
    keys = sorted(run_sql(data_dir, pairs_sql.SORTED_PAIRS)["rec_key"].to_pylist())
    splits = sorted(pairs.approx_split_points(spark, data_dir).collect())
    assert [row[:2] for row in splits] == [
        (n, i) for n in (3, 100) for i in range(1, n) if keys
    ]
    for n_partitions, i, boundary in splits:
        start = bisect_left(keys, boundary)
        end = bisect_right(keys, boundary)
        assert start < end
        assert start / len(keys) - 0.005 <= i / n_partitions <= end / len(keys) + 0.005


def test_split_points_are_accurate_when_computed_from_sample(spark):
    row_count, base = 3_000_000, 2**62 + 1
    df = spark.range(row_count).selectExpr(
        "id as line_id", f"{base} + 2 * id as rec_key"
    )
    for _, i, boundary in sampling.split_points(df, [20]).collect():
        assert boundary % 2 == 1
        assert (boundary - base) / 2 / row_count == pytest.approx(i / 20, abs=0.005)


def test_total_order_sort_balances_files_without_splitting_keys(spark, data_dir):
    rows = sorted(pairs.total_order_sort(spark, data_dir).collect())
    assert Counter(row[:3] for row in rows) == to_multiset(
        run_sql(data_dir, pairs_sql.SORTED_PAIRS)
    )
    for row, next_row in pairwise(rows):
        assert 0 <= row.out_file <= next_row.out_file <= 2
        assert row.rec_key != next_row.rec_key or row.out_file == next_row.out_file
    if len(rows) >= 1000:
        max_key_count = max(Counter(row.rec_key for row in rows).values())
        assert (
            max(Counter(row.out_file for row in rows).values())
            <= 0.45 * len(rows) + max_key_count
        )


def test_bucket_statistics_are_range_partitioned_into_three_files(spark, data_dir):
    rows = sorted(pairs.ordered_bucket_stats_job(spark, data_dir).collect())
    assert Counter(row[:-1] for row in rows) == to_multiset(
        run_sql(data_dir, pairs_sql.BUCKET_STATISTICS)
    )
    file_ids = [row.out_file for row in rows]
    assert file_ids == sorted(file_ids)
    assert len(rows) < 100 or set(file_ids) == {0, 1, 2}


def test_key_slice_always_maps_to_same_file(spark, strained, data_dir):
    result_df = items.partition_by_key_fields(spark, data_dir)
    assert to_multiset(result_df.drop("out_file")) == to_multiset(
        run_sql(data_dir, items_sql.LEADING_KEY_FIELDS)
    )
    assert to_multiset(result_df) == to_multiset(
        items.partition_by_key_fields(strained, data_dir)
    )
    assignments = set(to_multiset(result_df.select("key_slice", "out_file")))
    assert len(assignments) == len(dict(assignments))
    assert len(assignments) < 200 or {file_id for _, file_id in assignments} == set(
        range(10)
    )


def test_join_size_estimates_match_exact_sizes(spark, data_dir):
    expected = run_sql(data_dir, feeds_sql.JOIN_SUITE_JOB).drop_columns("n_keys")
    assert to_multiset(feeds.approx_join_sizes(spark, data_dir)) == to_multiset(
        expected
    )


def test_small_networks_have_exact_client_estimates(spark, data_dir):
    expected = run_sql(data_dir, NETWORK_TRAFFIC_SUMMARY).select(
        ["network", "n_clients"]
    )
    assert to_multiset(
        traffic_plans.approx_clients_per_network(spark, data_dir)
    ) == to_multiset(expected)


def test_large_network_client_estimate_is_accurate_and_ignores_duplicates(
    spark, strained
):
    def estimate_clients(session, copies):
        log_df = session.range(200_000 * copies).selectExpr(
            "printf('%08x x', id % 200000) as line"
        )
        schema = "range_begin long, range_end long, network string"
        ranges_df = make_df(session, [(0, 2**20, "net")] * copies, schema)
        return traffic.client_sketches(log_df, ranges_df).first().approx_clients

    assert (
        estimate_clients(spark, 1)
        == estimate_clients(strained, 2)
        == pytest.approx(200_000, rel=0.03)
    )


def test_hot_clients_are_detected_and_counted_within_tolerance(spark, data_dir):
    exact = dict(
        to_multiset(
            run_sql(data_dir, USER_COMBINER).select(["address", "n_requests"])
        ).keys()
    )
    estimates = dict(traffic_plans.approx_hot_clients(spark, data_dir).collect())
    tolerance = 0.001 * sum(exact.values())
    assert {addr for addr, n in exact.items() if n >= 2 * tolerance} <= estimates.keys()
    assert all(
        exact[addr] >= tolerance >= abs(n - exact[addr])
        for addr, n in estimates.items()
    )


def test_hot_client_sampling_rate_increases_for_sparse_requests(spark):
    client_expr = "printf('%08x x', if(id % 300 = 0, 7, id + 1000))"
    log_df = spark.range(1_500_000).selectExpr(
        "id as line_id", f"if(id % 100 = 0, {client_expr}, '') line"
    )
    ((address, estimate),) = sampling.find_hot_clients(log_df, share=0.1).collect()
    assert address == 7
    assert estimate == pytest.approx(5_000, abs=0.05 * 15_000)


def test_generated_values_are_uniform_and_deterministic_per_seed(spark, strained):
    def generate_df(session, seed):
        blocks = [("one", 0, 70_000), ("two", 60_000, 20_000)]
        blocks_df = make_df(session, blocks, "file_name string, start long, count long")
        return generate_pairs(blocks_df, seed)

    bucket_counts = Counter(
        values(generate_df(spark, 1).selectExpr("rec_value div 536870912"))
    )
    assert sorted(bucket_counts) == [0, 1, 2, 3]
    assert all(n == pytest.approx(22_500, rel=0.03) for n in bucket_counts.values())
    assert (
        to_multiset(generate_df(spark, 1))
        == to_multiset(generate_df(strained, 1))
        != to_multiset(generate_df(spark, 2))
    )
