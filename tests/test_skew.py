"""Hot keys are distributed across tasks, and results match plain joins and window functions."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    row_number,
    spark_partition_id,
    when,
)

from rangeloom import settings
from rangeloom.operators import windows
from rangeloom.operators.generate import expand_spans
from rangeloom.operators.graphs import connected_components, with_roots
from rangeloom.operators.skew import HotKeys, lookup_join, salted_join, with_group_max
from tests.support import to_multiset, make_df, physical_plan, values


def create_skewed_df(session):
    """Create 600 rows: a third with one hot key, a sixth with null keys, the rest in small groups."""
    key_expr = "case when id % 3 = 0 then 'hot' when id % 6 = 1 then null else string(id div 9) end"
    return session.range(0, 600, 1, 6).selectExpr(
        f"{key_expr} as key", "id", "hash(id) % 50 as value"
    )


def get_largest_partition_fraction(df):
    partition_sizes = Counter(values(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sampling_detects_only_the_hot_key(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id) as key")
    _, hot_df = HotKeys.find([df], ["key"]).split(df)
    assert values(hot_df.distinct()) == [-1]


def test_hot_key_count_is_not_capped(strained):
    df = strained.range(12_000 * 13).selectExpr("id div 13 as key")
    non_hot_df, _ = HotKeys.find([df], ["key"]).split(df)
    assert non_hot_df.isEmpty()


def test_many_to_many_join_distributes_high_fanout_key(spark):
    df = spark.range(0, 1500, 1, 4).selectExpr("id div 1500 as key", "id")
    joined_df = salted_join(df, df.toDF("key", "other"), ["key"], many_to_many=True)
    partition_sizes = values(
        joined_df.groupBy(spark_partition_id()).count().select("count")
    )
    assert sum(partition_sizes) == 1500**2 > 2 * max(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    left_df = create_skewed_df(strained)
    right_rows = [
        ("hot", 1),
        ("hot", 1),
        (None, 2),
        *[("3", number) for number in range(40)],
    ]
    right_df = make_df(strained, right_rows, "key string, other long")
    assert to_multiset(salted_join(left_df, right_df, ["key"], how)) == to_multiset(
        left_df.join(right_df, "key", how)
    )


def test_joins_and_sorts_distribute_duplicate_rows_across_partitions(strained):
    df = strained.range(0, 2000, 1, 40).selectExpr("'same' as key")
    assert get_largest_partition_fraction(salted_join(df, df.limit(1), ["key"])) < 0.5
    assert get_largest_partition_fraction(windows.sort_evenly(df, ["key"], 5)) < 0.5


def test_large_span_is_expanded_across_multiple_tasks(spark):
    expanded_df = expand_spans(
        make_df(spark, [(5, 2_000_000)], "start long, n long"), "start", "n", "x"
    )
    partition_sizes_df = expanded_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1_000_000
    assert expanded_df.selectExpr("min(x)", "max(x)", "count(x)").first() == (
        5,
        2_000_004,
        2_000_000,
    )


def test_broadcast_decision_uses_measured_size_not_estimate(spark):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "100000")
    df = session.range(10)
    for copies, is_broadcast in ((10, True), (10_000, False)):
        lookup_df = df.selectExpr("id", f"explode(sequence(1, {copies}))")
        assert (
            "Broadcast" in physical_plan(lookup_join(df, lookup_df, ["id"]))
        ) == is_broadcast


def test_group_max_matches_window_function(strained):
    df = create_skewed_df(strained)
    expected_df = df.withColumn("top", F.max("value").over(Window.partitionBy("key")))
    actual_df = with_group_max(df, ["key"], col("value"), "top")
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert "Broadcast" not in physical_plan(actual_df)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbers_match_window_function(any_session, group):
    df = create_skewed_df(any_session)
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*group)
    expected_df = df.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    assert to_multiset(
        windows.number_rows(df, order_by, group, size="n")
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_match_window_functions(any_session, group):
    df = create_skewed_df(any_session)
    sparse_col = when(col("id") % 200 == 51, col("value"))
    actual = windows.OrderedGroups.of(df, group, ["id"]).with_values(
        so_far=windows.running_sum("value"),
        overall=windows.group_sum("value"),
        record=windows.max_before(sparse_col),
        last=windows.previous_row("value"),
    )
    window = Window.partitionBy(*group).orderBy("id")
    expected_df = df.select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*group)),
        F.max(sparse_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("value").over(window),
    )
    assert to_multiset(
        actual.rows.withColumn("last", col("last.value"))
    ) == to_multiset(expected_df)


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path_nodes = Random(5).sample(range(2000), 2000)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (2000, leaf) for leaf in range(2000, 3000)
    ]
    edges_df = make_df(session, edges, "left long, right long")
    components_df = connected_components(session.range(3003).toDF("node"), edges_df)
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    expected = [
        (0, 1999, 2000),
        (2000, 2999, 1000),
        *((n, n, 1) for n in (3000, 3001, 3002)),
    ]
    assert sorted(row[1:] for row in stats_df.collect()) == expected


def test_with_roots_computes_roots_and_depths_of_forest(strained):
    parents = {0: None, 100: None} | {node: node - 1 for node in range(1, 20)}
    parents |= {node: 100 for node in range(101, 140)}
    actual_df = with_roots(make_df(strained, parents.items(), "node long, parent long"))
    assert to_multiset(actual_df.select("node", "root", "depth")) == Counter(
        (node, 0, node) if node < 100 else (node, 100, int(node > 100))
        for node in parents
    )
