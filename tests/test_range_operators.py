"""Test range joins and range-list operators against brute-force results."""

from collections import Counter, defaultdict
from ipaddress import IPv4Address, summarize_address_range
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rangeloom.functions.addresses import MAX_ADDRESS, AddressPartitioner
from rangeloom.functions.range_keys import KeyFormat
from rangeloom.operators import access_log, range_lists, range_structure
from rangeloom.operators.range_join import (
    NetworkIndex,
    narrowest_ranges,
    range_join,
    tiling_blocks,
)
from rangeloom.settings import BROADCAST_BYTES
from tests.support import to_multiset, make_df, make_lines_df, physical_plan, values

RANGES_SCHEMA = "range_id long, range_begin long, range_end long, network string"
edges = st.integers(0, MAX_ADDRESS) | st.builds(
    lambda bits, offset: min(max(2**bits + offset, 0), MAX_ADDRESS),
    st.integers(0, 32),
    st.integers(-2, 2),
)


def random_ranges(crowded: bool) -> list[tuple]:
    rng = Random(3)
    bounds = [
        (0, MAX_ADDRESS),
        (0, 0),
        (MAX_ADDRESS, MAX_ADDRESS),
        (10, 20),
        (10, 20),
        (0, 100),
    ]
    for bits in range(33):
        begin = rng.randrange(2**32)
        bounds.append((begin, min(begin + rng.randrange(2**bits), MAX_ADDRESS)))
    if crowded:
        bounds += [(5000 - i % 90, 5100 + i % 70) for i in range(300)]
    return [
        (range_id, *pair, f"net {range_id % 7}") for range_id, pair in enumerate(bounds)
    ]


def get_boundary_addresses(ranges: list[tuple]) -> list[int]:
    candidates = {
        addr for _, begin, end, _ in ranges for addr in (begin - 1, begin, end, end + 1)
    }
    return sorted(addr for addr in candidates if 0 <= addr <= MAX_ADDRESS)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.sets(st.tuples(edges, edges).map(sorted).map(tuple), min_size=20))
def test_tiling_blocks_cover_each_range_exactly(spark, bounds):
    bounds = bounds | {(0, MAX_ADDRESS), (1, MAX_ADDRESS - 1)}
    blocks_by_range = defaultdict(list)
    for begin, end, block_id in tiling_blocks(
        make_df(spark, bounds, "range_begin long, range_end long")
    ).collect():
        prefix, bits = divmod(block_id, 32)
        blocks_by_range[begin, end].append((prefix << bits, (prefix + 1) << bits))
    assert blocks_by_range.keys() == bounds
    for (begin, end), blocks in blocks_by_range.items():
        blocks.sort()
        assert (blocks[0][0], blocks[-1][1]) == (begin, end + 1)
        assert all(block[1] == next_block[0] for block, next_block in pairwise(blocks))
        assert len(blocks) <= 224


@pytest.mark.parametrize("crowded", [False, True])
def test_range_joins_match_brute_force(any_session, crowded):
    ranges = random_ranges(crowded)
    addresses = get_boundary_addresses(ranges)
    matches = {
        addr: [row for row in ranges if row[1] <= addr <= row[2]] for addr in addresses
    }
    ranges_df = make_df(any_session, ranges, RANGES_SCHEMA)
    distinct_df = make_df(any_session, [(addr,) for addr in addresses], "address long")
    skewed_addrs = addresses + [20] * 40

    joined_df = range_join(
        make_df(any_session, [(addr,) for addr in skewed_addrs], "address long"),
        ranges_df,
    )
    assert to_multiset(joined_df) == Counter(
        (addr, *row) for addr in skewed_addrs for row in matches[addr]
    )
    assert to_multiset(NetworkIndex(ranges_df).join(distinct_df)) == Counter(
        {(addr, row[3]) for addr in addresses for row in matches[addr]}
    )
    assert to_multiset(narrowest_ranges(distinct_df, ranges_df)) == Counter(
        (addr, *min(matches[addr], key=lambda row: (row[2] - row[1], row[0])))
        for addr in addresses
    )


def test_small_range_list_is_broadcast_without_shuffle(spark):
    points_df = spark.range(1000).toDF("address")
    plan = physical_plan(
        range_join(points_df, make_df(spark, random_ranges(False), RANGES_SCHEMA))
    )
    assert "BroadcastHashJoin" in plan
    assert " Exchange" not in plan


def test_wide_ranges_are_broadcast_and_narrow_ranges_are_shuffled(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "20000")
    narrow_ranges = [(100 + i, 999 * i, 999 * i + 1500, "narrow") for i in range(400)]
    ranges = random_ranges(crowded=False) + narrow_ranges
    addresses = get_boundary_addresses(ranges)
    points_df = make_df(session, [(addr,) for addr in addresses], "address long")
    joined_df = NetworkIndex(make_df(session, ranges, RANGES_SCHEMA)).join(points_df)
    assert all(
        join in physical_plan(joined_df)
        for join in ("BroadcastHashJoin", "SortMergeJoin")
    )
    expected = [
        (addr, *row) for addr in addresses for row in ranges if row[1] <= addr <= row[2]
    ]
    assert to_multiset(joined_df) == Counter(
        {(match[0], match[-1]) for match in expected}
    )
    assert to_multiset(
        range_join(points_df, make_df(session, ranges, RANGES_SCHEMA))
    ) == Counter(expected)


def test_range_list_above_threshold_is_not_broadcast(strained):
    points_df = strained.range(1000).toDF("address")
    plan = physical_plan(
        range_join(points_df, make_df(strained, random_ranges(False), RANGES_SCHEMA))
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize("count", [1, 3, 4, 10])
def test_clipped_spans_cover_range_without_overlap(spark, count):
    width = 2**32 // count
    bounds = [(0, MAX_ADDRESS)]
    bounds += [
        (width + a, width + b) for a in (-2, 0, 1) for b in (-1, 0, 1, 2) if a <= b
    ]
    bounds = [pair for pair in bounds if pair[1] <= MAX_ADDRESS]
    ranges_df = make_df(spark, bounds, "range_begin long, range_end long")
    spans = defaultdict(list)
    for row in range_lists.clip_to_slices(
        ranges_df, AddressPartitioner(count)
    ).collect():
        spans[row.range_begin, row.range_end].append((row.span_begin, row.span_end))
    assert len(spans[0, MAX_ADDRESS]) == count
    for pair in bounds:
        assert (spans[pair][0][0], spans[pair][-1][1]) == pair
        assert all(
            span[1] + 1 == next_span[0] for span, next_span in pairwise(spans[pair])
        )


@pytest.mark.parametrize(
    "keys", [KeyFormat(), KeyFormat("^", "_"), KeyFormat("*", "\\")]
)
def test_key_encoding_round_trips(spark, keys):
    requests_df = make_df(spark, [(0x7F000001, "re\tst")], "address long, rest string")
    ranges_df = make_df(spark, [(0, 0x7F000001, MAX_ADDRESS, "net")], RANGES_SCHEMA)
    encoded_df = range_lists.encode_keys(requests_df, ranges_df, keys).orderBy(
        "out_key"
    )
    lines_df = encoded_df.selectExpr("concat(out_key, '\\t', out_value) as line")
    assert range_lists.decode_keys(lines_df, keys).drop("line").collect() == [
        ("range", None, 0x7F000001, MAX_ADDRESS, None, None, "net"),
        ("point", 0x7F000001, None, None, None, None, "re\tst"),
    ]


def test_cidr_blocks_match_standard_library(spark):
    ranges = random_ranges(crowded=False)
    blocks_df = range_lists.cidr_blocks(make_df(spark, ranges, RANGES_SCHEMA))
    assert to_multiset(blocks_df.select("range_id", "cidr")) == Counter(
        (range_id, str(prefix))
        for range_id, begin, end, _ in ranges
        for prefix in summarize_address_range(IPv4Address(begin), IPv4Address(end))
    )


def test_reversed_ranges_can_be_dropped_instead_of_swapped(spark):
    lines_df = make_lines_df(
        spark, ["0.0.0.9:0.0.0.1\tx", "0.0.0.1:0.0.0.9\ty", "junk"]
    )
    assert values(range_lists.validate_ranges(lines_df).select("range_begin")) == [
        1,
        1,
        None,
    ]
    filtered_df = range_lists.validate_ranges(lines_df, drop_reversed=True)
    assert values(filtered_df.select("status")) == ["ok", "invalid key"]


def test_split_log_lines_skip_length_check(spark):
    records_df = make_df(
        spark, [("1.2.3.4", "rest"), ("x", "rest")], "rec_key string, rec_value string"
    )
    parsed_df = access_log.parse_split_log(records_df).select(
        "address", "rest", "reject_reason"
    )
    assert parsed_df.collect() == [
        (0x01020304, "rest", None),
        (None, None, "bad address"),
    ]


def test_range_can_span_entire_address_space(spark):
    ranges_df = make_df(
        spark, [(1, 0, MAX_ADDRESS, "all"), (2, 1, MAX_ADDRESS, "most")], RANGES_SCHEMA
    )
    assert sorted(range_structure.build_disjoint_segments(ranges_df).collect()) == [
        (0, 0, 1, "all"),
        (1, MAX_ADDRESS, 2, "most"),
    ]
    assert sorted(range_structure.build_hierarchy(ranges_df).collect()) == [
        (0, MAX_ADDRESS, None, None, 0, 0, MAX_ADDRESS),
        (1, MAX_ADDRESS, 0, MAX_ADDRESS, 1, 0, MAX_ADDRESS),
    ]


def test_deeply_nested_ranges_avoid_quadratic_pair_enumeration(spark):
    depth = 20_000
    ranges_df = spark.range(depth).selectExpr(
        "id as range_id",
        "id as range_begin",
        f"{2 * depth} - id as range_end",
        "'one' as network",
    )
    hierarchy_df = range_structure.build_hierarchy(ranges_df)
    assert hierarchy_df.where("depth = range_begin and root_begin = 0").count() == depth
    assert range_structure.find_conflicts(ranges_df).isEmpty()
    assert range_structure.build_disjoint_segments(ranges_df).count() == 2 * depth
    assert (
        range_structure.overlap_depths(ranges_df).where("n_ranges = 1").count() == depth
    )
