"""Tests for filtering out addresses that cannot match any range before the join shuffle."""

from random import Random

from rangeloom.operators import range_join
from rangeloom.operators.coverage import CoverageBitmap
from tests.support import make_df, count_shuffles, values

MAX_IPV4_ADDRESS = 2**32 - 1
BOUNDS_SCHEMA = "range_begin long, range_end long"


def test_bitmap_contains_exactly_the_cells_overlapping_a_range(spark):
    rng = Random(0)
    bounds = [(0, 0), (MAX_IPV4_ADDRESS, MAX_IPV4_ADDRESS), (1 << 14, (3 << 14) - 1)]
    for _ in range(200):
        begin = rng.randrange(MAX_IPV4_ADDRESS)
        bounds.append(
            (
                begin,
                min(MAX_IPV4_ADDRESS, begin + rng.randrange(2 ** rng.randrange(25))),
            )
        )
    offsets = (-(2**14), -256, -1, 0, 1, 256, 2**14, 2**16)
    addresses = {
        min(max(bound + offset, 0), MAX_IPV4_ADDRESS)
        for pair in bounds
        for bound in pair
        for offset in offsets
    }
    expected = {
        address
        for address in addresses
        for low, high in bounds
        if low >> 8 <= address >> 8 <= high >> 8
    }
    points_df = make_df(
        spark, [(address,) for address in [*addresses, None]], "address long"
    )
    filtered_df = CoverageBitmap(make_df(spark, bounds, BOUNDS_SCHEMA)).screen(
        points_df
    )
    assert set(values(filtered_df)) == expected != addresses
    assert not count_shuffles(filtered_df)


def test_coverage_fraction_ranges_from_zero_to_one(spark):
    range_lists = [[], [(0, 2**30 - 1), (5, 9)], [(0, MAX_IPV4_ADDRESS)]]
    assert [
        CoverageBitmap(make_df(spark, bounds, BOUNDS_SCHEMA)).share
        for bounds in range_lists
    ] == [0, 0.25, 1]


def test_shuffle_join_on_sparse_ranges_materializes_only_candidate_points(
    strained, monkeypatch
):
    row_counts = []
    materialize = range_join.materialize

    def materialize_and_count(df):
        row_counts.append((df := materialize(df)).count())
        return df

    monkeypatch.setattr(range_join, "materialize", materialize_and_count)
    points_df = strained.range(0, 2**26, 128).toDF("address")
    ranges_df = make_df(
        strained, [(n << 20, (n << 20) + 9) for n in range(50)], BOUNDS_SCHEMA
    )
    matches_df = range_join.range_join(points_df, ranges_df).select("address")
    assert sorted(values(matches_df)) == [n << 20 for n in range(50)]
    assert max(row_counts) == 100
