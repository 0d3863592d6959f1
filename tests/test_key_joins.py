"""Test multi-way joins against a brute-force reference implementation."""

from collections import Counter
from itertools import product

import pytest

from rangeloom.operators import key_joins
from rangeloom.plans.feeds_sql import OVERRIDE_JOIN_JOB
from rangeloom.sources.joinable import read_joined, write_joinable
from rangeloom.sources.tables import read_table
from tests.support import to_multiset, make_df, run_sql


def make_multiplicity_datasets(size: int) -> dict[str, list[tuple[str, str]]]:
    """Build datasets with one key for every combination of 0, 1 or 2 records per dataset."""
    return {
        name: [
            (":".join(map(str, counts)), f"{name}{record_index}")
            for counts in product(range(3), repeat=size)
            for record_index in range(counts[dataset_index])
        ]
        for dataset_index, name in enumerate("abcd"[:size])
    }


def to_dataframes(session, datasets):
    schema = "rec_key string, rec_value string"
    return {
        name: make_df(session, records, schema) for name, records in datasets.items()
    }


def numbered_join_by_brute_force(datasets, how):
    rows = Counter()
    for key in {key for records in datasets.values() for key, _ in records}:
        groups = [
            [value for rec_key, value in records if rec_key == key]
            for records in datasets.values()
        ]
        combinations = list(
            product(*(group or [None] * (how == "outer") for group in groups))
        )
        rows.update(
            (key, i, len(combinations), *row) for i, row in enumerate(combinations, 1)
        )
    return rows


@pytest.mark.parametrize("size", [1, 2, 4])
@pytest.mark.parametrize("how", ["inner", "outer"])
def test_multiway_join_matches_brute_force(any_session, how, size):
    datasets = make_multiplicity_datasets(size)
    joined_df = key_joins.numbered_join(to_dataframes(any_session, datasets), how)
    assert to_multiset(joined_df) == numbered_join_by_brute_force(datasets, how)


def test_join_size_estimates_match_row_counts(spark):
    datasets = to_dataframes(spark, make_multiplicity_datasets(3))
    row_counts = {
        "inner": key_joins.join_datasets(datasets, "inner").count(),
        "outer": key_joins.join_datasets(datasets, "outer").count(),
        "override": key_joins.override_join(datasets).count(),
    }
    assert row_counts == {"inner": 27, "outer": 63, "override": 39}
    assert dict(key_joins.estimate_join_sizes(datasets).collect()) == row_counts


def test_chained_override_joins_match_single_join(spark):
    a, b, c = to_dataframes(spark, make_multiplicity_datasets(3)).values()
    single_join_df = key_joins.override_join({"a": a, "b": b, "c": c})
    chained_df = key_joins.override_join(
        {"ab": key_joins.override_join({"a": a, "b": b}), "c": c}
    )
    assert to_multiset(single_join_df.drop("feed")) == to_multiset(
        chained_df.drop("feed")
    )


def test_stored_override_join_matches_reference_sql(strained, odd_dir, tmp_path):
    feeds = {name: read_table(strained, odd_dir, f"feed_{name}") for name in "abc"}
    write_joinable(feeds, tmp_path)
    joined_df = read_joined(strained, tmp_path, "override")
    assert to_multiset(joined_df) == to_multiset(run_sql(odd_dir, OVERRIDE_JOIN_JOB))


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        key_joins.join_datasets(
            to_dataframes(spark, make_multiplicity_datasets(1)), "cross"
        )
