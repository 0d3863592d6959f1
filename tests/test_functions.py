"""Test column expressions on edge cases and against pure Python reference implementations."""

import re
from datetime import datetime
from decimal import Decimal
from ipaddress import IPv4Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from rangeloom.functions.addresses import (
    MAX_ADDRESS,
    AddressPartitioner,
    dotted,
    parse_address,
)
from rangeloom.functions.key_fields import (
    KeySlice,
    decimal_sort_key,
    parse_leading_decimal,
)
from rangeloom.functions.log_fields import epoch_seconds, extract_timestamp
from rangeloom.functions.range_keys import KeyFormat
from rangeloom.functions.text import (
    after,
    before,
    parse_integer,
    pad_left,
    join_with_tabs,
)
from tests.odd_tables import INVALID_INTEGERS, EDGE_CASE_INTEGERS
from tests.support import make_df, values

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply(spark, column_fn, inputs, data_type="string"):
    return values(
        make_df(spark, [(value,) for value in inputs], f"x {data_type}").select(
            column_fn("x")
        )
    )


def test_parse_address_accepts_dotted_and_hex_notation(spark):
    expected = {
        "0.0.0.0": 0,
        "255.255.255.255": MAX_ADDRESS,
        "010.001.0.09": 0x0A010009,
        "C0a80001": 0xC0A80001,
        "1234567": 0x1234567,
    }
    assert apply(spark, parse_address, expected) == list(expected.values())


def test_parse_address_returns_null_for_invalid_input(spark):
    texts = [
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4 ",
        "1.2.3.4\n",
        "localhost",
        "::1",
        "123456",
        "",
        None,
    ]
    assert set(apply(spark, parse_address, texts)) == {None}


@few_examples
@given(st.lists(st.integers(0, MAX_ADDRESS), min_size=20))
def test_dotted_notation_matches_stdlib_and_round_trips(spark, addresses):
    texts = apply(spark, dotted, addresses, "long")
    assert texts == [str(IPv4Address(address)) for address in addresses]
    assert apply(spark, parse_address, texts) == addresses


def test_integer_parsing_is_strict(spark):
    assert apply(spark, parse_integer, EDGE_CASE_INTEGERS) == list(
        map(int, EDGE_CASE_INTEGERS)
    )
    assert set(apply(spark, parse_integer, [*INVALID_INTEGERS, None])) == {None}


@pytest.mark.parametrize("separator", ["\t", ".", "::", "é"])
def test_lines_split_at_the_first_separator(spark, separator):
    lines = [
        "",
        "key",
        separator,
        f"ké{separator}v{separator}w",
        f"k{separator}{separator[0]}",
    ]
    parts = apply(
        spark, lambda x: array(before(x, separator), after(x, separator)), lines
    )
    assert parts == [list(line.partition(separator)[::2]) for line in lines]


def test_null_fields_keep_position_and_padding_does_not_truncate(spark):
    lines = apply(
        spark, lambda x: join_with_tabs(x, pad_left(x, 3)), [None, 5, -1234], "long"
    )
    assert lines == ["\t", "5\t  5", "-1234\t-1234"]


@pytest.mark.parametrize("count", [1, 3, 4, 10, 4096])
def test_partitions_cover_address_space_without_gaps_or_overlaps(spark, count):
    partitioner = AddressPartitioner(count)
    first = partitioner.first_address("id")
    last = partitioner.last_address("id")
    rows = (
        spark.range(count)
        .select(first, last, partitioner.of(first), partitioner.of(last))
        .collect()
    )
    starts, ends, start_partitions, end_partitions = map(list, zip(*rows))
    assert starts == [0] + [address + 1 for address in ends[:-1]]
    assert ends == [2**32 // count * index for index in range(1, count)] + [MAX_ADDRESS]
    assert start_partitions == end_partitions == list(range(count))


@pytest.mark.parametrize(
    "marks", [(";", ":"), (":", ":"), ("a", "z"), (" ", "A"), ("", ";")]
)
def test_key_format_rejects_invalid_delimiters(marks):
    with pytest.raises(ValueError):
        KeyFormat(*marks)


def test_request_times_are_utc_in_any_session(any_session):
    timestamps = ["29/Feb/2024:23:59:59 -1459", "01/Jan/1970:00:00:00 +0530"]
    timestamps += [
        f"15/{datetime(2031, month, 1):%b}/2031:12:00:07 -0030"
        for month in range(1, 13)
    ]
    lines = [
        f"x [{timestamp}] y"
        for timestamp in [*timestamps, "29/Feb/2100:00:00:00 +0000"]
    ]
    seconds = apply(any_session, lambda x: epoch_seconds(extract_timestamp(x)), lines)
    expected = [
        datetime.strptime(timestamp, "%d/%b/%Y:%H:%M:%S %z").timestamp()
        for timestamp in timestamps
    ]
    assert seconds == [*expected, None]


@pytest.mark.parametrize(
    ("piece", "expected"),
    [
        (KeySlice(1, 1), "é"),
        (KeySlice(2, 3), "bc def"),
        (KeySlice(2, 3, char=2, end_char=2), "c de"),
        (KeySlice(2, 3, char=0), " bc def"),
        (KeySlice(2, 3, char=2, end_char=4), "c def "),
        (KeySlice(2, 2, end_char=5), "bc de"),
        (KeySlice(3), "def ghij"),
        (KeySlice(3, 9), "def ghij"),
        (KeySlice(3, 1), ""),
        (KeySlice(4, char=5), None),
        (KeySlice(5), None),
        (KeySlice(5, char=0), None),
    ],
)
def test_key_slice_extracts_expected_substring(spark, piece, expected):
    assert apply(spark, lambda x: piece.cut(x, " "), ["é bc def ghij"]) == [expected]


def test_multichar_separator_matches_do_not_overlap(spark):
    assert apply(spark, lambda x: KeySlice(2, 2).cut(x, ".."), ["a...b..c"]) == [".b"]


def test_default_sort_flags_apply_only_to_slices_without_flags():
    unflagged = KeySlice(1)
    numeric = KeySlice(1, numeric=True)
    assert unflagged.with_default_flags(numeric=False, reverse=True) == KeySlice(
        1, reverse=True
    )
    assert numeric.with_default_flags(numeric=False, reverse=True) == numeric


@few_examples
@given(st.lists(st.text("-.00159k", max_size=50), min_size=40))
def test_decimal_sort_key_preserves_numeric_order(spark, texts):
    def parse_decimal(text):
        sign, whole, fraction = re.match(r"(-?)([0-9]*)(?:\.([0-9]*))?", text).groups(
            ""
        )
        return Decimal(f"{sign}0{whole}.{fraction}0")

    keys = apply(spark, lambda x: decimal_sort_key(parse_leading_decimal(x)), texts)
    sorted_pairs = sorted(set(zip(keys, map(parse_decimal, texts))))
    assert [value for _, value in sorted_pairs] == sorted(
        {value for _, value in sorted_pairs}
    )
    assert len({key for key, _ in sorted_pairs}) == len(sorted_pairs)
