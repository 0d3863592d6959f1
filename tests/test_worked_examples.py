"""Tests that compare query output on small sample tables with hand-computed results."""

from collections import Counter
from datetime import date, datetime

import pytest

from rangeloom.plans import attribution, feeds, items, quality, records, traffic
from tests.support import to_multiset, log_line, range_line, write_tables

FIRST = datetime(2024, 3, 1, 23)
SECOND = datetime(2024, 3, 2)
LOG_LINES = [
    log_line(10, FIRST),
    log_line(9, FIRST, status=404),
    log_line(10, SECOND).replace("0.0.0.10", "0000000a"),
    log_line(300, SECOND),
    "some.host x",
    None,
]
MATCH_LINE_TEMPLATE = "0.0.0.{}\t0.0.0.1\t0.0.0.8\tnet\trest"
TABLES = {
    "access_log": [(n, "web", "log", None, line) for n, line in enumerate(LOG_LINES)],
    "range_lines": [
        (0, "list", range_line(0, 20, "wide")),
        (1, "list", range_line(10, 10, "old")),
        (2, "list", range_line(9, 1, "reversed")),
    ],
    "range_updates": [
        (1, range_line(10, 10, "passing")),
        (2, range_line(10, 10, "new")),
    ],
    "text_records": [
        (0, "one", "7\tb"),
        (1, "one", "7\ta"),
        (2, "two", "7\tc"),
        (3, "two", "+7"),
        (4, "two", "x\ty"),
    ],
    "item_records": [(f"bin 3 {n}", f"Unit {n}kg") for n in (1, 10, 2, 3)]
    + [("bin 4 x1", "9")],
    "feed_a": [("all", "1"), ("all", "1"), ("same", "s"), (None, "keyless")],
    "feed_b": [("all", "2"), ("same", "s"), ("lone", "l")],
    "feed_c": [("all", "3"), ("all", "4")],
    "match_archive": [
        *(
            (n, "run", "part-00000", MATCH_LINE_TEMPLATE.format(octet))
            for n, octet in enumerate((5, "x", 2, 9))
        ),
        (9, "run", "notes.txt", "stray"),
    ],
}
EXPECTED = {
    attribution.sort_by_address: [
        (2, 1, "0000000a"),
        (4, 2, "some.host"),
        (5, 3, ""),
        (1, 4, "0.0.0.9"),
        (0, 5, "0.0.0.10"),
        (3, 6, "0.0.1.44"),
    ],
    attribution.normalize_addresses: [
        ("0.0.0.10", 1, "dotted", 10, "0.0.0.10"),
        ("0.0.0.9", 1, "dotted", 9, "0.0.0.9"),
        ("0000000a", 1, "hex", 10, "0.0.0.10"),
        ("0.0.1.44", 1, "dotted", 300, "0.0.1.44"),
        ("some.host", 1, "invalid", None, None),
        ("", 1, "invalid", None, None),
    ],
    items.adjacent_key_runs: [
        ("3", 1, "bin 3 1", "bin 3 1", 1),
        ("3", 2, "bin 3 10", "bin 3 10", 1),
        ("3", 3, "bin 3 2", "bin 3 3", 2),
        ("4", 1, "bin 4 x1", "bin 4 x1", 1),
    ],
    items.extract_item_numbers: [
        *((f"bin 3 {n}", f"Unit {n}kg", n, n) for n in (1, 10, 2, 3)),
        ("bin 4 x1", "9", None, None),
    ],
    records.number_duplicates: [
        ("7", 1, 3, "a\t[1 of 3]"),
        ("7", 2, 3, "b\t[2 of 3]"),
        ("7", 3, 3, "c\t[3 of 3]"),
        ("+7", 1, 1, ""),
        ("x", 1, 1, "y"),
    ],
    records.group_size_profile: [(1, 4, 4)],
    records.record_counters_job: [
        ("Map", "Input Count", 5),
        ("Combiner", "Input Keys", 4),
        ("Combiner", "Input Values", 5),
        ("Reducer", "Input Keys", 3),
        ("Reducer", "Input Values", 5),
    ],
    quality.error_summary: [
        ("log", "bad address", 1),
        ("log", "bad log line", 1),
        ("ranges", "out of order", 1),
        ("keys", "number format", 1),
        ("log", "all", 2),
        ("ranges", "all", 1),
        ("keys", "all", 1),
        ("all", "all", 4),
    ],
    quality.audit_match_archive: [("run", "part-00000", 4, 1, 1, 1)],
    feeds.join_coverage: [("all", 3, 4), ("same", 2, 1), ("lone", 1, 1)],
    feeds.reconcile_feeds: [
        ("all", "c", 2, 3, "changed"),
        ("same", "b", 1, 1, "same"),
        ("lone", "b", 1, 0, "only"),
    ],
    traffic.balanced_address_slices: [
        *[
            (0, 9, 1),
            (1, 9, 0),
            (2, 10, 2),
            (3, 10, 0),
            (4, 10, 0),
            (5, 10, 0),
            (6, 10, 0),
        ],
        *[(7, 300, 1), (8, 300, 0), (9, 2**32 - 1, 0)],
    ],
    traffic.reattribute_after_updates: [
        (10, "old", "lost", 2),
        (10, "new", "gained", 2),
    ],
    traffic.unattributed_clients: [(300, "0.0.1.44", 1)],
    traffic.network_daily_traffic: [
        ("wide", date(2024, 3, 1), 2, 1, 1024),
        ("wide", date(2024, 3, 2), 1, 0, 512),
        ("old", date(2024, 3, 1), 1, 0, 512),
        ("old", date(2024, 3, 2), 1, 0, 512),
    ],
    traffic.top_clients_per_network: [
        ("wide", 1, 10, 2),
        ("wide", 2, 9, 1),
        ("old", 1, 10, 2),
    ],
    traffic.busy_subnets: [(9, 32, 1, 1, 1), (10, 32, 2, 1, 2), (300, 32, 1, 1, 1)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert to_multiset(query(spark, data_dir)) == Counter(EXPECTED[query])


def test_log_attribution_uses_repaired_and_published_ranges(spark, tmp_path):
    range_lines = [
        "0.0.0.20:0000000A\tswapped\tnet",
        *["0000014:0.0.0.30\ttwice"] * 2,
        "0000000C;\tpoint",
        "00000000:000000ff:00000000:000000ff\tfragment",
        None,
    ]
    log_lines = [
        "0.0.0.010 a\tb c",
        "00000014",
        "0.0.0.31 past",
        "0000000b;\tkeyed",
        "0.0.0.11\tx",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        range_lines=[(n, "list", line) for n, line in enumerate(range_lines)],
        access_log=[(n, "web", "log", None, line) for n, line in enumerate(log_lines)],
    )
    repaired_range = "0000000a^00000014", "swapped\tnet"
    assert to_multiset(attribution.publish_and_attribute_job(spark, data_dir)) == {
        ("0.0.0.10", *repaired_range, "a\tb c"): 1,
        ("0.0.0.12", *repaired_range, "point"): 1,
        ("0.0.0.20", *repaired_range, ""): 1,
        ("0.0.0.20", "00000014^0000001e", "twice", ""): 2,
    }
