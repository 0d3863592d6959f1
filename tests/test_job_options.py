"""Job-level tests for separators, key delimiters, range correction and user-supplied code."""

from datetime import date, datetime

import pytest

from rangeloom.jobs import attribution, custom, joins, range_lists
from rangeloom.operators.subnets import find_busy_subnets
from rangeloom.plans import custom_code
from rangeloom.sources.datasets import Dataset
from rangeloom.sources.tables import table_dataset
from tests.support import (
    make_lines_df,
    log_line,
    range_line,
    write_tables,
    read_part_lines,
)
from tests.test_jobs import LOG, MATCHES, RANGES

CUSTOM_DELIMITERS = {"range_separator": "^", "point_suffix": "_"}


def test_exported_keys_round_trip_with_custom_delimiters(spark, text, tmp_path, out):
    keys_path = tmp_path / "keys"
    range_lists.export_keys(
        spark, [text(LOG)], keys_path, ranges=[text(RANGES)], **CUSTOM_DELIMITERS
    )
    attribution.attribute_log(spark, [keys_path], out, files=1, **CUSTOM_DELIMITERS)
    assert read_part_lines(out) == MATCHES[2:]
    report = range_lists.span_ranges(
        spark, [keys_path], tmp_path / "spans", slices=1, **CUSTOM_DELIMITERS
    )
    assert report.counters["fragments"] == {"slice 0": 2}


def test_each_input_has_its_own_separator(spark, text, out):
    ranges = Dataset(text(line.replace("\t", ",") for line in RANGES), separator=",")
    report = attribution.attribute_log(
        spark, [ranges], out, split_logs=[text(LOG)], files=1
    )
    assert read_part_lines(out) == MATCHES[2:]
    assert report.counters["parse"]["bad addresses"] == 3


def test_attribution_swaps_reversed_ranges_when_enabled(spark, text, out):
    attribution.attribute_log(
        spark, [text([RANGES[2], "10.0.0.5 x"])], out, swap_reversed=True
    )
    assert read_part_lines(out) == ["10.0.0.5\t10.0.0.1\t10.0.0.9\treversed\tx"]


@pytest.mark.parametrize("swap", [False, True])
def test_publish_ranges_counts_published_and_rejected_lines(spark, text, out, swap):
    source = text([*RANGES[1:], "0A00000A;\tpoint", "x:0a000001\tbad", "junk"])
    report = range_lists.publish_ranges(
        spark, [source], out, swap_reversed=swap, **CUSTOM_DELIMITERS
    )
    swapped = ["0a000001^0a000009\treversed"] * swap
    assert read_part_lines(out) == [
        "0a00000a^0a000014\tinner",
        *swapped,
        "0a00000a_\tpoint",
    ]
    assert report.counters["published"] == {"ok": 1, "swapped": swap, "point": 1}
    assert list(report.counters["rejected"].values()) == [not swap, 1, 0, 0, 1]


def test_restores_any_edition_from_range_history(spark, text, tmp_path, out):
    edition_entries = [(2, "b"), (3, "b"), (3, "a"), (5, "a")]
    write_tables(
        tmp_path,
        range_updates=[(n, range_line(1, 9, name)) for n, name in edition_entries],
    )
    updates = table_dataset(tmp_path, "range_updates").path
    initial_ranges = text([range_line(1, 9, "a")])
    history_df = range_lists.store_range_history(
        spark, [initial_ranges], out, updates=updates
    ).rows
    assert sorted(row[2:] for row in history_df.collect()) == [
        ("a", 1, None, 2),
        ("a", 2, 3, None),
        ("b", 1, 2, 5),
    ]
    for edition, networks in {None: "a", 2: "b", 4: "ab", 5: "a"}.items():
        restored_path = tmp_path / f"as of {edition}"
        range_lists.restore_ranges(spark, restored_path, table=out, edition=edition)
        assert sorted(read_part_lines(restored_path)) == [
            range_line(1, 9, name) for name in networks
        ]


def test_load_requests_partitions_by_day_and_quarantines_invalid_lines(
    spark, text, out
):
    valid_line, next_day_line = (log_line(5, datetime(2024, 3, day)) for day in (1, 2))
    invalid_lines = [
        valid_line.replace("01/Mar", "31/Feb"),
        f"{valid_line} more",
        "host.name x",
        "",
    ]
    log = text([valid_line, *invalid_lines, f"{next_day_line}\tnote"])
    ranges = text([range_line(0, 9, "net")])
    report = attribution.load_requests(spark, [log], out, ranges=[ranges])
    assert report.counters == {"lines": {"read": 6, "loaded": 2, "quarantined": 4}}
    reasons = ["bad time", "bad fields", "bad address", "bad log line"]
    quarantined = spark.read.parquet(
        f"{out}/{attribution.QUARANTINE_FOLDER}/*.parquet"
    ).collect()
    assert sorted(quarantined) == list(zip(range(2, 6), reasons, invalid_lines))
    for file in out.glob("request_day=2024-03-01/part-*"):
        file.write_text("made unreadable for the test")
    (row,) = (
        report.rows.where("request_day = '2024-03-02'").drop("request_time").collect()
    )
    fields = "GET", "/", "HTTP/1.1", 200, 512, None, "Browser/1.0"
    assert row == (6, date(2024, 3, 2), 5, *fields, "net")


def test_busy_subnets_are_not_double_counted_in_parent_subnets(any_session):
    addresses = (
        [8] * 5 + [9, 10, 10, 11] + [12, 2**20, 2**20 + 1, 2**31] + [2**32 - 1] * 3
    )
    log_df = make_lines_df(
        any_session, [f"{address:08x} x" for address in addresses] + [None, "junk"]
    )
    assert sorted(find_busy_subnets(log_df, 0.25).collect()) == [
        (8, 30, 4, 3, 9),
        (8, 32, 5, 1, 5),
        (2**31, 1, 4, 2, 4),
    ]
    assert find_busy_subnets(log_df, 1).collect() == [(0, 0, 16, 9, 16)]
    assert find_busy_subnets(log_df.where("line = 'junk'")).count() == 0


def test_configured_job_supports_setup_close_params_and_stitch(strained, text, out):
    def emit_factor(record, factor, seen):
        seen.append(record)
        yield "hot", factor

    custom.run_configured(
        strained,
        [text(["k"] * 50), text(["k"] * 50)],
        out,
        params={"factor": "3"},
        setup=lambda factor: {"factor": int(factor), "seen": []},
        mapper=emit_factor,
        close=lambda factor, seen: [("seen", len(seen))],
        mapped_types=("string", "bigint"),
        reducer=custom_code.add_counts,
        stitch=lambda left, right: (left.rec_key, left.rec_value + right.rec_value),
    )
    assert read_part_lines(out) == ["hot\t300", "seen\t100"]


def test_line_batches_are_distributed_and_each_calls_close(spark, text, tmp_path, out):
    def double(line, seen):
        seen.append(line)
        yield str(2 * int(line))

    job_options = {
        "lines_per_batch": 3,
        "setup": lambda: {"seen": []},
        "mapper": double,
        "close": lambda seen: (",".join(seen),),
        "report_schema": "seen string",
    }
    report = custom.run_line_batches(
        spark, [text(map(str, range(31)))], out, **job_options
    )
    seen = dict(report.rows.select("batch_no", "seen").collect())
    assert (len(seen), seen[0], seen[10]) == (11, "0,1,2", "30")
    assert sorted(map(int, read_part_lines(out))) == list(range(0, 62, 2))
    assert len(list(out.glob("part-*"))) > 1
    with pytest.raises(Exception, match="invalid literal"):
        custom.run_line_batches(
            spark, [text(["x"])], tmp_path / "failed", **job_options
        )


def test_join_header_is_written_when_empty_and_skipped_on_read(
    spark, text, tmp_path, out
):
    joins.inner_join(spark, [text(["k\ta"]), text(["j\tb"])], tmp_path / "empty")
    assert read_part_lines(tmp_path / "empty") == [
        "key\ta_value\tb_value\tplace in key"
    ]
    joins.inner_join(spark, [text(["key\ta"]), text(["key\tb"])], tmp_path / "first")
    joins.override_join(spark, [f"headed={tmp_path / 'first'}", text(["z\tc"])], out)
    assert read_part_lines(out) == ["key\ta\tb", "z\tc"]
