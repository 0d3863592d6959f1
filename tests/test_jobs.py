"""End-to-end tests of job output files, counters and return values."""

import csv
import json
from collections import Counter
from functools import partial
from ipaddress import IPv4Address
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from rangeloom.functions.key_fields import KeySlice
from rangeloom.jobs import (
    attribution,
    custom,
    items,
    joins,
    pairs,
    range_lists,
    records,
)
from rangeloom.operators.user_code import map_records, reduce_groups
from rangeloom.plans import custom_code
from rangeloom.sources.datasets import Dataset
from rangeloom.sources.joinable import read_joined
from rangeloom.sources.sequence_files import read_sequence_files
from rangeloom.sources.tables import table_dataset
from tests.support import (
    to_multiset,
    physical_plan,
    values,
    write_text,
    read_part_files,
    read_part_lines,
)

# Synthetic log lines and ranges.
LOG = [
    "10.0.0.50 b",
    "9.0.0.1 none",
    "10.0.0.15 a\tz",
    "0a00000a;\tpoint",
    "short",
    "host.name x",
]
RANGES = [
    "0a000000:0a000064\touter",
    "10.0.0.10:10.0.0.20\tinner",
    "0a000009:0a000001\treversed",
]
MATCHES = [
    "10.0.0.10\t10.0.0.0\t10.0.0.100\touter\tpoint",
    "10.0.0.10\t10.0.0.10\t10.0.0.20\tinner\tpoint",
    "10.0.0.15\t10.0.0.0\t10.0.0.100\touter\ta\tz",
    "10.0.0.15\t10.0.0.10\t10.0.0.20\tinner\ta\tz",
    "10.0.0.50\t10.0.0.0\t10.0.0.100\touter\tb",
]


def test_attribution_writes_matches_and_counts_every_line(any_session, text, out):
    report = attribution.attribute_log(
        any_session, [text(LOG), text(RANGES)], out, files=2
    )
    assert read_part_lines(out) == MATCHES
    assert report.counters == {
        "parse": {
            "total input": 9,
            "prepared keys": 3,
            "log lines": 6,
            "bad log lines": 2,
            "bad addresses": 1,
            "valid log lines": 3,
        },
        "validate": {"lookups": 4, "ranges": 2},
        "join": {"matches": 5},
    }
    assert json.loads((out / "_report.json").read_text())["counters"] == report.counters


def test_attribution_files_are_sorted_by_address_and_match_report_rows(
    spark, small_dir, out
):
    inputs = [table_dataset(small_dir, name) for name in ("access_log", "range_lines")]
    report = attribution.attribute_log(spark, inputs, out, keep_rows=True)
    for lines in read_part_files(out).values():
        addresses = [IPv4Address(line.split("\t")[0]) for line in lines]
        assert addresses == sorted(addresses)
    assert Counter(read_part_lines(out)) == Counter(
        map("\t".join, report.rows.collect())
    )


def test_attribution_output_can_be_merged(spark, text, tmp_path, out):
    attribution.attribute_log(spark, [text(LOG + RANGES)], tmp_path / "new run")
    write_text(tmp_path / "old run" / "part-00001", ["9.9.9.9\tcut short"])
    write_text(tmp_path / "old run" / "notes.txt", ["stray"])
    run_dirs = [tmp_path / name for name in ("new run", "old run", "missing run")]
    report = attribution.merge_match_files(spark, run_dirs, out, files=3)
    assert read_part_lines(out) == ["9.9.9.9\tcut short", *MATCHES]
    assert report.counters["input"] == {"missing paths": 1}


def test_slice_count_changes_only_the_file_layout(strained, small_dir, tmp_path):
    log, ranges = (
        table_dataset(small_dir, name) for name in ("access_log", "range_lines")
    )
    run_job = partial(
        attribution.attribute_log_sliced, strained, [log], ranges=[ranges]
    )
    single_slice = run_job(tmp_path / "1", slices=1)
    multi_slice = run_job(tmp_path / "7", slices=7)
    assert to_multiset(single_slice.rows.drop("slice_no")) == to_multiset(
        multi_slice.rows.drop("slice_no")
    )
    assert len(list(tmp_path.glob("1/slice_no=0/part-*"))) > 1
    for partition_dir in tmp_path.glob("*/slice_no=*"):
        tables = [
            pq.ParquetFile(file).read() for file in sorted(partition_dir.glob("part-*"))
        ]
        addresses = [
            address for table in tables for address in table["address"].to_pylist()
        ]
        assert addresses == sorted(addresses)


def test_sliced_attribution_counts_rejected_lines(spark, text, out):
    report = attribution.attribute_log_sliced(
        spark, [text(LOG)], out, ranges=[text(RANGES)]
    )
    assert (
        report.counters["log"]["rejected"],
        report.counters["ranges"]["rejected"],
    ) == (3, 1)


def test_slice_filter_prunes_other_partitions(spark, text, out):
    partitioned_df = attribution.partition_log(
        spark, [text([*LOG, "250.0.0.1 far"])], out, slices=4
    ).rows
    for file in out.glob("slice_no=0/part-*"):
        file.write_text("made unreadable for the test")
    assert values(partitioned_df.where("slice_no = 3").select("rest")) == ["far"]


def test_keep_requests_filters_out_other_lines(spark, text, out):
    report = attribution.keep_requests(
        spark, [text(LOG), text(LOG[:1]), text(RANGES)], out
    )
    assert sorted(read_part_lines(out)) == sorted(LOG[:3] + LOG[:1])
    assert list(report.counters["files"].values()) == [1, 1, 1]


def test_span_ranges_writes_each_slice_to_matching_part_file(spark, text, out):
    lines = [
        "40000000:80000002\tnet",
        "FFFFFFFF;\tpoint",
        "00000000:00000001\tlow",
        "junk",
    ]
    report = range_lists.span_ranges(spark, [text(lines)], out, slices=4)
    assert read_part_files(out) == {
        0: [
            "00000000:00000001:00000000:00000001\tlow",
            "40000000:40000000:40000000:80000002\tnet",
        ],
        1: ["40000001:80000000:40000000:80000002\tnet"],
        2: ["80000001:80000002:40000000:80000002\tnet"],
        3: ["FFFFFFFF;\tpoint"],
    }
    assert report.counters == {
        "input": {"invalid keys": 1},
        "fragments": {"slice 0": 2, "slice 1": 1, "slice 2": 1},
        "points": {"slice 3": 1},
    }


def test_attribution_accepts_exported_keys(spark, text, tmp_path, out):
    range_lists.export_keys(
        spark, [text(LOG)], tmp_path / "keys", ranges=[text(RANGES)]
    )
    attribution.attribute_log(spark, [tmp_path / "keys"], out, files=1)
    assert read_part_lines(out) == MATCHES[2:]


def test_network_lookup_counts_hits_and_misses(spark, text, odd_dir, out):
    side_data = table_dataset(odd_dir, "known_networks").path
    ranges = text([*RANGES, "00000000:00000001"])
    report = range_lists.look_up_networks(spark, [ranges], out, side_data=side_data)
    assert report.counters == {"lookups": {"found": 1, "missing": 2}}


def test_replacing_existing_output_requires_overwrite(spark, text, out):
    records.copy_records(spark, [text(["old"])], out)
    with pytest.raises(FileExistsError):
        records.copy_records(spark, [text(["new"])], out)
    assert read_part_lines(out) == ["old\t"]
    report = records.copy_records(
        spark, [text(["k,v,w"])], out, separator=",", overwrite=True
    )
    assert read_part_lines(out) == ["k\tv,w"]
    assert report.counters == {"records": {"read": 1, "written": 1}}


@pytest.mark.parametrize("between", ["text", "sequence", "parquet"])
def test_copy_records_round_trips_through_each_format(
    spark, text, tmp_path, out, between
):
    lines = ["\t", ' k\t"v"\t\\ ', "é\t", "é\t"]
    report = records.copy_records(
        spark, [text(lines)], tmp_path / "copy", output_format=between
    )
    records.copy_records(spark, [Dataset(tmp_path / "copy", between)], out)
    assert sorted(read_part_lines(out)) == lines
    assert report.counters["records"]["written"] == 4


@pytest.mark.parametrize(
    "job", [records.sort_integer_keys, records.merge_values, records.check_keys]
)
@pytest.mark.parametrize(("parsed", "exit_code"), [(90, 0), (89, 1)])
def test_ninety_percent_of_keys_must_parse(spark, text, out, job, parsed, exit_code):
    lines = [f"{number}\tv" if number < parsed else "word\tv" for number in range(100)]
    assert job(spark, [text(lines[:80]), text(lines[80:])], out).exit_code == exit_code
    assert list(out.glob("part-*"))


def test_rejected_keys_are_checked_against_custom_threshold(spark, text, out):
    report = records.sort_integer_keys(
        spark, [text(["10", "x", "+9", ""])], out, threshold=0.5
    )
    assert read_part_lines(out) == ["9\t", "10\t"]
    assert report.counters["input"] == {"total": 4, "parsed": 2, "number format": 2}
    assert (report.exit_code, len(report.warnings)) == (0, 1)


@pytest.mark.parametrize(("values_per_line", "n_lines"), [(None, 2), (7, 7)])
def test_merged_values_round_trip_as_csv(strained, text, out, values_per_line, n_lines):
    input_values = [f'{number},"x"\t' for number in range(40)]
    lines = [f"10\t{value}" for value in input_values] + ["9"]
    report = records.merge_values(
        strained, [text(lines)], out, values_per_line=values_per_line
    )
    keys, _, fields = zip(*(line.partition("\t") for line in read_part_lines(out)))
    assert keys == ("9", *["10"] * (n_lines - 1))
    assert [value for row in csv.reader(fields) for value in row] == [
        "",
        *sorted(input_values),
    ]
    assert report.counters["merge"] == {
        "total keys": 2,
        "total values": 41,
        "most values": 40,
    }


def test_bucket_report_over_generated_blocks(spark, tmp_path, out):
    blocks = [(start, 100) for start in (0, 100, 150, 200, 250)]
    pairs.generate_load_table(spark, tmp_path / "pairs", blocks=blocks)
    report = pairs.report_buckets(spark, [tmp_path / "pairs"], out, files=3)
    assert report.counters == {"input": {"records": 500}, "output": {"buckets": 35}}
    bucket_sizes = [
        (int(line.split()[0]), int(line.split()[2])) for line in read_part_lines(out)
    ]
    assert bucket_sizes == [
        (key, 20 if 150 <= key < 300 else 10) for key in range(0, 350, 10)
    ]
    first_keys = [lines[0].split()[0] for lines in read_part_files(out).values()]
    assert (out / pairs.SPLIT_KEYS_FILE).read_text().split() == first_keys[1:] != []


@pytest.mark.parametrize("block", [(-1, 5), (0, 0)])
def test_rejects_invalid_blocks(spark, out, block):
    with pytest.raises(ValueError, match="block"):
        pairs.generate_load_table(spark, out, blocks=[(0, 1), block])


def test_malformed_pair_fails_job_unless_its_file_is_skipped(spark, text, out):
    inputs = [text(["1\t-4", "-2\t-3"]), text(["3\t5", "4\tfive"])]
    with pytest.raises(Exception, match="not a pair of integers: '4', 'five'"):
        pairs.report_buckets(spark, inputs, out)
    assert not out.exists()
    report = pairs.report_buckets(spark, inputs, out, skip_unloadable=True)
    assert read_part_lines(out) == [
        "  -2\t          -3   2           -4           -3            1"
    ]
    (skipped_file,) = read_part_lines(out / pairs.SKIPPED_FILES_FOLDER)
    assert skipped_file.endswith(inputs[1])
    assert "input-1.txt" in report.warnings[0]


def test_bucket_report_overwrites_output_unless_keep_existing(spark, text, out):
    write_text(out / "part-00009", ["old"])
    with pytest.raises(FileExistsError):
        pairs.report_buckets(spark, [text(["1\t1"])], out, keep_existing=True)
    pairs.report_buckets(spark, [text(["1\t1"])], out)
    assert len(read_part_lines(out)) == 1


def test_audit_reports_first_bad_line(spark, text, out):
    report = pairs.audit_pair_files(
        spark, [text(["1\t1"]), text(["1\t1", "2\t2", "", "x"])], out
    )
    assert sorted(report.rows.drop("file_path").collect()) == [
        ("input-0.txt", 1, 0, None, True),
        ("input-1.txt", 4, 2, 3, False),
    ]


def test_sort_partitions_by_stored_split_points(spark, text, tmp_path, out):
    source = text(f"{key}\t0" for key in Random(1).sample(range(100), 100))
    pairs.find_split_points(spark, [source], tmp_path / "cuts", pieces=[2, 4])
    pairs.sort_pairs(spark, [source], out, files=4, cut_at=tmp_path / "cuts")
    assert read_part_files(out) == {
        file_no: [f"{key}\t0" for key in range(25 * file_no, 25 * file_no + 25)]
        for file_no in range(4)
    }
    with pytest.raises(ValueError, match="no split points for 3 files"):
        pairs.sort_pairs(
            spark, [source], tmp_path / "other", files=3, cut_at=tmp_path / "cuts"
        )


def test_join_files_have_header_and_are_sorted_by_key(any_session, text, out):
    left = text([f"k{number % 9}\tl{number}\t." for number in range(30)])
    right = text([f"k1\tr{number}" for number in range(9)] + ["lone\tr"])
    report = joins.outer_join(any_session, [left, right], out, keep_rows=True)
    rows = []
    for header, *lines in read_part_files(out).values():
        assert header == "key\ta_value\tb_value\tplace in key"
        assert all(
            prev.split("\t")[0] <= curr.split("\t")[0] for prev, curr in pairwise(lines)
        )
        rows += lines
    assert sorted(rows) == sorted(
        f"{r.rec_key}\t{r.out_value}" for r in report.rows.collect()
    )
    assert {"lone\t\tr", "k0\tl0\t.\t\t\t[1 of 4]"} <= set(rows)
    assert report.counters["rows by datasets present"] == {"1": 27, "2": 36}


def test_join_suite_continues_after_a_failed_join(spark, text, out, monkeypatch):
    def failing_join(*_, **__):
        raise OSError("broken on purpose")

    monkeypatch.setitem(joins.JOINS, "inner", failing_join)
    inputs = [text(["k\told", "j\tstays"]), text(["k\tnew"])]
    report = joins.join_suite(spark, inputs, out)
    assert (report.exit_code, list(report.counters)) == (1, ["outer", "override"])
    assert read_part_lines(out / "override") == ["j\tstays", "k\tnew"]
    with pytest.raises(FileExistsError):
        joins.join_suite(spark, inputs, out)


@pytest.mark.parametrize(
    ("how", "n_rows"), [("inner", 50), ("outer", 52), ("override", 3)]
)
def test_stored_datasets_join_without_a_shuffle_in_another_session(
    spark, strained, text, out, how, n_rows
):
    inputs = [
        text(f"hot\t{n}" for n in range(50)),
        text(["hot\tb", "y"]),
        text(["hot\tc", "x"]),
    ]
    joins.store_joinable(strained, inputs, out, files=4)
    joined_df = read_joined(spark.newSession(), out, how)
    assert "Exchange" not in physical_plan(joined_df)
    assert joined_df.count() == n_rows
    assert len(list(out.glob("dataset_a/part-*"))) > 1
    assert not spark.catalog.listTables()


def test_stored_join_rejoins_without_a_shuffle(spark, text, out):
    inputs = [text(["k\ta1", "k\ta2"]), text(["k\tb"])]
    joins.store_for_rejoin(spark, inputs, out, partner=text(["k\tc", "x\ty"]))
    rejoined_df = read_joined(spark, out, "inner")
    assert "Exchange" not in physical_plan(rejoined_df)
    assert sorted(values(rejoined_df.select("joined_value"))) == ["a1", "a2", "b", "b"]
    with pytest.raises(ValueError, match="inner joins only"):
        read_joined(spark, out, "outer")


def test_item_summaries_are_partitioned_by_group_and_sorted(spark, text, out):
    lines = [
        f"bin {group} {n}\tUnit {n or ''}" for group in range(9) for n in range(12)
    ]
    report = items.summarize_items(spark, [text(lines)], out, files=3)
    keys_per_file = [
        values(read_sequence_files(spark, [file])) for file in out.glob("part-*")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sum(len({key.split()[1] for key in keys}) for keys in keys_per_file) == 9
    assert report.counters["values"] == {
        "with item number": 99,
        "without item number": 9,
    }


def test_records_are_partitioned_and_sorted_by_different_key_slices(spark, text, out):
    items.sort_by_key_slices(
        spark,
        [text(f"g{number % 7}/{number}\tv" for number in range(70))],
        out,
        sort_by=[KeySlice(2)],
        place_by=[KeySlice(1, 1)],
        field_separator="/",
        numeric=True,
        reverse=True,
        files=3,
    )
    keys_per_file = [
        [line[:-2].split("/") for line in lines]
        for lines in read_part_files(out).values()
    ]
    assert sum(len({group for group, _ in keys}) for keys in keys_per_file) == 7
    assert all(
        int(prev[1]) > int(curr[1])
        for keys in keys_per_file
        for prev, curr in pairwise(keys)
    )


def test_skewed_group_is_written_to_a_single_standard_file(spark, text, tmp_path, out):
    source = text(
        f"bin {7 if n < 700_000 else n % 100 + 10} {n}\tv" for n in range(701_000)
    )
    items.sort_within_groups(spark, [source], tmp_path / "sorted")
    assert spark.read.parquet(str(tmp_path / "sorted")).count() == 701_000
    part_dfs = [
        pq.read_table(file).to_pandas() for file in tmp_path.glob("sorted/part-*")
    ]
    (positions,) = filter(len, (df.pos[df.group_field == "7"] for df in part_dfs))
    assert positions.tolist() == list(range(1, 700_001))

    items.summarize_items(spark, [source], tmp_path / "summaries")
    assert (
        spark.sparkContext.sequenceFile(str(tmp_path / "summaries")).count() == 141_000
    )

    items.place_by_key_slices(spark, [source], out, files=3, place_by=[KeySlice(2, 2)])
    partitions = read_part_files(out).values()
    assert sorted(sum(line[4:6] == "7 " for line in lines) for lines in partitions) == [
        0,
        0,
        700_000,
    ]
    assert spark.read.text(str(out)).count() == 701_000


def test_multipart_output_is_opt_in_and_applies_to_all_files(
    strained, text, tmp_path, out
):
    sorted_lines = [f"0\t{value}" for value in range(200)] + [
        f"{key}\t0" for key in range(1, 101)
    ]
    source = text(reversed(sorted_lines))
    split_points_path = tmp_path / "cuts"
    pairs.sort_pairs(strained, [source], tmp_path / "whole", files=2)
    assert read_part_files(tmp_path / "whole") == {
        0: sorted_lines[:200],
        1: sorted_lines[200:],
    }

    pairs.find_split_points(strained, [source], split_points_path, pieces=[2])
    pairs.sort_pairs(
        strained, [source], out, files=2, cut_at=split_points_path, in_parts=True
    )
    first_dir, second_dir = (out / f"file_name=part-0000{number}" for number in (0, 1))
    assert (read_part_lines(first_dir), read_part_lines(second_dir)) == (
        sorted_lines[:200],
        sorted_lines[200:],
    )
    assert len(read_part_files(first_dir)) > 1 and not read_part_files(out)
    assert strained.read.text(str(out)).count() == 300


def test_large_group_is_split_into_ordered_parts_when_enabled(strained, text, out):
    keys = [f"bin {7 if n < 300 else n % 5} {n:03}" for n in range(330)]
    source = text(f"{key}\tv" for key in reversed(keys))
    report = items.sort_within_groups(strained, [source], out, in_parts=True)
    rows_per_file = [
        pq.read_table(file).to_pylist() for file in sorted(out.glob("part-*"))
    ]
    expected = [
        (group, pos, key, "v")
        for group in "012347"
        for pos, key in enumerate((key for key in keys if key[4] == group), 1)
    ]
    assert [tuple(row.values()) for rows in rows_per_file for row in rows] == expected
    assert sorted(map(tuple, report.rows.collect())) == expected
    assert max(map(len, rows_per_file)) < 150


def test_each_stage_consumes_previous_stage_output(spark, text, out):
    source = text(["1\tA\t\tB", "01\ta\t\tb", "x\ty", "2"])
    report = custom.run_chain(spark, [source], out, chain=custom_code.CLEAN_VALUES)
    assert sorted(read_part_lines(out)) == ["1\ta", "1\tb"]
    counts = [(stage["input"], stage["output"]) for stage in report.counters.values()]
    assert counts == [(4, 3), (3, 3), (3, 2), (2, 4), (4, 2)]


def test_python_stages_chain_and_propagate_errors(spark, text, tmp_path, out):
    def divide(record, dividend):
        yield record.rec_key, dividend // int(record.rec_value)

    schema = "rec_key string, rec_value long"
    map_options = {"mapper": divide, "schema": schema, "params": {"dividend": 12}}
    reduce_options = {
        "key": ["rec_key"],
        "reducer": custom_code.add_counts,
        "schema": schema,
    }
    chain = custom.StageChain(
        [custom.Stage("divide", map_records, map_options)],
        custom.Stage("add", reduce_groups, reduce_options),
    )
    custom.run_chain(spark, [text(["k\t3", "k\t4"])], out, chain=chain)
    assert read_part_lines(out) == ["k\t7"]
    with pytest.raises(Exception, match="ZeroDivisionError"):
        custom.run_chain(spark, [text(["k\t0"])], tmp_path / "failed", chain=chain)
    assert not (tmp_path / "failed").exists()


def test_task_retries_do_not_duplicate_rows_or_counts(spark, text, out):
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    flaky_options = {
        "mapper": lambda record: [record],
        "schema": "rec_key string, rec_value string",
        "close": fail_first_attempt,
    }
    chain = custom.StageChain(
        [custom.Stage("early", map_records, flaky_options)],
        custom.Stage("distinct", lambda df: df.distinct()),
        [custom.Stage("late", map_records, flaky_options)],
    )
    lines = [f"{number}\tv" for number in range(25_000)]
    report = custom.run_chain(spark, [text(lines), text(lines)], out, chain=chain)
    assert sorted(read_part_lines(out)) == sorted(lines)
    counts = [(stage["input"], stage["output"]) for stage in report.counters.values()]
    assert counts == [(50_000, 50_000), (50_000, 25_000), (25_000, 25_000)]


@pytest.mark.parametrize("combiner", [None, custom_code.add_counts])
def test_combiner_does_not_change_output(spark, text, out, combiner):
    custom.run_configured(
        spark,
        [text(["k\tto be  or not to be", "k\té"])],
        out,
        mapper=custom_code.words,
        mapped_types=("string", "bigint"),
        combiner=combiner,
        reducer=custom_code.add_counts,
        place=custom_code.by_length,
        files=4,
    )
    assert read_part_files(out) == {
        2: ["be\t2", "or\t1", "to\t2", "é\t1"],
        3: ["not\t1"],
    }


def test_configured_job_without_user_code_only_sorts_records(spark, text, out):
    custom.run_configured(spark, [text(["b\t1", "a\t2", "b\t1"])], out)
    assert read_part_lines(out) == ["a\t2", "b\t1", "b\t1"]


def test_configured_job_rejects_invalid_types_and_file_numbers(spark, text, out):
    with pytest.raises(TypeError, match="do not fit"):
        custom.run_configured(
            spark, [text(["1\t2"])], out, output_types=("bigint", "string")
        )
    with pytest.raises(Exception, match="file number 2 is not from 0 to 1"):
        custom.run_configured(
            spark, [text(["1\t2"])], out, place=lambda _, n: lit(n), files=2
        )


def test_text_output_rejects_embedded_newlines(spark, text, out):
    with pytest.raises(Exception, match="holds a line break"):
        custom.run_configured(
            spark, [text(["k"])], out, mapper=lambda _: [("k", "two\nlines")]
        )
