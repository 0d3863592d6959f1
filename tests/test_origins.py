"""File and line provenance is preserved regardless of file names and input splits."""

from rangeloom.jobs import attribution, items, pairs, records
from rangeloom.operators.range_lists import parse_ranges
from rangeloom.sources.datasets import read_lines, read_records
from rangeloom.sources.sequence_files import write_sequence_files
from rangeloom.sources.line_offsets import read_lines_with_offsets
from rangeloom.streaming.base import read_file_stream
from rangeloom.streaming.logs import LINES_PER_BATCH, LogAttribution
from tests.support import make_df, make_lines_df, range_line, values, write_text

BOM = "\N{BYTE ORDER MARK}"


def write_same_named_files(base_dir, first_lines, second_lines):
    """Write two files with the same file name and parent directory name."""
    contents = {"a": first_lines, "b": second_lines}
    return [
        write_text(base_dir / name / "run" / "part-00000", lines)
        for name, lines in contents.items()
    ]


def test_files_with_same_name_are_processed_separately(spark, tmp_path):
    files = write_same_named_files(
        tmp_path / "pairs", ["1\t1", "2\t2"], ["1\t1", "x", "3\t3"]
    )
    audit_df = pairs.audit_pair_files(spark, files, tmp_path / "audit").rows
    assert sorted(audit_df.select("n_lines", "first_bad_line").collect()) == [
        (2, None),
        (3, 2),
    ]
    checks_df = records.check_keys(spark, files, tmp_path / "grades").rows.where(
        "row_scope = 'file'"
    )
    assert values(checks_df.orderBy("file_path").select("status")) == [
        "clean",
        "failed",
    ]
    group_report = records.group_records(spark, files, tmp_path / "grouped")
    assert group_report.counters["Combiner"]["Input Keys"] == 5
    sort_report = pairs.sort_pairs(
        spark, files, tmp_path / "sorted", skip_unloadable=True
    )
    assert sort_report.counters["output"]["records"] == 2
    log_files = write_same_named_files(tmp_path / "logs", ["1.2.3.4 x"], ["junk"])
    statuses = attribution.keep_requests(spark, log_files, tmp_path / "kept").counters[
        "files"
    ]
    assert statuses == {"Complete Success": 1, "Partial Success": 0, "Total Failure": 1}


def test_line_ids_match_line_numbers_for_any_split_size(
    spark, tiny_splits, text, tmp_path
):
    logs = [
        text(f"{n:08x} x" if n % 3 else "junk" for n in range(start, start + 300))
        for start in (1, 301)
    ]
    ranges = [text(["junk", range_line(0, 999, "net")])]
    for name, session in (("whole", spark), ("split", tiny_splits)):
        df = attribution.attribute_log_sliced(
            session, logs, tmp_path / name, ranges=ranges
        ).rows
        actual = sorted(df.select("line_id", "address", "range_id").collect())
        assert actual == [(n, n, 2) for n in range(1, 601) if n % 3]


def test_text_stream_line_ids_are_offset_by_batch(spark, tmp_path):
    job = LogAttribution(
        spark, tmp_path, parse_ranges(make_lines_df(spark, [range_line(0, 9, "n")]))
    )
    for name in ("first", "second"):
        write_text(tmp_path / "inbox" / name, ["junk", "0.0.0.1 x"])
        job.catch_up(
            read_file_stream(
                spark, tmp_path / "inbox", "line string", file_format="text"
            )
        )
    assert sorted(values(job.read())) == [2, LINES_PER_BATCH + 2]


def test_byte_offsets_include_leading_bom(spark, text):
    lines_df = read_lines_with_offsets(
        spark, [text([f"{BOM}ab", "cd"]), text(["e", "f"])], 10
    )
    actual = (
        lines_df.orderBy("file_name", "line_no").select("byte_offset", "line").collect()
    )
    assert actual == [(0, f"{BOM}ab"), (6, "cd"), (0, "e"), (2, "f")]


def test_part_files_preserve_leading_bom(strained, text, out):
    lines = ["first\tv", *(f"{BOM}{number}\tv" for number in range(60))]
    items.sort_by_key_slices(strained, [text(lines)], out, files=3, in_parts=True)
    assert sorted(values(read_lines(strained, [out]).select("line"))) == sorted(lines)


def test_sequence_file_path_can_contain_comma(spark, tmp_path):
    write_sequence_files(
        make_df(spark, [("k", "v")], "k string, v string"), tmp_path / "run,1"
    )
    records_df = read_records(spark, [f"sequence={tmp_path / 'run,1'}"])
    assert records_df.select("folder", "rec_key", "rec_value").collect() == [
        ("run,1", "k", "v")
    ]
