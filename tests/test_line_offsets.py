"""Test line offsets across compression codecs and input splits, and the pair file audit."""

import bz2
import gzip
from collections import Counter
from random import Random

import pytest

from rangeloom.jobs import pairs
from rangeloom.sources.line_offsets import read_lines_with_offsets, scan_splits
from tests.support import to_multiset, physical_plan, count_shuffles, write_text

BOM = "\N{BYTE ORDER MARK}"
COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": lambda data: bz2.compress(data, 1),
}
CONTENTS = {
    "small": "1\t2\n3\t4\n",
    "long": "".join(f"{'é' * (n % 13)}{n}\r\n" for n in range(400)),
    "lone": "a single line\n",
    "lone and long": "x" * 3000,
    "long first": f"{'x' * 3000}\n\nunterminated",
    "blank": "\n",
}


def expected_positions(file_name, content, lines_per_batch):
    offset = 0
    for index, line in enumerate(content.removesuffix(b"\n").split(b"\n")):
        yield file_name, offset, index + 1, index // lines_per_batch, line.decode(
            errors="replace"
        )
        offset += len(line) + 1


def read_positions(session, input_dir, lines_per_batch):
    lines_df = read_lines_with_offsets(session, [input_dir], lines_per_batch)
    return to_multiset(lines_df.drop("folder", "file_path"))


@pytest.mark.parametrize("session", ["spark", "tiny_splits", "strained"])
def test_reads_lines_and_offsets_from_plain_bom_and_compressed_files(
    request, session, tmp_path
):
    expected = Counter()
    for suffix, compress in COMPRESSORS.items():
        for label, text in CONTENTS.items():
            for name, content in ((label, text), (f"marked+{label}", BOM + text)):
                (tmp_path / f"{name}{suffix}").write_bytes(compress(content.encode()))
                expected.update(
                    expected_positions(f"{name}{suffix}", content.encode(), 7)
                )
    (tmp_path / "empty").touch()
    assert read_positions(request.getfixturevalue(session), tmp_path, 7) == expected


def test_offsets_are_continuous_across_bzip2_splits(spark, tmp_path):
    rng, session = Random(0), spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    content = "".join(f"{rng.getrandbits(300):x}\n" for _ in range(4000)).encode()
    (tmp_path / "blocks.bz2").write_bytes(bz2.compress(content, 1))
    assert scan_splits(session, [tmp_path]).select("_split").distinct().count() > 1
    assert read_positions(session, tmp_path, 100) == Counter(
        expected_positions("blocks.bz2", content, 100)
    )


def test_invalid_utf8_bytes_do_not_shift_offsets(tiny_splits, tmp_path):
    # Synthetic input that is deliberately invalid UTF-8.
    content = b"caf\xe9 au lait\n" * 200
    (tmp_path / "latin").write_bytes(content)
    assert read_positions(tiny_splits, tmp_path, 9) == Counter(
        expected_positions("latin", content, 9)
    )


def test_multipart_file_is_read_as_one_logical_file(spark, tmp_path):
    parts = [["a", "bb"], [f"{BOM}c"], ["d"], [f"{BOM}e", "f"]]
    for index, lines in enumerate(parts):
        write_text(tmp_path / "file_name=whole" / f"part-{index + 8}", lines)
    content = "".join(f"{line}\n" for lines in parts for line in lines).encode()
    assert read_positions(spark, tmp_path, 2) == Counter(
        expected_positions("whole", content, 2)
    )


def test_lines_are_read_without_shuffle_or_sort(tiny_splits, text):
    lines_df = read_lines_with_offsets(tiny_splits, [text(map(str, range(2000)))], 100)
    assert lines_df.rdd.getNumPartitions() > 10
    assert not count_shuffles(lines_df) and "Sort" not in physical_plan(lines_df)


def test_audit_and_loader_agree_on_loadable_files(spark, tmp_path, out):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "crlf").write_bytes(b"1\t2\r\n3\t4\r\n")
    (input_dir / "marked").write_bytes(f"{BOM}1\t2\n3\t4\n".encode())
    (input_dir / "small.gz").write_bytes(gzip.compress(b"1\t2\n3\t4\n"))
    (input_dir / "wrong.gz").write_bytes(gzip.compress(b"1\t2\r\n3\tx\r\n"))
    audit_df = pairs.audit_pair_files(spark, [input_dir], tmp_path / "audit").rows
    first_bad_lines = dict(audit_df.select("file_name", "first_bad_line").collect())
    assert first_bad_lines == {
        "crlf": None,
        "marked": None,
        "small.gz": None,
        "wrong.gz": 2,
    }
    counters = pairs.sort_pairs(spark, [input_dir], out, skip_unloadable=True).counters
    assert counters == {"output": {"records": 6}, "input": {"files left out": 1}}
