"""Tests for job I/O costs: input scan counts and output size."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import format_string, lit

from rangeloom.jobs import attribution, joins, pairs
from rangeloom.jobs.incremental import ClientTable, RangeTable
from rangeloom.operators.range_join import NetworkIndex
from rangeloom.operators.range_lists import parse_ranges
from rangeloom.plans.traffic import approx_clients_per_network
from rangeloom.sources import datasets
from rangeloom.streaming.records import CurrentRanges
from tests.support import to_multiset, make_lines_df, physical_plan, range_line


@pytest.fixture
def passes(spark, monkeypatch):
    """Return a function that runs a job and counts its passes over ``n_lines`` of text input."""
    lines_read = spark.sparkContext.accumulator(0)
    scan_text = datasets.scan_text

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    def scan_and_count(*args):
        df = scan_text(*args)
        return df.mapInArrow(count_lines, df.schema)

    def count_passes(n_lines, job, *args, **kwargs):
        monkeypatch.setattr(datasets, "scan_text", scan_and_count)
        initial_count = lines_read.value
        if (result_df := job(*args, **kwargs).rows) is not None:
            result_df.collect()
        return (lines_read.value - initial_count) / n_lines

    return count_passes


def test_attribution_scans_log_at_most_twice(any_session, passes, text, tmp_path, out):
    log = text(f"{n % 2 * n:08x} x" for n in range(99))
    ranges = text([range_line(0, 50, "net")])
    mixed_args = any_session, [log, ranges], out
    assert (
        passes(100, attribution.attribute_log, *mixed_args, files=2, keep_rows=True)
        == 2
    )
    sliced_args = any_session, [log], tmp_path / "sliced"
    assert (
        passes(100, attribution.attribute_log_sliced, *sliced_args, ranges=[ranges])
        == 1
    )


def test_compression_preserves_lines_and_reduces_output_size(
    any_session, text, tmp_path
):
    log = text(f"{n * 7 % 500:08x} GET /page/{n} HTTP/1.1" for n in range(500))
    inputs = [log, text(range_line(0, end, "net") for end in (300, 400, 500))]
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"
    expected = attribution.attribute_log(any_session, inputs, plain_dir, files=1)
    report = attribution.attribute_log(
        any_session, inputs, gzip_dir, files=1, compress=True
    )
    (plain_bytes,), (gzip_bytes,) = (
        [f.read_bytes() for f in folder.glob("part-*")]
        for folder in (plain_dir, gzip_dir)
    )
    assert (gzip.decompress(gzip_bytes), report.counters) == (
        plain_bytes,
        expected.counters,
    )
    assert 4 * len(gzip_bytes) < len(plain_bytes)
    reloaded_df = datasets.read_lines(
        any_session, [gzip_dir], only=datasets.RESULT_FILES
    )
    assert [
        row.line for row in reloaded_df.collect()
    ] == plain_bytes.decode().splitlines()


def test_joins_scan_once_for_key_counts_and_once_for_rows(
    any_session, passes, text, tmp_path, out
):
    feeds = [text(f"{n % 2 * n}\tv" for n in range(size)) for size in (40, 10)]
    for job in (joins.inner_join, joins.outer_join, joins.override_join):
        assert (
            passes(50, job, any_session, feeds, tmp_path / job.__name__, keep_rows=True)
            == 2
        )
    assert passes(50, joins.join_suite, any_session, feeds, out) == 4


def test_global_sort_scans_input_twice(any_session, passes, text, out):
    files = [text(f"{n}\t0" for n in range(50)), text(["bad"])]
    assert (
        passes(
            51, pairs.sort_pairs, any_session, files, out, files=3, skip_unloadable=True
        )
        == 2
    )


def test_sketches_skip_exact_preaggregation(spark, small_dir):
    assert (
        physical_plan(approx_clients_per_network(spark, small_dir)).count(
            "Exchange hash"
        )
        == 2
    )


def count_rows_on_disk(folder: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in folder.glob("**/data/**/part-*")
    )


@pytest.mark.parametrize("kind", ["clients", "ranges", "stream"])
def test_merge_writes_only_incoming_batch_until_compaction(spark, tmp_path, kind):
    networks = NetworkIndex(
        parse_ranges(make_lines_df(spark, [range_line(0, 2**32 - 1, "all")]))
    )
    stream = CurrentRanges(spark, tmp_path)
    table_classes = {"clients": ClientTable, "ranges": RangeTable}

    def open_table():
        return (
            table_classes[kind](spark, tmp_path)
            if kind in table_classes
            else stream.table(spark)
        )

    for batch_id, batch_size in enumerate((4096, 16)):
        addresses_df = spark.range(0, 2**32, 2**32 // batch_size).withColumn(
            "edition", lit(batch_id)
        )
        ranges_df = addresses_df.withColumn(
            "line", format_string("%1$08x:%1$08x\tnet", "id")
        )
        if kind == "clients":
            columns = (
                "string(edition) as file_name",
                "timestamp(edition) as received_at",
            )
            open_table().load(
                addresses_df.selectExpr("printf('%08x x', id) as line", *columns),
                networks,
            )
        elif kind == "ranges":
            open_table().apply(parse_ranges(ranges_df))
        else:
            stream.process(stream.prepare(ranges_df), batch_id)
    assert count_rows_on_disk(tmp_path) == 4096 + 16
    rows_before = to_multiset(open_table().read())
    metadata_before = open_table().note
    open_table().compact()
    assert (
        to_multiset(open_table().read()),
        open_table().note,
        rows_before.total(),
    ) == (rows_before, metadata_before, 4096)
    assert count_rows_on_disk(tmp_path) == 2 * 4096 + 16
