"""Tests for merging mostly sorted files into an archive or a single text dataset."""

from collections import Counter
from ipaddress import IPv4Address

import pyarrow.parquet as pq
import pytest

from rangeloom.jobs.archive import archive_runs, fetch_archived
from rangeloom.jobs.attribution import merge_match_files
from rangeloom.operators.sorted_pieces import (
    merge_sorted_partitions,
    compute_partition_bounds,
)
from rangeloom.sources import sorted_archive
from rangeloom.sources.sorted_archive import MergeCounts, SortedArchive
from rangeloom.sources.text_files import read_output_in_order
from tests.support import (
    to_multiset,
    snapshot_files,
    make_df,
    physical_plan,
    range_line,
    count_shuffles,
    write_text,
)

RANGE_BOUNDS_SCHEMA = "range_begin long, range_end long"


def match(address):
    return f"{IPv4Address(address)}\t0.0.0.0\t9.9.9.9\tnet\trest"


@pytest.fixture
def run(tmp_path):
    """Return a factory that writes one part file per address list and returns the run directory."""

    def write_run(name, *files):
        for index, addresses in enumerate(files):
            write_text(
                tmp_path / "runs" / name / f"part-{index:05}", map(match, addresses)
            )
        return tmp_path / "runs" / name

    return write_run


def read_addresses_per_file(archive, root):
    """Map each active file to its addresses, in archive order, reading the data without Spark."""
    entries = archive.files().orderBy("low", "high").collect()
    paths = [root / entry.delivery / "lines" / entry.piece for entry in entries]
    return {path: pq.ParquetFile(path).read()["address"].to_pylist() for path in paths}


def test_merge_sorts_only_overlapping_or_unsorted_files(
    any_session, run, out, monkeypatch
):
    archive = SortedArchive(any_session, out)
    first = [[10, 20, 30], [30, 30], [30, 45], [100, 110], [300, 310]]
    with monkeypatch.context() as patch:
        patch.setattr(sorted_archive, "sort_evenly", None)
        delivery = {"s": [run("a [1]", *first).parent]}
        assert archive.merge(delivery) == MergeCounts(1, 0, 11, 0, 5, 0, 0)
    snapshot = snapshot_files(out)
    old_files = read_addresses_per_file(archive, out)

    second = [[105, 120], [9, 2, 5], [200, 210], [400, 420], [410, 430]]
    assert archive.merge({"s": [run("b,%", *second)]}) == MergeCounts(
        1, 0, 11, 0, 1, 4, 1
    )
    files = read_addresses_per_file(SortedArchive(any_session, out), out)
    assert sum(files.values(), []) == sorted(sum(first + second, []))
    assert [old_files[path] for path in old_files.keys() - files.keys()] == [[100, 110]]
    assert snapshot_files(out).items() > snapshot.items()
    assert set(out.glob("*2/lines/*/part-*")) == files.keys() - old_files.keys()


def test_fetch_prunes_files_outside_requested_ranges(spark, run, text, tmp_path, out):
    files = [[10, 20], [30, 40], [50, 60], [70, 80], [90, 99]]
    archive_runs(spark, [run("a", *files)], archive=out)
    bounds = [(0, 9), (21, 29), (35, 36), (60, 70), (60, 70), (60, 60)]
    pruned_df = SortedArchive(spark, out).lines_near(
        make_df(spark, bounds, RANGE_BOUNDS_SCHEMA)
    )
    assert (len(pruned_df.inputFiles()), pruned_df.count()) == (3, 6)
    range_paths = [text(range_line(*pair, "watched") for pair in bounds)]
    fetched_df = fetch_archived(
        spark, tmp_path / "found", archive=out, ranges=range_paths
    ).rows
    assert sorted(fetched_df.select("range_end", "line").collect()) == [
        (60, match(60)),
        (70, match(60)),
        (70, match(70)),
    ]


def test_archive_runs_is_atomic_and_idempotent(spark, run, out, monkeypatch):
    first = run("a", [1, 5])
    second = run("b", [3, 3, 4])
    write_text(second / "part-7", ["host.example\tx", "", "0a000001\thex"])
    write_text(second / "part-7.tmp", [match(2)])
    archive_runs(spark, [first, first], archive=out)
    snapshot = snapshot_files(out)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(sorted_archive, "sort_evenly", None)
        archive_runs(spark, [second], archive=out)
    assert snapshot_files(out) == snapshot
    for num_merged in (1, 0):
        counters = archive_runs(spark, [first.parent], archive=out).counters["archive"]
        assert (counters["runs merged"], counters["runs known"]) == (
            num_merged,
            2 - num_merged,
        )
    archive = SortedArchive(spark, out)
    assert archive.runs() == {("runs", "a"), ("runs", "b")}
    assert sum(read_addresses_per_file(archive, out).values(), []) == [1, 3, 3, 4, 5]
    assert to_multiset(archive.quarantined()) == Counter(
        ("runs", "b", "part-7", line)
        for line in ("host.example\tx", "", "0a000001\thex")
    )


def test_merge_splits_large_files_and_hot_keys(tiny_splits, run, out):
    presorted = list(range(1000, 1100))
    skewed = [7] * 100 + [9, 3]
    archive = SortedArchive(tiny_splits, out)
    counts = archive.merge({"s": [run("a", presorted, skewed)]}, lines_per_file=15)
    files = list(read_addresses_per_file(archive, out).values())
    assert counts.pieces_taken_over > 6 and max(map(len, files)) <= 15
    assert sum(files, []) == sorted(presorted + skewed)


def test_merging_many_small_files_uses_fewer_tasks_than_files(spark, run, out):
    files = [[n, n] for n in range(60)] + [[100 + n, 900 + n] for n in range(340)]
    sc = spark.sparkContext
    archive = SortedArchive(spark, out)
    sc.setLocalProperty("spark.jobGroup.id", str(out))
    try:
        assert archive.merge({"s": [run("a", *files)]}) == MergeCounts(
            1, 0, 800, 0, 60, 340, 0
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(out)))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert 0 < sum(stage.numCompletedTasks for stage in stages if stage) < len(files)
    assert sum(read_addresses_per_file(archive, out).values(), []) == sorted(
        sum(files, [])
    )


def test_delivery_without_valid_addresses_is_fully_quarantined(spark, run, out):
    archive = SortedArchive(spark, out)
    write_text(run("a") / "part-0", ["host.example\tx"])
    assert archive.merge({"s": [run("a")]}) == MergeCounts(1, 0, 0, 1, 0, 0, 0)
    assert archive.merge({"s": [run("b", [1, 2])]}) == MergeCounts(1, 0, 2, 0, 1, 0, 0)
    assert list(read_addresses_per_file(archive, out).values()) == [[1, 2]]


def test_detects_unsorted_keys_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    key_expr = "if(id < 8, id % 4, id) as key"
    df = session.range(0, 16, 1, 1).selectExpr(
        "id div 8 as piece", "id as place", key_expr
    )
    assert sorted(compute_partition_bounds(df).collect()) == [
        (0, 8, 0, 3, False),
        (1, 8, 8, 15, True),
    ]


def test_disjoint_sorted_partitions_merge_without_shuffle_or_sort(spark):
    df = spark.range(0, 90, 1, 2).selectExpr(
        "id div 15 as origin", "id - id div 15 * 50 as key"
    )
    merged_df = merge_sorted_partitions(df)
    assert not count_shuffles(merged_df) and "Sort" not in physical_plan(merged_df)
    keys = [row.key for row in sorted(merged_df.collect(), key=lambda row: row.stretch)]
    assert keys == sorted(keys) and len(keys) == 90


def test_merge_verifies_order_of_presorted_input(spark, run, out):
    files = [[300, 2560], [9, 10, 256], [5000, 4000], [6000, 6002], [6001, 6003]]
    merge_match_files(spark, [run("a", *files)], out, presorted=True)
    output_rows = read_output_in_order(spark, out).orderBy("pos").collect()
    assert [row.line for row in output_rows] == list(map(match, sorted(sum(files, []))))
