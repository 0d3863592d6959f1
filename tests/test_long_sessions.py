"""Repeated operations in a long-running session do not leak files in the shared folder."""

import pytest

from rangeloom.jobs.incremental import ClientTable
from rangeloom.operators.range_join import NetworkIndex
from rangeloom.plans import streams_sql
from rangeloom.plans.inputs import read_log, read_ranges
from rangeloom.sources.filesystem import Location
from rangeloom.sources.join_store import JoinStore
from rangeloom.sources.sorted_archive import SortedArchive
from rangeloom.streaming.base import replay
from rangeloom.streaming.logs import ClientVisits, HourlyHits, LogAttribution
from rangeloom.workspace import materialize, scratch_block, get_shared_folder
from tests.support import to_multiset, make_df, run_sql, values, write_text

STREAMS = {
    LogAttribution: streams_sql.STREAM_ATTRIBUTE_LOG,
    HourlyHits: streams_sql.STREAM_NETWORK_HOURLY_HITS,
    ClientVisits: streams_sql.STREAM_CLIENT_VISITS,
}


def list_shared_folder(spark):
    """List the shared folder. Spark may clean up checkpoints from earlier tests at any time."""
    return set(Location(spark, get_shared_folder(spark)).child_names())


def test_failed_scratch_block_removes_checkpoints_from_any_session(spark):
    before = list_shared_folder(spark)
    with pytest.raises(InterruptedError), scratch_block(spark):
        materialize(spark.newSession().range(3))
        assert list_shared_folder(spark) - before
        raise InterruptedError("stopped for the test")
    assert list_shared_folder(spark) <= before


@pytest.mark.parametrize("kind", STREAMS)
def test_micro_batch_cleans_up_but_keeps_range_index(
    any_session, odd_dir, tmp_path, kind
):
    ranges = [] if kind is ClientVisits else [read_ranges(any_session, odd_dir)]
    job = kind(any_session, tmp_path, *ranges)
    snapshots = []

    def process(batch_df, batch_id):
        snapshots.append(list_shared_folder(any_session))
        kind.process(job, batch_df, batch_id)

    job.process = process
    result_df = job.catch_up(replay(read_log(any_session, odd_dir), batches=2))
    first, second = snapshots
    assert second | list_shared_folder(any_session) <= first
    assert to_multiset(result_df) == to_multiset(run_sql(odd_dir, STREAMS[kind]))


def test_loading_logs_does_not_leak_files(spark, odd_dir, tmp_path):
    networks = NetworkIndex(read_ranges(spark, odd_dir))
    table = ClientTable(spark, tmp_path)
    before = list_shared_folder(spark)
    assert table.load(read_log(spark, odd_dir), networks)
    assert list_shared_folder(spark) <= before
    assert table.read().count()


def test_join_store_add_does_not_leak_files(spark, tmp_path):
    records_df = make_df(spark, [("k", "v")], "rec_key string, rec_value string")
    store = JoinStore(spark, tmp_path)
    before = list_shared_folder(spark)
    assert store.add("stock", records_df)["records"] == 1
    assert list_shared_folder(spark) <= before


def test_archive_merge_does_not_leak_files(spark, tmp_path):
    write_text(tmp_path / "run" / "part-00000", ["0.0.0.9\tlate", "0.0.0.2\tearly"])
    archive = SortedArchive(spark, tmp_path / "archive")
    before = list_shared_folder(spark)
    assert archive.merge({"runs": [tmp_path / "run"]}).pieces_sorted
    assert list_shared_folder(spark) <= before
    ranges_df = make_df(spark, [(0, 9)], "range_begin long, range_end long")
    assert sorted(values(archive.fetch(ranges_df).select("address"))) == [2, 9]
