"""Streams and incremental loads recover from any interruption without losing or duplicating rows."""

import json
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rangeloom.jobs.incremental import ClientTable, RangeTable
from rangeloom.operators.range_join import NetworkIndex
from rangeloom.plans import ranges_sql, streams_sql
from rangeloom.plans.inputs import read_log, read_ranges
from rangeloom.sources.filesystem import Location
from rangeloom.sources.tables import SCHEMAS
from rangeloom.streaming.base import read_file_stream, replay
from rangeloom.streaming.logs import (
    ClientVisits,
    HourlyHits,
    LogAttribution,
    LogQuality,
)
from rangeloom.streaming.records import BucketStatistics, CurrentRanges
from tests.support import to_multiset, log_line, run_sql, values, write_text

STREAMS = {
    LogAttribution: ("access_log", streams_sql.STREAM_ATTRIBUTE_LOG),
    HourlyHits: ("access_log", streams_sql.STREAM_NETWORK_HOURLY_HITS),
    ClientVisits: ("access_log", streams_sql.STREAM_CLIENT_VISITS),
    LogQuality: ("access_log", streams_sql.STREAM_LOG_QUALITY),
    CurrentRanges: ("range_updates", streams_sql.STREAM_OVERRIDE_UPSERT),
    BucketStatistics: ("number_pairs", streams_sql.STREAM_BUCKET_STATS),
}


def stop(*_):
    raise InterruptedError("stopped for the test")


def read_text_stream(spark, input_dir):
    return read_file_stream(spark, input_dir, "line string", file_format="text")


@pytest.mark.parametrize("kind", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, kind
):
    table_name, sql = STREAMS[kind]
    arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
    (tmp_path / "inbox").mkdir()
    for file_id in (0, 1):
        pq.write_table(
            arrow_table[file_id::2], tmp_path / "inbox" / f"{file_id}.parquet"
        )
    stream = read_file_stream(
        spark, tmp_path / "inbox", SCHEMAS[table_name], files_per_batch=1
    )
    ranges = (
        [read_ranges(spark, odd_dir)] if kind in (LogAttribution, HourlyHits) else []
    )
    create_job = partial(kind, spark, tmp_path / "job", *ranges)

    failing_job = create_job()
    failing_job.process = lambda df, batch_id: stop(
        kind.process(failing_job, df, batch_id)
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        failing_job.catch_up(stream)
    after_first_batch = to_multiset(create_job().read())
    assert after_first_batch

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename", stop)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            create_job().catch_up(stream)
    assert to_multiset(create_job().read()) == after_first_batch

    assert to_multiset(create_job().catch_up(stream)) == to_multiset(
        run_sql(odd_dir, sql)
    )


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path):
    midnight = datetime(2024, 3, 1)
    gap = timedelta(minutes=30)
    timestamps = [midnight - gap, midnight + gap, midnight + timedelta(days=40)]
    write_text(tmp_path / "inbox" / "on time", [log_line(1, ts) for ts in timestamps])
    job = ClientVisits(spark, tmp_path / "job")
    stream = read_text_stream(spark, tmp_path / "inbox")
    assert values(job.catch_up(stream).select("n_requests")) == [1, 1, 1]
    write_text(tmp_path / "inbox" / "late", [log_line(1, midnight)])
    assert sorted(values(job.catch_up(stream).select("n_requests"))) == [1, 3]


def test_malformed_pairs_are_quarantined_unchanged(spark, tmp_path):
    write_text(tmp_path / "inbox" / "pairs", ["1\t5", "2\tfive", "", "3\t7"])
    job = BucketStatistics(spark, tmp_path / "job")
    assert job.catch_up(read_text_stream(spark, tmp_path / "inbox")).collect() == [
        (0, 1, 2, 5, 7, 6)
    ]
    assert sorted(values(job.read_quarantine())) == ["", "2\tfive"]


def test_replay_reports_rejected_row_counts_per_batch(spark, small_dir, tmp_path):
    job = LogAttribution(spark, tmp_path, read_ranges(spark, small_dir))
    job.catch_up(replay(read_log(spark, small_dir), batches=3))
    reports = [
        json.loads(file.read_text()) for file in tmp_path.glob("matches/*/_report.json")
    ]
    server_stats = run_sql(small_dir, streams_sql.STREAM_LOG_QUALITY).to_pylist()
    assert len(reports) == 3
    assert sum(report["counters"]["log"]["rejected"] for report in reports) == sum(
        stats["n_lines"] - stats["n_valid"] for stats in server_stats
    )


def test_interrupted_and_repeated_loads_count_files_exactly_once(
    spark, odd_dir, tmp_path
):
    log_df = read_log(spark, odd_dir)
    networks = NetworkIndex(read_ranges(spark, odd_dir))
    full_load_table = ClientTable(spark, tmp_path / "whole")
    n_files = full_load_table.load(log_df, networks)
    open_table = partial(ClientTable, spark, tmp_path / "stepwise")

    assert open_table().load(log_df.where("file_name = 'plain.txt'"), networks) == 1
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", stop)
        open_table().load(log_df, networks)
    assert values(open_table().loaded_files()) == ["plain.txt"]
    assert open_table().load(log_df, networks) == n_files - 1
    assert open_table().load(log_df, networks) == 0
    assert to_multiset(open_table().read()) == to_multiset(full_load_table.read())


def test_range_upserts_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    updates_df = read_ranges(spark, odd_dir, "range_updates")
    open_table = partial(RangeTable, spark, tmp_path)
    open_table().apply(read_ranges(spark, odd_dir))
    initial_state = to_multiset(open_table().read())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", stop)
        open_table().apply(updates_df)
    assert to_multiset(open_table().read()) == initial_state
    for editions in ("1", "2, -1", "0, 1, 2"):
        open_table().apply(updates_df.where(f"edition in ({editions})"))
    assert to_multiset(open_table().read()) == to_multiset(
        run_sql(odd_dir, ranges_sql.UPSERT_RANGE_TABLE)
    )
