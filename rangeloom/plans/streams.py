"""Backfills that replay a stored table through a streaming job and return its results."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.plans.inputs import read_ranges
from rangeloom.sources.tables import read_table
from rangeloom.streaming.base import StreamJob, replay
from rangeloom.streaming.logs import (
    ClientVisits,
    HourlyHits,
    LogAttribution,
    LogQuality,
)
from rangeloom.streaming.records import BucketStatistics, CurrentRanges
from rangeloom.workspace import create_scratch_folder

_BATCHES = 3


def _backfill(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return job.catch_up(replay(read_table(job.spark, data_dir, table), _BATCHES))


def stream_attribute_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streamed log to address ranges, appending the matches from each micro-batch."""
    job = LogAttribution(
        spark, create_scratch_folder(spark), read_ranges(spark, data_dir)
    )
    return _backfill(job, data_dir, "access_log")


def stream_network_hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per network and event-time hour, including late arrivals."""
    job = HourlyHits(spark, create_scratch_folder(spark), read_ranges(spark, data_dir))
    return _backfill(job, data_dir, "access_log")


def stream_client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests, ending a visit after over 30 minutes of inactivity."""
    return _backfill(
        ClientVisits(spark, create_scratch_folder(spark)), data_dir, "access_log"
    )


def stream_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each server's fraction of valid lines against a 90% threshold."""
    return _backfill(
        LogQuality(spark, create_scratch_folder(spark)), data_dir, "access_log"
    )


def stream_override_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ranges by their bounds, keeping the latest edition regardless of arrival order."""
    return _backfill(
        CurrentRanges(spark, create_scratch_folder(spark)), data_dir, "range_updates"
    )


def stream_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per bucket of ten keys, rejecting invalid lines individually."""
    return _backfill(
        BucketStatistics(spark, create_scratch_folder(spark)), data_dir, "number_pairs"
    )
