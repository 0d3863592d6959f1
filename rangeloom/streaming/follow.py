"""Entry point for running a streaming job by name."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rangeloom.jobs.report import JobReport
from rangeloom.operators.range_lists import parse_ranges
from rangeloom.sources.datasets import Dataset, Source, read_lines, with_line_ids
from rangeloom.sources.tables import SCHEMAS
from rangeloom.streaming.base import read_file_stream
from rangeloom.streaming.logs import (
    ClientVisits,
    HourlyHits,
    LogAttribution,
    LogQuality,
)
from rangeloom.streaming.records import BucketStatistics, CurrentRanges

# Maps each stream name to its job class and the standard table defining its Parquet input schema.
STREAMS = {
    "attribution": (LogAttribution, "access_log"),
    "hourly-hits": (HourlyHits, "access_log"),
    "visits": (ClientVisits, "access_log"),
    "log-quality": (LogQuality, "access_log"),
    "current-ranges": (CurrentRanges, "range_updates"),
    "bucket-statistics": (BucketStatistics, "number_pairs"),
}


def follow(
    spark: SparkSession,
    *,
    stream: str,
    inbox: Source,
    table: str,
    ranges: Sequence[Source] = (),
    files_per_batch: int | None = None,
    every: str | None = None,
    compact: bool = False,
) -> JobReport:
    """Keep a stored result up to date with the files that arrive in a folder.

    Stops after processing all available input, unless ``every`` sets a trigger interval. Either
    way, the next run on the same table resumes from the checkpoint. The range and bucket
    statistics tables gain a layer per batch, and ``compact`` merges these layers at the end.
    """
    job_class, source_table = STREAMS[stream]
    if bool(ranges) != (job_class in (LogAttribution, HourlyHits)):
        raise ValueError(
            f"the {stream} stream takes {'no' if ranges else 'a'} range list"
        )
    inbox = Dataset.of(inbox)
    schema = "line string" if inbox.format == "text" else SCHEMAS[source_table]
    stream_df = read_file_stream(
        spark,
        inbox.path,
        schema,
        file_format=inbox.format,
        files_per_batch=files_per_batch,
    )
    static_inputs = (
        [parse_ranges(with_line_ids(read_lines(spark, ranges)))] if ranges else []
    )
    job = job_class(spark, table, *static_inputs)
    job.start(stream_df, every).awaitTermination()
    if compact and job_class in (CurrentRanges, BucketStatistics):
        job.table(spark).compact()
    report = JobReport(rows=job.read())
    report.count("table", "rows", report.rows.count())
    return report
