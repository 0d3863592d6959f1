"""Queries that parse the access log and attribute its requests to address ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from rangeloom.functions.addresses import parse_dotted
from rangeloom.functions.range_keys import KeyFormat
from rangeloom.functions.text import before
from rangeloom.jobs import attribution as jobs
from rangeloom.jobs.archive import archive_runs, fetch_archived
from rangeloom.operators import access_log, ordering
from rangeloom.operators.coverage import CoverageBitmap
from rangeloom.operators.quality import compute_attribution_counters
from rangeloom.operators.range_join import BOUNDS, range_join, with_narrowest_range
from rangeloom.plans.inputs import (
    export_named_files,
    export_text_files,
    read_log,
    read_ranges,
)
from rangeloom.sources.datasets import NUMBERED_FILES
from rangeloom.sources.slices import with_stored_position
from rangeloom.sources.tables import read_table, table_dataset
from rangeloom.sources.text_files import read_output_in_order
from rangeloom.workspace import new_scratch_path

_MIXED_INPUT = ("access_log", "range_lines")


def _read_routed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    def read_lines(table: str) -> DataFrame:
        source_col = lit(table).alias("source_table")
        return read_table(spark, data_dir, table).select(source_col, "line_id", "line")

    log_df, ranges_df = map(read_lines, _MIXED_INPUT)
    return access_log.route_lines(log_df.union(ranges_df)).drop("line")


def _read_request_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log.requests(read_log(spark, data_dir)).select("line_id", "address")


def attribute_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log and range text files, and write each lookup joined to every containing range."""
    inputs = [export_text_files(spark, data_dir, name) for name in _MIXED_INPUT]
    output_path = new_scratch_path(spark, "matches")
    return jobs.attribute_log(
        spark, inputs, output_path, compress=True, keep_rows=True
    ).rows


def publish_and_attribute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the range list with reversed bounds swapped, and join the space-delimited log to it.

    Published keys use ``^`` as the range separator and ``_`` as the point suffix.
    """
    log, ranges = (table_dataset(data_dir, name) for name in _MIXED_INPUT)
    key_format = KeyFormat("^", "_")
    report = jobs.publish_and_attribute(
        spark,
        [log],
        new_scratch_path(spark, "published"),
        ranges=[ranges],
        separator=" ",
        range_separator=key_format.separator,
        point_suffix=key_format.suffix,
        swap_reversed=True,
        compress=True,
        keep_rows=True,
    )
    range_key = key_format.bounds_key(*map(parse_dotted, BOUNDS)).alias("range_key")
    return report.rows.select("address", range_key, "network", "rest")


def request_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed requests, with all fields and their network, into a day-partitioned table."""
    log, ranges = (table_dataset(data_dir, name) for name in _MIXED_INPUT)
    requests_df = jobs.load_requests(
        spark, [log], new_scratch_path(spark, "requests"), ranges=[ranges]
    ).rows
    leading_cols = ["line_id", "request_day", "request_time", "address", "network"]
    return requests_df.select(*leading_cols, *requests_df.drop(*leading_cols).columns)


def attribute_log_sliced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to every containing range and write the matches in ten address slices."""
    log, ranges = (table_dataset(data_dir, name) for name in _MIXED_INPUT)
    output_path = new_scratch_path(spark, "matches")
    return jobs.attribute_log_sliced(
        spark, [log], output_path, ranges=[ranges], slices=10
    ).rows


def watched_range_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that match the small list of watched ranges."""
    watched_df = read_ranges(spark, data_dir, "watched_ranges")
    matches_df = range_join(_read_request_addresses(spark, data_dir), watched_df)
    return matches_df.select("line_id", "address", *BOUNDS, "network")


def narrowest_range_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request, with its narrowest containing range, if any."""
    ranges_df = read_ranges(spark, data_dir)
    attributed_df = with_narrowest_range(
        _read_request_addresses(spark, data_dir), ranges_df
    )
    return attributed_df.select("line_id", "address", "range_id", *BOUNDS, "network")


def attribution_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counters for an attribution run, from input lines to expected matches."""
    return compute_attribution_counters(_read_routed_lines(spark, data_dir))


def merge_match_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the result files of all archived runs, sorted by address, range and network."""
    archive = export_named_files(spark, data_dir, "match_archive")
    output_path = new_scratch_path(spark, "merged")
    jobs.merge_match_files(spark, [archive], output_path, only=NUMBERED_FILES)
    return read_output_in_order(spark, output_path).select("pos", "line")


def merge_sorted_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy result files by address, range and network, sorting only unsorted input."""
    archive = export_named_files(spark, data_dir, "legacy_archive")
    output_path = new_scratch_path(spark, "merged")
    jobs.merge_match_files(
        spark, [archive], output_path, only=NUMBERED_FILES, presorted=True
    )
    return read_output_in_order(spark, output_path).select("pos", "line")


def sorted_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs into one archive and return the historical matches in each watched range."""
    archive_path = new_scratch_path(spark, "archive")
    for source in ("legacy_archive", "match_archive"):
        runs = export_named_files(spark, data_dir, source)
        archive_runs(
            spark, [runs], archive=archive_path, source=source, only=NUMBERED_FILES
        )
    watched = [table_dataset(data_dir, "watched_ranges")]
    report = fetch_archived(
        spark, new_scratch_path(spark, "found"), archive=archive_path, ranges=watched
    )
    return report.rows.selectExpr(
        "range_begin as watch_begin",
        "range_end as watch_end",
        "address",
        "source as source_table",
        "folder",
        "line",
    )


def screened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each server's requests, and those passing each range list's pre-join bitmap filter."""
    candidate_counts = [
        count_if(
            CoverageBitmap(read_ranges(spark, data_dir, table)).might_contain()
        ).alias(name)
        for name, table in (
            ("n_near_listed", "range_lines"),
            ("n_near_watched", "watched_ranges"),
        )
    ]
    requests_df = access_log.requests(read_log(spark, data_dir))
    return requests_df.groupBy("web_server").agg(
        count("*").alias("n_requests"), *candidate_counts
    )


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its address and remaining text, or a reject reason."""
    parsed_df = access_log.parse_log(read_log(spark, data_dir))
    return parsed_df.select("line_id", "address", "rest", "reject_reason")


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lines from the log and the range list as ranges, points, log lines or rejects."""
    return _read_routed_lines(spark, data_dir).drop("reject_reason")


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct client string in the log to its numeric and canonical dotted address."""
    return access_log.normalize_client_addresses(read_log(spark, data_dir))


def partition_log_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition requests into ten address slices and return each with its position in its slice."""
    log = table_dataset(data_dir, "access_log")
    partitioned_df = jobs.partition_log(
        spark, [log], new_scratch_path(spark, "slices"), slices=10
    ).rows
    return with_stored_position(partitioned_df).select(
        "line_id", "slice_no", "pos", "address", "rest"
    )


def sort_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's position when sorted numerically by dotted client address."""
    clients_df = read_log(spark, data_dir).select(
        "line_id", before("line", " ").alias("client_text")
    )
    numbered_df = ordering.order_by_address(
        clients_df, "client_text", ["line_id"]
    ).numbered()
    return numbered_df.select("line_id", "pos", "client_text")
