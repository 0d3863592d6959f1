"""Jobs that prepare and annotate range lists."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from rangeloom.functions.addresses import AddressPartitioner
from rangeloom.functions.range_keys import KeyFormat
from rangeloom.functions.text import after, before
from rangeloom.jobs.report import JobReport, job_run
from rangeloom.operators.access_log import requests
from rangeloom.operators.range_history import HISTORY_SCHEMA, ranges_as_of, spells
from rangeloom.operators.range_join import BOUNDS
from rangeloom.operators.range_lists import (
    decode_keys,
    encode_keys,
    parse_ranges,
    span_lines,
    validate_ranges,
)
from rangeloom.operators.records import RECORD, join_side_data
from rangeloom.sources.datasets import (
    Source,
    read_lines,
    with_line_ids,
    write_records,
    write_table,
)
from rangeloom.sources.placed_files import write_numbered_files
from rangeloom.workspace import materialize

_REJECTION_REASONS = ("reversed", "bad begin", "bad end", "bad point", "invalid key")


def span_ranges(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    slices: int = 10,
    range_separator: str = ":",
    point_suffix: str = ";",
    in_parts: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Split each range into one fragment per address slice and write one sorted file per slice.

    File ``i`` holds slice ``i``. An input fragment is treated as a range with its original bounds.
    """
    key_format = KeyFormat(range_separator, point_suffix)
    with job_run(spark, output, overwrite) as (staging_dir, report):
        lines = read_lines(spark, inputs).select("line")
        spans = materialize(
            span_lines(lines, AddressPartitioner(slices), key_format).drop("line")
        )
        columns = ("out_key", "rec_value")
        write_numbered_files(
            spans,
            staging_dir,
            "slice_no",
            slices,
            order=columns,
            columns=columns,
            in_parts=in_parts,
        )
        is_invalid = "(kind = 'point' or range_begin <= range_end) is not true"
        invalid = (
            decode_keys(lines, key_format)
            .where(is_invalid)
            .selectExpr("'input'", "null")
        )
        written = spans.selectExpr(
            "if(is_point, 'points', 'fragments') as kind", "slice_no"
        )
        slice_counts = written.union(invalid).groupBy("kind", "slice_no").count()
        report.count("input", "invalid keys", 0)
        for kind, slice_no, n in sorted(slice_counts.collect()):
            report.count(
                kind, "invalid keys" if slice_no is None else f"slice {slice_no}", n
            )
    return report


def publish_ranges(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    read_as: Sequence[str] = (":", ";"),
    range_separator: str = ":",
    point_suffix: str = ";",
    swap_reversed: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Write a list's valid ranges and points as lower-case hex with the given delimiters.

    ``read_as`` is the range separator and point suffix of the input. Reversed ranges are dropped
    unless ``swap_reversed`` is set. Every line is counted as published or rejected, by status.
    """
    in_format = KeyFormat(*read_as)
    out_format = KeyFormat(range_separator, point_suffix)
    with job_run(spark, output, overwrite) as (staging_dir, report):
        validated = validate_ranges(
            read_lines(spark, inputs).select("line"), keys=in_format
        )
        if not swap_reversed:
            validated = validated.replace("swapped", "reversed", "status")
        status = col("status")
        valid_statuses = ("ok", "swapped", "point")
        counters = {
            ("published" if name in valid_statuses else "rejected", name): count_if(
                status == name
            )
            for name in (*valid_statuses, *_REJECTION_REASONS)
        }
        point_key = out_format.point_key(in_format.point(before("line")))
        key = when(status == "point", point_key).otherwise(
            out_format.bounds_key(*BOUNDS)
        )
        with report.counting(validated, counters) as observed:
            records = observed.where(status.isin(*valid_statuses)).select(
                key, after("line")
            )
            write_records(records.toDF(*RECORD), staging_dir)
    return report


def store_range_history(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    updates: str,
    overwrite: bool = False,
) -> JobReport:
    """Write a history table of which network owned each range in which editions of a list.

    The inputs are the initial snapshot; ``updates`` is Parquet with ``edition`` and ``line``.
    """
    with job_run(spark, output, overwrite) as (staging_dir, report):
        update_lines = spark.read.schema("edition int, line string").parquet(
            str(updates)
        )
        history = spells(
            parse_ranges(read_lines(spark, inputs)), parse_ranges(update_lines)
        )
        report.count("output", "spells", write_table(history, staging_dir))
    report.rows = spark.read.schema(HISTORY_SCHEMA).parquet(str(output))
    return report


def restore_ranges(
    spark: SparkSession,
    output: str,
    *,
    table: str,
    edition: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Restore a range list from its history as of ``edition``, by default the initial snapshot."""
    with job_run(spark, output, overwrite) as (staging_dir, report):
        snapshot = ranges_as_of(
            spark.read.schema(HISTORY_SCHEMA).parquet(str(table)), edition
        )
        records = snapshot.select(KeyFormat().bounds_key(*BOUNDS), "network").toDF(
            *RECORD
        )
        report.count("output", "ranges", write_records(records, staging_dir))
    return report


def export_keys(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    ranges: Sequence[Source],
    range_separator: str = ":",
    point_suffix: str = ";",
    overwrite: bool = False,
) -> JobReport:
    """Write log requests and ranges with keys that sort lexicographically in address order."""
    key_format = KeyFormat(range_separator, point_suffix)
    with job_run(spark, output, overwrite) as (staging_dir, report):
        points = requests(read_lines(spark, inputs)).withColumn("kind", lit("point"))
        range_rows = parse_ranges(read_lines(spark, ranges)).withColumn(
            "kind", lit("range")
        )
        report.rows = encode_keys(
            points, range_rows.withColumnRenamed("range_id", "line_id"), key_format
        )
        n_written = write_records(report.rows, staging_dir, ("out_key", "out_value"))
        report.count("output", "records", n_written)
    return report


def look_up_networks(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    side_data: str,
    overwrite: bool = False,
) -> JobReport:
    """Enrich each range by joining a Parquet lookup table on ``network``."""
    with job_run(spark, output, overwrite) as (staging_dir, report):
        ranges = parse_ranges(
            with_line_ids(read_lines(spark, inputs)).select("line_id", "line")
        )
        enriched = join_side_data(ranges, spark.read.parquet(side_data), "network")
        counters = {
            ("lookups", "found"): count_if("found"),
            ("lookups", "missing"): count_if(~col("found")),
        }
        with report.counting(enriched, counters) as observed:
            observed.write.parquet(staging_dir)
    report.rows = spark.read.schema(enriched.schema).parquet(str(output))
    return report
