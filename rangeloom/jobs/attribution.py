"""Jobs that attribute access log requests to their source networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from rangeloom.functions.addresses import AddressPartitioner
from rangeloom.functions.range_keys import KeyFormat
from rangeloom.functions.text import join_with_tabs
from rangeloom.jobs.range_lists import publish_ranges
from rangeloom.jobs.report import JobReport, job_run
from rangeloom.operators import access_log, ordering
from rangeloom.operators.quality import grade_log_files
from rangeloom.operators.range_join import BOUNDS, narrowest_ranges, range_join
from rangeloom.operators.range_lists import parse_ranges, render_addresses
from rangeloom.operators.request_fields import REQUEST_COLUMNS, with_request_fields
from rangeloom.operators.skew import lookup_join
from rangeloom.operators.sorted_pieces import merge_sorted_partitions
from rangeloom.operators.windows import sort_evenly
from rangeloom.sources.datasets import (
    RESULT_FILES,
    Source,
    filter_existing_datasets,
    read_lines,
    read_records,
    with_line_ids,
    write_table,
)
from rangeloom.sources.slices import read_slices, write_slices
from rangeloom.sources.text_files import (
    preserve_leading_bom,
    write_lines,
    write_split_files,
)
from rangeloom.workspace import materialize

MATCH_FIELDS = ("address", *BOUNDS, "network", "rest")
QUARANTINE_FOLDER = "_quarantine"


def _read_lines_without_metadata(
    spark: SparkSession, inputs: Sequence[Source]
) -> DataFrame:
    return read_lines(spark, inputs).drop("folder", "file_name", "file_path")


def attribute_log(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    split_logs: Sequence[Source] = (),
    separator: str = " ",
    range_separator: str = ":",
    point_suffix: str = ";",
    swap_reversed: bool = False,
    files: int | None = None,
    compress: bool = False,
    keep_rows: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Attribute every log line to each range that contains its client address.

    Inputs may mix logs, range lists and preformatted point lookups. ``split_logs`` are additional
    logs of (client, rest of line) records, delimited by ``separator`` in text files.

    Each match is written as one line: dotted address, range begin, range end, network and the rest
    of the log line. Each file is sorted by address. Setting ``files`` also sorts globally across
    files; otherwise the log is not shuffled if the range list can be broadcast. The input is
    scanned twice, first for ranges and counters and then for lookups, and the join runs once. With
    ``keep_rows``, the join result is materialized and returned as the report's ``rows``.

    Every match repeats its log line, so nested ranges make the output several times larger than
    the log. Set ``compress`` to gzip the output files.
    """
    key_format = KeyFormat(range_separator, point_suffix)
    with job_run(spark, output, overwrite) as (out_dir, report):
        lines = read_lines(spark, inputs).select("line")
        routed = access_log.route_lines(lines, key_format, swap_reversed=swap_reversed)
        if split_logs:
            routed_split = access_log.route_split_log(
                read_records(spark, split_logs, separator)
            )
            routed = routed.unionByName(routed_split, allowMissingColumns=True)
        counter_input = routed.select("kind", "reject_reason", *BOUNDS, "payload")
        with report.counting(counter_input, access_log.routing_counters()) as counted:
            ranges = materialize(access_log.routed_ranges(counted))
        matches = range_join(access_log.routed_lookups(routed), ranges)
        if keep_rows or files is not None:
            matches = materialize(matches)
            report.rows = render_addresses(matches, "address", *BOUNDS).select(
                *MATCH_FIELDS
            )
        sort_cols = ["address", *BOUNDS, "network"]
        if files is None:
            sorted_df = matches.sortWithinPartitions(*sort_cols)
        else:
            sorted_df = sort_evenly(matches, sort_cols, files)
        formatted = render_addresses(sorted_df, "address", *BOUNDS)
        written = write_lines(
            formatted, out_dir, join_with_tabs(*MATCH_FIELDS), compress=compress
        )
        report.count("join", "matches", written)
    return report


def publish_and_attribute(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    ranges: Sequence[Source],
    separator: str = " ",
    range_separator: str = ":",
    point_suffix: str = ";",
    swap_reversed: bool = False,
    compress: bool = False,
    keep_rows: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Clean and publish a range list, then attribute split logs against the published files.

    The list is written to ``ranges`` and the result to ``matches``. Both are committed together.
    """
    key_opts = {"range_separator": range_separator, "point_suffix": point_suffix}
    with job_run(spark, output, overwrite) as (out_dir, report):
        range_dir = f"{out_dir}/ranges"
        match_dir = f"{out_dir}/matches"
        publish = publish_ranges(
            spark, ranges, range_dir, swap_reversed=swap_reversed, **key_opts
        )
        log_opts = {"split_logs": inputs, "separator": separator}
        output_opts = {"compress": compress, "keep_rows": keep_rows}
        join = attribute_log(
            spark, [range_dir], match_dir, **output_opts, **log_opts, **key_opts
        )
        report.counters, report.rows = publish.counters | join.counters, join.rows
    return report


def attribute_log_sliced(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    ranges: Sequence[Source],
    slices: int = 10,
    range_separator: str = ":",
    point_suffix: str = ";",
    overwrite: bool = False,
) -> JobReport:
    """Attribute a log against a range list of any size, partitioning the output by address range.

    Each match includes the range's original bounds, a ``line_id`` and a ``range_id``. For text
    input, the ids are 1-based line numbers across all files in path order. ``slices`` only affects
    the output directory layout, not the parallelism of the join. The log is scanned once.
    """
    fmt = KeyFormat(range_separator, point_suffix)
    partition_id = AddressPartitioner(slices).of("address").alias("slice_no")
    with job_run(spark, output, overwrite) as (out_dir, report):
        range_lines = with_line_ids(_read_lines_without_metadata(spark, ranges))
        count = F.count("*")
        with (
            report.counting(range_lines, {("ranges", "lines"): count}) as counted,
            report.counting(
                parse_ranges(counted, fmt), {("ranges", "accepted"): count}
            ) as valid,
        ):
            ranges_df = materialize(valid)
        range_counts = report.counters["ranges"]
        report.count(
            "ranges", "rejected", range_counts["lines"] - range_counts["accepted"]
        )
        log = access_log.parse_log(_read_lines_without_metadata(spark, inputs)).drop(
            "line", "rest", "reject_reason"
        )
        with report.counting(with_line_ids(log), access_log.log_counters()) as counted:
            requests = materialize(counted).where("address is not null")
        matches = materialize(range_join(requests, ranges_df))
        matches = matches.select(
            "line_id", "range_id", partition_id, "address", *BOUNDS, "network"
        )
        write_slices(matches, out_dir, ["address", "line_id", "range_id"])
    report.rows = read_slices(spark, output, matches.schema).select(*matches.columns)
    return report


def load_requests(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    ranges: Sequence[Source],
    overwrite: bool = False,
) -> JobReport:
    """Load a raw log into a typed table of requests and their networks, partitioned by day.

    Each request gets the network of the narrowest range containing its address, if any. Invalid
    lines are written unchanged to ``_quarantine`` as Parquet, with their id and rejection reason.
    """
    with job_run(spark, output, overwrite) as (out_dir, report):
        parsed = with_request_fields(
            with_line_ids(_read_lines_without_metadata(spark, inputs))
        )
        parsed = parsed.withColumn("line", expr("if(reason is null, null, line)"))
        with report.counting(parsed, {("lines", "read"): F.count("*")}) as counted:
            parsed = materialize(counted)
        ranges_df = parse_ranges(
            with_line_ids(_read_lines_without_metadata(spark, ranges))
        )
        requests = parsed.where("reason is null").select("line_id", *REQUEST_COLUMNS)
        networks = narrowest_ranges(requests.select("address").distinct(), ranges_df)
        enriched = lookup_join(
            requests, networks.select("address", "network"), ["address"], "left"
        )
        rebalanced = enriched.hint("rebalance", "request_day")
        with report.counting(
            rebalanced, {("lines", "loaded"): F.count("*")}
        ) as counted:
            counted.write.partitionBy("request_day").parquet(out_dir)
        invalid = parsed.where("reason is not null").select("line_id", "reason", "line")
        report.count(
            "lines",
            "quarantined",
            write_table(invalid, f"{out_dir}/{QUARANTINE_FOLDER}"),
        )
    output_df = spark.read.schema(enriched.schema).parquet(str(output))
    report.rows = output_df.select(*requests.columns, "network")
    return report


def partition_log(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    slices: int = 10,
    overwrite: bool = False,
) -> JobReport:
    """Write a log's requests to one directory per address partition, each sorted by address."""
    partition_id = AddressPartitioner(slices).of("address").alias("slice_no")
    with job_run(spark, output, overwrite) as (out_dir, report):
        requests = access_log.requests(
            with_line_ids(_read_lines_without_metadata(spark, inputs))
        )
        requests = requests.select("line_id", partition_id, "address", "rest")
        write_slices(requests, out_dir, ["address", "line_id"])
    report.rows = read_slices(spark, output, requests.schema)
    return report


def merge_match_files(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    only: str = RESULT_FILES,
    files: int | None = None,
    presorted: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Merge the output files of several attribution runs, sorted by address, range and network.

    Each input line is written exactly once, unchanged. Unrelated files, such as notes or partial
    copies, are ignored, and missing inputs are skipped with a warning.

    Set ``presorted`` if most files are already sorted: each file is checked first, and only
    unsorted or overlapping files are shuffled. Each output file is then written as part files.
    """
    if presorted and files is not None:
        raise ValueError("the number of files follows from presorted input")
    with job_run(spark, output, overwrite) as (out_dir, report):
        existing_inputs = filter_existing_datasets(spark, inputs)
        report.count("input", "missing paths", len(inputs) - len(existing_inputs))
        lines = read_lines(spark, existing_inputs, only=only)
        if presorted:
            origin = struct(*lines.drop("line", "line_id").columns).alias("origin")
            merged = merge_sorted_partitions(
                ordering.with_match_key(lines.select(origin, "line"))
            )
            output_df = merged.selectExpr(
                "'part-' || lpad(stretch, 9, '0') as file_name", "line"
            )
            written = write_split_files(preserve_leading_bom(output_df), out_dir)
        else:
            written = write_lines(ordering.order_by_match(lines).sorted(files), out_dir)
        report.count("output", "lines", written)
    return report


def keep_requests(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    overwrite: bool = False,
) -> JobReport:
    """Write valid request lines and assign each input file a status based on its rejected lines.

    The statuses are written as Parquet to ``_file_status`` in the output directory.
    """
    with job_run(spark, output, overwrite) as (out_dir, report):
        log = read_lines(spark, inputs)
        report.count(
            "output", "lines", write_lines(log.where(access_log.is_request()), out_dir)
        )
        status_counters = {
            ("files", status): count_if(col("status") == status)
            for status in ("Complete Success", "Partial Success", "Total Failure")
        }
        with report.counting(grade_log_files(log), status_counters) as file_statuses:
            report.rows = materialize(file_statuses)
        report.rows.write.parquet(f"{out_dir}/_file_status")
    return report
