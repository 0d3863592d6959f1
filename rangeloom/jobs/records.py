"""Jobs that copy, convert, sort, merge and validate key/value files."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from rangeloom.functions.columns import total
from rangeloom.functions.text import TAB
from rangeloom.jobs.report import JobReport, job_run
from rangeloom.operators import grouping, ordering, quality
from rangeloom.operators.quality import PASS_THRESHOLD
from rangeloom.operators.records import RECORD, has_integer_key, with_integer_keys
from rangeloom.operators.windows import sort_evenly
from rangeloom.sources.datasets import Source, read_records, write_records
from rangeloom.sources.sequence_files import write_sequence_files
from rangeloom.workspace import materialize


def _validate_integer_keys(
    records: DataFrame, threshold: Fraction | float, report: JobReport
) -> None:
    """Count non-integer keys and set a failing exit code if too few keys parse as integers."""
    counts = records.agg(
        count("*").alias("total"), count_if(has_integer_key()).alias("parsed")
    )
    summary = counts.withColumn(
        "status", quality.grade("total", "parsed", threshold)
    ).first()
    n_rejected = summary.total - summary.parsed
    report.count("input", "total", summary.total)
    report.count("input", "parsed", summary.parsed)
    report.count("input", "number format", n_rejected)
    if n_rejected:
        report.warn(
            f"{summary.status}: {n_rejected} of {summary.total} keys are no integer"
        )
    report.exit_code = int(summary.status == "failed")


def copy_records(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    separator: str = TAB,
    output_format: str = "text",
    overwrite: bool = False,
) -> JobReport:
    """Copy records without a shuffle, converting only the separator and file format."""
    with job_run(spark, output, overwrite) as (staging_dir, report):
        records = read_records(spark, inputs, separator).select(*RECORD)
        if output_format == "sequence":
            # Spark does not report observed metrics for SequenceFile writes.
            report.count("records", "read", records.count())
            n_written = write_records(records, staging_dir, file_format=output_format)
        else:
            with report.counting(
                records, {("records", "read"): count("*")}
            ) as observed:
                n_written = write_records(
                    observed, staging_dir, file_format=output_format
                )
        report.count("records", "written", n_written)
    return report


def store_typed_records(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    compression: str | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Write the records with integer keys as SequenceFiles of 64-bit keys and text values."""
    with job_run(spark, output, overwrite) as (staging_dir, report):
        typed_records = with_integer_keys(read_records(spark, inputs)).select(*RECORD)
        write_sequence_files(typed_records.fillna(""), staging_dir, compression)
    return report


def sort_text_keys(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    files: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Sort records globally by key and then value, in byte order: ``10`` comes before ``9``."""
    with job_run(spark, output, overwrite) as (staging_dir, report):
        sorted_records = ordering.by_key(read_records(spark, inputs)).sorted(files)
        report.count("output", "records", write_records(sorted_records, staging_dir))
    return report


def sort_integer_keys(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    threshold: Fraction | float = PASS_THRESHOLD,
    files: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Sort records globally by integer key, dropping and counting those with non-integer keys.

    The output is always written; the exit code indicates whether enough keys were integers.
    """
    with job_run(spark, output, overwrite) as (staging_dir, report):
        records = read_records(spark, inputs)
        _validate_integer_keys(records, threshold, report)
        sorted_records = ordering.by_key(with_integer_keys(records)).sorted(files)
        report.count("output", "records", write_records(sorted_records, staging_dir))
    return report


def merge_values(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    threshold: Fraction | float = PASS_THRESHOLD,
    values_per_line: int | None = None,
    files: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Collect the values of each integer key into one quoted, comma-separated line.

    A line is limited to 2 GB; ``values_per_line`` splits larger groups across several lines. The
    exit code indicates whether enough keys were integers.
    """
    with job_run(spark, output, overwrite) as (staging_dir, report):
        records = read_records(spark, inputs)
        _validate_integer_keys(records, threshold, report)
        typed_records = with_integer_keys(records)
        report.rows = materialize(grouping.merge_values(typed_records, values_per_line))
        cumulative_count = col("row_no") * (values_per_line or 0) + col("n_values")
        counters = {
            ("merge", "total keys"): count_if(col("row_no") == 0),
            ("merge", "total values"): total("n_values"),
            ("merge", "most values"): coalesce(F.max(cumulative_count), lit(0)),
        }
        sorted_records = sort_evenly(report.rows, ["rec_key", "row_no"], files)
        with report.counting(sorted_records, counters) as observed:
            write_records(observed, staging_dir, ("rec_key", "csv"))
    return report


def group_records(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    files: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Write all records grouped by key, and count distinct keys per input file and overall.

    The closer those two counts are to the number of records, the less a combiner would save.
    """
    with job_run(spark, output, overwrite) as (staging_dir, report):
        records = read_records(spark, inputs)
        write_records(ordering.by_key(records).sorted(files), staging_dir)
        report.rows = materialize(quality.grouping_counters(records))
        for group, name, n in report.rows.collect():
            report.count(group, name, n)
    return report


def check_keys(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    threshold: Fraction | float = PASS_THRESHOLD,
    overwrite: bool = False,
) -> JobReport:
    """Grade each file and the whole input by its fraction of integer keys, and write the results.

    The exit code is 1 only if the input as a whole fails the check.
    """
    with job_run(spark, output, overwrite) as (staging_dir, report):
        grades = quality.grade_keys(read_records(spark, inputs), threshold)
        counters = {
            (scope, status): count_if(
                expr(f"row_scope = '{scope}' and status = '{status}'")
            )
            for scope in ("file", "all")
            for status in ("clean", "degraded", "failed")
        }
        with report.counting(grades, counters) as observed:
            observed.write.parquet(staging_dir)
        report.exit_code = report.counters["all"]["failed"]
    report.rows = spark.read.schema(grades.schema).parquet(str(output))
    return report
