"""Plans that aggregate and globally sort integer pairs, skipping files with malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.jobs import pairs as jobs
from rangeloom.operators.grouping import REPORT_FIELD_WIDTHS, parse_report
from rangeloom.operators.records import RECORD, as_integer_pairs, split_records
from rangeloom.plans.inputs import export_named_files
from rangeloom.sources.tables import table_dataset
from rangeloom.sources.text_files import read_output, read_output_in_order
from rangeloom.workspace import new_scratch_path


def _write_and_read_report(
    spark: SparkSession, data_dir: str, files: int | None
) -> DataFrame:
    input_path = export_named_files(spark, data_dir, "number_pairs")
    output_path = new_scratch_path(spark, "report")
    jobs.report_buckets(
        spark, [input_path], output_path, width=10, files=files, skip_unloadable=True
    )
    return parse_report(split_records(read_output(spark, output_path)))


def bucket_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed-width report line written for each bucket of ten keys."""
    report_df = _write_and_read_report(spark, data_dir, files=None)
    return report_df.selectExpr(
        "first_key", "rec_key as report_key", "rec_value as report_value"
    )


def ordered_bucket_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statistics per ten-key bucket to three sorted files; return each row with its file."""
    report_df = _write_and_read_report(spark, data_dir, files=3)
    return report_df.select("first_key", *REPORT_FIELD_WIDTHS, "out_file")


def total_order_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort pairs into three files and return each with its global position and output file."""
    pairs = table_dataset(data_dir, "number_pairs")
    output_path = new_scratch_path(spark, "sorted")
    jobs.sort_pairs(spark, [pairs], output_path, files=3, skip_unloadable=True)
    output_df = as_integer_pairs(
        split_records(read_output_in_order(spark, output_path))
    )
    return output_df.select("pos", *RECORD, "out_file")


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the split points for 3 and for 100 partitions of roughly equal size."""
    pairs = table_dataset(data_dir, "number_pairs")
    output_path = new_scratch_path(spark, "split_points")
    report = jobs.find_split_points(
        spark, [pairs], output_path, pieces=(3, 100), skip_unloadable=True
    )
    return report.rows
