"""Plans that copy, convert, sort and group key/value text records."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.jobs import records as jobs
from rangeloom.operators import grouping
from rangeloom.operators.records import RECORD, split_records, with_integer_keys
from rangeloom.operators.sampling import sample_lines
from rangeloom.plans.inputs import (
    export_named_files,
    export_text_files,
    read_text_records,
)
from rangeloom.sources.line_offsets import read_lines_with_offsets
from rangeloom.sources.sequence_files import read_sequence_files
from rangeloom.sources.text_files import read_output, read_output_in_order
from rangeloom.workspace import new_scratch_path


def copy_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the text records and read back the output."""
    output_path = new_scratch_path(spark, "copy")
    jobs.copy_records(
        spark, [export_text_files(spark, data_dir, "text_records")], output_path
    )
    return split_records(read_output(spark, output_path)).select(*RECORD)


def sequence_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records with integer keys to compressed, typed sequence files and read them back."""
    input_path = export_text_files(spark, data_dir, "text_records")
    output_path = new_scratch_path(spark, "typed")
    jobs.store_typed_records(spark, [input_path], output_path, compression="snappy")
    return read_sequence_files(spark, [output_path], ("bigint", "string"))


def read_line_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each line of the text files with its byte offset, in batches of 100 lines."""
    input_path = export_named_files(spark, data_dir, "text_records", verbatim=True)
    lines_df = read_lines_with_offsets(spark, [input_path], lines_per_batch=100)
    return lines_df.select("file_name", "byte_offset", "batch_no", "line")


def sort_text_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort records lexicographically and return each with its output position."""
    output_path = new_scratch_path(spark, "sorted")
    jobs.sort_text_keys(
        spark, [export_text_files(spark, data_dir, "text_records")], output_path
    )
    return split_records(read_output_in_order(spark, output_path)).select(
        "pos", *RECORD
    )


def sort_long_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort records with integer keys numerically and return each with its output position."""
    output_path = new_scratch_path(spark, "sorted")
    jobs.sort_integer_keys(
        spark, [export_text_files(spark, data_dir, "text_records")], output_path
    )
    output_df = split_records(read_output_in_order(spark, output_path))
    return output_df.selectExpr("pos", "bigint(rec_key) as rec_key", "rec_value")


def merge_values_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the values for each integer key into one quoted CSV line."""
    input_path = export_text_files(spark, data_dir, "text_records")
    return jobs.merge_values(
        spark, [input_path], new_scratch_path(spark, "merged")
    ).rows.drop("row_no")


def record_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input keys and values of the per-file combiner and final reducer stages."""
    input_path = export_named_files(spark, data_dir, "text_records")
    return jobs.group_records(
        spark, [input_path], new_scratch_path(spark, "grouped")
    ).rows


def number_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, labelling those with duplicate keys as ``[i of n]``."""
    labelled_df = grouping.label_duplicates(
        read_text_records(spark, data_dir).select(*RECORD)
    )
    return labelled_df.select("rec_key", "i", "n", "out_value")


def group_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer key count, value count and maximum group size, for sizing a merge job."""
    return grouping.profile_group_sizes(
        with_integer_keys(read_text_records(spark, data_dir))
    )


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the keys."""
    sample_df = sample_lines(read_text_records(spark, data_dir), rate=0.1, seed=0)
    return sample_df.select("line_id", "file_name", "rec_key")
