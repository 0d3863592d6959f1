"""Jobs that sort, partition and summarize records by the fields of a composite key.

Null keys and values are treated as empty strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from rangeloom import settings
from rangeloom.functions.key_fields import KeySlice
from rangeloom.functions.text import extract_item_number_text
from rangeloom.jobs.report import JobReport, job_run
from rangeloom.operators import ordering
from rangeloom.operators.grouping import summarize_item_groups
from rangeloom.operators.records import RECORD, group_field
from rangeloom.operators.skew import HotKeys
from rangeloom.operators.windows import number_rows, sort_evenly
from rangeloom.sources.datasets import Source, read_records, write_table
from rangeloom.sources.placed_files import (
    partition_by_group,
    sorted_into_files,
    write_numbered_files,
)
from rangeloom.sources.sequence_files import write_sequence_files


def _read_items(spark: SparkSession, inputs: Sequence[Source]) -> DataFrame:
    return read_records(spark, inputs).select(*RECORD).fillna("")


def summarize_items(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    width: int = 5,
    files: int | None = None,
    compression: str | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Summarize records in groups of consecutive key numbers and write sorted SequenceFiles.

    Keys with the same second field are written to the same file.
    """
    with job_run(spark, output, overwrite) as (folder, report):
        records = _read_items(spark, inputs)
        summaries = summarize_item_groups(records, width)
        partitioned = partition_by_group(summaries, "group_field", ["first_key"], files)
        write_sequence_files(
            partitioned.select("first_key", "summary"), folder, compression
        )
        n_values, n_numbered = records.agg(
            count("*"), count(extract_item_number_text("rec_value"))
        ).first()
        report.count("values", "with item number", n_numbered)
        report.count("values", "without item number", n_values - n_numbered)
    return report


def sort_by_key_slices(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    sort_by: Sequence[KeySlice] = (),
    place_by: Sequence[KeySlice] = (),
    field_separator: str = " ",
    numeric: bool = False,
    reverse: bool = False,
    files: int = 1,
    in_parts: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Partition records into files and sort each file, using key slices for both.

    Records with equal ``place_by`` slices go to the same file. ``place_by`` defaults to
    ``sort_by``.
    """
    partition_id = ordering.partition_id_by_key_slices(
        place_by or sort_by, field_separator, files
    )
    with job_run(spark, output, overwrite) as (folder, report):
        sort_order = ordering.order_by_key_slices(
            _read_items(spark, inputs),
            sort_by,
            field_separator,
            numeric=numeric,
            reverse=reverse,
        )
        n_written = write_numbered_files(
            sort_order.rows,
            folder,
            partition_id,
            files,
            order=sort_order.keys,
            in_parts=in_parts,
        )
        report.count("output", "records", n_written)
    return report


def place_by_key_slices(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    files: int,
    place_by: Sequence[KeySlice] = (),
    field_separator: str = " ",
    in_parts: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Partition records so that equal key slices, or equal keys, always go to the same file."""
    partition_id = ordering.partition_id_by_key_slices(place_by, field_separator, files)
    with job_run(spark, output, overwrite) as (folder, report):
        records = _read_items(spark, inputs)
        n_written = write_numbered_files(
            records, folder, partition_id, files, in_parts=in_parts
        )
        report.count("output", "records", n_written)
    return report


def sort_within_groups(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    in_parts: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Group records by the second key field and number each group's rows in key and value order.

    A large group is numbered and sorted in parallel, then written by one task to keep it in one
    file. With ``in_parts``, the write is parallel too: the output is globally sorted, and a group
    may span several files.
    """
    sort_cols = ["group_field", "pos"]
    with job_run(spark, output, overwrite) as (folder, report):
        records = _read_items(spark, inputs).withColumn("group_field", group_field())
        numbered = number_rows(records, RECORD, ["group_field"]).select(
            *sort_cols, *RECORD
        )
        if in_parts:
            write_table(sort_evenly(numbered, sort_cols), folder)
        elif HotKeys.find([records], ["group_field"]):
            n_files = settings.get_shuffle_partitions(spark)
            partition_id = pmod(F.hash("group_field"), lit(n_files))
            write_table(
                sorted_into_files(numbered, partition_id, n_files, sort_cols), folder
            )
        else:
            write_table(partition_by_group(numbered, "group_field", sort_cols), folder)
    report.rows = spark.read.schema(numbered.schema).parquet(str(output))
    return report
