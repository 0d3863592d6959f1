"""Plans that extract space-separated key fields and use them to sort and group records."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.functions.key_fields import KeySlice
from rangeloom.jobs import items as jobs
from rangeloom.operators import grouping, ordering
from rangeloom.operators.records import (
    RECORD,
    split_records,
    with_item_numbers,
    with_key_slices,
)
from rangeloom.sources.datasets import Dataset, read_records
from rangeloom.sources.tables import read_table, table_dataset
from rangeloom.sources.text_files import read_output
from rangeloom.workspace import new_scratch_path

_SPACE = " "


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_records").fillna("")


def extract_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five slices from each key by field and character position."""
    slices = {
        "first_field": KeySlice(1, 1),
        "middle_fields": KeySlice(2, 4),
        "group_prefix": KeySlice(2, 2, char=1, end_char=2),
        "cross_slice": KeySlice(1, 2, char=2, end_char=3),
        "tail_fields": KeySlice(3),
    }
    return with_key_slices(
        _read_items(spark, data_dir).select("rec_key"), slices, _SPACE
    )


def extract_item_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add columns for the trailing number in each key and the first number in each value."""
    return with_item_numbers(_read_items(spark, data_dir))


def sort_by_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number records by label (descending), third field (numeric, descending), then group."""
    slices = [
        KeySlice(1, 1, reverse=True),
        KeySlice(3, 3, numeric=True, reverse=True),
        KeySlice(2, 2, numeric=True),
    ]
    numbered_df = ordering.order_by_key_slices(
        _read_items(spark, data_dir), slices, _SPACE
    ).numbered()
    return numbered_df.select("pos", *RECORD)


def key_field_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort records into ten files by a slice spanning two key fields and number them in order."""
    items = table_dataset(data_dir, "item_records")
    output_path = new_scratch_path(spark, "sorted")
    sort_slice = KeySlice(2, 3, char=2, end_char=4, reverse=True)
    jobs.sort_by_key_slices(spark, [items], output_path, sort_by=[sort_slice], files=10)
    output_df = split_records(read_output(spark, output_path)).select(*RECORD)
    numbered_df = ordering.order_by_key_slices(
        output_df, [sort_slice], _SPACE
    ).numbered()
    return numbered_df.select(
        "pos", sort_slice.cut("rec_key", _SPACE).alias("key_slice"), *RECORD
    )


def partition_by_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition records into ten files by the first two key fields; return each with its file."""
    items = table_dataset(data_dir, "item_records")
    output_path = new_scratch_path(spark, "placed")
    partition_slices = [KeySlice(1, 2)]
    jobs.place_by_key_slices(
        spark, [items], output_path, files=10, place_by=partition_slices
    )
    (key_slice,) = ordering.partition_key_columns(partition_slices, _SPACE)
    output_df = split_records(read_output(spark, output_path))
    return output_df.select(key_slice.alias("key_slice"), *RECORD, "out_file")


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records grouped by the second key field and numbered by full key within each group."""
    items = table_dataset(data_dir, "item_records")
    return jobs.sort_within_groups(
        spark, [items], new_scratch_path(spark, "groups")
    ).rows


def item_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary per bucket of five item numbers to sequence files and read them back."""
    output_path = new_scratch_path(spark, "summaries")
    jobs.summarize_items(
        spark, [table_dataset(data_dir, "item_records")], output_path, width=5
    )
    output_df = read_records(spark, [Dataset(output_path, "sequence")])
    return output_df.select(*RECORD).toDF("first_key", "summary")


def adjacent_key_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of lexicographically adjacent keys whose numbers share a bucket of width five."""
    return grouping.item_runs(_read_items(spark, data_dir), width=5)
