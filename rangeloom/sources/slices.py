"""Parquet tables partitioned by address slice and sorted by address within each slice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rangeloom.operators.windows import number_presorted_rows, sort_evenly


def write_slices(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write Parquet partitioned by ``slice_no``, sorted by ``sort_cols`` across a slice's files.

    To handle skew, each slice gets files and writer tasks in proportion to its row count.
    """
    sort_evenly(df, ["slice_no", *sort_cols]).write.partitionBy("slice_no").parquet(
        str(path)
    )


def read_slices(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_slices` output. Filters on ``slice_no`` use partition pruning."""
    return spark.read.schema(schema).parquet(str(path))


def with_stored_position(slices_df: DataFrame) -> DataFrame:
    """Add ``pos``, each row's 1-based position in its slice, to the result of `read_slices`."""
    indexed_df = slices_df.withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    numbered_df = number_presorted_rows(
        indexed_df, ["_file"], ["slice_no"], row_index="_index"
    )
    return numbered_df.drop("_file", "_index")
