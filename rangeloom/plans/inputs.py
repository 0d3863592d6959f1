"""The standard tables in the shapes that operators and jobs take."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.operators.range_lists import parse_ranges
from rangeloom.operators.records import split_records
from rangeloom.sources.tables import read_table
from rangeloom.sources.text_files import export_files, write_lines
from rangeloom.workspace import new_scratch_path


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web access log."""
    return read_table(spark, data_dir, "access_log")


def read_ranges(
    spark: SparkSession, data_dir: str, table: str = "range_lines"
) -> DataFrame:
    """Parse a range list and return its valid ranges."""
    return parse_ranges(read_table(spark, data_dir, table).drop("file_name"))


def read_text_records(
    spark: SparkSession, data_dir: str, table: str = "text_records"
) -> DataFrame:
    """Read a table of lines and split each line into a key and a value."""
    return split_records(read_table(spark, data_dir, table))


def export_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table's lines to text files in a scratch directory and return its path."""
    output_path = new_scratch_path(spark, table)
    write_lines(read_table(spark, data_dir, table), output_path)
    return output_path


def export_named_files(
    spark: SparkSession, data_dir: str, table: str, verbatim: bool = False
) -> str:
    """Like `export_text_files`, but write each line to the file named by its ``file_name``."""
    output_path = new_scratch_path(spark, table)
    lines_df = read_table(spark, data_dir, table)
    path_columns = [
        name for name in ("folder", "file_name") if name in lines_df.columns
    ]
    export_files(lines_df, output_path, path_columns, verbatim=verbatim)
    return output_path
