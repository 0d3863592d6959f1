"""Writers that control which output file each record goes to.

Each physical file is written by one task, regardless of size, so all other work is parallelized
upstream: many tasks sort partitions of a file, and its writer streams them without sorting or
spilling. If a file may be too large for one task, pass ``in_parts``. Every file then becomes a
*split file*: a ``file_name=part-<number>`` directory of ordered parts, written by as many tasks
as its size requires. This library's readers treat that directory as one logical file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    format_string,
    lit,
    lpad,
    raise_error,
    spark_partition_id,
    when,
)

from rangeloom import settings
from rangeloom.functions.columns import ColumnOrName, as_column
from rangeloom.functions.text import join_with_tabs
from rangeloom.operators.records import RECORD
from rangeloom.operators.windows import PARTITION_ID, sort_evenly, sort_into_partitions
from rangeloom.sources.datasets import write_records
from rangeloom.sources.scala_api import chain_partitions
from rangeloom.sources.text_files import preserve_leading_bom, write_split_files
from rangeloom.workspace import materialize_with_metrics


def _validate_file_number(file_no: Column, files: int) -> Column:
    error_message = format_string(
        f"file number %s is not from 0 to {files - 1}", file_no
    )
    is_valid = file_no.between(0, files - 1)
    return when(is_valid, file_no.cast("int")).otherwise(raise_error(error_message))


def sorted_into_files(
    rows: DataFrame, file_no: ColumnOrName, files: int, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return ``files`` partitions sorted by ``order``, with each row in partition ``file_no``.

    The sort is materialized in balanced partitions, regardless of the number and size of the files.
    Each output partition then reads its range of those partitions sequentially.
    """
    numbered_df = rows.withColumn(
        "_file", _validate_file_number(as_column(file_no), files)
    )
    sorted_df, metrics = materialize_with_metrics(
        sort_into_partitions(numbered_df, ["_file", *order]),
        held=collect_set(array("_file", PARTITION_ID)),
    )
    spans = [range(0)] * files
    for file_id, partition in sorted(metrics["held"]):
        spans[file_id] = range(
            spans[file_id].start if spans[file_id] else partition, partition + 1
        )
    # A partition that crosses a file boundary is read for both files, so filter by file number.
    chained_df = chain_partitions(sorted_df, spans).where(
        col("_file") == spark_partition_id()
    )
    return chained_df.select(*rows.columns)


def write_numbered_files(
    rows: DataFrame,
    path: str,
    file_no: ColumnOrName,
    files: int,
    *,
    order: Sequence[ColumnOrName] = (),
    columns: Sequence[str] = RECORD,
    file_format: str = "text",
    in_parts: bool = False,
) -> int:
    """Write each record to file ``file_no``, sorted by ``order``, and return the record count.

    An out-of-range file number fails the job. Only text files can be written ``in_parts``.
    """
    numbered_df = rows.withColumn(
        "_file", _validate_file_number(as_column(file_no), files)
    )
    if in_parts:
        if file_format != "text":
            raise ValueError(f"{file_format} files cannot be written in parts")
        name = concat(lit("part-"), lpad("_file", max(5, len(str(files))), "0"))
        partitioned_df = sort_evenly(numbered_df, ["_file", *order])
        df = partitioned_df.select(
            name.alias("file_name"), join_with_tabs(*columns).alias("line")
        )
        return write_split_files(preserve_leading_bom(df), path)
    if order and files < settings.get_shuffle_partitions(rows.sparkSession):
        sorted_df = sorted_into_files(rows, file_no, files, order)
        return write_records(sorted_df, path, columns, file_format)
    partitioned_df = numbered_df.repartitionById(files, "_file")
    sorted_df = partitioned_df.sortWithinPartitions(*order) if order else partitioned_df
    return write_records(sorted_df, path, columns, file_format)


def partition_by_group(
    rows: DataFrame, group: str, order: Sequence[str], files: int | None = None
) -> DataFrame:
    """Repartition by ``group`` and sort within partitions, so no group spans multiple files."""
    partition_args = [] if files is None else [files]
    return rows.repartition(*partition_args, group).sortWithinPartitions(*order)
