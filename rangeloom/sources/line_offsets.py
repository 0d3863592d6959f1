"""Read text lines with their byte offsets and line numbers, computed per input split.

Spark's text reader does not expose line offsets, but Hadoop's input format does. Only one row of
statistics per split is shuffled, sorted or materialized, never the lines themselves.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    input_file_name,
    isnull,
    lead,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from rangeloom.functions.columns import integer_divide
from rangeloom.operators.skew import LookupTable
from rangeloom.sources.scala_api import pair_table, join_hadoop_paths, spark_class
from rangeloom.sources.text_files import (
    BYTE_ORDER_MARK,
    row_index_in_partition,
    with_path_origin,
)
from rangeloom.workspace import materialize_with_metrics

_HADOOP_CLASSES = ("mapreduce.lib.input.TextInputFormat", "io.LongWritable", "io.Text")
_BOM_BYTES = len(BYTE_ORDER_MARK.encode())
# Compression can grow a small file, to at most twice its size plus this overhead.
_COMPRESSION_OVERHEAD_BYTES = 1024


def scan_splits(
    spark: SparkSession, paths: Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read each ``line`` of the files at or under ``paths``, with one partition per input split.

    ``_path`` is the source file, ``_offset`` the line's offset in that file, and ``_place`` its
    0-based index within split ``_split``. The split size matches Spark's own file scans.
    """
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    options = {
        "split.maxsize": spark_class(spark, "network.util.JavaUtils").byteStringAsBytes(
            split_size
        ),
        "input.dir.recursive": "true",
    }
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in options.items():
        conf.set(f"mapreduce.input.fileinputformat.{name}", str(value))
    if line_sep is not None:
        conf.set("textinputformat.record.delimiter", line_sep)
    classes = [
        spark._jvm.Class.forName(f"org.apache.hadoop.{name}")
        for name in _HADOOP_CLASSES
    ]
    rdd = spark._jsc.newAPIHadoopFile(join_hadoop_paths(paths), *classes, conf).rdd()
    # Apply the same conversion that PySpark's newAPIHadoopFile does before pickling.
    converter = spark_class(spark, "api.python.WritableToJavaConverter")(None)
    pairs = spark_class(spark, "api.python.PythonHadoopUtil").convertRDD(
        rdd, converter, converter
    )
    lines_df = pair_table(spark, pairs, ("long", "string")).toDF("_offset", "line")
    split_cols = {"_path": input_file_name(), "_split": spark_partition_id()}
    return lines_df.withColumns(split_cols | {"_place": row_index_in_partition()})


def _find_small_bom_files(
    spark: SparkSession, paths: Sequence[str], line_bytes: int
) -> DataFrame:
    """Return the ``_path`` of BOM-prefixed files small enough to be one line of ``line_bytes``."""
    df = spark.read.text(
        list(map(str, paths)), wholetext=True, recursiveFileLookup=True
    )
    small_df = df.where(
        f"_metadata.file_size <= {2 * line_bytes + _COMPRESSION_OVERHEAD_BYTES}"
    )
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B')) as _path")
    return (
        small_df.where(col("value").startswith(BYTE_ORDER_MARK)).select(path).distinct()
    )


def _compute_split_stats(scan_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Compute each split's line count, ``start`` and ``end``, and whether a BOM was stripped.

    The reader skips a byte order mark (BOM), which leaves an offset gap before the second line.
    Only single-line files have to be read again to detect one.
    """
    offset = col("_offset")
    line_end = col("_offset") + octet_length("line") + 1
    splits_df = scan_df.groupBy("_path", "_split").agg(
        count("*").alias("lines"),
        F.min(offset).alias("start"),
        F.max(line_end).alias("end"),
        F.max(when(offset == 0, line_end)).alias("first_end"),
        F.min(when(offset > 0, offset)).alias("second_start"),
    )
    gap = F.min("second_start").over(Window.partitionBy("_path")) - col("first_end")
    splits_df, metrics = materialize_with_metrics(
        splits_df.withColumn("marked", gap > 0),
        lone_line_bytes=F.max(when(isnull("marked"), col("first_end"))),
    )
    if metrics["lone_line_bytes"] is None:
        return splits_df
    bom_files_df = _find_small_bom_files(
        scan_df.sparkSession, paths, metrics["lone_line_bytes"]
    )
    joined_df = splits_df.join(
        bom_files_df.withColumn("has_mark", lit(True)), "_path", "left"
    )
    return joined_df.withColumn(
        "marked", expr("coalesce(marked, has_mark and start = 0)")
    )


def _compute_split_positions(splits_df: DataFrame) -> DataFrame:
    """Compute each split's preceding line count in its file and its offset correction, ``shift``.

    Offsets restart in each part of a split file, and in each split of a bzip2 file.
    """
    next_start = lead("start").over(Window.partitionBy("_path").orderBy("_split"))
    split_end = expr(f"end + if(marked and lines = 1, {_BOM_BYTES}, 0)")
    end = coalesce(when(~col("_path").endswith(".bz2"), next_start), split_end)
    sizes_df = with_path_origin(
        splits_df.withColumn("size", end - col("start")), "_path"
    )
    running_window = Window.partitionBy("_file").orderBy("_part", "_split")
    return sizes_df.select(
        *("_split", "folder", "file_name", "marked"),
        col("_file").alias("file_path"),
        (F.sum("lines").over(running_window) - col("lines")).alias("lines_before"),
        (F.sum("size").over(running_window) - col("size") - col("start")).alias(
            "shift"
        ),
    )


def read_lines_with_offsets(
    spark: SparkSession, paths: Sequence[str], lines_per_batch: int
) -> DataFrame:
    """Read each ``line`` with its ``byte_offset``, 1-based ``line_no`` and 0-based ``batch_no``.

    Files are identified by ``file_path``. Only line feeds terminate a line, and a leading BOM is
    kept in the first line. Offsets in compressed files refer to uncompressed bytes. The files are
    read once eagerly to compute split statistics, and again when the result is evaluated.
    """
    if lines_per_batch < 1:
        raise ValueError("a batch must hold at least one line")
    scan_df = scan_splits(spark, paths, "\n")
    split_lookup = LookupTable(
        _compute_split_positions(_compute_split_stats(scan_df, paths))
    )
    lines_before = col("lines_before") + col("_place")
    bom = when(col("marked") & (col("_offset") == 0), BYTE_ORDER_MARK)
    return scan_df.join(split_lookup.hinted, "_split").select(
        *("folder", "file_name", "file_path"),
        expr("_offset + shift as byte_offset"),
        (lines_before + 1).alias("line_no"),
        integer_divide(lines_before, lines_per_batch).alias("batch_no"),
        coalesce(concat(bom, "line"), "line").alias("line"),
    )
