"""Text files: one record per line, in UTF-8.

A file too large for one writer may be *split*: it is then a directory ``file_name=<name>`` whose
part files hold its lines in order. All readers treat that directory as a single file of that name.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftright,
    struct,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from rangeloom import settings
from rangeloom.functions.columns import ColumnOrName
from rangeloom.functions.text import null_to_empty
from rangeloom.operators.skew import LookupTable, lookup_join
from rangeloom.operators.windows import number_presorted_rows, sort_evenly
from rangeloom.sources.filesystem import Location
from rangeloom.workspace import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id() stores the row index within a partition in the low 33 bits.
_ROW_INDEX_BITS = 33
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def _is_first_in_partition() -> Column:
    """Return whether a row is the first in its partition, and therefore in its output file."""
    return row_index_in_partition() == 0


def _decode_path_segment(segment: Column, column: str) -> Column:
    """Decode a URI path segment, which may be a partition directory ``<column>=<encoded name>``."""
    is_encoded = segment.startswith(f"{column}=")
    value = substr(segment, lit(len(column) + 2))
    # The URI, Spark's partitioning and encode_path_segment each add a layer of percent-encoding.
    decoded = when(is_encoded, url_decode(url_decode(url_decode(value)))).otherwise(
        url_decode(replace(segment, lit("+"), lit("%2B")))
    )
    return (
        when(segment.contains("%"), decoded).when(is_encoded, value).otherwise(segment)
    )


def _parent_uri(uri: str, last_segment: str) -> Column:
    """Strip a URI's last segment. This runs for every line, so it slices instead of searching."""
    parent_length = octet_length(uri) - octet_length(last_segment) - 1
    return substr(col(uri).cast("binary"), lit(1), parent_length).cast("string")


def _file_number(name: str) -> Column:
    """Extract the part number from a file name that starts with ``part-``."""
    return substring_index(substring_index(name, "-", 2), "-", -1).try_cast("int")


@cache
def _origin_projections(file: str) -> list[dict[str, Column]]:
    """Build the `with_origin` projections, cached as they are large and the same for every scan."""
    uri = f"{file}.file_path"
    name = f"{file}.file_name"
    parent = col("_parent")
    is_split = parent.startswith("file_name=")
    grandparent = substring_index(_parent_uri("_file", "_parent"), "/", -1)
    return [
        {"_file": _parent_uri(uri, name), "_uri": col(uri), "_name": col(name)},
        {"_parent": substring_index("_file", "/", -1)},
        {
            "folder": when(is_split, grandparent).otherwise(parent),
            "file_name": when(is_split, parent).otherwise(col("_name")),
            "_file": when(is_split, col("_file")).otherwise(col("_uri")),
            "_part": when(is_split, _file_number("_name")).otherwise(0),
        },
        {
            column: _decode_path_segment(col(column), column)
            for column in ("folder", "file_name")
        },
    ]


def with_origin(df: DataFrame, file: str = "_metadata") -> DataFrame:
    """Add each row's source ``file_name`` and ``folder`` name.

    ``file`` is a struct column with the physical file's URI and name. ``_file`` identifies the
    logical file, and ``_part`` is the part number if the file is split.
    """
    return reduce(
        lambda acc, columns: acc.withColumns(columns), _origin_projections(file), df
    )


def with_path_origin(df: DataFrame, path: ColumnOrName) -> DataFrame:
    """Apply `with_origin` to rows from a Hadoop input format, which gives a path, not a URI."""
    uri = replace(replace(path, lit("%"), lit("%25")), lit(" "), lit("%20"))
    name = substring_index("file_path", "/", -1).alias("file_name")
    with_file_df = df.withColumn("file_path", uri).withColumn(
        "file", struct("file_path", name)
    )
    return with_origin(with_file_df, "file")


def encode_path_segment(name: ColumnOrName) -> Column:
    """Percent-encode a name as filesystem-safe ASCII for a ``<column>=`` partition directory."""
    return replace(url_encode(name), lit("+"), lit("%20"))


def scan_text(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Recursively read each ``line`` from ``paths``, with its ``folder`` and ``file_name``.

    ``_file``, ``_part`` and ``_split_start`` identify the input split that contains the line.
    """
    raw_df = spark.read.text(
        list(map(str, paths)), lineSep=line_end, recursiveFileLookup=True
    )
    return with_origin(raw_df).selectExpr(
        "folder",
        "file_name",
        "value as line",
        "_file",
        "_part",
        "_metadata.file_block_start as _split_start",
        "_metadata.file_size as _file_size",
    )


def _materialize_with_row_ids(lines: DataFrame) -> DataFrame:
    """Materialize lines with a unique ``_row`` ID that increases within each partition."""
    return materialize(lines.withColumn("_row", monotonically_increasing_id()))


def _first_row() -> Column:
    return F.min(when(col("_split_start") == 0, col("_row"))).alias("_row")


def drop_headers(scan_df: DataFrame) -> DataFrame:
    """Drop the first line of each file from a `scan_text` result."""
    lines = _materialize_with_row_ids(scan_df)
    headers = lines.groupBy("_file", "_part").agg(_first_row()).select("_row")
    return lookup_join(lines, headers, ["_row"], "left_anti")


def read_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each ``line`` of a job's output, with its part file number as ``out_file``."""
    return scan_text(spark, [output_dir]).select(
        _file_number("file_name").alias("out_file"), "line"
    )


def read_output_in_order(
    spark: SparkSession, output_dir: str, *, per_file: bool = False
) -> DataFrame:
    """Like `read_output`, but add each line's position ``pos`` in the whole output or its file."""
    out_file = _file_number("file_name").alias("out_file")
    lines = scan_text(spark, [output_dir]).select(
        out_file, "_part", "_split_start", "line"
    )
    group_cols = ["out_file"] if per_file else []
    split_cols = [
        name for name in ("out_file", "_part", "_split_start") if name not in group_cols
    ]
    return number_presorted_rows(lines, split_cols, group_cols).select(
        "out_file", "line", "pos"
    )


def _with_file_preamble(is_first: Column, header: str | None = None) -> Column:
    """Prefix the first ``line`` of a file with the header, or else with a BOM if it needs one."""
    if header is None:
        # Readers strip a leading BOM, so one that is part of the data needs another before it.
        preamble = when(col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    else:
        preamble = lit(f"{header}\n")
    return when(is_first, concat_ws("", preamble, "line")).otherwise(col("line"))


def write_lines(
    df: DataFrame,
    path: str,
    line: ColumnOrName = "line",
    header: str | None = None,
    *,
    compress: bool = False,
) -> int:
    """Write one file per partition, each with an optional ``header``, and return the row count.

    Rows are counted in the write stage, where Spark counts a retried task only once. With
    ``compress``, the files are gzipped.
    """
    lines = df.select(
        null_to_empty(line).alias("line"), _is_first_in_partition().alias("is_first")
    )
    text_df = lines.select(_with_file_preamble(col("is_first"), header))
    observation = Observation()
    writer = text_df.observe(observation, count("*").alias("rows")).write
    writer.options(**_GZIP_OPTIONS if compress else {}).text(str(path))
    if header is not None and not observation.get["rows"]:
        (Location(df.sparkSession, path) / "part-00000").write_text(f"{header}\n")
    return observation.get["rows"]


def preserve_leading_bom(
    lines: DataFrame, by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Prepare sorted lines for `write_split_files` so that no part file loses a leading BOM."""
    lines = _materialize_with_row_ids(lines)
    by_part = lines.groupBy(*by, shiftright("_row", _ROW_INDEX_BITS))
    has_bom = min_by(col("line").startswith(BYTE_ORDER_MARK), "_row").alias("_opens")
    bom_rows = by_part.agg(has_bom, F.min("_row").alias("_row")).where("_opens")
    bom_lookup = LookupTable(bom_rows.select("_row", "_opens"))
    if not bom_lookup.row_count:
        return lines
    flagged_df = lines.join(bom_lookup.hinted, "_row", "left")
    if not bom_lookup.fits_broadcast:
        partition_id = shiftright("_row", _ROW_INDEX_BITS).cast("int")
        repartitioned_df = flagged_df.repartitionById(
            lines.rdd.getNumPartitions(), partition_id
        )
        flagged_df = repartitioned_df.sortWithinPartitions("_row")
    return flagged_df.withColumn("line", _with_file_preamble(col("_opens")))


def write_split_files(
    lines: DataFrame, path: str, by: Sequence[str] = ("file_name",)
) -> int:
    """Write lines as split files partitioned by the ``by`` columns, and return the line count.

    Preserves the input order of each file's lines and does not shuffle.
    """
    observation = Observation()
    encoded_df = lines.select(
        *[encode_path_segment(name).alias(name) for name in by], "line"
    )
    observed_df = encoded_df.observe(observation, count("*").alias("rows"))
    indexed_df = observed_df.withColumn("_row", monotonically_increasing_id())
    indexed_df.sortWithinPartitions(*by, "_row").drop("_row").write.partitionBy(
        *by
    ).text(str(path))
    return observation.get["rows"]


def export_files(
    lines: DataFrame,
    path: str,
    by: Sequence[str] = ("file_name",),
    *,
    verbatim: bool = False,
) -> None:
    """Reconstruct the source files from a DataFrame of lines, each in ``line_id`` order.

    With ``verbatim``, lines are written byte for byte, with no extra BOM. That is correct for
    `rangeloom.sources.line_offsets`, but other readers strip a leading BOM from the data.
    """
    lines = lines.select(*by, "line_id", null_to_empty("line").alias("line"))
    sorted_df = sort_evenly(
        lines, [*by, "line_id"], settings.get_shuffle_partitions(lines.sparkSession)
    )
    if (
        not verbatim
        and not lines.where(col("line").startswith(BYTE_ORDER_MARK)).isEmpty()
    ):
        sorted_df = preserve_leading_bom(sorted_df, by)
    write_split_files(sorted_df, path, by)
