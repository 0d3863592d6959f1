"""Read job inputs and write job outputs in any supported format."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from os import PathLike

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    struct,
)

from rangeloom.functions.text import TAB, join_with_tabs
from rangeloom.operators.records import RECORD, split_records
from rangeloom.operators.windows import number_presorted_rows
from rangeloom.sources.filesystem import Location
from rangeloom.sources.sequence_files import read_sequence_files, write_sequence_files
from rangeloom.sources.text_files import (
    scan_text,
    with_origin,
    with_path_origin,
    drop_headers,
    write_lines,
)

logger = logging.getLogger(__name__)

FORMATS = ("text", "sequence", "parquet")

NUMBERED_FILES = r"^part-[0-9]+\z"
"""Matches file names consisting of ``part-`` followed by a number."""
RESULT_FILES = r"^part-[0-9]+(-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[-.]c[0-9]{3}\.txt(\.gz)?)?\z"
"""Matches `NUMBERED_FILES` and the text part files that Spark writes for these jobs."""

_ORIGIN = ("folder", "file_name")
_HEADED = "headed"


@dataclass(frozen=True)
class Dataset:
    """A file, directory or glob pattern, with its read options.

    ``text`` contains lines. ``sequence`` contains keys and values of the declared ``types``.
    ``parquet`` has either a ``line`` column or ``rec_key`` and ``rec_value``; optional ``folder``,
    ``file_name`` and ``line_id`` columns record each row's original source. Providing a
    ``schema`` skips schema inference.

    ``separator`` is the key-value delimiter for this dataset's lines and overrides the job's.
    ``header`` skips the first line of each text file, for example when reading join output.
    """

    path: str
    format: str = "text"
    types: tuple[str, str] = ("string", "string")
    schema: str | None = None
    separator: str | None = None
    header: bool = False

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"the format is one of {FORMATS}, not {self.format!r}")

    @classmethod
    def of(cls, source: "Source") -> "Dataset":
        """Parse ``PATH`` (text) or ``FORMAT=PATH``, or return an existing dataset unchanged.

        ``headed=PATH`` specifies text with a header.
        """
        if isinstance(source, cls):
            return source
        prefix, _, path = str(source).partition("=")
        if prefix == _HEADED and path:
            return cls(path, header=True)
        return cls(path, prefix) if prefix in FORMATS and path else cls(str(source))


Source = Dataset | str | PathLike


def filter_existing_datasets(
    spark: SparkSession, sources: Sequence[Source]
) -> list[Dataset]:
    """Return the datasets that exist, logging a warning for each missing one."""
    existing = []
    for dataset in map(Dataset.of, sources):
        if Location(spark, dataset.path).matches_anything():
            existing.append(dataset)
        else:
            logger.warning("skipping %s, which does not exist", dataset.path)
    return existing


def _scan_sequence_files(
    spark: SparkSession, paths: Sequence[str], types: tuple[str, str], only: str | None
) -> DataFrame:
    # Filter by file name first, because opening a non-SequenceFile would fail the scan.
    listing_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    files_df = with_origin(listing_df)
    matched_df = (
        files_df if only is None else files_df.where(col("file_name").rlike(only))
    )
    records_df = read_sequence_files(
        spark, matched_df.select("path").toArrow()["path"].to_pylist(), types
    )
    with_origin_df = with_path_origin(records_df, input_file_name())
    return with_origin_df.withColumn("_split_start", input_file_block_start())


def _scan_parquet(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    df = spark.read.load(path, "parquet", schema)
    stored_origin = {name: df[name] for name in _ORIGIN if name in df.columns}
    preserved_df = df.withColumns(
        {f"_stated_{name}": column for name, column in stored_origin.items()}
    )
    with_origin_df = with_origin(preserved_df).withColumn(
        "_split_start", col("_metadata.file_block_start")
    )
    restored_df = with_origin_df.withColumns(
        {name: col(f"_stated_{name}") for name in stored_origin}
    )
    if "file_name" not in stored_origin:
        return restored_df
    return restored_df.withColumn(
        "file_path", concat_ws("/", lit(path), *stored_origin)
    )


def _build_scans(
    spark: SparkSession, kind: Dataset, paths: Sequence[str], only: str | None
) -> list[DataFrame]:
    if kind.format == "parquet":
        return [_scan_parquet(spark, path, kind.schema) for path in paths]
    if kind.format == "sequence":
        return [_scan_sequence_files(spark, paths, kind.types, only)]
    lines_df = scan_text(spark, paths)
    return [drop_headers(lines_df) if kind.header else lines_df]


def _read(
    spark: SparkSession,
    sources: Sequence[Source],
    only: str | None,
    columns: Sequence[str],
    convert: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Scan and union all sources, applying ``convert`` to those missing any of ``columns``."""
    if isinstance(sources, str) or not sources:
        raise ValueError("the input must be a list of at least one dataset")
    paths_by_kind = defaultdict(list)
    for dataset in map(Dataset.of, sources):
        paths_by_kind[replace(dataset, path="")].append(str(dataset.path))
    scans = [
        (
            split_records(scan, kind.separator)
            if kind.separator and "line" in scan.columns
            else scan
        )
        for kind, paths in paths_by_kind.items()
        for scan in _build_scans(spark, kind, paths, only)
    ]
    if all("line_id" in scan.columns for scan in scans):
        order_col = col("line_id").cast("long")
    else:
        order_col = struct("_file", "_part", "_split_start").alias("file_split")

    def normalize_scan(scan: DataFrame) -> DataFrame:
        if only is not None:
            scan = scan.where(col("file_name").rlike(only))
        if not set(columns) <= set(scan.columns):
            scan = convert(scan)
        path_col = col("file_path" if "file_path" in scan.columns else "_file").alias(
            "file_path"
        )
        return scan.select(
            *_ORIGIN,
            path_col,
            order_col,
            *[col(name).cast("string") for name in columns],
        )

    return reduce(DataFrame.union, map(normalize_scan, scans))


def read_lines(
    spark: SparkSession, sources: Sequence[Source], *, only: str | None = None
) -> DataFrame:
    """Read datasets into one DataFrame with a ``line`` column and source file metadata.

    ``folder`` and ``file_name`` are base names; only ``file_path`` uniquely identifies a file.
    ``line_id`` is preserved if every dataset has it; otherwise see `with_line_ids`. Key-value
    records become tab-separated lines. ``only`` is a regex that filters file names.
    """
    return _read(
        spark,
        sources,
        only,
        ["line"],
        lambda rows: rows.withColumn("line", join_with_tabs(*RECORD)),
    )


def read_records(
    spark: SparkSession,
    sources: Sequence[Source],
    separator: str = TAB,
    *,
    only: str | None = None,
) -> DataFrame:
    """Like `read_lines`, but with string columns ``rec_key`` and ``rec_value`` replacing ``line``."""
    return _read(
        spark, sources, only, RECORD, lambda rows: split_records(rows, separator)
    )


def with_line_ids(rows: DataFrame) -> DataFrame:
    """Add a ``line_id`` column if missing. The input must be freshly read and unfiltered.

    IDs start at 1 and continue across files in path order, so for a single file they equal the
    line numbers, regardless of input splits. This materializes the rows, so drop unneeded columns
    first.
    """
    if "line_id" in rows.columns:
        return rows
    return number_presorted_rows(rows, ["file_split"], position="line_id").drop(
        "file_split"
    )


def write_table(rows: DataFrame, path: str, rows_per_file: int | None = None) -> int:
    """Write Parquet and return the row count. Writes one file per partition unless size-limited."""
    observation = Observation()
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.observe(observation, count("*").alias("rows")).write.options(
        **options
    ).parquet(str(path))
    return observation.get["rows"]


def write_records(
    rows: DataFrame,
    path: str,
    columns: Sequence[str] = RECORD,
    file_format: str = "text",
) -> int:
    """Write the key and value ``columns``, one file per partition, and return the record count."""
    if Dataset(path, file_format).format == "text":
        return write_lines(rows, path, join_with_tabs(*columns))
    records_df = rows.select(*columns).toDF(*RECORD)
    if file_format == "parquet":
        return write_table(records_df, path)
    write_sequence_files(records_df.fillna(""), path, "deflate")
    types = [dtype for _, dtype in records_df.dtypes]
    return read_sequence_files(rows.sparkSession, [f"{path}/part-*"], types).count()
