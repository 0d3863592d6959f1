"""Jobs that process files of strictly typed integer pairs.

A single malformed line fails the job. With ``skip_unloadable``, files containing malformed lines
are skipped instead, and their paths are listed in the output's ``_left_out`` folder.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rangeloom import settings
from rangeloom.functions.columns import total
from rangeloom.functions.text import join_with_tabs
from rangeloom.jobs.report import JobReport, job_run
from rangeloom.operators import grouping, ordering, quality
from rangeloom.operators.generate import generate_pairs
from rangeloom.operators.records import RECORD, as_integer_pairs, split_records
from rangeloom.operators.sampling import estimate_partition_boundaries, split_points
from rangeloom.operators.windows import sort_evenly
from rangeloom.sources.datasets import (
    Source,
    read_records,
    with_line_ids,
    write_records,
    write_table,
)
from rangeloom.sources.filesystem import Location
from rangeloom.sources.placed_files import write_numbered_files
from rangeloom.sources.text_files import read_output, write_lines, write_split_files
from rangeloom.workspace import materialize, materialize_with_metrics

SPLIT_KEYS_FILE = "_cut_keys.txt"
SKIPPED_FILES_FOLDER = "_left_out"

_SPLIT_POINTS_SCHEMA = "n_pieces int, i int, boundary bigint"
_MAX_NAMES_IN_WARNING = 10


@contextmanager
def _pair_reader(
    records: DataFrame, skip_unloadable: bool, folder: str, report: JobReport
) -> Iterator[DataFrame]:
    """Give the typed pairs; once the block has written ``folder``, list the files left out."""
    if not skip_unloadable:
        yield as_integer_pairs(records)
        return
    valid_records, skipped_files = quality.separate_loadable_files(records)
    yield as_integer_pairs(valid_records)
    n_skipped = write_lines(
        skipped_files, f"{folder}/{SKIPPED_FILES_FOLDER}", "file_path"
    )
    report.count("input", "files left out", n_skipped)
    if n_skipped:
        names = ", ".join(
            sorted(row.file_name for row in skipped_files.take(_MAX_NAMES_IN_WARNING))
        )
        report.warn(
            f"left out {n_skipped} files with bad lines, see {SKIPPED_FILES_FOLDER}: {names}"
        )


def _write_globally_sorted(
    df: DataFrame,
    n_rows: int,
    folder: str,
    files: int | None,
    columns: Sequence[str] = RECORD,
) -> int:
    """Write similarly sized files, globally sorted by ``rec_key`` and ``rec_value``.

    If ``files`` is set, equal keys go to the same file. Rows are shuffled once, and sort
    parallelism scales with the data size, even when there are few output files.
    """
    if files is None:
        return write_records(sort_evenly(df, RECORD), folder, columns)
    spark = df.sparkSession
    if files < min(
        settings.get_shuffle_partitions(spark),
        n_rows / settings.get_hot_group_threshold(spark),
    ):
        boundaries = estimate_partition_boundaries(df, n_rows, "rec_key", files)
        partition_id = ordering.partition_id_by_boundaries("rec_key", boundaries)
        return write_numbered_files(
            df, folder, partition_id, files, order=RECORD, columns=columns
        )
    sorted_df = df.repartitionByRange(files, "rec_key").sortWithinPartitions(*RECORD)
    return write_records(sorted_df, folder, columns)


def _collect_boundaries(split_points_df: DataFrame) -> list[int]:
    """Collect the boundary keys from one set of split points, which has one row per file."""
    return split_points_df.toArrow()["boundary"].to_pylist()


def audit_pair_files(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    overwrite: bool = False,
) -> JobReport:
    """Report which files contain only integer pairs, and the first malformed line in the others.

    Files are parsed the same way as in the other jobs, so those accept any file marked loadable.
    """
    with job_run(spark, output, overwrite) as (folder, report):
        audit = quality.audit_pairs(with_line_ids(read_records(spark, inputs)))
        metrics = {
            ("files", "loadable"): count_if("loadable"),
            ("files", "not loadable"): count_if(~col("loadable")),
        }
        with report.counting(audit, metrics) as counted:
            counted.write.parquet(folder)
    report.rows = spark.read.schema(audit.schema).parquet(str(output))
    return report


def _write_split_keys(spark: SparkSession, folder: str) -> None:
    report_rows = grouping.parse_report(split_records(read_output(spark, folder)))
    min_keys = report_rows.groupBy("out_file").agg(F.min("first_key").alias("boundary"))
    split_keys = sorted(_collect_boundaries(min_keys))[1:]
    (Location(spark, folder) / SPLIT_KEYS_FILE).write_text(
        "".join(f"{key}\n" for key in split_keys)
    )


def report_buckets(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    width: int = 10,
    files: int | None = None,
    skip_unloadable: bool = False,
    keep_existing: bool = False,
) -> JobReport:
    """Report mean, count, minimum, maximum and spread per key bucket, as fixed-width text.

    The output is globally sorted by key. If ``files`` is set, ``_cut_keys.txt`` lists the boundary
    keys between files. Buckets are sorted after aggregation, so none spans multiple files. Reports
    are meant to be refreshed, so existing output is overwritten unless ``keep_existing`` is set.
    """
    with (
        job_run(spark, output, not keep_existing) as (folder, report),
        _pair_reader(
            read_records(spark, inputs), skip_unloadable, folder, report
        ) as pairs,
    ):
        stats = grouping.with_mean_and_spread(grouping.bucket_totals(pairs, width))
        metrics = {("input", "records"): total("n"), ("output", "buckets"): count("*")}
        with report.counting(stats, metrics) as counted:
            buckets = materialize(
                grouping.with_report_text(counted).selectExpr(
                    "first_key as rec_key", "report_key", "report_value as rec_value"
                )
            )
        n_buckets = report.counters["output"]["buckets"]
        _write_globally_sorted(
            buckets, n_buckets, folder, files, ("report_key", "rec_value")
        )
        if files is not None:
            _write_split_keys(spark, folder)
    return report


def find_split_points(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    pieces: Sequence[int],
    seed: int = 0,
    skip_unloadable: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Estimate the boundary keys of equally sized range partitions and save them for later sorts."""
    records = with_line_ids(read_records(spark, inputs))
    with (
        job_run(spark, output, overwrite) as (folder, report),
        _pair_reader(records, skip_unloadable, folder, report) as pairs,
    ):
        boundaries = split_points(pairs, pieces, seed=seed)
        report.count("output", "boundaries", write_table(boundaries, folder))
    report.rows = spark.read.schema(_SPLIT_POINTS_SCHEMA).parquet(str(output))
    return report


def _read_boundaries(spark: SparkSession, path: str, files: int | None) -> list[int]:
    split_points_df = spark.read.schema(_SPLIT_POINTS_SCHEMA).parquet(str(path))
    boundaries = _collect_boundaries(split_points_df.where(col("n_pieces") == files))
    if len(boundaries) + 1 != files:
        raise ValueError(f"{path} has no split points for {files} files")
    return boundaries


def sort_pairs(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    files: int | None = None,
    cut_at: str | None = None,
    in_parts: bool = False,
    skip_unloadable: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Globally sort pairs into similarly sized files.

    If ``files`` is set, equal keys go to the same file. ``cut_at`` is the path to saved split
    points, which let several datasets share partition boundaries. It is required for ``in_parts``.
    """
    if in_parts and cut_at is None:
        raise ValueError("writing in parts needs stored split points")
    with (
        job_run(spark, output, overwrite) as (folder, report),
        _pair_reader(
            read_records(spark, inputs), skip_unloadable, folder, report
        ) as pairs,
    ):
        if cut_at is None:
            materialized, metrics = materialize_with_metrics(
                pairs.select(*RECORD), rows=count("*")
            )
            n_written = _write_globally_sorted(
                materialized, metrics["rows"], folder, files
            )
        else:
            boundaries = _read_boundaries(spark, cut_at, files)
            partition_id = ordering.partition_id_by_boundaries("rec_key", boundaries)
            n_written = write_numbered_files(
                pairs, folder, partition_id, files, order=RECORD, in_parts=in_parts
            )
        report.count("output", "records", n_written)
    return report


def write_load_table(
    blocks: DataFrame, output: str, *, seed: int = 0, overwrite: bool = False
) -> JobReport:
    """Write each block (``file_name``, ``start``, ``count``) as a file of generated pairs."""
    with job_run(blocks.sparkSession, output, overwrite) as (folder, report):
        pairs = generate_pairs(blocks, seed)
        write_split_files(pairs.withColumn("line", join_with_tabs(*RECORD)), folder)
    return report


def generate_load_table(
    spark: SparkSession,
    output: str,
    *,
    blocks: Sequence[tuple[int, int]],
    seed: int = 0,
    overwrite: bool = False,
) -> JobReport:
    """Generate pairs for load tests from ``(start, count)`` blocks of consecutive keys."""
    named_blocks = [
        (f"block-{index:05}.txt", *block) for index, block in enumerate(blocks)
    ]
    blocks_df = spark.createDataFrame(
        named_blocks, "file_name string, start long, count long"
    )
    return write_load_table(blocks_df, output, seed=seed, overwrite=overwrite)
