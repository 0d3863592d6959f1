"""Jobs that merge attribution results into a single archive and query it."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from rangeloom.jobs.report import JobReport, job_run
from rangeloom.operators.range_join import BOUNDS
from rangeloom.operators.range_lists import parse_ranges
from rangeloom.sources.datasets import RESULT_FILES, Source, read_lines, write_table
from rangeloom.sources.sorted_archive import LINES_PER_FILE, SortedArchive
from rangeloom.workspace import materialize


def archive_runs(
    spark: SparkSession,
    inputs: Sequence[str],
    *,
    archive: str,
    source: str = "runs",
    only: str = RESULT_FILES,
    lines_per_file: int = LINES_PER_FILE,
) -> JobReport:
    """Merge the output directories of attribution runs into an archive sorted by address.

    Runs already archived from this ``source`` are skipped. Only unsorted or overlapping files are
    sorted, and lines without a dotted address are quarantined.
    """
    runs = {source: inputs}
    counts = SortedArchive(spark, archive).merge(
        runs, only=only, lines_per_file=lines_per_file
    )
    return JobReport(
        {"archive": {name.replace("_", " "): n for name, n in asdict(counts).items()}}
    )


def fetch_archived(
    spark: SparkSession,
    output: str,
    *,
    archive: str,
    ranges: Sequence[Source],
    overwrite: bool = False,
) -> JobReport:
    """Fetch archived lines within the given address ranges, pruning files that cannot match.

    The output is Parquet, with one row per line and distinct range that contains its address.
    """
    with job_run(spark, output, overwrite) as (out_dir, report):
        if not (sorted_archive := SortedArchive(spark, archive)).exists:
            report.warn(f"nothing has been archived in {archive}")
        ranges_df = parse_ranges(read_lines(spark, ranges).select("line"))
        matches = sorted_archive.fetch(
            materialize(ranges_df.select(*BOUNDS).distinct())
        )
        report.count("output", "rows", write_table(matches, out_dir))
    report.rows = spark.read.schema(matches.schema).parquet(str(output))
    return report
