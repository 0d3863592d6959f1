"""Jobs that join any number of keyed datasets. The inputs are named a, b, c... in order.

Each job scans its inputs twice: once to count their keys and once to join them. With ``keep_rows``,
the join result is materialized and used for both the output files and the report's ``rows``.
"""

import string
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from rangeloom.functions.text import TAB, join_with_tabs
from rangeloom.jobs.report import JobReport, job_run
from rangeloom.operators import key_joins
from rangeloom.operators.key_joins import CountedDatasets
from rangeloom.operators.records import RECORD
from rangeloom.sources.datasets import Source, read_records, write_records, write_table
from rangeloom.sources.join_store import JoinStore
from rangeloom.sources.joinable import write_joinable
from rangeloom.sources.publishing import check_output_overwrite
from rangeloom.sources.text_files import write_lines
from rangeloom.workspace import materialize


def _read_named_datasets(
    spark: SparkSession, inputs: Sequence[Source]
) -> dict[str, DataFrame]:
    letters = string.ascii_lowercase
    return {
        f"{letters[index % 26]}{index // 26 or ''}": read_records(
            spark, [source]
        ).select(*RECORD)
        for index, source in enumerate(inputs)
    }


def _write_joined_rows(
    how: str, datasets: CountedDatasets, folder: str, report: JobReport, keep_rows: bool
) -> None:
    value_cols = key_joins.slot_names(datasets.names)
    numbered = datasets.numbered_join(how).sortWithinPartitions("rec_key", "i")
    rows = key_joins.flatten_join(
        materialize(numbered) if keep_rows else numbered, datasets.names
    )
    report.rows = rows if keep_rows else None
    n_present = sum(col(name).isNotNull().cast("int") for name in value_cols)
    metrics = {
        ("output", "keys"): count(when(col("i") == 1, col("rec_key"))),
        ("output", "rows"): count("*"),
        **{
            ("rows by datasets present", str(n)): count_if(col("present") == n)
            for n in range(1, len(value_cols) + 1)
        },
    }
    lines = rows.select("rec_key", "i", "out_value", n_present.alias("present"))
    with report.counting(lines, metrics) as counted:
        header = TAB.join(["key", *value_cols, "place in key"])
        write_lines(counted, folder, join_with_tabs("rec_key", "out_value"), header)


def _write_override_join(
    datasets: CountedDatasets, folder: str, report: JobReport, keep_rows: bool
) -> None:
    rows = datasets.override_join().sortWithinPartitions(*RECORD)
    if keep_rows:
        report.rows = rows = materialize(rows)
    report.count("output", "keys", datasets.n_keys)
    report.count("output", "rows", write_records(rows, folder))


JOINS = {
    "inner": partial(_write_joined_rows, "inner"),
    "outer": partial(_write_joined_rows, "outer"),
    "override": _write_override_join,
}


def _run_join(
    join_type: str,
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    keep_rows: bool,
    overwrite: bool,
) -> JobReport:
    with job_run(spark, output, overwrite) as (folder, report):
        JOINS[join_type](
            CountedDatasets(_read_named_datasets(spark, inputs)),
            folder,
            report,
            keep_rows,
        )
    return report


def inner_join(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    keep_rows: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Inner join datasets by key, with one value column per dataset.

    Rows that share a key are labelled ``[i of n]``. Each file has a header and is sorted by key.
    """
    return _run_join("inner", spark, inputs, output, keep_rows, overwrite)


def outer_join(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    keep_rows: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Full outer join datasets by key, padding missing values to keep columns aligned.

    Rows that share a key are labelled ``[i of n]``. Each file has a header and is sorted by key.
    """
    return _run_join("outer", spark, inputs, output, keep_rows, overwrite)


def override_join(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    keep_rows: bool = False,
    overwrite: bool = False,
) -> JobReport:
    """Merge datasets, keeping each key's records only from the last dataset that contains it."""
    return _run_join("override", spark, inputs, output, keep_rows, overwrite)


def join_suite(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    overwrite: bool = False,
) -> JobReport:
    """Run the inner, outer and override joins concurrently, each into a folder named for its type.

    Key counts are computed once and shared. A failed join does not stop the others, and the exit
    code is the number of failed joins.
    """
    for join_type in JOINS:
        check_output_overwrite(spark, f"{output}/{join_type}", overwrite)
    datasets = CountedDatasets(_read_named_datasets(spark, inputs))

    def run(join_type: str) -> JobReport:
        with job_run(spark, f"{output}/{join_type}", overwrite) as (folder, report):
            JOINS[join_type](datasets, folder, report, keep_rows=False)
        return report

    with ThreadPoolExecutor(len(JOINS)) as pool:
        futures = {
            join_type: pool.submit(inheritable_thread_target(spark)(run), join_type)
            for join_type in JOINS
        }
    suite_report = JobReport()
    for join_type, future in futures.items():
        if error := future.exception():
            suite_report.warn(f"the {join_type} join failed: {error}")
            suite_report.exit_code += 1
        else:
            suite_report.counters[join_type] = future.result().counters["output"]
    return suite_report


def store_joinable(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    files: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Write co-partitioned, sorted datasets that can be joined repeatedly without a shuffle.

    Use `rangeloom.sources.joinable.read_joined` to read their inner, outer or override join.
    """
    with job_run(spark, output, overwrite) as (folder, report):
        write_joinable(_read_named_datasets(spark, inputs), folder, files)
    return report


def store_for_rejoin(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    partner: Source,
    files: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Write the inputs' inner join and ``partner`` so that they can be joined without a shuffle.

    Each joined row is unpivoted into one record per input. `rangeloom.sources.joinable.read_joined`
    returns the second inner join, with the value columns ``joined_value`` and ``partner_value``.
    """
    with job_run(spark, output, overwrite) as (folder, report):
        datasets = _read_named_datasets(spark, inputs)
        joined = key_joins.unpivot_slots(
            key_joins.join_datasets(datasets, "inner"), datasets
        )
        tables = {"joined": joined, "partner": read_records(spark, [partner])}
        write_joinable(tables, folder, files, inner_only=True)
    return report


def add_to_store(
    spark: SparkSession,
    inputs: Sequence[Source],
    *,
    store: str,
    name: str,
    files: int | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Add the inputs to a store as one dataset, bucketed like its existing datasets.

    Existing data is not rewritten. ``files`` sets the bucket count for a new store only.
    """
    records = read_records(spark, inputs)
    counts = JoinStore(spark, store).add(
        name, records, buckets=files, overwrite=overwrite
    )
    return JobReport({"store": counts})


def join_stored(
    spark: SparkSession,
    output: str,
    *,
    store: str,
    how: str,
    names: Sequence[str] = (),
    overwrite: bool = False,
) -> JobReport:
    """Join the named datasets in a store (all by default) without a shuffle.

    The output is Parquet, with the join key and one value column per dataset. For nested joins, see
    `rangeloom.sources.join_store.JoinStore.join`.
    """
    with job_run(spark, output, overwrite) as (folder, report):
        join_store = JoinStore(spark, store)
        joined = join_store.join(how, names or join_store.names).rows()
        report.count("output", "rows", write_table(joined, folder))
    report.rows = spark.read.schema(joined.schema).parquet(str(output))
    return report
