"""Jobs that run user-defined functions.

In each job, user code can increment counters with `rangeloom.operators.counters.count`. The report
lists their exact totals under ``raised``.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.types import StructType

from rangeloom import settings
from rangeloom.functions.text import TAB, parse_integer
from rangeloom.jobs.report import JobReport, counting_run, job_run
from rangeloom.operators.batch_code import (
    BatchFunction,
    Output,
    combine_batches,
    map_batches,
)
from rangeloom.operators.counters import COUNTER, Counters, counter_column, is_record
from rangeloom.operators.records import RECORD
from rangeloom.operators.user_code import (
    Mapper,
    Record,
    Reducer,
    Stitch,
    combine_locally,
    map_records,
    reduce_groups,
)
from rangeloom.operators.windows import sort_evenly
from rangeloom.sources.datasets import (
    Source,
    read_lines,
    read_records,
    with_line_ids,
    write_records,
    write_table,
)
from rangeloom.sources.line_offsets import read_lines_with_offsets
from rangeloom.sources.placed_files import write_numbered_files
from rangeloom.sources.side_items import SideItems
from rangeloom.sources.text_files import write_lines
from rangeloom.workspace import materialize

BATCH_REPORTS_FOLDER = "_batch_reports"

_INPUT_STAGE = "read"
_DEFAULT_RECORD_TYPES = ("string", "string")
_PARSERS_BY_TYPE = {"string": col, "bigint": parse_integer}


def _record_schema(types: Sequence[str]) -> StructType:
    key_type, value_type = types
    return StructType.fromDDL(f"rec_key {key_type}, rec_value {value_type}")


@dataclass(frozen=True)
class Stage:
    """A chain step whose ``transform(records, **params)`` maps one key/value DataFrame to another.

    `per_record` and `per_key` build stages from Python functions. These set ``carries_counters``
    and propagate upstream counters, which must otherwise be materialized and extracted first.
    """

    name: str
    transform: Callable[..., DataFrame]
    params: Mapping[str, Any] = field(default_factory=dict)
    carries_counters: bool = False

    @classmethod
    def per_record(
        cls,
        name: str,
        mapper: Mapper,
        types: Sequence[str] = _DEFAULT_RECORD_TYPES,
        **options: Any,
    ) -> "Stage":
        """Build a map stage where ``mapper(record)`` yields key/value pairs of ``types``.

        ``options`` are forwarded to `map_records`.
        """

        def transform(records: DataFrame) -> DataFrame:
            return map_records(
                records, mapper, _record_schema(types), counting=True, **options
            )

        return cls(name, transform, carries_counters=True)

    @classmethod
    def per_key(
        cls,
        name: str,
        reducer: Reducer,
        types: Sequence[str] = _DEFAULT_RECORD_TYPES,
        *,
        combiner: Reducer | None = None,
        stitch: Stitch | None = None,
    ) -> "Stage":
        """Build a reduce stage where ``reducer(key, records)`` yields key/value pairs of ``types``.

        Records arrive sorted by value. Pass ``combiner`` or ``stitch`` to avoid processing a hot
        key in a single task.
        """

        def transform(records: DataFrame) -> DataFrame:
            if combiner:
                records = combine_locally(records, ["rec_key"], combiner, counting=True)
            options = {"order": ["rec_value"], "stitch": stitch, "counting": True}
            return reduce_groups(
                records, ["rec_key"], reducer, _record_schema(types), **options
            )

        return cls(name, transform, carries_counters=True)


@dataclass(frozen=True)
class StageChain:
    """One per-key stage with any number of per-record stages before and after it."""

    before: Sequence[Stage]
    per_key: Stage
    after: Sequence[Stage] = ()

    def __post_init__(self) -> None:
        if len({_INPUT_STAGE, *self.names}) <= len(self.names):
            raise ValueError(
                f"stages need distinct names other than {_INPUT_STAGE!r}: {self.names}"
            )

    @property
    def names(self) -> list[str]:
        """The names of all stages in execution order."""
        return [stage.name for stage in (*self.before, self.per_key, *self.after)]


def _validate_no_line_breaks(records: DataFrame) -> DataFrame:
    """Fail if user code emits a line break, which would split one record into two."""
    has_line_break = " or ".join(
        f"contains(string({name}), '{char}')"
        for name in RECORD
        for char in (r"\n", r"\r")
    )
    error_sql = "raise_error('a record for a text file holds a line break')"
    return records.withColumn(
        "rec_key", expr(f"if({has_line_break}, {error_sql}, rec_key)")
    )


def run_chain(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    chain: StageChain,
    overwrite: bool = False,
) -> JobReport:
    """Run a chain of stages, counting the input and output records of each.

    Consecutive per-record stages run in a single pass. The per-key stage's input is materialized,
    so losing an executor neither recomputes the earlier stages nor double-counts their records.
    """
    stage_report = JobReport()

    def apply_stages(
        records: DataFrame,
        stages: Sequence[Stage],
        counters: Counters,
        stack: ExitStack,
    ) -> DataFrame:
        for stage in stages:
            if counter_column(records) and not stage.carries_counters:
                records = counters.take(records)
            records = stage.transform(records, **stage.params)
            records = records.select(*RECORD, *counter_column(records))
            metrics = {("output", stage.name): count_if(is_record(records))}
            records = stack.enter_context(stage_report.counting(records, metrics))
        return records

    with counting_run(spark, output, overwrite) as (folder, report, counters):
        with ExitStack() as stack:
            map_stages = [Stage(_INPUT_STAGE, lambda records: records), *chain.before]
            mapped = counters.take(
                apply_stages(read_records(spark, inputs), map_stages, counters, stack)
            )
        with ExitStack() as stack:
            results = apply_stages(
                mapped, [chain.per_key, *chain.after], counters, stack
            )
            if counter_column(results):
                results = counters.take(results)
            write_records(_validate_no_line_breaks(results), folder)
        for previous_name, name in zip([_INPUT_STAGE, *chain.names], chain.names):
            report.count(name, "input", stage_report.counters["output"][previous_name])
            report.count(name, "output", stage_report.counters["output"][name])
    return report


def _validate_schema(records: DataFrame, expected_schema: StructType) -> None:
    actual = records.drop(COUNTER).schema.simpleString()
    expected = expected_schema.simpleString()
    if actual != expected:
        raise TypeError(f"records of {actual} do not fit the declared {expected}")


def run_configured(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    mapper: Mapper | None = None,
    params: Mapping[str, Any] | None = None,
    setup: Callable[..., Mapping[str, Any]] | None = None,
    close: Callable[..., Iterable[Record] | None] | None = None,
    mapped_types: Sequence[str] = _DEFAULT_RECORD_TYPES,
    combiner: Reducer | None = None,
    reducer: Reducer | None = None,
    stitch: Stitch | None = None,
    output_types: Sequence[str] | None = None,
    place: Callable[[Column, int], Column] | None = None,
    files: int | None = None,
    separator: str = TAB,
    output_format: str = "text",
    overwrite: bool = False,
) -> JobReport:
    """Run a user-defined mapper, combiner, reducer and partitioner, and write sorted files.

    ``mapper(record)``, ``combiner(key, records)`` and ``reducer(key, records)`` yield key/value
    pairs. The partitioner ``place(key, files)`` returns an expression for the output file number.
    Omitted steps pass records through, and records that do not match the declared types fail the
    job. Reducer parallelism follows the session settings, regardless of the number of files.

    ``params``, ``setup`` and ``close`` apply to the mapper, as in `map_records`. ``stitch`` allows
    a hot key to be split across tasks, as in `reduce_groups`.
    """
    if place and files is None:
        raise ValueError("placing code needs the number of files")
    map_schema = _record_schema(mapped_types)
    output_schema = _record_schema(output_types or mapped_types)
    with counting_run(spark, output, overwrite) as (folder, report, counters):
        records = read_records(spark, inputs, separator).select(*RECORD)
        if mapper:
            options = {"params": params, "setup": setup, "close": close}
            records = map_records(records, mapper, map_schema, counting=True, **options)
        _validate_schema(records, map_schema)
        if combiner:
            records = combine_locally(records, ["rec_key"], combiner, counting=True)
        if reducer:
            if stitch and (mapper or combiner):
                records = materialize(records)
            options = {"order": ["rec_value"], "stitch": stitch, "counting": True}
            records = reduce_groups(
                records, ["rec_key"], reducer, output_schema, **options
            )
        _validate_schema(records, output_schema)
        if output_format == "text":
            records = _validate_no_line_breaks(records)
        if mapper or combiner or reducer:
            # Partitioning and sorting sample their input first, which must not rerun user code.
            records = counters.take(records)
        if place:
            partition_id = place(col("rec_key"), files)
            n_written = write_numbered_files(
                records,
                folder,
                partition_id,
                files,
                order=RECORD,
                file_format=output_format,
            )
        else:
            sorted_records = sort_evenly(records, RECORD, files)
            n_written = write_records(sorted_records, folder, file_format=output_format)
        report.count("output", "records", n_written)
    return report


def run_line_batches(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    *,
    lines_per_batch: int,
    mapper: Callable[..., Iterable[str]],
    params: Mapping[str, Any] | None = None,
    setup: Callable[..., Mapping[str, Any]] | None = None,
    close: Callable[..., Record] | None = None,
    report_schema: str = "",
    overwrite: bool = False,
) -> JobReport:
    """Run an expensive mapper over fixed-size batches of text lines, distributed across all tasks.

    For each batch, ``setup(**params)`` returns the keyword arguments for ``mapper`` and ``close``.
    ``mapper(line, **kwargs)`` then yields the output lines for each input line in order, and
    ``close(**kwargs)`` returns a record matching ``report_schema``. These reports are written as
    Parquet to ``_batch_reports``, keyed by file and batch number. Any error fails the job.
    """
    user_params = dict(params or {})
    batch_cols = ["file_path", "file_name", "batch_no"]
    ddl_parts = [
        "line string, file_path string, file_name string, batch_no long",
        report_schema,
    ]
    schema = StructType.fromDDL(", ".join(filter(None, ddl_parts)))
    null_padding = [None] * (len(schema) - 1)

    def process_batch(key: tuple, records: Iterator[Record]) -> Iterator[Record]:
        kwargs = setup(**user_params) if setup else user_params
        try:
            for record in records:
                for line in mapper(record.line, **kwargs):
                    if "\n" in line:
                        raise ValueError("a line for a text file holds a line break")
                    yield line, *null_padding
        finally:
            batch_report = close(**kwargs) if close else None
        yield None, *key, *(batch_report or ())

    with counting_run(spark, output, overwrite) as (folder, report, counters):
        lines = read_lines_with_offsets(spark, inputs, lines_per_batch)
        lines, n_tasks = lines.select(
            *batch_cols, "line_no", "line"
        ), settings.get_shuffle_partitions(spark)
        results = counters.take(
            reduce_groups(
                lines,
                batch_cols,
                process_batch,
                schema,
                order=["line_no"],
                tasks=n_tasks,
                counting=True,
            )
        )
        report.count(
            "output", "lines", write_lines(results.where("line is not null"), folder)
        )
        report.rows = results.where("line is null").drop("line")
        n_batches = write_table(report.rows, f"{folder}/{BATCH_REPORTS_FOLDER}")
        report.count("output", "batches", n_batches)
    return report


def run_column_batches(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    mapper: Callable[..., Output],
    schema: str,
    input_types: Sequence[str] = _DEFAULT_RECORD_TYPES,
    params: Mapping[str, Any] | None = None,
    setup: Callable[..., Mapping[str, Any]] | None = None,
    close: Callable[..., Output] | None = None,
    combiner: BatchFunction | Callable[..., Output] | None = None,
    key: Sequence[str] = (),
    separator: str = TAB,
    overwrite: bool = False,
) -> JobReport:
    """Run a vectorized mapper over typed columnar batches and write the result as Parquet.

    ``mapper(batch)`` receives Arrow tables of ``file_name``, ``rec_key`` and ``rec_value``, and
    returns rows matching ``schema``. Key and value are each read as ``string`` or ``bigint``;
    invalid integers become null. An optional ``combiner`` then aggregates the rows by ``key``.
    ``params``, ``setup`` and ``close`` apply to the mapper; wrap the combiner in a `BatchFunction`
    to give it its own.
    """
    if not set(input_types) <= _PARSERS_BY_TYPE.keys():
        raise TypeError(
            f"keys and values are read as {list(_PARSERS_BY_TYPE)}, not as {list(input_types)}"
        )
    batch_mapper = BatchFunction(mapper, params or {}, setup, close)
    with counting_run(spark, output, overwrite) as (folder, report, counters):
        typed_cols = [
            _PARSERS_BY_TYPE[dtype](name).alias(name)
            for name, dtype in zip(RECORD, input_types)
        ]
        records = read_records(spark, inputs, separator).select(
            "file_name", *typed_cols
        )
        if combiner is None:
            rows = map_batches(records, batch_mapper, schema, counting=True)
        else:
            combiner = (
                combiner
                if isinstance(combiner, BatchFunction)
                else BatchFunction(combiner)
            )
            options = {"mapper": batch_mapper, "schema": schema, "counting": True}
            rows = combine_batches(records, key, combiner, **options)
        report.count("output", "rows", write_table(counters.take(rows), folder))
    report.rows = spark.read.schema(schema).parquet(str(output))
    return report


def run_with_side_items(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    mapper: Mapper,
    schema: str,
    side_files: Mapping[str, str] | None = None,
    side_archives: Mapping[str, str] | None = None,
    expected: Sequence[str] = (),
    params: Mapping[str, Any] | None = None,
    setup: Callable[..., Mapping[str, Any]] | None = None,
    close: Callable[..., Iterable[Record] | None] | None = None,
    overwrite: bool = False,
) -> JobReport:
    """Run a mapper over lines, with side files and extracted archives available to every task.

    User code is called as in `map_records`. It receives records of ``line_id``, ``file_name`` and
    ``line``, plus `SideItems` as the extra parameter ``side``. Its output rows must match
    ``schema`` and are written as Parquet.

    A task first checks for every side item and each ``expected`` entry, given as ``name/entry``.
    Missing items are reported, but fail the job only if user code needs them.
    """
    with counting_run(spark, output, overwrite) as (folder, report, counters):
        side_items = SideItems.ship(spark, side_files, side_archives)
        item_names = [*(side_files or ()), *(side_archives or ()), *expected]
        for item, is_found in side_items.check(spark, item_names).items():
            report.count(
                "side items found" if is_found else "side items missing", item, 1
            )
            if not is_found:
                report.warn(f"the side item {item} is missing")
        lines = with_line_ids(read_lines(spark, inputs).drop("folder", "file_path"))
        options = {
            "params": {**(params or {}), "side": side_items},
            "setup": setup,
            "close": close,
        }
        rows = map_records(
            lines.select("line_id", "file_name", "line"),
            mapper,
            schema,
            counting=True,
            **options,
        )
        report.count("output", "rows", write_table(counters.take(rows), folder))
    report.rows = spark.read.schema(schema).parquet(str(output))
    return report


def run_query(
    spark: SparkSession,
    output: str,
    *,
    query: Callable[[SparkSession, str], DataFrame],
    data_dir: str,
    overwrite: bool = False,
) -> JobReport:
    """Run a query over a directory of tables and write the result as Parquet."""
    with job_run(spark, output, overwrite) as (folder, report):
        report.count("output", "rows", write_table(query(spark, data_dir), folder))
    return report
