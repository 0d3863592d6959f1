"""User-defined counters that stay exact under task retries.

An accumulator double-counts a task whenever its lost output is recomputed. These counters are part
of the output instead: each task appends one row per counter to its records. Downstream Python steps
propagate those rows, including through shuffles, until `Counters.take` materializes the result and
separates them from the records. Saved records and counts therefore come from the same task attempt.
"""

import operator
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rangeloom.workspace import materialize, materialize_with_metrics, empty_dataframe

COUNTER = "_counter"
"""The column that holds the counter in counter rows. It is null in data records."""

Batches = Iterator[pa.RecordBatch]

COUNTER_COLUMNS = "counter_group string, counter string, n bigint"
_COUNTERS_PER_BATCH = 10_000
# Counts are stored on the TaskContext because a worker may hold several copies of this module.
_COUNTER_METADATA_KEY = "rangeloom_tally"


def count(group: object, name: object, amount: int = 1) -> None:
    """Increment a counter by a signed integer. ``group`` and ``name`` are converted to strings.

    Can be called from any user code that runs in a task, including setup and close hooks.
    """
    if (counts := getattr(TaskContext.get(), _COUNTER_METADATA_KEY, None)) is None:
        raise RuntimeError(
            "counters can be raised only by the code of a step that is counting"
        )
    counts[str(group), str(name)] += operator.index(amount)


def counter_column(df: DataFrame) -> list[str]:
    """Return ``[COUNTER]`` if ``df`` has that column, else ``[]``, for unpacking into a select."""
    return [COUNTER] if COUNTER in df.columns else []


def is_record(df: DataFrame) -> Column:
    """Return a predicate that is true for data records and false for counter rows."""
    return isnull(COUNTER) if counter_column(df) else lit(True)


def _absorb_upstream_counters(batches: Batches) -> Batches:
    """Merge upstream counter rows into this task's counters and yield only the data records."""
    for batch in batches:
        for counter in batch[COUNTER].drop_null().to_pylist():
            count(*counter.values())
        if len(records := batch.filter(batch[COUNTER].is_null())):
            yield records.drop_columns(COUNTER)


def _run_with_counters(
    work: Callable[[Batches], Batches],
    carried: bool,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    """Yield the output of ``work`` for one task, followed by that task's counter rows."""
    *record_types, counter_type = schema.types
    setattr(context := TaskContext.get(), _COUNTER_METADATA_KEY, counts := Counter())
    try:
        for batch in work(_absorb_upstream_counters(batches) if carried else batches):
            columns = [*batch.columns, pa.nulls(len(batch), counter_type)]
            yield pa.record_batch(columns, schema=schema)
    finally:
        delattr(context, _COUNTER_METADATA_KEY)
    for chunk in batched(((*key, n) for key, n in counts.items()), _COUNTERS_PER_BATCH):
        null_columns = [pa.nulls(len(chunk), data_type) for data_type in record_types]
        yield pa.record_batch(
            [*null_columns, pa.array(chunk, counter_type)], schema=schema
        )


def map_partitions(
    df: DataFrame,
    work: Callable[[Batches], Batches],
    schema: StructType,
    counting: bool,
) -> DataFrame:
    """Stream each partition's records through ``work``, which yields batches matching ``schema``.

    The result includes counters if ``counting`` is set or the input already has them.
    """
    has_counters = bool(counter_column(df))
    if not counting and not has_counters:
        return df.mapInArrow(work, schema)
    output_schema = StructType([*schema.toNullable()]).add(
        COUNTER, StructType.fromDDL(COUNTER_COLUMNS)
    )
    return df.mapInArrow(
        partial(_run_with_counters, work, has_counters, to_arrow_schema(output_schema)),
        output_schema,
    )


class Counters:
    """Counters from any number of steps in one run, stored as DataFrames."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._raised: list[DataFrame] = []

    def __bool__(self) -> bool:
        return bool(self._raised)

    def take(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, retain its counter rows and return only the data records."""
        if not counter_column(df):
            return materialize(df)
        saved_df, metrics = materialize_with_metrics(df, counters=F.count(COUNTER))
        if metrics["counters"]:
            self._raised.append(
                saved_df.where(~is_record(saved_df)).select(f"{COUNTER}.*")
            )
        return saved_df.where(is_record(saved_df)).drop(COUNTER)

    def totals(self) -> DataFrame:
        """Sum ``n`` by ``counter_group`` and ``counter``, including counters incremented by 0."""
        if not self:
            return empty_dataframe(self._spark, COUNTER_COLUMNS)
        counters_df = reduce(DataFrame.union, self._raised)
        return counters_df.groupBy("counter_group", "counter").agg(
            F.sum("n").alias("n")
        )
