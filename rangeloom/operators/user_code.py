"""Run user-defined Python mappers, combiners and reducers.

User code receives records as named tuples and yields tuples matching a declared schema. Records
are transferred between the JVM and Python in Arrow batches, with only a few in memory at a time.
An exception in user code, or a record that does not match the schema, fails the job. With
``counting``, user code can increment counters as described in `rangeloom.operators.counters`.
"""

from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rangeloom.operators.counters import COUNTER, counter_column, map_partitions
from rangeloom.operators.windows import PARTITION_ID, sort_evenly
from rangeloom.workspace import materialize

Record = tuple
Mapper = Callable[..., Iterable[Record]]
Reducer = Callable[[Any, Iterator[Record]], Iterable[Record]]
Stitch = Callable[[Record, Record], Record | None]

_OUTPUT_BATCH_ROWS = 10_000
_COMBINE_BUFFER_ROWS = 200_000
_FIRST, _LAST = 0, 1


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _python_values(column: pa.Array) -> list:
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_integer or pa.types.is_string(column.type):
        # Many times faster than to_pylist, which boxes each value as an Arrow scalar first.
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _typed_column(values: Sequence, field: pa.Field) -> pa.Array:
    try:
        if pa.types.is_integer(field.type) and float in set(map(type, values)):
            raise TypeError("a float would be truncated")
        return pa.array(values, field.type)
    except (TypeError, ValueError, OverflowError) as error:
        raise TypeError(
            f"a record does not fit the declared {field.name} {field.type}"
        ) from error


def _typed_batch(records: Sequence[Record], schema: pa.Schema) -> pa.RecordBatch:
    if set(map(len, records)) != {len(schema)}:
        raise TypeError(f"a record does not fit the declared columns {schema.names}")
    return pa.record_batch(
        list(map(_typed_column, zip(*records), schema)), schema=schema
    )


def _fields(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name != COUNTER]


def _map_partition_records(
    rows: DataFrame,
    partition_func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
    counting: bool,
) -> DataFrame:
    """Stream the records of each partition through ``partition_func``."""
    schema = as_struct(schema)
    arrow_schema = to_arrow_schema(schema)
    names = _fields(rows)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", names, rename=True)
        records = (
            row
            for batch in batches
            for row in map(record_type, *map(_python_values, batch.columns))
        )
        for results in batched(partition_func(records), _OUTPUT_BATCH_ROWS):
            yield _typed_batch(results, arrow_schema)

    return map_partitions(rows, process_batches, schema, counting)


def _key_getter(rows: DataFrame, key: Sequence[str]) -> Callable[[Record], Any]:
    return itemgetter(*map(_fields(rows).index, key))


def map_records(
    rows: DataFrame,
    mapper: Mapper,
    schema: StructType | str,
    *,
    params: Mapping[str, Any] | None = None,
    setup: Callable[..., Mapping[str, Any]] | None = None,
    close: Callable[..., Iterable[Record] | None] | None = None,
    counting: bool = False,
) -> DataFrame:
    """Call ``mapper(record, **params)`` on every row; it yields zero or more records.

    ``setup(**params)`` runs once per task before the first record, and its result replaces
    ``params`` for ``mapper`` and ``close``; use it to load side files. ``close(**params)`` runs
    once per task after the last record or after an error, and may return additional records.
    """
    base_params = dict(params or {})

    def map_partition(records: Iterator[Record]) -> Iterator[Record]:
        task_params = setup(**base_params) if setup else base_params
        try:
            for record in records:
                yield from mapper(record, **task_params)
        finally:
            final_records = list(close(**task_params) or ()) if close else []
        yield from final_records

    return _map_partition_records(rows, map_partition, schema, counting)


def reduce_groups(
    rows: DataFrame,
    key: Sequence[str],
    reducer: Reducer,
    schema: StructType | str,
    *,
    order: Sequence[str] = (),
    stitch: Stitch | None = None,
    tasks: int | None = None,
    counting: bool = False,
) -> DataFrame:
    """Call ``reducer(key, records)`` for each key, with an iterator over its records in ``order``.

    A composite key is passed as a tuple. Spark's sort spills to disk, so a group need not fit in
    memory. Spark sizes partitions by input bytes unless ``tasks`` sets their number, which is
    useful for compute-heavy reducers.

    By default, all records for a key are processed in one task. With ``stitch``, the sorted rows
    are split into balanced partitions, so a key may span several. ``stitch(last, first)`` is then
    called with that key's results on either side of each partition boundary. It returns the merged
    record, or ``None`` to keep them separate.
    """
    if stitch:
        return _reduce_sorted_partitions(
            rows, key, reducer, as_struct(schema), order, stitch, counting
        )
    get_key = _key_getter(rows, key)

    def reduce_partition(records: Iterator[Record]) -> Iterator[Record]:
        for group_key, group in groupby(records, get_key):
            yield from reducer(group_key, group)

    # Counter rows have no key, so partition them by their content.
    partition_cols = [*key, *counter_column(rows)]
    partitioned_df = (
        rows.repartition(*partition_cols)
        if tasks is None
        else rows.repartition(tasks, *partition_cols)
    )
    return _map_partition_records(
        partitioned_df.sortWithinPartitions(*key, *order),
        reduce_partition,
        schema,
        counting,
    )


def _reduce_sorted_partitions(
    rows: DataFrame,
    key: Sequence[str],
    reducer: Reducer,
    schema: StructType,
    order: Sequence[str],
    stitch: Stitch,
    counting: bool,
) -> DataFrame:
    """Reduce each sorted partition, then shuffle and merge only its first and last results."""
    get_key = _key_getter(rows, key)
    names = schema.names
    key_names = [f"_key_{name}" for name in key]
    key_fields = [
        StructField(new, rows.schema[old].dataType) for new, old in zip(key_names, key)
    ]

    def reduce_and_mark_boundaries(records: Iterator[Record]) -> Iterator[Record]:
        pending, boundary = None, _FIRST
        for group_key, group in groupby(records, get_key):
            key_values = group_key if len(key) > 1 else (group_key,)
            for result in reducer(group_key, group):
                if pending is not None:
                    yield *pending, boundary
                    boundary = None
                pending = (*result, *key_values)
        if pending is not None:
            yield *pending, _LAST if boundary is None else boundary

    def merge_boundaries(
        _: Any, boundary_records: Iterator[Record]
    ) -> Iterator[Record]:
        record_type = namedtuple("Record", names, rename=True)
        pending = None
        for *fields, boundary, _partition_id in boundary_records:
            current = record_type(*fields[: len(names)])
            merged = (
                stitch(pending, current)
                if pending is not None and boundary == _FIRST
                else None
            )
            if merged is None and pending is not None:
                yield pending
            pending = current if merged is None else record_type(*merged)
        yield pending

    marked_schema = StructType([*schema, *key_fields]).add("_seam", "integer")
    marked_df = _map_partition_records(
        sort_evenly(rows, [*key, *order]),
        reduce_and_mark_boundaries,
        marked_schema,
        counting,
    )
    marked_df = materialize(marked_df.withColumn(PARTITION_ID, spark_partition_id()))
    boundary_df = marked_df.where("_seam is not null")
    merged_df = reduce_groups(
        boundary_df, key_names, merge_boundaries, schema, order=[PARTITION_ID, "_seam"]
    )
    return marked_df.where("_seam is null").select(*merged_df.columns).union(merged_df)


def combine_locally(
    rows: DataFrame, key: Sequence[str], combiner: Reducer, *, counting: bool = False
) -> DataFrame:
    """Pre-aggregate each partition with ``combiner(key, records)`` before the shuffle.

    The combiner must preserve the schema and key, and may be applied any number of times,
    including to its own output. Each task then emits only a few records for a hot key.
    """
    get_key = _key_getter(rows, key)
    names = _fields(rows)
    buffer_rows = _COMBINE_BUFFER_ROWS

    def combine_partition(records: Iterator[Record]) -> Iterator[Record]:
        make_record = namedtuple("Record", names, rename=True)._make
        buffer = defaultdict(list)
        for chunk in batched(records, buffer_rows):
            for record in chunk:
                buffer[get_key(record)].append(record)
            for group_key, group in buffer.items():
                if len(group) > 1:
                    buffer[group_key] = list(
                        map(make_record, combiner(group_key, iter(group)))
                    )
            if sum(map(len, buffer.values())) > buffer_rows:
                yield from (record for group in buffer.values() for record in group)
                buffer.clear()
        yield from (record for group in buffer.values() for record in group)

    return _map_partition_records(
        rows, combine_partition, rows.drop(COUNTER).schema.toNullable(), counting
    )


def combine_and_reduce(
    rows: DataFrame,
    key: Sequence[str],
    combiner: Reducer,
    reducer: Reducer,
    schema: StructType | str,
    *,
    counting: bool = False,
) -> DataFrame:
    """Run `combine_locally`, then `reduce_groups` on the partial results."""
    partials = combine_locally(rows, key, combiner, counting=counting)
    return reduce_groups(partials, key, reducer, schema)
