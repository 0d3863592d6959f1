"""Apply user-defined Python functions to Arrow batches.

A function receives an Arrow table and returns any number of rows: a table or record batch, an
iterable of those, or ``None``. Values are never converted to Python objects, so this API suits
code that Arrow or numpy can vectorise, and nullable 64-bit integers keep their precision.

The job fails if the function raises, or if a batch's column names or types differ from the schema.
With ``counting``, the function may increment counters; see `rangeloom.operators.counters`.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rangeloom.operators.counters import (
    COUNTER,
    Batches,
    counter_column,
    map_partitions,
)
from rangeloom.operators.user_code import as_struct

Output = pa.Table | pa.RecordBatch | Iterable[pa.Table | pa.RecordBatch] | None

_Call = Callable[[pa.Table], Batches]

_KEY_HASH = "_key_hash"
_COMBINE_BUFFER_BYTES = 32 << 20
# The large Arrow types hold the same values and differ only in offset width.
_NARROWER = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}


def _signature(schema: pa.Schema) -> list[tuple[str, pa.DataType]]:
    return [(column.name, _NARROWER.get(column.type, column.type)) for column in schema]


def _validate_output(output: Output, schema: pa.Schema) -> Batches:
    """Validate one call's output against ``schema`` and yield its non-empty batches.

    Mismatched types are rejected rather than coerced, because a cast could round or parse values.
    """
    for part in (
        [output] if isinstance(output, pa.Table | pa.RecordBatch) else output or ()
    ):
        if not isinstance(part, pa.Table | pa.RecordBatch):
            raise TypeError(
                f"a {type(part).__name__} does not fit where a batch is expected"
            )
        if (actual := _signature(part.schema)) != _signature(schema):
            raise TypeError(
                f"a batch of {actual} does not fit the declared {_signature(schema)}"
            )
        yield from filter(len, pa.table(part).cast(schema).to_batches())


@dataclass(frozen=True)
class BatchFunction:
    """A user-defined ``function(batch, **params)`` with optional per-task lifecycle hooks.

    ``setup(**params)`` runs once before a task's first batch, and its result replaces ``params``
    for ``function`` and ``close``. ``close(**params)`` runs once after the last batch, or after an
    error, and may return additional rows.
    """

    function: Callable[..., Output]
    params: Mapping[str, Any] = field(default_factory=dict)
    setup: Callable[..., Mapping[str, Any]] | None = None
    close: Callable[..., Output] | None = None

    def run(
        self,
        strategy: Callable[[_Call, Batches], Batches],
        schema: pa.Schema,
        batches: Batches,
    ) -> Batches:
        """Yield one task's output; ``strategy`` decides which rows are passed to each call."""
        arguments = self.setup(**self.params) if self.setup else self.params

        def call(rows: pa.Table) -> Batches:
            return _validate_output(self.function(rows, **arguments), schema)

        try:
            yield from strategy(call, batches)
        finally:
            close_batches = (
                list(_validate_output(self.close(**arguments), schema))
                if self.close
                else []
            )
        yield from close_batches


def _apply_per_batch(call: _Call, batches: Batches) -> Batches:
    for batch in batches:
        yield from call(pa.table(batch))


def _combine_buffered(call: _Call, batches: Batches, buffer_bytes: int) -> Batches:
    """Combine whenever the buffer fills up, and flush it if it is still more than half full."""
    buffer, size, is_combined = [], 0, True
    for batch in batches:
        buffer.append(batch)
        size, is_combined = size + batch.nbytes, False
        if size > buffer_bytes:
            buffer, is_combined = list(call(pa.Table.from_batches(buffer))), True
            if (size := sum(part.nbytes for part in buffer)) > buffer_bytes // 2:
                yield from buffer
                buffer, size = [], 0
    yield from buffer if is_combined else call(pa.Table.from_batches(buffer))


def _combine_sorted_groups(call: _Call, batches: Batches) -> Batches:
    """Combine rows that are sorted by `_KEY_HASH`, many keys at a time.

    The last key of a batch may continue in the next batch, so its rows are combined and buffered.
    """
    pending: list[pa.RecordBatch] = []
    pending_hash = None
    for batch in batches:
        last_hash = batch[_KEY_HASH][-1]
        rows = batch.drop_columns(_KEY_HASH)
        last_key_start = pc.index(batch[_KEY_HASH], last_hash).as_py()
        if last_key_start or (pending and last_hash != pending_hash):
            yield from call(pa.Table.from_batches([*pending, rows[:last_key_start]]))
            pending = []
        pending = list(call(pa.Table.from_batches([*pending, rows[last_key_start:]])))
        pending_hash = last_hash
    yield from pending


def map_batches(
    rows: DataFrame,
    mapper: BatchFunction,
    schema: StructType | str,
    *,
    counting: bool = False,
) -> DataFrame:
    """Apply ``mapper`` to every batch of rows. Its output must match ``schema``."""
    schema = as_struct(schema)
    map_partition = partial(mapper.run, _apply_per_batch, to_arrow_schema(schema))
    return map_partitions(rows, map_partition, schema, counting)


def combine_batches(
    rows: DataFrame,
    key: Sequence[str],
    combiner: BatchFunction,
    *,
    mapper: BatchFunction | None = None,
    schema: StructType | str | None = None,
    counting: bool = False,
) -> DataFrame:
    """Aggregate rows by ``key`` with a combiner that processes many keys per call.

    The ``combiner`` must group each batch by key itself and return aggregates in its input schema.
    It is applied to arbitrary subsets of the rows and to its own output: first map-side, so that
    each task reduces a hot key to one partial aggregate, then to all of a key's partial aggregates
    after the shuffle. Null keys are grouped like any other key. An optional ``mapper`` whose output
    matches ``schema`` runs before the combiner, in the same pass.
    """
    if not key or (mapper is None) != (schema is None):
        raise ValueError(
            "combining needs a key, and a schema exactly if there is a mapper"
        )
    schema = as_struct(schema or rows.drop(COUNTER).schema).toNullable()
    arrow_schema = to_arrow_schema(schema)
    strategy = partial(_combine_buffered, buffer_bytes=_COMBINE_BUFFER_BYTES)

    def combine_map_side(batches: Batches) -> Batches:
        mapped = (
            mapper.run(_apply_per_batch, arrow_schema, batches) if mapper else batches
        )
        return combiner.run(
            strategy, arrow_schema, (batch.cast(arrow_schema) for batch in mapped)
        )

    partials_df = map_partitions(rows, combine_map_side, schema, counting)
    hashed_df = partials_df.withColumn(
        _KEY_HASH, xxhash64(*key, *counter_column(partials_df))
    )
    hashed_schema = arrow_schema.append(pa.field(_KEY_HASH, pa.int64()))

    def combine_reduce_side(batches: Batches) -> Batches:
        cast_batches = (batch.cast(hashed_schema) for batch in batches)
        return combiner.run(_combine_sorted_groups, arrow_schema, cast_batches)

    sorted_df = hashed_df.repartition(_KEY_HASH).sortWithinPartitions(_KEY_HASH)
    return map_partitions(sorted_df, combine_reduce_side, schema, counting)
