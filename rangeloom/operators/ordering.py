"""Sort orders for records and log lines, and partitioners that assign rows to output files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    concat,
    desc,
    lit,
    pmod,
    replace,
    when,
)

from rangeloom.functions.addresses import hex_digits, parse_dotted
from rangeloom.functions.columns import ColumnOrName, as_column, evaluate_once
from rangeloom.functions.key_fields import (
    KeySlice,
    decimal_sort_key,
    parse_leading_decimal,
)
from rangeloom.functions.text import TAB, null_to_empty
from rangeloom.operators.access_log import with_match_fields
from rangeloom.operators.records import RECORD
from rangeloom.operators.windows import number_rows, sort_evenly


@dataclass(frozen=True)
class SortPlan:
    """A DataFrame with its sort keys precomputed as columns.

    Spark re-evaluates a sort expression on every comparison, so parsed keys are stored first.
    """

    rows: DataFrame
    keys: Sequence[ColumnOrName]

    def sorted(self, num_files: int | None = None) -> DataFrame:
        """Sort the rows globally into partitions of similar size."""
        return sort_evenly(self.rows, self.keys, num_files)

    def numbered(self) -> DataFrame:
        """Add ``pos``, the 1-based row number in the global sort order."""
        return number_rows(self.rows, self.keys)


def by_key(records: DataFrame) -> SortPlan:
    """Order by key, then value. Strings sort in UTF-8 byte order and numbers sort numerically."""
    return SortPlan(records.select(*RECORD), RECORD)


def order_by_key_slices(
    records: DataFrame,
    slices: Sequence[KeySlice],
    separator: str = TAB,
    *,
    numeric: bool = False,
    reverse: bool = False,
) -> SortPlan:
    """Order by the key slices (or the whole key if none are given), then by key and value.

    ``numeric`` and ``reverse`` are defaults for slices that have no flags of their own.
    """
    specs = {
        f"_sort_key_{i}": spec.with_default_flags(numeric=numeric, reverse=reverse)
        for i, spec in enumerate(slices or [KeySlice(1)])
    }
    slice_cols = {name: spec.cut("rec_key", separator) for name, spec in specs.items()}
    df = records.withColumns(slice_cols)
    if numeric_cols := [name for name, spec in specs.items() if spec.numeric]:
        df = evaluate_once(
            df, **{name: parse_leading_decimal(name) for name in numeric_cols}
        )
        df = df.withColumns({name: decimal_sort_key(name) for name in numeric_cols})
    sort_keys = [
        desc(name) if spec.reverse else asc(name) for name, spec in specs.items()
    ]
    return SortPlan(df, [*sort_keys, *RECORD])


def order_by_address(
    df: DataFrame, column: str, tiebreakers: Sequence[ColumnOrName] = ()
) -> SortPlan:
    """Order dotted addresses numerically (9.0.0.1 before 10.0.0.1), with invalid ones first."""
    return SortPlan(
        df.withColumn("_address", parse_dotted(column)), ["_address", *tiebreakers]
    )


def order_by_match(lines: DataFrame) -> SortPlan:
    """Order attribution output lines by address, range begin, range end and network.

    An unparseable address sorts first. Any other field sorts last if it is unparseable or missing.
    """
    parsed = with_match_fields(lines.select(null_to_empty("line").alias("line")))
    secondary_keys = map(asc_nulls_last, ("range_begin", "range_end", "network"))
    return SortPlan(parsed, ["address", *secondary_keys, "line"])


def with_match_key(lines: DataFrame) -> DataFrame:
    """Add a string ``key`` whose byte order matches `order_by_match`. Null lines become empty."""
    parsed = with_match_fields(lines.withColumn("line", null_to_empty("line")))
    low_sentinel = lit("!")
    high_sentinel = lit("~")
    bounds = [
        coalesce(hex_digits(name), high_sentinel)
        for name in ("range_begin", "range_end")
    ]
    # Two NUL bytes terminate the network name, so it sorts before any longer name it prefixes.
    escaped = replace("network", lit("\0"), lit("\0\1"))
    network = coalesce(concat(low_sentinel, escaped, lit("\0\0")), high_sentinel)
    key = concat(
        coalesce(hex_digits("address"), low_sentinel), *bounds, network, "line"
    )
    return parsed.select(*lines.columns, key.alias("key"))


def partition_key_columns(slices: Sequence[KeySlice], separator: str) -> list[Column]:
    """Return the partition key columns: the key slices (empty if missing), or the whole key."""
    return [
        null_to_empty(spec.cut("rec_key", separator))
        for spec in slices or [KeySlice(1)]
    ]


def partition_id_by_key_slices(
    slices: Sequence[KeySlice], separator: str, num_files: int
) -> Column:
    """Return a deterministic partition ID by hashing the `partition_key_columns`."""
    return pmod(F.hash(*partition_key_columns(slices, separator)), lit(num_files))


def partition_id_by_boundaries(key: ColumnOrName, boundaries: Sequence[int]) -> Column:
    """Return the ID of the first partition with a boundary >= ``key``, or of the last partition."""
    key, boundaries = as_column(key), sorted(boundaries)

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        lower = binary_search(low, mid)
        upper = binary_search(mid + 1, high)
        return when(key <= boundaries[mid], lower).otherwise(upper)

    return binary_search(0, len(boundaries))
