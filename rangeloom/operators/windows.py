"""Skew-tolerant row numbering and window aggregates.

A Spark window processes each group in a single task. This module does that only for non-skewed
groups. A hot group, or a whole table, is split into contiguous range partitions. Each partition is
processed independently and then adjusted by the aggregate carried over from the preceding
partitions, which requires one summary row per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from rangeloom.functions.columns import ColumnOrName, as_column
from rangeloom.operators.skew import HotKeys, LookupTable, join_group_summaries
from rangeloom.workspace import materialize

PARTITION_ID = "_piece"

# Splitting the address space every 2^20 addresses bounds both partition size and partition count.
_ADDRESS_PARTITION_BITS = 20


def sort_evenly(
    rows: DataFrame, order: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally into balanced range partitions.

    Unlike ``orderBy``, this can split rows with equal sort keys across partitions, so heavily
    duplicated rows do not skew one task. If ``num_partitions`` is omitted, adaptive query
    execution sizes the partitions.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    salted_df = rows.withColumn("_origin", spark_partition_id())
    salted_df = salted_df.repartitionByRange(*partition_args, *order, "_origin").drop(
        "_origin"
    )
    return salted_df.sortWithinPartitions(*order)


def sort_into_partitions(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort with `sort_evenly` and add each row's partition ID as the `PARTITION_ID` column."""
    return sort_evenly(rows, order).withColumn(PARTITION_ID, spark_partition_id())


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed per partition and then merged."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value over the given window."""
    summary: Callable[[Column], Column]
    """Aggregates one partition into a summary, given the sort key of its rows."""
    fold: Callable[[str], Column]
    """Merges the summaries of several partitions, in partition order."""
    correct: Callable[[Column, Column], Column]
    """Computes the final value from the partition-local value and the merged summaries."""
    sees_all_pieces: bool = False


def _frame_up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Build a cumulative sum that includes the current row. ``value`` must not be null."""
    return WindowAggregate(
        within=lambda window: F.sum(value).over(
            _frame_up_to(window, Window.currentRow)
        ),
        summary=lambda order: F.sum(value),
        fold=F.sum,
        correct=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Build a sum of ``value`` over the whole group."""
    return WindowAggregate(
        within=lambda window: F.sum(value).over(
            _frame_up_to(window, Window.unboundedFollowing)
        ),
        summary=lambda order: F.sum(value),
        fold=F.sum,
        correct=lambda local, total: total,
        sees_all_pieces=True,
    )


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Build an aggregate for the maximum value in the preceding rows, or null if there is none."""
    return WindowAggregate(
        within=lambda window: F.max(value).over(_frame_up_to(window, -1)),
        summary=lambda order: F.max(value),
        fold=F.max,
        correct=greatest,
    )


def previous_non_null(value: ColumnOrName) -> WindowAggregate:
    """Build an aggregate for the last preceding non-null value, or null if there is none."""
    return WindowAggregate(
        within=lambda window: last(value, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
        summary=lambda order: max_by(value, when(as_column(value).isNotNull(), order)),
        fold=lambda summary: last(summary, ignorenulls=True),
        correct=coalesce,
    )


def previous_row(*columns: str) -> WindowAggregate:
    """Build an aggregate for the previous row's ``columns`` as a struct.

    The value is null for the first row of a group.
    """
    return previous_non_null(struct(*columns))


def _compute_partition_carries(
    summary_df: DataFrame,
    group: Sequence[str],
    partition_cols: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Replace each partition's summaries with the merged summaries of the preceding partitions.

    Aggregates with ``sees_all_pieces`` merge all partitions of the group instead. The window has
    one row per partition of a hot group, so it scales with the task count, not the row count.
    """
    window = Window.partitionBy(*group).orderBy(*partition_cols)
    preceding = _frame_up_to(window, -1)
    unbounded = _frame_up_to(window, Window.unboundedFollowing)
    carry_cols = {
        name: agg.fold(name).over(unbounded if agg.sees_all_pieces else preceding)
        for name, agg in aggs.items()
    }
    return LookupTable(summary_df.withColumns(carry_cols)).hinted


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared for window aggregates, with only hot groups split across partitions.

    Rows are sorted ascending by the ``order`` columns. The order of ties is undefined.
    """

    _group: Sequence[str]
    _order: Sequence[str]
    _whole: DataFrame | None
    _pieces: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Build from any DataFrame. Without ``group`` columns, all rows form one hot group."""
        if not group:
            regular_df, hot_df = None, rows
        elif hot_keys := HotKeys.find([rows], group):
            regular_df, hot_df = hot_keys.split(rows)
        else:
            return cls(group, order, rows, None)
        # Range boundaries are sampled, so materialize to give both passes the same partitions.
        return cls(
            group,
            order,
            regular_df,
            materialize(sort_into_partitions(hot_df, [*group, *order])),
        )

    @classmethod
    def along_addresses(
        cls, rows: DataFrame, address_col: str = "address"
    ) -> "OrderedGroups":
        """Build a single group ordered by address. Requires at most one row per address."""
        partitioned_df = rows.withColumn(
            PARTITION_ID, shiftright(address_col, _ADDRESS_PARTITION_BITS)
        )
        return cls((), (address_col,), None, materialize(partitioned_df))

    def with_values(self, **aggs: WindowAggregate) -> "OrderedGroups":
        """Add one column per window aggregate. Later calls can reference these columns."""
        return replace(
            self,
            _whole=None if self._whole is None else self._over_whole_groups(aggs),
            _pieces=None if self._pieces is None else self._over_pieces(aggs),
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows without changing the partitioning."""
        return replace(
            self,
            _whole=None if self._whole is None else self._whole.where(condition),
            _pieces=None if self._pieces is None else self._pieces.where(condition),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the aggregate columns added so far."""
        if self._pieces is None:
            return self._whole
        hot_df = self._pieces.drop(PARTITION_ID)
        return hot_df if self._whole is None else self._whole.unionByName(hot_df)

    def _over_whole_groups(self, aggs: Mapping[str, WindowAggregate]) -> DataFrame:
        window = Window.partitionBy(*self._group).orderBy(*self._order)
        return self._whole.withColumns(
            {name: agg.within(window) for name, agg in aggs.items()}
        )

    def _over_pieces(self, aggs: Mapping[str, WindowAggregate]) -> DataFrame:
        keys = [*self._group, PARTITION_ID]
        carry_aggs = {f"_carried_{name}": agg for name, agg in aggs.items()}
        order = struct(*self._order)
        summary_df = self._pieces.groupBy(*keys).agg(
            *[agg.summary(order).alias(name) for name, agg in carry_aggs.items()]
        )
        window = Window.partitionBy(*keys).orderBy(*self._order)
        local_cols = {name: agg.within(window) for name, agg in aggs.items()}
        final_cols = {
            name: agg.correct(col(name), col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        carry_df = _compute_partition_carries(
            summary_df, self._group, [PARTITION_ID], carry_aggs
        )
        joined_df = join_group_summaries(
            self._pieces.withColumns(local_cols), carry_df, keys
        )
        return joined_df.withColumns(final_cols).drop(*carry_aggs)


def number_presorted_rows(
    rows: DataFrame,
    partition_cols: Sequence[str],
    group: Sequence[str] = (),
    *,
    position: str = "pos",
    size: str | None = None,
    row_index: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group of presorted rows, without sorting again.

    ``partition_cols`` must increase within a group and identify contiguous rows in a single Spark
    partition, such as the partitions of a sort or the splits of a file scan. The input is read
    twice, so it is materialized first unless a stored ``row_index`` column already numbers each
    partition's rows consecutively.
    """
    keys = [*group, *partition_cols]
    if row_index is None:
        indexed_df = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    else:
        indexed_df = rows.withColumn("_row", col(row_index))
    row_count = count("*")
    summary_df = indexed_df.groupBy(*keys).agg(
        F.min("_row").alias("_first_row"),
        row_count.alias("_earlier"),
        row_count.alias("_size"),
    )
    one = lit(1)
    carry_df = _compute_partition_carries(
        summary_df,
        group,
        partition_cols,
        {"_earlier": running_sum(one), "_size": group_sum(one)},
    )
    row_number = coalesce("_earlier", lit(0)) + col("_row") - col("_first_row") + 1
    size_cols = [col("_size").alias(size)] if size else []
    return join_group_summaries(indexed_df, carry_df, keys).select(
        *rows.columns, row_number.alias(position), *size_cols
    )


def number_large_groups(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    group: Sequence[str] = (),
    *,
    position: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Number rows like `number_rows`, for a few groups of any size.

    The result is sorted by group and position.
    """
    sorted_df = sort_into_partitions(rows, [*group, *order])
    return number_presorted_rows(
        sorted_df, [PARTITION_ID], group, position=position, size=size
    ).drop(PARTITION_ID)


def number_small_groups(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    group: Sequence[str],
    *,
    position: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Number rows like `number_rows`, for any number of groups that each fit in one task."""
    window = Window.partitionBy(*group).orderBy(*map(as_column, order))
    columns = {position: F.row_number().over(window).cast("long")}
    if size:
        columns[size] = count("*").over(_frame_up_to(window, Window.unboundedFollowing))
    return rows.withColumns(columns)


def number_rows(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    group: Sequence[str] = (),
    *,
    position: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and optionally the group's ``size``.

    Without ``group`` columns, rows are numbered globally.
    """
    output_names = {"position": position, "size": size}
    if not group:
        return number_large_groups(rows, order, **output_names)
    hot_keys = HotKeys.find([rows], group)
    if not hot_keys:
        return number_small_groups(rows, order, group, **output_names)
    regular_df, hot_df = hot_keys.split(rows)
    return number_small_groups(regular_df, order, group, **output_names).unionByName(
        number_large_groups(hot_df, order, group, **output_names)
    )


def label_interval_islands(
    intervals: OrderedGroups, begin_col: str, end_col: str, gap: int
) -> DataFrame:
    """Add ``stretch_begin``, the start of the island containing each interval (gaps and islands).

    The intervals must be ordered by ``begin_col``. An interval continues the current island if it
    begins at most ``gap`` after the maximum end of the preceding intervals.
    """
    continues_island = coalesce(col(begin_col) <= col("_reach") + gap, lit(False))
    new_island_begin = when(~continues_island, col(begin_col))
    with_max_end = intervals.with_values(_reach=max_before(end_col))
    prev_begin_df = with_max_end.with_values(_opened=max_before(new_island_begin)).rows
    labelled_df = prev_begin_df.withColumn(
        "stretch_begin", greatest(new_island_begin, "_opened")
    )
    return labelled_df.drop("_reach", "_opened")
