"""Merge logical partitions, such as files, many of which are already sorted.

Sort order is never assumed: the key bounds and ordering of each partition (``piece``) are computed
where it is read. Partitions with overlapping key ranges form a merge group (``stretch``). A sorted
partition that is alone in its group is marked ``settled``, and only the others need sorting.
Adjacent partitions, where one's maximum key equals the next one's minimum, do not overlap.
"""

from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lag,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rangeloom.operators.counters import Batches
from rangeloom.operators.skew import LookupTable
from rangeloom.operators.windows import sort_evenly
from rangeloom.workspace import materialize


def compute_partition_bounds(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, the ``low`` and ``high`` keys and an ``in_order`` flag per ``piece``.

    The input needs a ``piece``, a non-null ``key``, and a ``place`` that increases in read order
    within each partition. Each batch is summarized locally, so input rows are not shuffled.
    """
    keys_df = df.select("piece", "place", "key")
    summary_schema = keys_df.selectExpr(
        "piece",
        "place",
        "1L as n_rows",
        "key as low",
        "key as high",
        "true as in_order",
    ).schema
    arrow_schema = to_arrow_schema(summary_schema)

    def summarize(batches: Batches) -> Batches:
        for batch in batches:
            summaries = []
            run_ends = pc.run_end_encode(batch["piece"]).run_ends.to_pylist()
            for start, end in pairwise([0, *run_ends]):
                partition_ids, positions, keys = batch[start:end].columns
                is_sorted = pc.all(pc.less_equal(keys[:-1], keys[1:]), min_count=0)
                summaries.append(
                    (
                        partition_ids[0],
                        positions[0],
                        len(keys),
                        pc.min(keys),
                        pc.max(keys),
                        is_sorted,
                    )
                )
            yield pa.record_batch(list(zip(*summaries)), schema=arrow_schema)

    previous_high = lag("high").over(Window.partitionBy("piece").orderBy("place"))
    preserves_order = col("in_order") & (col("low") >= coalesce(previous_high, "low"))
    return (
        keys_df.mapInArrow(summarize, summary_schema)
        .withColumn("in_order", preserves_order)
        .groupBy("piece")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            every("in_order").alias("in_order"),
        )
    )


def with_merge_groups(bounds: DataFrame) -> DataFrame:
    """Add a merge group ID (``stretch``) and ``settled`` to `compute_partition_bounds` output.

    Groups are numbered from 0 in key order. The windows hold one row per partition, so their size
    scales with the number of read tasks.
    """
    by_bounds = Window.orderBy("low", "high", "piece")
    preceding_max = F.max("high").over(
        by_bounds.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bounds.withColumn("_opens", col("low") >= preceding_max)
    numbered = flagged.withColumn("stretch", count_if("_opens").over(by_bounds)).drop(
        "_opens"
    )
    is_singleton_group = count("*").over(Window.partitionBy("stretch")) == 1
    return numbered.withColumn("settled", col("in_order") & is_singleton_group)


def merge_sorted_partitions(df: DataFrame) -> DataFrame:
    """Sort rows by ``key``, reusing any existing sort order within each ``origin``.

    The result replaces ``origin`` with the merge group ID ``stretch``. IDs follow key order, and
    each group's rows are sorted within and across partitions. Rows in ``settled`` partitions are
    neither shuffled nor sorted, unless the partition metadata is too large to broadcast.
    """
    columns = [name for name in df.columns if name != "origin"]
    partition_id = shiftleft(spark_partition_id().cast("long"), 32) + F.hash("origin")
    position = monotonically_increasing_id()
    materialized_df = materialize(
        df.select(*columns, partition_id.alias("piece"), position.alias("place"))
    )
    partitions = LookupTable(
        with_merge_groups(compute_partition_bounds(materialized_df)).select(
            "piece", "stretch", "settled"
        )
    )
    labelled_df = partitions.join(materialized_df, ["piece"])
    skip_sort = col("settled") & lit(partitions.fits_broadcast)
    if partitions.rows.where(~skip_sort).isEmpty():
        return labelled_df.select("stretch", *columns)
    merged_df = sort_evenly(
        labelled_df.where(~skip_sort).select("stretch", *columns), ["stretch", "key"]
    )
    return labelled_df.where(skip_sort).select("stretch", *columns).union(merged_df)
