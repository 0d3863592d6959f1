"""Aggregate records by key or by groups of adjacent keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    replace,
    split,
    trim,
    when,
)

from rangeloom.functions.columns import integer_divide, total
from rangeloom.functions.text import (
    extract_item_number_text,
    pad_left,
    extract_trailing_number,
    append_position_label,
)
from rangeloom.operators.records import RECORD, group_field
from rangeloom.operators.skew import HotKeys
from rangeloom.operators.windows import (
    PARTITION_ID,
    OrderedGroups,
    number_rows,
    previous_row,
    running_sum,
    sort_into_partitions,
)

# Column widths of the bucket report: the key, then the value's fields in order.
REPORT_KEY_WIDTH = 4
REPORT_FIELD_WIDTHS = {
    "mean_value": 12,
    "n": 3,
    "min_value": 12,
    "max_value": 12,
    "spread": 12,
}


def concat_ordered_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    separator: str,
) -> DataFrame:
    """Concatenate the non-null values of each value column per group, sorted by ``order_cols``.

    Also returns ``n_rows`` and ``first``, the minimum of the leading order column. A hot group is
    sorted and concatenated across many tasks; only the partial results are merged into its single
    output row.
    """

    def concat_groups(
        input_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        delimiter = f"string(x'{separator.encode().hex()}')"
        listagg_exprs = [
            expr(
                f"listagg({name}, {delimiter}) within group (order by {', '.join(order_by)}) {name}"
            )
            for name in value_cols
        ]
        return input_df.groupBy(*keys).agg(
            *listagg_exprs,
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first"),
        )

    df = df.withColumns({"n_rows": lit(1), "first": col(order_cols[0])})
    hot_keys = HotKeys.find([df], group_cols)
    if not hot_keys:
        return concat_groups(df, group_cols, order_cols)
    regular_df, hot_df = hot_keys.split(df)
    partials_df = concat_groups(
        sort_into_partitions(hot_df, [*group_cols, *order_cols]),
        [*group_cols, PARTITION_ID],
        order_cols,
    )
    return concat_groups(regular_df, group_cols, order_cols).union(
        concat_groups(partials_df, group_cols, [PARTITION_ID])
    )


def merge_values(records: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """Merge each key's values in byte order into one ``csv`` record, counted in ``n_values``.

    Spark limits a row to 2 GB. For larger keys, set ``values_per_row`` to split the values across
    multiple rows; ``row_no`` numbers each key's rows from 0.
    """
    records = records.select(*RECORD)
    row_no = lit(0)
    if values_per_row is not None:
        if values_per_row < 1:
            raise ValueError("a row must hold at least one value")
        records = number_rows(records, ["rec_value"], ["rec_key"])
        row_no = integer_divide(col("pos") - 1, values_per_row)
    quote = lit('"')
    quoted = concat(quote, replace("rec_value", quote, lit('""')), quote)
    fields_df = records.withColumns({"row_no": row_no, "csv": quoted})
    merged_df = concat_ordered_values(
        fields_df, ["rec_key", "row_no"], ["rec_value"], ["csv"], ","
    )
    return merged_df.selectExpr("rec_key", "row_no", "csv", "n_rows as n_values")


def profile_group_sizes(records: DataFrame) -> DataFrame:
    """Return one row with ``total_keys``, ``total_values`` and the ``max_values`` of any key."""
    return (
        records.groupBy("rec_key")
        .count()
        .agg(
            count("*").alias("total_keys"),
            total("count").alias("total_values"),
            coalesce(F.max("count"), lit(0)).alias("max_values"),
        )
    )


def label_duplicates(records: DataFrame) -> DataFrame:
    """Add a per-key row number ``i`` (ordered by value), row count ``n`` and labelled value.

    ``out_value`` ends in ``[i of n]`` unless the record is the only one with its key.
    """
    numbered_df = number_rows(
        records, ["rec_value"], ["rec_key"], position="i", size="n"
    )
    return numbered_df.withColumn(
        "out_value", append_position_label("rec_value", "i", "n")
    )


def merge_bucket_totals(totals: DataFrame) -> DataFrame:
    """Combine partial `bucket_totals` into one row per bucket."""
    return totals.groupBy("bucket_no").agg(
        F.min("first_key").alias("first_key"),
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("value_sum").alias("value_sum"),
    )


def bucket_totals(pairs: DataFrame, width: int = 10) -> DataFrame:
    """Compute the count, min, max and exact sum of values per bucket of ``width`` integer keys.

    ``bucket_no`` is truncated toward zero, so the keys on both sides of 0 share a bucket.
    """
    if width < 1:
        raise ValueError("a bucket must be at least one key wide")
    return merge_bucket_totals(
        pairs.selectExpr(
            f"rec_key div {width} as bucket_no",
            "rec_key as first_key",
            "1 as n",
            "rec_value as min_value",
            "rec_value as max_value",
            "cast(rec_value as decimal(38, 0)) as value_sum",
        )
    )


def with_mean_and_spread(totals: DataFrame) -> DataFrame:
    """Add the truncated ``mean_value`` and the ``spread`` to `bucket_totals` without overflow."""
    spread = col("max_value").cast("decimal(20, 0)") - col("min_value")
    return totals.withColumns(
        {
            "mean_value": integer_divide("value_sum", col("n")),
            "spread": spread.cast("decimal(20, 0)"),
        }
    )


def with_report_text(stats: DataFrame) -> DataFrame:
    """Add the fixed-width ``report_key`` and ``report_value`` to bucket statistics."""
    fields = [pad_left(name, width) for name, width in REPORT_FIELD_WIDTHS.items()]
    return stats.withColumns(
        {
            "report_key": pad_left("first_key", REPORT_KEY_WIDTH),
            "report_value": concat_ws(" ", *fields),
        }
    )


def parse_report(report: DataFrame) -> DataFrame:
    """Parse bucket report records, adding ``first_key`` and the statistics as numeric columns."""
    fields = split(trim("rec_value"), " +")
    stat_cols = {
        name: fields[index].cast("decimal(20, 0)" if name == "spread" else "long")
        for index, name in enumerate(REPORT_FIELD_WIDTHS)
    }
    return report.withColumns({"first_key": trim("rec_key").cast("long"), **stat_cols})


def _number_bucket(width: int) -> Column:
    if width < 1:
        raise ValueError("a group must be at least one number wide")
    return integer_divide(extract_trailing_number("rec_key"), width)


def summarize_item_groups(records: DataFrame, width: int = 5) -> DataFrame:
    """Build one ``summary`` per ``group_field`` and bucket of ``width`` consecutive key numbers.

    The format is ``n1, n2: v1, v2``: the item numbers of the values that have one, then all values,
    in key order. A key without a number forms its own group. ``first_key`` identifies each group.
    """
    items_df = records.select(
        *RECORD,
        group_field().alias("group_field"),
        _number_bucket(width).alias("bucket"),
        extract_item_number_text("rec_value").alias("numbers"),
    ).withColumn("lone_key", when(col("bucket").isNull(), col("rec_key")))
    groups_df = concat_ordered_values(
        items_df,
        ["group_field", "bucket", "lone_key"],
        RECORD,
        ["numbers", "rec_value"],
        ", ",
    )
    return groups_df.select(
        "group_field",
        col("first").alias("first_key"),
        concat_ws(": ", "numbers", "rec_value").alias("summary"),
    )


def adjacent_runs(
    records: DataFrame, partition_by: Column, likeness: Column
) -> DataFrame:
    """Group adjacent keys with the same ``likeness`` into numbered runs (gaps and islands).

    ``partition_by`` and ``likeness`` are expressions over ``rec_key``. Keys are sorted within each
    ``partition_by`` value, which is returned as ``group_field``. Records with a null ``likeness``
    share a run only if their keys are equal.
    """
    keys_df = records.groupBy("rec_key").count()
    keys_df = keys_df.withColumns({"group_field": partition_by, "likeness": likeness})
    run_start_flag = when(col("likeness") == col("last.likeness"), 0).otherwise(1)
    numbered = (
        OrderedGroups.of(keys_df, ["group_field"], ["rec_key"])
        .with_values(last=previous_row("likeness"))
        .with_values(run_no=running_sum(run_start_flag))
    )
    return numbered.rows.groupBy("group_field", "run_no").agg(
        F.min("rec_key").alias("first_key"),
        F.max("rec_key").alias("last_key"),
        F.sum("count").alias("n_records"),
    )


def item_runs(records: DataFrame, width: int = 5) -> DataFrame:
    """Find the `adjacent_runs` per group field whose key numbers share a bucket of ``width``.

    Keys sort lexicographically, so keys that end in 0 to 12 form the runs 0-1, 10-12, 2-4 and 5-9.
    """
    return adjacent_runs(records, group_field(), _number_bucket(width))
