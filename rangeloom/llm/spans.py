"""Column expressions for merging spans and removing them from a document."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    collect_list,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from rangeloom.functions.columns import ColumnOrName, as_column, bind_once


def merge_spans(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Aggregate a document's spans into a sorted array of merged ``(start, end)`` intervals.

    Starts and ends are sorted independently. A gap occurs wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda low, high: struct(low.alias("start"), high.alias("end")),
        )

    starts, ends = (sort_array(collect_list(bound)) for bound in (start, end))
    return bind_once(struct(starts.alias("starts"), ends.alias("ends")), merge)


def total_span_length(spans: ColumnOrName) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_byte_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return a text's UTF-8 bytes with the sorted, non-overlapping byte ``spans`` removed."""
    spans = as_column(spans)

    def extract_gaps(text_bytes: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], length(text_bytes))
            return substring(text_bytes, start + 1, end - start).cast("string")

        return transform(sequence(lit(0), size(spans)), extract_gap)

    return array_join(bind_once(as_column(text).cast("binary"), extract_gaps), "").cast(
        "binary"
    )
