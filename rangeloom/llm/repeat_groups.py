"""Find all maximal repeats in a corpus and their occurrences, with no upper limit on length.

The interval trees in `rangeloom.llm.repeats` resolve repeats that end within a segment. When an
interval reaches the end of a segment, its subtree is built iteratively from the full texts:

1. Each open set of suffixes picks a pivot and compares every member with it. This yields all
   intervals on the path to the pivot at once: a *chain* of groups, each nested in the previous one.
2. Members that diverge from that path at the same length and byte form a set for the next round.
   Sets whose members are all preceded by the same byte contain no maximal repeat and are pruned.

As in quicksort, random pivots make the number of rounds logarithmic. No set is collected into one
task, and only excerpts proportional to the repeat length are compared, regardless of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    count,
    desc,
    expr,
    inline,
    md5,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from rangeloom.llm.corpus import KEY, KEY_SCHEMA, rank_to_doc_id, select_keyed_texts
from rangeloom.llm.repeats import (
    FIRST_OCCURRENCE_COLUMNS,
    MIN_LENGTH,
    find_repeats_in_segments,
)
from rangeloom.operators.skew import LookupTable, lookup_join, salted_join
from rangeloom.workspace import Save, save_table, scratch_tables

_POSITION_COLUMNS = [*KEY, "start"]
_PIVOT_KEY = ["pivot_rank", "pivot_hash"]
# A member matches its chain for ``reach`` bytes; ``before`` and ``after`` are the adjacent bytes.
_MEMBER_COLUMNS = ["chain", *_POSITION_COLUMNS, "before", "reach", "after"]
_MEMBER_SCHEMA = (
    f"chain binary, {KEY_SCHEMA}, start long, before long, reach long, after long"
)
# Sentinel that never matches another byte, e.g. for positions outside the text.
_TEXT_BOUNDARY = -1
# Each round compares up to this multiple of a set's known common prefix length.
_LOOKAHEAD = 32


def _name(*parts: Column | str) -> Column:
    return unhex(md5(concat_ws(" ", *parts))).alias("chain")


def _min_max_aggregates(side: str) -> list[Column]:
    return [F.min(side).alias(f"min_{side}"), F.max(side).alias(f"max_{side}")]


def _is_diverse(side: str) -> Column:
    """Check from `_min_max_aggregates` that no byte on ``side`` is shared by all members."""
    return expr(f"min_{side} != max_{side} or min_{side} = {_TEXT_BOUNDARY}")


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the longest common prefix length, in time proportional to that length."""
    limit, offset = min(len(left), len(right)), 0
    while offset < limit:
        end = min(4 * (offset + MIN_LENGTH), limit)
        if (mismatches := left[offset:end] != right[offset:end]).any():
            return offset + int(mismatches.argmax())
        offset = end
    return limit


def _compare_with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each member's match length with its pivot from excerpt pairs, up to ``horizon``."""
    for batch in batches:
        members = []
        for pair in batch.to_pylist():
            member_bytes, pivot_bytes = (
                np.frombuffer(pair[side], np.uint8) for side in ("own", "pivot")
            )
            for member in pair["places"]:
                suffix = member_bytes[member["start"] - pair["own_from"] :]
                pivot_suffix = pivot_bytes[member["pivot_start"] - pair["pivot_from"] :]
                match_length = _common_prefix_length(
                    suffix[: member["horizon"]], pivot_suffix
                )
                next_byte = (
                    int(suffix[match_length])
                    if match_length < len(suffix)
                    else _TEXT_BOUNDARY
                )
                position = (pair["doc_rank"], pair["doc_hash"], member["start"])
                members.append(
                    (
                        member["chain"],
                        *position,
                        member["before"],
                        match_length,
                        next_byte,
                    )
                )
        yield pa.record_batch(
            [pa.array(column) for column in zip(*members)], _MEMBER_COLUMNS
        )


def _interval_members(occurrences: DataFrame, binary_texts: DataFrame) -> DataFrame:
    """Chain intervals that share a first occurrence and look up each member's preceding byte.

    An open interval ends its chain and is not known to branch, so its members share one ``after``.
    """

    def with_preceding_byte(member: Column) -> Column:
        byte = conv(F.hex(substring("text", member["start"], 1)), 16, 10).cast("long")
        return member.withField(
            "before", when(member["start"] > 0, byte).otherwise(_TEXT_BOUNDARY)
        )

    member = struct(
        _name(*FIRST_OCCURRENCE_COLUMNS),
        "start",
        col("length").alias("reach"),
        "is_open",
    )
    members_by_doc = occurrences.groupBy(*KEY).agg(collect_set(member).alias("places"))
    joined = members_by_doc.join(binary_texts.hint("merge"), KEY)
    members = joined.select(*KEY, inline(transform("places", with_preceding_byte)))
    return members.withColumn(
        "after", when(col("is_open"), 0).otherwise(_TEXT_BOUNDARY)
    )


def _select_pivots(open_sets: DataFrame) -> LookupTable:
    """Select a pivot by minimum hash from each set that may still contain a maximal repeat."""
    pivot = F.min(
        struct(xxhash64("chain", *_POSITION_COLUMNS), *_POSITION_COLUMNS)
    ).alias("drawn")
    summary = open_sets.groupBy("chain").agg(
        pivot, count("*").alias("size"), *_min_max_aggregates("before")
    )
    candidates = summary.where((col("size") > 1) & _is_diverse("before"))
    pivots = candidates.select(
        "chain", *(f"drawn.{name}" for name in _POSITION_COLUMNS)
    )
    return LookupTable(pivots.toDF("chain", *_PIVOT_KEY, "pivot_start"))


def _run_pivot_round(
    open_sets: DataFrame, binary_texts: DataFrame, save: Save
) -> DataFrame:
    """Run one round of pivot comparisons, reusing one pair of excerpts per document pair."""

    def aggregate_bounds(side: str, start_col: str) -> list[Column]:
        end = col(start_col) + col("horizon") + 1
        return [F.min(start_col).alias(f"{side}_from"), F.max(end).alias(f"{side}_to")]

    def with_excerpt(pairs: DataFrame, side: str, join_keys: list[str]) -> DataFrame:
        excerpt = expr(f"substring({side}, {side}_from + 1, {side}_to - {side}_from)")
        joined = salted_join(
            save(pairs), binary_texts.toDF(*join_keys, side), join_keys, "left"
        )
        return joined.withColumn(side, excerpt)

    member = struct("chain", "start", "pivot_start", "before", "horizon")
    bounds = [
        *aggregate_bounds("own", "start"),
        *aggregate_bounds("pivot", "pivot_start"),
    ]
    pairs = (
        open_sets.withColumn("horizon", col("reach") * _LOOKAHEAD)
        .groupBy(*KEY, *_PIVOT_KEY)
        .agg(collect_list(member).alias("places"), *bounds)
    )
    excerpts = with_excerpt(with_excerpt(pairs, "own", KEY), "pivot", _PIVOT_KEY)
    return save(excerpts.mapInArrow(_compare_with_pivots, _MEMBER_SCHEMA))


def _lookup_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return lookup_join(texts, df.select(*KEY).distinct(), KEY, "left_semi")


def _find_chain_members(texts: DataFrame, min_length: int, save: Save) -> DataFrame:
    """Return the members of all chains, including chains with no maximal repeat."""
    occurrences = save(find_repeats_in_segments(texts, min_length, save))
    distinct_texts = _lookup_texts(occurrences, texts).dropDuplicates(KEY)
    binary_texts = save(distinct_texts.withColumn("text", col("text").cast("binary")))
    intervals = save(_interval_members(occurrences, binary_texts))
    members = intervals.select(*_MEMBER_COLUMNS)
    open_sets = intervals.where("is_open").withColumn("chain", _name(F.hex("chain")))
    while (pivots := _select_pivots(open_sets)).row_count:
        open_sets = pivots.join(open_sets, ["chain"])
        binary_texts = save(_lookup_texts(open_sets, binary_texts))
        new_members = _run_pivot_round(open_sets, binary_texts, save)
        members = members.union(new_members)
        branch_cols = {
            "chain": _name(F.hex("chain"), "reach", "after"),
            "reach": col("reach") + 1,
        }
        open_sets = new_members.where(col("after") != _TEXT_BOUNDARY).withColumns(
            branch_cols
        )
    return members


def _find_maximal_groups(members: DataFrame) -> DataFrame:
    """Find the lengths at which each chain is maximal: at most one per byte of its pivot's text."""
    length_stats = members.groupBy("chain", col("reach").alias("length")).agg(
        count("*").alias("leaving"),
        F.min(struct(*_POSITION_COLUMNS)).alias("first"),
        *_min_max_aggregates("before"),
        *_min_max_aggregates("after"),
    )
    cumulative_window = Window.partitionBy("chain").orderBy(desc("length"))
    intervals = length_stats.withColumns(
        {
            "n_occurrences": F.sum("leaving").over(cumulative_window),
            "first": F.min("first").over(cumulative_window),
            "min_before": F.min("min_before").over(cumulative_window),
            "max_before": F.max("max_before").over(cumulative_window),
        }
    )
    is_right_maximal = expr("n_occurrences > leaving") | _is_diverse("after")
    return intervals.where(
        expr("n_occurrences > 1") & is_right_maximal & _is_diverse("before")
    ).select(
        "chain",
        "length",
        "n_occurrences",
        rank_to_doc_id("first.doc_rank").alias("first_doc_id"),
        col("first.start").alias("first_start"),
    )


@dataclass(frozen=True)
class RepeatGroups:
    """Maximal repeats, stored so that nested groups share occurrence rows.

    ``groups`` has one row per repeat: ``chain``, ``length``, ``n_occurrences`` and the first
    occurrence (``first_doc_id``, ``first_start``). A repeat occurs at the ``doc_id`` and ``start``
    of each row in ``members`` with the same chain and ``reach >= length``.
    """

    groups: DataFrame
    members: DataFrame

    def occurrences(self, condition: Column | str = "true") -> DataFrame:
        """Return one row per occurrence of each group matching ``condition``, with its columns.

        Use a selective filter: a run of n identical bytes alone yields about n groups and
        n * n / 2 occurrences.
        """
        joined = salted_join(
            self.members, self.groups.where(condition), ["chain"], many_to_many=True
        )
        return joined.where("reach >= length").drop("chain", "reach")


def find_repeat_groups(docs: DataFrame, min_length: int = MIN_LENGTH) -> RepeatGroups:
    """Find maximal repeats of at least ``min_length`` bytes.

    A repeat is maximal if extending it in either direction loses an occurrence. Occurrences may
    overlap. Null, empty and short texts have none, and an empty table yields no groups. Duplicate
    rows count as one document rather than as repeats of each other, and null ids sort last.
    """
    with scratch_tables(docs.sparkSession) as save:
        members = _find_chain_members(select_keyed_texts(docs), min_length, save)
        groups = save_table(_find_maximal_groups(members))
        group_members = lookup_join(
            members, groups.select("chain").distinct(), ["chain"], "left_semi"
        )
        doc_id = rank_to_doc_id("doc_rank").alias("doc_id")
        return RepeatGroups(
            groups, save_table(group_members.select("chain", doc_id, "start", "reach"))
        )
