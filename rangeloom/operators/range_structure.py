"""Overlap, nesting and coverage analysis for the ranges in a list.

These operators only enumerate pairs of overlapping ranges when the pairs are the output, so deeply
nested and heavily duplicated ranges cost no more than any other rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from rangeloom.functions.addresses import ADDRESS_COUNT, MAX_ADDRESS
from rangeloom.operators.generate import expand_spans
from rangeloom.operators.graphs import connected_components, with_roots
from rangeloom.operators.range_join import (
    BLOCK,
    BOUNDS,
    enclosing_blocks,
    narrowest_ranges,
    tiling_blocks,
)
from rangeloom.operators.skew import lookup_join, salted_join
from rangeloom.operators.windows import (
    OrderedGroups,
    label_interval_islands,
    max_before,
    previous_row,
    running_sum,
)
from rangeloom.workspace import materialize


def overlap_depths(ranges: DataFrame) -> DataFrame:
    """Return a histogram (``depth``, ``n_ranges``) of the overlap depth at each range's start.

    The depth includes the range itself. Ranges with the same start get consecutive depths.
    """
    events = ranges.selectExpr(
        "inline(array((range_begin as address, 1 as change), "
        "(range_end + 1 as address, -1 as change)))"
    )
    deltas = events.groupBy("address").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("opening")
    )
    open_counts = (
        OrderedGroups.along_addresses(deltas)
        .with_values(open=running_sum("change"))
        .rows
    )
    depth_spans = (
        open_counts.where("opening > 0")
        .groupBy(expr("open - opening + 1").alias("first_depth"), "opening")
        .count()
    )
    depths = expand_spans(depth_spans, "first_depth", "opening", "depth")
    return depths.groupBy("depth").agg(F.sum("count").alias("n_ranges"))


def coalesce_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each network's overlapping and adjacent ranges, counting them in ``n_ranges``."""
    ordered = OrderedGroups.of(ranges.select("network", *BOUNDS), ["network"], BOUNDS)
    return (
        label_interval_islands(ordered, *BOUNDS, gap=1)
        .groupBy("network", col("stretch_begin").alias("range_begin"))
        .agg(F.max("range_end").alias("range_end"), count("*").alias("n_ranges"))
    )


def build_disjoint_segments(ranges: DataFrame) -> DataFrame:
    """Split the whole address space into segments with the same narrowest range, or with none.

    Returns ``segment_begin``, ``segment_end``, ``range_id`` and ``network``. The narrowest range
    can only change at ``range_begin`` or ``range_end + 1``, so only those addresses are looked up.
    """
    endpoints = ranges.sparkSession.range(0, ADDRESS_COUNT + 1, ADDRESS_COUNT, 1).toDF(
        "address"
    )
    splits = ranges.selectExpr("explode(array(range_begin, range_end + 1)) as address")
    splits = materialize(splits.union(endpoints).distinct())
    matches = narrowest_ranges(
        splits, ranges.select("range_id", *BOUNDS, "network")
    ).drop(*BOUNDS)
    transitions = (
        OrderedGroups.along_addresses(
            splits.join(matches.hint("merge"), "address", "left")
        )
        .with_values(last=previous_row("range_id"))
        .where(
            expr(
                f"address in (0, {ADDRESS_COUNT}) or range_id is distinct from last.range_id"
            )
        )
    )
    segments = transitions.with_values(
        ended=previous_row("address", "range_id", "network")
    ).rows
    return segments.where("ended is not null").selectExpr(
        "ended.address as segment_begin",
        "address - 1 as segment_end",
        "ended.range_id as range_id",
        "ended.network as network",
    )


def find_conflicts(ranges: DataFrame) -> DataFrame:
    """Return one row per pair of overlapping ranges that belong to different networks.

    When two ranges overlap, one starts inside the other. Each range is first joined to the *other
    networks* that contain its start, and only then to their ranges. This avoids enumerating
    overlaps within a network, which produce no output.
    """
    ranges = materialize(ranges.select("range_id", *BOUNDS, "network"))
    tiles = tiling_blocks(ranges).toDF(
        "other_id", "other_begin", "other_end", "other", BLOCK
    )
    block_networks = tiles.select(BLOCK, "other").distinct()
    candidates = lookup_join(
        enclosing_blocks(ranges, "range_begin"), block_networks, [BLOCK]
    )
    candidates = materialize(candidates.where("network != other"))
    pairs = salted_join(candidates, tiles, [BLOCK, "other"], many_to_many=True)
    relation = (
        when(expr("range_begin = other_begin and range_end = other_end"), "equal")
        .when(expr("range_begin = other_begin or range_end <= other_end"), "nested")
        .otherwise("crossing")
    )
    # Ranges with the same start match in both directions, so keep only one row per pair.
    return pairs.where("other_begin < range_begin or other_id < range_id").select(
        least("range_id", "other_id").alias("left_id"),
        greatest("range_id", "other_id").alias("right_id"),
        col("range_begin").alias("overlap_begin"),
        least("range_end", "other_end").alias("overlap_end"),
        relation.alias("relation"),
    )


def _narrowness_key() -> Column:
    """Pack the bounds into one number that is larger for narrower, then earlier, ranges."""
    return expr(f"~(shiftleft(range_end - range_begin - {1 << 31}, 32) + range_begin)")


def _decode_bounds(key_col: str, prefix: str) -> list[Column]:
    """Decode a `_narrowness_key` into the columns ``<prefix>_begin`` and ``<prefix>_end``."""
    packed = bitwise_not(key_col)
    begin = packed.bitwiseAND(MAX_ADDRESS)
    end = begin + shiftright(packed, 32) + (1 << 31)
    return [begin.alias(f"{prefix}_begin"), end.alias(f"{prefix}_end")]


def build_hierarchy(ranges: DataFrame) -> DataFrame:
    """Build the allocation tree over distinct bounds, with each range's parent, depth and root.

    The parent is the narrowest other range that contains it, with ties broken by earliest start.
    An enclosing range contains the child's end and sorts before it by begin ascending, end
    descending. Within each block, a running maximum over the ranges that fully cover the block
    therefore finds the best parent candidate for every range that ends in it.
    """
    bounds = materialize(ranges.select(*BOUNDS).distinct())
    probes = enclosing_blocks(bounds, "range_end").withColumn("fills", lit(False))
    tiles = tiling_blocks(bounds).withColumn("fills", lit(True))
    entries = probes.unionByName(tiles).select(
        BLOCK, "range_begin", _narrowness_key().alias("node"), "fills"
    )
    candidates = OrderedGroups.of(
        entries, [BLOCK], ["range_begin", "node", "fills"]
    ).with_values(parent=max_before(when(col("fills"), col("node"))))
    tree = (
        candidates.rows.where("not fills")
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    return with_roots(tree).select(
        *_decode_bounds("node", "range"),
        *_decode_bounds("parent", "parent"),
        "depth",
        *_decode_bounds("root", "root"),
    )


def group_connected_networks(ranges: DataFrame) -> DataFrame:
    """Group the networks that share addresses, directly or transitively.

    Returns each ``network`` with its ``group_name`` (the group's smallest name) and ``group_size``.
    All ranges in an island of overlapping intervals are connected, so linking each network to one
    hub network per island is enough.
    """
    ranges = materialize(ranges.select("network", *BOUNDS).distinct())
    islands = label_interval_islands(
        OrderedGroups.of(ranges, [], BOUNDS), *BOUNDS, gap=0
    )
    islands = materialize(islands.select("stretch_begin", col("network").alias("left")))
    hubs = islands.groupBy("stretch_begin").agg(F.min("left").alias("right"))
    edges = lookup_join(islands, hubs, ["stretch_begin"]).select("left", "right")
    nodes = ranges.select(col("network").alias("node")).distinct()
    components = materialize(connected_components(nodes, edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(components, groups, ["component"]).select(
        col("node").alias("network"), "group_name", "group_size"
    )
