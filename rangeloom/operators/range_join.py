"""Range joins between addresses and the ranges that contain them.

Spark would plan ``address BETWEEN range_begin AND range_end`` as a nested loop join. This module
uses an equi-join on *blocks* instead: aligned intervals of 1, 16, 256, ... 2^28 addresses. A range
of any width is indexed under a few blocks of about its own size, and an address probes the one
block of each size that contains it. It matches each range at most once, so no deduplication is
needed.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    struct,
    when,
)

from rangeloom import settings
from rangeloom.operators.coverage import CoverageBitmap
from rangeloom.operators.skew import (
    HotKeys,
    LookupTable,
    lookup_join,
    estimate_row_bytes,
    salted_join,
)
from rangeloom.workspace import materialize, materialize_with_metrics

BLOCK = "_block"
BOUNDS = ("range_begin", "range_end")

# A block spans 2^bits addresses. Its ID is (index among blocks of that size) * 32 + bits.
_BLOCK_BITS = (0, 4, 8, 12, 16, 20, 24, 28)
# Narrow ranges share blocks of this size, which saves three lookups per address.
_SMALLEST_COVERING_BITS = 12
# Above this many ranges per block, false positives could cost more than the actual matches.
_CROWDED = 128


def _block_id(number: str) -> Column:
    return expr(f"({number}) * 32 + _bits")


def _explode_block_sizes(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    sizes_sql = ", ".join(map(str, sizes))
    return rows.selectExpr(
        "*", f"explode(cast(array({sizes_sql}) as array<int>)) as _bits"
    )


def covering_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per overlapping `BLOCK` of about its own size.

    This rarely yields more than two rows per range. The outer blocks may extend beyond the range.
    """
    rounded_bits = "(length(bin(range_end - range_begin + 1)) + 1) & -4"
    bits = f"least(greatest({rounded_bits}, {_SMALLEST_COVERING_BITS}), {_BLOCK_BITS[-1]}) as _bits"
    block_numbers = (
        "sequence(shiftright(range_begin, _bits), shiftright(range_end, _bits))"
    )
    blocks = ranges.selectExpr("*", bits).selectExpr(
        "*", f"explode({block_numbers}) as _no"
    )
    return blocks.select(*ranges.columns, _block_id("_no").alias(BLOCK))


def tiling_blocks(ranges: DataFrame, bounds: Sequence[str] = BOUNDS) -> DataFrame:
    """Explode each range into the fewest blocks that tile it exactly, one row per `BLOCK`.

    This yields about ten rows per range and at most 224. A range contains an address if and
    only if they share a block, so ranges can be aggregated per block before any join.
    """
    # Blocks _first to _stop - 1 lie inside the range, and larger ones cover _from to _until - 1.
    first = f"shiftright({bounds[0]} - 1, _bits) + 1"
    stop = f"shiftright({bounds[1]} + 1, _bits)"
    block_bounds = _explode_block_sizes(ranges, _BLOCK_BITS).selectExpr(
        "*",
        f"{first} as _first",
        f"{stop} as _stop",
        f"({first} + 15) & -16 as _from",
        f"{stop} & -16 as _until",
    )
    n_skipped = expr(f"if(_bits < {_BLOCK_BITS[-1]}, greatest(_until - _from, 0), 0)")
    blocks = (
        block_bounds.withColumn("_skipped", n_skipped)
        .where("_first + _skipped < _stop")
        .withColumn("_no", explode(expr("sequence(_first, _stop - _skipped - 1)")))
    )
    block_id = _block_id("if(_no < _from, _no, _no + _skipped)")
    return blocks.select(*ranges.columns, block_id.alias(BLOCK))


def enclosing_blocks(
    points: DataFrame, address: str = "address", sizes: Sequence[int] = _BLOCK_BITS
) -> DataFrame:
    """Explode each point into one row per `BLOCK` that contains its address."""
    block_id = _block_id(f"shiftright({address}, _bits)")
    return _explode_block_sizes(points, sizes).select(
        *points.columns, block_id.alias(BLOCK)
    )


def _to_tiling_blocks(entries: DataFrame) -> DataFrame:
    """Replace each covering block with the tiling blocks of its intersection with the range."""
    start = f"shiftleft({BLOCK} div 32, int({BLOCK} % 32))"
    stop = f"shiftleft({BLOCK} div 32 + 1, int({BLOCK} % 32))"
    clipped = entries.selectExpr(
        "*",
        f"greatest(range_begin, {start}) as _low",
        f"least(range_end, {stop} - 1) as _high",
    )
    return tiling_blocks(clipped.drop(BLOCK), ("_low", "_high")).drop("_low", "_high")


def _has_size(sizes: Sequence[int]) -> Column:
    return expr(" or ".join(f"{BLOCK} % 32 = {bits}" for bits in sizes))


class _RangeBlockIndex:
    """An index of ranges by covering block, with dense blocks split into exact tiling blocks.

    Tiled entries are passed to ``prune``, which drops those that cannot affect the result. Entries
    are broadcast for as many block sizes as fit within the broadcast limit together. For a larger
    list, this still covers the few wide ranges, and only the narrow ones need a shuffle.
    """

    def __init__(
        self, ranges: DataFrame, prune: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        self._save(covering_blocks(ranges))
        dense_blocks = (
            self._entries.groupBy(BLOCK).count().where(col("count") > _CROWDED)
        )
        if not dense_blocks.isEmpty():
            dense_lookup = LookupTable(dense_blocks.select(BLOCK))
            tiled = prune(
                _to_tiling_blocks(
                    dense_lookup.join(self._entries, [BLOCK], "left_semi")
                )
            )
            self._save(
                dense_lookup.join(self._entries, [BLOCK], "left_anti").unionByName(
                    tiled
                )
            )

    def _save(self, entries: DataFrame) -> None:
        size = estimate_row_bytes(entries)
        metric_exprs = {
            str(bits): F.sum(when(_has_size([bits]), size)) for bits in _BLOCK_BITS
        }
        self._entries, metrics = materialize_with_metrics(entries, **metric_exprs)
        self._broadcast_sizes, self._shuffled_sizes = [], []
        remaining_bytes = settings.broadcast_bytes(entries.sparkSession)
        for size, bits in sorted(
            (size, int(bits)) for bits, size in metrics.items() if size
        ):
            remaining_bytes -= size
            (
                self._broadcast_sizes if remaining_bytes >= 0 else self._shuffled_sizes
            ).append(bits)

    @property
    def needs_shuffle(self) -> bool:
        """Whether `probe` has to materialize and shuffle its points."""
        return bool(self._shuffled_sizes)

    @cached_property
    def coverage(self) -> CoverageBitmap:
        """A bitmap of the addresses that may match an index entry."""
        return CoverageBitmap(self._entries)

    @cached_property
    def _shuffled_coverage(self) -> CoverageBitmap:
        if not self._broadcast_sizes:
            return self.coverage
        return CoverageBitmap(self._of_sizes(self._shuffled_sizes))

    def _of_sizes(self, sizes: Sequence[int]) -> DataFrame:
        is_split = self._broadcast_sizes and self._shuffled_sizes
        return self._entries.where(_has_size(sizes)) if is_split else self._entries

    def probe(self, points: DataFrame) -> DataFrame:
        """Join points to the entries that contain their address.

        Points are prefiltered so that only those that may match a shuffled entry are shuffled.
        """
        joins = []
        if self.needs_shuffle:
            points = materialize(self.coverage.screen(points))
            sizes = self._shuffled_sizes
            probes = enclosing_blocks(
                self._shuffled_coverage.screen(points), sizes=sizes
            )
            joins.append(
                salted_join(probes, self._of_sizes(sizes), [BLOCK], many_to_many=True)
            )
        if (sizes := self._broadcast_sizes) or not joins:
            probes = enclosing_blocks(points, sizes=sizes)
            joins.append(probes.join(broadcast(self._of_sizes(sizes)), BLOCK))
        candidates = reduce(DataFrame.union, joins)
        return candidates.where("address between range_begin and range_end").drop(BLOCK)


class RangeIndex:
    """An index for finding *every* range that contains an address.

    ``ranges`` has ``range_begin <= range_end``, both inclusive, and any other columns. Building
    the index computes its size, so reuse it when joining several tables or batches to one list.
    """

    def __init__(self, ranges: DataFrame) -> None:
        self._filed = _RangeBlockIndex(ranges)

    def join(self, points: DataFrame) -> DataFrame:
        """Join each point to every range that contains its ``address``, keeping all columns.

        If the index fits the broadcast limit, it is broadcast and the points are not shuffled.
        Otherwise, points that pass the `CoverageBitmap` prefilter are materialized and counted by
        address once. Only their distinct addresses probe the index, and the matches are joined
        back to the points in a single skew-aware join.
        """
        if not self._filed.needs_shuffle:
            return self._filed.probe(points)
        points = materialize(self._filed.coverage.screen(points))
        address_counts = points.groupBy("address").agg(count("*").alias("_points"))
        matches = LookupTable(self._filed.probe(address_counts))
        if matches.fits_broadcast:
            return matches.join(points, ["address"]).drop("_points")
        sizes = array(F.max("_points"), count("*")).alias("sizes")
        hot_keys = HotKeys.among(
            matches.rows.groupBy("address").agg(sizes), ["address"], "sizes"
        )
        return hot_keys.join(points, matches.rows.drop("_points"))


class NetworkIndex:
    """An index for finding the distinct *networks* that contain an address.

    A network is a combination of the ``labels`` columns.
    """

    def __init__(self, ranges: DataFrame, labels: Sequence[str] = ("network",)) -> None:
        def deduplicate_by_network(blocks: DataFrame) -> DataFrame:
            return blocks.groupBy(BLOCK, *labels).agg(
                F.min("range_begin").alias("range_begin"),
                F.max("range_end").alias("range_end"),
            )

        self._filed = _RangeBlockIndex(
            ranges.select(*BOUNDS, *labels), deduplicate_by_network
        )

    def sightings(self, points: DataFrame) -> DataFrame:
        """Join points to networks without deduplicating, for duplicate-insensitive aggregates."""
        return self._filed.probe(points).drop(*BOUNDS)

    def join(self, points: DataFrame) -> DataFrame:
        """Return one row per point and network. Points must be distinct, e.g. after ``groupBy``."""
        return self.sightings(points).distinct()


def range_join(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each point to every range that contains its ``address``. See `RangeIndex.join`."""
    return RangeIndex(ranges).join(points)


def narrowest_ranges(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the narrowest containing range for each distinct ``address`` that has a match.

    Ties are broken by the smallest ``range_id``. The number of candidates per address is bounded
    regardless of nesting depth, because a dense block keeps only its narrowest range.
    """
    other_cols = [name for name in ranges.columns if name != "range_id"]
    width = (col("range_end") - col("range_begin")).alias("_width")

    def select_narrowest(rows: DataFrame, key: str) -> DataFrame:
        best = rows.groupBy(key).agg(
            F.min(struct(width, "range_id", *other_cols)).alias("best")
        )
        return best.select(key, "best.*").drop("_width")

    index = _RangeBlockIndex(ranges, lambda blocks: select_narrowest(blocks, BLOCK))
    return select_narrowest(index.probe(addresses.select("address")), "address")


def with_narrowest_range(
    points: DataFrame, ranges: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the narrowest range containing each point's ``address``. Addresses may repeat.

    Unmatched points get nulls, or are dropped if ``how`` is ``inner``.
    """
    points = materialize(points)
    narrowest = narrowest_ranges(points.select("address").distinct(), ranges)
    return lookup_join(points, narrowest, ["address"], how)
