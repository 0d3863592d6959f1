"""Parsing, validating, partitioning and updating lists of address ranges.

A *range* is a line ``begin:end<TAB>network`` with ``begin <= end``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rangeloom.functions.addresses import AddressPartitioner, dotted
from rangeloom.functions.columns import evaluate_once
from rangeloom.functions.range_keys import DEFAULT_KEY_FORMAT, KeyFormat
from rangeloom.functions.text import after, before
from rangeloom.operators.range_join import BOUNDS
from rangeloom.operators.skew import with_group_max


def _with_key_parts(lines: DataFrame, **parts: Column) -> DataFrame:
    return evaluate_once(lines.withColumn("_key", before("line")), **parts)


def parse_ranges(lines: DataFrame, keys: KeyFormat = DEFAULT_KEY_FORMAT) -> DataFrame:
    """Parse the valid ranges in a list, replacing ``line`` with their bounds and ``network``.

    A ``line_id`` column is renamed to ``range_id``.
    """
    parsed = _with_key_parts(
        lines, range_begin=keys.begin("_key"), range_end=keys.end("_key")
    )
    return (
        parsed.where("range_begin <= range_end")
        .withColumn("network", after("line"))
        .drop("line", "_key")
        .withColumnRenamed("line_id", "range_id")
    )


def decode_keys(lines: DataFrame, keys: KeyFormat = DEFAULT_KEY_FORMAT) -> DataFrame:
    """Add each line's ``kind``, the addresses in its key and its ``payload``.

    A ``point`` sets ``address``; a ``range`` sets ``range_begin`` and ``range_end``; a
    ``fragment`` also sets ``span_begin`` and ``span_end``. Any other key is ``invalid``. Bounds
    are returned as written, even if they are reversed.
    """
    parsed = _with_key_parts(
        lines,
        address=keys.point("_key"),
        _begin=keys.begin("_key"),
        _end=keys.end("_key"),
        _fragment=keys.fragment("_key"),
    )
    has_bounds = col("_begin").isNotNull() & col("_end").isNotNull()
    fragment = col("_fragment")
    kind = (
        when(col("address").isNotNull(), "point")
        .when(has_bounds, "range")
        .when(fragment.isNotNull(), "fragment")
        .otherwise("invalid")
    )
    return parsed.select(
        *lines.columns,
        kind.alias("kind"),
        "address",
        when(has_bounds, col("_begin")).otherwise(fragment[2]).alias("range_begin"),
        when(has_bounds, col("_end")).otherwise(fragment[3]).alias("range_end"),
        fragment[0].alias("span_begin"),
        fragment[1].alias("span_end"),
        after("line").alias("payload"),
    )


def encode_keys(
    requests: DataFrame, ranges: DataFrame, keys: KeyFormat = DEFAULT_KEY_FORMAT
) -> DataFrame:
    """Union requests and ranges, keyed by an ``out_key`` that sorts by address.

    ``out_value`` is a request's ``rest`` or a range's ``network``. Common columns are preserved.
    """
    common_cols = [name for name in requests.columns if name in ranges.columns]
    keyed_requests = requests.select(*common_cols, keys.point_key("address"), "rest")
    keyed_ranges = ranges.select(*common_cols, keys.bounds_key(*BOUNDS), "network")
    return keyed_requests.union(keyed_ranges).toDF(*common_cols, "out_key", "out_value")


def render_addresses(df: DataFrame, *columns: str) -> DataFrame:
    """Format numeric address columns in dotted-decimal notation."""
    return df.withColumns({name: dotted(name) for name in columns})


def validate_ranges(
    lines: DataFrame,
    *,
    drop_reversed: bool = False,
    keys: KeyFormat = DEFAULT_KEY_FORMAT,
) -> DataFrame:
    """Add a ``status`` to every line of a range list, and bounds and ``network`` to valid ones.

    Valid lines are ``ok``, or ``swapped`` if their bounds had to be reordered. The others
    are ``bad begin``, ``bad end``, ``point``, ``bad point`` or ``invalid key``. With
    ``drop_reversed``, lines with reversed bounds are dropped instead of repaired.
    """
    parsed = _with_key_parts(
        lines,
        _begin=keys.begin("_key"),
        _end=keys.end("_key"),
        _point=keys.point("_key"),
    )
    key = col("_key")
    begin = col("_begin")
    end = col("_end")
    has_two_parts = key.contains(keys.separator) & ~after(key, keys.separator).contains(
        keys.separator
    )
    bounds_status = (
        when(begin.isNull(), "bad begin")
        .when(end.isNull(), "bad end")
        .when(begin > end, "swapped")
        .otherwise("ok")
    )
    status = (
        when(has_two_parts, bounds_status)
        .when(col("_point").isNotNull(), "point")
        .when(key.endswith(keys.suffix), "bad point")
        .otherwise("invalid key")
    )
    is_valid = col("status").isin("ok", "swapped")
    validated = parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        when(is_valid, least(begin, end)).alias("range_begin"),
        when(is_valid, greatest(begin, end)).alias("range_end"),
        when(is_valid, after("line")).alias("network"),
    )
    return validated.where("status != 'swapped'") if drop_reversed else validated


def clip_to_slices(ranges: DataFrame, partitioner: AddressPartitioner) -> DataFrame:
    """Explode each range by overlapping ``slice_no``, clipped to ``span_begin``/``span_end``."""
    return ranges.withColumn(
        "slice_no", explode(partitioner.touched(*BOUNDS))
    ).withColumns(
        {
            "span_begin": greatest(
                "range_begin", partitioner.first_address("slice_no")
            ),
            "span_end": least("range_end", partitioner.last_address("slice_no")),
        }
    )


def span_lines(
    lines: DataFrame,
    partitioner: AddressPartitioner,
    keys: KeyFormat = DEFAULT_KEY_FORMAT,
) -> DataFrame:
    """Split range list lines by address slice, adding ``slice_no`` and ``out_key``.

    A range yields one fragment per slice. A fragment is split again from its original bounds, and
    a point is assigned to its slice with its key unchanged. Other lines are dropped.
    """
    decoded = decode_keys(lines, keys).withColumns(
        {name: coalesce(name, "address") for name in BOUNDS}
    )
    clipped = clip_to_slices(decoded.where("range_begin <= range_end"), partitioner)
    is_point = col("kind") == "point"
    fragment_key = keys.bounds_key("span_begin", "span_end", *BOUNDS)
    return clipped.select(
        *lines.columns,
        "slice_no",
        is_point.alias("is_point"),
        when(is_point, before("line")).otherwise(fragment_key).alias("out_key"),
        col("payload").alias("rec_value"),
    )


def cidr_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into the fewest CIDR blocks: ``cidr``, ``block_begin`` and ``n_addresses``.

    Within a range, aligned blocks of the same size merge pairwise into larger ones, except for an
    odd-numbered first block and an even-numbered last block.
    """
    candidates = ranges.selectExpr("*", "explode(sequence(0, 32)) as _bits").selectExpr(
        "*",
        "shiftright(range_begin - 1, _bits) + 1 as _first",
        "shiftright(range_end + 1, _bits) - 1 as _last",
    )
    unpaired = "array(if(_first % 2 = 1, _first, null), if(_last % 2 = 0, _last, null))"
    blocks = candidates.where("_first <= _last").selectExpr(
        "*", f"explode({unpaired}) as _no"
    )
    block_begin = expr("shiftleft(_no, _bits)")
    return blocks.where("_no is not null").select(
        *ranges.columns,
        concat(dotted(block_begin), lit("/"), 32 - col("_bits")).alias("cidr"),
        block_begin.alias("block_begin"),
        expr("shiftleft(1L, _bits) as n_addresses"),
    )


def mark_current(ranges: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true if no range with the same bounds has a higher ``edition``.

    A null edition is treated as the oldest.
    """
    with_latest = with_group_max(ranges, BOUNDS, col("edition"), "_newest")
    return with_latest.select(
        *ranges.columns, expr("edition <=> _newest").alias("is_current")
    )


def get_latest_editions(ranges: DataFrame) -> DataFrame:
    """Return all ranges from the latest ``edition`` of each pair of bounds."""
    return mark_current(ranges).where("is_current").drop("is_current")


def first_deliveries(ranges: DataFrame, delivery: str) -> DataFrame:
    """Like `get_latest_editions`, but keep only the earliest ``delivery`` of each latest edition.

    This makes redelivering an edition idempotent.
    """
    rank = struct("edition", (-col(delivery)).alias("earliness"))
    return (
        with_group_max(ranges, BOUNDS, rank, "_best")
        .where(rank == col("_best"))
        .drop("_best")
    )
