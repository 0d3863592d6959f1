"""Per-network traffic profiles: the distribution of requests over categorical features."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from rangeloom.operators.range_join import BOUNDS, with_narrowest_range
from rangeloom.workspace import materialize, materialize_with_metrics

_MIN_PARTITIONS = 4
_PROFILES_PER_PARTITION = 100_000


def compute_feature_shares(
    requests: DataFrame,
    ranges: DataFrame,
    feature_indices: list[Column],
    size: int,
    min_requests: int,
) -> DataFrame:
    """Compute ``n_requests`` and ``shares`` per ``network`` with at least ``min_requests``.

    ``shares`` is an array of length ``size``. Each column in ``feature_indices`` maps a request to
    an index in it, and the columns must use disjoint indices. A request is attributed to the
    network of the narrowest range that contains its address.
    """
    index_cols = {f"trait_{i}": column for i, column in enumerate(feature_indices)}
    aggregated = (
        requests.withColumns(index_cols).groupBy("address", *index_cols).count()
    )
    attributed = with_narrowest_range(
        aggregated, ranges.select("range_id", *BOUNDS, "network"), "inner"
    )
    counts = (
        attributed.select(
            "network", "count", explode(array(*index_cols)).alias("place")
        )
        .groupBy("network", "place")
        .agg(F.sum("count").alias("count"))
        .groupBy("network")
        .agg(
            expr(f"sum(count) div {len(feature_indices)}").alias("n_requests"),
            map_from_entries(collect_list(struct("place", "count"))).alias("counts"),
        )
    )
    shares = transform(
        sequence(lit(0), lit(size - 1)),
        lambda index: coalesce(try_element_at("counts", index), lit(0))
        / col("n_requests"),
    )
    eligible = counts.where(col("n_requests") >= min_requests)
    return eligible.select("network", "n_requests", shares.alias("shares"))


def repartition_for_training(profiles: DataFrame) -> DataFrame | None:
    """Materialize profiles with deterministic partitioning and order; return ``None`` if empty.

    Random initialization and floating-point sums depend on partitioning and row order, so this
    makes seeded training reproducible on any cluster.
    """
    materialized, metrics = materialize_with_metrics(profiles, rows=count("*"))
    if not metrics["rows"]:
        return None
    n_partitions = max(
        _MIN_PARTITIONS, math.ceil(metrics["rows"] / _PROFILES_PER_PARTITION)
    )
    return materialize(
        materialized.repartition(n_partitions, "network").sortWithinPartitions(
            "network"
        )
    )
