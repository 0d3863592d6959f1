"""Deterministic sampling and sample-based estimates for planning larger runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, shiftrightunsigned, xxhash64

from rangeloom.functions.columns import total
from rangeloom.operators.access_log import clients
from rangeloom.operators.windows import OrderedGroups, group_sum, running_sum
from rangeloom.workspace import materialize, materialize_with_metrics

# By the Dvoretzky-Kiefer-Wolfowitz inequality, the empirical CDF of a sample of this size is within
# 0.005 of the true CDF, with a failure probability below one in a billion.
_SPLIT_SAMPLE_ROWS = 500_000
# With 9 / e^2 sampled rows, an error of e is at least six standard deviations for any proportion.
_HOT_SAMPLE_FACTOR = 9
# With this many sampled keys per partition, partition sizes rarely miss their target by 10%.
_SAMPLES_PER_PARTITION = 1000


def sample_lines(lines: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Sample each row with probability ``rate``.

    Selection depends only on the seed and ``line_id``, so the sample is unaffected by input
    partitioning, row order and task retries.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the sampling rate must be from 0 to 1, not {rate}")
    if rate == 1:
        return lines
    row_hash = shiftrightunsigned(xxhash64(lit(seed), "line_id"), 1)
    return lines.where(row_hash < int(rate * 2**63))


def weighted_quantile_boundaries(
    ordered: OrderedGroups, weight: str, partition_counts: Sequence[int]
) -> DataFrame:
    """Return the rows where the cumulative ``weight`` first reaches ``i / n_pieces`` of its total.

    Emits one row for each ``n_pieces`` in ``partition_counts`` and each ``i`` from 1 to
    ``n_pieces``, with the cumulative weight in ``weight_so_far``. A heavily weighted row may be
    the boundary of several quantiles.
    """
    if min(partition_counts) < 1:
        raise ValueError("there must be at least one piece")
    totals = ordered.with_values(
        weight_so_far=running_sum(weight), _all=group_sum(weight)
    ).rows
    quantile_ranges = totals.withColumn(
        "n_pieces", explode(lit(list(partition_counts)))
    ).selectExpr(
        "*",
        f"int((weight_so_far - {weight}) * n_pieces div _all) + 1 as _first",
        "int(weight_so_far * n_pieces div _all) as _last",
    )
    boundaries = quantile_ranges.where("_first <= _last").selectExpr(
        "*", "explode(sequence(_first, _last)) as i"
    )
    return boundaries.drop("_all", "_first", "_last")


def split_points(
    df: DataFrame,
    partition_counts: Sequence[int],
    *,
    key: str = "rec_key",
    exact: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Return keys that split ``df`` into equal-sized range partitions, within 0.5% or ``exact``.

    The result has ``n_pieces``, ``i`` and the upper ``boundary`` of partition ``i``. Every boundary
    is a key from the input, which ``percentile_approx`` cannot guarantee for 64-bit keys because
    it uses doubles.
    """
    n_rows = 0 if exact else df.agg(count(key)).first()[0]
    rate = min(1.0, _SPLIT_SAMPLE_ROWS / max(n_rows, 1))
    sample = materialize(sample_lines(df, rate, seed).groupBy(key).count())
    boundaries = weighted_quantile_boundaries(
        OrderedGroups.of(sample, [], [key]), "count", partition_counts
    )
    return boundaries.where("i < n_pieces").select(
        "n_pieces", "i", col(key).alias("boundary")
    )


def estimate_partition_boundaries(
    df: DataFrame, n_rows: int, key: str, n_partitions: int
) -> list:
    """Estimate boundary keys for balanced range partitions from a fixed-size sample of each."""
    rate = min(1.0, _SAMPLES_PER_PARTITION * n_partitions / max(n_rows, 1))
    keys = sorted(df.select(key).sample(rate, seed=0).toArrow()[key].to_pylist())
    return [
        keys[(len(keys) - 1) * i // n_partitions]
        for i in range(1, n_partitions)
        if keys
    ]


def find_hot_clients(log: DataFrame, share: float = 0.002, seed: int = 0) -> DataFrame:
    """Return the addresses that send at least ``share`` of all requests, with ``approx_requests``.

    Addresses below half that share are not reported, and the count error is at most half that
    share of all requests. Only a fixed-size sample is parsed and shuffled, regardless of log size.
    The sampling rate is increased if the sample contains too few valid requests.
    """
    min_sample_size = _HOT_SAMPLE_FACTOR / (share / 2) ** 2
    rate = min(1.0, 2 * min_sample_size / max(log.count(), 1))
    while True:
        sampled_clients, metrics = materialize_with_metrics(
            clients(sample_lines(log, rate, seed)), requests=total("n_requests")
        )
        if rate == 1 or metrics["requests"] >= min_sample_size:
            break
        rate = min(1.0, 2 * rate * min_sample_size / max(metrics["requests"], 1))
    estimate = F.round(col("n_requests") / rate).cast("long")
    hot_clients = sampled_clients.where(
        col("n_requests") >= 0.75 * share * metrics["requests"]
    )
    return hot_clients.select("address", estimate.alias("approx_requests"))
