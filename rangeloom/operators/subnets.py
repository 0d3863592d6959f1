"""Find high-traffic subnets as hierarchical heavy hitters over address prefixes."""

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from rangeloom.functions.columns import total
from rangeloom.operators.access_log import clients
from rangeloom.operators.skew import lookup_join
from rangeloom.workspace import materialize, materialize_with_metrics

_ADDRESS_BITS = 32
_BLOCK_LENGTH = 16
_MIN_SHARE = Fraction(1, 100_000)
_SUBNET_SCHEMA = "first_address long, prefix_length int, own_requests long, own_clients long, n_requests long"


def _roll_up_subnets(counts: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Sum counts per subnet for each prefix length in the range, keyed by first ``address``."""
    exploded_df = counts.selectExpr(
        "*", f"explode(sequence({min_length}, {max_length})) as length"
    )
    first_address = expr(
        f"address & shiftleft(-1L, {_ADDRESS_BITS} - length) as address"
    )
    return exploded_df.groupBy(col("length").alias("prefix_length"), first_address).agg(
        F.sum("n_requests").alias("n_requests"), F.sum("n_clients").alias("n_clients")
    )


def _heavy_subnets(log: DataFrame, share: Fraction) -> tuple[DataFrame, int]:
    """Return the subnets with at least ``share`` of all requests, and that threshold as a count.

    A subnet cannot have more requests than its parent, so long prefixes are only aggregated within
    blocks that meet the threshold.
    """
    client_counts, metrics = materialize_with_metrics(
        clients(log).withColumn("n_clients", lit(1)), requests=total("n_requests")
    )
    min_requests = math.ceil(share * metrics["requests"])
    is_heavy = col("n_requests") >= min_requests
    blocks = materialize(
        _roll_up_subnets(client_counts, _BLOCK_LENGTH, _BLOCK_LENGTH).drop(
            "prefix_length"
        )
    )
    block = shiftright("address", _ADDRESS_BITS - _BLOCK_LENGTH).alias("block")
    heavy_blocks = blocks.where(is_heavy).select(block)
    candidate_clients = lookup_join(
        client_counts.select("*", block), heavy_blocks, ["block"]
    )
    long_prefixes = _roll_up_subnets(
        candidate_clients, _BLOCK_LENGTH + 1, _ADDRESS_BITS
    )
    return (
        _roll_up_subnets(blocks, 0, _BLOCK_LENGTH).union(long_prefixes).where(is_heavy),
        min_requests,
    )


def find_busy_subnets(log: DataFrame, share: Fraction | float = 0.001) -> DataFrame:
    """Return the subnets whose ``own_requests`` are at least ``share`` of all requests.

    ``own_requests`` and ``own_clients`` exclude reported descendant subnets. Only subnets whose
    total reaches the share are candidates. There are at most ``33 / share`` of them regardless of
    log size, and only they are collected to the driver for a bottom-up pass.
    """
    share = Fraction(str(share))
    if not _MIN_SHARE <= share <= 1:
        raise ValueError(f"the share must be from {_MIN_SHARE} to 1, not {share}")
    candidates, min_requests = _heavy_subnets(log, share)
    descendant_totals = defaultdict(lambda: [0, 0])
    heavy_hitters = []
    for length, address, n_requests, n_clients in sorted(
        candidates.collect(), reverse=True
    ):
        reported_requests, reported_clients = descendant_totals[
            length, address >> (_ADDRESS_BITS - length)
        ]
        if n_requests - reported_requests >= min_requests:
            heavy_hitters.append(
                (
                    address,
                    length,
                    n_requests - reported_requests,
                    n_clients - reported_clients,
                    n_requests,
                )
            )
            reported_requests = n_requests
            reported_clients = n_clients
        parent_totals = descendant_totals[
            length - 1, address >> (_ADDRESS_BITS - length + 1)
        ]
        parent_totals[0] += reported_requests
        parent_totals[1] += reported_clients
    return log.sparkSession.createDataFrame(heavy_hitters, _SUBNET_SCHEMA)
