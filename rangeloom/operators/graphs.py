"""Find connected components and tree roots in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so a lost executor costs at most one iteration.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, xxhash64

from rangeloom.operators.skew import LookupTable, lookup_join
from rangeloom.workspace import materialize_with_metrics

# A task processes this many Arrow batches of edges at a time, which bounds its memory usage.
_BATCHES_PER_CHUNK = 100


def _min_connected_nodes(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node index in the connected component of each of ``size`` nodes."""
    leader = np.arange(size)
    while (leader[left] != leader[right]).any():
        left_leader = leader[left]
        right_leader = leader[right]
        np.minimum.at(
            leader,
            np.maximum(left_leader, right_leader),
            np.minimum(left_leader, right_leader),
        )
        while (leader[leader] != leader).any():
            leader = leader[leader]
    return leader


def _local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within each chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["left"].chunks + edges["right"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([edges["left_rank"], edges["right_rank"]])
        rank_order = np.argsort(ranks)
        positions = np.argsort(rank_order)
        leaders = rank_order[
            _min_connected_nodes(*np.split(positions[codes], 2), len(nodes))[positions]
        ]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(leaders), "rank": ranks[leaders]}
        )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """For each node with an edge, choose a nearby node of low pseudo-random rank to merge into."""
    node_type = edges.schema["left"].dataType.simpleString()
    ranked_df = edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(endpoint, lit(seed))
            for endpoint in ("left", "right")
        }
    )
    candidates_df = ranked_df.mapInArrow(
        _local_leaders, f"node {node_type}, leader {node_type}, rank long"
    )
    return candidates_df.groupBy("node").agg(
        F.min(struct("rank", "leader"))["leader"].alias("leader")
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: LookupTable
) -> DataFrame:
    """Replace each node in ``node_col`` of a two-column DataFrame with its leader, if any."""
    (other_col,) = set(df.columns) - {node_col}
    joined_df = leaders.join(
        df.select(node_col, other_col).toDF("node", "_other"), ["node"], "left"
    )
    return joined_df.select(
        coalesce("leader", "node").alias(node_col), col("_other").alias(other_col)
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``: the representative node of its connected component.

    ``edges`` has the columns ``left`` and ``right``. Each iteration contracts nodes into nearby
    leaders and drops the resulting self-loops, which shrinks the graph by a constant factor on
    average, whether it is a long chain or a star.
    """
    leader_maps = []
    for seed in count():
        edges, metrics = materialize_with_metrics(
            edges.where("left != right").distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        leaders = LookupTable(_choose_leaders(edges, seed))
        leader_maps.append(leaders)
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "left", leaders), "right", leaders
        )
    components_df = nodes.select("node", col("node").alias("component"))
    if not leader_maps:
        return components_df
    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    final_leaders = leader_maps.pop()
    for leaders in reversed(leader_maps):
        final_leaders = LookupTable(
            _replace_with_leaders(leaders.rows, "leader", final_leaders)
        )
    return _replace_with_leaders(components_df, "component", final_leaders)


def with_roots(tree: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to a forest given as ``node`` and ``parent`` (null for a root).

    Uses pointer jumping: each iteration advances a node to its ancestor's ancestor, doubling the
    distance covered. Nodes whose root is resolved are excluded from the large side of later joins.
    """
    is_root = col("parent").isNull()
    state_df = tree.withColumns(
        {
            "root": coalesce("parent", "node"),
            "depth": (~is_root).cast("int"),
            "_done": is_root,
        }
    )
    while True:
        state_df, metrics = materialize_with_metrics(
            state_df, climbing=count_if(~col("_done"))
        )
        if not metrics["climbing"]:
            return state_df.drop("_done")
        ancestors_df = state_df.selectExpr(
            "node as root", "root as _next", "depth as _further", "_done as _arrived"
        )
        updated_df = lookup_join(
            state_df.where("not _done"), ancestors_df, ["root"]
        ).withColumns(
            {
                "root": col("_next"),
                "depth": col("depth") + col("_further"),
                "_done": col("_arrived"),
            }
        )
        state_df = (
            state_df.where("_done")
            .union(updated_df.select(*state_df.columns))
            .hint("rebalance")
        )
