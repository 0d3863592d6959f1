"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Exact duplicates are treated as one text. Texts whose signatures match in a band share an LSH
*bucket*, and each bucket is clustered without materializing all of its candidate pairs:

1. Each member is compared with the bucket's pivot, its most central text. This resolves nearly all
   buckets, regardless of size, with one comparison per member.
2. If several components remain, members outside the largest are compared with all other members.
   This runs in tiles of bounded size, which emit only the edges that merge two components.
3. Before step 2, large buckets are pruned of texts with provably too much unique content to reach
   the threshold. Such texts end up in the same bucket because of common boilerplate.

See `rangeloom.llm.corpus` for how edge-case rows are handled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rangeloom import settings
from rangeloom.llm import probminhash
from rangeloom.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    GOLDEN_GAMMA,
    map_texts,
    mix64,
    parent_indices,
    runs,
    slices,
    start_offsets,
    taken,
    rebatch_by_key,
)
from rangeloom.llm.corpus import (
    filter_by_keys,
    rank_to_doc_id,
    key_columns,
    null_to_empty,
)
from rangeloom.operators.graphs import connected_components
from rangeloom.operators.skew import LookupTable, lookup_join
from rangeloom.workspace import Save, save_table, scratch_tables

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9
# Above this many tiles of probe texts, pruning a bucket is cheaper than running every comparison.
_MAX_TILES_BEFORE_PRUNING = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their shingles reaches ``threshold``.
    With the default bands, the LSH false negative rate is 6e-5 at similarity 0.8 and 3e-11 at 0.9.
    ``tile_bytes`` limits each side of a comparison tile and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    tile_bytes: int = 256 * 1024


def _node_key_columns() -> dict[str, Column]:
    """Return ``doc_rank`` (the id sort key) and ``node`` (the text digest used as graph node id)."""
    return {
        "doc_rank": key_columns()["doc_rank"],
        "node": unhex(md5(null_to_empty("text"))),
    }


def _compute_lsh_buckets(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    bags = probminhash.weighted_shingles(texts, likeness.shingle_words)
    num_slots = likeness.bands * likeness.band_slots
    signatures = probminhash.compute_signatures(bags, num_slots)[bags.sizes > 0]
    slot_hashes = mix64(
        signatures + np.arange(num_slots, dtype=np.uint64) * GOLDEN_GAMMA
    )
    buckets = slot_hashes.reshape(-1, likeness.band_slots).sum(axis=1).view(np.int64)
    offsets = np.cumsum(np.append(0, (bags.sizes > 0) * likeness.bands), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, buckets)


def _find_tile_edges(
    tile: pa.RecordBatch,
    ids: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield (probe, target) pairs that meet the threshold and are not already connected."""
    labels = tile["component"].dictionary_encode().indices.to_numpy().copy()
    is_target = tile["is_target"].to_numpy(zero_copy_only=False)
    unique_ids, shingle_idx = np.unique(ids, return_inverse=True)
    starts = start_offsets(sizes)
    text_slices = [slice(start, start + size) for start, size in zip(starts, sizes)]
    for probe in np.flatnonzero(tile["is_probe"].to_numpy(zero_copy_only=False)):
        weight_by_shingle = np.zeros(len(unique_ids))
        weight_by_shingle[shingle_idx[text_slices[probe]]] = weights[text_slices[probe]]
        probe_weights = weight_by_shingle[shingle_idx]
        is_shared = probe_weights > 0
        upper_bound = probminhash.similarity_upper_bound(
            np.add.reduceat(probe_weights, starts),
            np.add.reduceat(weights * is_shared, starts),
        )
        for target in np.flatnonzero(
            is_target & (upper_bound >= threshold) & (labels != labels[probe])
        ):
            if labels[target] == labels[probe]:
                continue
            shared_idx = starts[target] + np.flatnonzero(is_shared[text_slices[target]])
            if (
                probminhash.probability_jaccard(
                    probe_weights[shared_idx], weights[shared_idx]
                )
                >= threshold
            ):
                labels[labels == labels[target]] = labels[probe]
                yield probe, target


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    threshold = likeness.threshold - _TOLERANCE
    for tiles in rebatch_by_key(slices(batches), "tile"):
        bags = probminhash.weighted_shingles(tiles["text"], likeness.shingle_words)
        weights = bags.shares()
        offsets = np.append(0, np.cumsum(bags.sizes))
        edges = []
        for start, size in zip(*runs(tiles["tile"].to_numpy())):
            rows = slice(start, start + size)
            shingles = slice(offsets[start], offsets[start + size])
            tile_edges = _find_tile_edges(
                tiles[rows],
                bags.ids[shingles],
                weights[shingles],
                bags.sizes[rows],
                threshold,
            )
            edges += [(start + probe, start + target) for probe, target in tile_edges]
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [tiles["component"].take(indices) for indices in endpoints],
            ["left", "right"],
        )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        bags = probminhash.weighted_shingles(batch["text"], size)
        shingles = {"shingle": bags.ids.view(np.int64), "share": bags.shares()}
        yield pa.record_batch(
            taken(batch, ["node", "component"], parent_indices(bags.sizes)) | shingles
        )


@dataclass(frozen=True)
class _ComponentFinder:
    """Finds connected components among ``texts`` that share an LSH bucket with another text."""

    texts: DataFrame
    likeness: SimilarityConfig
    save: Save

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``node``."""
        nodes = self.texts.select("node")
        members = members.join(self.texts.select("node", "company"), "node")
        pivot_col = F.max(struct("company", "node"))["node"].alias("pivot")
        pivots = members.groupBy("bucket").agg(pivot_col)
        members = self.save(lookup_join(members, pivots, ["bucket"]).drop("company"))
        pivot_groups = members.select(
            xxhash64("pivot").alias("group"),
            "node",
            col("node").alias("component"),
            expr("node = pivot as is_probe"),
        )
        initial_components = self.save(
            connected_components(nodes, self._links(pivot_groups.distinct()))
        )
        non_pivots = (
            members.where("node != pivot")
            .drop("pivot")
            .join(initial_components, "node")
        )
        edges = self._links(
            self._thinned(self.save(self._unsettled(self.save(non_pivots))))
        )
        merged = connected_components(
            initial_components.select("component").distinct().toDF("node"), edges
        )
        component_mapping = merged.selectExpr(
            "node as component", "component as merged"
        )
        relabeled = lookup_join(initial_components, component_mapping, ["component"])
        return relabeled.selectExpr("node", "merged as component")

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, merging identical buckets into one group."""
        component_stats = members.groupBy("bucket", "component").agg(
            count("*").alias("size"), bit_xor(xxhash64("node")).alias("members")
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            count("*").alias("classes"),
            F.max(struct("size", "component"))["component"].alias("largest"),
            bit_xor("members").alias("group"),
        )
        unresolved = lookup_join(members, bucket_stats.where("classes > 1"), ["bucket"])
        is_probe = expr("component != largest as is_probe")
        return unresolved.select("group", "node", "component", is_probe).distinct()

    def _tile_counts(self, groups: DataFrame) -> DataFrame:
        """Return each group's number of probe blocks (``rows``) and member blocks (``columns``)."""
        size_in_tiles = col("bytes") / self.likeness.tile_bytes
        return (
            groups.join(self.texts.select("node", "bytes"), "node")
            .groupBy("group")
            .agg(
                ceil(F.sum(when(col("is_probe"), size_in_tiles))).alias("rows"),
                ceil(F.sum(size_in_tiles)).alias("columns"),
            )
            .where("rows > 0")
        )

    def _thinned(self, groups: DataFrame) -> DataFrame:
        """Prune texts from large groups if they overlap too little with other components.

        Similarity is bounded by the total normalized weight of the shared shingles in either text.
        """
        tile_counts = self._tile_counts(groups)
        large_groups = LookupTable(
            tile_counts.where(col("rows") > _MAX_TILES_BEFORE_PRUNING).select("group")
        )
        if not large_groups.row_count:
            return groups
        large_group_rows = large_groups.join(groups, ["group"], "left_semi")
        large_group_texts = (
            large_group_rows.select("node", "component")
            .distinct()
            .join(self.texts, "node")
        )
        shingles = self.save(
            large_group_texts.mapInArrow(
                partial(_explode_shingles, size=self.likeness.shingle_words),
                "node binary, component binary, shingle long, share double",
            ).withColumn("component", xxhash64("component"))
        )
        is_shared = (F.min("component") != F.max("component")).alias("is_shared")
        shared = (
            shingles.groupBy("shingle")
            .agg(is_shared)
            .where("is_shared")
            .select("shingle")
        )
        shared_weights = (
            lookup_join(shingles, shared, ["shingle"], "left_semi")
            .groupBy("node")
            .sum("share")
        )
        candidates = shared_weights.where(
            col("sum(share)") >= self.likeness.threshold - _TOLERANCE
        )
        small_group_rows = large_groups.join(groups, ["group"], "left_anti")
        return self.save(
            small_group_rows.unionByName(
                large_group_rows.join(candidates, "node", "left_semi")
            )
        )

    def _links(self, groups: DataFrame) -> DataFrame:
        """Compare each group's probes with all its members and return edges between components."""
        row, column = (
            pmod(xxhash64("node"), count_col) for count_col in ("rows", "columns")
        )

        def make_tile(row: Column, column: Column) -> Column:
            return struct(row.alias("row"), column.alias("column"))

        target_tiles = transform(
            expr("sequence(0, rows - 1)"), lambda i: make_tile(i, column)
        )
        probe_tiles = transform(
            expr("sequence(0, columns - 1)"), lambda i: make_tile(row, i)
        )
        combined_tiles = array_union(target_tiles, probe_tiles)
        tile_assignments = (
            lookup_join(groups, self._tile_counts(groups), ["group"])
            .select(
                "*",
                inline(when(col("is_probe"), combined_tiles).otherwise(target_tiles)),
            )
            .select(
                xxhash64("group", "row", "column").alias("tile"),
                "node",
                "component",
                (col("is_probe") & (col("row") == row)).alias("is_probe"),
                (col("column") == column).alias("is_target"),
            )
        )
        return (
            tile_assignments.join(self.texts.select("node", "text"), "node")
            .repartition(settings.get_shuffle_partitions(groups.sparkSession), "tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(
                partial(_verify_candidates, likeness=self.likeness),
                "left binary, right binary",
            )
        )


def _cluster_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each distinct document's row count (``repeats``), cluster size and representative."""
    key_cols = [column.alias(name) for name, column in _node_key_columns().items()]
    buckets = map_texts(
        "text", partial(_compute_lsh_buckets, likeness=likeness), "array<long>"
    )
    with scratch_tables(docs.sparkSession) as save:
        hashed_docs = save(docs.select(*key_cols, buckets.alias("buckets")))
        unique_nodes = save(
            hashed_docs.groupBy("node").agg(
                F.min("doc_rank").alias("doc_rank"), first("buckets").alias("buckets")
            )
        )
        banded = unique_nodes.select(
            "node", "doc_rank", explode("buckets").alias("bucket")
        )
        shared_buckets = banded.groupBy("bucket").count().where("count > 1")
        members = save(lookup_join(banded, shared_buckets, ["bucket"]))
        centrality = members.groupBy("node", "doc_rank").agg(
            F.sum("count").alias("company")
        )
        row_bytes = (octet_length("text") + ROW_OVERHEAD_BYTES).alias("bytes")
        texts = lookup_join(
            docs.select(*key_cols, "text", row_bytes), centrality, ["node", "doc_rank"]
        )
        finder = _ComponentFinder(save(texts.dropDuplicates(["node"])), likeness, save)
        components = finder.components(members.select("bucket", "node"))

        doc_counts = hashed_docs.groupBy("doc_rank", "node").agg(
            count("*").alias("repeats")
        )
        labeled = lookup_join(doc_counts, components, ["node"], "left")
        labeled = save(labeled.withColumn("component", coalesce("component", "node")))
        doc_key = struct("doc_rank", "node")
        clusters = labeled.groupBy("component").agg(
            F.min(doc_key).alias("first"), F.sum("repeats").alias("class_size")
        )
        clustered = lookup_join(
            labeled, clusters.where("class_size > 1"), ["component"], "left"
        )
        result = clustered.withColumn("first", coalesce("first", doc_key)).fillna(
            {"class_size": 1}
        )
        return save_table(
            result.withColumn("is_first", doc_key == col("first")).drop("component")
        )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``keep`` flag.

    A cluster is a connected component of the similarity graph, identified by its smallest id.
    Exactly one row per cluster is kept, even if that row is duplicated; a null id is kept only if
    there is no other. Null and empty texts form one cluster. Other texts without words match only
    if they are identical.
    """
    copy_number = explode(sequence(lit(1), "repeats")).alias("turn")
    return (
        _cluster_documents(docs, likeness)
        .select("*", copy_number)
        .select(
            rank_to_doc_id("doc_rank").alias("doc_id"),
            rank_to_doc_id("first.doc_rank").alias("class_id"),
            "class_size",
            expr("is_first and turn = 1 as keep"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one row per cluster that `cluster_near_duplicates` keeps, with all its columns."""
    clusters = _cluster_documents(docs, likeness)
    key_cols = _node_key_columns()
    keys_to_drop = LookupTable(
        clusters.where("not is_first or repeats > 1").select(*key_cols)
    )
    keys_to_deduplicate = LookupTable(
        clusters.where("is_first and repeats > 1").select(*key_cols)
    )
    unique_docs = filter_by_keys(docs, keys_to_drop, key_cols, "left_anti")
    if not keys_to_deduplicate.row_count:
        return unique_docs
    duplicate_docs = filter_by_keys(docs, keys_to_deduplicate, key_cols, "left_semi")
    wrapped = duplicate_docs.select(
        struct("*").alias("row"), key_cols["node"].alias("node")
    )
    return unique_docs.union(wrapped.dropDuplicates(["node"]).select("row.*"))
