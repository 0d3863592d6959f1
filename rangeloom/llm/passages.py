"""Find exact and near-duplicate passages from earlier documents using seed-chain-align.

1. All word k-mers are used as seeds, with k small enough that every passage must contain one.
2. A join on shared seeds groups the excerpts so that each passage shares a group with its source
   (see `rangeloom.llm.shared_seeds`). Unrelated texts are never compared.
3. Within a group, an excerpt's matches with each source are chained and aligned, earliest source
   first. A passage is reported unless preceding passages already cover all its words.

A large group, such as one with many near-duplicates, is split across tasks that each get a copy of
its *head*: its earliest excerpts. Only excerpts not fully covered by the head are compared with the
rest of the group, in tiles of bounded size. The search starts with a few tiles and expands each
round, dropping excerpts as soon as they are fully covered.

See `rangeloom.llm.words` for tokenization and `rangeloom.llm.corpus` for edge-case row handling.
Texts with very few distinct words match everywhere, so the cost of comparing two of them is
proportional to the product of their lengths.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rangeloom import settings
from rangeloom.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    SLICE_BYTES,
    mix64,
    runs,
    slices,
    rebatch_by_key,
)
from rangeloom.llm.chaining import find_covering_alignments
from rangeloom.llm.corpus import KEY, KEY_SCHEMA, rank_to_doc_id, select_keyed_texts
from rangeloom.llm.seed_index import PassageRule, SeedIndex
from rangeloom.llm.shared_seeds import build_grouped_excerpts
from rangeloom.llm.spans import remove_byte_spans, total_span_length, merge_spans
from rangeloom.llm.words import Texts, Words
from rangeloom.operators.skew import LookupTable, lookup_join
from rangeloom.operators.windows import OrderedGroups, running_sum
from rangeloom.workspace import Save, save_table, scratch_tables

# A group is large if its size exceeds _HEADS_PER_SMALL_GROUP * _HEAD_BYTES.
_HEAD_BYTES = 32 << 10
_HEADS_PER_SMALL_GROUP = 8
# Amount of text on each side (query and source) of a tile.
_TILE_BYTES = 1 << 20
# Tiles searched in the first round after the head, and the growth factor for later rounds.
_FIRST_REACH, _REACH_GROWTH = 2, 8

_PASSAGE = "source_rank source_hash word n_words start end n_edits source_word".split()
_PASSAGES = ", ".join([KEY_SCHEMA, *(f"{name} long" for name in _PASSAGE)])
_KNOWN = ["source_rank", "word", "n_words"]

_Batches = Iterable[pa.RecordBatch]


def _map_to_rows(
    rows: DataFrame, func: Callable[[_Batches], Iterator[tuple]], columns: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_partition(batches: _Batches) -> Iterator[pa.RecordBatch]:
        for results in batched(func(batches), SLICE_BYTES // ROW_OVERHEAD_BYTES):
            yield pa.record_batch(list(zip(*results)), schema)

    return rows.mapInArrow(map_partition, columns)


def _keys(docs: pa.RecordBatch) -> list[tuple[int, int]]:
    return list(zip(*(docs[name].to_pylist() for name in KEY)))


def _known_word_mask(
    rows: pa.RecordBatch, words: Words, answers: np.ndarray
) -> np.ndarray:
    """Return a mask of words in ``known`` passages whose source precedes all sources in the tile."""
    tile_starts, tile_sizes = runs(rows["tile"].to_numpy())
    ranks = np.where(answers, rows["doc_rank"].to_numpy(), np.iinfo(np.int64).max)
    row_idx = rows["known"].value_parent_indices().to_numpy()
    known = rows["known"].flatten()
    source_rank, first_word, num_words = (
        known.field(name).to_numpy() for name in _KNOWN
    )
    is_earlier = (
        source_rank
        < np.repeat(np.minimum.reduceat(ranks, tile_starts), tile_sizes)[row_idx]
    )
    bounds = (
        np.array([first_word, first_word + num_words])
        - rows["word"].to_numpy()[row_idx]
    )
    starts, ends = (words.firsts[row_idx] + bounds.clip(0, words.counts[row_idx]))[
        :, is_earlier
    ]
    num_positions = len(words.hashes) + 1
    return (
        np.cumsum(
            np.bincount(starts, None, num_positions)
            - np.bincount(ends, None, num_positions)
        )[:-1]
        > 0
    )


def _search_tile_batch(rows: pa.RecordBatch, rule: PassageRule) -> Iterator[tuple]:
    """Yield the passages in a batch of complete tiles, then a marker per fully covered ``member``.

    Word hashes are salted with the tile id, so all tiles can share one index.
    """
    tile_ids, word_offsets, byte_offsets = (
        rows[name].to_numpy() for name in ("tile", "word", "start")
    )
    is_query, is_source = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
    )
    texts, keys = Texts.of(rows["text"]), _keys(rows)
    words = Words.of(texts)
    words = replace(
        words,
        hashes=mix64(words.hashes + np.repeat(tile_ids, words.counts).view(np.uint64)),
    )
    index = SeedIndex(words, is_source, rule)
    covered = _known_word_mask(rows, words, is_source)
    doc_first_rows = np.repeat(*runs(tile_ids ^ rows["doc_hash"].to_numpy()))
    for query_idx, source_idx, matches in index.search(
        doc_first_rows * is_query, covered
    ):
        query_start, source_start = matches[:, :2].min(axis=0).tolist()
        query_end, source_end = (matches[:, :2] + matches[:, 2:]).max(axis=0).tolist()
        anchors = matches - (query_start, source_start, 0)
        span = slice(
            words.firsts[query_idx] + query_start, words.firsts[query_idx] + query_end
        )
        query = words.hashes[span].tolist()
        byte_shift = byte_offsets[query_idx] - texts.starts[query_idx]
        source = words.hashes[words.of_text(source_idx)][
            source_start:source_end
        ].tolist()
        for alignment in find_covering_alignments(
            anchors, query, source, rule.edit_rate, rule.min_words, covered[span]
        ):
            yield (
                *keys[query_idx],
                *keys[source_idx],
                word_offsets[query_idx] + query_start + alignment.start,
                alignment.end - alignment.start,
                words.starts[span][alignment.start] + byte_shift,
                words.ends[span][alignment.end - 1] + byte_shift,
                alignment.edits,
                word_offsets[source_idx] + source_start + alignment.source_start,
                None,
            )
    is_fully_covered = np.logical_and.reduceat(covered, words.firsts)
    for member in (
        rows["member"].filter(is_query & is_fully_covered).drop_null().to_pylist()
    ):
        yield *[None] * len(KEY + _PASSAGE), member


def _search_tiles(batches: _Batches, rule: PassageRule) -> Iterator[tuple]:
    for rows in rebatch_by_key(slices(batches), "tile"):
        yield from _search_tile_batch(rows, rule)


def _assign_tile(
    excerpts: DataFrame, *place: Column | str, asks: bool, answers: bool
) -> DataFrame:
    """Assign each excerpt to the tile identified by its group and the ``place`` columns.

    ``asks`` marks the excerpts as queries, and ``answers`` marks them as sources.
    """
    role_cols = lit(asks).alias("asks"), lit(answers).alias("answers")
    tile_id = xxhash64("group", *place).alias("tile")
    return excerpts.select(
        tile_id, *role_cols, *KEY, "member", "known", "word", "start", "text"
    )


def _search(tiles: DataFrame, rule: PassageRule) -> DataFrame:
    """Return passage rows, plus marker rows that only identify a fully covered ``member``."""
    partitioned = tiles.repartition(
        settings.get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    ordered = partitioned.sortWithinPartitions("tile", *KEY, "word")
    return _map_to_rows(
        ordered, partial(_search_tiles, rule=rule), f"{_PASSAGES}, member long"
    )


def _build_tiles(queries: DataFrame, sources: DataFrame) -> DataFrame:
    """Build tiles by replicating each source ``block`` to every query ``chunk`` that references it."""
    tile_keys = queries.select("group", "block", "chunk").distinct()
    replicated = lookup_join(sources.drop("chunk"), tile_keys, ["group", "block"])
    return _assign_tile(queries, "block", "chunk", asks=True, answers=False).union(
        _assign_tile(replicated, "block", "chunk", asks=False, answers=True)
    )


def _assign_chunks(excerpts: DataFrame) -> DataFrame:
    """Add the inclusive running size per group (``upto``) and a tile-sized ``chunk`` index."""
    ordered = OrderedGroups.of(excerpts, ["group"], [*KEY, "word"])
    with_running_size = ordered.with_values(upto=running_sum("size")).rows
    return with_running_size.withColumn(
        "chunk", expr(f"(upto - size) div {_TILE_BYTES}")
    )


def _get_unresolved_members(members: DataFrame, found: DataFrame) -> DataFrame:
    """Return members that may still gain passages from later sources, with their ``known`` passages.

    A group is identified by the rank of its earliest possible source, so a passage from an even
    earlier source is final.
    """
    pending = lookup_join(
        members, found.select("member").dropna(), ["member"], "left_anti"
    )
    with_known = lookup_join(
        pending.drop("known"), _group_by_document(found, _KNOWN, "known"), KEY, "left"
    )
    overlaps = "p -> p.word < word + n_words and p.word + p.n_words > word"
    covers = "p.word <= word and p.word + p.n_words >= word + n_words"
    with_overlapping = with_known.withColumn(
        "known", expr(f"filter(known, {overlaps})")
    )
    return with_overlapping.where(
        f"exists(known, p -> p.source_rank < `group` and {covers}) is not true"
    )


def _search_large_groups(
    excerpts: DataFrame, found: DataFrame, rule: PassageRule, save: Save
) -> DataFrame:
    """Extend ``found`` by searching each group's head, then its later blocks for uncovered words."""
    members = save(
        _assign_chunks(excerpts).withColumn("member", monotonically_increasing_id())
    )
    in_head = expr(f"upto - size < {_HEAD_BYTES}")
    all_members = members.withColumn("block", lit(0))
    found = found.union(
        save(_search(_build_tiles(all_members, all_members.where(in_head)), rule))
    )
    pending = tail = members.where(~in_head).withColumnRenamed("chunk", "block")
    (last_block,), low, high = tail.agg(F.max("block")).first(), 0, _FIRST_REACH
    while last_block is not None and low <= last_block:
        pending = _get_unresolved_members(
            pending.where(f"block >= {low}").drop("upto", "chunk"), found
        )
        pending = save(_assign_chunks(pending))
        blocks = explode(expr(f"sequence({low}L, least(block, {high - 1}))"))
        sources = tail.where(col("block").between(low, high - 1))
        tiles = _build_tiles(pending.withColumn("block", blocks), sources)
        found = found.union(save(_search(tiles, rule)))
        low = high
        high = high * _REACH_GROWTH
    return found


def _group_by_document(found: DataFrame, fields: list[str], name: str) -> DataFrame:
    passages_col = sort_array(collect_set(struct(*fields))).alias(name)
    return found.where("member is null").groupBy(*KEY).agg(passages_col)


def _passage_sort_key(passage: dict[str, int]) -> tuple[int, ...]:
    return passage["source_rank"], passage["source_hash"], -passage["n_words"]


def _drop_covered_passages(batches: _Batches) -> Iterator[tuple]:
    """Yield each document's ``passages`` not already covered, by earliest source and then longest."""
    for docs in batches:
        for key, doc_passages in zip(_keys(docs), docs["passages"]):
            passages = sorted(doc_passages.as_py(), key=_passage_sort_key)
            spans = [slice(p["word"], p["word"] + p["n_words"]) for p in passages]
            covered = np.zeros(max(span.stop for span in spans), bool)
            for passage, span in zip(passages, spans):
                if not covered[span].all():
                    covered[span] = True
                    yield *key, *passage.values()


def _materialize_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    with scratch_tables(texts.sparkSession) as save:
        excerpts = build_grouped_excerpts(texts, rule, save).selectExpr(
            "*",
            f"bigint(length(text)) + {ROW_OVERHEAD_BYTES} as size",
            "bigint(null) as member",
            f"cast(null as array<struct<{', '.join(f'{name} long' for name in _KNOWN)}>>) as known",
        )
        group_sizes = excerpts.groupBy("group").agg(F.sum("size").alias("size"))
        is_large = col("size") > _HEADS_PER_SMALL_GROUP * _HEAD_BYTES
        large_groups = LookupTable(group_sizes.where(is_large).select("group"))
        small_group_rows = large_groups.join(excerpts, ["group"], "left_anti")
        found = save(
            _search(_assign_tile(small_group_rows, asks=True, answers=True), rule)
        )
        if large_groups.row_count:
            large_group_rows = large_groups.join(excerpts, ["group"], "left_semi")
            found = _search_large_groups(large_group_rows, found, rule, save)
        by_document = _group_by_document(found, _PASSAGE, "passages")
        return save_table(_map_to_rows(by_document, _drop_covered_passages, _PASSAGES))


def find_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return one row per passage duplicated from an earlier document. Passages may overlap.

    A passage spans bytes ``start`` to ``end`` of ``doc_id`` and contains ``n_words`` words. It
    differs by ``n_edits`` edits from the text at word offset ``source_word`` in ``source_id``.
    """
    return _materialize_passages(select_keyed_texts(docs), rule).select(
        rank_to_doc_id("doc_rank").alias("doc_id"),
        *("start", "end", "n_words", "n_edits"),
        rank_to_doc_id("source_rank").alias("source_id"),
        "source_word",
    )


def remove_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Remove passages duplicated from earlier documents, keeping the original occurrence.

    Returns each row's ``doc_id``, removed byte ``spans``, ``n_removed`` byte count, ``source_ids``
    and remaining ``text``. Null text becomes an empty string. Repetition within a document or
    between duplicate rows is not removed. Null ids sort last.
    """
    texts = select_keyed_texts(docs)
    removals = (
        _materialize_passages(texts, rule)
        .groupBy(*KEY)
        .agg(
            merge_spans("start", "end").alias("spans"),
            sort_array(collect_set(rank_to_doc_id("source_rank"))).alias("source_ids"),
        )
    )
    with_spans = lookup_join(texts, removals, KEY, "left").withColumns(
        {name: coalesce(name, array()) for name in ("spans", "source_ids")}
    )
    return with_spans.select(
        rank_to_doc_id("doc_rank").alias("doc_id"),
        "spans",
        total_span_length("spans").alias("n_removed"),
        "source_ids",
        remove_byte_spans("text", "spans").cast("string").alias("text"),
    )
