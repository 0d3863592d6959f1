"""Generate candidate groups of excerpts to compare by joining a corpus on shared seeds.

Seeds are deduplicated within each block of text and shuffled by hash. Seeds found in only one
document are dropped. The rest are joined back to their blocks with their *first rank*, the lowest
``doc_rank`` of any document that contains them.

Among the seeds that a passage shares with its source, one has the highest first rank, and each side
can find it independently. Every excerpt whose shared seeds are dense enough for a passage is
therefore assigned to the *group* keyed by their highest first rank. The seeds with that rank are
then removed, and the process repeats on the runs that are still dense. As a result, every passage
shares a group with its source. Frequent seeds have low first ranks, so they rarely set a group key.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rangeloom import settings
from rangeloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    parent_indices,
    ranges,
    runs,
    slices,
    taken,
)
from rangeloom.llm.corpus import KEY, KEY_SCHEMA
from rangeloom.llm.seed_index import PassageRule, find_candidate_runs, hash_kmers
from rangeloom.llm.words import Texts, Words
from rangeloom.workspace import Save, scratch_tables

_EXCERPTS = (
    f"{KEY_SCHEMA}, group long, word long, n_words long, start long, text binary"
)
_BLOCK_BYTES = 8 << 20
# Seeds take several times the space of their texts, so shuffle them in waves to limit disk usage.
_WAVES = 2

_Batches = Iterable[pa.RecordBatch]


def _group_batches_by(
    batches: _Batches, column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by an integer column, returning (key, batch slices) pairs."""
    chunks = (
        batch.slice(start, count)
        for batch in batches
        for start, count in zip(*runs(batch[column].to_numpy()))
    )
    return groupby(chunks, lambda chunk: chunk[column][0].as_py())


def _assign_block_ids(batches: _Batches) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 32
    total_bytes = 0
    for docs in slices(batches):
        yield docs.append_column(
            "block", pa.repeat(base_id + total_bytes // _BLOCK_BYTES, len(docs))
        )
        total_bytes += docs.nbytes


def _pack_by_destination(
    destinations: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack consecutive values with the same destination into one row of binary columns."""
    starts, _ = runs(destinations)
    bounds = np.append(starts, len(destinations))
    packed = {
        name: to_binary_array(values, bounds).cast(pa.binary())
        for name, values in columns.items()
    }
    return {"to": pa.array(destinations[starts], pa.int64()), **packed}


def _unpack_column(column: pa.Array, dtype: type) -> np.ndarray:
    return flatten_bytes(column)[0].copy().view(dtype)


def _emit_block_seeds(
    batches: _Batches, width: int, wave: int, buckets: int
) -> _Batches:
    """Yield each block's distinct seeds by bucket, with their block-local first rank and shared flag."""
    for block_id, chunks in _group_batches_by(batches, "block"):
        docs = pa.concat_batches(list(chunks))
        words = Words.of(Texts.of(docs["text"]))
        positions, seeds = hash_kmers(words.hashes, words.counts, width)
        wave_indices = np.flatnonzero((seeds >> 1) % _WAVES == wave)
        order = wave_indices[np.argsort(seeds[wave_indices])]
        seeds = seeds[order]
        doc_indices = parent_indices(words.counts)[positions[order]]
        starts, _ = runs(seeds)
        columns = _pack_by_destination(
            (seeds[starts] >> 32) * buckets >> 32,
            seeds=seeds[starts],
            holders=np.minimum.reduceat(
                docs["doc_rank"].to_numpy()[doc_indices], starts
            ),
            shared=np.minimum.reduceat(doc_indices, starts)
            < np.maximum.reduceat(doc_indices, starts),
        )
        yield pa.record_batch(
            {**columns, "block": pa.repeat(block_id, len(columns["to"]))}
        )


def _resolve_shared_seeds(batches: _Batches) -> _Batches:
    """Yield each block's seeds that occur in multiple documents, with their global first ranks."""
    for _, chunks in _group_batches_by(batches, "to"):
        bucket = pa.concat_batches(list(chunks))
        seeds = _unpack_column(bucket["seeds"], np.uint64)
        bounds = flatten_bytes(bucket["shared"])[1]
        order = np.argsort(seeds)
        starts, counts = runs(seeds[order])
        first_ranks = _unpack_column(bucket["holders"], np.int64)
        is_shared = _unpack_column(bucket["shared"], bool)
        first_ranks[order] = np.repeat(
            np.minimum.reduceat(first_ranks[order], starts), counts
        )
        is_shared[order] |= np.repeat(counts > 1, counts)
        block_ids = np.repeat(bucket["block"].to_numpy(), np.diff(bounds))
        yield pa.record_batch(
            _pack_by_destination(
                block_ids[is_shared],
                seeds=seeds[is_shared],
                holders=first_ranks[is_shared],
            )
        )


def _extract_block_excerpts(
    docs: pa.RecordBatch,
    shared_seeds: pd.Index,
    first_ranks: np.ndarray,
    rule: PassageRule,
) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(docs["text"])
    words = Words.of(texts)
    positions, seeds = hash_kmers(words.hashes, words.counts, rule.seed_words)
    seed_idx = shared_seeds.get_indexer(seeds)
    positions = positions[seed_idx >= 0]
    ranks = first_ranks[seed_idx[seed_idx >= 0]]
    word_to_doc = parent_indices(words.counts)
    while len(positions):
        starts, counts = find_candidate_runs(word_to_doc[positions], positions, rule)
        first_word = positions[starts]
        last_word = positions[starts + counts - 1] + rule.seed_words - 1
        dense_indices = ranges(starts, counts)
        doc_indices = word_to_doc[first_word]
        positions = positions[dense_indices]
        ranks = ranks[dense_indices]
        max_ranks = np.maximum.reduceat(ranks, np.cumsum(counts) - counts)
        spans = map(
            slice, words.starts[first_word].tolist(), words.ends[last_word].tolist()
        )
        yield pa.record_batch(
            {
                **taken(docs, KEY, doc_indices),
                "group": max_ranks,
                "word": first_word - words.firsts[doc_indices],
                "n_words": last_word - first_word + 1,
                "start": words.starts[first_word] - texts.starts[doc_indices],
                "text": pa.array([texts.raw[span] for span in spans], pa.binary()),
            }
        )
        is_earlier = ranks < np.repeat(max_ranks, counts)
        positions = positions[is_earlier]
        ranks = ranks[is_earlier]


def _extract_excerpts(batches: _Batches, rule: PassageRule) -> _Batches:
    for _, chunks in _group_batches_by(batches, "to"):
        rows = pa.concat_batches(list(chunks))
        seed_rows = rows.filter(rows["seeds"].is_valid())
        # Deduplicate seeds, since a block read by two tasks receives some of them twice.
        seeds, unique_indices = np.unique(
            _unpack_column(seed_rows["seeds"], np.uint64), return_index=True
        )
        shared_seeds = pd.Index(seeds)
        first_ranks = _unpack_column(seed_rows["holders"], np.int64)[unique_indices]
        for docs in slices([rows.filter(rows["seeds"].is_null())]):
            yield from _extract_block_excerpts(docs, shared_seeds, first_ranks, rule)


def build_grouped_excerpts(
    texts: DataFrame, rule: PassageRule, save: Save
) -> DataFrame:
    """Return each excerpt's ``text``, ``group``, byte offset (``start``) and word offset (``word``)."""
    n_partitions = settings.get_shuffle_partitions(texts.sparkSession)

    def shuffle_by_destination(df: DataFrame) -> DataFrame:
        return df.repartition(
            min(n_partitions, 2 * n_blocks), "to"
        ).sortWithinPartitions("to")

    with scratch_tables(texts.sparkSession) as save_scratch:
        block_schema = f"{KEY_SCHEMA}, text string, block long"
        blocks = save_scratch(
            texts.dropDuplicates(KEY).mapInArrow(_assign_block_ids, block_schema)
        )
        n_blocks = max(blocks.select("block").distinct().count(), 1)
        seed_schema = "to long, seeds binary, holders binary"
        wave_results = []
        for wave in range(_WAVES):
            emit_seeds = partial(
                _emit_block_seeds, width=rule.seed_words, wave=wave, buckets=n_blocks
            )
            block_seeds = blocks.mapInArrow(
                emit_seeds, f"{seed_schema}, shared binary, block long"
            )
            wave_results.append(
                save_scratch(
                    shuffle_by_destination(block_seeds).mapInArrow(
                        _resolve_shared_seeds, seed_schema
                    )
                )
            )
        seeds_and_docs = reduce(DataFrame.union, wave_results).unionByName(
            blocks.withColumnRenamed("block", "to"), allowMissingColumns=True
        )
        return save(
            shuffle_by_destination(seeds_and_docs).mapInArrow(
                partial(_extract_excerpts, rule=rule), _EXCERPTS
            )
        )
