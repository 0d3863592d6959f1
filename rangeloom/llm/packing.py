"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into groups of a few million tokens. Each group has the same
length distribution as the corpus, so packing per group is about as efficient as packing globally
and shuffles the texts only once. See `rangeloom.llm.corpus` for how edge-case rows are handled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    transform,
    xxhash64,
)

from rangeloom import settings
from rangeloom.functions.columns import total
from rangeloom.llm.arrays import ROW_OVERHEAD_BYTES, runs, slices, start_offsets
from rangeloom.llm.corpus import KEY, rank_to_doc_id, select_keyed_texts
from rangeloom.llm.tokens import (
    ByteLevelEncoder,
    Encoder,
    WorkerCachedEncoder,
    read_tokenizer,
)
from rangeloom.operators.skew import SALT, HotKeys

_SEQUENCES_PER_GROUP = 1 << 32
_ID_BYTES = 4
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Each sequence holds up to ``length`` tokens, and ``end_id`` is appended to every document.
    Only documents longer than a sequence are split, unless a group's padding fraction would exceed
    ``max_padding``. A group holds about ``group_bytes`` of text. Special token strings in a text
    are encoded as special tokens, or as ordinary text if ``escape_special`` is set.
    """

    length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    max_padding: float = 0.01
    group_bytes: int = 4 << 20
    seed: int = 0
    escape_special: bool = False


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with index ``doc``."""

    doc: int
    start: int
    length: int


class _TournamentTree:
    """A max tournament tree over the remaining capacity of each bin."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._leaves = 1 << num_bins.bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough capacity and return that bin's index."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bin_idx = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_idx


def first_fit_decreasing(pieces: Sequence[Piece], capacity: int) -> list[list[Piece]]:
    """Assign each piece, longest first, to the first bin with enough remaining capacity."""
    tree = _TournamentTree(len(pieces), capacity)
    bins: list[list[Piece]] = [[] for _ in pieces]
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bins[tree.place(piece.length)].append(piece)
    return [bin_pieces for bin_pieces in bins if bin_pieces]


def _total_tokens(pieces: Sequence[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _reduce_padding(
    bins: list[list[Piece]], config: PackingConfig
) -> list[list[Piece]]:
    """Split the emptiest bins across the others' free space to meet ``max_padding`` if possible."""
    min_bins = sum(map(_total_tokens, bins)) / config.length
    excess_bins = len(bins) - max(
        math.ceil(min_bins), int(min_bins / (1 - config.max_padding))
    )
    if excess_bins <= 0:
        return bins
    bins = sorted(bins, key=_total_tokens)
    unassigned = list(chain.from_iterable(bins[:excess_bins]))
    retained_bins = bins[excess_bins:]
    for pieces in retained_bins:
        remaining = config.length - _total_tokens(pieces)
        while remaining and unassigned:
            doc_idx, start, length = unassigned.pop()
            if length > remaining:
                unassigned.append(Piece(doc_idx, start + remaining, length - remaining))
            pieces.append(Piece(doc_idx, start, min(length, remaining)))
            remaining -= pieces[-1].length
    return retained_bins


def _pack_group(
    docs: pa.RecordBatch,
    first_sequence_id: int,
    encoder: Encoder,
    config: PackingConfig,
) -> pa.RecordBatch:
    token_ids, token_counts = encoder.encode(docs["text"])
    token_ids, token_counts = (
        np.insert(token_ids, np.cumsum(token_counts), config.end_id),
        token_counts + 1,
    )
    pieces = [
        Piece(doc_idx, start, min(count - start, config.length))
        for doc_idx, count in enumerate(token_counts.tolist())
        for start in range(0, count, config.length)
    ]
    bins = _reduce_padding(first_fit_decreasing(pieces, config.length), config)
    doc_idx, start, length = np.array(list(chain.from_iterable(bins))).T
    pieces_per_bin, tokens_per_bin = np.array(
        [(len(bin_pieces), _total_tokens(bin_pieces)) for bin_pieces in bins]
    ).T
    offset = start_offsets(length) - np.repeat(
        start_offsets(tokens_per_bin), pieces_per_bin
    )

    padded = np.full(len(bins) * config.length, config.pad_id, "<u4")
    targets = np.repeat(np.arange(len(bins)) * config.length, pieces_per_bin) + offset
    for source, target, count in zip(
        start_offsets(token_counts)[doc_idx] + start, targets, length
    ):
        padded[target : target + count] = token_ids[source : source + count]
    piece_metadata = pa.StructArray.from_arrays(
        [docs["doc_id"].take(doc_idx), start, length, token_counts[doc_idx], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    list_offsets = np.cumsum(np.append(0, pieces_per_bin), dtype=np.int32)
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(bins)),
            "n_tokens": tokens_per_bin,
            "ids": pa.array([row.tobytes() for row in padded.reshape(len(bins), -1)]),
            "pieces": pa.ListArray.from_arrays(list_offsets, piece_metadata),
        }
    )


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group, or several for an oversized group. Input must be sorted by group."""
    parts = (
        batch.slice(start, size)
        for batch in slices(batches)
        for start, size in zip(*runs(batch["group"].to_numpy()))
    )
    for _, group_parts in groupby(parts, lambda part: part["group"][0].as_py()):
        buffer: list[pa.RecordBatch] = []
        for part in group_parts:
            if sum(buffered.nbytes for buffered in buffer) > max_bytes:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(part)
        yield pa.concat_batches(buffer)


def pack_sequences(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are ``sequence_id``, ``n_tokens`` (excluding padding), ``ids`` (padded token ids as
    little-endian 32-bit integers) and ``pieces``. A piece covers ``length`` of the ``doc_tokens``
    tokens in ``doc_id``, beginning at ``start`` in the document and at ``offset`` in the sequence.

    Every token of every row belongs to exactly one piece, so duplicate rows are each packed, and a
    null or empty text produces only the end token. Pieces of equal length follow the random
    document order determined by the seed. Sequence ids are unique but not consecutive.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer_path)
    encoder = WorkerCachedEncoder(
        spark, ByteLevelEncoder, tokenizer_definition, config.escape_special
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for group in _iter_group_chunks(batches, 2 * config.group_bytes):
            next_id = max(next_id, group["group"][0].as_py() * _SEQUENCES_PER_GROUP)
            sequences = _pack_group(group, next_id, encoder.get(), config)
            next_id += len(sequences)
            yield sequences

    texts = select_keyed_texts(docs)
    (total_bytes,) = texts.agg(
        total(octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
    ).first()
    num_groups = max(math.ceil(total_bytes / config.group_bytes), 1)
    salted = HotKeys.find([texts], ["doc_rank"]).salt(texts, 0)
    shuffle_key = xxhash64(*KEY, SALT, lit(config.seed))
    grouped_docs = salted.select(
        pmod(shuffle_key, lit(num_groups)).cast("int").alias("group"),
        shuffle_key.alias("ticket"),
        rank_to_doc_id("doc_rank").alias("doc_id"),
        "text",
    )
    return (
        grouped_docs.repartitionById(
            min(num_groups, settings.get_shuffle_partitions(spark)), "group"
        )
        .sortWithinPartitions("group", "ticket")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and token ``ids``."""

    def with_ids(piece: Column) -> Column:
        start = piece["offset"] * _ID_BYTES + 1
        length = piece["length"] * _ID_BYTES
        return piece.withField("ids", substring("ids", start, length))

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))
