"""Align the tokens of two tokenizers and count co-occurrences of their token ids.

Tokenizer A is byte-level and B is a SentencePiece model. Both encode each text with a leading space
and treat special tokens as plain text. The token boundaries they share split the tokens into
*groups* (see `rangeloom.llm.token_groups`). A *link* is a pair of an A token and a B token in the
same group. Links can be used to transfer embeddings, labels or teacher predictions from one
vocabulary to the other.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    shiftleft,
)

from rangeloom import settings
from rangeloom.llm.arrays import to_binary_array, flatten_bytes, runs, slices
from rangeloom.llm.corpus import null_to_empty
from rangeloom.llm.token_groups import (
    ID_BITS,
    AlignedTokenGroups,
    Side,
    find_shared_boundaries,
)
from rangeloom.llm.tokens import (
    DEFAULT_PIECE_MODEL,
    ByteLevelEncoder,
    Encoder,
    WorkerCachedEncoder,
    PieceEncoder,
    prepend_space,
    read_tokenizer,
)
from rangeloom.operators.skew import salted_join
from rangeloom.workspace import save_table, scratch_tables

_Batches = Iterator[pa.RecordBatch]

_TOKENS = ["a_ids", "a_closes", "b_ids", "b_closes"]
_PAIR_BITS = 2 * ID_BITS
# Task memory per broadcast pair: its ids, count, flag and hash table entry.
_BYTES_PER_PAIR = 40


def _align(
    texts: pa.Array, a_encoder: Encoder, b_encoder: Encoder
) -> AlignedTokenGroups:
    if max(len(a_encoder.vocabulary), len(b_encoder.vocabulary)) > 1 << ID_BITS:
        raise ValueError(f"a vocabulary has more than 2^{ID_BITS} ids")
    prefixed = prepend_space(texts)
    is_valid, encoded = pc.binary_length(texts).to_numpy() > 0, []
    for encoder, (ids, counts) in (
        (a_encoder, a_encoder.encode(prefixed)),
        (b_encoder, b_encoder.encode(texts)),
    ):
        data, offsets = flatten_bytes(encoder.vocabulary.take(ids))
        decoded = to_binary_array(data, offsets[np.append(0, np.cumsum(counts))])
        is_valid &= pc.equal(decoded, prefixed.cast(decoded.type)).to_numpy(
            zero_copy_only=False
        )
        encoded.append((ids, np.diff(offsets), counts))
    token_masks = [np.repeat(is_valid, counts) for _, _, counts in encoded]
    ids = [side_ids[mask] for (side_ids, _, _), mask in zip(encoded, token_masks)]
    ends = [np.cumsum(sizes[mask]) for (_, sizes, _), mask in zip(encoded, token_masks)]
    counts = [side_counts * is_valid for _, _, side_counts in encoded]
    return AlignedTokenGroups(
        *map(Side, ids, find_shared_boundaries(*ends, *counts), counts)
    )


def align_tokens(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Align each text, returning ``doc_id``, ``a_ids``, ``a_closes``, ``b_ids`` and ``b_closes``.

    Ids are packed as little-endian 32-bit integers. ``closes`` has one byte per token, set to 1 for
    that side's last token in each group. A text yields no tokens if it is null or empty, or if it
    does not round-trip exactly through both tokenizers. Texts are never truncated. Rows are
    processed independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    spark, escape_special = docs.sparkSession, True
    a_encoder = WorkerCachedEncoder(
        spark, ByteLevelEncoder, read_tokenizer(a_path), escape_special
    )
    b_encoder = WorkerCachedEncoder(
        spark, PieceEncoder, read_tokenizer(b_path, DEFAULT_PIECE_MODEL)
    )

    def align_batches(batches: _Batches) -> _Batches:
        for batch in slices(batches):
            groups = _align(batch["text"], a_encoder.get(), b_encoder.get())
            columns = [batch["doc_id"], *groups.a.columns(), *groups.b.columns()]
            yield pa.record_batch(columns, ["doc_id", *_TOKENS])

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        align_batches,
        ", ".join(["doc_id long", *(f"{name} binary" for name in _TOKENS)]),
    )


def _decode_alignments(
    batches: _Batches,
) -> Iterator[tuple[pa.RecordBatch, AlignedTokenGroups]]:
    for batch in slices(batches, "a_ids"):
        yield batch, AlignedTokenGroups(
            *(Side.of(batch[f"{side}_ids"], batch[f"{side}_closes"]) for side in "ab")
        )


def _count_docs_per_pair(batches: _Batches) -> _Batches:
    for _, groups in _decode_alignments(batches):
        text_idx, pair_keys, _ = groups.links()
        doc_pair_keys = np.sort((text_idx << _PAIR_BITS) | pair_keys)
        sorted_pairs = np.sort(
            doc_pair_keys[runs(doc_pair_keys)[0]] & ((1 << _PAIR_BITS) - 1)
        )
        run_starts, doc_counts = runs(sorted_pairs)
        yield pa.record_batch({"pair": sorted_pairs[run_starts], "n_docs": doc_counts})


def count_linked_ids(alignments: DataFrame) -> DataFrame:
    """Return the document frequency ``n_docs`` of each linked (``a_id``, ``b_id``) pair.

    ``is_best`` flags the most frequent pairs for each ``a_id``, including ties. Counts are
    pre-aggregated within each task, so frequent pairs do not cause skew.
    """
    partial_counts = alignments.select(*_TOKENS).mapInArrow(
        _count_docs_per_pair, "pair long, n_docs long"
    )
    pair_counts = (
        partial_counts.groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .selectExpr(
            f"int(pair >> {ID_BITS}) as a_id",
            f"int(pair % {1 << ID_BITS}) as b_id",
            "n_docs",
        )
    )
    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    return pair_counts.withColumn("is_best", col("n_docs") == max_count)


def _min_count_for_broadcast(pair_counts: DataFrame) -> int:
    """Return the smallest power of two such that pairs with at least that count fit a broadcast."""
    capacity = settings.broadcast_bytes(pair_counts.sparkSession) // _BYTES_PER_PAIR
    histogram = pair_counts.groupBy(length(F.bin("n_docs"))).count().collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        if (capacity := capacity - n_pairs) < 0:
            return 1 << bit_length
    return 1


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact sum of the values between each pair of consecutive offsets."""
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def _score_common_links(
    alignments: DataFrame,
    common_pairs: DataFrame,
    labels: Mapping[str, Callable[[AlignedTokenGroups], list[str]]],
) -> DataFrame:
    """Compute each row's totals over ``common_pairs`` and list its other links in ``rare``."""
    table = common_pairs.toArrow()
    lookup_broadcast = alignments.sparkSession.sparkContext.broadcast(
        [table[name].to_numpy() for name in ("pair", "n_docs", "is_best")]
    )

    def score_batches(batches: _Batches) -> _Batches:
        lookup_keys, *stats = lookup_broadcast.value
        # Missing pairs get index -1, which selects the appended zero.
        index, (n_docs, is_best) = pd.Index(lookup_keys), (
            np.append(stat, 0) for stat in stats
        )
        for batch, groups in _decode_alignments(batches):
            text_idx, pair_keys, link_counts = groups.links()
            lookup_idx = index.get_indexer(pair_keys)
            row_bounds = np.arange(len(batch) + 1)
            offsets = np.searchsorted(text_idx, row_bounds)
            rare_idx = np.flatnonzero(lookup_idx < 0)
            rare_links = pa.StructArray.from_arrays(
                [pair_keys[rare_idx], link_counts[rare_idx]], ["pair", "links"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": groups.a.counts,
                    "n_b": groups.b.counts,
                    "n_groups": groups.per_text(),
                    "n_links": _segment_sums(link_counts, offsets),
                    "n_best": _segment_sums(link_counts * is_best[lookup_idx], offsets),
                    "count_sum": _segment_sums(
                        link_counts * n_docs[lookup_idx], offsets
                    ),
                    **{
                        name: pa.array(label_fn(groups), pa.string())
                        for name, label_fn in labels.items()
                    },
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_idx, offsets), rare_links
                    ),
                }
            )

    numeric_columns = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    columns = [
        *(f"{name} long" for name in numeric_columns),
        *(f"{name} string" for name in labels),
    ]
    schema = ", ".join([*columns, "rare array<struct<pair long, links long>>"])
    return alignments.select("doc_id", *_TOKENS).mapInArrow(score_batches, schema)


def score_links(
    alignments: DataFrame,
    pair_counts: DataFrame,
    **labels: Callable[[AlignedTokenGroups], list[str]],
) -> DataFrame:
    """Score each aligned row's links by frequency, using the saved output of `count_linked_ids`.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is flagged ``is_best``) and ``count_sum`` (``n_docs`` summed over all links).
    Rows without tokens get zeros, and pairs missing from ``pair_counts`` add nothing to the scores.
    Each entry in ``labels`` adds a string column, computed from the groups in the same pass.

    The most frequent pairs are looked up in a broadcast table, up to the broadcast size limit. The
    remaining links get their counts through a salted join.
    """
    pair_key = shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")
    pair_counts = pair_counts.select(pair_key.alias("pair"), "n_docs", "is_best")
    min_count = _min_count_for_broadcast(pair_counts)
    scored = _score_common_links(
        alignments, pair_counts.where(col("n_docs") >= min_count), labels
    )
    if min_count == 1:
        return save_table(scored.drop("rare"))
    with scratch_tables(alignments.sparkSession) as save:
        scored = save(scored.withColumn("row", monotonically_increasing_id()))
        rare_links = scored.select("row", inline("rare"))
        rare_totals = (
            salted_join(
                rare_links, pair_counts.where(col("n_docs") < min_count), ["pair"]
            )
            .groupBy("row")
            .agg(
                expr("sum(if(is_best, links, 0)) as more_n_best"),
                expr("sum(links * n_docs) as more_count_sum"),
            )
        )
        combined = (
            scored.drop("rare")
            .join(rare_totals.hint("merge"), "row", "left")
            .withColumns(
                {
                    name: expr(f"{name} + coalesce(more_{name}, 0)")
                    for name in ("n_best", "count_sum")
                }
            )
        )
        return save_table(combined.drop(*rare_totals.columns))
