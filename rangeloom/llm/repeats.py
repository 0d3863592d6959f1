"""Find exact repeats of a minimum length using suffix arrays sharded by minimizer.

Suffixes with a long enough common prefix start with the same window, and so share a minimizer.
Texts are therefore split into overlapping *segments*, one per run of windows with the same
minimizer, and all segments for a minimizer go into the same suffix array. Three optimisations keep
the arrays small without missing any repeats:

1. Only positions are shuffled at first. Segments with a unique minimizer are never extracted.
2. Identical segments are deduplicated before the shuffle, and a salted join maps results back.
3. If a minimizer still has too many suffixes for one task, its segments are split again using
   longer n-grams, and finally whole windows.

Texts are compared as UTF-8 bytes, and repeats never cross document boundaries. See
`rangeloom.llm.corpus` for how edge cases such as nulls and duplicate rows are handled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    md5,
    octet_length,
    struct,
    substring,
    transform,
    unhex,
)

from rangeloom import settings
from rangeloom.functions.columns import bind_once
from rangeloom.llm.arrays import (
    cuts,
    parent_indices,
    ranges,
    slices,
    start_offsets,
    taken,
    rebatch_by_key,
)
from rangeloom.llm.corpus import KEY, KEY_SCHEMA, rank_to_doc_id, select_keyed_texts
from rangeloom.llm.minimizers import MinimizerRuns, minimizer_runs, find_repeated_seeds
from rangeloom.llm.spans import remove_byte_spans, total_span_length, merge_spans
from rangeloom.llm.suffix_array import SuffixArray
from rangeloom.llm.words import Texts
from rangeloom.operators.skew import LookupTable, salted_join
from rangeloom.workspace import Save, save_table, scratch_tables

MIN_LENGTH = 100

# First occurrence of a segment or repeat in the corpus. With a length, it identifies a repeat.
FIRST_OCCURRENCE_COLUMNS = ["first_rank", "first_hash", "first_start"]
_FIRST_OCCURRENCE_SCHEMA = "first_rank long, first_hash long, first_start long"
# A group is open if an occurrence reaches the end of its segment and so may continue in the text.
_REPEAT_COLUMNS = [*FIRST_OCCURRENCE_COLUMNS, "length", "is_open"]


def _split_into_segments(texts: Texts, gram: int, window: int) -> MinimizerRuns:
    """Return minimizer runs, splitting runs in periodic text to at most ``window`` windows each."""
    runs = minimizer_runs(
        texts.symbols(), texts.starts, texts.lengths, gram=gram, window=window
    )
    segments_per_run = -(-runs.windows // window)
    run_idx = parent_indices(segments_per_run)
    offsets = ranges(0, segments_per_run) * window
    n_windows = np.minimum(runs.windows[run_idx] - offsets, window)
    starts = runs.start[run_idx] + offsets
    return MinimizerRuns(
        runs.text[run_idx], starts, n_windows, runs.key[run_idx], runs.recurs[run_idx]
    )


def _locate_segments(docs: pa.RecordBatch, gram: int, window: int) -> pa.RecordBatch:
    segments = _split_into_segments(Texts.of(docs["text"]), gram, window)
    columns = {
        "key": segments.key,
        "start": segments.start,
        "length": segments.windows + window - 1,
    }
    return pa.record_batch(
        taken(docs, KEY, segments.text) | columns | {"repeated": segments.recurs}
    )


def _refine_segments(
    batches: Iterator[pa.RecordBatch], gram: int, window: int
) -> Iterator[pa.RecordBatch]:
    for segments in slices(batches, "body"):
        texts = Texts.of(segments["body"])
        refined = _split_into_segments(texts, gram, window)
        starts = texts.starts[refined.text] + refined.start
        bounds = zip(starts.tolist(), (starts + refined.windows + window - 1).tolist())
        columns = taken(
            segments, ["holder", "copies", *FIRST_OCCURRENCE_COLUMNS], refined.text
        )
        columns["first_start"] = columns["first_start"].to_numpy() + refined.start
        bodies = pa.array([texts.raw[start:end] for start, end in bounds], pa.binary())
        yield pa.record_batch(
            columns | {"start": refined.start, "key": refined.key, "body": bodies}
        )


def _outermost_span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of spans not contained in any other span."""
    order = np.lexsort((-lengths, starts))
    running_max_end = np.maximum.accumulate((starts + lengths)[order])
    return order[np.diff(running_max_end, prepend=0) > 0]


def _prune_below_open_intervals(
    repeats: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Drop descendants of open intervals, since they may be missing occurrences."""
    left_bounds, sizes, lengths = repeats.T
    open_idx = np.flatnonzero(suffix_lengths[left_bounds] == lengths)
    outer_idx = open_idx[
        _outermost_span_indices(left_bounds[open_idx], sizes[open_idx])
    ]
    max_lengths = suffix_lengths.copy()
    max_lengths[ranges(left_bounds[outer_idx], sizes[outer_idx])] = lengths[
        outer_idx
    ].repeat(sizes[outer_idx])
    return repeats[lengths <= max_lengths[left_bounds]]


def _find_innermost_intervals(
    suffix_idx: np.ndarray, first_idx: np.ndarray, prev_first_idx: np.ndarray
) -> np.ndarray:
    """Return the index of the longest repeat for each (suffix, first occurrence) pair.

    Inner intervals must precede outer ones. ``prev_first_idx`` is updated in place across calls.
    """
    _, longest = np.unique(
        suffix_idx * len(prev_first_idx) + first_idx, return_index=True
    )
    unseen = longest[prev_first_idx[suffix_idx[longest]] != first_idx[longest]]
    prev_first_idx[suffix_idx] = first_idx
    return unseen


def _scan(
    batches: Iterator[pa.RecordBatch], min_length: int, nested: bool
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences of maximal repeats. Input segments must be distinct and sorted by key."""
    for segments in rebatch_by_key(slices(batches, "body"), "key"):
        texts = Texts.of(segments["body"])
        suffixes = SuffixArray.of(texts, segments["copies"].to_numpy() > 1, min_length)
        buffer_offsets = texts.starts[suffixes.text] + suffixes.offset
        corpus_positions = {
            name: segments[name].to_numpy()[suffixes.text]
            for name in FIRST_OCCURRENCE_COLUMNS
        }
        corpus_positions["first_start"] += suffixes.offset
        corpus_order = np.lexsort(
            [corpus_positions[name] for name in reversed(FIRST_OCCURRENCE_COLUMNS)]
        )
        corpus_ranks = np.argsort(corpus_order)
        suffix_lengths = texts.lengths[suffixes.text] - suffixes.offset
        repeats = suffixes.maximal_repeats()
        if nested:
            repeats = _prune_below_open_intervals(repeats, suffix_lengths)
        prev_first_idx = np.full(len(corpus_order), -1)
        for chunk in cuts(repeats[:, 1], len(corpus_order) + 1):
            left_bounds, sizes, lengths = repeats[chunk].T
            suffix_idx = ranges(left_bounds, sizes)
            length = np.repeat(lengths, sizes)
            first_idx = corpus_order[
                np.minimum.reduceat(corpus_ranks[suffix_idx], start_offsets(sizes))
            ].repeat(sizes)
            text_idx = suffixes.text[suffix_idx]
            start = suffixes.offset[suffix_idx]
            is_open = np.repeat(suffix_lengths[left_bounds] == lengths, sizes)
            if nested:
                selected = _find_innermost_intervals(
                    suffix_idx, first_idx, prev_first_idx
                )
            else:
                selected = length == texts.lengths[text_idx]
                dup_idx = np.flatnonzero(
                    buffer_offsets[suffix_idx] != buffer_offsets[first_idx]
                )
                selected[
                    dup_idx[
                        _outermost_span_indices(
                            buffer_offsets[suffix_idx[dup_idx]], length[dup_idx]
                        )
                    ]
                ] = True
            yield pa.record_batch(
                taken(segments, ["segment"], text_idx[selected])
                | {
                    "offset": start[selected],
                    "length": length[selected],
                    "is_open": is_open[selected],
                }
                | {
                    name: values[first_idx[selected]]
                    for name, values in corpus_positions.items()
                }
            )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeats that are maximal within segments.

    If ``nested`` is false, occurrences that cover no additional repeated bytes may be omitted.
    """

    min_length: int
    nested: bool
    save: Save

    def in_documents(self, texts: DataFrame) -> DataFrame:
        """Return one row per occurrence: the document key, ``start`` offset and repeat group."""
        gram_sizes = [
            -(-self.min_length // 3),
            -(-self.min_length * 4 // 5),
            self.min_length,
        ]
        locate = partial(_locate_segments, gram=gram_sizes[0], window=self.min_length)
        positions = self.save(
            find_repeated_seeds(
                texts, locate, f"{KEY_SCHEMA}, key long, start long, length long"
            )
            .groupBy(*KEY)
            .agg(collect_set(struct("key", "start", "length")).alias("places"))
        )
        with_bodies = bind_once(
            col("text").cast("binary"),
            lambda text_bytes: transform(
                "places",
                lambda span: span.withField(
                    "body", substring(text_bytes, span["start"] + 1, span["length"])
                ),
            ),
        )
        extracted = (
            texts.dropDuplicates(KEY)
            .join(positions, KEY)
            .select(*KEY, inline(with_bodies))
        )
        raw_segments = extracted.select(
            struct(*KEY).alias("holder"),
            lit(1).alias("copies"),
            *(
                col(name).alias(alias)
                for name, alias in zip([*KEY, "start"], FIRST_OCCURRENCE_COLUMNS)
            ),
            "start",
            "key",
            "body",
        )
        return self._in_pieces(raw_segments, gram_sizes[1:]).select(
            "holder.*", "start", *_REPEAT_COLUMNS
        )

    def _in_pieces(
        self, raw_segments: DataFrame, next_gram_sizes: Sequence[int]
    ) -> DataFrame:
        """Return occurrences keyed by ``holder``, each segment's parent document or segment."""
        digest = unhex(md5("body"))
        raw_segments = self.save(raw_segments).withColumn("segment", digest)
        deduplicated = raw_segments.groupBy("key", "body").agg(
            F.min(struct(*FIRST_OCCURRENCE_COLUMNS)).alias("first"),
            F.sum("copies").alias("copies"),
        )
        segments = self.save(deduplicated.select("key", "body", "copies", "first.*"))
        occurrences = self.save(
            self._in_segments(segments.withColumn("segment", digest), next_gram_sizes)
        )
        joined = salted_join(
            raw_segments.select("segment", "holder", "start"), occurrences, ["segment"]
        )
        return joined.select(
            "holder", expr("start + offset as start"), *_REPEAT_COLUMNS
        )

    def _in_segments(
        self, segments: DataFrame, next_gram_sizes: Sequence[int]
    ) -> DataFrame:
        if not next_gram_sizes:
            return self._scan(segments)
        # A segment has at most min_length suffixes.
        max_segments = (
            settings.get_hot_group_threshold(segments.sparkSession) // self.min_length
        )
        key_counts = segments.groupBy("key").count()
        hot_keys = LookupTable(
            key_counts.where(col("count") > max_segments).select("key")
        )
        if not hot_keys.row_count:
            return self._scan(segments)
        hot_segments = hot_keys.join(segments, ["key"], "left_semi").withColumnRenamed(
            "segment", "holder"
        )
        refined = hot_segments.mapInArrow(
            partial(_refine_segments, gram=next_gram_sizes[0], window=self.min_length),
            f"holder binary, copies long, {_FIRST_OCCURRENCE_SCHEMA}, start long, key long, body binary",
        )
        hot_occurrences = self._in_pieces(refined, next_gram_sizes[1:]).toDF(
            "segment", "offset", *_REPEAT_COLUMNS
        )
        return self._scan(hot_keys.join(segments, ["key"], "left_anti")).unionByName(
            hot_occurrences
        )

    def _scan(self, segments: DataFrame) -> DataFrame:
        partitioned = segments.repartition(
            settings.get_shuffle_partitions(segments.sparkSession), "key"
        )
        return partitioned.sortWithinPartitions("key").mapInArrow(
            partial(_scan, min_length=self.min_length, nested=self.nested),
            f"segment binary, offset long, length long, is_open boolean, {_FIRST_OCCURRENCE_SCHEMA}",
        )


def find_repeats_in_segments(
    texts: DataFrame, min_length: int, save: Save
) -> DataFrame:
    """Find all occurrences in keyed ``texts`` of repeats that are maximal within segments.

    Each row has the document key, ``start`` offset, and the repeat's `FIRST_OCCURRENCE_COLUMNS`
    and ``length``. It also represents shorter groups with the same first occurrence, and may be
    duplicated. If the repeat ``is_open``, longer repeats with it as a prefix are omitted.
    """
    return _RepeatFinder(min_length, True, save).in_documents(texts)


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier.

    Keeps the first occurrence of each repeat group; occurrences may overlap. Returns each row's
    ``doc_id``, ``n_bytes``, the maximal removed ``spans``, ``n_removed`` and the ``kept`` bytes,
    which are binary because a span may end mid-character. Nothing is removed from null, empty or
    short texts. Duplicate rows do not count as repeats of each other, and null ids sort last.
    """
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as save:
        occurrences = _RepeatFinder(min_length, False, save).in_documents(texts)
        duplicates = occurrences.where(
            array(*KEY, "start") != array(*FIRST_OCCURRENCE_COLUMNS)
        )
        spans = merge_spans("start", col("start") + col("length"))
        removals = save_table(duplicates.groupBy(*KEY).agg(spans.alias("spans")))
    texts_with_spans = salted_join(texts, removals, KEY, "left")
    return texts_with_spans.withColumn("spans", coalesce("spans", array())).select(
        rank_to_doc_id("doc_rank").alias("doc_id"),
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        total_span_length("spans").alias("n_removed"),
        remove_byte_spans("text", "spans").alias("kept"),
    )
