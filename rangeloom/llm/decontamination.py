"""Benchmark contamination detection using a positional index of the corpus.

A benchmark is a table with ``item_id`` and ``text`` columns. Each item is split into sliding
*windows* of ``window_words`` words; a shorter, non-empty item is a single window. No Python runs
on the executors. See `rangeloom.llm.corpus` for how nulls and duplicate rows are handled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from rangeloom.functions.columns import bind_once
from rangeloom.llm.corpus import KEY, filter_by_keys, rank_to_doc_id, key_columns
from rangeloom.llm.phrase_index import PhraseIndex, build_postings, tokenize_words
from rangeloom.llm.spans import total_span_length, merge_spans
from rangeloom.operators.skew import LookupTable, lookup_join
from rangeloom.workspace import Save, save_table, scratch_tables

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one (``item_id``, ``phrase``) row for each distinct window of each item."""

    def build_windows(words: Column) -> Column:
        n_windows = greatest(size(words) - window_words + 1, lit(1))
        return transform(
            sequence(lit(1), n_windows), lambda i: F.slice(words, i, window_words)
        )

    phrases = explode(bind_once(tokenize_words("text"), build_windows)).alias("phrase")
    return benchmark.select("item_id", phrases).where(size("phrase") > 0).distinct()


def _build_phrase_index(docs: DataFrame, windows: DataFrame, save: Save) -> PhraseIndex:
    return PhraseIndex(
        save(build_postings(docs, windows.select(explode("phrase").alias("term"))))
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched word ``spans``, ``n_hit`` and ``item_ids`` per row.

    A word is a hit if it is part of a window match. Matches are exact unless ``slop`` is set (see
    `PhraseIndex.search`). Null and empty texts have no words, in either input. Items with the same
    id count as one. Items with a null id still produce hits, but are omitted from ``item_ids``.
    """
    with scratch_tables(docs.sparkSession) as save:
        windows = save(benchmark_windows(benchmark, window_words))
        index = _build_phrase_index(docs, windows, save)
        matches = save(index.search(windows, slop, save))
        spans = matches.groupBy(*KEY).agg(merge_spans("start", "end").alias("spans"))
        item_hits = lookup_join(matches.select("phrase", *KEY), windows, ["phrase"])
        items = item_hits.groupBy(*KEY).agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        annotated = lookup_join(
            index.documents(), spans.join(items, KEY), KEY, "left"
        ).withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        doc_id = rank_to_doc_id("doc_rank").alias("doc_id")
        n_hit = total_span_length("spans").alias("n_hit")
        return save_table(
            annotated.select(doc_id, "n_words", "spans", n_hit, "item_ids")
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows in which `measure_contamination` finds a hit, leaving the rest unchanged."""
    with scratch_tables(docs.sparkSession) as save:
        windows = save(benchmark_windows(benchmark, window_words))
        matches = _build_phrase_index(docs, windows, save).search(windows, slop, save)
        contaminated_keys = save_table(matches.select(*KEY).distinct())
    return filter_by_keys(
        docs, LookupTable(contaminated_keys), key_columns(), "left_anti"
    )
