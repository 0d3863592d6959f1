"""Test the positional index and benchmark overlap against brute-force and SQL references."""

from collections import Counter
from hashlib import sha256
from itertools import combinations
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import lit

from rangeloom.llm.decontamination import drop_contaminated, measure_contamination
from rangeloom.llm.phrase_index import PhraseIndex, build_postings
from rangeloom.llm.queries import benchmark_overlap
from rangeloom.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from rangeloom.workspace import save_table
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_rows,
    plain_words,
    generate_text,
)
from tests.support import to_multiset, make_df

ITEMS_SCHEMA = "item_id long, text string"


def overlap_by_brute_force(rows, items, width):
    ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    results = Counter()
    for doc_id, text in rows:
        words = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        results[
            doc_id, len(words), len(matched_positions), tuple(sorted(matched_ids))
        ] += 1
    return results


def compute_overlap(spark, rows, items, width):
    results = measure_contamination(
        make_corpus_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA), width
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in results
    )


def test_frequent_words_and_overlapping_windows(strained):
    rng = Random(5)

    def random_text(max_words):
        return " ".join(rng.choices("a A b c É é".split(), k=rng.randint(0, max_words)))

    rows = [(n, random_text(40)) for n in range(40)]
    items = [(n, random_text(8)) for n in range(12)]
    assert compute_overlap(strained, rows, items, 4) == overlap_by_brute_force(
        rows, items, 4
    )


def test_edge_case_rows_and_benchmark_items(spark):
    tail = " ".join(generate_text("long", 30_000).split()[-10:])
    items = [
        (1, generate_text("twice", 25)),
        (1, generate_text("twice", 25)),
        (2, None),
        (3, "..."),
        (10, "ONE"),
    ]
    items += [
        (None, tail),
        (4, f"{generate_text('first of two', 9)} differs"),
        (5, generate_text("twice", 12)),
    ]
    expected = overlap_by_brute_force(make_edge_case_rows(), items, 10)
    assert compute_overlap(spark, make_edge_case_rows(), items, 10) == expected
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs_df, make_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        doc_id for doc_id, _, n_hit, _ in expected.elements() if not n_hit
    )


def test_empty_benchmark_has_no_overlap(spark):
    assert compute_overlap(spark, [(1, "some words")], [], 10) == {(1, 2, 0, ()): 1}


def test_proximity_search_on_saved_index(spark):
    texts = [
        "so the quick fox jumps",
        "the quick red fox jumps",
        "quick as the old grey fox jumps",
    ]
    docs_df = make_corpus_df(spark, enumerate([*texts, "the fox jumps"]))
    phrases_df = spark.range(1).select(
        lit("the quick fox jumps".split()).alias("phrase")
    )
    matches_df = PhraseIndex(save_table(build_postings(docs_df))).search(
        phrases_df, slop=1
    )
    assert sorted(
        matches_df.select("doc_rank", "start", "end", "distance").collect()
    ) == [
        (0, 1, 5, 0),
        (1, 0, 5, 1),
    ]


def find_matches_with_slop(words, phrase, slop):
    for start in range(len(words)):
        window = range(start + 1, min(start + len(phrase) + slop, len(words)))
        candidates = ((start, *rest) for rest in combinations(window, len(phrase) - 1))
        if ends := [
            indices[-1] + 1
            for indices in candidates
            if tuple(words[i] for i in indices) == phrase
        ]:
            yield start, min(ends), min(ends) - start - len(phrase)


@pytest.mark.parametrize(("slop", "frequent"), [(1, "a c"), (1, "b c"), (3, "a b")])
def test_proximity_search_matches_brute_force_regardless_of_rarest_term(
    spark, slop, frequent
):
    rng = Random(1)
    texts = [" ".join(rng.choices("abcx", k=rng.randint(0, 25))) for _ in range(30)]
    texts += ["a x b x c", f"{frequent} " * 200]
    phrases = [tuple(phrase) for phrase in ("abc", "aab", "cbca", "b", "bb", "az")]
    phrases_df = spark.createDataFrame(
        [(list(phrase),) for phrase in phrases], "phrase array<string>"
    )
    index = PhraseIndex(
        save_table(build_postings(make_corpus_df(spark, enumerate(texts))))
    )
    actual = index.search(phrases_df, slop).drop("doc_hash").collect()
    assert sorted((tuple(phrase), *rest) for phrase, *rest in actual) == sorted(
        (phrase, doc_id, *match)
        for phrase in phrases
        for doc_id, text in enumerate(texts)
        for match in find_matches_with_slop(text.split(), phrase, slop)
    )


def test_empty_corpus_has_no_overlap(spark):
    assert not compute_overlap(spark, [], [(1, "some words")], 10)


def test_query_sorts_item_ids_lexicographically(spark, tmp_path):
    make_corpus_df(spark, [(1, "One, two three"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items_df = make_df(spark, [(9, "one two"), (10, "TWO"), (11, "four")], ITEMS_SCHEMA)
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(benchmark_overlap(spark, str(tmp_path)).collect()) == [
        (1, 3, 2, 2, sha256(b"10,9").hexdigest(), True),
        (2, 0, 0, 0, sha256(b"").hexdigest(), False),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table()
    actual_df = benchmark_overlap(spark, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert (actual_df.columns, to_multiset(actual_df)) == (
        expected.column_names,
        to_multiset(expected),
    )
