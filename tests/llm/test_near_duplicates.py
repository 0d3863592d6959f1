"""Test ProbMinHash signatures and near-duplicate clustering against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rangeloom.llm import probminhash
from rangeloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rangeloom.llm.queries import near_duplicates
from tests.llm.support import (
    make_corpus_df,
    replace_every_nth_word,
    make_edge_case_rows,
    plain_words,
    generate_text,
)

WEIGHTS = st.dictionaries(st.integers(0, 6), st.integers(1, 9), min_size=1).map(Counter)


def shingles(text):
    words = plain_words(text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def similarity(left, right):
    union = left | right
    weight_pairs = Counter((left[shingle], right[shingle]) for shingle in left & right)
    return sum(
        count
        / sum(
            max(left[shingle] / left_weight, right[shingle] / right_weight)
            for shingle in union
        )
        for (left_weight, right_weight), count in weight_pairs.items()
    )


def clusters_by_brute_force(rows):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in doc_shingles}
    for left, right in combinations(doc_shingles, 2):
        if (
            doc_shingles[left].keys() & doc_shingles[right].keys()
            and similarity(doc_shingles[left], doc_shingles[right]) > 0.79999
        ):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return cluster_ids


@given(WEIGHTS, WEIGHTS)
def test_probability_jaccard_matches_reference_and_respects_upper_bound(left, right):
    left_probs, right_probs = (
        np.array([weights[key] / weights.total() for key in left & right])
        for weights in (left, right)
    )
    actual = probminhash.probability_jaccard(left_probs, right_probs)
    assert actual == pytest.approx(similarity(left, right))
    assert (
        actual
        <= probminhash.similarity_upper_bound(left_probs.sum(), right_probs.sum())
        + 1e-12
    )


def test_signatures_estimate_weighted_similarity():
    base = generate_text("base", 60)
    suffix = f" {generate_text('refrain', 6)}"
    texts = [
        base,
        replace_every_nth_word(base, 30),
        base + suffix,
        base + suffix * 20,
        generate_text("other", 60),
        "a",
    ]
    signatures = probminhash.compute_signatures(
        probminhash.weighted_shingles(pa.array(texts), 5), 4096
    )
    for i, j in combinations(range(len(texts)), 2):
        expected = similarity(shingles(texts[i]), shingles(texts[j]))
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    single_doc_signatures = probminhash.compute_signatures(
        probminhash.weighted_shingles(pa.array(texts[2:3]), 5), 4096
    )
    assert (single_doc_signatures[0] == signatures[2]).all()


def test_clusters_match_brute_force_with_large_buckets(strained):
    """Cover near-threshold pairs, a chain of small edits, and many texts sharing one passage."""
    rng = Random(3)
    base_words = generate_text("base", 100).split()
    texts = []
    for i in range(50):
        edit_positions = rng.sample(range(100), rng.randint(1, 3))
        texts.append(
            " ".join(
                f"x{i}" if pos in edit_positions else w
                for pos, w in enumerate(base_words)
            )
        )
    chain_words = generate_text("drift", 200).split()
    texts += [
        " ".join(chain_words[offset : offset + 100]) for offset in range(0, 100, 9)
    ]
    texts += [
        f"{generate_text('shared', 70)} {generate_text(i % 25, 30)} y{i}"
        for i in range(30)
    ]
    rows = list(enumerate(texts))
    actual = cluster_near_duplicates(
        make_corpus_df(strained, rows), SimilarityConfig(tile_bytes=2000)
    ).collect()
    expected = clusters_by_brute_force(rows)
    assert sorted(row[:2] for row in actual) == sorted(expected.items())
    assert {row.doc_id: row.class_size for row in actual if row.keep} == Counter(
        expected.values()
    )


def test_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (8, replace_every_nth_word(generate_text("long", 30_000), 200)),
        (9, "ONE!"),
        (0, "..."),
    ]
    docs_df = make_corpus_df(spark, rows)
    actual = Counter(map(tuple, cluster_near_duplicates(docs_df).collect()))
    assert actual == Counter(
        [(doc_id, doc_id, 1, True) for doc_id in (0, 2, 3, 5, 5, 7)]
        + [(-5, -5, 3, True), (1, -5, 3, False), (None, -5, 3, False)]
        + [(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False)]
        + [(6, 6, 2, True), (8, 6, 2, False), (9, 9, 2, True), (2**62, 9, 2, False)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -5,
        0,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
        9,
    ]
    assert deduplicated_df.exceptAll(docs_df).isEmpty()


def test_empty_corpus_has_no_clusters(spark):
    clusters_df = cluster_near_duplicates(make_corpus_df(spark, []))
    assert len(clusters_df.columns) == 4 and clusters_df.isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    actual = {
        row.doc_id: row.class_id for row in near_duplicates(spark, small_dir).collect()
    }
    assert actual == clusters_by_brute_force(zip(table["doc_id"], table["text"]))
