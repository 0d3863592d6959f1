"""Test Merkle tree fingerprints against a pure Python reference implementation."""

import re
from collections import Counter
from random import Random

from rangeloom.llm.fingerprints import (
    fingerprint_documents,
    likeness,
    locate_edits,
    build_merkle_tree,
)
from tests.llm import plain_trees
from tests.llm.support import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import make_df, physical_plan

PARAGRAPHS = [
    f"{generate_text(n, 5)}. {generate_text(-n, 6)}? {generate_text(n + 0.5, 4)}"
    for n in range(1, 41)
]


def compare(spark, pairs):
    pairs_df = make_df(spark, pairs, "one string, other string")
    trees_df = pairs_df.select(
        *(build_merkle_tree(name).alias(name) for name in pairs_df.columns)
    )
    results = trees_df.select(
        likeness("one", "other"), locate_edits("one", "other")
    ).collect()
    return [
        (similarity, [tuple(edit) for edit in edits]) for similarity, edits in results
    ]


def test_root_hashes_match_reference_without_python_udfs_or_shuffles(spark):
    rows = make_edge_case_rows() + [
        (8, "\n".join(PARAGRAPHS * 500)),
        (9, "a. b"),
        (10, "a.\nb"),
        (11, "a. "),
    ]
    fingerprints_df = fingerprint_documents(make_corpus_df(spark, rows))
    actual = Counter(
        map(tuple, fingerprints_df.select("doc_id", "fingerprint").collect())
    )
    assert actual == Counter(
        (doc_id, plain_trees.root(text or "")) for doc_id, text in rows
    )
    assert len({root for _, root in actual}) == len({text or "" for _, text in rows})
    assert not re.search("Python|Arrow|Exchange", physical_plan(fingerprints_df))
    assert fingerprint_documents(make_corpus_df(spark, [])).count() == 0


def test_tree_diff_locates_edits(spark):
    original = "\n".join(PARAGRAPHS)
    changed = [*PARAGRAPHS[:5], "A new one. In two parts", *PARAGRAPHS[5:]]
    changed[31] = changed[31].replace("?", " indeed?")
    pairs = [
        ("\n".join(lines), original)
        for lines in (PARAGRAPHS, changed, PARAGRAPHS[::-1])
    ]
    assert compare(spark, [*pairs, ("other", original), (None, "")]) == [
        (1.0, []),
        (2 * 119 / (121 + 123), [(5, [0, 1]), (31, [1])]),
        (120 / 121, []),
        (0.0, [(0, [0])]),
        (1.0, []),
    ]


def test_locates_edits_throughout_long_document(spark):
    lines = [f"Line {i}. Its end {i}" for i in range(60_000)]
    changed = [f"{line} anew" if i % 2 else line for i, line in enumerate(lines)]
    ((_, edits),) = compare(spark, [("\n".join(changed), "\n".join(lines))])
    assert edits == [(i, [1]) for i in range(1, len(lines), 2)]


def test_similarity_and_edits_match_reference(spark):
    rng = Random(0)
    fragments = ["a. ", "b? ", "c", "é! ", " ", "\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)]
    pairs = [
        (text, text[: len(text) // 2] + next_text)
        for text, next_text in zip(texts, texts[1:])
    ]
    expected = [
        (plain_trees.likeness(*pair), plain_trees.edits(*pair)) for pair in pairs
    ]
    assert compare(spark, pairs) == expected
