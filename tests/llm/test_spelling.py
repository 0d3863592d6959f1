"""Test trie search and spelling variant grouping against brute force."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from rangeloom.llm.spelling import VariantRule, group_spellings, word_occurrences
from rangeloom.llm.trie import find_one_edit_neighbors, trie_edges
from tests.llm.support import make_corpus_df, make_edge_case_rows
from tests.support import to_multiset, make_df


def reference_runs(text):
    runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), run) for run in runs]


def reference_neighbours(words):
    """Map each word to the words in the vocabulary at edit distance 1."""
    alphabet = {letter for word in words for letter in word}
    return {
        word: {
            candidate
            for i in range(len(word) + 1)
            for letter in ("", *alphabet)
            for candidate in (
                word[:i] + letter + word[i:],
                word[:i] + letter + word[i + 1 :],
            )
            if candidate != word and candidate in words
        }
        for word in words
    }


def reference_groups(occurrences, rule=VariantRule()):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= rule.min_length and n >= rule.min_count
    }
    neighbors = reference_neighbours(counts)
    parents = {}
    rows = Counter()
    for word, n in counts.items():
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=word
        )
        parents[word] = best if counts[best] >= rule.ratio * n else None
    for word, n in counts.items():
        root = word
        while parents[root]:
            root = parents[root]
        rows[
            word,
            parents[word],
            root,
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        ] += 1
    return rows


def make_words_df(spark, words):
    return make_df(spark, [(word,) for word in words], "word string")


def test_one_edit_neighbors_match_brute_force(any_session):
    rng = Random(0)
    words = {
        "".join(letters)
        for size in range(1, 6)
        for letters in product("ab", repeat=size)
    }
    words |= {"".join(rng.choices("aabé😀", k=rng.randint(1, 8))) for _ in range(600)}
    long_word = "".join(rng.choices("ab", k=400))
    words |= {
        long_word[:i] + edit + long_word[i + 1 :]
        for i in (0, 199, 200, 399)
        for edit in ("", "é")
    }
    words |= {long_word, long_word[:300] + "éé" + long_word[302:]}
    expected = [
        (word, neighbor)
        for word, neighbors in reference_neighbours(words).items()
        for neighbor in neighbors
    ]
    assert to_multiset(
        find_one_edit_neighbors(make_words_df(any_session, [*words, "", None]))
    ) == Counter(expected)


def test_trie_edges_extend_to_next_branching_node(spark):
    edges = trie_edges(make_words_df(spark, ["sparkled", "sparkler", "sparring"]))
    assert set(to_multiset(edges.where("not backwards").select("node", "label"))) == {
        ("spar", "kle"),
        ("spar", "ring"),
        ("sparkle", "d"),
        ("sparkle", "r"),
    }


def test_variants_resolve_to_root_by_frequency_with_tie_breaking(spark):
    # The misspellings are synthetic test data.
    counts = {"colours": 125, "colors": 25, "colorz": 5, "colorx": 4, "color": 900}
    counts |= {"mattér": 30, "matter": 30, "mattar": 6, "mattor": 7, "lonely": 5}
    occurrences = make_words_df(spark, [*Counter(counts).elements(), *[None] * 9])
    assert sorted(group_spellings(occurrences).collect()) == [
        ("colors", "colours", "colours", 25, 2, 125),
        ("colorz", "colors", "colours", 5, 1, 25),
        ("colours", None, "colours", 125, 1, None),
        ("lonely", None, "lonely", 5, 0, None),
        ("mattar", "matter", "matter", 6, 3, 30),
        ("matter", None, "matter", 30, 3, None),
        ("mattor", None, "mattor", 7, 3, None),
        ("mattér", None, "mattér", 30, 3, None),
    ]
    with pytest.raises(ValueError):
        VariantRule(ratio=1)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(8, "ÉCOLE École éCOLE ecole, a×b Ωmega's")]
    rule = VariantRule(2, 1, 2)
    expected = reference_groups(
        [run for _, text in rows for run in reference_runs(text)], rule
    )
    assert (
        to_multiset(
            group_spellings(word_occurrences(make_corpus_df(spark, rows)), rule)
        )
        == expected
    )
    assert group_spellings(word_occurrences(make_corpus_df(spark, []))).count() == 0
