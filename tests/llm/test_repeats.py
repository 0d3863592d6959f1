"""Test exact repeat detection and removal against brute force."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rangeloom.llm.queries import exact_repeats
from rangeloom.llm.repeat_groups import find_repeat_groups
from rangeloom.llm.repeats import remove_repeats
from rangeloom.llm.suffix_array import SuffixArray
from rangeloom.llm.words import Texts
from tests.llm.support import (
    make_corpus_df,
    replace_every_nth_word,
    make_edge_case_rows,
    generate_text,
)


def remove_repeats_by_brute_force(rows, length):
    """Return a multiset of (doc ID, size, removed byte count, removed span count, kept bytes)."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept = bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(mask),
            (b"\0" + mask).count(b"\0\1"),
            kept,
        )
    return Counter(results[row] for row in rows)


def run_repeat_removal(spark, rows, length):
    results = remove_repeats(make_corpus_df(spark, rows), length).collect()
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in results
    )


def maximal_repeats_by_brute_force(texts, min_length):
    occurrences = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((doc_id, start))
    return {
        (len(repeat), frozenset(positions))
        for repeat, positions in occurrences.items()
        if len({texts[n][:pos][-1:] or n for n, pos in positions}) > 1
        and len({texts[n][pos + len(repeat) :][:1] or n for n, pos in positions}) > 1
    }


def collect_maximal_repeats(spark, texts, min_length):
    groups = defaultdict(list)
    for row in (
        find_repeat_groups(make_corpus_df(spark, enumerate(texts)), min_length)
        .occurrences()
        .collect()
    ):
        key = (row.length, row.n_occurrences, (row.first_doc_id, row.first_start))
        groups[key].append((row.doc_id, row.start))
    assert all(
        (len(positions), min(positions)) == key[1:] for key, positions in groups.items()
    )
    return {(key[0], frozenset(positions)) for key, positions in groups.items()}


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=3, max_size=14), min_size=1, max_size=4))
def test_suffix_array_maximal_repeats_match_brute_force(texts):
    suffixes = SuffixArray.of(Texts.of(pa.array(texts)), np.zeros(len(texts), bool), 3)
    positions = list(zip(suffixes.text.tolist(), suffixes.offset.tolist()))
    actual = {
        (length, frozenset(positions[start : start + size]))
        for start, size, length in suffixes.maximal_repeats().tolist()
    }
    assert actual == maximal_repeats_by_brute_force(texts, 3)


def test_removal_matches_brute_force_on_dense_repeats(any_session):
    rng = Random(1)
    rows = [(n, "".join(rng.choices("aaabé", k=rng.randint(0, 70)))) for n in range(60)]
    rows += [(60, "xy" * 7), (61, "z" * 13), (62, "q" * 12), (63, "uvw" * 40)]
    assert run_repeat_removal(any_session, rows, 12) == remove_repeats_by_brute_force(
        rows, 12
    )


def test_removal_matches_brute_force_on_edge_case_rows(spark):
    passage = generate_text("passage", 40)
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}")
        for n in range(10, 20)
    ]
    rows += [
        (20, passage[:100]),
        (21, replace_every_nth_word(generate_text("long", 3000), 20)),
    ]
    assert run_repeat_removal(spark, rows, 100) == remove_repeats_by_brute_force(
        rows, 100
    )
    assert not run_repeat_removal(spark, [], 100)


def test_groups_are_maximal_and_contain_all_occurrences(spark):
    outer, inner = (
        generate_text(seed, 14, "north").encode("ascii", "ignore").decode()
        for seed in "ab"
    )
    nested = outer[:50] + inner + outer[50:]
    texts = [
        f"1{nested}2",
        f"3{nested}4",
        f"5{inner}6{inner}7",
        inner,
        "nothing to see",
    ]
    assert collect_maximal_repeats(spark, texts, 24) == maximal_repeats_by_brute_force(
        texts, 24
    )


def test_finds_all_maximal_repeats_in_dense_and_periodic_texts(any_session):
    rng = Random(1)
    texts = ["".join(rng.choices("aaab", k=rng.randint(0, 60))) for _ in range(25)]
    texts += ["xy" * 20, "z" * 30, "\0" * 9]
    assert collect_maximal_repeats(
        any_session, texts, 6
    ) == maximal_repeats_by_brute_force(texts, 6)


def test_distinguishes_groups_by_widely_separated_differences(spark):
    middle = "".join(Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    texts = [
        f"1{middle}2",
        f"3{middle}2",
        f"1{middle}4",
        f"5{middle[:300]}",
        middle,
        middle,
    ]
    assert collect_maximal_repeats(spark, texts, 6) == maximal_repeats_by_brute_force(
        texts, 6
    )


def test_grouping_handles_edge_case_rows(spark):
    repeats = find_repeat_groups(make_corpus_df(spark, make_edge_case_rows()))
    run_start = len(make_edge_case_rows()[-2][1].encode()) - 3000
    expected = [(len(generate_text("twice", 80).encode()), 2, 4, 0)]
    expected += [(length, 131 - length, 7, 0) for length in range(100, 130)]
    expected += [(length, 3001 - length, 7, run_start) for length in range(100, 3000)]
    assert sorted(repeats.groups.drop("chain").collect()) == sorted(expected)
    assert repeats.members.count() < 20 * 3000
    duplicates = repeats.occurrences("first_doc_id = 4").select("doc_id", "start")
    assert set(duplicates.collect()) == {(4, 0), (None, 0)}
    assert not collect_maximal_repeats(spark, [], 100)


def test_later_occurrences_account_for_all_removed_bytes(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    duplicate_offsets = defaultdict(set)
    for row in find_repeat_groups(docs).occurrences().collect():
        if (row.doc_id, row.start) != (row.first_doc_id, row.first_start):
            duplicate_offsets[row.doc_id].update(
                range(row.start, row.start + row.length)
            )
    expected = remove_repeats_by_brute_force(list(map(tuple, docs.collect())), 100)
    assert duplicate_offsets
    assert all(
        len(duplicate_offsets[doc_id]) == n_removed
        for doc_id, _, n_removed, *_ in expected
    )


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = remove_repeats_by_brute_force(
        list(zip(table["doc_id"], table["text"])), 100
    )
    assert set(map(tuple, exact_repeats(spark, small_dir).collect())) == {
        (*counts, sha256(kept).hexdigest()) for *counts, kept in expected
    }
