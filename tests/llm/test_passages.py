"""Test chaining and alignment against brute force, and detection of injected passages."""

from random import Random
from time import process_time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rangeloom import workspace
from rangeloom.llm import passages
from rangeloom.llm.chaining import (
    GAP_COST,
    Anchor,
    align,
    score_chains,
    extract_chains,
    edit_distance,
)
from rangeloom.llm.corpus import select_keyed_texts
from rangeloom.llm.passages import find_passages, remove_passages
from rangeloom.llm.queries import fuzzy_passages
from rangeloom.llm.seed_index import PassageRule, SeedIndex
from rangeloom.llm.shared_seeds import build_grouped_excerpts
from rangeloom.llm.words import Texts, Words
from rangeloom.workspace import save_table
from tests.llm.support import (
    make_corpus_df,
    replace_every_nth_word,
    make_edge_case_rows,
    plain_words,
    generate_text,
)

ANCHORS = st.builds(Anchor, st.integers(0, 150), st.integers(0, 150), st.integers(1, 9))
WORDS = st.lists(st.integers(0, 2), max_size=12)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (word != other_word)
                )
            )
    return row[-1]


def words_in_passages(words, source):
    """Return the indices of all words in passages matching the source, using brute force."""
    seeds = [
        (pos, src_pos)
        for pos in range(len(words) - 3)
        for src_pos in range(len(source) - 3)
        if words[pos : pos + 4] == source[src_pos : src_pos + 4]
    ]
    matched = set()
    for pos, src_pos in seeds:
        if (pos - 1, src_pos - 1) in seeds:
            continue
        dp = [list(range(len(source) - src_pos + 1))]
        for i, word in enumerate(words[pos:], 1):
            prev_row, row = dp[-1], [i]
            for j, other in enumerate(source[src_pos:], 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (word != other))
                )
            dp.append(row)
        for last, src_last in seeds:
            size = last + 4 - pos
            if (
                size >= 50
                and src_last >= src_pos
                and 5 * dp[size][src_last + 4 - src_pos] <= size
            ):
                matched.update(range(pos, pos + size))
    return matched


def with_random_edits(words, n_edits, rng):
    """Return a copy with synthetic word substitutions, insertions, duplications and deletions."""
    edited = list(words)
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        word = words[pos]
        new_word = f"new{rng.randrange(10**9)}"
        edited[pos : pos + 1] = rng.choice(
            [[new_word], [new_word, word], [word, word], []]
        )
    return edited


def assert_matches_brute_force(spark, texts):
    expected, actual = {}, {}
    for doc_id, words in enumerate(texts):
        for source_id, source in enumerate(texts[:doc_id]):
            for pos in words_in_passages(words, source):
                expected.setdefault((doc_id, pos), source_id)
    rows = list(enumerate(map(" ".join, texts)))
    for r in sorted(
        find_passages(make_corpus_df(spark, rows)).collect(), key=lambda r: r.source_id
    ):
        first = rows[r.doc_id][1].encode()[: r.start].count(b" ")
        assert r.n_words >= max(50, 5 * r.n_edits)
        for pos in range(first, first + r.n_words):
            actual.setdefault((r.doc_id, pos), r.source_id)
    assert expected and actual == expected


@given(st.sets(ANCHORS, max_size=25))
def test_chain_scores_match_quadratic_recurrence(anchors):
    anchors, expected = sorted(anchors), []
    for pos, src_pos, length in anchors:
        gains = [
            score
            - GAP_COST * (pos + src_pos - prev.at - prev.source_at - 2 * prev.length)
            for prev, score in zip(anchors, expected)
            if prev.at + prev.length <= pos and prev.source_at + prev.length <= src_pos
        ]
        expected.append(length + max([0, *gains]))
    assert score_chains(anchors)[0] == pytest.approx(expected)
    assert sorted(sum(extract_chains(anchors), [])) == anchors


@given(WORDS, WORDS, st.integers(0, 8))
def test_bounded_edit_distance(left, right, max_edits):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )


@given(WORDS, WORDS, WORDS, WORDS)
def test_alignment_respects_edit_count_and_max_rate(
    prefix, suffix, source_prefix, source_suffix
):
    words = [*prefix, 7, 8, *suffix]
    source = [*source_prefix, 7, 8, *source_suffix]
    (match,) = align([Anchor(len(prefix), len(source_prefix), 2)], words, source, 0.25)
    span = words[match.start : match.end]
    src_span = source[match.source_start : match.source_end]
    assert levenshtein(span, src_span) <= match.edits <= 0.25 * len(span)


def test_finds_fuzzy_passages_and_ignores_short_ones(any_session):
    passage = generate_text("passage", 120)
    words = replace_every_nth_word(passage, 25, 12).split()
    fuzzy = " ".join([*words[:50], "an", "insertion", *words[50:80], *words[81:]])
    rows = [
        (1, f"{generate_text(1, 30)} {passage} {generate_text(-1, 30)}"),
        (2, f"{generate_text(2, 40)} {fuzzy} {generate_text(-2, 20)}"),
        (
            3,
            f"{generate_text(3, 40)} {' '.join(passage.split()[:49])} {generate_text(-3, 20)}",
        ),
        (
            4,
            f"{generate_text(4, 40)} {', '.join(passage.split()[30:80])}. {generate_text(-4, 20)}",
        ),
        (5, generate_text(5, 200)),
    ]
    actual = sorted(find_passages(make_corpus_df(any_session, rows)).collect())
    assert [
        (r.doc_id, r.n_words, r.n_edits, r.source_id, r.source_word) for r in actual
    ] == [
        (2, 121, 8, 1, 30),
        (4, 50, 0, 1, 60),
    ]
    assert rows[1][1].encode()[actual[0].start : actual[0].end].decode() == fuzzy


def test_removes_exact_duplicate_despite_earlier_fragments(spark):
    words = generate_text("passage", 70).split()
    rows = [
        (n, f"{generate_text(n, 20)} {' '.join(words[n : n + 40])}")
        for n in (0, 15, 30)
    ]
    rows += [(n, f"{generate_text(n, 20)} {' '.join(words)}") for n in (100, 101)]
    changed = {
        r.doc_id: r
        for r in remove_passages(make_corpus_df(spark, rows)).collect()
        if r.n_removed
    }
    assert list(changed) == [101]
    assert (changed[101].source_ids, changed[101].text) == (
        [100],
        f"{generate_text(101, 20)} ",
    )


def test_finds_near_duplicate_despite_earlier_fragments(spark):
    words = generate_text("passage", 70).split()
    rows = [
        (n, f"{generate_text(n, 20)} {' '.join(words[n : n + 40])}")
        for n in (0, 15, 30)
    ]
    # The substituted word is synthetic test data.
    copies = {100: words, 101: [*words[:35], "changed", *words[36:]]}
    rows += [
        (n, f"{generate_text(n, 20)} {' '.join(copy)}") for n, copy in copies.items()
    ]
    actual = find_passages(make_corpus_df(spark, rows)).collect()
    assert [(r.doc_id, r.n_words, r.n_edits, r.source_id) for r in actual] == [
        (101, 70, 1, 100)
    ]


def test_finds_near_duplicates_with_evenly_spaced_edits(spark):
    rows, expected = [], []
    for step, size in [(5, 54), (6, 125), (7, 55), (8, 63), (10, 59)] * 4:
        source_id = len(rows)
        source = generate_text(source_id, size)
        # The edits are synthetic test data.
        rows += [
            (source_id, source),
            (source_id + 1, replace_every_nth_word(source, step, step - 1)),
        ]
        expected.append((source_id + 1, size, size // step, source_id))
    actual = sorted(find_passages(make_corpus_df(spark, rows)).collect())
    assert [(r.doc_id, r.n_words, r.n_edits, r.source_id) for r in actual] == expected


def test_single_gap_can_use_entire_edit_budget(spark):
    rows = []
    # The inserted and deleted sentences are synthetic test data.
    for pos, inserted, deleted in [
        (45, 10, 0),
        (45, 0, 10),
        (5, 22, 0),
        (45, 0, 18),
        (45, 0, 19),
    ]:
        words = generate_text(len(rows), 90).split()
        extra = generate_text(f"extra {len(rows)}", 22).split()
        for size in (deleted, inserted):
            rows.append(
                (len(rows), " ".join([*words[:pos], *extra[:size], *words[pos:]]))
            )
    actual = sorted(find_passages(make_corpus_df(spark, rows)).collect())
    assert [(r.doc_id, r.n_words, r.n_edits, r.source_id) for r in actual] == [
        (1, 100, 10, 0),
        (3, 90, 10, 2),
        (5, 112, 22, 4),
        (7, 90, 18, 6),
    ]


def test_passages_with_earlier_fragments_match_brute_force(any_session):
    rng, texts = Random(1), []
    for vocab_size in (3, 8, 1000, 1000):
        words = rng.choices(generate_text(len(texts), vocab_size).split(), k=100)
        texts += [words[pos : pos + 38] for pos in (0, 20, 40, 62)]
        for n_edits in (24, 20, 15, 10, 5, 0, 20, 10):
            texts.append(with_random_edits(words, n_edits, rng)[rng.randrange(30) :])
    assert_matches_brute_force(any_session, texts)


def test_large_groups_split_across_tiles_match_brute_force(spark, monkeypatch):
    for name, size in {"_HEAD_BYTES": 1, "_TILE_BYTES": 3000}.items():
        monkeypatch.setattr(passages, name, size)
    rng = Random(2)
    words = generate_text("crowd", 90).split()
    copies = [with_random_edits(words, rng.randrange(16), rng) for _ in range(24)]
    assert_matches_brute_force(spark, [copy[rng.randrange(25) :] for copy in copies])


def test_source_can_be_shorter_than_min_passage_length(spark):
    source = generate_text("short", 44).split()
    # The inserted words are synthetic test data.
    padded = [
        word
        for pos in range(0, 44, 4)
        for word in [*source[pos : pos + 4], f"new{pos}"]
    ]
    assert_matches_brute_force(spark, [source, padded])


def test_texts_sharing_only_boilerplate_are_not_grouped(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {generate_text('stock', 20)} {generate_text(-n, 60)}",
        )
        for n in range(1, 200)
    ]
    texts = select_keyed_texts(
        make_corpus_df(spark, [*rows, (500, generate_text(77, 60))])
    )
    excerpts = build_grouped_excerpts(texts, PassageRule(), save_table)
    assert sorted(excerpts.select("doc_rank", "group").collect()) == [
        (77, 77),
        (500, 77),
    ]


def test_block_can_be_read_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setitem(workspace._TABLE_OPTIONS, "maxRecordsPerFile", "1")
    rows = [(n, generate_text(n % 2, 60)) for n in range(6)]
    actual = (
        find_passages(make_corpus_df(spark, rows))
        .select("doc_id", "source_id")
        .collect()
    )
    assert sorted(actual) == [(n, n % 2) for n in range(2, 6)]


def search_in_single_task(source, words):
    defaults = {
        "tile": 0,
        "asks": True,
        "answers": True,
        "member": None,
        "word": 0,
        "start": 0,
    }
    texts = enumerate(map(" ".join, (source, words)))
    rows = [
        defaults | {"doc_rank": n, "doc_hash": n, "text": text} for n, text in texts
    ]
    known = pa.nulls(2, pa.list_(pa.struct(dict.fromkeys(passages._KNOWN, pa.int64()))))
    tile = pa.RecordBatch.from_pylist(rows).append_column("known", known)
    matches = passages._search_tile_batch(tile, PassageRule())
    return {
        pos
        for *_, first, size, _, _, _, _, _ in matches
        for pos in range(first, first + size)
    }


def test_alignment_of_periodic_and_edited_pairs_matches_brute_force():
    rng, n_matching_pairs = Random(4), 0
    for _ in range(60):
        vocab_size, max_run = rng.choice([(2, 1), (3, 9), (6, 25), (200, 1), (30, 2)])
        runs = [
            [str(rng.randrange(vocab_size))] * rng.randint(1, max_run)
            for _ in range(72)
        ]
        words = sum(runs, [])[:72]
        source = with_random_edits(words, rng.randint(8, 24), rng)[rng.randrange(25) :]
        assert (actual := search_in_single_task(source, words)) == words_in_passages(
            words, source
        )
        n_matching_pairs += bool(actual)
    assert 15 < n_matching_pairs < 50


def test_two_word_vocabulary_does_not_stall_task():
    rng, start_time = Random(3), process_time()
    assert search_in_single_task(rng.choices("01", k=1000), rng.choices("01", k=1000))
    assert process_time() - start_time < 20


def test_texts_sharing_only_header_and_footer_are_not_aligned():
    texts = [
        f"{generate_text('top', 14)} {generate_text(n, 30)} {generate_text('foot', 14)}"
        for n in [*range(150), 77]
    ]
    words = Words.of(Texts.of(pa.array(texts)))
    index = SeedIndex(words, np.ones(len(texts), bool), PassageRule())
    bands = index.search(np.arange(len(texts)), np.zeros(len(words.hashes), bool))
    assert [(text, source) for text, source, _ in bands] == [(150, 77)]


def test_fully_matched_excerpt_skips_remaining_tiles(spark, monkeypatch):
    query_counts = []
    original_search = passages._search

    def search_spy(tiles, rule):
        query_counts.append(tiles.where("asks and doc_rank = 59").count())
        return original_search(tiles, rule)

    for name, value in {
        "_HEAD_BYTES": 1,
        "_TILE_BYTES": 3000,
        "_search": search_spy,
    }.items():
        monkeypatch.setattr(passages, name, value)
    words = generate_text("crowd", 60).split()
    rows = [(n, " ".join(words if n else words[:45])) for n in range(60)]
    actual = (
        find_passages(make_corpus_df(spark, rows))
        .select("doc_id", "source_id", "n_words")
        .collect()
    )
    assert sorted(actual) == [(n, 1, 60) for n in range(2, 60)]
    assert sum(query_counts) <= 4


def test_handles_edge_case_rows(spark):
    repeated_word = "echo " * 300
    repeated_line = f"{generate_text('line', 12)}\n" * 30
    rows = make_edge_case_rows() + [
        (8, generate_text("long", 30_000)),
        (10, repeated_word),
        (11, repeated_word),
        (12, repeated_line),
        (13, repeated_line),
    ]
    actual = remove_passages(make_corpus_df(spark, rows)).collect()
    changed = {r.doc_id: (r.source_ids, r.text.strip()) for r in actual if r.n_removed}
    assert changed == {None: ([4], ""), 8: ([6], ""), 11: ([10], ""), 13: ([12], "")}
    assert len(actual) == len(rows)
    assert {r.text for r in actual if not r.n_removed} == {
        text or "" for _, text in rows
    }
    assert remove_passages(make_corpus_df(spark, [])).count() == 0


def test_query_finds_all_exact_repeats_and_preserves_unique_documents(
    spark, medium_dir
):
    table = (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids_with_repeats = {50: set(), 15: set()}
    for length, ids in ids_with_repeats.items():
        seen = set()
        for doc_id, words in zip(table["doc_id"], map(plain_words, table["text"])):
            shingles = {
                hash(tuple(words[i : i + length]))
                for i in range(len(words) - length + 1)
            }
            if shingles & seen:
                ids.add(doc_id)
            seen |= shingles
    changed = {
        r.doc_id for r in fuzzy_passages(spark, medium_dir).collect() if r.n_removed
    }
    assert set() < ids_with_repeats[50] <= changed <= ids_with_repeats[15]
