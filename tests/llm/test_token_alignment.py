"""Test token groups, links and link counts against a reference that uses the tokenizers directly."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rangeloom import settings
from rangeloom.llm.queries import token_links
from rangeloom.llm.token_alignment import align_tokens, count_linked_ids, score_links
from rangeloom.llm.token_groups import AlignedTokenGroups, Side, find_shared_boundaries
from rangeloom.llm.tokens import DEFAULT_PIECE_MODEL, read_tokenizer
from rangeloom.workspace import save_table
from tests.llm.support import make_corpus_df, make_edge_case_rows
from tests.support import to_multiset

END_OFFSETS = st.sets(st.integers(1, 39))


@pytest.fixture(scope="module")
def plain_groups():
    a_tokenizer = Tokenizer.from_buffer(read_tokenizer())
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer(default=DEFAULT_PIECE_MODEL)
    )

    def get_piece_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.encode()
        )

    def split_at_boundaries(ids, ends, boundaries):
        groups = [[]]
        for token_id, end in zip(ids, ends):
            groups[-1].append(token_id)
            if end in boundaries:
                groups.append([])
        return groups[:-1]

    def align_text(text):
        b_ids = b_tokenizer.encode(text or "")
        if b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ends = list(accumulate(map(len, encoded.tokens)))
        b_ends = list(accumulate(len(get_piece_bytes(token_id)) for token_id in b_ids))
        boundaries = set(a_ends) & set(b_ends)
        return list(
            zip(
                split_at_boundaries(encoded.ids, a_ends, boundaries),
                split_at_boundaries(b_ids, b_ends, boundaries),
            )
        )

    return align_text


def digest(spelled):
    return spelled and sha256(spelled.encode()).hexdigest()


def reference_scores(rows, align_text, postprocess=lambda spelled: spelled):
    groups_by_doc = [align_text(text) for _, text in rows]
    links_by_doc = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in groups_by_doc
    ]
    counts = Counter(pair for links in links_by_doc for pair in links)
    max_counts = Counter()
    scores = Counter()
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(
            n for pair, n in links.items() if counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n * counts[pair] for pair, n in links.items())
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        scores[
            doc_id,
            *token_counts,
            len(groups),
            links.total(),
            n_best,
            count_sum,
            postprocess(serialized),
        ] += 1
    return scores


@given(st.lists(st.tuples(END_OFFSETS, END_OFFSETS) | st.none(), max_size=4))
def test_shared_boundaries_match_common_end_offsets(texts):
    sides = [
        [
            [40 * n + end for end in sorted({*text[side], 40})] if text else []
            for n, text in indexed_texts
        ]
        for side, indexed_texts in enumerate([list(enumerate(texts))] * 2)
    ]
    ends = [np.array(sum(side, []), np.int64) for side in sides]
    a_mask, b_mask = find_shared_boundaries(
        *ends, *(np.fromiter(map(len, side), int) for side in sides)
    )
    assert a_mask.tolist() == np.isin(ends[0], ends[1]).tolist()
    assert b_mask.tolist() == np.isin(ends[1], ends[0]).tolist()


def test_large_group_is_counted_without_materializing_links():
    size = np.array([300_000])
    ends = np.arange(2, 600_001, 2), np.append(np.arange(1, 599_998, 2), 600_000)
    ids = np.full(size, 5, "<u4")
    groups = AlignedTokenGroups(
        *(Side(ids, mask, size) for mask in find_shared_boundaries(*ends, size, size))
    )
    assert (groups.per_text().tolist(), groups.links()[2].tolist()) == (
        [1],
        [300_000**2],
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 8_000, 10**8])
def test_edge_case_scores_are_independent_of_broadcast_threshold(
    spark, plain_groups, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, str(broadcast_bytes))
    rows = make_edge_case_rows() + [
        (8, "a <|endoftext|> <s>b</s>  "),
        (9, "low▁block"),
        (10, " "),
    ]
    aligned = save_table(align_tokens(make_corpus_df(session, rows)))
    scored = score_links(
        aligned,
        save_table(count_linked_ids(aligned)),
        spelled=lambda groups: [text.decode() for text in groups.spelled()],
    )
    assert to_multiset(scored) == reference_scores(rows, plain_groups)
    assert {row.doc_id for row in scored.collect() if not row.n_links} == {
        None,
        -5,
        1,
        9,
    }


def test_handles_empty_corpus_and_null_text(spark):
    for rows in ([], [(1, None)]):
        aligned = align_tokens(make_corpus_df(spark, rows))
        scored = score_links(aligned, count_linked_ids(aligned))
        assert scored.collect() == [(doc_id, 0, 0, 0, 0, 0, 0) for doc_id, _ in rows]


def test_token_links_query_matches_reference(spark, small_dir, plain_groups):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"]))
    expected = reference_scores(rows, plain_groups, digest)
    assert to_multiset(token_links(spark, small_dir)) == expected
