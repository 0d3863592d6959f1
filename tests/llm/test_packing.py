"""Exact round-trip tests for tokenisation and sequence packing."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rangeloom.llm import tokens
from rangeloom.llm.packing import (
    PackingConfig,
    Piece,
    first_fit_decreasing,
    pack_sequences,
)
from rangeloom.llm.queries import packed_pieces
from rangeloom.llm.tokens import (
    DEFAULT_PIECE_MODEL,
    ByteLevelEncoder,
    PieceEncoder,
    read_tokenizer,
)
from tests.llm.support import make_corpus_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "a",
    "the",
    "'s",
    "é",
    "語",
    "9",
    "!",
    "<|endoftext|>",
]
FRAGMENTS += [
    "\N{LOWER ONE EIGHTH BLOCK}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{NEXT LINE}",
    "<s>",
    "à",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


def reference_tokenizer(escape_special=False):
    tokenizer = Tokenizer.from_buffer(read_tokenizer())
    if escape_special:
        tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def token_ids():
    return reference_tokenizer()


@pytest.fixture(scope="module", params=["bytes", "bytes, escaped", "pieces"])
def encoders(request):
    """Return an encoder and the reference tokenizer it should match."""
    if request.param == "pieces":
        model_proto = read_tokenizer(default=DEFAULT_PIECE_MODEL)
        return (
            PieceEncoder(model_proto),
            SentencePieceProcessor(model_proto=model_proto).encode,
        )
    escape_special = request.param.endswith("escaped")
    return ByteLevelEncoder(read_tokenizer(), escape_special), reference_tokenizer(
        escape_special
    )


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, token_ids = encoders
    ids, counts = encoder.encode(pa.array(texts))
    expected = list(map(token_ids, texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_words_are_cached_until_memory_limit_is_exceeded(encoders, monkeypatch):
    (encoder, token_ids), text, calls = encoders, generate_text("remembered", 50), []
    tokenize = encoder._tokenize
    monkeypatch.setattr(
        encoder, "_tokenize", lambda text: calls.append(text) or tokenize(text)
    )
    for _ in range(2):
        assert (encoder.encode(pa.array([text]))[0].tolist(), len(calls)) == (
            token_ids(text),
            1,
        )
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 0)
    assert (encoder.encode(pa.array([text]))[0].tolist(), len(calls)) == (
        token_ids(text),
        2,
    )


def test_special_token_text_is_encoded_as_special_token_unless_escaped(spark):
    docs = make_corpus_df(spark, [(1, "a <|endoftext|> b")])
    packed = pack_sequences(docs, PackingConfig(length=5)).first()
    assert np.frombuffer(packed.ids, "<u4").tolist() == [64, 220, 50256, 275, 1]
    assert (
        pack_sequences(docs, PackingConfig(escape_special=True)).first().n_tokens == 10
    )


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_search(sizes):
    expected = []
    for size in sorted(sizes, reverse=True):
        if (
            target := next((bin_ for bin_ in expected if sum(bin_) + size <= 20), None)
        ) is None:
            expected.append(target := [])
        target.append(size)
    bins = first_fit_decreasing([Piece(n, 0, size) for n, size in enumerate(sizes)], 20)
    assert [[piece.length for piece in bin_] for bin_ in bins] == expected


def test_packing_round_trips_edge_case_rows(any_session, token_ids):
    rows = make_edge_case_rows() + [(8, "the same row again")] * 40
    config = PackingConfig(length=512, pad_id=7, group_bytes=2000)
    sequences = pack_sequences(make_corpus_df(any_session, rows), config).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
            offset += piece.length
        assert (sequence.n_tokens, ids[offset:]) == (offset, [7] * (512 - offset))
    docs = [(doc_id, [*token_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (n, len(ids), *token) for n, ids in docs for token in enumerate(ids)
    )
    assert pack_sequences(make_corpus_df(any_session, [])).count() == 0


def test_documents_are_split_only_to_reduce_padding(spark):
    docs = make_corpus_df(
        spark, [(doc_id, generate_text("same", 20)) for doc_id in range(100)]
    )
    length = pack_sequences(docs.limit(1)).first().n_tokens
    unsplit = pack_sequences(
        docs, PackingConfig(length=2 * length - 1, max_padding=0.6)
    )
    assert unsplit.count() == 100
    assert pack_sequences(docs, PackingConfig(length=2 * length - 1)).count() == 51


def test_query_packs_every_token_with_little_padding(spark, medium_dir, token_ids):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    ids = {
        n: np.array([*token_ids(t), 1], "<u4")
        for n, t in zip(table["doc_id"], table["text"])
    }
    offsets = defaultdict(int)
    sequence_lengths = Counter()
    for piece in sorted(packed_pieces(spark, medium_dir).collect()):
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start : offsets[piece.doc_id]]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert offsets == {doc_id: len(doc_tokens) for doc_id, doc_tokens in ids.items()}
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
