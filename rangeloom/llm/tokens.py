"""Batch tokenisation with a word cache, so that each distinct word is tokenised only once."""

import json
import os
from abc import ABC, abstractmethod
from itertools import chain, count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rangeloom.llm.arrays import (
    to_binary_array,
    cuts,
    flatten_bytes,
    ranges,
    start_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLED_BYTES = dict(zip(count(0x100), sorted({*range(0x100)} - {*_VISIBLE_BYTES})))
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Probe for detecting normalisation: any of the common normalisers would change this text.
_DELICATE_TEXT = " A  \N{LATIN SMALL LIGATURE FI}\t\N{NO-BREAK SPACE} "

_BYTES_PER_CALL = 4096
_WORDS_PER_GATHER = 1 << 16
_MOST_REMEMBERED_BYTES = 96 << 20
_WORD_OVERHEAD_BYTES = 130


def read_tokenizer(path: str | None = None, default: str = DEFAULT_TOKENIZER) -> bytes:
    """Read a tokenizer definition from ``path`` if given, else ``default`` in ``TOKENIZER_DIR``."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
    ).read_bytes()


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets where a space follows a character that is definitely not whitespace.

    Non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
    """
    spaces = np.flatnonzero(data == ord(" "))
    padded = np.pad(data, (3, 0))
    third_last, second_last, last = (padded[spaces + shift] for shift in range(3))
    is_word_end = np.zeros(len(data) + 1, bool)
    may_be_whitespace = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    is_word_end[spaces] = (last > 0x20) & ~may_be_whitespace
    return is_word_end


class Encoder(ABC):
    """Base class for batch encoders that return the same ids as the underlying tokenizer.

    If no token can span a word and its trailing spaces, token ids are cached per word. Otherwise
    each text is passed to the tokenizer whole.
    """

    def __init__(self, vocabulary: list[bytes], by_word: bool) -> None:
        self.vocabulary = pa.array(vocabulary, pa.large_binary())
        """The bytes of each token, indexed by id."""
        self._token_sizes = np.fromiter(map(len, vocabulary), np.int32)
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, word_offsets).dictionary_encode()
        cache_idx = self._numbers_of(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        chunks = np.array_split(cache_idx, len(cache_idx) // _WORDS_PER_GATHER + 1)
        ids = [
            self._ids[ranges(self._starts[chunk], self._counts[chunk])]
            for chunk in chunks
        ]
        token_offsets = np.append(0, np.cumsum(self._counts[cache_idx]))
        return np.concatenate(ids), np.diff(
            token_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    @abstractmethod
    def _tokenize(self, text: str) -> list[int]:
        """Encode one text with the underlying tokenizer, bypassing the cache."""

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids, self._remembered_bytes = np.empty(0, "<u4"), 0
        self._starts = self._counts = np.empty(0, np.int64)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._tokenize, texts))
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are missing."""
        if self._remembered_bytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        keys = words.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._numbers.get, keys, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._numbers) + np.arange(len(misses))
        self._learn(words.take(misses))
        self._numbers.update(zip(keys[misses], cache_idx[misses].tolist()))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        """Tokenise and cache new words, concatenating those the tokenizer will split again."""
        data, offsets = flatten_bytes(words)
        is_joined = _word_ends(data)[offsets[:-1]]
        is_joined[
            [chunk.start for chunk in cuts(np.diff(offsets), _BYTES_PER_CALL)]
        ] = False
        strings = to_binary_array(data, offsets[np.append(~is_joined, True)]).cast(
            pa.large_string()
        )
        ids, _ = self._encode_each(strings.to_pylist())
        counts = np.diff(
            np.searchsorted(np.cumsum(self._token_sizes[ids]), offsets, "right")
        )
        self._starts = np.append(self._starts, len(self._ids) + start_offsets(counts))
        self._counts = np.append(self._counts, counts)
        self._ids = np.append(self._ids, ids)
        self._remembered_bytes += (
            len(data) + ids.nbytes + len(words) * _WORD_OVERHEAD_BYTES
        )


def _splits_after_words(definition: dict) -> bool:
    """Return True if no token can span a word and its trailing spaces."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )


class ByteLevelEncoder(Encoder):
    """Encoder for a JSON tokenizer definition. ``escape_special`` treats special tokens as text."""

    def __init__(self, definition: bytes, escape_special: bool = False) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = escape_special
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        bytes_by_id = {
            token_id: token.translate(_SPELLED_BYTES).encode("latin-1", "replace")
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            bytes_by_id[token_id] = added_token.content.encode()
        vocabulary = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        super().__init__(vocabulary, _splits_after_words(json.loads(definition)))

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class PieceEncoder(Encoder):
    """Encoder for a SentencePiece model, which prepends a space to every non-empty text."""

    def __init__(self, definition: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = [model.id_to_piece(token_id) for token_id in range(model.vocab_size())]
        vocabulary = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        by_word = (
            model.normalize(_DELICATE_TEXT)
            == f" {_DELICATE_TEXT}".replace(" ", _PIECE_SPACE)
            and any(map(model.is_byte, range(len(pieces))))
            and not any(_PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in pieces)
        )
        # Words already have a leading space, so a dummy first word absorbs the one the model adds.
        self._opening = "a" if by_word else ""
        self._opening_tokens = len(model.encode(self._opening))
        super().__init__(vocabulary, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            prefixed = prepend_space(pc.replace_substring(texts, _PIECE_SPACE, " "))
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return super().encode(texts)

    def _tokenize(self, text: str) -> list[int]:
        return self._model.encode(self._opening + text)[self._opening_tokens :]


class WorkerCachedEncoder:
    """Builds an encoder once per worker and reuses it, with its word cache, across tasks."""

    def __init__(
        self, spark: SparkSession, kind: type[Encoder], *arguments: object
    ) -> None:
        # A worker keeps a broadcast value cached for as long as its tasks use it.
        self._kind = kind
        self._kept = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Encoder:
        """Return this worker's encoder, creating it on first use."""
        if "encoder" not in (cache := self._kept.value):
            cache["encoder"] = self._kind(*cache["arguments"])
        return cache["encoder"]
