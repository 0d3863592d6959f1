"""Flat array representations of the bytes and words in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rangeloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices,
    ranges,
    start_offsets,
)

# Word characters are ASCII letters, digits and all non-ASCII characters. This table lowercases
# ASCII letters and maps every separator byte to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([256**size - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one buffer, each terminated by a zero byte."""

    raw: bytes
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column that contains no nulls."""
        values = column.cast(pa.large_binary()).to_pylist()
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        return cls(b"\0".join([*values, b""]), start_offsets(lengths + 1), lengths)

    def symbols(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, applying a 256-byte translation ``table`` if given."""
        return np.frombuffer(self.raw.translate(table) if table else self.raw, np.uint8)

    def owner(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte offset."""
        return np.searchsorted(self.starts, offsets, "right") - 1


def nonzero_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of non-zero values."""
    boundaries = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


@dataclass(frozen=True)
class Words:
    """The byte offsets and 64-bit hashes of all words in a `Texts` batch, in order.

    Text ``i`` has ``counts[i]`` words, starting at index ``firsts[i]``. Hashes ignore ASCII
    punctuation, whitespace and case.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Find the words and hash them eight bytes at a time."""
        folded = np.pad(texts.symbols(_CASE_FOLD_TABLE), (0, _CHUNK_BYTES))
        starts, ends = nonzero_runs(folded)
        chunk_view = np.ndarray(
            len(folded) - _CHUNK_BYTES + 1, "<u8", folded, strides=1
        )

        def read_chunks(offsets: np.ndarray, limits: np.ndarray) -> np.ndarray:
            return (
                chunk_view[offsets]
                & _CHUNK_MASKS[np.minimum(limits - offsets, _CHUNK_BYTES)]
            )

        hashes = mix64(read_chunks(starts, ends))
        long_words = np.flatnonzero(ends - starts > _CHUNK_BYTES)
        n_tail_chunks = (ends[long_words] - starts[long_words] - 1) // _CHUNK_BYTES
        word_idx = long_words[parent_indices(n_tail_chunks)]
        chunk_idx = ranges(1, n_tail_chunks)
        tail_chunks = read_chunks(
            starts[word_idx] + chunk_idx * _CHUNK_BYTES, ends[word_idx]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_chunks + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA),
        )
        first_word_idx = np.searchsorted(starts, texts.starts)
        return cls(
            hashes,
            starts,
            ends,
            first_word_idx,
            np.diff(first_word_idx, append=len(starts)),
        )

    def of_text(self, text_idx: int) -> slice:
        """Return the slice that selects one text's words from the arrays."""
        return slice(
            self.firsts[text_idx], self.firsts[text_idx] + self.counts[text_idx]
        )
