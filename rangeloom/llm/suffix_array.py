"""Enhanced suffix array and longest common prefix (LCP) interval tree for one task's text segments.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rangeloom.llm.arrays import parent_indices, ranges, rolling_hash, runs
from rangeloom.llm.words import Texts

# Sentinel for the preceding byte at the start of a text, or of suffixes preceded by different bytes.
_DIVERSE = -1


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes sorted in byte order, each identified by its ``text`` index and ``offset``.

    ``common`` is the LCP array: the length of the prefix shared with the previous suffix, or 0 if
    that is below the minimum length. ``before`` is the byte preceding each suffix.
    """

    text: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    before: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, has_duplicates: np.ndarray, min_length: int
    ) -> "SuffixArray":
        """Build a suffix array over the positions in short ``texts`` where a maximal repeat can start.

        A text flagged in ``has_duplicates`` is added twice, so the whole text counts as a repeat.
        """
        width = int(texts.lengths.max()) + 1
        symbols = np.pad(texts.symbols(), (0, width))
        counts = texts.lengths - min_length + 1
        text_ids = np.concatenate(
            [parent_indices(counts), np.flatnonzero(has_duplicates)]
        )
        offsets = np.pad(ranges(0, counts), (0, np.count_nonzero(has_duplicates)))
        positions = texts.starts[text_ids] + offsets
        prev_bytes = np.where(
            offsets > 0, symbols[positions - 1].astype(np.int16), _DIVERSE
        )
        candidates = _find_candidate_suffixes(
            rolling_hash(symbols, min_length)[positions], prev_bytes
        )

        lengths = texts.lengths[text_ids[candidates]] - offsets[candidates]
        padded = sliding_window_view(symbols, width)[positions[candidates]]
        padded *= np.arange(width) < lengths[:, None]
        order = np.lexsort((lengths, padded.view(f"S{width}").ravel()))
        candidates = candidates[order]
        lengths = lengths[order]
        padded = padded[order]

        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        lcp = np.zeros(len(candidates), np.int64)
        lcp[1:] = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        lcp[lcp < min_length] = 0
        return cls(
            text_ids[candidates], offsets[candidates], lcp, prev_bytes[candidates]
        )

    def maximal_repeats(self) -> np.ndarray:
        """Return one (first suffix index, suffix count, length) row per maximal repeat.

        An LCP interval, whose suffixes share a longer prefix with each other than with their
        neighbors, is a right-maximal repeat. The stack holds the open intervals, each with the byte
        that precedes all of its suffixes so far. If there is no such byte, the repeat is also
        left-maximal.
        """
        repeats = []
        stack = [[0, 0, _DIVERSE]]
        next_lcps = [*self.common[1:].tolist(), 0]
        for suffix_idx, (prev_byte, lcp) in enumerate(
            zip(self.before.tolist(), next_lcps)
        ):
            start = suffix_idx
            while lcp < stack[-1][0]:
                length, start, interval_prev_byte = stack.pop()
                prev_byte = prev_byte if prev_byte == interval_prev_byte else _DIVERSE
                if prev_byte == _DIVERSE:
                    repeats.append((start, suffix_idx + 1 - start, length))
            if lcp > stack[-1][0]:
                stack.append([lcp, start, prev_byte])
            elif prev_byte != stack[-1][2]:
                stack[-1][2] = _DIVERSE
        return np.array(repeats, np.int64).reshape(-1, 3)


def _find_candidate_suffixes(
    prefix_hashes: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes whose prefix repeats and is not always preceded by the same byte.

    No other suffix can be in a left-maximal interval. Hash collisions only add extra candidates.
    """
    order = np.argsort(prefix_hashes)
    starts, counts = runs(prefix_hashes[order])
    min_byte = np.minimum.reduceat(prev_bytes[order], starts)
    max_byte = np.maximum.reduceat(prev_bytes[order], starts)
    return order[
        np.repeat(
            (counts > 1) & ((min_byte == _DIVERSE) | (min_byte != max_byte)), counts
        )
    ]
