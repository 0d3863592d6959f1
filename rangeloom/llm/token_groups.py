"""Split two tokenisations of the same bytes into groups at their shared token boundaries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rangeloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    parent_indices,
    ranges,
    runs,
    start_offsets,
)

ID_BITS = 21
"""Bits per token id, so that two ids and a text's index in its batch pack into a 64-bit integer."""


def _find_midpoint_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the interior shared boundary closest to the midpoint of each interval of A tokens.

    Returns the indices of the A and B tokens that end there, or -1 if there is none. Candidates are
    binary-searched in ``b_ends``, from the midpoint outwards in windows that double in size.
    """
    a_split, b_split = np.full((2, len(first)), -1)
    pending, n_probed = np.arange(len(first)), 0
    while len(pending):
        probes = np.arange(n_probed, 2 * n_probed + 1)
        deltas = np.where(probes % 2, probes + 1, -probes) // 2
        low = first[pending, None]
        high = last[pending, None] - 1
        a_idx = np.clip((low + high) // 2 + deltas, low, high).ravel()
        ends = a_ends[a_idx]
        b_idx = np.searchsorted(b_ends, ends)
        matches = np.flatnonzero(b_ends[b_idx] == ends)
        nearest = matches[runs(matches // len(probes))[0]]
        resolved = pending[nearest // len(probes)]
        a_split[resolved], b_split[resolved] = a_idx[nearest], b_idx[nearest]
        n_probed += len(probes)
        pending = pending[(a_split[pending] < 0) & ((high - low).ravel() >= n_probed)]
    return a_split, b_split


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask for each side that marks the last token of every group.

    ``counts`` holds the number of tokens per text, and ``ends`` the tokens' end byte offsets in the
    concatenated texts. Each text starts as one interval, which is split recursively at a shared
    boundary near its midpoint. An interval with no interior shared boundary is a group. All
    intervals at the same depth are split in one vectorised step.
    """
    a_closes = np.zeros(len(a_ends), bool)
    b_closes = np.zeros(len(b_ends), bool)
    a_counts = a_counts[a_counts > 0]
    b_counts = b_counts[b_counts > 0]
    a_first = start_offsets(a_counts)
    a_last = np.cumsum(a_counts) - 1
    b_first = start_offsets(b_counts)
    b_last = np.cumsum(b_counts) - 1
    a_closes[a_last] = b_closes[b_last] = True
    while len(candidates := np.flatnonzero((a_first < a_last) & (b_first < b_last))):
        a_split, b_split = _find_midpoint_boundaries(
            a_ends, b_ends, a_first[candidates], a_last[candidates]
        )
        found = np.flatnonzero(a_split >= 0)
        to_split = candidates[found]
        a_split = a_split[found]
        b_split = b_split[found]
        a_closes[a_split] = b_closes[b_split] = True
        a_first, a_last = _split_intervals(a_first[to_split], a_split, a_last[to_split])
        b_first, b_last = _split_intervals(b_first[to_split], b_split, b_last[to_split])
    return a_closes, b_closes


def _split_intervals(
    first: np.ndarray, split: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.column_stack([first, split + 1]).ravel(),
        np.column_stack([split, last]).ravel(),
    )


@dataclass(frozen=True)
class Side:
    """One tokenizer's token ``ids``, end-of-group flags (``closes``) and per-text ``counts``."""

    ids: np.ndarray
    closes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, closes: pa.Array) -> "Side":
        """Deserialise the two binary columns produced by `columns`."""
        flags, offsets = flatten_bytes(closes)
        return cls(
            flatten_bytes(ids)[0].view("<u4"), flags.view(bool), np.diff(offsets)
        )

    def columns(self) -> list[pa.Array]:
        """Serialise each text's ids as little-endian 32-bit integers and its flags as bytes."""
        offsets = np.append(0, np.cumsum(self.counts))
        return [
            to_binary_array(values, offsets).cast(pa.binary())
            for values in (self.ids, self.closes)
        ]

    def group_sizes(self) -> np.ndarray:
        """Return the number of tokens in each group."""
        return np.diff(np.flatnonzero(self.closes), prepend=-1)

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and occurrence count of each distinct id per group."""
        keys = ((np.cumsum(self.closes) - self.closes) << ID_BITS) | self.ids
        keys.sort()
        run_starts, counts = runs(keys)
        distinct_keys = keys[run_starts]
        return distinct_keys >> ID_BITS, distinct_keys & ((1 << ID_BITS) - 1), counts


def _build_digit_table(max_value: int) -> np.ndarray:
    """Pack each integer's ASCII digits into eight zero-padded bytes, leaving the last byte free."""
    table = digits = np.arange(ord("0"), ord("9") + 1, dtype="<u8")
    for position in range(1, len(str(max_value))):
        new_entries = table[10 ** (position - 1) : max_value // 10 + 1, None] | (
            digits << 8 * position
        )
        table = np.append(table, new_entries)
    return table


@dataclass(frozen=True)
class AlignedTokenGroups:
    """The aligned tokens of a batch of texts."""

    a: Side
    b: Side

    def per_text(self) -> np.ndarray:
        """Return the number of groups in each text."""
        cumulative_groups = np.searchsorted(
            np.flatnonzero(self.a.closes), np.cumsum(self.a.counts)
        )
        return np.diff(cumulative_groups, prepend=0)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, packed pair key and link count of each id pair per group.

        Duplicates within a group are counted rather than enumerated, so the cost of a long
        repetitive run with no shared boundary scales with its tokens, not its links.
        """
        a_group, a_ids, a_counts = self.a.members()
        b_group, b_ids, b_counts = self.b.members()
        b_starts, b_sizes = runs(b_group)
        fanout = b_sizes[a_group]
        a_idx = parent_indices(fanout)
        b_idx = ranges(b_starts[a_group], fanout)
        text_idx = parent_indices(self.per_text())[a_group]
        return (
            text_idx[a_idx],
            (a_ids[a_idx] << ID_BITS) | b_ids[b_idx],
            a_counts[a_idx] * b_counts[b_idx],
        )

    def spelled(self) -> list[bytes]:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, with ids in decimal."""
        sizes = np.column_stack([self.a.group_sizes(), self.b.group_sizes()]).ravel()
        is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        formatted = np.empty(len(is_a), "<u8")
        digit_table = _build_digit_table(
            int(max(side.ids.max(initial=0) for side in (self.a, self.b)))
        )
        for side, mask, terminator in ((self.a, is_a, "|"), (self.b, ~is_a, ";")):
            delimiters = np.array([ord(","), ord(terminator)], np.uint64) << 56
            formatted[np.flatnonzero(mask)] = (
                digit_table[side.ids] | delimiters[side.closes.view(np.uint8)]
            )
        texts = np.split(formatted, np.cumsum(self.a.counts + self.b.counts)[:-1])
        return [text.tobytes().translate(None, b"\0")[:-1] for text in texts]
