"""Collinear chaining of exact matches between two texts, and alignment along those chains.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison"
(2005). Alignment follows Myers, "A fast bit-vector algorithm for approximate string matching based
on dynamic programming" (1999).
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, compress, pairwise, tee
from typing import NamedTuple

import numpy as np

# Penalty per word between two anchors, in either text. A matched word scores 1.
GAP_COST = 0.05
# Floating-point tolerance, so that an alignment exactly at the edit limit is not rejected.
_EPSILON = 1e-6
_NO_CHAIN = (float("-inf"), -1)


class Anchor(NamedTuple):
    """An exact match of ``length`` words, from ``at`` in a text and ``source_at`` in its source."""

    at: int
    source_at: int
    length: int


class Alignment(NamedTuple):
    """A text span and a source span that are ``edits`` word-level edits apart."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int) -> None:
        self._tree = [_NO_CHAIN] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = _NO_CHAIN
        while prefix_length:
            max_entry = max(max_entry, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def score_chains(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor index of the best chain ending at each sorted anchor.

    The gap cost splits into one term per anchor. Each anchor is inserted into the tree, keyed by
    its source end, once the sweep line passes its end, so one query finds the best predecessor.
    """
    source_ends = sorted({source_start + length for _, source_start, length in anchors})
    last_start = max((source_start for _, source_start, _ in anchors), default=0)
    end_events = [
        (pos + n, i) for i, (pos, src, n) in enumerate(anchors) if src + n <= last_start
    ]
    if not end_events:
        return [length for _, _, length in anchors], [-1] * len(anchors)
    end_events.sort(reverse=True)
    tree = _MaxFenwickTree(len(source_ends))
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while end_events and end_events[-1][0] <= start:
            end, index = end_events.pop()
            source_end = anchors[index].source_at + anchors[index].length
            adjusted_score = scores[index] + GAP_COST * (end + source_end)
            tree.offer(bisect_right(source_ends, source_end), (adjusted_score, index))
        adjusted_score, best_index = tree.best(bisect_right(source_ends, source_start))
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(best_index if gain > 0 else -1)
    return scores, predecessors


def extract_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Partition all of the sorted anchors into chains, yielding the highest-scoring chain first."""
    scores, predecessors = score_chains(anchors)
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _prefix_edit_distances(
    words: list[int],
    source: list[int],
    ends: list[tuple[int, int]],
    *,
    free_start: bool = False,
) -> list[int]:
    """Return the edit distance between the two lists for each pair of prefix lengths in ``ends``.

    If ``free_start`` is set, leading source words can be skipped at no cost.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(source):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(source)) - 1
    v_plus = 0 if free_start else full_mask
    v_minus = 0
    n_processed = 0
    distances = {}
    for end, source_end in sorted(ends):
        for word in words[n_processed:end]:
            matches = match_masks.get(word, 0) | v_minus
            diag_zero = (((matches & v_plus) + v_plus) ^ v_plus) | matches
            h_plus = (v_minus | (diag_zero | v_plus) ^ full_mask) << 1 | 1
            h_minus = (diag_zero & v_plus) << 1
            v_plus = (h_minus | (diag_zero | h_plus) ^ full_mask) & full_mask
            v_minus = diag_zero & h_plus & full_mask
        n_processed, mask = end, (1 << source_end) - 1
        distances[end, source_end] = (
            end + (v_plus & mask).bit_count() - (v_minus & mask).bit_count()
        )
    return [distances[pair] for pair in ends]


def edit_distance(words: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance between two lists, or None if it exceeds ``max_edits``."""
    if (
        max(len(words), len(source)) - sum(map(set(source).__contains__, words))
        > max_edits
    ):
        return None
    (edits,) = _prefix_edit_distances(words, source, [(len(words), len(source))])
    return edits if edits <= max_edits else None


def align(
    chain: Sequence[Anchor], words: list[int], source: list[int], edit_rate: float
) -> Iterator[Alignment]:
    """Yield the maximal subchains with at most ``edit_rate`` edits per word, which may overlap.

    A single gap may use the entire edit budget of the words before and after it.
    """
    ends = [
        (start + length, source_start + length) for start, source_start, length in chain
    ]
    max_edits = int(edit_rate * (ends[-1][0] - chain[0].at) + _EPSILON)
    cum_edits = [0]
    for (end, source_end), (start, source_start, _) in zip(ends, chain[1:]):
        edits = edit_distance(
            words[end:start], source[source_end:source_start], max_edits
        )
        cum_edits.append(cum_edits[-1] + (max_edits + 1 if edits is None else edits))
    excess = [edits - edit_rate * end for edits, (end, _) in zip(cum_edits, ends)]
    suffix_min_excess = list(accumulate(reversed(excess), min))[::-1]
    last_yielded = -1
    for (start, source_start, _), prior_edits in zip(chain, cum_edits):
        last = (
            bisect_right(suffix_min_excess, prior_edits - edit_rate * start + _EPSILON)
            - 1
        )
        if last > last_yielded:
            last_yielded, (end, source_end) = last, ends[last]
            yield Alignment(
                start, end, source_start, source_end, cum_edits[last] - prior_edits
            )


def _edit_lower_bounds(
    starts: np.ndarray, ends: np.ndarray, words: list[int], source: list[int]
) -> np.ndarray:
    """Return a lower bound on the edits needed to align the prefix ending at each word.

    The text is split into segments that cannot occur in the source, each one word longer than the
    longest possible match, so each costs an edit. A segment ending in an anchor may start before it.
    """
    vocab = set(source)
    bigrams = set(pairwise(source))
    max_ends = np.arange(len(words)) + np.fromiter(map(vocab.__contains__, words), bool)
    max_ends[:-1] += (
        np.fromiter(map(bigrams.__contains__, pairwise(words)), bool)
        * (ends - starts).min()
    )
    np.maximum.at(max_ends, starts, ends)
    boundaries = np.zeros(len(words), int)
    max_ends = np.maximum.accumulate(max_ends).tolist()
    segment_end = max_ends[0]
    while segment_end + 1 < len(words):
        boundaries[segment_end], segment_end = 1, max_ends[segment_end + 1]
    return np.cumsum(boundaries)


class _AlignmentSearch:
    """A search for alignments against one source that include words not yet marked as covered.

    An alignment spans at least ``min_words`` words, from an anchor start to an anchor end.
    It can only match source words that also occur in the text.
    """

    def __init__(
        self,
        anchors: np.ndarray,
        words: list[int],
        source: list[int],
        edit_rate: float,
        min_words: int,
        covered: np.ndarray,
    ) -> None:
        self._anchors = anchors[np.lexsort((-anchors[:, 2], anchors[:, 0]))]
        self._at, self._source_at, lengths = self._anchors.T
        self._end, self._source_end = self._at + lengths, self._source_at + lengths
        self._words = words
        self._source = source
        self._explained = covered
        self._rate, self._min_words = edit_rate, min_words
        self._untried = np.ones(len(anchors), bool)

    @cached_property
    def _counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per-anchor bounds: matchable source words left, and excess edits at the start and end.

        The excess over the allowed edit rate must not increase from an alignment's start to its end.
        """
        is_shared = np.fromiter(map(set(self._words).__contains__, self._source), bool)
        min_edits = _edit_lower_bounds(self._at, self._end, self._words, self._source)
        return (
            np.cumsum(is_shared[::-1])[::-1][self._source_at],
            min_edits[self._at] + 1 - self._rate * self._at + _EPSILON,
            min_edits[self._end - 1] - self._rate * self._end,
        )

    def alignments(self) -> Iterator[Alignment]:
        """Yield chained alignments, then the rest. Chains usually cover new text without bounds."""
        if not self._explained.any() or self.hopeful_starts():
            yield from self.chained()
            yield from self.remaining()

    def _least_ends(self, starts: np.ndarray) -> np.ndarray:
        """Return the minimum end per start that satisfies ``min_words`` and covers a new word."""
        uncovered = np.append(np.flatnonzero(~self._explained), len(self._words))
        return np.maximum(
            uncovered[uncovered.searchsorted(starts)] + 1, starts + self._min_words
        )

    def hopeful_starts(self) -> list[int]:
        """Return the candidate start positions that the count-based bounds cannot prune."""
        n_matchable, excess_at_start, excess_at_end = self._counts
        excess = np.full(len(self._words) + self._min_words + 1, np.inf)
        excess[self._end] = excess_at_end
        min_ends = self._least_ends(self._at)
        in_budget = (
            np.minimum.accumulate(excess[::-1])[::-1][min_ends] <= excess_at_start
        )
        min_matches = (1 - self._rate) * (min_ends - self._at) - _EPSILON
        return sorted(
            set(
                self._at[
                    self._untried & in_budget & (min_matches <= n_matchable)
                ].tolist()
            )
        )

    def chained(self) -> Iterator[Alignment]:
        """Yield alignments along the best chains, ignoring anchors within another's text span.

        Periodic text aligns at every period, so chains that are mostly uncovered are tried first.
        """
        maximal = self._anchors[
            self._end > np.maximum.accumulate(np.append(0, self._end[:-1]))
        ]
        chain_coverage = (
            (chain, self._explained[chain[0].at : chain[-1].at + chain[-1].length])
            for chain in extract_chains(list(map(Anchor._make, maximal.tolist())))
        )
        for max_coverage, candidates in zip((0.5, 1), tee(chain_coverage)):
            for chain, covered in candidates:
                length = len(covered)
                if (
                    length >= self._min_words
                    and np.count_nonzero(covered) < max_coverage * length
                ):
                    yield from align(chain, self._words, self._source, self._rate)

    def remaining(self) -> Iterator[Alignment]:
        """Yield alignments that chaining misses, such as between overlapping or distant anchors.

        Starts well inside a covered region are deferred to a second pass.
        """
        if starts := self.hopeful_starts():
            lookahead = self._min_words // 2 + 1
            first_pass = (
                pos
                for pos in starts
                if not self._explained[pos : pos + lookahead].all()
            )
            yield from self._from_starts(first_pass)
            yield from self._from_starts(self.hopeful_starts())

    def _from_starts(self, starts: Iterable[int]) -> Iterator[Alignment]:
        """Yield the longest alignment from each start. Starts must be in ascending order.

        One pass with a free start in the source prunes most ends. Its bounds carry over to later
        starts, because dropping a word saves at most one edit.
        """
        rate = self._rate
        ends = self._end
        source_ends = self._source_end
        pruned_until = np.zeros(len(ends))
        anchor_starts = self._at.tolist()
        for start in starts:
            current = slice(
                bisect_right(anchor_starts, start - 1),
                bisect_right(anchor_starts, start),
            )
            # A retry cannot find a longer alignment, so remove this start from the candidates.
            self._untried[current] = False
            if self._explained[
                first_uncovered := start + int(self._explained[start:].argmin())
            ]:
                return
            adds_coverage = ends >= max(first_uncovered + 1, start + self._min_words)
            if not np.count_nonzero(
                eligible := adds_coverage & (pruned_until <= start)
            ):
                continue
            source_starts = self._source_at[current]
            sizes = ends - start
            max_edits = rate * sizes + _EPSILON
            eligible &= source_ends - source_starts.min() >= sizes - max_edits
            eligible &= source_ends - source_starts.max() <= sizes + max_edits
            if not eligible.any():
                continue
            # Also evaluate the ends that would otherwise trigger another pass soon.
            is_due = (pruned_until <= start + max_edits / 2) & (
                sizes <= 2 * sizes[eligible].max()
            )
            indices = np.flatnonzero(adds_coverage & is_due)
            endpoints = list(
                zip(sizes[indices].tolist(), source_ends[indices].tolist())
            )
            min_edits = _prefix_edit_distances(
                self._words[start:], self._source, endpoints, free_start=True
            )
            pruned_until[indices] = start + (min_edits - max_edits[indices]) / (
                1 - rate
            )
            feasible = eligible[indices] & (min_edits <= max_edits[indices])
            yield from self._longest(
                start, source_starts, compress(endpoints, feasible.tolist())
            )

    def _longest(
        self,
        start: int,
        source_starts: np.ndarray,
        endpoints: Iterable[tuple[int, int]],
    ) -> Iterator[Alignment]:
        """Align backwards from each (size, source end) pair and yield the longest valid result."""
        for size, source_end in sorted(endpoints, reverse=True):
            max_edits = self._rate * size + _EPSILON
            if lengths := [
                n
                for n in (source_end - source_starts).tolist()
                if abs(n - size) <= max_edits
            ]:
                rev_words = self._words[start : start + size][::-1]
                rev_source = self._source[source_end - max(lengths) : source_end][::-1]
                if size in lengths and rev_words == rev_source[:size]:
                    lengths, distances = [size], [0]
                else:
                    distances = _prefix_edit_distances(
                        rev_words, rev_source, [(size, n) for n in lengths]
                    )
                edits, length = min(zip(distances, lengths))
                if edits <= max_edits:
                    yield Alignment(
                        start, start + size, source_end - length, source_end, edits
                    )
                    return


def find_covering_alignments(
    anchors: np.ndarray,
    words: list[int],
    source: list[int],
    edit_rate: float,
    min_words: int,
    covered: np.ndarray,
) -> Iterator[Alignment]:
    """Yield alignments of at least ``min_words`` between maximal anchors, given one per array row.

    Updates the ``covered`` mask in place, and stops when no alignment covers a new word.
    """
    for match in _AlignmentSearch(
        anchors, words, source, edit_rate, min_words, covered
    ).alignments():
        if (
            len(span := covered[match.start : match.end]) >= min_words
            and not span.all()
        ):
            span[:] = True
            yield match
            if covered.all():
                return
