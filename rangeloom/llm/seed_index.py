"""Inverted index of word k-mers (seeds) for finding exact matches between texts.

Matches are pruned only when count-based bounds prove that they cannot be part of a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np

from rangeloom.llm.arrays import (
    parent_indices,
    ranges,
    rolling_hash,
    runs,
    start_offsets,
)
from rangeloom.llm.words import Words

# Floating-point tolerance, so that a passage exactly at the edit limit is not rejected.
_EPSILON = 1e-3
# Sources are checked in batches that start small. This factor controls how fast the batches grow.
_GROWTH_FACTOR = 4
# Initial and maximum number of (source, word run) pairs counted per batch.
_FIRST_CELLS, _MOST_CELLS = 1 << 12, 1 << 18
# Up to this many sources, counting their words is cheaper than pruning their seeds.
_SMALL_POSTING_LIST_SIZE = 64
# Number of hash bits used to bucket words for counting. Collisions can only inflate a count.
_WORD_BITS = 16


@dataclass(frozen=True)
class PassageRule:
    """Passage thresholds: at least ``min_words`` words and at most ``edit_rate`` edits per word.

    A passage starts and ends with `seed_words` unedited words, so unused edit budget never extends
    it into the surrounding text.
    """

    min_words: int = 50
    edit_rate: float = 0.2

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 <= self.edit_rate < 1:
            raise ValueError("a passage must have words, and fewer edits than words")

    @property
    def seed_words(self) -> int:
        """Number of consecutive unedited words guaranteed in a passage, wherever its edits fall."""
        max_edits = self.edit_rate * self.min_words
        return ceil((self.min_words - max_edits) / (max_edits + 1))


def hash_kmers(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all k-mers that do not cross a text boundary."""
    positions = ranges(start_offsets(counts), np.maximum(counts - width + 1, 0))
    return positions, rolling_hash(hashes, width)[positions]


def _find_dense_runs(
    text_ids: np.ndarray,
    positions: np.ndarray,
    edits: np.ndarray,
    min_span: float,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of seed runs that span ``min_span`` words within the edit budget."""
    edits[runs(text_ids)[0]] = positions[-1] + rule.seed_words
    slack = rule.edit_rate * positions - np.cumsum(edits)
    suffix_max = np.maximum.accumulate(slack[::-1])[::-1]
    min_slack = slack - rule.edit_rate * rule.seed_words - _EPSILON
    last = np.searchsorted(-suffix_max, -min_slack, "right") - 1
    min_seeds = (
        rule.min_words * (1 - rule.edit_rate * rule.seed_words) - rule.seed_words + 1
    )
    has_min_seeds = last - np.arange(len(positions)) + 1 >= min_seeds - _EPSILON
    first = np.flatnonzero(
        has_min_seeds
        & (positions[last] + rule.seed_words - positions >= min_span - _EPSILON)
    )
    max_last = np.maximum.accumulate(last[first])
    group_starts, counts = runs(np.cumsum(first > np.append(-1, max_last)[:-1]))
    return (
        first[group_starts],
        max_last[group_starts + counts - 1] - first[group_starts] + 1,
    )


def _find_passage_runs(
    text_ids: np.ndarray, positions: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Return the starts and lengths of the runs of shared seeds dense enough to be a passage.

    One edit breaks at most ``seed_words`` seeds, which gives a lower bound on the edits in each gap.
    The bound is not rounded up, because a seed from another source may split a single edit's gap.
    """
    edits = (np.diff(positions, prepend=positions[0]) - 1) / rule.seed_words
    return _find_dense_runs(text_ids, positions, edits, rule.min_words, rule)


def find_candidate_runs(
    text_ids: np.ndarray, positions: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Return the runs of shared seeds dense enough to be a passage or a passage's source.

    A source is shorter than its passage by the number of inserted words. An insertion breaks one
    seed fewer than other edits, which compensates as long as edit counts are not rounded up.
    """
    edits = (np.diff(positions, prepend=positions[0]) - 1) / rule.seed_words
    return _find_dense_runs(
        text_ids, positions, edits, rule.min_words * (1 - rule.edit_rate), rule
    )


def _match_ends(
    keys: np.ndarray,
    positions: np.ndarray,
    source_keys: np.ndarray,
    source_positions: np.ndarray,
) -> np.ndarray:
    """Return the sorted match endpoints on one side, packed as diagonal and position (32 bits each).

    Each key packs a seed ID and the ID of the adjacent seed on that side (32 bits each).
    A match ends wherever the source has the same seed with a different neighbor.
    """
    order = np.argsort(source_keys)
    min_keys = keys >> 32 << 32
    bounds = source_keys[order].searchsorted(
        [min_keys, keys, keys + 1, min_keys + (1 << 32)]
    )
    counts = (bounds[1::2] - bounds[0::2]).ravel()
    positions = np.concatenate([positions, positions]).repeat(counts)
    return np.sort(
        (
            (source_positions[order[ranges(bounds[0::2].ravel(), counts)]] - positions)
            << 32
        )
        + positions
    )


class _WordRuns:
    """Texts run-length encoded by (word, seed), used to prune candidate sources in bulk.

    Each word in a run beyond the source's total count of that word costs one edit.
    """

    def __init__(self, words: Words, seed: np.ndarray, rule: PassageRule) -> None:
        is_run_start = np.ones(len(seed), bool)
        is_run_start[1:-1] = (words.hashes[1:] != words.hashes[:-1]) | (
            seed[1:-1] != seed[:-2]
        )
        is_run_start[words.firsts] = True
        self._at = np.flatnonzero(is_run_start)
        self._rule = rule
        self._length, self._seed = np.diff(self._at), seed[self._at[:-1]]
        self._word = (words.hashes[self._at[:-1]] >> (64 - _WORD_BITS)).view(np.int64)
        self._bounds = self._at.searchsorted(np.append(words.firsts, len(words.hashes)))
        self._row = np.zeros(max(1 << _WORD_BITS, len(seed)), np.int64)

    def around(self, positions: np.ndarray) -> slice:
        """Return the slice of runs covering the first through the last of ``positions``."""
        first, last = self._at.searchsorted(
            (positions[0], positions[-1]), "right"
        ).tolist()
        return slice(first - 1, last)

    def _tally(
        self, keys: np.ndarray, query_runs: slice, sources: np.ndarray
    ) -> np.ndarray:
        """Count each query run's key in each source, returning a run-by-source matrix."""
        starts = self._bounds[sources]
        query_keys = keys[query_runs]
        counts = self._bounds[sources + 1] - starts
        shape = (len(query_keys) + 1, len(sources))
        source_runs = ranges(starts, counts)
        self._row[query_keys] = np.arange(1, shape[0])
        rows = self._row[query_keys]
        cells = self._row[keys[source_runs]] * shape[1] + parent_indices(counts)
        self._row[query_keys] = 0
        return np.bincount(
            cells, self._length[source_runs], shape[0] * shape[1]
        ).reshape(shape)[rows]

    def hopeful(
        self, query_runs: slice, sources: np.ndarray, covered: np.ndarray
    ) -> Iterator[int]:
        """Yield sources sharing enough words for a seed-bounded passage that extends ``covered``."""
        rate = self._rule.edit_rate
        width = self._rule.seed_words
        min_words = self._rule.min_words
        positions = self._at[query_runs]
        lengths = self._length[query_runs, None]
        matched = np.minimum(self._tally(self._word, query_runs, sources), lengths)
        has_min_overlap = (
            matched.sum(axis=0) + width - 1 >= (1 - rate) * min_words - _EPSILON
        )
        if not len(sources := sources[has_min_overlap]):
            return
        matched = matched[:, has_min_overlap]
        end = self._at[query_runs.stop] + width - 1
        has_seed = (self._tally(self._seed, query_runs, sources) > 0) & (
            self._seed[query_runs, None] > 0
        )
        # Unused edit budget at the end of each run. A passage may include only part of its outer runs.
        slack_delta = matched - (1 - rate) * lengths
        slack = slack_delta.cumsum(axis=0)
        start_slack = np.where(has_seed, slack - rate * matched - _EPSILON, np.inf)
        end_slack = np.where(
            has_seed, slack - slack_delta + rate * (matched + width - 1), -np.inf
        )
        suffix_max = np.maximum.accumulate(end_slack[::-1])[::-1]
        span_covered = covered[positions[0] : end]
        pending = np.arange(len(sources))
        while len(pending) and len(
            uncovered := positions[0] + np.flatnonzero(~span_covered)
        ):
            min_ends = np.maximum(
                np.append(uncovered, end)[uncovered.searchsorted(positions)] + 1,
                positions + min_words,
            )
            last_runs = (
                positions.searchsorted(min_ends[min_ends <= end] - width, "right") - 1
            )
            within_budget = suffix_max[last_runs] >= start_slack[: len(last_runs)]
            pending = pending[within_budget.any(axis=0)[pending]]
            while len(pending) and np.count_nonzero(span_covered) + len(
                uncovered
            ) == len(span_covered):
                yield int(sources[pending[0]])
                pending = pending[1:]


class SeedIndex:
    """Inverted index from seeds shared by multiple texts to the source texts that contain them."""

    def __init__(self, words: Words, is_source: np.ndarray, rule: PassageRule) -> None:
        self._words, self._rule = words, rule
        word_to_text = parent_indices(words.counts)
        positions, hashes = hash_kmers(words.hashes, words.counts, rule.seed_words)
        order = np.argsort(hashes)
        positions, (starts, counts) = positions[order], runs(hashes[order])
        starts = starts[counts > 1]
        counts = counts[counts > 1]
        positions = positions[ranges(starts, counts)]
        starts = start_offsets(counts)
        text_ids = word_to_text[positions]
        seed_ids = parent_indices(counts)
        is_shared = np.zeros(len(counts), bool)
        is_shared[seed_ids[text_ids != text_ids[starts][seed_ids]]] = True
        # 1-based ID of the shared seed at each word position, or 0 if there is none.
        self._seed = np.zeros(len(words.hashes) + 1, np.int64)
        self._seed[positions] = (seed_ids + 1) * is_shared[seed_ids]
        self._at = np.flatnonzero(self._seed)
        self._text = word_to_text[self._at]
        self._bounds = self._text.searchsorted(np.arange(len(is_source) + 1))
        postings = np.sort(
            ((self._seed[self._at] << 32) | self._text)[is_source[self._text]]
        )
        self._holdings = postings[runs(postings)[0]]
        first_postings = self._holdings[runs(self._holdings >> 32)[0]]
        self._first_source = np.full(len(counts) + 1, len(is_source))
        self._first_source[first_postings >> 32] = first_postings & 0xFFFFFFFF
        self._neighbour = np.zeros(len(counts) + 1, np.int64)

    @cached_property
    def _runs(self) -> _WordRuns:
        return _WordRuns(self._words, self._seed, self._rule)

    def search(
        self, source_limits: np.ndarray, covered: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield bands of maximal exact matches between each text and its eligible sources.

        Sources with IDs below ``source_limits[text_id]`` are eligible. Each band is (text ID,
        source ID, matches), with one (text position, source position, length) row per match.
        A passage never spans two bands, and for the same words earlier sources come first. A band
        is skipped if it cannot add to the words that the caller has marked as ``covered``.
        """
        has_source = (
            self._first_source[self._seed[self._at]] < source_limits[self._text]
        )
        text_ids = self._text[has_source]
        seed_positions = self._at[has_source]
        if not len(seed_positions):
            return
        for start, count in zip(
            *_find_passage_runs(text_ids, seed_positions, self._rule)
        ):
            text_id = int(text_ids[start])
            positions = seed_positions[start : start + count]
            for source_id in self._sources(positions, source_limits[text_id], covered):
                endpoints = self._ends(text_id, positions, source_id)
                for matches in self._bands(
                    *endpoints, covered[self._words.of_text(text_id)]
                ):
                    yield text_id, source_id, matches

    def _sources(
        self, positions: np.ndarray, source_limit: int, covered: np.ndarray
    ) -> Iterator[int]:
        """Yield the sources that may cover more words of a span, earliest first.

        Most spans are copies of their earliest source, so that source bypasses the count filter.
        """
        if (
            span_covered := covered[
                positions[0] : positions[-1] + self._rule.seed_words
            ]
        ).all():
            return
        first_sources = self._first_source[self._seed[positions]]
        next_source = int(first_sources.min())
        if (
            2 * np.count_nonzero(first_sources == next_source) > len(span_covered)
            and not span_covered.any()
        ):
            yield next_source
            next_source += 1
        cell_budget = _FIRST_CELLS
        while next_source < source_limit and not span_covered.all():
            query_runs = self._runs.around(positions)
            batch_size = max(
                cell_budget
                // max(query_runs.stop - query_runs.start, _SMALL_POSTING_LIST_SIZE),
                _GROWTH_FACTOR,
            )
            if len(
                sources := self._candidates(
                    positions, (next_source, source_limit), batch_size + 1, covered
                )
            ):
                yield from self._runs.hopeful(query_runs, sources[:batch_size], covered)
            next_source = (
                sources[batch_size] if len(sources) > batch_size else source_limit
            )
            cell_budget = min(cell_budget * _GROWTH_FACTOR**2, _MOST_CELLS)

    def _candidates(
        self,
        positions: np.ndarray,
        source_range: tuple[int, int],
        limit: int,
        covered: np.ndarray,
    ) -> np.ndarray:
        """Return the first ``limit`` sources in ``source_range`` that share a rare seed with a span.

        Frequent seeds are skipped as long as they could not cover any new word on their own.
        """
        width = self._rule.seed_words
        seed_keys = self._seed[positions] << 32
        low, high = (
            self._holdings.searchsorted(seed_keys | bound) for bound in source_range
        )
        doc_freqs = high - low
        is_rare = doc_freqs > 0
        while (
            max_freq := doc_freqs[is_rare].max(initial=0)
        ) > _SMALL_POSTING_LIST_SIZE:
            uncovered = positions[0] + np.flatnonzero(
                ~covered[positions[0] : positions[-1] + width]
            )
            common_positions = positions[
                (is_common := doc_freqs > max_freq // _GROWTH_FACTOR)
            ]
            run_starts, counts = _find_passage_runs(
                np.zeros(len(common_positions)), common_positions, self._rule
            )
            starts = common_positions[run_starts]
            ends = common_positions[run_starts + counts - 1] + width
            if (uncovered.searchsorted(starts) < uncovered.searchsorted(ends)).any():
                break
            is_rare &= ~is_common
        is_rare[1:] &= seed_keys[1:] != seed_keys[:-1]
        postings = self._holdings[
            ranges(low[is_rare], np.minimum(doc_freqs[is_rare], limit))
        ]
        return np.flatnonzero(np.bincount(postings & 0xFFFFFFFF))[:limit]

    def _ends(
        self, text_id: int, positions: np.ndarray, source_id: int
    ) -> Iterator[np.ndarray]:
        """Yield the left and right `_match_ends` between the given seeds and all seeds of a source.

        A seed is not an endpoint if its neighbor is the same at every occurrence in the source.
        """
        sides = []
        for side_id, side_positions in [
            (text_id, positions),
            (source_id, self._at[slice(*self._bounds[source_id:][:2])]),
        ]:
            padded = np.concatenate(
                [[0], self._seed[self._words.of_text(side_id)], [0]]
            )
            sides += [
                side_positions - self._words.firsts[side_id],
                self._seed[side_positions],
                padded,
            ]
        positions, seeds, padded, source_positions, source_seeds, source_padded = sides
        source_padded[source_padded == 0] = len(self._seed)
        neighbor_by_seed = self._neighbour
        for shift in (0, 2):
            neighbors = padded[shift:][positions]
            source_neighbors = source_padded[shift:][source_positions]
            neighbor_by_seed[source_seeds] = source_neighbors
            neighbor_by_seed[
                source_seeds[neighbor_by_seed[source_seeds] != source_neighbors]
            ] = -1
            is_end = ((expected := neighbor_by_seed[seeds]) != 0) & (
                expected != neighbors
            )
            neighbor_by_seed[seeds[is_end]] = 0
            is_source_end = neighbor_by_seed[source_seeds] == 0
            neighbor_by_seed[source_seeds] = 0
            keys = (seeds << 32) | neighbors
            source_keys = (source_seeds << 32) | source_neighbors
            yield _match_ends(
                keys[is_end],
                positions[is_end],
                source_keys[is_source_end],
                source_positions[is_source_end],
            )

    def _bands(
        self, first_seeds: np.ndarray, last_seeds: np.ndarray, covered: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Group the matches against one source into diagonal bands.

        An edit shifts the diagonal by at most one. Shorter bands allow fewer edits, so grouping
        repeats until no band splits further.
        """
        rule = self._rule
        diagonal = first_seeds >> 32
        start = first_seeds & 0xFFFFFFFF
        end = (last_seeds & 0xFFFFFFFF) + rule.seed_words
        if (total_span := end.max() - start.min()) < rule.min_words:
            return
        band = np.zeros(len(start), int)
        span = np.full(len(start), total_span)
        while True:
            is_band_start = np.ones(len(band), bool)
            is_band_start[1:] = (
                diagonal[1:] - diagonal[:-1] > rule.edit_rate * span[1:] + _EPSILON
            )
            is_band_start[1:] |= band[1:] != band[:-1]
            band_offsets = np.flatnonzero(is_band_start)
            starts = np.minimum.reduceat(start, band_offsets)
            ends = np.maximum.reduceat(end, band_offsets)
            source_span = np.maximum.reduceat(end + diagonal, band_offsets)
            source_span -= np.minimum.reduceat(start + diagonal, band_offsets)
            max_lengths = np.minimum(
                ends - starts, source_span / (1 - rule.edit_rate) + _EPSILON
            )
            band = np.cumsum(is_band_start) - 1
            has_min_words = max_lengths >= rule.min_words
            if (max_lengths[band] == span).all():
                break
            if not has_min_words.any():
                return
            valid_idx = np.flatnonzero(has_min_words[band])
            band = band[valid_idx]
            diagonal = diagonal[valid_idx]
            start = start[valid_idx]
            end = end[valid_idx]
            span = max_lengths[band]
        matches = np.column_stack([start, start + diagonal, end - start])
        bounds = np.append(band_offsets, len(matches))
        pending = np.arange(len(band_offsets))
        while len(pending):
            uncovered = np.flatnonzero(~covered)
            pending = pending[
                uncovered.searchsorted(starts[pending])
                < uncovered.searchsorted(ends[pending])
            ]
            while len(pending) and np.count_nonzero(covered) + len(uncovered) == len(
                covered
            ):
                low, high = bounds[pending[0] : pending[0] + 2]
                pending = pending[1:]
                yield matches[low:high]
