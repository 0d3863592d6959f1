"""Weighted shingling, probability Jaccard similarity, and ProbMinHash signatures to estimate it.

Based on Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions" (2018), and Ertl, "ProbMinHash" (2020).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rangeloom.llm.arrays import (
    GOLDEN_GAMMA,
    Bags,
    mix64,
    parent_indices,
    ranges,
    rolling_hash,
    start_offsets,
)
from rangeloom.llm.words import Texts, Words

_MAX_ARRIVALS_PER_STEP = 64


def weighted_shingles(texts: pa.Array, size: int) -> Bags:
    """Return each text's shingles of ``size`` lowercased words, weighted by frequency.

    A text with fewer than ``size`` words produces one shingle, and a text without words has none.
    """
    words = Words.of(Texts.of(pc.utf8_lower(texts)))
    padded_lengths = np.maximum(words.counts, size)
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[ranges(start_offsets(padded_lengths), words.counts)] = words.hashes
    counts = np.where(words.counts > 0, padded_lengths - size + 1, 0)
    return Bags.of(
        rolling_hash(padded_hashes, size)[
            ranges(start_offsets(padded_lengths), counts)
        ],
        counts,
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_slots`` shingle ids for each text.

    The fraction of matching slots in two signatures estimates the similarity of their texts.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
    random slot, which keeps the earliest shingle. Sampling stops for a shingle once it can no
    longer update any slot, so the cost is about the shingle count plus
    ``num_slots * log(num_slots)``.
    """
    min_arrivals = np.full(len(bags.sizes) * num_slots, np.inf)
    signatures = np.zeros(len(min_arrivals), np.uint64)
    text_idx = parent_indices(bags.sizes)
    ids = bags.ids
    weights = bags.counts
    last_arrivals, num_drawn = np.zeros(len(ids)), 0
    while len(ids):
        step_size = min(max(num_drawn, 1), _MAX_ARRIVALS_PER_STEP)
        bits = mix64(
            ids
            + np.arange(num_drawn + 1, num_drawn + step_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        interarrival_times = (
            -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / weights
        )
        arrivals = (last_arrivals + np.cumsum(interarrival_times, axis=0)).ravel()
        slot_idx = (
            text_idx * num_slots
            + ((bits & 0xFFFFFFFF) * num_slots >> 32).view(np.int64)
        ).ravel()
        np.minimum.at(min_arrivals, slot_idx, arrivals)
        min_idx = np.flatnonzero(min_arrivals[slot_idx] == arrivals)
        signatures[slot_idx[min_idx]] = ids[min_idx % len(ids)]
        last_arrivals = arrivals[-len(ids) :]
        num_drawn = num_drawn + step_size
        active = np.flatnonzero(
            last_arrivals < min_arrivals.reshape(-1, num_slots).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        ids = ids[active]
        weights = weights[active]
        last_arrivals = last_arrivals[active]
    return signatures.reshape(-1, num_slots)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact similarity from the normalized weights of two texts' shared shingles.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(left_j / left_i, right_j / right_i)``.
    After sorting by ``left / right``, the max is the first term for ``j >= i`` and the second otherwise.
    """
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_mass = 1 - (np.cumsum(left) - left)
    right_mass = 1 - right.sum() + np.cumsum(right) - right
    return float(np.sum(1 / (left_mass / left + right_mass / right)))


def similarity_upper_bound(left_mass: np.ndarray, right_mass: np.ndarray) -> np.ndarray:
    """Return an upper bound on similarity from each text's normalized weight on shared shingles.

    The bound is exact when no shingle occurs more than once in a text.
    """
    product = left_mass * right_mass
    return product / np.maximum(left_mass + right_mass - product, np.finfo(float).tiny)
