"""Minimizers: a sample of a text's substrings that is shared by every copy of a passage.

The minimizer of a window is the smallest hash of its n-grams. Identical windows have the same
minimizer, and adjacent windows usually do. One row per run of such windows therefore represents
all of them, and a run whose minimizer occurs nowhere else contains no duplicate window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from rangeloom.llm.arrays import ranges, rolling_hash, rolling_min, runs, slices

# Hash windows in blocks that fit in the CPU cache, regardless of text length.
_BLOCK_WINDOWS = 1 << 15


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of consecutive windows with the same minimizer ``key``.

    Each run spans ``windows`` windows from offset ``start`` of its ``text``. ``recurs`` is true if
    the run continues after an occurrence of its minimizer leaves the window. Only such runs can
    contain two identical windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    recurs: np.ndarray


def minimizer_runs(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    *,
    gram: int,
    window: int,
) -> MinimizerRuns:
    """Compute minimizer runs for the texts at offsets ``starts`` in ``symbols``.

    Windows never cross text boundaries.
    """
    if not 1 <= gram <= window or window < 2:
        raise ValueError("a window must have two or more symbols and hold a whole gram")
    has_window = lengths >= window
    valid_mask = np.zeros(len(symbols) + 2, np.int8)
    valid_mask[starts[has_window]] = 1
    valid_mask[(starts + lengths - window + 1)[has_window]] = -1
    valid_mask = np.cumsum(valid_mask, dtype=np.int8).view(bool)
    padded = np.pad(symbols, (0, window + 1))
    block_runs, recurrence_positions = [], []
    for block_start in range(0, len(symbols) + 1, _BLOCK_WINDOWS):
        hashes = rolling_hash(
            padded[block_start : block_start + _BLOCK_WINDOWS + window], gram
        )
        keys = rolling_min(hashes, window - gram + 1)
        keys = keys * valid_mask[block_start : block_start + len(keys)]
        run_starts, _ = runs(keys[:-1])
        block_runs.append((run_starts + block_start, keys[run_starts]))
        expiring = np.flatnonzero(hashes[: len(keys) - 1] == keys[:-1])
        recurrence_positions.append(
            expiring[keys[expiring + 1] == keys[expiring]] + block_start
        )
    positions, keys = map(np.concatenate, zip(*block_runs))
    merged_starts, _ = runs(keys)
    positions = positions[merged_starts]
    keys = keys[merged_starts]
    recurs = np.zeros(len(keys), bool)
    recurs[
        np.searchsorted(positions, np.concatenate(recurrence_positions), "right") - 1
    ] = True
    valid = np.flatnonzero(keys)
    text_indices = np.searchsorted(starts, positions[valid], "right") - 1
    n_windows = positions[valid + 1] - positions[valid]
    offsets = positions[valid] - starts[text_indices]
    return MinimizerRuns(
        text_indices, offsets, n_windows, keys[valid].view(np.int64), recurs[valid]
    )


def _mark_repeated_keys(seeds: pa.RecordBatch) -> pa.RecordBatch:
    """Number each key's rows within a batch, and flag duplicate keys as ``repeated``."""
    keys = seeds["key"].to_numpy()
    order = np.argsort(keys, kind="stable")
    _, counts = runs(keys[order])
    occurrence_index = np.empty(len(keys), np.int32)
    occurrence_index[order] = ranges(0, counts)
    is_repeated = seeds["repeated"].to_numpy(zero_copy_only=False, writable=True)
    is_repeated[order] |= np.repeat(counts > 1, counts)
    flagged = seeds.drop_columns("repeated").append_column(
        "repeated", pa.array(is_repeated)
    )
    return flagged.append_column("sighting", pa.array(occurrence_index))


def find_repeated_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Return the seeds whose ``key`` occurs more than once in the corpus.

    ``extract_seeds`` takes a slice of ``texts`` and returns the columns of ``schema``, plus a
    ``repeated`` flag for rows to keep unconditionally. Duplicates within a batch are detected
    locally, so only a key's first occurrence in each batch must be matched across batches. This
    keeps the rows of a hot key spread over all tasks and avoids skew.
    """

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _mark_repeated_keys(
                pa.concat_batches([extract_seeds(chunk) for chunk in slices([batch])])
            )

    seeds_df = texts.mapInArrow(
        generate_seeds, f"{schema}, repeated boolean, sighting int"
    )
    in_other_batch = count("*").over(Window.partitionBy("key", "sighting")) > 1
    return (
        seeds_df.withColumn("met", in_other_batch)
        .where("repeated or met")
        .drop("repeated", "sighting", "met")
    )
