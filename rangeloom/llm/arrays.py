"""NumPy helpers for processing bounded slices of rows within a single task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rangeloom.functions.columns import ColumnOrName

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Intermediate arrays use tens of bytes per input byte of a slice. A fixed overhead is added to each
# row's size, which also bounds the number of rows per slice.
SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256

_ID_BITS = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``n + 1`` offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the items between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width``, at most doubling it each step."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        yield step
        window_size += step


def rolling_hash(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return an odd 64-bit hash of each sliding window of ``width`` symbols."""
    hashes = symbols.astype(np.uint64)
    multipliers = mix64(np.arange(1, 65, dtype=np.uint64)) | 3
    for multiplier, step in zip(multipliers, _doubling_steps(width)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return mix64(hashes) | 1


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


@dataclass(frozen=True)
class Bags:
    """One multiset per text, stored as flat arrays of sorted distinct item IDs and their counts."""

    ids: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, lengths: np.ndarray, bits: int = _ID_BITS
    ) -> "Bags":
        """Count the ``hashes`` of each text in a slice, using their top ``bits`` as item IDs."""
        packed_keys = (parent_indices(lengths).astype(np.uint64) << bits) | (
            hashes >> (64 - bits)
        )
        packed_keys.sort()
        starts, counts = runs(packed_keys)
        distinct_keys = packed_keys[starts]
        sizes = np.bincount(
            (distinct_keys >> bits).astype(np.int64), minlength=len(lengths)
        )
        return cls(distinct_keys & ((1 << bits) - 1), counts, sizes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value per distinct item."""
        return np.bincount(parent_indices(self.sizes), values, len(self.sizes))

    def shares(self) -> np.ndarray:
        """Return each item's relative frequency within its text."""
        return self.counts / np.repeat(self.totals(self.counts), self.sizes)


def cuts(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split into consecutive slices that exceed ``budget`` by less than their last item's size."""
    starts, _ = runs(start_offsets(sizes) // budget)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def _split_by_byte_budget(texts: pa.Array, budget: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return cuts(sizes + ROW_OVERHEAD_BYTES, budget)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` in ``column``; values are never split."""
    for batch in batches:
        for chunk in _split_by_byte_budget(batch[column], SLICE_BYTES):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with the same numeric ``key`` are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(runs(batch[key].to_numpy())[0][-1])
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def taken(
    batch: pa.RecordBatch, columns: Sequence[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the values of ``columns`` at the given row indices, keyed by column name."""
    return {name: batch[name].take(indices) for name in columns}


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, passing nulls as empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _split_by_byte_budget(texts, SLICE_BYTES)]
        )

    return arrow_udf(apply_to_slices, return_type)(text)
