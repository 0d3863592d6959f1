"""A bitmap of the address space for pre-filtering addresses that cannot match any range."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    get,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
)

from rangeloom.functions.addresses import ADDRESS_COUNT, MAX_ADDRESS

CELL_BITS = 8
"""Each bit represents an aligned *cell* of 256 addresses, the smallest common allocation."""

_WORD_BITS = 6
_WORDS = ADDRESS_COUNT >> (CELL_BITS + _WORD_BITS)


def _cell(address_col: str) -> Column:
    return shiftright(least(greatest(address_col, lit(0)), lit(MAX_ADDRESS)), CELL_BITS)


def _endpoint_bitmap_words(ranges: DataFrame) -> DataFrame:
    """Aggregate ranges by each bitmap ``word`` in which they begin or end.

    ``bits`` marks the cells they cover in that word, and ``reach`` is the last word they extend to.
    Each range explodes to two rows regardless of width, and the result has at most `_WORDS` rows.
    """
    cells_df = ranges.select(
        _cell("range_begin").alias("first"), _cell("range_end").alias("last")
    )
    endpoints_df = cells_df.selectExpr(
        "*", "explode(array(first div 64, last div 64)) as word"
    )
    start_mask = "shiftleft(-1L, int(greatest(first - word * 64, 0)))"
    end_mask = "shiftrightunsigned(-1L, int(63 - least(last - word * 64, 63)))"
    return endpoints_df.groupBy("word").agg(
        expr(f"bit_or({start_mask} & {end_mask}) as bits"),
        expr("max(last) div 64 as reach"),
    )


class CoverageBitmap:
    """A bitmap of the cells that overlap any range. It takes 2 MiB regardless of the range count.

    That is small enough to send to every task even when the range list is not, so addresses that
    cannot match any range are filtered out as they are read.
    """

    def __init__(self, ranges: DataFrame) -> None:
        word_indices, bits, last_words = (
            column.to_numpy()
            for column in _endpoint_bitmap_words(ranges).toArrow().columns
        )
        words, last_covered = np.zeros((2, _WORDS), np.int64)
        words[word_indices], last_covered[word_indices] = bits, last_words
        words[1:][np.maximum.accumulate(last_covered)[:-1] > np.arange(1, _WORDS)] = -1
        self.share = float(np.bitwise_count(words.view(np.uint64)).mean() / 64)
        """The fraction of the address space in covered cells, from 0 to 1."""
        bitmap_table = pa.table({"words": pa.ListArray.from_arrays([0, _WORDS], words)})
        self._words = ranges.sparkSession.createDataFrame(bitmap_table)

    def might_contain(self, address_col: str = "address") -> Column:
        """Return a predicate that is true for addresses whose cell overlaps a range.

        False positives are possible, but false negatives are not.
        """
        cell = _cell(address_col)
        word = get(self._words.scalar(), shiftright(cell, _WORD_BITS).cast("int"))
        return isnotnull(address_col) & (getbit(word, (cell % 64).cast("int")) == 1)

    def screen(self, points: DataFrame) -> DataFrame:
        """Filter ``points`` to the rows whose ``address`` might fall within a range."""
        return points if self.share == 1 else points.where(self.might_contain())
