"""Hot key detection and skew-aware joins.

The statistics collected here only select between equivalent plans. A missed hot key, or a hash
collision between a regular key and a hot key, affects performance but not correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rangeloom import settings
from rangeloom.functions.columns import total
from rangeloom.workspace import materialize_with_metrics

SALT = "_salt"
CUT = "_cut"

# Expected number of sampled rows for a key at the hot key threshold; sets the sampling rate.
_SAMPLE_HITS_AT_LIMIT = 200
# Minimum number of sampled rows needed to estimate a key's size.
_MIN_SAMPLE_HITS = 4
_ROW_OVERHEAD_BYTES = 24


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in a broadcast table."""
    terms = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            terms.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0) * 4L")
    return expr(" + ".join(terms))


class LookupTable:
    """A materialized table whose measured size determines a safe join strategy.

    Spark's own size estimate is based on compressed file sizes and ignores rows added by
    ``explode``, so it can be too low by orders of magnitude.
    """

    def __init__(self, table: DataFrame) -> None:
        self.rows, metrics = materialize_with_metrics(
            table, rows=F.count("*"), bytes=total(estimate_row_bytes(table))
        )
        self.row_count = metrics["rows"]
        self.fits_broadcast = metrics["bytes"] <= settings.broadcast_bytes(
            table.sparkSession
        )

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it is small enough, otherwise a sort-merge hint."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to the table, using a broadcast join if it fits and `salted_join` if not."""
        if self.fits_broadcast:
            return df.join(self.hinted, list(keys), how)
        return salted_join(df, self.rows, keys, how)


def _fingerprint(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_fingerprint")


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table or join that have too many rows for a single task.

    The keys are stored in a `LookupTable`, regardless of their number. For each key, the input at
    index `CUT` is split into ``_ways`` salt buckets and the other inputs are replicated.
    """

    keys: Sequence[str]
    _table: LookupTable

    @classmethod
    def find(
        cls, inputs: Sequence[DataFrame], keys: Sequence[str], *, exact: bool = False
    ) -> "HotKeys":
        """Find the keys whose product of row counts across ``inputs`` exceeds the hot threshold.

        A small sample detects keys that are frequent in at least one input. ``exact`` counts every
        row, so it also detects keys with moderate counts in each input but a large product.
        """
        threshold = settings.get_hot_group_threshold(inputs[0].sparkSession)
        rate = 1.0 if exact else min(1.0, _SAMPLE_HITS_AT_LIMIT / threshold)
        return cls._of(_estimate_key_sizes(inputs, keys, rate), keys)

    @classmethod
    def among(
        cls, key_counts: DataFrame, keys: Sequence[str], sizes_col: str
    ) -> "HotKeys":
        """Like `find`, but from one row per key with its per-input row counts in ``sizes_col``."""
        return cls._of(
            key_counts.select(_fingerprint(keys), col(sizes_col).alias("sizes")), keys
        )

    @classmethod
    def _of(cls, key_sizes: DataFrame, keys: Sequence[str]) -> "HotKeys":
        spark = key_sizes.sparkSession
        n_rows = expr(
            "aggregate(sizes, 1d, (product, size) -> product * greatest(size, 1))"
        )
        skew_ratio = n_rows / settings.get_hot_group_threshold(spark)
        hot_df = key_sizes.where(skew_ratio > 1).select(
            "_fingerprint",
            expr("int(array_position(sizes, array_max(sizes)) - 1)").alias(CUT),
            least(3 * skew_ratio, lit(4 * settings.get_shuffle_partitions(spark)))
            .cast("int")
            .alias("_ways"),
        )
        # Few rows remain, so write at most one file per core.
        return cls(
            tuple(keys),
            LookupTable(hot_df.coalesce(spark.sparkContext.defaultParallelism)),
        )

    def __bool__(self) -> bool:
        return self._table.row_count > 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        labelled_df = self.with_cut(df)
        is_hot = col(CUT).isNotNull()
        return labelled_df.where(~is_hot).drop(CUT), labelled_df.where(is_hot).drop(CUT)

    def with_cut(self, df: DataFrame) -> DataFrame:
        """Add the `CUT` column: the index of the input to split, or null for regular keys."""
        return self._labelled(df).drop("_ways")

    def salt(self, df: DataFrame, input_index: int) -> DataFrame:
        """Add the `SALT` column to the input at ``input_index``, for use as an extra join key.

        Each combination of rows matches on exactly one salt value. The salt is derived from the
        row's content and source partition, so it is stable across task retries and still
        distributes large numbers of duplicate rows.
        """
        if not self:
            return df.withColumn(SALT, lit(0))
        hashed_df = df.withColumn(SALT, scatter(df))
        salts = when(col(CUT) == input_index, array(pmod(SALT, "_ways"))).otherwise(
            sequence(lit(0), coalesce("_ways", lit(1)) - 1)
        )
        return self._labelled(hashed_df).select(*df.columns, explode(salts).alias(SALT))

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Sort-merge join the two inputs, distributing each hot key across several tasks.

        The partition count is fixed because adaptive query execution sizes partitions by input,
        and would coalesce small ones whose row count only explodes in the join.
        """
        if not self:
            return left.join(right.hint("merge"), list(self.keys), how)
        n_partitions = settings.get_shuffle_partitions(left.sparkSession)
        keys = [*self.keys, SALT]
        left = self.salt(left, 0)
        right = self.salt(right, 1)
        partitioned_right = right.repartition(n_partitions, *keys).hint("merge")
        return (
            left.repartition(n_partitions, *keys)
            .join(partitioned_right, keys, how)
            .drop(SALT)
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        if not self:
            return df.withColumns(dict.fromkeys((CUT, "_ways"), lit(None).cast("int")))
        hashed_df = df.select("*", _fingerprint(self.keys))
        return hashed_df.join(self._table.hinted, "_fingerprint", "left").drop(
            "_fingerprint"
        )


def scatter(df: DataFrame) -> Column:
    """Hash each row with its partition ID, which spreads duplicates and is stable on retry."""
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.hash(spark_partition_id(), *hashable_cols)


def _estimate_key_sizes(
    inputs: Sequence[DataFrame], keys: Sequence[str], rate: float
) -> DataFrame:
    """Estimate each key fingerprint's row count per input, returned in the ``sizes`` array."""
    samples = [
        (df if rate == 1 else df.sample(fraction=rate, seed=input_index)).select(
            _fingerprint(keys), lit(input_index).alias("source")
        )
        for input_index, df in enumerate(inputs)
    ]
    min_hits = 1 if rate == 1 else _MIN_SAMPLE_HITS
    counts = [
        count_if(col("source") == input_index) for input_index in range(len(inputs))
    ]
    sizes = [when(count >= min_hits, count / rate).otherwise(0.0) for count in counts]
    sampled_keys = reduce(DataFrame.union, samples)
    return sampled_keys.groupBy("_fingerprint").agg(array(*sizes).alias("sizes"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
) -> DataFrame:
    """Sort-merge join two DataFrames, salting hot keys to distribute them across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The join keys must have the
    same types on both sides. With ``many_to_many``, keys are counted exactly: a few thousand rows
    on each side can produce millions of output rows, which sampling would not detect.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of kind {how!r}")
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"the join keys {list(keys)} differ in type")
    # Deciding whether a left row has a match requires all right rows for its key, so the right
    # side can only be split in an inner join.
    inputs = [left, right] if how == "inner" else [left]
    return HotKeys.find(inputs, keys, exact=many_to_many).join(left, right, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use `LookupTable`."""
    return LookupTable(table).join(df, keys, how)


def join_group_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``df`` to ``summaries``, which has one row per group, using null-safe key equality."""
    key_aliases = {key: f"_summary_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(summaries.withColumnsRenamed(key_aliases), condition).drop(
        *key_aliases.values()
    )


def with_group_max(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` of each key group as column ``name``.

    Regular keys use a single window. Hot keys are aggregated separately, and the small result
    (one row per hot key) is joined back to avoid shuffling their rows.
    """
    window_max = F.max(value).over(Window.partitionBy(*keys))
    hot_keys = HotKeys.find([df], keys)
    if not hot_keys:
        return df.withColumn(name, window_max)
    regular_df, hot_df = hot_keys.split(df)
    maxima = LookupTable(hot_df.groupBy(*keys).agg(F.max(value).alias(name))).hinted
    return regular_df.withColumn(name, window_max).unionByName(
        join_group_summaries(hot_df, maxima, keys)
    )
