"""Inner, outer and override joins of any number of keyed datasets.

Datasets are passed by name, in order, each with the string columns ``rec_key`` and ``rec_value``.
Keys must match exactly, and the empty string is a valid key. A null key matches nothing, and a null
value is treated as empty. In a join result, dataset ``x`` has the *slot* column ``x_value``, which
is null if and only if that dataset has no matching record.
"""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from rangeloom import settings
from rangeloom.functions.columns import total
from rangeloom.functions.text import TAB, null_to_empty, append_position_label
from rangeloom.operators.records import RECORD
from rangeloom.operators.skew import CUT, SALT, HotKeys, scatter
from rangeloom.operators.windows import number_large_groups, number_small_groups
from rangeloom.workspace import materialize, materialize_with_metrics

Datasets = Mapping[str, DataFrame]

KEY = ("rec_key",)
SALTED_KEY = ("rec_key", SALT)


def slot_names(names: Iterable[str]) -> list[str]:
    """Return the slot column name for each dataset name."""
    return [f"{name}_value" for name in names]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _union_with_source_index(datasets: Datasets) -> DataFrame:
    """Union all datasets, tagging each record with its dataset's index as ``source``."""
    if not datasets:
        raise ValueError("there must be at least one dataset")
    return _union(
        records.select(lit(source).alias("source"), *RECORD)
        for source, records in enumerate(datasets.values())
    )


def _source_name(source_col: str, datasets: Datasets) -> Column:
    return lit(list(datasets))[col(source_col)]


def _counts_by_source(size: int) -> Column:
    return array(*[count_if(col("source") == source) for source in range(size)])


def union_datasets(datasets: Datasets) -> DataFrame:
    """Union all datasets, tagging each unchanged record with its dataset's name as ``feed``."""
    return _union_with_source_index(datasets).select(
        _source_name("source", datasets).alias("feed"), *RECORD
    )


def _is_outer(how: str) -> bool:
    if how not in ("inner", "outer"):
        raise ValueError(f"a side-by-side join is 'inner' or 'outer', not {how!r}")
    return how == "outer"


def _sort_merge_join(
    dfs: Sequence[DataFrame], on: Sequence[str], how: str
) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df.hint("merge"), list(on), how), dfs)


def _remove_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("rec_key", expr(f"if({SALT} < 0, null, rec_key)")).drop(SALT)


def _last_source(size: int) -> Column:
    return coalesce(
        *[when(col("_counts")[source] > 0, source) for source in reversed(range(size))]
    )


@dataclass(frozen=True)
class SaltedSides:
    """Inputs to a salted join on `SALTED_KEY`: all ``keys``, and a key/slot table per dataset.

    Once all are partitioned on those columns, in memory or on disk, no join needs another
    shuffle: left joins onto the keys preserve their partitioning, whereas chained full outer joins
    would shuffle the growing result once per dataset. Null keys are encoded as the empty key, with
    negative salts that are unique to each side.
    """

    keys: DataFrame
    sides: Sequence[DataFrame]

    def shuffled(self) -> "SaltedSides":
        """Repartition all tables to a fixed count, so adaptive execution cannot coalesce them."""
        num_partitions = settings.get_shuffle_partitions(self.keys.sparkSession)
        keys_df, *sides = (
            df.repartition(num_partitions, *SALTED_KEY)
            for df in (self.keys, *self.sides)
        )
        return SaltedSides(keys_df, sides)

    def salted_join(self, how: str) -> DataFrame:
        """Return the ``inner`` or ``outer`` join with its keys still salted."""
        if not _is_outer(how):
            return _sort_merge_join(
                [side.where(f"{SALT} >= 0") for side in self.sides], SALTED_KEY, "inner"
            )
        # A salt that received no records from the split dataset must not look like a non-match.
        is_empty_salt = _any(
            (col("_counts")[source] > 0) & col(side.columns[1]).isNull()
            for source, side in enumerate(self.sides)
        )
        joined_df = _sort_merge_join([self.keys, *self.sides], SALTED_KEY, "left")
        return joined_df.where(~is_empty_salt).drop("_counts", CUT)

    def join(self, how: str) -> DataFrame:
        """Return the ``inner`` or ``outer`` join with the salt removed."""
        return _remove_salt(self.salted_join(how))

    def winners(self) -> DataFrame:
        """Return each key's records from the last side that has it, with one slot set per row."""
        winner_dfs = []
        last_source = _last_source(len(self.sides))
        for source, side in enumerate(self.sides):
            keys_df = self.keys.where(last_source == source).where(
                f"{CUT} = {source} or {SALT} <= 0"
            )
            winner_dfs.append(
                _sort_merge_join([side, keys_df], SALTED_KEY, "left_semi")
            )
        return _remove_salt(_union(winner_dfs))


class CountedDatasets:
    """Datasets with precomputed key counts, so each subsequent join scans them only once.

    The materialized counts identify the hot keys, the keys of an outer join and the dataset that
    takes precedence for each key in an override join.
    """

    def __init__(self, datasets: Datasets) -> None:
        self.names = list(datasets)
        self._datasets = datasets
        source_counts = _counts_by_source(len(datasets)).alias("_counts")
        counts_df, metrics = materialize_with_metrics(
            _union_with_source_index(datasets).groupBy("rec_key").agg(source_counts),
            keys=F.count("rec_key"),
            keyless=total(when(isnull("rec_key"), array_max("_counts"))),
        )
        self.n_keys = metrics["keys"]
        self._counts = counts_df.where("rec_key is not null")
        self._hot = HotKeys.among(self._counts, KEY, "_counts")
        self._keyless_ways = (
            metrics["keyless"]
            // settings.get_hot_group_threshold(counts_df.sparkSession)
            + 1
        )

    def salted(self) -> SaltedSides:
        """Salt the datasets and their keys, spreading each hot key across several salts."""
        num_sources = len(self.names)
        num_null_salts = self._keyless_ways
        slots = slot_names(self.names)
        sides = []
        for source, records in enumerate(self._datasets.values()):
            side = records.select(
                "rec_key", null_to_empty("rec_value").alias(slots[source])
            )
            null_bucket = (
                pmod(scatter(side), lit(num_null_salts)) if num_null_salts > 1 else 0
            )
            salt = when(
                isnull("rec_key"), -1 - source - num_sources * null_bucket
            ).otherwise(col(SALT))
            salted_df = self._hot.salt(side, source)
            sides.append(
                salted_df.withColumns({"rec_key": null_to_empty("rec_key"), SALT: salt})
            )
        null_keys_df = self._counts.sparkSession.range(
            0, num_sources * num_null_salts, 1, 1
        ).select(
            lit("").alias("rec_key"),
            array(
                *[expr(f"bigint(id % {num_sources} = {n})") for n in range(num_sources)]
            ).alias("_counts"),
            expr("int(-1 - id)").alias(SALT),
        )
        keys_df = self._hot.with_cut(self._hot.salt(self._counts, num_sources))
        return SaltedSides(_union([keys_df, null_keys_df]), sides)

    def _spread(self) -> SaltedSides:
        return self.salted().shuffled() if self._hot else self.salted()

    def join(self, how: str) -> DataFrame:
        """See `join_datasets`."""
        return self._spread().join(how)

    def numbered_join(self, how: str) -> DataFrame:
        """See `numbered_join`. Row numbering needs an extra shuffle only if there are hot keys."""
        joined_df = self._spread().salted_join(how)
        slots = slot_names(self.names)
        numbered_dfs = []
        if self._hot:
            regular_df, hot_df = self._hot.split(materialize(joined_df))
            joined_df = regular_df.union(hot_df.where(f"{SALT} < 0"))
            hot_df = hot_df.where(f"{SALT} >= 0")
            numbered_dfs.append(
                number_large_groups(hot_df, slots, KEY, position="i", size="n")
            )
        numbered_dfs.append(
            number_small_groups(joined_df, slots, SALTED_KEY, position="i", size="n")
        )
        null_key_numbering = {
            name: expr(f"if({SALT} < 0, 1, {name})") for name in ("i", "n")
        }
        return _remove_salt(
            _union(numbered_dfs).withColumns(null_key_numbering)
        ).select("rec_key", "i", "n", *slots)

    def override_join(self) -> DataFrame:
        """See `override_join`."""
        return unpivot_slots(self._spread().winners(), self.names)


def join_datasets(datasets: Datasets, how: str) -> DataFrame:
    """Join the datasets on ``rec_key``, returning one row per combination of matching records.

    An ``inner`` join keeps the keys present in all datasets. An ``outer`` join keeps every key,
    and emits a separate row for each record with a null key.
    """
    return CountedDatasets(datasets).join(how)


def numbered_join(datasets: Datasets, how: str) -> DataFrame:
    """Like `join_datasets`, with a per-key row number ``i`` (by slot values) and count ``n``."""
    return CountedDatasets(datasets).numbered_join(how)


def flatten_join(numbered_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add ``out_value``: the tab-separated slots of a `numbered_join`, with an ``[i of n]`` label.

    A null slot is padded with as many tabs as the leftmost non-null slot, so that columns line up.
    """
    slots = slot_names(names)
    padding = regexp_replace(coalesce(*slots), f"[^{TAB}]+", "")
    line = concat_ws(TAB, *[coalesce(slot, padding) for slot in slots])
    return numbered_df.withColumn("out_value", append_position_label(line, "i", "n"))


def unpivot_slots(joined_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Unpivot each non-null slot into a record (``rec_key``, ``feed``, ``rec_value``)."""
    slots = [
        struct(lit(name).alias("feed"), col(f"{name}_value").alias("rec_value"))
        for name in names
    ]
    return joined_df.select("rec_key", inline(array(*slots))).where(
        "rec_value is not null"
    )


def override_join(datasets: Datasets) -> DataFrame:
    """Return each key's records from the last dataset that has it, whose name is in ``feed``.

    Records with a null key are always kept.
    """
    return CountedDatasets(datasets).override_join()


def _rows_per_join(size: int) -> dict[str, Column]:
    """Compute a key's output row count for each join type from its ``counts`` array."""
    counts = [col("counts")[source] for source in range(size)]
    return {
        "inner": math.prod(counts),
        "outer": math.prod(greatest(count, lit(1)) for count in counts),
        "override": coalesce(*[when(count > 0, count) for count in reversed(counts)]),
    }


def key_coverage(datasets: Datasets) -> DataFrame:
    """Count the datasets that have each key (``n_sources``) and its outer join rows (``n_rows``)."""
    keyed_df = _union_with_source_index(datasets).where("rec_key is not null")
    return (
        keyed_df.groupBy("rec_key")
        .agg(_counts_by_source(len(datasets)).alias("counts"))
        .select(
            "rec_key",
            F.size(array_remove("counts", 0)).alias("n_sources"),
            _rows_per_join(len(datasets))["outer"].alias("n_rows"),
        )
    )


def estimate_join_sizes(datasets: Datasets) -> DataFrame:
    """Estimate ``approx_rows`` for each ``join_kind`` without reading values or running a join.

    Only 64-bit key hashes are counted and shuffled, so hash collisions are the only source of
    error. Sampling would be cheaper, but can miss a single hot key that dominates the join size.
    """
    fingerprint = when(col("rec_key").isNotNull(), xxhash64("rec_key")).alias(
        "fingerprint"
    )
    counts = _union_with_source_index(datasets).groupBy(fingerprint)
    counts = counts.agg(
        _counts_by_source(len(datasets)).alias("counts"), F.count("*").alias("all")
    )
    has_key = col("fingerprint").isNotNull()
    size_exprs = [
        total(
            when(has_key, row_count).otherwise(
                0 if join_kind == "inner" else col("all")
            )
        ).alias(join_kind)
        for join_kind, row_count in _rows_per_join(len(datasets)).items()
    ]
    return counts.agg(*size_exprs).unpivot([], None, "join_kind", "approx_rows")


def reconcile(datasets: Datasets) -> DataFrame:
    """Preview an `override_join`: each key's ``winner``, ``n_kept``, ``n_replaced``, ``outcome``.

    The outcome is ``only`` if no earlier dataset has the key, ``same`` if every dataset with the
    key has the same multiset of values as the winner, and ``changed`` otherwise.
    """
    sources = range(len(datasets))
    source_pairs = [(earlier, later) for later in sources for earlier in range(later)]
    per_value_df = (
        _union_with_source_index(datasets)
        .where("rec_key is not null")
        .groupBy("rec_key", null_to_empty("rec_value"))
        .agg(
            _counts_by_source(len(datasets)).alias("counts"),
            F.max("source").alias("last"),
        )
    )
    counts = col("counts")
    last_source = col("last")
    per_key_df = per_value_df.groupBy("rec_key").agg(
        F.max(last_source).alias("last"),
        array(*[F.sum(counts[source]) for source in sources]).alias("counts"),
        *[
            F.max(counts[earlier] != counts[later]).alias(f"differ_{earlier}_{later}")
            for earlier, later in source_pairs
        ],
    )
    n_replaced = sum(counts[source] for source in sources) - counts[last_source]
    is_changed = _any(
        (last_source == later)
        & (counts[earlier] > 0)
        & col(f"differ_{earlier}_{later}")
        for earlier, later in source_pairs
    )
    outcome = (
        when(n_replaced == 0, "only").when(is_changed, "changed").otherwise("same")
    )
    return per_key_df.select(
        "rec_key",
        _source_name("last", datasets).alias("winner"),
        counts[last_source].alias("n_kept"),
        n_replaced.alias("n_replaced"),
        outcome.alias("outcome"),
    )
