"""An append-only store of bucketed key-value datasets that can be joined without a shuffle.

All datasets are bucketed and sorted by key and salt. Non-skewed keys use only salt 0. A key that
is hot in any dataset has multiple salts, tracked in the store's *salt map*. That dataset's rows
are *split* across the salts, and every other dataset *replicates* its rows to each salt. New
datasets use the existing map. If an addition increases a key's salt count, it also backfills the
replicas that earlier datasets need, in its own directory::

    addition-000003/
        _addition.json    dataset name and layout metadata
        rows/             records, one sorted file per bucket
        hot/              keys split in this dataset, with their salt counts
        for-000001/       backfilled replicas for the dataset in addition 1

Additions are atomic and never modify existing files. Only one writer is supported at a time; a
concurrent writer fails without changes. Join semantics match `rangeloom.operators.key_joins`.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from rangeloom import settings
from rangeloom.functions.text import null_to_empty
from rangeloom.operators.key_joins import KEY, slot_names
from rangeloom.operators.skew import LookupTable, lookup_join, scatter
from rangeloom.sources.filesystem import Location
from rangeloom.sources.joinable import read_bucketed, write_bucketed
from rangeloom.sources.publishing import publishing
from rangeloom.workspace import empty_dataframe, scratch_block

SALT = "salt"
SALTED_KEY = (*KEY, SALT)

_ROLE = "role"
# A joined row takes the highest role of its inputs, and only _OWN rows appear in results. Markers
# are placeholders that keep a split key present in salts that received none of its rows.
_COPY, _OWN, _MARKER = 0, 1, 2

_STORED_SCHEMA = f"rec_key string, {SALT} long, {_ROLE} int, rec_value string"
_HOT_KEYS_SCHEMA = "rec_key string, salts long"
_ADDITION = "addition-"
_NOTE_FILE = "_addition.json"
# Expected number of sampled rows for a key at the hot-key threshold; sets the sampling fraction.
_SAMPLES_PER_HOT_KEY = 200
_SALTS_PER_SHARE = 3


@dataclass(frozen=True)
class _DatasetEntry:
    number: int
    name: str
    store_id: str
    buckets: int
    has_hot_keys: bool = False
    widens: bool = False
    supplements: Sequence[int] = ()

    @property
    def folder(self) -> str:
        return f"{_ADDITION}{self.number:06}"


@dataclass(frozen=True)
class Layout:
    """The store ID, bucket count and salt map version that datasets must share to be joined."""

    store_id: str
    buckets: int
    salt_map_version: int


@dataclass(frozen=True)
class StoredDataset:
    """A stored dataset or join result that retains its bucketed layout for further joins."""

    layout: Layout
    _store: "JoinStore"
    _additions: Sequence[_DatasetEntry]
    _salted: DataFrame

    def rows(self) -> DataFrame:
        """Return ``rec_key`` and an ``x_value`` column per dataset ``x``, null where unmatched."""
        key = when(col(SALT) >= 0, col("rec_key")).alias("rec_key")
        value_cols = slot_names(entry.name for entry in self._additions)
        return self._salted.where(col(_ROLE) == _OWN).select(key, *value_cols)


def _replicate_across_salts(df: DataFrame, first_salt: Column) -> DataFrame:
    """Replicate rows from ``first_salt`` to ``salts - 1``, marking nonzero salts as copies."""
    exploded_df = df.withColumn(
        SALT, explode(sequence(first_salt.cast("long"), col("salts") - 1))
    )
    return exploded_df.withColumn(_ROLE, when(col(SALT) == 0, _OWN).otherwise(_COPY))


def _build_marker_rows(keys_df: DataFrame, first_salt: Column) -> DataFrame:
    marker_cols = {_ROLE: lit(_MARKER), "rec_value": lit(None).cast("string")}
    return _select_stored_columns(
        _replicate_across_salts(keys_df, first_salt).withColumns(marker_cols)
    )


def _select_stored_columns(df: DataFrame) -> DataFrame:
    return df.select(*SALTED_KEY, _ROLE, "rec_value")


def _salted(
    records: DataFrame, salt_map: LookupTable, entry: _DatasetEntry
) -> DataFrame:
    """Salt the records. Null keys become empty strings with negative salts unique to this entry."""
    joined_df = salt_map.join(
        records.withColumn("_ticket", scatter(records)), KEY, "left"
    )
    null_key_salt = (
        -1 - entry.number * entry.buckets - pmod("_ticket", lit(entry.buckets))
    )
    salts = (
        when(isnull("rec_key"), array(null_key_salt))
        .when(col("is_cut"), array(pmod("_ticket", "salts")))
        .otherwise(expr("sequence(0L, coalesce(salts, 1) - 1)"))
    )
    role = when(col("is_cut") | (col(SALT) <= 0), _OWN).otherwise(_COPY)
    salted_df = joined_df.withColumn(SALT, explode(salts))
    salted_df = _select_stored_columns(
        salted_df.withColumns({"rec_key": null_to_empty("rec_key"), _ROLE: role})
    )
    return salted_df.union(_build_marker_rows(salt_map.rows.where("is_cut"), lit(0)))


def _find_hot_keys(records: DataFrame, n_records: int, buckets: int) -> DataFrame:
    """Detect hot keys by sampling and return each key's required salt count as ``want``.

    A key is hot if its estimated row count exceeds both the average bucket size and the
    configured threshold.
    """
    threshold = max(
        settings.get_hot_group_threshold(records.sparkSession), n_records // buckets
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts_df = (
        records.select(*KEY).dropna().sample(fraction, seed=0).groupBy(*KEY).count()
    )
    skew_ratio = col("count") / (fraction * threshold)
    return counts_df.where(skew_ratio > 1).select(
        *KEY, ceil(_SALTS_PER_SHARE * skew_ratio).alias("want")
    )


class JoinStore:
    """A snapshot of the store at ``path``, loaded on construction and updated by `add`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path).qualified()
        folders = sorted(
            name for name in self._root.child_names() if name.startswith(_ADDITION)
        )
        manifests = [(self._root / name / _NOTE_FILE).read_bytes() for name in folders]
        self._additions = [
            _DatasetEntry(**json.loads(manifest)) for manifest in manifests
        ]

    @property
    def _current(self) -> dict[str, _DatasetEntry]:
        return {entry.name: entry for entry in self._additions}

    @property
    def names(self) -> list[str]:
        """The stored dataset names, in the order they were first added."""
        return list(self._current)

    def add(
        self,
        name: str,
        records: DataFrame,
        *,
        buckets: int | None = None,
        overwrite: bool = False,
    ) -> dict[str, int]:
        """Store ``rec_key`` and ``rec_value`` as ``name``; return record and salted key counts.

        The first dataset sets the number of ``buckets``, and later datasets must match it.
        Overwriting a dataset retains its files, which may include replicas for other datasets.
        """
        if not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a dataset's name is a lower-case identifier, unlike {name!r}"
            )
        if name in self._current and not overwrite:
            raise FileExistsError(
                f"{name} is stored already, and overwriting was not asked for"
            )
        with scratch_block(self._spark):
            return self._write(self._next_addition(name, buckets), records)

    def _write(self, entry: _DatasetEntry, records: DataFrame) -> dict[str, int]:
        records = records.select(
            "rec_key", null_to_empty("rec_value").alias("rec_value")
        )
        n_records = records.count()
        salt_map = self._widened_map(_find_hot_keys(records, n_records, entry.buckets))
        split_keys_df = salt_map.rows.where("is_cut")
        expanded_keys_df = salt_map.rows.where("salts > known")
        with publishing(self._spark, str(self._root / entry.folder)) as folder:
            write = partial(write_bucketed, buckets=entry.buckets, by=SALTED_KEY)
            write(_salted(records, salt_map, entry), f"{folder}/rows")
            if salt_map.row_count and not split_keys_df.isEmpty():
                split_keys_df.select(*KEY, "salts").write.parquet(f"{folder}/hot")
                entry = replace(
                    entry, has_hot_keys=True, widens=not expanded_keys_df.isEmpty()
                )
            other_entries = [
                other for other in self._current.values() if other.name != entry.name
            ]
            for other in other_entries if entry.widens else ():
                write(
                    self._supplement(other, expanded_keys_df),
                    f"{folder}/for-{other.number:06}",
                )
                entry = replace(entry, supplements=[*entry.supplements, other.number])
            (Location(self._spark, folder) / _NOTE_FILE).write_text(
                json.dumps(asdict(entry))
            )
        self._additions.append(entry)
        return {"records": n_records, "salted keys": salt_map.row_count}

    def dataset(self, name: str) -> StoredDataset:
        """Return the stored dataset with the given name."""
        if name not in self._current:
            raise KeyError(f"{self._root} holds {self.names}, but not {name!r}")
        entry = self._current[name]
        version = max(
            (other.number for other in self._additions if other.widens), default=0
        )
        df = self._scan([entry]).withColumnRenamed("rec_value", *slot_names([name]))
        return StoredDataset(
            Layout(entry.store_id, entry.buckets, version), self, [entry], df
        )

    def join(self, how: str, datasets: Sequence[StoredDataset | str]) -> StoredDataset:
        """Run an ``inner``, ``outer`` or ``override`` join of named datasets or prior join results.

        Each task merges one bucket from every input. A shuffle is needed only for an inner or outer
        join on a key that is hot in two inputs, since no layout can co-locate their cross product.
        """
        if how not in ("inner", "outer", "override"):
            raise ValueError(f"a join is 'inner', 'outer' or 'override', not {how!r}")
        datasets = [
            self.dataset(dataset) if isinstance(dataset, str) else dataset
            for dataset in datasets
        ]
        if len(layouts := {dataset.layout for dataset in datasets}) != 1:
            raise ValueError(
                f"a join needs datasets of one layout, not of {list(layouts)}"
            )
        entries = [entry for dataset in datasets for entry in dataset._additions]
        if len({entry.name for entry in entries}) < len(entries):
            raise ValueError("a dataset can take part in a join only once")
        if any(dataset._store._root != self._root for dataset in datasets):
            raise ValueError(
                f"a join in {self._root} needs datasets with the layout of that store"
            )
        sides = (
            self._winners(datasets) if how == "override" else self._cut_once(datasets)
        )
        role_cols = [f"{_ROLE}_{index}" for index in range(len(sides))]
        dfs = [
            side.withColumnRenamed(_ROLE, role_col)
            for side, role_col in zip(sides, role_cols)
        ]
        # Left joins onto the full key set preserve partitioning, which a full outer join would lose.
        joined_df = dfs.pop(0) if how == "inner" else self._keys(entries)
        for df in dfs:
            join_type = "inner" if how == "inner" else "left"
            joined_df = joined_df.join(df.hint("merge"), list(SALTED_KEY), join_type)
        result_df = joined_df.withColumn(_ROLE, array_max(array(*role_cols))).drop(
            *role_cols
        )
        return StoredDataset(
            datasets[0].layout, self, entries, result_df.where(isnotnull(_ROLE))
        )

    def _next_addition(self, name: str, buckets: int | None) -> _DatasetEntry:
        if not self._additions:
            return _DatasetEntry(
                1,
                name,
                uuid.uuid4().hex,
                buckets or settings.get_shuffle_partitions(self._spark),
            )
        first = self._additions[0]
        last = self._additions[-1]
        if buckets not in (None, first.buckets):
            raise ValueError(
                f"the store's layout has {first.buckets} buckets, not {buckets}"
            )
        return _DatasetEntry(last.number + 1, name, first.store_id, first.buckets)

    def _cut_keys(self, entries: Sequence[_DatasetEntry]) -> DataFrame:
        """Return the keys split in any of ``entries``. Passing all entries gives the salt map."""
        paths = [
            str(self._root / entry.folder / "hot")
            for entry in entries
            if entry.has_hot_keys
        ]
        if not paths:
            return empty_dataframe(self._spark, _HOT_KEYS_SCHEMA)
        hot_keys_df = self._spark.read.schema(_HOT_KEYS_SCHEMA).parquet(*paths)
        return hot_keys_df.groupBy(*KEY).agg(F.max("salts").alias("salts"))

    def _widened_map(self, hot_keys_df: DataFrame) -> LookupTable:
        """Return each salted key's old (``known``) and new (``salts``) salt count, and ``is_cut``."""
        merged_df = self._cut_keys(self._additions).join(hot_keys_df, list(KEY), "full")
        return LookupTable(
            merged_df.selectExpr(
                *KEY,
                "coalesce(salts, 1) as known",
                "greatest(salts, want) as salts",
                "want is not null as is_cut",
            )
        )

    def _supplement(
        self, entry: _DatasetEntry, expanded_keys_df: DataFrame
    ) -> DataFrame:
        """Build a dataset's backfill for new salts: markers for split keys, replicas for others."""
        split_keys_df = self._cut_keys([entry]).select(*KEY)
        first_salt = col("known")
        originals_df = self._scan([entry]).where(col(SALT) == 0)
        to_replicate_df = lookup_join(
            originals_df,
            expanded_keys_df.join(split_keys_df, list(KEY), "left_anti"),
            KEY,
        )
        markers_df = _build_marker_rows(
            expanded_keys_df.join(split_keys_df, list(KEY), "left_semi"), first_salt
        )
        return _select_stored_columns(
            _replicate_across_salts(to_replicate_df, first_salt)
        ).union(markers_df)

    def _scan(self, entries: Sequence[_DatasetEntry]) -> DataFrame:
        """Read the given datasets and their backfilled replicas as one bucketed table."""
        folders = [f"{entry.folder}/rows" for entry in entries] + [
            f"{later_entry.folder}/for-{entry.number:06}"
            for entry in entries
            for later_entry in self._additions
            if entry.number in later_entry.supplements
        ]
        pattern = self._root / f"{{{','.join(folders)}}}"
        return read_bucketed(
            self._spark, str(pattern), _STORED_SCHEMA, entries[0].buckets, SALTED_KEY
        )

    def _keys(self, entries: Sequence[_DatasetEntry]) -> DataFrame:
        return self._scan(entries).select(*SALTED_KEY).distinct()

    @staticmethod
    def _winners(datasets: Sequence[StoredDataset]) -> list[DataFrame]:
        """Anti-join each dataset against all later ones, so later datasets take precedence."""
        sides = [dataset._salted for dataset in datasets]
        for index, dataset in enumerate(datasets):
            keys_df = dataset._salted.select(*SALTED_KEY).hint("merge")
            sides[:index] = [
                side.join(keys_df, keys_df.columns, "left_anti")
                for side in sides[:index]
            ]
        return sides

    def _cut_once(self, datasets: Sequence[StoredDataset]) -> list[DataFrame]:
        """Return the join sides, replicating split rows whose key an earlier side also splits."""
        sides, prior_hot_entries = [], []
        for dataset in datasets:
            df, hot_entries = dataset._salted, [
                entry for entry in dataset._additions if entry.has_hot_keys
            ]
            if hot_entries and prior_hot_entries:
                keys_df, prior_keys_df = (
                    self._cut_keys(entries).select(*KEY)
                    for entries in (hot_entries, prior_hot_entries)
                )
                shared_keys_df = keys_df.intersect(prior_keys_df)
                shared_salt_map = LookupTable(
                    self._cut_keys(self._additions).join(shared_keys_df, list(KEY))
                )
                if shared_salt_map.row_count:
                    joined_df = shared_salt_map.join(df, KEY, "left")
                    is_shared_hot_key = isnotnull("salts") & (col(SALT) >= 0)
                    originals_df = joined_df.where(
                        is_shared_hot_key & (col(_ROLE) == _OWN)
                    )
                    replicas_df = _replicate_across_salts(originals_df, lit(0))
                    df = (
                        joined_df.where(~is_shared_hot_key)
                        .union(replicas_df)
                        .drop("salts")
                    )
            sides.append(df)
            prior_hot_entries += hot_entries
        return sides
