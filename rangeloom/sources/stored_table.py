"""A partitioned Parquet table with atomic commits."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from rangeloom.sources.filesystem import Location
from rangeloom.sources.publishing import publishing
from rangeloom.workspace import materialize_with_metrics, scratch_block

LAYER = "layer"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A single-writer table that stays consistent if a write is interrupted at any point.

    An update writes only the affected partitions, to a new directory. It takes effect when a small
    commit file is renamed into place. That file lists each partition's current directory and holds
    the writer's ``note`` metadata on what was applied. Old directories are kept for active readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ) -> None:
        """``partition_expr`` computes each row's partition ID and must not change between runs."""
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._part = partition_expr.cast("long")
        commits = self._root / "commits"
        latest = max(
            (name for name in commits.child_names() if name[0].isdigit()), default=None
        )
        self._commit = _Commit(
            **(json.loads((commits / latest).read_bytes()) if latest else {})
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit.number > 0

    @property
    def note(self) -> Mapping[str, Any]:
        """The writer's metadata from the latest commit."""
        return self._commit.note

    @property
    def parts(self) -> list[int]:
        """The sorted IDs of the non-empty partitions."""
        return sorted(map(int, self._commit.folders))

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, scanning only ``partitions`` if given."""
        selected = (
            self.parts
            if partitions is None
            else sorted(set(partitions) & set(self.parts))
        )
        paths = [
            str(self._root / self._commit.folders[str(partition)])
            for partition in selected
        ]
        if not paths:
            null_cols = [
                lit(None).cast(col.dataType).alias(col.name) for col in self._schema
            ]
            return self._spark.range(0).select(*null_cols)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self,
        partitions: Iterable[int],
        df: DataFrame,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, which may also add new partitions."""
        data_dir = f"data/{uuid.uuid4().hex}"
        rebalanced_df = (
            df.to(self._schema).withColumn("part", self._part).hint("rebalance", "part")
        )
        rebalanced_df.write.partitionBy("part").parquet(str(self._root / data_dir))
        written = {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in (self._root / data_dir).child_names()
            if name.startswith("part=")
        }
        replaced = set(map(str, partitions))
        retained = {
            key: path
            for key, path in self._commit.folders.items()
            if key not in replaced
        }
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"rows fall into parts {sorted(conflicts)}, which are not being replaced"
            )
        commit = _Commit(self._commit.number + 1, retained | written, dict(note or {}))
        commit_file = self._root / f"commits/{commit.number:012}.json"
        with publishing(self._spark, str(commit_file)) as staging:
            Location(self._spark, staging).write_text(json.dumps(asdict(commit)))
        self._commit = commit

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing, changes)``."""
        with scratch_block(self._spark):
            changes, metrics = materialize_with_metrics(
                changes, parts=collect_set(self._part)
            )
            self.replace(
                metrics["parts"], combine(self.read(metrics["parts"]), changes), note
            )


class LayeredTable:
    """A merge-on-read table for scattered updates, which commits each batch as a new layer.

    A merge writes only its own batch. On read, ``combine`` reduces all layers to the current rows,
    using the `LAYER` column for commit order. It must return the same result whether or not earlier
    layers were already combined. `compact` persists that result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._layers = StoredTable(spark, path, f"{schema}, {LAYER} long", F.col(LAYER))
        self._columns = StructType.fromDDL(schema).names
        self._combine = combine

    @property
    def note(self) -> Mapping[str, Any]:
        """The writer's metadata from the latest merge."""
        return self._layers.note

    def read(self) -> DataFrame:
        """Combine all layers and return the current rows."""
        return self._combine(self._layers.read()).select(*self._columns)

    def merge(self, changes: DataFrame, note: Mapping[str, Any] | None = None) -> None:
        """Commit ``changes`` as a new layer."""
        self._layers.replace([], self._as_new_layer(changes), note)

    def compact(self) -> None:
        """Compact all layers into one to speed up reads without changing their results."""
        if len(self._layers.parts) > 1:
            self._layers.replace(
                self._layers.parts, self._as_new_layer(self.read()), self.note
            )

    def _as_new_layer(self, df: DataFrame) -> DataFrame:
        return df.withColumn(LAYER, lit(max(self._layers.parts, default=0) + 1))
