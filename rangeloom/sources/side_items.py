"""Distribute files and archives to executors so that tasks can open them by local path.

Spark downloads each item once to every executor's disk, including executors added later. Unlike a
`rangeloom.sources.side_files.SideFile`, an item is never held in memory, so it suits databases,
models and libraries that require a file path.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from rangeloom.sources.filesystem import Location
from rangeloom.workspace import create_scratch_folder

logger = logging.getLogger(__name__)

MAX_SIDE_ITEM_BYTES = 4 << 30
ARCHIVE_SUFFIXES = (".zip", ".jar", ".tar", ".tar.gz", ".tgz")


def _archive_suffix(path: str) -> str:
    for suffix in ARCHIVE_SUFFIXES:
        if path.lower().endswith(suffix):
            return suffix
    raise ValueError(
        f"the name of an archive ends in one of {ARCHIVE_SUFFIXES}, unlike {path}"
    )


@dataclass(frozen=True)
class SideItems:
    """Maps caller-defined item names to executor-local paths. Pass it as a task parameter."""

    _local_names: Mapping[str, str]

    @classmethod
    def ship(
        cls,
        spark: SparkSession,
        files: Mapping[str, str] | None = None,
        archives: Mapping[str, str] | None = None,
        limit: int = MAX_SIDE_ITEM_BYTES,
    ) -> "SideItems":
        """Distribute named files and archives from any file system that Spark supports.

        Archives are extracted. Missing items are skipped with a warning, and items larger than
        ``limit`` bytes raise `ValueError`. Spark identifies items by file name for the lifetime of
        the application, so each is shipped from a uniquely named copy. This avoids name collisions,
        and later changes to the source have no effect.
        """
        files, archives = dict(files or {}), dict(archives or {})
        if files.keys() & archives.keys() or any(
            "/" in name for name in files | archives
        ):
            raise ValueError("side items need distinct names without a slash")
        scratch_dir = Location(spark, create_scratch_folder(spark))
        local_names = {}
        for name, path in (files | archives).items():
            source = Location(spark, path)
            unique_name = f"side-{uuid.uuid4().hex}"
            if not source.exists():
                logger.warning(
                    "skipping the side item %s, as %s does not exist", name, path
                )
            elif source.size() > limit:
                raise ValueError(
                    f"{path} has more than {limit} bytes; join it as a table instead"
                )
            elif name in archives:
                copy = source.copy(
                    scratch_dir / f"{unique_name}{_archive_suffix(str(path))}"
                )
                spark.sparkContext.addArchive(f"{copy.uri()}#{unique_name}")
                local_names[name] = unique_name
            else:
                suffix = Path(str(path)).suffix
                local_names[name] = unique_name + (
                    suffix if suffix[1:].encode().isalnum() else ""
                )
                spark.sparkContext.addFile(
                    source.copy(scratch_dir / local_names[name]).uri()
                )
        return cls(local_names)

    def path(self, item: str) -> Path:
        """Return the local path of ``name`` or archive member ``name/entry``, for read-only use."""
        name, _, entry = item.partition("/")
        if name not in self._local_names:
            raise FileNotFoundError(f"no side item {name!r} was shipped")
        return Path(SparkFiles.get(self._local_names[name]), entry)

    def has(self, item: str) -> bool:
        """Return whether ``item`` was shipped and exists on this machine."""
        return item.partition("/")[0] in self._local_names and self.path(item).exists()

    def check(self, spark: SparkSession, items: Sequence[str]) -> dict[str, bool]:
        """Run a task to check whether each item is available on an executor."""

        def check_items(_: object) -> list[pa.RecordBatch]:
            return [
                pa.record_batch({"found": pa.array(map(self.has, items), pa.bool_())})
            ]

        found = (
            spark.range(0, 1, 1, 1)
            .mapInArrow(check_items, "found boolean")
            .toArrow()["found"]
        )
        return dict(zip(items, found.to_pylist(), strict=True))
