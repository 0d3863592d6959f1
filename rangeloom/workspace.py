"""Intermediate data, stored in the cluster's shared directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rangeloom import settings
from rangeloom.sources.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

Save = Callable[[DataFrame], DataFrame]

# Applied while saving a table. Shuffle files are not needed afterwards, so they are deleted eagerly,
# and Arrow batches sent to Python are kept small so that wide rows do not exhaust off-heap memory.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Small row groups limit the writer's buffer size and keep highly compressed files splittable.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 1024 * 1024)}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    If the session has none yet, one is made under a random name and removed when the application
    ends. Only a local session may fall back to a temporary folder: on a cluster, the other
    machines could not see it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not base_dir and not settings.is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(base_dir or tempfile.gettempdir())
        Location(spark, sc.getCheckpointDir()).remove_at_exit()
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory, deleted when the application exits."""
    scratch_dir = (
        Location(spark, get_shared_folder(spark)) / f"scratch-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path that does not exist yet, inside a new scratch directory."""
    return f"{create_scratch_folder(spark)}/{name}"


def _get_scoped_scratch_files(spark: SparkSession) -> ContextVar[list[Location]]:
    """Return the ContextVar tracking this thread's innermost `scratch_block` files across sessions.

    It is stored on the SparkContext because module globals may be pickled and sent to the workers.
    """
    return vars(spark.sparkContext).setdefault(
        "rangeloom_block_files", ContextVar("block_files")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory.

    The files are deleted when the enclosing `scratch_block` exits, or else at application exit.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    checkpoint_dir = Location(rows.sparkSession, path)
    checkpoint_dir.remove_at_exit()
    _get_scoped_scratch_files(rows.sparkSession).get([]).append(checkpoint_dir)
    return checkpointed_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute the aggregate ``metrics`` in the same pass.

    Metrics are observed in the final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def empty_dataframe(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it launches no tasks."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


class _ConfOverride:
    """A reference-counted session config override, applied on first entry and undone on last exit."""

    def __init__(self, spark: SparkSession, overrides: dict[str, str]) -> None:
        self._conf = spark.conf
        self._values = overrides
        self._lock = Lock()
        self._running = 0
        self._usual: dict[str, str] = {}

    def __enter__(self) -> None:
        with self._lock:
            if not self._running:
                self._usual = {key: self._conf.get(key) for key in self._values}
                self._apply(self._values)
            self._running += 1

    def __exit__(self, *_: object) -> None:
        with self._lock:
            self._running -= 1
            if not self._running:
                self._apply(self._usual)

    def _apply(self, values: dict[str, str]) -> None:
        for key, value in values.items():
            self._conf.set(key, value)


def override_conf(spark: SparkSession, overrides: dict[str, str]) -> _ConfOverride:
    """Return a thread-safe context manager that temporarily overrides session config."""
    registry = vars(spark).setdefault("rangeloom_held_settings", {})
    return registry.setdefault(
        tuple(overrides.items()), _ConfOverride(spark, overrides)
    )


def _use_materialize_conf(spark: SparkSession) -> _ConfOverride:
    return override_conf(spark, _MATERIALIZE_CONF)


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    with _use_materialize_conf(rows.sparkSession):
        rows.write.options(**_TABLE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_table(rows: DataFrame) -> DataFrame:
    """Save ``rows`` until the application exits, as Parquet so later steps can prune columns."""
    return _write_table(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints this thread creates in the block when it exits, even on error.

    This includes the checkpoints of lookup joins and range indexes. Any result needed afterwards
    must be written out or saved with `save_table`.
    """
    scratch_paths: list[Location] = []
    token = _get_scoped_scratch_files(spark).set(scratch_paths)
    try:
        yield
    finally:
        _get_scoped_scratch_files(spark).reset(token)
        for path in scratch_paths:
            path.remove()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Open a `scratch_block` and yield a `save_table` variant whose tables are deleted on exit."""
    with scratch_block(spark):
        scratch_dir = Location(spark, create_scratch_folder(spark))
        table_ids = count()
        _get_scoped_scratch_files(spark).get().append(scratch_dir)
        yield lambda rows: _write_table(
            rows, str(scratch_dir / f"table-{next(table_ids)}")
        )
