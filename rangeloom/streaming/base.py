"""Shared sources, triggers and exactly-once micro-batch processing for streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rangeloom.sources.stored_table import LayeredTable, StoredTable
from rangeloom.workspace import scratch_block, new_scratch_path

Table = StoredTable | LayeredTable

_FILES_PER_REPLAYED_BATCH = 4


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from files arriving in ``folder``. For ``text``, use schema ``line string``."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(folder))


def replay(df: DataFrame, batches: int) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    replay_dir = new_scratch_path(df.sparkSession, "replay")
    rows_per_file = math.ceil(df.count() / (batches * _FILES_PER_REPLAYED_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(replay_dir)
    n_files = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    return read_file_stream(
        spark, replay_dir, df.schema, files_per_batch=math.ceil(n_files / batches)
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its results under ``folder``.

    DataFrame checkpoints are deleted after each batch, so the shared directory does not keep growing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)

    def set_up(self) -> None:
        """Create resources that all batches of a run share and that must outlive each batch."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the stream itself, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark may redeliver the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval``, or with ``availableNow`` if there is none."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        self.set_up()
        return (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the results."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_block(self.spark):
            self.process(batch_df, batch_id)


class TableStreamJob(StreamJob):
    """A streaming job that merges each micro-batch into a stored table.

    Writes are idempotent: the batch ID is committed with the rows, so a replayed batch is skipped.
    """

    schema: str

    @property
    def table_path(self) -> str:
        """The path of the target table."""
        return f"{self.folder}/table"

    @abstractmethod
    def table(self, spark: SparkSession) -> Table:
        """Return the table as of its last commit."""

    @abstractmethod
    def merge(
        self, table: Table, batch_df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        """Merge one batch into the table, recording ``metadata`` with the commit."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table(batch_df.sparkSession)
        if batch_id > table.note.get("batch_id", -1):
            self.merge(table, batch_df, {"batch_id": batch_id})

    def read(self) -> DataFrame:
        return self.table(self.spark).read()
