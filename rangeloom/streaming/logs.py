"""Streaming jobs for web access logs."""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    floor,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)

from rangeloom.functions.log_fields import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_day
from rangeloom.jobs.report import job_run
from rangeloom.operators.access_log import is_request, log_counters, parse_log
from rangeloom.operators.quality import PASS_THRESHOLD, grade
from rangeloom.operators.range_join import BOUNDS, NetworkIndex, RangeIndex
from rangeloom.operators.range_lists import render_addresses
from rangeloom.operators.traffic import hourly_traffic
from rangeloom.operators.visits import (
    SESSION_TIMEOUT_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from rangeloom.sources.datasets import with_line_ids
from rangeloom.sources.filesystem import Location
from rangeloom.sources.stored_table import StoredTable
from rangeloom.streaming.base import StreamJob, TableStreamJob
from rangeloom.workspace import materialize, materialize_with_metrics

LINES_PER_BATCH = 10**12


class LogAttribution(StreamJob):
    """Appends one row per request and matching range, in one directory per batch.

    Each batch directory is published atomically with its rejected line count. If the input has no
    ``line_id``, lines are numbered across the batch's files in path order, offset by
    `LINES_PER_BATCH` times the batch ID.
    """

    schema = (
        "line_id long, range_id long, address string, range_begin string, range_end string, "
        "network string, rest string"
    )

    def __init__(self, spark: SparkSession, folder: str, ranges: DataFrame) -> None:
        super().__init__(spark, folder)
        self._ranges = ranges.select("range_id", *BOUNDS, "network")
        self._matches = Location(spark, self.folder) / "matches"

    def set_up(self) -> None:
        self._index = RangeIndex(self._ranges)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if "line_id" in stream_df.columns:
            return stream_df.select(col("line_id").cast("long"), "line")
        file_split = struct("_metadata.file_path", "_metadata.file_block_start")
        return stream_df.select(file_split.alias("file_split"), "line")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        output_dir = self._matches / f"batch-{batch_id:012}"
        if output_dir.exists():
            return
        with job_run(self.spark, str(output_dir), overwrite=False) as (
            staging_dir,
            report,
        ):
            lines = with_line_ids(parse_log(batch_df).drop("line", "reject_reason"))
            if "line_id" not in batch_df.columns:
                lines = lines.withColumn(
                    "line_id", col("line_id") + batch_id * LINES_PER_BATCH
                )
            with report.counting(lines, log_counters()) as observed_df:
                requests = materialize(observed_df).where("address is not null")
            matches = self._index.join(requests)
            matches = matches.select(
                "line_id", "range_id", "address", *BOUNDS, "network", "rest"
            )
            render_addresses(matches, "address", *BOUNDS).write.parquet(staging_dir)

    def read(self) -> DataFrame:
        if not self._matches.exists():
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(str(self._matches), recursiveFileLookup=True)


class HourlyHits(TableStreamJob):
    """Counts requests per network and UTC hour, rewriting only the affected day partitions."""

    schema = "network string, hour long, n_requests long"

    def __init__(self, spark: SparkSession, folder: str, ranges: DataFrame) -> None:
        super().__init__(spark, folder)
        self._ranges = ranges.select(*BOUNDS, "network")

    def set_up(self) -> None:
        self._networks = NetworkIndex(self._ranges)

    def table(self, spark: SparkSession) -> StoredTable:
        return StoredTable(spark, self.table_path, self.schema, floor(col("hour") / 24))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line")

    def merge(
        self, table: StoredTable, batch_df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        def merge_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            by_network_hour = existing_df.unionByName(new_df).groupBy("network", "hour")
            return by_network_hour.agg(F.sum("n_requests").alias("n_requests"))

        table.merge(hourly_traffic(batch_df, self._networks), merge_counts, metadata)

    def read(self) -> DataFrame:
        hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
        return (
            super()
            .read()
            .select("network", hour_start.alias("hour_start"), "n_requests")
        )


class ClientVisits(TableStreamJob):
    """Sessionizes each client's requests, partitioning the sessions by end day.

    A late-arriving line may merge two sessions. A batch rewrites only the partitions for its own
    days, plus those holding a session that comes within the session timeout of one of those days.
    """

    schema = "address long, visit_start long, visit_end long, n_requests long"

    def __init__(
        self, spark: SparkSession, folder: str, timeout: int = SESSION_TIMEOUT_SECONDS
    ):
        super().__init__(spark, folder)
        self._pause = timeout

    def table(self, spark: SparkSession) -> StoredTable:
        return StoredTable(spark, self.table_path, self.schema, epoch_day("visit_end"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line")

    def merge(
        self, table: StoredTable, batch_df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        partial_sessions, metrics = materialize_with_metrics(
            build_partial_sessions(batch_df, self._pause),
            first_days=collect_set(epoch_day("visit_start")),
            last_days=collect_set(epoch_day("visit_end")),
        )
        days = {*metrics["first_days"], *metrics["last_days"]}
        if days:
            days |= self._parts_reaching(table, days)
            sessions = merge_sessions(
                table.read(days).unionByName(partial_sessions), self._pause
            )
            table.replace(days, sessions, metadata)

    def _parts_reaching(self, table: StoredTable, days: set[int]) -> set[int]:
        """Return other partitions with a session that a line from one of ``days`` could extend."""
        earliest_day = min(days) - math.ceil(self._pause / SECONDS_PER_DAY)
        candidate_days = [
            day for day in table.parts if day >= earliest_day and day not in days
        ]
        if not candidate_days:
            return set()
        start = col("visit_start") - self._pause
        end = col("visit_end") + self._pause
        day_span = sequence(epoch_day(start), epoch_day(end))
        overlapping_df = table.read(candidate_days).where(
            exists(day_span, lambda day: day.isin(days))
        )
        return set(overlapping_df.agg(collect_set(epoch_day("visit_end"))).first()[0])

    def read(self) -> DataFrame:
        timestamp_cols = {
            name: timestamp_seconds(name) for name in ("visit_start", "visit_end")
        }
        return super().read().withColumns(timestamp_cols)


class LogQuality(TableStreamJob):
    """Grades each server by its ratio of valid lines, overwriting the whole table every batch."""

    schema = "web_server string, n_lines long, n_valid long, last_received timestamp, status string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Fraction | float = PASS_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self._status = grade("n_lines", "n_valid", threshold)

    def table(self, spark: SparkSession) -> StoredTable:
        return StoredTable(spark, self.table_path, self.schema, lit(0))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "web_server",
            lit(1).alias("n_lines"),
            is_request().cast("int").alias("n_valid"),
            col("received_at").alias("last_received"),
        )

    def merge(
        self, table: StoredTable, batch_df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        by_server = (
            table.read().drop("status").unionByName(batch_df).groupBy("web_server")
        )
        totals = by_server.agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_valid").alias("n_valid"),
            F.max("last_received").alias("last_received"),
        )
        table.replace(table.parts, totals.withColumn("status", self._status), metadata)
