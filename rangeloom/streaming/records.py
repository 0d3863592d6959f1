"""Streaming jobs for range list editions and integer pairs."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rangeloom.operators.grouping import (
    bucket_totals,
    merge_bucket_totals,
    with_mean_and_spread,
)
from rangeloom.operators.range_join import BOUNDS
from rangeloom.operators.range_lists import get_latest_editions, parse_ranges
from rangeloom.operators.records import (
    RECORD,
    as_integer_pairs,
    is_integer_pair,
    split_records,
)
from rangeloom.sources.filesystem import Location
from rangeloom.sources.publishing import publishing
from rangeloom.sources.stored_table import LayeredTable
from rangeloom.streaming.base import TableStreamJob


def _sum_line_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*BOUNDS, "network", "edition").agg(
        F.sum("n_lines").alias("n_lines")
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return _sum_line_counts(get_latest_editions(entries))


class CurrentRanges(TableStreamJob):
    """Tracks the networks in the latest edition of each range, with their ``n_lines``.

    Late-arriving lines from an older edition are ignored; those from the same edition are added.
    """

    schema = (
        "range_begin long, range_end long, network string, edition int, n_lines long"
    )

    def table(self, spark: SparkSession) -> LayeredTable:
        return LayeredTable(spark, self.table_path, self.schema, _get_latest_entries)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_ranges(stream_df.select("edition", "line"))

    def merge(
        self, table: LayeredTable, batch_df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        table.merge(_sum_line_counts(batch_df.withColumn("n_lines", lit(1))), metadata)


class BucketStatistics(TableStreamJob):
    """Aggregates statistics per key bucket, writing invalid lines unchanged to ``quarantine/``."""

    schema = (
        "bucket_no long, first_key long, n long, min_value long, max_value long, "
        "value_sum decimal(38, 0)"
    )

    def __init__(self, spark: SparkSession, folder: str, width: int = 10) -> None:
        super().__init__(spark, folder)
        self._width = width
        self._quarantine = Location(spark, self.folder) / "quarantine"

    def table(self, spark: SparkSession) -> LayeredTable:
        return LayeredTable(spark, self.table_path, self.schema, merge_bucket_totals)

    def merge(
        self, table: LayeredTable, batch_df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        records = split_records(batch_df.withColumn("_line", col("line")))
        quarantine_dir = self._quarantine / f"batch-{metadata['batch_id']:012}"
        if not quarantine_dir.exists():
            invalid_df = (
                records.where(~is_integer_pair())
                .drop(*RECORD)
                .withColumnRenamed("_line", "line")
            )
            with publishing(self.spark, str(quarantine_dir)) as staging_dir:
                invalid_df.write.parquet(staging_dir)
        totals = bucket_totals(
            as_integer_pairs(records.where(is_integer_pair())), self._width
        )
        table.merge(totals, metadata)

    def read(self) -> DataFrame:
        return with_mean_and_spread(super().read()).drop("value_sum", "spread")

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined rows."""
        return self.spark.read.parquet(str(self._quarantine), recursiveFileLookup=True)
