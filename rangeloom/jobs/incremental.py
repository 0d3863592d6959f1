"""Tables that load new batches incrementally, without reprocessing earlier ones.

Each batch writes only its own rows. Batches are merged on read, so ``compact`` a table
periodically.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rangeloom.jobs.report import JobReport
from rangeloom.operators.access_log import clients
from rangeloom.operators.range_join import BOUNDS, NetworkIndex
from rangeloom.operators.range_lists import first_deliveries, parse_ranges
from rangeloom.operators.skew import LookupTable
from rangeloom.sources.datasets import Source, read_lines
from rangeloom.sources.stored_table import LAYER, LayeredTable
from rangeloom.workspace import scratch_block


def _aggregate_client_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("network", "address").agg(
        F.sum("n_requests").alias("n_requests"),
        F.max("last_received").alias("last_received"),
    )


class ClientTable(LayeredTable):
    """``n_requests`` and ``last_received`` per network and client, across all loaded files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        schema = (
            "network string, address long, n_requests long, last_received timestamp"
        )
        super().__init__(spark, path, schema, _aggregate_client_counts)

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every file already loaded."""
        manifest_paths = [
            f"{self._path}/{manifest}" for manifest in self.note.get("ledgers", [])
        ]
        if not manifest_paths:
            return self._spark.range(0).select(lit("").alias("file_name"))
        return self._spark.read.schema("file_name string").parquet(*manifest_paths)

    def load(self, delivery: DataFrame, networks: NetworkIndex) -> int:
        """Add request counts from files not yet loaded, and return the number of new files.

        ``delivery`` must contain whole files. The counts and the manifest of loaded files are
        committed atomically, so loading is idempotent: an interrupted or duplicate batch can
        safely be loaded again.
        """
        incoming_files = delivery.select("file_name").distinct()
        with scratch_block(self._spark):
            new_files = LookupTable(
                incoming_files.join(self.loaded_files(), "file_name", "left_anti")
            )
            if new_files.row_count:
                manifest = f"loaded_files/{uuid.uuid4().hex}"
                new_files.rows.write.parquet(f"{self._path}/{manifest}")
                new_lines = new_files.join(delivery, ["file_name"], "left_semi")
                counts = networks.join(
                    clients(new_lines, last_received=(F.max, "received_at"))
                )
                self.merge(
                    counts, {"ledgers": [*self.note.get("ledgers", []), manifest]}
                )
        return new_files.row_count


class RangeTable(LayeredTable):
    """A range list that keeps the entries from the latest edition for each pair of bounds.

    Entries from the initial snapshot have a null ``edition``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "range_begin long, range_end long, network string, edition int"
        super().__init__(spark, path, schema, partial(first_deliveries, delivery=LAYER))

    def apply(self, ranges: DataFrame) -> None:
        """Upsert complete editions. The merge is idempotent and order-independent.

        Ranges without an ``edition`` column are the initial snapshot, older than every edition.
        """
        edition = col("edition") if "edition" in ranges.columns else lit(None)
        self.merge(
            ranges.select(*BOUNDS, "network", edition.cast("int").alias("edition"))
        )


def load_log_files(
    spark: SparkSession,
    inputs: Sequence[str],
    *,
    table: str,
    ranges: Sequence[Source],
    compact: bool = False,
) -> JobReport:
    """Incrementally load new log files into a table of request counts per network and client.

    The inputs are Parquet files with the columns ``file_name``, ``received_at`` and ``line``.
    """
    report = JobReport()
    networks = NetworkIndex(parse_ranges(read_lines(spark, ranges)))
    batch = spark.read.parquet(*map(str, inputs))
    client_table = ClientTable(spark, table)
    report.count("input", "new files", client_table.load(batch, networks))
    if compact:
        client_table.compact()
    return report


def update_ranges(
    spark: SparkSession,
    inputs: Sequence[Source],
    *,
    table: str,
    edition: int | None = None,
    compact: bool = False,
) -> JobReport:
    """Upsert one edition of the range list, or its initial snapshot, into a range table."""
    ranges = parse_ranges(read_lines(spark, inputs))
    range_table = RangeTable(spark, table)
    range_table.apply(
        ranges if edition is None else ranges.withColumn("edition", lit(edition))
    )
    if compact:
        range_table.compact()
    report = JobReport(rows=range_table.read())
    report.count("table", "ranges", report.rows.count())
    return report
