"""An archive of attribution results that stays sorted by address as new runs are merged.

Each delivery atomically adds one directory::

    delivery-000002/
        lines/taken=5/      a result file that was already sorted and overlapped no other
        lines/stretch=7/    overlapping or unsorted files, new and existing, sorted together
        quarantine/         lines without an address
        files/              manifest of all current files, with their min and max address
        runs.json           the runs merged by this delivery

Files rewritten by a later delivery are dropped from the manifest but retained for active readers.
Only one writer is supported at a time; a concurrent writer fails without changing the archive.
"""

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from rangeloom import settings
from rangeloom.functions.addresses import parse_dotted
from rangeloom.functions.columns import evaluate_once, total
from rangeloom.functions.text import before
from rangeloom.operators.range_join import range_join
from rangeloom.operators.skew import lookup_join
from rangeloom.operators.sorted_pieces import (
    compute_partition_bounds,
    with_merge_groups,
)
from rangeloom.operators.windows import OrderedGroups, max_before, sort_evenly
from rangeloom.sources.datasets import RESULT_FILES, write_table
from rangeloom.sources.filesystem import Location
from rangeloom.sources.publishing import publishing
from rangeloom.sources.text_files import scan_text, with_origin
from rangeloom.workspace import (
    override_conf,
    materialize_with_metrics,
    empty_dataframe,
    scratch_block,
)

LINES_PER_FILE = 2_000_000

Run = tuple[str, str]
"""A run's source and directory name."""

_QUARANTINED = "source string, folder string, file_name string, line string"
_LINES = f"{_QUARANTINED}, address long"
_FILES = "delivery string, piece string, n_rows long, low long, high long"
_DELIVERY, _RUNS_FILE = "delivery-", "runs.json"
# Matches a result file, or its directory if it was written in parts.
_NUMBERED = "{part-,file_name=part-}*"
_PIECE = "substring_index(_metadata.file_path, '/', -2) as piece"
# Spark sorts a task's rows unless it can keep one output file open per split. Spark's file open
# cost limits the number of splits per task, to 32 by default.
_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": str(2**31 - 1)}


@dataclass
class MergeCounts:
    """Merge metrics for one delivery. A large result file counts as one *piece* per split."""

    runs_merged: int = 0
    runs_known: int = 0
    lines_archived: int = 0
    lines_quarantined: int = 0
    pieces_taken_over: int = 0
    pieces_sorted: int = 0
    stored_files_sorted: int = 0


def _find_run_folders(
    spark: SparkSession, paths: Sequence[str], only: str
) -> dict[str, str]:
    """Map each run directory name to a glob for its result files, deduplicating runs by name."""
    listing_df = spark.read.load(
        list(map(str, paths)), "binaryFile", recursiveFileLookup=True
    )
    results_df = with_origin(listing_df).where(col("file_name").rlike(only))
    return {
        name: re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file.rpartition("/")[0]))
        + f"/{_NUMBERED}"
        for name, file in results_df.groupBy("folder").agg(F.min("_file")).collect()
    }


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing tasks at the shuffle partition count, not one per path."""
    tasks = str(settings.get_shuffle_partitions(spark))
    return override_conf(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}
    )


def _in_pieces(scan_df: DataFrame) -> DataFrame:
    """Return lines with their ``address``, split ID ``piece`` and in-split order ``place``."""
    split_hash = xxhash64("source", "_file", "_part", "_split_start")
    lines = scan_df.select(
        *("source", "folder", "file_name", "line"),
        concat_ws("-", spark_partition_id(), F.hex(split_hash)).alias("piece"),
        monotonically_increasing_id().alias("place"),
    )
    return evaluate_once(lines, address=parse_dotted(before("line")))


class SortedArchive:
    """A snapshot of the archive at ``path``, as of this instance's creation or last merge."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._deliveries = sorted(
            n for n in self._root.child_names() if n.startswith(_DELIVERY)
        )

    @property
    def exists(self) -> bool:
        """Whether the archive has at least one delivery."""
        return bool(self._deliveries)

    def runs(self) -> set[Run]:
        """Return the runs that have been merged."""
        run_logs = [
            (self._root / name / _RUNS_FILE).read_bytes() for name in self._deliveries
        ]
        return {tuple(run) for run_log in run_logs for run in json.loads(run_log)}

    def files(self) -> DataFrame:
        """Return the file manifest. Ordered by ``low``, ``high``, the files are globally sorted."""
        return self._read(
            _FILES, [self._root / name / "files" for name in self._deliveries[-1:]]
        )

    def quarantined(self) -> DataFrame:
        """Return the raw lines that have no dotted address, with their run and file."""
        return self._read(
            _QUARANTINED, [self._root / n / "quarantine" for n in self._deliveries]
        )

    def lines_near(self, ranges: DataFrame) -> DataFrame:
        """Read all lines of the files that overlap any of ``ranges``, skipping other files.

        A file overlaps a range if ``range_begin <= high`` and ``low <= range_end``.
        """
        begins = ranges.selectExpr("range_begin as at", "false as is_file", "range_end")
        ends = self.files().selectExpr(
            "high as at", "true as is_file", "delivery", "piece", "low"
        )
        events = OrderedGroups.of(begins.unionByName(ends, True), [], ["at", "is_file"])
        overlap_df = events.with_values(reach=max_before("range_end")).rows.where(
            "low <= reach"
        )
        files = overlap_df.select("delivery", "piece").collect()
        return self._read(
            _LINES, [self._root / name / "lines" / piece for name, piece in files]
        )

    def fetch(self, ranges: DataFrame) -> DataFrame:
        """Join archived lines to every range containing their ``address``, keeping all columns."""
        return range_join(self.lines_near(ranges), ranges)

    def merge(
        self,
        delivery: Mapping[str, Sequence[str]],
        *,
        only: str = RESULT_FILES,
        lines_per_file: int = LINES_PER_FILE,
    ) -> MergeCounts:
        """Merge the runs found at or under the paths of each source.

        A run is a directory whose result files are named ``part-...`` and match ``only``.
        Runs are deduplicated by source and name, within and across deliveries, and duplicates are
        never read. The merge is therefore idempotent and safe to retry after an interruption.
        """
        known_runs = self.runs()
        counts = MergeCounts()
        runs = []
        scans = []
        for source, paths in delivery.items():
            with _limit_listing_parallelism(self._spark):
                globs = _find_run_folders(self._spark, paths, only)
                if new_names := sorted(
                    name for name in globs if (source, name) not in known_runs
                ):
                    scan_df = scan_text(
                        self._spark, [globs[name] for name in new_names]
                    )
                    scans.append(scan_df.withColumn("source", lit(source)))
            counts.runs_known += len(globs) - len(new_names)
            runs += [(source, name) for name in new_names]
        if not runs:
            return counts
        lines = _in_pieces(
            reduce(DataFrame.union, scans).where(col("file_name").rlike(only))
        )
        name = f"{_DELIVERY}{len(self._deliveries) + 1:06}"
        with scratch_block(self._spark), publishing(
            self._spark, str(self._root / name)
        ) as path:
            folder, counts.runs_merged = Location(self._spark, path), len(runs)
            lines, metrics = materialize_with_metrics(lines, addressed=count("address"))
            invalid_df = lines.where("address is null").drop(
                "address", "piece", "place"
            )
            counts.lines_archived = metrics["addressed"]
            counts.lines_quarantined = write_table(invalid_df, folder / "quarantine")
            valid_df, files_df = lines.where("address is not null"), self.files()
            if counts.lines_archived:
                files_df = self._put_in_order(
                    valid_df, folder, name, lines_per_file, counts
                )
            write_table(
                files_df.select(*self.files().columns).hint("rebalance"),
                folder / "files",
            )
            (folder / _RUNS_FILE).write_text(json.dumps(runs))
        self._deliveries.append(name)
        return counts

    def _read(self, columns: str, places: Sequence[Location]) -> DataFrame:
        if not places:
            return empty_dataframe(self._spark, columns)
        with _limit_listing_parallelism(self._spark):
            reader = self._spark.read.schema(columns)
            return reader.parquet(*map(str, places), recursiveFileLookup=True)

    def _measured(self, files: Location, delivery: str) -> DataFrame:
        lines = self._read(_LINES, [files])
        keys_df = lines.selectExpr(
            _PIECE, "_metadata.row_index as place", "address as key"
        )
        return compute_partition_bounds(keys_df).withColumn("delivery", lit(delivery))

    def _put_in_order(
        self,
        lines: DataFrame,
        folder: Location,
        name: str,
        lines_per_file: int,
        counts: MergeCounts,
    ) -> DataFrame:
        """Write sorted, non-overlapping pieces as is, sort the rest, and return the manifest."""

        def write_partitioned(df: DataFrame, partition_col: str) -> None:
            writer = df.write.partitionBy(partition_col).option(
                "maxRecordsPerFile", lines_per_file
            )
            writer.parquet(str(folder / "lines"), "append")

        existing_df = self.files().withColumn("in_order", lit(True))
        new_df = compute_partition_bounds(lines.withColumnRenamed("address", "key"))
        is_new = col("delivery") == name
        is_settled = col("settled")
        n_files = ceil(col("n_rows") / lines_per_file) if lines_per_file > 0 else 1
        pieces_df, metrics = materialize_with_metrics(
            with_merge_groups(
                existing_df.unionByName(new_df.withColumn("delivery", lit(name)))
            ),
            taken_over=total(when(is_new & is_settled, n_files)),
            sorted=total(when(is_new & ~is_settled, n_files)),
        )
        to_sort_df = pieces_df.where(~is_settled)
        lines = lines.drop("place")
        rewrite_files = to_sort_df.where(~is_new).select("delivery", "piece").collect()
        old_paths = [
            self._root / delivery / "lines" / piece for delivery, piece in rewrite_files
        ]
        counts.pieces_taken_over, counts.pieces_sorted = (
            metrics["taken_over"],
            metrics["sorted"],
        )
        counts.stored_files_sorted = len(old_paths)
        if counts.pieces_taken_over:
            # Only a broadcast join preserves row order. Like the scan, it holds one name per split.
            presorted_df = lines.join(
                broadcast(to_sort_df.select("piece")), "piece", "left_anti"
            )
            with override_conf(self._spark, _WITHOUT_SORTING):
                write_partitioned(
                    presorted_df.withColumnRenamed("piece", "taken"), "taken"
                )
        if counts.pieces_sorted:
            if old_paths:
                lines = lines.unionByName(
                    self._read(_LINES, old_paths).selectExpr("*", _PIECE)
                )
            df = lookup_join(lines, to_sort_df.select("piece", "stretch"), ["piece"])
            write_partitioned(
                sort_evenly(df.drop("piece"), ["stretch", "address"]), "stretch"
            )
        unchanged_df = pieces_df.where(is_settled & ~is_new).drop("stretch", "settled")
        return unchanged_df.unionByName(self._measured(folder / "lines", name))
