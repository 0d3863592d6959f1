"""Helpers for building small test inputs and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from ipaddress import IPv4Address
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rangeloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(lines), "line_id long, line string")


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all standard tables; those that are not given are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset, casting timestamps to integers to ignore time zones."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return Counter(zip(*(column.to_pylist() for column in columns)))


def values(df: DataFrame) -> list:
    """Collect the first column as a list, preserving row order."""
    return [row[0] for row in df.collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan, excluding broadcast exchanges."""
    return len(re.findall(r"\bExchange ", physical_plan(df)))


def snapshot_files(folder: Path) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and contents of each file under a folder."""
    files = filter(Path.is_file, folder.rglob("*"))
    return {file: (file.stat().st_mtime_ns, file.read_bytes()) for file in files}


@contextmanager
def losing_executors(spark: SparkSession, after_tasks: int = 0) -> Iterator[None]:
    """Simulate executor loss by removing all shuffle output and cached blocks.

    Failures are injected at most once per running job, after a stage has completed at least
    ``after_tasks`` tasks. Fails if no stage was retried, since recovery would then be untested.
    """
    jsc = spark.sparkContext._jsc
    tracker = spark.sparkContext.statusTracker()
    done = Event()

    def task_threshold_reached() -> bool:
        stages = filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
        return not after_tasks or any(
            stage.numCompletedTasks >= after_tasks for stage in stages
        )

    def inject_failures() -> set[int]:
        affected_jobs: set[int] = set()
        while not done.wait(0.01):
            if (
                (active_jobs := tracker.getActiveJobsIds())
                and affected_jobs.isdisjoint(active_jobs)
                and task_threshold_reached()
            ):
                jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
                for rdd_id in jsc.getPersistentRDDs():
                    jsc.sc().env().blockManager().master().removeRdd(rdd_id, False)
                affected_jobs.update(active_jobs)
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            done.set()
    jobs = filter(None, map(tracker.getJobInfo, future.result()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_files(folder: Path) -> dict[int, list[str]]:
    """Read the lines of each non-empty part file without Spark, keyed by part number."""
    return {
        int(file.name.split("-")[1]): file.read_bytes().decode().split("\n")[:-1]
        for file in sorted(folder.glob("part-*"))
        if file.stat().st_size
    }


def read_part_lines(folder: Path) -> list[str]:
    return [line for lines in read_part_files(folder).values() for line in lines]


def log_line(
    address: int, time: datetime, agent: str = "Browser/1.0", status: int = 200
) -> str:
    """Build a synthetic access log line."""
    timestamp = time.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{IPv4Address(address)} - - [{timestamp}] "GET / HTTP/1.1" {status} 512 "-" "{agent}"'


def range_line(begin: int, end: int, network: str) -> str:
    return f"{begin:08x}:{end:08x}\t{network}"
