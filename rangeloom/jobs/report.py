"""Job run reports: counters, warnings and exit codes."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rangeloom.operators.counters import COUNTER_COLUMNS, Counters
from rangeloom.sources.filesystem import Location
from rangeloom.sources.publishing import publishing

logger = logging.getLogger(__name__)

REPORT_FILE = "_report.json"
RAISED_FOLDER = "_counters"
MOST_REPORTED_COUNTERS = 10_000

CounterName = tuple[str, str]


@dataclass
class JobReport:
    """A job's counters by group and name, its warnings, and its exit code (0 for success)."""

    counters: dict[str, dict[str, int | float]] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)
    exit_code: int = 0
    rows: DataFrame | None = None
    """The job's result as a DataFrame, when that carries more detail than its text output."""
    raised: dict[str, dict[str, int]] = field(default_factory=dict)
    """Custom counters incremented by user code, stored separately to avoid name collisions."""

    def count(self, group: str, name: str, n: int | float) -> None:
        """Set a counter."""
        self.counters.setdefault(group, {})[name] = n

    def warn(self, message: str) -> None:
        """Log a warning and add it to the report."""
        logger.warning(message)
        self.warnings.append(message)

    @contextmanager
    def counting(
        self, rows: DataFrame, counters: Mapping[CounterName, Column]
    ) -> Iterator[DataFrame]:
        """Yield ``rows`` to be written inside the block, then record observed metrics as counters.

        The metrics are exact if there is no shuffle between these rows and the write, because
        Spark counts a retried task in the final stage only once.
        """
        observation = Observation()
        metric_exprs = [
            expr.alias(str(index)) for index, expr in enumerate(counters.values())
        ]
        yield rows.observe(observation, *metric_exprs)
        metrics = observation.get
        for index, (group, name) in enumerate(counters):
            self.count(group, name, metrics[str(index)])

    def __str__(self) -> str:
        lines = []
        for group, counters in [*self.counters.items(), *self.raised.items()]:
            lines += [group, *(f"  {name}: {n}" for name, n in counters.items())]
        return "\n".join(lines)


@contextmanager
def job_run(
    spark: SparkSession, output: str, overwrite: bool
) -> Iterator[tuple[str, JobReport]]:
    """Yield a staging directory and an empty report, then publish both together to ``output``."""
    report = JobReport()
    with publishing(spark, output, overwrite) as staging_dir:
        yield staging_dir, report
        payload = {
            name: getattr(report, name)
            for name in ("counters", "warnings", "exit_code")
        }
        payload |= {"raised": report.raised} if report.raised else {}
        (Location(spark, staging_dir) / REPORT_FILE).write_text(
            json.dumps(payload, indent=2)
        )


@contextmanager
def counting_run(
    spark: SparkSession, output: str, overwrite: bool
) -> Iterator[tuple[str, JobReport, Counters]]:
    """Start a `job_run` that also yields a `Counters` for collecting custom counters.

    If any were incremented, all totals are written as Parquet to ``_counters`` under the output.
    The report lists them by group, and is truncated with a warning after the first 10,000.
    """
    counters = Counters(spark)
    with job_run(spark, output, overwrite) as (staging_dir, report):
        yield staging_dir, report, counters
        if counters:
            counters.totals().write.parquet(f"{staging_dir}/{RAISED_FOLDER}")
            ordered = read_custom_counters(spark, staging_dir).orderBy(
                "counter_group", "counter"
            )
            totals = ordered.take(MOST_REPORTED_COUNTERS + 1)
            for group, name, n in totals[:MOST_REPORTED_COUNTERS]:
                report.raised.setdefault(group, {})[name] = n
            if len(totals) > MOST_REPORTED_COUNTERS:
                report.warn(
                    f"there are too many counters to list; all are in {RAISED_FOLDER}"
                )


def read_custom_counters(spark: SparkSession, output: str) -> DataFrame:
    """Read the counters written by a `counting_run` as ``counter_group``, ``counter`` and ``n``."""
    counters_dir = Location(spark, output) / RAISED_FOLDER
    if not counters_dir.exists():
        return Counters(spark).totals()
    return spark.read.schema(COUNTER_COLUMNS).parquet(str(counters_dir / "part-*"))
