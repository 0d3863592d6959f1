"""Publish output atomically through a staging directory."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rangeloom.sources.filesystem import Location

logger = logging.getLogger(__name__)


def check_output_overwrite(spark: SparkSession, output: str, overwrite: bool) -> None:
    """Raise `FileExistsError` if ``output`` already exists and ``overwrite`` is not set."""
    if not overwrite and Location(spark, output).exists():
        raise FileExistsError(
            f"{output} exists already, and overwriting was not asked for"
        )


@contextmanager
def publishing(
    spark: SparkSession, output: str, overwrite: bool = False
) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``output`` when the block succeeds.

    A failed or interrupted run leaves no partial output and does not modify existing output.
    Overwritten output is never deleted automatically: it is backed up next to the new output as
    ``.<name>.replaced-<id>``.
    """
    check_output_overwrite(spark, output, overwrite)
    target = Location(spark, output)
    run_id = uuid.uuid4().hex
    staging = target.hidden_sibling(f"staging-{run_id}")
    try:
        yield str(staging / "output")
        if overwrite and target.exists():
            backup = target.hidden_sibling(f"replaced-{run_id}")
            target.rename(backup)
            logger.info("the earlier output is kept as %s", backup)
        (staging / "output").rename(target)
    finally:
        staging.remove()
