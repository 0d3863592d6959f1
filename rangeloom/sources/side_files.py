"""Broadcast small files so that every task can read them."""

from pyspark.sql import SparkSession

from rangeloom.sources.filesystem import Location

MAX_SIDE_FILE_BYTES = 64 * 1024 * 1024


class SideFile:
    """A size-limited file that is broadcast once to each executor. Pass it as a task parameter."""

    def __init__(
        self, spark: SparkSession, path: str, limit: int = MAX_SIDE_FILE_BYTES
    ):
        file = Location(spark, path)
        if file.size() > limit:
            raise ValueError(
                f"{path} has more than {limit} bytes; join it as a table instead"
            )
        self._content = spark.sparkContext.broadcast(file.read_bytes())

    def read_bytes(self) -> bytes:
        """Return the file contents as bytes."""
        return self._content.value

    def read_text(self) -> str:
        """Return the file contents decoded as UTF-8."""
        return self.read_bytes().decode()
