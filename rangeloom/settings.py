"""Session settings for tuning query plans. None of them affects query results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.rangeloom.broadcastBytes"
HOT_GROUP_ROWS = "spark.rangeloom.hotGroupRows"

_MAX_DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
_BROADCASTS_PER_HEAP = 32
_DEFAULT_HOT_GROUP_ROWS = 250_000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_min_heap_bytes(spark: SparkSession) -> int:
    driver_heap = spark._jvm.Runtime.getRuntime().maxMemory()
    if is_local(spark):
        return driver_heap
    return min(
        driver_heap,
        spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") << 20,
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast.

    Defaults to 1/32 of the smallest heap, capped at 256 MiB. If the session disables automatic
    broadcast joins, the default is -1, which disables this library's broadcasts too.
    """
    if (limit := spark.conf.get(BROADCAST_BYTES, None)) is not None:
        return int(limit)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    heap_budget = _get_min_heap_bytes(spark) // _BROADCASTS_PER_HEAP
    return min(heap_budget, _MAX_DEFAULT_BROADCAST_BYTES)


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a hot key is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def session_builder(app_name: str = "rangeloom") -> SparkSession.Builder:
    """Return a session builder with project defaults. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
