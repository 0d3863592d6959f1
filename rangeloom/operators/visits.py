"""Sessionize each client's requests by inactivity timeout. Times are Unix epoch seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from rangeloom.operators.access_log import parse_timed_requests
from rangeloom.operators.windows import OrderedGroups, label_interval_islands

SESSION_TIMEOUT_SECONDS = 30 * 60


def build_partial_sessions(
    log: DataFrame, timeout: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate each client's requests into tumbling windows of ``timeout`` seconds.

    Requests in the same window always belong to the same session, so even the busiest client is
    reduced to one row per window before any shuffle or sort.
    """
    period = floor(col("request_time") / timeout).alias("period")
    grouped_requests = parse_timed_requests(log).groupBy("address", period)
    return grouped_requests.agg(
        F.min("request_time").alias("visit_start"),
        F.max("request_time").alias("visit_end"),
        count("*").alias("n_requests"),
    ).drop("period")


def merge_sessions(
    sessions: DataFrame, timeout: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge a client's full or partial sessions that overlap or are at most ``timeout`` apart."""
    time_cols = ("visit_start", "visit_end")
    ordered = OrderedGroups.of(sessions, ["address"], time_cols)
    return (
        label_interval_islands(ordered, *time_cols, gap=timeout)
        .groupBy("address", col("stretch_begin").alias("visit_start"))
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.sum("n_requests").alias("n_requests"),
        )
    )
