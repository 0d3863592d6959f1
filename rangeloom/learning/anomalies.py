"""Anomaly detection on hourly traffic, using per-network baselines.

Each hour is compared with the same hour on the network's other days. The baseline is leave-one-out,
so a large spike cannot mask itself. Requests arrive in sessions, so counts are overdispersed
relative to independent events; that dispersion (``burstiness``) is also estimated per network.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lead,
    lit,
    ln,
    pmod,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from rangeloom.functions.log_fields import SECONDS_PER_HOUR
from rangeloom.operators.skew import lookup_join
from rangeloom.workspace import materialize, materialize_with_metrics

# Weight, in days, of the prior that smooths a baseline towards the network's overall hourly mean.
_PRIOR_DAYS = 1.0
# An hour below this fraction of typical traffic may contain only lines with bad timestamps.
_SPARSE_HOUR_FRACTION = 0.02
# A longer gap is treated as the end of log coverage rather than as an outage.
_MAX_OUTAGE_HOURS = 72


def _build_hour_calendar(hourly: DataFrame) -> DataFrame:
    """Return every ``hour`` in the periods the log covers, including hours with no requests.

    Periods span the gaps between non-sparse hours, so outlier timestamps neither extend a period
    nor create one. The unpartitioned window has only one row per hour, regardless of log size.
    """
    volume = col("sum(n_requests)")
    typical_volume = exp(try_divide(F.sum(volume * ln(volume)), F.sum(volume)))
    hours, metrics = materialize_with_metrics(
        hourly.groupBy("hour").sum("n_requests"), usual=typical_volume
    )
    active_hours = hours.where(
        volume >= _SPARSE_HOUR_FRACTION * (metrics["usual"] or 0)
    )
    intervals = active_hours.withColumn(
        "next", lead("hour").over(Window.orderBy("hour"))
    )
    covered = intervals.where(col("next") - col("hour") <= _MAX_OUTAGE_HOURS + 1)
    return covered.select(explode(sequence("hour", "next")).alias("hour")).distinct()


def _compute_baselines(
    hourly: DataFrame, calendar: DataFrame
) -> tuple[DataFrame, float]:
    """Return the moments per network and hour of day, and the geometric mean dispersion."""
    day_counts = calendar.groupBy("hour_of_day").agg(count("*").alias("days"))
    moments = hourly.groupBy("network", "hour_of_day").agg(
        F.sum("n_requests").alias("requests"),
        F.sum(F.pow("n_requests", 2)).alias("squares"),
    )
    # The broadcast table and each window partition have at most 24 rows.
    network_window = Window.partitionBy("network")
    baselines = (
        moments.join(broadcast(day_counts), "hour_of_day")
        .withColumn("scatter", expr("squares - pow(requests, 2) / days"))
        .withColumn("all_requests", F.sum("requests").over(network_window))
        .withColumn("all_scatter", F.sum("scatter").over(network_window))
    )
    log_dispersion = expr("ln(greatest(all_scatter / all_requests, 1))")
    baselines, metrics = materialize_with_metrics(
        baselines, burstiness=exp(avg(log_dispersion))
    )
    return baselines, round(metrics["burstiness"] or 1.0, 6)


def detect_anomalous_hours(hourly: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return the hours whose absolute ``score``, in standard deviations, is at least ``threshold``.

    ``hourly`` has ``n_requests`` per ``network`` and epoch ``hour``. A missing hour within the
    logged period counts as 0, so an outage of one or all networks is reported as a ``drop``, and a
    spike as a ``surge``. Requests with timestamps outside that period are ignored.
    """
    hour_of_day = pmod("hour", lit(24)).alias("hour_of_day")
    hourly = materialize(hourly)
    calendar, metrics = materialize_with_metrics(
        _build_hour_calendar(hourly).select("hour", hour_of_day), hours=count("*")
    )
    hourly = lookup_join(hourly, calendar, ["hour"])
    baselines, typical_dispersion = _compute_baselines(hourly, calendar)

    def find_anomalies(hours: DataFrame) -> DataFrame:
        other_requests = expr("all_requests - n_requests")
        prior = _PRIOR_DAYS * other_requests / max(metrics["hours"] - 1, 1)
        expected = (expr("requests - n_requests") + prior) / (
            col("days") - 1 + _PRIOR_DAYS
        )
        own_sum_sq = expr(
            "pow(n_requests - requests / days, 2) * days / greatest(days - 1, 1)"
        )
        dispersion = greatest(
            try_divide(col("all_scatter") - own_sum_sq, other_requests),
            lit(typical_dispersion),
        )
        # The square root is a variance-stabilizing transform for counts.
        score = 2 * (sqrt("n_requests") - sqrt(expected)) / sqrt(dispersion)
        scored = hours.withColumns({"expected_requests": expected, "score": score})
        return scored.where(F.abs("score") >= threshold)

    traffic_anomalies = find_anomalies(
        hourly.join(baselines.hint("merge"), ["network", "hour_of_day"])
    )
    # Generate rows for missing hours only where a count of zero would be anomalous.
    outage_candidates = find_anomalies(baselines.withColumn("n_requests", lit(0)))
    outages = lookup_join(outage_candidates, calendar, ["hour_of_day"]).join(
        hourly.hint("merge"), ["network", "hour"], "left_anti"
    )
    return traffic_anomalies.unionByName(outages).select(
        "network",
        timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "n_requests",
        "expected_requests",
        "score",
        when(col("score") > 0, "surge").otherwise("drop").alias("direction"),
    )
