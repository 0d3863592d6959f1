"""Plans for classification, clustering and anomaly detection on network traffic."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.jobs.models import learn_network_kinds
from rangeloom.learning.anomalies import detect_anomalous_hours
from rangeloom.learning.rhythms import cluster_hourly_profiles
from rangeloom.operators.range_join import NetworkIndex
from rangeloom.operators.traffic import hourly_traffic
from rangeloom.plans.inputs import read_log, read_ranges
from rangeloom.sources.tables import read_table, table_dataset
from rangeloom.workspace import new_scratch_path


def classify_network_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known and predicted kind of each network with at least 20 requests."""
    return learn_network_kinds(
        spark,
        [table_dataset(data_dir, "access_log")],
        new_scratch_path(spark, "network_kinds"),
        ranges=[table_dataset(data_dir, "range_lines")],
        side_data=table_dataset(data_dir, "known_networks").path,
    ).rows


def cluster_network_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group networks with at least 50 requests into four clusters by hourly traffic profile."""
    return cluster_hourly_profiles(
        read_log(spark, data_dir), read_ranges(spark, data_dir)
    )


def network_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a network's traffic is far above or below its baseline."""
    network_index = NetworkIndex(read_ranges(spark, data_dir))
    return detect_anomalous_hours(
        hourly_traffic(read_log(spark, data_dir), network_index)
    )


def service_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic spikes and outages for each network that calls the 24/7 service."""
    network_index = NetworkIndex(read_ranges(spark, data_dir))
    return detect_anomalous_hours(
        hourly_traffic(read_table(spark, data_dir, "service_log"), network_index)
    )
