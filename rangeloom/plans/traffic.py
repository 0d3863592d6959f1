"""Traffic metrics per network, range and address slice."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.functions.addresses import AddressPartitioner
from rangeloom.operators import sampling, traffic
from rangeloom.operators.subnets import find_busy_subnets
from rangeloom.plans.inputs import read_log, read_ranges


def network_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct clients, and first and last received times per network."""
    return traffic.aggregate_network_traffic(
        read_log(spark, data_dir), read_ranges(spark, data_dir)
    )


def network_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors and bytes served per network and UTC day."""
    return traffic.daily_traffic(
        read_log(spark, data_dir), read_ranges(spark, data_dir)
    )


def top_clients_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's top five client addresses by request count."""
    return traffic.top_clients(
        read_log(spark, data_dir), read_ranges(spark, data_dir), places=5
    )


def unattributed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that match no range and are silently dropped by attribution."""
    return traffic.uncovered_clients(
        read_log(spark, data_dir), read_ranges(spark, data_dir)
    )


def range_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the utilization of each range, including ranges with no traffic."""
    return traffic.compute_range_utilization(
        read_log(spark, data_dir), read_ranges(spark, data_dir)
    ).select(
        "range_id", "network", "n_addresses", "n_requests", "n_clients", "used_share"
    )


def reattribute_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that gain or lose a network membership after range updates are applied."""
    return traffic.membership_changes(
        read_log(spark, data_dir),
        read_ranges(spark, data_dir),
        read_ranges(spark, data_dir, "range_updates"),
    )


def slice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count range fragments and requests in each of ten equal-width address slices."""
    log_df = read_log(spark, data_dir)
    ranges_df = read_ranges(spark, data_dir)
    return traffic.load_per_slice(log_df, ranges_df, AddressPartitioner(10))


def balanced_address_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the address space into ten slices balanced by request count."""
    return traffic.balanced_slices(read_log(spark, data_dir), count=10)


def approx_clients_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per network using a mergeable sketch."""
    sketches_df = traffic.client_sketches(
        read_log(spark, data_dir), read_ranges(spark, data_dir)
    )
    return sketches_df.select("network", "approx_clients")


def approx_hot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that send at least 0.2% of all requests and can cause data skew."""
    return sampling.find_hot_clients(read_log(spark, data_dir), share=0.002)


def busy_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnets with at least 0.1% of all requests, excluding those from nested busy subnets."""
    return find_busy_subnets(read_log(spark, data_dir), share=0.001)
