"""Traffic aggregations per network, range and address slice.

All operators take a raw log and parsed ranges. The log is pre-aggregated to one row per client
before the range join, so high-traffic clients do not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from rangeloom.functions.addresses import (
    MAX_ADDRESS,
    AddressPartitioner,
    dotted,
    parse_address,
)
from rangeloom.functions.columns import evaluate_once
from rangeloom.functions.log_fields import (
    extract_client,
    epoch_day,
    epoch_hour,
    extract_response,
    response_size,
    response_status,
)
from rangeloom.operators.access_log import clients, parse_timed_requests
from rangeloom.operators.range_join import BOUNDS, NetworkIndex
from rangeloom.operators.range_lists import mark_current
from rangeloom.operators.sampling import weighted_quantile_boundaries
from rangeloom.operators.skew import LookupTable
from rangeloom.operators.windows import OrderedGroups, running_sum
from rangeloom.workspace import materialize

_FIRST_ERROR_STATUS = 400
# A sketch keeps 2^14 hashes: it is exact up to that many clients and within about 1% beyond.
_SKETCH_BITS = 14


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def aggregate_network_traffic(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate requests, distinct clients, and the first and last ``received_at`` per network."""
    per_client = clients(
        log, first_received=(F.min, "received_at"), last_received=(F.max, "received_at")
    )
    return (
        NetworkIndex(ranges)
        .join(per_client)
        .groupBy("network")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.count("*").alias("n_clients"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
    )


def client_sketches(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of each network's clients, with its ``approx_clients`` estimate.

    Unlike exact counts, sketches from several logs can be merged with ``theta_union_agg``. A
    sketch depends only on the set of clients, not on their order or frequency.
    """
    raw_clients = log.select(extract_client("line").alias("client")).distinct()
    addresses = evaluate_once(raw_clients, address=parse_address("client")).select(
        "address"
    )
    network_clients = NetworkIndex(ranges).sightings(addresses.dropna())
    sketches = network_clients.groupBy("network").agg(
        theta_sketch_agg("address", _SKETCH_BITS).alias("sketch")
    )
    return sketches.withColumn("approx_clients", theta_sketch_estimate("sketch"))


def top_clients(log: DataFrame, ranges: DataFrame, places: int = 5) -> DataFrame:
    """Return each network's top ``places`` clients by request count, ranked in ``place``.

    Ties go to the lower address. Spark applies the limit in each task before the shuffle, so even
    a very large network shuffles few rows.
    """
    rank_window = Window.partitionBy("network").orderBy(desc("n_requests"), "address")
    network_clients = NetworkIndex(ranges).join(clients(log))
    ranked_clients = network_clients.select(
        "network",
        row_number().over(rank_window).alias("place"),
        "address",
        "n_requests",
    )
    return ranked_clients.where(col("place") <= places)


def uncovered_clients(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the clients that match no range, with their ``dotted`` address and ``n_requests``."""
    all_clients = materialize(clients(log))
    covered = NetworkIndex(ranges, labels=()).join(all_clients.select("address"))
    uncovered = all_clients.join(covered.hint("merge"), "address", "left_anti")
    return uncovered.select("address", dotted("address").alias("dotted"), "n_requests")


def daily_traffic(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate requests, error responses and bytes served per network and UTC ``request_day``."""
    requests = evaluate_once(
        parse_timed_requests(log), response=extract_response("line")
    )
    day = date_from_unix_date(epoch_day("request_time"))
    per_client = requests.groupBy("address", day.alias("request_day")).agg(
        F.count("*").alias("n_requests"),
        count_if(response_status("response") >= _FIRST_ERROR_STATUS).alias("n_errors"),
        F.sum(response_size("response")).alias("total_bytes"),
    )
    network_clients = NetworkIndex(ranges).join(per_client)
    return network_clients.groupBy("network", "request_day").agg(
        *_sums("n_requests", "n_errors", "total_bytes")
    )


def hourly_traffic(log: DataFrame, networks: NetworkIndex) -> DataFrame:
    """Aggregate ``n_requests`` per network and ``hour`` (UTC hours since the Unix epoch)."""
    hour = epoch_hour("request_time").alias("hour")
    per_client = (
        parse_timed_requests(log)
        .groupBy("address", hour)
        .agg(F.count("*").alias("n_requests"))
    )
    return (
        networks.join(per_client).groupBy("network", "hour").agg(*_sums("n_requests"))
    )


def sum_weights_in_ranges(ranges: DataFrame, weights: DataFrame) -> DataFrame:
    """Add to each range the sum of every weight column over the ``address`` values it contains.

    Each sum is the prefix sum at the range's end minus the prefix sum just before its start, which
    avoids joining individual addresses to ranges.
    """
    weight_cols = [name for name in weights.columns if name != "address"]
    boundaries = ranges.select(
        expr("explode(array(range_begin - 1, range_end))").alias("address"),
        *[lit(0).alias(name) for name in weight_cols],
        lit(True).alias("_marked"),
    )
    per_address = (
        boundaries.unionByName(weights.withColumn("_marked", lit(False)))
        .groupBy("address")
        .agg(*_sums(*weight_cols), F.max("_marked").alias("_marked"))
    )
    running_sums = {f"_{name}_so_far": running_sum(name) for name in weight_cols}
    totals = OrderedGroups.along_addresses(per_address).with_values(**running_sums).rows
    prefix_sums = LookupTable(
        totals.where("_marked").select(col("address").alias("_at"), *running_sums)
    )
    end_sums = prefix_sums.join(ranges.withColumn("_at", col("range_end")), ["_at"])
    end_sums = end_sums.withColumnsRenamed(dict(zip(running_sums, weight_cols)))
    boundary_sums = prefix_sums.join(
        end_sums.withColumn("_at", col("range_begin") - 1), ["_at"]
    )
    sums = [
        (col(name) - col(start_col)).alias(name)
        for name, start_col in zip(weight_cols, running_sums)
    ]
    return boundary_sums.select(*ranges.columns, *sums)


def compute_range_utilization(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each range's size, request count, distinct client count and share of addresses in use."""
    weights = clients(log).withColumn("n_clients", lit(1))
    size = col("range_end") - col("range_begin") + 1
    return sum_weights_in_ranges(ranges, weights).withColumns(
        {"n_addresses": size, "used_share": col("n_clients") / size}
    )


def membership_changes(
    log: DataFrame, ranges: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the networks each client has ``gained`` or ``lost`` after applying ``updates``.

    A single join covers the old and updated range lists, with flags for the lists each range is in.
    """
    columns = [*BOUNDS, "network"]
    old_ranges = ranges.select(*columns, lit(None).cast("int").alias("edition"))
    combined = mark_current(old_ranges.union(updates.select(*columns, "edition")))
    flagged = combined.withColumn("is_old", col("edition").isNull()).where(
        "is_old or is_current"
    )
    index = NetworkIndex(flagged, labels=("network", "is_old", "is_current"))
    return (
        index.join(clients(log))
        .groupBy("address", "network", "n_requests")
        .agg(F.max("is_old").alias("before"), F.max("is_current").alias("after"))
        .where("before != after")
        .selectExpr(
            "address",
            "network",
            "if(after, 'gained', 'lost') as change_kind",
            "n_requests",
        )
    )


def load_per_slice(
    log: DataFrame, ranges: DataFrame, partitioner: AddressPartitioner
) -> DataFrame:
    """Count range fragments and requests per address slice, including empty slices."""
    zero, one = lit(0), lit(1)
    all_slices = ranges.sparkSession.range(partitioner.count, numPartitions=1)
    loads = (
        all_slices.select(col("id").cast("int"), zero, zero)
        .union(ranges.select(explode(partitioner.touched(*BOUNDS)), one, zero))
        .union(clients(log).select(partitioner.of("address"), zero, "n_requests"))
        .toDF("slice_no", "n_fragments", "n_requests")
    )
    return loads.groupBy("slice_no").agg(
        partitioner.first_address("slice_no").alias("first_address"),
        partitioner.last_address("slice_no").alias("last_address"),
        *_sums("n_fragments", "n_requests"),
    )


def balanced_slices(log: DataFrame, count: int = 10) -> DataFrame:
    """Partition the address space into slices of equal traffic, each ending at ``last_address``.

    A single address is never split, so the slices after a hot address may be empty.
    """
    boundaries = weighted_quantile_boundaries(
        OrderedGroups.along_addresses(clients(log)), "n_requests", [count]
    )
    # The window holds one row per slice.
    previous_total = lag("weight_so_far", default=0).over(
        Window.partitionBy("n_pieces").orderBy("i")
    )
    last_address = when(col("i") == count, MAX_ADDRESS).otherwise(col("address"))
    return boundaries.select(
        (col("i") - 1).alias("slice_no"),
        last_address.alias("last_address"),
        (col("weight_so_far") - previous_total).alias("n_requests"),
    )
