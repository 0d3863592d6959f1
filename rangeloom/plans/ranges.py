"""Plans that validate, transform and update the range list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rangeloom.functions.addresses import AddressPartitioner
from rangeloom.jobs import range_lists as jobs
from rangeloom.jobs.incremental import RangeTable
from rangeloom.operators import range_lists, range_structure
from rangeloom.operators.records import split_records
from rangeloom.plans.inputs import export_text_files, read_ranges
from rangeloom.sources.tables import read_table, table_dataset
from rangeloom.sources.text_files import read_output
from rangeloom.workspace import new_scratch_path


def _read_range_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "range_lines").select("line_id", "line")


def decode_range_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the range list's points, ranges and fragments into typed columns."""
    return range_lists.decode_keys(_read_range_lines(spark, data_dir)).drop("line")


def encode_range_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export requests and ranges with fixed-width keys that sort by address."""
    log = table_dataset(data_dir, "access_log")
    ranges = table_dataset(data_dir, "range_lines")
    exported_df = jobs.export_keys(
        spark, [log], new_scratch_path(spark, "keys"), ranges=[ranges]
    ).rows
    source_table = when(col("kind") == "point", "access_log").otherwise("range_lines")
    return exported_df.select(
        source_table.alias("source_table"), "line_id", "out_key", "out_value"
    )


def repair_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line, swapping reversed bounds and reporting why a key is invalid."""
    return range_lists.validate_ranges(_read_range_lines(spark, data_dir)).drop("line")


def span_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ranges across ten address slices and return each fragment with its source line ID.

    Text files have no line IDs, so the fragments are recomputed from the table. Raises
    `RuntimeError` if any fragment's recomputed count differs from its count in the output.
    """
    output_path = new_scratch_path(spark, "fragments")
    partitioner = AddressPartitioner(10)
    jobs.span_ranges(
        spark,
        [export_text_files(spark, data_dir, "range_lines")],
        output_path,
        slices=partitioner.count,
    )
    fragment_columns = ["slice_no", "out_key", "rec_value"]
    output_df = split_records(read_output(spark, output_path)).selectExpr("*", "-1")
    expected_df = range_lists.span_lines(
        _read_range_lines(spark, data_dir), partitioner
    )
    count_diff_df = (
        expected_df.selectExpr(*fragment_columns, "1 as n")
        .union(output_df)
        .groupBy(*fragment_columns)
        .sum("n")
    )
    if not count_diff_df.where(col("sum(n)") != 0).isEmpty():
        raise RuntimeError(
            f"the files in {output_path} are not the fragments of the range list"
        )
    return expected_df.select("line_id", *fragment_columns)


def range_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the validity periods of each network's ranges across all editions."""
    initial_ranges, updates = (
        table_dataset(data_dir, name) for name in ("range_lines", "range_updates")
    )
    output_path = new_scratch_path(spark, "history")
    return jobs.store_range_history(
        spark, [initial_ranges], output_path, updates=updates.path
    ).rows


def side_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each range with its network's owner and kind, flagging unmatched ranges."""
    report = jobs.look_up_networks(
        spark,
        [table_dataset(data_dir, "range_lines")],
        new_scratch_path(spark, "lookups"),
        side_data=table_dataset(data_dir, "known_networks").path,
    )
    return report.rows.selectExpr(
        "range_id as line_id", "network", "owner_name", "kind", "found"
    )


def upsert_range_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial ranges into a table, upsert all later editions and return the result."""
    table = RangeTable(spark, new_scratch_path(spark, "ranges"))
    table.apply(read_ranges(spark, data_dir))
    table.apply(read_ranges(spark, data_dir, "range_updates"))
    return table.read()


def range_overlap_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the overlap depth at each range's start address."""
    return range_structure.overlap_depths(read_ranges(spark, data_dir))


def range_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping ranges that belong to different networks."""
    return range_structure.find_conflicts(read_ranges(spark, data_dir))


def coalesce_network_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent ranges within each network."""
    return range_structure.coalesce_ranges(read_ranges(spark, data_dir))


def network_cidr_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each network's ranges to a minimal set of CIDR blocks for routers and firewalls."""
    blocks_df = range_lists.cidr_blocks(coalesce_network_ranges(spark, data_dir))
    return blocks_df.select("network", "cidr", "block_begin", "n_addresses")


def disjoint_address_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full address space into disjoint segments with their narrowest range, if any."""
    return range_structure.build_disjoint_segments(read_ranges(spark, data_dir))


def range_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range's parent, depth and root in the allocation hierarchy."""
    return range_structure.build_hierarchy(read_ranges(spark, data_dir))


def linked_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of networks linked by overlapping ranges."""
    return range_structure.group_connected_networks(read_ranges(spark, data_dir))
