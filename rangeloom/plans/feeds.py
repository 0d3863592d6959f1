"""Plans that join, merge and reconcile the three keyed feeds."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rangeloom.jobs import joins as jobs
from rangeloom.operators import key_joins
from rangeloom.sources.datasets import Dataset
from rangeloom.sources.join_store import JoinStore
from rangeloom.sources.joinable import read_joined
from rangeloom.sources.tables import read_table, table_dataset
from rangeloom.workspace import new_scratch_path

_FEEDS = ("a", "b", "c")


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, f"feed_{name}") for name in _FEEDS}


def _feed_datasets(data_dir: str) -> list[Dataset]:
    return [table_dataset(data_dir, f"feed_{name}") for name in _FEEDS]


def inner_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the feeds and label rows with duplicate keys."""
    output_path = new_scratch_path(spark, "inner")
    return jobs.inner_join(
        spark, _feed_datasets(data_dir), output_path, keep_rows=True
    ).rows


def outer_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the feeds, padding the output where a feed has no match."""
    output_path = new_scratch_path(spark, "outer")
    return jobs.outer_join(
        spark, _feed_datasets(data_dir), output_path, keep_rows=True
    ).rows


def override_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's records from the last feed that contains the key."""
    output_path = new_scratch_path(spark, "override")
    return jobs.override_join(
        spark, _feed_datasets(data_dir), output_path, keep_rows=True
    ).rows


def join_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three joins from one entry point and return their output key and row counts."""
    report = jobs.join_suite(
        spark, _feed_datasets(data_dir), new_scratch_path(spark, "joins")
    )
    if report.exit_code:
        raise RuntimeError("; ".join(report.warnings))
    join_counts = [
        {"join_kind": join_type, "n_keys": counters["keys"], "n_rows": counters["rows"]}
        for join_type, counters in report.counters.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(join_counts))


def stored_rejoin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the join of feeds a and b, then join it to stored feed c without a shuffle."""
    *left_feeds, right_feed = _feed_datasets(data_dir)
    store_path = new_scratch_path(spark, "stored")
    jobs.store_for_rejoin(spark, left_feeds, store_path, partner=right_feed)
    return read_joined(spark, store_path, "inner").toDF(
        "rec_key", "ab_value", "c_value"
    )


def copartitioned_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feeds as co-partitioned tables, then outer join them without a shuffle."""
    store_path = new_scratch_path(spark, "stored")
    jobs.store_joinable(spark, _feed_datasets(data_dir), store_path)
    return read_joined(spark, store_path, "outer")


def growing_store_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feeds to a store incrementally, then join feed a to feed b overridden by feed c."""
    store_path = new_scratch_path(spark, "store")
    for name, feed in zip(_FEEDS, _feed_datasets(data_dir)):
        jobs.add_to_store(spark, [feed], store=store_path, name=name)
    store = JoinStore(spark, store_path)
    joined = store.join("inner", ["a", store.join("override", ["b", "c"])])
    return joined.rows().selectExpr(
        "rec_key",
        "a_value",
        "if(c_value is null, 'b', 'c') as partner_feed",
        "coalesce(c_value, b_value) as partner_value",
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feeds, tagging each record with its source feed."""
    return key_joins.union_datasets(_read_feeds(spark, data_dir))


def unpivot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each outer join row into one record per feed present in that row."""
    joined_df = key_joins.join_datasets(_read_feeds(spark, data_dir), "outer")
    return key_joins.unpivot_slots(joined_df, _FEEDS)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source feeds and outer join rows for each key."""
    return key_joins.key_coverage(_read_feeds(spark, data_dir))


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed an override merge would select per key and whether values would change."""
    return key_joins.reconcile(_read_feeds(spark, data_dir))


def approx_join_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row counts of the inner, outer and override joins without running them."""
    return key_joins.estimate_join_sizes(_read_feeds(spark, data_dir))
