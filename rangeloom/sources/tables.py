"""Schemas and readers for the Parquet tables of collected logs, range lists and records."""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.sources.datasets import Dataset

_LINES_SCHEMA = "line_id bigint, file_name string, line string"
_FOLDER_LINES_SCHEMA = "line_id bigint, folder string, file_name string, line string"
_RECORDS_SCHEMA = "rec_key string, rec_value string"

SCHEMAS = {
    "access_log": (
        "line_id bigint, web_server string, file_name string, received_at timestamp, line string"
    ),
    "service_log": _LINES_SCHEMA,
    "range_lines": _LINES_SCHEMA,
    "range_updates": "edition int, line string",
    "watched_ranges": "line string",
    "known_networks": "network string, owner_name string, kind string",
    "match_archive": _FOLDER_LINES_SCHEMA,
    "legacy_archive": _FOLDER_LINES_SCHEMA,
    "text_records": _LINES_SCHEMA,
    "number_pairs": _LINES_SCHEMA,
    "item_records": _RECORDS_SCHEMA,
    "feed_a": _RECORDS_SCHEMA,
    "feed_b": _RECORDS_SCHEMA,
    "feed_c": _RECORDS_SCHEMA,
}


def table_dataset(data_dir: str, name: str) -> Dataset:
    """Return the named table as a `Dataset` for use as job input."""
    return Dataset(f"{data_dir}/{name}.parquet", "parquet", schema=SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_dataset(data_dir, name).path)
