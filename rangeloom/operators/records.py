"""Key/value records: splitting lines into ``rec_key`` and ``rec_value``, and casting them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from rangeloom.functions.columns import evaluate_once
from rangeloom.functions.key_fields import KeySlice
from rangeloom.functions.text import (
    TAB,
    after,
    before,
    extract_item_number_text,
    null_to_empty,
    parse_integer,
    extract_trailing_number,
)
from rangeloom.operators.skew import lookup_join

RECORD = ("rec_key", "rec_value")


def split_records(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Replace ``line`` with ``rec_key`` and ``rec_value``, splitting at the first separator.

    A line with no separator becomes the key, with an empty value. A null line is treated as empty.
    """
    if not separator:
        raise ValueError("the separator cannot be empty")
    record_cols = {
        "rec_key": before("line", separator),
        "rec_value": after("line", separator),
    }
    return lines.withColumns(record_cols).drop("line")


def has_integer_key() -> Column:
    """Check whether a record's key is a 64-bit integer: an optional sign and ASCII digits."""
    return parse_integer("rec_key").isNotNull()


def is_integer_pair() -> Column:
    """Check whether a record's key and value are both integers."""
    return has_integer_key() & parse_integer("rec_value").isNotNull()


def with_integer_keys(records: DataFrame) -> DataFrame:
    """Cast keys to integers, dropping records whose key cannot be parsed."""
    return evaluate_once(records, rec_key=parse_integer("rec_key")).where(
        "rec_key is not null"
    )


def as_integer_pairs(records: DataFrame) -> DataFrame:
    """Cast keys and values to integers, failing the job on any record that cannot be parsed."""
    typed = evaluate_once(
        records, _key=parse_integer("rec_key"), _value=parse_integer("rec_value")
    )
    is_valid = col("_key").isNotNull() & col("_value").isNotNull()
    parse_error = raise_error(
        format_string("not a pair of integers: '%s', '%s'", *RECORD)
    )
    return typed.withColumns(
        {
            "rec_key": when(is_valid, col("_key")).otherwise(parse_error),
            "rec_value": when(is_valid, col("_value")).otherwise(parse_error),
        }
    ).drop("_key", "_value")


def group_field() -> Column:
    """Return the group name: the key's second space-separated field, or empty if missing."""
    return null_to_empty(KeySlice(2, 2).cut("rec_key", " "))


def with_key_slices(
    records: DataFrame, slices: Mapping[str, KeySlice], separator: str = TAB
) -> DataFrame:
    """Add one column per named slice of the key."""
    return records.withColumns(
        {name: spec.cut("rec_key", separator) for name, spec in slices.items()}
    )


def with_item_numbers(records: DataFrame) -> DataFrame:
    """Add each key's trailing ``key_number`` and the first ``item_number`` in each value."""
    return records.withColumns(
        {
            "key_number": extract_trailing_number("rec_key"),
            "item_number": parse_integer(extract_item_number_text("rec_value")),
        }
    )


def join_side_data(df: DataFrame, side_data: DataFrame, join_key: str) -> DataFrame:
    """Left join the side data on ``join_key``, adding a ``found`` flag that marks matched rows.

    All rows are preserved, and duplicate keys in the side data yield one row per match. The side
    data is broadcast only if its measured size fits the broadcast limit.
    """
    joined = lookup_join(
        df, side_data.withColumn("found", lit(True)), [join_key], "left"
    )
    return joined.withColumn("found", col("found").isNotNull())
