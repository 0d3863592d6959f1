"""Generate large DataFrames from a few input rows, in parallel across all tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from rangeloom import settings

_ROWS_PER_STEP = 1 << 16
_MAX_VALUE = (1 << 31) - 1


def expand_spans(
    spans: DataFrame, start_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Explode each span into ``count_col`` rows, numbered in ``output_col`` from ``start_col``.

    The count must be at least 1. Spans are first split into chunks and shuffled, so even a single
    span of billions of rows is distributed across all tasks and never held in one array.
    """
    offsets = sequence(lit(0), col(count_col) - 1, lit(_ROWS_PER_STEP))
    chunks_df = spans.withColumn("_offset", explode(offsets))
    chunks_df = chunks_df.repartition(
        settings.get_shuffle_partitions(spans.sparkSession), *chunks_df.columns
    )
    chunk_start = col(start_col) + col("_offset")
    chunk_size = least(col(count_col) - col("_offset"), lit(_ROWS_PER_STEP))
    numbers = sequence(chunk_start, chunk_start + (chunk_size - 1))
    return chunks_df.select(*spans.columns, explode(numbers).alias(output_col))


def generate_pairs(blocks: DataFrame, seed: int = 0) -> DataFrame:
    """Generate load-test data from blocks (``file_name``, ``start``, ``count``) of sequential keys.

    Blocks may overlap. Each ``rec_value`` is uniform from 0 to 2^31 - 1 and is determined only by
    the seed, the block and the ``rec_key``, so it does not depend on partitioning.
    """
    invalid_block = blocks.where("(start >= 0 and count >= 1) is not true").first()
    if invalid_block:
        raise ValueError(
            f"a block cannot have a negative start or a count below 1: {invalid_block}"
        )
    value = xxhash64(lit(seed), "file_name", "rec_key").bitwiseAND(_MAX_VALUE)
    typed_df = blocks.selectExpr(
        "file_name", "bigint(start) as start", "bigint(count) as count"
    )
    keys_df = expand_spans(typed_df, "start", "count", "rec_key")
    return keys_df.select("file_name", "rec_key", value.alias("rec_value"))
