"""Exact deduplication using the deterministic naming of Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted and assigned a content id (the ``name``
column) by rank. Pairs of adjacent ids are then sorted and ranked the same way, level by level, until
each text has a single id. Only values that compare equal share an id, so unlike a hash the final id
cannot collide. The texts are shuffled once; later levels shuffle only integers.

No Python runs on the executors. See `rangeloom.llm.corpus` for null and duplicate row handling.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    replace,
    sequence,
    size,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rangeloom import settings
from rangeloom.functions.columns import bind_once
from rangeloom.llm.corpus import KEY, rank_to_doc_id, select_keyed_texts
from rangeloom.operators.skew import LookupTable, lookup_join
from rangeloom.workspace import Save, save_table, scratch_tables

BLOCK_BYTES = 1024
WHITE_SPACE = " \t\n\v\f\r"

TextFunction = Callable[[Column], Column]

# Use many small buckets per task to limit the memory needed to rank each one.
_BUCKETS_PER_TASK = 64
# A key is hot if it would account for about a tenth of a task's rows.
_SAMPLES_PER_TASK = 200
_HOT_KEY_MIN_COUNT = 20
# Pads the last pair when a text has an odd number of ids. Real content ids are never 0.
_NO_CONTENT_ID = 0
_MAX_LEVELS = 32


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _split_into_blocks(
    docs: DataFrame, normalize: TextFunction, summarize: TextFunction, block_bytes: int
) -> DataFrame:
    """Return a row per ``block``, at index ``place`` of ``width``. Empty text yields one block."""

    def split_bytes(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(data, start, block_bytes))

    texts = select_keyed_texts(docs).withColumn("normal", normalize(col("text")))
    stats = struct(
        length("text").alias("n_chars"), summarize(col("normal")).alias("summary")
    )
    blocks = bind_once(col("normal").cast("binary"), split_bytes)
    chunked = texts.select(*KEY, stats.alias("facts"), blocks.alias("blocks"))
    exploded = chunked.withColumn("width", size("blocks")).select(
        *KEY, "facts", "width", posexplode_outer("blocks").alias("place", "block")
    )
    return exploded.withColumn("facts", when(col("place") == 0, col("facts")))


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Pair adjacent content ids as ``left`` and ``right``, for texts with more than one id."""
    is_left = col("place") % 2 == 0
    return (
        content_ids.where("width > 1")
        .groupBy(*KEY, expr("(width + 1) div 2 as width"), expr("place div 2 as place"))
        .agg(
            F.max(when(is_left, col("name"))).alias("left"),
            coalesce(F.max(when(~is_left, col("name"))), lit(_NO_CONTENT_ID)).alias(
                "right"
            ),
        )
    )


def _assign_content_ids(
    df: DataFrame, content_cols: Sequence[str], bucket_hash: Column
) -> DataFrame:
    """Add a positive id as ``name``, derived from the row's bucket and its content's rank in it.

    ``bucket_hash`` only selects the bucket, so different contents get different ids on a collision.
    """
    n_buckets = _BUCKETS_PER_TASK * settings.get_shuffle_partitions(df.sparkSession)
    rank = (
        dense_rank()
        .over(Window.partitionBy("bucket").orderBy(*content_cols))
        .cast("long")
    )
    bucketed = df.withColumn("bucket", pmod(bucket_hash, lit(n_buckets)))
    return bucketed.withColumn("name", rank * n_buckets + col("bucket")).drop("bucket")


def _find_hot_keys(
    sample: DataFrame, content_cols: Sequence[str]
) -> LookupTable | None:
    """Return the sample's hot keys with negative ids in ``given``, or None if there are none."""
    frequent = (
        sample.groupBy(*content_cols).count().where(col("count") >= _HOT_KEY_MIN_COUNT)
    )
    with_ids = _assign_content_ids(frequent, content_cols, xxhash64(*content_cols))
    hot_keys = LookupTable(
        with_ids.select(*content_cols, (-col("name")).alias("given"))
    )
    return hot_keys if hot_keys.row_count else None


def _named(
    df: DataFrame, content_cols: Sequence[str], hot_keys: LookupTable | None
) -> DataFrame:
    """Replace ``content_cols`` with an id in ``name`` that is unique to each distinct content.

    To avoid skew, hot-key rows get their id before the sort and are salted with their content nulled.
    """
    if hot_keys is None:
        return _assign_content_ids(df, content_cols, xxhash64(*content_cols)).drop(
            *content_cols
        )
    needs_id = col("given").isNull()
    salted = df.withColumn("anywhere", xxhash64(spark_partition_id(), *KEY, "place"))
    joined = hot_keys.join(salted, content_cols, "left")
    masked = joined.withColumns(
        {column: when(needs_id, col(column)) for column in content_cols}
    )
    bucket_hash = when(needs_id, xxhash64(*content_cols)).otherwise(col("anywhere"))
    with_ids = _assign_content_ids(masked, content_cols, bucket_hash).withColumn(
        "name", coalesce("given", "name")
    )
    return with_ids.drop("given", "anywhere", *content_cols)


def _assign_text_ids(
    docs: DataFrame, split_blocks: Callable[[DataFrame], DataFrame], save: Save
) -> DataFrame:
    """Return each row's key, ``row`` id, statistics (``facts``) and text id (``identity``)."""
    sample_size = _SAMPLES_PER_TASK * settings.get_shuffle_partitions(docs.sparkSession)
    n_docs = max(docs.count(), sample_size)
    hot_keys = _find_hot_keys(
        split_blocks(docs.sample(sample_size / n_docs, seed=0)), ["block"]
    )
    block_ids = _named(split_blocks(docs), ["block"], hot_keys)
    levels = [save(block_ids.withColumn("row", monotonically_increasing_id()))]
    (max_width,) = levels[0].agg(F.max("width")).first()
    for _ in range(((max_width or 1) - 1).bit_length()):
        # A pair is no more frequent than its halves, so stop sampling once a level has no hot keys.
        if hot_keys is not None:
            sample = levels[-1].where(pmod("doc_hash", lit(n_docs)) < sample_size)
            hot_keys = _find_hot_keys(_pair_adjacent_ids(sample), ["left", "right"])
        levels.append(
            save(_named(_pair_adjacent_ids(levels[-1]), ["left", "right"], hot_keys))
        )

    def build_text_id(level: int) -> Column:
        return (col("name") * _MAX_LEVELS + level).alias("identity")

    first_blocks = levels[0].where("place = 0")
    single_block = first_blocks.where("width = 1").select(
        *KEY, "row", "facts", build_text_id(0)
    )
    if len(levels) == 1:
        return single_block
    text_ids = [
        content_ids.where("width = 1").select(*KEY, build_text_id(level))
        for level, content_ids in enumerate(levels[1:], start=1)
    ]
    multi_block = first_blocks.where("width > 1").select(*KEY, "row", "facts")
    return save(
        single_block.union(
            lookup_join(multi_block, reduce(DataFrame.union, text_ids), KEY)
        )
    )


def group_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = without_white_space,
    summarize: TextFunction = length,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group rows whose texts are equal after ``normalize``, and select one to keep per group.

    Returns, per row: ``doc_id``, the group's ``identity`` (valid only within this run), the
    ``keep_id`` of the retained row, the ``group_size`` in rows, a ``kept`` flag, and a ``summary``
    computed by applying ``summarize`` to the normalised text.

    The row with the most characters before normalisation is kept. Ties are broken by smallest id,
    nulls last, and exactly one of several identical rows is kept. Null and empty texts are grouped
    with all texts that normalise to an empty string.
    """
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")
    split_blocks = partial(
        _split_into_blocks,
        normalize=normalize,
        summarize=summarize,
        block_bytes=block_bytes,
    )
    with scratch_tables(docs.sparkSession) as save:
        text_ids = _assign_text_ids(docs, split_blocks, save)
        sort_key = struct((-col("facts.n_chars")).alias("brevity"), *KEY, "row")
        groups = text_ids.groupBy("identity").agg(
            count("*").alias("group_size"), F.min(sort_key).alias("best")
        )
        joined = lookup_join(
            text_ids, groups.where("group_size > 1"), ["identity"], "left"
        )
        return save_table(
            joined.withColumn("best", coalesce("best", sort_key)).select(
                rank_to_doc_id("doc_rank").alias("doc_id"),
                "identity",
                rank_to_doc_id("best.doc_rank").alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                (col("row") == col("best.row")).alias("kept"),
                "facts.summary",
            )
        )
