"""SCD Type 2 history of which networks owned each range across editions of a range list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
)

from rangeloom.operators.range_join import BOUNDS
from rangeloom.operators.skew import lookup_join
from rangeloom.workspace import materialize

HISTORY_SCHEMA = (
    "range_begin long, range_end long, network string, spell_no int, from_edition int, "
    "to_edition int"
)
# Sentinel edition for the initial snapshot; lower than any 32-bit edition number.
_INITIAL_EDITION = -(2**32)


def spells(initial_snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per pair of bounds, network and contiguous ownership period.

    An ``edition`` that lists a pair replaces its owners with the listed networks. A period is
    valid from ``from_edition`` (null for the initial snapshot) until ``to_edition``, the next
    edition to list the pair without the network (null if there is none). Partitions of both windows
    hold at most one row per edition, regardless of how many lines or networks a pair has.
    """
    assignments = materialize(
        initial_snapshot.select(
            *BOUNDS, "network", lit(_INITIAL_EDITION).alias("edition")
        )
        .union(updates.select(*BOUNDS, "network", "edition"))
        .distinct()
    )
    range_window = Window.partitionBy(*BOUNDS).orderBy("edition")
    range_editions = (
        assignments.select(*BOUNDS, "edition")
        .distinct()
        .withColumns(
            {
                "step": row_number().over(range_window),
                "following": lead("edition").over(range_window),
            }
        )
    )
    network_window = Window.partitionBy(*BOUNDS, "network").orderBy("step")
    is_period_start = ~lag("step").over(network_window).eqNullSafe(col("step") - 1)
    return (
        lookup_join(assignments, range_editions, [*BOUNDS, "edition"])
        .withColumn("begins", is_period_start)
        .withColumn("spell_no", count_if("begins").over(network_window).cast("int"))
        .groupBy(*BOUNDS, "network", "spell_no")
        .agg(
            F.min("edition").try_cast("int").alias("from_edition"),
            max_by("following", "step").cast("int").alias("to_edition"),
        )
    )


def ranges_as_of(history: DataFrame, edition: int | None) -> DataFrame:
    """Return the bounds and networks as of ``edition``, or the initial snapshot if it is None."""
    as_of_edition = _INITIAL_EDITION if edition is None else edition
    has_started = isnull("from_edition") | (col("from_edition") <= as_of_edition)
    not_expired = isnull("to_edition") | (col("to_edition") > as_of_edition)
    return history.where(has_started & not_expired).select(*BOUNDS, "network")
