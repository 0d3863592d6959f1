"""Corpus schema and document conventions shared by all operators in this package.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Documents are ordered by id, nulls last. Different texts with the same id are separate
  documents, ordered by a hash of their text.
- Rows with the same id and text count as one document, and each gets that document's result.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64

from rangeloom.functions.columns import ColumnOrName, as_column
from rangeloom.operators.skew import LookupTable

# Non-null composite key that identifies a document and defines the sort order.
KEY = ["doc_rank", "doc_hash"]
KEY_SCHEMA = "doc_rank long, doc_hash long"

_NULL_ID_RANK = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def key_columns() -> dict[str, Column]:
    """Return the expressions that compute the `KEY` columns of a corpus row."""
    doc_id = col("doc_id").cast("long")
    return {
        "doc_rank": coalesce(doc_id, lit(_NULL_ID_RANK)),
        "doc_hash": xxhash64(doc_id, null_to_empty("text")),
    }


def rank_to_doc_id(rank: ColumnOrName) -> Column:
    """Convert a ``doc_rank`` back to its original ``doc_id``."""
    return when(as_column(rank) != _NULL_ID_RANK, as_column(rank))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `KEY` columns and ``text``, replacing null text with an empty string."""
    keys = [column.alias(name) for name, column in key_columns().items()]
    return docs.select(*keys, null_to_empty("text").alias("text"))


def filter_by_keys(
    docs: DataFrame, lookup: LookupTable, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Semi or anti join ``docs`` on computed ``join_keys``, avoiding column name collisions."""
    wrapped = docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in join_keys.items()),
    )
    return lookup.join(wrapped, list(join_keys), how).select("row.*")


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` distinct rows, selected by content hash.

    Rows are prefiltered so that the total task output does not grow with the number of tasks.
    """
    row_hash = xxhash64(*df.columns)
    candidates = df.where(pmod(row_hash, lit(max(df.count(), 1))) < 2 * size)
    return candidates.distinct().orderBy(row_hash).limit(size)
