"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the
last preserve the input columns. See `rangeloom.llm.corpus` for how malformed rows are handled.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rangeloom.llm.corpus import read_corpus_table
from rangeloom.llm.decontamination import drop_contaminated
from rangeloom.llm.language import LanguageModel, filter_by_language_score
from rangeloom.llm.near_duplicates import drop_near_duplicates
from rangeloom.llm.packing import pack_sequences, explode_sequence_pieces
from rangeloom.llm.secret_scan import redact_secrets
from rangeloom.workspace import save_table, scratch_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a labelled language."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire short item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences and return one row per document chunk, with its token ids and position."""
    return explode_sequence_pieces(pack_sequences(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage is checkpointed as Parquet in the shared directory, so losing an executor never
    recomputes an earlier stage. Only the final output is retained, until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return save_table(last_stage(spark, docs, sf_dir))
