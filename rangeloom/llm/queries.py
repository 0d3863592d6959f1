"""Queries that run each corpus operator on a full table, reducing large outputs to digests."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from rangeloom.llm.corpus import read_corpus_table
from rangeloom.llm.decontamination import measure_contamination
from rangeloom.llm.exact_copies import group_exact_duplicates
from rangeloom.llm.extraction import TextExtractor, extract_main_text
from rangeloom.llm.language import LanguageModel, identify_languages
from rangeloom.llm.near_duplicates import cluster_near_duplicates
from rangeloom.llm.packing import pack_sequences, explode_sequence_pieces
from rangeloom.llm.passages import remove_passages
from rangeloom.llm.quality import QualityModel, score_quality
from rangeloom.llm.repeats import remove_repeats
from rangeloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from rangeloom.llm.token_alignment import align_tokens, count_linked_ids, score_links
from rangeloom.llm.token_groups import AlignedTokenGroups
from rangeloom.workspace import scratch_tables

# Set below 0.5 to favour recall: keeping a poor document is better than dropping a good one.
QUALITY_THRESHOLD = 0.3


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a row is held out from training. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are duplicated from earlier documents."""
    cleaned = remove_passages(read_corpus_table(spark, data_dir, "documents"))
    n_spans = _array_size("spans").alias("n_spans")
    return cleaned.select("doc_id", "n_removed", n_spans, "source_ids", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 2048-token training sequences."""
    pieces = explode_sequence_pieces(
        pack_sequences(read_corpus_table(spark, data_dir, "documents"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of those matching known patterns.

    A pattern's span covers the full match, so an assignment includes the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, 3)
    predictions = identify_languages(docs, LanguageModel.fit(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = QualityModel.fit(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, TextExtractor.fit(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeats of 100+ bytes, keeping the first, and report removals per document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_exact_duplicates(docs, summarize=lambda text: sha2(text, 256))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "summary as text_sha256"
    )


def _group_digests(groups: AlignedTokenGroups) -> list[str]:
    return [
        sha256(serialized).hexdigest() if serialized else ""
        for serialized in groups.spelled()
    ]


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    with scratch_tables(spark) as save:
        alignments = save(align_tokens(read_corpus_table(spark, data_dir, "documents")))
        counts = save(count_linked_ids(alignments))
        return score_links(alignments, counts, groups_sha256=_group_digests)
