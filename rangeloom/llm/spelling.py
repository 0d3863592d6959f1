"""Group spelling variants under their canonical form.

A rare word at edit distance 1 from a much more frequent word is treated as a variant of it.
Neighbors are found with `rangeloom.llm.trie`.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from rangeloom.llm.trie import find_one_edit_neighbors
from rangeloom.operators.graphs import with_roots
from rangeloom.workspace import save_table, scratch_tables

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
_LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class VariantRule:
    """Thresholds for detecting spelling variants.

    Eligible words have at least ``min_length`` code points and ``min_count`` occurrences.
    A preferred form must be at least ``ratio`` times as frequent as its variants.
    """

    min_length: int = 6
    min_count: int = 5
    ratio: float = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.ratio <= 1:
            raise ValueError(
                "words must have letters, and forms be more frequent than variants"
            )


def word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate rows count each time. Other columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"{_LETTER}{{{min_length},}}+"), 0)
    token = col("run")
    # Unlike lower(), translate() leaves non-ASCII letters unchanged, but it is many times slower.
    word = when(length(token) == octet_length(token), lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Return one row per distinct eligible ``word``, mapped to its canonical spelling.

    ``n`` is the word's occurrence count and ``n_near`` is the number of eligible words at edit
    distance 1. ``form`` is the most frequent of those neighbors, with ``form_n`` occurrences, or
    null if it does not meet ``rule.ratio``. Ties are broken in code-point order. ``root`` is the
    end of the chain of ``form`` links, or the word itself if it has no form. Null words are
    ignored, and empty input produces no rows.
    """
    with scratch_tables(occurrences.sparkSession) as save:
        word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
        words = save(word_counts.where(col("n") >= rule.min_count))
        words = words.where(length("word") >= rule.min_length)
        # The alphabet size bounds the number of neighbors per word, so these joins have no hot keys.
        edges = find_one_edit_neighbors(words, save).join(
            words.toDF("near", "near_n").hint("merge"), "near"
        )
        sort_key = struct((-col("near_n")).alias("rarity"), "near", "near_n")
        neighbor_stats = edges.groupBy("word").agg(
            count("*").alias("n_near"), F.min(sort_key).alias("best")
        )
        preferred_form = when(col("best.near_n") >= col("n") * rule.ratio, col("best"))
        forest = words.join(neighbor_stats.hint("merge"), "word", "left").select(
            col("word").alias("node"),
            preferred_form["near"].alias("parent"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            preferred_form["near_n"].alias("form_n"),
        )
        return save_table(
            with_roots(forest).selectExpr(
                "node as word", "parent as form", "root", "n", "n_near", "form_n"
            )
        )
