"""A positional inverted index of a corpus, built and searched using only DataFrame operations."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from rangeloom.functions.columns import ColumnOrName
from rangeloom.llm.corpus import KEY, select_keyed_texts, null_to_empty
from rangeloom.operators.skew import lookup_join
from rangeloom.workspace import Save, save_table

# After lowercasing A-Z, a word is any run without ASCII punctuation, spaces or control characters.
# Java matches this character class 20x faster than the equivalent negated class.
_WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]++"
# Sentinel term indexed after each row's last word to record the row and its length.
_END_MARKER = ""


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into words, lowercasing ASCII letters. Null text returns an empty array."""
    text = null_to_empty(text)
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Return one posting per word, with its ``term``, document key and ``position``.

    Rows are sorted by term within each partition, so each output file is a segment of posting
    lists and frequent terms are never shuffled to a single partition. An optional ``vocabulary``
    with a ``term`` column restricts the index to the terms that will be queried.
    """
    terms = posexplode(concat(tokenize_words("text"), array(lit(_END_MARKER))))
    postings = select_keyed_texts(docs).select(*KEY, terms.alias("position", "term"))
    if vocabulary is not None:
        end_marker = docs.sparkSession.range(1).select(lit(_END_MARKER).alias("term"))
        indexed_terms = vocabulary.select("term").union(end_marker).distinct()
        postings = lookup_join(postings, indexed_terms, ["term"], "left_semi")
    return postings.sortWithinPartitions("term")


def _explode_shifts(terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per ``shift`` from 0 to ``slop``. The first term never shifts."""
    max_shift = when(col("offset") > 0, slop).otherwise(0)
    return terms.withColumn("shift", explode(sequence(lit(0), max_shift)))


def _match_terms_in_order(hits: Column) -> Column:
    """Greedily match terms in order, returning the count (``n_terms``) and the last ``shift``."""

    def make_state(n_terms: Column, shift: Column) -> Column:
        return struct(n_terms.alias("n_terms"), shift.alias("shift"))

    def advance(acc: Column, hit: Column) -> Column:
        is_next = (hit["offset"] == acc["n_terms"]) & (hit["shift"] >= acc["shift"])
        return when(is_next, make_state(acc["n_terms"] + 1, hit["shift"])).otherwise(
            acc
        )

    return aggregate(sort_array(hits), make_state(lit(0), lit(0)), advance)


@dataclass(frozen=True)
class PhraseIndex:
    """Queries the stored output of `build_postings` without reading the original texts."""

    postings: DataFrame

    def documents(self) -> DataFrame:
        """Return the key and ``n_words`` of every indexed row."""
        end_markers = self.postings.where(col("term") == _END_MARKER)
        return end_markers.select(*KEY, col("position").cast("long").alias("n_words"))

    def search(
        self, phrases: DataFrame, slop: int = 0, save: Save = save_table
    ) -> DataFrame:
        """Find every occurrence of each ``phrase``, given as a non-empty array of terms.

        Candidate start positions are the positions of a phrase's rarest term minus its offset.
        They are intersected with the postings of the second-rarest term, and the few remaining
        candidates are checked against all terms, reading postings only for candidate documents.

        A match contains the terms in order, with at most ``slop`` intervening words in total. Only
        the shortest match at each start position is returned. Term frequency only affects
        evaluation order, so a document's matches never depend on other documents.

        Returns ``phrase``, the document key, the word offsets ``start`` and ``end`` (exclusive),
        and ``distance``, the number of intervening words.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        plans = save(self._by_rarity(save(phrases.select("phrase").distinct())))
        rarest = plans.select(
            "phrase_id",
            col("terms")[0]["term"].alias("term"),
            col("terms")[0]["offset"].alias("offset"),
            F.slice("terms", least(size("terms"), lit(2)), 1).alias("terms"),
        )
        starts = lookup_join(
            self._lists(rarest), _explode_shifts(rarest, slop), ["term"]
        ).select(
            "phrase_id", *KEY, expr("position - offset - shift as origin"), "terms"
        )
        second_term_postings = self._lists(rarest.select(inline("terms")))
        candidates = self._probe(starts, second_term_postings, slop).select(
            "phrase_id", *KEY, "origin"
        )
        candidates = save(candidates.distinct())

        candidate_postings = lookup_join(
            self.postings, candidates.select(*KEY).distinct(), KEY, "left_semi"
        )
        candidate_terms = lookup_join(
            candidates, plans.select("phrase_id", "terms"), ["phrase_id"]
        )
        match_states = (
            self._probe(candidate_terms, candidate_postings, slop)
            .groupBy("phrase_id", *KEY, "origin")
            .agg(
                _match_terms_in_order(collect_list(struct("offset", "shift"))).alias(
                    "taken"
                )
            )
        )
        matches = match_states.selectExpr(
            "phrase_id",
            *KEY,
            "taken.n_terms",
            "origin as start",
            "origin + taken.n_terms + taken.shift as end",
            "taken.shift as distance",
        )
        with_phrase = lookup_join(
            save(matches), plans.select("phrase_id", "phrase"), ["phrase_id"]
        )
        full_matches = with_phrase.where(col("n_terms") == size("phrase"))
        return full_matches.select("phrase", *KEY, "start", "end", "distance")

    def _lists(self, terms: DataFrame) -> DataFrame:
        return lookup_join(
            self.postings, terms.select("term").distinct(), ["term"], "left_semi"
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase with its ``terms`` and their offsets, by ascending corpus frequency.

        Phrases with a term that is missing from the corpus cannot match and are dropped.
        """
        terms = phrases.select("phrase", posexplode("phrase").alias("offset", "term"))
        term_counts = lookup_join(
            terms, self._lists(terms).groupBy("term").count(), ["term"]
        )
        sorted_terms = sort_array(collect_list(struct("count", "term", "offset")))
        plans = term_counts.groupBy("phrase").agg(
            transform(sorted_terms, lambda term: term.dropFields("count")).alias(
                "terms"
            )
        )
        complete_plans = plans.where(size("terms") == size("phrase"))
        return complete_plans.withColumn(
            "phrase_id", unhex(md5(array_join("phrase", " ")))
        )

    @staticmethod
    def _probe(starts: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
        """Return one row per candidate start, term and ``shift`` that has a matching posting."""
        terms = _explode_shifts(
            starts.select("phrase_id", *KEY, "origin", inline("terms")), slop
        )
        expected = terms.withColumn("position", expr("origin + offset + shift"))
        return expected.join(postings, [*KEY, "position", "term"], "left_semi")
