"""Merkle trees of texts, built and compared using only column expressions.

A tree has four levels: root, sections, paragraphs and sentences. Each line is a paragraph. Sections
use content-defined chunking: a section ends at a blank line or at a paragraph whose hash is below
a threshold (one in four). Boundaries do not depend on position, so inserting a paragraph leaves the
other sections unchanged. Every character belongs to one sentence, so two roots are equal if and
only if the texts are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    log2,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from rangeloom.functions.columns import ColumnOrName, as_column, bind_once
from rangeloom.llm.corpus import null_to_empty

_SENTENCE_BREAK_PATTERN = " (?<=[.!?] )"
# A paragraph whose hash sorts before this hex digit ends its section.
_SECTION_END = "4"


def _hash(level: str, content: Column) -> Column:
    """Compute SHA-256 with the level name as a prefix, so text cannot collide with inner nodes."""
    return sha2(concat(lit(level), content), 256)


def _build_node(level: str, child_hashes: Column, **fields: Column) -> Column:
    node_hash = _hash(level, array_join(child_hashes, "")).alias("hash")
    return struct(node_hash, *(value.alias(name) for name, value in fields.items()))


def _paragraph(line: Column, number: Column) -> Column:
    return bind_once(
        transform(
            split(line, _SENTENCE_BREAK_PATTERN),
            lambda sentence: _hash("sentence", sentence),
        ),
        lambda sentences: _build_node(
            "paragraph",
            sentences,
            number=number,
            is_blank=trim(line) == "",
            sentences=sentences,
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["number"] == size(paragraphs) - 1
        return is_last | paragraph["is_blank"] | (paragraph["hash"] < _SECTION_END)

    def split_sections(ends: Column) -> Column:
        def build_section(end: Column, number: Column) -> Column:
            prev_end = coalesce(get(ends, number - 1), lit(-1))
            chunk = F.slice(paragraphs, prev_end + 2, end - prev_end)
            return bind_once(
                chunk,
                lambda chunk: _build_node("section", chunk["hash"], paragraphs=chunk),
            )

        return transform(ends, build_section)

    return bind_once(F.filter(paragraphs, is_section_end)["number"], split_sections)


def build_merkle_tree(text: ColumnOrName) -> Column:
    """Build the Merkle tree of a text as a struct of its root ``hash`` and ``sections``.

    Each section has a ``hash`` and ``paragraphs``. Each paragraph has a ``hash``, its ``number`` in
    the text and the hashes of its ``sentences``. Null is treated as the empty text, which is a
    single blank paragraph.
    """
    sections = bind_once(
        transform(split(null_to_empty(text), "\n"), _paragraph), _build_sections
    )
    return bind_once(
        sections, lambda nodes: _build_node("root", nodes["hash"], sections=nodes)
    )


def _flatten_paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def _leaves_and_root(tree: ColumnOrName) -> Column:
    """Return the distinct leaf and root hashes that `likeness` compares."""
    tree = as_column(tree)
    sentences = flatten(_flatten_paragraphs(tree["sections"])["sentences"])
    return array_distinct(array_append(sentences, tree["hash"]))


def likeness(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the Dice coefficient of two trees' leaf and root hashes.

    The result ranges from 0 to 1, and is 1 only for identical texts.
    """

    def compute_dice(hash_sets: Column) -> Column:
        n_common = size(array_intersect(hash_sets[0], hash_sets[1]))
        return 2 * n_common / (size(hash_sets[0]) + size(hash_sets[1]))

    return bind_once(
        array(_leaves_and_root(tree), _leaves_and_root(other)), compute_dice
    )


def _is_missing(value: Column, sorted_values: Column) -> Column:
    """Check whether the value is absent from a sorted array.

    Binary search keeps the comparison of long texts close to linear time.
    """

    def search_step(low: Column, bit: Column) -> Column:
        high = low + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, high) <= value, high).otherwise(low)

    bits = sequence(log2(size(sorted_values) + 1).cast("int"), lit(0))
    return ~get(sorted_values, aggregate(bits, lit(0), search_step)).eqNullSafe(value)


def _unmatched_nodes(nodes: Column, other_hashes: Column) -> Column:
    """Return the nodes whose hash is not in ``other_hashes``."""
    return bind_once(
        sort_array(other_hashes),
        lambda hashes: F.filter(nodes, lambda node: _is_missing(node["hash"], hashes)),
    )


def locate_edits(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """Locate content in ``tree`` that is not in ``other``; swap the arguments to find deletions.

    Returns the ``paragraph`` indices, each with the indices of its new ``sentences``, all
    zero-based. Only subtrees whose hashes differ are compared. Moved text is not an edit.
    """
    sections = as_column(tree)["sections"]
    other_sections = as_column(other)["sections"]

    def diff_paragraphs(pair: Column) -> Column:
        current, replaced = pair[0], pair[1]
        edited = _unmatched_nodes(current, replaced["hash"])
        return bind_once(
            sort_array(flatten(replaced["sentences"])),
            lambda hashes: transform(
                edited, lambda paragraph: build_edit(paragraph, hashes)
            ),
        )

    def build_edit(paragraph: Column, sorted_hashes: Column) -> Column:
        sentence_indices = transform(
            paragraph["sentences"],
            lambda leaf, i: when(_is_missing(leaf, sorted_hashes), i),
        )
        paragraph_index = paragraph["number"].alias("paragraph")
        return struct(
            paragraph_index, array_compact(sentence_indices).alias("sentences")
        )

    changed = _flatten_paragraphs(_unmatched_nodes(sections, other_sections["hash"]))
    replaced = _flatten_paragraphs(_unmatched_nodes(other_sections, sections["hash"]))
    return bind_once(array(changed, replaced), diff_paragraphs)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the Merkle ``tree`` and its root hash as ``fingerprint`` for each row.

    Rows are processed independently, so null and duplicate ids pass through. Null text is treated
    as empty.
    """
    trees_df = docs.select("doc_id", build_merkle_tree("text").alias("tree"))
    return trees_df.select("doc_id", col("tree.hash").alias("fingerprint"), "tree")
