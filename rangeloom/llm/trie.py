"""Find words at edit distance 1 by traversing a trie stored as an edge table.

The search frontier is a table of ``(word, position, node, edits)`` states. Each join with the edges
advances every state one level, and states that reach a leaf with one edit are the neighbours. Three
optimisations keep the frontier small:

- A single edit leaves one half of a word unchanged. Each word is indexed forwards and backwards, in
  a tree for its length, under a root keyed by its first half. Searches start at that root, skipping
  the high fan-out at the top of the trie.
- Edit distance is symmetric, so a search only deletes a character or substitutes a greater one.
- Edges are path-compressed up to the next branch point, so long words need no extra levels.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    length,
    lit,
    reverse,
    split,
    substr,
    when,
    zip_with,
)

from rangeloom.functions.columns import evaluate_once
from rangeloom.operators.skew import salted_join
from rangeloom.operators.windows import OrderedGroups, previous_non_null
from rangeloom.workspace import Save, save_table

# There is one tree per word length and direction, and each node is identified by its prefix.
_TREE_KEY = ["length", "backwards"]
_NODE_KEY = [*_TREE_KEY, "node"]


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return (
        when(F.left(left, lit(1)) != F.left(right, lit(1)), 0)
        .when(left.startswith(right), length(right))
        .otherwise(array_position(char_matches, False).cast("int") - 1)
    )


def _reverse_if_backwards(column: str) -> Column:
    return when(col("backwards"), reverse(column)).otherwise(col(column))


def _assign_roots(words: DataFrame, length_deltas: list[int]) -> DataFrame:
    """Emit each ``word`` in both directions, with its ``root`` in trees shorter by each delta."""
    return (
        words.select("word", explode(lit(length_deltas)).alias("shortfall"))
        .withColumn("backwards", explode(lit([False, True])))
        .select(
            expr("length(word) - shortfall as length"),
            "backwards",
            _reverse_if_backwards("word"),
        )
        .toDF(*_TREE_KEY, "word")
        .withColumn(
            "root", expr("left(word, int((length + if(backwards, 0, 1)) div 2))")
        )
    )


def _with_branch_points(nodes: DataFrame) -> DataFrame:
    """Add ``fork``, each node's common prefix with the preceding node under the same root."""
    ordered = OrderedGroups.of(nodes, [*_TREE_KEY, "root"], ["node"])
    with_previous = ordered.with_values(before=previous_non_null("node")).rows
    prefix_length = _common_prefix_length(col("node"), coalesce("before", "root"))
    return evaluate_once(with_previous, fork=F.left("node", prefix_length)).drop(
        "before"
    )


def trie_edges(words: DataFrame, save: Save = save_table) -> DataFrame:
    """Build a trie of distinct words as edges with a tree key, parent ``node`` and ``label``.

    The branch points of adjacent sorted words give all the internal nodes. Once all nodes are
    sorted, a node's parent is its branch point with the preceding node. Two sorts are therefore
    enough, regardless of the trie's depth.
    """
    leaves = _with_branch_points(
        _assign_roots(words, [0]).withColumnRenamed("word", "node")
    )
    nodes = leaves.select(
        *_TREE_KEY, "root", explode(array("node", "fork")).alias("node")
    )
    children = _with_branch_points(save(nodes.where("node != root"))).where(
        "node != fork"
    )
    label = substr("node", length("fork") + 1)
    return save(
        children.select(*_TREE_KEY, col("fork").alias("node"), label.alias("label"))
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow each edge that matches a word's next characters, exactly or by using its one edit."""
    word = col("word")
    label = col("label")
    position = col("position")
    lookahead = substr(word, position + 1, length(label))
    deletions = length(word) - col("length")
    can_edit = (col("edits") == 0) & ((deletions == 1) | (label > lookahead))
    candidates = salted_join(states, edges, _NODE_KEY).where(
        (lookahead == label) | can_edit
    )
    candidates = evaluate_once(
        candidates,
        edit_at=when(lookahead != label, _common_prefix_length(lookahead, label)),
    )
    edit_at = col("edit_at")
    suffix = substr(label, edit_at + 2 - deletions)
    edit_cost = edit_at.isNotNull().cast("int")
    return candidates.where(
        (edit_cost == 0) | substr(word, position + edit_at + 2).startswith(suffix)
    ).select(
        *_TREE_KEY,
        "word",
        (position + length(label) + edit_cost * deletions).alias("position"),
        concat("node", label).alias("node"),
        (col("edits") + edit_cost).alias("edits"),
    )


def find_one_edit_neighbors(words: DataFrame, save: Save = save_table) -> DataFrame:
    """Return (``word``, ``near``) pairs at edit distance 1 among distinct words, in both orders.

    An edit is the insertion, deletion or substitution of one code point. Null and empty words are
    ignored.
    """
    words = words.select("word").where("word != ''")
    edges = trie_edges(words, save)
    states = _assign_roots(words, [0, 1]).selectExpr(
        *_TREE_KEY, "word", "length(root) as position", "root as node", "0 as edits"
    )
    at_leaf = expr("length(node) = length")
    leaf_states = []
    for level in count():
        reachable_edges = edges.where(expr("length(node) - length div 2") >= level)
        next_states = save(_advance_states(states, reachable_edges))
        leaf_states.append(next_states.where(at_leaf))
        if (states := next_states.where(~at_leaf)).isEmpty():
            break
    # An unconsumed character at a leaf counts as a deletion.
    matches = reduce(DataFrame.union, leaf_states).where(
        "edits + length(word) - position = 1"
    )
    pairs = matches.select(
        _reverse_if_backwards("word").alias("one"),
        _reverse_if_backwards("node").alias("other"),
    ).distinct()
    both_orders = (
        "array(struct(one as word, other as near), struct(other as word, one as near))"
    )
    return save(pairs.select(inline(expr(both_orders))))
