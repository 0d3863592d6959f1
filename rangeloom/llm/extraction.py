"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts whether each node contains main text. Per-node predictions can conflict, as with
a fluent paragraph inside a rejected sidebar, so they are decoded into the best consistent
selection for the whole page. Extraction runs in a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from rangeloom.functions.columns import ColumnOrName
from rangeloom.llm.arrays import map_texts
from rangeloom.llm.boosting import BoostedTrees
from rangeloom.llm.corpus import hash_sample
from rangeloom.llm.dom import HINT_BITS, Forest
from rangeloom.llm.layouts import MAIN_LETTER, generate_synthetic_pages


def decode(parents: Sequence[int], margins: Sequence[float]) -> list[bool]:
    """Return a mask of the consistent node selection with the highest total margin.

    A selected node must have a selected parent and, unless it is a leaf, a selected child. Parents
    must precede their children, and a root is its own parent.
    """
    gains = list(margins)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        is_candidate = gains[node] > 0 or best_child[parent] == node
        selected.append(is_candidate and (parent == node or selected[parent]))
    return selected


def _build_examples(
    forest: Forest, is_main: np.ndarray, is_usable: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return features and labels for the nodes in the ``is_usable`` mask that contain text."""
    mask = is_usable & (forest.below(forest.characters) > 0)
    return (
        forest.features()[mask],
        (forest.below(forest.characters * is_main) > 0)[mask],
    )


def _build_synthetic_examples(n_pages: int) -> tuple[np.ndarray, ...]:
    forest = Forest.parse(generate_synthetic_pages(n_pages))
    is_main = np.array([text.startswith(MAIN_LETTER) for text in forest.texts])
    return _build_examples(forest, is_main, np.True_)


def _build_weakly_labelled_examples(pages: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Build examples from pages with a single landmark, labelling only its content as main text.

    Nodes with boilerplate hints inside the landmark are left unlabelled; otherwise the model would
    just learn to reproduce the hints.
    """
    forest = Forest.parse(pages)
    is_landmark = forest.landmarks()
    in_landmark = forest.above(is_landmark, np.maximum)
    hints = (forest.clutter() | forest.topic_hints) & ~HINT_BITS["header"]
    is_main = in_landmark & ~forest.above(
        in_landmark & ~is_landmark & (hints > 0), np.maximum
    )
    has_label = ~in_landmark | (forest.below(forest.characters * is_main) > 0)
    return _build_examples(
        forest, is_main, has_label & (forest.below(is_landmark)[forest.root] == 1)
    )


@dataclass(frozen=True)
class TextExtractor:
    """A gradient-boosted tree model that classifies DOM nodes as main text or boilerplate."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        *,
        sample_pages: int = 150,
        max_page_bytes: int = 128 * 1024,
        synthetic_pages: int = 800,
    ) -> "TextExtractor":
        """Train on a sample of a crawl's ``html`` column plus ``synthetic_pages`` generated pages.

        The sample has at most ``sample_pages`` pages, each of at most ``max_page_bytes``. If none
        of them marks up its article, as with an empty table, only the synthetic pages are used.
        """
        sample_df = hash_sample(pages.select("html"), sample_pages)
        sample_df = sample_df.where(octet_length("html") <= max_page_bytes)
        examples = [_build_synthetic_examples(synthetic_pages)]
        if sampled_html := sorted(row.html for row in sample_df.collect()):
            examples.append(_build_weakly_labelled_examples(sampled_html))
        return cls(BoostedTrees.fit(*map(np.concatenate, zip(*examples))))

    def extract(self, pages: Sequence[str]) -> list[str]:
        """Extract the main text from a small batch of HTML pages."""
        forest = Forest.parse(pages)
        margins = self.trees.margins(forest.features())
        margins[forest.below(forest.characters) == 0] = -np.inf
        selected = decode(forest.parent.tolist(), margins.tolist())
        blocks = [
            text if is_selected else ""
            for text, is_selected in zip(forest.texts, selected)
        ]
        return [
            "\n".join(filter(None, blocks[root : forest.end[root]]))
            for root in np.unique(forest.root)
        ]

    def main_text(self, html: ColumnOrName) -> Column:
        """Return a column of the article's text blocks in document order, one per line.

        The result is empty for null input or a page with no article. Character references are
        decoded, and whitespace and line breaks within a block collapse to one space. Scripts,
        styles, controls and hidden elements are always excluded.
        """
        return map_texts(
            html, lambda pages: pa.array(self.extract(pages.to_pylist())), "string"
        )


def extract_main_text(pages: DataFrame, extractor: TextExtractor) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` from `TextExtractor.main_text` for each row.

    Rows are processed independently, so null and duplicate ids pass through. Other columns are
    ignored.
    """
    return pages.select("page_id", "url", extractor.main_text("html").alias("text"))
