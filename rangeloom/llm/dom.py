"""HTML parsing into block-level DOM trees, and per-node feature extraction."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Any, NamedTuple

import numpy as np

from rangeloom.llm.arrays import parent_indices, start_offsets

# Block-level elements, void elements, and elements that are ignored because they render no prose.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in tag names, classes, ids and roles that hint at an element's purpose.
HINT_WORDS = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip",
    "header": "header masthead topbar",
    "footer": "address colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary popular recommended related side sidebar tags widget",
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "sharing": "follow share sharing social",
}
# Generic layout words that form compounds with a hint word, as in "topnav" and "adbox".
_FILLER_WORDS = (
    "area bar block bottom box col column container left links list page panel reader right "
    "section site slot sub thread top unit user wrap wrapper"
)
# Words that mark the rest of a name as a state or topic, as in "has-sidebar" and "category-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
# Tag groups that are one-hot encoded as features.
_TAG_GROUPS = (
    "article main",
    "h1",
    "h2 h3 h4 h5 h6",
    "p",
    "blockquote figcaption figure pre",
    "dd dl dt li ol ul",
    "caption table tbody td tfoot th thead tr",
    "section",
)
# Elements whose id is typically a fragment link target named after a topic.
_LINK_TARGETS = frozenset(
    "a blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li p pre section span table".split()
)

HINT_BITS = {hint: 1 << bit for bit, hint in enumerate(HINT_WORDS)}
_HINT_BIT_BY_WORD = {
    word: HINT_BITS[hint]
    for hint, words in HINT_WORDS.items()
    for word in words.split()
}
_HINT_BIT_BY_SUBWORD = dict.fromkeys(_FILLER_WORDS.split(), 0) | _HINT_BIT_BY_WORD
_MAX_SUBWORD_LENGTH = max(map(len, _HINT_BIT_BY_SUBWORD))
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_LANDMARK = _GROUP_BY_TAG["article"]
_TITLE = _GROUP_BY_TAG["h1"]
_HEADING_GROUPS = (_TITLE, _GROUP_BY_TAG["h2"])
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _OpenElement(NamedTuple):
    """An open element, with the node index and stack position of its enclosing block."""

    tag: str
    node: int
    block: int
    is_link: bool
    is_unseen: bool


class _ElementId(NamedTuple):
    """A parsed element id: its words, their hint bitmask, and whether all are layout words."""

    words: frozenset[str]
    hints: int
    is_layout: bool


class _Parser(HTMLParser):
    """Parses a page into nodes in document order: block elements, with text runs as leaves.

    Each node is a list of the `Forest` fields from ``parent`` onwards. Unclosed and unmatched tags
    are handled the way browsers handle them.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [[0, 0, 0, -1, 0, 0, 0, 0, 0]]
        self.texts = [""]
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._linked = 0
        self._unread_ids: list[tuple[int, str, _ElementId]] = []
        self.feed(html)
        self.close()
        self._close_from(1)
        self._end_run()
        self.nodes[0][1] = len(self.nodes)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![`` as a comment ending at the next ``>``, as is standard outside XML."""
        return self.parse_bogus_comment(start)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._run.append(data)
            self._linked += len(data) * self._stack[-1].is_link

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        hints, element_id, is_hidden = _parse_attributes(attrs)
        is_advert = (
            hints | element_id.hints * _is_layout_id(tag, element_id)
        ) & HINT_BITS["advert"]
        is_block = tag in _BLOCK_TAGS or bool(is_advert and tag != "html")
        if is_block and not self._stack[-1].is_unseen:
            self._end_run()
        if tag in _BLOCK_TAGS:
            self._close_implied(("p", *_IMPLIED_END_TAGS.get(tag, ())))
        if tag in _VOID_TAGS:
            self.handle_data(" " * (tag == "br"))
            return
        _, node, block, is_link, is_ignored = self._stack[-1]
        is_ignored = (
            is_ignored
            or tag in _IGNORED_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        if is_block or tag in _IGNORED_TAGS:
            block = len(self._stack)
        if is_block and not is_ignored:
            hints = 0 if tag == "body" else hints | _HINT_BIT_BY_WORD.get(tag, 0)
            node = self._add(node, _GROUP_BY_TAG.get(tag, -1), hints, "")
            if element_id.hints and tag != "body":
                self._unread_ids.append((node, tag, element_id))
        self._places[tag].append(len(self._stack))
        is_link = is_link or (tag == "a" and "href" in dict(attrs))
        self._stack.append(_OpenElement(tag, node, block, is_link, is_ignored))

    def handle_endtag(self, tag: str) -> None:
        positions = self._places[tag]
        if positions and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or positions[-1] >= self._stack[-1].block
        ):
            self._close_from(positions[-1])
        elif tag == "p" and not self._stack[-1].is_unseen:
            self._end_run()

    def _close_implied(self, tags: Sequence[str]) -> None:
        while self._stack[self._stack[-1].block].tag in tags:
            self._close_from(self._stack[-1].block)

    def _close_from(self, position: int) -> None:
        while len(self._stack) > position:
            element = self._stack[-1]
            if element.node != self._stack[-2].node:
                self._end_run()
                self.nodes[element.node][1] = len(self.nodes)
            self._places[self._stack.pop().tag].pop()

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent = self._stack[-1].node
            self._add(parent, self.nodes[parent][3], 0, text)
            if self._unread_ids:
                self._read_ids(text if self.nodes[parent][3] in _HEADING_GROUPS else "")
        self._run, self._linked = [], 0

    def _read_ids(self, heading: str) -> None:
        """Resolve the hints of pending ids at their first text, which may be a ``heading``."""
        heading_words = frozenset(_split_name(heading))
        for index, tag, element_id in self._unread_ids:
            node = self.nodes[index]
            matches_heading = element_id.words <= heading_words
            is_topic = matches_heading or not _is_layout_id(tag, element_id)
            topic_hints = element_id.hints & ~HINT_BITS["content"] if is_topic else 0
            node[4] |= 0 if topic_hints else element_id.hints
            node[7:] = topic_hints, matches_heading
        self._unread_ids = []

    def _add(self, parent: int, group: int, hints: int, text: str) -> int:
        index = len(self.nodes)
        depth = self.nodes[parent][2] + 1
        link_chars = min(self._linked, len(text))
        self.nodes.append(
            [parent, index + 1, depth, group, hints, len(text), link_chars, 0, 0]
        )
        self.texts.append(text)
        return index


def _get_word_hints(word: str) -> int:
    """Return the hint bitmask for a known word or a compound of two known words."""
    if word in _HINT_BIT_BY_SUBWORD:
        return _HINT_BIT_BY_SUBWORD[word]
    for split in range(1, min(len(word), _MAX_SUBWORD_LENGTH + 1)):
        if (
            word[:split] in _HINT_BIT_BY_SUBWORD
            and word[split:] in _HINT_BIT_BY_SUBWORD
        ):
            return (
                _HINT_BIT_BY_SUBWORD[word[:split]] | _HINT_BIT_BY_SUBWORD[word[split:]]
            )
    return 0


def _memoize(read: Callable[[str], Any], most: int = 4096) -> Callable[[str], Any]:
    """Add a bounded cache that, unlike ``lru_cache``, unpickles on workers without this package."""
    cache: dict[str, Any] = {}

    def wrapper(name: str) -> Any:
        if (result := cache.get(name)) is None:
            if len(cache) >= most:
                cache.clear()
            result = cache[name] = read(name)
        return result

    return wrapper


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(name)]


@_memoize
def _get_name_hints(name: str) -> int:
    """Return the hint bitmask for a single class name, id or role."""
    hints = 0
    for word in _split_name(name):
        if word in _QUALIFIERS:
            break
        hints |= _get_word_hints(word)
    return hints


@_memoize
def _parse_id(name: str) -> _ElementId:
    words = _split_name(name)
    is_layout = all(
        word in _HINT_BIT_BY_SUBWORD or _get_word_hints(word) for word in words
    )
    return _ElementId(frozenset(words), _get_name_hints(name), is_layout)


def _is_layout_id(tag: str, element_id: _ElementId) -> bool:
    """Return whether an id describes page layout. A matching heading can override this later."""
    return element_id.is_layout or tag not in _LINK_TARGETS


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[int, _ElementId, bool]:
    """Return an element's class and role hints, its parsed id, and whether it is hidden."""
    hints, raw_id, is_hidden = 0, "", False
    for name, value in attributes:
        if name in ("class", "role"):
            for token in (value or "").split():
                hints |= _get_name_hints(token)
        elif name == "id":
            raw_id = value or ""
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return hints, _parse_id(raw_id), is_hidden


@dataclass(frozen=True)
class Forest:
    """The nodes of multiple pages in document order, so each subtree is a range up to its ``end``.

    Each page starts with a ``root`` that is its own ``parent``. Only leaves have ``texts``.
    An id such as "side-effects" may describe a topic rather than layout. Its hints are then stored
    separately in ``topic_hints``, and ``echoes`` indicates whether it matches the node's heading.
    """

    texts: list[str]
    root: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    group: np.ndarray
    hints: np.ndarray
    characters: np.ndarray
    linked: np.ndarray
    topic_hints: np.ndarray
    echoes: np.ndarray

    @classmethod
    def parse(cls, pages: Sequence[str]) -> "Forest":
        """Parse one or more HTML pages. Any string is valid input."""
        parsed = [_Parser(page) for page in pages]
        node_counts = np.array([len(page.nodes) for page in parsed])
        parent, end, *other_fields = np.array(
            [node for page in parsed for node in page.nodes]
        ).T
        root = start_offsets(node_counts)[parent_indices(node_counts)]
        texts = [text for page in parsed for text in page.texts]
        return cls(texts, root, parent + root, end + root, *other_fields)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate ``values`` by maximum or union over each node and its ancestors."""
        ancestor = self.parent
        for _ in range(int(self.depth.max()).bit_length()):
            values = combine(values, values[ancestor])
            ancestor = ancestor[ancestor]
        return values

    def landmarks(self) -> np.ndarray:
        """Return a mask of the ``article`` and ``main`` elements."""
        return (self.group == _LANDMARK) & (self.characters == 0)

    def clutter(self) -> np.ndarray:
        """Return each node's boilerplate hints, which are all hints except content."""
        return self.hints & ~HINT_BITS["content"]

    def _content(self) -> np.ndarray:
        """Flag nodes whose only hint is content, which excludes "post-footer" or "comment-text"."""
        return self.hints == HINT_BITS["content"]

    def _frames(self, n_titles: np.ndarray, paragraph_chars: np.ndarray) -> np.ndarray:
        """Flag wrapper nodes that contain most of the prose plus the title or a content hint.

        A hint on such a node describes the page layout, as in "sidebar-right", and does not apply
        to its descendants. Comments have their own content hints, so they must contain the title.
        """
        in_comments = self.above(self.hints & HINT_BITS["comments"] > 0, np.maximum)
        has_content_marker = (n_titles > 0) | (
            self.below(self._content() & ~in_comments) > 0
        )
        return has_content_marker & (2 * paragraph_chars > paragraph_chars[self.root])

    def _beside(self, mask: np.ndarray) -> np.ndarray:
        """Flag nodes that neither contain nor lie within a ``mask`` node, if their page has one."""
        counts = self.below(mask)
        return (counts[self.root] > 0) & (counts == 0) & ~self.above(mask, np.maximum)

    def _of_next_text(self, values: np.ndarray) -> np.ndarray:
        """Return the value of the first leaf after each node's subtree, or -1 at the page end."""
        leaves = np.append(np.flatnonzero(self.characters), len(values))
        next_leaf = leaves[np.searchsorted(leaves, self.end)]
        return np.where(
            next_leaf < self.end[self.root], np.append(values, -1)[next_leaf], -1
        )

    def _topic_features(
        self, size: np.ndarray, *extra_features: np.ndarray
    ) -> list[np.ndarray]:
        """Return the features of each node's nearest ancestor-or-self with topic hints, or -1."""
        index = np.arange(len(size))
        topic_node = self.above(index * (self.topic_hints > 0), np.maximum)
        # Find the nearest generic container, such as those that wrap cards and comments.
        container = self.above(
            index * ((self.group < 0) | self.landmarks()), np.maximum
        )
        container_chars = self.below(self.characters * (container > topic_node))
        columns = [
            self.echoes,
            self.group,
            self.topic_hints & HINT_BITS["comments"] > 0,
            container_chars / np.maximum(size, 1),
            *extra_features,
        ]
        return [
            topic_node > 0,
            *(np.where(topic_node > 0, col[topic_node], -1) for col in columns),
        ]

    def features(self) -> np.ndarray:
        """Build one feature row per node: densities, tags, hints, depth and sibling statistics."""
        parent, root = self.parent, self.root
        index = np.arange(len(parent))
        size = self.below(self.characters)
        link_density = self.below(self.linked) / np.maximum(size, 1)
        page_fraction = size / np.maximum(size[root], 1)
        n_siblings = np.bincount(parent, (size > 0) & (parent != index), len(parent))[
            parent
        ]
        is_title = self.group == _TITLE
        is_landmark = self.landmarks()
        n_titles = self.below(is_title)
        n_landmarks = self.below(is_landmark)
        paragraph_chars = self.below(
            self.characters * (self.group == _GROUP_BY_TAG["p"])
        )
        in_landmark = self.above(is_landmark, np.maximum)
        is_titled = is_landmark & (n_titles > 0)
        is_heading = np.isin(self.group, _HEADING_GROUPS)
        boilerplate = self.clutter() * ~self._frames(n_titles, paragraph_chars)
        inherited = self.above(
            boilerplate | self._content() * HINT_BITS["content"], np.bitwise_or
        )
        in_boilerplate = self.above(boilerplate > 0, np.maximum)
        content_chars = self.below(self.characters * ~in_boilerplate)
        prose_follows = self._of_next_text(
            ~in_boilerplate & ~is_heading & (link_density < 0.5)
        )
        sibling_prose = np.bincount(
            parent, size * (self.group == _GROUP_BY_TAG["p"]), len(parent)
        )
        columns = [
            self.characters > 0,
            np.log1p(size),
            np.log1p(size / (self.end - index)),
            link_density,
            link_density[parent],
            self.above(link_density * (page_fraction < 0.5), np.maximum),
            paragraph_chars / np.maximum(size, 1),
            content_chars / np.maximum(size, 1),
            page_fraction,
            page_fraction[parent],
            page_fraction[parent[parent]],
            self.depth,
            self.depth - self.above(self.depth * (n_titles > 0), np.maximum),
            self.above(self.depth * (n_titles > 0), np.maximum),
            n_siblings,
            n_siblings[parent],
            size / np.maximum(size[parent], 1),
            np.log1p(size[parent] / np.maximum(n_siblings, 1)),
            (index - parent) / (self.end[parent] - parent),
            (index - root) / (self.end[root] - root),
            self._of_next_text(in_boilerplate),
            prose_follows,
            n_titles > 0,
            np.cumsum(is_title) > np.cumsum(is_title)[root],
            np.cumsum(is_title)[self.end - 1]
            == np.cumsum(is_title)[self.end[root] - 1],
            self.below(self.characters * is_heading) / np.maximum(size, 1),
            self._beside(is_titled & (self.below(is_titled) == 1)),
            n_landmarks > 0,
            in_landmark,
            (self.below(is_landmark & ~in_boilerplate)[root] > 0)
            & ~in_landmark
            & (n_landmarks == 0),
            in_boilerplate,
            self.above(boilerplate & ~HINT_BITS["header"] > 0, np.maximum),
            self._content(),
            *(inherited & bit > 0 for bit in HINT_BITS.values()),
            *(self.group == group for group in range(len(_TAG_GROUPS))),
            *self._topic_features(
                size, link_density, prose_follows, sibling_prose[parent] > 0
            ),
        ]
        return np.array(columns, np.float32).T
