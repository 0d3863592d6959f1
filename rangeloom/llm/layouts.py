"""Synthetic training pages with known main text, in many common layouts.

A crawl provides article labels only for pages that use semantic markup. These pages add layouts
whose regions are identified by a class name, or not at all. No feature depends on the words, so
main text is written with one letter and everything else with another. Both boilerplate and article
sections get ids containing layout keywords, so that no keyword alone determines the label.
"""

from random import Random

from rangeloom.llm.dom import HINT_WORDS

MAIN_LETTER = "m"
_OTHER_LETTER = "x"
# The semantic HTML tag for each page region that has one.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_BOILERPLATE_HINTS = [hint for hint in HINT_WORDS if hint != "content"]


def _table(rows: list[list[str]]) -> str:
    lines = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<table>{''.join(f'<tr>{line}</tr>' for line in lines)}</table>"


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._is_semantic = self._chance(0.5)
        self._is_unnamed = not self._is_semantic and self._chance(0.3)
        self._title_tag = "h1" if self._chance(0.75) else "h2"
        self._has_anchors = self._chance(0.35)
        self._in_article = False

    def page(self) -> str:
        if self._chance(0.1):
            return self._article()
        extra_hints = ("notice", "advert", "form")
        top = self._some(0.6, "header", "menu") + self._some(0.25, *extra_hints)
        content = self._article() + self._teasers() * (
            self._is_semantic and self._chance(0.25)
        )
        content += self._some(0.3, "sharing", "comments", "advert")
        if self._chance(0.4):
            content = self._holder("main", content)
        columns = [
            self._some(0.2, "sidebar", "menu"),
            content,
            self._some(0.4, "sidebar"),
        ]
        bottom = self._some(0.8, "footer") + self._some(0.15, *extra_hints)
        if not self._is_semantic and self._chance(0.2):
            return f"<body>{_table([[top], columns, [bottom]])}</body>"
        return f"<body>{self._wrapped(top + self._wrapped(''.join(columns)) + bottom)}</body>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, letter: str, min_length: int, max_length: int) -> str:
        return letter * round(
            min_length * (max_length / min_length) ** self._random.random()
        )

    def _element(self, tag: str, letter: str, min_length: int, max_length: int) -> str:
        href = " href=/" if tag == "a" else ""
        return f"<{tag}{href}>{self._text(letter, min_length, max_length)}</{tag}>"

    def _times(self, max_count: int) -> range:
        return range(round(max_count ** self._random.random()))

    def _wrapped(self, html: str) -> str:
        while self._chance(0.35):
            html = (
                self._named("content", html)
                if self._chance(0.15)
                else f"<div>{html}</div>"
            )
        return html

    def _named(self, hint: str, html: str) -> str:
        class_name = (
            "" if self._is_unnamed else self._random.choice(HINT_WORDS[hint].split())
        )
        return f'<div class="{class_name}">{html}</div>'

    def _holder(self, tag: str, html: str) -> str:
        if self._is_semantic:
            return f"<{tag}>{html}</{tag}>"
        return html if self._chance(0.15) else self._named("content", html)

    def _title(self) -> str:
        inner_html = self._element(
            "a" if self._chance(0.15) else "span", MAIN_LETTER, 3, 90
        )
        heading = f"<{self._title_tag}>{inner_html}</{self._title_tag}>"
        return self._part("header", heading) if self._chance(0.3) else heading

    def _site_name(self) -> str:
        tag = "h1" if self._title_tag != "h1" or self._chance(0.3) else "div"
        inner_html = self._element(
            "a" if self._chance(0.5) else "span", _OTHER_LETTER, 3, 40
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def _article(self) -> str:
        self._in_article = True
        title = self._title() * self._chance(0.9)
        blocks = [self._paragraph()]
        for _ in self._times(14):
            is_topic = self._has_anchors and self._chance(0.4)
            blocks.append(self._topic() if is_topic else self._block())
            if not self._is_unnamed:
                blocks.append(
                    self._some(0.03, "advert", "sidebar", "form", "notice", "sharing")
                )
        body = "".join(blocks)
        body = (
            self._named("content", body) if self._chance(0.25) else self._wrapped(body)
        )
        tail = (
            ""
            if self._is_unnamed
            else self._some(0.15, "sharing", "footer", "comments", "menu")
        )
        tail += f"<div>{self._links(15)}</div>" * self._chance(0.1)
        tag = self._random.choice(["article", "article", "main"])
        self._in_article = False
        if title.startswith("<h1><span>") and self._chance(0.15):
            return self._wrapped(title) + self._wrapped(self._holder(tag, body + tail))
        return self._holder(tag, title + body + tail)

    def _paragraph(self, tag: str = "p") -> str:
        link = self._element("a", MAIN_LETTER, 3, 40) * self._chance(0.25)
        return f"<{tag}>{self._text(MAIN_LETTER, 20, 900)}{link}</{tag}>"

    def _block(self) -> str:
        match self._random.choices(range(8), (12, 3, 2, 2, 1, 1, 1, 1))[0]:
            case 0:
                return self._paragraph()
            case 1:
                return self._element("p", MAIN_LETTER, 1, 30)
            case 2:
                return self._element("h2", MAIN_LETTER, 5, 60)
            case 3:
                return (
                    f"<ul>{''.join(self._paragraph('li') for _ in self._times(5))}</ul>"
                )
            case 4:
                cells = [self._text(MAIN_LETTER, 1, 40) for _ in self._times(4)]
                return _table([cells for _ in self._times(3)])
            case 5:
                return self._paragraph(
                    self._random.choice(["blockquote", "pre", "div", "span"])
                )
            case 6:
                items = "".join(
                    self._element("li", MAIN_LETTER, 3, 60) for _ in self._times(5)
                )
                return f"<ol>{items}</ol>"
        return f"<section>{self._element('h2', MAIN_LETTER, 5, 60)}{self._block()}</section>"

    def _anchored(self, hint: str, letter: str, html: str) -> str:
        """Generate a section whose id has a ``hint`` keyword and usually matches its heading."""
        keyword = self._random.choice(HINT_WORDS[hint].split())
        if self._chance(0.35):
            heading = self._element("h2", letter, 5, 60) * self._chance(0.5)
            return f'<section id="{keyword}-{letter}">{heading}{html}</section>'
        tag = self._random.choice(["section", "div"])
        prefix = self._text(letter, 1, 20)
        element_id = keyword if self._chance(0.3) else f"{prefix}-{keyword}"
        return f'<{tag} id="{element_id}"><h2>{prefix} {keyword}</h2>{html}</{tag}>'

    def _topic(self) -> str:
        """Generate article content whose id happens to contain a boilerplate keyword."""
        hint = self._random.choice(_BOILERPLATE_HINTS)
        body = self._paragraph() + "".join(self._block() for _ in self._times(4)[1:])
        if self._chance(0.65):
            return self._anchored(hint, MAIN_LETTER, body)
        keyword = self._random.choice(HINT_WORDS[hint].split())
        prefix = self._text(MAIN_LETTER, 1, 20)
        if self._chance(0.25):
            return f'<p id="{prefix}-{keyword}">{self._text(MAIN_LETTER, 20, 900)}</p>'
        return f'<h2 id="{prefix}-{keyword}">{prefix} {keyword * self._chance(0.7)}</h2>{body}'

    def _some(self, probability: float, *hints: str) -> str:
        return "".join(
            self._clutter(hint) for hint in hints if self._chance(probability)
        )

    def _clutter(self, hint: str) -> str:
        heading = self._element("h3", _OTHER_LETTER, 5, 30) * self._chance(0.5)
        prose = self._element(self._random.choice(["p", "span"]), _OTHER_LETTER, 8, 400)
        if hint == "comments":
            html = heading + "".join(self._comment() for _ in self._times(6))
        elif hint in ("menu", "sharing"):
            html = self._links(15)
        elif hint == "sidebar":
            html = (
                heading
                + prose * self._chance(0.5)
                + self._links(70) * self._chance(0.8)
            )
        elif hint == "header":
            html = self._site_name() + self._links(15) * self._chance(0.5)
            html += prose * self._chance(0.2)
        else:
            html = prose + self._links(20) * self._chance(0.4)
        has_distinct_layout = hint in ("comments", "menu", "sharing", "sidebar")
        if (
            (has_distinct_layout or not self._in_article)
            and self._has_anchors
            and self._chance(0.3)
        ):
            return self._anchored(hint, _OTHER_LETTER, self._wrapped(html))
        return self._part(hint, self._wrapped(html))

    def _part(self, hint: str, html: str) -> str:
        if self._is_semantic and hint in _SEMANTIC_TAGS and self._chance(0.8):
            return f"<{_SEMANTIC_TAGS[hint]}>{html}</{_SEMANTIC_TAGS[hint]}>"
        return self._named(hint, html)

    def _teasers(self) -> str:
        """Generate teaser cards for other articles, each with a linked heading and an excerpt."""
        cards = "".join(
            f"<article><h3>{self._element('a', _OTHER_LETTER, 5, 70)}</h3>"
            f"{self._element('p', _OTHER_LETTER, 30, 250)}</article>"
            for _ in self._times(5)
        )
        return f"<section>{self._element('h2', _OTHER_LETTER, 5, 30)}{cards}</section>"

    def _comment(self) -> str:
        author = (
            f"<div>{self._element('a', _OTHER_LETTER, 4, 20)}</div>" * self._chance(0.8)
        )
        body = self._element("p", _OTHER_LETTER, 10, 900)
        tag = "article" if self._is_semantic and self._chance(0.3) else "div"
        body = self._named("content", body) if self._chance(0.3) else body
        return f"<{tag}>{author}{body}</{tag}>"

    def _links(self, max_length: int) -> str:
        links = [
            self._element("a", _OTHER_LETTER, 3, max_length) for _ in self._times(6)
        ]
        if self._chance(0.4):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"


def generate_synthetic_pages(n_pages: int) -> list[str]:
    """Generate the first ``n_pages`` synthetic pages. The output is deterministic."""
    return [_PageGenerator(seed).page() for seed in range(n_pages)]
