"""Test main text extraction, and decoding against brute force. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rangeloom.llm.boosting import BoostedTrees
from rangeloom.llm.corpus import read_corpus_table
from rangeloom.llm.dom import HINT_BITS, Forest
from rangeloom.llm.extraction import TextExtractor, decode, extract_main_text
from rangeloom.llm.layouts import MAIN_LETTER, generate_synthetic_pages
from rangeloom.llm.queries import main_texts
from tests.llm.sites import HELD_OUT_SITES, SITES, generate_site_pages
from tests.llm.support import generate_text
from tests.support import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
ONE = generate_text(1, 60)
TWO = generate_text(2, 35)
OTHER = generate_text(3, 30)
LINKS = "<ul>" + "<li><a href=/x>Some page</a>" * 5 + "</ul>"
ARTICLE = f"<h1>Fish &amp; chips</h1><p>{ONE}<p>See <a href=/y>this</a>,<br> now.<p> {TWO}\n</p>"
EXPECTED = f"Fish & chips\n{ONE}\nSee this, now.\n{TWO}"
LAYOUTS = {
    "semantic": f"""<header><h1>The site</h1><nav>{LINKS}</nav></header>
        <div id=cookie-notice><p>{OTHER}</p><button>Fine</button></div>
        <main><article>{ARTICLE}<div class="ad">{OTHER}</div><script>a("</p>")</script></article>
        <section class=comments><h2>Comments</h2><article><p>{OTHER * 5}</article></section></main>
        <aside><p>{OTHER}</aside><footer><p>&copy; Nobody</footer>""",
    "classes": f"""<body class=has-sidebar><div class=topBar>{LINKS}</div>
        <div class="page with-sidebar"><div class=entry-content>{ARTICLE}</div>
        <div class=sidebar><h3>About</h3><p>{OTHER}</div></div>
        <form><label>Your address</label><input></form><div id=footer>{OTHER}</div>""",
    "unnamed": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div><div>Imprint 2020</div>",
    "hidden": f"""<title>No</title><style>p {{}}</style><article>{ARTICLE}<!-- no -->
        <p hidden>{OTHER}</p><div style="display: none"><p>{OTHER}</div></article>""",
    "bare": ARTICLE,
}
COMMENT_THREAD = f"<div><div><a href=/u>A reader</a></div><p>{OTHER}</p></div>" * 2
PARTS = [
    *(
        pytest.param(f'<section id="{name}"><p>{OTHER}</p></section>', [OTHER], id=name)
        for name in ("history", "side-effects", "social-history", "legal-status")
    ),
    pytest.param(
        "<h2 id=binary-search>Binary search</h2>", ["Binary search"], id="heading"
    ),
    pytest.param(
        "<h2 id=binary-search>Halving</h2>", ["Halving"], id="renamed-heading"
    ),
    pytest.param(f"<div id=disqus_thread><p>{OTHER}</p></div>", [], id="thread"),
    pytest.param(
        f"<section id=comments><h2>Comments</h2>{COMMENT_THREAD}</section>",
        [],
        id="comments",
    ),
    pytest.param(
        f"<div id=related-news><h3>Related news</h3>{LINKS}</div>", [], id="related"
    ),
    pytest.param(f"<section id=sidebar><p>{OTHER}</p></section>", [], id="sidebar"),
    pytest.param(f"<div id=inline-ad-7><p>{OTHER}</p></div>", [], id="advert"),
    pytest.param(
        f"<aside id=side-note><h2>Side note</h2><p>{OTHER}</aside>", [], id="aside"
    ),
]
HEADINGS = [
    *(
        "Side effects",
        "Ad hoc networks",
        "Popular culture",
        "Immune responses",
        "Normal form",
    ),
    *(
        "Celestial navigation",
        "Market share",
        "Header files",
        "Cookie dough",
        "Discussion",
    ),
]
ANCHORED_SECTION_TEMPLATES = [
    '<section id="{}"><h2>{}</h2><p>{}</p></section>',
    '<div class=section id="{}"><h3>{}</h3><p>{}</p></div>',
    '<h2 id="{}">{}</h2><p>{}</p>',
    '<h2><span id="{}">{}</span></h2><p>{}</p>',
]
WRAPPERS = [
    "<main><article>{}</article></main>",
    "<div class=content>{}</div>",
    "<div>{}</div>",
]
MARKUP = "<p> </p> <div> </div> <li> <b> </b> <a> <script> <svg/> </svg> <![x <!-- &# < a".split()


@pytest.fixture(scope="module")
def extractor(spark, small_dir):
    return TextExtractor.fit(read_corpus_table(spark, small_dir, "pages"))


@given(
    st.lists(st.tuples(st.floats(0, 0.999), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_optimal_consistent_labels(nodes):
    parents = [int(fraction * i) for i, (fraction, _) in enumerate(nodes)]
    margins = [margin for _, margin in nodes]

    def is_consistent(labels):
        node_ids = range(len(labels))
        child_labels = [
            [labels[child] for child in node_ids[1:] if parents[child] == node]
            for node in node_ids
        ]
        return all(
            label == any(children)
            for label, children in zip(labels, child_labels)
            if children
        )

    candidates = filter(is_consistent, product([False, True], repeat=len(nodes)))
    decoded = decode(parents, margins)
    assert is_consistent(decoded)
    assert np.dot(decoded, margins) == max(
        np.dot(candidate, margins) for candidate in candidates
    )


def test_boosted_trees_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = (features[:, :2] ** 2).sum(axis=1) < 0.5
    margins = BoostedTrees.fit(features[:3000], labels[:3000]).margins(features[3000:])
    assert np.mean((margins > 0) == labels[3000:]) > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hand_written_layouts(extractor, layout):
    assert extractor.extract([LAYOUTS[layout]]) == [EXPECTED]


@pytest.mark.parametrize(
    ("name", "hints"),
    [
        ("topnav", ["menu"]),
        ("rightsidebar adbox", ["sidebar", "advert"]),
        ("Comments_list__f6", ["comments"]),
        ("has-sidebar category-social", []),
        ("content-with-sidebar", ["content"]),
        ("research commentary shareholder", []),
    ],
)
def test_hints_in_class_names(name, hints):
    assert Forest.parse([f'<div class="{name}">']).hints[1] == sum(
        map(HINT_BITS.get, hints)
    )


def embed_in_article(fragment, wrapper="<main><article>{}</article></main>"):
    article = wrapper.format(f"<h1>Title</h1><p>{ONE}</p>{fragment}<p>{TWO}</p>")
    return f"<nav>{LINKS}</nav>{article}<footer><p>&copy; Nobody</p></footer>"


@pytest.mark.parametrize(("part", "blocks"), PARTS)
def test_boilerplate_detection_does_not_rely_on_element_id_alone(
    extractor, part, blocks
):
    assert extractor.extract([embed_in_article(part)]) == [
        "\n".join(["Title", ONE, *blocks, TWO])
    ]


@pytest.mark.parametrize("wrapper", WRAPPERS)
@pytest.mark.parametrize("markup", ANCHORED_SECTION_TEMPLATES)
def test_preserves_sections_with_ids_derived_from_headings(extractor, markup, wrapper):
    fragments = [
        markup.format(title.lower().replace(" ", "-"), title, OTHER)
        for title in HEADINGS
    ]
    actual = extractor.extract(
        [embed_in_article(fragment, wrapper) for fragment in fragments]
    )
    assert actual == [f"Title\n{ONE}\n{title}\n{OTHER}\n{TWO}" for title in HEADINGS]


def test_anchor_without_href_is_not_a_link():
    assert Forest.parse(["<a name=top>one <a href=/>four</a>"]).linked.sum() == 4


@pytest.mark.parametrize("sites", [SITES, HELD_OUT_SITES], ids=["known", "held_out"])
def test_exact_match_rate_on_common_site_templates(extractor, sites):
    match_rates = {}
    for site in sites:
        pages, expected = zip(*generate_site_pages(site, 50))
        match_rates[site] = np.mean(np.array(extractor.extract(pages)) == expected)
    assert np.mean(list(match_rates.values())) > 0.9, match_rates
    assert min(match_rates.values()) > 0.5, match_rates


def test_held_out_layouts(extractor):
    pages = generate_synthetic_pages(1500)[1200:]
    expected_length = sum(
        len(text) for text in Forest.parse(pages).texts if text[:1] == MAIN_LETTER
    )
    extracted = "".join(extractor.extract(pages)).replace("\n", "")
    assert extracted.count(MAIN_LETTER) > 0.98 * max(expected_length, len(extracted))


@settings(deadline=None)
@given(parts=st.lists(st.sampled_from(MARKUP), max_size=15))
def test_handles_malformed_html(extractor, parts):
    (text,) = extractor.extract(["".join(parts)])
    assert text == text.strip()


def test_edge_case_rows(spark):
    nested_html = "<div>" * 3000 + f"<article>{ARTICLE}"
    long_html = f"<article>{f'<p>{TWO}' * 5000}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", nested_html),
        (2, "u", nested_html),
        (3, "u", long_html),
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).withColumn("text", lit("clash"))
    extractor = TextExtractor.fit(pages_df.limit(0))
    texts = ["", "", EXPECTED, EXPECTED, "\n".join([TWO] * 5000)]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert extract_main_text(pages_df, extractor).collect() == expected
    assert (
        extract_main_text(pages_df.limit(0), TextExtractor.fit(pages_df)).count() == 0
    )


def test_query_extracts_article_text_from_each_page(spark, large_dir):
    expected = {}
    for page in pq.read_table(f"{large_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in main_texts(spark, large_dir).collect()
    } == expected
