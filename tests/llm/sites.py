"""Synthetic pages modeled on common site generators, independent of the training pages."""

from collections.abc import Iterator
from random import Random

from tests.llm.support import generate_text

# Every placeholder except ``title`` and ``body`` is filled with boilerplate.
SITES = {
    "blog": """<div id=page class="hfeed site"><header id=masthead><p class=site-title>{short}</p>
        <nav>{menu}</nav></header><div id=content class=site-content><main id=main>
        <article class="post-7 post type-post hentry category-social tag-search">
        <header class=entry-header><h1 class=entry-title>{title}</h1></header>
        <div class=entry-content>{body}</div><footer class=entry-footer>{inline}</footer></article>
        <div id=comments><h2>{short}</h2><ol class=comment-list><li><p>{long}<li><p>{other}</ol>
        </div></main><div id=secondary class=widget-area><p>{line}</p>{teasers}</div></div>
        <footer>{line}</footer></div>""",
    "news": """<div class=cookie-bar><p>{line}</p></div><div class=site-header>{menu}</div>
        <div class=container><div class=row><div class=col-md-8><div class=page-header>
        <h1>{title}</h1></div><div class=story-body>{body}</div>
        <div class=related-stories><h3>{short}</h3>{teasers}</div></div>
        <div class="col-md-4 sidebar"><p>{long}</p></div></div></div>
        <div class=site-footer><p>{line}</p>{inline}</div>""",
    "table": """<table width=100%><tr><td colspan=2>{inline}</td></tr><tr><td width=150>{menu}</td>
        <td><h1>{title}</h1>{body}</td></tr><tr><td colspan=2><small>&copy; {short}</small>
        </td></tr></table>""",
    "one_form": """<form id=aspnetForm><div id=header>{menu}</div><div id=content><h1>{title}</h1>
        {body}</div><div id=sidebar><p>{line}</p></div><div id=footer>{line}</div></form>""",
    "roles": """<div role=banner>{short}</div><div role=navigation>{menu}</div><div role=main>
        <h1>{title}</h1>{body}</div><div role=complementary><p>{long}</p></div>
        <div role=contentinfo><p>{line}</p></div>""",
    "second_level_title": """<div id=header><h1><a href=/>{short}</a></h1></div>
        <div id=nav>{menu}</div><div class="wrapper has-sidebar"><div class=post><h2>{title}</h2>
        {body}</div><div id=sidebar><h2>{short}</h2>{teasers}</div></div>
        <div id=footer>{line}</div>""",
    "long_thread": """<nav>{menu}</nav><div class="layout sidebar-right"><div class=post>
        <h1>{title}</h1>{body}</div><div class=comments><h3>{short}</h3>{thread}</div></div>
        <footer>{line}</footer>""",
    "teaser_articles": """<header>{menu}</header><main><article><h1>{title}</h1>{body}</article>
        <section><h2>{short}</h2><article><h3><a href=/a>{short}</a></h3><p>{line}</p></article>
        <article><h3><a href=/b>{short}</a></h3><p>{line}</p></article></section></main>""",
    "interrupted": """<nav>{menu}</nav><article><h1>{title}</h1><div class=share-bar>{inline}</div>
        {body}<aside><p>{long}</p></aside><form><p>{line}</p><input><button>Go</button></form>
        <section id=comments>{thread}</section></article><footer>{line}</footer>""",
    "glued_names": """<div id=topnav>{menu}</div><div id=cookiebanner><p>{line}</p></div>
        <div id=maincontent><h1>{title}</h1>{body}<div class=adbox><p>{line}</p></div>
        <div id=usercomments>{thread}</div></div><div id=rightsidebar><p>{long}</p></div>
        <div id=pagefooter><p>{other}</p></div>""",
    "generated_names": """<div class=c1f>{menu}</div><div class=x9k><div class=q2z><h1>{title}</h1>
        {body}</div><div class=b7w><h3>{short}</h3>{teasers}</div></div>
        <div class=k3j><p>{line}</p>{inline}</div>""",
    "manual": """<div class=wy-grid-for-nav><nav class=wy-nav-side>{menu}</nav>
        <section class=wy-nav-content-wrap><div class=wy-nav-content><ul class=breadcrumbs>
        <li>{inline}</ul><div class=document><h1>{title}</h1>{body}</div><footer><p>{line}</p>
        </footer></div></section></div>""",
    "linked_title": """<header>{menu}</header><article><h1><a href=/self>{title}</a></h1>{body}
        </article><footer>{line}</footer>""",
    "open_anchor": """<div class=menu>{menu}</div><div class=content><a name=top><h1>{title}</h1>
        {body}</div><div class=footer>{line}</div>""",
    "encyclopaedia": """<div id=content class=mw-body><div id=siteNotice><p>{line}</p></div>
        <h1 id=firstHeading>{title}</h1><div id=bodyContent><div class=parser-output>{body}</div>
        <div id=catlinks>{inline}</div></div></div><div id=panel>{menu}{menu}</div>
        <div id=footer><ul><li>{line}<li>{short}</ul></div>""",
    "utility_classes": """<div class="flex flex-col"><header class="py-4 text-sm">{menu}</header>
        <main class="mx-auto"><div class="grid gap-8"><div class="prose text-lg"><h1>{title}</h1>
        {body}</div><aside class="text-sm"><p>{other}</p></aside></div></main>
        <footer class="text-center"><p>{line}</p></footer></div>""",
    "magazine": """<div class=GdprOverlay><p>{long}</p></div><div class=TopMenu>{menu}</div>
        <div class=Story><div class=Story__head><h1>{title}</h1></div><div class=AdSlot>{short}
        </div><div class=Story__text>{body}</div><div class=NewsletterBox><p>{line}</p></div></div>
        <div class=MostRead><h2>{short}</h2>{teasers}</div><div class=Footer>{line}</div>""",
    "portal": """<div id=skip-link><a href=#c>{short}</a></div><div class="region region-header">
        <p>{line}</p></div><div class="region region-content"><div class="node node-page">
        <h2>{title}</h2><div class="field field-name-body"><div class=field-item>{body}</div></div>
        <div class=comment-wrapper>{thread}</div></div></div>
        <div class="region region-sidebar-first"><div class=content><p>{long}</p></div></div>""",
    "home_page": """<center>{inline}</center><hr><h1>{title}</h1>{body}<hr><address>{short}
        </address>""",
    "sections": """<header><h1>{short}</h1><p>{line}</p></header><nav>{inline}</nav><section>
        <h2>{title}</h2>{body}</section><aside>{teasers}</aside><footer><p>{other}</p></footer>""",
}
# These sites did not inform feature selection or the choice of training pages.
HELD_OUT_SITES = {
    "journal": """<div class=viewport><header class="head outer"><a class=logo href=/>{short}</a>
        <nav>{menu}</nav></header><main class=site-main><article class="article tag-news">
        <header class="article-header canvas"><h1>{title}</h1></header>
        <section class="content canvas">{body}</section></article></main>
        <section class=footer-cta><h2>{short}</h2><p>{line}</p></section>
        <aside class=read-more-wrap>{teasers}</aside></div>""",
    "diary": """<div class=header-outer><h1 class=title>{short}</h1><p class=description>{line}
        </p></div><div class=main-outer><div class=column-center><div class="widget Blog">
        <div class="post hentry"><h3 class=post-title>{title}</h3><div class=post-body>{body}</div>
        <div class=post-footer>{inline}</div></div><div class=comments><p>{other}</p></div></div>
        </div><div class=column-right><div class=widget><p>{line}</p></div></div></div>""",
    "agency": """<div class=cookie-banner role=region><h2>{short}</h2><p>{long}</p></div>
        <header>{inline}</header><div class=width-container><div class=breadcrumbs>{menu}</div>
        <main><div class=grid-row><div class=two-thirds><h1>{title}</h1>{body}</div>
        <div class=one-third><nav><h2>{short}</h2>{teasers}</nav></div></div></main></div>
        <footer>{menu}<span>{line}</span></footer>""",
    "plain_ids": """<div id=top>{inline}</div><div id=left>{menu}</div><div id=middle>
        <h1>{title}</h1>{body}</div><div id=right><div class=ads><p>{other}</p></div></div>
        <div id=bottom>{inline}<br>&copy; {short}</div>""",
    "modules": """<div id=root><div class=Nav_root__a1>{menu}</div><div class=Page_wrap__b2>
        <div class=Article_root__c3><h1>{title}</h1><div class=Article_body__d4>{body}</div></div>
        <div class=Promo_card__e5><p>{other}</p></div><div class=Comments_list__f6>{thread}</div>
        </div><div class=Footer_root__g7><p>{line}</p></div></div>""",
    "hero": """<nav class=navbar>{menu}</nav><div class=hero><div class=container><h1>{title}</h1>
        </div></div><div class=container><article>{body}</article><div class="alert alert-info">
        {line}</div></div><footer class=text-muted><p>{line}</p></footer>""",
}


def _article(rng: Random) -> tuple[str, list[str]]:
    """Generate an article body and return its HTML and text blocks."""
    blocks: list[str] = []

    def add_block(min_words: int, max_words: int) -> str:
        blocks.append(generate_text(rng.random(), rng.randint(min_words, max_words)))
        return blocks[-1]

    builders = [
        lambda: f"<p>{add_block(8, 90)}</p>",
        lambda: f"<h2>{add_block(1, 5)}</h2><p>{add_block(8, 60)}</p>",
        lambda: f"<ul><li>{add_block(2, 12)}<li>{add_block(2, 12)}</ul>",
        lambda: f"<blockquote><p>{add_block(5, 30)}</p></blockquote>",
    ]
    selected = [builders[0], *rng.choices(builders, (6, 2, 1, 1), k=rng.randint(1, 8))]
    return "".join(build() for build in selected), blocks


def generate_site_pages(site: str, count: int) -> Iterator[tuple[str, str]]:
    """Yield ``count`` (HTML, expected main text) pairs for a site template."""
    rng = Random(site)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    def render_items(template: str, min_words: int, max_words: int) -> str:
        return "".join(
            template.format(random_text(min_words, max_words))
            for _ in range(rng.randint(3, 9))
        )

    for _ in range(count):
        title, (body, blocks) = random_text(2, 9), _article(rng)
        page = (SITES | HELD_OUT_SITES)[site].format(
            title=title,
            body=body,
            short=random_text(1, 3),
            line=random_text(6, 20),
            long=random_text(30, 80),
            other=random_text(10, 40),
            menu=f"<ul>{render_items('<li><a href=/m>{}</a>', 1, 2)}</ul>",
            teasers=f"<ul>{render_items('<li><a href=/t>{}</a>', 3, 9)}</ul>",
            inline=render_items("<a href=/i>{}</a> | ", 1, 2),
            thread=render_items("<div><b>A reader</b><p>{}</p></div>", 10, 120),
        )
        yield page, "\n".join([title, *blocks])
