"""Tests for main-text extraction on held-out layouts and handwritten pages. All page content is synthetic."""

import numpy as np
import pytest

from matchweave.llm.dom import Forest
from matchweave.llm.extraction import extract_main_text, fit_extractor
from matchweave.llm.jobs import EXAMPLE_PAGES
from matchweave.llm.layouts import generate_example_pages
from tests.llm.corpora import make_text
from tests.support import collect_dicts, create_df

FIRST = make_text(1, 50)
SECOND = make_text(2, 30)
OTHER = make_text(3, 70)
LINKS = "".join(f'<li><a href="/{index}">Section {index}</a>' for index in range(6))
SEMANTIC_PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ margin: 0 }}</style>
    <script>document.write("</p><p>not text")</script></head><body>
    <header><h1><a href="/">Site</a></h1><p>All the news</p></header><nav><ul>{LINKS}</ul></nav><!-- a remark -->
    <main><article><h1>Fish &amp; chips</h1><p><b>{FIRST}<br><p>Yes.</p><div class="ad">{OTHER}</div>
    <p>{SECOND}\n   see <a href="/x">caf&eacute;</a>&#33;</p></article>
    <section id="comments"><h2>Comments</h2><article class="comment"><p>{OTHER}</p></article></section></main>
    <aside><p>{OTHER}</p></aside><form><label>Mail</label><input><button>Join</button></form><footer>&copy; Site"""
DIV_PAGE = f"""<div class="cookieBanner">{OTHER}<button>OK</button></div><div id="wrap"><div class="k1"><ul>{LINKS}</ul>
    </div><div class="k2"><H1>Fish &amp; chips</H1><P>{FIRST}<P>Yes.<div class="share"><a href="/s">Share</a></div>
    <p>{SECOND} see café!</div><div class="user-comments"><div><p>{OTHER}</p><p>{OTHER}</p></div></div>
    <div class="site_footer">{SECOND}</div></div>"""


MENU = f"<nav><ul>{LINKS}</ul></nav>"
FOOTER = "<footer>&copy; Site. All rights reserved.</footer>"
TITLE = "<h1>A day out</h1>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
STORY = f"<article>{TITLE}{BODY}</article>"
ARTICLE_VARIANTS = {
    "topics as classes": f'{MENU}<article class="post type-post category-social tag-popular">{TITLE}{BODY}</article>',
    "a form around all": f'<form id="aspnetForm"><input type="hidden">{MENU}{STORY}{FOOTER}</form>',
    "a button left open": f"<nav><button>Menu<ul>{LINKS}</ul></nav>{STORY}",
    "a drawing left open": f'<nav><svg><path d="M0 0"><ul>{LINKS}</ul></nav>{STORY}',
    "a linked title": f'{MENU}<article><h1><a href="/day">A day out</a></h1>{BODY}</article>',
    "a title in a header": f'{MENU}<article><header class="entry-header">{TITLE}</header>{BODY}</article>',
}
EMBEDDED_BLOCK_CASES = {
    f'<section id="discussion"><h2>Discussion</h2><p>{OTHER}</p></section>': [
        "Discussion",
        OTHER,
    ],
    '<h2 id="social-life">Social life</h2>': ["Social life"],
    '<p><a href="/report">Read the whole report</a></p>': ["Read the whole report"],
    '<ul><li><a href="/a">The first map</a><li><a href="/b">The last map</a></ul>': [
        "The first map",
        "The last map",
    ],
    '<p>We left <span class="ad">Buy <span>boots</span> now</span> at dawn.</p>': [
        "We left at dawn."
    ],
    '<ins class="adsbox advert">Boots at half price</ins>': [],
    '<ins class="advert"><div>Boots at half price</div></ins>': [],
    "<p>We left<span hidden> unseen</span> at dawn.</p>": ["We left at dawn."],
    '<p><span class="initial">W</span>e left <em class="q7">at</em> <i class="ad"></i>dawn.</p>': [
        "We left at dawn."
    ],
    "<p>We left<br>at dawn.<br> <br>It rained.</p>": ["We left at dawn.", "It rained."],
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_example_pages(spark, EXAMPLE_PAGES))


@pytest.mark.parametrize("html", [SEMANTIC_PAGE, DIV_PAGE], ids=["semantic", "divs"])
def test_extracts_article_and_removes_boilerplate(extractor, html):
    assert extractor.main_texts([html]) == [
        f"Fish & chips\n{FIRST}\nYes.\n{SECOND} see café!"
    ]


@pytest.mark.parametrize("layout", ARTICLE_VARIANTS)
def test_extracts_article_despite_misleading_or_malformed_markup(extractor, layout):
    pages = [ARTICLE_VARIANTS[layout], ARTICLE_VARIANTS[layout] + FOOTER]
    assert extractor.main_texts(pages) == [f"A day out\n{FIRST}\n{SECOND}"] * 2


@pytest.mark.parametrize("markup", EMBEDDED_BLOCK_CASES, ids=lambda markup: markup[:40])
def test_removes_only_ads_and_hidden_text_within_article(extractor, markup):
    page = (
        f"{MENU}<article>{TITLE}<p>{FIRST}</p>{markup}<p>{SECOND}</p></article>{FOOTER}"
    )
    assert extractor.main_texts([page]) == [
        "\n".join(["A day out", FIRST, *EMBEDDED_BLOCK_CASES[markup], SECOND])
    ]


def test_generalizes_to_unseen_layouts_and_prunes_children_of_dropped_nodes(
    spark, extractor
):
    pages = collect_dicts(generate_example_pages(spark, 300, first_seed=10**6))
    htmls = [page["html"] for page in pages]
    assert (
        np.mean(
            [
                text == page["text"]
                for text, page in zip(extractor.main_texts(htmls), pages)
            ]
        )
        >= 0.85
    )
    forest = Forest(htmls)
    keep_mask = extractor.decide(forest)
    assert (keep_mask <= keep_mask[forest.parents]).all()


def test_handles_edge_case_pages(spark, extractor):
    lines = [make_text(seed, 1 + seed % 30) for seed in range(5000)]
    expected = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav><footer>{SECOND}</footer>": "",
        FIRST: FIRST,
        f"<p>{FIRST}<p>{SECOND}": f"{FIRST}\n{SECOND}",
        f"</div><![odd]><article><p>{FIRST} 1 < 2</span></article><script>cut off": f"{FIRST} 1 < 2",
        "<article><p>" + "<p>".join(lines): "\n".join(lines),
        "<p>" + '<b class="x">a ' * 20_000: " ".join("a" * 20_000),
        "<div>" * 3000 + f"<article><h1>Deep</h1><p>{FIRST}": f"Deep\n{FIRST}",
    }
    pages_df = create_df(
        spark, "html string, text int", [(html, 0) for html in expected] * 2
    )
    assert [
        page["text"] for page in collect_dicts(extract_main_text(pages_df, extractor))
    ] == list(expected.values()) * 2
