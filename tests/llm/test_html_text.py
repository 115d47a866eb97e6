"""Main text of made-up pages and of the web pages table."""

from __future__ import annotations

import html
import re

import pytest

from trackscope.llm import jobs
from trackscope.llm.html_text import extract, main_text
from trackscope.sources.tables import read_table

LONG = "The river rose slowly over the fields while nobody in the village was awake to see it, and it fell again before noon."
MENU = "<nav><a href=/a>Home</a> <a href=/b>News and much more to read</a></nav>"

PAGES = {
    "plain article": (f"<body>{MENU}<article><h1>Title</h1><p>{LONG}</p><p>Short.</p></article><footer>Footer text</footer>", ["Title", LONG, "Short."]),
    "unclosed tags": (f"{MENU}<article><h1>A</h1><p><b>{LONG}<br><p>two\n  lines</article>", ["A", LONG, "two lines"]),
    "no article element": (
        f"<div id=menu><ul><li><a href=/>One</a><li><a href=/>Two</a></ul></div><div class='content'><h2>Head</h2><p>{LONG}</p><p>{LONG} Again.</p></div>"
        f"<div class=sidebar><p>{LONG}</p></div>",
        ["Head", LONG, LONG + " Again."],
    ),
    "comments and notices": (
        f"<div class='cookie-notice'>We use cookies, which you may read about at length in our policy.</div><main><p>{LONG}</p><section id=comments><p>First! {LONG}</p></section>"
        "<form><p>Sign up</p><input></form></main>",
        [LONG],
    ),
    "references": (f"<article><p>Fish &amp; chips &lt;b&gt; &#233;&nbsp;x &copy;</p><p>{LONG}</p></article>", ["Fish & chips <b> é x ©", LONG]),
    "scripts": (f"<script>var t='</p><p>no';</script><style>p{{}}</style><article><p>{LONG}</p><script>if (a<b) x();</script></article><!-- <p>no</p> -->", [LONG]),
    "list and table": (f"<article><p>{LONG}</p><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>", [LONG, "one", "two", "a", "b"]),
    "plain text": ("Just text", ["Just text"]),
    "empty": ("", []),
    "no text": ("<html><body></body></html>", []),
    "frame named after its sidebar": (
        f"<div class='site has-sidebar'>{MENU}<div class='content with-sidebar'><h2>Head</h2><p>{LONG}</p></div><div class=sidebar><p>{LONG[:60]}</p></div></div>",
        ["Head", LONG],
    ),
    "article in a named frame": (
        f"<p>Read on.</p><div class='content with-sidebar'><article><p>{LONG}</p></article><div id=comments><p>{LONG * 4}</p></div></div>",
        [LONG],
    ),
    "building blocks": (
        f"<main><div class='elementor-widget elementor-widget-nav-menu'>Menu</div><div class='elementor-widget elementor-widget-heading'><h1>Head</h1></div>"
        f"<div class='elementor-widget elementor-widget-text-editor'><p>{LONG}</p></div><div class='elementor-widget elementor-widget-text-editor'><p>Short.</p></div></main>",
        ["Head", LONG, "Short."],
    ),
    "form around the page": (f"<form id=aspnetForm>{MENU}<div><h1>Head</h1><p>{LONG}</p></div><select><option>{LONG * 2}</select></form>", ["Head", LONG]),
    "articles named after topics": (f"<main><article class='post tag-social'><p>{LONG}</p></article><article class=post><p>{LONG}</p></article></main>", [LONG, LONG]),
    "long comments": (f"<main><p>{LONG}</p><section id=comments><p>{LONG * 4}</p></section></main>", [LONG]),
    "quoted attributes": (f"<article><p>{LONG} <a title=\"a > b\" href='/x>y'>more</a></p><p title=it's>rest</p></article>", [LONG + " more", "rest"]),
    "sections named after topics": (
        f"<article><section id=social-history><h2>Past</h2><p>{LONG}</p></section><section class='related-work'><p>{LONG}</p></section>"
        f"<div id=notice-period><p>{LONG}</p></div><div id=banner-year><p>{LONG}</p></div></article>",
        ["Past", LONG, LONG, LONG, LONG],
    ),
    "links and comments in an article": (
        f"<article><p>{LONG}</p><p>{LONG}</p><div class=related-posts><ul><li><a href=/1>One more story</a><li><a href=/2>And another</a></ul></div>"
        f"<div class=social-share><a href=/s>Share</a></div><div class=comments-list><p>{LONG * 3}</p></div></article>",
        [LONG, LONG],
    ),
    "broken off": (f"<article><p>{LONG}</p><p>rest</p></art", [LONG, "rest"]),
    "less-than sign after the last tag": (f"<article><p>{LONG}<p>For n < 5 and m <= 3 the claim holds.</art", [LONG, "For n < 5 and m <= 3 the claim holds."]),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, blocks = PAGES[name]
    assert main_text(page) == "\n\n".join(blocks)


def test_pages_table(spark, tables):
    """Its articles stand in one article element, so a plain search finds them too."""
    pages = {r["page_id"]: r["html"] for r in read_table(spark, tables, "pages").collect()}
    rows = jobs.extract_pages(spark, tables).collect()
    assert len(rows) == len(pages)
    for r in rows:
        inner = re.search(r"<article>(.*?)(?:</article>|\Z)", pages[r["page_id"]], re.S)
        parts = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", " ", inner[1])) if inner else []
        wanted = [" ".join(html.unescape(p).split()) for p in parts]
        assert r["text"] == "\n\n".join(filter(None, wanted))
        assert r["n_chars"] == len(r["text"])


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (1, None, "", "x"), (2, "u", "<p>a", "x"), (2, "u", "<p>a", "x")]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted(r["text"] for r in found.collect()) == ["", "", "a", "a"]
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
