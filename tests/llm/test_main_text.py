"""Main text of pages made up for the tests, built from known articles and
other parts, with and without helpful tags."""

from __future__ import annotations

import random
import time
from html import escape

import pytest

from quarry.llm.main_text import extract_main_text, main_text

OTHER = {
    "menu": "<NAV><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a><li><a href='/c'>Sport, too</a></ul></NAV>",
    "advert": "<div class='AD'>Buy now, today only!</div>",
    "form": "<form action='/f'><label>Name</label> <input name=n> <button>Send</button></form>",
    "script": "<script>if (a < b) { write('</p> not text') }</script><style>p > b { margin: 0 }</style><!-- <p>note -->",
}


def sentence(rnd):
    return " ".join("".join(rnd.choice("abdeilnorst&<é") for _ in range(rnd.randrange(1, 9))) for _ in range(rnd.randrange(8, 30))) + ", so it is."


def page(rnd, marked):
    """A page and its article, as blocks."""
    blocks, parts = [], []
    for i in range(rnd.randrange(4, 9)):
        text = " ".join(sentence(rnd) for _ in range(rnd.randrange(1, 5)))
        blocks.append(text)
        words = escape(text).split(" ")
        words[1] = f"<b>{words[1]}</b>"
        parts.append("<p>" + rnd.choice((" ", "\n ", "<br>")).join(words) + rnd.choice(("</p>", "")))
    blocks.insert(0, "What happened")
    body = "<h1>What happened</h1>" + "".join(parts)
    tag, nav, ad = ("article", "nav", "ad") if marked else ("div", "div", "x9")
    other = [o.replace("NAV", nav).replace("AD", ad) for o in OTHER.values()]
    rnd.shuffle(other)
    html = f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(other[:2])}<{tag}>{body}</{tag}>{''.join(other[2:])}</body></html>"
    return html, "\n".join(blocks)


@pytest.mark.parametrize("marked", [True, False])
def test_article_is_found_whole_and_alone(marked):
    rnd = random.Random(13)
    for _ in range(200):
        html, text = page(rnd, marked)
        assert main_text(html) == text


def test_named_parts_are_left_out():
    article = "<p>It rained, and it blew; nobody slept.</p>"
    for attributes in ("class='post-comments'", "id=sidebar", "role='navigation'", "class=\"x cookieNotice\"", "hidden", "style='display: none'"):
        assert main_text(f"<article>{article}<div {attributes}><p>Not this, please, never.</p></div></article>") == "It rained, and it blew; nobody slept."
    for attributes in ("class='no-sidebar'", "title='hidden comments'", "data-role='menu'"):
        assert main_text(f"<article><div {attributes}>{article}</div></article>") == "It rained, and it blew; nobody slept."


def test_broken_markup_takes_linear_time():
    started = time.time()
    for piece in ("<", "<a ", "<div>", "<p>", '<a href="', "<b>", "<!--", "a<b", "</p>", "<table><td><p>", "&", "<script>", "<li><ul>"):
        main_text(piece * 50_000)
    assert time.time() - started < 30


def test_odd_rows(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<nav>menu</nav>"), (4, "u", "plain &amp; simple"), (4, "u", "plain &amp; simple"),
             (None, "u", "<p>" + "long text, " * 40_000)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as text"))
    assert sorted((r.page_id or 0, len(r.text)) for r in found.collect()) == [(0, 439_999), (1, 0), (2, 0), (3, 0), (4, 14), (4, 14)]
    assert extract_main_text(found.limit(0).selectExpr("page_id", "url", "text as html")).count() == 0


def test_scripts_inside_the_article_leave_nothing():
    assert main_text("<article><p>It<script>x('</p>')</script >s here.<STYLE>p{}</STYLE\n></p></article>") == "Its here."
