"""Main texts of pages made up for the test."""

from __future__ import annotations

import time

import pytest

from pricewise.llm.main_text import extract_main_text, main_text

WORDS = "Some words of an article, with commas, and more of them to read."
AROUND = ('<header><a href="/">Site</a> head</header><nav><ul><li><a href="#">One</a><li><a href="#">Two</a></ul></nav><div class="cookie-notice">We use cookies, many, many, of them, really.</div>'
          "<script>var t='</p><p>no</p>';</script><style>p{}</style>")
AFTER = ('<aside>Side, note, with, commas.</aside><div id="comments"><p>A reader says a lot, and more, and more, and more.</p></div>'
         '<form><p>Write to us, please, soon, thanks a lot.</p><input></form><footer>&copy; Site</footer>')


@pytest.mark.parametrize("page, text", [
    (f"<html><body>{AROUND}<article><h1>Head &amp; line</h1><p>{WORDS}<p><b>Bold</b>er\n  {WORDS}<br>next<div class='ad'>Buy</div></article>{AFTER}", f"Head & line {WORDS} Bolder {WORDS} next"),
    (f"<body>{AROUND}<div class=content><h2>Part</h2><p>{WORDS}</p><ul><li>x<li>y</ul><p>{WORDS}</p></div>{AFTER}</body>", f"Part {WORDS} x y {WORDS}"),
    (f"<div><div><p>{WORDS}</p></div><div><p>{WORDS}</p></div></div>", f"{WORDS} {WORDS}"),
    (None, ""), ("", ""), ("plain text", "plain text"), ("<p>a < b", "a < b"), ("<", "<"), ("<!-- open", ""), ("<p title='x>y", "y"),
])
def test_pages(page, text):
    assert main_text(page) == text


ASIDE = "<div class=sidebar><p>Offers, news, and more, all of it beside the article.</p></div>"


@pytest.mark.parametrize("page, text", [
    (f"<body class='comments-open'><div class='has-sidebar'><article><p>{WORDS}</article>{ASIDE}</div>", WORDS),
    (f"<div class='with-sidebar'><h1>Head</h1><p>{WORDS}<p>{WORDS}</p>{ASIDE}</div>{AFTER}", f"Head {WORDS} {WORDS}"),
    (f"<form id=page><div><p>{WORDS}<p>{WORDS}</div></form>", f"{WORDS} {WORDS}"),
    (f"<article><h2 id=search>Search</h2><p>{WORDS}<section id=related-work><h2>Related work</h2><p>{WORDS}</section></article>", f"Search {WORDS} Related work {WORDS}"),
    (f"<article><p>{WORDS}<section id=comments><h2>Comments</h2><div class=comment><p>{WORDS}</div></section></article>", WORDS),
    (f"<div class=ad>{WORDS} {WORDS}</div><div class=cookies><p>{WORDS}</div><article><h1>Short</h1><p>Text</article>", "Short Text"),
    (f"<article><p>{WORDS}</article><div id=comments>" + f"<p>{WORDS}</p>" * 9 + "</div>", WORDS),
])
def test_names_are_hints(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, text", [
    (f"<div><section>{f'<p>{WORDS}</p>' * 9}</section><h3>End</h3><ul><li>x<li>y</ul><table><tr><td>1<td>2</table><section><p>Short.</section>"
     f"loose <b>bold</b>er<ul><li><a href=a>More to read</a></ul></div>{AFTER}", f"{' '.join([WORDS] * 9)} End x y 1 2 Short. loose bolder"),
    (f"<div><div><div><p>Lead, in a row of its own.</div></div><div><div>{f'<p>{WORDS}</p>' * 9}</div></div><div>End</div></div>",
     f"Lead, in a row of its own. {' '.join([WORDS] * 9)} End"),
])
def test_short_parts_beside_a_long_one(page, text):
    assert main_text(page) == text


def test_table_and_deep_pages(spark):
    deep = "<div>" * 5000 + f"<p>{WORDS}" + "</div>" * 5000
    pages = spark.createDataFrame([(1, "u", deep, 1), (2, None, None, 2), (2, None, None, 2), (3, "v", "word " * 200_000, 3)], "page_id long, url string, html string, text int")
    found = sorted((r.page_id, r.url or "", r.n_chars) for r in extract_main_text(pages).collect())
    assert found == [(1, "u", len(WORDS)), (2, "", 0), (2, "", 0), (3, "v", 999_999)]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_references_end_at_tags():
    assert main_text("<p>AT&<b>amp</b> and R&amp;<i>D</i>, with enough words to be a paragraph.</p>") == "AT&amp and R&D, with enough words to be a paragraph."


def test_odd_pages_in_linear_time():
    """Pages made up for the test: stray end tags under many open elements, and tags that never end."""
    start = time.process_time()
    for page in ("<div>" * 100_000 + "</p>" * 100_000, "<span>" * 100_000 + "<hr>" * 100_000, "a <b " * 200_000, "<p>text</p>" + "<!-- a <b " * 100_000):
        main_text(page)
    assert time.process_time() - start < 30
