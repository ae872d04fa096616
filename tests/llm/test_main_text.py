"""Main text of pages in several layouts, all made up for the tests."""

import pytest

from quipu.llm.main_text import extract_main_text, main_text

WORDS = "Words in a row, one after the other, that make up a paragraph of some length."
PAGES = {
    "article element with unclosed paragraphs": (
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        f"<div class=ad>Buy this, now, today!</div><article><h1>A&amp;B</h1><p><b>{WORDS}<br>more<p>Short.</p></article>"
        f"<footer>&copy; us</footer>",
        f"A&B\n{WORDS} more\nShort."),
    "named containers": (
        f"<body class='with-sidebar'><div id=cookie-notice>We use cookies, ok?</div><div class=content-wrapper>"
        f"<div class=post><h2>Title</h2><p>{WORDS}</p><ul><li>one<li>two</ul><div class=share>Share</div></div>"
        f"<div class=sidebar><p>{WORDS} {WORDS}</p></div></div><div id=comments><p>{WORDS} {WORDS}</p></div>"
        f"<form><p>E-mail</p></form>",
        f"Title\n{WORDS}\none\ntwo"),
    "sections and readers' comments": (
        f"<header><h1>Site</h1></header><main><article><header><h1>Head</h1></header><section><p>First.</p></section>"
        f"<section><p>{WORDS}</p></section><footer>by me</footer></article>"
        f"<section class=comments><article class=comment><p>{WORDS} {WORDS} {WORDS}</p></article></section></main>",
        f"Head\nFirst.\n{WORDS}"),
    "siblings and a list of links": (
        f"<body><div><p>{WORDS}</p><p>{WORDS}</p></div><div><p>{WORDS}</p><ul><li><a href=a>some page</a><li><a href=b>"
        f"another page</a><li><a href=c>a third page</a></ul></div><div>x</div>",
        f"{WORDS}\n{WORDS}\n{WORDS}"),
    "no markup": ("just\n\n text &lt; more", "just text < more"),
    "cut within a comment": ("<p>kept</p><!-- not <p>this", "kept"),
    "only a menu": ("<nav><a href=/>Home</a></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "very deep": ("<div>" * 50_000 + "text", "text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_every_row_gets_its_text_and_other_columns_stay(spark):
    rows = [(None if k == 2 else k, html, "x") for k, (html, _) in enumerate(PAGES.values())]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, html string, text string")
    found = sorted((r.html or "", r.text) for r in extract_main_text(pages).collect())
    assert found == sorted([(h or "", t) for h, t in PAGES.values()] + [next(iter(PAGES.values()))])
    assert extract_main_text(pages.limit(0)).columns == pages.columns
