"""Main-text extraction from pages of many layouts. The pages are made up for the tests."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordersynth.llm import queries
from ordersynth.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows, table_rows

FIRST, SECOND, ASIDE = (
    f"{random_text(15, n)}, {random_text(15, n + 9)}. {random_text(9, n)}."
    for n in range(3)
)
ARTICLE_HTML = f"<p>{FIRST}</p><h2>Next</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End"
BLOCKS = ["Title", FIRST, "Next", "one", "two", SECOND, "End"]
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(3, n)}</a></li>" for n in range(30))
    + "</ul>"
)
LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>Title</h1>
        </header><div>{ARTICLE_HTML}</div><footer>{ASIDE}</footer></article><div><p>{ASIDE}</div></main>
        <aside><article><p>{ASIDE * 9}</article></aside><form><label>{ASIDE}</label></form>""",
    "named containers": f"""<div id="cookieNotice">{ASIDE}</div><div class="post"><h1>Title</h1>
        <div class="ad-slot">{ASIDE}</div><div class="entry">{ARTICLE_HTML}</div></div>
        <div id="comments">{f'<article><p>{ASIDE}</p></article>' * 9}</div>""",
    "meaningless names": f"""<div class="xa">{MENU_HTML}</div><div class="xb"><div class="xc">
        <h1>Title</h1>{ARTICLE_HTML}</div><div class="xd"><h3>More</h3><p>Buy it today</p>{MENU_HTML}</div>
        </div><div class="xe">{'<div><p>Nice one, thanks.</p></div>' * 9}</div>
        <div class="xf">2024</div>""",
    "a table": f"""<table><tr><td class="xa">{MENU_HTML}<td class="xb"><h1>Title</h1>{ARTICLE_HTML}
        <td class="xc">Buy it today<tr><td>All rights reserved.</table>""",
    "misleading wrappers": f"""<body class="has-sidebar"><form><div class="with-sidebar"><div>
        <h1><a href="/">Title</a></h1>{ARTICLE_HTML}</div>
        <div class="sidebar">{ASIDE}</div></div></form>""",
    "hidden parts": f"""<head><title>{ASIDE}</title><article><h1>Title</h1><!-- <p>{ASIDE} -->
        <script>let end = "</p>";</script><style>p {{}}</style><p hidden>{ASIDE}
        <div style="display: none"><p>{ASIDE}</div><noscript>{ASIDE}</noscript>{ARTICLE_HTML}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a &amp;amp;\n\t b&nbsp;&#233;&#x1F642;&lt;p&gt; </p>",
            "a &amp; b é🙂<p>",
        ),
        (
            "<p>un<b>bro</b>ken, <a href='x'>so</a><br>on<br> <br>anew",
            "unbroken, so on\n\nanew",
        ),
        (
            "<p>be<script>x</script>fore <svg><text>x</text></svg>after</div></b>",
            "before after",
        ),
        (
            f"<nav>{MENU_HTML}</nav><div class='ad'>{ASIDE}</div><footer>{ASIDE}</footer>",
            "",
        ),
        (f"<header><h1>Site</h1>{MENU_HTML}</header>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(7),
)
def test_decodes_entities_and_normalizes_whitespace(page, expected):
    assert extract_page_text(page) == expected


FRAGMENTS = (
    "<p> </p> <div </div> <li> <td> <head> <svg> <a href> <![x <!-- &# &#xD800; < > ab."
)


@given(st.lists(st.sampled_from([*FRAGMENTS.split(), " ", "9" * 5000])))
def test_malformed_html_does_not_raise(fragments):
    extract_page_text("".join(fragments)).encode()


def test_page_texts_query_extracts_every_article(spark, medium):
    def extract_article_text(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    rows = table_rows(medium, "pages")
    expected_pages = (
        (row["page_id"], row["url"], extract_article_text(row["html"])) for row in rows
    )
    assert sorted(queries.page_texts(spark, medium).collect()) == [
        (*p, len(p[2])) for p in expected_pages
    ]


def test_handles_edge_case_pages(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>🙂."),
        (2, "<p>🙂."),
        (3, "<p>ab, c." * 50_000),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, page_id="long", html="string")
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df["html"]))
    expected_lengths = [(None, 0), (1, 0), (2, 2), (2, 2), (3, 399_998)]
    assert_same_rows(extracted_df["page_id", "n_chars"].collect(), expected_lengths)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
