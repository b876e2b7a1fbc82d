"""Tests for HTML text extraction. All pages defined here are synthetic, and some are deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.html_lines import strip_markup
from tallyworks.llm.html_text import extract_main_text, extract_main_blocks, page_texts
from tallyworks.llm.tables import PAGES
from tests.builders import table
from tests.llm.corpus import random_text, with_conflicting_columns

FIRST = random_text(40, seed=1)
SECOND = random_text(50, seed=2)
OTHER = random_text(70, seed=3)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>So.</p><p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} So. {SECOND}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(30))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>{OTHER}</footer>",
    "bare divisions": f"<div>{MENU}</div><div>Buy now!</div><div>{BODY}</div><div>© Somebody</div><div>{MENU}</div>",
    "classes": f'<div id="sideBar">{OTHER}</div><div class="has-sidebar">{BODY}</div><ol class="comment-list">{OTHER}',
    "a misleading wrapper": f'<div class="content-sidebar-wrap"><main class="tag-social">{BODY}</main></div>',
    "links inside": "<article>" + BODY.replace("<p>So", f"{MENU}<p>So") + "</article>",
    "tables": f"<table><tr><td>{MENU}<td>{BODY}</table><table><tr><td>All rights reserved</table>",
    "headline in a header": f"<article><header><h1>Title</h1></header><div><p>{FIRST}<p>So.<p>{SECOND}</div></article>",
    "advert inside": "<div>"
    + BODY.replace("<p>So", f'<div class="ad"><div>{OTHER}</div></div><p>So')
    + "</div>",
    "comments inside": f'<main><article>{BODY}<section id="comments"><article>{OTHER}</article></section></article>',
    "teaser beside": f"<main><article>{BODY}</article><article><p>Read on about other things.</p></article></main>",
    "only teasers are articles": f"<div>{BODY}</div><div><article><h2>More</h2><p>Read on.</p></article></div>",
    "notice before the headline": f"<body><div>We use biscuits to improve this site.</div>{BODY}</body>",
    "text in a side cell": f"<table><tr><td>{BODY}<td><h3>About us</h3><p>{OTHER}</table>",
    "scripts": f'<title>{OTHER}</title><SCRIPT>x = "</p>{OTHER}"</Script ><!-- <p>{OTHER} --><style>p</style>{BODY}',
    "hidden and forms": f'<div hidden>{OTHER}</div><p style="display: none">{OTHER}<form>{OTHER}</form>{BODY}',
    "cut off": f"<html><body><article>{BODY}<script>{OTHER}",
    "a division for each block": f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div><div>Contact us</div>",
    "all in one form": f"<form action=x><nav>{MENU}</nav><div>{BODY}</div><button>Send</button></form>",
    "furniture left open": f"<nav>{MENU}<article>{BODY}</article>",
    "unmarked comments": f"<div><div>{BODY}</div></div><div><h3>Comments</h3><div><div><p>{OTHER}</div></div></div>",
    "an article in a wrapper": f'<div class="content-sidebar-wrap"><article>{BODY}</article><aside>{OTHER}</div>',
    "bare text in wrappers": f'<div id="nav-wrapper"><div class="ad-layout">{BODY}<p class="ad">{OTHER}</div></div>',
    "a state of the article": f'<article class="post comments-open">{BODY}</article><div id="comments">{OTHER}</div>',
    "a wrapped site name": f'<div class="header-wrap"><h1>Site</h1></div><div class="menu-container"><article>{BODY}',
    "replies as inner articles": f"<article>{BODY}<section><h2>One reply</h2><article><p>{OTHER}</article></section>",
    "an article in an article": f"<article><article>{BODY}</article></article>",
    "the body as an inner article": "<article>"
    + BODY.replace("</h1>", "</h1><article>")
    + "</article></article>",
}


def extract_page_text(page):
    return " ".join(extract_main_blocks(strip_markup(page)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_code_comments_and_anchors_are_not_boilerplate():
    code_block, heading = (
        '<pre>x = 1 <span class="comment"># one</span></pre>',
        '<h2 id="related-work">Related work</h2>',
    )
    page = f'<article>{BODY}{code_block}{heading}<p>{OTHER}</p><h2 id="comments">Comments</h2></article>'
    assert extract_page_text(page) == f"{ARTICLE} x = 1 # one Related work {OTHER}"


def test_excludes_boilerplate_in_wrapper_elements():
    boilerplate = f'<div class="header-wrap"><h1>Site</h1></div><div class="comments-container"><p>{OTHER}</div>'
    assert extract_page_text(boilerplate) == ""
    assert extract_page_text(f"{boilerplate}<div><p>So.</div>") == "So."


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p title="a>b"> un<b>bro</b>ken &lt;p&gt;\n\t&amp;amp; &#233;&#x1F419;&nbsp;1 < 2<br>a <a href=x>link</a>.'
    assert (
        extract_page_text(page + f" {FIRST}")
        == f"unbroken <p> &amp; é🐙 1 < 2 a link. {FIRST}"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& !-",
                "p",
                "div",
                "<nav>",
                "</a>",
                "<a href>",
                "<article>",
                "&#9" * 9,
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert extract_page_text("".join(fragments)) == " ".join(
        extract_page_text("".join(fragments)).split()
    )


@pytest.mark.parametrize(
    "fragment",
    ["<div>", "<a b='", "<!--", "</x>", "<p><b>x", "&#9", "9", '<a b=" c=" '],
)
def test_parses_pathological_pages_in_linear_time(fragment):
    start_time = time.process_time()
    extract_page_text("&#" + fragment * 30_000)
    assert time.process_time() - start_time < 5


def test_preserves_all_rows_without_truncating_text(spark):
    long_text = random_text(100_000, seed=4)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", MENU),
        (None, "u", "🐙"),
        *[(5, "u", f"<p>{long_text}")] * 2,
    ]
    pages_df = with_conflicting_columns(table(spark, rows, PAGES.schema)).selectExpr(
        "*", "7 AS text"
    )
    extracted = extract_main_text(pages_df).select("text", "n_chars").collect()
    assert extracted == [("", 0)] * 3 + [("🐙", 1)] + [(long_text, len(long_text))] * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracted_text_matches_article_element_on_sample_pages(spark, small_dir):
    for row in (
        page_texts(spark, small_dir)
        .join(PAGES.load(spark, small_dir), "page_id")
        .collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
