"""Tests for main text extraction. All pages, notices and reader comments are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revisory.llm import queries
from revisory.llm.main_text import extract_main_text, main_text_from_html
from tests.llm.rows import generate_text, table, with_conflicting_columns
from tests.support import read_table_rows, to_sorted_tuples

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
CHATTER = generate_text(3, 70)
MENU_HTML = "<ul>" + '<li><a href="/x">Some section</a>' * 8 + "</ul>"
BODY_HTML = (
    f"<p>{ONE}<h2>A subhead</h2><ul><li>First<li>Second</ul><p>{TWO}</p><p>The end</p>"
)
ARTICLE_TEXT = f"Headline\n{ONE}\nA subhead\nFirst\nSecond\n{TWO}\nThe end"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <h1> <article> <nav> <![ < & a. <li>".split()
LAYOUTS = {
    "semantic tags": f"""<title>T</title><header><h1>The site</h1>{MENU_HTML}</header><main><article>
        <header><h1>Headline</h1><p>By someone</p></header>{BODY_HTML}<footer>Filed under X.</footer>
        </article><aside><p>{CHATTER}</p></aside></main><footer><p>{CHATTER}</p></footer>""",
    "telling classes": f"""<body class="has-sidebar"><div id="cookieBar"><p>{CHATTER}</p></div>
        <div class="post tag-social"><h1>Headline</h1><div class="ad-slot">Buy it, now.</div>{BODY_HTML}
        <div id="comments">{f"<p>{CHATTER}</p>" * 9}</div><form><p>Reply.</p></form></div>""",
    "meaningless classes": f"""<div class="qa">{MENU_HTML}</div><div class="qb">We use cookies.</div>
        <div class="qc"><h1>Headline</h1>{BODY_HTML}</div>
        <div class="qd">{f'<div class="qe"><div>Reader</div><p>{CHATTER}</p></div>' * 9}</div>""",
    "unmarked insets": f"""<div class="qa"><h1>Headline</h1><div class="qb">Buy it, now.</div>{BODY_HTML}
        <div class="qc"><h3>Replies</h3>{f"<div><p>{generate_text(4, 20)}</p></div>" * 9}</div></div>""",
    "a misleading wrapper": f"""<div class="page-sidebar-left"><div class="sidebar">{MENU_HTML}</div>
        <div class="entry"><div class="entry-header"><h1>Headline</h1><p>Today</p></div>
        <section>{BODY_HTML}</section></div></div>""",
    "a headline above the body": f"""<div>{MENU_HTML}</div><div class="qa"><h1>Headline</h1>
        <div class="qb">{BODY_HTML}</div></div><div class="qc">Small print, as usual.</div>""",
    "no headline element": f"""<table><tr><td class="a">{MENU_HTML}<td class="b"><p><b>Headline</b></p>
        {BODY_HTML}<td class="c"><p>Also today: other things.</table>""",
    "classes that tell a state": f"""<nav>{MENU_HTML}</nav><article class="post comments-open">
        <h1>Headline</h1><div class="article-body share-enabled">{BODY_HTML}</div></article>""",
    "a headline styled as a header": f"""<h1 id="header">The site</h1><div>{MENU_HTML}</div>
        <div><h1 class="page-header">Headline</h1>{BODY_HTML}</div>""",
    "comments without a box": f"""<div><h1>Headline</h1>{BODY_HTML}<h3>2 comments</h3>
        {f"<h4>A reader</h4><p>{CHATTER}</p>" * 2}</div>""",
    "a form around everything": f"""<form><nav>{MENU_HTML}</nav><div><h1>Headline</h1>{BODY_HTML}{MENU_HTML}
        <script>if (a < b) write("</p>text")</script><p hidden>Unseen.</p></div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text_from_html(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("rank", ["h1", "h2"])
def test_extracts_both_introduction_and_body(rank):
    page = f"""<div class="qa"><div class="qb"><{rank}>Headline</{rank}><p>{TWO}</p></div>
        <div class="qc"><p>{ONE}<p>{ONE}</div></div><div class="qd"><p>{CHATTER}</p></div>"""
    assert main_text_from_html(page) == f"Headline\n{TWO}\n{ONE}\n{ONE}"


@pytest.mark.parametrize(
    "inset",
    [
        '<span class="ad">Buy it, now.</span>',
        '<ins class="adsbygoogle"><div>Buy it, now.</div></ins>',
        '<a class="shareButton" href="/x">Share this</a>',
        "<label>Your address <input></label>",
        f'<ol class="commentlist"><li><p>{CHATTER}</p></ol>',
        f'<section id="newsletter"><h2>Newsletter</h2><p>{CHATTER}</p></section>',
        f'<section id="share-this"><h2>Share this</h2><p>{CHATTER}</p></section>',
        f"<section><h3>12 Comments</h3><p>{CHATTER}</p><p>{CHATTER}</p></section>",
        f"<div><h2>Related articles:</h2><p>{CHATTER}</p></div>",
        f"<section><article><p>{CHATTER}</p></article><article>{CHATTER}</article></section>",
    ],
)
def test_removes_boilerplate_inside_article(inset):
    page = f"<article><h1>Headline</h1><p>{ONE}</p>{inset}<p>{TWO}</p></article>"
    assert main_text_from_html(page) == f"Headline\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    ("inset", "text"),
    [
        (
            '<p><a href="/x">A whole sentence, linked.</a></p>',
            "A whole sentence, linked.",
        ),
        ("<ul><li hidden>no<ul><li>no</ul><li>First<li>Second</ul>", "First\nSecond"),
        ("<blockquote>One.</p>Two.</br>Three.</blockquote>", "One.\nTwo.\nThree."),
        (
            "<section><h2>Comments on tax</h2><p>Few.</p></section>",
            "Comments on tax\nFew.",
        ),
        (
            '<section id="side-effects"><h2>Side effects</h2><p>Few.</section>',
            "Side effects\nFew.",
        ),
        ('<h2 id="market-share">Market share</h2>', "Market share"),
        ('<table><tr class="header"><th>Age<tr><td>3</table>', "Age\n3"),
        (
            "<h2>Comments</h2><p>They start with a hash.</p>",
            "Comments\nThey start with a hash.",
        ),
        (f"<h2>2 comments</h2><p>{CHATTER}</p><h2>An update</h2>", "An update"),
    ],
)
def test_keeps_content_that_resembles_boilerplate(inset, text):
    page = f"<article><article><h1>Headline</h1><p>{ONE}</p>{inset}<p>{TWO}</p></article></article>"
    assert main_text_from_html(page) == f"Headline\n{ONE}\n{text}\n{TWO}"


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = "<article><p> a&amp;lt;b &#233;<i>t</i>&eacute;\n\t1 < 2.<br>next"
    page += "<!-- x --></div><![ ]><p>cut <a hr"
    assert main_text_from_html(page) == "a&lt;b été 1 < 2.\nnext\ncut"
    unclosed_html = "<article><p hidden>no<p>One.<div><button>no</div><p>Two."
    assert main_text_from_html(unclosed_html) == "One.\nTwo."
    assert (
        main_text_from_html(f"&#{'0' * 5_000}65;&#{'9' * 5_000};")
        == "A\N{REPLACEMENT CHARACTER}"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text_from_html(" ".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    schema = pa.schema({"page_id": pa.int64(), "html": pa.string()})
    nested_html = "<div>" * 20_000 + f"<p>{ONE}</p>" * 3_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav><footer>Print.</footer>"),
        (4, nested_html),
    ]
    pages = with_conflicting_columns(
        table(spark, schema, rows + [(None, "Bare text.")] * 2), "text"
    )

    actual = to_sorted_tuples(extract_main_text(pages), "page_id", "text")

    expected = ["", "", "", "\n".join([ONE] * 3_000), "Bare text.", "Bare text."]
    assert [text for _, text in actual] == expected
    assert to_sorted_tuples(extract_main_text(table(spark, schema, []))) == []


def test_extracts_article_element_from_stored_pages(spark, stored_dir):
    expected = []
    for page_id, url, page in to_sorted_tuples(read_table_rows(stored_dir, "pages")):
        parts = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(queries.page_articles(spark, stored_dir)) == expected
