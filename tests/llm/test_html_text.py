"""Tests for main-text extraction on synthetic HTML pages and the sample dataset."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farewell.llm import jobs
from farewell.llm.html_text import extract_main_text, main_text
from tests.llm.support import (
    LONG_TEXT,
    sort_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)

BLOCKS = ["A title", prose(1, 60), "Short.", prose(2, 40), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(30)) + "</ul>"
)
COMMENTS_HTML = f"<p>{prose(3, 300)}</p><p>Me too.</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside><footer>c",
    "named": f'<div id=cookieBar>{COMMENTS_HTML}</div><div class="has-sidebar">{ARTICLE_HTML}</div><div class=comments>{COMMENTS_HTML}',
    "unnamed": f"<div>{MENU_HTML}</div><div>{prose(4, 9)}</div><div>{ARTICLE_HTML}</div><div><p>{prose(5, 9)}<p>Imprint</div>",
    "flat": f"<div>{prose(4, 9)}</div>{ARTICLE_HTML}<div>{prose(5, 9)}</div>",
    "title above the body": "<div>Log in</div>"
    + ARTICLE_HTML.replace("</h1>", "</h1><div>")
    + "</div><p>Imprint",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><b>Offer</b><br>{prose(4, 9)}</table>",
    "a div per paragraph": "<div>Log in</div><div>"
    + "".join(f"<div>{b}</div>" for b in BLOCKS)
    + "</div>Imprint",
    "interrupted": "<div>"
    + ARTICLE_HTML.replace(
        "<p>", "<div class='ad-slot'>Buy</div><form>Mail: <input></form><p>"
    ),
    "longer talk beside the article": f"<main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section></main>",
    "title in the article's header": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</header>"),
    "all inside one form": f"<form action=/page><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "misnamed wrapper": f"<div id=masthead><h1>Site</h1></div><div class=sidebar-layout>{ARTICLE_HTML}<div id=side>{COMMENTS_HTML}",
    "misnamed article": f"<div id=nav-shut><article class=comments-open>{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}",
    "talk with a title": f"<div>{ARTICLE_HTML}</div><div id=comments><article><h1>Replies</h1>{COMMENTS_HTML}</article></div>",
    "scripts, hidden text": f'<style>t</style><script>a="<p>x"</SCRIPT><!-- <p>y -->{ARTICLE_HTML}<p hidden>z<br>z',
    "indented": f"<BODY>\n <DIV title='a>b'>\n{ARTICLE_HTML}\n </DIV>\n</BODY>".replace(
        "<p>", "\n  <P>\n   "
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_keeps_high_scoring_segments_and_drops_low_scoring_segment_between_them():
    page = f"<div>{ARTICLE_HTML}</div><div><p>Read more<p>{prose(4, 9)}</div><div>{ARTICLE_HTML}</div>"
    assert main_text(page).split("\n") == BLOCKS + BLOCKS
    assert "Read more" in main_text(page, surge_share=0.05)


def test_excludes_single_long_comment_after_long_article():
    page = f"<div>{ARTICLE_HTML * 4}</div><div><b>A reader</b><p>{prose(6, 70)}</div>"
    assert main_text(page).split("\n") == BLOCKS * 4


def test_entities_are_decoded_once_and_inline_tags_do_not_split_text():
    page = "<p> un<b>bro</b>ken &amp;amp; 1 < 2 &lt;p&gt;\t&#x1F600;&nbsp;<a href=x>link</a><br>next</i></p>"
    assert main_text(page) == "unbroken &amp; 1 < 2 <p> 😀 link\nnext"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <div <a <main <script <!-- --> = ' \" &# 9 ; x class ad".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "part", ["<div>", "<a x='", "<!--", "</b>", "<b><p>", "&#9", "9"]
)
def test_parses_long_malformed_markup_in_linear_time(part):
    assert (
        main_text(f"<article>{ARTICLE_HTML}</article>&#" + part * 100_000).split("\n")
        == BLOCKS
    )


def test_handles_edge_cases_and_empty_input(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "plain 😀": "plain 😀",
        f"<p>{LONG_TEXT}": LONG_TEXT,
    }
    pages_df = spark.createDataFrame(
        [(None, page) for page in expected_by_html] * 2, "page_id long, html string"
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text n_chars")
    ).select("html", "text", "n_chars")
    assert sort_rows(result_df.collect()) == sort_rows(
        [(page, text, len(text)) for page, text in expected_by_html.items()] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_from_each_sample_page(spark, large_sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    expected = sort_rows(map(build_expected_row, read_rows(large_sample_dir, "pages")))
    assert sort_rows(jobs.page_texts(spark, large_sample_dir).collect()) == expected
