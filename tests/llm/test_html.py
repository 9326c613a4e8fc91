"""Tests for main-text extraction. The HTML pages defined here are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest

from playlytics.llm import queries
from playlytics.llm.html.dom import Forest
from playlytics.llm.html.extraction import (
    decode,
    extract_main_text,
    general_model,
    extract_main_texts,
)
from playlytics.llm.html.layouts import generate_example_pages
from playlytics.llm.tables import read_table
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import collect_in_id_order
from tests.support import collect_sorted_rows

ARTICLE_BLOCKS = [
    "Harbour reopens",
    "After three weeks of dredging, the harbour opened again on Monday, and the first ferry left.",
    "What changes",
    "Larger boats",
    "Later sailings",
    "Fishermen welcomed the news, although some fear that the fees will rise before next winter.",
]
ARTICLE_HTML = """<h1>{}</h1><p>{}</p><div class="ad-slot">Buy two anchors, and get a third one free.</div>
    <h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p>""".format(
    *ARTICLE_BLOCKS
)
COMMENT_HTML = "<p>I have sailed there for twenty years, and it was high time that they did it.</p>"
NAV_LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
PAGES = [
    f"""<header><h1>Coast Post</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>
    <section id="comments"><h2>Comments</h2>{COMMENT_HTML * 30}</section></main><aside>{COMMENT_HTML}</aside>
    <div class="cookieBanner">We use cookies.</div><footer>All rights reserved.</footer>""",
    f"""<div id="menu">{NAV_LINKS}</div><div class="wrap has-sidebar">
    <div class="post-body">{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_HTML}</div></div>
    <form><p>Join our list.</p><input></form>""",
    f"""<form><div role="navigation">{NAV_LINKS}</div><article>{ARTICLE_HTML}<div class="share">{NAV_LINKS}</div>
    <div class="comment">{COMMENT_HTML}</div><footer>Filed under ports.</footer></article></form>""",
    f"<div>{NAV_LINKS}</div><div>{ARTICLE_HTML}</div><div>Copyright Coast Post. {NAV_LINKS}</div>",
    f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>Copyright Coast Post.</table>",
    f"""<nav>{NAV_LINKS}</nav><div id="content">{ARTICLE_HTML}</div>
    <aside><article><h3><a href="/x">Another story</a></h3>{COMMENT_HTML}</article></aside>""",
    f"""<div class="a1">{NAV_LINKS}</div><article class="tag-social">{ARTICLE_HTML}</article>
    <div class="a2"><h3>Your views</h3><div><b>Kim</b>{COMMENT_HTML}</div></div>""",
]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a\n <b>b</b>c<br>d<p>e", ["a bc d", "e"]),
        ("<P>&lt;p&gt; &amp;amp; &#x41;&nbsp;&copy &am", ["<p> &amp; A © &am"]),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<div title="a > b">1 < 2<p hidden>no<p>yes</div>tail',
            ["1 < 2", "yes", "tail"],
        ),
        (
            "<div style='display: none'><p>no</div></span>a<button>no</button><svg/>b",
            ["ab"],
        ),
        ("<template><div>no</div></template><b><p>a</b>b</p>", ["ab"]),
        ("&#" + "9" * 5000 + ";<p>cut <a href='", ["�", "cut"]),
    ],
    ids=range(7),
)
def test_parsed_text_matches_browser_rendering(page, blocks):
    assert [text for text in Forest([page]).texts if text] == blocks


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_extracts_article_from_each_layout(page):
    assert extract_main_texts([page], general_model()) == ["\n\n".join(ARTICLE_BLOCKS)]


def test_extraction_generalizes_to_held_out_layouts():
    pages, expected_texts = zip(*generate_example_pages(300, seed=1))
    actual_blocks, expected_blocks = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (extract_main_texts(pages, general_model()), expected_texts)
    )
    assert (
        len(actual_blocks & expected_blocks) / len(actual_blocks | expected_blocks)
        > 0.95
    )


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_labels_under_tree_constraints(seed):
    rng = random.Random(seed)
    parents = [-1, *(rng.randrange(node) for node in range(1, 10))]
    logits = [rng.gauss(0, 1) for _ in parents]
    candidates = itertools.product([False, True], repeat=len(parents))
    feasible = [
        c
        for c in candidates
        if all(c[parents[node]] >= c[node] for node in range(1, 10))
    ]
    assert tuple(decode(parents, logits)) == max(
        feasible, key=lambda labels: np.dot(labels, logits)
    )


def test_handles_null_large_and_deeply_nested_pages(spark):
    paragraphs = [f"This is paragraph {i}." for i in range(40_000)]
    nested_page = "<div>" * 20_000 + f"<article><p>{ARTICLE_BLOCKS[1]}"
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS}</nav>",
        "<!--" * 99_999,
        nested_page,
        "<article><p>" + "<p>".join(paragraphs),
    ]
    df = literal_rows(spark, enumerate(pages), "page_id long, html string")
    texts = collect_in_id_order(extract_main_text(df), "text", "page_id")
    assert texts == ["", "", "", "", ARTICLE_BLOCKS[1], "\n\n".join(paragraphs)]


def test_query_returns_article_text_for_every_page(spark, usual):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_table(spark, usual, "pages"), "page_id", "url", "html"
    ):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        text = "\n\n".join(" ".join(words) for words in block_words if words)
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, usual)) == expected
