"""Tests for main-text extraction. The HTML pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_prose
from wakelens.llm import queries
from wakelens.llm.boosting import BoostedTrees
from wakelens.llm.dom import Page
from wakelens.llm.extraction import (
    decode,
    default_extractor,
    extract_main_text,
    fit_extractor,
)

FIRST = generate_prose(1)
SECOND = generate_prose(2, 25)
OTHER = generate_prose(3, 40)
STORY = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p>"
EXPECTED = f"The title {FIRST} {SECOND}"
LINKS = '<ul><li><a href="/a">Home</a><li><a href="/b">News</a><li><a href="/c">About us</a></ul>'

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <section id="comments"><h2>Replies</h2><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "class names": f"""<div id="page" class="has-sidebar"><div class="topMenu">{LINKS}</div>
        <div class="cookie-notice"><p>{OTHER}</p><button>OK</button></div><div class="post-body">{STORY}</div>
        <div class="sidebar"><p>{OTHER}</p></div><div class="comment"><p>{OTHER}</p></div></div>""",
    "insets in the article": f"""<article><h1>The title</h1><div class="share">{LINKS}</div><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><form><p>{OTHER}</p><input></form><aside>{OTHER}</aside>
        <div style="display: none">{OTHER}</div><p>{SECOND}</p><footer>{OTHER}</footer></article>""",
    "longer comments than article": f'<article>{STORY}</article><div class="comments">{f"<p>{OTHER}</p>" * 40}</div>',
    "no cues": f'<div class="a1">{LINKS}</div><div class="b2">{STORY}</div><div class="c3">{LINKS}All rights.</div>',
    "unnamed notice and comments": f"""<div>{generate_prose(4, 20)}</div><div>{LINKS}</div><div>{STORY}</div>
        <div><h3>Readers say</h3>{f"<div><b>Sam</b><p>{OTHER}</p></div>" * 4}</div><div><p>{generate_prose(5, 9)}</p></div>""",
    "teasers": f"""<article>{STORY}</article>
        <section>{f'<article><h3><a href="/x">Another story</a></h3><p>{generate_prose(6, 15)}</p></article>' * 2}</section>""",
    "no wrapper at all": f"<nav>{LINKS}</nav>{STORY}<footer>{OTHER}</footer>",
    "line breaks": f"<div>{LINKS}</div><div><h1>The title</h1>{FIRST}<br><br>{SECOND}</div><div>All rights.</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td colspan=2>{LINKS}</table>",
    "roles": f'<div role="banner">{OTHER}</div><div role="main">{STORY}</div><div role="contentinfo">{OTHER}</div>',
    "a form round the page": f'<form id="all"><div id="menu">{LINKS}</div><div id="content">{STORY}</div></form>',
    "a misleading wrapper": f"""<div class="layout sidebar-left"><nav>{LINKS}</nav><article>{STORY}</article>
        <div class="sidebar">{OTHER}</div></div>""",
    "unnamed parts beside the article": f"<div><p>{OTHER}</p></div><article>{STORY}</article><div><p>{OTHER}</p></div>",
    "names run together": f"""<div id="topnav">{LINKS}</div><div id="maincontent">{STORY}<p class="adbox">{OTHER}</p>
        <div class="usercomments"><p>{OTHER}</p></div></div><div id="rightsidebar"><p>{OTHER}</p></div>""",
    "unnamed comments in main": f"""<main><article>{STORY}</article>
        <section><h2>Your views</h2>{f"<div><b>Sam</b><p>{OTHER}</p></div>" * 3}</section></main>""",
    "comments as nested articles": f"""<article>{STORY}
        <section><h2>Views</h2>{f"<article><footer>Sam</footer><p>{OTHER}</p></article>" * 3}</section></article>""",
    "sections between adverts": f"""<article><header><h1>The title</h1></header><section><p>{FIRST}</p></section>
        <div class="ad-slot">{OTHER}</div><section id="social-life-of-bees"><p>{SECOND}</p></section></article>""",
    "headline outside the content": f"""<nav>{LINKS}</nav><div class="wrap"><h1>The title</h1>
        <div class="entry-content"><p>{FIRST}</p><p>{SECOND}</p></div></div><footer>{OTHER}</footer>""",
}


def extract_page_text(page: str) -> str:
    return default_extractor().main_texts(pa.array([page]))[0].as_py()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED
    )


def test_preserves_lists_tables_quotes_and_links_in_article():
    elements = "<h2>Part</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote>five</blockquote>"
    page = f'<nav>{LINKS}</nav><article>{STORY}{elements}<p><a href="/">six</a></p><pre>seven\n eight</pre></article>'
    assert (
        extract_page_text(page) == f"{EXPECTED} Part one two 3 4 five six seven eight"
    )


@pytest.mark.parametrize(
    "block",
    [
        '<p>one two three <span class="search-term">four</span></p>',
        '<pre><code><span class="keyword">one two</span> <span class="code-comment">three four</span></code></pre>',
        '<h2 id="related-work">one two</h2><p>three four</p>',
        '<p class="address">one two three four</p>',
        '<p>one two three <span class="ad">Buy now</span><span hidden>unseen</span> four</p>',
    ],
)
def test_styling_classes_and_anchor_ids_are_not_treated_as_boilerplate(block):
    assert (
        extract_page_text(f"<nav>{LINKS}</nav><article>{STORY}{block}</article>")
        == f"{EXPECTED} one two three four"
    )


def test_extracts_article_without_headline_from_layout_wrapper():
    page = f'<div class="content sidebar-right"><article><p>{FIRST}</p></article><aside>{SECOND}</aside></div>'
    assert extract_page_text(f"<nav>{LINKS}</nav>{page}") == FIRST


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a<b>b</b><span class=x>c</span>d<br>e<p>f</p>g", "abcd e f g"),
        (
            "<P TITLE='a>b'>1 < 2 &amp;amp; &lt;i&gt; &#233;&#xE9;&nbsp;&bogus;",
            "1 < 2 &amp; <i> éé &bogus;",
        ),
        (
            'a<script>if (1<2) s="</p>";</SCRIPT ><!-- <p>no</p> --><style>p{}</style>b',
            "ab",
        ),
        ("<![if x]><?xml?>a</div></b> <i>b</i> <i>c</i><p cut='", "a b c"),
        ("a&#" + "9" * 5000 + ";", "a�"),
    ],
)
def test_html_parsing_matches_browser_behaviour(markup, expected):
    assert "".join(Page(markup).texts).split() == expected.split()


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a ", "<!--", "<p>x", "</p>", "<b x='", "<", "<span class=x><li>"],
)
def test_parses_pathological_repetition_in_linear_time(unit):
    assert extract_page_text(f"<article>{STORY}</article>" + unit * 20_000).startswith(
        EXPECTED
    )


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-9, 9)), min_size=1, max_size=9)
)
def test_decode_maximises_gain_subject_to_parent_constraints(nodes):
    parents = [
        parent_seed % max(node, 1) for node, (parent_seed, _) in enumerate(nodes)
    ]
    gains = [gain for _, gain in nodes]
    masks = product([False, True], repeat=len(nodes))
    valid_masks = [
        mask
        for mask in masks
        if all(mask[parent] for parent, selected in zip(parents, mask) if selected)
    ]
    actual = tuple(decode(parents, gains))
    assert actual in valid_masks and np.dot(actual, gains) == max(
        np.dot(mask, gains) for mask in valid_masks
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((5, 6000), dtype=np.float32)
    labels = (features[0] > 0.4) ^ (features[3] > 0.6)
    trees = BoostedTrees.fit(features[:, :4000], labels[:4000], n_trees=10, depth=3)
    assert ((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]).mean() > 0.95


def test_query_returns_article_text_for_each_page(spark, corpus_dir):
    expected = []
    for page_id, url, page in queries.read_corpus_table(
        spark, corpus_dir, "pages"
    ).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, corpus_dir), expected)


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        *[(long_page, " ".join([FIRST] * 5000))] * 2,
    ]
    pages = create_dataframe(
        spark, "html string, text string", [(page, "theirs") for page, _ in cases]
    )
    assert_same_rows(extract_main_text(pages), cases)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extractor_learns_from_custom_annotations(spark):
    pages = [
        (
            f'<article>{generate_prose(n)}</article><aside data-main="1">{generate_prose(-n, 9 + n)}</aside>',
        )
        for n in range(40)
    ]
    extractor = fit_extractor(create_dataframe(spark, "html string", pages))
    assert (
        extractor.main_texts(
            pa.array([f"<article>{FIRST}</article><aside>{SECOND}</aside>"])
        )[0].as_py()
        == SECOND
    )
