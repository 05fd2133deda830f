"""Tests for minimum cut against brute force and main text extraction from synthetic pages."""

from itertools import compress, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sizerun.llm.html.blocks import parse_page
from sizerun.llm.html.classifier import BlockClassifier
from sizerun.llm.html.extraction import extract_main_text, fit_classifier, main_text
from sizerun.llm.html.min_cut import min_cut_source_side
from tests.llm.corpus import collect_sorted_by_id, random_text, with_conflicting_columns

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

# All pages are synthetic, and some are intentionally malformed.
LINES = [
    "The title",
    f"{random_text(1, 60)}.",
    "A subheading",
    "Yes.",
    f"{random_text(2, 40)} a link & more.",
    "first item",
    "second item",
    f"{random_text(3, 25)}.",
    "All rights reserved.",
]
ARTICLE_HTML = (
    f"<h1>The\n title</h1><p>{LINES[1]}</p><h2>A subheading</h2><p><b>Yes.<br>"
    f"<p>{random_text(2, 40)} <a href='/x?a>b'>a li<i>nk</i></a> &amp;&nbsp;more.</p>"
    f"<ul><li>first item<li>second item</ul><blockquote><p>{LINES[7]}</p></blockquote>"
    "<script>document.write('</p><p>no')</script><p>All rights reserved.</p>"
)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(6))
    + "</ul>"
)
FILLER_HTML = "".join(f"<p>{random_text(20 + n, 70)}.</p>" for n in range(4))
BOILERPLATE_TEXT = f"{random_text(9, 14)}."
LAYOUTS = {
    "semantic": (
        f"<head><title>Site</title><style>p{{}}</style></head><header><h1>Site</h1>{BOILERPLATE_TEXT}</header>"
        f"<nav>{MENU_HTML}</nav><!-- <p>ad</p> --><div class=ad>{BOILERPLATE_TEXT}</div><article>{ARTICLE_HTML}</article>"
        f"<aside>{FILLER_HTML}</aside><footer>&copy; Site &middot; {BOILERPLATE_TEXT}</footer>"
    ),
    "class names": (
        f"<div id=header>{BOILERPLATE_TEXT}</div><div class='cookieBanner'>{BOILERPLATE_TEXT}</div>"
        f"<div class='wrap has-sidebar'><div class='post-body'>{ARTICLE_HTML}</div>"
        f"<div id='comments'>{FILLER_HTML}</div></div><div class=footer>{BOILERPLATE_TEXT}</div>"
    ),
    "no hints": (
        f"<body><div class=a>{MENU_HTML}</div><div class=b>{BOILERPLATE_TEXT}</div><div class=c>{ARTICLE_HTML}</div>"
        f"<div class=d>{MENU_HTML}</div><div class=e>&copy; 2020 Site</div></body>"
    ),
    "comments as articles": (
        f"<main><article>{ARTICLE_HTML}</article><section class=comments><article>"
        f"<div class=comment-content>{FILLER_HTML}</div></article></section></main>"
    ),
    "unmarked comments": f"<main><article>{ARTICLE_HTML}</article><div>{FILLER_HTML}</div></main>",
    "furniture inside": (
        f"<article><div class='share'>{BOILERPLATE_TEXT}</div>{ARTICLE_HTML}<div hidden>{BOILERPLATE_TEXT}</div>{MENU_HTML}"
        f"<form><label>{BOILERPLATE_TEXT}</label><textarea>x</textarea></form></article>"
    ),
    "page in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Site</table>",
    "never closed": f"<HTML><BODY></span><NAV>{MENU_HTML}</NAV><ARTICLE>{ARTICLE_HTML}<!-- cut off",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module", params=["as given", "fitted"])
def classifier(request) -> BlockClassifier:
    return BlockClassifier().fit(
        [LAYOUTS["semantic"]] if request.param == "fitted" else []
    )


@many_examples
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_optimal_labelling(gains, edges):
    def objective(labels) -> tuple[int, int]:
        cut_cost = sum(
            capacity for left, right, capacity in edges if labels[left] != labels[right]
        )
        return sum(compress(gains, labels)) - cut_cost, -sum(labels)

    assert tuple(min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(classifier, layout):
    assert main_text(LAYOUTS[layout], classifier).split("\n") == LINES


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    page = f"<article>{FILLER_HTML}<p><a href=/x>Source</a></p>{FILLER_HTML}</article>"
    assert "Source" in main_text(page, BlockClassifier())
    assert "Source" not in main_text(page, BlockClassifier(), smoothness=0)


def test_parses_literal_angle_brackets_and_entities_as_text():
    blocks, _ = parse_page(
        "<p>1 < 2 &lt;b&gt; &amp;amp; &#x41;&#66; a<br>b &#" + "9" * 5_000
    )
    assert [block.text for block in blocks] == ["1 < 2 <b> &amp; AB a b �"]


@many_examples
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <div> </div> <b> </b> <svg> </svg> <h1> <nav>".split()
            + "<a < > = ' <!-- & x".split()
        )
    ).map("".join)
)
def test_malformed_html_yields_stripped_nonempty_lines(markup):
    lines = main_text(markup, BlockClassifier()).splitlines()
    assert all(line == line.strip() != "" for line in lines)


def test_extraction_handles_empty_large_and_deeply_nested_pages(spark):
    long_html = "<article>" + f"<p>{BOILERPLATE_TEXT}" * 20_000
    nested_html = "<div><span>" * 20_000 + BOILERPLATE_TEXT + "</i>" * 20_000
    htmls = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        long_html,
        nested_html,
        *[LAYOUTS["semantic"]] * 3,
    ]
    ids = [0, 1, 2, 3, 4, 5, 5, None]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(page_id, None, html) for page_id, html in zip(ids, htmls, strict=True)],
            "page_id long, url string, html string",
        )
    )
    expected_texts = [
        "",
        "",
        "",
        "\n".join([BOILERPLATE_TEXT] * 20_000),
        BOILERPLATE_TEXT,
        *["\n".join(LINES)] * 3,
    ]
    assert collect_sorted_by_id(
        extract_main_text(pages_df, fit_classifier(pages_df))
    ) == [
        {"page_id": page_id, "url": None, "text": text}
        for page_id, text in zip(ids, expected_texts, strict=True)
    ]
