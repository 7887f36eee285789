"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.main_text import (
    Label,
    extract_main_text,
    resolve_labels_by_context,
    main_text,
)
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text

FIRST = generate_text(1, 90)
SECOND = generate_text(2, 90)
OTHER = generate_text(3, 90)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
HTML_FRAGMENTS = "< > </ <p <a href= ' <![ <!-- --> &# x article <script>".split()
PAGES = {
    "marked article": (
        f"""<!DOCTYPE html><title>Site</title><script>var end = "</p>";</script><style>p{{}}</style>
        <header>{OTHER}</header><nav><ul>{LINKS}</ul></nav><div class="ad">{OTHER}</div>
        <article><header><h1>Fish &amp; chips</h1></header><p><b>{FIRST}<br><p>Short.</p>
        <aside>{OTHER}</aside><p>no | stop | words <span class="share-button">Share</span></p>
        <section id="readerComments"><article><p>{OTHER}</article></section>
        <form><label>Mail</label><input></form></article><p>{OTHER}</p><footer>&copy; Site""",
        ["Fish & chips", FIRST, "Short.", "no | stop | words"],
    ),
    "no markup": (
        f"""<div><ul>{LINKS}</ul></div><div>Welcome back</div><div>{"keyword, " * 40}</div>
        <h2>A title</h2><div>{FIRST}</div><div>Between.</div><div>{SECOND}</div>
        <div>Posted at noon</div><div><a href="/more">{OTHER}</a></div><div>&#169; {OTHER}</div>""",
        ["A title", FIRST, "Between.", SECOND],
    ),
    "shared container": (
        f"<div>Buy now</div><div><p>Lead.<p>{FIRST}<ul><li>Last.</ul></div><div>Imprint</div>",
        ["Lead.", FIRST, "Last."],
    ),
    "named content": (
        '<div>Buy now</div><div class="entry-content"><p>Very.<div>Short.</div></div>',
        ["Very.", "Short."],
    ),
    "misleading name": (
        f'<div class="post-date">Monday</div><div>{FIRST}</div>',
        [FIRST],
    ),
    "page in a form": (f"<form><div>{OTHER}</div><main>{FIRST}</main></form>", [FIRST]),
    "layout classes": (
        f"""<body class="sidebar-left"><div class="has-sidebar"><p>{FIRST}</div>
        <div class="cookie_notice">{OTHER}</div><p hidden>{OTHER}
        <p style="display: none">{OTHER}""",
        [FIRST],
    ),
    "spacing": (
        "<main><p> a\n b<br>c<i>d</i>&nbsp;&lt;e&#x3e; <br> <br>f<!-- g --></main>",
        ["a b cd <e>", "f"],
    ),
    "only furniture": (f"<ul>{LINKS}</ul><footer>{OTHER}</footer>", []),
    "deep nesting": ("<div>" * 20_000 + FIRST, [FIRST]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_blocks(name):
    html, expected_blocks = PAGES[name]
    assert main_text(html) == "\n".join(expected_blocks)


def test_resolves_ambiguous_blocks_from_nearest_classified_neighbours():
    labels = {"G": Label.GOOD, "B": Label.BAD, "n": Label.NEAR_GOOD, "s": Label.SHORT}
    keep_mask = resolve_labels_by_context(
        [labels[letter] for letter in "sGssGsBnBsnsGs"], edge=Label.BAD
    )
    assert "".join("+" if keep else "-" for keep in keep_mask) == "-++++-----+++-"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(parts):
    assert isinstance(main_text("".join(parts)), str)


def test_returns_one_row_per_input_row(spark):
    long_text = generate_text(4, 40_000)
    text_by_html = {
        None: "",
        "": "",
        f"<article>{long_text}</article>": long_text,
        FIRST: FIRST,
    }
    pages = [(1, None, html, "old") for html in text_by_html] * 2
    schema = "page_id long, url string, html string, text string"
    expected = [(1, None, text) for text in text_by_html.values()] * 2
    assert_same_rows(extract_main_text(frame(spark, pages, schema)), expected)
    assert extract_main_text(frame(spark, [], schema)).isEmpty()


@pytest.mark.parametrize(
    "wrappers",
    [
        '<form id="page">',
        '<div class="content-sidebar-wrap">',
        '<form><div class="sidebar-right"><article class="post comments-open">',
    ],
)
def test_wrapper_around_headline_and_body_is_not_boilerplate(wrappers):
    page = f"""{wrappers}<nav>{OTHER}</nav><h1>A title</h1><p>{FIRST}</p><p>Between.</p>
        <p>{SECOND}</p><div class="sidebar">{OTHER}</div><div id="comments"><p>{OTHER}</div>"""
    assert main_text(page) == "\n".join(["A title", FIRST, "Between.", SECOND])


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="comments"><h2>Comments</h2><p>{OTHER}</div>',
        f'<aside><div class="widget"><h1>About us</h1><p>{OTHER}</div></aside>',
        f'<div role="dialog"><h1>Cookies</h1><p>{OTHER}</div>',
        "<form><h1>Sign in</h1><p>Enter the name and the word that you chose.</form>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert main_text(page) == ""
