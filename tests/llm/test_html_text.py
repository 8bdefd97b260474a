"""Tests for extracting visible text from HTML pages."""

import random
import re
from html.parser import HTMLParser

import pytest

from gridhouse.llm import queries
from gridhouse.llm.html_text import extract_text, render
from tests.llm.corpora import read_sample_rows
from tests.support import make_df, get_physical_plan, collect_rows

PAGES = {
    "blocks": (
        "<h1>A</h1><p>b\n  c<p>d<br>e</p><div>f</div><div>g",
        "A\n\nb c\n\nd\ne\n\nf\ng",
    ),
    "inline": ("un<b>bro</b>ken <i> and </i> spaced", "unbroken and spaced"),
    "references": (
        "1 < 2 &amp;&nbsp;&#x41;&copy; <a title='a>b'>c</a>",
        "1 < 2 & A© c",
    ),
    "head": (
        "<!DOCTYPE html><title>t</title><script>'</p>'</SCRIPT><!-- <p>x -->seen",
        "seen",
    ),
    "hidden": (
        "<p hidden>a<p style='DISPLAY: none'>b<p>c<template><p>d</template>",
        "c",
    ),
    "visibility": (
        "<p style=visibility:hidden>a<b style=visibility:visible>b</b>",
        "b",
    ),
    "style sheet": (
        "<style>.ad, #x {display:none} @media print { p {display:none} }</style>"
        "<p class='big ad'>a<p id=x>b<p>c<p class=ad style='display:block'>d",
        "c\n\nd",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c</ul><li>d<br>e</ol>",
        "9. a\n   - b\n   - c\n10. d\n    e",
    ),
    "important rules": (
        "<style>.off {display:none !important} #on {display:block}</style>"
        "<p class=off id=on>a<p class=off style=display:block>b"
        "<p class=off style='display:block!important'>c",
        "c",
    ),
    "later and more specific rules": (
        "<style>p.gone {display:none} .off {display:none} .on {display:block}</style>"
        "<p class='on off'>a<p class='off on'>b<p class='gone on'>c",
        "a\n\nb",
    ),
    "folded details": (
        "<details>a<summary>b</summary><p>c</details><details open><summary>d</summary>e</details>",
        "b\nd\ne",
    ),
    "renumbered list": ("<ol><li>a<li value=7>b<li>c</ol>", "1. a\n7. b\n8. c"),
    "countdown": ("<ol reversed><li>a<li>b<li>c</ol>", "3. a\n2. b\n1. c"),
    "lettered list": (
        "<ol type=A><li>x<ol type=a start=2><li>y</ol></ol>",
        "A. x\n   b. y",
    ),
    "styled spacing": (
        "<div style='white-space: pre-wrap'>a  b\n c</div><pre style=white-space:normal>d\n e",
        "a  b\n c\n\nd e",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl>", "a\n  b\nc"),
    "preformatted": ("<p>a</p><pre>\n  x\n\n  y</pre>", "a\n\n  x\n\n  y"),
    "table": (
        "<table><caption>Load</caption><th>Area<th>MW<tbody><tr><td>N<td>1200<tr hidden><td>x"
        "<tr><td>電力系<td>7</table>",
        "Load\nArea   | MW\nN      | 1200\n電力系 | 7",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e</table>",
        "a | wide cell | b\n  | c | d     | e",
    ),
    "misnesting": ("<b>a<p>b</b> c</p>d</span></div>", "a\n\nb c\n\nd"),
    "drawing": ("<svg><path/><title>t</title></svg>a<svg/>b", "ab"),
    "unclosed comment": ("a<!-- b", "a"),
}


class PlainTextParser(HTMLParser):
    """Collect all text outside title, script and style elements."""

    text = ""
    skipping = False

    def handle_starttag(self, tag, attrs):
        self.skipping = tag in ("title", "script", "style")
        self.text += "-" * (tag == "li")

    def handle_data(self, data):
        self.text += "" if self.skipping else data


@pytest.mark.parametrize("case", PAGES)
def test_render_produces_expected_layout(case):
    html, expected = PAGES[case]
    assert render(html) == expected


def test_random_malformed_html_preserves_all_words():
    rng = random.Random(1)
    tags = "p div b a ul ol li dl dd pre br h1 h2 select option".split()
    tags += "table tr td th tbody caption".split()
    for _ in range(1000):
        html = "".join(
            f"<{rng.choice(['', '/'])}{rng.choice(tags)}>w{n}" for n in range(30)
        )
        assert sorted(re.findall(r"w\d+", render(html))) == sorted(
            f"w{n}" for n in range(30)
        )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<ul><li>x", "<table><td>x", "<b>x", "<p>x</b>", "x< "]
)
def test_deeply_nested_and_long_pages_preserve_text(piece):
    assert render(piece * 5000 + "&#" + "9" * 5000).count("x") == 5000


def test_extract_text_returns_one_row_per_input_without_shuffle(spark):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, "<p>a", "x"),
        (3, "b", None),
        (3, "b", None),
    ]
    pages_df = make_df(spark, "page_id bigint, html string, text string", rows)
    assert collect_rows(extract_text(pages_df)) == [
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, "b"),
        (3, "b"),
    ]
    assert "Exchange" not in get_physical_plan(extract_text(pages_df))
    assert collect_rows(extract_text(pages_df.filter("false"))) == []


def test_sample_page_text_matches_reference_parser_ignoring_whitespace(
    spark, training_dir
):
    texts = dict(collect_rows(queries.page_texts(spark, training_dir)))
    for page_id, html in read_sample_rows(training_dir, "pages", "page_id", "html"):
        parser = PlainTextParser()
        parser.feed(html)
        parser.close()
        assert "".join(texts.pop(page_id).split()) == "".join(parser.text.split())
    assert not texts
