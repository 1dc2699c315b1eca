import time
from html.parser import HTMLParser

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from llm.helpers import get_executed_plan, generate_text
from spark_explain.llm.html_text import render, render_html_column
from spark_explain.llm.queries import page_texts

LAYOUT_CASES = {
    "blocks": (
        "<h1>T</h1><p> a\n <b>b</b>c <p>d<div>e</div><div>f</div>g",
        "T\n\na bc\n\nd\n\ne\nf\ng",
    ),
    "breaks": (
        "<br>a <br> b<br><br>c</br>d<p>e<br></p>f</p>g",
        "a\nb\n\nc\nd\n\ne\n\nf\n\ng",
    ),
    "references": (
        "a&nbsp;&lt;b&gt; &amp &#x41;&#00000000066; &bogus; 1 < 2",
        "a\xa0<b> & AB &bogus; 1 < 2",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    ),
    "numbering": ("<ol reversed><li>a<li><li>b<li value=7>c</ol>", "4. a\n2. b\n7. c"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "preformatted": ("a<pre>\n x\n\n  <b>y</b></pre>b", "a\n\n x\n\n  y\n\nb"),
    "kept lines": ("<p style='white-space:pre-line'>b  c\nd", "b c\nd"),
    "table": (
        "<table><th>name<th>n<tr><td>日本<td>10<tr><td><td>2</table>",
        "name  n\n日本  10\n      2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<br>bb<td>c<td>d</table>",
        "a  wide cell  z\n   b   c      d\n   bb",
    ),
    "nested table": (
        "<table><td><table><td>a<td>b<tr><td>ccc</table><td>d</table>",
        "a    b  d\nccc",
    ),
    "strays": (
        "<table><caption>c</caption><tr><td>a</td>stray</table><td>b",
        "c\nstray\na\n\nb",
    ),
    "never shown": (
        "<head><title>t</title><script>'</p><p>'</script>a<!-- <p> --><template><p>b</template>c",
        "ac",
    ),
    "hidden": (
        "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span><dialog>d</dialog>",
        "b",
    ),
    "visibility": (
        "a<i style='visibility:hidden'>b<b style='visibility:visible'>c</b></i>",
        "a c",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "style sheet": (
        "<style>.x,i{display:none} #y{display:block} @media print{b{display:none}} p u{display:none}</style>"
        "<i>a</i><s class='w x'>b</s><s class=x id=y>c</s><b>d</b><u>e</u>",
        "c\nde",
    ),
    "open tab": (
        "<style><!-- .tab.open{display:block} .tab{display:none} --></style><p class=tab>a<p class='open tab'>b",
        "b",
    ),
    "descendants": (
        "<style>nav ul ul, #x>b{display:none} nav li:hover ul{display:block}</style>"
        "<nav><ul><li>a<ul><li>b</ul></ul></nav><p id=x><b>c</b><i><b>d</b></i></p><b>e</b>",
        "- a\n\nd\n\ne",
    ),
    "attribute selectors": (
        "<style>[data-ad], I[lang='x,y'], b:not(.on){display:none}</style>"
        "<i data-ad>a</i><i lang=x,y>b</i><i lang=z>c</i><b class=on>d</b><b>e</b>",
        "cd",
    ),
    "unknown selectors": (
        "<style>b::after, i+b, :is(u, b, s) s, b>, >b{display:none}</style><b>a</b>",
        "a",
    ),
    "specificity": (
        "<style>b.x{display:none} .x{display:inline} i{display:none!important} i{display:inline}</style>"
        "<b class=x>a</b><b class=x style=display:inline>b</b><i style=display:inline>c</i>",
        "b",
    ),
    "page classes": (
        "<html lang=fr><style>body, html[lang=fr] .en, .home>i{display:none}</style>"
        "<body class=home><b class=en>a</b><i>b</i>c",
        "c",
    ),
    "styled cells": ("<style>i{display:table-cell}</style><i>a</i><i>b</i>", "a b"),
    "numerals": (
        "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d</ol>",
        "z. a\naa. b\nMCMXCIV. c\n0. d",
    ),
    "misnested": ("<b hidden><p>a</b></p>b<div><span>c</div></span>d", "b\nc\nd"),
    "attributes": (
        "<a title='>' href=x/>a</a><svg><title/><text>b</text></svg><p class=\"cut",
        "ab",
    ),
}


@pytest.mark.parametrize("html, text", LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, text):
    assert render(html)[1] == text


TAGS = (
    "a b br button caption dd div h1 li ol p pre select table tbody td th tr ul".split()
)
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<td colspan=2 rowspan=2>"
]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_preserves_visible_words_in_malformed_html(tags):
    text = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))[1]
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(
        f"w{i}" for i in range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<ul><li>x", "<b><p>x</i>", "x<!--", "x<a b='", "x&#" + "9" * 20],
)
def test_pathological_html_takes_linear_time_and_space(piece):
    start = time.process_time()
    text = render(piece * 30_000)[1]
    assert "x" in text and len(text) < 50 * 30_000 and time.process_time() - start < 10


@pytest.mark.parametrize(
    "piece", ["b b{display:block}", "[a=", "(", " ", "u,", ":not(", "/*"]
)
def test_repetitive_style_sheets_take_linear_time(piece):
    page = f"<style>{piece * 30_000}i{{display:none}}</style>{'<b>x' * 30_000}"
    start, text = time.process_time(), render(page)[1]
    assert text.count("x") == 30_000 and time.process_time() - start < 10


def test_handles_edge_case_rows(table):
    long_text = generate_text(200_000, 0)
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A &amp; B </title>a"),
        (4, f"<p>{long_text}"),
        (5, "b"),
        (5, "b"),
    ]
    pages = table(
        [(*row, "clash") for row in rows], "page_id long, html string, text string"
    )
    result = (
        pages.select("page_id", render_html_column("html").alias("page"))
        .select("page_id", "page.*")
        .orderBy("page_id")
    )
    expected = [
        (None, "A & B", "a"),
        (1, "", ""),
        (2, "", ""),
        (4, "", long_text),
        (5, "", "b"),
        (5, "", "b"),
    ]
    assert list(map(tuple, result.collect())) == expected
    assert table([], "html string").select(render_html_column("html")).collect() == []


class VisibleTextParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text, self.is_hidden = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.is_hidden = tag in ("script", "style", "title")
        self.text += "-" * (tag == "li")

    def handle_endtag(self, tag):
        self.is_hidden = False

    def handle_data(self, data):
        self.text += "" if self.is_hidden else "".join(data.split())


def test_query_preserves_all_visible_characters(spark, corpus_dir):
    pages = pd.read_parquet(f"{corpus_dir}/pages.parquet")
    result = page_texts(spark, corpus_dir)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    actual = {row.page_id: "".join(row.text.split()) for row in result.collect()}
    assert actual == {
        key: VisibleTextParser(html).text
        for key, html in zip(pages.page_id, pages.html)
    }
