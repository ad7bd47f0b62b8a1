"""Rendering HTML as text. The broken markup is made up for the test."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statcube.llm import queries
from statcube.llm.html_text import extract_text, visible_text
from tests.llm.support import read_column_by_key

CASES = {
    "<h1>T</h1><p>a\n  b<b> c </b>d<p>e<br>f<div>g</div><div>h": "T\n\na b c d\n\ne\nf\n\ng\nh",
    "<head><title>t</title><script>a='</p>'</script></head><!-- <p>c -->x": "x",
    "a &lt;b&gt; &copy;&nbsp;1 < 2 &#x41;<a href='x>y'>z</a>": "a <b> ©\u00a01 < 2 Az",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e": "- a\n  9. b\n     c\n  10. d\n- e",
    "<ol><li hidden>a<li>b</ol><dl><dt>c<dd>d<dt>e</dl>": "1. b\n\nc\n  d\ne",
    "a<pre>\n b  c\n\n  d\n</pre>e": "a\n\n b  c\n\n  d\n\ne",
    "<table><caption>c<tr><th>name<th>n<tr><td>漢<td>10</table>": "c\nname  n\n漢    10",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>long<tr><td><td>d<br>e<td>f": (
        "a  b  c\n   long\n   d  f\n   e"
    ),
    "<table><tr>stray<td>a<td><table><td>b<td>c</table><tr hidden><td>x": "stray\na  b  c",
    "a<p hidden>b<p style='DISPLAY: none'>c</p><template>d</template><dialog>e</dialog>": "a",
    "<i style='visibility:hidden'>a<b style='visibility:visible'>b</b></i>": "b",
    "<style>.x,#y{display:none}@media print{p{display:none}}</style>"
    "<p class='w x'>a<p id=y>b<p>c": "c",
    "<details><summary>a</summary>b</details><details open>c</details>": "a\nc",
    "<div style='display:inline'>a</div><span style='display:block'>b</span>": "a\nb",
    "<b><p>a</b>b</p><a>c<a>d<h1>e<h2>f</h1>g": "ab\n\ncd\n\ne\n\nf\n\ng",
    "<svg><title/>a</svg></b></div>b</p>c<![bogus[d]]><a href='cut": "ab\n\nc",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


TAGS = "p div b a ul ol li dl dd table tr td th tbody caption h1 pre br select option".split()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    page = "".join(f"{tag}w{index};" for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+);", visible_text(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b><p>x", "<ul><li>x", "<table><td>x", "<td colspan=9999 rowspan=0>x"],
)
def test_preserves_text_in_deeply_nested_and_wide_pages(unit):
    assert (
        visible_text("<table>" + unit * 3_000 + "&#" + "9" * 9_000).count("x") == 3_000
    )


def test_extraction_preserves_body_characters(spark, corpus_dir):
    pages = read_column_by_key(corpus_dir, "pages", "html")
    rows = queries.page_texts(spark, corpus_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        body = re.sub("(?s)<head>.*?</head>|<[^>]*>?|\0", "", pages[row.page_id] or "")
        assert re.sub(r"[\s-]", "", row.text) == re.sub(
            r"[\s-]", "", html.unescape(body)
        )


def test_handles_duplicate_rows_and_column_collision(spark):
    pages = spark.createDataFrame(
        [("<p>a", 1), ("<p>a", 1), (None, 1)], "html string, text int"
    )
    assert sorted(row.text for row in extract_text(pages).collect()) == ["", "a", "a"]
