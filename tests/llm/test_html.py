"""Test HTML text extraction against hand-written layouts and the words extracted by a reference parser."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    records,
    read_sample_rows,
    with_conflicting_columns,
)
from tripkit.llm import queries
from tripkit.llm.html_text import extract_text, render_page

TAGS = "p b div li ul table tr td caption tbody pre h1 a br".split()

LAYOUT_CASES = {
    "a <b> b</b>c\n\t<i> </i> d": "a bc d",
    "<h1>T</h2><p>one<br>two<p><b>three<p>four</p>five<div>six</div>seven": (
        "T\n\none\ntwo\n\nthree\n\nfour\n\nfive\nsix\nseven"
    ),
    "1 < 2 &amp; &lt;p&gt; &copy &#x41; &nosuch;": "1 < 2 & <p> © A &nosuch;",
    "<script>x = '</p><!--'</SCRIPT >a<!-- <p>no --><style>p{}</style><template><p>no</template>b": "ab",
    "<a title='1 > 0' href=x>link</a><img alt=no><p class=": "link",
    "<p hidden>no<p>yes<span style='color:red; DISPLAY : none'>no</span>": "yes",
    "<div style=visibility:hidden>no<b style=visibility:visible>yes</b></div>": "yes",
    "<style>.x,#y{display:none}@media print{i{display:none}}</style><b class='w x'>no</b><u id=y>no</u><i>yes": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details><dialog>no</dialog>": "yes\ntoo",
    "<svg><title/><path/></svg>yes": "yes",
    "x<pre>\n a  b\n\nc\n</pre>y": "x\n\n a  b\n\nc\n\ny",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>after": "- a\n  9. b\n     c\n  10. d\n- e\n\nafter",
    "<dl><dt>a<dd hidden>no<dt>b</dl>": "a\nb",
    "<table><caption>C<tr><th>name<th>n<tr><td>漢字x<td>10<tr hidden><td>no</table>": "C\nname   n\n漢字x  10",
    "<table>stray<td colspan=2>wide one<td rowspan=2>r<tr><td>a<br>b<td>c<td>d</table>": (
        "stray\n\nwide one  r\na  c         d\nb"
    ),
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": "a  b   c\n   dd  e",
    "<b hidden><div></b></div>yes": "yes",
}


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render_page(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize(
    ("sheet", "inline", "shows"),
    [
        (".b{display:none} .a{display:block}", "", True),
        (".a{display:block} .b{display:none}", "", False),
        ("P.a.b{display:none} .a{display:block}", "", False),
        ("#c{display:none} p.a.b{display:block}", "", False),
        ("div.a, .z.a, .A, .a .b, .a:hover, .a::before {display:none}", "", True),
        ("#c{display:none}", "display:block", True),
        (
            "p{display:none ! important; display:block} #c{display:block}",
            "display:block",
            False,
        ),
        ("#c{display:none!important}", "display:block!important", True),
        (
            "<!-- @charset 'utf-8'; /* } */ .a{color:red; visibility:hidden} -->",
            "",
            False,
        ),
        ("@media print, screen {.z{color:red} .a{display:none}}", "", False),
        (
            "@media screen {.z{color:red}} @media screen and (max-width: 9em) {.a{display:none}}",
            "",
            True,
        ),
    ],
)
def test_css_cascade_determines_visibility(sheet, inline, shows):
    assert (
        render_page(f"<style>{sheet}</style><p class='a b' id=c style='{inline}'>text")[
            1
        ]
        == "text" * shows
    )


@given(
    st.lists(
        st.sampled_from(
            [*"{};,.#! ", "@media", "screen", "/*", "*/", "b", "display:none"]
        )
    )
)
def test_malformed_css_does_not_hide_unmatched_elements(css_tokens):
    assert render_page(f"<style>{''.join(css_tokens)}</style><p>text")[1] == "text"


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(st.sampled_from(TAGS), st.booleans())))
def test_malformed_html_does_not_drop_or_duplicate_visible_words(tags):
    page = "".join(
        f"<{'/' * is_closing}{tag}> w{i} " for i, (tag, is_closing) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render_page(page)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("unit", ["<div>x", "<table><td>x", "<b>x", "<ul><li>x"])
def test_deeply_nested_pages_preserve_all_text(unit):
    assert render_page(unit * 3000)[1].count("x") == 3000


def test_extract_text_handles_edge_cases(spark):
    long_html = "<p>" + "word " * 200_000 + "&#" + "0" * 5000 + "65;"
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, long_html, "old"),
        *[(3, "<title> A &amp; B </title>c", "old")] * 2,
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    assert extract_text(pages).drop(*CONFLICTING_COLUMNS).collect() == [
        (1, None, None),
        (2, None, ""),
        (None, None, "word " * 200_000 + "A"),
        *[(3, "A & B", "c")] * 2,
    ]
    assert extract_text(pages.limit(0)).count() == 0


class ReferenceWordParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.words = []
        self.feed(page[page.index("<body") :])
        self.close()

    def handle_data(self, data: str) -> None:
        self.words += data.split()


def test_html_extraction_matches_reference_on_sample_data(spark, data_root):
    text_by_id = {
        row["page_id"]: row["text"]
        for row in records(queries.html_extraction(spark, str(data_root / "sf0.01")))
    }
    for row in read_sample_rows(data_root, "pages", "sf0.01"):
        assert (
            re.sub("(?m)^- ", "", text_by_id[row["page_id"]]).split()
            == ReferenceWordParser(row["html"]).words
        )
