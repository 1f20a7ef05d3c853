"""The visible text of small invented pages."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from concept_usage.llm.page_text import extract_text, visible_text

PAGES = {
    "implied ends": ("<p>One<p>two <b>bold<br>three<div>four</div>five", "One\n\ntwo bold\nthree\n\nfour\nfive"),
    "white space": ("  <p> a \n\t b<i> c</i>d&nbsp;&amp;e </p>\n", "a b cd &e"),
    "lists": (
        "<ul><li>a<li>b<ol start=9><li>c<li>d</ol><li>e</ul>after",
        "- a\n- b\n  9. c\n  10. d\n- e\n\nafter",
    ),
    "table": (
        "<table><tr><th>Name<th>Size<tr><td>apple<td>1<tr><td>fig</td><td>20</td></table>",
        "Name   Size\napple  1\nfig    20",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f</table>",
        "a  b  c\n   d  e\nwide cell  f",
    ),
    "table in table": ("<table><td>x<td><table><tr><td>1<td>2<tr><td>3<td>4</table></table>", "x  1  2\n   3  4"),
    "hidden": (
        "<title>t</title><script>'<p>'</script><!-- c --><p hidden>no<p>yes<div style='display: none'>no<p>no</div>"
        "<span style='visibility:hidden'>no<i style='visibility:visible'>shown</i></span><template><p>no</template>end",
        "yes\n\nshownend",
    ),
    "as written": ("<pre>\na\na\n\n  b  c</pre>d", "a\na\n\n  b  c\n\nd"),
    "stray marks": ("1 < 2 </> </é> a<b c='>'>d</b></p></td></table>", "1 < 2 ad"),
    "drawing": ("<svg><title/><path d='M0'/><text>label</text></svg> x", "label x"),
    "unfinished tag": ("seen <a href='x>lost", "seen"),
    "unfinished comment": ("seen <!-- lost", "seen"),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    source, expected = PAGES[name]
    assert visible_text(source) == expected


class Words(HTMLParser):
    """All words between tags."""

    def __init__(self, source: str) -> None:
        super().__init__()
        self.found: list[str] = []
        self.feed(source)
        self.close()

    def handle_data(self, data: str) -> None:
        self.found += data.split()


TAGS = "p div b ul ol li table tr td th tbody caption h1 dl dt dd pre select option blockquote br hr svg".split()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(TAGS), st.sampled_from(["<{}>", "</{}>", "<{} rowspan=2 colspan=3>"]))))
def test_no_word_is_lost_however_tags_are_nested(tags):
    source = "".join(f" w{i} {form.format(tag)}" for i, (tag, form) in enumerate(tags)) + " last "
    words = [w for w in visible_text(source).split() if w[:1] in "wl"]
    assert sorted(words) == sorted(Words(source).found)


@pytest.mark.parametrize("piece", ["<div>", "<b>", "<ul><li>x", "<table><tr><td>x", "<td rowspan=9 colspan=900>x", "<", "</", "<!", "<p>x</b>"])
def test_long_pages_of_one_piece(piece):
    assert visible_text(piece * 30_000).count("x") == 30_000 * piece.count("x")


def test_extra_columns_and_odd_rows(spark):
    schema = "page_id bigint, text int, html string"
    rows = [(1, 5, None), (1, 5, ""), (None, 5, "<p>a"), (2, None, "<p>a"), (3, 0, "<p>long</p>" * 50_000)]
    found = extract_text(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "text"]
    texts = [r.text for r in found.collect()]
    assert texts[:4] == [None, "", "a", "a"] and texts[4].count("long") == 50_000
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
