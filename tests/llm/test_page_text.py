"""Readable text of pages."""

import time

import pytest

from pollstar.llm.page_text import page_texts, readable


def test_what_a_reader_sees():
    assert readable("<head>x</head><nav>menu</nav><article id=1>A &amp; <b>b</b></article><footer>c</footer>") == "A &  b"
    assert readable("<p>a < b<p>c <i d<b>e</b>").split() == ["a", "<", "b", "c", "e"]
    assert readable("<script>unclosed") == "" and readable("") == ""


@pytest.mark.parametrize("part", ["<a ", "<article ", "<!-- ", "<script ", "</script ", "<", "<article>"])
def test_a_megabyte_of_unclosed_tags_takes_seconds(part):
    begin = time.monotonic()
    readable(part * (1_000_000 // len(part)))
    assert time.monotonic() - begin < 10


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "<p>x", 7), (3, "<p>x", 7)], "page_id long, html string, text int")
    assert sorted(map(tuple, page_texts(pages).collect())) == [(1, ""), (2, ""), (3, "x"), (3, "x")]
