"""Invented pages that are broken or unusual: all return fast and keep their articles."""

from __future__ import annotations

import time

from candlekit.llm import main_text

FIELDS = "page_id long, url string, html string"


def test_deep_and_badly_quoted_pages(spark):
    deep = "<article>first " + "<div>" * 5000 + "inner" + "</div>" * 5000 + " last</article><footer>foot</footer>"
    quotes = "<article><p>start</p>" + "<a href=\"x>word</a><b title='y>more</b> " * 25_000 + "</article>"
    opened = "<article>text</article>" + "<a " * 300_000
    begun = time.monotonic()
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame([(1, "http://a.x/1", deep), (2, "http://b.x/1", quotes), (3, "http://c.x/1", opened)], FIELDS)).collect()}
    assert time.monotonic() - begun < 60
    assert got[1] == "first inner last" and got[2].startswith("start") and got[3] == "text"


def test_names_inside_articles():
    html = ("<body><div class='header'>site</div><article><header class='entry-header'><h1>Title</h1></header><p>Long text.</p>"
            "<section class='related-work'>Earlier studies.</section><div class='share'>Share!</div></article></body>")
    assert main_text.main_text(html, []) == "Title Long text. Earlier studies."
