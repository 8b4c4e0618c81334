"""Main text of made-up pages, and nearest vectors against a full scan."""

from __future__ import annotations

import numpy as np
import pytest

from roadpulse.llm.main_text import extract_main_text, main_text
from roadpulse.llm.nearest import nearest

PROSE = "A sentence of plain prose that goes on for a while, as the text of an article does. "


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav>", ""),
        (f"<nav><li><a>Home</a></nav><article><h1>T &amp; U</h1><p>{PROSE}<b>b</b>old<p>Short.</article><footer>c</footer>", f"T & U {PROSE}bold Short."),
        (f"<div class='sidebar'>{PROSE}</div><main><p>{PROSE}</p><div id='comments'>{PROSE}</div></main>", PROSE.strip()),
        (f"<script>var a='<p>{PROSE}';</script><p>{PROSE}", PROSE.strip()),
        (f"<article><p>{PROSE}<p>cut o", f"{PROSE}cut o"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_paragraph_hides_no_other_text():
    first, section, cells = PROSE * 60, f"<h2>Next</h2><p>{PROSE * 2}</p>" * 8, "<table><tr><td>Year</td><td>12</td></tr></table>"
    links = "<div>More<a href=1>Another page</a><a href=2>One more page</a><a href=3>The last page</a></div>"
    expected = " ".join([first.strip(), *["Next", (PROSE * 2).strip()] * 8])
    assert main_text(f"<article><p>{first}</p><section>{section}</section>{cells}{links}</article>") == f"{expected} Year 12"
    assert main_text(f"<div><p>{first}</p></div><div>{section}</div>{links}") == expected


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<div id='content-sidebar-wrap'><p>{PROSE}</p></div>", PROSE.strip()),
        (f"<div class='page has-sidebar'><p>{PROSE}</p><div class='site-footer'>{PROSE}</div></div>", PROSE.strip()),
        (f"<article><div class='article-header'><h1>T</h1></div><section id='related-work'><p>{PROSE}</section></article>", f"T {PROSE.strip()}"),
        (f"<article><div class='header'><h1>T</h1></div><p>{PROSE}<div class='header comment-list'>{PROSE}</div></article>", f"T {PROSE.strip()}"),
    ],
)
def test_only_whole_names_mark_furniture(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "name",
    "ad-container advert-wrapper comment-body comments-wrapper comment-content cookie-message newsletter-wrapper "
    "related-articles user-comments reader-comments article-comments".split(),
)
def test_common_names_of_furniture(name):
    other = f"<div class='{name}'><p>{PROSE * 3}</p></div>"
    assert main_text(f"<main><p>{PROSE}</p>{other}</main>") == PROSE.strip()
    assert main_text(f"<div><p>{PROSE}</p></div>{other}") == PROSE.strip()


def test_ratio_finds_unmarked_adverts_inside_an_article():
    advert = "<div><a href=1><img src=2>Cheap shoes, today only</a></div>"
    links = "<section><h3>More</h3><p><a href=1>Another page</a></p><p><a href=2>One more page</a></p></section>"
    short = "<section><h2>Result</h2><p>None.</p></section><table><tr><td><a href=3>Year</a></td><td>12</td></tr></table>"
    title = "<div><h1><a href=4>A title</a></h1></div>"
    html = f"<article>{title}<p>{PROSE}</p>{advert}<p>{PROSE}</p>{short}{links}</article>"
    assert main_text(html) == f"A title {PROSE}{PROSE}Result None. Year 12"


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages).count() == 0


def test_nearest_equals_full_scan(spark):
    values = np.random.default_rng(3).normal(size=(300, 6)).astype(np.float32).round(1)
    values[200:] = values[100:200]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").repartition(5)
    scaled, expected = np.floor(values.astype(np.float64) * 256).astype(int), set()
    for q in range(0, 300, 50):
        scores = scaled @ scaled[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_vectors_hide_no_neighbours(spark):
    rows = [(0, [1.0]), *[(1, [9.0])] * 20, *[(i, [float(10 - i)]) for i in range(2, 9)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]
