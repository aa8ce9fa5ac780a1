"""Page extraction, archives and vector search."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest

from wayfare.llm import extraction, neighbours, warc

PAGE = """<!doctype html><html><head><title>T</title><script>var t="</p><article>";</script></head><body>
<header><h2>Site</h2></header><ul class="menu"><li><a href="/a">Home</a></li></ul><div class="cookie-notice">We use cookies</div>
{open}<h1>Title &amp;  more</h1><p>First <b>bold</b>word<br>next.<p>Second one here.</p><div class="ad">Buy this</div><p>Third part of it.</p>
<form><p>Your name</p></form><section id="comments"><p>Nice post, thanks a lot for it</p></section>{close}
<div><a href="/x">More news</a> <a href="/y">Other news</a></div><footer>Imprint</footer></body></html>"""
TEXT = "Title & more\n\nFirst boldword next.\n\nSecond one here.\n\nThird part of it."


def test_main_text_with_and_without_article_mark(spark):
    marked = PAGE.format(open="<article>", close="</article>")
    pages = spark.createDataFrame([(1, marked), (2, PAGE.format(open="<div>", close="</div>")), (3, None), (4, ""), (5, "<p>a < b")], "page_id long, html string")
    weights = extraction.learn_weights(pages)
    texts = {r[0]: r[1] for r in pages.select("page_id", extraction.extract_text(pages["html"], weights)).collect()}
    assert texts == {1: TEXT, 2: TEXT, 3: "", 4: "", 5: "a < b"}


@pytest.mark.parametrize(("page", "text"), [
    ('<div class="layout has-sidebar"><p>The text.</p></div>', "The text."),
    ('<div class="site no-sidebar"><div class="content with-comments"><p>The text.</p><div class="comments-area">Nice</div></div></div>', "The text."),
    ('<div class="page search-enabled"><p>The text.</p></div>', "The text."),
    ('<div id="widget"><article><p>The text.</p></article></div>', "The text."),
    ('<form id="page"><main><p>The text.</p><div class="related"><article>Other</article></div></main></form>', "The text."),
    ('<article><p>The text.</p></article><div id="comments"><article>Nice</article></div>', "The text."),
    ('<p class="notice">We moved<p>The text.</p>', "The text."),
    ('<div><p class="notice">We <b>moved</b></div>The text.', "The text."),
    ('<ul><li class="share">Share<ul><li>Mail</ul><li>The text.</ul>', "The text."),
    ('<table><tr><td class="menu">Home<table><tr><td>Sub</table><td>The text.</table>', "The text."),
    ('<head><title>T</title><body><p>The text.</p>', "The text."),
])
def test_only_parts_that_are_something_else_are_left_out(page, text):
    assert extraction.main_text(page, extraction.Weights({}, {"p": -0.1})) == text


LISTS = (
    "<h1>Short</h1><p>The first paragraph has a good number of plain words in it.</p><ul><li><a href='/1'>One</a></li><li><a href='/2'>Two</a></li>"
    "<li><a href='/3'>Three</a></li></ul><table><tr><th>Year</th><td>1990</td></tr><tr><td>Sum</td><td>7</td></tr></table><p>The end.</p>"
)
LISTS_TEXT = "Short\n\nThe first paragraph has a good number of plain words in it.\n\nOne\n\nTwo\n\nThree\n\nYear\n\n1990\n\nSum\n\n7\n\nThe end."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul>"
MORE = "<div><a href='/x'>More news</a> <a href='/y'>Other news</a></div>"


@pytest.mark.parametrize("page", [
    f"<body>{MENU}<article>{LISTS}</article>{MORE}</body>",
    f"<body><main>{LISTS}</main>{MORE}<p>All of this text stands outside the marked article, however many words it may have in the end.</p></body>",
    f"<body>{MENU}<div>{LISTS}</div>{MORE}</body>",
    f"<body><div>{MENU}</div><div><section>{LISTS}</section></div>{MORE}</body>",
    f"<body>{MENU}{LISTS}{MORE}</body>",
    f"{MENU}{LISTS}{MORE}",
    f"<body><div>{MENU}{LISTS}{MORE}</div></body>",
    f"<body><div>{LISTS.replace('</h1>', '</h1><div>')}</div></div>{MORE}</body>",
])
def test_lists_tables_and_short_endings_belong_to_the_article(page):
    weights = extraction.Weights({"a": 0.3}, {"a": -3.0, "li": -4.0, "ul": -4.0, "td": -2.0, "h1": -1.0, "p": -0.5, "div": -5.0})
    assert extraction.main_text(page, weights) == LISTS_TEXT


def test_deeply_nested_pages_take_linear_time():
    page = "<div>" * 20_000 + "<p>The text.</p>" + "</div>" * 20_000
    started = time.monotonic()
    assert extraction.main_text(page, extraction.Weights({}, {"p": -0.1})) == "The text."
    assert time.monotonic() - started < 20


def test_archives_round_trip(spark, fresh_dir):
    rows = [(1, "http://a/é x", "<p>ä</p>"), (2, None, None), (3, "http://b", "<p>ä</p>"), (4, "u", ""), (5, "http://c", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    index = warc.write_archives(spark, pages, fresh_dir)
    found = {r["page_id"]: r for r in warc.read_archives(spark, index).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 4), 3: ("response", None), 4: ("response", None), 5: ("response", None),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(payload), warc.payload_digest(payload))
    for row in index.collect():
        headers, block = warc.read_record(row)
        assert headers["WARC-Record-ID"] == f"<{warc.record_uri(row['page_id'])}>"
        assert headers["WARC-Type"] == "revisit" or block.endswith((rows[row["page_id"] - 1][2] or "").encode())
    assert warc.read_archives(spark, warc.write_archives(spark, pages.limit(0))).count() == 0


def test_archives_hold_pages_with_missing_and_repeated_ids(spark):
    rows = [(None, None, "<p>a"), (2**60 + 1, "u", "<p>a"), (2**60 + 1, "u", "<p>a"), (None, "v", "<p>b"), (4, "w", "<p>a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = warc.read_archives(spark, warc.write_archives(spark, pages)).collect()
    best = 2**60 + 1
    expected = [(None, "revisit", best), (best, "response", None), (best, "response", None), (None, "response", None), (4, "revisit", best)]
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in found), key=str) == sorted(expected, key=str)


def test_nearest_vectors_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 8))
    points[100:140] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [1.0, None] * 4), (903, [float("nan")] * 8), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    points = points.astype(np.float32).astype(float)
    found = neighbours.nearest(spark, vectors, vectors.where("vec_id % 100 = 0"), 10).toPandas()
    for q in (0, 100, 200):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(300), distance)) if i != q][:10]
        mine = found[found["query_id"] == q].sort_values("rank")
        assert mine["vec_id"].tolist() == best and np.allclose(mine["score"], distance[best])
    assert set(found["query_id"]) == {0, 100, 200}
    assert neighbours.nearest(spark, vectors.limit(0), vectors, 10).count() == 0


def test_vectors_are_compared_within_their_length(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [4.0, 0.0, 0.0]), (5, [1.0]), (6, [0.0]), (7, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(spark, vectors, vectors, 1).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in found) == [(0, 2), (1, 2), (2, 0), (3, 4), (4, 3)]


def test_search_finds_most_neighbours_on_a_larger_table(spark):
    points = np.random.default_rng(1).normal(size=(12_000, 16)).astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(spark, vectors, vectors.where("vec_id % 500 = 0"), 10).toPandas()
    hits = 0
    for q, mine in found.groupby("query_id"):
        distance = ((points - points[q]) ** 2).sum(1)
        hits += len(set(np.argsort(distance)[1:11]) & set(mine["vec_id"]))
    assert hits >= 0.9 * len(found)


def test_searches_visit_a_smaller_share_of_a_larger_table(spark):
    points = np.random.default_rng(2).normal(size=(30_000, 8))

    def visited(some: np.ndarray) -> int:
        index = neighbours.MultiIndex(some[:3000], int((len(some) / neighbours.VECTORS_PER_CELL) ** 0.5))
        i, j = index.cells(some)
        np.add.at(index.sizes, (i, j), 1)
        listed = spark.createDataFrame(pd.DataFrame({"embedding": some.tolist(), "i": i, "j": j}), "embedding array<double>, i int, j int")
        return neighbours.vectors_to_visit(index, listed, some[:100], 10, 0.96)

    few, many = visited(points[:6000]), visited(points)
    assert 10 < few < 6000 and many < 5 * few


def test_many_queries_near_one_point_are_searched_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "LEAST_VISITED", 50)
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(600, 4)) * 0.01 + 5, rng.normal(size=(1200, 4))])
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(spark, vectors, vectors.where("vec_id % 3 = 0"), 5).toPandas()
    assert found.groupby("query_id")["rank"].apply(list).map(lambda r: r == [1, 2, 3, 4, 5]).all() and found["query_id"].nunique() == 600
    hits = sum(len(set(np.argsort(((points - points[q]) ** 2).sum(1), kind="stable")[1:6]) & set(mine["vec_id"])) for q, mine in found.groupby("query_id"))
    assert hits >= 0.9 * len(found)


def test_query_blocks_are_no_more_than_the_queries_need():
    centres = np.random.default_rng(4).normal(size=(40, 3))
    assert set(neighbours.query_blocks(centres, dict.fromkeys(range(40), 10)).values()) == {range(1)}
    blocks = neighbours.query_blocks(centres, {i: neighbours.BLOCK * (5 if i == 7 else 1) // 2 for i in range(40)})
    assert len(blocks[7]) == 3 and max(b[-1] for b in blocks.values()) <= 23
