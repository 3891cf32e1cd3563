"""Classifier, main text and neighbour search: held-out accuracy, hand-worked pages, brute force."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import main_text, nearest_neighbours, quality_classifier


def test_classifier_separates_held_out_documents(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 7)))
    rows = []
    for i in range(600):
        text = " ".join(word() for _ in range(draw.randint(30, 90)))
        rows.append((i, text if i % 4 else text.replace(" ", " *** "), int(i % 4 > 0), "clash"))
    rows += [(600, None, None, None), (601, "", None, None), (602, "\n\t", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, score string")
    model = quality_classifier.fit(docs, docs.where("doc_id % 3 <> 1").select("doc_id", "label"))
    got = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    held = [(got[i], y) for i, _, y, _ in rows[:600] if i % 3 == 1]
    assert np.mean([(s >= 0.5) == y for s, y in held]) > 0.95
    kept = quality_classifier.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in got.items() if s >= 0.5}
    assert quality_classifier.score(docs.where("false"), model).count() == 0
    with pytest.raises(ValueError):
        quality_classifier.fit(docs, docs.where("label = 1").select("doc_id", "label"))


def page(i: int) -> str:
    return (
        f"<html><head><title>t</title></head><body><nav><ul><li>Home</ul></nav><div class='top'>Made by us</div>"
        f"<article><header><h1>Title &amp; {i}</h1></header><p>One <b>bold</b>\n two<br>three {i}<p>a < b &lt;i&gt;"
        f"<script>x = '</p>'</script><div class='share-box'>Share</div></article>"
        f"<div id=comments><p>Nice {i}</p></div><form>Search</form><footer>(c) {i}"
    )


def test_main_text(spark):
    want = "Title & {0}\n\nOne bold two three {0}\n\na < b <i>"
    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(30)]
    rows += [(30, "https://other.example/", page(30)), (31, None, None), (32, "x", ""), (33, "x", "plain <b>text"), (0, rows[0][1], page(0))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = main_text.extract(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["page_id"] < 30:
            assert r["text"] == want.format(r["page_id"])
    rest = {r["page_id"]: r["text"] for r in got if r["page_id"] >= 30}
    # One page of a site cannot show that a line is part of its template.
    assert rest == {30: "Made by us\n\n" + want.format(30), 31: "", 32: "", 33: "plain text"}
    assert main_text.extract(pages.where("false")).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    # Made-up pages: twelve carry one article next to different adverts, the others one each.
    show = lambda i, body: f"<body><p>Site line</p><article>{body}</article><div>Buy {i}</div></body>"
    rows = [(i, "https://a.example/", show(i, "<p>Same</p><blockquote>Quoted</blockquote>")) for i in range(12)]
    rows += [(i, "https://a.example/", show(i, f"<p>Other {i}</p>")) for i in range(12, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in main_text.extract(pages).collect():
        i = r["page_id"]
        assert r["text"] == ("Same\n\nQuoted" if i < 12 else f"Other {i}") + f"\n\nBuy {i}"


def test_names_do_not_cut_an_article():
    text = lambda html: [t for _, t, _ in main_text.walk(html)]
    assert text('<body class="single has-sidebar"><p>a</body>') == ["a"]
    assert text('<body class="sidebar"><article class="post comments">a</article></body>') == ["a"]
    assert text('<div class="content no-sidebar">a</div>') == ["a"]
    assert text('<div class="sidebar">x<main>a</main></div><div class="sidebar">b</div>') == ["x", "a"]
    assert text('<article>a</article><div id="comments"><article>b</article></div>') == ["a"]


def test_words_in_hyphenated_classes_do_not_cut_text():
    text = lambda html: [t for _, t, _ in main_text.walk(html)]
    assert text('<div class="market-share">a</div><p class="social-security">b</p>') == ["a", "b"]
    assert text('<div class="site-footer">a</div><ul class="comment-list"><li>b</ul><p class="ad">c</p>d') == ["d"]


def test_a_form_around_the_page_keeps_its_text():
    text = lambda html: [t for _, t, _ in main_text.walk(html)]
    story = "word " * 80
    page = f"<body><form action='/'><input><div><p>{story}</p><label>Name</label><button>Go</button></div></form></body>"
    assert text(page) == [story.strip()]
    assert text("<form><article>a</article></form>") == ["a"]
    assert text(f"<p>{story}</p><form>Subscribe <label>Mail</label><input><button>Go</button></form>") == [story.strip()]


def test_broken_markup_is_read_once():
    # Made-up pages of several megabytes of tags that never end, quotes that never match and elements that never close.
    began = time.process_time()
    for piece in ('<a "', "<div>", '<b ">"', "<p class='x", "</i></td>", "<!", "<div></x>"):
        list(main_text.walk("text " + piece * (5_000_000 // len(piece) // 5)))
    assert time.process_time() - began < 120
    assert [t for _, t, _ in main_text.walk("""<p title="a > b">x<i class='>'>y</i></p><p don't>z</p>""")] == ["xy", "z"]


def test_equal_products_go_by_id(spark):
    # A thousand different vectors that are equally near to the query.
    draw = np.random.default_rng(7)
    rows = [(20, [1.0, 0.0, 0.0, 0.0])] + [(i + 1001, [2.0, *map(float, draw.integers(-9, 9, 3))]) for i in draw.permutation(1000).tolist()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    near = nearest_neighbours.search(vectors, F.col("vec_id") == 20, recall=1.0).orderBy("rank").collect()
    assert [r["vec_id"] for r in near] == list(range(1001, 1021)) and {r["score"] for r in near} == {2.0}


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(1500, 16)).astype(np.float32) * draw.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    x[200:500] = x[200]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(2000, None, 0), (2020, [0.0] * 16, 0), (2040, [float("nan")] * 16, 0), (2060, [None] * 16, 0), (2080, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found: dict[int, list] = {}
    for r in nearest_neighbours.search(vectors, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, near in found.items():
        products = x.astype(float) @ x[q].astype(float)
        products[q] = -np.inf
        hits += len({v for v, _ in near} & set(np.lexsort((np.arange(len(x)), -np.round(products, 9)))[:10].tolist()))
        assert len(near) == 10 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(abs(s - products[v]) < 1e-9 for v, s in near)
    assert hits >= 0.9 * 10 * len(found)
    few = nearest_neighbours.search(vectors.where("vec_id < 4"), F.col("vec_id") == 0)
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2, 3]
    assert nearest_neighbours.search(vectors.where("false"), F.col("vec_id") == 0).count() == 0
