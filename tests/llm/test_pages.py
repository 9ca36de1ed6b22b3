"""Page and vector operators: extraction, archives, URL filters and neighbour search."""

import base64
import hashlib
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.llm.html import extract_text, main_text
from claimrisk.llm.neighbours import nearest_neighbours
from claimrisk.llm.urls import Rule, judge_urls
from claimrisk.llm.warc import read_warc, write_warc

SCHEMA = "page_id long, url string, html string, id string, payload string"


def test_text_between_surge_and_dive():
    page = """<!DOCTYPE html><body class="comments-open"><header><h1>Site</h1></header>
      <div class="cookie-notice"><p>We use cookies, and we tell you so in a rather long sentence, as everybody does.</p></div>
      <ul><li><a href=x>Home</a><li><a href=y>News</a></ul>
      <h2>Title</h2><p>The first &eacute;t&eacute; paragraph\n has <a href=q>a link</a> and en<b>ough</b> words to stand out
      from the lines around it.<p>Short.<div class=ad>Buy!</div><script>var t = "</p>";</script><p>End</p>
      <div id="comments"><p>A reader's remark that is long enough to look like a part of the article above.</p></div>
      <footer>Imprint</footer>"""
    assert main_text(page) == ("Title The first été paragraph has a link and enough words to stand out from the lines around "
                               "it. Short. End")


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', 'div class="page no-sidebar"', 'div id="share-enabled"',
                                     'div class="sidebar"', "form"])
def test_wrappers_around_the_text_stay(wrapper):
    text = "A paragraph that is long enough to stand out from the short lines around it, as articles do."
    page = f"<body><p>Site</p><{wrapper}><p>{text}</p><div class='sidebar-left'>Aside</div></{wrapper.split()[0]}></body>"
    assert main_text(page).endswith(text)
    assert main_text(page.replace("<p>A", "<article><p>A").replace("do.</p>", "do.</p></article>")).endswith(text)


def test_teasers_in_a_sidebar_are_no_article():
    page = "<article><p>The text of the page itself.</p></article><aside><article>Read this too</article></aside>"
    assert main_text(page) == "The text of the page itself."
    assert main_text(f"{page}<footer>{'Imprint and terms of use. ' * 9}</footer>") == "The text of the page itself."


def test_text_beside_a_teaser_and_after_empty_tags_counts():
    text = "A paragraph that is long enough to stand out from the short lines around it, as articles do."
    assert main_text(f"<p>Site</p><article>Teaser</article><div><p>{text}</p></div>") == f"Teaser {text}"
    cells = "<table><tr><td>one</td></tr><tr><td>two</td></tr></table><section><p>three</p></section><section><p>four</p></section>"
    assert main_text(f"<p>{text}</p>{cells}") == f"{text} one two three four"


def test_marked_articles_keep_their_short_lines(spark):
    pages = [(1, None, "<nav>Menu</nav><article><h1>Hi</h1><p>a &amp; b</p><p><a href=x>more</a></article><footer>x</footer>"),
             (2, "u", None), (3, "u", ""), (None, "u", "text"), (5, "u", "<p " * 2000)]
    got = extract_text(spark.createDataFrame([(*p, "i", "p") for p in pages], SCHEMA)).collect()
    assert {r["page_id"]: r["text"] for r in got} | {5: None} == {1: "Hi a & b more", 2: "", 3: "", None: "text", 5: None}


def test_archives_come_back_whole_and_the_same(spark, tmp_path):
    pages = [(i, f"http://a.org/{i} x\n", ["<p>é</p>", None, "", f"page {i}" * (i % 5)][i % 4], "i", "p") for i in range(200)]
    df = spark.createDataFrame(pages, SCHEMA)
    folders = [f"file://{tmp_path}/{name}" for name in "ab"]
    manifests = [sorted(write_warc(df.repartition(k + 1), folder, file_bytes=5000, shard_bytes=40_000).collect())
                 for k, folder in enumerate(folders)]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 3
    assert not [f for f in os.listdir(tmp_path / "a") if f.endswith(".tmp")]
    first = {}
    got = {r["page_id"]: r for r in read_warc(spark, folders[0]).collect()}
    assert len(got) == len(pages)
    for i, _, html, *_ in pages:
        payload = (html or "").encode()
        response = first.setdefault(payload, i)
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if response == i else ("revisit", response))
        assert r["payload"] is None if response != i else bytes(r["payload"]) == payload


def test_rules_come_before_the_models(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "good.net", "/en/"), Rule("allow", "org", "/")]
    urls = [(i, f"http://www.casino-{i}.net/win/{i}", "", "", "") for i in range(60)]
    urls += [(100 + i, f"https://library{i}.org/book/{i}?q", "", "", "") for i in range(60)]
    odd = {200: "http://GOOD.net/en/x#y", 201: "http://notgood.net", 202: None, 203: "no scheme",
           204: "http://casino-777.com/win/7", 205: "http://library7.com/book/12"}
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(
        urls + [(i, u, "", "", "") for i, u in odd.items()], SCHEMA), rules).collect()}
    assert (got[200]["host"], got[200]["path"], got[200]["rule"], got[200]["verdict"]) == ("good.net", "/en/x", "good.net/en/", "allow")
    assert got[201]["rule"] is None and (got[202]["host"], got[203]["path"]) == ("", "")
    assert (got[204]["verdict"], got[205]["verdict"]) == ("block", "allow")
    assert judge_urls(spark.createDataFrame([], SCHEMA), rules).count() == 0


@pytest.mark.parametrize("n", [1, 15, 1500])
def test_neighbours_equal_brute_force_mostly(spark, n):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 12)) + 2 * rng.normal(size=(5, 12))[rng.integers(0, 5, n)]
    x[n // 3:2 * n // 3] = x[0]  # a third of all rows are copies
    odd = [(n + 1, None), (n + 2, [0.0] * 12), (n + 3, [float("nan")] * 12), (n + 4, [None] * 12), (n + 5, [1.0])]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    hits = total = 0
    for q in range(0, n, 20):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(n), -score)) if i != q][:20]
        own = got[got.query_id == q].sort_values("rank")
        assert len(own) == len(best) and np.allclose(own["score"], score[own["id"].astype(int)], rtol=1e-12)
        hits, total = hits + len(set(best) & set(own["id"])), total + len(best)
    assert hits >= 0.9 * total


def test_self_closing_icons_and_broken_tags(spark):
    pages = ["<body><p>Before.</p><svg class='i' width='1'/><p>After the icon.</p></body>",
             "<p>One.</p><svg><path d='x'/></svg><p>Two.</p><script>var hidden = 1",
             "<p>Start.</p>" + "<p " * 300_000, "<div class=ad>" * 60_000 + "<p>Deep.</p>"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    begun = time.time()
    got = {r[0]: r[1] for r in extract_text(df, id_col="page_id").select("page_id", "text").collect()}
    assert time.time() - begun < 60
    assert got[0] == "Before. After the icon." and got[1] == "One. Two." and got[2].startswith("Start.")


def test_queries_with_one_vector_share_an_answer_without_themselves(spark):
    x = np.random.default_rng(8).normal(size=(600, 8))
    x[100:500] = x[0]  # most queries have the same vector
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 2 == 0, k=5, probes=27).toPandas()
    assert len(got) == 300 * 5
    same = [0, *range(100, 500)]
    for q in (0, 100, 102, 104, 106, 498):
        if (x @ x[q]).max() == x[q] @ x[q]:
            assert got[got.query_id == q].sort_values("rank")["id"].tolist() == [i for i in same if i != q][:5]
    assert not (got.query_id == got["id"]).any()
    assert sorted(got["rank"].unique()) == [1, 2, 3, 4, 5]
