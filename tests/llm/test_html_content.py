"""Page texts against a direct reading of the marked article."""

from __future__ import annotations

import html
import re
import time

from pyspark.sql import functions as F

from netpulse.llm import html_content as hc

from ..conftest import data_dir

PAGE = """<!DOCTYPE html><head><title>T</title></head><body><header><h2>Site name</h2></header><nav><a href="/">Home</a> <a>News</a></nav>
<div class="cookie-notice">We use cookies, please accept them all right now and for ever.</div>
<div><h1>Big &amp; new</h1><p>First  paragraph with <b>bold</b>&nbsp;words and a > sign.<p>Second<br>line of the text goes here.
<div class="ad">Buy this great thing now.</div><script>var a = "<p>no</p>";</script><p>Third one, after the advert, with more words.</div>
<section id="comments"><p>I disagree with all of this, said a reader at great length, again and again.</p></section>
<form><label>Mail</label></form><footer>&copy; us</footer>"""


def test_page_without_a_marked_article():
    text = hc.main_text(PAGE, dict(hc.DEFAULTS))
    assert text.split("\n") == [
        "Big & new",
        "First paragraph with bold words and a > sign.",
        "Second",
        "line of the text goes here.",
        "Third one, after the advert, with more words.",
    ]


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>"), (4, "plain words only"), (5, "<!-- never closed <p>x"), (6, '<p class="a>b'), (7, "<b>" * 2000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clashing name"))
    got = {r.page_id: r.text for r in hc.extract(pages).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 5)] == ["", "", "", "plain words only", ""]
    assert hc.extract(pages.limit(0)).count() == 0


def test_wrappers_named_after_other_parts():
    text = "All the words of the article."
    read = lambda page: hc.main_text(page, dict(hc.DEFAULTS))
    for name in ("layout no-sidebar", "with-comments", "sidebar"):
        assert read(f'<body><div class="{name}"><main><p>{text}</p></main></div></body>') == text
    assert read(f'<div class="page no-sidebar"><p>{text}</p></div>') == text
    assert read(f'<p>{text}</p><section id="comments"><article><p>A reply that is much longer than the text itself.</p></article></section>') == text
    assert read(f"<html><head><title>T</title><meta charset=utf-8><body><p>{text}</p></body>") == text
    assert read(f"<head><title>T</title><style>p {{}}</style><p>{text}</p>") == text


def test_links_and_lists_inside_an_article(spark):
    menu = "<nav><ul>" + "<li><a href='/'>Section</a></li>" * 40 + "</ul></nav>"
    items = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(10))
    body = f"<p>Opening words <a href='/x'>with a link</a> in them.</p><ul>{items}</ul><p>Closing words of the text.</p>"
    expected = ["Opening words with a link in them.", *(f"Item {i}" for i in range(10)), "Closing words of the text."]
    plain = "<article><p>" + "Some plain words here. " * 20 + "</p></article>"
    rows = [(i, f"<body>{menu}{plain}</body>") for i in range(30)]
    rows += [(100, f"<body>{menu}<article>{body}</article></body>"), (101, f"<body>{menu}<div>{body}</div></body>")]
    got = {r.page_id: r.text for r in hc.extract(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[100].split("\n") == expected and got[101].split("\n") == expected


def test_marked_articles_are_read_whole(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    for r in hc.extract(pages).collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1|br)>", article)
        lines = [" ".join(html.unescape(re.sub(r"</?b>", "", b)).split()) for b in blocks]
        assert r.text == "\n".join(x for x in lines if x), r.page_id


def test_only_whole_names_of_blocks_mark_other_parts():
    read = lambda page: hc.main_text(page, dict(hc.DEFAULTS))
    body = (
        '<p class="market-share">Shares rose.</p><figure><img src=a><figcaption>A chart.</figcaption></figure>'
        '<pre>x = 1 <span class="comment"># one</span></pre><div class="comment-list">Nice text!</div><div class="ad-slot-2">Buy!</div><p>End.</p>'
    )
    assert read(f"<article>{body}</article>").split("\n") == ["Shares rose.", "A chart.", "x = 1 # one", "End."]


def test_long_unclosed_markup_takes_linear_time():
    n = 300_000
    begun = time.monotonic()
    for page in ("<a " * n, '<a ="' * n, "</ " * n, "<a " * n + '="', "<div>" * n + "</span>" * n):
        assert hc.main_text(f"<p>Words.</p>{page}", dict(hc.DEFAULTS)) == "Words."
    assert time.monotonic() - begun < 60


def test_weights_from_a_sample_do_not_change_between_runs(spark):
    rows = [(f"<nav>menu</nav><article><p>{'word ' * (i % 7 + 1)}</p></article><made-up-{i}>",) for i in range(200)]
    pages = spark.createDataFrame(rows, "html string")
    weights = hc.learn_weights(pages, sample_pages=50)
    assert weights == hc.learn_weights(pages.repartition(5), sample_pages=50) != hc.learn_weights(pages)
    assert weights.keys() <= hc.KINDS | {hc.OTHER_TAG}
