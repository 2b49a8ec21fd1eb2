"""Personal data spans and revealing terms.  All names and numbers are made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from netpulse.llm import privacy

TEXT = "é mail a.b@c-d.example.com, ip 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 or +1 (555) 010-9999!"


def test_entities():
    found = [(privacy.KINDS[k], TEXT[a:b]) for k, a, b in privacy.entity_spans(TEXT)]
    assert found == [("email", "a.b@c-d.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert privacy.entity_spans("1.2.3.4.5 a@b 4111111111111112 +12") == [(1, 0, 7)]


def test_terms_that_only_stand_with_an_entity_are_removed(spark):
    rows = [(i, f"word{i} ask Zorblax at z@x.example about\nthing{i} a{i} b{i} c{i} d{i}") for i in range(6)]
    rows += [(i, f"ask about all at once, number{i} of many other words here") for i in range(10, 40)]
    rows += [(50, None), (51, ""), (None, "me@x.example"), (52, "of\n Zorblax"), (52, "of\n Zorblax")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("terms", F.lit("clashing name"))
    got = {r.id: r for r in privacy.sensitive_spans(docs).collect()}
    assert len(got) == 40 and [tuple(s) for s in got[52].terms] == [(4, 4, 11)]
    assert [tuple(s) for s in got[0].base] == [(0, 21, 32)] and not got[10].terms and len(got[None].base) == 1
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert clean[0] == "word0 ask  at <email> about\nthing0 a0 b0 c0 d0"
    assert clean[10] == dict(rows)[10] and clean[50] is None


def test_a_name_seen_once_or_twice_beside_an_address_is_found(spark):
    common = "please write to our office about this at any time or call on a day of the week"
    rows = [(i, common) for i in range(200)]
    rows += [(300, "please write to Quillhaven at q@x.example about this"), (301, "call Bramwick at b@x.example or r@x.example on a day")]
    rows += [(302, "the office of Bramwick at b@x.example any time")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: [dict(rows)[r.id][a:b] for _, a, b in r.terms] for r in privacy.sensitive_spans(docs).collect()}
    assert {i: terms for i, terms in found.items() if terms} == {300: ["Quillhaven"], 301: ["Bramwick"], 302: ["Bramwick"]}


def test_copies_of_a_passage_reveal_nothing(spark):
    docs = spark.createDataFrame([(i, "unique words by a@b.example stand here") for i in range(9)], "doc_id long, text string")
    assert all(not r.terms for r in privacy.sensitive_spans(docs).collect())
    assert privacy.sensitive_spans(docs.limit(0)).count() == 0


def test_entities_are_those_of_the_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice("a1_@.. -é") for _ in range(rng.randrange(30)))
        found = privacy.entity_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in re.finditer(plain[0], text)], text
        ips = [m.span() for m in re.finditer(plain[1], text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == 1] == ips, text


def test_long_runs_take_linear_time():
    n = 1_000_000
    begun = time.monotonic()
    assert privacy.entity_spans("1" * n) == privacy.entity_spans("a" * n + "@") == []
    assert privacy.entity_spans("a" * n + "@b.c") == [(0, 0, n + 4)]
    assert len(privacy.entity_spans("1." * n)) == n // 4
    assert time.monotonic() - begun < 30


def test_long_words_beside_an_entity_stay_whole(spark):
    long = "q" * 500
    docs = spark.createDataFrame([(1, f"{long} a@b.example " + "common words " * 3000)], "doc_id long, text string")
    terms = [docs.first().text[a:b] for _, a, b in privacy.sensitive_spans(docs).first().terms]
    assert terms == [long]
