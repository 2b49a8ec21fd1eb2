"""Benchmark passages found through the index against a word-by-word search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from netpulse.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            x = words(item)
            for s in range(max(len(x) - 12, min(len(x), 1))):
                window = x[s : s + 13]
                for i in range(len(w) - len(window) + 1):
                    if w[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item_id))
        out[doc_id] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def made_up_tables():
    rng = random.Random(11)
    vocabulary = ["the", "of", "É", "é"] * 8 + [f"w{i}" for i in range(60)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([13, 20, 45])))) for i in range(12)]
    items += [(20, "Short item, one window"), (21, None), (22, " ... "), (23, "the"), (1, items[1][1]), (24, "of of of of")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "THE"), (4, "a short ITEM one-window b"), (5, "of " * 30)]
    for i in range(6, 40):
        text = say(rng.choice([15, 80, 400]))
        for _ in range(rng.randrange(3)):
            part = words(rng.choice(items[:12])[1])
            a = rng.randrange(len(part))
            at = rng.randrange(len(text))
            text[at:at] = part[a:] if rng.random() < 0.3 else part
        docs.append((i, ", ".join(text).upper() if i % 5 == 0 else " ".join(text)))
    return docs, items


def test_matches_brute_force(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clashing name"))
    found = dec.contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == brute(docs, items)
    assert all(r.near_items >= len(r["items"]) for r in found)


def test_displaced_words_are_a_proximity_match(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, item.replace("w6", "extra w6")), (2, item)], "doc_id long, text string")
    found = {r.doc_id: r for r in dec.contamination(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()}
    assert (found[1].n_hit, found[2].n_hit) == (0, 13)
    assert found[2].near_items == 1


def test_filter_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (2, "gamma"), (None, "alpha")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert sorted(str(r.doc_id) for r in dec.without_contaminated(docs, items).collect()) == ["2", "None"]
    assert dec.without_contaminated(docs, items.limit(0)).count() == 3
    assert dec.contamination(docs.limit(0), items).count() == 0
