"""The mix against its targets, computed step by step."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from netpulse.llm import mixing


def stepwise_targets(sizes, weights=(3, 1, 2)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    w = {s: weights[i % 3] for i, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(w[s] for s in free)
        full = {s for s in free if level * w[s] > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else level * w[s]
            left -= target[s]
        free -= full or free
    return target


def made_up_docs():
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 900)), rng.choice(["b", "b", "b", "a", "é", "z", None])) for i in range(600)]
    return rows + [(600, None, "a"), (601, "", "only empty"), (602, "x \t y\n", "tiny"), (603, "u " * 60_000, "b")]


def test_targets_and_words_taken(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clashing"))
    got = {r.id: r for r in mixing.words_taken(docs).collect()}
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    sizes, taken = Counter(), Counter()
    for i, text, s in rows:
        assert got[i].size == len((text or "").split())
        assert got[i].taken <= 2 * got[i].size
        sizes[s] += got[i].size
        taken[s] += got[i].taken
    want = stepwise_targets(sizes)
    for i, r in got.items():
        assert r.source_size == sizes[source[i]] and abs(r.target - want[source[i]]) < 1e-6 * max(1, r.target)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert {r.id: r.taken for r in mixing.words_taken(docs.repartition(7)).collect()} == {i: r.taken for i, r in got.items()}


def test_targets_of_sources_alike_in_size(spark):
    for n, spread in [(20, 50), (7, 900), (3, 0)]:
        sizes = {f"s{i}": 1000 + i * 37 % (spread + 1) for i in range(n)}
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        want = stepwise_targets(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 * want[r.source] for r in rows) and len(rows) == n


def test_every_prefix_is_close_to_the_mix(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, text string, source string")
    known, pieces = mixing.mix(docs)
    target = {r.source: r.target for r in known.select("source", "target").distinct().collect()}
    source = {r.id: r.source for r in known.collect()}
    by_slot = defaultdict(Counter)
    for p in pieces.collect():
        by_slot[p.slot][source[p.id]] += p.n_words
    half = Counter()
    for slot in sorted(by_slot)[: len(by_slot) // 2]:
        half.update(by_slot[slot])
    assert all(abs(half[s] - t / 2) < 5 * mixing.BLOCK_WORDS for s, t in target.items())


def test_mixed_documents_hold_the_taken_words(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, text string, source string")
    taken = {r.id: r.taken for r in mixing.words_taken(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert {i: n for i, n in taken.items() if n} == dict(words)
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    rows = [(1, "two words", "a"), (1, "w " * 10, "a"), (1, "w " * 10, "a"), (None, "x y z", "b"), (None, "x", "b")]
    got = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.size for r in got) == [1, 2, 3, 10, 10]
    assert all(r.taken <= 2 * r.size for r in got)


def test_training_blocks_follow_the_schedule(spark):
    rows = [(i, " ".join(f"{s}{i}-{j}" for j in range(1 + i * 37 % 900)), s) for i in range(120) for s in ("abc"[i % 3],)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blocks = mixing.training_blocks(docs).orderBy("slot").collect()
    assert [b.slot for b in blocks] == list(range(len(blocks)))
    taken, first = Counter(), {}
    for b in blocks:
        words = b.text.split(" ")
        assert len({w[0] for w in words}) == 1  # one source fills a slot
        for w in words:
            i = int(w[1:].partition("-")[0])
            assert i in b.ids
            taken[i] += 1
            first.setdefault(i, b.slot)
        parts = [(int(w[1:].partition("-")[0]), int(w.partition("-")[2])) for w in words]
        assert all(b == (a[0], a[1] + 1) or b[1] == 0 for a, b in zip(parts, parts[1:]))
    for r in mixing.words_taken(docs).collect():
        assert (taken[r.id], first.get(r.id)) == (r.taken, r.first_slot)
