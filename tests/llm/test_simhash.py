"""Near-duplicate search against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from netpulse.llm import simhash


def brute(rows, max_distance=4):
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= max_distance:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (f"{prints[i]:016x}", root(i)) for i in ids}


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "x")]
    for base in range(6, 60, 6):
        text = [rng.choice(words) for _ in range(600)]
        rows.append((base, " ".join(text)))
        for i in range(1, 6):
            copy = list(text)
            for _ in range(i - 1):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((base + i, "\n".join(copy)))
    return rows


def test_components_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clashing name"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == brute(rows)
    kept = [r.doc_id for r in simhash.keep_one_each(docs).collect()]
    assert sorted(kept) == sorted({c for _, c in got.values()})


def test_fingerprint_uses_xxh64_as_spark_does(spark):
    row = spark.sql("select xxhash64('one two three four') h").first()
    assert simhash.fingerprint("One two  three\nfour") == row.h % (1 << 64)


def test_every_close_pair_is_connected_for_any_plan(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(x) for x in rng.choice(64, d, replace=False))) for b in base for d in range(5)]
    prints = np.unique(np.array(near, np.uint64))
    both = np.full((64, 64), 25.0) + np.eye(64) * 25
    for n in (10, 10**6, 10**10):  # larger corpora get other keys
        plan = simhash.plan_parts(both, n, 4)
        assert sum(t + 1 for _, t in plan) == 5 and sorted(b for bits, _ in plan for b in bits) == list(range(64))
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    for rows in (1_000_000, 7):  # the second splits hot buckets
        links = simhash.fingerprint_links(frame, 4, rows).collect()
        reach = {int(x): int(x) for x in prints.view(np.int64)}
        for _ in range(8):
            for a, b in links:
                reach[a] = reach[b] = min(reach[a], reach[b])
        found = np.array([reach[int(x)] for x in prints.view(np.int64)])
        close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
        assert all(found[i] == found[j] for i, j in zip(*np.nonzero(close)))


def test_dense_bucket_gives_few_links():
    prints = np.arange(3000, dtype=np.uint64) & np.uint64(15) | np.arange(3000, dtype=np.uint64) << np.uint64(40)
    links = simhash.bucket_links(np.zeros(3000, np.int64), prints, 4)
    assert links.shape[1] < 3000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
