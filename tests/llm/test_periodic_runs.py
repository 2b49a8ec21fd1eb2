"""Periodic runs against a search over all stretches."""

from __future__ import annotations

import random

import pytest

from netpulse.llm import periodic_runs as pr


def brute(words, min_length, min_exponent):
    """Every maximal stretch of each period that is the smallest of its stretch."""
    n, found = len(words), []
    for q in range(1, n // min_exponent + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            length = end - start
            same = words[start:end]
            smallest = next(p for p in range(1, length + 1) if all(same[i] == same[i - p] for i in range(p, length)))
            if length >= max(min_length, min_exponent * q) and smallest == q:
                found.append((start, length, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_all_runs_are_found(limits):
    rng = random.Random(5)
    for trial in range(400):
        words = []
        while len(words) < rng.randrange(60):
            block = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 7))]
            words += (block * rng.randrange(1, 8))[: rng.randrange(1, 40)]
        found = pr.runs(words, *limits)
        assert found == brute(words, *limits), words
        dropped = {i for s, n, q in found for i in range(s + q, s + n)}
        assert pr.collapsed(words, found) == [w for i, w in enumerate(words) if i not in dropped]


def test_long_repetitions_end_soon():
    assert pr.runs(["a"] * 200_000) == [(0, 200_000, 1)]
    line = ["x", "y", "z", "u", "v", "w"]
    rng = random.Random(1)
    words = [w for _ in range(20_000) for w in [*line, str(rng.randrange(10**6))]]
    assert all(r.length < 60 for r in pr.runs(words))


def test_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (3, " \n\t ", 7), (4, "a b " * 7, 7), (4, "Ab ab Ab ab", 7), (None, "é " * 9 + "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic int")
    got = pr.with_runs(docs).select("doc_id", "periodic.*").collect()
    assert [([tuple(r) for r in x.runs], x.collapsed) for x in got] == [
        ([], ""), ([], ""), ([], ""), ([(0, 7, 1)], "a b"), ([], "Ab ab Ab ab"), ([(0, 9, 1)], "é x"),
    ]
    assert pr.with_runs(docs.limit(0)).count() == 0
