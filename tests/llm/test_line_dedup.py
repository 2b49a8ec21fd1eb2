"""Similar lines against a comparison of every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from netpulse.llm import line_dedup


def test_matches_every_pair(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(80)] + ["the", "of"] * 20
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 9, 25]))] for _ in range(30)]
    rows = [(0, None), (1, ""), (2, " \n\n")]
    for i in range(3, 60):
        lines = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("first_docs", F.lit("clashing name"))
    seen, want = [], set()
    for i, text in rows:
        for j, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if words and any(len(words & s) * 5 >= len(words | s) * 4 for s in seen):
                want.add((i, j))
            if words:
                seen.append(words)
    got = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no) for r in got} == want and len(got) == len(want)
    assert all((r.first_doc, r.first_line) < (r.doc_id, r.line_no) for r in got)
    clean = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    texts = dict(rows)
    for i, r in clean.items():
        left = [x for j, x in enumerate((texts[i] or "").split("\n")) if (i, j) not in want]
        assert (r.text or "") == "\n".join(left)


def test_empty_table(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_lines_match_every_pair(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(260)]
    base = [rng.sample(vocabulary, n) for n in (58, 64, 70, 90, 150, 230)]
    lines = []
    for _ in range(150):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(len(line) // 5)):
            line[rng.randrange(len(line))] = rng.choice(vocabulary)
        lines.append(line[rng.randrange(12) :])
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    sets = [set(line) for line in lines]
    similar = {i: {j for j in range(i) if len(s & sets[j]) * 5 >= len(s | sets[j]) * 4} for i, s in enumerate(sets)}
    got = {r.doc_id: r.first_doc for r in line_dedup.repeated_lines(docs).collect()}
    assert set(got) == {i for i, earlier in similar.items() if earlier}
    assert all(first in similar[i] for i, first in got.items())


def test_different_lines_are_told_apart_where_they_meet(spark, monkeypatch):
    """Pairs that share a word grow with the square of the lines, so they must
    not be stored."""
    pairs, stored = [], line_dedup.stored

    def counted(df, job):
        table = stored(df, job)
        if job == "line-pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    lines = [" ".join(rng.sample(words, 20)) for _ in range(300)]
    docs = spark.createDataFrame([(0, "\n".join([*lines, lines[7] + " more"]))], "doc_id long, text string")
    assert [r.line_no for r in line_dedup.repeated_lines(docs).collect()] == [300]
    assert 1 <= sum(pairs) <= 10
