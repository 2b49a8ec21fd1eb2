"""Cuts for fill-in-the-middle rows against a plain split of the text."""

from __future__ import annotations

import hashlib
import random
import re

from netpulse.llm import jobs
from netpulse.llm import middle_cuts as mc

from ..conftest import data_dir

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def expected(doc_id, text):
    """(units, form, prefix characters, middle characters, output)."""
    text = text or ""
    units = UNIT.findall(text)
    n, digest = len(units), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_boundary_is_found():
    rng = random.Random(3)
    texts = ["", "a", "ab", ".", "a" * 70_000, "." * 70_000, "x" * 65_535 + " y", "K[a`Z{é"]
    texts += ["".join(rng.choice(["a", "Zq", " ", "é", "12", "\U0001f600"]) for _ in range(n)) for n in (5, 900, 60_000)]
    kinds = set()
    for text in texts:
        places, at = mc.Boundaries(text), [0]
        for unit in UNIT.findall(text):
            at.append(at[-1] + len(unit))
        assert len(places) == len(at)
        chosen = range(len(at)) if len(at) < 2000 else [0, len(at) - 1, *rng.sample(range(len(at)), 300)]
        assert [places.select(k) for k in chosen] == [at[k] for k in chosen]
        kinds |= {type(c) for c in places.containers}
    assert kinds == {mc.Places, mc.Bitmap, mc.Stretches}


def test_rows_and_restored_texts(spark):
    rows = [(i, "".join(random.Random(i).choice(["ab", " ", "<", "S>", "P>", "\n", "é"]) for _ in range(i % 40))) for i in range(600)]
    rows += [(1000, None), (1001, "a <M> b"), (1001, "x y " * 40_000)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, cut int")
    cuts = mc.with_middle_last(docs)
    assert cuts.columns == docs.columns and mc.with_middle_last(docs.limit(0)).count() == 0
    cuts = cuts.select("doc_id", "text", "cut.*")
    got = cuts.withColumn("again", mc.restored(cuts["output"], cuts["form"])).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.again == (r.text or "")
    mc.with_middle_last(spark.createDataFrame([(None, "a b c")], "doc_id long, text string")).collect()


def test_documents(spark):
    texts = {r.doc_id: r.text for r in jobs.table(spark, data_dir("odd"), "documents").collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    rows = jobs.middle_rows(spark, data_dir("odd")).collect()
    assert len(rows) >= len(texts)
    for r in rows:
        *want, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, *want, sha(output), sha(texts[r.doc_id] or ""))
