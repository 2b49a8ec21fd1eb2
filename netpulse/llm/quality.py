"""Weak-label quality model.

Overlapping heuristic labellers vote on every document.  Expectation
maximisation over the counts of vote patterns estimates how each labeller
votes on good and on bad documents, without ground truth, and gives every
pattern a posterior; documents with an annotation have their class given.
Posterior labels of a bounded sample train a linear scorer on hashed words,
which decides about every document, also where the heuristics are silent.

Two faults are modelled: ``low_quality`` (noise, shouting, word salad, tables)
and ``toxic`` (insults).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored
from .text_arrays import hashed_words, per_doc, text_slices

FAULTS = ("low_quality", "toxic")
#: Documents that the scorer is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Probabilities from which a fault rejects a document.
CUTS = {"low_quality": 0.5, "toxic": 0.3}
HASH_BITS = 18
#: Absolute penalty on the scorer's weights, for a mean loss per document.
PENALTY = 0.0002
#: The bounded sample is fitted in few tasks; each iteration sums their gradients.
FIT_TASKS = 4
#: Votes: no opinion, sound, at fault.
SILENT, SOUND, FAULT = 0, 1, 2

SYMBOLS = b"#*$%&|<>=~^_@\\{}[]"
#: Insults by kind; a document without one tells nothing.
INSULTS = (
    (b"idiot", b"moron", b"loser", b"clown", b"scum", b"fool", b"imbecile"),
    (b"stupid", b"pathetic", b"worthless", b"disgusting", b"trash", b"garbage", b"dumb"),
)
#: Labeller -> (share measured per word, share from which it votes FAULT).
HEURISTICS = {"symbols": 0.25, "unplain words": 0.25, "capital words": 0.5, "repeated words": 0.15, "few distinct words": 0.8}
#: Edges of the bins in which the scorer sees the measured shares.
BINS = np.array([0.02, 0.05, 0.1, 0.15, 0.25, 0.5, 0.8])


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL, _UNPLAIN, _CAPITAL = _flags(SYMBOLS), _flags(SYMBOLS + b"!"), _flags(bytes(range(65, 91)))
_SMALL = _flags(bytes(range(97, 123)))


def _insult_hashes() -> list[np.ndarray]:
    out = []
    for words in INSULTS:
        data = np.frombuffer(b" ".join(words), np.uint8)
        out.append(hashed_words(data, np.array([0, len(data)])).hashes)
    return out


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shares, votes, features) of the documents laid end to end in ``data``.

    ``shares`` has a column per heuristic, ``votes`` a column per heuristic and
    insult kind, and ``features`` has (document, hashed feature) rows, each
    once: distinct words without their punctuation, and binned shares.
    """
    table = _word_table()
    words = hashed_words(data, offsets)
    bare = hashed_words(data, offsets, table)
    n = np.diff(words.first)
    doc = words.doc
    in_word = lambda flags: np.logical_or.reduceat(flags[data], words.starts) if len(words.starts) else np.empty(0, bool)
    capital = in_word(_CAPITAL) & ~in_word(_SMALL)
    same = np.zeros(len(doc), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    # Words seen before within a stretch of 32, so that long texts do not count as poor.
    stretch = (doc.astype(np.uint64) << np.uint64(32)) + ((np.arange(len(doc)) - words.first[doc]) // 32).astype(np.uint64)
    order = np.lexsort((words.hashes, stretch))
    seen = np.zeros(len(doc), bool)
    seen[order[1:]] = (words.hashes[order[1:]] == words.hashes[order[:-1]]) & (stretch[order[1:]] == stretch[order[:-1]])
    counts = [per_doc(_SYMBOL[data], offsets), *(per_doc(x, words.first) for x in (in_word(_UNPLAIN), capital, same, seen))]
    shares = np.stack(counts, axis=1) / np.maximum(n, 1)[:, None]
    votes = np.where(shares >= np.array(list(HEURISTICS.values())), FAULT, SOUND)
    votes[n == 0] = SILENT
    insults = [np.where(per_doc(np.isin(bare.hashes, kind), bare.first) > 0, FAULT, SILENT) for kind in _insult_hashes()]
    bins = np.searchsorted(BINS, shares) + np.arange(shares.shape[1]) * (len(BINS) + 1)
    reserved = shares.shape[1] * (len(BINS) + 1)
    hashed = reserved + bare.hashes % np.uint64((1 << HASH_BITS) - reserved)
    pairs = np.unique((bare.doc.astype(np.int64) << HASH_BITS) + hashed.astype(np.int64))
    binned = ((np.arange(len(n))[:, None] << HASH_BITS) + bins).ravel()
    pairs = np.concatenate((pairs, binned))
    return shares, np.column_stack((votes, *insults)), np.stack((pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)))


def _word_table() -> np.ndarray:
    from .text_arrays import byte_table

    return byte_table(bytes(b for b in range(1, 128) if not chr(b).isalnum()))


def _votes(docs: DataFrame) -> DataFrame:
    """(id, votes): one digit per labeller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                digits = (measure(data, offsets)[1] + ord("0")).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array([d.tobytes().decode() for d in digits])], ["id", "votes"])

    return docs.mapInArrow(run, "id long, votes string")


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(posterior of FAULT per vote pattern, P(vote | class) per labeller).

    Expectation maximisation of independent labellers given a hidden class,
    from the majority vote; it needs only how often each pattern occurs.  The
    last vote of a pattern is an annotation, which settles the class.
    """
    annotated, patterns = patterns[:, -1], patterns[:, :-1]
    at_fault, sound = (patterns == FAULT).sum(1), (patterns == SOUND).sum(1)
    posterior = np.clip((2 * at_fault + 0.2) / (2 * at_fault + sound + 1), 0.01, 0.99)
    for _ in range(rounds):
        posterior = np.where(annotated == SILENT, posterior, np.where(annotated == FAULT, 0.99, 0.01))
        weight = np.stack((counts * (1 - posterior), counts * posterior))
        given = np.stack([weight @ (patterns == v) for v in (SILENT, SOUND, FAULT)], axis=-1) + 0.1
        given /= given.sum(-1, keepdims=True)
        prior = (weight.sum(1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.stack([np.log(given[k][np.arange(patterns.shape[1]), patterns]).sum(1) for k in (0, 1)])
        posterior = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return np.where(annotated == SILENT, posterior, annotated == FAULT), given


def _fit(sample: DataFrame, label: str, columns: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Weight of every hashed feature and intercept of the scorer for one fault;
    None if the sample has only one class.

    Only ``columns`` take part in the fit, which keeps what the driver holds
    and receives small.
    """

    def vector(found: list[int]):
        at = np.flatnonzero(np.isin(columns, found))
        return Vectors.sparse(len(columns), at, np.ones(len(at)))

    as_vector = F.udf(vector, VectorUDT())
    rows = sample.select(as_vector("features").alias("features"), (F.col(label) > 0.5).cast("double").alias("label")).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        model = LogisticRegression(maxIter=25, regParam=PENALTY, elasticNetParam=1.0, standardization=False).fit(rows.coalesce(FIT_TASKS))
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[columns] = model.coefficients.toArray()
        return weights, float(model.intercept)
    finally:
        rows.unpersist()


def score(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(id, low_quality, toxic, kept): fault probabilities of every document.

    ``labels`` may hold annotations (doc_id, quality, toxic; 1, 0 or null).
    The scorer is fitted on at most ``sample_rows`` documents, annotated ones
    first; votes are counted over all documents.  Documents without words, or
    with null text, show no fault and are kept.  Rows that repeat an id are
    scored on their own; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    votes = _votes(rows)
    if labels is None:
        votes = votes.withColumns({"quality": F.lit(None).cast("int"), "annotated": F.lit(None).cast("int")})
    else:
        known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("annotated"))
        votes = votes.join(known, "id", "left")
    vote = lambda c, fault: F.when(F.col(c).isNull(), str(SILENT)).when(F.col(c) == fault, str(FAULT)).otherwise(str(SOUND))
    n = len(HEURISTICS)
    votes = votes.select(
        "id",
        F.concat(F.substring("votes", 1, n), vote("quality", 0)).alias(FAULTS[0]),
        F.concat(F.substring("votes", n + 1, len(INSULTS)), vote("annotated", 1)).alias(FAULTS[1]),
        F.coalesce("quality", "annotated").isNull().alias("unlabelled"),
    )
    votes = stored(votes, "votes")
    if votes.isEmpty():
        return docs.select(F.col(id_col).cast("long").alias(id_col), *[F.lit(0.0).alias(f) for f in FAULTS], F.lit(True).alias("kept"))
    # A labeller has three votes, so the patterns are few however many rows vote.
    counted = votes.groupBy(*FAULTS).count().collect()
    chosen = votes.orderBy("unlabelled", F.xxhash64("id"), "id").limit(sample_rows)
    for fault in FAULTS:
        totals: dict[str, int] = {}
        for r in counted:
            totals[r[fault]] = totals.get(r[fault], 0) + r["count"]
        names = sorted(totals)
        patterns = np.array([[int(d) for d in p] for p in names])
        posterior, _ = estimate(patterns, np.array([totals[p] for p in names], float))
        table = [(p, float(x)) for p, x in zip(names, posterior)]
        known = docs.sparkSession.createDataFrame(table, f"{fault} string, p_{fault} double")
        chosen = chosen.join(F.broadcast(known), fault)

    # At most sample_rows rows; an id that repeats is picked once.
    picked = F.broadcast(chosen.groupBy("id").agg(*[F.max(f"p_{f}").alias(f"p_{f}") for f in FAULTS]))
    features = F.udf(_features, "array<int>", useArrow=True)
    sample = stored(rows.join(picked, "id").select(features("text").alias("features"), *[f"p_{f}" for f in FAULTS]), "sample")
    # A feature changes the mean loss by its share of the documents at most, so
    # up to the penalty its weight is 0 in any case.
    common = sample.select(F.explode("features").alias("feature")).groupBy("feature").count().where(F.col("count") > PENALTY * sample.count())
    columns = np.array(sorted(r.feature for r in common.collect()), np.int64)
    models = [_fit(sample, f"p_{f}", columns) for f in FAULTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                doc, feature = measure(data, offsets)[2]
                empty = np.diff(hashed_words(data, offsets).first) == 0
                columns = [batch.column(0)[row:end]]
                for model in models:
                    if model is None:
                        columns.append(pa.array(np.zeros(end - row)))
                        continue
                    total = np.bincount(doc, model[0][feature], end - row) + model[1]
                    columns.append(pa.array(np.where(empty, 0.0, 1 / (1 + np.exp(-np.clip(total, -50, 50))))))
                yield pa.RecordBatch.from_arrays(columns, ["id", *FAULTS])

    scored = rows.mapInArrow(run, f"id long, {FAULTS[0]} double, {FAULTS[1]} double")
    kept = (F.col("low_quality") < CUTS["low_quality"]) & (F.col("toxic") < CUTS["toxic"])
    return scored.select(F.col("id").alias(id_col), *FAULTS, kept.alias("kept"))


def _features(text: str | None) -> list[int]:
    """The scorer's features of one text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    return np.unique(measure(data, np.array([0, len(data)]))[2][1]).tolist()


def without_faults(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the model rejects."""
    rejected = score(docs, labels, id_col, text_col).where("not kept").select(F.col(id_col).alias("_rejected")).distinct()
    return docs.join(rejected, F.col(id_col) == F.col("_rejected"), "left_anti")
