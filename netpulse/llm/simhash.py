"""Near-duplicate documents by SimHash, with generalised pigeonhole search.

A fingerprint has one bit per hash position, set when more than half of the
document's shingles have it set.  Two fingerprints within ``max_distance``
bits must, for any split of the bits into parts with thresholds that add up to
``max_distance - parts + 1``, lie within the threshold of at least one part.
Parts group correlated bits, and thresholds are chosen by dynamic programming
on the number of candidates expected from the corpus's own bit statistics, so
a larger corpus gets more selective keys.  The choice only affects cost: every
link within the distance is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored
from .graph import components

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once.
COUNT_ROWS = 1 << 14
#: Runs up to this length are compared by shifting, longer ones by search.
SHORT_RUN = 48
#: Buckets beyond this many fingerprints are split over several tasks.
BUCKET_ROWS = 1_000_000
#: Relative costs of shuffling a key and of comparing a pair.
KEY_COST, PAIR_COST = 1.0, 0.003


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text as an unsigned 64-bit integer; 0 without words.

    A-Z is lower-cased, words are split at ASCII white space, and a text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNT_ROWS):
        block = hashes[i : i + COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint as signed long) of every row; null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """64 x 64 matrix: in how many fingerprints both bits are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        cell = np.arange(BITS * BITS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(both.ravel().astype(np.int64))], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in cells:
        both[cell] = n
    return both.reshape(BITS, BITS)


def _grouped_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, most correlated bits together."""
    p = both.diagonal() / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(both / n - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        group = [max(sorted(left), key=lambda b: tie[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: tie[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_parts(both: np.ndarray, n: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with thresholds (-1: not probed) of least expected cost.

    Each side of a pair emits its keys within half a part's threshold, so two
    keys meet when the part differs in at most the threshold.
    """
    n = max(n, 1)
    p = both.diagonal() / n
    agree = np.maximum(1 - 2 * p * (1 - p), 0.5)

    def cost(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        keys = n * float(sum(comb(len(bits), d) for d in range(ceil(threshold / 2) + 1)))
        return KEY_COST * keys + PAIR_COST * keys * keys / 2 * float(np.prod(agree[bits]))

    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(1, max_distance + 2):
        groups = _grouped_bits(both, n, parts)
        # table[s]: cheapest choice for the groups so far with sum(threshold + 1) = s
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, chosen) in table.items():
                for threshold in range(-1, max_distance - spent + 1):
                    total = so_far + cost(bits, threshold)
                    key = spent + threshold + 1
                    if key not in step or total < step[key][0]:
                        step[key] = (total, [*chosen, threshold])
            table = step
        total, chosen = table[max_distance + 1]
        if best is None or total < best[0]:
            best = (total, list(zip(groups, chosen)))
    return best[1]


def _keys(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(bucket, fingerprint): every part's key and its variants."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frames = []
    for part, (bits, threshold) in enumerate(plan):
        if threshold < 0:
            continue
        flips = [signed(sum(1 << b for b in some)) for d in range(ceil(threshold / 2) + 1) for some in combinations(bits, d)]
        base = F.col("fingerprint").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
        flipped = F.explode(F.lit(flips).cast("array<bigint>")).alias("flip")
        frames.append(
            prints.select("fingerprint", base.alias("base"), flipped).select(
                F.xxhash64(F.lit(part), F.col("base").bitwiseXOR(F.col("flip"))).alias("bucket"), "fingerprint"
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionAll(frame)
    return out


def _split_hot(keys: DataFrame, limit: int) -> DataFrame:
    """Give every pair of pieces of an oversized bucket a bucket of its own."""
    hot = keys.groupBy("bucket").count().where(F.col("count") > limit)
    hot = hot.select("bucket", F.ceil(F.col("count") / limit).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)).alias("other")
    spread = keys.join(hot, "bucket", "left").select("bucket", "fingerprint", "pieces", own.alias("own"), other)
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return spread.select(F.when(F.col("pieces").isNull(), F.col("bucket")).otherwise(pair).alias("bucket"), "fingerprint")


def _run_links(prints: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Links that connect one bucket's fingerprints as all close pairs would.

    Breadth-first search: each fingerprint is compared with those not yet
    reached, so n of them give fewer than n links.
    """
    left = prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found = left[near]
                yield np.stack([np.full(len(found), at), found])
                queue.extend(found)
                left = left[~near]


def bucket_links(buckets: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """2 x n links within equal, adjacent bucket values."""
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(buckets)]))
    length = ends - starts
    links = [np.empty((2, 0), np.uint64)]
    for i in np.flatnonzero(length > SHORT_RUN):
        links += _run_links(prints[starts[i] : ends[i]], max_distance)
    short = np.repeat(length <= SHORT_RUN, length)
    b, f = buckets[short], prints[short]
    for lag in range(1, min(SHORT_RUN, len(b))):
        same = b[lag:] == b[:-lag]
        if not same.any():
            break
        near = same & (np.bitwise_count(f[lag:] ^ f[:-lag]) <= max_distance)
        links.append(np.stack([f[:-lag][near], f[lag:][near]]))
    return np.concatenate(links, axis=1)


def fingerprint_links(prints: DataFrame, max_distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect exactly those
    within ``max_distance`` bits, directly or through others."""
    both = _bit_counts(prints)
    n = prints.count()
    keys = _split_hot(_keys(prints, plan_parts(both, n, max_distance)), bucket_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.uint64)]

        def linked(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_links(buckets, values, max_distance).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            held = [np.concatenate((held[0], new[0])), np.concatenate((held[1], new[1].view(np.uint64)))]
            if not len(held[0]):
                continue
            last = int(np.searchsorted(held[0], held[0][-1]))  # the last bucket may go on
            if last:
                yield linked(held[0][:last], held[1][:last])
                held = [x[last:] for x in held]
        if len(held[0]):
            yield linked(*held)

    dealt = keys.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id that can be reached over links of at most ``max_distance``
    bits.  Rows without words share fingerprint 0.  A null id is never a
    component's id unless the component has no other.  Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    prints = stored(with_fingerprint(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash")
    joined = components(fingerprint_links(distinct, max_distance))
    labelled = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = labelled.join(least, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: the smallest id of each group stays.

    Rows that repeat an id are one document and stay or go together; rows
    without an id cannot be told apart and go when a group has another.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")
