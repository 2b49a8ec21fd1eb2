"""Periodic runs: stretches of a text that repeat the same words over and over.

Suffixes of a text (by words) are sorted, and neighbours in that order are
united by falling length of their common start, so that a class always holds
the positions that agree on at least the current length.  Positions that become
neighbours within a class, at a distance ``d`` within that length, are the
start of a stretch of period ``d``.  For a run that stands at least twice, its
first two rounds meet in this way at exactly the length that the run goes on
for, and no smaller period hides between them.
"""

from __future__ import annotations

import re
from bisect import bisect
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A class this many times larger takes new positions one by one.
MUCH_LARGER = 16
PERIODIC = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


class Run(NamedTuple):
    """Words ``start`` to ``start + length`` repeat every ``period`` words."""

    start: int
    length: int
    period: int


def suffix_classes(ids: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, the class of each position by the words there.

    Positions have the same class number if that many words agree.  Numbers
    are places in the order of suffixes; those of the last level are distinct.
    """
    n = len(ids)
    counts = np.bincount(ids)
    rank = (np.cumsum(counts) - counts)[ids].astype(np.int32)
    levels, size = [rank], 1
    open_ = np.flatnonzero(counts[ids] > 1)
    while len(open_):
        ahead = open_ + size
        # Nothing equals a suffix that ends here.
        after = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], n + open_)
        key = rank[open_].astype(np.int64) * (2 * n) + after
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        old = rank[open_]
        place = np.arange(len(open_))
        class_begins, part_begins = (np.diff(x, prepend=-1) != 0 for x in (old, key))
        class_begin = place[class_begins][np.cumsum(class_begins) - 1]
        part_begin = place[part_begins][np.cumsum(part_begins) - 1]
        rank = rank.copy()
        rank[open_] = old + part_begin - class_begin
        sizes = np.diff(np.flatnonzero(part_begins), append=len(open_))
        open_ = open_[np.repeat(sizes > 1, sizes)]
        levels.append(rank)
        size *= 2
    return levels


def neighbours(levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share ``least`` words or more, and how
    many they share."""
    n, from_level = len(levels[0]), least.bit_length() - 1
    if from_level >= len(levels):
        return (np.empty(0, np.int64),) * 3
    ordered = np.empty(n, np.int64)
    ordered[levels[-1]] = np.arange(n)
    a, b = ordered[:-1], ordered[1:]
    close = levels[from_level][a] == levels[from_level][b]
    a, b = a[close], b[close]
    common = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < n
        same = levels[k][np.minimum(i, n - 1)] == levels[k][np.minimum(j, n - 1)]
        common += (inside & same).astype(np.int64) << k
    kept = common >= least
    return a[kept], b[kept], common[kept]


def first_rounds(a: np.ndarray, b: np.ndarray, common: np.ndarray, min_exponent: int) -> list[Run]:
    """Unite neighbours by falling common length; stretches whose first two
    rounds become neighbours, also those that begin inside a run."""
    # Equal lengths are taken in scattered order, which keeps unions balanced.
    scattered = np.arange(len(a)) * 0x9E3779B1 & 0xFFFFFFFF
    order = np.lexsort((scattered, -common))
    parent = {x: x for x in np.union1d(a, b).tolist()}
    members = {x: [x] for x in parent}
    found = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i, j, length in zip(a[order].tolist(), b[order].tolist(), common[order].tolist()):
        few, many = sorted((root(i), root(j)), key=lambda x: len(members[x]))
        parent[few] = many
        few, many = members.pop(few), members[many]
        places = [bisect(many, x) for x in few]
        reach = length // (min_exponent - 1)
        before = -1
        for x, place, after in zip(few, places, [*few[1:], None]):
            left = many[place - 1] if place else -1
            if left > before and x - left <= reach:
                found.append(Run(left, x - left + length, x - left))
            if place < len(many):
                right = many[place]
                if (after is None or right < after) and right - x <= reach:
                    found.append(Run(x, right - x + length, right - x))
            before = x
        if len(few) * MUCH_LARGER < len(many):
            for moved, (x, place) in enumerate(zip(few, places)):
                many.insert(place + moved, x)
        else:
            many += few
            many.sort()
    return found


def runs(words: list[str], min_length: int = 6, min_exponent: int = 4) -> list[Run]:
    """All runs of ``min_length`` words and ``min_exponent`` (2 or more)
    periods at least, by start, then period.

    A run cannot go on in either direction with its period, and its period is
    its smallest.  Time grows with ``n log n`` in the number of words, memory
    with some 100 bytes a word.
    """
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(ids):
        return []
    # The shortest common start with which the first two rounds of a run meet.
    least = min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, min_length + 1))
    found = first_rounds(*neighbours(suffix_classes(ids), least), min_exponent)
    whole = (r for r in found if r.length >= min_length and (not r.start or ids[r.start - 1] != ids[r.start + r.period - 1]))
    return sorted(whole, key=lambda r: (r.start, r.period))


def collapsed(words: list[str], found: list[Run]) -> list[str]:
    """The words without those after the first round of any run."""
    depth = np.zeros(len(words) + 1, np.int64)
    for r in found:
        depth[r.start + r.period] += 1
        depth[r.start + r.length] -= 1
    return list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))


def with_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """``docs`` with the column ``periodic``: its ``runs`` (start, length and
    period in words, by start) and the text ``collapsed`` to one round of each,
    its words joined by one space.

    Null, empty and white texts have no runs and an empty collapsed text.  A
    column ``periodic`` of the input is replaced.
    """

    def found(text: str | None) -> tuple[list[Run], str]:
        words = WORD.findall(text or "")
        rows = runs(words, min_length, min_exponent)
        return rows, " ".join(collapsed(words, rows) if rows else words)

    return docs.withColumn("periodic", F.udf(found, PERIODIC, useArrow=True)(text_col))
