"""Token counts by merging pairs in many pre-tokens at once.

Byte-level BPE cuts a text into pre-tokens and merges, in each, the adjacent
pair of lowest rank until no pair has one.  Here the distinct new pre-tokens of
many texts lie end to end in one array of symbols; every step merges the
lowest-ranked pair of each sequence wherever it stands there, and the symbols
that survive are counted.  Counts of pre-tokens are remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split of byte-level BPE; its white space has no control characters 1C to 1F.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Bytes that stand for themselves in a vocabulary; the others follow from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Characters that are cut and counted at a time.
WINDOW = 1 << 20
#: Distinct pre-tokens whose counts a worker remembers.
CACHE_SIZE = 500_000
NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Merge rules of a byte-level BPE file, applied to many sequences at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        others = iter(range(256, 512))
        bytes_ = [b if b in PRINTABLE else next(others) for b in range(256)]
        self.first = np.array([vocabulary[chr(c)] for c in bytes_], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.rank[at], NO_RANK)

    def survivors(self, sequences: list[bytes]) -> np.ndarray:
        """Number of symbols left of each sequence."""
        sizes = np.array([*map(len, sequences)], np.int64)
        counts = np.zeros(len(sizes), np.int64)
        owner = np.flatnonzero(sizes)
        sizes = sizes[owner]
        symbols = self.first[np.frombuffer(b"".join(sequences), np.uint8)]
        ends = np.cumsum(sizes)
        rank = np.full(len(symbols), NO_RANK, np.int32)  # of the pair that begins here
        rank[:-1] = self._ranks(symbols[:-1], symbols[1:])
        rank[ends - 1] = NO_RANK
        while len(owner):
            begins = ends - sizes
            lowest = np.minimum.reduceat(rank, begins)
            done = lowest == NO_RANK
            if done.any():
                counts[owner[done]] = sizes[done]
                kept = np.repeat(~done, sizes)
                symbols, rank = symbols[kept], rank[kept]
                owner, sizes, lowest = owner[~done], sizes[~done], lowest[~done]
                ends = np.cumsum(sizes)
                if not len(owner):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Of pairs that overlap (the same symbol in a row), every other one.
            stretch = np.diff(hits, prepend=-2) > 1
            hits = hits[(hits - hits[stretch][np.cumsum(stretch) - 1]) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            left = np.ones(len(symbols), bool)
            left[hits + 1] = False
            merged_in = np.searchsorted(hits, ends) - np.searchsorted(hits, ends - sizes)
            symbols, rank = symbols[left], rank[left]
            sizes = sizes - merged_in
            ends = np.cumsum(sizes)
            at = hits - np.arange(len(hits))
            changed = np.union1d(at, np.maximum(at - 1, 0))
            changed = changed[changed < len(symbols) - 1]
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            rank[ends - 1] = NO_RANK
        return counts


def pretokens(text: str, window: int = WINDOW) -> Iterator[list[str]]:
    """The text's pre-tokens, a bounded part of it at a time."""
    at, size = 0, window
    while at < len(text):
        pieces = PRETOKEN.findall(text, at, at + size)
        if at + size < len(text):
            # The last two may go on in another way behind the window.
            if len(pieces) < 3:
                size *= 2
                continue
            del pieces[-2:]
        at += sum(map(len, pieces))
        size = window
        yield pieces


class TokenCounter:
    """Counts tokens as the tokenizer file's own library gives them, without
    begin or end tokens; strings of added tokens in a text count as one."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cut = spec["pre_tokenizer"] or {}
        plain = not spec["normalizer"] and not spec["model"].get("ignore_merges") and not spec["model"].get("end_of_word_suffix")
        added = spec["added_tokens"]
        if cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is no plain byte-level BPE file")
        self.merger = PairMerger(spec["model"]["vocab"], spec["model"]["merges"])
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _sum(self, parts: list[tuple[int, list[str]]], counts: np.ndarray) -> None:
        """Add the tokens of each (text number, pre-tokens) to ``counts``."""
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        new = list({p for _, pieces in parts for p in pieces}.difference(self.known))
        if new:
            self.known.update(zip(new, self.merger.survivors([p.encode() for p in new]).tolist()))
        for i, pieces in parts:
            counts[i] += sum(map(self.known.__getitem__, pieces))

    def count(self, texts: Iterable[str | None]) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        texts = [t or "" for t in texts]
        counts = np.zeros(len(texts), np.int64)
        held, size = [], 0
        for i, text in enumerate(texts):
            spans = self.added.split(text)
            counts[i] += len(spans) - 1
            for pieces in (p for span in spans for p in pretokens(span)):
                held.append((i, pieces))
                size += len(pieces)
                if size * 4 >= WINDOW:
                    self._sum(held, counts)
                    held, size = [], 0
        self._sum(held, counts)
        return counts


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """This process's counter, shared by the tasks that a worker runs."""
    return TokenCounter(path)


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text (0 for null).

    ``tokenizer`` is a byte-level BPE file that every executor can read.  A
    column of that name is replaced.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(counter(tokenizer).count(texts.to_pylist()))

    return docs.withColumn(name, counted(F.col(text_col)))
