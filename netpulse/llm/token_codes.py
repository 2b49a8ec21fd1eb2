"""Token ids in directly addressable codes: any token without block decoding.

An id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id;
a bitmap tells which ids go on, and level 1 holds the next chunk of only
those, and so on.  A rank directory over each bitmap leads from an id's place
on one level to its place on the next, so reading token i touches one byte and
one directory entry per level.

A dataset is a folder of Parquet files whose rows are shards of whole
documents in ascending id order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .prefix_sums import running_total

CHUNK_BITS = 8
RANK_BYTES = 64
SHARD_TOKENS = 1 << 20
#: Distinct text pieces whose ids a worker remembers.
CACHE_PIECES = 600_000

SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, doc_ids binary, doc_ends binary, levels array<binary>, more array<binary>, ranks array<binary>"
)

#: The characters that byte-level BPE takes for white space.
WHITE_SPACE = frozenset("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


#: The split of byte-level BPE within a text without white space, and the
#: printable stand-ins of its 256 bytes (themselves where printable).
_PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+")
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_STAND_INS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class PieceEncoder:
    """Byte-level BPE of long texts through their repeated words.

    The tokenizer never merges across a single space or line end that has
    other characters on both sides, so a text's ids are those of the pieces
    between them, and each distinct word is encoded once.  A text with any
    other white space is encoded as a whole, and so is one that holds the string
    of an added token, which the tokenizer takes for that token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Ids of pieces after a space (or from a line end), and of pre-tokens without one.
        self.known: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """Ids of one pre-token; an earlier piece may have been the same."""
        known, key = (self.known, word[1:]) if word[0] == " " else (self.tails, word)
        found = known.get(key)
        if found is None:
            if word.isascii() and word.isprintable():
                stood_in = word.replace(" ", chr(_STAND_INS[32]))
            else:
                stood_in = word.encode("utf-8", "replace").decode("latin-1").translate(_STAND_INS)
            found = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(stood_in)])
            if len(known) < CACHE_PIECES:
                known[key] = found
        return found

    def _piece(self, piece: str) -> bytes | None:
        """Ids of a piece with its space or line end; None if it has more
        white space."""
        start = "" if piece[:1] == "\n" else " "
        word = piece[1:] if not start else piece
        if not word or not WHITE_SPACE.isdisjoint(word):
            return None
        if start and word.isalpha():
            return self._word(start + word)
        ids = b"".join([self._word(w) for w in _PRETOKEN.findall(start + word)])
        return ids if start else self._word("\n") + ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        if not text:
            return np.empty(0, "<u4")
        if any(a in text for a in self.added):
            return self._whole(text)
        # The line end put before the text makes its first piece like others.
        pieces = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        known, room = self.known, len(self.known) < CACHE_PIECES
        found = [*map(known.get, pieces)]
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    piece = pieces[i]
                    ids = known.get(piece) or self._piece(piece)
                    if ids is None:
                        return self._whole(text)
                    found[i] = ids
                    if room:
                        known[piece] = ids
        return np.frombuffer(b"".join(found), "<u4")[1:]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder, shared by the tasks that a worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """(levels, continuation bitmaps, rank directories) of unsigned ids."""
    levels, more, ranks = [], [], []
    while True:
        levels.append((ids & 255).astype(np.uint8).tobytes())
        ids = ids >> CHUNK_BITS
        goes_on = ids > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bitmap).astype(np.uint32), np.arange(0, len(bitmap), RANK_BYTES)) if len(bitmap) else []
        more.append(bitmap.tobytes())
        ranks.append(np.concatenate(([0], np.cumsum(blocks))).astype("<u4")[:-1].tobytes())
        if not goes_on.any():
            return levels, more, ranks
        ids = ids[goes_on]


class Codes:
    """Random access to one shard's token ids."""

    def __init__(self, levels: list[bytes], more: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.more = [np.frombuffer(x, np.uint8) for x in more]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    def __getitem__(self, at: int) -> int:
        """Token ``at``: one chunk and one rank per level."""
        token = 0
        for level, (chunks, bitmap, ranks) in enumerate(zip(self.levels, self.more, self.ranks)):
            token |= int(chunks[at]) << (CHUNK_BITS * level)
            byte, bit = divmod(at, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // RANK_BYTES
            before = np.bitwise_count(bitmap[block * RANK_BYTES : byte]).sum() + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count()
            at = int(ranks[block]) + int(before)
        return token

    def slice(self, begin: int, end: int) -> np.ndarray:
        """Tokens ``begin`` to ``end``: one rank per level, then a straight run."""
        ids = np.zeros(end - begin, np.uint32)
        where = np.arange(end - begin)
        for level, (chunks, bitmap, ranks) in enumerate(zip(self.levels, self.more, self.ranks)):
            if begin >= end:
                break
            ids[where] |= chunks[begin:end].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            byte, bit = divmod(begin, 8)
            bits = np.unpackbits(bitmap[byte : (end + 7) // 8], bitorder="little")[bit : bit + end - begin].astype(bool)
            block = byte // RANK_BYTES
            before = np.bitwise_count(bitmap[block * RANK_BYTES : byte]).sum() + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count()
            begin = int(ranks[block]) + int(before)
            where = where[bits]
            end = begin + len(where)
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the dataset to the new folder ``path``.

    Documents stand in ascending id order (null first, rows of the same id by
    text), each followed by ``end_id`` if given.  Null text is empty.
    ``tokenizer`` is a byte-level BPE file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ending = np.array([] if end_id is None else [end_id], np.uint32)
        held, doc_ids, size = [], [], 0

        def packed() -> pa.RecordBatch:
            levels, more, ranks = pack(np.concatenate(held))
            ends = np.cumsum([len(x) for x in held[1::2]], dtype=np.int64) + np.arange(1, len(doc_ids) + 1) * len(ending)
            known = pa.array(doc_ids, pa.int64())
            ids = known.fill_null(-(2**63)).to_numpy().astype("<i8")
            row = [part, shard, size, ids.tobytes(), ends.astype("<i8").tobytes(), levels, more, ranks]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), *[pa.list_(pa.binary())] * 3]
            names = ["part", "shard", "n_tokens", "doc_ids", "doc_ends", "levels", "more", "ranks"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        held = [np.array([], np.uint32)]
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py())
                held += [ids, ending]
                doc_ids.append(doc_id.as_py())
                size += len(ids) + len(ending)
                if size >= SHARD_TOKENS:
                    yield packed()
                    held, doc_ids, size, shard = [np.array([], np.uint32)], [], 0, shard + 1
        if doc_ids:
            yield packed()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the dataset.

    ``start`` counts the ids of all documents before it, and the checksum is
    the unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = Codes(row["levels"], row["more"], row["ranks"])
                ends = np.frombuffer(row["doc_ends"], "<i8")
                begins = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(codes.slice(a, b).astype("<u4").tobytes()) for a, b in zip(begins.tolist(), ends.tolist())]
                ids = np.frombuffer(row["doc_ids"], "<i8")
                n = len(ids)
                columns = [np.full(n, row["part"], np.int32), np.full(n, row["shard"], np.int32)]
                arrays = [*map(pa.array, columns), pa.array(ids, mask=ids == -(2**63)), pa.array(begins), pa.array(ends - begins), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = running_total(shards.select("part", "shard", "n_tokens"), [], F.col("part"), [F.col("shard")], F.col("n_tokens"), "before")
    found = shards.mapInArrow(run, "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    joined = found.join(before.drop("n_tokens"), ["part", "shard"])
    return joined.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
