"""Near-duplicate lines, by exact set-similarity join.

Lines are sets of words.  Two sets with a Jaccard similarity of 0.8 or more
share a word among their first few when every set is ordered the same way;
with rare words first, few lines share one.  Length and positional filters and
a short digest of each set drop nearly all other pairs where they meet, and the
rest are compared in full.  A line
goes when an earlier one is as similar.  Only built-in column functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
#: Similarity as a fraction, so that all bounds are exact.
SIMILAR = (4, 5)
#: Words are counted in so many cells, whatever the corpus's vocabulary, and
#: ordered by their cell's count; any common order gives exact results.
CELLS = 1 << 16
#: Lines of more words have digests of twice the size.
LONG_LINE = 64


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, words): sorted word hashes of every line with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where("line != ''")
    words = F.transform(F.split("line", BETWEEN_WORDS), lambda w: F.hash(w))
    return lines.select("doc_id", "line_no", F.sort_array(F.array_distinct(words)).alias("words"))


def _cell_ranks(docs: DataFrame) -> Column:
    """Constant array: each cell's place by its words in the corpus, rarest first."""
    words = docs.select(F.explode(F.split("text", BETWEEN_WORDS)).alias("word"))
    counts = [0] * CELLS
    for cell, n in words.groupBy(F.pmod(F.hash("word"), F.lit(CELLS))).count().collect():
        counts[cell] = n
    ranks = [0] * CELLS
    for rank, cell in enumerate(sorted(range(CELLS), key=counts.__getitem__)):
        ranks[cell] = rank
    # One string, which the optimiser turns into an array once.
    return F.split(F.lit(" ".join(map(str, ranks))), " ").cast("array<bigint>")


def _rare_first(words: Column, ranks: Column) -> Column:
    """Order word hashes by their cell's rank, then by value."""
    keyed = F.transform(words, lambda w: F.get(ranks, F.pmod(w, F.lit(CELLS))) * (1 << 32) + w + (1 << 31))
    return F.transform(F.sort_array(keyed), lambda k: (F.pmod(k, F.lit(1 << 32)) - (1 << 31)).cast("int"))


def _alike(both: Column, n: Column, m: Column) -> Column:
    """Whether ``both`` common words of ``n`` and ``m`` reach the similarity."""
    num, den = SIMILAR
    return both * (num + den) >= (n + m) * num


def _with_digests(lines: DataFrame) -> DataFrame:
    """``lines`` with a digest of each word set: per cell of 64, whether its
    words are odd in number.  Each bit in which two digests differ stands for a
    word of one set only.  For long lines, ``half`` has the same for half of
    the words, which gives two digests of 64 cells."""
    parities = lambda words: f"aggregate({words}, 0L, (bits, w) -> bits ^ shiftleft(1L, w & 63))"
    half = f"if(size(words) > {LONG_LINE}, {parities('filter(words, w -> w & 64 = 0)')}, 0L)"
    return lines.withColumns({"bits": F.expr(parities("words")), "half": F.expr(half)})


def _apart(one: Column, other: Column) -> Column:
    """Least number of words that only one of two lines has, by their digests."""
    bits, half = (one[c].bitwiseXOR(other[c]) for c in ("bits", "half"))
    both_long = (one["n"] > LONG_LINE) & (other["n"] > LONG_LINE)
    return F.when(both_long, F.bit_count(half) + F.bit_count(bits.bitwiseXOR(half))).otherwise(F.bit_count(bits))


def _prefixes(lines: DataFrame) -> DataFrame:
    """(line, n, bits, half, at, word): the words of which similar lines share one.  Sets
    of three words or fewer are similar only if they are the same."""
    num, den = SIMILAR
    n = F.size("words")
    length = (n - F.ceil(n * num / den) + 1).cast("int")
    return lines.where(n > 3).select("line", n.alias("n"), "bits", "half", F.posexplode(F.slice("words", F.lit(1), length)).alias("at", "word"))


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose lines, ``line`` and ``earlier``, have word
    sets that are similar enough."""
    ends = pairs.select("line").union(pairs.select("earlier")).distinct()
    sets = lines.join(ends, "line", "left_semi").select("line", "words")
    other = sets.select(F.col("line").alias("earlier"), F.col("words").alias("others"))
    both = F.size(F.array_intersect("words", "others"))
    return pairs.join(sets, "line").join(other, "earlier").where(_alike(both, F.size("words"), F.size("others"))).select(pairs.columns)


def _possible(one: Column, other: Column) -> Column:
    """Whether ``other`` stands earlier and two lines with a common prefix word
    can still be similar: ``at`` words before that word cannot be common, nor
    can those that the digests tell apart."""
    most = F.least(one["n"] - one["at"], other["n"] - other["at"], F.shiftright(one["n"] + other["n"] - _apart(one, other), 1))
    return _alike(most, one["n"], other["n"]) & (other["line"] < one["line"])


def _similar(lines: DataFrame) -> DataFrame:
    """(line, earlier, to_head): pairs of similar lines, at least one for each
    line that has any.

    Variants of one line mostly resemble its first.  So a line is compared with
    the first line of each of its prefix words, the word's head, and with the
    word's other lines only if it cannot be similar to the head.
    """
    place = F.struct("line", "n", "at", "bits", "half")
    # No column is null. Stated here, it need not be checked on one side of the
    # join only, so that both sides share one shuffle.
    by_word = _prefixes(lines).where("word is not null and line is not null and n is not null").repartition("word")
    ones = by_word.withColumn("head", F.min(place).over(Window.partitionBy("word"))).select("word", place.alias("one"), "head")
    others = by_word.select("word", place.alias("other"))
    near_head = _possible(F.col("one"), F.col("head"))
    possible = _possible(F.col("one"), F.col("other"))
    pair = lambda other, to_head: [F.col("one.line").alias("line"), F.col(f"{other}.line").alias("earlier"), F.lit(to_head).alias("to_head")]
    heads = ones.where(near_head).select(pair("head", True))
    rest = ones.where(~near_head & (F.col("one.line") > F.col("head.line"))).join(others, "word").where(possible).select(pair("other", False))
    pairs = stored(heads.unionAll(rest).distinct(), "line-pairs")
    found = stored(_verified(pairs, lines), "similar-lines")

    # Lines that only seemed similar to a head are compared with all others.
    settled = found.where("to_head").select("line")
    open_lines = pairs.where("to_head").select("line").distinct().join(settled, "line", "left_anti")
    ones = stored(_prefixes(lines.join(open_lines, "line", "left_semi")).select("word", place.alias("one")), "open-lines")
    others = _prefixes(lines).select("word", place.alias("other"))
    rest = stored(ones.join(others, "word").where(possible).select(pair("other", False)).distinct(), "line-pairs")
    return found.unionAll(_verified(rest, lines))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line_no, first_doc, first_line): lines that repeat an earlier
    one, with the first line found that they resemble.

    Lines stand in order of document id and place.  Lines without words, null
    texts and rows without an id are left alone; rows that repeat an id count
    as one text each, at the same place.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    ranks = _cell_ranks(docs)
    lines = _lines(docs)
    place = F.struct("doc_id", "line_no")
    # Lines with the same words are one, known by its first place.
    distinct = lines.groupBy(F.xxhash64("words").alias("key")).agg(F.min(place).alias("line"), F.first("words").alias("words"))
    distinct = stored(_with_digests(distinct.withColumn("words", _rare_first(F.col("words"), ranks))), "lines")

    # Heads go first where a line resembles any.
    to_head, other = (F.min(F.when(F.col("to_head") == kind, F.col("earlier"))) for kind in (True, False))
    earlier = _similar(distinct).groupBy("line").agg(F.coalesce(to_head, other).alias("earlier"))
    keyed = distinct.select("key", "line").join(earlier, "line", "left")
    every = lines.select("doc_id", "line_no", F.xxhash64("words").alias("key"))
    rows = every.join(keyed, "key").where((place != F.col("line")) | F.col("earlier").isNotNull())
    first = F.coalesce("earlier", "line")
    return rows.select("doc_id", "line_no", first["doc_id"].alias("first_doc"), first["line_no"].alias("first_line"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns, ``removed_lines`` (their places) and
    ``first_docs`` (documents that have them first), and the lines taken out
    of the text."""
    found = repeated_lines(docs, id_col, text_col).groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set("line_no")).alias("removed_lines"), F.array_sort(F.collect_set("first_doc")).alias("first_docs")
    )
    gone = ["removed_lines", "first_docs"]
    joined = docs.drop(*gone).join(found, F.col(id_col) == F.col("_id"), "left").drop("_id")
    joined = joined.withColumns({"removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")), "first_docs": F.coalesce("first_docs", F.array().cast("array<bigint>"))})
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    return joined.withColumn(text_col, F.when(F.size("removed_lines") > 0, kept).otherwise(F.col(text_col)))
