"""Benchmark passages inside training documents, by positional inverted index.

The index stores one posting (term, document, position) per corpus word that
any test item uses.  A test window is looked up from its rarest terms: their
posting lists, each shifted by the term's place in the item, are intersected,
so common words are never joined.  What remains is compared word by word for
exact phrases; alignments whose rare terms are slightly displaced are
proximity matches.  Only built-in column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored

#: Words are runs of a-z, 0-9 and all characters outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW_WORDS = 13
#: Terms whose posting lists are intersected for each window.
ANCHORS = 3
#: Words by which an anchor of a proximity match may be displaced.
SLOP = 2


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; the faster built-in serves all-ASCII texts."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column) -> Column:
    """Words in order; an empty string may stand first and last."""
    return F.split(lower_ascii(text), BETWEEN_WORDS)


def count_words(text: Column) -> Column:
    """Words of a text; null has none.  The split is named once, as Spark
    would repeat it for every mention."""
    return F.size(F.filter(split_words(F.coalesce(text, F.lit(""))), lambda w: w != "")).cast("long")


def test_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, item_id, words): one row per distinct item with words."""
    text = F.col(text_col)
    words = F.filter(split_words(text), lambda w: w != "")
    rows = benchmark.select(F.col(id_col).cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    return rows.distinct().select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words")


def positional_index(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, position, term): one row per word, terms as 64-bit hashes.

    With ``terms`` (column ``term``) only their postings are kept, which is
    all that a lookup of those terms reads.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(split_words(F.col(text_col))).alias("position", "word"))
    postings = words.where("word != ''").select("doc_id", "position", F.xxhash64("word").alias("term"))
    return postings if terms is None else postings.join(terms, "term", "left_semi").select("doc_id", "position", "term")


def rarest_terms(items: DataFrame, postings: DataFrame, window: int = WINDOW_WORDS, anchors: int = ANCHORS) -> DataFrame:
    """(item, term_0, offset_0, ...): for each window its rarest terms and
    their places in the item; windows with the same rarest terms share a row.
    A window with a term that the corpus lacks cannot occur and has no row."""
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    places = items.select("item", F.posexplode("words").alias("offset", "word")).select(
        "item", "offset", F.xxhash64("word").alias("term")
    )
    counted = places.join(frequency, "term", "left").groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("offset", "term", F.coalesce("n", F.lit(0)).alias("n")))).alias("places")
    )
    size = F.size("places")
    starts = F.sequence(F.lit(0), F.greatest(size - window, F.lit(0)))
    by_rarity = lambda s: F.array_sort(
        F.transform(F.slice("places", s + 1, window), lambda p: F.struct(p["n"].alias("n"), p["offset"].alias("offset"), p["term"].alias("term")))
    )
    windows = counted.select("item", F.explode(F.transform(starts, by_rarity)).alias("rare")).where(F.col("rare")[0]["n"] > 0)
    # A window of fewer terms repeats its rarest one.
    chosen = [F.coalesce(F.get("rare", F.lit(i)), F.get("rare", F.lit(0))) for i in range(anchors)]
    columns = [c[name].alias(f"{name}_{i}") for i, c in enumerate(chosen) for name in ("term", "offset")]
    return windows.select("item", *columns).distinct()


def aligned(postings: DataFrame, rare: DataFrame, anchors: int = ANCHORS, slop: int = SLOP) -> DataFrame:
    """(item, doc_id, start, near): where the posting lists of the rarest
    terms meet after shifting; ``start`` is the item's first word in the
    document, and ``near`` tells that some term is displaced, by up to
    ``slop`` words."""
    found = rare.join(postings.withColumnRenamed("term", "term_0"), "term_0")
    found = found.withColumn("start", F.col("position") - F.col("offset_0")).withColumn("near", F.lit(False)).drop("position")
    displaced = F.explode(F.array(*[F.lit(d) for d in range(-slop, slop + 1)]))
    for i in range(1, anchors):
        wanted = postings.join(rare.select(F.col(f"term_{i}").alias("term")).distinct(), "term", "left_semi")
        wanted = wanted.withColumnRenamed("term", f"term_{i}")
        # A repeated rarest term stands in its own place only.
        moved = found.withColumn("moved", displaced).where((F.col("moved") == 0) | (F.col(f"offset_{i}") != F.col("offset_0")))
        moved = moved.withColumn("position", F.col("start") + F.col(f"offset_{i}") + F.col("moved"))
        found = moved.join(wanted, ["doc_id", f"term_{i}", "position"]).withColumn("near", F.col("near") | (F.col("moved") != 0))
        found = found.drop("position", "moved")
    return found.select("item", "doc_id", "start", "near").distinct()


def exact_spans(docs: DataFrame, items: DataFrame, found: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item_id, begin, end): the document words that lie in an exact
    occurrence of a window, compared word by word at each alignment."""
    words = docs.select("doc_id", split_words(F.col("text")).alias("doc_words"))
    pairs = words.join(found.where("not near").select("doc_id", "item", "start"), "doc_id").join(items, "item")
    same = F.transform("words", lambda w, j: F.coalesce(F.get("doc_words", F.col("start") + j) == w, F.lit(False)))
    rows = pairs.select("doc_id", "item_id", "start", same.alias("same"), F.least(F.size("words"), F.lit(window)).alias("span"))
    whole = F.transform(
        F.sequence(F.lit(0), F.size("same") - F.col("span")), lambda s: F.forall(F.slice("same", s + 1, F.col("span")), lambda x: x)
    )
    rows = rows.select("doc_id", "item_id", "start", "span", whole.alias("whole"))
    at = F.sequence(F.lit(0), F.size("whole") - 1)
    is_whole = lambda s: F.coalesce(F.get("whole", s), F.lit(False))
    begins = F.filter(at, lambda s: is_whole(s) & ~is_whole(s - 1))
    ends = F.filter(at, lambda s: is_whole(s) & ~is_whole(s + 1))
    runs = rows.select("doc_id", "item_id", "start", "span", F.explode(F.arrays_zip(begins.alias("b"), ends.alias("e"))).alias("run"))
    return runs.select(
        "doc_id", "item_id", (F.col("start") + F.col("run.b")).alias("begin"), (F.col("start") + F.col("run.e") + F.col("span")).alias("end")
    )


def _covered(spans: str) -> Column:
    """Words under a sorted array of (begin, end) spans, each counted once."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-(2**31)).cast("long").alias("reach"))
    add = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0).cast("long"), s["end"].cast("long") - F.greatest(acc["reach"], s["begin"].cast("long")))).alias("n"),
        F.greatest(acc["reach"], s["end"].cast("long")).alias("reach"),
    )
    return F.aggregate(F.array_sort(spans), zero, add, lambda acc: acc["n"])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = SLOP,
    least_share: int = 20,
) -> DataFrame:
    """One row per document: how much of it stands in the benchmark.

    ``n_words`` words, of which ``n_hit`` lie in an exact occurrence of
    ``window`` consecutive item words (a shorter item is one window);
    ``items`` holds the ids of the items that occur, sorted as strings, and
    ``near_items`` counts those matched at least by proximity.  A document is
    ``contaminated`` when ``least_share * n_hit`` reaches its word count.

    Null or empty texts have no words and are clean.  Rows that repeat a
    document id are one document; a document without an id is not indexed and
    comes out clean.  Repeated items count once, items without an id count as
    hits but are not listed.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = stored(test_items(benchmark), "test-items")
    terms = items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    postings = stored(positional_index(docs, terms), "postings")
    rare = stored(rarest_terms(items, postings, window), "rare-terms")
    found = stored(aligned(postings, rare, slop=slop), "alignments")
    span = F.struct("begin", "end")
    exact = exact_spans(docs, items, found, window).groupBy("doc_id").agg(
        F.collect_set(span).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    near = found.join(items, "item").groupBy("doc_id").agg(F.count_distinct("item_id").alias("near_items"))
    hits = near.join(exact, "doc_id", "left").select("doc_id", _covered("spans").alias("n_hit"), "items", "near_items")
    counted = docs.select("doc_id", count_words(F.col("text")).alias("n_words"))
    zero = F.lit(0).cast("long")
    rows = counted.join(hits, "doc_id", "left").select(
        F.col("doc_id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", zero).alias("near_items"),
    )
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated documents; rows without an id stay."""
    found = contamination(docs, benchmark, id_col, text_col).where("contaminated").select(F.col(id_col).alias("_hit"))
    return docs.join(found, F.col(id_col) == F.col("_hit"), "left_anti")
